"""The daily refresh of every table that the dashboard reads."""

import logging
from collections.abc import Callable
from dataclasses import dataclass, fields
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import run_concurrently
from milepost.operators.joins import union_all
from milepost.periods import RUN_DATE
from milepost.plans.delivery import report
from milepost.plans.incidents import history, problems, records
from milepost.plans.sheets import account_export, dimensions
from milepost.plans.testing import results
from milepost.sources.tables import Table, output_table
from milepost.sources.warehouse import read_source, read_sources
from milepost.sources.workspace import output_folder, temporary_stages

log = logging.getLogger(__name__)

REFRESHED_SOURCES = (
    *(source.name for source in fields(report.ReportSources)),
    *(
        "incidents",
        "incident_history",
        "problems",
        "customer_accounts",
        "sheet_rows",
        "api_responses",
    ),
)


@dataclass(frozen=True)
class Job:
    """A refresh and the tables that it publishes, its main one first.

    A job that ``follows_inputs`` knows what its tables were made from, and does nothing if that has not changed.
    """

    name: str
    run: Callable[[], object]
    tables: tuple[Table, ...]
    follows_inputs: bool = False


def build_refresh_chains(
    spark: SparkSession, source_dir: str, output_dir: str, run_date: date
) -> list[list[Job]]:
    """The jobs in chains. A job may read the tables of those before it in its chain, and of no other."""
    table = partial(output_table, spark, output_dir)
    mapping = table(dimensions.MAPPING_TABLE)
    latest_results = table(results.RESULT_TABLE)
    result_history = table(results.RESULT_HISTORY_TABLE)
    signatures: dict[date, str] = {}

    def job(
        refresh: Callable[..., DataFrame], *tables: Table, follows_inputs: bool = False
    ) -> Job:
        return Job(
            refresh.__name__,
            partial(refresh, spark, source_dir, output_dir, run_date),
            tables,
            follows_inputs,
        )

    def publish_results() -> None:
        responses = read_source(spark, source_dir, "api_responses")
        signatures.update(
            results.publish_results(responses, mapping.read(), output_dir, run_date)
        )

    def track_results() -> None:
        project_ids = dimensions.require_test_projects(mapping.read())
        responses = read_source(spark, source_dir, "api_responses")
        results.update_result_history(
            responses, project_ids, output_dir, latest_results, signatures
        )

    return [
        [
            job(dimensions.mapping_dimension_load, mapping, follows_inputs=True),
            Job(
                "test_result_fact_refresh",
                publish_results,
                (latest_results,),
                follows_inputs=True,
            ),
            Job(
                "test_result_history_upsert",
                track_results,
                (result_history,),
                follows_inputs=True,
            ),
        ],
        [
            job(
                dimensions.threshold_dimension_load,
                table(dimensions.THRESHOLD_TABLE),
                follows_inputs=True,
            )
        ],
        [
            job(
                account_export.account_pair_export,
                account_export.lookup_sheet_table(spark, output_dir),
            )
        ],
        [job(problems.problem_snapshot_refresh, table(problems.PROBLEM_TABLE))],
        [job(records.incident_snapshot_refresh, table(records.INCIDENT_TABLE))],
        [job(history.incident_history_upsert, table(history.HISTORY_TABLE))],
        [
            job(
                report.delivery_report_refresh,
                table(report.REPORT_TABLE),
                table(report.REPORT_HISTORY_TABLE),
            )
        ],
    ]


def run_unfinished(chain: list[Job], run_date: date) -> None:
    """Run a chain's jobs in order. Most are finished when all their tables were published for this date."""
    for job in chain:
        if not job.follows_inputs and all(
            table.version().run_id == run_date.isoformat() for table in job.tables
        ):
            log.info("%s is already done for %s", job.name, run_date)
        else:
            with temporary_stages(job.tables[0].spark):
                job.run()


def daily_refresh_run(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Run all refresh jobs for a date, and count the rows of each job's table by reading it back.

    All sources are checked before anything is written. The chains run side by side; if one fails, the
    others finish and the error is raised. Starting again does only what is left, which includes sheets and
    responses that have landed since.
    """
    read_sources(spark, source_dir, *REFRESHED_SOURCES)
    chains = build_refresh_chains(
        spark, source_dir, output_folder(spark, output_dir), run_date
    )
    run_concurrently(
        spark, *(partial(run_unfinished, chain, run_date) for chain in chains)
    )
    jobs = (job for chain in chains for job in chain)
    return union_all(
        *(
            job.tables[0]
            .read()
            .selectExpr(f"'{job.name}' AS job", "count(*) AS row_count")
            for job in jobs
        )
    )
