"""Build the test results table used by the dashboard, and its change history."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import run_concurrently
from milepost.operators import pagination
from milepost.operators.dated_history import DatedHistory, merge_history
from milepost.operators.history import HistorySpec
from milepost.operators.joins import union_all
from milepost.operators.profile import filter_by_load_date
from milepost.operators.stored_history import StoredHistory
from milepost.periods import RUN_DATE
from milepost.plans.sheets.dimensions import (
    read_mapping,
    require_test_projects,
    get_test_projects_with_signature,
)
from milepost.plans.testing.api import (
    CONTENTS,
    RUNS,
    compute_content_signature,
    fetch_signatures,
    parse_endpoint_pages,
)
from milepost.plans.testing.availability import FETCH_PROJECT_KEY, stage_availability
from milepost.plans.testing.records import Records, build_item_schema
from milepost.session import get_shuffle_partitions
from milepost.sources.tables import Table, output_table
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import output_folder, stage, stage_measured

log = logging.getLogger(__name__)

RESULT_TABLE = "test_results"
RESULT_HISTORY_TABLE = "test_result_history"
SKIPPED_PROJECTS_TABLE = "test_results_skipped_projects"

# Record columns needed to build a result, in addition to the IDs.
RESULT_FIELDS = (
    "custom_id",
    "name",
    "type",
    "test_suite_id",
    "test_suite_name",
    "result_text",
)

RESULT_KEY = "test_run_content_id"
RESULT_COLUMNS = {
    "project_id": "bigint",
    "custom_id": "bigint",
    "test_run_id": "bigint",
    "test_suite_name": "string",
    "type": "string",
    RESULT_KEY: "bigint",
    "test_suite_id": "bigint",
    "test_run_name": "string",
    "execution_result": "string",
}

RESULT_HISTORY = HistorySpec.of(RESULT_COLUMNS, RESULT_KEY, insert_keyless=True)


def join_runs_and_contents(runs: DataFrame, contents: DataFrame) -> DataFrame:
    """Join tests to their runs, returning one row per test and run in each fetch.

    Within a fetch, the run ID is the only join key, so a run listed by two projects has its tests under both.
    """
    tests = contents.withColumnRenamed("project_id", "listed_by")
    project_runs = runs.selectExpr(
        "fetch_date", "id AS testrun_id", "project_id", "custom_id"
    )
    keyed_matches = tests.join(project_runs, ["fetch_date", "testrun_id"])
    null_key_matches = _join_within_fetches(
        *(df.filter("testrun_id IS NULL") for df in (tests, project_runs))
    )
    return union_all(keyed_matches, null_key_matches).selectExpr(
        "fetch_date",
        "project_id",
        "custom_id",
        "testrun_id AS test_run_id",
        "test_suite_name",
        "type",
        "id AS test_run_content_id",
        "test_suite_id",
        "name AS test_run_name",
        "result_text AS execution_result",
    )


def extract_results(responses: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Extract the test results of every fetch in ``responses``."""
    records = Records.parse(
        responses, project_ids, RUNS, CONTENTS, columns=RESULT_FIELDS
    )
    return join_runs_and_contents(records.runs(), records.contents())


def build_result_history(results: DataFrame) -> DataFrame:
    """Build the history from scratch from the output of :func:`extract_results`, without persisting it."""
    return merge_history(
        results.withColumnRenamed("fetch_date", "load_date"), RESULT_HISTORY
    ).drop("closed_on")


def publish_results(
    responses: DataFrame, mapping: DataFrame, output_dir: str, run_date: date
) -> dict[date, str]:
    """Overwrite the result table with the latest fetch and record the skipped projects.

    If the latest fetch and the projects are unchanged, the existing rows are reused without parsing, regardless
    of the run date. Returns the signatures of all fetches for reuse by :func:`update_result_history`.
    """
    spark, (project_ids, projects_signature) = (
        responses.sparkSession,
        get_test_projects_with_signature(mapping),
    )
    signatures = fetch_signatures(responses, project_ids)
    latest_fetch = dict(sorted(signatures.items())[-1:])
    table = output_table(spark, output_dir, RESULT_TABLE)
    content_signature = compute_content_signature(
        responses.filter(F.col("fetch_date").isin(list(latest_fetch)))
    )
    inputs = {
        "projects": projects_signature,
        "content": content_signature,
        **{str(day): signature for day, signature in latest_fetch.items()},
    }
    if table.carry_over(run_date.isoformat(), inputs):
        return signatures

    projects, records = _read_fetch(responses, project_ids, list(latest_fetch))
    skipped_table = output_table(spark, output_dir, SKIPPED_PROJECTS_TABLE)
    if skipped_count := skipped_table.replace(projects.filter("status != 'found'")):
        log.warning(
            "%d test projects were skipped; they are listed in %s",
            skipped_count,
            skipped_table.path,
        )

    is_run = F.col("is_run")
    combined = union_all(
        records.runs().withColumn("is_run", F.lit(True)), records.contents()
    )
    combined, counts = stage_measured(
        combined, runs=F.count(is_run), tests=F.count_if(is_run.isNull())
    )
    results = join_runs_and_contents(
        combined.filter(is_run), combined.filter(is_run.isNull()).drop("custom_id")
    ).drop("fetch_date")
    written_count = table.replace(results, run_date.isoformat(), inputs=inputs)
    log.info(
        "%d test runs with %d tests gave %d results",
        counts["runs"],
        counts["tests"],
        written_count,
    )
    return signatures


def update_result_history(
    responses: DataFrame,
    project_ids: DataFrame,
    output_dir: str | None,
    result_table: Table | None = None,
    signatures: Mapping[date, str] | None = None,
) -> DataFrame:
    """Merge pending fetches into the result history and return it.

    If a merged fetch's responses or mapped projects have changed, it is reprocessed along with all later fetches,
    so the history always matches a full rebuild. Results already published in ``result_table`` are not parsed
    again, and ``signatures`` are computed only if not provided.
    """
    table = output_table(responses.sparkSession, output_dir, RESULT_HISTORY_TABLE)
    StoredHistory(table, RESULT_HISTORY).create(RESULT_COLUMNS)
    history = DatedHistory(table, RESULT_HISTORY)
    pending = history.pending(signatures or fetch_signatures(responses, project_ids))

    published_dates = [
        day
        for day in pending
        if result_table and result_table.version().inputs.get(str(day)) == pending[day]
    ]
    sources = [
        result_table.read().withColumn("fetch_date", F.lit(day))
        for day in published_dates
    ]
    if unparsed_dates := [day for day in pending if day not in published_dates]:
        sources.append(
            stage(
                extract_results(
                    responses.filter(F.col("fetch_date").isin(unparsed_dates)),
                    project_ids,
                )
            )
        )
    if sources:
        history.merge(
            union_all(*sources).withColumnRenamed("fetch_date", "load_date"), pending
        )
    return table.read()


def _join_within_fetches(tests: DataFrame, project_runs: DataFrame) -> DataFrame:
    """Cross join tests and runs with null run IDs within each fetch, salting the join to spread its high fan-out."""
    num_partitions = get_shuffle_partitions(tests.sparkSession)
    salted_tests = tests.withColumn(
        "salt", F.pmod(F.hash(*tests.columns), F.lit(num_partitions))
    ).repartitionById(num_partitions, "salt")
    replicated_runs = project_runs.drop("testrun_id").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    return salted_tests.join(replicated_runs, ["fetch_date", "salt"]).drop("salt")


def _read_fetch(
    responses: DataFrame, project_ids: DataFrame, dates: Sequence[date]
) -> tuple[DataFrame, Records]:
    """Return the availability of the mapped projects, and the runs and tests of those that were found."""
    responses, endpoints = responses.filter(F.col("fetch_date").isin(dates)), (
        RUNS,
        CONTENTS,
    )
    projects, items = run_concurrently(
        responses.sparkSession,
        lambda: stage_availability(responses, project_ids, dates),
        lambda: stage(
            pagination.extract_list_items(
                parse_endpoint_pages(
                    responses, build_item_schema(endpoints, RESULT_FIELDS), endpoints
                )
            )
        ),
    )
    return projects, Records(
        items, projects.filter("status = 'found'").select(FETCH_PROJECT_KEY)
    )


def result_fact_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish the test results of the latest fetch. Unreachable projects never fail the job."""
    responses = read_source(spark, source_dir, "api_responses")
    output_dir = output_folder(spark, output_dir)
    publish_results(responses, read_mapping(spark, source_dir), output_dir, run_date)
    return output_table(spark, output_dir, RESULT_TABLE).read()


def result_history_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the fetched results into the history, keeping every version of each test."""
    responses = read_source(spark, source_dir, "api_responses")
    return update_result_history(
        responses, require_test_projects(read_mapping(spark, source_dir)), output_dir
    )


def result_history_loaded_on(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    day: date = RUN_DATE,
) -> DataFrame:
    """Update the result history and return the tests that were new or changed in the fetch for ``day``."""
    return filter_by_load_date(
        result_history_upsert(spark, source_dir, output_dir), "load_date", day
    )
