"""Publish and summarise fetched records, and identify the API calls needed to complete a fetch."""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import run_concurrently
from milepost.operators import pagination
from milepost.operators.joins import null_safe_join, union_all
from milepost.plans.testing.api import (
    CASE_DETAIL,
    CASES,
    CONTENTS,
    LIST_ENDPOINTS,
    PROJECT,
    RUNS,
    get_fetch_dates,
    parse_endpoint_pages,
)
from milepost.plans.testing.availability import FETCH_PROJECT_KEY, stage_availability
from milepost.plans.testing.records import (
    NOT_REQUESTED,
    Records,
    join_case_details,
    build_item_schema,
    read_fetches,
)
from milepost.sources.tables import output_table
from milepost.sources.workspace import output_folder, stage

UNAVAILABLE_PROJECTS_TABLE = "test_projects_unavailable"

# Maps each row count column in the summary to its record table.
RECORD_TABLES = {
    "run_rows": "test_runs",
    "content_rows": "test_run_contents",
    "case_rows": "test_cases",
    "detail_rows": "test_case_details",
}


class Fetches:
    """API responses from all endpoints for the given ``fetch_dates``. Each endpoint is parsed at most once."""

    def __init__(
        self,
        responses: DataFrame,
        project_ids: DataFrame,
        fetch_dates: Sequence[date],
        columns: Sequence[str] | None = None,
    ) -> None:
        self.responses = responses.filter(F.col("fetch_date").isin(list(fetch_dates)))
        self.columns = columns
        self.projects, self.pages = run_concurrently(
            responses.sparkSession,
            lambda: stage_availability(self.responses, project_ids, fetch_dates),
            lambda: parse_endpoint_pages(
                self.responses, build_item_schema(LIST_ENDPOINTS, columns)
            ),
        )
        available_projects = self.projects.filter("status = 'found'").select(
            FETCH_PROJECT_KEY
        )
        self.records = Records(
            stage(pagination.extract_list_items(self.pages)), available_projects
        )

    def details(self) -> DataFrame:
        return join_case_details(self.records.cases(), self.responses, self.columns)


def publish_records(fetches: Fetches, output_dir: str) -> DataFrame:
    """Publish the four record tables and the unavailable projects, and return summary counts per fetch."""
    spark = fetches.responses.sparkSession
    records = fetches.records
    outputs = {
        UNAVAILABLE_PROJECTS_TABLE: fetches.projects.filter("status != 'found'"),
        RECORD_TABLES["run_rows"]: records.runs(),
        RECORD_TABLES["content_rows"]: records.contents(),
        RECORD_TABLES["case_rows"]: records.cases(),
        RECORD_TABLES["detail_rows"]: fetches.details(),
    }
    get_table = partial(output_table, spark, output_dir)
    run_concurrently(
        spark, *(partial(get_table(name).replace, df) for name, df in outputs.items())
    )

    summary_inputs = [
        fetches.responses.select("fetch_date"),
        fetches.projects.selectExpr("fetch_date", "status AS kind"),
        *(
            get_table(name).read().withColumn("kind", F.lit(kind))
            for kind, name in RECORD_TABLES.items()
        ),
    ]
    return (
        union_all(*summary_inputs)
        .groupBy("fetch_date")
        .agg(
            F.expr("count_if(kind = 'found') AS found_projects"),
            F.expr("count_if(kind = 'missing') AS missing_projects"),
            F.expr("count_if(kind = 'error') AS errored_projects"),
            *(F.expr(f"count_if(kind = '{kind}') AS {kind}") for kind in RECORD_TABLES),
            F.expr("count_if(fetch_failed) AS detail_errors"),
        )
    )


def find_pending_calls(fetches: Fetches) -> DataFrame:
    """Return the API calls that need a retry ("failed") or were never made ("missing")."""
    attempted_checks = fetches.responses.filter(
        F.col("endpoint") == PROJECT
    ).selectExpr(*FETCH_PROJECT_KEY, "'failed' AS cause")
    pending_checks = fetches.projects.filter("status = 'error'").join(
        attempted_checks.distinct(), FETCH_PROJECT_KEY, "left"
    )
    pending_checks = pending_checks.selectExpr(
        *FETCH_PROJECT_KEY, f"'{PROJECT}' AS endpoint", "cause"
    )

    runs = fetches.records.runs().filter("id IS NOT NULL")
    expected_lists = union_all(
        fetches.records.found.selectExpr(
            "*", f"explode(array('{RUNS}', '{CASES}')) AS endpoint"
        ),
        runs.selectExpr(
            *FETCH_PROJECT_KEY, f"'{CONTENTS}' AS endpoint", "id AS parent_id"
        ),
    )
    stop_pages = pagination.find_stop_pages(fetches.pages).withColumnsRenamed(
        {"stop_page": "page", "stop_reason": "cause"}
    )
    pending_lists = null_safe_join(
        expected_lists, stop_pages, pagination.LIST_KEY, "left"
    ).filter("cause IS NULL OR cause IN ('failed', 'missing')")

    pending_details = (
        fetches.details()
        .filter("fetch_failed AND testcase_id IS NOT NULL")
        .selectExpr(
            *FETCH_PROJECT_KEY,
            f"'{CASE_DETAIL}' AS endpoint",
            "testcase_id AS parent_id",
            f"if(fetch_error = '{NOT_REQUESTED}', 'missing', 'failed') AS cause",
        )
    )
    pending_calls = union_all(pending_checks, pending_lists, pending_details).fillna(
        {"page": 1, "cause": "missing"}
    )
    return pending_calls.select(*pagination.CALL_KEY, "cause").distinct()


def fetch_summary(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all fetches into the record tables and summarise the completeness of each fetch."""
    responses, project_ids = read_fetches(spark, source_dir)
    return publish_records(
        Fetches(responses, project_ids, get_fetch_dates(responses)),
        output_folder(spark, output_dir),
    )


def fetch_resume_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the API calls needed to complete the latest fetch without a full rerun."""
    responses, project_ids = read_fetches(spark, source_dir)
    return find_pending_calls(
        Fetches(responses, project_ids, get_fetch_dates(responses)[-1:], columns=())
    ).drop("fetch_date")
