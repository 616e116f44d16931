"""Streaming jobs over API responses: fetch health metrics and incremental test results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import period_start
from milepost.operators import pagination
from milepost.operators.joins import null_safe_join, union_all
from milepost.operators.pagination import LIST_KEY
from milepost.plans.sheets.dimensions import get_mapped_test_projects, read_mapping
from milepost.plans.testing.api import (
    CONTENTS,
    RUNS,
    get_fetch_dates,
    select_endpoint_responses,
)
from milepost.plans.testing.availability import (
    FETCH_PROJECT_KEY,
    parse_check_attempts,
    get_available_projects,
)
from milepost.plans.testing.records import Records, build_item_schema
from milepost.plans.testing.results import RESULT_FIELDS, join_runs_and_contents
from milepost.session import json_parsing_settings
from milepost.sources.tables import Table, output_table
from milepost.sources.warehouse import stream_source
from milepost.sources.workspace import output_folder, stage
from milepost.streaming.runner import BATCH_BYTES, run_available_now, deduplicate_stream
from milepost.streaming.sinks import (
    ClusteredTable,
    Clustering,
    KeyedTable,
    merge_counts,
)

HEALTH_TABLE = "api_health"
LIVE_RESULTS_TABLE = "test_results_live"

HEALTH_PERIOD_MINUTES = 10


class LiveResults:
    """Test results maintained incrementally from the API responses received so far.

    A new response can invalidate earlier results: a retry can complete a list, and a failed page empties it. Each
    body is parsed once and stored as typed columns. A micro-batch then re-reads only the lists it updated, and
    rejoins only the runs affected by those lists or by new availability checks. Run contents make up most of the
    stored data, so they are clustered by run to let scans skip unaffected runs.
    """

    def __init__(
        self, spark: SparkSession, output_dir: str, project_ids: DataFrame
    ) -> None:
        parsed_dir = f"{output_dir}/{LIVE_RESULTS_TABLE}_parsed"
        self.project_ids = project_ids
        self.by_run = Clustering(f"if(endpoint = '{CONTENTS}', parent_id, NULL)")
        self.checks = Table(spark, f"{parsed_dir}/checks")
        self.attempts = ClusteredTable(spark, f"{parsed_dir}/attempts", self.by_run)
        self.items = KeyedTable(
            Table(spark, f"{parsed_dir}/items"), LIST_KEY, clustering=self.by_run
        )
        self.results = KeyedTable(
            output_table(spark, output_dir, LIVE_RESULTS_TABLE),
            ["test_run_id", "fetch_date"],
        )

    def apply(self, responses: DataFrame, batch_id: str) -> None:
        item_schema = build_item_schema([RUNS, CONTENTS], RESULT_FIELDS)
        with json_parsing_settings(responses.sparkSession):
            self.checks.replace_part(parse_check_attempts(responses), batch_id)
            parsed = pagination.parse_list_attempts(
                select_endpoint_responses(responses, RUNS, CONTENTS), item_schema
            )
            list_keys = self.attempts.put(parsed, batch_id).select(LIST_KEY).distinct()
        new_checks = self.checks.read(batch_id)

        # Fetches are independent, so files for fetch dates outside this batch can be skipped too.
        fetch_filter = F.col("fetch_date").isin(
            get_fetch_dates(union_all(new_checks, list_keys))
        )
        attempts = self.attempts.table.read(
            among=fetch_filter & self._with_run_lists(list_keys, "parent_id")
        )
        pages = pagination.stage_list_pages(
            null_safe_join(attempts, list_keys, LIST_KEY, "left_semi")
        )
        self.items.upsert(
            pagination.extract_list_items(pages), batch_id, replacing=list_keys
        )

        affected_runs = stage(_find_affected_runs(attempts, list_keys, new_checks))
        available_projects = get_available_projects(
            self.checks.read(among=fetch_filter), self.project_ids
        )
        records = Records(
            self.items.read(fetch_filter & self._with_run_lists(affected_runs, "id")),
            available_projects,
        )
        runs = stage(
            null_safe_join(
                records.runs(), affected_runs, ["fetch_date", "id"], "left_semi"
            )
        )
        results = join_runs_and_contents(runs, records.contents(runs))
        self.results.upsert(
            results,
            batch_id,
            replacing=affected_runs.withColumnRenamed("id", "test_run_id"),
        )

    def _with_run_lists(self, df: DataFrame, run_id_col: str) -> Column:
        """Build a bucket filter for the given runs' contents and all run lists, whose clustering key is null."""
        return self.by_run.near(
            df.select(F.explode(F.array(run_id_col, F.lit(None))).alias("run")), "run"
        )


def _find_affected_runs(
    attempts: DataFrame, list_keys: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return runs with updated contents, plus all runs ever listed for a project with an updated check or run list."""
    is_run_list = F.col("endpoint") == RUNS
    projects = (
        union_all(list_keys.filter(is_run_list), checks)
        .select(FETCH_PROJECT_KEY)
        .distinct()
    )
    run_lists = null_safe_join(
        attempts.filter(is_run_list), projects, FETCH_PROJECT_KEY, "left_semi"
    )
    return union_all(
        list_keys.filter(~is_run_list).selectExpr("fetch_date", "parent_id AS id"),
        run_lists.selectExpr("fetch_date", "explode(result.id) AS id"),
    ).distinct()


def stream_result_fact(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Build test results incrementally during each fetch. The final output matches the batch job's."""
    project_ids = stage(get_mapped_test_projects(read_mapping(spark, source_dir)))
    live = LiveResults(spark, output_folder(spark, output_dir), project_ids)
    run_available_now(
        stream_source(spark, source_dir, "api_responses", batch_bytes),
        live.results.table,
        live.apply,
    )
    return live.results.read()


def stream_api_health(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count timeouts, errors, throttled requests and retries per endpoint in ten-minute windows."""
    table = output_table(spark, output_dir, HEALTH_TABLE)
    keys = ["period_start", "endpoint"]
    responses = stream_source(spark, source_dir, "api_responses", batch_bytes)
    responses = responses.withColumn(
        "period_start", period_start("requested_at", HEALTH_PERIOD_MINUTES)
    )

    def update_counts(batch_df: DataFrame, batch_id: str) -> None:
        counts = batch_df.groupBy(keys).agg(
            F.expr("count(*) AS request_count"),
            F.expr("count_if(http_code IS NULL) AS no_response_count"),
            F.expr("count_if(http_code >= 400) AS http_error_count"),
            F.expr("count_if(http_code = 429) AS throttled_count"),
            F.expr("count_if(attempt > 1) AS retry_count"),
        )
        merge_counts(table, counts, keys, batch_id)

    run_available_now(
        deduplicate_stream(
            responses.select("response_id", *keys, "http_code", "attempt")
        ),
        table,
        update_counts,
    )
    return table.read()
