"""Test-management API endpoints, response parsing, and reports on call outcomes and pagination."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions import json_values as json
from milepost.functions.change import row_set_checksum
from milepost.operators import pagination
from milepost.operators.pagination import ItemSchema
from milepost.session import json_parsing_settings
from milepost.sources.warehouse import read_source, ensure_min_partitions

PROJECT = "project"
RUNS = "testruns"
CONTENTS = "contents"
CASES = "testcases"
CASE_DETAIL = "testcase_detail"

LIST_ENDPOINTS = (RUNS, CONTENTS, CASES)


def select_endpoint_responses(responses: DataFrame, *endpoints: str) -> DataFrame:
    """Filter responses to the given endpoints, ensuring enough partitions to parse them in parallel."""
    return ensure_min_partitions(responses.filter(F.col("endpoint").isin(*endpoints)))


def parse_endpoint_pages(
    responses: DataFrame,
    item_schema: ItemSchema,
    endpoints: tuple[str, ...] = LIST_ENDPOINTS,
) -> DataFrame:
    with json_parsing_settings(responses.sparkSession):
        return pagination.stage_list_pages(
            pagination.parse_list_attempts(
                select_endpoint_responses(responses, *endpoints), item_schema
            )
        )


def get_fetch_dates(responses: DataFrame) -> list[date]:
    """Return the distinct fetch dates in ascending order. There is at most one fetch per day."""
    return sorted(
        row.fetch_date for row in responses.select("fetch_date").distinct().collect()
    )


def fetch_signatures(responses: DataFrame, project_ids: DataFrame) -> dict[date, str]:
    """Return a checksum per fetch that changes when a response arrives late or a fetched project is mapped or unmapped."""
    flagged_responses = responses.join(
        project_ids.withColumn("is_mapped", F.lit(True)), "project_id", "left"
    )
    return dict(
        flagged_responses.groupBy("fetch_date")
        .agg(row_set_checksum("response_id", where="is_mapped"))
        .collect()
    )


def compute_content_signature(responses: DataFrame) -> str:
    """Compute a checksum over all columns, detecting changes even if a response is re-ingested with the same ID."""
    return responses.agg(
        row_set_checksum(
            *(f"{column}, {column} IS NULL" for column in responses.columns)
        )
    ).first()[0]


def filter_latest_fetch(responses: DataFrame) -> DataFrame:
    """Return the responses from the latest fetch. Filtering on a literal date lets Spark skip older files."""
    latest_date = responses.agg(F.max("fetch_date")).first()[0]
    return responses.filter(F.col("fetch_date") == F.lit(latest_date))


def profile_field_types(responses: DataFrame) -> DataFrame:
    """Count items by fetch, endpoint, field and JSON type, with the date each field and type was first seen.

    Items are pre-aggregated by schema. There are few distinct schemas, so few rows need to be exploded.
    """

    def build_field_types_expr(item: str) -> str:
        map_expr = f"try_cast({item} AS MAP<STRING, VARIANT>)"
        return f"to_json(transform_values({map_expr}, (field, member) -> {json.json_type('member')}))"

    items = pagination.extract_list_items(
        parse_endpoint_pages(
            responses, pagination.variant_item_schema(outline=build_field_types_expr)
        )
    )
    schema_counts = items.groupBy("fetch_date", "endpoint", "outline").count()
    fields = schema_counts.selectExpr(
        "*", "explode(from_json(outline, 'MAP<STRING, STRING>')) AS (field, json_type)"
    )
    field_type_key = ["endpoint", "field", "json_type"]
    field_counts = fields.groupBy("fetch_date", *field_type_key).agg(
        F.sum("count").alias("item_count")
    )
    return field_counts.withColumn(
        "first_seen", F.min("fetch_date").over(Window.partitionBy(*field_type_key))
    )


def _read_responses(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "api_responses")


def api_call_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which attempt of each call succeeded, if any. Excludes project checks, which are never retried."""
    return pagination.summarise_call_outcomes(
        ensure_min_partitions(
            _read_responses(spark, source_dir).filter(F.col("endpoint") != PROJECT)
        )
    )


def api_list_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report where and why pagination stopped for each list."""
    return pagination.get_list_status(
        parse_endpoint_pages(
            _read_responses(spark, source_dir), pagination.typed_item_schema({})
        )
    )


def api_list_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all list items as JSON strings, exposing fields that the record tables omit."""
    item_schema = pagination.variant_item_schema(item=lambda item: f"to_json({item})")
    return pagination.extract_list_items(
        parse_endpoint_pages(_read_responses(spark, source_dir), item_schema)
    )


def api_schema_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Detect API schema drift (new fields or changed types) before it causes nulls in the records."""
    return profile_field_types(_read_responses(spark, source_dir))
