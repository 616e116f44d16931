"""Determine the availability of mapped test projects in each fetch."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions import json_values as json
from milepost.plans.sheets.dimensions import get_mapped_test_projects, read_mapping
from milepost.plans.testing.api import PROJECT, get_fetch_dates
from milepost.session import json_parsing_settings
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import stage

FETCH_PROJECT_KEY = ["fetch_date", "project_id"]

# Failure reasons for unavailable projects. Those with a trailing space are prefixes for further detail.
REFUSED = "API returned isSuccess=false: "
INVALID_JSON = "Invalid JSON"
NOT_FOUND = "Project not found (404)"
UNAUTHORISED = "No access or project does not exist (401): "
FORBIDDEN = "Access denied (403) — PAT lacks permission for this project"
UNEXPECTED = "Unexpected HTTP "
NOT_CHECKED = "Not checked"

QUOTED_BODY_LENGTH = 200


def parse_check_attempts(responses: DataFrame) -> DataFrame:
    """Parse each project check response into a ``found`` flag and a failure ``reason``.

    Unlike list pages, project checks treat a missing ``isSuccess`` field as success.
    """
    checks = responses.filter(F.col("endpoint") == PROJECT).selectExpr(
        "*", f"{json.parse('body')} AS document"
    )
    checks = checks.selectExpr(
        "*",
        f"{json.is_object_document('body', 'document')} AS is_object",
        f"coalesce({json.is_truthy(json.at('document', 'isSuccess'))}, true) AS approved",
        f"{json.as_string(json.at('document', 'message'))} AS message",
        f"{json.as_string(json.at('document', 'exception.message'))} AS exception",
    )
    reason_expr = f"""CASE
        WHEN http_code IS NULL THEN error
        WHEN http_code = 200 AND NOT is_object THEN '{INVALID_JSON}'
        WHEN http_code = 200 THEN if(approved, NULL, '{REFUSED}' || coalesce(message, 'unknown'))
        WHEN http_code = 401
            THEN '{UNAUTHORISED}' || coalesce(if(is_object, exception, NULL), left(body, {QUOTED_BODY_LENGTH}), '')
        WHEN http_code = 403 THEN '{FORBIDDEN}'
        WHEN http_code = 404 THEN '{NOT_FOUND}'
        ELSE '{UNEXPECTED}' || http_code END"""
    found_expr = "http_code <=> 200 AND is_object AND approved"
    return checks.selectExpr(
        *FETCH_PROJECT_KEY,
        "attempt",
        "response_id",
        f"{found_expr} AS found",
        f"{reason_expr} AS reason",
    )


def get_first_checks(attempts: DataFrame) -> DataFrame:
    """Return the result of the first check attempt for each fetch and project."""
    first_result = F.expr(
        "min_by(struct(found, reason), struct(attempt, response_id)) AS verdict"
    )
    return (
        attempts.groupBy(FETCH_PROJECT_KEY)
        .agg(first_result)
        .select(*FETCH_PROJECT_KEY, "verdict.*")
    )


def get_available_projects(attempts: DataFrame, project_ids: DataFrame) -> DataFrame:
    """Return the mapped projects whose first check succeeded in each fetch. Only their lists may be used."""
    return (
        get_first_checks(attempts)
        .filter("found")
        .join(project_ids, "project_id", "left_semi")
        .select(FETCH_PROJECT_KEY)
    )


def classify_availability(
    attempts: DataFrame, project_ids: DataFrame, fetch_dates: Sequence[date]
) -> DataFrame:
    """Classify each mapped project in each fetch as "found", "missing" (does not exist) or "error"."""
    expected_checks = project_ids.withColumn(
        "fetch_date", F.explode(F.lit(list(fetch_dates)).cast("array<date>"))
    )
    check_results = expected_checks.join(
        get_first_checks(attempts), FETCH_PROJECT_KEY, "left"
    )
    status_expr = "CASE WHEN found THEN 'found' WHEN reason RLIKE '(?i)404|not found' THEN 'missing' ELSE 'error' END"
    reason_expr = f"if(found IS NULL, '{NOT_CHECKED}', reason)"
    return check_results.selectExpr(
        *FETCH_PROJECT_KEY, f"{status_expr} AS status", f"{reason_expr} AS reason"
    )


def stage_availability(
    responses: DataFrame, project_ids: DataFrame, fetch_dates: Sequence[date]
) -> DataFrame:
    """Stage the result of :func:`classify_availability` so that the checks are parsed only once."""
    with json_parsing_settings(responses.sparkSession):
        return stage(
            classify_availability(
                parse_check_attempts(responses), project_ids, fetch_dates
            )
        )


def project_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report availability and failure reasons, distinguishing invalid mapped IDs from unreachable projects."""
    responses = read_source(spark, source_dir, "api_responses")
    project_ids = get_mapped_test_projects(read_mapping(spark, source_dir))
    return stage_availability(responses, project_ids, get_fetch_dates(responses))
