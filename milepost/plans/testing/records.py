"""Parse API responses into typed records for test runs, run contents, test cases and case details."""

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import run_concurrently
from milepost.operators import pagination
from milepost.operators.joins import null_safe_join
from milepost.operators.pagination import ItemSchema
from milepost.plans.sheets.dimensions import get_mapped_test_projects, read_mapping
from milepost.plans.testing.api import (
    CASE_DETAIL,
    CASES,
    CONTENTS,
    RUNS,
    parse_endpoint_pages,
    select_endpoint_responses,
)
from milepost.plans.testing.availability import (
    FETCH_PROJECT_KEY,
    parse_check_attempts,
    get_available_projects,
)
from milepost.session import json_parsing_settings
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import stage

NOT_REQUESTED = "The detail was never requested"
NO_USABLE_RESPONSE = "No attempt returned a usable detail"

_IDS = {"id": "bigint", "custom_id": "bigint"}
_SUITE = {"test_suite_id": "bigint", "test_suite_name": "string"}
_AUDIT_FIELDS = {
    "type": "string",
    "created_by": "string",
    "created_by_user_id": "bigint",
    "archived": "boolean",
    "created_date": "string",
    "changed_date": "string",
}

# Column names and types for each endpoint, in output order. The API uses camelCase field names.
FIELDS = {
    RUNS: {**_IDS, **_AUDIT_FIELDS},
    CASES: {**_IDS, "name": "string", **_AUDIT_FIELDS, **_SUITE},
    CONTENTS: {
        "id": "bigint",
        "name": "string",
        "type": "string",
        **_SUITE,
        "executed_by": "string",
        "executed_by_user_id": "bigint",
        "execution_date": "string",
        "result": "bigint",
        "result_text": "string",
        "pre_conditions": "string",
        "test_case": "json",
        "links": "json",
    },
    CASE_DETAIL: {
        **_IDS,
        "name": "string",
        **_AUDIT_FIELDS,
        "pre_conditions": "string",
        "description": "string",
        "expected_result": "string",
        "test_steps": "json",
        **_SUITE,
        "priority": "string",
        "status": "string",
        "links": "json",
        "tags": "json",
    },
}


def get_endpoint_fields(
    endpoints: Collection[str], columns: Collection[str] | None = None
) -> Mapping[str, str]:
    """Return the field names and types for ``endpoints``. If ``columns`` is given, keep only those and ``id``."""
    fields = {
        name: data_type
        for endpoint in endpoints
        for name, data_type in FIELDS[endpoint].items()
    }
    return {
        name: data_type
        for name, data_type in fields.items()
        if columns is None or name in ("id", *columns)
    }


def build_item_schema(
    endpoints: Collection[str], columns: Collection[str] | None = None
) -> ItemSchema:
    return pagination.typed_item_schema(get_endpoint_fields(endpoints, columns))


class Records:
    """Typed records from parsed list ``items``, filtered to the available projects."""

    def __init__(self, items: DataFrame, available_projects: DataFrame) -> None:
        self.items = items
        self.found = available_projects

    @classmethod
    def parse(
        cls,
        responses: DataFrame,
        project_ids: DataFrame,
        *endpoints: str,
        columns: Collection[str] | None = None,
    ) -> "Records":
        """Parse the given list endpoints in one pass. Specify ``columns`` to avoid extracting unused fields."""

        def parse_items() -> DataFrame:
            items = pagination.extract_list_items(
                parse_endpoint_pages(
                    responses, build_item_schema(endpoints, columns), endpoints
                )
            )
            return stage(items) if len(endpoints) > 1 else items

        def stage_available_projects() -> DataFrame:
            with json_parsing_settings(responses.sparkSession):
                return stage(
                    get_available_projects(parse_check_attempts(responses), project_ids)
                )

        return cls(
            *run_concurrently(
                responses.sparkSession, parse_items, stage_available_projects
            )
        )

    def runs(self) -> DataFrame:
        return null_safe_join(
            self._listed(RUNS), self.found, FETCH_PROJECT_KEY, "left_semi"
        )

    def cases(self) -> DataFrame:
        return null_safe_join(
            self._listed(CASES), self.found, FETCH_PROJECT_KEY, "left_semi"
        )

    def contents(self, runs: DataFrame | None = None) -> DataFrame:
        """Return the tests in ``runs`` (all runs by default). Duplicate runs do not produce duplicate tests."""
        runs = self.runs() if runs is None else runs
        run_keys = runs.selectExpr(*FETCH_PROJECT_KEY, "id AS testrun_id")
        return null_safe_join(
            self._listed(CONTENTS, "parent_id AS testrun_id"),
            run_keys,
            run_keys.columns,
            "left_semi",
        )

    def _listed(self, endpoint: str, *parent_exprs: str) -> DataFrame:
        columns = [
            column for column in FIELDS[endpoint] if column in self.items.columns
        ]
        return self.items.filter(F.col("endpoint") == endpoint).selectExpr(
            *FETCH_PROJECT_KEY, *parent_exprs, *columns
        )


def join_case_details(
    cases: DataFrame, responses: DataFrame, columns: Collection[str] | None = None
) -> DataFrame:
    """Left join test cases to their details. Cases without details are kept with nulls and a ``fetch_error``."""
    detail_responses = select_endpoint_responses(
        responses.filter("page = 1"), CASE_DETAIL
    )
    with json_parsing_settings(responses.sparkSession):
        call_results = stage(
            pagination.get_first_successful_results(
                pagination.parse_object_attempts(
                    detail_responses, get_endpoint_fields([CASE_DETAIL], columns)
                )
            )
        )
    case_keys = cases.selectExpr(*FETCH_PROJECT_KEY, "id AS testcase_id")
    details = null_safe_join(
        case_keys,
        call_results.withColumnRenamed("parent_id", "testcase_id"),
        case_keys.columns,
        "left",
    )
    error_expr = f"CASE WHEN endpoint IS NULL THEN '{NOT_REQUESTED}' WHEN result IS NULL THEN '{NO_USABLE_RESPONSE}' END"
    status_exprs = ("result IS NULL AS fetch_failed", f"{error_expr} AS fetch_error")
    return details.selectExpr(*case_keys.columns, "result.*", *status_exprs).drop(
        "id_json"
    )


def read_fetches(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw API responses and the mapped test project IDs."""
    return read_source(spark, source_dir, "api_responses"), get_mapped_test_projects(
        read_mapping(spark, source_dir)
    )


def run_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the test runs of the available projects for every fetch."""
    return Records.parse(*read_fetches(spark, source_dir), RUNS).runs()


def content_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the tests in each run, with their results, for every fetch."""
    return Records.parse(*read_fetches(spark, source_dir), RUNS, CONTENTS).contents()


def case_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the test cases of the available projects for every fetch."""
    return Records.parse(*read_fetches(spark, source_dir), CASES).cases()


def case_detail_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the detail record or fetch error for every listed test case."""
    responses, project_ids = read_fetches(spark, source_dir)
    return join_case_details(
        Records.parse(responses, project_ids, CASES, columns=()).cases(), responses
    )
