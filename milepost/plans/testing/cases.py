"""Test case steps, coverage and bug impact, based on the latest fetch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions import json_values as json
from milepost.plans.testing.api import CASES, CONTENTS, RUNS, filter_latest_fetch
from milepost.plans.testing.records import Records, join_case_details, read_fetches

EXECUTED_RESULTS = ("Passed", "Failed")
OPEN_RESULTS = ("Failed", "Blocked")


def explode_steps(details: DataFrame) -> DataFrame:
    """Explode each test case detail record into one numbered row per step."""
    step_fields = {"action": "string", "expected": "string"}
    steps = details.selectExpr(
        "*",
        f"posexplode({json.parse_object_array('test_steps', step_fields)}) AS (index, step)",
    )
    return steps.selectExpr(
        "project_id",
        "testcase_id",
        "index + 1 AS step_no",
        *json.typed_fields("step", step_fields),
    )


def compute_case_coverage(cases: DataFrame, contents: DataFrame) -> DataFrame:
    """Compute the run, test and execution counts and the latest result for each test case."""
    case_id_expr = json.as_bigint("try_variant_get(parse_json(test_case), '$.id')")
    tests = contents.withColumns(
        {
            "testcase_id": F.expr(case_id_expr),
            "executed": F.col("result_text").isin(*EXECUTED_RESULTS),
        }
    )
    case_stats = tests.groupBy("project_id", "testcase_id").agg(
        F.expr("count(DISTINCT testrun_id) AS run_count"),
        F.expr("count(*) AS test_count"),
        F.expr("count_if(executed) AS executed_count"),
        F.expr(
            "max(if(executed, struct(execution_date, id, result_text), NULL)).result_text AS last_result"
        ),
    )
    case_keys = (
        cases.filter("id IS NOT NULL")
        .selectExpr("project_id", "id AS testcase_id")
        .distinct()
    )
    return case_keys.join(case_stats, case_keys.columns, "left").fillna(
        0, ["run_count", "test_count", "executed_count"]
    )


def compute_bug_impact(contents: DataFrame) -> DataFrame:
    """Count linked tests, failed or blocked tests, and distinct runs for each project and bug."""
    links_expr = json.parse_object_array("links", {"type": "string", "id": "bigint"})
    bug_ids_expr = f"transform({links_expr}, link -> if({json.as_string('link.type')} = 'bug', {json.as_bigint('link.id')}, NULL))"
    bug_links = contents.selectExpr(
        "*", f"explode(array_distinct({bug_ids_expr})) AS bug_id"
    ).filter("bug_id IS NOT NULL")
    return bug_links.groupBy("project_id", "bug_id").agg(
        F.count("*").alias("linked_tests"),
        F.count_if(F.col("result_text").isin(*OPEN_RESULTS)).alias("open_tests"),
        F.count_distinct("testrun_id").alias("run_count"),
    )


def _read_latest(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    responses, project_ids = read_fetches(spark, source_dir)
    return filter_latest_fetch(responses), project_ids


def case_steps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flatten test case steps so that they can be searched and counted."""
    responses, project_ids = _read_latest(spark, source_dir)
    cases = (
        Records.parse(responses, project_ids, CASES, columns=())
        .cases()
        .filter("id IS NOT NULL")
        .distinct()
    )
    return explode_steps(join_case_details(cases, responses, columns=["test_steps"]))


def case_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report test case coverage, including cases that were never planned or never executed."""
    columns = ["test_case", "execution_date", "result_text"]
    records = Records.parse(
        *_read_latest(spark, source_dir), RUNS, CONTENTS, CASES, columns=columns
    )
    return compute_case_coverage(records.cases(), records.contents())


def link_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how many tests each bug affects."""
    records = Records.parse(
        *_read_latest(spark, source_dir),
        RUNS,
        CONTENTS,
        columns=["links", "result_text"],
    )
    return compute_bug_impact(records.contents())
