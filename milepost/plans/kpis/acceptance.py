"""User acceptance testing (UAT) KPIs: completion, pass rate and rework."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.naming import sums
from milepost.functions.numbers import percentage
from milepost.operators.joins import null_safe_join
from milepost.plans.kpis.inputs import KpiInputs
from milepost.plans.kpis.targets import Targets
from milepost.plans.testing.cases import EXECUTED_RESULTS


def sum_by_delivery_project(
    counts: DataFrame, mapping: DataFrame, *measures: str
) -> DataFrame:
    """Roll up counts from test projects to their mapped delivery projects."""
    project_pairs = (
        mapping.select("psa_project_id", "test_project_id").dropna().distinct()
    )
    joined = null_safe_join(project_pairs, counts, {"test_project_id": "project_id"})
    return joined.groupBy(F.col("psa_project_id").alias("project_id")).agg(
        *sums(*measures)
    )


def compute_test_progress(
    results: DataFrame, mapping: DataFrame, targets: Targets
) -> DataFrame:
    """Compute the completion and pass rates of each mapped project that has tests."""
    counts = results.groupBy("project_id").agg(
        F.count("*").alias("test_count"),
        F.count_if(F.col("execution_result").isin(*EXECUTED_RESULTS)).alias(
            "executed_count"
        ),
        F.expr("count_if(execution_result = 'Passed') AS passed_count"),
    )
    completion_pct = percentage("executed_count", "test_count")
    pass_pct = percentage("passed_count", "executed_count")
    return sum_by_delivery_project(
        counts, mapping, "test_count", "executed_count", "passed_count"
    ).withColumns(
        {
            "completion_pct": completion_pct,
            "pass_pct": pass_pct,
            "completion_met": completion_pct >= targets["uat_completion"],
            "pass_met": pass_pct >= targets["uat_pass_rate"],
        }
    )


def compute_rework(history: DataFrame, targets: Targets) -> DataFrame:
    """Count reworked (passed after failing) and regressed (failed after passing) tests per test project."""
    dated_results = history.filter("test_run_content_id IS NOT NULL").selectExpr(
        "*",
        "if(execution_result = 'Passed', load_date, NULL) AS passed_on",
        "if(execution_result = 'Failed', load_date, NULL) AS failed_on",
    )
    tests = dated_results.groupBy("test_run_content_id").agg(
        F.expr("max(struct(load_date, project_id)).project_id AS project_id"),
        F.expr("count(passed_on) + count(failed_on) > 0 AS executed"),
        F.expr("min(failed_on) < max(passed_on) AS reworked"),
        F.expr("min(passed_on) < max(failed_on) AS regressed"),
    )
    counts = tests.groupBy("project_id").agg(
        F.count("*").alias("test_count"),
        *(
            F.count_if(flag).alias(f"{flag}_count")
            for flag in ("executed", "reworked", "regressed")
        ),
    )
    rework_pct = percentage("reworked_count", "executed_count")
    return counts.withColumns(
        {
            "rework_pct": rework_pct,
            "within_threshold": rework_pct <= targets["uat_rework"],
        }
    )


def compute_delivery_rework(
    history: DataFrame, mapping: DataFrame, targets: Targets
) -> DataFrame:
    """Compute ``rework_pct`` per delivery project from the :func:`compute_rework` counts."""
    counts = sum_by_delivery_project(
        compute_rework(history, targets), mapping, "reworked_count", "executed_count"
    )
    return counts.select(
        "project_id", percentage("reworked_count", "executed_count").alias("rework_pct")
    )


def uat_test_progress(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Report whether each project meets its UAT completion and pass rate targets."""
    inputs = KpiInputs(spark, source_dir, published_dir)
    progress = compute_test_progress(
        *inputs.together(inputs.latest_results, inputs.mapping, inputs.targets)
    )
    return progress.join(inputs.projects(), "project_id", "left_semi")


def uat_test_rework(
    spark: SparkSession, source_dir: str, published_dir: str | None = None
) -> DataFrame:
    """Report test rework rates from the result history. The stored history is never modified."""
    inputs = KpiInputs(spark, source_dir, published_dir)
    return compute_rework(*inputs.together(inputs.result_history, inputs.targets))
