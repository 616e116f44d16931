"""Watch lists of reported projects that are high-value or have an at-risk UAT schedule."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.running import RunningTotals
from milepost.periods import RUN_DATE
from milepost.plans.kpis.inputs import KpiInputs
from milepost.plans.kpis.targets import Targets

UAT_OUTSTANDING = "project_is_active AND uat_status = 'Not Started'"


def rank_by_value(report: DataFrame, targets: Targets) -> DataFrame:
    """Rank high-value projects within each region and add a running total of net value."""
    high_value = report.filter(
        F.col("net_value") >= targets["high_value_projects_dasb"]
    )
    running_totals = RunningTotals(
        keys=["project_region"],
        order=[F.desc("net_value"), "project_id"],
        sums={"value_rank": "1", "cumulative_value": "net_value"},
    )
    projects = high_value.select(
        "project_id", "project_region", "net_value", "project_status", "gld_status"
    )
    ranked = running_totals.over_any_groups(projects)
    return ranked.withColumn(
        "cumulative_value", F.col("cumulative_value").cast("decimal(20,0)")
    )


def find_tight_uat_schedules(
    report: DataFrame, targets: Targets, run_date: date
) -> DataFrame:
    """Return active projects whose UAT has not started and is scheduled too close to go-live."""
    min_days = targets["uat_at_risk"].cast("bigint")
    return report.filter(
        F.expr(UAT_OUTSTANDING) & (F.col("uat_risk") < min_days)
    ).select(
        "project_id",
        "project_region",
        "net_value",
        "uat_risk",
        (min_days - F.col("uat_risk")).alias("shortfall_days"),
        F.datediff("project_gld_planned_date", F.lit(run_date)).alias(
            "days_to_go_live"
        ),
    )


def high_value_projects(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """List the high-value projects that drive each region's revenue."""
    inputs = KpiInputs(spark, source_dir, published_dir, run_date)
    return rank_by_value(*inputs.together(inputs.report, inputs.targets))


def uat_at_risk_projects(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """List projects where a failed acceptance test would leave no time for fixes before go-live."""
    inputs = KpiInputs(spark, source_dir, published_dir, run_date)
    return find_tight_uat_schedules(
        *inputs.together(inputs.report, inputs.targets), run_date
    )
