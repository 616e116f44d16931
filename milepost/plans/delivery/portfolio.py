"""Project portfolio aggregates by geography, month and manager."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import PLACEHOLDER_DATES
from milepost.functions.naming import sums
from milepost.periods import RUN_DATE
from milepost.plans.delivery.report import build_current_report
from milepost.plans.delivery.value import VALUE_SOURCES, with_net_value
from milepost.sources.schemas import MILESTONES
from milepost.sources.warehouse import read_source, read_sources


def build_value_rollup(report: DataFrame) -> DataFrame:
    """Roll up totals by region, country and domain. ``level`` distinguishes subtotal nulls from nulls in the data."""
    keys = ["project_region", "project_country", "domain"]
    totals = report.rollup(*keys).agg(
        F.expr(f"{len(keys)} - bit_count(grouping_id()) AS level"),
        F.expr("count(*) AS project_count"),
        F.expr("sum(net_value) AS net_value"),
        F.expr("sum(project_planned_hours) AS planned_hours"),
        F.expr("count_if(gld_status = 'Delayed') AS delayed_go_lives"),
        F.expr("count_if(is_in_hypercare = 'Yes') AS in_hypercare"),
    )
    return totals.selectExpr("level", "* EXCEPT (level)")


def compute_region_totals(valued_projects: DataFrame, regions: DataFrame) -> DataFrame:
    """Return totals for each node of the region hierarchy, pre-aggregating by region before exploding to ancestors."""
    by_region = valued_projects.groupBy("region_id").agg(
        F.expr("count(*) AS project_count"),
        F.expr("count_if(is_active) AS active_count"),
        *sums("net_value"),
    )
    ancestor_id = F.explode(F.array_distinct(F.split("region_id_chain", ",")))
    totals = (
        by_region.join(regions, "region_id")
        .withColumn("region_id", ancestor_id)
        .groupBy("region_id")
        .agg(
            *sums("project_count", "active_count"),
            F.expr("CAST(sum(net_value) AS DECIMAL(20, 0)) AS net_value"),
        )
    )
    nodes = regions.select("region_id", "region_name").join(totals, "region_id", "left")
    return nodes.fillna(0, ["project_count", "active_count"])


def compute_milestone_trend(projects: DataFrame, run_date: date) -> DataFrame:
    """Return completion, on-time and slippage metrics per milestone and planned month."""
    stack_args = ", ".join(
        f"'{name}', date(planned_{name}_date), date(latest_{name}_date), date(actual_{name}_date)"
        for name in MILESTONES
    )
    milestones = projects.selectExpr(
        f"stack({len(MILESTONES)}, {stack_args}) AS (milestone, planned, latest, actual)"
    )
    milestones = milestones.filter("planned IS NOT NULL").withColumns(
        {
            "done": (F.col("actual") <= run_date).eqNullSafe(True),
            "due": F.col("planned") < run_date,
        }
    )
    return milestones.groupBy(
        "milestone", F.trunc("planned", "month").alias("planned_month")
    ).agg(
        F.expr("count(*) AS planned_count"),
        F.expr("count_if(done) AS done_count"),
        F.expr("count_if(done AND actual <= planned) AS on_time_count"),
        F.expr("count_if(due AND NOT done) AS overdue_count"),
        F.expr("avg(datediff(actual, planned)) FILTER (WHERE done) AS mean_slip_days"),
        F.expr(
            "avg(datediff(latest, planned)) FILTER (WHERE NOT done) AS mean_forecast_slip_days"
        ),
    )


def compute_manager_workload(projects: DataFrame) -> DataFrame:
    """Return project counts and planned hours per manager and month, prorating each project's hours by day."""
    spans = projects.selectExpr(
        "project_manager_name",
        "date(start_date) AS first_day",
        "date(end_date) AS final_day",
        "if(abs(planned_hours) < double('inf'), planned_hours, 0) AS hours",
    )
    spans = spans.filter("project_manager_name IS NOT NULL AND first_day <= final_day")
    spans = spans.filter(
        ~F.col("first_day").isin(*PLACEHOLDER_DATES)
        & ~F.col("final_day").isin(*PLACEHOLDER_DATES)
    )
    months = spans.selectExpr(
        "*",
        "explode(sequence(trunc(first_day, 'month'), final_day, INTERVAL 1 MONTH)) AS month",
    )
    overlap_days = (
        "datediff(least(final_day, last_day(month)), greatest(first_day, month)) + 1"
    )
    return months.groupBy("project_manager_name", "month").agg(
        F.expr("count(*) AS project_count"),
        F.expr(
            f"sum(hours * ({overlap_days}) / (datediff(final_day, first_day) + 1)) AS planned_hours"
        ),
    )


def portfolio_value_rollup(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate the delivery report at every level of the dashboard's drill-down."""
    return build_value_rollup(build_current_report(spark, source_dir, run_date))


def region_chain_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up project counts and net value through the sales region hierarchy."""
    valued_projects = with_net_value(*read_sources(spark, source_dir, *VALUE_SOURCES))
    return compute_region_totals(
        valued_projects, read_source(spark, source_dir, "org_regions")
    )


def milestone_monthly_trend(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the monthly trend in milestone completion and slippage."""
    return compute_milestone_trend(read_source(spark, source_dir, "projects"), run_date)


def manager_monthly_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each project manager's planned workload by month."""
    return compute_manager_workload(read_source(spark, source_dir, "projects"))
