"""Service desk backlog and resolution time metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import to_epoch_days
from milepost.operators.running import exact_percentiles
from milepost.operators.spans import compute_daily_running_totals
from milepost.periods import RUN_DATE, Period, completed_days
from milepost.plans.incidents.records import read_clean_records, with_resolution_hours

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def compute_daily_backlog(clean_df: DataFrame, period: Period) -> DataFrame:
    """Count opened, resolved and still-open incidents per day and priority.

    Incidents resolved before they were opened, or deactivated without a resolution, are excluded
    because they would permanently distort the backlog.
    """
    valid_df = clean_df.filter(
        """opened_on_timestamp IS NOT NULL
           AND if(resolved_on_timestamp IS NULL, is_active, resolved_on_timestamp >= opened_on_timestamp)"""
    )
    events_expr = "stack(2, opened_on_timestamp, 1, 0, resolved_on_timestamp, 0, 1) AS (moment, opened, resolved)"
    deltas_df = (
        valid_df.selectExpr("priority", events_expr)
        .filter("moment IS NOT NULL")
        .withColumn("day", to_epoch_days("moment"))
    )
    return compute_daily_running_totals(
        deltas_df, ["priority"], ["opened", "resolved"], period
    ).selectExpr(
        "day",
        "priority",
        "opened AS opened_count",
        "resolved AS resolved_count",
        "opened_total - resolved_total AS backlog",
    )


def summarise_resolution_times(clean_df: DataFrame) -> DataFrame:
    """Compute the exact mean, median and 90th percentile of resolution hours per opening month and priority."""
    durations_df = _get_resolution_durations(clean_df).withColumn(
        "opened_month", F.expr("trunc(date(opened_on_timestamp), 'month')")
    )
    summary_df = exact_percentiles(
        durations_df,
        ["opened_month", "priority"],
        "hours",
        {"median_hours": 50, "p90_hours": 90},
    )
    return summary_df.withColumnsRenamed(
        {"count": "incident_count", "mean": "mean_hours"}
    )


def estimate_resolution_quantiles(clean_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles of resolution hours per company, plus an overall row with a null company."""
    quantiles_df = (
        _get_resolution_durations(clean_df)
        .filter("company IS NOT NULL")
        .rollup("company")
        .agg(
            F.count("*").alias("incident_count"),
            F.percentile_approx("hours", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "hours"
            ),
        )
    )
    return quantiles_df.filter("incident_count > 0").selectExpr(
        "company",
        "incident_count",
        "hours[0] AS p50_hours",
        "hours[1] AS p90_hours",
        "hours[2] AS p99_hours",
    )


def _get_resolution_durations(clean_df: DataFrame) -> DataFrame:
    return with_resolution_hours(clean_df).filter("hours IS NOT NULL")


def incident_backlog_daily(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report the daily incident backlog by priority."""
    return compute_daily_backlog(
        read_clean_records(spark, source_dir), completed_days(run_date)
    )


def incident_resolution_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report exact resolution time statistics, as required by SLAs."""
    return summarise_resolution_times(read_clean_records(spark, source_dir))


def approx_resolution_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each customer's resolution time percentiles without sorting the incidents."""
    return estimate_resolution_quantiles(read_clean_records(spark, source_dir))
