"""Analytical views over the incident history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import to_epoch_days, null_if_placeholder
from milepost.operators.history import (
    build_change_log,
    build_validity_intervals,
    get_latest_versions,
    version_window,
)
from milepost.operators.profile import filter_by_load_date
from milepost.operators.spans import compute_daily_running_totals
from milepost.periods import RUN_DATE, Period, completed_days
from milepost.plans.incidents.history import INCIDENT_HISTORY
from milepost.plans.incidents.records import INCIDENT_KEY
from milepost.sources.schemas import PRIORITIES
from milepost.sources.warehouse import read_source


def compute_month_end_counts(history_df: DataFrame, period: Period) -> DataFrame:
    """Count known, active and unresolved incidents by priority, using the data loaded as of each month end.

    Each version increments its priority's counts at ``valid_from`` and decrements them at ``valid_to``.
    """
    is_unresolved = null_if_placeholder("resolved_on_timestamp").isNull()
    versions_df = build_validity_intervals(history_df, INCIDENT_HISTORY).withColumn(
        "unresolved", is_unresolved
    )
    boundaries_df = versions_df.selectExpr(
        "*", "stack(2, valid_from, 1, valid_to, -1) AS (edge, known)"
    ).filter("edge IS NOT NULL")
    deltas_df = boundaries_df.select(
        "priority",
        to_epoch_days("edge").alias("day"),
        "known",
        F.expr("if(is_active, known, 0) AS active"),
        F.expr("if(unresolved, known, 0) AS unresolved"),
    )
    running_totals_df = compute_daily_running_totals(
        deltas_df, ["priority"], ["known", "active", "unresolved"], period
    )
    return running_totals_df.filter(
        "day = last_day(day) AND known_total > 0"
    ).selectExpr(
        "day AS month_end",
        "priority",
        "known_total AS known_count",
        "active_total AS active_count",
        "unresolved_total AS unresolved_count",
    )


def compute_reopen_rates(history_df: DataFrame) -> DataFrame:
    """Compute resolved, reopened and escalated incident counts and the reopen rate per company."""
    window_spec = version_window(INCIDENT_HISTORY)
    is_resolved = null_if_placeholder("resolved_on_timestamp").isNotNull()
    # Priorities sort lexicographically from most to least urgent.
    priority = F.when(F.col("priority").isin(*PRIORITIES), F.col("priority"))
    transitions_df = build_validity_intervals(history_df, INCIDENT_HISTORY).withColumns(
        {
            "resolved": is_resolved,
            "reopened": F.lag(is_resolved).over(window_spec) & ~is_resolved,
            "escalated": priority < F.lag(priority).over(window_spec),
        }
    )
    incident_stats_df = transitions_df.groupBy(INCIDENT_KEY).agg(
        F.expr("max_by(company, valid_from) AS company"),
        F.expr("bool_or(resolved) AS resolved"),
        F.expr("bool_or(escalated) AS escalated"),
        F.expr("count_if(reopened) AS reopenings"),
    )
    company_stats_df = incident_stats_df.groupBy("company").agg(
        F.expr("count(*) AS incident_count"),
        F.expr("count_if(resolved) AS resolved_count"),
        F.expr("count_if(reopenings > 0) AS reopened_count"),
        F.expr("count_if(escalated) AS escalated_count"),
        F.expr("sum(reopenings) AS reopenings"),
    )
    return company_stats_df.withColumn(
        "reopen_rate", F.try_divide("reopened_count", "resolved_count")
    )


def _read_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "incident_history")


def incident_latest_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest loaded version of each incident, even if its current flags are invalid."""
    return get_latest_versions(_read_history(spark, source_dir), INCIDENT_HISTORY)


def incident_history_loaded_on(
    spark: SparkSession, source_dir: str, day: date = completed_days(RUN_DATE).last
) -> DataFrame:
    """Return the history rows loaded on ``day``."""
    return filter_by_load_date(_read_history(spark, source_dir), "load_date", day)


def incident_history_intervals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Add a validity interval to each version for point-in-time joins."""
    return build_validity_intervals(_read_history(spark, source_dir), INCIDENT_HISTORY)


def incident_field_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each incident's field-level changes and their dates."""
    return build_change_log(_read_history(spark, source_dir), INCIDENT_HISTORY)


def incident_month_end_state(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reconstruct incident counts as of each past month end."""
    return compute_month_end_counts(
        _read_history(spark, source_dir), completed_days(run_date)
    )


def incident_reopen_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the incident reopen rate for each customer."""
    return compute_reopen_rates(_read_history(spark, source_dir))
