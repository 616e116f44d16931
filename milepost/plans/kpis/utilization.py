"""Billable utilization: the percentage of hours booked on projects that can be billed."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.numbers import percentage
from milepost.operators.duplicates import greatest_per_key
from milepost.plans.kpis.targets import Targets
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_sources
from milepost.sources.workspace import stage

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "time_entry_quarantine"


def validate_latest_entries(time_entries: DataFrame) -> DataFrame:
    """Return each entry's latest revision, with a rejection ``reason`` if invalid. Null billable hours count as 0."""
    tiebreakers = [
        column
        for column in time_entries.columns
        if column not in ("entry_id", "revision")
    ]
    latest = greatest_per_key(time_entries, ["entry_id"], ["revision", *tiebreakers])
    reason = """CASE WHEN work_date IS NULL THEN 'no_work_date'
                     WHEN total_hours IS NULL THEN 'no_total_hours'
                     WHEN least(total_hours, billable_hours) < 0 THEN 'negative_hours'
                     WHEN billable_hours > total_hours THEN 'more_billed_than_worked' END"""
    return latest.withColumn("reason", F.expr(reason))


def compute_utilization(entries: DataFrame, *keys: str) -> DataFrame:
    """Sum the hours of valid entries per group and compute the billable percentage."""
    hour_sums = (
        F.expr(f"CAST(sum(coalesce({column}, 0)) AS DECIMAL(18, 2)) AS {column}")
        for column in ("total_hours", "billable_hours")
    )
    totals = (
        entries.filter("reason IS NULL")
        .groupBy(*keys)
        .agg(F.count("*").alias("entry_count"), *hour_sums)
    )
    # Use integer hundredths of an hour so that a percentage exactly at the threshold is not rounded below it.
    utilization_pct = percentage(
        "bigint(100 * billable_hours)", "bigint(100 * total_hours)"
    )
    return totals.withColumn("utilization_pct", utilization_pct)


def billable_utilization_monthly(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Evaluate each project's monthly billable utilization against the target, and quarantine invalid entries."""
    time_entries, projects = read_sources(spark, source_dir, "time_entries", "projects")
    entries = stage(validate_latest_entries(time_entries))
    quarantine = output_table(spark, output_dir, QUARANTINE_TABLE)
    if invalid_count := quarantine.replace(
        entries.filter("reason IS NOT NULL").hint("rebalance")
    ):
        log.warning("%d time entries were put in %s", invalid_count, quarantine.path)

    monthly = compute_utilization(
        entries.withColumn("month", F.trunc("work_date", "month")),
        "project_id",
        "month",
    )
    meets_target = (
        F.col("utilization_pct")
        >= Targets.read(spark, source_dir)["billable_utilization"]
    )
    return monthly.join(projects, "project_id", "left_semi").withColumn(
        "met", meets_target
    )
