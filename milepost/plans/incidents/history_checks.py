"""Data quality checks for the incident history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.change import row_fingerprint
from milepost.functions.naming import explode_findings
from milepost.operators.history import get_latest_versions
from milepost.operators.joins import hot_keys, salted_join, union_all
from milepost.plans.incidents.history import HASHED_COLUMNS, INCIDENT_HISTORY
from milepost.plans.incidents.records import INCIDENT_KEY
from milepost.sources.warehouse import read_sources


def check_history_integrity(
    history_df: DataFrame, incidents_df: DataFrame
) -> DataFrame:
    """Return one row per incident and violation: invalid current flags, or a key missing from source or history."""
    combined_df = union_all(
        history_df.selectExpr(
            INCIDENT_KEY, "is_current", "load_date", "false AS in_source"
        ),
        incidents_df.selectExpr(INCIDENT_KEY, "true AS in_source"),
    )
    incident_stats_df = (
        combined_df.filter(f"{INCIDENT_KEY} IS NOT NULL")
        .groupBy(INCIDENT_KEY)
        .agg(
            F.expr("count_if(NOT in_source) AS history_rows"),
            F.expr("count_if(is_current) AS current_rows"),
            F.expr("min(if(is_current, load_date, NULL)) < max(load_date) AS stale"),
            F.expr("bool_or(in_source) AS in_source"),
        )
    )
    violations = explode_findings(
        several_current="current_rows > 1",
        no_current="history_rows > 0 AND current_rows = 0",
        stale_current="stale",
        gone_from_source="current_rows > 0 AND NOT in_source",
        never_loaded="history_rows = 0",
    )
    return incident_stats_df.select(
        INCIDENT_KEY, violations, "history_rows", "current_rows"
    )


def compare_change_rules(history_df: DataFrame, incidents_df: DataFrame) -> DataFrame:
    """Return the source rows on which the change detection rules disagree."""
    record = INCIDENT_HISTORY.record
    row_hash = row_fingerprint(HASHED_COLUMNS)
    latest_df = get_latest_versions(history_df, INCIDENT_HISTORY)
    existing_df = latest_df.select(
        INCIDENT_KEY, record.alias("known"), row_hash.alias("known_hash")
    )
    joined_df = salted_join(
        incidents_df,
        existing_df,
        INCIDENT_KEY,
        "inner",
        hot_keys(incidents_df, INCIDENT_KEY),
    )
    # Rows that are strictly equal are equal under the other two rules as well.
    changed_df = joined_df.filter(record != F.col("known"))
    change_flags_df = changed_df.select(
        INCIDENT_KEY,
        INCIDENT_HISTORY.differs_from("known").alias("sentinel_changed"),
        F.lit(True).alias("strict_changed"),
        (row_hash != F.col("known_hash")).alias("hash_changed"),
    )
    return change_flags_df.filter("NOT (sentinel_changed AND hash_changed)")


def summarise_load_progress(history_df: DataFrame, load_date: date) -> DataFrame:
    """Return a single row of counts for checking load completeness.

    Incidents without a current row indicate a partial load that stopped after closing versions.
    """
    incident_stats_df = history_df.groupBy(INCIDENT_KEY).agg(
        F.expr("count(*) AS total_rows"),
        F.expr("count_if(is_current) AS current_rows"),
        F.count_if(F.col("load_date") == load_date).alias("loaded_today"),
    )
    return incident_stats_df.selectExpr(
        *(
            f"coalesce(sum({col_name}), 0) AS {col_name}"
            for col_name in ("total_rows", "current_rows", "loaded_today")
        ),
        f"count_if({INCIDENT_KEY} IS NOT NULL AND current_rows = 0) AS numbers_without_current",
    )


def incident_history_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find incidents whose history is inconsistent or out of sync with the source."""
    return check_history_integrity(
        *read_sources(spark, source_dir, "incident_history", "incidents")
    )


def incident_change_rule_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compare lenient, strict and hash-based change detection on today's incidents."""
    return compare_change_rules(
        *read_sources(spark, source_dir, "incident_history", "incidents")
    )
