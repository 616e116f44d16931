"""Raw and cleaned incident records from the ticket system."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import hours_between, null_if_placeholder
from milepost.operators.duplicates import screen, get_conflict_free_rows
from milepost.operators.joins import union_all
from milepost.operators.profile import describe_columns
from milepost.periods import RUN_DATE
from milepost.sources.schemas import INCIDENT
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_source

log = logging.getLogger(__name__)

INCIDENT_KEY = "incident_number"

INCIDENT_TABLE = "incidents"
QUARANTINE_TABLE = "incident_quarantine"


def clean_records(incidents_df: DataFrame) -> DataFrame:
    """Deduplicate incidents, drop those with conflicting rows and replace placeholder timestamps with null."""
    return _nullify_placeholder_timestamps(
        get_conflict_free_rows(incidents_df.selectExpr(*INCIDENT), INCIDENT_KEY)
    )


def with_resolution_hours(clean_df: DataFrame) -> DataFrame:
    """Add the resolution time as ``hours``; null if a timestamp is missing or resolution precedes opening."""
    is_valid_interval = F.expr("resolved_on_timestamp >= opened_on_timestamp")
    return clean_df.withColumn(
        "hours",
        F.when(
            is_valid_interval,
            hours_between("opened_on_timestamp", "resolved_on_timestamp"),
        ),
    )


def _nullify_placeholder_timestamps(incidents_df: DataFrame) -> DataFrame:
    return incidents_df.withColumns(
        {
            name: null_if_placeholder(name)
            for name, dtype in INCIDENT.items()
            if dtype == "timestamp_ntz"
        }
    )


def read_clean_records(spark: SparkSession, source_dir: str) -> DataFrame:
    return clean_records(read_source(spark, source_dir, "incidents"))


def incident_clean_records(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return one clean row per incident and quarantine rejected rows with their rejection reason."""
    validation_result = screen(
        read_source(spark, source_dir, "incidents").selectExpr(*INCIDENT), INCIDENT_KEY
    )
    output_table(spark, output_dir, QUARANTINE_TABLE).replace(
        validation_result.rejected
    )
    return _nullify_placeholder_timestamps(validation_result.accepted)


def incident_snapshot_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite the dashboard's incident table with the current source snapshot, without cleaning it."""
    incidents_df = read_source(spark, source_dir, "incidents").selectExpr(*INCIDENT)
    table = output_table(spark, output_dir, INCIDENT_TABLE)
    row_count = table.replace(
        incidents_df.withColumn("load_date", F.lit(run_date)), run_date.isoformat()
    )
    log.info("The incident table now has %d rows", row_count)
    return table.read()


def service_table_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile every column of the ticket tables as a post-load check."""
    return union_all(
        *(
            describe_columns(read_source(spark, source_dir, table_name)).select(
                F.lit(table_name).alias("table_name"), "*"
            )
            for table_name in ("incidents", "incident_history", "problems")
        )
    )
