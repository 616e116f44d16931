"""Maintain the incident history tables.

In a new output directory, each history table is seeded from the ``incident_history`` source.
"""

import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from milepost.functions.change import row_fingerprint, strict_state
from milepost.operators.history import HistorySpec, detect_changes_by_hash
from milepost.operators.stored_history import StoredHistory
from milepost.periods import RUN_DATE
from milepost.plans.incidents.records import INCIDENT_KEY
from milepost.sources.schemas import INCIDENT
from milepost.sources.tables import Table, output_table
from milepost.sources.warehouse import read_source, seed_from_source

log = logging.getLogger(__name__)

HISTORY_TABLE = "incident_history"
AUDIT_TRAIL_TABLE = "incident_audit_trail"
CHANGE_LOG_TABLE = "incident_change_log"
FULL_CHANGE_LOG_TABLE = "incident_full_change_log"

INCIDENT_HISTORY = HistorySpec.of(INCIDENT, INCIDENT_KEY)
STRICT_INCIDENT_HISTORY = replace(INCIDENT_HISTORY, rule=strict_state)

# A change to is_active alone does not change the row hash.
HASHED_COLUMNS = tuple(name for name in INCIDENT_HISTORY.tracked if name != "is_active")


def open_stored_history(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None,
    spec: HistorySpec = INCIDENT_HISTORY,
    table_name: str = HISTORY_TABLE,
) -> StoredHistory:
    return StoredHistory(
        seed_from_source(
            output_table(spark, output_dir, table_name), source_dir, "incident_history"
        ),
        spec,
    )


def append_changes(
    change_log: Table, incidents_df: DataFrame, load_date: date, row_hash: Column
) -> DataFrame:
    """Append new and changed incidents to an append-only change log and return all rows for ``load_date``.

    Changes are detected against loads from other dates, and rows already written for this date are skipped.
    Reruns are therefore idempotent; if the source has changed, a rerun appends to the existing rows.
    """
    run_id = load_date.isoformat()
    change_log.add_columns(row_hash="string", change_type="string")
    partitions = change_log.version().parts
    source_df = incidents_df.selectExpr(*INCIDENT).withColumn(
        "load_date", F.lit(load_date)
    )
    changes_df = detect_changes_by_hash(
        change_log.read(*partitions.keys() - {run_id}),
        source_df,
        INCIDENT_HISTORY,
        row_hash,
    )
    if run_id in partitions:
        changes_df = changes_df.exceptAll(
            change_log.read(run_id).select(changes_df.columns)
        )

    observation = Observation()
    observed_df = changes_df.hint("rebalance").observe(
        observation, F.expr("count_if(change_type = 'new') AS new")
    )
    appended_count = change_log.append(observed_df, run_id, run_id)
    log.info(
        "Appended %d new and %d changed incidents",
        observation.get["new"],
        appended_count - observation.get["new"],
    )
    return change_log.read(run_id).select(changes_df.columns)


def incident_history_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    spec: HistorySpec = INCIDENT_HISTORY,
    table: str = HISTORY_TABLE,
) -> DataFrame:
    """Upsert today's incidents into the SCD Type 2 history: close changed versions and insert new ones."""
    incidents_df = read_source(spark, source_dir, "incidents").selectExpr(*INCIDENT)
    history = open_stored_history(spark, source_dir, output_dir, spec, table)
    history.load({run_date: incidents_df})
    return history.table.read()


def incident_history_strict_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Upsert today's incidents into a separate audit trail, where a change from null to '' also creates a version."""
    return incident_history_upsert(
        spark,
        source_dir,
        output_dir,
        run_date,
        STRICT_INCIDENT_HISTORY,
        AUDIT_TRAIL_TABLE,
    )


def incident_hash_cdc_append(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    hashed: Sequence[str] = HASHED_COLUMNS,
    mark_nulls: bool = False,
    table: str = CHANGE_LOG_TABLE,
) -> DataFrame:
    """Detect incident changes by row hash and write them to an append-only change log."""
    incidents_df = read_source(spark, source_dir, "incidents")
    change_log = seed_from_source(
        output_table(spark, output_dir, table), source_dir, "incident_history"
    )
    return append_changes(
        change_log, incidents_df, run_date, row_fingerprint(hashed, mark_nulls)
    )


def incident_full_hash_append(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Append changes to a separate log using a null-aware hash of all tracked columns, including ``is_active``."""
    hashed_columns = tuple(INCIDENT_HISTORY.tracked)
    return incident_hash_cdc_append(
        spark,
        source_dir,
        output_dir,
        run_date,
        hashed_columns,
        True,
        FULL_CHANGE_LOG_TABLE,
    )


def incident_history_compaction(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the stored history: drop redundant versions and leave one current row per incident."""
    history = open_stored_history(spark, source_dir, output_dir)
    history.compact()
    return history.table.read()
