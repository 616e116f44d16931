"""SCD Type 2 history built from dated source snapshots that may receive late-arriving data."""

import logging
from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.errors import SourceError
from milepost.operators.duplicates import CONFLICTING_ROWS, NULL_KEY, deduplicate_by_key
from milepost.operators.history import HistorySpec, build_history_from_snapshots
from milepost.operators.joins import null_safe_join, union_all
from milepost.sources.tables import MAIN_PART, PART_COLUMN, Table
from milepost.sources.workspace import stage

log = logging.getLogger(__name__)


def merge_history(
    snapshots: DataFrame,
    spec: HistorySpec,
    *current_dfs: DataFrame,
    rejected: DataFrame | None = None,
) -> DataFrame:
    """Merge the full snapshot for each ``load_date``, oldest first, into the current rows from earlier loads.

    Exact duplicates are removed, and a key with conflicting rows on a date is skipped for that date. ``closed_on``
    is the date of the load that closed a row. Pass ``rejected`` if it is already available: it includes the
    null-key rows, which avoids scanning the snapshots for them.
    """
    accepted = (
        _deduplicate_by_key_and_date(snapshots, spec)
        .filter("NOT conflicting")
        .select(snapshots.columns)
    )
    versions = build_history_from_snapshots(union_all(accepted, *current_dfs), spec)
    null_key_rows = (snapshots if rejected is None else rejected).filter(
        f"{spec.key} IS NULL"
    )
    return (
        union_all(versions, null_key_rows.withColumn("is_current", F.lit(True)))
        if spec.insert_keyless
        else versions
    )


class DatedHistory:
    """A persisted :func:`merge_history` result that records the source signature of each load.

    Closed rows are partitioned by the date of the load that closed them. Rolling back to a given date to
    reprocess a changed snapshot therefore reads only the partitions from that date on and the open rows.
    """

    def __init__(self, table: Table, spec: HistorySpec) -> None:
        self.table = table
        self.spec = spec
        self.quarantine = Table(table.spark, f"{table.path}_quarantine")

    def pending(self, signatures: Mapping[date, str]) -> dict[date, str]:
        """Return the signatures of the earliest new or changed snapshot and all later ones.

        Older snapshots need not be retained, but any that must be reprocessed have to be available.
        """
        merged = {
            date.fromisoformat(day): signature
            for day, signature in self.table.version().inputs.items()
        }
        start_date = min(
            (day for day in signatures if merged.get(day) != signatures[day]),
            default=date.max,
        )
        if missing := sorted(
            day for day in merged.keys() - signatures.keys() if day > start_date
        ):
            raise SourceError(
                f"The source of {start_date} cannot be merged without that of {missing[0]}, which follows it"
            )
        return {day: signatures[day] for day in sorted(signatures) if day >= start_date}

    def merge(self, snapshots: DataFrame, pending: Mapping[date, str]) -> None:
        """Merge the ``pending`` snapshots in one pass and publish once. Rows must have a ``load_date``."""
        days = [str(day) for day in pending]
        key = self.spec.key
        rejected = stage(_rejected(snapshots, self.spec))
        self._quarantine(rejected, days)
        current_dfs = [self.table.read(MAIN_PART, *days)] if self.table.exists() else []
        current_dfs = [
            df.filter(F.col("load_date") < min(pending)).select(snapshots.columns)
            for df in current_dfs
        ]

        partition_expr = f"coalesce(string(if({key} IS NULL, load_date, closed_on)), '{MAIN_PART}') AS {PART_COLUMN}"
        data_columns = (column for column in snapshots.columns if column != "load_date")
        merged = merge_history(snapshots, self.spec, *current_dfs, rejected=rejected)
        output = merged.selectExpr(
            *data_columns, "is_current", "load_date", partition_expr
        )
        counts = self.table.distribute(
            output, [MAIN_PART, *days], [], days[-1], dict(zip(days, pending.values()))
        )
        log.info("Merged %s: %d rows are open", ", ".join(days), counts[MAIN_PART])

    def _quarantine(self, rejected: DataFrame, days: list[str]) -> None:
        df = (
            rejected.filter(F.col(self.spec.key).isNotNull())
            if self.spec.insert_keyless
            else rejected
        )
        reason = F.when(F.col(self.spec.key).isNull(), NULL_KEY).otherwise(
            CONFLICTING_ROWS
        )
        quarantined = df.withColumns(
            {"reason": reason, PART_COLUMN: F.col("load_date").cast("string")}
        )
        if count := sum(self.quarantine.distribute(quarantined, days, []).values()):
            log.warning("%d source rows were put in %s", count, self.quarantine.path)


def _rejected(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return rows that have a null key or conflict with another row for the same key and load date."""
    keys = [spec.key, "load_date"]
    conflicts = (
        _deduplicate_by_key_and_date(snapshots, spec)
        .filter("conflicting")
        .select(*keys, "conflicting")
    )
    return (
        null_safe_join(snapshots, conflicts, keys, "left")
        .filter(f"conflicting OR {spec.key} IS NULL")
        .drop("conflicting")
    )


def _deduplicate_by_key_and_date(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    return deduplicate_by_key(
        snapshots.filter(f"{spec.key} IS NOT NULL"), spec.key, "load_date"
    )
