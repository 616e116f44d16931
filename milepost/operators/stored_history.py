"""SCD Type 2 history persisted as a published table."""

import logging
from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.concurrency import run_concurrently
from milepost.operators.duplicates import ValidationResult, screen
from milepost.operators.history import HistorySpec, to_current_rows, compact, upsert
from milepost.operators.joins import hot_keys, union_all
from milepost.sources.tables import MAIN_PART, PART_COLUMN, Table

log = logging.getLogger(__name__)

ARCHIVE_PART = "settled"
# Key in a table version's inputs that identifies the load or compaction that last wrote the open rows.
WRITER = "writer"


class StoredHistory:
    """A history table whose load cost scales with the current rows rather than the full history.

    Closed rows, which no load can change again, move to an append-only partition that loads neither read
    nor rewrite. Closing old versions and inserting new ones are published atomically.
    """

    def __init__(self, table: Table, spec: HistorySpec) -> None:
        self.table = table
        self.spec = spec
        self.quarantine = Table(table.spark, f"{table.path}_quarantine")
        self.set_aside = Table(table.spark, f"{table.path}_set_aside")

    def create(self, columns: Mapping[str, str]) -> None:
        """Create an empty history table for the given source columns and types, if it does not exist."""
        if not self.table.exists():
            dtypes = {**columns, "is_current": "boolean", "load_date": "date"}
            self.table.create(
                StructType.fromDDL(
                    ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())
                )
            )

    def load(self, snapshots: Mapping[date, DataFrame]) -> None:
        """Merge each load date's full snapshot, oldest first, and publish after each.

        Exact duplicates are removed, and keys with conflicting rows are quarantined.
        """
        if not snapshots:
            return
        spark = self.table.spark
        key = self.spec.key
        dates = sorted(snapshots)
        # Detect hot keys once: a load leaves each key with at most max(1, its previous count) current rows.
        find_hot = partial(
            hot_keys, self.table.read(MAIN_PART).filter(self.spec.is_open), key
        )
        hot, *results = run_concurrently(
            spark, find_hot, *(partial(screen, snapshots[day], key) for day in dates)
        )
        validations = dict(zip(dates, results, strict=True))
        # Publish the history last, since that marks a load as complete.
        self._quarantine(validations)
        for load_date, validation in validations.items():
            self.merge(validation, load_date, hot)

    def merge(
        self, source: ValidationResult, load_date: date, target_hot_keys: Sequence = ()
    ) -> None:
        merged = upsert(
            self.table.read(MAIN_PART),
            source.rows,
            self.spec,
            load_date,
            [*target_hot_keys, *source.hot],
        )
        if self.spec.insert_keyless:
            merged = merged.unionByName(to_current_rows(source.keyless, load_date))
        counts = self._publish(
            merged, [MAIN_PART], [ARCHIVE_PART], load_date.isoformat()
        )
        log.info(
            "Load of %s: %d rows are open, %d were settled",
            load_date,
            counts[MAIN_PART],
            counts[ARCHIVE_PART],
        )

    def compact(self) -> None:
        """Rewrite the history without redundant versions. Null-key rows are first saved to the ``set_aside`` table."""
        version = self.table.version()
        history = self.table.read()
        self.set_aside.replace_part(
            history.filter(f"{self.spec.key} IS NULL"), f"version-{version.number}"
        )
        all_parts = sorted({MAIN_PART, ARCHIVE_PART, *version.parts})
        self._publish(compact(history, self.spec), all_parts, [], version.run_id)

    def last_load(self) -> date | None:
        run_id = self.table.version().run_id
        return date.fromisoformat(run_id) if run_id else None

    def writer(self) -> str | None:
        """Return the ID of the last writer of the open rows. It changes whenever a different writer updates them."""
        return self.table.version().inputs.get(WRITER)

    def _quarantine(self, validations: Mapping[date, ValidationResult]) -> None:
        """Write rejected rows to one quarantine partition per load date, so reruns are idempotent."""
        rejected = (
            (
                source.conflicting if self.spec.insert_keyless else source.rejected
            ).withColumn("load_date", F.lit(day))
            for day, source in validations.items()
        )
        df = union_all(*rejected).withColumn(
            PART_COLUMN, F.col("load_date").cast("string")
        )
        counts = self.quarantine.distribute(
            df, replace=[str(day) for day in validations], append=[]
        )
        for day, count in counts.items():
            if count:
                log.warning(
                    "Load of %s: %d source rows were put in %s",
                    day,
                    count,
                    self.quarantine.path,
                )

    def _publish(
        self,
        history: DataFrame,
        replace: list[str],
        append: list[str],
        run_id: str | None,
    ) -> dict[str, int]:
        df = history.withColumn(
            PART_COLUMN, F.when(self.spec.is_open, MAIN_PART).otherwise(ARCHIVE_PART)
        )
        writer_id = f"version-{self.table.version().number + 1}"
        return self.table.distribute(df, replace, append, run_id, {WRITER: writer_id})
