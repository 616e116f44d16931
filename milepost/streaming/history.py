"""Streaming jobs that maintain the incident history and current-state tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.errors import TableError
from milepost.operators.duplicates import screen
from milepost.operators.history import get_latest_versions, upsert
from milepost.operators.joins import hot_keys, salted_join, union_all
from milepost.operators.stored_history import ARCHIVE_PART, WRITER, StoredHistory
from milepost.periods import RUN_DATE
from milepost.plans.incidents.history import INCIDENT_HISTORY, open_stored_history
from milepost.plans.incidents.records import INCIDENT_KEY
from milepost.sources.schemas import INCIDENT
from milepost.sources.tables import MAIN_PART, PART_COLUMN, Table, output_table
from milepost.sources.warehouse import stream_source
from milepost.sources.workspace import output_folder
from milepost.streaming.runner import BATCH_BYTES, run_available_now
from milepost.streaming.sinks import ClusteredTable, Clustering, KeyedTable

CURRENT_TABLE = "incident_current_state"
LIVE_HISTORY_FOLDER = "incident_history_live"


class LiveLoad:
    """A daily load of a history table, applied incrementally as source rows arrive.

    A late row can conflict with earlier rows for its key and invalidate changes already applied. Each key in a
    micro-batch is therefore recomputed from all its ``received`` rows and ``opening``, the start-of-day snapshot of
    open rows. Both tables are clustered by key, so a small batch scans only a fraction of each.
    """

    def __init__(self, history: StoredHistory, state_dir: str, load_date: date) -> None:
        spark = history.table.spark
        self.spec = history.spec
        self.history = history
        self.load_date = load_date
        self.by_key = Clustering(self.spec.key)
        self.opening = ClusteredTable(spark, f"{state_dir}/opening", self.by_key)
        self.received = ClusteredTable(spark, f"{state_dir}/received", self.by_key)
        self.quarantine = KeyedTable(
            Table(spark, f"{state_dir}/quarantine"), [self.spec.key]
        )
        self.merged = KeyedTable(Table(spark, f"{state_dir}/merged"), [self.spec.key])

    def open(self) -> None:
        """Snapshot the rows that are open at the start of the day, unless the snapshot already exists."""
        if not self.opening.table.exists():
            if (self.history.last_load() or date.min) > self.load_date:
                raise TableError(
                    f"{self.history.table.path} has been loaded for a later day than {self.load_date}"
                )
            open_rows = self.history.table.read(MAIN_PART).filter(self.spec.is_open)
            self.opening.put(open_rows, MAIN_PART, self.history.writer())

    def apply(self, batch_df: DataFrame, batch_id: str) -> None:
        key = self.spec.key
        received = self.received.put(batch_df.filter(f"{key} IS NOT NULL"), batch_id)
        batch_keys = self._keys(received)
        bucket_filter = self.by_key.near(received)
        if self.merged.table.exists():
            received = self.received.table.read(among=bucket_filter)
            received = salted_join(
                received, batch_keys, key, "left_semi", hot_keys(received, key)
            )
        screening = screen(received, key)
        self.quarantine.upsert(screening.rejected, batch_id)

        open_rows = self.opening.table.read(among=bucket_filter)
        skewed_keys = hot_keys(open_rows, key)
        target_rows = salted_join(open_rows, batch_keys, key, "left_semi", skewed_keys)
        # An accepted key always produces a merged row, so only quarantined keys need explicit tombstones.
        quarantined_keys = self.quarantine.table.stored(batch_id).select(key).distinct()
        merged = upsert(
            target_rows,
            received,
            self.spec,
            self.load_date,
            [*skewed_keys, *screening.hot],
        )
        self.merged.upsert(merged, batch_id, quarantined_keys)

    def publish(self) -> None:
        """Publish the merged rows to the history table, replacing the start-of-day rows for their keys."""
        table = self.history.table
        key = self.spec.key
        day = self.load_date.isoformat()
        last_batch_id = self.merged.table.version().run_id
        closed_part = f"streamed-{day}"
        if last_batch_id in (None, table.version().inputs.get(closed_part)):
            return
        if self.history.writer() not in (
            self.opening.table.version().run_id,
            closed_part,
        ):
            raise TableError(
                f"Another load has changed {table.path} since the stream of {day} began"
            )

        self.history.quarantine.replace_part(
            self.quarantine.read().withColumn("load_date", F.lit(self.load_date)), day
        )
        open_rows = self.opening.table.read()
        merged = self.merged.read()
        unchanged = salted_join(
            open_rows, self._keys(merged), key, "left_anti", hot_keys(open_rows, key)
        )
        output_df = union_all(
            table.read(MAIN_PART)
            .filter(~self.spec.is_open)
            .withColumn(PART_COLUMN, F.lit(ARCHIVE_PART)),
            unchanged.withColumn(PART_COLUMN, F.lit(MAIN_PART)),
            merged.withColumn(
                PART_COLUMN, F.when(self.spec.is_open, MAIN_PART).otherwise(closed_part)
            ),
        )
        inputs = {closed_part: last_batch_id, WRITER: closed_part}
        table.distribute(
            output_df, [MAIN_PART, closed_part], [ARCHIVE_PART], day, inputs
        )

    def _keys(self, df: DataFrame) -> DataFrame:
        """Return the distinct keys, hinted to avoid a broadcast: Spark's file-based size estimate is far too low."""
        return df.select(self.spec.key).distinct().hint("merge")


def live_incident_load(
    spark: SparkSession, source_dir: str, output_dir: str | None, run_date: date
) -> LiveLoad:
    output_dir = output_folder(spark, output_dir)
    history = open_stored_history(spark, source_dir, output_dir)
    return LiveLoad(history, f"{output_dir}/{LIVE_HISTORY_FOLDER}/{run_date}", run_date)


def stream_incident_history_upsert(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Upsert the day's incidents into the history table as they arrive. The final output matches the batch load's.

    The table is shared with the batch load: each day starts from its contents, and each call ends by publishing to it.
    """
    incidents = stream_source(spark, source_dir, "incidents", batch_bytes).selectExpr(
        *INCIDENT
    )
    load = live_incident_load(spark, source_dir, output_dir, run_date)
    load.open()
    run_available_now(incidents, load.merged.table, load.apply)
    load.publish()
    return load.history.table.read()


def stream_incident_current_table(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain each incident's latest version and first load date, even if versions arrive out of order."""
    current = KeyedTable(output_table(spark, output_dir, CURRENT_TABLE), [INCIDENT_KEY])
    versions = stream_source(spark, source_dir, "incident_history", batch_bytes)
    latest = get_latest_versions(
        versions, INCIDENT_HISTORY, first_load_date=F.min("load_date")
    )
    run_available_now(latest, current.table, current.upsert)
    return current.read()
