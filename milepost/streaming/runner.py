"""Helpers for writing a stream to a published table with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.session import default_settings
from milepost.sources.tables import Table
from milepost.sources.workspace import temporary_stages

# Approximate input size of one micro-batch.
BATCH_BYTES = 64 * 2**30

# Without a watermark, state grows with the number of keys, so use RocksDB to keep it off the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    stream: DataFrame, table: Table, apply_batch: Callable[[DataFrame, str], None]
) -> None:
    """Process all available data with ``apply_batch(batch_df, batch_id)``. Aggregations emit only updated rows.

    ``apply_batch`` must finish by publishing ``table`` with the batch id as its run id, and any
    earlier writes must be idempotent. The streaming checkpoint is stored in the table's directory.
    After a restart Spark may replay the last batch; it is skipped if it was already published.
    """

    def apply_once(batch_df: DataFrame, batch_id: int) -> None:
        if table.version().run_id == str(batch_id):
            # The batch must still be fully consumed, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
        else:
            with temporary_stages(batch_df.sparkSession):
                apply_batch(batch_df, str(batch_id))

    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(apply_once)
        .trigger(availableNow=True)
    )
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        query = writer.option("checkpointLocation", f"{table.path}/progress").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a row to the same task, whereas partial aggregation
    combines duplicates before the shuffle. A row is new if its earliest and latest batch timestamps are equal.
    """
    timestamped = stream.withColumn("_batch_time", F.current_timestamp())
    flagged = timestamped.groupBy(stream.columns).agg(
        F.expr("min(_batch_time) = max(_batch_time) AS _is_new")
    )
    return flagged.filter("_is_new").drop("_is_new")
