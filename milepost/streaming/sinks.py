"""Sinks that apply a micro-batch to a published table at a cost proportional to the batch size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.naming import sums
from milepost.operators.joins import union_all
from milepost.session import get_shuffle_partitions
from milepost.sources.tables import Table

MAX_PENDING_BATCHES = 16

_HASH_BUCKETS = 2**20
# Above this many keys a lookup would read most of the table, so fall back to a full scan.
_MAX_LOOKUP_KEYS = 2048
# Parquet skips pages using min/max statistics, so smaller pages reduce the data read per lookup.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": "256"}


def merge_counts(
    table: Table, counts: DataFrame, keys: Sequence[str], batch_id: str
) -> None:
    """Add ``counts`` to the stored totals. The table grows only with the time range, so a full rewrite is cheap."""
    if table.exists():
        measures = (column for column in counts.columns if column not in keys)
        counts = counts.unionByName(table.read()).groupBy(*keys).agg(*sums(*measures))
    table.replace(counts, batch_id)


@dataclass(frozen=True)
class Clustering:
    """A file layout sorted by a hash of the SQL expression ``key``, so that key lookups skip most Parquet pages."""

    key: str

    def arrange(self, df: DataFrame) -> DataFrame:
        return df.withColumn("_bucket", self._bucket(self.key)).sortWithinPartitions(
            "_bucket"
        )

    def near(self, df: DataFrame, key: str | None = None) -> Column:
        """Build a bucket filter matching a superset of the keys in ``df``. ``key`` overrides the key expression."""
        buckets = (
            df.select(self._bucket(key or self.key))
            .distinct()
            .take(_MAX_LOOKUP_KEYS + 1)
        )
        return (
            F.col("_bucket").isin([row[0] for row in buckets])
            if len(buckets) <= _MAX_LOOKUP_KEYS
            else F.lit(True)
        )

    @staticmethod
    def _bucket(key: str) -> Column:
        return F.expr(f"pmod(hash({key}), {_HASH_BUCKETS})")


class ClusteredTable:
    """A table written one part at a time and clustered for selective key lookups."""

    def __init__(self, spark: SparkSession, path: str, clustering: Clustering) -> None:
        self.table = Table(
            spark,
            path,
            write_options=_SMALL_PAGE_OPTIONS,
            query="SELECT * EXCEPT (_bucket) FROM {stored}",
        )
        self.clustering = clustering

    def put(self, df: DataFrame, part: str, run_id: str | None = None) -> DataFrame:
        """Overwrite ``part`` with ``df`` and return the rows read back from storage."""
        self.table.replace_part(self.clustering.arrange(df), part, run_id)
        return self.table.read(part)


class KeyedTable:
    """A large merge-on-read table in which each batch writes only the keys it upserts.

    Reads resolve each key to its rows in the latest batch that wrote it. This query is published with the table, so
    it also applies to views and all other readers, which see the result through the ``shown`` query. The table is
    compacted every ``max_pending`` batches to keep reads cheap. ``clustering`` must depend only on the key columns
    and defaults to the first of them.
    """

    def __init__(
        self,
        table: Table,
        keys: Sequence[str],
        max_pending: int = MAX_PENDING_BATCHES,
        clustering: Clustering | None = None,
        shown: str = "SELECT * FROM {}",
    ) -> None:
        self.keys = list(keys)
        self.max_pending = max_pending
        self.clustering = clustering or Clustering(keys[0])
        self._all_rows = f"""
            SELECT * EXCEPT (_present, _batch, _bucket) FROM {{stored}} AS held
            LEFT ANTI JOIN (
                SELECT {", ".join(keys)}, max(_batch) AS _newest FROM {{stored}} WHERE _batch >= 0 GROUP BY ALL
            ) AS named ON {" AND ".join(f"held.{key} <=> named.{key}" for key in keys)} AND _batch < _newest
            WHERE _present"""
        query = shown.format(f"({self._all_rows})")
        self.table = Table(
            table.spark, table.path, write_options=_SMALL_PAGE_OPTIONS, query=query
        )

    def upsert(
        self, df: DataFrame, batch_id: str, replacing: DataFrame | None = None
    ) -> None:
        """Write ``df``, superseding all existing rows whose key appears in ``df`` or ``replacing``."""
        version = self.table.version()
        if len(version.parts) > self.max_pending:
            compacted = self.read().selectExpr("*", "true AS _present", "-1L AS _batch")
            self.table.replace(self.clustering.arrange(compacted), version.run_id)
        changes = df.withColumn("_present", F.lit(True))
        if replacing is not None:
            # Key-only rows are small in a shuffle, so AQE would otherwise coalesce them into a single sort task.
            keys = replacing.select(*self.keys).repartition(
                get_shuffle_partitions(df.sparkSession)
            )
            changes = union_all(changes, keys.withColumn("_present", F.lit(False)))
        changes = changes.withColumn("_batch", F.expr(f"{int(batch_id)}L"))
        self.table.replace_part(self.clustering.arrange(changes), batch_id, batch_id)

    def read(self, among: Column | None = None) -> DataFrame:
        """Return the current rows without applying ``shown``, optionally pruned by the clustering filter ``among``."""
        return self.table.spark.sql(
            self._all_rows, stored=self.table.stored(among=among)
        )
