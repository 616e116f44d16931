"""Vector search over tiles of bounded size, with a top-k merge of the per-tile results."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    coalesce_batches,
    offsets_to_parent_indices,
    run_offsets,
    group_batches_by_key,
)
from milepost.llm.vectors import Vectors
from milepost.operators.joins import union_all
from milepost.session import get_shuffle_partitions
from milepost.sources.workspace import stage


def top_k_matches(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.RecordBatch:
    """Return the ``k`` highest-scoring pairs for each query, breaking ties by the smaller vector id."""
    order = np.lexsort((vec_ids, -scores, query_ids))
    offsets = run_offsets(query_ids[order])
    top_k = order[
        np.arange(len(order)) - offsets[offsets_to_parent_indices(offsets)] < k
    ]
    return pa.record_batch(
        {"query_id": query_ids[top_k], "vec_id": vec_ids[top_k], "score": scores[top_k]}
    )


def rank_matches(matches: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` distinct matches with their ``rank``. Tasks prune locally before the shuffle."""
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        matches.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )


@dataclass(frozen=True)
class TiledSearch:
    """Co-locates the queries and corpus rows of each ``bucket`` in tiles that hold a bounded number of each.

    ``search`` receives the queries and corpus rows of one tile, and yields :func:`top_k_matches` batches.
    """

    search: Callable[[Vectors, Vectors], Iterable[pa.RecordBatch]]
    width: int
    kind: type
    corpus_rows: int
    query_rows: int

    def matches(self, queries: DataFrame, corpus: DataFrame) -> DataFrame:
        combined = union_all(
            queries.withColumn("asks", F.lit(True)),
            corpus.withColumn("asks", F.lit(False)),
        )
        split_counts = combined.groupBy("bucket").agg(
            F.ceil(F.count_if("asks") / self.query_rows).alias("blocks"),
            F.ceil(F.count_if(~F.col("asks")) / self.corpus_rows).alias("shards"),
        )
        oversized = stage(split_counts.filter("blocks > 1 OR shards > 1"))
        with_splits = (
            combined.join(oversized, "bucket", "left")
            .fillna(1, ["blocks", "shards"])
            .filter("blocks * shards > 0")
        )

        def select_by_side(query_col: str, corpus_col: str) -> Column:
            return F.when(F.col("asks"), F.col(query_col)).otherwise(F.col(corpus_col))

        replicated = with_splits.select(
            "*",
            F.pmod(F.xxhash64("vec_id"), select_by_side("blocks", "shards")).alias(
                "own"
            ),
            F.explode(
                F.sequence(F.lit(0), select_by_side("shards", "blocks") - 1)
            ).alias("other"),
        )
        # Number the tiles of a bucket consecutively so that they land in different partitions.
        tile_offset = select_by_side("own", "other") * F.col("shards") + select_by_side(
            "other", "own"
        )
        tile_id = F.shiftright(F.xxhash64("bucket"), 1) + tile_offset
        tiled = replicated.select(tile_id.alias("tile"), "asks", "vec_id", "embedding")
        num_tasks = get_shuffle_partitions(combined.sparkSession)
        partitioned = tiled.repartitionById(
            num_tasks, F.pmod("tile", F.lit(num_tasks)).cast("int")
        ).sortWithinPartitions("tile")
        score_type = "long" if self.kind is np.int64 else "double"
        return partitioned.mapInArrow(
            self._search_partition, f"query_id long, vec_id long, score {score_type}"
        )

    def _search_partition(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        def search_tiles() -> Iterator[pa.RecordBatch]:
            for tile in group_batches_by_key(batches, "tile"):
                is_query = tile["asks"].to_numpy(zero_copy_only=False)
                if is_query.any() and not is_query.all():
                    vectors = Vectors.of(tile, self.width, self.kind)
                    yield from self.search(
                        vectors.pick(is_query), vectors.pick(~is_query)
                    )

        return coalesce_batches(search_tiles())
