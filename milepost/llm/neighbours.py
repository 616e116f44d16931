"""Approximate nearest neighbour search by inner product, using multiprobe cross-polytope LSH.

Each corpus row is hashed to one bucket per table. A query probes its own bucket and the next most likely ones, and
the candidates are reranked by exact inner product. The number of probes needed depends on the data, so it is
tuned at runtime: exact neighbours are computed by brute force for a sample of the queries, and the probe count is
increased until it reaches the target recall on that sample.
"""

import logging
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.cross_polytope import CrossPolytopeHash
from milepost.llm.tasks import materialize_result
from milepost.llm.tiles import TiledSearch, top_k_matches, rank_matches
from milepost.llm.vectors import (
    MAX_CELLS_PER_BATCH,
    Vectors,
    prune_duplicate_vectors,
    paired_inner_products,
    stage_vectors,
    select_valid_vectors,
)
from milepost.operators.joins import union_all
from milepost.sources.warehouse import ensure_min_partitions
from milepost.sources.workspace import stage

log = logging.getLogger(__name__)

_TILE_ROWS = 2048
_QUERY_BATCH_SIZE = 256


@dataclass(frozen=True)
class LshConfig:
    """Settings for an LSH index of ``tables`` hash tables with about ``bucket_rows`` rows per bucket.

    The probe count is tuned to reach ``recall`` on a sample of at most ``sample_queries`` queries.
    Searching a table shuffles every vector once. Each pass searches as many tables as fit in ``pass_bytes``, and at
    least one. This bounds disk usage without affecting the results.
    """

    tables: int = 8
    bucket_rows: int = 256
    recall: float = 0.95
    sample_queries: int = 256
    seed: int = 0
    pass_bytes: int = 1 << 32


def nearest_neighbours(
    corpus: DataFrame, queries: DataFrame, k: int, config: LshConfig = LshConfig()
) -> DataFrame:
    """Return the approximate top ``k`` corpus rows by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding`` columns. The result has ``query_id``, a 1-based ``rank``,
    ``vec_id``, the exact double-precision ``score``, and the ``sample_recall`` measured against brute force.
    Ties are broken by the smaller id, and rows with the query's own id are excluded. A query with fewer than ``k``
    candidates in its buckets falls back to a full corpus scan.

    Rows with a null id are dropped, as are vectors that are null, all zero or contain a null or non-finite
    component. Shorter vectors are zero-padded. For duplicate ids, the vector that sorts first is used. Empty inputs
    return no rows, and extra columns are ignored.
    """
    corpus, queries = (
        select_valid_vectors(df, "exists(embedding, x -> x != 0)")
        for df in (corpus, queries)
    )
    corpus, corpus_size, corpus_width = stage_vectors(
        prune_duplicate_vectors(corpus, k)
    )
    queries, query_count, query_width = stage_vectors(queries)
    width = max(corpus_width, query_width)
    hasher = CrossPolytopeHash.for_corpus(
        corpus_size, width, config.tables, config.bucket_rows, config.seed
    )
    tiled_search = TiledSearch(
        partial(_rerank, k), hasher.width, np.float64, _TILE_ROWS, _TILE_ROWS
    )

    hashed_corpus = stage(_with_buckets(corpus, hasher, 1))
    sample_df = queries.orderBy(F.xxhash64("vec_id")).limit(config.sample_queries)
    num_probes, sample_recall = _tune_probe_count(
        hasher, hashed_corpus, sample_df, k, config.recall
    )
    log.info(
        "%d probes per table reach %.3f of the sample's true neighbours",
        num_probes,
        sample_recall,
    )

    hashed_queries = stage(_with_buckets(queries, hasher, num_probes))
    table_bytes = (
        (corpus_size + num_probes * query_count)
        * width
        * np.dtype(tiled_search.kind).itemsize
    )
    tables_per_pass = min(
        max(config.pass_bytes // max(table_bytes, 1), 1), config.tables
    )

    def run_search_pass(first_table: int, previous_df: DataFrame | None) -> DataFrame:
        matches_df = tiled_search.matches(
            _explode_buckets(
                hashed_queries, first_table * num_probes, tables_per_pass * num_probes
            ),
            _explode_buckets(hashed_corpus, first_table, tables_per_pass),
        )
        return rank_matches(
            (
                matches_df
                if previous_df is None
                else union_all(matches_df, previous_df.drop("rank"))
            ),
            k,
        )

    neighbours_df = None
    for first_table in range(0, config.tables, tables_per_pass):
        neighbours_df = materialize_result(
            corpus.sparkSession, partial(run_search_pass, first_table, neighbours_df)
        )

    complete_query_ids = neighbours_df.filter(F.col("rank") == k).select("query_id")
    if complete_query_ids.count() < query_count:
        incomplete_queries = queries.join(
            complete_query_ids, F.col("vec_id") == F.col("query_id"), "left_anti"
        )
        fallback_df = tiled_search.matches(
            *(df.withColumn("bucket", F.lit(0)) for df in (incomplete_queries, corpus))
        )
        neighbours_df = neighbours_df.join(
            complete_query_ids, "query_id", "left_semi"
        ).unionByName(rank_matches(fallback_df, k))
    return neighbours_df.withColumn("sample_recall", F.lit(sample_recall))


def _with_buckets(
    df: DataFrame, hasher: CrossPolytopeHash, num_probes: int
) -> DataFrame:
    chunk_size = max(MAX_CELLS_PER_BATCH // (num_probes * hasher.width), 1)

    def add_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[start : start + chunk_size]
            for batch in batches
            for start in range(0, len(batch), chunk_size)
        ):
            buckets = hasher.probes(Vectors.of(chunk, hasher.width).matrix, num_probes)
            offsets = pa.array(np.arange(len(chunk) + 1) * buckets[0].size, pa.int32())
            yield chunk.append_column(
                "buckets", pa.ListArray.from_arrays(offsets, buckets.ravel())
            )

    return ensure_min_partitions(df).mapInArrow(
        add_buckets, df.selectExpr("*", "CAST(NULL AS array<long>) AS buckets").schema
    )


def _explode_buckets(df: DataFrame, start: int, count: int) -> DataFrame:
    """Explode ``count`` entries of ``buckets`` from the 0-based index ``start``. Buckets are ordered by hash table."""
    return df.select(
        "vec_id",
        "embedding",
        F.explode(F.slice("buckets", start + 1, count)).alias("bucket"),
    )


def _exact_neighbours(corpus: DataFrame, queries: Vectors, k: int) -> DataFrame:
    """Compute the exact top ``k`` neighbours by brute force in a single corpus scan."""

    def scan_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in Vectors.of(batch, queries.matrix.shape[1]).blocks(_TILE_ROWS):
                yield from _rerank(k, queries, block)

    return rank_matches(
        corpus.select("vec_id", "embedding").mapInArrow(
            scan_partition, "query_id long, vec_id long, score double"
        ),
        k,
    )


def _tune_probe_count(
    hasher: CrossPolytopeHash,
    hashed_corpus: DataFrame,
    sample_df: DataFrame,
    k: int,
    target_recall: float,
) -> tuple[int, float]:
    """Return the minimum probes per table that reach ``target_recall`` on the sample, and the recall achieved."""
    sample_table = sample_df.toArrow()
    queries = Vectors.of(
        pa.record_batch(
            [column.combine_chunks() for column in sample_table.columns],
            sample_table.schema,
        ),
        hasher.width,
    )
    true_neighbours = (
        _exact_neighbours(hashed_corpus, queries, k)
        .join(hashed_corpus, "vec_id")
        .select("query_id", "buckets")
        .collect()
    )
    if not true_neighbours:
        return 1, 1.0
    max_probes = 1
    while True:
        probes_by_query = dict(
            zip(queries.ids.tolist(), hasher.probes(queries.matrix, max_probes))
        )
        hits = [
            (probes_by_query[query_id] == np.array(buckets)[:, None]).any(axis=0)
            for query_id, buckets in true_neighbours
        ]
        cumulative_recall = np.logical_or.accumulate(hits, axis=1).mean(axis=0)
        passing_indices = np.flatnonzero(cumulative_recall >= min(target_recall, 1))
        if len(passing_indices):
            return int(passing_indices[0]) + 1, float(
                cumulative_recall[passing_indices[0]]
            )
        max_probes *= 2


def _rerank(k: int, queries: Vectors, corpus: Vectors) -> Iterator[pa.RecordBatch]:
    """Shortlist candidates with a matrix product, rescore them term by term and yield the top ``k`` per query.

    Rounding in the matrix product depends on a row's position. The term-by-term sums do not, so identical vectors
    get the same score in every tile.
    """
    width = corpus.matrix.shape[1]
    max_abs_value = np.abs(corpus.matrix).max()
    for query_batch in queries.blocks(_QUERY_BATCH_SIZE):
        is_not_self = query_batch.ids[:, None] != corpus.ids
        approx_scores = np.where(
            is_not_self, query_batch.matrix @ corpus.matrix.T, -np.inf
        )
        kth_index = max(len(corpus.ids) - k, 0)
        tolerance = (
            4
            * width
            * np.finfo(float).eps
            * max_abs_value
            * np.abs(query_batch.matrix).sum(axis=1)
        )
        query_indices, corpus_indices = np.nonzero(
            is_not_self
            & ~(
                approx_scores
                < (np.partition(approx_scores, kth_index)[:, kth_index] - tolerance)[
                    :, None
                ]
            )
        )
        scores = paired_inner_products(
            query_batch.matrix, query_indices, corpus.matrix, corpus_indices
        )
        yield top_k_matches(
            query_batch.ids[query_indices], corpus.ids[corpus_indices], scores, k
        )
