"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

The corpus is split into shards, each with its own inverted index. A posting is a row's component in one
dimension, and its *impact* is the quantised value of that component. Postings with the same dimension and impact
form a segment. Each block of queries scans the segments by decreasing absolute impact, accumulating partial scores.

The contribution of a row's unread postings, positive or negative, is bounded by the norm of that residual vector
times the norm of the query. The scan terminates early only once this bound prunes all but a few candidates for
each query's top k. The remaining candidates are then rescored exactly.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import run_offsets
from milepost.llm.tiles import TiledSearch, top_k_matches, rank_matches
from milepost.llm.vectors import (
    Vectors,
    prune_duplicate_vectors,
    paired_inner_products,
    stage_vectors,
    select_valid_vectors,
)

_IMPACT_BITS = 6
_QUERY_BATCH_SIZE = 250
_TRIAL_QUERIES = 8
# Rescoring up to this multiple of k rows per query is assumed to be cheaper than scanning more postings.
_RESCORE_FACTOR = 8
# Scores and bounds cannot overflow int64 while the product of the two norms is below this value.
_MAX_SAFE_SCORE = 2.0**61
_INT64_MAX = 2**63 - 1


def top_k_inner_products(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    scale: float,
    shard_rows: int = 8192,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top ``k`` inner products per query, quantising each component x to floor(``scale`` * x).

    Both inputs need ``vec_id`` and ``embedding``. The result has ``query_id``, a 1-based ``rank``, ``vec_id`` and
    ``score``. Ties go to the smaller id, and rows with the query's own id are excluded. Each task processes about
    ``shard_rows`` corpus rows and ``block_rows`` queries; every query block is searched against every shard.

    Zero and empty vectors are included and score 0. Rows with a null id, a null vector, or a null or non-finite
    component are dropped. Components and scores that overflow a long are clamped to its range. Shorter vectors are
    zero-padded. If an id has several vectors, the smallest is used. Empty input produces no rows, and other columns
    are ignored.
    """
    quantise_expr = f"greatest(floor({float(scale)}D * double(x)), {-_INT64_MAX}L)"
    columns = {
        "embedding": F.expr(f"transform(embedding, x -> {quantise_expr})"),
        "bucket": F.lit(0),
    }
    queries, corpus = (
        select_valid_vectors(df).withColumns(columns) for df in (queries, corpus)
    )
    queries, corpus = stage_vectors(queries), stage_vectors(
        prune_duplicate_vectors(corpus, k)
    )
    search = TiledSearch(
        partial(_search_tile, k),
        max(queries.width, corpus.width),
        np.int64,
        shard_rows,
        block_rows,
    )
    return rank_matches(search.matches(queries.rows, corpus.rows), k)


class ImpactIndex:
    """Impact-ordered inverted index for one shard. ``postings_read`` counts postings scanned across all searches."""

    def __init__(self, shard: Vectors) -> None:
        self.shard, self.postings_read = shard, 0
        self._longest = np.linalg.norm(shard.matrix, axis=1).max()
        shift = max(int(np.abs(shard.matrix).max()).bit_length() - _IMPACT_BITS, 0)
        quantised = (np.sign(shard.matrix) * (np.abs(shard.matrix) >> shift)).astype(
            np.int8
        )
        dimensions, rows = np.nonzero(quantised.T)
        impacts = quantised[rows, dimensions]
        order = np.lexsort((impacts, -np.abs(impacts)))
        dimensions, rows, impacts = dimensions[order], rows[order], impacts[order]
        segments = (
            (int(impacts[start]) << shift, dimensions[start], rows[start:end])
            for start, end in pairwise(run_offsets(impacts, dimensions))
        )

        # Early termination is checked each time the impact halves. Each such tier stores the residual norms after it.
        residuals, self._tiers = shard.matrix.copy(), []
        for _, group in groupby(segments, lambda segment: segment[0].bit_length()):
            tier = list(group)
            for impact, dimension, postings in tier:
                residuals[postings, dimension] -= impact
            self._tiers.append((tier, np.linalg.norm(residuals, axis=1)))

    def search(self, queries: Vectors, k: int) -> pa.RecordBatch:
        # Partial scores are bounded by the product of the norms, so a narrow accumulator dtype is usually enough.
        score_bound = max(np.linalg.norm(queries.matrix, axis=1).max(), 1) * max(
            self._longest, 1
        )
        if score_bound >= _MAX_SAFE_SCORE:
            return self._search_without_bounds(queries, k)
        weights = np.ascontiguousarray(
            queries.matrix.T, np.min_scalar_type(-2 * int(score_bound))
        )
        accumulators = np.zeros((len(self.shard.ids), len(queries.ids)), weights.dtype)
        is_candidate = queries.ids[:, None] != self.shard.ids
        sample = slice(0, _TRIAL_QUERIES)
        for tier, residual_norms in self._tiers if len(self.shard.ids) > k else ():
            for impact, dimension, postings in tier:
                accumulators[postings] += impact * weights[dimension]
                self.postings_read += len(postings)
            # Checking the bound costs as much as scanning many postings, so try a sample of the queries first.
            if tier is self._tiers[-1][0] or _within_rescore_budget(
                self._possible(
                    queries.pick(sample), accumulators[:, sample], residual_norms, k
                ),
                k,
            ):
                is_candidate = self._possible(queries, accumulators, residual_norms, k)
                if _within_rescore_budget(is_candidate, k):
                    break
        query_indices, row_indices = np.nonzero(is_candidate)
        return top_k_matches(
            queries.ids[query_indices],
            self.shard.ids[row_indices],
            self._exact(queries, query_indices, row_indices),
            k,
        )

    def _search_without_bounds(self, queries: Vectors, k: int) -> pa.RecordBatch:
        """Search by brute force, clamping on overflow. Sums that wrap around are exact if the result fits in int64."""
        query_indices, row_indices = np.nonzero(queries.ids[:, None] != self.shard.ids)
        approx_scores = paired_inner_products(
            queries.matrix.astype(float),
            query_indices,
            self.shard.matrix.astype(float),
            row_indices,
        )
        limits = np.where(approx_scores > 0, _INT64_MAX, -_INT64_MAX)
        scores = np.where(
            np.abs(approx_scores) < 2.0**63,
            self._exact(queries, query_indices, row_indices),
            limits,
        )
        return top_k_matches(
            queries.ids[query_indices], self.shard.ids[row_indices], scores, k
        )

    def _possible(
        self,
        queries: Vectors,
        accumulators: np.ndarray,
        residual_norms: np.ndarray,
        k: int,
    ) -> np.ndarray:
        """Return a mask of rows whose upper bound reaches the lowest exact score in each query's current top ``k``."""
        is_other = queries.ids[:, None] != self.shard.ids
        scores = np.ascontiguousarray(accumulators.T).astype(np.int64)
        scores[~is_other] = -_INT64_MAX
        top_rows = np.argpartition(scores, -k)[:, -k:].ravel()
        thresholds = (
            self._exact(queries, np.arange(len(queries.ids)).repeat(k), top_rows)
            .reshape(-1, k)
            .min(axis=1)
        )
        # Inflate the norms slightly so that rounding error cannot make a bound too tight.
        scores += np.outer(
            np.linalg.norm(queries.matrix, axis=1) * (1 + 1e-9), residual_norms
        ).astype(np.int64)
        return is_other & (scores >= thresholds[:, None])

    def _exact(
        self, queries: Vectors, query_indices: np.ndarray, row_indices: np.ndarray
    ) -> np.ndarray:
        return paired_inner_products(
            queries.matrix, query_indices, self.shard.matrix, row_indices
        )


def _within_rescore_budget(is_candidate: np.ndarray, k: int) -> bool:
    return np.count_nonzero(is_candidate) <= _RESCORE_FACTOR * k * len(is_candidate)


def _search_tile(k: int, queries: Vectors, shard: Vectors) -> Iterator[pa.RecordBatch]:
    index = ImpactIndex(shard)
    return (index.search(batch, k) for batch in queries.blocks(_QUERY_BATCH_SIZE))
