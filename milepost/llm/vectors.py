"""Prepare embeddings for vector search: row validation and conversion to matrices within a task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from milepost.llm.tasks import ensure_package_shipped
from milepost.sources.workspace import stage_measured

MAX_CELLS_PER_BATCH = 1 << 20


class Vectors(NamedTuple):
    ids: np.ndarray
    matrix: np.ndarray

    @classmethod
    def of(
        cls, batch: pa.RecordBatch, width: int, dtype: type = np.float64
    ) -> "Vectors":
        """Build from the ``vec_id`` and ``embedding`` columns, zero-padding shorter vectors to ``width``."""
        embeddings = batch["embedding"]
        matrix = np.zeros((len(batch), width), dtype)
        matrix[np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]] = (
            embeddings.flatten().to_numpy()
        )
        return cls(batch["vec_id"].to_numpy(), matrix)

    def pick(self, selection: np.ndarray | slice) -> "Vectors":
        return Vectors(self.ids[selection], self.matrix[selection])

    def blocks(self, size: int) -> Iterator["Vectors"]:
        return (
            self.pick(slice(start, start + size))
            for start in range(0, len(self.ids), size)
        )


class StagedVectors(NamedTuple):
    rows: DataFrame
    size: int
    width: int


def select_valid_vectors(df: DataFrame, condition: str = "true") -> DataFrame:
    """Return one ``embedding`` per non-null ``vec_id``: the minimum of those that are finite and meet ``condition``."""
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    with_ids = (
        ensure_package_shipped(df)
        .selectExpr("bigint(vec_id) AS vec_id", "embedding")
        .filter("vec_id IS NOT NULL")
    )
    return (
        with_ids.filter(is_finite)
        .filter(condition)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def prune_duplicate_vectors(corpus: DataFrame, k: int) -> DataFrame:
    """Drop duplicate vectors that cannot appear in any query's top ``k``.

    Identical vectors score equally and ties go to the smaller id, so only the first ``k`` duplicates are needed,
    plus one in case the query itself is among them.
    """
    row_number = F.row_number().over(Window.partitionBy("embedding").orderBy("vec_id"))
    return (
        corpus.withColumn("place", row_number)
        .filter(F.col("place") <= k + 1)
        .drop("place")
    )


def stage_vectors(df: DataFrame) -> StagedVectors:
    staged, metrics = stage_measured(
        df, count=F.count("*"), width=F.max(F.size("embedding"))
    )
    return StagedVectors(staged, metrics["count"], metrics["width"] or 1)


def paired_inner_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the inner product of each pair of rows, summing the terms sequentially from first to last."""
    products = np.zeros(len(left_rows), left.dtype)
    batch_size = max(MAX_CELLS_PER_BATCH // left.shape[1], 1)
    for start in range(0, len(products), batch_size):
        pairs = slice(start, start + batch_size)
        products[pairs] += (left[left_rows[pairs]] * right[right_rows[pairs]]).cumsum(
            axis=1
        )[:, -1]
    return products
