"""Multiprobe cross-polytope LSH (Andoni, Indyk, Laarhoven, Razenshteyn and Schmidt, NIPS 2015)."""

from dataclasses import dataclass
from math import ceil, log2

import numpy as np

_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column. The column length must be a power of two."""
    width = len(columns)
    result = columns.copy()
    half = 1
    while half < width:
        pairs = result.reshape(width // (2 * half), 2, half * columns.shape[1])
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        half *= 2
    return result / width**0.5


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes ``width``-dimensional vectors by direction into ``2 ** bits`` buckets per table.

    ``width`` must be a power of two. A bucket id encodes the nearest signed axis under each of several pseudo-random
    rotations, the last of which may use only a subset of the axes. Bucket ids are unique across tables.
    """

    width: int
    bits: int
    tables: int
    seed: int = 0

    @classmethod
    def for_corpus(
        cls, rows: int, dimensions: int, tables: int, bucket_rows: int, seed: int
    ) -> "CrossPolytopeHash":
        """Create a hash sized for about ``bucket_rows`` rows per bucket, using at least one full polytope."""
        width = 1 << (dimensions - 1).bit_length()
        return cls(
            width,
            max(width.bit_length(), ceil(log2(max(rows, 1) / bucket_rows))),
            tables,
            seed,
        )

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to contain neighbours, per vector and table.

        The vector's own bucket comes first.
        """
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.ascontiguousarray(
            (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).T, np.float32
        )
        return np.stack(
            [
                self._table_probes(unit_vectors, table, num_probes)
                for table in range(self.tables)
            ],
            axis=1,
        )

    def _table_probes(
        self, unit_vectors: np.ndarray, table: int, num_probes: int
    ) -> np.ndarray:
        """Return each vector's lowest-cost buckets in one table.

        The cost of an axis is its squared gap to the nearest axis. The cost of a bucket is the sum over its axes.
        """
        num_vectors = unit_vectors.shape[1]
        buckets = np.full((num_vectors, 1), table)
        costs = np.zeros((num_vectors, 1), np.float32)
        bits_per_polytope = self.width.bit_length()
        for rotation, bits_used in enumerate(range(0, self.bits, bits_per_polytope)):
            num_vertices = 1 << min(bits_per_polytope, self.bits - bits_used)
            rotated = self._rotate(unit_vectors, table, rotation)[: num_vertices // 2].T
            signed = np.hstack([rotated, -rotated])
            axis_costs = (signed.max(axis=1, keepdims=True) - signed) ** 2
            total_costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                num_vectors, -1
            )
            best = (
                total_costs.argmin(axis=1, keepdims=True)
                if num_probes == 1
                else total_costs.argsort(kind="stable")[:, :num_probes]
            )
            buckets = (
                np.take_along_axis(buckets, best // num_vertices, axis=1) * num_vertices
                + best % num_vertices
            )
            costs = np.take_along_axis(total_costs, best, axis=1)
        return buckets

    def _rotate(self, columns: np.ndarray, table: int, rotation: int) -> np.ndarray:
        rng = np.random.default_rng([self.seed, table, rotation])
        for signs in rng.choice(
            np.array([-1, 1], np.float32), (_ROUNDS, self.width, 1)
        ):
            columns = hadamard_transform(columns * signs)
        return columns
