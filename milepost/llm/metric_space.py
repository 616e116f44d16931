"""Pivot selection, Voronoi partitioning and exact similarity joins over the sets within one task.

Each set is a non-empty, sorted array of distinct hashes. Partitioning relies only on the fact that Jaccard
distance satisfies the triangle inequality.

A set may be replicated to several regions. To join each pair in only one of them, every replica carries *marks*:
two sets that share a mark are compared in another region and skipped in this one.
"""

from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import compress

import numpy as np

from milepost.llm.arrays import (
    counts_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)

PIVOT_SAMPLE_SIZE = 48

# Radius of a region around its pivot. Sets farther than this from every pivot form the outer region.
_CLUSTER_RADIUS = 0.5
_MAX_PIVOTS = 16
_LEAF_SIZE = 32
# Widen the windows by this tolerance to allow for floating-point error in the distances.
_EPSILON = 1e-9
_COLUMN_BATCH_SIZE = 2048

Sets = Sequence[np.ndarray]


def jaccard_distances(sets: Sets, pivots: Sets) -> np.ndarray:
    """Return the Jaccard distance from each set (row) to each pivot (column)."""
    sizes = np.array([len(members) for members in sets])
    flat_hashes = np.concatenate(sets)
    starts = counts_to_offsets(sizes)[:-1]
    columns = []
    for pivot in pivots:
        overlaps = np.add.reduceat(
            pivot.take(pivot.searchsorted(flat_hashes), mode="clip") == flat_hashes,
            starts,
            dtype=np.int64,
        )
        columns.append(1 - overlaps / (sizes + len(pivot) - overlaps))
    return np.column_stack(columns)


def choose_pivots(sample: Sets) -> list[np.ndarray]:
    """Return one pivot per cluster of the sample, made of the hashes found in at least half of the cluster's sets.

    This consensus set is closer to a group of near duplicates than any individual member is.
    """
    pivots = []
    while sample and len(pivots) < _MAX_PIVOTS:
        is_near = jaccard_distances(sample, sample[:1])[:, 0] <= _CLUSTER_RADIUS
        cluster = [members for members, near in zip(sample, is_near) if near]
        hashes, counts = np.unique(np.concatenate(cluster), return_counts=True)
        pivots.append(hashes[2 * counts >= len(cluster)])
        sample = [members for members, near in zip(sample, is_near) if not near]
    return pivots


def voronoi_partition(
    pivot_distances: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each set's home region and a membership matrix of sets (rows) by regions (columns, outer region last).

    Two sets within ``radius`` are co-located in the lower-numbered of their home regions. If y's home pivot is p
    and x is within the radius of y, then by the triangle inequality p is at most two radii farther from x than x's
    nearest pivot is, and at most ``_CLUSTER_RADIUS + radius`` away. All such x form the window of p and are
    replicated to its region.
    """
    min_distances = pivot_distances.min(axis=1, keepdims=True)
    regions = np.arange(pivot_distances.shape[1] + 1)
    home_regions = np.where(
        min_distances[:, 0] <= _CLUSTER_RADIUS,
        pivot_distances.argmin(axis=1),
        regions[-1],
    )
    in_window = (
        pivot_distances
        <= np.minimum(min_distances + 2 * radius, _CLUSTER_RADIUS + radius) + _EPSILON
    )
    is_replica = np.pad(in_window, ((0, 0), (0, 1))) & (regions < home_regions[:, None])
    return home_regions, is_replica | (regions == home_regions[:, None])


def join_region(sets: Sets, threshold: Fraction, marks: Sets = ()) -> np.ndarray:
    """Return the symmetric adjacency matrix of pairs with similarity of at least ``threshold`` and no shared mark."""
    adjacency = np.zeros((len(sets), len(sets)), bool)
    for leaf in _split_into_leaves(sets, np.arange(len(sets)), float(1 - threshold)):
        members = [sets[index] for index in leaf]
        sizes = np.array([len(hashes) for hashes in members])
        overlaps = _intersection_sizes(members)
        union_sizes = sizes[:, None] + sizes - overlaps
        adjacency[np.ix_(leaf, leaf)] |= (
            threshold.denominator * overlaps >= threshold.numerator * union_sizes
        )
    np.fill_diagonal(adjacency, False)
    return (
        adjacency & (_intersection_sizes(marks) == 0)
        if any(map(len, marks))
        else adjacency
    )


def component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Return the smallest index in each node's connected component, given a symmetric adjacency matrix."""
    roots = np.arange(len(adjacency))
    while True:
        new_roots = np.where(adjacency, roots, roots[:, None]).min(axis=1)
        np.minimum.at(new_roots, roots, new_roots.copy())
        new_roots = new_roots[new_roots]
        if np.array_equal(new_roots, roots):
            return roots
        roots = new_roots


def largest_component(sets: Sets, threshold: Fraction) -> list[np.ndarray]:
    if not sets:
        return []
    roots = component_roots(join_region(sets, threshold))
    return list(compress(sets, roots == np.bincount(roots).argmax()))


def reachable_from(anchors: Sets, sets: Sets, threshold: Fraction) -> np.ndarray:
    """Return a mask of the sets connected to an anchor, either directly or through other ``sets``."""
    if not anchors:
        return np.zeros(len(sets), bool)
    return component_roots(join_region([*anchors, *sets], threshold))[
        len(anchors) :
    ] < len(anchors)


def _split_into_leaves(
    sets: Sets, region: np.ndarray, radius: float
) -> Iterator[np.ndarray]:
    """Recursively partition a region while each split saves at least a quarter of the comparisons."""
    if len(region) > _LEAF_SIZE:
        members = [sets[index] for index in region]
        pivots = choose_pivots(members[:: 1 + len(members) // PIVOT_SAMPLE_SIZE])
        _, membership = voronoi_partition(jaccard_distances(members, pivots), radius)
        if 4 * (membership.sum(axis=0) ** 2).sum() <= 3 * len(region) ** 2:
            for in_subregion in membership.T:
                yield from _split_into_leaves(sets, region[in_subregion], radius)
            return
    if len(region) > 1:
        yield region


def _intersection_sizes(sets: Sets) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes. Diagonal entries are not meaningful."""
    flat_hashes = np.concatenate(sets)
    order = np.argsort(flat_hashes)
    frequencies = np.diff(run_offsets(flat_hashes[order]))
    rows = offsets_to_parent_indices(
        counts_to_offsets([len(members) for members in sets])
    )[order][np.repeat(frequencies > 1, frequencies)]
    offsets = counts_to_offsets(frequencies[frequencies > 1])

    overlaps = np.zeros((len(sets), len(sets)), np.int64)
    for start in range(0, len(offsets) - 1, _COLUMN_BATCH_SIZE):
        batch_offsets = offsets[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(sets), len(batch_offsets) - 1), np.float32)
        incidence[
            rows[batch_offsets[0] : batch_offsets[-1]],
            offsets_to_parent_indices(batch_offsets),
        ] = 1
        overlaps += (incidence @ incidence.T).astype(np.int64)
    return overlaps
