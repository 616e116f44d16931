"""Size-balanced sharding that keeps groups together, using Karmarkar-Karp differencing.

A *partial partition* holds one load per shard; each group starts as a partial partition with a single load.
The two with the largest spread are merged, pairing the heaviest load with the lightest, until one remains.
Their spreads mostly cancel, which gives a much tighter balance than greedy assignment.

Each task partitions one bundle of groups. Inputs larger than one bundle are assigned in three steps, each
starting from the shard loads of the previous steps:

1. Assign groups far above the mean size recursively. They are a small fraction of all groups.
2. Assign all bundles but one in parallel. Each balances an equal share of the loads from step 1.
3. Assign the last bundle, which corrects the few bytes of imbalance left by each of the others.
"""

import heapq
from collections.abc import Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.tasks import ensure_package_shipped
from milepost.operators.joins import lookup_join, union_all
from milepost.operators.running import RunningTotals
from milepost.sources.workspace import stage

# A group is large above this multiple of the mean size, so fewer than 1 / factor of all groups can be large.
_LARGE_GROUP_FACTOR = 32
_EMPTY = -1


def assign_shards(
    df: DataFrame, num_shards: int, bundle_groups: int = 32_768
) -> DataFrame:
    """Add a zero-based ``shard`` and ``slot``, the row's consecutive zero-based position within that shard.

    ``df`` must have a non-negative ``size`` and a ``group``; rows of the same group share a shard. Slots are
    ordered by row hash, so the members of a group are shuffled throughout their shard.
    ``bundle_groups`` is the approximate number of groups per task. The result is deterministic.

    A null size counts as 0, and null group keys form one group. Duplicate rows each get a slot. An oversized
    group is never split; the remaining groups are balanced across the other shards. With fewer groups than shards,
    some shards stay empty. Other columns pass through, but existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    rows = stage(
        df.drop("shard", "slot").selectExpr(
            "`group`", "coalesce(size, 0L) AS size", "struct(*) AS item"
        )
    )
    groups = stage(rows.groupBy("group").agg(F.sum("size").alias("size")))
    assigned = lookup_join(
        rows, _place(groups, num_shards, bundle_groups).drop("size"), "group"
    )
    # The tie-breaker lets even a large set of identical rows be numbered across multiple tasks.
    sort_exprs = [
        "xxhash64(string(item)) AS draw",
        "monotonically_increasing_id() AS tie",
    ]
    with_sort_keys = stage(assigned.selectExpr("item", "shard", *sort_exprs))
    numbered = RunningTotals(
        ["shard"], ["draw", "tie"], {"place": "1"}
    ).over_any_groups(with_sort_keys)
    return numbered.selectExpr("item.*", "shard", "place - 1 AS slot")


def write_shards(
    assigned: DataFrame, output_dir: str, file_rows: int = 100_000
) -> None:
    """Write the result of :func:`assign_shards` to a new directory as Parquet, partitioned as ``shard=<n>/chunk=<m>``.

    Chunk ``m`` is one sorted file with the ``file_rows`` slots starting at ``m * file_rows``. This lets many tasks
    write a shard, and lets a loader resume at any slot. An existing ``chunk`` column is replaced. Empty input
    produces no files.
    """
    chunked = assigned.withColumn("chunk", F.expr(f"slot DIV {file_rows}"))
    ordered = chunked.repartition("shard", "chunk").sortWithinPartitions(
        "shard", "chunk", "slot"
    )
    ordered.write.parquet(output_dir, partitionBy=["shard", "chunk"])


def partition_by_differencing(sizes: Sequence[int], loads: Sequence[int]) -> list[int]:
    """Return the shard index for each size, given the existing shard ``loads``."""
    num_shards = len(loads)
    # Merged items form a tree of parent pointers. Indices from len(sizes) onward represent the shards.
    parents = list(range(len(sizes) + num_shards))

    def make_heap_entry(index: int, subsets: list[tuple[int, int]]) -> tuple:
        subsets.sort(reverse=True)
        min_load = subsets[-1][0] if len(subsets) == num_shards else 0
        return min_load - subsets[0][0], index, subsets

    def pad_subsets(subsets: list[tuple[int, int]]) -> list[tuple[int, int]]:
        return subsets + [(0, _EMPTY)] * (num_shards - len(subsets))

    heap = [make_heap_entry(index, [(size, index)]) for index, size in enumerate(sizes)]
    heap.append(
        make_heap_entry(
            len(sizes), [(load, len(sizes) + shard) for shard, load in enumerate(loads)]
        )
    )
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, index, first), (_, _, second) = heapq.heappop(heap), heapq.heappop(heap)
        merged = []
        for (load, root), (other_load, other_root) in zip(
            pad_subsets(first), reversed(pad_subsets(second))
        ):
            child, parent = (
                (root, other_root) if root < other_root else (other_root, root)
            )
            if child != _EMPTY:
                parents[child] = parent
            if parent != _EMPTY:
                merged.append((load + other_load, parent))
        heapq.heappush(heap, make_heap_entry(index, merged))

    for index in reversed(range(len(sizes))):
        parents[index] = parents[parents[index]]
    return [root - len(sizes) for root in parents[: len(sizes)]]


def _place(groups: DataFrame, num_shards: int, bundle_groups: int) -> DataFrame:
    num_groups, mean_size = groups.agg(F.count("*"), F.avg("size")).first()
    num_bundles = ceil(num_groups / bundle_groups)
    bundled = groups.withColumn(
        "bundle", F.pmod(F.xxhash64("group"), F.lit(max(num_bundles, 1)))
    )
    if num_bundles <= 1:
        return _assign_bundles(bundled, [0] * num_shards)

    is_large = F.col("size") > _LARGE_GROUP_FACTOR * mean_size
    large = _place(groups.filter(is_large), num_shards, bundle_groups)
    small = bundled.filter(~is_large)
    bulk = _assign_bundles(
        small.filter("bundle > 0"),
        [load // num_bundles for load in _compute_shard_loads(large, num_shards)],
    )
    last_bundle = _assign_bundles(
        small.filter("bundle = 0"),
        _compute_shard_loads(union_all(large, bulk), num_shards),
    )
    return union_all(large, bulk, last_bundle)


def _assign_bundles(groups: DataFrame, loads: list[int]) -> DataFrame:
    schema = groups.selectExpr("`group`", "size", "int(NULL) AS shard").schema
    bundles = ensure_package_shipped(groups).groupBy("bundle")
    return stage(
        bundles.applyInArrow(lambda bundle: _assign_bundle(bundle, loads), schema)
    )


def _assign_bundle(bundle: pa.Table, loads: list[int]) -> pa.Table:
    ordered = bundle.select(["group", "size"]).sort_by("group")
    return ordered.append_column(
        "shard",
        pa.array(
            partition_by_differencing(ordered["size"].to_pylist(), loads), pa.int32()
        ),
    )


def _compute_shard_loads(assigned: DataFrame, num_shards: int) -> list[int]:
    totals = dict(assigned.groupBy("shard").sum("size").collect())
    return [totals.get(shard, 0) for shard in range(num_shards)]
