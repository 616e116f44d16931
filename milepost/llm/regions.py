"""Distributed similarity join using recursive metric-space partitioning.

A region that fits in one task is joined locally. A larger one is split into Voronoi cells around pivots chosen
from a sample of its members, with the sets near a boundary replicated across it; each cell is then processed
recursively. A region that splitting no longer shrinks is treated as one dense cluster. Its *core* members are
known to be connected, so they are not compared with each other. The remaining pairs are compared in tiles of
two blocks, with each tile sized to fit in a task.

The core consists of all sets reachable through similarity links from a few sampled *anchors*, which covers
nearly all of a near-duplicate cluster in linear time. If every link must be counted, the core is limited to the
sets within half the radius of the pivot, which form a clique by the triangle inequality.

A member row has ``region``, ``node``, ``copies`` (the number of duplicates it represents), ``marks`` and ``shingles``.
"""

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import compress, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm import metric_space
from milepost.llm.arrays import coalesce_batches, group_batches_by_key
from milepost.operators.joins import union_all
from milepost.sources.workspace import stage, stage_measured

_MEMBER_COLUMNS = ["node", "copies", "marks", "shingles"]
# A set adds one unit of task load per this many hashes, rounded up.
_HASHES_PER_LOAD_UNIT = 1024
# Rim members are compared with all members. Core-core pairs and met-met pairs (already compared elsewhere) are skipped.
_ROLES = ["rim", "core", "met"]
_RIM, _CORE, _MET = range(3)
_EPSILON = 1e-9
# One row per Voronoi ``cell`` of a parent region. ``mark`` is the most frequent mark in the parent's sample.
_PIVOT_SCHEMA = pa.schema(
    {
        "parent": pa.int64(),
        "cell": pa.int64(),
        "pivot": pa.binary(),
        "anchors": pa.list_(pa.binary()),
    }
    | {"mark": pa.int64()}
)


@dataclass(frozen=True)
class RegionJoin:
    """Similarity self-join within regions. ``task_load`` is the number of typical-size sets that one task compares."""

    threshold: Fraction
    task_load: int
    count_links: bool

    def links(self, members_df: DataFrame) -> DataFrame:
        """Return ``node``, ``link`` and ``partners`` rows. A node may have several rows, but never one per pair.

        Nodes with the same ``link`` are connected. With ``count_links``, a node's ``partners`` sum to the total
        ``copies`` of all nodes similar to it.
        """
        members_df = stage(
            members_df.withColumn("role", F.lit(_RIM)).withColumn(
                "parent_load", F.lit(None).cast("long")
            )
        )
        task_dfs, core_link_dfs = [], []
        for level in count():
            large_regions_df, region_counts = stage_measured(
                self._large_regions(members_df),
                all=F.count("*"),
                dense=F.count_if("dense"),
            )
            small_df = members_df.join(large_regions_df, "region", "left_anti")
            task_dfs.append(
                small_df.select(F.col("region").alias("task"), *_MEMBER_COLUMNS)
            )
            if region_counts["dense"]:
                dense_df = members_df.join(large_regions_df.where("dense"), "region")
                task_dfs.append(_tiles(dense_df))
                core_df = dense_df.where(F.col("role") == _CORE)
                core_link_dfs.append(
                    core_df.selectExpr(
                        "node", "core_node AS link", "core_copies - copies AS partners"
                    )
                )
            if region_counts["dense"] == region_counts["all"]:
                break
            members_df = stage(
                self._split(members_df, large_regions_df.where("NOT dense"), level)
            )

        partitioned_df = (
            union_all(*task_dfs).repartition("task").sortWithinPartitions("task")
        )
        schema = members_df.selectExpr(
            "node", "node AS link", "copies AS partners"
        ).schema
        return union_all(
            partitioned_df.mapInArrow(self._join_tasks, schema), *core_link_dfs
        )

    def _large_regions(self, members_df: DataFrame) -> DataFrame:
        load = F.ceil(F.length("shingles") / (8 * _HASHES_PER_LOAD_UNIT))
        in_core = F.col("role") == _CORE
        block_counts = (
            F.least(
                F.count_if(F.col("role") == role),
                F.ceil(
                    F.sum(F.when(F.col("role") == role, load).otherwise(0))
                    / (self.task_load / 2)
                ),
            ).alias(f"{name}_blocks")
            for role, name in enumerate(_ROLES)
        )
        regions_df = members_df.groupBy("region").agg(
            F.count("*").alias("members"),
            F.sum(load).alias("load"),
            F.coalesce(F.sum(load) > 0.8 * F.max("parent_load"), F.lit(False)).alias(
                "dense"
            ),
            F.min("node").alias("least_node"),
            F.min(F.when(in_core, F.col("node"))).alias("core_node"),
            F.sum(F.when(in_core, F.col("copies"))).alias("core_copies"),
            *block_counts,
        )
        return regions_df.where(
            (F.col("load") > self.task_load) & (F.col("members") > 2)
        )

    def _split(
        self, members_df: DataFrame, regions_df: DataFrame, level: int
    ) -> DataFrame:
        members_df = members_df.join(regions_df, "region").withColumn(
            "draw", F.xxhash64("node", F.lit(level))
        )
        is_sampled = F.pmod("draw", "members") < metric_space.PIVOT_SAMPLE_SIZE
        sample_df = members_df.where(
            is_sampled | (F.col("node") == F.col("least_node"))
        )
        pivots_df = sample_df.groupBy("region").applyInArrow(
            lambda sample: self._pivots(sample), from_arrow_schema(_PIVOT_SCHEMA)
        )

        num_chunks = F.ceil(F.col("load") / self.task_load)
        chunk_id = F.explode(F.sequence(F.lit(0), num_chunks - 1)).alias("part")
        chunk_pivots_df = pivots_df.join(
            regions_df, F.col("parent") == F.col("region")
        ).select(*_PIVOT_SCHEMA.names, chunk_id)
        chunked_df = members_df.select(
            "region",
            "load",
            *_MEMBER_COLUMNS,
            F.pmod("draw", num_chunks).alias("chunk"),
        )
        schema = chunked_df.selectExpr(
            "*", "chunk AS cell", "true AS guest", "0 AS role"
        ).schema
        cogrouped = chunked_df.groupBy("region", "chunk").cogroup(
            chunk_pivots_df.groupBy("parent", "part")
        )
        assigned_df = cogrouped.applyInArrow(
            lambda chunk, pivots: self._place(chunk, pivots), schema
        )
        return assigned_df.select(
            F.xxhash64("region", "cell").alias("region"),
            "node",
            "copies",
            _append_mark_if(F.col("guest"), F.xxhash64("region")).alias("marks"),
            "shingles",
            "role",
            F.col("load").alias("parent_load"),
        )

    def _pivots(self, sample: pa.Table) -> pa.Table:
        sets = _decode_shingle_sets(sample.sort_by("draw")["shingles"])
        pivots = metric_space.choose_pivots(sets)
        primary_cells, _ = metric_space.voronoi_partition(
            metric_space.jaccard_distances(sets, pivots), float(1 - self.threshold)
        )
        mark_counts = Counter(
            mark
            for member_marks in sample["marks"].to_pylist()
            for mark in member_marks
        )
        parent = sample["region"][0].as_py()
        top_mark = max(sorted(mark_counts), key=mark_counts.get, default=None)

        def build_pivot_row(cell: int, pivot: np.ndarray) -> dict:
            anchors = metric_space.largest_component(
                list(compress(sets, primary_cells == cell)), self.threshold
            )
            return dict(
                zip(
                    _PIVOT_SCHEMA.names,
                    (
                        parent,
                        cell,
                        pivot.tobytes(),
                        [anchor.tobytes() for anchor in anchors],
                        top_mark,
                    ),
                )
            )

        return pa.Table.from_pylist(
            [build_pivot_row(cell, pivot) for cell, pivot in enumerate(pivots)],
            _PIVOT_SCHEMA,
        )

    def _place(self, chunk: pa.Table, pivots: pa.Table) -> pa.Table:
        """Assign members to Voronoi cells, returning one row per assignment with the member's role in that cell."""
        radius = float(1 - self.threshold)
        sets = _decode_shingle_sets(chunk["shingles"])
        pivots = pivots.sort_by("cell")
        pivot_distances = (
            metric_space.jaccard_distances(sets, _decode_shingle_sets(pivots["pivot"]))
            if sets
            else np.zeros((0, 1))
        )
        primary_cells, membership = metric_space.voronoi_partition(
            pivot_distances, radius
        )
        rows, cells = np.nonzero(membership)
        is_replica = cells != primary_cells[rows]

        marks = chunk["marks"].to_pylist()
        top_mark = pivots["mark"][0].as_py()
        roles = np.array(
            [_MET if top_mark in member_marks else _RIM for member_marks in marks],
            np.int32,
        )[rows]
        if self.count_links:
            is_central = np.array(
                [not member_marks for member_marks in marks], bool
            ) & (pivot_distances.min(axis=1) <= radius / 2 - _EPSILON)
            roles[is_central[rows] & ~is_replica] = _CORE
        else:
            for cell, anchors in enumerate(pivots["anchors"]):
                indices = np.flatnonzero(cells == cell)
                cell_sets = [sets[row] for row in rows[indices]]
                roles[
                    indices[
                        metric_space.reachable_from(
                            _decode_shingle_sets(anchors.values),
                            cell_sets,
                            self.threshold,
                        )
                    ]
                ] = _CORE
        assigned = chunk.take(rows)
        return pa.table(
            [*assigned.columns, cells, is_replica, roles],
            [*assigned.column_names, "cell", "guest", "role"],
        )

    def _join_tasks(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return coalesce_batches(
            self._join_task(batch) for batch in group_batches_by_key(batches, "task")
        )

    def _join_task(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        marks = [
            np.array(member_marks, np.int64)
            for member_marks in batch["marks"].to_pylist()
        ]
        adjacency = metric_space.join_region(
            _decode_shingle_sets(batch["shingles"]), self.threshold, marks
        )
        roots = metric_space.component_roots(adjacency)
        partner_counts = adjacency @ batch["copies"].to_numpy()
        result = pa.record_batch(
            {
                "node": batch["node"],
                "link": batch["node"].take(roots),
                "partners": partner_counts,
            }
        )
        return result.filter(partner_counts > 0)


def _tiles(dense: DataFrame) -> DataFrame:
    """Hash-partition members into single-role blocks and replicate them to one task per block pair to be compared."""
    blocked_df = dense.withColumns(
        {
            "own": F.expr("array(rim_blocks, core_blocks, met_blocks)[role]"),
            "first": F.expr("array(0, rim_blocks, rim_blocks + core_blocks)[role]"),
        }
    ).withColumns(
        {
            "block": F.expr("first + pmod(xxhash64(node), own)"),
            "skipped": F.when(F.col("role") == _RIM, 0).otherwise(F.col("own")),
        }
    )
    num_pairs = F.expr("rim_blocks + core_blocks + met_blocks - skipped")
    replicated_df = blocked_df.where(num_pairs > 0).withColumn(
        "turn", F.explode(F.sequence(F.lit(0), num_pairs - 1))
    )
    paired_df = replicated_df.withColumn(
        "other", F.expr("if(turn < first, turn, turn + skipped)")
    )
    # In a cross-block tile, mark members with their block so that within-block pairs are not compared again.
    marked_df = paired_df.withColumn(
        "marks",
        _append_mark_if(F.expr("other != block"), F.xxhash64("block", "region")),
    )
    task_id = F.xxhash64(
        "region", F.least("block", "other"), F.greatest("block", "other")
    )
    return marked_df.select(task_id.alias("task"), *_MEMBER_COLUMNS)


def _append_mark_if(condition: Column, mark: Column) -> Column:
    return F.when(condition, F.array_append("marks", mark)).otherwise(F.col("marks"))


def _decode_shingle_sets(shingles: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    return [np.frombuffer(hashes, np.uint64) for hashes in shingles.to_pylist()]
