"""Hierarchy traversal by pointer jumping, in O(log depth) passes.

Each node holds a pointer to an ancestor. A pass follows it ``HOPS_PER_PASS`` times, multiplying the distance
covered. Ancestor lists and the transitive closure are never materialised. Inputs have one row per ``node``, with
its ``parent``, and may contain dangling references or cycles.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import null_safe_join, union_all
from milepost.sources.workspace import stage, stage_measured

HOPS_PER_PASS = 4


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return each node's ``root``, its ``depth`` below that root, and a ``status``.

    The status is "rooted" if the root has no parent, "broken" if the root's parent does not exist, and "loop" if
    the path enters a cycle, in which case root and depth are null.
    """
    known_nodes = nodes.selectExpr("node", "true AS known")
    children = null_safe_join(
        nodes.filter("parent IS NOT NULL"), known_nodes, {"parent": "node"}, "left"
    )
    pointers = union_all(children, nodes.filter("parent IS NULL")).selectExpr(
        "node",
        "if(known, parent, node) AS root",
        "if(known, 1L, 0L) AS depth",
        "CASE WHEN parent IS NULL THEN 'rooted' WHEN known IS NULL THEN 'broken' END AS status",
    )
    resolved = []
    while True:
        pointers, counts = stage_measured(
            pointers, ended=F.count("status"), total=F.count("*")
        )
        resolved.append(pointers.filter("status IS NOT NULL"))
        pointers = pointers.filter("status IS NULL")
        # Each pass resolves at least the shallowest acyclic path. If none was resolved, only cyclic paths remain.
        if counts["ended"] in (0, counts["total"]):
            break
        next_hops = union_all(pointers, *resolved).selectExpr(
            "node", "struct(root, depth, status) AS onward"
        )
        for _ in range(HOPS_PER_PASS - 1):
            pointers = null_safe_join(
                pointers, next_hops, {"root": "node"}, "left"
            ).selectExpr(
                "node", "onward.root", "depth + onward.depth AS depth", "onward.status"
            )
    paths = union_all(*resolved, pointers.selectExpr("node", "'loop' AS status"))
    return paths.selectExpr("node", "status", "root", "int(depth) AS depth")


def aggregate_subtrees(
    nodes: DataFrame, sum_columns: Sequence[str], max_columns: Sequence[str] = ()
) -> DataFrame:
    """Roll up measures over each node and all of its descendants.

    Partial totals for descendants within a given distance are propagated up by multiples of that distance, giving
    totals within ``HOPS_PER_PASS`` times the distance. This would double count on a cycle, so every node in a
    cycle instead gets the totals of all nodes that lead into it.
    """
    measures = [*sum_columns, *max_columns]
    nodes = stage(nodes.select("node", "parent", *measures))
    active = nodes.selectExpr(
        "node", "parent AS jump", "true AS known", "node AS label", *measures
    )
    finished = []
    while True:
        # `reach` is the maximum hop count of any incoming value. A tree has a node of every reach up to its height,
        # so once no node has HOPS_PER_PASS - 1, all trees have converged and nodes with HOPS_PER_PASS are on cycles.
        state, counts = stage_measured(
            _propagate_to_ancestors(active, sum_columns, max_columns),
            unsettled=F.expr(
                f"count_if(reach = {HOPS_PER_PASS - 1} OR next_label > label)"
            ),
            looping=F.expr(f"count_if(reach = {HOPS_PER_PASS})"),
        )
        if not counts["unsettled"]:
            break
        is_active = F.expr(f"jump IS NOT NULL OR reach = {HOPS_PER_PASS}")
        finished.append(state.filter(~is_active))
        active = state.filter(is_active)

    tree_totals = (
        union_all(*finished, state.filter(f"reach < {HOPS_PER_PASS}"))
        .filter("known")
        .select("node", *measures)
    )
    if not counts["looping"]:
        return tree_totals
    cycle_nodes = state.filter(f"reach = {HOPS_PER_PASS}").select("node", "label")
    members = null_safe_join(
        state.filter("jump IS NOT NULL").select("node", "jump"),
        cycle_nodes,
        {"jump": "node"},
    )
    cycle_totals = (
        nodes.join(members, "node")
        .groupBy("label")
        .agg(*_conditional_aggregates(sum_columns, max_columns, "true"))
    )
    return tree_totals.unionByName(
        null_safe_join(cycle_nodes, cycle_totals, "label").drop("label")
    )


def _propagate_to_ancestors(
    active: DataFrame, sum_columns: Sequence[str], max_columns: Sequence[str]
) -> DataFrame:
    """Run one propagation pass. ``label``, the max node id seen in a subtree, converges to one value per cycle."""
    start_nodes = active.selectExpr("*", "node AS hop_0", "jump AS hop_1")
    paths = pointers = start_nodes.filter("jump IS NOT NULL")
    for hop in range(1, HOPS_PER_PASS):
        paths = _join_linked_nodes(
            paths, f"hop_{hop}", pointers.selectExpr("node", f"jump AS hop_{hop + 1}")
        )
    paths = union_all(paths, start_nodes.filter("jump IS NULL"))
    hop_columns = ", ".join(f"hop_{hop}" for hop in range(HOPS_PER_PASS + 1))
    messages = paths.selectExpr(
        "*", f"posexplode(array({hop_columns})) AS (hop, stop)"
    ).filter("stop IS NOT NULL")
    return messages.groupBy(F.col("stop").alias("node")).agg(
        F.expr(f"max(if(hop = 0, hop_{HOPS_PER_PASS}, NULL)) AS jump"),
        F.expr("max(hop = 0 AND known) AS known"),
        F.expr("max(hop) AS reach"),
        F.expr(f"max(if(hop = {HOPS_PER_PASS}, label, NULL)) AS next_label"),
        *_conditional_aggregates(
            sum_columns, ["label", *max_columns], f"hop < {HOPS_PER_PASS}"
        ),
    )


def _join_linked_nodes(
    df: DataFrame, link_column: str, targets: DataFrame
) -> DataFrame:
    """Left join each row to the target whose ``node`` matches its ``link_column``.

    Paths that ended on an earlier hop have a null link. They use their own node as the join key to avoid null skew.
    """
    keyed = df.selectExpr(
        "*",
        f"coalesce({link_column}, node) AS target",
        f"{link_column} IS NOT NULL AS is_linked",
    )
    join_keys = {"target": "node", "is_linked": "is_linked"}
    return null_safe_join(
        keyed, targets.withColumn("is_linked", F.lit(True)), join_keys, "left"
    ).drop(*join_keys)


def _conditional_aggregates(
    sum_columns: Sequence[str], max_columns: Sequence[str], condition: str
) -> list[Column]:
    agg_funcs = {
        **dict.fromkeys(sum_columns, "try_sum"),
        **dict.fromkeys(max_columns, "max"),
    }
    return [
        F.expr(f"{agg_func}(if({condition}, {name}, NULL)) AS {name}")
        for name, agg_func in agg_funcs.items()
    ]
