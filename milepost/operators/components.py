"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.operators.joins import null_safe_join
from milepost.sources.workspace import stage, stage_measured


def find_connected_components(memberships: DataFrame) -> DataFrame:
    """Group the nodes that share a non-null link, directly or transitively.

    ``memberships`` has ``node`` and ``link``. The result has one row per node, with the minimum node
    of its component as ``group_id``, and ``group_size``.

    Links are never expanded into node pairs. Each iteration merges every node into its minimum-hash
    neighbour, and merges links that have the same minimum-hash member (their hub). Node and link counts
    thus shrink by a constant factor on average, even with long chains or heavily skewed links.
    """
    memberships = stage(memberships.distinct())
    leader_mappings = [
        memberships.select("node").distinct().selectExpr("node", "node AS leader")
    ]
    active_links = memberships.filter("link IS NOT NULL")
    for seed in count():
        merged, metrics = stage_measured(
            _pick_leaders(active_links, seed), rows=F.count("*")
        )
        if not metrics["rows"]:
            break
        leader_mappings.append(merged.select("node", "leader").distinct())
        active_links = merged.selectExpr("leader AS node", "hub AS link").distinct()

    # Compose the mappings in reverse order, starting with the last and smallest.
    labels = leader_mappings.pop()
    for mapping in reversed(leader_mappings):
        joined = null_safe_join(
            mapping,
            labels.selectExpr("node", "leader AS later"),
            {"leader": "node"},
            "left",
        )
        labels = joined.selectExpr("node", "coalesce(later, leader) AS leader")
    labels = stage(labels)
    components = labels.groupBy("leader").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return null_safe_join(labels, components, "leader").drop("leader")


def _pick_leaders(memberships: DataFrame, seed: int) -> DataFrame:
    """Return the memberships of links with at least two nodes, with each link's ``hub`` and each node's ``leader``."""
    hubs = memberships.groupBy("link").agg(
        F.expr(f"min(struct(xxhash64(node, {seed}) AS draw, node)) AS hub"),
        F.expr("count(*) AS members"),
    )
    shared_links = null_safe_join(
        memberships, hubs.filter("members > 1").drop("members"), "link"
    )
    leaders = shared_links.groupBy("node").agg(F.expr("min(hub).node AS leader"))
    return null_safe_join(
        shared_links.selectExpr("node", "hub.node AS hub"), leaders, "node"
    )
