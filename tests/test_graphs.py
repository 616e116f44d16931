import random
from collections import defaultdict

import pytest

from milepost.operators import components
from milepost.operators.components import find_connected_components
from milepost.operators.hierarchy import aggregate_subtrees, find_roots
from milepost.sources.workspace import stage_measured
from tests.builders import by_key, make_df


def make_chain(prefix, length, last_parent):
    return {
        f"{prefix}{i}": f"{prefix}{i + 1}" if i + 1 < length else last_parent
        for i in range(length)
    }


def make_edge_case_graph():
    """Build a graph with deep chains, cycles of several lengths with tails, a missing parent and a high-fanout node."""
    parents = {
        **make_chain("deep", 70, None),
        **make_chain("cut", 5, "nowhere"),
        **make_chain("tail", 20, "ring3"),
        "": None,
    }
    for prefix, length in [("self", 1), ("pair", 2), ("even", 16), ("ring", 67)]:
        parents |= make_chain(prefix, length, f"{prefix}0")
    rng = random.Random(11)
    for i in range(300):
        parents[f"leaf{i}"] = rng.choice(["deep9", rng.choice(list(parents))])
    return parents


def walk_ancestors(parents, node):
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, "loop" if node in path else "rooted" if node is None else "broken"


PARAMETRIZE_GRAPHS = pytest.mark.parametrize(
    "parents",
    [make_edge_case_graph(), make_chain("short", 4, None)],
    ids=["tangle", "chain"],
)


@PARAMETRIZE_GRAPHS
def test_roots_match_reference_traversal(spark, parents):
    traversals = {node: walk_ancestors(parents, node) for node in parents}
    assert by_key(
        find_roots(
            make_df(spark, {"node": "string", "parent": "string"}, parents.items())
        )
    ) == {
        node: (
            (status, None, None)
            if status == "loop"
            else (status, path[-1], len(path) - 1)
        )
        for node, (path, status) in traversals.items()
    }


@PARAMETRIZE_GRAPHS
def test_subtree_aggregates_count_each_node_once(spark, parents):
    rng = random.Random(12)
    values = {node: rng.choice([None, rng.randint(-9, 99)]) for node in parents}
    subtree_values = defaultdict(list)
    for node in parents:
        for ancestor in walk_ancestors(parents, node)[0]:
            subtree_values[ancestor] += [] if values[node] is None else [values[node]]

    rows = [
        (node, parent, values[node], values[node]) for node, parent in parents.items()
    ]
    nodes_df = make_df(
        spark,
        {"node": "string", "parent": "string", "total": "bigint", "peak": "bigint"},
        rows,
    )
    assert by_key(aggregate_subtrees(nodes_df, ["total"], ["peak"])) == {
        node: (sum(subtree), max(subtree)) if subtree else (None, None)
        for node, subtree in subtree_values.items()
    }


def test_connected_components_match_sequential_merge(spark):
    rng = random.Random(13)
    memberships = [
        (f"path{step:03}", f"step{step + offset}")
        for step in range(120)
        for offset in (0, 1)
    ]
    memberships += [(f"star{i}", "hub") for i in range(100)] * 2
    memberships += [
        (f"n{rng.randrange(200)}", rng.choice([None, f"l{rng.randrange(150)}"]))
        for _ in range(400)
    ]

    component_by_node, first_node_by_link = {
        node: {node} for node, _ in memberships
    }, {}
    for node, link in memberships:
        if link is not None:
            merged = (
                component_by_node[node]
                | component_by_node[first_node_by_link.setdefault(link, node)]
            )
            component_by_node |= dict.fromkeys(merged, merged)
    assert by_key(
        find_connected_components(
            make_df(spark, {"node": "string", "link": "string"}, memberships)
        )
    ) == {
        node: (min(component), len(component))
        for node, component in component_by_node.items()
    }


def test_parallel_links_are_deduplicated_as_nodes_merge(spark, monkeypatch):
    staged_row_counts = []

    def stage_and_record_count(df, /, **measures):
        staged_df, counts = stage_measured(df, **measures)
        staged_row_counts.append(counts["rows"])
        return staged_df, counts

    monkeypatch.setattr(components, "stage_measured", stage_and_record_count)
    memberships = [
        (f"n{step + offset}", f"l{step}.{i}")
        for step in range(30)
        for offset in (0, 1)
        for i in range(100)
    ]
    components_df = find_connected_components(
        make_df(spark, {"node": "string", "link": "string"}, memberships)
    )
    assert set(by_key(components_df).values()) == {("n0", 31)}
    assert staged_row_counts[0] == len(memberships) and sum(staged_row_counts[1:]) < 100
