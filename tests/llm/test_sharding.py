import zlib
from collections import Counter, defaultdict
from random import Random
from statistics import median

import pyarrow.parquet as pq
import pytest

from milepost.llm.jobs import balanced_shards
from milepost.llm.sharding import assign_shards, partition_by_differencing, write_shards
from tests.builders import make_arrow_table, row_multiset, make_df, write_sources
from tests.llm.corpora import DOCUMENTS_SCHEMA, with_conflicting_columns

ITEMS_SCHEMA = {"id": "bigint", "group": "string", "size": "bigint"}


def compute_shard_loads(sizes, shards, num_shards):
    loads = [0] * num_shards
    for size, shard in zip(sizes, shards):
        loads[shard] += size or 0
    return loads


def assert_groups_colocated_and_slots_contiguous(rows):
    shards_by_group = defaultdict(set)
    slots_by_shard = defaultdict(list)
    for row in rows:
        shards_by_group[row.group].add(row.shard)
        slots_by_shard[row.shard].append(row.slot)
    assert all(len(shards) == 1 for shards in shards_by_group.values())
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )


def test_differencing_balances_better_than_greedy_largest_first():
    # Greedy largest-first assignment would give loads of 17 and 13.
    assert sorted(
        compute_shard_loads(
            [8, 7, 6, 5, 4], partition_by_differencing([8, 7, 6, 5, 4], [0, 0]), 2
        )
    ) == [14, 16]

    sizes = Random(1).sample(range(1, 10**6), 2000)
    greedy_loads = [0] * 16
    for size in sorted(sizes, reverse=True):
        greedy_loads[greedy_loads.index(min(greedy_loads))] += size
    loads = compute_shard_loads(sizes, partition_by_differencing(sizes, [0] * 16), 16)
    assert 10 * (max(loads) - min(loads)) < max(greedy_loads) - min(greedy_loads)


def test_differencing_balances_uneven_initial_loads():
    assert Counter(partition_by_differencing([1] * 9, [7, 0, 5])) == {1: 7, 2: 2}


def test_multiple_bundles_balance_shards_despite_oversized_group(spark, like_a_cluster):
    rng = Random(2)
    rows = [
        (item_id, f"g{rng.randrange(2500)}", int(rng.lognormvariate(5, 1)))
        for item_id in range(4000)
    ]
    rows += [(4000 + i, "copies", 300) for i in range(2000)] + [(6000, "long", 30_000)]
    items = make_df(spark, ITEMS_SCHEMA, rows)
    assignments = assign_shards(items, 8, bundle_groups=400).collect()

    assert Counter(row[:3] for row in assignments) == Counter(rows)
    assert_groups_colocated_and_slots_contiguous(assignments)
    *other_loads, max_load = sorted(
        compute_shard_loads(*zip(*((row.size, row.shard) for row in assignments)), 8)
    )
    assert max_load == 600_000
    assert (
        other_loads[-1] - other_loads[0] < median(row.size for row in assignments) / 10
    )
    assert row_multiset(
        assign_shards(items.repartition(3), 8, bundle_groups=400)
    ) == Counter(map(tuple, assignments))


def test_assign_shards_handles_edge_cases(spark):
    rows = [(None, None, None), (1, None, 5), (2, "a", 0), (3, "b", 5), (3, "b", 5)]
    assignments = assign_shards(
        with_conflicting_columns(make_df(spark, ITEMS_SCHEMA, rows)), 16
    ).collect()
    assert Counter(row[:3] for row in assignments) == Counter(rows)
    assert {(row.draw, row.place) for row in assignments} == {("extra", "extra")}
    assert_groups_colocated_and_slots_contiguous(assignments)

    assert assign_shards(make_df(spark, ITEMS_SCHEMA, []), 16).collect() == []
    with pytest.raises(ValueError):
        assign_shards(make_df(spark, ITEMS_SCHEMA, rows), 0)


def test_job_measures_bytes_and_colocates_duplicate_texts(spark, tmp_path):
    texts = ["é𝄞", "é𝄞", None, "", "long " * 200_000]
    rows = sorted(
        balanced_shards(
            spark,
            write_sources(
                tmp_path, documents=make_arrow_table(DOCUMENTS_SCHEMA, enumerate(texts))
            ),
        ).collect()
    )
    payloads = [(text or "").encode() for text in texts]
    assert [(row.size, row.text_crc32) for row in rows] == [
        (len(payload) + 1, zlib.crc32(payload)) for payload in payloads
    ]
    assert rows[0].shard == rows[1].shard != rows[2].shard == rows[3].shard
    assert {(row.law, row.grown_shard) for row in rows} == {("bytes", None)}


def test_shard_files_contain_contiguous_slots_in_order(spark, tmp_path, like_a_cluster):
    assignments = assign_shards(
        make_df(
            spark, ITEMS_SCHEMA, [(item_id, str(item_id), 1) for item_id in range(50)]
        ),
        2,
    )
    write_shards(assignments, str(tmp_path / "shards"), file_rows=10)
    id_by_shard_slot = {(row.shard, row.slot): row.id for row in assignments.collect()}
    for shard in range(2):
        for chunk in range(3):
            [file] = (tmp_path / f"shards/shard={shard}/chunk={chunk}").glob(
                "*.parquet"
            )
            slots = range(25)[10 * chunk : 10 * chunk + 10]
            assert pq.read_table(file)["id"].to_pylist() == [
                id_by_shard_slot[shard, slot] for slot in slots
            ]

    write_shards(assignments.limit(0), str(tmp_path / "none"))
    assert not list((tmp_path / "none").rglob("*.parquet"))
