"""Check that operators return complete, correct results when hot keys trigger salted joins."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from milepost.llm.jaccard import cluster_by_jaccard
from milepost.llm.mixing import Mixture, plan_mix
from milepost.llm.sharding import assign_shards
from milepost.llm.warc import write_archives
from milepost.operators import joins

ROWS, HOT_ROWS = 6000, 2000


@pytest.fixture
def salted_keys(monkeypatch, like_a_cluster):
    """Lower the hot-key threshold and record the join key of each salted join."""
    keys, original_join = [], joins._join_with_salt

    def join_spy(left, right, key, *args):
        keys.append(key)
        return original_join(left, right, key, *args)

    monkeypatch.setattr(joins, "_join_with_salt", join_spy)
    monkeypatch.setattr(joins, "_SAMPLED_SHARE", 0.1)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", HOT_ROWS // 2)
    monkeypatch.setattr("milepost.llm.mixing.HOT_KEY_ROWS", HOT_ROWS // 2)
    return keys


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame where ``kind`` is 0 for every third row and unique otherwise."""
    return spark.range(ROWS, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS kind"
    )


def test_hot_group_stays_in_one_shard(rows, salted_keys):
    assigned_df = assign_shards(
        rows.selectExpr("id", "kind AS `group`", "1L AS size"), 3
    )
    shard_stats_df = assigned_df.groupBy("shard").agg(
        F.count_if(F.col("group") == 0), F.count_distinct("slot"), F.max("slot")
    )
    assert sorted(row[1:] for row in shard_stats_df.collect()) == [
        (0, 2000, 1999),
        (0, 2000, 1999),
        (HOT_ROWS, 2000, 1999),
    ]
    assert salted_keys == ["group"]


def test_hot_text_duplicates_share_one_cluster(rows, salted_keys):
    clusters_df = cluster_by_jaccard(
        rows.selectExpr("id AS doc_id", "concat('text number ', kind) AS text")
    )
    assert sorted(clusters_df.collect()) == [
        (doc_id, 1, doc_id if doc_id % 3 else 0) for doc_id in range(ROWS)
    ]
    assert salted_keys == ["digest"]


def test_hot_source_meets_target_size(rows, salted_keys):
    docs_df = rows.selectExpr(
        "id AS doc_id", "'two words' AS text", "string(kind) AS source"
    )
    plan_rows = plan_mix(
        docs_df, Mixture([ROWS // 4, *[1] * (ROWS - HOT_ROWS)])
    ).collect()
    hot_rows = [row for row in plan_rows if row.source == "0"]
    assert (len(plan_rows), len(hot_rows)) == (ROWS, HOT_ROWS)
    assert abs(sum(row.size * row.copies for row in hot_rows) - hot_rows[0].target) <= 1
    assert salted_keys == ["source"]


def test_hot_page_duplicates_refer_to_one_response_record(rows, salted_keys, tmp_path):
    pages_df = rows.selectExpr(
        "id AS page_id",
        "concat('example.com/', id) AS url",
        "rpad(kind, 1000, '.') AS html",
    )
    captures = {
        row.page_id: row
        for row in write_archives(
            pages_df, str(tmp_path), datetime(2025, 7, 1)
        ).collect()
    }
    response = captures[ROWS - 3].record
    assert {
        page_id: row.original for page_id, row in captures.items() if row.original
    } == dict.fromkeys(range(0, ROWS - 3, 3), response)
    assert len(captures) == ROWS
    assert salted_keys == ["content", "original_id"]
