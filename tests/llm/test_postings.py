from collections import Counter, defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from milepost.llm import postings
from milepost.llm.arrays import mix64
from tests.builders import make_arrow_table, row_multiset, make_df

POSTINGS_SCHEMA = {"word": "bigint", "doc_id": "bigint", "place": "int"}


def post(batches):
    for batch in batches:
        keys = mix64(batch["word"].to_numpy().astype(np.uint64))
        yield {
            "key": keys,
            "doc_id": batch["doc_id"].to_numpy(),
            "place": batch["place"].to_numpy(),
        }


def collect_received_postings(shuffle, blocks):
    key_rows = pa.Table.from_batches(list(shuffle.receive(blocks))).to_pylist()
    return [
        key_row | posting for key_row in key_rows for posting in key_row["postings"]
    ]


@pytest.mark.parametrize(
    "short_keys, fan_out",
    [(True, 512), (False, 512), (True, 4)],
    ids=["short", "long", "hops"],
)
def test_shared_postings_match_group_by_key(
    spark, like_a_cluster, monkeypatch, short_keys, fan_out
):
    monkeypatch.setattr(postings, "_FAN_OUT", fan_out)
    monkeypatch.setattr(postings, "_POSTINGS_PER_BUCKET", 120)
    rng = Random(14)
    rows = [
        (rng.randrange(rng.choice([1, 20, 9000])), rng.randrange(-50, 50), position)
        for position in range(6000)
    ]
    postings_by_word = defaultdict(list)
    for word, *posting in rows:
        postings_by_word[word].append(tuple(posting))
    expected = Counter(
        (*posting, len(group), *min(group))
        for group in postings_by_word.values()
        if len(group) > 1
        for posting in group
    )
    assert (
        row_multiset(
            postings.find_shared_postings(
                make_df(spark, POSTINGS_SCHEMA, rows), post, ["place"], 6000, short_keys
            )
        )
        == expected
    )


def post_seekers(batches):
    return (columns | {"seeks": columns["place"] % 2} for columns in post(batches))


def test_finds_keys_probed_after_their_first_document(spark, like_a_cluster):
    rng = Random(15)
    rows = [
        (rng.randrange(rng.choice([1, 20, 3000])), rng.randrange(-5, 5), position)
        for position in range(6000)
    ]
    # Add two hot keys with probes in their first document. Only the second also has a probe in a later document.
    rows += [
        (word, -(position % 2), position)
        for word in (5000, 5001)
        for position in range(900)
    ] + [(5001, 7, 1)]
    postings_by_word = defaultdict(list)
    for word, doc_id, position in rows:
        postings_by_word[word].append((doc_id, position, position % 2))
    probed_groups = [
        group
        for group in postings_by_word.values()
        if any(is_probe and doc_id > min(group)[0] for doc_id, _, is_probe in group)
    ]
    expected = Counter(
        (*posting, len(group), *min(group)[:2])
        for group in probed_groups
        for posting in group
    )

    keys = postings.find_probed_keys(
        make_df(spark, POSTINGS_SCHEMA, rows),
        post_seekers,
        ["place", "seeks"],
        len(rows),
        "seeks",
    )
    assert (
        row_multiset(
            keys.selectExpr(
                "inline(postings)", "holders", "first_doc_id", "first_place"
            )
        )
        == expected
    )


def test_hot_key_is_spread_across_buckets():
    shuffle = postings._PostingShuffle(
        ("place",), buckets=8, short_keys=True, fan_out=8
    )
    [blocks] = shuffle.send(
        post,
        make_arrow_table(
            POSTINGS_SCHEMA, [(5, doc_id, 0) for doc_id in range(8000)]
        ).to_batches(),
    )
    bucket_sizes = [
        len(collect_received_postings(shuffle, [blocks[bucket : bucket + 1]]))
        for bucket in range(8)
    ]
    assert sum(bucket_sizes) == 8000
    assert max(bucket_sizes) < 1200


def test_bucket_defers_hot_key_postings_accumulated_from_many_tasks(monkeypatch):
    monkeypatch.setattr(postings, "_POSTINGS_PER_BUCKET", 20)
    shuffle = postings._PostingShuffle(
        ("place",), buckets=1, short_keys=True, fan_out=8
    )
    batches = make_arrow_table(
        POSTINGS_SCHEMA, [(5, 300 - i, 0) for i in range(300)]
    ).to_batches(max_chunksize=3)
    rows = collect_received_postings(shuffle, shuffle.send(post, batches))
    resolved_rows = [row for row in rows if row["holders"]]
    assert sorted(row["doc_id"] for row in rows) == list(range(1, 301))
    assert len(resolved_rows) <= 43
    assert {(row["holders"], row["first_doc_id"]) for row in resolved_rows} == {
        (300, 1)
    }
    assert {row["crowd"] for row in rows if not row["holders"]} <= {
        row["crowd"] for row in resolved_rows
    }


def test_multistage_shuffle_keeps_blocks_large_with_many_buckets():
    shuffle = postings._PostingShuffle(
        ("place",), buckets=20_000_000, short_keys=True, fan_out=512
    )
    batches = make_arrow_table(
        POSTINGS_SCHEMA, [(word, word // 500, 0) for word in range(100_000)]
    ).to_batches()
    [blocks] = shuffle.send(post, batches)
    assert shuffle.widths == [512**2, 512, 1]
    assert len(blocks) <= 512
    assert blocks.nbytes < 10 * 100_000
