from collections import Counter, defaultdict
from pathlib import Path
from random import Random
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from milepost.llm.arrays import grouping_order, mix64, counts_to_offsets
from milepost.llm.jobs import duplicate_passages
from milepost.llm.passages import (
    PassageSearch,
    _Steps,
    remove_passages,
    find_duplicate_passages,
)
from milepost.llm.windows import (
    compact_windows,
    covered_intervals,
    lined_up_matches,
    intersect_intervals,
    sliding_jaccard,
)
from milepost.llm.words import split_lowercase_words, sliding_hashes
from milepost.sources.workspace import stage, stage_measured
from tests.builders import row_multiset
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_words,
    get_shingles,
    tokenize,
)


def similarity(left_words, right_words):
    left = get_shingles(left_words)
    right = get_shingles(right_words)
    return len(left & right) / len(left | right)


def get_window_starts(passages):
    return {
        (row.doc_id, start)
        for row in passages
        for start in range(row.start_word, row.end_word - 49)
    }


def find_exact_duplicate_starts(rows):
    first_doc_by_hash, duplicate_starts = {}, set()
    for doc_id, text in sorted(rows):
        words = tokenize(text)
        for start in range(len(words) - 49):
            if (
                first_doc_by_hash.setdefault(
                    hash(tuple(words[start : start + 50])), doc_id
                )
                != doc_id
            ):
                duplicate_starts.add((doc_id, start))
    return duplicate_starts


def find_near_duplicate_starts(texts):
    """Find near-duplicates by comparing each passage with all passages in earlier documents that share a shingle."""
    passages_by_shingle = defaultdict(set)
    duplicate_starts = set()
    for doc_id, words in enumerate(texts):
        passages = [
            frozenset(get_shingles(words[start : start + 50]))
            for start in range(len(words) - 49)
        ]
        for start, shingles in enumerate(passages):
            candidates = set().union(
                *(passages_by_shingle[shingle] for shingle in shingles)
            )
            if any(
                5 * len(shingles & candidate) >= 4 * len(shingles | candidate)
                for candidate in candidates
            ):
                duplicate_starts.add((doc_id, start))
        for shingles in passages:
            for shingle in shingles:
                passages_by_shingle[shingle].add(shingles)
    return duplicate_starts


def find_minhash_duplicate_starts(texts):
    """Find near-duplicates whose earlier match shares a shingle at the same offset and at least 4 MinHash values."""
    multipliers = mix64(np.arange(1, 9, dtype=np.uint64)) | np.uint64(1)
    seen, duplicate_starts = {}, set()
    for doc_id, words in enumerate(texts):
        hashes = sliding_hashes(
            split_lowercase_words(pa.array([" ".join(words)])).hashes(), 5
        )
        passages = [hashes[start : start + 46] for start in range(len(words) - 49)]
        features = [
            (
                set(passage.tolist()),
                passage,
                (passage[:, None] * multipliers).min(axis=0),
            )
            for passage in passages
        ]
        for start, (shingles, passage_hashes, signature) in enumerate(features):
            similar = (
                rest
                for other, *rest in seen.values()
                if 5 * len(shingles & other) >= 4 * len(shingles | other)
            )
            if any(
                (passage_hashes == other_hashes).any()
                and (signature == other_signature).sum() >= 4
                for other_hashes, other_signature in similar
            ):
                duplicate_starts.add((doc_id, start))
        seen.update({entry[1].tobytes(): entry for entry in features})
    return duplicate_starts


def search(spark, texts):
    return find_duplicate_passages(
        make_documents_df(spark, enumerate(map(" ".join, texts)))
    ).collect()


@pytest.mark.parametrize("span", [1, 7, 46])
def test_compact_windows_match_cartesian_tree_nodes(span):
    offsets = counts_to_offsets([300, 0, 5, 46, 200])
    hashes = mix64(np.arange(span, span + offsets[-1], dtype=np.uint64))

    def build_nodes(text_index, left, right):
        if right - left + 1 < span:
            return []
        root = left + hashes[left : right + 1].argmin()
        return [
            *build_nodes(text_index, left, root - 1),
            (text_index, left, root, root, right),
            *build_nodes(text_index, root + 1, right),
        ]

    expected = [
        node
        for text_index in range(5)
        for node in build_nodes(
            text_index, offsets[text_index], offsets[text_index + 1] - 1
        )
    ]
    assert list(zip(*compact_windows(hashes, offsets, span))) == expected


def test_interval_coverage_and_intersection():
    assert covered_intervals([(0, 4), (4, 6), (8, 9)]) == [(0, 6), (8, 9)]
    assert covered_intervals([(0, 5), (3, 9), (4, 7), (9, 12)], depth=2) == [(3, 7)]
    assert intersect_intervals([(0, 6), (8, 9)], [(2, 3), (5, 8)]) == [(2, 3), (5, 6)]


def test_search_has_high_recall_and_no_false_positives(spark, like_a_cluster):
    rng = Random(17)
    passages = [random_words(rng, rng.randint(50, 140)) for _ in range(25)]
    texts = []
    for doc_id in range(75):
        variant = apply_random_edits(
            rng, passages[doc_id % 25], 0 if doc_id < 25 else rng.randrange(3)
        )
        if doc_id % 7 == 0 and doc_id >= 25:
            variant.insert(rng.randrange(len(variant)), "inserted")
        texts.append(
            random_words(rng, rng.randrange(30))
            + variant
            + random_words(rng, rng.randrange(30))
        )

    matches = search(spark, texts)
    expected = find_near_duplicate_starts(texts)
    assert get_window_starts(matches) <= expected
    assert len(get_window_starts(matches)) >= 0.97 * len(expected)
    for row in matches:
        words = texts[row.doc_id][row.start_word :]
        source_words = texts[row.source_doc_id][row.source_start_word :]
        assert row.source_doc_id < row.doc_id
        assert similarity(words[:50], source_words[:50]) >= row.similarity >= 0.8


def test_partial_matches_do_not_mask_duplicates(spark):
    rng = Random(18)
    passage = random_words(rng, 50)
    partial_copies = [
        random_words(rng, 60) + passage[start : start + 38] + random_words(rng, 60)
        for start in (0, 6, 12)
    ]
    full_copies = [
        random_words(rng, 20) + passage + random_words(rng, 20) for _ in range(400)
    ]
    matches = search(spark, partial_copies + full_copies)
    assert {(doc_id, 20) for doc_id in range(4, 403)} <= get_window_starts(matches)
    assert min(row.doc_id for row in matches) == 4
    assert len(matches) < 2 * len(full_copies)


def test_earlier_variant_does_not_mask_near_duplicate(spark):
    rng, texts = Random(20), []
    for _ in range(40):
        passage = random_words(rng, 50)
        texts += [
            [*passage[:12], "one", *passage[13:]],
            passage,
            [*passage[:35], "other", *passage[36:]],
        ]
    matches = search(spark, texts)
    expected = find_minhash_duplicate_starts(texts)
    assert len(expected) > 75
    assert expected <= get_window_starts(matches) <= find_near_duplicate_starts(texts)
    assert {(row.doc_id - row.source_doc_id, row.similarity) for row in matches} == {
        (1, 41 / 51)
    }


@pytest.mark.parametrize("refrains", [0, 3])
def test_matches_edited_copies_despite_earlier_fragments_and_variants(
    spark, like_a_cluster, refrains
):
    rng = Random(21)
    passage = (
        random_words(rng, 30) + random_words(rng, 6) * refrains + random_words(rng, 30)
    )
    texts = [
        random_words(rng, 15) + passage[start : start + 38] + random_words(rng, 15)
        for start in (0, 11, 22)
    ]
    variants = [apply_random_edits(rng, passage, 2)]
    for i in range(120):
        variants.append(
            apply_random_edits(
                rng, rng.choice([passage, rng.choice(variants)]), rng.randrange(3)
            )
        )
        if i % 9 == 0:
            variants[-1].insert(rng.randrange(60), "inserted")
    texts += variants

    matches = search(spark, texts)
    assert (
        find_minhash_duplicate_starts(texts)
        <= get_window_starts(matches)
        <= find_near_duplicate_starts(texts)
    )
    assert sum(row.end_word - 49 - row.start_word for row in matches) == len(
        get_window_starts(matches)
    )
    for row in matches:
        words = texts[row.doc_id][row.start_word : row.end_word]
        source_words = texts[row.source_doc_id][row.source_start_word :]
        min_similarity = min(
            similarity(words[start : start + 50], source_words[start : start + 50])
            for start in range(len(words) - 49)
        )
        assert row.source_doc_id < row.doc_id
        assert min_similarity == row.similarity >= 0.8


@pytest.mark.parametrize("before, after", [(30, 30), (22, 0)])
def test_repeated_words_near_common_passage_do_not_inflate_probe_count(
    spark, monkeypatch, before, after
):
    rng, probes = Random(22), []
    passage = random_words(rng, 50)
    texts = [
        random_words(rng, before) + passage + random_words(rng, after)
        for _ in range(60)
    ]
    for doc_id, words in enumerate(texts[:20]):
        words[:22] = [f"before{doc_id}"] * 22
        if after:
            words[-22:] = [f"after{doc_id}"] * 22

    def stage_measured_spy(df, **metric_exprs):
        staged_df, metrics = stage_measured(df, **metric_exprs)
        if "probes" in staged_df.columns:
            probes.extend(staged_df.selectExpr("inline(probes)").collect())
        return staged_df, metrics

    monkeypatch.setattr("milepost.llm.passages.stage_measured", stage_measured_spy)
    assert find_minhash_duplicate_starts(texts[:24]) <= get_window_starts(
        search(spark, texts)
    )
    assert len(probes) < len(texts)


@pytest.mark.parametrize("span, vocabulary", [(1, 3), (7, 4), (46, 30), (46, 10**9)])
def test_sliding_jaccard_matches_brute_force(span, vocabulary):
    rng = np.random.default_rng(23)
    tokens = rng.integers(vocabulary, size=200)
    other_tokens = np.where(
        rng.random(200) < 0.2, rng.integers(vocabulary, size=200), np.roll(tokens, 1)
    )
    set_pairs = [
        (set(tokens[start : start + span]), set(other_tokens[start : start + span]))
        for start in range(201 - span)
    ]
    expected = [len(left & right) / len(left | right) for left, right in set_pairs]
    assert sliding_jaccard(tokens, other_tokens, span).tolist() == expected


@pytest.mark.parametrize(
    "other", [5, pow(0x9E3779B97F4A7C15, -1, 2**64)], ids=["apart", "clashing"]
)
def test_grouping_order_is_stable(other):
    order = grouping_order(np.array([0, other] * 1000, np.uint64)).tolist()
    even = [*range(0, 2000, 2)]
    odd = [*range(1, 2000, 2)]
    assert order in (even + odd, odd + even)


def test_candidate_verification_is_batched_across_documents(monkeypatch):
    monkeypatch.setattr(
        "milepost.llm.passages.sliding_jaccard",
        jaccard_spy := Mock(wraps=sliding_jaccard),
    )

    def make_candidate(source_doc_id, last_word):
        words = np.array([*range(49), last_word], "<u4").tobytes()
        return {
            "source_doc_id": source_doc_id,
            "start": 0,
            "starts": 1,
            "source_start": 0,
            "source_words": words,
        }

    rows = [
        {
            "doc_id": doc_id,
            "candidates": [make_candidate(0, 49), make_candidate(doc_id, 49 + doc_id)],
        }
        for doc_id in range(1, 201)
    ]
    candidate_schema = pa.RecordBatch.from_pylist(rows[0]["candidates"]).schema
    batch = pa.RecordBatch.from_pylist(
        rows,
        pa.schema(
            {"doc_id": "int64", "candidates": pa.list_(pa.struct(candidate_schema))}
        ),
    )
    results = pa.Table.from_batches(_Steps(PassageSearch()).verify([batch])).to_pylist()
    matches = [
        (row["doc_id"], row["source_doc_id"], row["similarity"])
        for row in results
        if not row["words"]
    ]
    assert matches == [(doc_id, 0, 45 / 47) for doc_id in range(1, 201)]
    assert jaccard_spy.call_count < 10


def test_low_overlap_candidates_are_pruned_before_alignment(monkeypatch):
    monkeypatch.setattr(
        "milepost.llm.passages.lined_up_matches",
        alignment_spy := Mock(wraps=lined_up_matches),
    )

    def make_words(overlap):
        return np.array([*range(overlap), *range(100 + overlap, 150)], "<u4").tobytes()

    base_row = {"doc_id": 999, "start": 0, "first": 0, "end": 1, "source_start": 0}
    query_row = base_row | {
        "words": make_words(50),
        "probes": [{"holders": 2}],
        "source_doc_id": None,
        "source_words": None,
    }
    overlaps = [44] * 150 + [45, 50]
    candidates = [
        base_row | {"source_doc_id": doc_id, "source_words": make_words(overlap)}
        for doc_id, overlap in enumerate(overlaps)
    ]
    [matches] = _Steps(PassageSearch()).meet_holders(
        0, [pa.RecordBatch.from_pylist([query_row, *candidates])]
    )
    assert [
        (row["source_doc_id"], row["similarity"]) for row in matches.to_pylist()
    ] == [(150, 41 / 51)]
    assert alignment_spy.call_count == 1


def test_shared_shingles_are_not_staged_as_one_row_per_posting(spark, monkeypatch):
    rng, row_counts = Random(24), []
    passage = random_words(rng, 300)
    texts = [
        [
            word if position % 46 else f"edit{doc_id}.{position}"
            for position, word in enumerate(passage)
        ]
        for doc_id in range(12)
    ]

    def stage_spy(df):
        staged_df = stage(df)
        row_counts.append(staged_df.count())
        return staged_df

    for module in ("passages", "postings"):
        monkeypatch.setattr(f"milepost.llm.{module}.stage", stage_spy)
    assert search(spark, texts)
    assert max(row_counts) < sum(map(len, texts)) / 4


def test_job_finds_all_exact_duplicates(spark, data_dir):
    table = pq.read_table(Path(data_dir("sf0.01"), "documents.parquet"))
    expected = find_exact_duplicate_starts(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist())
    )
    assert expected
    assert expected <= get_window_starts(
        duplicate_passages(spark, data_dir("sf0.01")).collect()
    )


def test_finds_and_removes_duplicate_passages_in_edge_case_rows(spark):
    rng = Random(19)
    passage, unshared_passage, long_text = (
        " ".join(random_words(rng, count)).replace("é", "e")
        for count in (60, 60, 100_000)
    )
    unchanged_rows = [
        (1, None),
        (2, ""),
        (3, "short"),
        (4, "short"),
        (None, passage),
        (5, passage),
        (6, f"{unshared_passage} {unshared_passage}"),
    ]
    unchanged_rows += [(7, long_text), (8, "la " * 70)]
    expected_text_by_row = {
        (9, f"Before:\n{passage.upper()}  after"): "Before:\nafter",
        (10, long_text): "",
        (11, "la " * 900): "",
    }
    docs_df = make_documents_df(
        spark, (unchanged_rows + list(expected_text_by_row)) * 2
    )

    passages_df = find_duplicate_passages(docs_df)
    assert row_multiset(passages_df.filter("doc_id = 9")) == Counter(
        [(9, 5, 1, 61, 0, 1.0)]
    )
    deduplicated_df = remove_passages(docs_df, passages_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = unchanged_rows + [
        (doc_id, text) for (doc_id, _), text in expected_text_by_row.items()
    ]
    assert row_multiset(deduplicated_df.select("doc_id", "text")) == Counter(
        expected * 2
    )


def test_handles_empty_input_and_rejects_short_passage_length(spark):
    assert search(spark, []) == []
    with pytest.raises(ValueError):
        PassageSearch(length=3)
