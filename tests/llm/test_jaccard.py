from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from milepost.definitions import load_sql_definition
from milepost.llm import metric_space, regions
from milepost.llm.jaccard import drop_near_duplicates, cluster_by_jaccard
from milepost.llm.jobs import near_duplicate_classes
from tests.builders import row_multiset
from tests.compare import assert_matches_sql
from tests.llm.corpora import (
    make_documents_df,
    apply_random_edits,
    random_words,
    get_shingles,
    tokenize,
)


def brute_force_clusters(rows, threshold_percent=80):
    shingle_sets = [get_shingles(tokenize(text)) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    link_counts = Counter()
    for i, j in combinations(
        (
            index
            for index, shingles in enumerate(shingle_sets)
            if shingles and rows[index][0] is not None
        ),
        2,
    ):
        overlap = len(shingle_sets[i] & shingle_sets[j])
        if 100 * overlap >= threshold_percent * (
            len(shingle_sets[i]) + len(shingle_sets[j]) - overlap
        ):
            link_counts.update([i, j])
            if clusters[i] is not clusters[j]:
                merged = clusters[i] | clusters[j]
                for index in merged:
                    clusters[index] = merged
    return Counter(
        (
            doc_id,
            len(shingle_sets[index]),
            min(rows[member][0] for member in clusters[index]),
            link_counts[index],
        )
        for index, (doc_id, _) in enumerate(rows)
    )


def make_near_duplicate_corpus(rng):
    """Generate a dense cluster, a long chain of overlapping texts, sparse clusters and boilerplate-heavy texts."""
    base = random_words(rng, 150)
    chain = random_words(rng, 700)
    boilerplate = [random_words(rng, 40) for _ in range(5)]
    texts = [
        apply_random_edits(rng, base, rng.choice([0, 1, 1, 2, 3, 5])) for _ in range(70)
    ]
    texts += [chain[start : start + 100] for start in range(0, 600, 9)]
    texts += [
        apply_random_edits(rng, original, rng.randrange(4))
        for original in [random_words(rng, 90) for _ in range(15)]
        for _ in range(3)
    ]
    texts += [
        sum(rng.sample(boilerplate, rng.randint(1, 3)), [])
        + random_words(rng, rng.randrange(9))
        for _ in range(120)
    ]
    return [
        (doc_id, " ".join(words))
        for doc_id, words in zip(rng.sample(range(-500, 500), len(texts)), texts)
    ]


@pytest.mark.parametrize("percent, task_load", [(80, 1024), (80, 12), (55, 30)])
def test_clusters_and_link_counts_match_brute_force(
    spark, like_a_cluster, percent, task_load
):
    rows = make_near_duplicate_corpus(Random(task_load))
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_clusters(rows, percent)
    assert (
        row_multiset(
            cluster_by_jaccard(
                docs_df, percent / 100, count_links=True, task_load=task_load
            )
        )
        == expected
    )
    assert row_multiset(
        cluster_by_jaccard(docs_df, percent / 100, task_load=task_load)
    ) == Counter(row[:3] for row in expected)


@pytest.mark.parametrize("seed", range(5))
def test_similar_sets_are_paired_in_exactly_one_voronoi_region(seed):
    rng = Random(seed)
    starts = rng.choices(range(400), k=150)
    sets = [
        np.arange(start, start + rng.randint(40, 60), dtype=np.uint64)
        for start in starts
    ]
    home_regions, membership = metric_space.voronoi_partition(
        metric_space.jaccard_distances(sets, metric_space.choose_pivots(sets[:12])), 0.2
    )
    assert membership.sum(axis=0).max() < len(sets) / 2
    is_similar = metric_space.jaccard_distances(sets, sets) <= 0.2 + 1e-12
    for i, j in zip(*np.nonzero(is_similar)):
        assert (
            sum(
                membership[i, region] and membership[j, region]
                for region in {home_regions[i], home_regions[j]}
            )
            == 1
        )

    np.fill_diagonal(is_similar, False)
    assert np.array_equal(metric_space.join_region(sets, Fraction(4, 5)), is_similar)


@pytest.mark.parametrize("count_links, most_edits", [(True, 1), (False, 3)])
def test_large_near_duplicate_cluster_avoids_tiling(
    spark, monkeypatch, count_links, most_edits
):
    rng = Random(15)
    tile_row_counts = []
    original_tiles = regions._tiles
    monkeypatch.setattr(
        regions,
        "_tiles",
        lambda dense_df: tile_row_counts.append(original_tiles(dense_df).count())
        or original_tiles(dense_df),
    )
    base = random_words(rng, 150)
    rows = [
        (doc_id, " ".join(apply_random_edits(rng, base, rng.randint(1, most_edits))))
        for doc_id in range(3000)
    ]
    clusters_df = cluster_by_jaccard(
        make_documents_df(spark, rows), count_links=count_links, task_load=512
    )
    assert row_multiset(clusters_df.drop("doc_id", "n_shingles")) == {
        (0, 2999) if count_links else (0,): 3000
    }
    assert tile_row_counts and not any(tile_row_counts)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    rng = Random(16)
    long_doc = random_words(rng, 120_000)
    nine_words = random_words(rng, 9)
    texts = [
        None,
        "",
        " \t",
        None,
        "Few WORDS",
        "few\n words ",
        "few words here",
        "É",
        "é",
        "a b",
        "a b",
    ]
    texts += ["la " * 5, "la " * 50, "la " * 4]
    texts += map(
        " ".join,
        [
            long_doc,
            apply_random_edits(rng, long_doc, 50),
            nine_words,
            nine_words[:8],
            nine_words[:7],
        ],
    )
    rows = [
        *enumerate(texts),
        (None, "few words"),
        (None, "few words"),
        (50, "twice"),
        (50, "twice"),
        (50, "other"),
    ]
    docs_df = make_documents_df(spark, rows)
    expected = brute_force_clusters(rows)
    assert {(17, 4, 16, 1), (18, 3, 18, 0)} <= set(expected)
    assert row_multiset(cluster_by_jaccard(docs_df, count_links=True)) == expected

    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    dropped = Counter([rows[5], rows[12], rows[15], rows[17], (50, "twice")])
    assert (
        row_multiset(deduplicated_df.select("doc_id", "text"))
        == Counter(rows) - dropped
    )


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert cluster_by_jaccard(make_documents_df(spark, [])).collect() == []
    with pytest.raises(ValueError):
        cluster_by_jaccard(make_documents_df(spark, []), threshold=0)


def test_job_matches_sql_definition(spark, data_dir):
    clusters_df = near_duplicate_classes(spark, data_dir("sf0.01"))
    assert_matches_sql(
        clusters_df, load_sql_definition("near_duplicate_classes"), data_dir("sf0.01")
    )
