import math
from collections import Counter

import numpy as np
import pytest

from milepost.definitions import load_sql_definition
from milepost.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from milepost.llm.impacts import ImpactIndex, top_k_inner_products
from milepost.llm.jobs import approximate_neighbours, exact_top_scores, read_table
from milepost.llm.neighbours import LshConfig, nearest_neighbours
from milepost.llm.vectors import Vectors
from tests.builders import row_multiset
from tests.compare import assert_matches_sql
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [
    (None, [1.0, 0.0]),
    (90, None),
    (91, [1.0, None]),
    (92, [math.nan, 1.0]),
    (93, [-math.inf, 1.0]),
]
ZERO_VECTORS = [(80, [0.0, 0.0]), (81, [])]
VALID_VECTORS = [
    (-20, [1.0, 0.5]),
    (1, [1.0, 0.5]),
    (2, [1.0, 0.5]),
    (3, [-2.0]),
    (4, [0.25, 8.0, 3.0]),
    (5, [-0.001, 0.0]),
]


def make_embeddings_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    )


def brute_force_top_k(corpus, queries, k, convert=float):
    def find_top_matches(query_id, query):
        scores = (
            (sum(convert(x) * convert(y) for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in corpus
        )
        ranked = sorted(
            (-score, vec_id) for score, vec_id in scores if vec_id != query_id
        )
        return [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:k], start=1)
        ]

    return [match for query in queries for match in find_top_matches(*query)]


def steps(x):
    return math.floor(64 * x)


def recall(matches, rows, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    matrix = np.array([vector for _, vector in rows])
    query_mask = ids % 20 == 0
    scores = np.where(
        ids[query_mask, None] == ids, -np.inf, matrix[query_mask] @ matrix.T
    )
    true_pairs = {
        (query_id, vec_id)
        for query_id, query_scores in zip(ids[query_mask], scores)
        for vec_id in ids[np.argsort(-query_scores)[:k]]
    }
    assert len(matches) == len(true_pairs)
    return len(true_pairs & {(row.query_id, row.vec_id) for row in matches}) / len(
        true_pairs
    )


def test_fast_transform_matches_hadamard_matrix():
    signs = [
        [(-1) ** (row & column).bit_count() for column in range(16)]
        for row in range(16)
    ]
    assert np.allclose(hadamard_transform(np.eye(16)), np.array(signs) / 4)


def test_probes_start_at_home_bucket_and_cover_all_buckets():
    hasher = CrossPolytopeHash(width=8, bits=6, tables=3)
    vectors = np.random.default_rng(20).normal(size=(50, 8))
    probes = hasher.probes(vectors, 64)
    assert np.array_equal(probes[:, :, :1], hasher.probes(1e200 * vectors, 1))
    assert np.array_equal(probes[:, :, :5], hasher.probes(vectors, 5))
    assert all(
        sorted(vector_probes.ravel()) == list(range(3 * 64)) for vector_probes in probes
    )


def test_similar_vectors_collide_more_often_than_random_pairs():
    rng = np.random.default_rng(21)
    hasher = CrossPolytopeHash(width=64, bits=7, tables=8)
    vectors = rng.normal(size=(300, 64))
    buckets, perturbed_buckets = (
        hasher.probes(rows, 1)
        for rows in (vectors, vectors + 0.3 * rng.normal(size=vectors.shape))
    )
    assert (
        np.mean(buckets == perturbed_buckets)
        > 0.4
        > 0.02
        > np.mean(buckets[1:] == buckets[:-1])
    )


def test_neighbour_job_meets_target_recall_with_exact_scores(spark, data_dir):
    rows = (
        read_table(spark, data_dir("sf0.1"), "embeddings")
        .select("vec_id", "embedding")
        .collect()
    )
    matches = approximate_neighbours(spark, data_dir("sf0.1")).collect()
    vectors = dict(rows)
    assert recall(matches, rows, 20) >= 0.9
    assert all(
        row.score
        == np.cumsum(np.multiply(vectors[row.query_id], vectors[row.vec_id]))[-1]
        for row in matches
    )
    assert sorted(matches) == sorted(
        matches, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )


def test_recall_holds_out_of_sample_with_bucket_skew_and_varying_norms(
    spark, like_a_cluster
):
    rng = np.random.default_rng(22)
    matrix = rng.normal(size=(7500, 24)) * rng.lognormal(0, 0.3, (7500, 1))
    matrix[::3] = matrix[0] + 0.01 * rng.normal(size=(2500, 24))
    rows = list(enumerate(matrix.tolist()))
    corpus = make_embeddings_df(spark, rows)
    matches = nearest_neighbours(
        corpus,
        corpus.filter("vec_id % 20 = 0"),
        10,
        LshConfig(bucket_rows=16, sample_queries=100),
    )
    assert recall(matches.collect(), rows, 10) >= 0.9


def test_searching_one_table_per_pass_finds_same_neighbours(spark):
    corpus = make_embeddings_df(
        spark,
        list(enumerate(np.random.default_rng(26).normal(size=(1500, 16)).tolist())),
    )
    queries = corpus.filter("vec_id % 20 = 0")
    multi_pass_matches = nearest_neighbours(
        corpus, queries, 10, LshConfig(tables=3, recall=0.8, pass_bytes=1)
    )
    assert row_multiset(multi_pass_matches) == row_multiset(
        nearest_neighbours(corpus, queries, 10, LshConfig(tables=3, recall=0.8))
    )


def test_small_corpus_with_edge_cases_returns_all_valid_neighbours(spark):
    corpus = make_embeddings_df(
        spark,
        [*VALID_VECTORS, *VALID_VECTORS, (3, [5.0]), *ZERO_VECTORS, *INVALID_VECTORS],
    )
    matches = nearest_neighbours(corpus, corpus, 20).drop("sample_recall")
    assert row_multiset(matches) == Counter(
        brute_force_top_k(VALID_VECTORS, VALID_VECTORS, 20)
    )
    assert nearest_neighbours(corpus.limit(0), corpus, 20).collect() == []
    assert nearest_neighbours(corpus.limit(0), corpus.limit(0), 20).collect() == []


@pytest.mark.parametrize(
    "spread", [0.02, 0.3, 5000], ids=["many ties", "ordinary", "coarse impacts"]
)
def test_top_k_matches_brute_force_across_shards(spark, like_a_cluster, spread):
    matrix = np.random.default_rng(23).normal(0, spread, (900, 6))
    matrix[::3] = matrix[0]
    rows = list(enumerate(matrix.tolist()))
    corpus = make_embeddings_df(spark, rows)
    matches = top_k_inner_products(
        corpus, corpus.filter("vec_id % 20 = 0"), 5, 64, shard_rows=250, block_rows=20
    )
    assert row_multiset(matches) == Counter(
        brute_force_top_k(rows, rows[::20], 5, steps)
    )


def test_index_search_terminates_early_with_exact_results():
    matrix = np.random.default_rng(24).standard_t(2, (2000, 32)).clip(-20, 20) * 3
    shard = Vectors(np.arange(2000), matrix.astype(np.int64))
    index = ImpactIndex(shard)
    matches = index.search(shard.pick(slice(0, 4)), 5)
    assert index.postings_read < 0.5 * np.count_nonzero(shard.matrix)
    rows = list(enumerate(shard.matrix.tolist()))
    assert matches["vec_id"].to_pylist() == [
        match[2] for match in brute_force_top_k(rows, rows[:4], 5, int)
    ]


def test_top_k_handles_duplicate_zero_and_invalid_vectors(spark):
    corpus = make_embeddings_df(
        spark, [*VALID_VECTORS, *VALID_VECTORS, *ZERO_VECTORS, *INVALID_VECTORS]
    )
    assert row_multiset(top_k_inner_products(corpus, corpus, 20, 64)) == Counter(
        brute_force_top_k(
            VALID_VECTORS + ZERO_VECTORS, VALID_VECTORS + ZERO_VECTORS, 20, steps
        )
    )
    zeros = make_embeddings_df(spark, ZERO_VECTORS)
    assert row_multiset(top_k_inner_products(zeros, zeros, 1, 64)) == Counter(
        [(80, 1, 81, 0), (81, 1, 80, 0)]
    )
    assert (
        top_k_inner_products(corpus.limit(0), corpus.limit(0), 20, 64).collect() == []
    )


def test_large_scores_are_exact_until_clamped_to_int64_range(spark):
    rows = [
        (0, [2.0**40, 3.0]),
        (1, [2047.0, 0.02]),
        (2, [2047.0, 0.04]),
        (3, [1e300, 0.0]),
        (4, [-1e300, 0.0]),
    ]
    corpus = make_embeddings_df(spark, rows)
    int64_max = 2**63 - 1
    matches = sorted(
        top_k_inner_products(corpus, corpus.filter("vec_id = 0"), 20, 64).collect()
    )
    exact_scores = [
        match[2:] for match in brute_force_top_k(rows[:3], rows[:1], 2, steps)
    ]
    assert [row[2:] for row in matches] == [
        (3, int64_max),
        *exact_scores,
        (4, -int64_max),
    ]


def test_top_scores_job_matches_sql_definition(spark, data_dir):
    result = exact_top_scores(spark, data_dir("sf0.1"))
    assert_matches_sql(
        result, load_sql_definition("exact_top_scores"), data_dir("sf0.1")
    )
