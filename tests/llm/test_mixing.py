from collections import Counter, defaultdict
from random import Random

import pytest

from milepost.llm.mixing import Mixture, mix_sources, plan_mix, with_source_targets
from tests.builders import row_multiset, by_key, make_df
from tests.llm.corpora import make_documents_df, get_physical_plan

MIXTURE = Mixture((5, 2, 1), volume=1.5, max_epochs=2, fan_in=12)


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    capped = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 2 * sizes[source]
            for source, share in shares.items()
            if share > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def test_targets_match_iterative_redistribution(spark, like_a_cluster):
    rng = Random(3)
    sources = [None, "", "Z", "é", "￮", "𝄞", *(f"s{i}" for i in range(60))]
    sizes = {
        source: rng.choice([0, 10, 10, rng.randrange(10_000)]) for source in sources
    }
    sizes_df = make_df(
        spark, {"source": "string", "source_size": "bigint"}, sizes.items()
    )
    assert by_key(
        with_source_targets(sizes_df, MIXTURE).drop("source_size")
    ) == pytest.approx(compute_expected_targets(sizes))


def test_source_totals_are_within_half_a_document_of_target(spark, like_a_cluster):
    rng = Random(4)
    sources = ["a", "hot", "hot", "hot", "c", "d", None]
    rows = [
        (doc_id, "w " * rng.randint(1, 60), rng.choice(sources))
        for doc_id in range(3000)
    ]
    plan_df = plan_mix(make_documents_df(spark, rows), MIXTURE)
    by_source = defaultdict(list)
    for row in plan_df.collect():
        by_source[row.source].append(row)

    targets = compute_expected_targets(
        {
            source: sum(row.size for row in source_rows)
            for source, source_rows in by_source.items()
        }
    )
    for source, source_rows in by_source.items():
        assert source_rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.size * row.copies for row in source_rows) - targets[source])
            <= 30
        )
        assert all(
            abs(row.copies - row.target / row.source_size) < 1 for row in source_rows
        )
    assert row_multiset(
        plan_mix(make_documents_df(spark, rows[::-1]).repartition(5), MIXTURE)
    ) == row_multiset(plan_df)
    assert not {"Python", "Arrow", "Pandas"} & set(
        get_physical_plan(plan_df).replace("In", " ").replace("Eval", " ").split()
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [
        (doc_id, "w " * (40 if doc_id % 2 else 1), "only") for doc_id in range(4000)
    ]
    plan_df = plan_mix(make_documents_df(spark, rows), Mixture([1], volume=0.3))
    assert by_key(plan_df.groupBy("size").avg("copies")) == pytest.approx(
        {1: 0.3, 40: 0.3}, abs=0.04
    )


def test_mix_matches_plan_for_edge_case_rows(spark):
    rows = [
        (1, None, "a"),
        (2, " \t\r\n", "blank"),
        (None, "one\x0btwo three", None),
        (3, "same row", "a"),
        (3, "same row", "a"),
        (3, "other text, same id", "a"),
        (4, "long " * 100_000, "b"),
    ]
    docs_df = make_documents_df(spark, rows)
    plan_rows = plan_mix(docs_df, MIXTURE).collect()
    assert Counter((row.doc_id, row.size, row.copies) for row in plan_rows) == Counter(
        [
            (1, 0, 0),
            (2, 0, 0),
            (None, 2, 2),
            (3, 2, 2),
            (3, 2, 2),
            (3, 4, 2),
            (4, 100_000, 1),
        ]
    )
    mixed_df = mix_sources(docs_df, MIXTURE)
    assert mixed_df.dtypes == docs_df.dtypes
    assert row_multiset(mixed_df.select("doc_id", "text", "source")) == Counter(
        rows[2:6] * 2 + rows[6:]
    )


def test_handles_empty_input_and_rejects_zero_weight(spark):
    assert mix_sources(make_documents_df(spark, []), MIXTURE).collect() == []
    with pytest.raises(ValueError):
        Mixture([1, 0])
