"""Test that the refresh jobs avoid redundant reads and recomputation."""

import random
from collections import Counter
from dataclasses import replace
from unittest.mock import Mock

import pytest

from milepost.functions.change import strict_state
from milepost.operators.dated_history import DatedHistory
from milepost.operators.duplicates import screen
from milepost.operators.history import upsert
from milepost.operators.joins import HOT_KEY_ROWS
from milepost.operators.pagination import typed_item_schema
from milepost.plans.daily import REFRESHED_SOURCES, daily_refresh_run
from milepost.plans.testing import results
from milepost.plans.testing.api import CONTENTS, RUNS, parse_endpoint_pages
from milepost.sources.tables import Table
from tests.builders import (
    row_multiset,
    by_key,
    make_test_run_responses,
    make_df,
    write_sources,
    make_mapping_sheet,
)
from tests.test_history import (
    HISTORY_SCHEMA,
    MONDAY,
    SOURCE_SCHEMA,
    SPEC,
    TUESDAY,
    load_row_by_row,
    random_history,
    random_records,
)

EDGE_CASE_ROWS = [
    ("copy", None, 1),
    ("copy", None, 1),
    ("clash", None, 1),
    ("clash", "", 1),
    (None, "a", 1),
    (None, "a", 1),
]


def make_df_with_read_counter(spark, schema, rows):
    """Return a DataFrame of the given rows and an accumulator that counts row reads."""
    read_counter = spark.sparkContext.accumulator(0)
    counted_rdd = spark.sparkContext.parallelize(rows, 1).map(
        lambda row: read_counter.add(1) or row
    )
    return (
        spark.createDataFrame(counted_rdd, make_df(spark, schema, []).schema),
        read_counter,
    )


def test_daily_refresh_computes_fetch_signatures_once(spark, tmp_path, monkeypatch):
    responses = [
        *make_test_run_responses(MONDAY, [{"id": 1}]),
        *make_test_run_responses(TUESDAY, [{"id": 1, "resultText": "Passed"}]),
    ]
    sources = {
        "sheet_rows": make_mapping_sheet(["a", "", "", "1"]),
        "api_responses": responses,
    }
    monkeypatch.setattr(
        results, "fetch_signatures", Mock(wraps=results.fetch_signatures)
    )
    counts = by_key(
        daily_refresh_run(
            spark,
            write_sources(tmp_path, **dict.fromkeys(REFRESHED_SOURCES, ()) | sources),
        )
    )
    assert (
        counts["test_result_fact_refresh"],
        counts["test_result_history_upsert"],
    ) == (1, 2)
    assert results.fetch_signatures.call_count == 1


def test_staged_pages_are_clustered_by_endpoint(spark, configure):
    configure({"spark.sql.shuffle.partitions": 1})
    responses = [
        response
        for project in (1, 2, 3)
        for response in make_test_run_responses(MONDAY, [{"id": project}], project)
    ]
    pages_df = parse_endpoint_pages(
        make_df(spark, "api_responses", responses), typed_item_schema({})
    )
    assert [page.endpoint for page in pages_df.collect()] == [CONTENTS] * 3 + [RUNS] * 3


@pytest.mark.parametrize("insert_keyless", [False, True])
def test_dated_merge_detects_conflicts_and_null_keys_in_one_pass(
    spark, tmp_path, like_a_cluster, insert_keyless
):
    dated_history = DatedHistory(
        Table(spark, str(tmp_path / "history")),
        replace(SPEC, insert_keyless=insert_keyless),
    )
    source_df, read_counter = make_df_with_read_counter(
        spark,
        {**SOURCE_SCHEMA, "load_date": "date"},
        [(*row, MONDAY) for row in EDGE_CASE_ROWS],
    )
    dated_history.merge(source_df, {MONDAY: "signature"})

    expected_merged = [
        ("copy", None, 1),
        *(EDGE_CASE_ROWS[4:] if insert_keyless else []),
    ]
    expected_quarantined = [
        ("clash", "conflicting_rows"),
        *([] if insert_keyless else [(None, "null_key")]),
    ]
    assert row_multiset(dated_history.table.read()) == Counter(
        (*row, True, MONDAY) for row in expected_merged
    )
    assert row_multiset(
        dated_history.quarantine.read().select("id", "reason")
    ) == Counter(expected_quarantined * 2)
    assert read_counter.value == 3 * len(EDGE_CASE_ROWS)


def test_history_upsert_expires_and_inserts_rows_with_one_shuffle(
    spark, like_a_cluster, capsys
):
    history_df = make_df(spark, HISTORY_SCHEMA, random_history(random.Random(5)))
    upsert(
        history_df, make_df(spark, SOURCE_SCHEMA, EDGE_CASE_ROWS), SPEC, TUESDAY
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort"), plan.count("Join")) == (1, 1, 0)


@pytest.mark.parametrize(
    "hot",
    [[], ["copy", "clash", "", *map(str, range(0, 150, 2))]],
    ids=["even", "hot keys"],
)
@pytest.mark.parametrize(
    "spec", [SPEC, replace(SPEC, rule=strict_state)], ids=["lenient", "strict"]
)
def test_history_upsert_handles_duplicates_conflicts_and_null_keys(
    spark, like_a_cluster, spec, hot
):
    rng = random.Random(6)
    history_rows = random_history(rng)
    source_rows = random_records(rng, 150)
    source_rows += source_rows[:50] + EDGE_CASE_ROWS
    for existing_rows, incoming_rows in [
        (history_rows, source_rows),
        ([], source_rows),
        (history_rows, []),
    ]:
        merged_df = upsert(
            make_df(spark, HISTORY_SCHEMA, existing_rows),
            make_df(spark, SOURCE_SCHEMA, incoming_rows),
            spec,
            TUESDAY,
            hot,
        )
        assert row_multiset(merged_df) == Counter(
            load_row_by_row(existing_rows, incoming_rows, spec, TUESDAY)
        )


def test_hot_source_key_is_detected_and_inserted_once(spark):
    source = screen(
        make_df(
            spark,
            SOURCE_SCHEMA,
            [("hot", "a", 1), (None, "a", 1)] * HOT_KEY_ROWS + EDGE_CASE_ROWS,
        ),
        "id",
    )
    assert source.hot == ["hot"]
    merged_df = upsert(
        make_df(spark, HISTORY_SCHEMA, []), source.rows, SPEC, TUESDAY, source.hot
    )
    assert row_multiset(merged_df.select(*SOURCE_SCHEMA)) == Counter(
        [("hot", "a", 1), ("copy", None, 1)]
    )
