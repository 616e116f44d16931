import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from milepost.operators.running import RunningTotals, exact_percentiles
from milepost.operators.spans import (
    match_covering_spans,
    compute_daily_running_totals,
    aggregate_events_in_spans,
    build_span_index,
)
from milepost.periods import Period
from tests.builders import row_multiset, by_key, make_df

pytestmark = pytest.mark.usefixtures("like_a_cluster")

KEYS = ["hot"] * 6 + [None, None, "", "a", "b"]


def test_running_totals_accumulate_across_partitions(spark):
    rng = random.Random(7)
    rows = [
        (position, rng.choice(KEYS), rng.choice([None, rng.randint(-50, 50)]))
        for position in range(600)
    ]
    expected, values_by_key = {}, defaultdict(list)
    for position, key, value in reversed(rows):
        values_by_key[key] += [] if value is None else [value]
        expected[position] = (
            key,
            value,
            sum(values_by_key[key]),
            max(values_by_key[key], default=None),
        )

    totals = RunningTotals(
        ["key"], [F.desc("place")], {"total": "value"}, {"peak": "value"}
    )
    result_df = totals.over_any_groups(
        make_df(spark, {"place": "int", "key": "string", "value": "int"}, rows)
    )
    assert by_key(result_df) == expected
    staged_df = spark.read.parquet(*result_df.inputFiles())
    assert staged_df.filter("key = 'hot'").select("_range").distinct().count() > 3


def test_exact_percentiles_use_nearest_rank(spark):
    rng = random.Random(8)
    rows = [
        (rng.choice(KEYS), float(rng.choice([3, rng.randrange(500)])))
        for _ in range(800)
    ]
    rows += [("single", 1.0), *(("ten", float(value)) for value in range(10))]
    expected = {}
    for key in {key for key, _ in rows}:
        values = sorted(value for row_key, value in rows if row_key == key)
        size = len(values)
        expected[key] = (
            size,
            pytest.approx(sum(values) / size),
            values[(size + 1) // 2 - 1],
            values[(9 * size + 9) // 10 - 1],
        )
    values = make_df(spark, {"key": "string", "value": "double"}, rows)
    assert (
        by_key(exact_percentiles(values, ["key"], "value", {"median": 50, "p90": 90}))
        == expected
    )


@pytest.mark.parametrize("by_day", [False, True])
def test_span_aggregates_match_brute_force(spark, by_day):
    rng = random.Random(9)
    events = [
        (rng.choice(KEYS), rng.choice([None, *range(-20, 60)]), f"e{number}")
        for number in range(500)
    ]
    starts = [rng.randint(-30, 70) for _ in range(200)]
    spans = [
        (owner, rng.choice(KEYS), first, first + rng.randint(-3, 12))
        for owner, first in enumerate(starts)
    ]
    expected = {-1: (0, 0, None)}
    for owner, key, first, last in spans:
        matches = [
            (position, name)
            for event_key, position, name in events
            if key is not None
            and event_key == key
            and position in range(first, last + 1)
        ]
        expected[owner] = (
            len(matches),
            sum(name < "e3" for _, name in matches),
            max(matches, default=(0, None))[1],
        )

    result_df = aggregate_events_in_spans(
        make_df(
            spark, {"key": "string", "position": "bigint", "name": "string"}, events
        ),
        make_df(
            spark,
            {"owner": "int", "key": "string", "first": "bigint", "last": "bigint"},
            [*spans, (-1, "hot")],
        ),
        key="key",
        owner=["owner"],
        counts={"events": "true", "early_names": "name < 'e3'"},
        latest={"last_name": "name"},
        by_day=by_day,
    )
    assert by_key(result_df) == expected


def test_span_index_lookups_match_brute_force(spark):
    rng = random.Random(10)
    days = [
        -719162,
        -257,
        -256,
        -1,
        0,
        15,
        16,
        255,
        256,
        4095,
        4096,
        65536,
        2**20,
        2932896,
        *range(20000, 20040),
    ]
    spans = [
        (rng.choice("aab"), rng.choice(days), rng.choice(days), rank)
        for rank in range(200)
    ]
    points = [
        (key, day + offset) for key in "abc" for day in days for offset in (-1, 0, 1)
    ]
    matches = [
        (
            point,
            [
                rank
                for key, first, last, rank in spans
                if key == point[0] and first <= point[1] <= last
            ],
        )
        for point in points
    ]

    index = build_span_index(
        make_df(
            spark,
            {"key": "string", "first": "bigint", "last": "bigint", "rank": "int"},
            spans,
        ),
        "key",
        F.col("rank"),
    )
    result_df = match_covering_spans(
        make_df(spark, {"key": "string", "day": "bigint"}, points), index, "key"
    )
    assert row_multiset(result_df) == Counter(
        (*point, len(ranks), min(ranks)) for point, ranks in matches if ranks
    )


def test_daily_running_totals_fill_missing_days_and_include_earlier_changes(spark):
    epoch = date(1970, 1, 1)
    changes = [
        ("a", -500, 5),
        ("a", 10, 1),
        ("a", 12, -2),
        ("a", 12, -1),
        (None, 14, 7),
        ("late", 99, 1),
    ]
    totals_df = compute_daily_running_totals(
        make_df(spark, {"key": "string", "day": "bigint", "step": "int"}, changes),
        keys=["key"],
        measures=["step"],
        period=Period(epoch + timedelta(10), epoch + timedelta(14)),
    )
    expected = {
        "a": [(1, 6), (0, 6), (-3, 3), (0, 3), (0, 3)],
        None: [(0, 0)] * 4 + [(7, 7)],
        "late": [(0, 0)] * 5,
    }
    assert row_multiset(totals_df) == Counter(
        (
            key,
            epoch + timedelta(day),
            *totals,
        )
        for key, series in expected.items()
        for day, totals in enumerate(series, start=10)
    )
