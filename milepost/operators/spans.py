"""Match points in time to time spans without a range join.

A range join pairs every event of a key with every span of that key, which is quadratic for a large
customer. These operators compute the same results using running totals and aligned blocks.
Positions are 64-bit integers, such as epoch days or microseconds.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milepost.functions.dates import to_epoch_days
from milepost.functions.naming import alias_columns, sums
from milepost.operators.joins import null_safe_join, union_all
from milepost.operators.running import RunningTotals
from milepost.periods import Period

# Blocks are 1, 16, 256, ... days long. Sixteen of the largest blocks exceed the full calendar range.
_BLOCK_BITS = 4
_BLOCK_SHIFTS = f"sequence(0, {5 * _BLOCK_BITS}, {_BLOCK_BITS})"


def aggregate_events_in_spans(
    events: DataFrame,
    spans: DataFrame,
    key: str,
    owner: Sequence[str],
    counts: Mapping[str, str],
    latest: Mapping[str, str] | None = None,
    by_day: bool = False,
) -> DataFrame:
    """For each ``owner``, aggregate the events that match one of its spans on ``key`` and fall within it.

    ``events`` have a ``position``; ``spans`` have inclusive ``first`` and ``last`` bounds. ``counts``
    maps output columns to the condition to count. ``latest`` maps output columns to a column to take from
    the latest event, with ties broken by greatest value. Every owner gets a row; a null key or position
    matches nothing. Set ``by_day`` when positions are epoch days, so each key has few distinct positions.
    """
    latest = latest or {}
    points = events.filter(f"{key} IS NOT NULL AND position IS NOT NULL").selectExpr(
        key,
        "position",
        *(f"{condition} AS {name}" for name, condition in counts.items()),
        *(
            f"struct(position, {column} AS value) AS {name}"
            for name, column in latest.items()
        ),
    )
    # A span's total is the running total at its end minus the running total just before its start.
    signed_endpoints = (
        "stack(2, first - 1, -1, greatest(last, first - 1), 1) AS (position, sign)"
    )
    edges = spans.selectExpr(*owner, key, "first", signed_endpoints)
    timeline = (
        union_all(points, edges.selectExpr(key, "position", "true AS is_edge"))
        .groupBy(key, "position")
        .agg(
            *(F.expr(f"count_if({name}) AS {name}") for name in counts),
            *(F.expr(f"max({name}) AS {name}") for name in (*latest, "is_edge")),
        )
    )
    running = RunningTotals(
        keys=[key],
        order=["position"],
        sums={name: name for name in counts},
        maxima={name: name for name in latest},
        wanted="is_edge",
    )
    totals = (
        running.over_bounded_groups(timeline)
        if by_day
        else running.over_any_groups(timeline)
    )
    return (
        null_safe_join(edges, totals, [key, "position"])
        .groupBy(*owner)
        .agg(
            *(
                F.expr(f"sum(if(first IS NULL, 0, sign * {name})) AS {name}")
                for name in counts
            ),
            *(
                F.expr(
                    f"max(if({name}.position >= first, {name}, NULL)).value AS {name}"
                )
                for name in latest
            ),
        )
    )


def compute_daily_running_totals(
    changes: DataFrame, keys: Sequence[str], measures: Sequence[str], period: Period
) -> DataFrame:
    """Return one row per key and day of the period, from changes whose ``day`` is in epoch days.

    Each measure holds that day's change, and ``<measure>_total`` holds its cumulative sum, including
    changes before the period. Window inputs have at most one row per key and day.
    """
    day_before = to_epoch_days(period.first) - 1
    day_after = to_epoch_days(period.last) + 1
    clamped_day = F.least(F.greatest("day", day_before), day_after)
    daily_changes = changes.groupBy(*keys, clamped_day.alias("_changed")).agg(
        *sums(*measures)
    )

    change_window = Window.partitionBy(*keys).orderBy("_changed")
    start = F.when(
        F.lag("_changed").over(change_window).isNull(), day_before
    ).otherwise(F.col("_changed"))
    stop = F.coalesce(F.lead("_changed").over(change_window) - 1, day_after)
    days = daily_changes.withColumn("_days", F.sequence(start, stop)).withColumn(
        "_day", F.explode("_days")
    )
    days = days.selectExpr(
        *keys,
        "_day",
        *(f"if(_day = _changed, {name}, 0) AS {name}" for name in measures),
    )

    day_window = Window.partitionBy(*keys).orderBy("_day")
    totals = {f"{name}_total": F.sum(name).over(day_window) for name in measures}
    result = days.select(
        *keys,
        F.expr("date_from_unix_date(int(_day)) AS day"),
        *measures,
        *alias_columns(totals),
    )
    return result.filter(F.col("day").between(period.first, period.last))


def build_span_index(spans: DataFrame, key: str, rank: Column) -> DataFrame:
    """Index spans of epoch days (``first`` to ``last``) for :func:`match_covering_spans`.

    Each span is split into the largest aligned blocks that fit in it, a few dozen regardless of its length.
    A block stores only the number of spans that use it and their minimum ``rank``.
    """
    fanout = 2**_BLOCK_BITS
    levels = spans.filter("first <= last").select(
        key, "first", "last", rank.alias("best")
    )
    levels = levels.selectExpr("*", f"explode({_BLOCK_SHIFTS}) AS shift")
    # At each level, blocks [low, high) lie within the span; larger blocks cover [inner_low, inner_high).
    levels = levels.selectExpr(
        key,
        "best",
        "shift",
        "-shiftright(-first, shift) AS low",
        "shiftright(last + 1, shift) AS high",
    )
    levels = levels.filter("low < high").selectExpr(
        "*", f"least(low + pmod(-low, {fanout}), high) AS inner_low"
    )
    levels = levels.selectExpr(
        "*", f"greatest(high - pmod(high, {fanout}), inner_low) AS inner_high"
    )
    edge_blocks = "concat(array_remove(sequence(low, inner_low), inner_low), array_remove(sequence(inner_high, high), high))"
    blocks = levels.selectExpr(key, "best", "shift", f"explode({edge_blocks}) AS block")
    return blocks.groupBy(key, "shift", "block").agg(
        F.count("*").alias("span_count"), F.min("best").alias("best")
    )


def match_covering_spans(points: DataFrame, index: DataFrame, key: str) -> DataFrame:
    """Return points whose ``day`` falls in a span with the same key, adding ``span_count`` and the ``best`` rank."""
    days = (
        points.select(key, "day")
        .distinct()
        .selectExpr("*", f"explode({_BLOCK_SHIFTS}) AS shift")
    )
    matches = days.selectExpr("*", "shiftright(day, shift) AS block").join(
        index, [key, "shift", "block"]
    )
    covered_days = matches.groupBy(key, "day").agg(
        *sums("span_count"), F.min("best").alias("best")
    )
    return null_safe_join(points, covered_days, [key, "day"])
