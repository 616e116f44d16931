"""Change detection between consecutive runs in the delivery report history."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import start_of_day
from milepost.periods import RUN_DATE
from milepost.plans.delivery.report import (
    REPORT_COLUMNS,
    PublishedReport,
    ReportSources,
)
from milepost.sources.warehouse import read_source

COMPARED_COLUMNS = [
    column
    for column in REPORT_COLUMNS
    if column not in ("project_id", "load_timestamp")
]


def sources_as_of(
    sources: ReportSources, snapshots: DataFrame, as_of_date: date
) -> ReportSources:
    """Return the sources with the project snapshot for ``as_of_date`` and only the orders booked before it.

    The other sources have no history and are returned unchanged.
    """
    return replace(
        sources,
        projects=snapshots.filter(F.col("snapshot_date") == as_of_date).drop(
            "snapshot_date"
        ),
        project_orders=sources.project_orders.filter(
            F.col("booked_on_timestamp") < start_of_day(as_of_date)
        ),
    )


def backfill_report_history(
    spark: SparkSession, source_dir: str, output_dir: str | None, run_date: date
) -> tuple[DataFrame, list[date]]:
    """Backfill any missing runs for ``run_date`` and each earlier snapshot date.

    Returns the history and its run dates up to and including ``run_date``.
    """
    report = PublishedReport(spark, output_dir)
    sources = ReportSources.read(spark, source_dir)
    snapshots = read_source(spark, source_dir, "project_snapshots").filter(
        F.col("snapshot_date") < run_date
    )
    for (day,) in sorted(snapshots.select("snapshot_date").distinct().collect()):
        report.backfill(sources_as_of(sources, snapshots, day), [day])
    report.backfill(sources, [run_date])
    return report.history.read(), [
        day for day in report.recorded_runs() if day <= run_date
    ]


def pair_consecutive_snapshots(
    history: DataFrame, run_dates: Sequence[date], columns: Sequence[str]
) -> DataFrame:
    """Return each project's ``before`` and ``after`` state for every pair of consecutive runs, null where absent.

    ``run_dates`` is passed explicitly rather than derived from the data, since a run may have produced no rows.
    """
    df = history.select(
        "project_id",
        F.to_date("load_timestamp").alias("day"),
        F.struct(*columns).alias("state"),
    )
    next_run = dict(pairwise(run_dates))
    prev_run = dict(pairwise(reversed(run_dates)))
    before = df.filter(F.col("day").isin(list(next_run))).select(
        "project_id",
        _map_dates("day", next_run).alias("run_date"),
        F.col("state").alias("before"),
    )
    after = df.filter(F.col("day").isin(list(prev_run))).selectExpr(
        "project_id", "day AS run_date", "state AS after"
    )
    paired = before.join(after, ["run_date", "project_id"], "full")
    return paired.withColumn("previous_run_date", _map_dates("run_date", prev_run))


def detect_report_changes(history: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Return one row per project that "entered" or "left" the report, and one per column that "changed"."""
    diff_exprs = ", ".join(
        f"""if(before.{name} <=> after.{name}, NULL,
               struct('{name}' AS column_name,
                      string(before.{name}) AS old_value, string(after.{name}) AS new_value))"""
        for name in COMPARED_COLUMNS
    )
    changed = pair_consecutive_snapshots(history, run_dates, COMPARED_COLUMNS).filter(
        "NOT before <=> after"
    )
    return changed.selectExpr(
        "run_date",
        "previous_run_date",
        "project_id",
        "CASE WHEN before IS NULL THEN 'entered' WHEN after IS NULL THEN 'left' ELSE 'changed' END AS change_type",
        f"inline_outer(if(before IS NULL OR after IS NULL, NULL, array_compact(array({diff_exprs}))))",
    )


def build_value_bridge(history: DataFrame, run_dates: Sequence[date]) -> DataFrame:
    """Reconcile opening value to closing value per run and region.

    A project that changes region counts as lost in the old region and gained in the new one.
    """
    paired = pair_consecutive_snapshots(
        history, run_dates, ["project_region", "net_value"]
    )
    unpivoted = paired.selectExpr(
        "run_date",
        "before IS NOT NULL AND after IS NOT NULL AND before.project_region <=> after.project_region AS stayed",
        "stack(2, false, before, true, after) AS (is_later, state)",
    ).filter("state IS NOT NULL")

    def sum_if(name: str, condition: str, value: str = "state.net_value") -> Column:
        return F.expr(
            f"CAST(coalesce(sum({value}) FILTER (WHERE {condition}), 0) AS DECIMAL(20, 0)) AS {name}_value"
        )

    return unpivoted.groupBy(
        "run_date", F.col("state.project_region").alias("project_region")
    ).agg(
        sum_if("opening", "NOT is_later"),
        F.expr("count_if(is_later AND NOT stayed) AS gained_count"),
        sum_if("gained", "is_later AND NOT stayed"),
        F.expr("count_if(NOT is_later AND NOT stayed) AS lost_count"),
        sum_if("lost", "NOT is_later AND NOT stayed"),
        sum_if("revised", "stayed", "if(is_later, state.net_value, -state.net_value)"),
        sum_if("closing", "is_later"),
    )


def _map_dates(column: str, mapping: dict[date, date]) -> Column:
    keys, values = (
        F.lit(list(dates)).cast("array<date>")
        for dates in (mapping.keys(), mapping.values())
    )
    return F.try_element_at(F.map_from_arrays(keys, values), F.col(column))


def delivery_report_changes(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """List the projects that entered or left the report between runs, and column-level changes for the rest."""
    return detect_report_changes(
        *backfill_report_history(spark, source_dir, output_dir, run_date)
    )


def portfolio_value_bridge(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Break down each region's change in value between runs into projects gained, projects lost and revisions."""
    return build_value_bridge(
        *backfill_report_history(spark, source_dir, output_dir, run_date)
    )
