"""Post-go-live KPIs for the first week and for hypercare, which lasts until the transfer to support."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import date_of, to_epoch_days
from milepost.functions.labels import reporting_region
from milepost.functions.naming import alias_columns
from milepost.operators.joins import null_safe_join
from milepost.operators.spans import (
    compute_daily_running_totals,
    aggregate_events_in_spans,
)
from milepost.periods import REPORTING_START, RUN_DATE, Period
from milepost.plans.kpis.inputs import KpiInputs
from milepost.plans.kpis.targets import Targets
from milepost.plans.sheets.dimensions import project_accounts

GO_LIVE_DAYS = 7


@dataclass(frozen=True)
class Phase:
    """A project phase, with inclusive bounds in epoch days and the KPI names of its P1 and P2 incident limits."""

    name: str
    first: Column
    last: Column
    p1_limit: str
    p2_limit: str


def go_live_week() -> Phase:
    go_live = to_epoch_days("actual_gld_date")
    return Phase(
        "go_live",
        go_live,
        go_live + (GO_LIVE_DAYS - 1),
        "gld_ticket_threshold_p1",
        "gld_ticket_threshold_p2",
    )


def hypercare(end_date: date = date.max) -> Phase:
    """Return the phase strictly between go-live and the transfer to support, capped at ``end_date``."""
    end = F.least(to_epoch_days("actual_tts_date") - 1, to_epoch_days(end_date))
    return Phase(
        "hypercare",
        to_epoch_days("actual_gld_date") + 1,
        end,
        "hypercare_incident_p1",
        "hypercare_incident_p2",
    )


def count_phase_incidents(
    projects: DataFrame,
    mapping: DataFrame,
    incidents: DataFrame,
    targets: Targets,
    run_date: date,
    *phases: Phase,
) -> DataFrame:
    """Count incidents by phase, with one row per project that has an account and went live before ``run_date``.

    Each phase adds the columns ``<phase>_days``, ``_incidents``, ``_p1``, ``_p2`` and ``_calm``. The ``_calm`` flag
    is true if both the P1 and P2 limits are met, and null if either limit is not set.
    """
    live = projects.withColumn("go_live_date", date_of("actual_gld_date")).filter(
        F.col("go_live_date") < run_date
    )
    bounds = (
        F.struct(
            *alias_columns(
                {"phase": F.lit(phase.name), "first": phase.first, "last": phase.last}
            )
        )
        for phase in phases
    )
    spans = null_safe_join(project_accounts(mapping), live, "project_id").select(
        "project_id", "go_live_date", "company", F.inline(F.array(*bounds))
    )
    phase_counts = aggregate_events_in_spans(
        incidents.withColumn("position", to_epoch_days("opened_on_timestamp")),
        spans.withColumn("days", F.expr("int(greatest(last - first + 1, 0))")),
        key="company",
        owner=["project_id", "go_live_date", "phase", "days"],
        counts={"incidents": "true", "p1": "priority = 'P1'", "p2": "priority = 'P2'"},
        by_day=True,
    )
    per_project = phase_counts.groupBy("project_id", "go_live_date").agg(
        *(
            F.expr(
                f"max(if(phase = '{phase.name}', {measure}, NULL)) AS {phase.name}_{measure}"
            )
            for phase in phases
            for measure in ("days", "incidents", "p1", "p2")
        )
    )
    return per_project.withColumns(
        {f"{phase.name}_calm": _within_limits(phase, targets) for phase in phases}
    )


def _within_limits(phase: Phase, targets: Targets) -> Column:
    p1_limit = targets[phase.p1_limit]
    p2_limit = targets[phase.p2_limit]
    limits_met = (F.col(f"{phase.name}_p1") <= p1_limit) & (
        F.col(f"{phase.name}_p2") <= p2_limit
    )
    return F.when(p1_limit.isNotNull() & p2_limit.isNotNull(), limits_met)


def count_daily_hypercare_projects(
    projects: DataFrame, targets: Targets, period: Period
) -> DataFrame:
    """Count the projects in hypercare per day and region, and those past the transfer-to-support lead time target.

    Uses running totals of entry and exit deltas, so the number of rows per project is independent of its duration.
    """
    phase = hypercare(period.last)
    max_days = targets["tts_lead_time"]
    bounds = {
        "first": phase.first,
        "overdue": F.greatest(phase.first + max_days, phase.first),
        "last": phase.last,
    }
    spans = projects.select(
        reporting_region("country_name").alias("project_region"), *alias_columns(bounds)
    )
    spans = spans.selectExpr(
        "*",
        "if(first <= last, 1, 0) AS entered",
        "if(overdue <= last, 1, 0) AS overran",
    )
    deltas = spans.selectExpr(
        "project_region",
        "stack(3, first, entered, 0, overdue, 0, overran, last + 1, -entered, -overran) AS (day, present, extended)",
    )
    return compute_daily_running_totals(
        deltas, ["project_region"], ["present", "extended"], period
    ).select(
        "day",
        "project_region",
        F.col("present_total").alias("in_hypercare"),
        F.when(max_days.isNotNull(), F.col("extended_total")).alias("extended_count"),
    )


def _count_incidents_for_all_projects(inputs: KpiInputs, phase: Phase) -> DataFrame:
    tables = inputs.together(
        inputs.projects, inputs.mapping, inputs.incidents, inputs.targets
    )
    return count_phase_incidents(*tables, inputs.run_date, phase)


def go_live_tickets(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """Evaluate each go-live against the P1 and P2 incident limits for its first week."""
    inputs = KpiInputs(spark, source_dir, published_dir, run_date)
    return _count_incidents_for_all_projects(inputs, go_live_week()).selectExpr(
        "project_id",
        "go_live_date",
        "go_live_p1 AS p1_count",
        "go_live_p2 AS p2_count",
        "go_live_calm AS successful",
    )


def hypercare_incidents(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """Evaluate each completed or ongoing hypercare phase against its P1 and P2 incident limits."""
    inputs = KpiInputs(spark, source_dir, published_dir, run_date)
    return _count_incidents_for_all_projects(inputs, hypercare(run_date)).selectExpr(
        "project_id",
        "hypercare_days",
        "hypercare_incidents AS incident_count",
        "hypercare_p1 AS p1_count",
        "hypercare_p2 AS p2_count",
        "NOT hypercare_calm AS breached",
    )


def hypercare_daily_census(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """Backfill daily hypercare project counts per region up to the run date."""
    inputs = KpiInputs(spark, source_dir, published_dir, run_date)
    return count_daily_hypercare_projects(
        inputs.projects(), inputs.targets(), Period(REPORTING_START, run_date)
    )
