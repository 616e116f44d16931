"""Dashboard views at portfolio, region and project level."""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.periods import RUN_DATE
from milepost.plans.kpis import acceptance
from milepost.plans.kpis.catalogue import KPIS, REGIONAL_KPIS, Kpi, Limit
from milepost.plans.kpis.feedback import compute_nps
from milepost.plans.kpis.go_live import go_live_week, hypercare, count_phase_incidents
from milepost.plans.kpis.handover import count_review_outcomes
from milepost.plans.kpis.inputs import KpiInputs
from milepost.plans.kpis.targets import Targets
from milepost.plans.kpis.utilization import validate_latest_entries, compute_utilization
from milepost.sources.warehouse import read_optional_source


def score(
    projects: DataFrame,
    kpis: Sequence[Kpi | Limit],
    targets: Targets,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute one row per group and KPI in a single aggregation. ``basis`` is the number of contributing projects."""

    def build_kpi_struct(kpi: Kpi | Limit) -> str:
        value, met, breaches = kpi.figures(targets.sql(kpi.name))
        return f"""struct('{kpi.name}' AS kpi, count({kpi.measure}) AS basis, double({value}) AS value,
                          {targets.sql(kpi.name)} AS threshold, boolean({met}) AS met, bigint({breaches}) AS beyond_count,
                          nullif('{kpi.direction or ""}', '') AS direction, "{kpi.meaning}" AS meaning)"""

    scores = F.expr(f"array({', '.join(map(build_kpi_struct, kpis))}) AS scores")
    return projects.groupBy(*by).agg(scores).select(*by, F.inline("scores"))


def build_project_measures(
    report: DataFrame, targets: Targets, *measures: DataFrame
) -> DataFrame:
    """Enrich each reported project with all columns referenced by the KPI catalogue."""
    is_overdue = (
        F.expr("datediff(date(load_timestamp), project_gld_actual_date)")
        > targets["tts_lead_time"]
    )
    is_extended = F.when(
        targets["tts_lead_time"].isNotNull(),
        F.expr("is_in_hypercare = 'Yes'") & is_overdue,
    )
    return _join_measures(report, *measures).withColumn(
        "is_extended_hypercare", is_extended
    )


def build_health_overview(
    report: DataFrame, phase_counts: DataFrame, test_progress: DataFrame
) -> DataFrame:
    """Return one row per reported project with its warning count. Null conditions do not count as warnings."""
    warnings = (
        "sow_status != 'On Target'",
        "gld_status = 'Delayed'",
        "NOT pass_met",
        "NOT go_live_calm",
        "NOT hypercare_calm",
    )
    return _join_measures(report, phase_counts, test_progress).selectExpr(
        "project_id",
        "project_region",
        "net_value",
        "gld_status",
        "is_in_hypercare",
        "pass_pct",
        "go_live_calm AS go_live_successful",
        "NOT hypercare_calm AS hypercare_breached",
        f"{' + '.join(f'if({warning}, 1, 0)' for warning in warnings)} AS warning_count",
    )


def _join_measures(report: DataFrame, *measures: DataFrame) -> DataFrame:
    """Left join measure tables to the report. Each must have at most one row per project to avoid fan-out."""
    return reduce(lambda acc, df: acc.join(df, "project_id", "left"), measures, report)


def regional_kpi_scorecard(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """Compare the regions on seven KPIs."""
    inputs = KpiInputs(spark, source_dir, published_dir, run_date)
    targets, report, *tables = inputs.together(
        inputs.targets, inputs.report, inputs.go_lives, inputs.mapping, inputs.incidents
    )
    projects = _join_measures(
        report, count_phase_incidents(*tables, targets, run_date, go_live_week())
    )
    return score(projects, REGIONAL_KPIS, targets, by=["project_region"]).drop(
        "beyond_count", "direction", "meaning"
    )


def project_health_overview(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """Combine the delivery, test and incident indicators of each reported project."""
    inputs = KpiInputs(spark, source_dir, published_dir, run_date)
    targets, report, results, go_lives, mapping, incidents = inputs.together(
        inputs.targets,
        inputs.report,
        inputs.latest_results,
        inputs.go_lives,
        inputs.mapping,
        inputs.incidents,
    )
    counts = count_phase_incidents(
        go_lives,
        mapping,
        incidents,
        targets,
        run_date,
        go_live_week(),
        hypercare(run_date),
    )
    return build_health_overview(
        report, counts, acceptance.compute_test_progress(results, mapping, targets)
    )


def kpi_dashboard_all_measures(
    spark: SparkSession,
    source_dir: str,
    run_date: date = RUN_DATE,
    published_dir: str | None = None,
) -> DataFrame:
    """Evaluate the reported portfolio against all 22 thresholds. Each row includes a description of its KPI.

    If the time entry, feedback or handover review source is missing, its KPIs are returned with a null value.
    """
    inputs = KpiInputs(spark, source_dir, published_dir, run_date)
    targets, report, (results, history), go_lives, mapping, incidents = inputs.together(
        inputs.targets,
        inputs.report,
        inputs.results_and_history,
        inputs.go_lives,
        inputs.mapping,
        inputs.incidents,
    )
    time_entries, feedback, reviews = (
        read_optional_source(spark, source_dir, name)
        for name in ("time_entries", "customer_feedback", "handover_reviews")
    )
    measures = (
        count_phase_incidents(
            go_lives,
            mapping,
            incidents,
            targets,
            run_date,
            go_live_week(),
            hypercare(run_date),
        ),
        acceptance.compute_test_progress(results, mapping, targets),
        acceptance.compute_delivery_rework(history, mapping, targets),
        compute_utilization(validate_latest_entries(time_entries), "project_id"),
        compute_nps(feedback, mapping),
        count_review_outcomes(reviews),
    )
    return score(build_project_measures(report, targets, *measures), KPIS, targets)
