"""Dashboard drill-down that checks each reported project against the per-project thresholds."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import run_concurrently
from milepost.periods import RUN_DATE
from milepost.plans.delivery.report import REPORT_TABLE, delivery_report_refresh
from milepost.plans.incidents.records import INCIDENT_TABLE, incident_snapshot_refresh
from milepost.plans.kpis.catalogue import PROJECT_LIMITS
from milepost.plans.kpis.go_live import go_live_week, hypercare, count_phase_incidents
from milepost.plans.kpis.inputs import KpiInputs
from milepost.plans.kpis.targets import Targets
from milepost.plans.sheets import dimensions
from milepost.sources.tables import output_table
from milepost.sources.workspace import output_folder

# Maps each upstream table to the job that publishes it.
_PUBLISHERS = {
    REPORT_TABLE: delivery_report_refresh,
    INCIDENT_TABLE: incident_snapshot_refresh,
    dimensions.MAPPING_TABLE: dimensions.mapping_dimension_load,
    dimensions.THRESHOLD_TABLE: dimensions.threshold_dimension_load,
}


def check_limits(projects: DataFrame, targets: Targets) -> DataFrame:
    """Return one row per project and limit with a non-null value. ``beyond`` is null if the threshold is not set."""
    checks = ", ".join(
        f"""struct('{limit.name}' AS kpi, project_region, bigint({limit.measure}) AS value,
                   {targets.sql(limit.name)} AS threshold, {limit.is_beyond(targets.sql(limit.name))} AS beyond)"""
        for limit in PROJECT_LIMITS
    )
    return projects.selectExpr("project_id", f"inline(array({checks}))").filter(
        "value IS NOT NULL"
    )


def project_limit_checks(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Check each reported project for limit breaches, using only the published tables.

    Missing tables are published first, for ``run_date``; source data is only required for those tables.
    Hypercare is evaluated as of the published report's date.
    """
    output_dir = output_folder(spark, output_dir)
    pending_jobs = (
        job
        for name, job in _PUBLISHERS.items()
        if not output_table(spark, output_dir, name).exists()
    )
    run_concurrently(
        spark,
        *(
            partial(job, spark, source_dir, output_dir, run_date)
            for job in pending_jobs
        ),
    )

    as_of = date.fromisoformat(
        output_table(spark, output_dir, REPORT_TABLE).version().run_id
    )
    inputs = KpiInputs(spark, source_dir, output_dir)
    targets = inputs.targets()
    phases = (go_live_week(), hypercare(as_of))
    counts = count_phase_incidents(
        inputs.go_lives(), inputs.mapping(), inputs.incidents(), targets, as_of, *phases
    )
    return check_limits(inputs.report().join(counts, "project_id", "left"), targets)
