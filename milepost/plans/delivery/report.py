"""The delivery report: one wide row for each project that the dashboard tracks."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass, fields
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import start_of_day
from milepost.functions.labels import label_columns
from milepost.functions.milestones import milestone_columns
from milepost.functions.naming import alias_columns
from milepost.periods import RUN_DATE
from milepost.plans.delivery.value import with_net_value
from milepost.sources.schemas import MILESTONES
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_source, read_sources
from milepost.sources.workspace import output_folder

REPORT_TABLE = "delivery_report"
REPORT_HISTORY_TABLE = "delivery_report_history"

# Report columns, in the order the dashboard expects.
REPORT_COLUMNS = """
    project_id project_name project_site_id project_status project_stage project_number project_record_type
    project_sow_final_available region_name project_country project_milestone
    project_htd_planned_date project_latest_htd_date project_uat_planned_date project_latest_uat_date
    project_gld_planned_date project_latest_gld_date project_tts_planned_date project_latest_tts_date
    net_value project_htd_actual_date project_gld_actual_date project_tts_actual_date
    contact_manager sow_status project_planned_hours expected_order_date opportunitystagename opportunityid
    project_uat_actual_date htd_status uat_status gld_status tts_status htd_lead_time tts_lead_time
    project_is_active is_in_hypercare project_pla_actual_date project_pla_planned_date project_latest_pla_date
    project_end_date project_start_date project_parent_project not_milestone_relevant project_account_name
    curr_net_value currency_code project_region uat_risk load_timestamp isactive project project_status_notes domain
""".split()

# Report columns that alias a source column, optionally cast to a date.
_SOURCE_COLUMNS = {
    "project_site_id": "site_name",
    "project_stage": "stage",
    "project_sow_final_available": "sow_final_available",
    "project_country": "country_name",
    "contact_manager": "project_manager_name",
    "project_is_active": "is_active",
    "project_parent_project": "parent_project_id",
    "project_account_name": "opportunity_account_name",
    "opportunityid": "opportunity_id",
    "opportunitystagename": "stage_name",
    # Despite its name the flag is not negated; the dashboard's filters rely on that.
    "not_milestone_relevant": "is_milestone_relevant",
    "expected_order_date": "date(expected_order_date)",
    "project_start_date": "date(start_date)",
    "project_end_date": "date(end_date)",
    **{
        f"project_latest_{milestone}_date": f"date(latest_{milestone}_date)"
        for milestone in MILESTONES
    },
    **{
        f"project_{milestone}_{kind}_date": f"date({kind}_{milestone}_date)"
        for milestone in MILESTONES
        for kind in ("planned", "actual")
    },
}


@dataclass(frozen=True)
class Scope:
    """Filter criteria for the report. Defaults to booked, complex, European projects in two practices."""

    practices: Sequence[str] = ("RI", "HCIS")
    region_chain_end: str = "RG0002,RG0001"
    stage: str = "Order Booked"
    complexities: Sequence[str] = ("Advanced", "Integrated")

    def conditions(self) -> dict[str, Column]:
        return {
            "practice": F.col("practice_name").isin(*self.practices),
            "region": F.col("region_id_chain").endswith(self.region_chain_end),
            "stage": F.col("stage_name") == self.stage,
            "complexity": F.col("solid_complexity_level").isin(*self.complexities),
        }


@dataclass(frozen=True)
class ReportSources:
    """The report's six source tables."""

    projects: DataFrame
    opportunities: DataFrame
    org_regions: DataFrame
    practices: DataFrame
    project_orders: DataFrame
    exchange_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "ReportSources":
        return cls(
            *read_sources(spark, source_dir, *(source.name for source in fields(cls)))
        )


def with_scope_attributes(
    projects: DataFrame,
    opportunities: DataFrame,
    regions: DataFrame,
    practices: DataFrame,
) -> DataFrame:
    """Add the columns that the scope filters on. Small tables are joined first so their filters prune rows early."""
    return (
        projects.join(practices, "practice_id", "left")
        .join(regions.select("region_id", "region_id_chain"), "region_id", "left")
        .join(opportunities, "opportunity_id", "left")
    )


def evaluate_scope(enriched: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Label each project with "in_scope" or the first condition that it fails. Null and unknown values fail."""
    failures = (
        F.when(~condition.eqNullSafe(True), name)
        for name, condition in scope.conditions().items()
    )
    return enriched.select(
        "project_id", F.coalesce(*failures, F.lit("in_scope")).alias("verdict")
    )


def build_report(
    sources: ReportSources, run_date: date, scope: Scope = Scope()
) -> DataFrame:
    """Build the report as of ``run_date``. Projects without orders are kept with a null net value."""
    enriched = with_scope_attributes(
        sources.projects, sources.opportunities, sources.org_regions, sources.practices
    )
    in_scope = enriched.filter(reduce(and_, scope.conditions().values()))
    audit_cols = {"load_timestamp": start_of_day(run_date), "isactive": F.lit(True)}
    derived_cols = {**milestone_columns(run_date), **label_columns(), **audit_cols}
    df = with_net_value(
        in_scope, sources.project_orders, sources.exchange_rates
    ).withColumns(derived_cols)
    return df.selectExpr(
        *(
            f"{_SOURCE_COLUMNS.get(column, column)} AS {column}"
            for column in REPORT_COLUMNS
        )
    )


class PublishedReport:
    """The current report table and the history table of all its runs."""

    def __init__(self, spark: SparkSession, output_dir: str | None) -> None:
        output_dir = output_folder(spark, output_dir)
        self.current = output_table(spark, output_dir, REPORT_TABLE)
        self.history = output_table(spark, output_dir, REPORT_HISTORY_TABLE)

    def is_recorded(self, run_date: date) -> bool:
        return run_date.isoformat() in self.history.version().parts

    def recorded_runs(self) -> list[date]:
        """Return the run dates in the history, oldest first, including runs that produced no rows."""
        return sorted(map(date.fromisoformat, self.history.version().parts))

    def refresh(
        self, sources: ReportSources, run_date: date, scope: Scope = Scope()
    ) -> None:
        """Overwrite the report, then copy the published rows into the history, so the two stay consistent.

        A run interrupted between the two steps resumes at the second. The history has one partition per run
        date, so reruns do not create duplicates. A run dated before the published report is written to the
        history only.
        """
        run_id = run_date.isoformat()
        published_run_id = self.current.version().run_id
        if published_run_id and run_id < published_run_id:
            self.history.replace_part(
                build_report(sources, run_date, scope),
                run_id,
                self.history.version().run_id,
            )
            return
        if published_run_id != run_id or self.is_recorded(run_date):
            self.current.replace(build_report(sources, run_date, scope), run_id)
        self.history.replace_part(self.current.read(), run_id, run_id)

    def backfill(
        self, sources: ReportSources, run_dates: Iterable[date], scope: Scope = Scope()
    ) -> None:
        """Run the report for each of ``run_dates`` that is missing from the history, oldest first."""
        for run_date in sorted(run_dates):
            if not self.is_recorded(run_date):
                self.refresh(sources, run_date, scope)


def build_current_report(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the report from its sources without publishing it."""
    return build_report(ReportSources.read(spark, source_dir), run_date)


def delivery_report_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    scope: Scope = Scope(),
) -> DataFrame:
    """Publish the delivery report, add it to its history, and read it back."""
    report = PublishedReport(spark, output_dir)
    report.refresh(ReportSources.read(spark, source_dir), run_date, scope)
    return report.current.read()


def delivery_scope(
    spark: SparkSession, source_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Report whether each project is in the dashboard's scope and, if not, why it is excluded."""
    tables = read_sources(
        spark, source_dir, "projects", "opportunities", "org_regions", "practices"
    )
    return evaluate_scope(with_scope_attributes(*tables), scope)


def project_milestone_status(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return milestone statuses, lead times and the hypercare flag for all projects, regardless of scope."""
    projects, opportunities = read_sources(
        spark, source_dir, "projects", "opportunities"
    )
    with_order_date = projects.join(opportunities, "opportunity_id", "left")
    return with_order_date.select(
        "project_id", *alias_columns(milestone_columns(run_date))
    )


def project_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the display columns for all projects, regardless of scope."""
    return read_source(spark, source_dir, "projects").select(
        "project_id", *alias_columns(label_columns())
    )
