"""Definitions of the KPIs in the threshold sheet."""

from dataclasses import dataclass

from milepost.plans.kpis.watch_lists import UAT_OUTSTANDING

# SQL templates that aggregate per-project measures into a KPI value.
PERCENT = "try_divide(100 * count_if({0}), count({0}))"
MEAN = "avg({0})"
COUNT = "sum(int({0}))"

AT_LEAST = "at_least"
AT_MOST = "at_most"
NO_BREACHES = "none_beyond"


@dataclass(frozen=True)
class Kpi:
    """A portfolio-level KPI. ``measure`` is a SQL expression per reported project, null where not applicable."""

    name: str
    aggregate: str
    measure: str
    direction: str
    meaning: str

    def figures(self, threshold: str) -> tuple[str, str, str]:
        """Return SQL aggregates for the value, whether it meets the threshold, and the breach count (always null)."""
        value = self.aggregate.format(self.measure)
        return (
            value,
            f"{value} {'>=' if self.direction == AT_LEAST else '<='} {threshold}",
            "NULL",
        )


@dataclass(frozen=True)
class Limit:
    """A per-project threshold, breached when ``<measure> <comparison> <threshold>`` is true.

    A mean would hide breaches, so the portfolio value is the percentage of projects in breach, and the limit is met
    if there are none. A limit without a ``direction`` is a project filter rather than a target.
    """

    name: str
    measure: str
    comparison: str
    direction: str | None
    meaning: str

    def is_beyond(self, threshold: str) -> str:
        return f"{self.measure} {self.comparison} {threshold}"

    def figures(self, threshold: str) -> tuple[str, str, str]:
        breach_pct, breach_count = (
            aggregate.format(self.is_beyond(threshold))
            for aggregate in (PERCENT, COUNT)
        )
        return (
            breach_pct,
            f"{breach_count} = 0" if self.direction else "NULL",
            breach_count,
        )


def _incident_limit(name: str, measure: str, description: str) -> Limit:
    return Limit(
        name,
        measure,
        ">",
        NO_BREACHES,
        f"% of projects with more {description} than the threshold",
    )


KPIS = (
    Kpi(
        "high_risk_projects",
        PERCENT,
        "project_status = 'Red'",
        AT_MOST,
        "% of projects with a red status",
    ),
    Kpi(
        "sow",
        PERCENT,
        "sow_status = 'On Target'",
        AT_LEAST,
        "% of projects with an approved statement of work",
    ),
    Limit(
        "high_value_projects_dasb",
        "net_value",
        ">=",
        None,
        "% of projects worth at least the threshold in euros",
    ),
    Kpi(
        "htd_lead_time",
        MEAN,
        "htd_lead_time",
        AT_MOST,
        "mean days from the expected order to the handover",
    ),
    Kpi(
        "htd_rework",
        PERCENT,
        "sent_back_count > 0",
        AT_MOST,
        "% of reviewed projects that were ever sent back",
    ),
    Kpi(
        "htd_completion",
        PERCENT,
        "htd_status != 'Not Started'",
        AT_LEAST,
        "% of projects handed over to delivery",
    ),
    Kpi(
        "htd_readiness",
        PERCENT,
        "last_outcome = 'ready'",
        AT_LEAST,
        "% of reviewed projects last found ready",
    ),
    Kpi(
        "htd_not_ready",
        PERCENT,
        "last_outcome = 'not ready'",
        AT_MOST,
        "% of reviewed projects last found not ready",
    ),
    Kpi(
        "uat_pass_rate",
        MEAN,
        "pass_pct",
        AT_LEAST,
        "mean % of a project's executed tests that passed",
    ),
    Kpi(
        "uat_completion",
        MEAN,
        "completion_pct",
        AT_LEAST,
        "mean % of a project's tests that were executed",
    ),
    Kpi(
        "uat_rework",
        MEAN,
        "rework_pct",
        AT_MOST,
        "mean % of a project's executed tests that passed after failing",
    ),
    Limit(
        "uat_at_risk",
        f"if({UAT_OUTSTANDING}, uat_risk, NULL)",
        "<",
        NO_BREACHES,
        "% of outstanding acceptance tests planned fewer days before go-live than the threshold",
    ),
    _incident_limit(
        "gld_ticket_threshold_p1",
        "go_live_p1",
        "P1 incidents in the first week after go-live",
    ),
    _incident_limit(
        "gld_ticket_threshold_p2",
        "go_live_p2",
        "P2 incidents in the first week after go-live",
    ),
    Kpi(
        "go_live_success_ratio",
        PERCENT,
        "go_live_calm",
        AT_LEAST,
        "% of go-lives within both incident limits",
    ),
    _incident_limit(
        "hypercare_incident_p1", "hypercare_p1", "P1 incidents during hypercare"
    ),
    _incident_limit(
        "hypercare_incident_p2", "hypercare_p2", "P2 incidents during hypercare"
    ),
    Kpi(
        "tts_lead_time",
        MEAN,
        "tts_lead_time",
        AT_MOST,
        "mean days from go-live to the transfer to support",
    ),
    Kpi(
        "tts_completion",
        PERCENT,
        "tts_status != 'Not Started'",
        AT_LEAST,
        "% of projects transferred to support",
    ),
    Kpi(
        "billable_utilization",
        MEAN,
        "utilization_pct",
        AT_LEAST,
        "mean % of a project's hours that are billable",
    ),
    Kpi("nps", MEAN, "nps", AT_LEAST, "mean net promoter score of a project"),
    Kpi(
        "extended_hypercare_cases",
        COUNT,
        "is_extended_hypercare",
        AT_MOST,
        "projects in hypercare for longer than the transfer to support should take",
    ),
)

PROJECT_LIMITS = tuple(kpi for kpi in KPIS if isinstance(kpi, Limit))

# The KPIs on which regions are compared.
_REGIONAL_KPI_NAMES = {
    "high_risk_projects",
    "sow",
    "htd_lead_time",
    "htd_completion",
    "go_live_success_ratio",
    "tts_lead_time",
    "tts_completion",
}
REGIONAL_KPIS = tuple(kpi for kpi in KPIS if kpi.name in _REGIONAL_KPI_NAMES)
