"""Project milestone statuses and lead times. Comparisons ignore the time of day."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def milestone_status(milestone: str) -> Column:
    """Classify a milestone as Not Started, On Time, Not Planned (reached without a planned date) or Delayed."""
    actual = f"date(actual_{milestone}_date)"
    planned = f"date(planned_{milestone}_date)"
    return F.expr(f"""CASE WHEN {actual} IS NULL THEN 'Not Started'
                 WHEN {planned} IS NULL THEN 'Not Planned'
                 WHEN {actual} > {planned} THEN 'Delayed'
                 ELSE 'On Time' END""")


def days_between(start: str, end: str) -> Column:
    return F.expr(f"datediff(date({end}), date({start}))")


def hypercare_flag(day: date) -> Column:
    """Return "Yes" if ``day`` is strictly after go-live and before any transfer to support, otherwise "No"."""
    as_of = f"DATE '{day.isoformat()}'"
    return F.expr(
        f"if(date(actual_gld_date) < {as_of} AND coalesce(date(actual_tts_date) > {as_of}, true), 'Yes', 'No')"
    )


def milestone_columns(run_date: date) -> dict[str, Column]:
    """Return the status, lead time and flag columns for a project row. Requires ``expected_order_date``."""
    return {
        **{
            f"{milestone}_status": milestone_status(milestone)
            for milestone in ("htd", "uat", "gld", "tts")
        },
        "htd_lead_time": days_between("expected_order_date", "actual_htd_date"),
        "tts_lead_time": days_between("actual_gld_date", "actual_tts_date"),
        "uat_risk": days_between("planned_uat_date", "planned_gld_date"),
        "is_in_hypercare": hypercare_flag(run_date),
    }
