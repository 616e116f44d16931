"""Project display labels for the dashboard."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The state in which a statement of work (SOW) counts as approved.
SOW_APPROVED = "Available, and approved by Customer"

# Countries by reporting region. Spellings match the project records.
REGION_COUNTRIES = {
    "Central Europe": ("Germany", "Austria", "Switzerland", "Netherlands", "Belgium"),
    "North Europe": (
        "Jersey",
        "United Kingdom",
        "Ireland",
        "Gibraltar",
        "Finland",
        "Sweden",
        "Norway",
        "Iceland",
        "Denmark",
    ),
    "South Europe": (
        "Portugal",
        "Andorra",
        "Spain",
        "France",
        "Réunion",
        "Holy See (Vatican City State)",
        "Italy",
        "Cyprus",
        "Israel",
        "Greece",
    ),
}


def reporting_region(country: str) -> Column:
    """Map a country to its reporting region, or null if it is unmapped."""
    name = F.col(country)
    return F.coalesce(
        *(
            F.when(name.isin(*countries), region)
            for region, countries in REGION_COUNTRIES.items()
        )
    )


def sow_status(state: str) -> Column:
    return F.expr(f"""CASE WHEN {state} IS NULL THEN 'Missing'
                 WHEN {state} = '{SOW_APPROVED}' THEN 'On Target'
                 ELSE 'Off Target' END""")


def label_columns() -> dict[str, Column]:
    """Return the display columns for a project row."""
    return {
        "project": F.concat_ws(", ", "project_number", "project_name"),
        "sow_status": sow_status("sow_final_available"),
        "project_status": F.expr("coalesce(project_status, 'Missing')"),
        "project_milestone": F.expr("coalesce(project_milestone, 'Missing')"),
        "project_planned_hours": F.expr("try_cast(planned_hours AS DECIMAL(10, 0))"),
        "project_region": reporting_region("country_name"),
    }
