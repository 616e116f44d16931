"""Validate uploaded sheets before loading.

Columns are resolved by position because header names vary between offices. This is only safe when a
sheet has exactly the expected column count, so any mismatch rejects the entire sheet. A sheet is also
rejected if a numeric value cannot be cast to an integer without loss.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.numbers import (
    cell_parse_status,
    parse_int_cell,
    parse_int_cells,
    count_invalid_numbers,
)
from milepost.operators.joins import null_safe_join
from milepost.sources.warehouse import read_source

ACCEPTED = "accepted"


@dataclass(frozen=True)
class SheetLayout:
    """A sheet's name and expected column order: text columns followed by integer columns."""

    name: str
    text_columns: tuple[str, ...]
    number_columns: tuple[str, ...]


MAPPING = SheetLayout(
    "Sheet1",
    ("psa_project_id", "psa_project_name", "snow_account_id"),
    ("test_project_id",),
)

THRESHOLDS = SheetLayout(
    "Thresholds",
    (),
    (
        "high_risk_projects",
        "sow",
        "high_value_projects_dasb",
        "htd_lead_time",
        "htd_rework",
        "htd_completion",
        "htd_readiness",
        "htd_not_ready",
        "uat_pass_rate",
        "uat_completion",
        "uat_rework",
        "uat_at_risk",
        "gld_ticket_threshold_p1",
        "gld_ticket_threshold_p2",
        "go_live_success_ratio",
        "hypercare_incident_p1",
        "hypercare_incident_p2",
        "tts_lead_time",
        "tts_completion",
        "billable_utilization",
        "nps",
        "extended_hypercare_cases",
    ),
)

LAYOUTS = (MAPPING, THRESHOLDS)


def parse_numeric_cells(
    rows: DataFrame, layouts: Sequence[SheetLayout] = LAYOUTS
) -> DataFrame:
    """Return one row per cell in the numeric columns, with its parsed value and parse status."""
    position_expr = (
        "explode(sequence(text_count + 1, text_count + number_count)) AS position"
    )
    cells = (
        _with_layout(rows, layouts).filter("row_no > 0").selectExpr("*", position_expr)
    )
    cells = cells.selectExpr(
        "upload_id",
        "sheet_name",
        "row_no",
        "position",
        "get(cells, position - 1) AS raw",
    )
    return cells.withColumns(
        {"outcome": cell_parse_status("raw"), "value": parse_int_cell("raw")}
    )


def validate(rows: DataFrame, layouts: Sequence[SheetLayout] = LAYOUTS) -> DataFrame:
    """Classify each sheet as accepted, wrong_width or bad_number. Sheets not named in ``layouts`` are ignored."""
    sheet_stats = (
        _with_layout(rows, layouts)
        .groupBy(
            "upload_id",
            "sheet_name",
            F.expr("text_count + number_count AS expected_width"),
        )
        .agg(
            F.expr("max(array_size(cells)) AS width"),
            F.expr("count_if(row_no > 0) AS data_rows"),
            F.expr("max(if(row_no = 0, cells, NULL)) AS header"),
            F.sum(
                count_invalid_numbers(
                    "slice(cells, text_count + 1, if(row_no > 0, number_count, 0))"
                )
            ).alias("bad_cells"),
        )
    )
    status_expr = f"""CASE WHEN width != expected_width THEN 'wrong_width'
                      WHEN bad_cells > 0 THEN 'bad_number'
                      ELSE '{ACCEPTED}' END"""
    return sheet_stats.withColumn("status", F.expr(status_expr))


def find_rejected_sheets(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    return validate(rows, [layout]).filter(F.col("status") != ACCEPTED)


def parse_accepted_rows(
    rows: DataFrame, layout: SheetLayout, rejected: DataFrame | None = None
) -> DataFrame:
    """Parse the data rows of accepted sheets into named, typed columns by position.

    Pass a precomputed :func:`find_rejected_sheets` result as ``rejected`` to avoid revalidating.
    """
    rejected = find_rejected_sheets(rows, layout) if rejected is None else rejected
    data_rows = rows.filter(
        (F.col("sheet_name") == layout.name) & (F.col("row_no") > 0)
    )
    data_rows = null_safe_join(
        data_rows, rejected.select("upload_id"), "upload_id", "left_anti"
    )
    parsed_numbers = parse_int_cells(
        f"slice(cells, {len(layout.text_columns) + 1}, {len(layout.number_columns)})"
    )
    return data_rows.withColumn("numbers", parsed_numbers).selectExpr(
        "upload_id",
        "row_no",
        "uploaded_at",
        *(
            f"nullif(get(cells, {index}), '') AS {name}"
            for index, name in enumerate(layout.text_columns)
        ),
        *(
            f"get(numbers, {index}) AS {name}"
            for index, name in enumerate(layout.number_columns)
        ),
    )


def _with_layout(rows: DataFrame, layouts: Sequence[SheetLayout]) -> DataFrame:
    text_count_clauses = " ".join(
        f"WHEN '{layout.name}' THEN {len(layout.text_columns)}" for layout in layouts
    )
    number_count_clauses = " ".join(
        f"WHEN '{layout.name}' THEN {len(layout.number_columns)}" for layout in layouts
    )
    matching_rows = rows.filter(
        F.col("sheet_name").isin([layout.name for layout in layouts])
    )
    return matching_rows.selectExpr(
        "*",
        f"CASE sheet_name {text_count_clauses} END AS text_count",
        f"CASE sheet_name {number_count_clauses} END AS number_count",
    )


def sheet_number_cells(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse every uploaded numeric cell so that offices can locate the cells that fail validation."""
    return parse_numeric_cells(read_source(spark, source_dir, "sheet_rows"))


def sheet_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the validation result for every uploaded mapping and threshold sheet."""
    return validate(read_source(spark, source_dir, "sheet_rows"))
