"""Load the mapping and threshold dimension tables and provide lookups for downstream jobs."""

import logging
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.errors import SourceError
from milepost.functions.change import row_set_checksum
from milepost.operators.joins import union_all
from milepost.periods import RUN_DATE
from milepost.plans.sheets.validation import (
    MAPPING,
    THRESHOLDS,
    SheetLayout,
    find_rejected_sheets,
    parse_accepted_rows,
    validate,
)
from milepost.sources.delimited import read_sheet_rows
from milepost.sources.tables import Table, output_table
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import output_folder, stage, stage_measured

log = logging.getLogger(__name__)

MAPPING_TABLE = "project_account_mapping"
THRESHOLD_TABLE = "kpi_thresholds"

_ROW_KEY = ["upload_id", "row_no"]


def mapping_rows(sheets: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Return the data rows of all accepted mapping sheets, without deduplicating rows or uploads."""
    return parse_accepted_rows(sheets, MAPPING, rejected).drop("uploaded_at")


def threshold_rows(sheets: DataFrame, rejected: DataFrame | None = None) -> DataFrame:
    """Return the data rows of all accepted threshold sheets."""
    return parse_accepted_rows(sheets, THRESHOLDS, rejected)


def get_current_thresholds(thresholds: DataFrame) -> DataFrame:
    """Unpivot the latest threshold row into one row per ``kpi``. Nulls are not filled from older rows."""
    map_entries = ", ".join(f"'{kpi}', {kpi}" for kpi in THRESHOLDS.number_columns)
    latest = thresholds.selectExpr(
        f"max_by(map({map_entries}), struct(uploaded_at, upload_id, row_no)) AS targets"
    )
    return latest.selectExpr("explode(targets) AS (kpi, threshold)")


def project_accounts(mapping: DataFrame) -> DataFrame:
    """Return distinct pairs of ``project_id`` and the ``company`` under which its customer raises tickets."""
    return (
        mapping.selectExpr("psa_project_id AS project_id", "snow_account_id AS company")
        .dropna()
        .distinct()
    )


def get_mapped_test_projects(mapping: DataFrame) -> DataFrame:
    """Return the distinct IDs of the test projects to fetch."""
    return (
        mapping.selectExpr("bigint(test_project_id) AS project_id").dropna().distinct()
    )


def require_test_projects(mapping: DataFrame) -> DataFrame:
    """Like :func:`get_mapped_test_projects`, but raise if empty so that publishing jobs do not wipe their table."""
    return get_test_projects_with_signature(mapping)[0]


def get_test_projects_with_signature(mapping: DataFrame) -> tuple[DataFrame, str]:
    """Return the mapped test project IDs and their checksum. Raise ``SourceError`` if there are none."""
    project_ids, metrics = stage_measured(
        get_mapped_test_projects(mapping),
        ids=F.count("*"),
        signature=row_set_checksum("project_id"),
    )
    if not metrics["ids"]:
        raise SourceError("The mapping names no test project")
    return project_ids, metrics["signature"]


def append_sheets(
    table: Table,
    sheets: DataFrame,
    layout: SheetLayout,
    parse_rows: Callable[..., DataFrame],
    run_date: date,
) -> DataFrame:
    """Append new rows from accepted sheets and return the table's contents.

    A sheet may arrive in parts across several loads. If a late-arriving part fails validation, the sheet's earlier
    rows are deleted. Rejected sheets are written to a sibling table with their actual header and width.
    Validation is skipped if the sheet contents are unchanged since the last load.
    """
    sheets = sheets.filter(F.col("sheet_name") == layout.name)
    checksum, null_key_count = sheets.agg(
        row_set_checksum(*_ROW_KEY, "to_json(cells)"), F.count_if(F.isnull("upload_id"))
    ).first()
    run_id = run_date.isoformat()
    # Rows with a null upload_id never match existing rows, so they count as new on every run date.
    inputs = {layout.name: f"{checksum}:{run_id}" if null_key_count else checksum}
    if table.carry_over(run_id, inputs):
        return table.read()

    rejected = _update_rejection_report(
        Table(table.spark, f"{table.path}_rejected"), sheets, layout
    )
    new_rows = parse_rows(sheets, rejected)
    if table.exists():
        existing_rows = table.read()
        new_rows = new_rows.join(existing_rows, _ROW_KEY, "left_anti")
        if not existing_rows.join(rejected, "upload_id", "left_semi").isEmpty():
            table.replace(
                existing_rows.join(rejected, "upload_id", "left_anti").unionByName(
                    new_rows
                ),
                run_id,
                inputs=inputs,
            )
            return table.read()
    table.append(new_rows, run_id, inputs=inputs)
    return table.read()


def _update_rejection_report(
    report: Table, sheets: DataFrame, layout: SheetLayout
) -> DataFrame:
    """Revalidate ``sheets`` and rewrite the report, retaining rejections of uploads no longer in the input."""
    rejected = find_rejected_sheets(sheets, layout)
    if report.exists():
        upload_ids = sheets.select("upload_id").distinct()
        rejected = rejected.unionByName(
            report.read().join(upload_ids, "upload_id", "left_anti")
        )
    if rejected_count := report.replace(rejected):
        log.warning(
            "%d %s sheets were rejected; they are listed in %s",
            rejected_count,
            layout.name,
            report.path,
        )
    return report.read()


def read_combined_dimensions(spark: SparkSession, output_dir: str) -> DataFrame:
    """Union the mapping and threshold tables, packing each threshold row's values into an array."""
    mapping, thresholds = (
        output_table(spark, output_dir, name).read()
        for name in (MAPPING_TABLE, THRESHOLD_TABLE)
    )
    threshold_values = F.array(*THRESHOLDS.number_columns)
    return union_all(
        mapping.select(
            "upload_id", F.lit(MAPPING.name).alias("sheet_name"), *mapping.columns[1:]
        ),
        thresholds.select(
            *_ROW_KEY,
            F.lit(THRESHOLDS.name).alias("sheet_name"),
            threshold_values.alias("thresholds"),
        ),
    )


def read_mapping(spark: SparkSession, source_dir: str) -> DataFrame:
    return mapping_rows(read_source(spark, source_dir, "sheet_rows"))


def mapping_dimension_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the sheets that map delivery projects to support accounts and test projects."""
    sheets = read_source(spark, source_dir, "sheet_rows")
    return append_sheets(
        output_table(spark, output_dir, MAPPING_TABLE),
        sheets,
        MAPPING,
        mapping_rows,
        run_date,
    )


def threshold_dimension_load(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load the sheets that define the dashboard's 22 KPI thresholds."""
    sheets = read_source(spark, source_dir, "sheet_rows")
    return append_sheets(
        output_table(spark, output_dir, THRESHOLD_TABLE),
        sheets,
        THRESHOLDS,
        threshold_rows,
        run_date,
    )


def landed_sheets_load(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Load both dimension tables from delimited files in ``landing_dir`` and return each sheet's validation result.

    Trailing empty cells, which spreadsheet programs add as padding, do not count towards the width.
    """
    sheets = stage(read_sheet_rows(spark, landing_dir))
    output_dir = output_folder(spark, output_dir)
    append_sheets(
        output_table(spark, output_dir, MAPPING_TABLE),
        sheets,
        MAPPING,
        mapping_rows,
        run_date,
    )
    append_sheets(
        output_table(spark, output_dir, THRESHOLD_TABLE),
        sheets,
        THRESHOLDS,
        threshold_rows,
        run_date,
    )
    return validate(sheets)


def kpi_thresholds_current(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current KPI thresholds. A rejected upload never overrides the latest valid one."""
    return get_current_thresholds(
        threshold_rows(read_source(spark, source_dir, "sheet_rows"))
    )


def projects_to_fetch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mapped test project IDs. Raise ``SourceError`` if there are none."""
    return require_test_projects(read_mapping(spark, source_dir))
