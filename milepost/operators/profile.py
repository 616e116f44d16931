"""Data profiling for post-load table checks."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.functions.dates import date_of


def describe_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its data type and exact row, null and distinct counts, using a single scan."""
    column_stats = [
        f"""struct('{name}' AS column_name, {position} AS position, '{dtype.removesuffix("_ntz")}' AS data_type,
                   count(*) AS row_count, count(*) - count(`{name}`) AS null_count,
                   count(DISTINCT `{name}`) AS distinct_count)"""
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    ]
    return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").selectExpr(
        "inline(columns)"
    )


def filter_by_load_date(df: DataFrame, column: str, load_date: date) -> DataFrame:
    """Return rows whose date or timestamp ``column`` falls on ``load_date``. The filter is pushed down to the scan."""
    return df.filter(date_of(column) == F.lit(load_date))
