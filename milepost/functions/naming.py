"""Helpers that build aliased columns for ``select`` and ``agg``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def sums(*columns: str) -> list[Column]:
    """Sum each column, aliasing the result to the original column name."""
    return [F.expr(f"sum({column}) AS {column}") for column in columns]


def explode_findings(**conditions: str) -> Column:
    """Emit one row per SQL condition that is true, with the condition's name in ``finding``."""
    names = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in conditions.items()
    )
    return F.expr(f"explode(array_compact(array({names}))) AS finding")
