"""Assertions that compare a DataFrame with the result of a DuckDB SQL query."""

import json
import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

# JSON string columns, compared ignoring whitespace and key order.
JSON_COLUMNS = {"item", "links", "tags", "test_case", "test_steps"}


def connect_duckdb(source_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``source_dir``."""
    connection = duckdb.connect()
    for path in Path(source_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(actual: DataFrame, query: str, source_dir: str) -> None:
    assert_same_table(
        actual.toArrow(), connect_duckdb(source_dir).sql(query).to_arrow_table()
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding."""
    assert _get_column_types(actual) == _get_column_types(expected)
    actual_rows = _normalized_row_multiset(actual)
    expected_rows = _normalized_row_multiset(expected)
    extra, missing = (
        sorted(rows.elements(), key=_non_float_key)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    message = f"{len(extra)} surplus, as {extra[:3]}; {len(missing)} lacking, as {missing[:3]}"
    assert len(extra) == len(missing), message
    for row, other in zip(extra, missing):
        assert all(map(_is_close, row, other)), f"{row} should be {other}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (
            column.name,
            (
                f"list of {column.type.value_type}"
                if pa.types.is_list(column.type)
                else str(column.type)
            ),
        )
        for column in table.schema
    ]


def _normalized_row_multiset(table: pa.Table) -> Counter:
    return Counter(
        zip(
            *(
                [_normalize_value(name, value) for value in table[name].to_pylist()]
                for name in table.column_names
            )
        )
    )


def _normalize_value(column: str, value: object) -> object:
    if column in JSON_COLUMNS and value is not None:
        return json.dumps(json.loads(value), sort_keys=True)
    return tuple(value) if isinstance(value, list) else value


def _non_float_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])


def _is_close(value: object, other: object) -> bool:
    if isinstance(value, float) and isinstance(other, float):
        return math.isclose(value, other, rel_tol=1e-9, abs_tol=1e-9)
    return value == other
