"""Builders for small test inputs. Columns omitted from a row default to null."""

import json
from collections import Counter
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from milepost.plans.sheets.validation import THRESHOLDS
from milepost.sources.schemas import SOURCES

FETCH_DATE = date(2025, 7, 1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(6,2)": pa.decimal128(6, 2),
    "decimal(12,5)": pa.decimal128(12, 5),
    "decimal(28,2)": pa.decimal128(28, 2),
    "array<string>": pa.list_(pa.string()),
}

_response_ids = count(1)


def make_arrow_table(
    columns: str | Mapping[str, str], rows: Iterable[Mapping | tuple]
) -> pa.Table:
    """Build an Arrow table. ``columns`` is a source name or a mapping of column names to types."""
    dtypes = SOURCES[columns] if isinstance(columns, str) else columns
    records = [
        row if isinstance(row, Mapping) else dict(zip(dtypes, row)) for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in dtypes.items()),
    )


def make_df(
    spark: SparkSession,
    columns: str | Mapping[str, str],
    rows: Iterable[Mapping | tuple],
) -> DataFrame:
    dtypes = SOURCES[columns] if isinstance(columns, str) else columns
    return spark.createDataFrame(
        make_arrow_table(dtypes, rows),
        ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items()),
    )


def write_sources(
    source_dir: Path, **sources: Iterable[Mapping | tuple] | pa.Table
) -> str:
    """Append one Parquet file to each of the given sources under ``source_dir``."""
    for name, rows in sources.items():
        table_dir = source_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        table = rows if isinstance(rows, pa.Table) else make_arrow_table(name, rows)
        pq.write_table(
            table, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet"
        )
    return str(source_dir)


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def by_key(df: DataFrame) -> dict:
    """Map the first column, which must be unique, to the remaining values of each row."""
    rows = df.collect()
    values_by_key = {
        row[0]: row[1] if len(row) == 2 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_key) == len(rows)
    return values_by_key


def make_sheet(upload_id: int, name: str, *rows: list[str | None]) -> list[tuple]:
    """Build the rows of an uploaded sheet. The first row is the header; higher ids get later upload times."""
    return [
        (upload_id, name, row_no, datetime(2025, 1, upload_id), cells)
        for row_no, cells in enumerate(rows)
    ]


def make_mapping_sheet(*rows: list[str | None], upload_id: int = 1) -> list[tuple]:
    return make_sheet(
        upload_id, "Sheet1", ["project", "name", "account", "test project"], *rows
    )


def make_threshold_sheet(upload_id: int = 20, **thresholds: int) -> list[tuple]:
    """Build a sheet that sets the given thresholds and leaves the others empty."""
    names = THRESHOLDS.number_columns
    return make_sheet(
        upload_id,
        "Thresholds",
        list(names),
        [str(thresholds.get(name, "")) for name in names],
    )


def in_scope(project_id: str, **columns: object) -> dict:
    """Build a project in scope for the delivery report, given the lookup tables of :func:`make_portfolio_sources`."""
    defaults = {
        "opportunity_id": "o",
        "region_id": "r",
        "practice_id": "p",
        "solid_complexity_level": "Advanced",
    }
    return {"project_id": project_id, **defaults, **columns}


def make_portfolio_sources(*projects: dict, **amounts: int) -> dict[str, list]:
    """Build the six delivery report sources, with one EUR order for each project in ``amounts``."""
    return {
        "projects": list(projects),
        "opportunities": [("o", "Order Booked")],
        "org_regions": [("r", "Europe", "RG0002,RG0001")],
        "practices": [("p", "RI")],
        "exchange_rates": [],
        "project_orders": [
            (name, name, f"{amount}*EUR", datetime(2025, 1, 1))
            for name, amount in amounts.items()
        ],
    }


def make_test_run_responses(
    fetch_date: date, tests: Iterable[Mapping], project_id: int = 1
) -> list[dict]:
    """Build the three API responses for a project with a single run containing ``tests``."""
    common_fields = {"fetch_date": fetch_date, "project_id": project_id}
    run_id = 10 * project_id
    return [
        make_response("project", **common_fields),
        make_response("testruns", [{"id": run_id}], **common_fields),
        make_response("contents", list(tests), parent_id=run_id, **common_fields),
    ]


def make_response(endpoint: str, result: object = None, **columns: object) -> dict:
    """Build an API response row for a successful first attempt, with ``columns`` overriding the defaults."""
    return {
        "response_id": next(_response_ids),
        "fetch_date": FETCH_DATE,
        "project_id": 1,
        "endpoint": endpoint,
        "parent_id": None,
        "page": 1,
        "attempt": 1,
        "requested_at": datetime(2025, 7, 1),
        "http_code": 200,
        "body": json.dumps({"isSuccess": True, "result": result}),
        **columns,
    }
