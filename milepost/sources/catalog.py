"""Catalog views over the files of published tables, which any session can query with plain SQL."""

from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from os.path import commonprefix

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from milepost.sources import files


def point_view(
    spark: SparkSession,
    view: str,
    scans: Sequence[Sequence[str]],
    schema: StructType,
    query: str | None = None,
) -> None:
    """Create or atomically update the view ``<namespace>.<name>`` over the given Parquet folders."""
    selects = [
        select for paths in scans for select in _build_selects(spark, paths, schema)
    ]
    stored_sql = (
        " UNION ALL ".join(selects)
        or f"SELECT {_build_select_list(schema, ())} WHERE false"
    )
    view_sql = query.replace("{stored}", f"({stored_sql})") if query else stored_sql
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {view.rpartition('.')[0]}")
    spark.sql(
        f"{'ALTER' if spark.catalog.tableExists(view) else 'CREATE'} VIEW {view} AS {view_sql}"
    )


def _build_selects(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> Iterator[str]:
    """Yield one SELECT per group of folders with the same columns, since SQL file scans cannot take a schema."""
    folders_by_columns = defaultdict(list)
    for path in paths:
        folders_by_columns[
            frozenset(name.lower() for name in spark.read.parquet(path).columns)
        ].append(files.qualify_path(spark, path))
    for file_columns, folders in folders_by_columns.items():
        yield f"SELECT {_build_select_list(schema, file_columns)} FROM parquet.{_quote_identifier(_build_glob_pattern(folders))}"


def _build_select_list(schema: StructType, file_columns: Collection[str]) -> str:
    def build_cast_expr(name: str, data_type: str) -> str:
        return f"CAST({_quote_identifier(name) if name.lower() in file_columns else 'NULL'} AS {data_type}) AS {_quote_identifier(name)}"

    return ", ".join(
        build_cast_expr(column.name, column.dataType.simpleString())
        for column in schema
    )


def _build_glob_pattern(folders: Sequence[str]) -> str:
    if len(folders) == 1:
        return folders[0]
    parent = commonprefix(folders).rpartition("/")[0]
    return f"{parent}/{{{','.join(folder.removeprefix(f'{parent}/') for folder in folders)}}}"


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
