"""Schema-validated readers for the source tables.

A ``source_dir`` is either a directory containing ``<table>.parquet`` (a file or a directory of files),
or ``catalog:<namespace>`` for tables in a Spark catalog.
"""

from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from milepost.concurrency import run_concurrently
from milepost.errors import SourceError
from milepost.sources import files
from milepost.sources.schemas import SOURCES
from milepost.sources.tables import Table

CATALOG_PREFIX = "catalog:"

# Maps each expected type to the source types that can be cast to it without errors or truncation.
_COMPATIBLE_TYPES = {
    "timestamp_ntz": {"timestamp", "date"},
    "bigint": {"int", "smallint", "tinyint"},
    "int": {"smallint", "tinyint"},
    "double": {"float", "int", "smallint", "tinyint"},
}


def source_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read a source with its expected schema, failing fast on a missing table or column."""
    return _conform_to_schema(_open(spark, source_dir, name), name)


def read_optional_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Like :func:`read_source`, but return an empty DataFrame if the table does not exist."""
    if source_dir.startswith(CATALOG_PREFIX):
        exists = spark.catalog.tableExists(_catalog_name(source_dir, name))
    else:
        exists = files.find_last_match(spark, source_path(source_dir, name)) is not None
    if exists:
        return read_source(spark, source_dir, name)
    return spark.range(0).selectExpr(
        *(
            f"CAST(NULL AS {dtype}) AS {column}"
            for column, dtype in SOURCES[name].items()
        )
    )


def read_sources(spark: SparkSession, source_dir: str, *names: str) -> list[DataFrame]:
    return run_concurrently(
        spark, *(partial(read_source, spark, source_dir, name) for name in names)
    )


def stream_source(
    spark: SparkSession, source_dir: str, name: str, batch_bytes: int
) -> DataFrame:
    """Read a source as a file stream, with roughly ``batch_bytes`` of input per micro-batch."""
    source_df = _open(spark, source_dir, name)
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes)
    # By default Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if source_dir.startswith(CATALOG_PREFIX):
        return _conform_to_schema(reader.table(_catalog_name(source_dir, name)), name)
    path = source_path(source_dir, name)
    if files.is_file(spark, path):
        # A streaming source path must be a directory or a glob pattern.
        path = f"{source_dir.rstrip('/')}/{{{name}.parquet}}"
    return _conform_to_schema(reader.schema(source_df.schema).parquet(path), name)


def seed_from_source(table: Table, source_dir: str, name: str) -> Table:
    """Initialize a table from a source if it does not exist. Files with a matching schema are reused in place."""
    if not table.exists():
        source_df = _open(table.spark, source_dir, name)
        conformed_df = _conform_to_schema(source_df, name)
        if conformed_df is source_df and not source_dir.startswith(CATALOG_PREFIX):
            table.create(conformed_df.schema, adopt=source_path(source_dir, name))
        else:
            table.replace(conformed_df)
    return table


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition a scan with too few file splits so that expensive per-row work uses every core.

    A scan with at least one split per core, as any large table has, is not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def _catalog_name(source_dir: str, name: str) -> str:
    return f"{source_dir.removeprefix(CATALOG_PREFIX)}.{name}"


def _open(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    try:
        if source_dir.startswith(CATALOG_PREFIX):
            return spark.table(_catalog_name(source_dir, name))
        return spark.read.parquet(source_path(source_dir, name))
    except AnalysisException as error:
        raise SourceError(
            f"Source {name} cannot be read from {source_dir}: {error.getMessage()}"
        ) from error


def _conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    actual = {column.lower(): dtype for column, dtype in df.dtypes}
    expected = SOURCES[name]
    missing = [column for column in expected if column not in actual]
    if missing:
        raise SourceError(f"Source {name} lacks {missing}; it has {df.columns}")
    for column, dtype in expected.items():
        if actual[column] != dtype and actual[column] not in _COMPATIBLE_TYPES.get(
            dtype, ()
        ):
            raise SourceError(
                f"Column {name}.{column} is {actual[column]}, but must be {dtype}"
            )
    if df.dtypes == list(expected.items()):
        return df
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in expected.items()
        )
    )
