"""Spark session helpers for shipping the package to executors and cleaning up intermediate data."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from io import BytesIO
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

from pyspark.sql import DataFrame, SparkSession

from milepost.session import default_settings
from milepost.sources import files
from milepost.sources.workspace import scratch_path, temporary_stages

_PACKAGE_DIR = Path(__file__).parents[1]
_PACKAGE_SHIPPED_TO: WeakSet = WeakSet()

_LEAN_SETTINGS = {
    # Shuffle files would otherwise remain until a later garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def ensure_package_shipped(df: DataFrame) -> DataFrame:
    """Ship this package to the executors, so it need not be installed there, and return ``df`` unchanged.

    If the package was loaded from an archive, ``spark-submit`` has already shipped it.
    """
    spark = df.sparkSession
    if spark.sparkContext not in _PACKAGE_SHIPPED_TO and _PACKAGE_DIR.is_dir():
        zip_buffer = BytesIO()
        path = f"{scratch_path(spark, _PACKAGE_DIR.name)}.zip"
        with ZipFile(zip_buffer, "w") as archive:
            for module in _PACKAGE_DIR.rglob("*.py"):
                archive.writestr(
                    module.relative_to(_PACKAGE_DIR.parent).as_posix(),
                    module.read_bytes(),
                )
        files.create_file(spark, path, zip_buffer.getvalue())
        spark.sparkContext.addPyFile(files.as_uri(spark, path))
        _PACKAGE_SHIPPED_TO.add(spark.sparkContext)
    return df


@contextmanager
def lean_steps(spark: SparkSession) -> Iterator[None]:
    """Run resource-intensive steps with small Arrow batches, and clean up their shuffle files and staged data."""
    with default_settings(spark, _LEAN_SETTINGS), temporary_stages(spark):
        yield


def materialize_result(
    spark: SparkSession, build_result: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``build_result`` inside :func:`lean_steps`, keeping only its result, materialized as Parquet."""
    path = scratch_path(spark, "result")
    with lean_steps(spark):
        result = build_result()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
