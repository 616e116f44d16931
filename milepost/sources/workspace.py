"""Scratch space on shared storage that survives executor loss.

DataFrames that are read more than once, or built on iteratively, are materialized under
``spark.checkpoint.dir``. After an executor is lost, they are re-read instead of recomputed.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path
from uuid import uuid4
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from milepost.errors import WorkspaceError
from milepost.sources import files

_SESSION_FOLDERS: WeakKeyDictionary = WeakKeyDictionary()
_BLOCK_FOLDER: ContextVar[str | None] = ContextVar("block_folder", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint directory. Only local mode may fall back to the system temp directory."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.split("[")[0] != "local":
        raise WorkspaceError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    return f"{_session_folder(spark)}/{prefix}-{uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a session-scoped scratch path for a trial run."""
    return output_dir or scratch_path(spark, "trial")


def stage(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Materialize ``rows`` to Parquet and return a DataFrame that reads the staged files.

    Parquet is used rather than ``checkpoint()`` because it allows column pruning downstream
    and gives Spark accurate size statistics for choosing join strategies.
    """
    path = f"{_BLOCK_FOLDER.get() or _session_folder(rows.sparkSession)}/stage-{uuid4().hex}"
    rows.write.parquet(path, partitionBy=list(partition_by))
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def stage_measured(rows: DataFrame, /, **measures: Column) -> tuple[DataFrame, dict]:
    """Like :func:`stage`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    staged_df = stage(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in measures.items())
        )
    )
    return staged_df, observation.get


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Delete data staged inside the ``with`` block when it exits, rather than at application shutdown."""
    folder = files.OwnedFolder(spark, _session_folder(spark))
    token = _BLOCK_FOLDER.set(folder.path)
    try:
        yield
    finally:
        _BLOCK_FOLDER.reset(token)
        folder.remove()


def _session_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    if context not in _SESSION_FOLDERS:
        folder = files.OwnedFolder(spark, shared_folder(spark))
        folder.remove_at_exit()
        _SESSION_FOLDERS[context] = folder.path
    return _SESSION_FOLDERS[context]
