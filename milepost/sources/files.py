"""Helpers for small metadata files on any file system that Spark is configured to access."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` fully qualified with its scheme, so it is independent of the working directory."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the same path as :func:`qualify_path`, as a URI with special characters escaped."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local file system path for ``path``, or ``None`` if its scheme is not ``file``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    uri = file_system.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.getFileStatus(hadoop_path).isFile()


def find_last_match(spark: SparkSession, pattern: str) -> str | None:
    """Return the last path in sort order that matches a glob pattern, or ``None`` if nothing matches."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, pattern)
    matches = file_system.globStatus(hadoop_path)
    return matches[len(matches) - 1].getPath().toString() if matches else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    entries = (
        file_system.listStatus(hadoop_path) if file_system.exists(hadoop_path) else []
    )
    return [entry.getPath().getName() for entry in entries]


def read_text(spark: SparkSession, path: str) -> str:
    return read_file(spark, path).decode()


def read_file(spark: SparkSession, path: str) -> bytes:
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> None:
    create_file(spark, path, text.encode())


def create_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Create a file atomically. An existing file is never overwritten."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(bytearray(content))
    finally:
        stream.close()
    if file_system.exists(hadoop_path) or not file_system.rename(
        temp_path, hadoop_path
    ):
        raise FileExistsError(path)


@contextmanager
def new_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging folder and rename it to ``path`` on success. An existing folder is never overwritten."""
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, qualify_path(spark, path)
    )
    temp_folder = OwnedFolder(spark, hadoop_path.getParent().toString())
    _, staging_path = _get_filesystem_and_path(spark, f"{temp_folder.path}/_draft")
    try:
        file_system.mkdirs(staging_path)
        yield staging_path.toString()
        if file_system.exists(hadoop_path) or not file_system.rename(
            staging_path, hadoop_path
        ):
            raise FileExistsError(path)
    finally:
        temp_folder.remove()


class OwnedFolder:
    """A randomly named folder created by this run. Only these folders are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent.rstrip('/')}/milepost-{uuid4().hex}"
        self._file_system, self._location = _get_filesystem_and_path(spark, self.path)
        if self._file_system.exists(self._location) or not self._file_system.mkdirs(
            self._location
        ):
            raise FileExistsError(self.path)

    def remove(self) -> None:
        self._file_system.delete(self._location, True)

    def remove_at_exit(self) -> None:
        self._file_system.deleteOnExit(self._location)
