"""Versioned tables with atomic commits, so readers never see a partial write.

Overwriting a folder in place deletes the old rows as soon as the write starts. Instead, each write goes
to a new folder under ``data/``. Once it completes, a small manifest under ``versions/`` lists the
folders that make up the new version. A failed write therefore leaves the table unchanged, a table can
be rebuilt from its own data, and earlier versions stay readable. Nothing is ever deleted.

A table's folders are grouped into named *parts*, so a job can overwrite one part and keep the
others. Each table supports only one writer at a time.
"""

import dataclasses
import json
import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from milepost.errors import TableError
from milepost.sources import catalog, files
from milepost.sources.workspace import output_folder

log = logging.getLogger(__name__)

MAIN_PART = "main"
PART_COLUMN = "table_part"

_DATA_FOLDER = "data/"


@dataclass(frozen=True)
class Version:
    """Metadata for one published table snapshot.

    ``run_id`` identifies the run that wrote it and ``inputs`` records what it was built from, so a job can
    determine what work is pending. ``query`` is optional SQL that derives the table's rows from the ``{stored}``
    rows. ``views`` lists the catalog views kept in sync with the table.
    """

    number: int = 0
    run_id: str | None = None
    schema: StructType = field(default_factory=StructType)
    parts: Mapping[str, list[str]] = field(default_factory=dict)
    inputs: Mapping[str, str] = field(default_factory=dict)
    query: str | None = None
    views: Sequence[str] = ()


class Table:
    """A versioned table of Parquet (or other) files with atomic commits. See ``Version`` for ``query``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        write_options: Mapping[str, str] | None = None,
        read_options: Mapping[str, str] | None = None,
        query: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self.write_options = write_options or {}
        self.read_options = read_options or {}
        self.query = query

    def version(self, number: int | None = None) -> Version:
        """Return the given version (the latest by default), or an empty version 0 if it does not exist."""
        manifest_path = files.find_last_match(self.spark, self._version_path(number))
        if manifest_path is None:
            return Version()
        manifest = json.loads(files.read_text(self.spark, manifest_path))
        return Version(
            **{**manifest, "schema": StructType.fromJson(manifest["schema"])}
        )

    def exists(self) -> bool:
        return self.version().number > 0

    def read(
        self, *parts: str, version: int | None = None, among: Column | None = None
    ) -> DataFrame:
        """Read the table, applying its query, if any, to the rows from :meth:`stored`."""
        snapshot = self._published(version)
        stored_rows = self.stored(*parts, version=snapshot.number, among=among)
        return (
            self.spark.sql(snapshot.query, stored=stored_rows)
            if snapshot.query
            else stored_rows
        )

    def stored(
        self, *parts: str, version: int | None = None, among: Column | None = None
    ) -> DataFrame:
        """Read the given parts (all by default), filtered by ``among``. Columns missing from older files are null."""
        snapshot = self._published(version)
        load = partial(
            self.spark.read.load,
            format=self.file_format,
            schema=snapshot.schema,
            **self.read_options,
        )
        dfs = [load(paths) for paths in self._scans(snapshot, parts)] or [
            self._nothing(snapshot.schema)
        ]
        rows = reduce(lambda acc, df: acc.unionByName(df), dfs)
        return rows if among is None else rows.filter(among)

    def replace(
        self,
        rows: DataFrame,
        run_id: str | None = None,
        part: str = MAIN_PART,
        inputs: Mapping[str, str] | None = None,
    ) -> int:
        """Overwrite the table's data and schema. Returns the number of rows written."""
        base = self.version()
        folder, counts = self._write(rows)
        parts = {part: [folder]}
        self._commit(
            base,
            run_id=run_id,
            schema=rows.schema,
            parts=parts,
            inputs=inputs or {},
            query=self.query,
        )
        return counts[MAIN_PART]

    def append(
        self,
        rows: DataFrame,
        run_id: str | None = None,
        part: str = MAIN_PART,
        inputs: Mapping[str, str] | None = None,
    ) -> int:
        """Append rows, matching columns by name. Returns the number of rows written."""
        return self._write_part(rows, part, run_id, inputs, keep=True)

    def replace_part(
        self, rows: DataFrame, part: str, run_id: str | None = None
    ) -> int:
        """Overwrite one part and keep the others. Repeating the write does not duplicate rows."""
        return self._write_part(rows, part, run_id, None, keep=False)

    def distribute(
        self,
        rows: DataFrame,
        replace: Collection[str],
        append: Collection[str],
        run_id: str | None = None,
        inputs: Mapping[str, str] | None = None,
    ) -> dict[str, int]:
        """Overwrite some parts and append to others in a single commit, routing rows by ``PART_COLUMN``."""
        base = self.version()
        schema = self._checked_schema(base, rows.drop(PART_COLUMN).schema)
        folder, counts = self._write(rows, parts=[*replace, *append])
        parts = {
            part: folders for part, folders in base.parts.items() if part not in replace
        }
        for part, count in counts.items():
            if count:
                parts[part] = [*parts.get(part, []), f"{folder}/{PART_COLUMN}={part}"]
        self._commit(
            base,
            run_id=run_id,
            schema=schema,
            parts=parts,
            inputs={**base.inputs, **(inputs or {})},
        )
        return counts

    def carry_over(self, run_id: str, inputs: Mapping[str, str]) -> bool:
        """Reuse the current data for ``run_id`` if ``inputs`` are unchanged. Returns whether it was reused."""
        base = self.version()
        unchanged = base.number > 0 and base.inputs == inputs
        if unchanged and base.run_id != run_id:
            self._commit(base, run_id=run_id)
        return unchanged

    def create(self, schema: StructType, adopt: str | None = None) -> None:
        """Create a table, either empty or backed by the files at ``adopt``, which are neither copied nor modified."""
        self._commit(
            Version(),
            schema=schema,
            parts={MAIN_PART: [files.qualify_path(self.spark, adopt)] if adopt else []},
        )

    def add_columns(self, **column_types: str) -> None:
        """Add any missing columns to the schema without rewriting data files."""
        base = self._published()
        new_fields = [
            StructField(name, DataType.fromDDL(column_types[name]))
            for name in column_types
            if name not in base.schema.names
        ]
        if new_fields:
            self._commit(base, schema=StructType([*base.schema, *new_fields]))

    def expose(self, view: str) -> None:
        """Register the table as a persistent catalog view, ``<namespace>.<name>``, updated on every commit."""
        if self.file_format != "parquet":
            raise TableError(
                f"{self.path} is no Parquet table, and cannot have a catalog name"
            )
        base = self._published()
        if view in base.views:
            self._point_views(base)
        else:
            self._commit(base, views=[*base.views, view])

    def unused_folders(self, keep_versions: int = 7) -> list[str]:
        """List the data folders not referenced by the latest ``keep_versions`` versions, for retention cleanup.

        The result includes the folder of any in-progress write, so call this only when no job is writing the table.
        """
        latest_number = self.version().number
        retained_versions = (
            self.version(number)
            for number in range(
                max(latest_number - keep_versions, 0) + 1, latest_number + 1
            )
        )
        folders = (
            folder
            for version in retained_versions
            for part in version.parts.values()
            for folder in part
        )
        referenced_names = {
            folder.split("/")[1]
            for folder in folders
            if folder.startswith(_DATA_FOLDER)
        }
        data_dir = f"{self.path}/{_DATA_FOLDER}"
        return [
            data_dir + name
            for name in sorted(files.list_names(self.spark, data_dir))
            if name not in referenced_names
        ]

    def _published(self, number: int | None = None) -> Version:
        snapshot = self.version(number)
        if not snapshot.number:
            raise TableError(f"No such version is published at {self.path}")
        return snapshot

    def _scans(self, snapshot: Version, parts: Collection[str] = ()) -> list[list[str]]:
        """Group paths into scans. Each external folder is read separately because its partitioning may differ."""
        folders = [
            folder
            for part in parts or snapshot.parts
            for folder in snapshot.parts.get(part, [])
        ]
        managed_paths = [
            f"{self.path}/{folder}"
            for folder in folders
            if folder.startswith(_DATA_FOLDER)
        ]
        external_scans = [
            [folder] for folder in folders if not folder.startswith(_DATA_FOLDER)
        ]
        return [*external_scans, managed_paths] if managed_paths else external_scans

    def _nothing(self, schema: StructType) -> DataFrame:
        return self.spark.createDataFrame([], schema).filter("false")

    def _write_part(
        self,
        rows: DataFrame,
        part: str,
        run_id: str | None,
        inputs: Mapping[str, str] | None,
        keep: bool,
    ) -> int:
        base = self.version()
        schema = self._checked_schema(base, rows.schema)
        folder, counts = self._write(rows)
        parts = {
            **base.parts,
            part: [*(base.parts.get(part, []) if keep else []), folder],
        }
        inputs = {**base.inputs, **(inputs or {})}
        self._commit(
            base,
            run_id=run_id,
            schema=schema,
            parts=parts,
            inputs=inputs,
            query=self.query or base.query,
        )
        return counts[MAIN_PART]

    def _write(
        self, rows: DataFrame, parts: Collection[str] = ()
    ) -> tuple[str, dict[str, int]]:
        folder = _DATA_FOLDER + uuid4().hex
        observation = Observation()
        count_exprs = [
            F.count_if(F.col(PART_COLUMN) == part).alias(part) for part in parts
        ]
        writer = rows.observe(
            observation, *(count_exprs or [F.count("*").alias(MAIN_PART)])
        ).write
        if parts:
            writer = writer.partitionBy(PART_COLUMN)
        writer.save(f"{self.path}/{folder}", self.file_format, **self.write_options)
        counts = observation.get
        log.debug("Wrote %d rows to %s", sum(counts.values()), self.path)
        return folder, counts

    def _checked_schema(self, base: Version, incoming_schema: StructType) -> StructType:
        if not base.number:
            return incoming_schema
        stored_types = {
            column.name: column.dataType.simpleString() for column in base.schema
        }
        incompatible_columns = [
            column.simpleString()
            for column in incoming_schema
            if stored_types.get(column.name) != column.dataType.simpleString()
        ]
        if incompatible_columns:
            raise TableError(
                f"{self.path} has no columns {incompatible_columns}; its schema is {base.schema.simpleString()}"
            )
        return base.schema

    def _commit(self, base: Version, **changes: object) -> None:
        snapshot = dataclasses.replace(base, number=base.number + 1, **changes)
        manifest = {**vars(snapshot), "schema": snapshot.schema.jsonValue()}
        try:
            files.create_text(
                self.spark, self._version_path(snapshot.number), json.dumps(manifest)
            )
        except FileExistsError as error:
            raise TableError(
                f"Another writer has published version {snapshot.number} of {self.path}"
            ) from error
        self._point_views(snapshot)

    def _point_views(self, snapshot: Version) -> None:
        for view in snapshot.views:
            catalog.point_view(
                self.spark, view, self._scans(snapshot), snapshot.schema, snapshot.query
            )

    def _version_path(self, number: int | None) -> str:
        name = "*" if number is None else f"{number:010d}"
        return f"{self.path}/versions/{name}.json"


def output_table(spark: SparkSession, output_dir: str | None, name: str) -> Table:
    """Return the table ``name`` in a job's output folder."""
    return Table(spark, f"{output_folder(spark, output_dir)}/{name}")


def list_published_tables(spark: SparkSession, output_dir: str) -> dict[str, Table]:
    tables = {
        name: output_table(spark, output_dir, name)
        for name in sorted(files.list_names(spark, output_dir))
    }
    return {name: table for name, table in tables.items() if table.exists()}


def register_views(
    spark: SparkSession, output_dir: str, namespace: str | None = None
) -> list[str]:
    """Register each published table in an output folder as a SQL view of the same name.

    With a ``namespace``, these are persistent catalog views that stay in sync with their tables. Otherwise they
    are temporary views pinned to the current versions.
    """
    tables = list_published_tables(spark, output_dir)
    for name, table in tables.items():
        if namespace:
            table.expose(f"{namespace}.{name}")
        else:
            table.read().createOrReplaceTempView(name)
    return list(tables)
