"""Read and write sheets as UTF-8 CSV files (RFC 4180)."""

from collections.abc import Iterable
from itertools import groupby
from operator import itemgetter
from pathlib import Path
from uuid import uuid4

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from milepost.errors import SourceError
from milepost.functions.dates import from_epoch_micros, to_epoch_micros
from milepost.session import default_settings, get_shuffle_partitions
from milepost.sources import files
from milepost.sources.tables import Table
from milepost.sources.workspace import stage, stage_measured

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Null is written as an empty field and '' as "". Spark reads both as null unless nullValue is overridden.
# The sentinel is a pair of Unicode non-characters, which never occurs as an exported value.
_CSV_READ_OPTIONS = {
    **_CSV_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\ufdd0\ufdd1",
}

# Matches a quoted or unquoted cell and its trailing comma. Each match must start where the previous one ended.
_CELL_PATTERN = r"""r'\G("(?:[^"]++|"")*+"|[^",]*+),' """
_QUOTING_ERROR_EXPR = (
    "raise_error(concat('Broken quoting in record ', record_no, ' of ', file))"
)

# The default open cost of 4 MB per file would limit each task to 32 sheets, however small they are.
_SMALL_FILE_SETTINGS = {"spark.sql.files.openCostInBytes": "128k"}


def delimited_table(spark: SparkSession, path: str) -> Table:
    """Return a table backed by CSV files with headers, configured to round-trip values losslessly."""
    return Table(
        spark, path, "csv", write_options=_CSV_OPTIONS, read_options=_CSV_READ_OPTIONS
    )


def write_sheet_files(sheet_rows: DataFrame, folder: str) -> None:
    """Write one file per sheet to a new folder, partitioned as ``sheet=<upload id>_<name>@<upload time>``.

    The name is URL-encoded with ``~`` in place of ``%`` so that file systems do not escape it again. The upload
    time is the sheet's latest ``uploaded_at``.
    """
    escaped_cell_expr = r"""if(cell RLIKE r'[",\r\n\ufeff]', concat('"', replace(cell, '"', '""'), '"'), coalesce(cell, ''))"""
    sheet_key = ["upload_id", "sheet_name"]
    encoded_name_expr = "replace(replace(url_encode(sheet_name), '*', '%2A'), '%', '~')"
    latest_upload_micros = F.max(to_epoch_micros("uploaded_at")).over(
        Window.partitionBy(*sheet_key)
    )
    # Write cost scales with file count rather than size, so AQE must not coalesce the small partitions.
    records = sheet_rows.repartition(
        get_shuffle_partitions(sheet_rows.sparkSession), *sheet_key
    ).select(
        F.concat_ws(
            "@",
            F.expr(f"concat(upload_id, '_', {encoded_name_expr})"),
            latest_upload_micros,
        ).alias("sheet"),
        "row_no",
        F.expr(
            f"array_join(transform(cells, cell -> {escaped_cell_expr}), ',') AS record"
        ),
    )
    sorted_records = records.sortWithinPartitions("sheet", "row_no").drop("row_no")
    if files.mounted_path(sheet_rows.sparkSession, folder) and not files.exists(
        sheet_rows.sparkSession, folder
    ):
        _write_mounted(sorted_records, folder)
    else:
        sorted_records.write.option("maxRecordsPerFile", 0).partitionBy("sheet").text(
            folder
        )


def _write_mounted(records: DataFrame, folder: str) -> None:
    """Write sheets directly from each task, since Hadoop may spawn three processes per sheet on a mounted disk."""
    spark = records.sparkSession

    # Nested so that it is pickled by value and executors do not need to import this package.
    def write_partition(rows: Iterable[Row]) -> None:
        for sheet, sheet_rows in groupby(rows, itemgetter(0)):
            temp_path = Path(local_root, f"sheet={sheet}", f".{uuid4().hex}")
            temp_path.parent.mkdir(exist_ok=True)
            with temp_path.open("wb") as file:
                file.writelines((record or b"") + b"\n" for _, record in sheet_rows)
            temp_path.replace(temp_path.with_name("part-00000.txt"))

    with files.new_folder(spark, folder) as staging_dir:
        local_root = files.mounted_path(spark, staging_dir)
        records.selectExpr("sheet", "binary(record)").foreachPartition(write_partition)
        files.create_text(spark, f"{staging_dir}/_SUCCESS", "")


def read_sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Read files in the :func:`write_sheet_files` layout into the ``sheet_rows`` source schema.

    Trailing empty cells are dropped. If a folder name has no upload time, the file's modification time is used.
    """
    path_field_template = (
        r"regexp_extract(file, r'/sheet=(-?\d+)_([^/@]*)(?:@(-?\d+))?/[^/]+\z', {})"
    )
    last_non_null_position = (
        "array_max(transform(cells, (cell, index) -> if(cell IS NULL, 0, index + 1)))"
    )
    return read_records(spark, folder).select(
        F.expr(f"bigint({path_field_template.format(1)}) AS upload_id"),
        F.expr(
            f"url_decode(replace({path_field_template.format(2)}, '~', '%')) AS sheet_name"
        ),
        F.col("record_no").alias("row_no"),
        F.coalesce(
            from_epoch_micros(f"try_cast({path_field_template.format(3)} AS BIGINT)"),
            "landed_at",
        ).alias("uploaded_at"),
        F.expr(f"slice(cells, 1, coalesce({last_non_null_position}, 0)) AS cells"),
    )


def read_sheet_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records of landed sheets, identified by upload ID, sheet name and record number."""
    return read_sheet_rows(spark, folder).selectExpr(
        "upload_id", "sheet_name", "row_no AS record_no", "cells"
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Parse CSV files of any width into ``file``, ``landed_at``, ``record_no`` (zero-based) and ``cells``.

    Cell values are preserved, except that empty ones become null. Spark's CSV reader needs the column count in
    advance, skips blank records and cannot split a file with quoted line breaks. This reader instead reads each
    input split as lines and uses a running quote count to find record boundaries. Malformed quoting or invalid
    UTF-8 fails the job with an error that names the file.
    """
    reader = spark.read.options(
        recursiveFileLookup="true",
        ignoreCorruptFiles="false",
        ignoreMissingFiles="false",
    )
    # Cap file listing parallelism; Spark would otherwise launch one task per folder.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        )
    }
    with default_settings(spark, listing_settings):
        lines = reader.text(path, lineSep="\n")
    lines = lines.selectExpr(
        "_metadata.file_path AS file",
        "CAST(_metadata.file_modification_time AS TIMESTAMP_NTZ) AS landed_at",
        "_metadata.file_block_start AS split",
        "monotonically_increasing_id() AS line",
        "if(is_valid_utf8(value), value, raise_error(concat('Not UTF-8: ', _metadata.file_path))) AS text",
    )
    with default_settings(spark, _SMALL_FILE_SETTINGS):
        numbered_lines = _number_lines(lines)
    single_line_records = numbered_lines.filter(
        "NOT starts_quoted AND NOT ends_quoted"
    ).withColumnRenamed("text", "record")
    # Validate each line of a multiline record separately, so a stray quote fails before the aggregation.
    balanced_line_expr = _with_trailing_comma(
        """concat(if(starts_quoted, '"', ''), text, if(ends_quoted, '"', ''))"""
    )
    validated_line_expr = f"if({_is_well_formed(_extract_raw_cells(balanced_line_expr), balanced_line_expr)}, text, {_QUOTING_ERROR_EXPR})"
    multiline_records = (
        numbered_lines.filter("starts_quoted OR ends_quoted")
        .groupBy("file", "landed_at", "record_no")
        .agg(
            F.expr(
                rf"array_join(sort_array(collect_list(struct(split, line, {validated_line_expr} AS text))).text, '\n') AS record"
            )
        )
    )

    records = multiline_records.unionByName(
        single_line_records.select(multiline_records.columns)
    ).withColumn("record", F.expr(_with_trailing_comma("record")))
    records = records.withColumn("written", F.expr(_extract_raw_cells("record")))
    unquoted_cell_expr = """if(startswith(cell, '"'), replace(substr(cell, 2, length(cell) - 2), '""', '"'), cell)"""
    cells_expr = f"""CASE WHEN record = ',' THEN array()
                     WHEN {_is_well_formed("written", "record")} THEN transform(written, cell -> nullif({unquoted_cell_expr}, ''))
                     ELSE {_QUOTING_ERROR_EXPR} END"""
    return records.selectExpr(
        "file", "landed_at", "record_no", f"{cells_expr} AS cells"
    )


def _number_lines(lines: DataFrame) -> DataFrame:
    """Add each line's ``record_no`` and flags for whether it starts and ends inside quotes.

    The quote state at the start of a split is initially unknown, so records are counted for both states in one
    pass. One summary row per split then determines which count applies.
    """
    split_window = Window.partitionBy("file", "split").orderBy("line")
    quote_count = F.expr("""octet_length(text) - octet_length(replace(text, '"'))""")
    lines_with_counts = lines.withColumns(
        {
            "flips": quote_count % 2 == 1,
            "odd": F.sum(quote_count).over(split_window) % 2 == 1,
        }
    ).withColumns(
        {
            "odd_lines": F.count_if("odd").over(split_window),
            "even_lines": F.count_if(~F.col("odd")).over(split_window),
            "ends_split": F.lead("line").over(split_window).isNull(),
        }
    )
    lines_with_counts = stage(lines_with_counts)

    file_window = Window.partitionBy("file").orderBy("split")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    completed_record_count = F.expr("if(inverted, odd_lines, even_lines)")
    splits = lines_with_counts.filter("ends_split").withColumn(
        "inverted", F.count_if("odd").over(preceding_window) % 2 == 1
    )
    splits = splits.select(
        "file",
        "split",
        "inverted",
        F.coalesce(
            F.sum(completed_record_count).over(preceding_window), F.lit(0)
        ).alias("earlier_records"),
        (
            F.lead("split").over(file_window).isNull()
            & (F.col("odd") != F.col("inverted"))
        ).alias("left_open"),
    )
    splits, metrics = stage_measured(
        splits, unclosed=F.expr("max(if(left_open, file, NULL))")
    )
    if metrics["unclosed"]:
        raise SourceError(
            f"Broken quoting: a quote is never closed in {metrics['unclosed']}"
        )

    lines_with_state = lines_with_counts.join(splits, ["file", "split"]).withColumn(
        "ends_quoted", F.col("odd") != F.col("inverted")
    )
    return lines_with_state.withColumns(
        {
            "starts_quoted": F.col("ends_quoted") != F.col("flips"),
            "record_no": (
                F.col("earlier_records")
                + completed_record_count
                - F.expr("if(ends_quoted, 0, 1)")
            ).cast("int"),
        }
    )


def _with_trailing_comma(record_expr: str) -> str:
    return rf"concat(regexp_replace({record_expr}, r'\r\z', ''), ',')"


def _extract_raw_cells(record_expr: str) -> str:
    return f"regexp_extract_all({record_expr}, {_CELL_PATTERN}, 1)"


def _is_well_formed(cells_expr: str, record_expr: str) -> str:
    return f"concat(array_join({cells_expr}, ','), ',') = {record_expr}"
