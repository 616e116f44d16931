"""Read and write WARC 1.1 web archives, storing each record as a separate gzip member to allow range reads.

Tasks access the files directly, so the folder must be shared by all executors and be on a file system
that Arrow supports: local or mounted, HDFS, S3 and so on.
"""

import hashlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from functools import partial
from itertools import chain
from string import punctuation
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import rows_to_batches, split_batches
from milepost.llm.members import MemberWriter, MemberReader
from milepost.llm.tasks import ensure_package_shipped
from milepost.operators.joins import null_safe_join, lookup_join
from milepost.session import get_shuffle_partitions
from milepost.sources import files
from milepost.sources.workspace import stage

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_DEFAULT_URL = "about:blank"
_NEIGHBOURING_BYTES = 1 << 18
_LOCATION_TYPE = pa.struct(
    {"file": pa.string(), "offset": pa.int64(), "length": pa.int64()}
)
CAPTURE_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record": _LOCATION_TYPE,
        "original": _LOCATION_TYPE,
    }
)
_WRITE_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "original_id": pa.string(),
        "record": _LOCATION_TYPE,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "target_uri": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
    }
    | {"payload": pa.binary()}
)


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 1 << 28,
) -> DataFrame:
    """Write a WARC record for each row of ``page_id``, ``url`` and ``html``, and return the record locations.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id (then URL) is written
    as a response, and the others as revisit records that refer to it. Files roll over after ``file_bytes``, but a
    record is never split, regardless of its size.

    The result has ``page_id``, ``url``, and the ``file``, ``offset`` and ``length`` of the ``record`` and, for a
    revisit, of its ``original``. Only the files it lists belong to the archive: failed tasks may leave orphan files.

    Null HTML becomes an empty payload, a null URL is written as ``about:blank``, and null ids sort first.
    Duplicate rows each get a record of the same type. Empty input writes nothing. Other columns are ignored.
    """
    rows = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "make_valid_utf8(url) AS url",
        "binary(coalesce(html, '')) AS payload",
    )
    is_large = F.length("payload") >= min_revisit_bytes
    rows = rows.withColumn("content", F.when(is_large, F.unhex(F.sha2("payload", 256))))
    page_key = F.struct("page_id", "url")
    digests = stage(rows.where(is_large).select("content", "page_id", "url"))
    originals = digests.groupBy("content").agg(
        F.max(page_key).alias("original"), F.count("*").alias("copies")
    )
    duplicates = lookup_join(
        digests, originals.where("copies > 1").drop("copies"), "content"
    )
    # Include the page in the join key, since joining on content alone would skew on heavily duplicated payloads.
    revisits = stage(
        duplicates.where(~page_key.eqNullSafe(F.col("original"))).distinct()
    )
    with_originals = null_safe_join(
        rows, revisits, ["page_id", "url", "content"], "left"
    ).drop("content")

    date = captured_at.replace(tzinfo=captured_at.tzinfo or timezone.utc).astimezone(
        timezone.utc
    )
    write = partial(
        _write_files,
        files.qualify_path(pages.sparkSession, folder),
        f"{date:%Y-%m-%dT%H:%M:%SZ}",
        file_bytes,
    )
    written = stage(
        ensure_package_shipped(with_originals).mapInArrow(
            write, from_arrow_schema(_WRITE_RESULT_SCHEMA)
        )
    )

    responses = written.where("original_id IS NULL")
    revisit_records = written.where("original_id IS NOT NULL")
    locations = responses.groupBy(F.col("record_id").alias("original_id")).agg(
        F.min("record").alias("original")
    )
    captures = lookup_join(revisit_records, locations, "original_id").unionByName(
        responses, allowMissingColumns=True
    )
    return captures.select(*CAPTURE_SCHEMA.names)


def read_records(captures: DataFrame) -> DataFrame:
    """Fetch each capture's ``record`` with a range read, resolving a revisit's payload from its ``original``.

    The result has the values stored in the archive: ``page_id``, ``target_uri``, ``record_type``, ``refers_to``
    (the original page id of a revisit) and ``payload``. A payload that does not match its digest fails the job.
    """
    locations = ensure_package_shipped(captures).select("record", "original")
    # Send nearby records of a file to the same partition so that they are read sequentially.
    offset_bucket = F.expr(f"record.offset DIV {_NEIGHBOURING_BYTES}")
    partitioned = locations.repartition(
        get_shuffle_partitions(locations.sparkSession), "record.file", offset_bucket
    )
    return partitioned.sortWithinPartitions("record").mapInArrow(
        _read_records, from_arrow_schema(_RECORD_SCHEMA)
    )


def format_record(headers: dict[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, omitting headers whose value is ``None``."""
    fields = {**headers, "Content-Length": len(block)}
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1\r\n", header_text.encode(), b"\r\n", block, b"\r\n\r\n"]
    )


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers and content block."""
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    headers = dict(
        line.split(": ", 1) for line in header_bytes.decode().split("\r\n")[1:]
    )
    return headers, body[: int(headers["Content-Length"])]


def _target_uri(url: str | None) -> str:
    return quote(url or _DEFAULT_URL, safe=punctuation)


def _payload_digest(payload: bytes) -> str:
    return f"sha1:{hashlib.sha1(payload).hexdigest()}"


def _record_id(*key_parts: object) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, repr(key_parts))}>"


def _build_page_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    original: dict | None,
) -> tuple:
    """Build the headers and content block of a page's response or revisit record."""
    digest = _payload_digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(date, page_id, url, digest),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(url),
        "WARC-Payload-Digest": digest,
        "WARC-Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    http_headers = _HTTP_HEAD % len(payload)
    if not original:
        return headers, http_headers + payload
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            date, original["page_id"], original["url"], digest
        ),
        "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return headers | revisit_headers, http_headers


def _write_files(
    folder: str, date: str, file_bytes: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in split_batches(batches, "payload")
        for page in batch.to_pylist()
    )

    def write_pages() -> Iterator[tuple]:
        for first_page in pages:
            written = []
            with MemberWriter(folder, ".warc.gz") as archive:
                for page in chain([first_page], pages):
                    headers, block = _build_page_record(date, **page)
                    capture = (
                        page["page_id"],
                        page["url"],
                        headers["WARC-Record-ID"],
                        headers.get("WARC-Refers-To"),
                    )
                    written.append(
                        (capture, archive.append(format_record(headers, block)))
                    )
                    if archive.size >= file_bytes:
                        break
            yield from (
                (*capture, (archive.uri, *byte_range))
                for capture, byte_range in written
            )

    return rows_to_batches(write_pages(), _WRITE_RESULT_SCHEMA)


def _read_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def get_page_id(headers: dict[str, str]) -> int | None:
        return int(headers["WARC-Page-ID"]) if "WARC-Page-ID" in headers else None

    def read_row(record: dict, original: dict | None) -> tuple:
        headers, block = parse_record(reader.read(**record))
        original_headers, block = (
            parse_record(reader.read(**original)) if original else ({}, block)
        )
        payload = block.partition(b"\r\n\r\n")[2]
        if headers["WARC-Payload-Digest"] != _payload_digest(payload):
            raise ValueError(f"The payload of {record} does not match its digest")
        return (
            get_page_id(headers),
            headers["WARC-Target-URI"],
            headers["WARC-Type"],
            get_page_id(original_headers),
            payload,
        )

    with MemberReader() as reader:
        yield from rows_to_batches(
            (read_row(**capture) for batch in batches for capture in batch.to_pylist()),
            _RECORD_SCHEMA,
            64,
        )
