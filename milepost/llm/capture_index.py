"""A two-level index that maps URLs to web archive records.

The lower level has one line per capture, sorted by a SURT-style key (reversed host first) and split into
compressed blocks. The upper level is a sparse directory of each block's first and last key. A lookup
binary-searches the directory, fetches only the matching blocks with range reads, and binary-searches their lines.
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, islice
from math import ceil
from operator import itemgetter
from string import punctuation
from urllib.parse import quote

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import rows_to_batches
from milepost.llm.members import MemberWriter, MemberReader
from milepost.llm.tasks import ensure_package_shipped
from milepost.llm.warc import CAPTURE_SCHEMA
from milepost.sources import files
from milepost.sources.workspace import stage_measured

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(?::(\d*))?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?",
    re.S,
)
_DEFAULT_PORTS = ("", "80", "443")
# Keys are truncated to this length in the directory to bound its size. Blocks store full keys.
_DIRECTORY_KEY_LENGTH = 200
# Keys are printable ASCII without spaces. A space terminates each line's key, so it sorts before keys that extend it.
_END_OF_KEY, _ABOVE_ALL = " ", "\x7f"
_DIRECTORY = pa.schema(
    {
        "first_key": pa.string(),
        "last_key": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)


def url_key(url: str | None) -> str:
    """The sort key of a URL: ``https://www.a.example.com/B/?y=1&x=2#top`` becomes ``com,example,a)/b?x=2&y=1``.

    The pages of a host, and the hosts of a domain, are thus neighbours. Any text has a key; null is like empty.
    """
    host, port, path, query = _URL.fullmatch((url or "").strip().lower()).groups("")
    host_key = ",".join(reversed(re.sub(r"^www\d*\.", "", host).rstrip(".").split(".")))
    host_key += "" if port in _DEFAULT_PORTS else f":{port}"
    sorted_query = "&".join(sorted(filter(None, query.split("&"))))
    return quote(
        f"{host_key}){path.rstrip('/') or '/'}{'?' if sorted_query else ''}{sorted_query}",
        safe=punctuation,
    )


@dataclass(frozen=True)
class CaptureIndex:
    """A capture index stored in ``folder``."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls,
        captures: DataFrame,
        folder: str,
        block_lines: int = 256,
        max_blocks: int = 100_000,
    ) -> "CaptureIndex":
        """Build an index from the output of ``write_archives``. ``folder`` must not already contain an index.

        Blocks grow beyond ``block_lines`` if needed to limit the directory to ``max_blocks`` entries, plus one per
        task. The captures of one URL may span multiple blocks and tasks. The directory is written last, so a
        failed build leaves no readable index.
        """
        line = F.concat_ws(
            _END_OF_KEY, _url_keys("url"), F.to_json(F.struct(*CAPTURE_SCHEMA.names))
        )
        lines, metrics = stage_measured(
            ensure_package_shipped(captures).select(line.alias("line")),
            lines=F.count("*"),
        )
        spark = captures.sparkSession
        per_block = max(block_lines, ceil(metrics["lines"] / max_blocks))
        write = partial(
            _write_blocks, files.qualify_path(spark, f"{folder}/blocks"), per_block
        )
        lines.orderBy("line").mapInArrow(
            write, from_arrow_schema(_DIRECTORY)
        ).write.parquet(f"{folder}/directory")
        return cls(spark, folder)

    def directory(self) -> DataFrame:
        return self.spark.read.schema(from_arrow_schema(_DIRECTORY)).parquet(
            f"{self.folder}/directory"
        )

    def lookup(self, urls: DataFrame) -> DataFrame:
        """Return the captures that match the key of any ``url``. Lookup keys are deduplicated."""
        return self._starting_with(
            urls.select(F.concat(_url_keys("url"), F.lit(_END_OF_KEY)).alias("prefix"))
        )

    def domain(self, name: str) -> DataFrame:
        """Return the captures for a host and all its subdomains."""
        host_key = url_key(name).partition(")")[0]
        return self._starting_with(
            self.spark.createDataFrame(
                [(host_key + sep,) for sep in "),:"], "prefix string"
            )
        )

    def _starting_with(self, prefixes: DataFrame) -> DataFrame:
        blocks = self.spark.sparkContext.broadcast(
            sorted(map(tuple, self.directory().collect()))
        )
        deduplicated = ensure_package_shipped(prefixes).distinct()
        probes = deduplicated.mapInArrow(
            partial(_find_blocks, blocks), "block int, prefix string"
        ).repartition("block")
        lines = probes.sortWithinPartitions("block").mapInArrow(
            partial(_scan_blocks, blocks), "json string"
        )
        return lines.select(
            F.from_json("json", from_arrow_schema(CAPTURE_SCHEMA)).alias("capture")
        ).select("capture.*")


def _url_keys(column: str) -> Column:
    def compute_keys(urls: pa.Array) -> pa.Array:
        return pa.array(map(url_key, urls.to_pylist()), pa.string())

    return F.arrow_udf(compute_keys, "string")(F.make_valid_utf8(column))


def _write_blocks(
    folder: str, per_block: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def get_directory_key(line: str) -> str:
        return line[: line.index(_END_OF_KEY) + 1][:_DIRECTORY_KEY_LENGTH]

    lines = (line for batch in batches for line in batch["line"].to_pylist())
    block, entries = list(islice(lines, per_block)), []
    if block:
        with MemberWriter(folder, ".cdxj.gz") as writer:
            while block:
                span = writer.append("".join(f"{line}\n" for line in block).encode())
                entries.append(
                    (get_directory_key(block[0]), get_directory_key(block[-1]), span)
                )
                block = list(islice(lines, per_block))
        yield from rows_to_batches(
            ((first, last, writer.uri, *span) for first, last, span in entries),
            _DIRECTORY,
        )


def _find_blocks(
    directory: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_probes(prefix: str) -> Iterator[tuple[int, str]]:
        truncated_prefix = prefix[:_DIRECTORY_KEY_LENGTH]
        start = bisect_left(directory.value, truncated_prefix, key=itemgetter(1))
        end = bisect_right(
            directory.value, truncated_prefix + _ABOVE_ALL, key=itemgetter(0)
        )
        return ((block, prefix) for block in range(start, end))

    prefixes = (prefix for batch in batches for prefix in batch["prefix"].to_pylist())
    schema = pa.schema({"block": pa.int32(), "prefix": pa.string()})
    return rows_to_batches(
        (probe for prefix in prefixes for probe in iter_probes(prefix)), schema
    )


def _scan_blocks(
    directory: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_matches() -> Iterator[tuple[str]]:
        probes = (probe for batch in batches for probe in batch.to_pylist())
        for block, block_probes in groupby(probes, itemgetter("block")):
            lines = reader.read(*directory.value[block][2:]).decode().split("\n")[:-1]
            for prefix in map(itemgetter("prefix"), block_probes):
                matching_lines = lines[
                    bisect_left(lines, prefix) : bisect_left(lines, prefix + _ABOVE_ALL)
                ]
                yield from (
                    (line.partition(_END_OF_KEY)[2],) for line in matching_lines
                )

    with MemberReader() as reader:
        yield from rows_to_batches(iter_matches(), pa.schema({"json": pa.string()}))
