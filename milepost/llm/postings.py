"""Find the hashed keys that occur more than once in a corpus, with their counts and first occurrences.

A corpus has about as many postings as words, nearly all with a unique key. Shuffling them as rows would move
several times the size of the text. Instead, each task partitions its postings into buckets by key and emits one
compressed block (``parcel``) per bucket, at about five bytes per posting; only those with a shared key become
rows. If there are too many buckets for blocks to stay large, the shuffle runs in several rounds, each of which
narrows a posting's bucket range by a fixed fan-out.

A key with many postings in one batch or bucket is a *hot key* (``crowd``). To handle this skew, one representative
posting goes to the key's bucket with the total weight. The others are *deferred*: they are spread over arbitrary
buckets and receive the key's aggregates, one posting list at a time, through a join that adaptive query execution
can split. No task therefore has to hold all postings of a key.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.llm.arrays import mix64, run_offsets
from milepost.operators.joins import null_safe_join, union_all
from milepost.session import get_shuffle_partitions
from milepost.sources.workspace import stage

PostingGenerator = Callable[[Iterable[pa.RecordBatch]], Iterator[dict[str, np.ndarray]]]

_POSTINGS_PER_BUCKET = 1_000_000
_FAN_OUT = 512
_HOT_KEY_THRESHOLD = 16
_SHUFFLE_BLOCK_SCHEMA = "bucket int, parcel binary"
# The weight of a deferred posting. A regular posting has weight 1, and a hot key's representative more than 1.
_DEFERRED = 0


def find_shared_postings(
    rows: DataFrame,
    generate_postings: PostingGenerator,
    fields: Sequence[str],
    expected: int,
    short_keys: bool = True,
) -> DataFrame:
    """Return the postings whose key occurs more than once. ``expected`` is the estimated total number of postings.

    ``generate_postings`` turns batches of ``rows`` into arrays of an unsigned 64-bit ``key``, a ``doc_id`` and the
    32-bit ``fields``. The result has ``doc_id``, the fields and the key's posting count (``holders``), plus
    ``first_doc_id`` and ``first_<field>`` from the key's first posting, ordered by id and first field.

    ``short_keys`` truncates the keys, so one in several thousand collides. Collisions can only increase ``holders``.
    """
    shuffled_df = _shuffle_postings(
        rows, generate_postings, fields, expected, short_keys
    )
    agg_cols = ["holders", "first_doc_id", f"first_{fields[0]}"]
    aggregated_df = shuffled_df.filter("holders > 0")
    hot_keys_df = aggregated_df.filter("crowd IS NOT NULL").select("crowd", *agg_cols)
    keys_df = union_all(
        aggregated_df,
        null_safe_join(
            shuffled_df.filter("holders = 0").drop(*agg_cols), hot_keys_df, "crowd"
        ),
    )
    return keys_df.select(F.inline("postings"), *agg_cols)


def find_probed_keys(
    rows: DataFrame,
    generate_postings: PostingGenerator,
    fields: Sequence[str],
    expected: int,
    seeks: str,
) -> DataFrame:
    """Return the keys that have a probe posting (the field named by ``seeks`` is 1) after their first document.

    The columns match :func:`find_shared_postings`, except that ``doc_id`` and the fields stay nested in a ``postings``
    array. A hot key has several rows, each with fewer postings than ``holders``; any other key has one row.
    """
    shuffled_df = _shuffle_postings(
        rows, generate_postings, fields, expected, short_keys=False, seeks=seeks
    )
    agg_cols = ["holders", "first_doc_id", f"first_{fields[0]}"]
    hot_rows_df = shuffled_df.filter("crowd IS NOT NULL")
    probes_df = hot_rows_df.select("crowd", F.inline("postings")).filter(
        F.col(seeks) == 1
    )
    last_probes_df = probes_df.groupBy("crowd").agg(
        F.max("doc_id").alias("last_doc_id")
    )
    hot_keys_df = (
        hot_rows_df.filter("holders > 0")
        .join(last_probes_df, "crowd")
        .filter("first_doc_id < last_doc_id")
    )
    probed_df = stage(
        null_safe_join(
            hot_rows_df.drop(*agg_cols), hot_keys_df.select("crowd", *agg_cols), "crowd"
        )
    )
    return union_all(shuffled_df.filter("crowd IS NULL"), probed_df).drop("crowd")


def _shuffle_postings(
    rows: DataFrame,
    generate_postings: PostingGenerator,
    fields: Sequence[str],
    expected: int,
    short_keys: bool,
    seeks: str | None = None,
) -> DataFrame:
    """Return one row per shared key, plus rows with ``holders = 0`` for the deferred postings of each hot key."""
    num_buckets = max(
        expected // _POSTINGS_PER_BUCKET,
        rows.sparkSession.sparkContext.defaultParallelism,
    )
    shuffle = _PostingShuffle(tuple(fields), num_buckets, short_keys, _FAN_OUT, seeks)
    num_partitions = min(num_buckets, get_shuffle_partitions(rows.sparkSession))

    def partition_by_bucket(df: DataFrame) -> DataFrame:
        return df.repartitionById(
            num_partitions, F.col("bucket") % num_partitions
        ).sortWithinPartitions("bucket")

    # Hot key detection depends on which rows share a batch, so a retried task must see its rows in the same order.
    blocks_df = rows.sortWithinPartitions(rows.columns).mapInArrow(
        partial(shuffle.send, generate_postings), _SHUFFLE_BLOCK_SCHEMA
    )
    for width in shuffle.widths[1:]:
        blocks_df = partition_by_bucket(blocks_df).mapInArrow(
            partial(shuffle.relay, width), _SHUFFLE_BLOCK_SCHEMA
        )
    posting_schema = ", ".join(["doc_id long", *(f"{name} int" for name in fields)])
    schema = f"crowd long, postings array<struct<{posting_schema}>>, holders long, first_doc_id long, first_{fields[0]} int"
    return stage(partition_by_bucket(blocks_df).mapInArrow(shuffle.receive, schema))


@dataclass(frozen=True)
class _PostingShuffle:
    fields: tuple[str, ...]
    buckets: int
    short_keys: bool
    fan_out: int
    seeks: str | None = None

    @property
    def layout(self) -> np.dtype:
        fields = [(name, "<i4") for name in self.fields]
        return np.dtype([("key", "<u8"), ("weight", "<i8"), ("doc_id", "<i8"), *fields])

    @property
    def widths(self) -> list[int]:
        """The number of buckets in a posting's target range at each shuffle round."""
        widths = [1]
        while widths[0] * self.fan_out < self.buckets:
            widths.insert(0, widths[0] * self.fan_out)
        return widths

    def send(
        self, generate_postings: PostingGenerator, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        task_context = TaskContext.get()
        for sender_id, columns in enumerate(
            generate_postings(batches),
            task_context.partitionId() if task_context else 0,
        ):
            postings = np.empty(len(columns["key"]), self.layout)
            for name, values in {**columns, "weight": 1}.items():
                postings[name] = values
            if self.short_keys:
                postings["key"] %= np.uint64(self.buckets << 32)
            self._park_crowds(postings)
            yield self._pack(postings, self.widths[0], sender_id)

    def relay(
        self, width: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for bucket, blocks in self._unpack(batches):
            buffer, num_buffered = [], 0
            for postings in blocks:
                if num_buffered >= _POSTINGS_PER_BUCKET:
                    yield self._pack(np.concatenate(buffer), width, bucket)
                    buffer, num_buffered = [], 0
                buffer.append(postings)
                num_buffered += len(postings)
            yield self._pack(np.concatenate(buffer), width, bucket)

    def receive(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            key_batch
            for _, blocks in self._unpack(batches)
            for key_batch in self._shared_keys(blocks)
        )

    def _pack(self, postings: np.ndarray, width: int, sender_id: int) -> pa.RecordBatch:
        """Compress postings into one block per range of ``width`` buckets. ``sender_id`` picks the bucket in each range."""
        routing_keys = postings["key"].copy()
        is_deferred = postings["weight"] == _DEFERRED
        routing_keys[is_deferred] = mix64(
            mix64(routing_keys[is_deferred] + np.uint64(sender_id))
            + postings["doc_id"][is_deferred].astype(np.uint64)
        )
        range_ids = (
            (routing_keys >> 32) % np.uint64(self.buckets) // np.uint64(width)
        ).astype(np.min_scalar_type(self.buckets))
        order = np.argsort(range_ids, kind="stable")
        raw_bytes = postings.take(order).view(np.uint8).reshape(-1, postings.itemsize)
        offsets = run_offsets(range_ids[order])
        range_starts = range_ids[order[offsets[:-1]]].astype(np.int64) * width
        buckets = range_starts + sender_id % np.minimum(
            width, self.buckets - range_starts
        )

        # Transpose into byte planes so that the nearly constant high bytes compress to almost nothing.
        compressor = zstandard.ZstdCompressor(level=1)
        blocks = [
            compressor.compress(raw_bytes[start:end].T.ravel())
            for start, end in pairwise(offsets)
        ]
        return pa.record_batch(
            {
                "bucket": pa.array(buckets, pa.int32()),
                "parcel": pa.array(blocks, pa.binary()),
            }
        )

    def _unpack(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int, Iterator[np.ndarray]]]:
        """Iterate over a partition's buckets, pairing each with the decoded postings of its blocks."""
        dtype = self.layout

        def decode_block(block: bytes) -> np.ndarray:
            byte_planes = np.frombuffer(zstandard.decompress(block), np.uint8).reshape(
                dtype.itemsize, -1
            )
            return byte_planes.T.ravel().view(dtype)

        rows = (
            row
            for batch in batches
            for row in zip(batch["bucket"].to_pylist(), batch["parcel"].to_pylist())
        )
        return (
            (bucket, (decode_block(block) for _, block in group))
            for bucket, group in groupby(rows, itemgetter(0))
        )

    def _shared_keys(self, blocks: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        buffer = []
        num_buffered = 0
        max_buffered = 2 * _POSTINGS_PER_BUCKET
        for postings in blocks:
            buffer.append(postings)
            num_buffered += len(postings)
            if num_buffered > max_buffered:
                postings = np.concatenate(buffer)
                self._park_crowds(postings)
                yield self._key_rows(postings[postings["weight"] == _DEFERRED])
                buffer = [postings[postings["weight"] != _DEFERRED]]
                num_buffered = len(buffer[0])
                max_buffered = max(max_buffered, 2 * num_buffered)
        postings = np.concatenate(buffer)
        buffer.clear()
        is_deferred = postings["weight"] == _DEFERRED
        yield self._key_rows(postings[is_deferred])
        yield self._key_rows(
            postings[
                ~is_deferred
                & (_occurs_at_least(postings["key"], 2) | (postings["weight"] > 1))
            ]
        )

    def _park_crowds(self, postings: np.ndarray) -> None:
        hot_indices = np.flatnonzero(
            _occurs_at_least(postings["key"], _HOT_KEY_THRESHOLD)
            & (postings["weight"] != _DEFERRED)
        )
        hot_indices = hot_indices[self._key_order(postings.take(hot_indices))]
        key_starts = run_offsets(postings["key"][hot_indices])[:-1]
        total_weights = np.add.reduceat(postings["weight"][hot_indices], key_starts)
        postings["weight"][hot_indices] = _DEFERRED
        postings["weight"][hot_indices[key_starts]] = total_weights

    def _key_order(self, postings: np.ndarray) -> np.ndarray:
        return np.lexsort(
            (postings[self.fields[0]], postings["doc_id"], postings["key"])
        )

    def _key_rows(self, postings: np.ndarray) -> pa.RecordBatch:
        """Aggregate postings into one row per key, with its posting list, total weight and first posting."""
        postings = postings.take(self._key_order(postings))
        offsets = run_offsets(postings["key"])
        field_names = ["doc_id", *self.fields]
        first_postings = postings.take(offsets[:-1])
        total_weights = np.add.reduceat(postings["weight"], offsets[:-1])
        structs = pa.StructArray.from_arrays(
            [postings[name] for name in field_names], field_names
        )
        is_complete = total_weights == np.diff(offsets)
        key_batch = pa.record_batch(
            {
                "crowd": pa.array(
                    first_postings["key"].astype(np.int64), mask=is_complete
                ),
                "postings": pa.ListArray.from_arrays(
                    pa.array(offsets, pa.int32()), structs
                ),
                "holders": total_weights,
                **{f"first_{name}": first_postings[name] for name in field_names[:2]},
            }
        )
        if not self.seeks:
            return key_batch
        is_later_probe = (postings[self.seeks] == 1) & (
            postings["doc_id"] > first_postings["doc_id"].repeat(np.diff(offsets))
        )
        return key_batch.filter(
            ~is_complete | np.logical_or.reduceat(is_later_probe, offsets[:-1])
        )


def _occurs_at_least(keys: np.ndarray, min_count: int) -> np.ndarray:
    """Return a boolean mask of the keys that occur at least ``min_count`` times."""
    sorted_keys = np.sort(keys)
    shifted_keys = sorted_keys[min_count - 1 :]
    frequent_keys = shifted_keys[shifted_keys == sorted_keys[: len(shifted_keys)]]
    return pc.is_in(pa.array(keys), pa.array(frequent_keys)).to_numpy(
        zero_copy_only=False
    )
