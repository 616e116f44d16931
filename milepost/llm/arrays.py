"""NumPy and Arrow helpers for use inside Spark tasks.

Ragged arrays are stored as one flat array plus ``offsets``: list ``i`` is ``flat[offsets[i]:offsets[i + 1]]``.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Process text in slices of about this size to limit a task's arrays to tens of megabytes.
SLICE_BYTES = 1 << 20


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def counts_to_offsets(counts: np.ndarray | list[int]) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each element of a flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def grouping_order(values: np.ndarray) -> np.ndarray:
    """Return indices that group equal integers. The order is stable within groups and arbitrary between them."""
    if len(values) < 1000:
        return values.argsort(kind="stable")
    # On large arrays, sorting hashes with the index packed into their low bits is faster than a stable argsort.
    mask = np.uint64((1 << len(values).bit_length()) - 1)
    packed = values.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    ) & ~mask | np.arange(len(values), dtype=np.uint64)
    packed.sort()
    order = (packed & mask).view(np.int64)
    ordered = values[order]
    is_collision = ((packed[1:] ^ packed[:-1]) <= mask) & (ordered[1:] != ordered[:-1])
    return values.argsort(kind="stable") if is_collision.any() else order


def to_binary_array(flat: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialize each list to raw bytes, which Spark transfers much faster than a numeric array."""
    return pa.array(
        [flat[start:end].tobytes() for start, end in pairwise(offsets)], pa.binary()
    )


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices that each cover about ``SLICE_BYTES`` of text. An individual text is never split."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return (
        slice(start, end)
        for start, end in pairwise(run_offsets(end_offsets // SLICE_BYTES))
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each contains about ``SLICE_BYTES`` of the given string or binary column."""
    for batch in batches:
        for row_slice in text_slices(batch[column]):
            yield batch[row_slice]


def group_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the non-null integer column ``key``. The input must be sorted by ``key``.

    This is much cheaper than a grouped map UDF when there are very many small groups.
    """

    def iter_fragments() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(run_offsets(keys)):
                yield keys[start], batch[start:end]

    for _, group in groupby(iter_fragments(), itemgetter(0)):
        fragments = [fragment for _, fragment in group]
        yield fragments[0] if len(fragments) == 1 else pa.concat_batches(fragments)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int = 10_000
) -> Iterator[pa.RecordBatch]:
    """Concatenate small batches before returning them to Spark."""
    buffer, buffered_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_rows += len(batch)
        if buffered_rows >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def rows_to_batches(
    rows: Iterable[tuple], schema: pa.Schema, batch_size: int = 1024
) -> Iterator[pa.RecordBatch]:
    row_iter = iter(rows)
    while chunk := list(islice(row_iter, batch_size)):
        yield pa.record_batch([list(column) for column in zip(*chunk)], schema=schema)
