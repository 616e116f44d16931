"""Pack tokenized documents into training sequences using the minimum bin slack heuristic.

Each sequence starts with the longest buffered piece. A subset-sum table, stored as an integer bitset, tracks
which totals the remaining piece lengths can reach. Backtracking from the largest total that fits gives a count
per length, and that pattern is reused while enough pieces remain.

Each task packs the documents it reads, one pool at a time, so tokens are never shuffled.
"""

from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import rows_to_batches, split_batches
from milepost.llm.tasks import ensure_package_shipped
from milepost.llm.tokens import ID_TYPE, Vocabulary, worker_encoder
from milepost.llm.words import estimate_word_count

_PIECE_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
    ]
    + [("ids", pa.binary())]
)
# Each task leaves its last sequence underfilled. Coalesce small partitions so this affects only one in a few hundred.
_SEQUENCES_PER_TASK = 256


class Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


def pack_documents(
    documents: DataFrame,
    vocabulary: Vocabulary,
    capacity: int = 2048,
    max_slack: int = 8,
    pool_tokens: int = 1 << 23,
) -> DataFrame:
    """Pack documents into sequences of at most ``capacity`` tokens, returning one row per document piece.

    The columns are ``doc_id``; ``start`` and ``length`` within the document's ``doc_tokens``; ``sequence_id``,
    which is unique but not consecutive; the ``offset`` in that sequence, where pieces are contiguous; and ``ids``,
    encoded as little-endian unsigned 32-bit integers. Every token belongs to exactly one piece.

    Documents are split at each multiple of ``capacity``. A piece is split further only to fill a sequence when no
    combination of whole pieces leaves at most ``max_slack`` tokens unused; set ``max_slack`` to ``capacity`` to
    disable this. Each task buffers about ``pool_tokens`` tokens at a time and processes its rows in id order, so
    task retries produce the same packing.

    Null or empty text is encoded as just the end token. Rows with a null or duplicate id are packed as separate
    documents. Among pieces of equal length, the one with the larger id is packed first. Empty input returns no
    rows, and extra columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")
    texts_df = ensure_package_shipped(documents).selectExpr(
        "bigint(doc_id) AS doc_id", "make_valid_utf8(text) AS text"
    )
    pack = partial(_pack_partition, vocabulary, capacity, max_slack, pool_tokens)
    num_partitions = max(
        estimate_word_count(documents) // (_SEQUENCES_PER_TASK * capacity), 1
    )
    return (
        texts_df.coalesce(num_partitions)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack, from_arrow_schema(_PIECE_SCHEMA))
    )


def build_padded_sequences(pieces: DataFrame, capacity: int, pad_id: int) -> DataFrame:
    """Assemble the pieces from :func:`pack_documents` into training sequences, one row per ``sequence_id``.

    ``ids`` is padded to ``capacity`` with ``pad_id`` and never truncated. ``doc_ids`` and ``lengths`` list the pieces
    in order, so that attention can be masked at document boundaries. Empty input returns no rows.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences_df = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("pieces"), F.sum("length").alias("tokens")
    )
    token_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded_size_bytes = (
        F.greatest("tokens", F.lit(capacity)).cast("int") * ID_TYPE.itemsize
    )
    return sequences_df.select(
        "sequence_id",
        F.rpad(
            token_ids, padded_size_bytes, F.lit(np.array(pad_id, ID_TYPE).tobytes())
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def find_best_fill(
    length_counts: Iterable[tuple[int, int]], remaining_capacity: int
) -> Counter:
    """Return the piece count per length that best fills ``remaining_capacity`` without exceeding it.

    ``length_counts`` holds (length, available count) pairs. Earlier lengths are preferred, and iteration stops as
    soon as an exact fit is found.
    """
    reachable = 1
    capacity_mask = (2 << remaining_capacity) - 1
    history = []
    for length, available_count in length_counts:
        history.append((length, reachable))
        remaining_count = min(available_count, remaining_capacity // length)
        group_size = 1
        # Binary decomposition: groups of 1, 2, 4, ... pieces combine to cover every possible count.
        while remaining_count:
            group_size = min(group_size, remaining_count)
            reachable |= (reachable << group_size * length) & capacity_mask
            remaining_count = remaining_count - group_size
            group_size = 2 * group_size
        if reachable >> remaining_capacity:
            break

    total = reachable.bit_length() - 1
    selected_counts = Counter()
    for length, previous_reachable in reversed(history):
        while not previous_reachable >> total & 1:
            total -= length
            selected_counts[length] += 1
    return selected_counts


class PiecePool:
    """Buffer of pieces not yet packed into a sequence, indexed by length."""

    def __init__(self, capacity: int, max_slack: int) -> None:
        self.tokens = 0
        self._capacity = capacity
        self._max_slack = max_slack
        self._lengths: list[int] = []
        self._pieces: dict[int, list[Piece]] = {}

    def add(self, piece: Piece) -> None:
        length = len(piece.ids)
        if length not in self._pieces:
            insort(self._lengths, length)
        self._pieces.setdefault(length, []).append(piece)
        self.tokens += length

    def drain(self, keep: int = 0) -> Iterator[list[Piece]]:
        """Yield packed sequences until at most ``keep`` tokens remain in the pool."""
        while self.tokens > keep:
            pattern = self._best_pattern()
            slack = self._capacity - sum(pattern.elements())
            while all(
                len(self._pieces.get(length, ())) >= required_count
                for length, required_count in pattern.items()
            ):
                sequence = [self._take(length) for length in pattern.elements()]
                if slack > self._max_slack and self._lengths:
                    # The pattern is optimal, so every remaining piece is longer than the slack.
                    head, tail = self._take(self._lengths[-1]).cut(slack)
                    self.add(tail)
                    yield [*sequence, head]
                    break
                yield sequence

    def _best_pattern(self) -> Counter:
        max_length = self._lengths[-1]
        remaining_capacity = self._capacity - max_length
        candidate_lengths = reversed(
            self._lengths[: bisect_right(self._lengths, remaining_capacity)]
        )
        length_counts = (
            (length, len(self._pieces[length]) - (length == max_length))
            for length in candidate_lengths
        )
        return Counter([max_length]) + find_best_fill(length_counts, remaining_capacity)

    def _take(self, length: int) -> Piece:
        piece = self._pieces[length].pop()
        if not self._pieces[length]:
            del (
                self._pieces[length],
                self._lengths[bisect_right(self._lengths, length) - 1],
            )
        self.tokens -= length
        return piece


def _pack_partition(
    vocabulary: Vocabulary,
    capacity: int,
    max_slack: int,
    pool_tokens: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def generate_sequences() -> Iterator[list[Piece]]:
        encoder = worker_encoder(vocabulary)
        pool = PiecePool(capacity, max_slack)
        for batch in split_batches(batches):
            token_ids, offsets = encoder.encode(batch["text"])
            for doc_id, (doc_start, doc_end) in zip(
                batch["doc_id"].to_pylist(), pairwise(offsets.tolist())
            ):
                for start in range(doc_start, doc_end, capacity):
                    pool.add(
                        Piece(
                            doc_id,
                            doc_end - doc_start,
                            start - doc_start,
                            token_ids[start : min(start + capacity, doc_end)].copy(),
                        )
                    )
            if pool.tokens >= pool_tokens:
                yield from pool.drain(keep=capacity)
        yield from pool.drain()

    def generate_rows() -> Iterator[tuple]:
        for sequence_id, sequence in zip(
            count(TaskContext.get().partitionId() << 32), generate_sequences()
        ):
            offset = 0
            for doc_id, doc_tokens, start, token_ids in sequence:
                yield doc_id, start, len(
                    token_ids
                ), doc_tokens, sequence_id, offset, token_ids.tobytes()
                offset += len(token_ids)

    return rows_to_batches(generate_rows(), _PIECE_SCHEMA)
