"""Vectorized word splitting and n-gram hashing. A word is a run of characters other than ASCII whitespace."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from milepost.llm.arrays import mix64, counts_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Includes the trailing space. Only used to choose the number of tasks.
_TYPICAL_WORD_BYTES = 6


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: text ``i`` is ``vocabulary`` indexed by ``codes[offsets[i]:offsets[i + 1]]``.

    This lets per-word computations run once per distinct word.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. A null text has no words."""
    split_texts = pc.ascii_split_whitespace(texts.fill_null(""))
    parts = split_texts.flatten()
    # Leading or trailing whitespace produces an empty string.
    is_word = pc.binary_length(parts).to_numpy() > 0
    encoded = parts.dictionary_encode()
    offsets = counts_to_offsets(is_word)[
        counts_to_offsets(split_texts.value_lengths().to_numpy())
    ]
    return Words(encoded.dictionary, encoded.indices.to_numpy()[is_word], offsets)


def split_lowercase_words(texts: pa.Array) -> Words:
    """Split texts into words, lowercasing ASCII letters only."""
    return split_words(pc.ascii_lower(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def sliding_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of ``width`` word hashes."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(width):
        combined *= np.uint64(0x9E3779B97F4A7C15)
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes in order and their per-text offsets, excluding n-grams that cross a text boundary."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    return sliding_hashes(hashes, width)[
        concat_ranges(offsets[:-1], counts)
    ], counts_to_offsets(counts)


def estimate_word_count(texts: DataFrame) -> int:
    """Estimate the number of words in the ``text`` column from its size in bytes."""
    return (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _TYPICAL_WORD_BYTES
