"""Encode texts as token ids, using a vocabulary file from the ``tokenizers`` library."""

from dataclasses import dataclass
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from milepost.llm.arrays import counts_to_offsets, concat_ranges
from milepost.llm.words import split_words

ID_TYPE = np.dtype("<u4")

# Number of tokenized words that an encoder caches; they take about 20 MB.
_REMEMBERED_WORDS = 500_000
_WORDS_PER_TEXT = 32
_SEPARATOR = " \x01 "


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON ``definition`` and its end-of-document token id.

    Set ``by_word`` only if the tokenizer drops whitespace and no token spans it. Each distinct
    word is then tokenized once, which gives the same ids several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def from_file(
        cls, path: str | Path, end_id: int, by_word: bool = False
    ) -> "Vocabulary":
        """Load the definition on the driver, so executors do not need a copy of the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id, by_word)


class Encoder:
    """Wraps a vocabulary's tokenizer with a cache of token ids per word."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._words = pa.array([], pa.string())
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = counts_to_offsets([])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return token ids and per-text offsets, with the end id appended to each text. Null is treated as empty."""
        texts = texts.fill_null("")
        ids, offsets = (
            self._by_word(texts)
            if self._vocabulary.by_word
            else self._whole(texts.to_pylist())
        )
        return np.insert(
            ids, offsets[1:], self._vocabulary.end_id
        ), offsets + np.arange(len(offsets))

    def _whole(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Encode one text per call so that the tokenizer uses only this task's core.
        id_lists = [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(id_lists), ID_TYPE), counts_to_offsets(
            list(map(len, id_lists))
        )

    def _by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts)
        cache_indices = self._learn(words.vocabulary)
        starts = self._offsets[cache_indices]
        counts = (self._offsets[cache_indices + 1] - starts)[words.codes]
        return (
            self._ids[concat_ranges(starts[words.codes], counts)],
            counts_to_offsets(counts)[words.offsets],
        )

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Tokenize and cache any new words, and return the cache index of every word."""
        self._keep(_REMEMBERED_WORDS)
        # Build the hash table from the input words and probe it with the much larger cache to minimize memory use.
        input_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices[input_indices >= 0]] = np.flatnonzero(
            input_indices >= 0
        )
        new_words = words.filter(cache_indices < 0).cast(pa.string())
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        ids, offsets = self._each_of(new_words.to_numpy(zero_copy_only=False).tolist())
        self._words = pa.concat_arrays([self._words, new_words])
        self._offsets = np.concatenate([self._offsets, len(self._ids) + offsets[1:]])
        self._ids = np.concatenate([self._ids, ids])
        return cache_indices

    def _each_of(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize words in batches delimited by a rare token, to amortize the tokenizer's per-text overhead."""
        starts = range(0, len(words), _WORDS_PER_TEXT)
        ids, _ = self._whole(
            [
                _SEPARATOR.join([*words[start : start + _WORDS_PER_TEXT], ""])
                for start in starts
            ]
        )
        separator_ids, _ = self._whole([_SEPARATOR])
        word_ends = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(word_ends) != len(words):
            return self._whole(words)
        return np.delete(ids, word_ends), np.append(
            0, word_ends - np.arange(len(word_ends))
        )

    def _keep(self, count: int) -> None:
        """Truncate the cache to ``count`` words. The newest are evicted because frequent words appear early."""
        self._words, self._offsets = self._words[:count], self._offsets[: count + 1]
        self._ids = self._ids[: self._offsets[-1]]


@lru_cache(maxsize=1)
def worker_encoder(vocabulary: Vocabulary) -> Encoder:
    """Return this worker's cached encoder, which is reused across tasks."""
    return Encoder(vocabulary)
