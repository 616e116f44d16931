"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

The features are word unigrams, bigrams and word suffixes, hashed into a fixed-size vector with counts
normalised by the number of words in the text. All bigrams of two identical words map to a single feature,
so repetition is detected even for words not seen in training.

Training follows McMahan et al., "Ad click prediction: a view from the trenches" (KDD 2013). The examples are
split into partitions (``lanes``) that train in parallel, and their states are averaged after each epoch.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from io import BytesIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from milepost.llm.arrays import (
    to_binary_array,
    mix64,
    offsets_to_parent_indices,
    sigmoid,
    split_batches,
    text_slices,
)
from milepost.llm.tasks import ensure_package_shipped, lean_steps
from milepost.llm.words import sliding_hashes, split_words, hash_strings
from milepost.sources import files
from milepost.sources.warehouse import ensure_min_partitions
from milepost.sources.workspace import stage

# Fixed indices of the two features that are not hashed.
_INTERCEPT, _DOUBLED_WORD = 0, 1
_SUFFIX_BYTES = 2
_NO_LIMIT = 2**31 - 1
# Each partition's optimiser state is split into this many blocks, which are averaged on the executors.
_STATE_BLOCKS = 64
_STATE_SCHEMA = "block long, state binary"


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. ``max_examples`` caps the training set, and the model has ``2**bits`` weights.

    ``alpha``, ``beta``, ``l1`` and ``l2`` are the FTRL-Proximal parameters. Each of ``lanes`` parallel tasks
    iterates over its examples ``passes`` times in each of the ``epochs``.
    """

    max_examples: int = 20_000
    bits: int = 20
    alpha: float = 4.0
    beta: float = 0.05
    l1: float = 0.02
    l2: float = 0.001
    lanes: int = 4
    epochs: int = 2
    passes: int = 3


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        return cls(np.load(BytesIO(files.read_file(spark, path)))["weights"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the weights to a new file, so that later crawls can be scored with the same model."""
        buffer = BytesIO()
        np.savez_compressed(buffer, weights=self.weights)
        files.create_file(spark, path, buffer.getvalue())

    def score(self, text: Column | str) -> Column:
        """Return the probability that the whole text is high quality. A null or blank text uses only the intercept."""
        return F.arrow_udf(self._score_batch, "double")(text)

    def _score_batch(self, texts: pa.Array) -> pa.Array:
        margins = np.zeros(len(texts))
        for chunk in text_slices(texts):
            row_indices, feature_indices, row_scales = _extract_features(
                texts[chunk], len(self.weights)
            )
            margins[chunk] = (
                np.bincount(row_indices, self.weights[feature_indices], len(row_scales))
                * row_scales
            )
        return pa.array(sigmoid(margins + self.weights[_INTERCEPT]))


def train_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train on the ``text`` of the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    If there are more than ``max_examples`` labels, those with the lowest id hash are used. Training is deterministic.

    Labels with a null id or any other quality are ignored, as are all other columns. Rows are deduplicated, and
    an id with conflicting labels contributes an example for each. A null text is treated as empty. With no
    training examples, every text scores 0.5.
    """
    valid_labels_df = labels.filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    ).selectExpr("doc_id", "int(quality) AS label")
    texts_df = ensure_package_shipped(documents).select("doc_id", "text")
    matched_labels_df = valid_labels_df.distinct().join(texts_df, "doc_id", "left_semi")
    sample_df = matched_labels_df.orderBy(F.xxhash64("doc_id"), "label").limit(
        config.max_examples
    )
    labelled_df = ensure_min_partitions(texts_df).join(F.broadcast(sample_df), "doc_id")
    hashed_df = labelled_df.selectExpr(
        "xxhash64(doc_id, text, label) AS draw", "label", "text"
    )

    state = np.zeros((2, 1 << config.bits), np.float32)
    with lean_steps(documents.sparkSession):
        schema = "draw long, label int, slots binary, values binary"
        examples_df = stage(
            hashed_df.mapInArrow(partial(_sparse_examples, state.shape[1]), schema)
        )
        partitions = examples_df.withColumn(
            "lane", F.pmod("draw", F.lit(config.lanes))
        ).groupBy("lane")
        for _ in range(config.epochs):
            state = _train_epoch(partitions, config, state)
    return QualityModel(_ftrl_weights(config, *state))


def filter_by_quality(
    documents: DataFrame, model: QualityModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores at least ``min_score``, keeping all columns.

    The score depends only on the text, so duplicate rows are kept or dropped together. Empty input gives empty output.
    """
    return ensure_package_shipped(documents).filter(model.score("text") >= min_score)


def _extract_features(
    texts: pa.Array, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row and feature index of every feature occurrence, and each row's length normalisation factor."""
    words = split_words(texts)
    unigram_hashes = words.hashes()
    row_indices = offsets_to_parent_indices(words.offsets)
    bigram_hashes = sliding_hashes(unigram_hashes, 2)
    bigram_hashes[unigram_hashes[1:] == unigram_hashes[:-1]] = _DOUBLED_WORD
    is_same_row = row_indices[1:] == row_indices[:-1]
    suffixes = pc.binary_slice(
        words.vocabulary.cast(pa.binary()), -_SUFFIX_BYTES, _NO_LIMIT
    ).dictionary_encode()
    suffix_hashes = mix64(hash_strings(suffixes.dictionary))[
        suffixes.indices.to_numpy()
    ][words.codes]

    feature_hashes = np.concatenate(
        [unigram_hashes, bigram_hashes[is_same_row], suffix_hashes]
    )
    feature_indices = np.maximum(
        (feature_hashes & np.uint64(size - 1)).view(np.int64), _INTERCEPT + 1
    )
    return (
        np.concatenate([row_indices, row_indices[1:][is_same_row], row_indices]),
        feature_indices,
        1 / np.maximum(np.diff(words.offsets), 1),
    )


def _sparse_examples(
    size: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        row_indices, feature_indices, row_scales = _extract_features(
            batch["text"], size
        )
        row_starts = np.arange(len(batch) + 1) * size + _INTERCEPT
        flat_indices, counts = np.unique(
            np.concatenate([row_starts[:-1], row_indices * size + feature_indices]),
            return_counts=True,
        )
        offsets = np.searchsorted(flat_indices, row_starts)
        values = counts * row_scales[flat_indices // size]
        values[offsets[:-1]] = 1
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "slots": to_binary_array(
                    (flat_indices % size).astype(np.int32), offsets
                ),
                "values": to_binary_array(values.astype(np.float32), offsets),
            }
        )


def _train_epoch(
    partitions: GroupedData, config: TrainingConfig, state: np.ndarray
) -> np.ndarray:
    states_df = partitions.applyInArrow(
        lambda partition: _train_partition(partition, config, state), _STATE_SCHEMA
    )
    blocks = (
        states_df.groupBy("block")
        .applyInArrow(_average_state_block, _STATE_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    mean_state = np.frombuffer(b"".join(blocks["state"].to_pylist()), np.float32)
    return mean_state.reshape(state.shape) if len(mean_state) else state


def _average_state_block(ends: pa.Table) -> pa.Table:
    states = [
        np.frombuffer(state_bytes, np.float32)
        for state_bytes in sorted(ends["state"].to_pylist())
    ]
    return pa.table(
        {"block": ends["block"][:1], "state": [np.mean(states, axis=0).tobytes()]}
    )


def _train_partition(
    partition: pa.Table, config: TrainingConfig, state: np.ndarray
) -> pa.Table:
    """Run FTRL updates on one partition. ``state`` holds each feature's adjusted gradient sum and squared gradient sum."""
    grad_sums, sq_grad_sums = state.astype(np.float64)
    _, distinct_rows = np.unique(partition["draw"].to_numpy(), return_index=True)
    labels = partition["label"].to_numpy()
    all_indices = partition["slots"]
    all_values = partition["values"]
    for row in np.tile(distinct_rows, config.passes).tolist():
        indices = np.frombuffer(all_indices[row].as_buffer(), np.int32)
        values = np.frombuffer(all_values[row].as_buffer(), np.float32)
        old_sq_sums = sq_grad_sums[indices]
        weights = _ftrl_weights(config, grad_sums[indices], old_sq_sums)
        gradient = (sigmoid(weights @ values) - labels[row]) * values
        sq_grad_sums[indices] = new_sq_sums = old_sq_sums + gradient**2
        grad_sums[indices] += (
            gradient
            - (np.sqrt(new_sq_sums) - np.sqrt(old_sq_sums)) / config.alpha * weights
        )
    blocks = np.array_split(
        np.concatenate([grad_sums, sq_grad_sums], dtype=np.float32), _STATE_BLOCKS
    )
    return pa.table(
        {"block": range(len(blocks)), "state": [block.tobytes() for block in blocks]}
    )


def _ftrl_weights(
    config: TrainingConfig, grad_sums: np.ndarray, sq_grad_sums: np.ndarray
) -> np.ndarray:
    """Compute the FTRL-Proximal weights. A feature whose absolute gradient sum is at most ``l1`` gets a weight of 0."""
    soft_thresholded = np.sign(grad_sums) * np.maximum(np.abs(grad_sums) - config.l1, 0)
    return -soft_thresholded / (
        (config.beta + np.sqrt(sq_grad_sums)) / config.alpha + config.l2
    )
