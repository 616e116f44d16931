"""Detect and redact personally identifiable information (PII) using gradient boosting over candidate spans.

High-precision rules detect the unambiguous cases. High-recall generators propose many more overlapping candidates,
which boosted trees score on format and context. Candidates whose calibrated probability reaches the threshold for
their kind are added in descending order of probability. All processing is map-side, with no shuffle.
"""

import json
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from milepost.llm.arrays import rows_to_batches, sigmoid
from milepost.llm.boosting import (
    BoostedTrees,
    fit_calibration,
    fit_trees,
    precision_threshold,
)
from milepost.llm.pii_spans import (
    KINDS,
    PREFILTER_PATTERN,
    Span,
    find_candidate_spans,
    find_rule_spans,
    span_features,
)
from milepost.llm.tasks import ensure_package_shipped
from milepost.sources import files

_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "probability": pa.float64(),
        }
    )
)
_CANDIDATE_SCHEMA = pa.schema(
    {
        "draw": pa.int64(),
        "place": pa.int32(),
        "kind": pa.string(),
        "features": pa.list_(pa.float64()),
    }
    | {"label": pa.bool_()}
)
_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class Detector:
    """PII detector. ``calibration`` (slope, intercept) maps margins to log odds; ``thresholds`` are probabilities."""

    trees: BoostedTrees
    calibration: tuple[float, float]
    thresholds: Mapping[str, float]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Detector":
        saved = json.loads(files.read_text(spark, path))
        trees = BoostedTrees(
            **{name: np.array(values) for name, values in saved["trees"].items()}
        )
        return cls(trees, tuple(saved["calibration"]), saved["thresholds"])

    def save(self, spark: SparkSession, path: str) -> None:
        """Save to a new JSON file so that later crawls can be redacted consistently. No training text is stored."""
        trees = {name: values.tolist() for name, values in vars(self.trees).items()}
        files.create_text(spark, path, json.dumps({**vars(self), "trees": trees}))

    def spans(self, text: Column | str) -> Column:
        """Return the ``kind``, ``start`` and exclusive ``end`` (in code points) of every PII span in the full text.

        Spans are sorted by kind, in ``KINDS`` order, then by start. Rule-based spans have a null ``probability``.
        Predicted spans never overlap each other, and overlap a rule-based span only by fully containing it. Ties
        in probability go to the longer candidate, then the earlier one. A null text has no spans.
        """
        return F.arrow_udf(self._find_in_batch, from_arrow_type(_FINDINGS_TYPE))(
            F.make_valid_utf8(text)
        )

    def redacted(self, text: Column | str) -> Column:
        """Replace each PII span with a placeholder for its kind, such as ``[EMAIL]``. Overlapping spans share one."""
        return F.coalesce(
            F.arrow_udf(self._redact_batch, "string")(F.make_valid_utf8(text)), text
        )

    def find(self, text: str) -> list[tuple[str, int, int, float | None]]:
        rule_spans = find_rule_spans(text)
        findings = [(*span, None) for span in rule_spans]
        # Per-position masks: whether a boundary here would split a rule-based span, and whether a prediction covers it.
        splits_rule_span, is_covered = np.zeros((2, len(text) + 1), bool)
        for span in rule_spans:
            splits_rule_span[span.start + 1 : span.end] = True
        rule_bounds = {span[1:] for span in rule_spans}
        for probability, span in sorted(self._accepted(text), key=_span_priority_key):
            if not (
                splits_rule_span[span.start]
                or splits_rule_span[span.end]
                or is_covered[span.start : span.end].any()
            ):
                is_covered[span.start : span.end] = True
                if span[1:] not in rule_bounds:
                    findings.append((*span, probability))
        return sorted(findings, key=lambda span: (KINDS.index(span[0]), *span[1:3]))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        slope, intercept = self.calibration
        return sigmoid(slope * self.trees.margins(features) + intercept)

    def _accepted(self, text: str) -> Iterator[tuple[float, Span]]:
        candidates = find_candidate_spans(text)
        while batch := list(islice(candidates, _CANDIDATE_BATCH_SIZE)):
            probabilities = self.probabilities(
                np.array([span_features(text, span) for span in batch])
            )
            yield from (
                (p, span)
                for p, span in zip(probabilities.tolist(), batch)
                if p >= self.thresholds[span.kind]
            )

    def _find_in_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self.find(text) if text else [] for text in _prefilter_texts(texts)],
            _FINDINGS_TYPE,
        )

    def _redact_batch(self, texts: pa.Array) -> pa.Array:
        """Redact a batch of texts. Those skipped by the prefilter return null to avoid sending them back to the JVM."""
        return pa.array(
            [
                text and _redact(text, self.find(text))
                for text in _prefilter_texts(texts)
            ],
            pa.string(),
        )


def train_detector(
    examples: DataFrame,
    precision: float = 0.97,
    max_candidates: int = 50_000,
    num_trees: int = 60,
    depth: int = 5,
) -> Detector:
    """Train a detector on rows of ``text`` and labelled ``spans``, each with a ``kind``, ``start`` and ``end``.

    At most ``max_candidates`` candidates are collected to the driver. Those from about 75% of the texts train the
    trees. The rest are held out to calibrate scores and select the lowest threshold per kind that meets ``precision``.

    Null texts are skipped, and null spans are treated as empty. Raises ``ValueError`` if no training candidates exist.
    """
    hashed_examples = (
        ensure_package_shipped(examples)
        .where("text IS NOT NULL")
        .selectExpr("xxhash64(text) AS draw", "text", "spans")
    )
    candidates = hashed_examples.mapInArrow(
        _label_candidates, from_arrow_schema(_CANDIDATE_SCHEMA)
    )
    sample = candidates.orderBy("draw", "place").limit(max_candidates).toArrow()
    is_holdout = sample["draw"].to_numpy() % 4 == 0
    if is_holdout.all():
        raise ValueError("The examples hold too few candidate spans to learn from")
    features = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(sample), -1)
    )
    labels = sample["label"].to_numpy()
    kinds = sample["kind"].to_numpy()

    model = fit_trees(
        features[~is_holdout], labels[~is_holdout], num_trees, depth, rate=0.3
    )
    calibration = fit_calibration(
        model.margins(features[is_holdout]), labels[is_holdout]
    )
    probabilities = Detector(model, calibration, {}).probabilities(features)
    holdout_masks = {kind: is_holdout & (kinds == kind) for kind in KINDS}
    thresholds = {
        kind: precision_threshold(probabilities[mask], labels[mask], precision)
        for kind, mask in holdout_masks.items()
    }
    return Detector(model, calibration, thresholds)


def redact_documents(documents: DataFrame, detector: Detector) -> DataFrame:
    """Redact PII in the ``text`` column, preserving all rows and other columns.

    Null and empty texts are unchanged, duplicate rows are kept, and empty input returns an empty DataFrame.
    """
    return ensure_package_shipped(documents).withColumn(
        "text", detector.redacted("text")
    )


def _label_candidates(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def label_example(
        draw: int, text: str, spans: list[dict] | None
    ) -> Iterator[tuple]:
        true_spans = {
            Span(span["kind"], span["start"], span["end"])
            for span in spans or ()
            if span
        }
        for index, span in enumerate(find_candidate_spans(text)):
            yield draw, index, span.kind, list(
                map(float, span_features(text, span))
            ), span in true_spans

    examples = (example for batch in batches for example in batch.to_pylist())
    return rows_to_batches(
        (row for example in examples for row in label_example(**example)),
        _CANDIDATE_SCHEMA,
    )


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text, or None if it fails the prefilter and therefore cannot contain a PII span."""
    matches = pc.match_substring_regex(texts, PREFILTER_PATTERN).to_pylist()
    return (
        texts[row].as_py() if may_contain_pii else None
        for row, may_contain_pii in enumerate(matches)
    )


def _span_priority_key(accepted: tuple[float, Span]) -> tuple:
    probability, span = accepted
    return -probability, span.start - span.end, span.start, span.kind


def _redact(text: str, spans: list[tuple]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])
