"""Detect and remove exact and near-duplicate passages across documents.

1. For each hash function, group the passages of a text into compact windows by MinHash value.
2. Pair each window with the first window in the corpus that has the same MinHash. This resolves most duplicates
   with one comparison, regardless of how many documents share a passage.
3. Run an interval join per document and source to find the passages that collide under enough hash functions.
4. Verify these candidates against the source's words using exact Jaccard similarity.
5. The first source may contain only a variant or a fragment of a passage, which can mask a better match. To handle
   this, deduplicate all colliding passages by exact match, keeping the first occurrence.
6. Compare unresolved passages with all other earlier sources, in passes of increasing size, until one matches or
   none remain. A match must contain one of the passage's rarest shingles, so only those are probed (prefix filtering).
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, groupby, islice, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from milepost.llm.arrays import (
    to_binary_array,
    mix64,
    counts_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    rows_to_batches,
    run_offsets,
    split_batches,
)
from milepost.llm.postings import find_shared_postings, find_probed_keys
from milepost.llm.tasks import ensure_package_shipped, materialize_result
from milepost.llm.windows import (
    compact_windows,
    covered_intervals,
    shared_token_fractions,
    filter_candidate_texts,
    filter_candidate_passages,
    lined_up_matches,
    intersect_intervals,
    prefix_tokens,
    sliding_jaccard,
    min_set_sizes,
)
from milepost.llm.words import (
    WORD_PATTERN,
    estimate_word_count,
    split_lowercase_words,
    ngram_hashes,
    sliding_hashes,
)
from milepost.operators.joins import null_safe_join, union_all
from milepost.session import default_settings
from milepost.sources.warehouse import ensure_min_partitions
from milepost.sources.workspace import stage, stage_measured

# Words are passed to the verification step as hashes of this dtype.
_WORD_DTYPE = np.dtype("<u4")
_STARTS_PER_CANDIDATE = 4096
# Approximate growth factor of the number of sources compared in each successive pass.
_PASS_GROWTH = 16
# Offset between groups of intervals, so that a single sweep-line pass can process all groups.
_GROUP_STRIDE = 1 << 32
# Staged data is mostly ids and positions, where dictionary encoding saves too little space to justify its cost.
_STAGE_SETTINGS = {"parquet.enable.dictionary": "false"}

# A span of ``starts`` consecutive passages from ``start``. If its source is its own document, there is nothing to verify.
_CANDIDATE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "source_doc_id": pa.int64(),
        "start": pa.int32(),
        "starts": pa.int32(),
    }
    | {"source_start": pa.int32()}
)
# Either verified passages with their minimum ``similarity``, or potential sources with their ``words``. ``is_open``
# marks potential sources that are unresolved, meaning they have no source of their own yet.
_VERIFICATION_SCHEMA = pa.schema(
    [
        *_CANDIDATE_SCHEMA,
        ("similarity", pa.float64()),
        ("words", pa.binary()),
        ("is_open", pa.bool_()),
    ]
)
_SPAN_WORDS_SCHEMA = pa.schema(
    [
        _VERIFICATION_SCHEMA.field(name)
        for name in ("doc_id", "start", "words", "is_open")
    ]
)

# A shingle is keyed by its first occurrence. ``size`` is the number of distinct shingles in a passage.
_SHINGLE_KEY_FIELDS = {"first_doc_id": pa.int64(), "first_place": pa.int32()}
_KNOWN_SHINGLE_TYPE = pa.struct(
    _SHINGLE_KEY_FIELDS
    | {"size": pa.int32(), "place": pa.int32(), "holders": pa.int64()}
)
_POSTING_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("stretch", pa.int32()),
        ("is_open", pa.int32()),
        *_KNOWN_SHINGLE_TYPE,
    ]
)
# A probe looks up a shingle's postings, up to set size ``largest``, for a span's passages from ``first`` to ``end``.
_PROBE_TYPE = pa.struct(
    _SHINGLE_KEY_FIELDS
    | {
        "largest": pa.int32(),
        "first": pa.int32(),
        "end": pa.int32(),
        "holders": pa.int64(),
    }
)
_SEARCH_SCHEMA = pa.schema([*_VERIFICATION_SCHEMA, ("probes", pa.list_(_PROBE_TYPE))])


@dataclass(frozen=True)
class PassageSearch:
    """Settings for matching ``length``-word passages whose ``width``-word shingle sets reach ``threshold`` similarity.

    A pair is verified if at least ``collisions`` of its ``hashes`` MinHash values agree. With the defaults, this
    holds for 99% of the pairs exactly at the threshold.
    """

    length: int = 50
    width: int = 5
    threshold: float = 0.8
    hashes: int = 8
    collisions: int = 4

    def __post_init__(self) -> None:
        if not (
            1 <= self.width <= self.length
            and 1 <= self.collisions <= self.hashes
            and 0 < self.threshold <= 1
        ):
            raise ValueError(f"{self} cannot be searched for")

    @property
    def span(self) -> int:
        """The number of shingles in a passage."""
        return self.length - self.width + 1


def find_duplicate_passages(
    documents: DataFrame, search: PassageSearch = PassageSearch()
) -> DataFrame:
    """Return the spans of each document whose passages are similar to those of a document with a smaller id.

    Each row has ``doc_id`` and ``source_doc_id``; the span's zero-based ``start_word`` and exclusive ``end_word``;
    the ``source_start_word`` of its first passage; and the minimum ``similarity`` of its passages. Spans may
    overlap at their ends. Words are compared by hash after ASCII lowercasing. Exact duplicates collide under
    every hash function, so their detection is not probabilistic. Texts are never truncated. A colliding passage
    is compared with all earlier passages that share a shingle with it at the same position, with no limit on
    their number, and the first matching source is reported.

    First occurrences and passages repeated only within one document are not duplicates. Null, blank and short
    texts and rows with a null id produce no matches. Duplicate rows count once, and if different texts share an
    id, only the one with the smallest hash is evaluated. Empty input returns no rows. Other columns are ignored.
    """
    texts = ensure_min_partitions(
        ensure_package_shipped(documents)
        .selectExpr("bigint(doc_id) AS doc_id", "text")
        .dropna(subset="doc_id")
    )
    with default_settings(documents.sparkSession, _STAGE_SETTINGS):
        return materialize_result(
            documents.sparkSession, partial(_find_passages, texts, search)
        )


def remove_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the spans found by :func:`find_duplicate_passages` from ``text``, preserving all other columns.

    Whitespace following a span is removed with it. Texts without spans, including nulls, are unchanged. The spans
    for an id are removed from every row with that id.
    """
    spans = passages.groupBy("doc_id").agg(
        F.collect_list(F.array("start_word", "end_word")).alias("stretches")
    )
    rows = ensure_package_shipped(documents).select(
        "doc_id", F.struct("*").alias("row")
    )
    rows = null_safe_join(rows, spans, "doc_id", "left")
    cleaned_text = F.arrow_udf(_remove_spans, "string")(
        F.make_valid_utf8("row.text"), "stretches"
    )
    return rows.select(
        F.col("row")
        .withField("text", F.coalesce(cleaned_text, "row.text"))
        .alias("row")
    ).select("row.*")


def _find_passages(texts: DataFrame, search: PassageSearch) -> DataFrame:
    steps = _Steps(search)
    expected_postings = (
        estimate_word_count(texts) * search.hashes * 2 // (search.span + 1)
    )
    windows = find_shared_postings(
        texts,
        steps.post_windows,
        ["centre", "behind", "starts", "hash"],
        expected_postings,
    )
    candidates = stage(
        _find_minhash_collisions(windows, search).mapInArrow(
            steps.join_intervals, from_arrow_schema(_CANDIDATE_SCHEMA)
        )
    )
    verification_results, metrics = stage_measured(
        _with_source_words(candidates, texts, search).mapInArrow(
            steps.verify, from_arrow_schema(_VERIFICATION_SCHEMA)
        ),
        held=F.sum(F.when(F.col("words").isNotNull(), F.col("starts"))),
    )
    spans = verification_results.where("words IS NOT NULL").select(
        _SPAN_WORDS_SCHEMA.names
    )
    fields = ["start", "stretch", "is_open"]
    exact_matches = find_shared_postings(
        spans, steps.post_passages, fields, metrics["held"] or 0, short_keys=False
    )
    remaining_matches = _find_remaining_duplicates(
        _exclude_exact_matches(spans, exact_matches, steps), steps
    )
    additional_matches = _merge_adjacent_spans(
        union_all(
            _exact_match_spans(exact_matches.where("is_open = 1")), *remaining_matches
        )
    )
    return union_all(
        verification_results.where("words IS NULL"), additional_matches
    ).selectExpr(
        "doc_id",
        "source_doc_id",
        "start AS start_word",
        f"start + starts + {search.length - 1} AS end_word",
        "source_start AS source_start_word",
        "similarity",
    )


def _find_minhash_collisions(windows: DataFrame, search: PassageSearch) -> DataFrame:
    """Collect each document's windows that have a MinHash collision. Their count is bounded by document length."""
    collision = F.expr(
        "struct(first_doc_id, first_centre - centre AS shift, centre - behind AS start, starts, hash)"
    )
    # Build the struct in a generator so that it uses codegen. Inside the aggregate it would be interpreted.
    collisions = windows.select(
        "doc_id", F.stack(F.lit(1), collision).alias("collision")
    )
    by_document = collisions.groupBy("doc_id").agg(
        F.collect_set("collision").alias("collisions")
    )
    return by_document.where(F.size("collisions") >= search.collisions)


def _with_source_words(
    candidates: DataFrame, texts: DataFrame, search: PassageSearch
) -> DataFrame:
    """Group ``candidates`` by document, each with its source words. Only these slices of a text are sent downstream."""
    hashed = texts.withColumn("tag", F.hash("text")).mapInArrow(
        _hash_words, "doc_id long, tag int, words binary"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("tag"))
    sources = (
        hashed.withColumn("place", row_number)
        .where("place = 1")
        .selectExpr("doc_id AS source_doc_id", "words")
    )

    # Slice a frequently duplicated source only once per distinct span.
    slice_keys = ["source_doc_id", "source_start", "starts"]
    source_spans = (
        candidates.select(*slice_keys).distinct().join(sources, "source_doc_id")
    )
    first_byte = F.col("source_start") * _WORD_DTYPE.itemsize + 1
    num_bytes = (F.col("starts") + search.length - 1) * _WORD_DTYPE.itemsize
    slices = source_spans.select(
        *slice_keys, F.substring("words", first_byte, num_bytes).alias("source_words")
    )
    candidate = F.struct(
        "source_doc_id", "start", "starts", "source_start", "source_words"
    )
    by_document = null_safe_join(candidates, slices, slice_keys, "left").groupBy(
        "doc_id"
    )
    return by_document.agg(F.sort_array(F.collect_list(candidate)).alias("candidates"))


def _exact_match_spans(exact_matches: DataFrame) -> DataFrame:
    """Group consecutive passages that have exact matches in the same earlier document into spans."""
    run_id = F.col("start") - F.row_number().over(
        Window.partitionBy("doc_id", "first_doc_id").orderBy("start")
    )
    runs = exact_matches.where("first_doc_id < doc_id").withColumn("run", run_id)
    return runs.groupBy(
        "doc_id", F.col("first_doc_id").alias("source_doc_id"), "run"
    ).agg(
        F.min("start").alias("start"),
        F.count("*").cast("int").alias("starts"),
        F.min_by("first_start", "start").alias("source_start"),
        F.lit(1.0).alias("similarity"),
    )


def _merge_adjacent_spans(stretches: DataFrame) -> DataFrame:
    """Merge spans that are adjacent in both their document and their source."""
    alignment_keys = ["doc_id", "source_doc_id", F.col("source_start") - F.col("start")]
    run_id = (
        F.col("start")
        + F.col("starts")
        - F.sum("starts").over(Window.partitionBy(*alignment_keys).orderBy("start"))
    )
    runs = stretches.withColumn("run", run_id).groupBy(*alignment_keys, "run")
    min_aggs = (
        F.min(name).alias(name) for name in ("start", "source_start", "similarity")
    )
    return runs.agg(F.sum("starts").cast("int").alias("starts"), *min_aggs).select(
        *_CANDIDATE_SCHEMA.names, "similarity"
    )


def _exclude_exact_matches(
    spans: DataFrame, exact_matches: DataFrame, steps: "_Steps"
) -> DataFrame:
    """Return the spans without the passages that have an exact match in an earlier document."""
    by_span = exact_matches.where("first_doc_id < doc_id").groupBy("doc_id", "stretch")
    duplicates = by_span.agg(F.collect_list("start").alias("copies")).withColumnRenamed(
        "stretch", "start"
    )
    return spans.join(duplicates, ["doc_id", "start"], "left").mapInArrow(
        steps.drop_copies, from_arrow_schema(_SPAN_WORDS_SCHEMA)
    )


def _find_remaining_duplicates(
    spans: DataFrame, steps: "_Steps"
) -> Iterator[DataFrame]:
    """Yield one DataFrame per pass with the unresolved passages that match an earlier passage in ``spans``."""
    spans, span_metrics = stage_measured(spans, size=F.sum(F.length("words")))
    expected_postings = (span_metrics["size"] or 0) // _WORD_DTYPE.itemsize
    fields = ["place", "stretch", "size", "is_open"]
    shingles = find_probed_keys(
        spans, steps.post_shingles, fields, expected_postings, seeks="is_open"
    )
    resized = _recompute_posting_sizes(spans, shingles, steps)

    schema = from_arrow_schema(_SEARCH_SCHEMA)
    unresolved_count = F.count("words")
    spans_with_probes = _with_known_shingles(
        spans, shingles, resized, steps.search
    ).mapInArrow(steps.choose_probes, schema)
    searches, search_metrics = stage_measured(spans_with_probes, open=unresolved_count)
    if not search_metrics["open"]:
        return
    postings = stage(_probed_postings(searches, shingles, resized, steps.search))
    sources, pass_metrics = stage_measured(
        _probed_source_spans(postings, spans, steps.search), last=F.max("turn")
    )
    source_columns = ["source_doc_id", "source_place", "source_start"]
    for pass_index in range((pass_metrics["last"] or 0) + 1):
        unresolved = searches.where("is_open").select(
            "doc_id", "start", "words", "probes"
        )
        probes = unresolved.select("doc_id", "start", F.inline("probes"))
        candidates = _match_probes_to_sources(
            probes, sources.where(F.col("turn") == pass_index)
        )
        # A span's source columns are null, so it sorts before its candidates and a task can stream them.
        rows = union_all(unresolved, candidates).repartition("doc_id", "start")
        rows = rows.sortWithinPartitions(
            "doc_id", "start", *source_columns, "first", "end"
        )
        searches, search_metrics = stage_measured(
            rows.mapInArrow(partial(steps.meet_holders, pass_index), schema),
            open=unresolved_count,
        )
        yield searches.where("words IS NULL")
        if not search_metrics["open"]:
            return


def _match_probes_to_sources(probes: DataFrame, sources: DataFrame) -> DataFrame:
    """Join each probe to its earlier sources. Set sizes are looked up first so that oversized sources are never joined."""
    join_keys = [*_SHINGLE_KEY_FIELDS, "size"]
    sizes = sources.groupBy(*join_keys).agg(F.min("source_doc_id").alias("earliest"))
    sized_probes = (
        null_safe_join(probes, sizes, list(_SHINGLE_KEY_FIELDS))
        .where("size <= largest AND earliest < doc_id")
        .drop("earliest")
    )
    return (
        null_safe_join(sized_probes, sources, join_keys)
        .where("source_doc_id < doc_id")
        .drop(*join_keys, "largest", "holders", "turn")
    )


def _recompute_posting_sizes(
    spans: DataFrame, shingles: DataFrame, steps: "_Steps"
) -> DataFrame:
    """Recompute set sizes below the maximum, using only passages that overlap unresolved ones enough to be a source.

    Otherwise, any repetitive text near a frequently duplicated passage would be compared with the edge of every copy.
    """
    full_size = steps.search.span
    small_postings = _explode_postings(
        shingles.where(F.array_min("postings.size") < full_size)
    ).where(F.col("size") < full_size)
    return stage(
        _with_shingles(spans, small_postings).mapInArrow(
            steps.resize, from_arrow_schema(_POSTING_SCHEMA)
        )
    )


def _explode_postings(shingles: DataFrame) -> DataFrame:
    return shingles.select("*", F.inline("postings")).drop("postings")


def _with_shingles(
    spans: DataFrame, postings: DataFrame, *extra_fields: str
) -> DataFrame:
    # Repartition first: postings arrive grouped by shingle, so map-side aggregation would build mostly one-item lists.
    span_postings = postings.select(
        "doc_id",
        F.col("stretch").alias("start"),
        F.struct(*_KNOWN_SHINGLE_TYPE.names, *extra_fields).alias("known"),
    )
    known_shingles = (
        span_postings.repartition("doc_id", "start")
        .groupBy("doc_id", "start")
        .agg(F.collect_list("known").alias("known"))
    )
    return spans.join(known_shingles, ["doc_id", "start"])


def _with_known_shingles(
    spans: DataFrame, shingles: DataFrame, resized: DataFrame, search: PassageSearch
) -> DataFrame:
    """Join unresolved spans to their ``known`` shingles (those seen in earlier documents), with minimum set sizes."""
    small_by_shingle = resized.where(F.col("size") < search.span).groupBy(
        *_SHINGLE_KEY_FIELDS
    )
    size_stats = small_by_shingle.agg(
        F.min("size").alias("least"),
        F.sum(search.span - F.col("size")).alias("shortfall"),
    )
    is_full_size = (F.size("postings") == F.col("holders")) & (
        F.array_min("postings.size") == search.span
    )
    sized_shingles = union_all(
        shingles.where(is_full_size),
        null_safe_join(
            shingles.where(~is_full_size), size_stats, list(_SHINGLE_KEY_FIELDS), "left"
        ),
    )
    postings = _explode_postings(
        sized_shingles.fillna({"least": search.span, "shortfall": 0})
    ).withColumn("size", F.col("least"))
    return _with_shingles(
        spans.where("is_open"),
        postings.where("is_open = 1 AND first_doc_id < doc_id"),
        "shortfall",
    )


def _probed_postings(
    searches: DataFrame, shingles: DataFrame, resized: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the postings that match a probe's shingle and are within its set size limit."""
    size_limits = (
        searches.select(F.inline("probes"))
        .groupBy(*_SHINGLE_KEY_FIELDS)
        .agg(F.max("largest").alias("largest"))
    )
    full_size_postings = _explode_postings(
        null_safe_join(shingles, size_limits, list(_SHINGLE_KEY_FIELDS))
    ).where(F.col("size") == search.span)
    postings = union_all(
        full_size_postings,
        null_safe_join(resized, size_limits, list(_SHINGLE_KEY_FIELDS)),
    ).where("size <= largest")
    return postings.select(*_SHINGLE_KEY_FIELDS, "size", "doc_id", "stretch", "place")


def _probed_source_spans(
    postings: DataFrame, spans: DataFrame, search: PassageSearch
) -> DataFrame:
    """Return the source span of each probed posting, with its words and its pass index (``turn``)."""
    join_keys = [*_SHINGLE_KEY_FIELDS, "size"]
    # Sources are assigned to passes in id order. Ranking them would shuffle all postings of a shingle into one task,
    # so each pass ends at the minimum id of a sample instead, with progressively sparser samples.
    strides = [
        _PASS_GROWTH**power
        for power in range(1, int(math.log(2**62, _PASS_GROWTH)) + 1)
    ]
    samples = {
        stride: F.when(F.xxhash64("doc_id") % stride == 0, F.col("doc_id"))
        for stride in strides
    }
    pass_bounds = F.array(
        *(
            F.when(F.count("*") > stride, F.min(sample))
            for stride, sample in samples.items()
        )
    )
    rows = null_safe_join(
        postings,
        postings.groupBy(*join_keys).agg(F.array_compact(pass_bounds).alias("ends")),
        join_keys,
    )
    rows = rows.join(
        spans.selectExpr("doc_id", "start AS stretch", "words"), ["doc_id", "stretch"]
    )
    start = F.greatest("stretch", F.col("place") - search.span + 1)
    first_byte = (start - F.col("stretch")) * _WORD_DTYPE.itemsize + 1
    num_bytes = (F.col("place") - start + search.length) * _WORD_DTYPE.itemsize
    return rows.select(
        *join_keys,
        F.col("doc_id").alias("source_doc_id"),
        F.col("place").alias("source_place"),
        start.alias("source_start"),
        F.substring("words", first_byte, num_bytes).alias("source_words"),
        F.expr("size(filter(ends, last_id -> last_id < doc_id)) AS turn"),
    )


@dataclass(frozen=True)
class _Steps:
    """Arrow batch transformations that run on the executors."""

    search: PassageSearch

    def post_windows(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[dict[str, np.ndarray]]:
        multipliers = mix64(
            np.arange(1, self.search.hashes + 1, dtype=np.uint64)
        ) | np.uint64(1)
        for batch in split_batches(batches):
            words = split_lowercase_words(batch["text"])
            doc_ids = batch["doc_id"].to_numpy()
            shingles, offsets = ngram_hashes(
                words.hashes(), words.offsets, self.search.width
            )
            columns = defaultdict(list)
            for hash_index, multiplier in enumerate(multipliers):
                hashes = shingles * multiplier
                windows = compact_windows(hashes, offsets, self.search.span)
                first, end = windows.starts(self.search.span)
                # Emit the first and last occurrence of a repeated centre, since either may align with the source.
                repeated = np.flatnonzero(windows.last_centre > windows.centre)
                for centres, selection in (
                    (windows.centre, slice(None)),
                    (windows.last_centre, repeated),
                ):
                    centre = centres[selection]
                    text_index = windows.text[selection]
                    columns["key"].append(mix64(hashes[centre]))
                    columns["doc_id"].append(doc_ids[text_index])
                    columns["centre"].append(centre - offsets[text_index])
                    columns["behind"].append(centre - first[selection])
                    columns["starts"].append((end - first)[selection])
                    columns["hash"].append(np.full(len(centre), hash_index))
            doc_order = np.argsort(np.concatenate(columns["doc_id"]), kind="stable")
            yield {
                name: np.concatenate(parts)[doc_order]
                for name, parts in columns.items()
            }

    def join_intervals(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (row for batch in batches for row in self._batch_candidates(batch)),
            _CANDIDATE_SCHEMA,
        )

    def verify(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                row
                for chunk in _iter_chunks(_iter_rows(batches))
                for row in self._lot_verdicts(chunk)
            ),
            _VERIFICATION_SCHEMA,
        )

    def post_passages(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[dict[str, np.ndarray]]:
        for batch in split_batches(batches, "words"):
            yield _ngram_postings(batch, self.search.length, "start")[0]

    def post_shingles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[dict[str, np.ndarray]]:
        for batch in split_batches(batches, "words"):
            postings, offsets = _ngram_postings(batch, self.search.width, "place")
            yield postings | {
                "size": min_set_sizes(postings["key"], offsets, self.search.span)
            }

    def drop_copies(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return map(self._originals, split_batches(batches, "words"))

    def resize(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "words"):
            shingles, offsets = _hash_batch_ngrams(batch, self.search.width)
            known, rows, positions = _flatten_known_shingles(batch, offsets)
            is_shared = np.zeros(len(shingles), bool)
            is_shared[positions] = True
            is_source = (
                shared_token_fractions(shingles, is_shared, self.search.span)
                >= self.search.threshold
            )
            known["size"] = min_set_sizes(
                shingles, offsets, self.search.span, is_source
            )[positions]
            spans = batch.select(["doc_id", "start", "is_open"]).take(rows)
            yield pa.record_batch(
                [*spans.columns, *known.values()], names=_POSTING_SCHEMA.names
            ).cast(_POSTING_SCHEMA)

    def choose_probes(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        return rows_to_batches(
            (
                row
                for batch in split_batches(batches, "words")
                for row in self._searches(batch)
            ),
            _SEARCH_SCHEMA,
        )

    def meet_holders(
        self, pass_index: int, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        by_span = groupby(_iter_rows(batches, 512), itemgetter("doc_id", "start"))
        return rows_to_batches(
            (
                row
                for _, rows in by_span
                for row in self._meetings(pass_index, next(rows), rows)
            ),
            _SEARCH_SCHEMA,
        )

    def _batch_candidates(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        for doc_id, source_id, shift, start, end in self._candidates(batch):
            for chunk_start in range(start, end, _STARTS_PER_CANDIDATE):
                yield doc_id, source_id, chunk_start, min(
                    end - chunk_start, _STARTS_PER_CANDIDATE
                ), chunk_start + shift

    def _candidates(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield the document id, source id, word shift to the source and range of passage starts per candidate span."""
        collisions = batch["collisions"]
        doc_ids = batch["doc_id"].to_pylist()
        rows = np.arange(len(batch)).repeat(collisions.value_lengths().to_numpy())
        source_ids, shifts, starts, counts, _ = (
            field.to_numpy() for field in collisions.flatten().flatten()
        )
        order = np.lexsort((shifts, source_ids, rows))
        source_ids, shifts, intervals = (
            source_ids[order],
            shifts[order],
            np.column_stack([starts, starts + counts])[order],
        )

        pair_ids = offsets_to_parent_indices(run_offsets(rows, source_ids))
        alignment_offsets = run_offsets(rows, source_ids, shifts)
        spans_by_pair = _covered_intervals_by_group(
            pair_ids, intervals, self.search.collisions
        )
        is_candidate = np.isin(pair_ids, list(spans_by_pair)) & (
            source_ids != batch["doc_id"].to_numpy()[rows]
        )
        for alignment, spans in _covered_intervals_by_group(
            offsets_to_parent_indices(alignment_offsets)[is_candidate],
            intervals[is_candidate],
        ).items():
            row, pair_id, source_id, shift = (
                column.item(alignment_offsets[alignment])
                for column in (rows, pair_ids, source_ids, shifts)
            )
            for start, end in intersect_intervals(spans, spans_by_pair[pair_id]):
                yield doc_ids[row], source_id, shift, max(start, -shift), end

        for row, spans in _covered_intervals_by_group(
            rows, intervals, self.search.collisions
        ).items():
            for start, end in spans:
                yield doc_ids[row], doc_ids[row], 0, start, end

    def _lot_verdicts(self, documents: list[dict]) -> Iterator[tuple]:
        texts = [_reconstruct_words(**document) for document in documents]
        pairs = (
            (
                self._stretch(
                    words, candidate["start"], candidate["start"] + candidate["starts"]
                ),
                candidate["source_words"] or b"",
            )
            for document, words in zip(documents, texts)
            for candidate in document["candidates"]
            if candidate["source_doc_id"] != document["doc_id"]
        )
        pair_similarities = chain.from_iterable(
            map(self._similarities, _iter_chunks(pairs))
        )
        for document, words in zip(documents, texts):
            yield from self._verdicts(words, pair_similarities, **document)

    def _verdicts(
        self,
        words: bytes,
        pair_similarities: Iterator,
        doc_id: int,
        candidates: list[dict],
    ) -> Iterator[tuple]:
        """Assign each passage to its first matching candidate. Candidates from the document itself come last."""
        scores = np.zeros(self._starts(words))
        for source_id, start, num_passages, source_start, _ in (
            candidate.values() for candidate in candidates
        ):
            span_scores = scores[start : start + num_passages]
            if source_id == doc_id:
                # Skip passages with the same shingle set as their source, since they cannot be a better match than it.
                for first, end in _find_runs(span_scores < 1, span_scores == 0):
                    span_fields = (
                        doc_id,
                        source_id,
                        start + first,
                        end - first,
                        start + first,
                    )
                    yield *span_fields, None, self._stretch(
                        words, start + first, start + end
                    ), not span_scores[first]
                continue
            similarities = next(pair_similarities)
            for first, end in _find_runs(
                (span_scores[: len(similarities)] == 0)
                & (similarities >= self.search.threshold)
            ):
                span_scores[first:end] = similarities[first:end]
                span_fields = (
                    doc_id,
                    source_id,
                    start + first,
                    end - first,
                    source_start + first,
                )
                yield *span_fields, similarities[first:end].min(), None, False

    def _similarities(self, pairs: list[tuple[bytes, bytes]]) -> list[np.ndarray]:
        """For each pair of spans, compute the Jaccard similarities of passages that start at the same offset."""
        pairs = [
            (words[: len(source_words)], source_words[: len(words)])
            for words, source_words in pairs
        ]
        similarities = [np.ones(self._starts(words)) for words, _ in pairs]
        unequal_indices = [
            i
            for i, (words, source_words) in enumerate(pairs)
            if words != source_words and self._starts(words)
        ]
        if unequal_indices:
            shingles, source_shingles = (
                self._shingles(b"".join(pairs[i][side] for i in unequal_indices))
                for side in (0, 1)
            )
            flat_similarities = sliding_jaccard(
                shingles, source_shingles, self.search.span
            )
            for i, offset in zip(
                unequal_indices,
                counts_to_offsets(
                    [len(pairs[i][0]) // _WORD_DTYPE.itemsize for i in unequal_indices]
                ),
            ):
                similarities[i] = flat_similarities[
                    offset : offset + len(similarities[i])
                ]
        return similarities

    def _originals(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        span_words = batch["words"].to_pylist()
        starts = batch["start"].to_numpy()
        duplicates = batch["copies"]
        offsets = counts_to_offsets([self._starts(words) for words in span_words])
        keep_mask = np.ones(offsets[-1], bool)
        parent_indices = offsets_to_parent_indices(offsets)
        shifts = (offsets[:-1] - starts).repeat(
            duplicates.value_lengths().fill_null(0).to_numpy()
        )
        keep_mask[duplicates.flatten().to_numpy() + shifts] = False

        bounds = run_offsets(keep_mask, parent_indices)
        runs = np.column_stack([bounds[:-1], bounds[1:]])[keep_mask[bounds[:-1]]]
        rows = parent_indices[runs[:, 0]]
        runs -= offsets[rows, None]
        words = [
            self._stretch(span_words[row], *run)
            for row, run in zip(rows.tolist(), runs.tolist())
        ]
        doc_ids, is_unresolved = batch.select(["doc_id", "is_open"]).take(rows).columns
        return pa.record_batch(
            [doc_ids, starts[rows] + runs[:, 0], words, is_unresolved],
            schema=_SPAN_WORDS_SCHEMA,
        )

    def _searches(self, batch: pa.RecordBatch) -> Iterator[tuple]:
        """Yield unresolved spans with their probes, skipping spans that cannot match any source."""
        window_size = self.search.span
        threshold = self.search.threshold
        shingles, offsets = _hash_batch_ngrams(batch, self.search.width)
        known, _, known_positions = _flatten_known_shingles(batch, offsets)
        fields = [*_SHINGLE_KEY_FIELDS, "holders", "size", "shortfall"]
        starts = batch["start"].to_numpy()
        metadata = np.zeros((len(fields), len(shingles)), np.int64)
        metadata[:, known_positions] = [known[name] for name in fields]

        candidate_starts, is_edge = filter_candidate_passages(
            shingles, offsets, metadata[fields.index("size")], window_size, threshold
        )
        bounds = candidate_starts.searchsorted(offsets)
        for row in np.flatnonzero(np.diff(bounds)).tolist():
            shingle_slice = slice(offsets[row], offsets[row + 1])
            candidate_slice = slice(bounds[row], bounds[row + 1])
            first_doc_ids, first_positions, frequencies = metadata[:3, shingle_slice]
            passages = (
                candidate_starts[candidate_slice] - offsets[row],
                is_edge[candidate_slice],
            )
            prefix = prefix_tokens(
                shingles[shingle_slice],
                metadata[len(_SHINGLE_KEY_FIELDS) :, shingle_slice],
                *passages,
                window_size,
                threshold,
                _PASS_GROWTH,
            )
            probes = [
                (first_doc_ids[i], first_positions[i], *probe_bounds, frequencies[i])
                for i, *probe_bounds in prefix
            ]
            yield from self._search(
                batch["doc_id"][row].as_py(),
                starts[row],
                batch["words"][row].as_py(),
                probes,
            )

    def _search(
        self, doc_id: int, start: int, words: bytes, probes: list
    ) -> Iterator[tuple]:
        if probes:
            yield doc_id, doc_id, start, self._starts(
                words
            ), start, None, words, True, probes

    def _meetings(
        self, pass_index: int, span: dict, candidates: Iterable[dict]
    ) -> Iterator[tuple]:
        """Assign each passage of an unresolved span to its first matching candidate, or defer it to the next pass."""
        doc_id, start, words, probes = itemgetter("doc_id", "start", "words", "probes")(
            span
        )
        window_size = self.search.span
        shingles = self._shingles(words)
        scores = np.zeros(self._starts(words))
        source_ids, shifts = np.zeros((2, len(scores)), np.int64)
        for candidate in self._hopeful(shingles, scores, candidates):
            unresolved = candidate["first"] + np.flatnonzero(
                scores[candidate["first"] : candidate["end"]] == 0
            )
            if not len(unresolved):
                continue
            first, end = unresolved[0], unresolved[-1] + 1
            query_shingles = shingles[first : end + window_size - 1]
            source_shingles = self._shingles(candidate["source_words"])
            positions, source_positions, similarities = lined_up_matches(
                query_shingles, source_shingles, window_size, self.search.threshold
            )
            is_new = scores[first + positions] == 0
            positions = first + positions[is_new]
            scores[positions], source_ids[positions] = (
                similarities[is_new],
                candidate["source_doc_id"],
            )
            shifts[positions] = (
                candidate["source_start"] + source_positions[is_new] - positions
            )

        for first, end in _find_runs(scores > 0, source_ids, shifts):
            span_fields = (
                doc_id,
                source_ids[first],
                start + first,
                end - first,
                first + shifts[first],
            )
            yield *span_fields, scores[first:end].min(), None, False, None
        # Drop exhausted probes: a shingle at or below this frequency has no sources left for later passes.
        probes = [
            probe
            for probe in probes
            if probe["holders"] > _PASS_GROWTH ** (pass_index + 1)
        ]
        for first, end in _find_runs(scores == 0) if probes else ():
            remaining_probes = _probes_in_range(probes, first, end)
            yield from self._search(
                doc_id,
                start + first,
                self._stretch(words, first, end),
                remaining_probes,
            )

    def _hopeful(
        self, shingles: np.ndarray, scores: np.ndarray, candidates: Iterable[dict]
    ) -> Iterator[dict]:
        """Yield, in order, the candidates that share enough shingles to match. Stop once all passages are matched."""
        for chunk in _iter_chunks(candidates):
            if scores.all():
                return
            start_ranges = np.array(
                [(candidate["first"], candidate["end"]) for candidate in chunk]
            )
            source_shingles, offsets = _hash_span_ngrams(
                [candidate["source_words"] for candidate in chunk], self.search.width
            )
            for i in filter_candidate_texts(
                shingles,
                start_ranges,
                source_shingles,
                offsets,
                self.search.span,
                self.search.threshold,
            ):
                yield chunk[i]

    def _starts(self, words: bytes) -> int:
        return max(len(words) // _WORD_DTYPE.itemsize - self.search.length + 1, 0)

    def _stretch(self, words: bytes, first: int, end: int) -> bytes:
        """Return the words of the passages that start in ``[first, end)``."""
        return words[
            first
            * _WORD_DTYPE.itemsize : (end + self.search.length - 1)
            * _WORD_DTYPE.itemsize
        ]

    def _shingles(self, words: bytes) -> np.ndarray:
        return sliding_hashes(
            mix64(np.frombuffer(words, _WORD_DTYPE).astype(np.uint64)),
            self.search.width,
        )


def _iter_rows(
    batches: Iterable[pa.RecordBatch], chunk_size: int = 64
) -> Iterator[dict]:
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            yield from _to_python_list(
                batch[offset : offset + chunk_size].to_struct_array()
            )


def _to_python_list(column: pa.Array) -> list:
    """Convert an array like ``to_pylist``, but without the cost of creating an Arrow scalar per value."""
    if column.null_count:
        non_null_values = iter(_to_python_list(column.drop_null()))
        return [
            next(non_null_values) if is_valid else None
            for is_valid in _to_python_list(column.is_valid())
        ]
    if pa.types.is_struct(column.type):
        names = column.type.names
        return [
            dict(zip(names, row))
            for row in zip(*map(_to_python_list, column.flatten()))
        ]
    if pa.types.is_list(column.type):
        items = iter(_to_python_list(column.flatten()))
        return [
            list(islice(items, count))
            for count in _to_python_list(column.value_lengths())
        ]
    return column.to_numpy(zero_copy_only=False).tolist()


def _iter_chunks(items: Iterable, chunk_size: int = 64) -> Iterator[list]:
    """Yield items in chunks. Spans are short, so batching them amortizes NumPy's per-call overhead."""
    iterator = iter(items)
    while chunk := list(islice(iterator, chunk_size)):
        yield chunk


def _find_runs(mask: np.ndarray, *columns: np.ndarray) -> list[tuple[int, int]]:
    """Return the half-open intervals where ``mask`` is true and every column is constant."""
    changes = mask[1:] != mask[:-1]
    for column in columns:
        changes |= column[1:] != column[:-1]
    bounds = [
        0,
        *(position + 1 for position in changes.nonzero()[0].tolist()),
        len(mask),
    ]
    return [
        (first, end) for first, end in pairwise(bounds) if first < end and mask[first]
    ]


def _covered_intervals_by_group(
    groups: np.ndarray, intervals: np.ndarray, min_coverage: int = 1
) -> dict[int, list[tuple[int, int]]]:
    """Return each group's spans covered by at least ``min_coverage`` of its intervals, omitting groups with none."""
    spans_by_group = defaultdict(list)
    for start, end in covered_intervals(
        intervals + groups[:, None] * _GROUP_STRIDE, min_coverage
    ):
        spans_by_group[start // _GROUP_STRIDE].append(
            (start % _GROUP_STRIDE, end % _GROUP_STRIDE)
        )
    return spans_by_group


def _reconstruct_words(doc_id: int, candidates: Iterable[dict]) -> bytes:
    """Rebuild the words covered by a document's self-referencing candidates, which cover all its other candidates."""
    words = bytearray()
    for candidate in candidates:
        if candidate["source_doc_id"] == doc_id and (
            span_words := candidate["source_words"]
        ):
            offset = candidate["start"] * _WORD_DTYPE.itemsize
            words.extend(bytes(max(offset - len(words), 0)))
            words[offset : offset + len(span_words)] = span_words
    return bytes(words)


def _flatten_known_shingles(
    batch: pa.RecordBatch, offsets: np.ndarray
) -> tuple[dict, np.ndarray, np.ndarray]:
    """Flatten the ``known`` shingles into field arrays, row indices and positions among all shingles in the batch."""
    structs = batch["known"].flatten()
    known = {
        field.name: values.to_numpy()
        for field, values in zip(structs.type, structs.flatten())
    }
    rows = np.arange(len(batch)).repeat(batch["known"].value_lengths().to_numpy())
    return (
        known,
        rows,
        known["place"] + (offsets[:-1] - batch["start"].to_numpy())[rows],
    )


def _probes_in_range(probes: list[dict], first: int, end: int) -> list[dict]:
    """Return the probes for passages that start in ``[first, end)``, clipped to that range and relative to ``first``."""
    overlapping = (
        probe for probe in probes if probe["first"] < end and first < probe["end"]
    )
    return [
        probe
        | {
            "first": max(probe["first"] - first, 0),
            "end": min(probe["end"], end) - first,
        }
        for probe in overlapping
    ]


def _hash_batch_ngrams(
    batch: pa.RecordBatch, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of every ``width``-word n-gram in the batch, and the offsets of each span's hashes."""
    return _hash_span_ngrams(batch["words"].to_pylist(), width)


def _hash_span_ngrams(
    stretches: list[bytes], width: int
) -> tuple[np.ndarray, np.ndarray]:
    offsets = counts_to_offsets(
        [len(words) // _WORD_DTYPE.itemsize for words in stretches]
    )
    return ngram_hashes(
        mix64(np.frombuffer(b"".join(stretches), _WORD_DTYPE).astype(np.uint64)),
        offsets,
        width,
    )


def _ngram_postings(
    batch: pa.RecordBatch, width: int, position_field: str
) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Return a posting for every ``width``-word n-gram in the batch, and the offsets of each span's postings."""
    keys, offsets = _hash_batch_ngrams(batch, width)
    counts = np.diff(offsets)
    starts = batch["start"].to_numpy()
    postings = {
        name: batch[name].to_numpy(zero_copy_only=False).repeat(counts)
        for name in ("doc_id", "is_open")
    }
    return (
        postings
        | {
            "key": keys,
            position_field: concat_ranges(starts, counts),
            "stretch": starts.repeat(counts),
        },
        offsets,
    )


def _hash_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = split_lowercase_words(batch["text"])
        hashes = to_binary_array(words.hashes().astype(_WORD_DTYPE), words.offsets)
        yield batch.drop_columns("text").append_column("words", hashes)


def _remove_spans(texts: pa.Array, stretches: pa.Array) -> pa.Array:
    """Remove the given word spans from each text, returning null where there is nothing to remove."""

    def remove_intervals(text: str, intervals: list[tuple[int, int]]) -> str:
        starts = [word.start() for word in re.finditer(WORD_PATTERN, text)] + [
            len(text)
        ]
        bounds = [
            0,
            *(
                starts[min(word_index, len(starts) - 1)]
                for interval in covered_intervals(intervals)
                for word_index in interval
            ),
            None,
        ]
        return "".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2]))

    pairs = zip(texts, stretches.to_pylist())
    return pa.array(
        [
            remove_intervals(text.as_py(), spans) if spans and text.is_valid else None
            for text, spans in pairs
        ],
        pa.string(),
    )
