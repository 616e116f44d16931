"""Exact self-join of documents on the Jaccard similarity of their word shingles.

Links between similar documents come from the metric-space join in ``regions``, which uses pivots, Voronoi regions,
triangle-inequality windows and recursion. It cannot start with the whole corpus as one region, because unrelated
texts are all at distance 1 from each other and no pivot separates them. Prefix filtering on the shingles provides
the initial regions instead.

Each shingle that occurs at least twice maps to a pivot: the first document that contains it. A set is assigned to
the pivot regions of its prefix, the rarest fifth of its shingles (for a threshold of 0.8). Linked sets share a prefix
shingle, so they always share a region, and a set whose prefix shingles are all unique has no links and is pruned.
Boilerplate shingles are frequent, so they generate no candidates. Identical sets are deduplicated into one node.
"""

from collections.abc import Iterable, Iterator
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from milepost.llm.arrays import (
    to_binary_array,
    counts_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
    split_batches,
)
from milepost.llm.postings import find_shared_postings
from milepost.llm.regions import RegionJoin
from milepost.llm.tasks import ensure_package_shipped, materialize_result
from milepost.llm.words import split_lowercase_words, ngram_hashes
from milepost.operators.components import find_connected_components
from milepost.operators.joins import lookup_join
from milepost.sources.warehouse import ensure_min_partitions
from milepost.sources.workspace import stage, stage_measured

MAX_SETS_PER_TASK = 1024

# The tag is a hash of the text, which distinguishes different texts with the same id.
_ROW_KEY = ["doc_id", "tag"]


def cluster_by_jaccard(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    count_links: bool = False,
    task_load: int = MAX_SETS_PER_TASK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Each document is represented by the set of ``width``-word shingles in its full text, with A to Z lowercased; a
    shorter text forms a single shingle. Two documents are linked if their similarity is at least ``threshold``,
    compared using integer arithmetic. Shingles are identified by 64-bit hashes. ``task_load`` only affects how the
    work is partitioned.

    ``count_links`` adds each document's exact ``n_links``. This requires comparing pairs already known to be
    connected, so the cost becomes quadratic in the size of a near-duplicate cluster.

    A null or blank text has an empty set and no links. A row with a null id has no links and a null
    ``component_id``. Rows with the same id are treated as separate documents, so duplicate rows link to each other.
    Empty input produces no rows, and other columns are ignored.
    """
    clusters = _cluster_documents(
        documents, width, RegionJoin(_to_fraction(threshold), task_load, count_links)
    )
    count_columns = ["n_links"] if count_links else []
    return clusters.select(
        "doc_id",
        "n_shingles",
        F.col("leader.doc_id").alias("component_id"),
        *count_columns,
    )


def drop_near_duplicates(
    documents: DataFrame, threshold: float = 0.8, width: int = 5
) -> DataFrame:
    """Keep the row with the smallest id in each :func:`cluster_by_jaccard` cluster, preserving all columns.

    All rows with a null id are kept. Among rows with the same id and text, the one with the smallest hash is kept.
    """
    clusters = _cluster_documents(
        documents,
        width,
        RegionJoin(_to_fraction(threshold), MAX_SETS_PER_TASK, count_links=False),
    )
    representatives = clusters.filter(
        "leader.doc_id = doc_id AND leader.tag = tag"
    ).select(*_ROW_KEY)
    rows = documents.filter("doc_id IS NOT NULL").selectExpr(
        "doc_id", "hash(text) AS tag", "struct(*) AS row"
    )
    row_number = F.row_number().over(
        Window.partitionBy(*_ROW_KEY).orderBy(F.xxhash64(F.col("row").cast("string")))
    )
    deduplicated = (
        rows.withColumn("place", row_number)
        .filter("place = 1")
        .join(representatives.distinct(), _ROW_KEY, "left_semi")
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted, distinct shingle hashes of each text as a flat array with offsets."""
    words = split_lowercase_words(texts)
    lengths = np.diff(words.offsets)
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    hashes, offsets = ngram_hashes(padded, counts_to_offsets(lengths + padding), width)
    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    run_starts = run_offsets(hashes, offsets_to_parent_indices(offsets))[:-1]
    return hashes[run_starts], run_starts.searchsorted(offsets)


def _to_fraction(threshold: float) -> Fraction:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    return Fraction(threshold).limit_denominator(10_000)


def _cluster_documents(documents: DataFrame, width: int, join: RegionJoin) -> DataFrame:
    if width < 1:
        raise ValueError("A shingle has at least one word")
    texts = ensure_min_partitions(
        ensure_package_shipped(documents).selectExpr(
            "bigint(doc_id) AS doc_id", "hash(text) AS tag", "text"
        )
    )
    return materialize_result(
        documents.sparkSession, partial(_compute_clusters, texts, width, join)
    )


def _compute_clusters(texts: DataFrame, width: int, join: RegionJoin) -> DataFrame:
    summaries = texts.mapInArrow(
        partial(_summarize_shingle_sets, width),
        "doc_id long, tag int, n_shingles long, digest binary",
    )
    sets, metrics = stage_measured(summaries, shingles=F.sum("n_shingles"))
    by_digest = sets.filter("digest IS NOT NULL").groupBy("digest", "n_shingles")
    nodes = stage(
        by_digest.agg(
            F.min(F.struct(*_ROW_KEY)).alias("node"), F.count("*").alias("copies")
        )
    )

    texts_with_id = texts.filter("doc_id IS NOT NULL")
    shared_postings = find_shared_postings(
        texts_with_id,
        partial(_emit_shingle_postings, width),
        ["tag"],
        metrics["shingles"] or 0,
    )
    links = stage(
        join.links(
            _with_shingles(
                stage(_assign_initial_regions(shared_postings, nodes, join.threshold)),
                texts_with_id,
                width,
            )
        )
    )

    link_counts = links.groupBy("node").agg(F.sum("partners").alias("partners"))
    clustered_nodes = nodes.join(
        find_connected_components(links.select("node", "link")).join(
            link_counts, "node"
        ),
        "node",
        "left",
    )
    return lookup_join(
        sets, clustered_nodes.drop("n_shingles"), "digest", "left"
    ).selectExpr(
        *_ROW_KEY,
        "n_shingles",
        "coalesce(group_id, node, struct(doc_id, tag)) AS leader",
        "coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links",
    )


def _assign_initial_regions(
    shared_postings: DataFrame, nodes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the sorted ``regions`` of each node that passes prefix and positional filtering.

    Shingles are globally ordered by log-scale frequency tier, then by pivot. The entire overlap of a linked pair
    lies at or after its first shared shingle. That overlap is at least ``threshold`` times the size of either set,
    and the bound is tighter when the region contains no smaller set.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    grouped_postings = shared_postings.groupBy(
        *_ROW_KEY,
        F.floor(F.log2("holders")).alias("tier"),
        F.col("first_doc_id").alias("region"),
    )
    shingle_counts = grouped_postings.count().join(
        nodes.select("node.*", "n_shingles", "copies"), _ROW_KEY
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy(*_ROW_KEY).orderBy(F.desc("tier"), F.desc("region"))
    )
    prefixes = shingle_counts.withColumn("left", suffix_size).filter(
        f"{denominator} * left >= {numerator} * n_shingles"
    )
    assignments = stage(
        prefixes.groupBy(*_ROW_KEY, "n_shingles", "copies", "region").agg(
            F.max("left").alias("left")
        )
    )

    region_stats = assignments.groupBy("region").agg(
        F.count("*").alias("members"), F.min("n_shingles").alias("smallest")
    )
    candidates = lookup_join(assignments, region_stats.filter("members > 1"), "region")
    by_node = candidates.filter(
        f"{denominator + numerator} * left >= {numerator} * (n_shingles + smallest)"
    ).groupBy(*_ROW_KEY, "copies")
    return by_node.agg(F.sort_array(F.collect_list("region")).alias("regions"))


def _with_shingles(candidates: DataFrame, texts: DataFrame, width: int) -> DataFrame:
    """Attach shingles to the candidates and explode them to one row per node and region.

    ``marks`` lists the node's earlier regions, so that pairs already compared there can be skipped.
    """
    rows = texts.dropDuplicates(_ROW_KEY).join(candidates, _ROW_KEY)
    schema = "doc_id long, tag int, copies long, regions array<long>, shingles binary"
    members = rows.mapInArrow(
        partial(_replace_text_with_shingles, width), schema
    ).select("*", F.posexplode("regions"))
    return members.selectExpr(
        "col AS region",
        "struct(doc_id, tag) AS node",
        "copies",
        "slice(regions, 1, pos) AS marks",
        "shingles",
    )


def _compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> list[bytes]:
    return [
        xxh3_128_digest(hashes[start:end]) for start, end in pairwise(offsets.tolist())
    ]


def _summarize_shingle_sets(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the size and digest of each set. Rows that cannot link (empty set or null id) get a null digest."""
    for batch in split_batches(batches):
        hashes, offsets = shingle_sets(batch["text"], width)
        sizes = np.diff(offsets)
        is_excluded = (sizes == 0) | batch["doc_id"].is_null().to_numpy(
            zero_copy_only=False
        )
        digests = pa.array(
            _compute_set_digests(hashes, offsets), pa.binary(), is_excluded
        )
        yield batch.select(_ROW_KEY).append_column(
            "n_shingles", pa.array(sizes)
        ).append_column("digest", digests)


def _emit_shingle_postings(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[dict[str, np.ndarray]]:
    for batch in split_batches(batches):
        hashes, offsets = shingle_sets(batch["text"], width)
        ids, tags, digests = (
            batch["doc_id"].to_numpy(),
            batch["tag"].to_numpy(),
            _compute_set_digests(hashes, offsets),
        )
        # Deduplicate identical sets: only the row with the smallest key can be their node.
        min_row_by_digest = {
            digests[row]: row for row in np.lexsort((tags, ids))[::-1].tolist()
        }
        should_emit = np.isin(np.arange(len(batch)), list(min_row_by_digest.values()))
        sizes = np.diff(offsets)
        keys = hashes[should_emit.repeat(sizes)]
        yield {
            "key": keys,
            "doc_id": ids.repeat(sizes * should_emit),
            "tag": tags.repeat(sizes * should_emit),
        }


def _replace_text_with_shingles(
    width: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        yield batch.drop_columns("text").append_column(
            "shingles", to_binary_array(*shingle_sets(batch["text"], width))
        )
