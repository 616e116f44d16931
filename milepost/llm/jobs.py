"""Jobs that run each operator with its production settings on a full table from a source directory."""

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm.capture_index import CaptureIndex
from milepost.llm.impacts import top_k_inner_products
from milepost.llm.jaccard import cluster_by_jaccard
from milepost.llm.mixing import Mixture, plan_mix
from milepost.llm.neighbours import nearest_neighbours
from milepost.llm.packing import pack_documents
from milepost.llm.passages import find_duplicate_passages
from milepost.llm.pii import Detector, train_detector
from milepost.llm.pii_examples import generate_synthetic_examples
from milepost.llm.quality import QualityModel, train_quality_model
from milepost.llm.sharding import assign_shards
from milepost.llm.tokens import Vocabulary
from milepost.llm.warc import read_records, write_archives
from milepost.sources.warehouse import source_path, ensure_min_partitions
from milepost.sources.workspace import output_folder

SHARDS = 16
NEIGHBOURS = 20
SEQUENCE_TOKENS = 2048
CRAWL_TIME = datetime(2025, 7, 1)
MIXTURE = Mixture(weights=(5, 2, 1), volume=1.5, max_epochs=2)

# Hold out a third of the documents from training so that accuracy can be evaluated on them.
_IS_HELD_OUT = "coalesce(crc32(string(doc_id)) % 3 = 1, false)"
_IS_QUERY = "vec_id % 20 = 0"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, name))


def load_word_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the lowercase end-of-word BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return Vocabulary.from_file(
        Path(folder, "word_bpe_49k.json"), end_id=1, by_word=True
    )


def build_quality_model(documents: DataFrame, source_dir: str) -> QualityModel:
    """Train the quality classifier on the ``labels`` table in ``source_dir``, excluding the held-out set."""
    labels = read_table(documents.sparkSession, source_dir, "labels")
    return train_quality_model(documents, labels.filter(f"NOT {_IS_HELD_OUT}"))


def build_pii_detector(documents: DataFrame) -> Detector:
    """Train a detector on synthetic PII injected into the documents' text, since no table provides PII labels."""
    return train_detector(generate_synthetic_examples(documents))


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign documents to shards balanced by byte size, co-locating identical texts. Null text is treated as empty."""
    texts = read_table(spark, source_dir, "documents").selectExpr(
        "doc_id", "binary(coalesce(text, '')) AS text"
    )
    items = texts.selectExpr(
        "doc_id",
        "octet_length(text) + 1L AS size",
        "crc32(text) AS text_crc32",
        "unhex(sha2(text, 256)) AS `group`",
    )
    return assign_shards(items, SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def approximate_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find approximate nearest neighbours among all embeddings, using every twentieth embedding as a query."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return nearest_neighbours(embeddings, embeddings.filter(_IS_QUERY), NEIGHBOURS)


def exact_top_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the exact top-k inner products for every twentieth embedding, quantising components in steps of 1/64."""
    embeddings = read_table(spark, source_dir, "embeddings")
    return top_k_inner_products(
        embeddings, embeddings.filter(_IS_QUERY), NEIGHBOURS, scale=64
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the PII spans in each document. The counts and the digest cover only matches from the strict rules."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    detections = ensure_min_partitions(documents).select(
        "doc_id", build_pii_detector(documents).spans("text").alias("found")
    )

    def format_spans(column: str) -> Column:
        return F.expr(
            f"array_join(transform({column}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
        )

    counts = (
        F.expr(
            f"bigint(size(filter(certain, span -> span.kind = '{kind}'))) AS n_{kind}"
        )
        for kind in ("email", "ip", "card", "phone")
    )
    return detections.withColumn(
        "certain", F.expr("filter(found, span -> span.probability IS NULL)")
    ).select(
        "doc_id",
        *counts,
        F.sha2(format_spans("certain"), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def archived_pages(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    captured_at: datetime = CRAWL_TIME,
) -> DataFrame:
    """Write the pages to WARC archives and index them, then look up every URL and return the record metadata."""
    pages = read_table(spark, source_dir, "pages")
    folder = output_folder(spark, output_dir)
    index = CaptureIndex.build(
        write_archives(pages, f"{folder}/archives", captured_at),
        f"{folder}/capture_index",
    )
    return read_records(index.lookup(pages)).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "sha1(payload) AS payload_digest",
        "record_type",
        "refers_to",
    )


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document for quality and flag those held out from training."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    score = build_quality_model(documents, source_dir).score("text")
    scored = ensure_min_partitions(documents).select(
        "doc_id", F.expr(_IS_HELD_OUT).alias("held_out"), score.alias("score")
    )
    return scored.selectExpr("*", "int(score >= 0.5) AS predicted")


def near_duplicate_classes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, source_dir, "documents"))


def duplicate_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """List passages of at least 50 words that are exact or near duplicates of text in an earlier document."""
    return find_duplicate_passages(read_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    plan = plan_mix(read_table(spark, source_dir, "documents"), MIXTURE)
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def packed_sequences(
    spark: SparkSession, source_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack the documents into training sequences, and list each chunk with a checksum of its token ids."""
    chunks = pack_documents(
        read_table(spark, source_dir, "documents"),
        load_word_vocabulary(tokenizer_dir),
        SEQUENCE_TOKENS,
    )
    return chunks.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


_ALL_JOBS = (
    balanced_shards,
    approximate_neighbours,
    exact_top_scores,
    personal_data_spans,
    archived_pages,
    quality_scores,
    near_duplicate_classes,
    duplicate_passages,
    source_mix,
    packed_sequences,
)

JOBS = {job.__name__: job for job in _ALL_JOBS}
