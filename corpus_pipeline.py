"""Pipeline that converts raw documents into packed training sequences.

Each stage consumes the full output of the previous one. All stages except the last preserve their input columns;
the last returns the sequence segments with their token ids.

In every stage, texts are processed without truncation, empty input produces empty output, and extra columns do
not affect the result, regardless of their names or null values.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.llm import jobs
from milepost.llm.jaccard import drop_near_duplicates
from milepost.llm.mixing import mix_sources
from milepost.llm.packing import pack_documents
from milepost.llm.pii import redact_documents
from milepost.llm.quality import filter_by_quality
from milepost.sources.workspace import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality classifier score of at least 0.5, or all documents if there are no labels.

    Null and blank texts are scored like any other text, and duplicate rows get the same result.
    """
    return filter_by_quality(docs, jobs.build_quality_model(docs, sf_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Duplicate rows collapse to one.

    Rows with no words or a null id are not clustered.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with its entity type and recompute ``n_chars``. No rows are dropped, and null text stays null."""
    redacted = redact_documents(docs, jobs.build_pii_detector(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to meet its mixture target. Copies keep the original id.

    A null source is treated as a separate source, null and blank texts are dropped, and duplicate rows get the
    same result.
    """
    return mix_sources(docs, jobs.MIXTURE)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including copies, and pack the tokens into sequences. Null text yields only the EOS id."""
    return pack_documents(docs, jobs.load_word_vocabulary(), jobs.SEQUENCE_TOKENS)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("personal_data", redact),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
