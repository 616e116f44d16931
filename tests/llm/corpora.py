"""Helpers for building small synthetic test corpora."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "source": "string",
    "lang": "string",
    "n_chars": "bigint",
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    bucket content copies count draw label length offset place rank region row score shard slot spans start tag
    target text_hash words
""".split()


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) tuples, with extra columns to expose name collisions."""
    return with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def random_words(rng: Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("aeiouéklmnst", k=rng.randint(2, 7))) for _ in range(count)
    ]


def apply_random_edits(rng: Random, words: list[str], num_edits: int) -> list[str]:
    edited = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited[index] = random_words(rng, 1)[0] + "x"
    return edited


def tokenize(text: str | None) -> list[str]:
    return re.findall(
        r"[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )


def get_shingles(words: list[str]) -> set[tuple[str, ...]]:
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
