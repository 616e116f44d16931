"""Joins that stay parallel when the join key is skewed."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Approximate row count at which a key is hot. Only the top keys are salted; adaptive query execution handles the rest.
HOT_KEY_ROWS = 20_000
MAX_HOT_KEYS = 100

_SAMPLED_SHARE = 0.001


def null_safe_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str] | Mapping[str, str],
    how: str = "inner",
) -> DataFrame:
    """Join using null-safe equality, keeping only the left side's key columns.

    ``on`` names shared columns, or maps left column names to right column names.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. A regular
    join with an aggregate on the same key reuses the aggregate's partitioning, leaving the hot key in one
    task. Null-safe keys force a new shuffle, so the skew join optimisation can still apply.
    """
    if not isinstance(on, Mapping):
        on = {key: key for key in ([on] if isinstance(on, str) else on)}
    right_aliases = {key: f"_right_{key}" for key in on.values()}
    condition = " AND ".join(
        f"{left_key} <=> {right_aliases[right_key]}"
        for left_key, right_key in on.items()
    )
    return left.join(
        right.withColumnsRenamed(right_aliases), F.expr(condition), how
    ).drop(*right_aliases.values())


def hot_keys(scan: DataFrame, key: str) -> list:
    """Estimate which keys of a table scan need salting by sampling its key column.

    The keys affect only how :func:`salted_join` distributes its work, never its result.
    """
    if scan.rdd.getNumPartitions() <= 1:
        return []
    counts = scan.select(key).sample(_SAMPLED_SHARE, seed=0).groupBy(key).count()
    top_keys = counts.filter(F.col("count") >= HOT_KEY_ROWS * _SAMPLED_SHARE).orderBy(
        F.desc("count")
    )
    return [row[key] for row in top_keys.take(MAX_HOT_KEYS)]


def salted_join(
    left: DataFrame, right: DataFrame, key: str, how: str, hot: Sequence
) -> DataFrame:
    """Run :func:`null_safe_join`, salting the left side's ``hot`` keys. ``right`` must have one row per key.

    Rows with a hot key are salted by input partition id, which also spreads exact duplicates.
    The matching right-side row is replicated for every salt value.
    """
    if not hot:
        return null_safe_join(left, right, key, how)
    is_hot = F.coalesce(
        F.col(key).isin([value for value in hot if value is not None]), F.lit(False)
    )
    if None in hot:
        is_hot |= F.col(key).isNull()
    return _join_with_salt(left, right, key, how, is_hot)


def lookup_join(
    scan: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join like :func:`salted_join`, detecting the table scan's hot keys by hash so that any key type works."""
    hot_key_hashes = hot_keys(scan.select(F.xxhash64(key).alias(key)), key)
    if not hot_key_hashes:
        return null_safe_join(scan, right, key, how)
    return _join_with_salt(scan, right, key, how, F.xxhash64(key).isin(hot_key_hashes))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_with_salt(
    left: DataFrame, right: DataFrame, key: str, how: str, is_hot: Column
) -> DataFrame:
    num_salts = 4 * left.sparkSession.sparkContext.defaultParallelism
    salted = left.withColumn(
        "_salt", F.when(is_hot, F.spark_partition_id() % num_salts).otherwise(0)
    )
    replicated = right.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return null_safe_join(salted, replicated, [key, "_salt"], how).drop("_salt")
