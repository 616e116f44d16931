"""Deduplication by key.

Uses aggregations rather than window functions, so duplicates of a hot key are combined before the shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.functions.naming import alias_columns
from milepost.operators.joins import (
    HOT_KEY_ROWS,
    MAX_HOT_KEYS,
    hot_keys,
    null_safe_join,
    salted_join,
)
from milepost.sources.workspace import stage_measured

NULL_KEY = "null_key"
CONFLICTING_ROWS = "conflicting_rows"

MAX_BROADCAST_BYTES = 32 * 2**20
_ROW_OVERHEAD_BYTES = 48


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Return the row with the greatest ``order`` values per key (nulls sort lowest), plus any extra aggregates.

    Every selected column is part of the ordering, so the result does not depend on input row order.
    """
    aggregated = rows.groupBy(*keys).agg(
        F.expr(f"max(struct({', '.join(order)})) AS _picked"),
        *alias_columns(extra_aggs),
    )
    return aggregated.selectExpr(*keys, "_picked.*", *extra_aggs)


def deduplicate_by_key(rows: DataFrame, *keys: str) -> DataFrame:
    """Return one row per key, with its row count in ``copies`` and a ``conflicting`` flag set if the rows differ.

    Rows are compared by hash, so columns unused downstream are pruned before the shuffle. The values returned for
    a conflicting key are not meaningful.
    """
    value_columns = [column for column in rows.columns if column not in keys]
    row_hash = f"xxhash64({', '.join(f'{column}, {column} IS NULL' for column in value_columns)})"
    deduplicated = (
        rows.withColumn("_hash", F.expr(row_hash))
        .groupBy(*keys)
        .agg(
            *(F.min(column).alias(column) for column in value_columns),
            F.expr("count(*) AS copies"),
            F.expr("min(_hash) != max(_hash) AS conflicting"),
        )
    )
    return deduplicated.select(*rows.columns, "copies", "conflicting")


def get_conflict_free_rows(rows: DataFrame, key: str) -> DataFrame:
    """Return one row per non-null key whose rows are all identical, with its row count in ``copies``."""
    return (
        deduplicate_by_key(rows.filter(f"{key} IS NOT NULL"), key)
        .filter("NOT conflicting")
        .drop("conflicting")
    )


@dataclass(frozen=True)
class ValidationResult:
    """A source split into ``accepted`` and ``rejected`` rows. Counting duplicates, they cover the whole source.

    Rejected rows include a ``reason``. ``keyless`` holds the unmodified source rows with a null key.
    ``rows`` is the full source and ``hot`` lists its hot keys, for steps that handle duplicates and conflicts in
    their own shuffle and can skip the one needed to compute ``accepted``.
    """

    accepted: DataFrame
    rejected: DataFrame
    keyless: DataFrame
    rows: DataFrame
    hot: Sequence

    @property
    def conflicting(self) -> DataFrame:
        return self.rejected.filter(F.col("reason") == CONFLICTING_ROWS)


def screen(rows: DataFrame, key: str) -> ValidationResult:
    """Like :func:`get_conflict_free_rows`, but also return the rejected rows. Stages only keys, not full rows."""
    key_bytes = f"coalesce(octet_length(string({key})), 0) + {_ROW_OVERHEAD_BYTES}"
    key_stats = deduplicate_by_key(rows, key).selectExpr(
        key, "copies", f"conflicting OR {key} IS NULL AS unusable"
    )
    is_hot = F.col(key).isNotNull() & (F.col("copies") >= HOT_KEY_ROWS)
    flagged_keys, metrics = stage_measured(
        key_stats.filter(F.col("unusable") | is_hot),
        unusable_bytes=F.expr(f"coalesce(sum(if(unusable, {key_bytes}, 0)), 0)"),
        hot=F.count_if(is_hot),
    )
    top_keys = (
        flagged_keys.filter(is_hot).orderBy(F.desc("copies")).take(MAX_HOT_KEYS)
        if metrics["hot"]
        else []
    )
    invalid_keys = flagged_keys.filter("unusable").select(key)
    if metrics["unusable_bytes"] <= MAX_BROADCAST_BYTES:
        rejected = null_safe_join(rows, F.broadcast(invalid_keys), key, "left_semi")
    else:
        rejected = salted_join(
            rows, invalid_keys, key, "left_semi", hot_keys(rows, key)
        )
    reason = F.when(F.col(key).isNull(), NULL_KEY).otherwise(CONFLICTING_ROWS)
    # Each input partition has few rejected rows. Rebalance to avoid writing one small file per partition.
    return ValidationResult(
        accepted=get_conflict_free_rows(rows, key),
        rejected=rejected.withColumn("reason", reason).hint("rebalance"),
        keyless=rows.filter(f"{key} IS NULL").hint("rebalance"),
        rows=rows,
        hot=[row[key] for row in top_keys],
    )
