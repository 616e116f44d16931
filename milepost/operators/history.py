"""SCD Type 2 history tables: one row per record version, with ``is_current`` and ``load_date``."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from milepost.functions.change import lenient_state
from milepost.operators.duplicates import greatest_per_key, get_conflict_free_rows
from milepost.operators.joins import hot_keys, null_safe_join, salted_join, union_all


@dataclass(frozen=True)
class HistorySpec:
    """The key, tracked columns and change detection rule of a history table.

    ``tracked`` maps the compared columns to their types, and ``rule`` determines when they have changed.
    Source rows with a null key never match: a persisted history quarantines them, or inserts them on
    every load if ``insert_keyless`` is set.
    """

    key: str
    tracked: Mapping[str, str]
    insert_keyless: bool = False
    rule: Callable[[Mapping[str, str], str | None], Column] = lenient_state

    @classmethod
    def of(
        cls, columns: Mapping[str, str], key: str, insert_keyless: bool = False
    ) -> "HistorySpec":
        """Create a spec that tracks all ``columns`` except the key."""
        return cls(
            key,
            {name: dtype for name, dtype in columns.items() if name != key},
            insert_keyless,
        )

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.tracked, "is_current", "load_date"]

    @property
    def is_open(self) -> Column:
        """Whether a later load can still close a history row. Never null."""
        return F.expr(f"is_current IS TRUE AND {self.key} IS NOT NULL")

    @property
    def record(self) -> Column:
        return F.expr(f"struct({', '.join(self.tracked)})")

    def differs_from(self, other: str) -> Column:
        """Return whether a row's tracked columns differ from those in its struct column ``other``."""
        return self.rule(self.tracked, None) != self.rule(self.tracked, other)


def close_changed_rows(
    history: DataFrame, source: DataFrame, spec: HistorySpec, skewed_keys: Sequence = ()
) -> DataFrame:
    """Return the history with ``is_current`` set to false on current rows that differ from their source row.

    ``source`` must have at most one row per non-null key. Rows are compared individually: if a key has two
    current rows, only the one that differs is closed. Keys missing from the source stay current.
    ``skewed_keys`` lists keys with a very large number of current rows.
    """
    return history.filter(~spec.is_open).unionByName(
        _update_current_flags(history, source, spec, skewed_keys)
    )


def upsert(
    history: DataFrame,
    source: DataFrame,
    spec: HistorySpec,
    load_date: date,
    skewed_keys: Sequence = (),
) -> DataFrame:
    """Close rows as in :func:`close_changed_rows`, then insert each source row whose key has no current row.

    The source is deduplicated, and null keys and keys with conflicting rows are ignored.
    This also completes a partial load in which rows were closed but nothing was inserted.
    All rows for a key are processed in one task unless the key is in ``skewed_keys``.
    """
    row_hash = F.xxhash64(*source.columns, *map(F.isnull, source.columns)).alias(
        "_variant"
    )
    incoming = source.filter(f"{spec.key} IS NOT NULL").select(
        spec.key, *spec.tracked, row_hash
    )
    is_hot = F.col(spec.key).isin([value for value in skewed_keys if value is not None])
    return union_all(
        history.filter(~spec.is_open),
        _merge_by_key(
            history.filter(~is_hot), incoming.filter(~is_hot), spec, load_date
        ),
        _merge_salted(
            history.filter(is_hot),
            get_conflict_free_rows(incoming.filter(is_hot), spec.key),
            spec,
            load_date,
            skewed_keys,
        ),
    )


def build_history_from_snapshots(snapshots: DataFrame, spec: HistorySpec) -> DataFrame:
    """Build the history that loading each date in order would give, from one row per non-null key and ``load_date``.

    A row starts a version if it differs from the key's previous row, and ``closed_on`` is the next version's date.
    Each window partition holds at most one row per load.
    """
    date_window = Window.partitionBy(spec.key).orderBy("load_date")
    with_previous = snapshots.withColumn(
        "_previous", F.lag(spec.record).over(date_window)
    )
    versions = with_previous.filter(
        F.col("_previous").isNull() | spec.differs_from("_previous")
    ).drop("_previous")
    closed_on = F.lead("load_date").over(date_window)
    return versions.withColumns(
        {"is_current": closed_on.isNull(), "closed_on": closed_on}
    )


def to_current_rows(df: DataFrame, load_date: date) -> DataFrame:
    """Convert source rows to current history rows with the given ``load_date``."""
    return df.withColumns({"is_current": F.lit(True), "load_date": F.lit(load_date)})


def get_latest_versions(
    history: DataFrame, spec: HistorySpec, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the latest load date for each non-null key, whether or not it is current.

    Ties are broken by the greatest ``is_current``, then by the greatest tracked values.
    """
    keyed = history.filter(f"{spec.key} IS NOT NULL")
    latest = greatest_per_key(
        keyed, [spec.key], ["load_date", "is_current", *spec.tracked], **extra_aggs
    )
    return latest.selectExpr(*spec.columns, *extra_aggs)


def version_window(spec: HistorySpec) -> WindowSpec:
    return Window.partitionBy(spec.key).orderBy("valid_from")


def build_validity_intervals(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one numbered version per key and load date, valid from that date until the next version's.

    The window runs after deduplication, so each window partition holds at most one row per day.
    """
    keyed = history.filter(f"{spec.key} IS NOT NULL").withColumnRenamed(
        "load_date", "valid_from"
    )
    versions = greatest_per_key(
        keyed, [spec.key, "valid_from"], ["is_current", *spec.tracked]
    )
    return versions.select(
        spec.key,
        *spec.tracked,
        F.row_number().over(version_window(spec)).alias("version"),
        "valid_from",
        F.lead("valid_from").over(version_window(spec)).alias("valid_to"),
    )


def compact(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Remove consecutive duplicate versions and leave one current row per key."""
    versions = _with_previous_version(history, spec).filter(
        F.col("_previous").isNull() | spec.differs_from("_previous")
    )
    return versions.select(
        spec.key,
        *spec.tracked,
        F.lead("valid_from").over(version_window(spec)).isNull().alias("is_current"),
        F.col("valid_from").alias("load_date"),
    )


def build_change_log(history: DataFrame, spec: HistorySpec) -> DataFrame:
    """Return one row per tracked column that changed between consecutive versions."""
    changes = [
        F.when(
            spec.rule({name: dtype}, None) != spec.rule({name: dtype}, "_previous"),
            F.expr(
                f"struct('{name}' AS field, string(_previous.{name}) AS old_value, string({name}) AS new_value)"
            ),
        )
        for name, dtype in spec.tracked.items()
    ]
    updates = _with_previous_version(history, spec).filter("_previous IS NOT NULL")
    change_log = updates.select(
        spec.key, F.col("valid_from").alias("changed_on"), F.inline(F.array(*changes))
    )
    return change_log.filter("field IS NOT NULL")


def detect_changes_by_hash(
    history: DataFrame, source: DataFrame, spec: HistorySpec, row_hash: Column
) -> DataFrame:
    """Return source rows that are "new", or whose ``row_hash`` has "changed" since their key's latest version."""
    latest_hashes = get_latest_versions(history, spec).select(
        spec.key, row_hash.alias("_known_hash")
    )
    joined = salted_join(
        source, latest_hashes, spec.key, "left", hot_keys(source, spec.key)
    )
    changed = joined.withColumn("row_hash", row_hash).filter(
        "NOT row_hash <=> _known_hash"
    )
    return changed.withColumn(
        "change_type", F.expr("if(_known_hash IS NULL, 'new', 'changed')")
    ).drop("_known_hash")


def _merge_by_key(
    history: DataFrame, source: DataFrame, spec: HistorySpec, load_date: date
) -> DataFrame:
    """Close and insert rows in one sorted pass. Only source rows have a ``_variant``, and they sort first per key."""
    combined = union_all(
        history.filter(spec.is_open), to_current_rows(source, load_date)
    )
    source_first_window = Window.partitionBy(spec.key).orderBy(
        F.asc_nulls_last("_variant")
    )
    unbounded_window = source_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_conflict_free = F.min("_variant").over(unbounded_window) == F.max(
        "_variant"
    ).over(unbounded_window)
    incoming_record = F.struct(
        *(F.first(name).over(unbounded_window).alias(name) for name in spec.tracked)
    )
    with_incoming = combined.withColumns(
        {"_accepted": is_conflict_free.eqNullSafe(True), "_incoming": incoming_record}
    )

    is_existing = F.col("_variant").isNull()
    updated = with_incoming.withColumn(
        "is_current",
        ~is_existing | ~F.col("_accepted") | ~spec.differs_from("_incoming"),
    )
    has_current_row = F.bool_or(is_existing & F.col("is_current")).over(
        unbounded_window
    )
    is_insert = (
        F.col("_accepted")
        & ~has_current_row
        & (F.row_number().over(source_first_window) == 1)
    )
    merged = updated.withColumn("_kept", is_existing | is_insert).filter("_kept")
    return merged.drop("_variant", "_accepted", "_incoming", "_kept")


def _merge_salted(
    history: DataFrame,
    source: DataFrame,
    spec: HistorySpec,
    load_date: date,
    skewed_keys: Sequence,
) -> DataFrame:
    """Merge like :func:`_merge_by_key`, but use a salted join to spread a hot key's open rows across tasks."""
    updated = _update_current_flags(history, source, spec, skewed_keys)
    # Counting load_date and renaming the key give these inputs the same columns as those of `updated`,
    # so Spark reuses the exchanges and shuffles the history and the source only once each.
    current_counts = (
        updated.filter("is_current")
        .groupBy(spec.key)
        .agg(F.count("load_date").alias("_current_rows"))
    )
    incoming = _select_incoming_records(source, spec).withColumnRenamed(
        spec.key, "_key"
    )
    unmatched = null_safe_join(
        incoming, current_counts, {"_key": spec.key}, "left"
    ).filter("_current_rows IS NULL")
    inserts = to_current_rows(
        unmatched.selectExpr(f"_key AS {spec.key}", "_incoming.*"), load_date
    )
    return union_all(updated, inserts)


def _select_incoming_records(source: DataFrame, spec: HistorySpec) -> DataFrame:
    return source.filter(f"{spec.key} IS NOT NULL").select(
        spec.key, spec.record.alias("_incoming")
    )


def _update_current_flags(
    history: DataFrame, source: DataFrame, spec: HistorySpec, skewed_keys: Sequence
) -> DataFrame:
    joined = salted_join(
        history.filter(spec.is_open),
        _select_incoming_records(source, spec),
        spec.key,
        "left",
        skewed_keys,
    )
    is_unchanged = F.col("_incoming").isNull() | ~spec.differs_from("_incoming")
    return joined.withColumn("is_current", is_unchanged).drop("_incoming")


def _with_previous_version(history: DataFrame, spec: HistorySpec) -> DataFrame:
    return build_validity_intervals(history, spec).withColumn(
        "_previous", F.lag(spec.record).over(version_window(spec))
    )
