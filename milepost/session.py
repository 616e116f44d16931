"""Spark session setup and configuration helpers."""

from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from threading import Lock

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    # Recording the Python call site of every column doubles the time to build a wide plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # The same plans recur across loads and passes; the default codegen cache is too small to hold them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# An object with duplicate keys is still valid JSON; the last value is used.
_JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

_SETTINGS_LOCK = Lock()
_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_previous_values: dict[tuple[SparkSession, str], str | None] = {}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("milepost").config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def held_settings(
    spark: SparkSession, settings: Mapping[str, str], override: bool = True
) -> Iterator[None]:
    """Temporarily apply session settings. If ``override`` is false, values that are already set are kept.

    Settings are reference-counted, so contexts may overlap across threads. The previous value is restored
    when the last context exits.
    """
    with _SETTINGS_LOCK:
        for name, value in settings.items():
            if not _ref_counts[spark, name]:
                previous_value = _previous_values[spark, name] = spark.conf.get(
                    name, None
                )
                spark.conf.set(
                    name,
                    value if override or previous_value is None else previous_value,
                )
            _ref_counts[spark, name] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            for name in settings:
                _release_setting(spark, name)


def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> AbstractContextManager[None]:
    """Temporarily apply the settings that are not already set on the session."""
    return held_settings(spark, settings, override=False)


def json_parsing_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Make JSON parsing consistent across sessions. Plans that parse JSON must be built and run in this context."""
    return held_settings(spark, _JSON_SETTINGS)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return an explicit partition count for small but expensive workloads that AQE would otherwise coalesce."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _release_setting(spark: SparkSession, name: str) -> None:
    _ref_counts[spark, name] -= 1
    if not _ref_counts[spark, name]:
        del _ref_counts[spark, name]
        if (previous_value := _previous_values.pop((spark, name))) is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)
