"""Streaming jobs over incidents: hourly counts, burst detection and hypercare alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.dates import to_epoch_days, period_start
from milepost.operators.joins import null_safe_join
from milepost.operators.spans import match_covering_spans, build_span_index
from milepost.plans.kpis.go_live import hypercare
from milepost.plans.sheets.dimensions import project_accounts, read_mapping
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_source, stream_source
from milepost.sources.workspace import stage
from milepost.streaming.runner import BATCH_BYTES, run_available_now, deduplicate_stream
from milepost.streaming.sinks import KeyedTable, merge_counts

HOURLY_TABLE = "incident_hourly_counts"
BURST_TABLE = "incident_bursts"
ALERT_TABLE = "hypercare_alerts"

BURST_GAP_MINUTES = 30
BURST_MIN_INCIDENTS = 3

ALERT_PRIORITIES = ("P1", "P2")


def aggregate_partial_bursts(events: DataFrame) -> DataFrame:
    """Pre-aggregate events by company and gap-sized window. Events in one window always belong to the same burst."""
    partials = events.groupBy(
        "company",
        period_start("opened_on_timestamp", BURST_GAP_MINUTES).alias("period"),
    ).agg(
        F.min("opened_on_timestamp").alias("first_opened"),
        F.max("opened_on_timestamp").alias("last_opened"),
        F.count("*").alias("incident_count"),
    )
    return partials.drop("period")


def merge_bursts(partials: DataFrame) -> DataFrame:
    """Merge each company's partial or existing bursts that overlap or are less than the burst gap apart.

    The input is pre-aggregated, so each window partition is bounded by the time range, not the incident count.
    """
    window = Window.partitionBy("company").orderBy("first_opened", "last_opened")
    previous_end = F.max("last_opened").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap = F.expr(f"INTERVAL {BURST_GAP_MINUTES} MINUTES")
    flagged = partials.withColumn("starts", F.col("first_opened") >= previous_end + gap)
    bursts = (
        flagged.withColumn("burst", F.count_if("starts").over(window))
        .groupBy("company", "burst")
        .agg(
            F.min("first_opened").alias("first_opened"),
            F.max("last_opened").alias("last_opened"),
            F.sum("incident_count").alias("incident_count"),
        )
    )
    return bursts.drop("burst")


def find_adjacent_bursts(bursts: DataFrame, partials: DataFrame) -> DataFrame:
    """Return bursts within one gap of a day on which their company has a partial burst. Only these can change."""
    gap = f"INTERVAL {BURST_GAP_MINUTES} MINUTES"
    exploded = bursts.selectExpr(
        "*",
        f"explode(sequence(date(first_opened - {gap}), date(last_opened + {gap}))) AS day",
    )
    partial_days = partials.selectExpr(
        "company", "date(first_opened) AS day"
    ).distinct()
    return (
        exploded.join(partial_days, ["company", "day"], "left_semi")
        .drop("day")
        .distinct()
    )


def build_hypercare_index(projects: DataFrame, mapping: DataFrame) -> DataFrame:
    """Index each company's hypercare periods, ranking the project with the latest go-live first."""
    phase = hypercare()
    spans = null_safe_join(
        project_accounts(mapping), projects, "project_id"
    ).withColumns({"first": phase.first, "last": phase.last})
    return build_span_index(
        spans, "company", F.expr("struct(-first AS age, project_id)")
    )


def find_hypercare_alerts(incidents: DataFrame, index: DataFrame) -> DataFrame:
    """Return the incidents opened while their company had a project in hypercare."""
    matched = match_covering_spans(
        incidents.withColumn("day", to_epoch_days("opened_on_timestamp")),
        index,
        "company",
    )
    return matched.selectExpr(
        *incidents.columns, "span_count AS project_count", "best.project_id"
    )


def stream_incident_hourly_counts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Count distinct incidents by hour opened and priority, handling late and duplicate records."""
    table = output_table(spark, output_dir, HOURLY_TABLE)
    keys = ["hour_start", "priority"]
    events = (
        stream_source(spark, source_dir, "incidents", batch_bytes)
        .dropna(subset=["incident_number", "opened_on_timestamp"])
        .withColumn("hour_start", period_start("opened_on_timestamp", 60))
        .select(*keys, "incident_number")
    )

    def update_counts(batch_df: DataFrame, batch_id: str) -> None:
        merge_counts(
            table,
            batch_df.groupBy(keys).agg(F.count("*").alias("incident_count")),
            keys,
            batch_id,
        )

    run_available_now(deduplicate_stream(events), table, update_counts)
    return table.read()


def stream_incident_bursts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Detect likely outages by sessionizing each customer's incidents into bursts.

    Bursts below the minimum incident count are stored but hidden, since a late incident may extend or merge them.
    """
    view_query = f"SELECT * FROM {{}} WHERE incident_count >= {BURST_MIN_INCIDENTS}"
    bursts = KeyedTable(
        output_table(spark, output_dir, BURST_TABLE),
        ["company", "first_opened"],
        shown=view_query,
    )
    incidents = stream_source(spark, source_dir, "incidents", batch_bytes)
    events = incidents.select(
        "company", "incident_number", "opened_on_timestamp"
    ).dropna()

    def upsert_bursts(batch_df: DataFrame, batch_id: str) -> None:
        partials = aggregate_partial_bursts(batch_df)
        adjacent_bursts = None
        if bursts.table.exists():
            partials = stage(partials)
            adjacent_bursts = stage(
                find_adjacent_bursts(
                    bursts.read(bursts.clustering.near(partials)), partials
                )
            )
            partials = partials.unionByName(adjacent_bursts)
        bursts.upsert(merge_bursts(partials), batch_id, replacing=adjacent_bursts)

    run_available_now(deduplicate_stream(events), bursts.table, upsert_bursts)
    return bursts.table.read()


def stream_hypercare_alerts(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Emit one alert for the delivery team per high-priority incident from a customer in hypercare."""
    table = output_table(spark, output_dir, ALERT_TABLE)
    index = stage(
        build_hypercare_index(
            read_source(spark, source_dir, "projects"), read_mapping(spark, source_dir)
        )
    )
    urgent_incidents = (
        stream_source(spark, source_dir, "incidents", batch_bytes)
        .filter(F.col("priority").isin(*ALERT_PRIORITIES))
        .select("incident_number", "company", "priority", "opened_on_timestamp")
        .dropna()
    )

    def append_alerts(batch_df: DataFrame, batch_id: str) -> None:
        table.append(find_hypercare_alerts(stage(batch_df), index), batch_id)

    run_available_now(deduplicate_stream(urgent_incidents), table, append_alerts)
    return table.read()
