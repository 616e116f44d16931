"""Forecast daily incident volume by priority."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milepost.functions.dates import to_epoch_days
from milepost.operators.joins import union_all
from milepost.periods import RUN_DATE, Period
from milepost.plans.forecasts.scoring import publish_scored_predictions
from milepost.plans.incidents.records import read_clean_records
from milepost.sources.schemas import PRIORITIES
from milepost.sources.tables import output_table

VOLUME_TABLE = "incident_volume_predictions"

HORIZON_DAYS = 28
BASELINE_DAYS = 28

CUTOFF = RUN_DATE - timedelta(days=HORIZON_DAYS)

# Half-lives of the exponential weights. The demand level changes faster than the weekly seasonality.
LEVEL_HALF_LIFE_DAYS = 56
SEASONALITY_HALF_LIFE_DAYS = 365

OUTAGE_FACTOR = 2


def count_daily_incidents(clean_df: DataFrame, horizon: Period) -> DataFrame:
    """Count incidents by priority and day ``offset`` from the horizon's start, up to its end, zero-filling gaps."""
    offset = to_epoch_days("opened_on_timestamp") - to_epoch_days(horizon.first)
    opened_df = clean_df.filter(F.col("priority").isin(*PRIORITIES)).select(
        "priority", "incident_number", offset.alias("offset")
    )
    date_spine_df = clean_df.sparkSession.range(
        -BASELINE_DAYS, horizon.days, numPartitions=1
    ).select(
        F.explode(F.lit(list(PRIORITIES))).alias("priority"),
        F.col("id").alias("offset"),
    )
    counts_df = (
        union_all(opened_df.filter(F.col("offset") < horizon.days), date_spine_df)
        .groupBy("priority", "offset")
        .agg(F.count("incident_number").alias("incidents"))
    )
    day_window = Window.partitionBy("priority").orderBy("offset")
    counts_df = counts_df.withColumn(
        "next", F.lead("offset", 1, horizon.days).over(day_window)
    )
    daily_df = counts_df.selectExpr(
        "priority",
        "incidents",
        "posexplode(sequence(offset, next - 1)) AS (gap, offset)",
    )
    return daily_df.selectExpr(
        "priority", "offset", "if(gap = 0, incidents, 0) AS actual_count"
    )


def forecast_volume(
    clean_df: DataFrame, horizon: Period, outage_factor: float | None = OUTAGE_FACTOR
) -> DataFrame:
    """Forecast daily volume over the horizon as each priority's recent level times the weekly seasonality.

    Both are exponentially weighted means over the days before the horizon. Outage spikes are poor predictors,
    so daily counts are capped at ``outage_factor`` times the preceding year's 95th percentile (floored at 1);
    None disables the cap. Window functions run on daily aggregates rather than individual incidents.
    """
    weekday_window = "OVER (PARTITION BY pmod(offset, 7))"
    priority_window = "OVER (PARTITION BY priority)"
    p95_count_expr = f"percentile(if(offset BETWEEN -365 AND -1, actual_count, NULL), 0.95) {priority_window}"
    daily_df = count_daily_incidents(clean_df, horizon).selectExpr(
        "*",
        f"least(actual_count, {outage_factor or 'NULL'} * greatest({p95_count_expr}, 1)) AS usual",
        f"if(offset < 0, pow(2, offset / {SEASONALITY_HALF_LIFE_DAYS}), 0) AS slow",
        f"if(offset < 0, pow(2, offset / {LEVEL_HALF_LIFE_DAYS}), 0) AS fast",
    )
    daily_df = daily_df.selectExpr(
        "*",
        f"sum(slow * usual) {weekday_window} / sum(slow) {weekday_window} AS rhythm",
    )
    daily_df = daily_df.selectExpr(
        "*",
        f"coalesce(try_divide(sum(fast * usual) {priority_window}, sum(fast * rhythm) {priority_window}), 0) AS level",
        f"avg(if(offset BETWEEN -{BASELINE_DAYS} AND -1, actual_count, NULL)) {priority_window} AS baseline",
    )
    return daily_df.filter("offset >= 0").select(
        F.date_add(F.lit(horizon.first), F.expr("int(offset)")).alias("day"),
        "priority",
        "actual_count",
        F.expr("level * rhythm AS forecast_count"),
        "baseline",
    )


def incident_volume_forecast(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
    outage_factor: float | None = OUTAGE_FACTOR,
) -> DataFrame:
    """Forecast four weeks from ``cutoff`` and evaluate by absolute error, with the recent mean as the baseline."""
    horizon = Period(cutoff, cutoff + timedelta(days=HORIZON_DAYS - 1))
    predictions_df = forecast_volume(
        read_clean_records(spark, source_dir), horizon, outage_factor
    )
    error_exprs = (
        F.expr(f"abs({prediction_col} - actual_count)")
        for prediction_col in ("forecast_count", "baseline")
    )
    return publish_scored_predictions(
        output_table(spark, output_dir, VOLUME_TABLE), predictions_df, *error_exprs
    )
