"""Predict the resolution time of new incidents.

Priority, category, channel and customer each have a multiplicative effect on resolution time, so the
model is additive in log hours.
"""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import date_of
from milepost.operators.joins import null_safe_join
from milepost.operators.running import exact_percentiles
from milepost.plans.forecasts.scoring import publish_scored_predictions
from milepost.plans.incidents.records import (
    INCIDENT_KEY,
    clean_records,
    with_resolution_hours,
)
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import stage, stage_measured

RESOLUTION_TABLE = "incident_resolution_predictions"

CUTOFF = date(2025, 1, 1)

FACTORS = ("priority", "category", "contact_type", "weekday")
FEATURE_SLOTS = 2**9

# A customer effect estimated from this many incidents is shrunk by half.
PRIOR_INCIDENTS = 10


def predicted_hours(incidents_df: DataFrame, cutoff: date) -> DataFrame:
    """Train on incidents resolved before ``cutoff`` and predict resolution hours for those opened on or after it."""
    categories_df = incidents_df.groupBy(INCIDENT_KEY).agg(
        F.max("category").alias("category")
    )
    features_df = with_resolution_hours(clean_records(incidents_df)).join(
        categories_df, INCIDENT_KEY
    )
    features_df = features_df.withColumn(
        "weekday", F.expr("string(weekday(date(opened_on_timestamp)))")
    ).select(
        INCIDENT_KEY,
        "company",
        "hours",
        *(
            F.expr(f"coalesce({col_name}, '(unknown)') AS {col_name}")
            for col_name in FACTORS
        ),
        F.when(date_of("resolved_on_timestamp") < cutoff, F.log1p("hours")).alias(
            "label"
        ),
        (date_of("opened_on_timestamp") >= cutoff).alias("later"),
    )
    features_df, train_stats = stage_measured(features_df, incidents=F.count("label"))
    median_hours = exact_percentiles(
        features_df.filter("label IS NOT NULL"), [], "hours", {"median": 50}
    ).first()["median"]
    test_df = features_df.filter("later").withColumn("prediction", F.lit(0.0))
    if train_stats["incidents"]:
        test_df = _with_customer_effect(
            _with_factor_effects(features_df, train_stats["incidents"])
        )
    return test_df.select(
        INCIDENT_KEY,
        F.col("hours").alias("actual_hours"),
        F.expr("expm1(greatest(prediction, 0)) AS predicted_hours"),
        F.lit(median_hours or 0.0).alias("baseline"),
    )


def _with_factor_effects(features_df: DataFrame, train_count: int) -> DataFrame:
    """Add ridge regression predictions. One weighted row per factor combination gives the same fit as all rows."""
    weighted_train_df = (
        features_df.filter("label IS NOT NULL")
        .groupBy(*FACTORS)
        .agg(F.avg("label").alias("label"), F.count("*").alias("weight"))
    )
    hasher = FeatureHasher(
        inputCols=list(FACTORS), outputCol="features", numFeatures=FEATURE_SLOTS
    )
    regression = LinearRegression(
        weightCol="weight",
        regParam=1 / train_count,
        standardization=False,
        solver="l-bfgs",
        maxIter=15,
    )
    return regression.fit(hasher.transform(stage(weighted_train_df))).transform(
        hasher.transform(features_df)
    )


def _with_customer_effect(predictions_df: DataFrame) -> DataFrame:
    """Add each customer's mean residual, shrunk towards 0. Customer cardinality is too high for a feature."""
    effect = F.expr(
        f"sum(label - prediction) / (count(*) + {PRIOR_INCIDENTS}) AS effect"
    )
    customer_effects_df = (
        predictions_df.filter("label IS NOT NULL AND company IS NOT NULL")
        .groupBy("company")
        .agg(effect)
    )
    test_df = null_safe_join(
        predictions_df.filter("later"), customer_effects_df, "company", "left"
    )
    return test_df.withColumn("prediction", F.expr("prediction + coalesce(effect, 0)"))


def incident_resolution_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict resolution times and evaluate by absolute log error, with the training median as the baseline."""
    predictions_df = predicted_hours(
        read_source(spark, source_dir, "incidents"), cutoff
    )
    error_exprs = (
        F.expr(f"abs(log1p({prediction_col}) - log1p(actual_hours))")
        for prediction_col in ("predicted_hours", "baseline")
    )
    return publish_scored_predictions(
        output_table(spark, output_dir, RESOLUTION_TABLE), predictions_df, *error_exprs
    )
