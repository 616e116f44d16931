"""Predict the probability of a delayed go-live from features available at project handover."""

from datetime import date

from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import date_of
from milepost.functions.milestones import days_between
from milepost.functions.naming import alias_columns
from milepost.plans.forecasts.scoring import publish_scored_predictions
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import stage_measured

DELAY_TABLE = "go_live_delay_predictions"

CUTOFF = date(2024, 10, 1)

CATEGORIES = (
    "solid_complexity_level",
    "sow_final_available",
    "practice_id",
    "country_name",
    "domain",
)

# Feature hashing avoids an indexing pass and handles high cardinality and unseen categories.
FEATURE_SLOTS = 2**8

# L2 regularisation, weighted like roughly twenty projects, to avoid overfitting rare categories.
PRIOR_STRENGTH = 5.0


def handover_features() -> dict[str, Column]:
    """Build numeric features centred near 0. Values are bounded so that placeholder dates cannot dominate."""
    handover_delay = days_between("planned_htd_date", "actual_htd_date")
    test_margin = days_between("planned_uat_date", "planned_gld_date")
    duration = days_between("planned_htd_date", "planned_gld_date")
    log_planned_hours = F.log1p(
        F.expr("if(planned_hours BETWEEN 0 AND 1E9, planned_hours, NULL)")
    )
    features = {
        "handover_slip": 3 * F.tanh(handover_delay / 10),
        "handover_late": F.signum(handover_delay),
        "handover_unknown": handover_delay.isNull().cast("double"),
        "test_margin": F.tanh((test_margin - 14) / 14),
        "duration": F.tanh((duration - 180) / 180),
        "size": F.tanh((log_planned_hours - 6) / 2),
    }
    return {name: F.zeroifnull(value) for name, value in features.items()}


def predict_delay_probabilities(projects_df: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on go-lives planned before ``cutoff`` and predict those planned on or after it."""
    numeric_features = handover_features()
    features_df = projects_df.filter("planned_gld_date IS NOT NULL").select(
        "project_id",
        (date_of("planned_gld_date") < cutoff).alias("earlier"),
        (days_between("planned_gld_date", "actual_gld_date") > 0).alias("delayed"),
        *alias_columns(numeric_features),
        *(
            F.expr(f"coalesce({col_name}, '(unknown)') AS {col_name}")
            for col_name in CATEGORIES
        ),
    )
    train_df = features_df.filter("earlier AND delayed IS NOT NULL").withColumn(
        "label", F.col("delayed").cast("double")
    )
    train_df, train_stats = stage_measured(
        train_df, projects=F.count("*"), share=F.expr("coalesce(avg(label), 0.5D)")
    )
    test_df = features_df.filter("NOT earlier").withColumn(
        "baseline", F.lit(train_stats["share"])
    )

    probability = F.col("baseline")
    if train_stats["projects"] and 0 < train_stats["share"] < 1:
        hasher = FeatureHasher(
            inputCols=[*numeric_features, *CATEGORIES],
            outputCol="features",
            numFeatures=FEATURE_SLOTS,
        )
        regression = GeneralizedLinearRegression(
            family="binomial",
            regParam=PRIOR_STRENGTH / train_stats["projects"],
            tol=1e-2,
        )
        test_df = regression.fit(hasher.transform(train_df)).transform(
            hasher.transform(test_df)
        )
        probability = F.col("prediction")
    return test_df.select(
        "project_id", "delayed", probability.alias("delay_probability"), "baseline"
    )


def go_live_delay_model(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Predict go-live delays and evaluate by squared error, with the historical delay rate as the baseline."""
    predictions_df = predict_delay_probabilities(
        read_source(spark, source_dir, "projects"), cutoff
    )
    error_exprs = (
        F.expr(f"pow({prediction_col} - int(delayed), 2)")
        for prediction_col in ("delay_probability", "baseline")
    )
    return publish_scored_predictions(
        output_table(spark, output_dir, DELAY_TABLE), predictions_df, *error_exprs
    )
