"""Outcomes of the reviews held before each project's handover to delivery."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.sources.warehouse import read_sources

OUTCOMES = ("ready", "not ready", "sent back")


def count_review_outcomes(reviews: DataFrame) -> DataFrame:
    """Aggregate reviews with a valid outcome per project, ignoring ASCII case and surrounding whitespace."""
    matches = (
        F.when(F.col("outcome").rlike(rf"(?i)\A\s*{outcome}\s*\z"), outcome)
        for outcome in OUTCOMES
    )
    valid_reviews = (
        reviews.withColumn("outcome", F.coalesce(*matches))
        .filter("outcome IS NOT NULL")
        .distinct()
    )
    return valid_reviews.groupBy("project_id").agg(
        F.expr("count(*) AS review_count"),
        F.expr("count_if(outcome = 'sent back') AS sent_back_count"),
        F.expr("max(struct(reviewed_at, review_id, outcome)).outcome AS last_outcome"),
        F.expr(
            "date(min(if(outcome = 'ready', reviewed_at, NULL))) AS first_ready_date"
        ),
    )


def handover_review_outcomes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report which projects are ready for delivery, were sent back, or were handed over without approval."""
    reviews, projects = read_sources(spark, source_dir, "handover_reviews", "projects")
    handovers = projects.selectExpr(
        "project_id", "date(actual_htd_date) AS handed_over"
    )
    unapproved = "if(handed_over IS NULL, NULL, coalesce(first_ready_date > handed_over, true)) AS handed_over_unready"
    return (
        count_review_outcomes(reviews)
        .join(handovers, "project_id")
        .selectExpr("* EXCEPT (handed_over)", unapproved)
    )
