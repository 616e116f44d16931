"""Net promoter scores (NPS) computed from customer feedback."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.naming import sums
from milepost.functions.numbers import percentage
from milepost.operators.joins import null_safe_join, union_all
from milepost.plans.kpis.targets import Targets
from milepost.plans.sheets.dimensions import project_accounts, read_mapping
from milepost.sources.warehouse import read_sources

# Promoter and detractor cutoffs on the 0-10 scale.
MIN_PROMOTER_SCORE = 9
MAX_DETRACTOR_SCORE = 6


def compute_nps(feedback: DataFrame, mapping: DataFrame) -> DataFrame:
    """Compute response counts and ``nps`` per project. Responses with no project apply to all their account's projects.

    Responses are aggregated per account before the join to the mapping, so individual responses do not fan out.
    """
    responses = feedback.filter("score BETWEEN 0 AND 10").select(
        "feedback_id", "project_id", "account_id", "score"
    )

    def count_responses(condition: str, key: str) -> DataFrame:
        return (
            responses.filter(condition)
            .distinct()
            .groupBy(key)
            .agg(
                F.count("*").alias("answer_count"),
                F.count_if(F.col("score") >= MIN_PROMOTER_SCORE).alias("promoters"),
                F.count_if(F.col("score") <= MAX_DETRACTOR_SCORE).alias("detractors"),
            )
        )

    account_counts = count_responses("project_id IS NULL", "account_id")
    mapped_counts = null_safe_join(
        project_accounts(mapping), account_counts, {"company": "account_id"}
    )
    by_project = union_all(
        count_responses("project_id IS NOT NULL", "project_id"), mapped_counts
    ).groupBy("project_id")
    counts = by_project.agg(*sums("answer_count", "promoters", "detractors"))
    return counts.withColumn(
        "nps", percentage("(promoters - detractors)", "answer_count")
    )


def project_promoter_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report each project's NPS against the target, using project-level and account-level responses."""
    feedback, projects = read_sources(
        spark, source_dir, "customer_feedback", "projects"
    )
    scores = compute_nps(feedback, read_mapping(spark, source_dir)).join(
        projects, "project_id", "left_semi"
    )
    return scores.withColumn(
        "met", F.col("nps") >= Targets.read(spark, source_dir)["nps"]
    )
