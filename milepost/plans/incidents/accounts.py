"""Support ticket metrics by customer account."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import to_epoch_days
from milepost.operators.joins import null_safe_join
from milepost.periods import RUN_DATE, Period, completed_days
from milepost.plans.incidents.problems import problem_aging
from milepost.plans.incidents.records import read_clean_records
from milepost.plans.sheets.dimensions import project_accounts, read_mapping
from milepost.sources.warehouse import read_source, read_sources
from milepost.sources.workspace import stage_measured

# Distinct-count sketches keep 2**14 hashes: exact below that, with a standard error of 0.8% above.
SKETCH_BITS = 14
AFFECTED_DAYS = 28

# Minimum share of history rows, per thousand, for a customer to count as a heavy hitter.
HEAVY_HITTER_PER_MILLE = 2


def build_service_overview(
    accounts_df: DataFrame,
    clean_df: DataFrame,
    problem_states_df: DataFrame,
    mapping_df: DataFrame,
    projects_df: DataFrame,
) -> DataFrame:
    """Summarise incidents, problems and projects per account. Inputs are aggregated by account before joining."""
    name_counts_df = (
        accounts_df.filter("system_id IS NOT NULL")
        .groupBy("system_id", "account_name")
        .agg(F.count("account_name").alias("uses"))
    )
    names_df = name_counts_df.groupBy("system_id").agg(
        F.expr("min(struct(-uses, account_name)).account_name AS account_name")
    )
    incident_stats_df = clean_df.groupBy(F.expr("company AS system_id")).agg(
        F.expr("count(*) AS incident_count"),
        F.expr("count_if(is_active) AS active_incidents"),
        F.expr("max(opened_on_timestamp) AS last_incident_at"),
    )
    problem_counts_df = (
        problem_states_df.filter("state = 'open'")
        .groupBy(F.expr("company_id AS system_id"))
        .agg(F.expr("count(*) AS open_problems"))
    )
    valid_mapping_df = null_safe_join(
        project_accounts(mapping_df),
        projects_df.select("project_id"),
        "project_id",
        "left_semi",
    )
    project_counts_df = valid_mapping_df.groupBy(F.expr("company AS system_id")).agg(
        F.expr("count(*) AS mapped_projects")
    )
    overview_df = (
        names_df.join(incident_stats_df, "system_id", "left")
        .join(problem_counts_df, "system_id", "left")
        .join(project_counts_df, "system_id", "left")
    )
    return overview_df.fillna(
        0, ["incident_count", "active_incidents", "open_problems", "mapped_projects"]
    )


def estimate_affected_accounts(
    incidents_df: DataFrame, period: Period, window_days: int = AFFECTED_DAYS
) -> DataFrame:
    """Count incident rows and approximate distinct companies over the trailing ``window_days`` for each day.

    Rows are scanned once into daily theta sketches, and only the sketches are merged across the window.
    A merged sketch depends only on the set of companies, not on row order or duplicates.
    """
    offset = to_epoch_days("opened_on_timestamp") - to_epoch_days(period.first)
    filtered_df = incidents_df.filter(
        F.col("company").isNotNull() & offset.between(1 - window_days, period.days - 1)
    )
    # Hash companies first because the sketch ignores empty strings.
    daily_df = filtered_df.groupBy(offset.alias("opened")).agg(
        F.count("*").alias("row_count"),
        F.theta_sketch_agg(F.xxhash64("company"), SKETCH_BITS).alias("companies"),
    )
    exploded_df = daily_df.selectExpr(
        "*", f"explode(sequence(opened, opened + {window_days - 1})) AS offset"
    )
    rolling_df = exploded_df.groupBy("offset").agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("companies", SKETCH_BITS)).alias(
            "account_estimate"
        ),
    )
    calendar_df = (
        incidents_df.sparkSession.range(period.days)
        .toDF("offset")
        .join(rolling_df, "offset", "left")
        .fillna(0)
    )
    day = F.date_add(F.lit(period.first), F.expr("int(offset)"))
    return calendar_df.select(day.alias("day"), "row_count", "account_estimate")


def find_heavy_hitter_accounts(
    history_df: DataFrame, min_per_mille: int = HEAVY_HITTER_PER_MILLE
) -> DataFrame:
    """Return companies that account for at least ``min_per_mille`` of every thousand history rows.

    Partial aggregation before the shuffle makes exact counts no more expensive than a sketch.
    """
    counts_df = (
        history_df.filter("company IS NOT NULL")
        .groupBy("company")
        .agg(F.count("*").alias("row_estimate"))
    )
    counts_df, metrics = stage_measured(counts_df, total=F.sum("row_estimate"))
    counts_df = counts_df.withColumn(
        "total_rows", F.lit(metrics["total"]).cast("bigint")
    )
    return counts_df.filter(f"row_estimate * 1000 >= total_rows * {min_per_mille}")


def account_service_overview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise each customer's incidents, open problems and projects for account managers."""
    accounts_df, projects_df = read_sources(
        spark, source_dir, "customer_accounts", "projects"
    )
    clean_df = read_clean_records(spark, source_dir)
    problem_states_df = problem_aging(spark, source_dir)
    return build_service_overview(
        accounts_df,
        clean_df,
        problem_states_df,
        read_mapping(spark, source_dir),
        projects_df,
    )


def approx_affected_accounts(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate the number of customers with incidents over a rolling four-week window."""
    return estimate_affected_accounts(
        read_source(spark, source_dir, "incidents"), completed_days(run_date)
    )


def approx_heavy_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the customers that contribute the most rows to the incident history."""
    return find_heavy_hitter_accounts(
        read_source(spark, source_dir, "incident_history")
    )
