"""Problems: the tickets that track the root cause behind incidents."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.dates import MICROS_PER_HOUR, date_of, to_epoch_micros
from milepost.operators.duplicates import greatest_per_key
from milepost.operators.spans import aggregate_events_in_spans
from milepost.periods import RUN_DATE
from milepost.plans.incidents.records import read_clean_records
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_source

PROBLEM_TABLE = "problems"

LOOKBACK_HOURS = 168


def get_problem_states(problems_df: DataFrame, run_date: date) -> DataFrame:
    """Deduplicate problems, keeping the row at the latest lifecycle stage, and derive state and age in days."""
    order_cols = [
        "closed_on_timestamp",
        "resolved_on_timestamp",
        "opened_on_timestamp",
        "priority",
        "company_id",
    ]
    latest_df = greatest_per_key(
        problems_df.filter("problem_number IS NOT NULL"), ["problem_number"], order_cols
    )
    state = """CASE WHEN closed_on_timestamp IS NOT NULL THEN 'closed'
                    WHEN resolved_on_timestamp IS NOT NULL THEN 'resolved'
                    ELSE 'open' END AS state"""
    end_date = F.coalesce(
        date_of("resolved_on_timestamp"),
        date_of("closed_on_timestamp"),
        F.lit(run_date),
    )
    age_days = F.datediff(end_date, date_of("opened_on_timestamp")).alias("age_days")
    return latest_df.select(
        "problem_number",
        "company_id",
        "priority",
        "opened_on_timestamp",
        F.expr(state),
        age_days,
    )


def count_preceding_incidents(
    problem_states_df: DataFrame,
    clean_df: DataFrame,
    lookback_hours: int = LOOKBACK_HOURS,
) -> DataFrame:
    """Count the incidents opened by each problem's customer in the ``lookback_hours`` before the problem opened."""
    opened_micros = to_epoch_micros("opened_on_timestamp")
    intervals_df = problem_states_df.withColumns(
        {
            "company": F.col("company_id"),
            "first": opened_micros - lookback_hours * MICROS_PER_HOUR,
            "last": opened_micros,
        }
    )
    return aggregate_events_in_spans(
        clean_df.withColumn("position", opened_micros),
        intervals_df,
        key="company",
        owner=["problem_number"],
        counts={"incident_count": "true", "p1_count": "priority = 'P1'"},
        latest={"last_incident_number": "incident_number"},
    )


def problem_snapshot_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Overwrite the dashboard's problem table with the current source snapshot, dropping the free-text column."""
    table = output_table(spark, output_dir, PROBLEM_TABLE)
    table.replace(
        read_source(spark, source_dir, "problems").drop("short_description"),
        run_date.isoformat(),
    )
    return table.read()


def problem_aging(
    spark: SparkSession, source_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report how long each problem has been open, or took to resolve."""
    return get_problem_states(read_source(spark, source_dir, "problems"), run_date)


def problem_preceding_incidents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarise the customer's incidents in the week before each problem was opened."""
    return count_preceding_incidents(
        problem_aging(spark, source_dir), read_clean_records(spark, source_dir)
    )
