"""Register the refreshed tables under stable names in the Spark catalog for SQL-only dashboards."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.operators.joins import union_all
from milepost.periods import RUN_DATE
from milepost.plans.daily import daily_refresh_run
from milepost.plans.delivery import report
from milepost.plans.incidents import history, problems, records
from milepost.plans.sheets import dimensions
from milepost.plans.testing import results
from milepost.sources.tables import output_table
from milepost.sources.workspace import output_folder, stage

NAMESPACE = "milepost"

# Maps the view names that dashboards query to the published tables.
CATALOG_NAMES = {
    "problem_snapshot": problems.PROBLEM_TABLE,
    "incident_snapshot": records.INCIDENT_TABLE,
    "incident_history": history.HISTORY_TABLE,
    "delivery_report": report.REPORT_TABLE,
    "delivery_history": report.REPORT_HISTORY_TABLE,
    "test_result_fact": results.RESULT_TABLE,
    "test_result_history": results.RESULT_HISTORY_TABLE,
    "mapping_dimension": dimensions.MAPPING_TABLE,
    "threshold_dimension": dimensions.THRESHOLD_TABLE,
}


def describe_catalog_table(
    spark: SparkSession, namespace: str, name: str, run_date: date
) -> DataFrame:
    """Query a catalog table with SQL and return its columns, row count and count of rows loaded on ``run_date``."""
    df = spark.sql(f"SELECT * FROM {namespace}.{name}")
    audit_cols = [
        column for column in ("load_date", "load_timestamp") if column in df.columns
    ]
    loaded_count = (
        F.count_if(F.to_date(audit_cols[0]) == run_date)
        if audit_cols
        else F.lit(None).cast("bigint")
    )
    return df.select(
        F.lit(run_date).alias("run_date"),
        F.lit(name).alias("table_name"),
        F.lit(df.columns).alias("column_names"),
        F.count("*").alias("row_count"),
        loaded_count.alias("loaded_rows"),
    )


def catalog_refresh(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Run the daily refresh, register its tables in a catalog namespace, and return a summary of each.

    Each catalog entry is a view over its table's files. The view is updated by every successful write from
    any job, and never by a failed one.
    """
    output_dir = output_folder(spark, output_dir)
    tables = {
        f"{namespace}.{name}": output_table(spark, output_dir, table)
        for name, table in CATALOG_NAMES.items()
    }
    previous_versions = {view: table.version() for view, table in tables.items()}
    daily_refresh_run(spark, source_dir, output_dir, run_date)
    for view, table in tables.items():
        view_updated = (
            view in previous_versions[view].views
            and table.version().number > previous_versions[view].number
        )
        if not view_updated:
            table.expose(view)
    return stage(
        union_all(
            *(
                describe_catalog_table(spark, namespace, name, run_date)
                for name in CATALOG_NAMES
            )
        )
    )


def catalog_table_publish(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    run_date: date = RUN_DATE,
    days: int = 2,
    namespace: str = NAMESPACE,
) -> DataFrame:
    """Refresh the catalog for ``days`` consecutive dates from ``run_date`` and return each run's table summaries."""
    output_dir = output_folder(spark, output_dir)
    dates = (run_date + timedelta(days=offset) for offset in range(days))
    return union_all(
        *(
            catalog_refresh(spark, source_dir, output_dir, day, namespace)
            for day in dates
        )
    )
