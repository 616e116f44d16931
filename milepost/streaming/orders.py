"""Streaming job that updates project values as orders are booked."""

from pyspark.sql import DataFrame, SparkSession

from milepost.plans.delivery.value import compute_order_totals, join_exchange_rates
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_sources, stream_source
from milepost.sources.workspace import stage
from milepost.streaming.runner import BATCH_BYTES, run_available_now
from milepost.streaming.sinks import KeyedTable

ORDER_TOTALS_TABLE = "project_order_totals"


def stream_project_net_value(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Maintain the order total and euro value of every project that has orders.

    An order may arrive before its project record. Its total is then stored but hidden until a later micro-batch
    matches it to the project.
    """
    view_query = "SELECT * EXCEPT (is_known) FROM {} WHERE is_known"
    totals = KeyedTable(
        output_table(spark, output_dir, ORDER_TOTALS_TABLE),
        ["project_id"],
        shown=view_query,
    )
    projects, rates = read_sources(spark, source_dir, "projects", "exchange_rates")
    known_ids = projects.selectExpr("project_id", "true AS is_known")

    def upsert_totals(batch_df: DataFrame, batch_id: str) -> None:
        updates = batch_df.join(known_ids, "project_id", "left")
        if totals.table.exists():
            updates = stage(updates)
            unmatched = totals.read().filter("is_known IS NULL").drop("is_known")
            updates = updates.unionByName(
                unmatched.join(updates, "project_id", "left_anti").join(
                    known_ids, "project_id"
                )
            )
        totals.upsert(updates, batch_id)

    orders = stream_source(spark, source_dir, "project_orders", batch_bytes)
    run_available_now(
        compute_order_totals(join_exchange_rates(orders, rates)),
        totals.table,
        upsert_totals,
    )
    return totals.read().drop("is_known").join(projects, "project_id", "left_semi")
