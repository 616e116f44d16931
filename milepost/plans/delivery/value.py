"""Project net value, calculated from project orders."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.money import (
    HOME_CURRENCY,
    order_amount,
    order_currency,
    to_euros,
)
from milepost.sources.warehouse import read_sources
from milepost.sources.workspace import stage_measured

log = logging.getLogger(__name__)

VALUE_SOURCES = ("projects", "project_orders", "exchange_rates")


def join_exchange_rates(orders_df: DataFrame, rates_df: DataFrame) -> DataFrame:
    """Parse each order's amount and currency, and join its rate (``factor`` euros per ``quotation_per`` units).

    A missing currency is treated as euros. An unknown currency gets a null factor.
    """
    value_col = "project_order_net_value"
    parsed_df = orders_df.withColumns(
        {"amount": order_amount(value_col), "currency": order_currency(value_col)}
    )
    return parsed_df.join(rates_df, F.expr("currency = iso_code"), "left").selectExpr(
        "order_number",
        "project_id",
        "amount",
        "currency",
        "iso_code",
        f"if(currency IS NULL OR currency = '{HOME_CURRENCY}', 1BD, eur) AS factor",
        "coalesce(quotation_per, 1) AS quotation_per",
    )


def reported_value() -> Column:
    """Return the aggregate expression for the reported euro value of a group of orders.

    The total is converted at a single rate, built from the maximum ``factor`` and the maximum ``quotation_per``.
    This is exact for one currency; :func:`compute_conversion_differences` measures the error for mixed currencies.
    """
    return to_euros(
        "sum(amount)", "max(factor)", "max(quotation_per)", digits=10, places=0
    )


def compute_order_totals(priced_orders_df: DataFrame) -> DataFrame:
    """Aggregate order count, total, currency and euro value per project. Also supports streaming DataFrames."""
    return (
        priced_orders_df.filter("project_id IS NOT NULL")
        .groupBy("project_id")
        .agg(
            F.count("*").alias("order_count"),
            F.sum("amount").alias("curr_net_value"),
            F.max("iso_code").alias("currency_code"),
            reported_value().alias("net_value"),
        )
    )


def with_net_value(
    projects_df: DataFrame, orders_df: DataFrame, rates_df: DataFrame
) -> DataFrame:
    """Add order totals to each project. Orders are pre-aggregated to avoid joining each one to a wide row."""
    return projects_df.join(
        compute_order_totals(join_exchange_rates(orders_df, rates_df)),
        "project_id",
        "left",
    ).fillna({"order_count": 0})


def compute_conversion_differences(
    projects_df: DataFrame, priced_orders_df: DataFrame
) -> DataFrame:
    """Compare the reported value with the sum of per-order conversions for mixed-currency projects."""
    converted_df = priced_orders_df.withColumn(
        "euros", to_euros("amount", "factor", "quotation_per", digits=28, places=2)
    )
    totals_df = converted_df.groupBy("project_id").agg(
        F.expr(
            f"count(DISTINCT if(amount IS NULL, NULL, coalesce(currency, '{HOME_CURRENCY}'))) AS currency_count"
        ),
        F.expr("count(amount) - count(euros) AS unconverted_orders"),
        F.sum("euros").alias("converted_value"),
        reported_value().alias("reported_value"),
    )
    mixed_currency_df = totals_df.filter("currency_count > 1").join(
        projects_df, "project_id", "left_semi"
    )
    return mixed_currency_df.withColumn(
        "gap", F.expr("CAST(reported_value - converted_value AS DECIMAL(38, 2))")
    )


def order_value_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse order values, join exchange rates and log the number of unparseable amounts."""
    orders_df, rates_df = read_sources(
        spark, source_dir, "project_orders", "exchange_rates"
    )
    priced_orders_df, counts = stage_measured(
        join_exchange_rates(orders_df, rates_df),
        orders=F.count("*"),
        readable=F.count("amount"),
    )
    log.info(
        "%d of %d orders have no readable amount",
        counts["orders"] - counts["readable"],
        counts["orders"],
    )
    return priced_orders_df


def project_net_value(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each project's order total and net value in euros."""
    net_value_df = with_net_value(*read_sources(spark, source_dir, *VALUE_SOURCES))
    return net_value_df.select(
        "project_id", "order_count", "curr_net_value", "currency_code", "net_value"
    )


def mixed_currency_gap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the conversion error for projects with orders in multiple currencies."""
    projects_df, orders_df, rates_df = read_sources(spark, source_dir, *VALUE_SOURCES)
    return compute_conversion_differences(
        projects_df, join_exchange_rates(orders_df, rates_df)
    )
