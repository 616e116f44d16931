"""Publish predictions and their evaluation metrics."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.sources.tables import Table

log = logging.getLogger(__name__)


def error_table(predictions_table: Table) -> Table:
    return Table(predictions_table.spark, f"{predictions_table.path}_errors")


def publish_scored_predictions(
    table: Table, predictions_df: DataFrame, model_error: Column, baseline_error: Column
) -> DataFrame:
    """Write predictions with their ``baseline`` column, plus a separate table of mean model and baseline errors.

    Only rows with a known outcome are evaluated. Returns the predictions without the baseline.
    """
    table.replace(predictions_df)
    published_df = table.read()
    metrics_table = error_table(table)
    metrics_table.replace(
        published_df.agg(
            F.count(model_error).alias("scored_rows"),
            F.avg(model_error).alias("model_error"),
            F.avg(baseline_error).alias("baseline_error"),
        )
    )
    log.info(
        "%s: over %d rows the model's error is %s, the baseline's %s",
        table.path,
        *metrics_table.read().first(),
    )
    return published_df.drop("baseline")
