"""Current KPI targets, exposed as literals for use in query plans."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.plans.sheets.dimensions import threshold_rows, get_current_thresholds
from milepost.sources.warehouse import read_source


class Targets:
    """Thresholds by KPI name. A missing threshold is null, so comparisons against it evaluate to null."""

    def __init__(self, thresholds: Mapping[str, int | None]) -> None:
        self.thresholds = thresholds

    @classmethod
    def of(cls, thresholds: DataFrame) -> "Targets":
        """Collect the current thresholds from the threshold table: one value for each of the sheet's 22 columns."""
        return cls(dict(get_current_thresholds(thresholds).collect()))

    @classmethod
    def read(cls, spark: SparkSession, source_dir: str) -> "Targets":
        return cls.of(threshold_rows(read_source(spark, source_dir, "sheet_rows")))

    def __getitem__(self, kpi_name: str) -> Column:
        return F.expr(self.sql(kpi_name))

    def sql(self, kpi_name: str) -> str:
        threshold = self.thresholds.get(kpi_name)
        return f"int({'NULL' if threshold is None else threshold})"
