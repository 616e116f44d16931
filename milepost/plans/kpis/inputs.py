"""KPI inputs, read from the tables published by the daily refresh or built from their sources."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.concurrency import run_concurrently
from milepost.periods import RUN_DATE
from milepost.plans.delivery.report import REPORT_TABLE, build_current_report
from milepost.plans.incidents.records import (
    INCIDENT_TABLE,
    clean_records,
    read_clean_records,
)
from milepost.plans.kpis.targets import Targets
from milepost.plans.sheets.dimensions import (
    MAPPING_TABLE,
    THRESHOLD_TABLE,
    read_mapping,
)
from milepost.plans.testing.api import get_fetch_dates, filter_latest_fetch
from milepost.plans.testing.records import read_fetches
from milepost.plans.testing.results import (
    RESULT_HISTORY_TABLE,
    RESULT_TABLE,
    extract_results,
    build_result_history,
)
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import stage


@dataclass(frozen=True)
class KpiInputs:
    """Readers for KPI inputs. If ``published_dir`` is set, its tables are reused read-only instead of being rebuilt."""

    spark: SparkSession
    source_dir: str
    published_dir: str | None = None
    run_date: date = RUN_DATE

    def together(self, *readers: Callable[[], object]) -> list:
        """Run the given reader methods concurrently and return their results."""
        return run_concurrently(self.spark, *readers)

    def targets(self) -> Targets:
        if self.published_dir:
            return Targets.of(self._published(THRESHOLD_TABLE))
        return Targets.read(self.spark, self.source_dir)

    def mapping(self) -> DataFrame:
        return (
            self._published(MAPPING_TABLE)
            if self.published_dir
            else read_mapping(self.spark, self.source_dir)
        )

    def report(self) -> DataFrame:
        if self.published_dir:
            return self._published(REPORT_TABLE)
        return build_current_report(self.spark, self.source_dir, self.run_date)

    def projects(self) -> DataFrame:
        """Read all projects, reported or not, from the source, since no published table contains them all."""
        return read_source(self.spark, self.source_dir, "projects")

    def go_lives(self) -> DataFrame:
        """Return go-live and transfer-to-support dates, covering at least the reported projects."""
        if not self.published_dir:
            return self.projects()
        date_exprs = (
            f"project_{milestone}_actual_date AS actual_{milestone}_date"
            for milestone in ("gld", "tts")
        )
        return self.report().selectExpr("project_id", *date_exprs)

    def incidents(self) -> DataFrame:
        """Return the cleaned incident records."""
        if self.published_dir:
            return clean_records(self._published(INCIDENT_TABLE))
        return read_clean_records(self.spark, self.source_dir)

    def latest_results(self) -> DataFrame:
        if self.published_dir:
            return self._published(RESULT_TABLE)
        responses, project_ids = read_fetches(self.spark, self.source_dir)
        return extract_results(filter_latest_fetch(responses), project_ids)

    def result_history(self) -> DataFrame:
        return (
            self._published(RESULT_HISTORY_TABLE)
            if self.published_dir
            else self.results_and_history()[1]
        )

    def results_and_history(self) -> tuple[DataFrame, DataFrame]:
        """Return the latest results and the result history, parsing the responses at most once."""
        if self.published_dir:
            return self.latest_results(), self.result_history()
        responses, project_ids = read_fetches(self.spark, self.source_dir)
        results = stage(extract_results(responses, project_ids))
        return results.filter(
            F.col("fetch_date").isin(get_fetch_dates(responses)[-1:])
        ), build_result_history(results)

    def _published(self, table_name: str) -> DataFrame:
        return output_table(self.spark, self.published_dir, table_name).read()
