from collections import Counter
from datetime import date

import pytest

from milepost.cli import main
from milepost.errors import SourceError
from milepost.plans.catalog import catalog_table_publish
from milepost.plans.daily import daily_refresh_run
from milepost.plans.delivery.report import (
    REPORT_HISTORY_TABLE,
    PublishedReport,
    ReportSources,
    Scope,
)
from milepost.sources.tables import output_table, list_published_tables
from tests.builders import row_multiset, write_sources


def test_daily_refresh_fails_before_writing_when_source_is_missing(spark, tmp_path):
    with pytest.raises(SourceError):
        daily_refresh_run(
            spark, write_sources(tmp_path, problems=[]), str(tmp_path / "out")
        )
    assert not (tmp_path / "out").exists()


def test_report_history_contains_each_run_once(spark, data_dir, tmp_path):
    may, june = date(2025, 5, 1), date(2025, 6, 1)
    sources = ReportSources.read(spark, data_dir("sf0.001"))
    report = PublishedReport(spark, str(tmp_path))
    report.refresh(sources, may)
    may_rows = row_multiset(report.current.read())

    report.backfill(sources, [june, may], Scope(practices=["HCIS"]))
    report.refresh(sources, june, Scope(practices=["RI"]))
    june_rows = row_multiset(report.current.read())
    assert 0 < june_rows.total() < may_rows.total()
    assert row_multiset(report.history.read()) == may_rows + june_rows
    assert len(report.history.read().columns) == 55


def test_cli_publishes_job_outputs_and_reports(spark, tmp_path):
    path_args = [
        "--source",
        write_sources(tmp_path, problems=[("p1",), ("p1",)]),
        "--output",
        str(tmp_path / "out"),
    ]
    assert (
        main(["problem_snapshot_refresh", *path_args, "--run-date", "2025-02-03"]) == 0
    )
    assert (
        output_table(spark, path_args[-1], "problems").version().run_id == "2025-02-03"
    )

    assert main(["problem_aging", *path_args, "--run-date", "2025-02-03"]) == 0
    aging_df = output_table(spark, path_args[-1], "problem_aging").read()
    assert row_multiset(aging_df.select("problem_number", "state")) == Counter(
        [("p1", "open")]
    )

    assert main(["project_labels", *path_args]) == 1
    with pytest.raises(SystemExit):
        main(["problem_aging", *path_args])


def test_cli_publishes_result_when_job_writes_only_side_output(spark, tmp_path):
    source_dir = write_sources(tmp_path, incidents=[("i1",), (None,)])
    output_dir = str(tmp_path / "out")
    assert (
        main(["incident_clean_records", "--source", source_dir, "--output", output_dir])
        == 0
    )
    counts = {
        name: table.read().count()
        for name, table in list_published_tables(spark, output_dir).items()
    }
    assert counts == {"incident_clean_records": 1, "incident_quarantine": 1}
