"""Incremental runs into the same output directory preserve existing data and pick up late-arriving data."""

import random
from collections import Counter
from dataclasses import replace
from datetime import date
from unittest.mock import Mock

import pytest

from milepost.errors import SourceError, TableError
from milepost.operators.dated_history import DatedHistory
from milepost.plans.catalog import CATALOG_NAMES, catalog_refresh
from milepost.plans.daily import REFRESHED_SOURCES, daily_refresh_run
from milepost.plans.delivery.report import PublishedReport, ReportSources
from milepost.plans.incidents import history
from milepost.plans.kpis.acceptance import uat_test_rework
from milepost.plans.sheets.dimensions import (
    MAPPING_TABLE,
    read_combined_dimensions,
    landed_sheets_load,
    mapping_dimension_load,
)
from milepost.plans.testing.results import (
    RESULT_HISTORY_TABLE,
    RESULT_TABLE,
    result_fact_refresh,
    result_history_upsert,
)
from milepost.sources import catalog
from milepost.sources.delimited import write_sheet_files
from milepost.sources.tables import Table, output_table, list_published_tables
from milepost.streaming.history import stream_incident_history_upsert
from tests.builders import (
    row_multiset,
    make_test_run_responses,
    make_df,
    in_scope,
    write_sources,
    make_mapping_sheet,
    make_portfolio_sources,
    make_threshold_sheet,
)
from tests.test_history import SOURCE_SCHEMA, SPEC, load_row_by_row, random_records

JUNE_17 = date(2025, 6, 17)
JUNE_24 = date(2025, 6, 24)
JULY_1 = date(2025, 7, 1)
JULY_2 = date(2025, 7, 2)
EXISTING_HISTORY = [
    {
        "incident_number": "i",
        "priority": "P4",
        "is_current": True,
        "load_date": date(2025, 1, 1),
    }
]


def write_incident_sources(base_dir, **columns):
    return write_sources(
        base_dir,
        incident_history=EXISTING_HISTORY,
        incidents=[{"incident_number": "i", **columns}],
    )


def read_published_rows(spark, output_dir):
    return {
        name: row_multiset(table.read())
        for name, table in list_published_tables(spark, str(output_dir)).items()
    }


def test_incremental_daily_refresh_matches_full_refresh(spark, tmp_path):
    sheets = [
        *make_mapping_sheet(["a", "", "", "1"], ["b", "", "", "2"]),
        *make_threshold_sheet(nps=1),
    ]
    responses = [
        response
        for project in (1, 2)
        for day, outcome in [(JUNE_24, "Failed"), (JULY_1, "Passed")]
        for response in make_test_run_responses(
            day, [{"id": project, "resultText": outcome}, {"name": "no id"}], project
        )
    ]
    sources = dict.fromkeys(REFRESHED_SOURCES, ()) | {
        "sheet_rows": sheets[:2],
        "api_responses": responses[:5],
    }
    daily_refresh_run(
        spark, write_sources(tmp_path, **sources), str(tmp_path / "halves")
    )

    source_dir = write_sources(
        tmp_path, sheet_rows=sheets[2:], api_responses=responses[5:]
    )
    for name in ("halves", "whole"):
        daily_refresh_run(spark, source_dir, str(tmp_path / name))
    expected = read_published_rows(spark, tmp_path / "whole")
    assert expected[RESULT_HISTORY_TABLE].total() == 8
    assert read_published_rows(spark, tmp_path / "halves") == expected

    version_files = sorted((tmp_path / "whole").rglob("*.json"))
    assert uat_test_rework(spark, source_dir, str(tmp_path / "whole")).count() == 2
    assert sorted((tmp_path / "whole").rglob("*.json")) == version_files


def test_refresh_without_new_data_reuses_files_and_registers_each_view_once(
    spark, tmp_path, monkeypatch
):
    sheets = [
        *make_mapping_sheet(["a", None, "", "1"], []),
        *make_threshold_sheet(nps=1),
    ]
    responses = make_test_run_responses(JULY_1, [{"id": 1}, {"name": "no id"}])
    sources = dict.fromkeys(REFRESHED_SOURCES, ()) | {
        "sheet_rows": sheets * 2,
        "api_responses": responses * 2,
    }
    source_dir = write_sources(tmp_path, **sources)
    output_dir = str(tmp_path / "out")
    table_names = ("mapping_dimension", "threshold_dimension", "test_result_fact")
    tables = [
        output_table(spark, output_dir, CATALOG_NAMES[name]) for name in table_names
    ]
    catalog_refresh(spark, source_dir, output_dir, JULY_1, "quiet")
    initial_parts = [table.version().parts for table in tables]

    point_view_spy = Mock(wraps=catalog.point_view)
    monkeypatch.setattr(catalog, "point_view", point_view_spy)
    spark.sql("DROP VIEW quiet.test_result_fact")
    counts_df = catalog_refresh(spark, source_dir, output_dir, JULY_2, "quiet")
    assert [table.version().parts for table in tables] == initial_parts
    assert {table.version().run_id for table in tables} == {JULY_2.isoformat()}
    assert sorted(call.args[1] for call in point_view_spy.mock_calls) == sorted(
        f"quiet.{name}" for name in CATALOG_NAMES
    )
    row_counts = dict(counts_df.select("table_name", "row_count").collect())
    assert [row_counts[name] for name in table_names] == [4, 2, 2]


def test_reprocesses_corrected_sheets_and_responses_with_existing_ids(spark, tmp_path):
    output_dir, (*list_responses, contents_response) = str(
        tmp_path / "out"
    ), make_test_run_responses(JUNE_24, [{"id": 1, "resultText": "Open"}])
    for day, number, outcome in [(JULY_1, "1.5", "Failed"), (JULY_2, "1", "Passed")]:
        sheets = make_mapping_sheet(["a", "", "", "1"]) + make_mapping_sheet(
            ["b", "", "", number], upload_id=2
        )
        responses = [
            *list_responses,
            contents_response
            | {"body": contents_response["body"].replace("Open", outcome)},
        ]
        source_dir = write_sources(
            tmp_path / outcome, sheet_rows=sheets, api_responses=responses
        )
        mapping_dimension_load(spark, source_dir, output_dir, day)
        result_fact_refresh(spark, source_dir, output_dir, day)
    assert output_table(spark, output_dir, MAPPING_TABLE).read().count() == 2
    assert (
        output_table(spark, output_dir, RESULT_TABLE).read().first().execution_result
        == "Passed"
    )


def test_row_with_null_upload_id_is_loaded_once_per_date(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        sheet_rows=[(None, *row[1:]) for row in make_mapping_sheet(["a", "", "", "1"])],
    )
    loaded_dfs = (
        mapping_dimension_load(spark, source_dir, str(tmp_path / "out"), day)
        for day in (JULY_1, JULY_1, JULY_2)
    )
    assert [df.count() for df in loaded_dfs] == [1, 1, 2]


@pytest.mark.parametrize(
    "spec", [SPEC, replace(SPEC, insert_keyless=True)], ids=["keyed", "keyless too"]
)
def test_reprocessing_dates_matches_loading_each_date_once(spark, tmp_path, spec):
    rng = random.Random(26)
    dated_history = DatedHistory(Table(spark, str(tmp_path / "history")), spec)
    records_by_date = {}
    for changed_dates in ([JUNE_17, JULY_1], [JULY_2], [JUNE_24], [JULY_1]):
        records_by_date |= {day: random_records(rng, 120) for day in changed_dates}
        pending = dated_history.pending(
            {day: str(hash(tuple(rows))) for day, rows in records_by_date.items()}
        )
        assert list(pending) == sorted(
            day for day in records_by_date if day >= changed_dates[0]
        )
        previous_version = dated_history.table.version().number
        rows = [(*row, day) for day in pending for row in records_by_date[day]]
        dated_history.merge(
            make_df(spark, {**SOURCE_SCHEMA, "load_date": "date"}, rows), pending
        )

        expected = []
        for day in sorted(records_by_date):
            expected = load_row_by_row(expected, records_by_date[day], spec, day)
        assert row_multiset(dated_history.table.read()) == Counter(expected)
        assert dated_history.table.version().number == previous_version + 1


def test_missing_old_fetches_raise_only_when_needed_for_reprocessing(spark, tmp_path):
    def upsert_history_for_date(day):
        responses = make_test_run_responses(day, [{"id": day.day}])
        sheets = make_mapping_sheet(["a", "", "", "1"])
        source_dir = write_sources(
            tmp_path / str(day), api_responses=responses, sheet_rows=sheets
        )
        return result_history_upsert(spark, source_dir, str(tmp_path / "out"))

    upsert_history_for_date(JUNE_17)
    assert upsert_history_for_date(JULY_1).count() == 2
    with pytest.raises(SourceError, match="2025-07-01"):
        upsert_history_for_date(JUNE_24)


def test_late_arriving_invalid_row_removes_previously_loaded_sheet(spark, tmp_path):
    invalid_sheet = make_mapping_sheet(["a", "", "", "1"], ["b", "", "", "1.5"])
    valid_sheet = make_mapping_sheet(["c"], upload_id=2)
    output_dir = str(tmp_path / "out")
    assert (
        mapping_dimension_load(
            spark,
            write_sources(tmp_path, sheet_rows=invalid_sheet[:2] + valid_sheet),
            output_dir,
        ).count()
        == 2
    )
    loaded_df = mapping_dimension_load(
        spark, write_sources(tmp_path, sheet_rows=invalid_sheet[2:]), output_dir
    )
    assert loaded_df.collect() == [(2, 1, "c", None, None, None)]


def test_sheet_files_load_incrementally(spark, tmp_path):
    extra_column_sheet = make_mapping_sheet([*"12345"], upload_id=2)
    batches = {
        "first": make_mapping_sheet(["a"], []) + extra_column_sheet,
        "second": make_threshold_sheet(sow=7),
    }
    for name, sheets in batches.items():
        write_sheet_files(make_df(spark, "sheet_rows", sheets), str(tmp_path / name))
    for name in ("first", "second", "second"):
        landed_sheets_load(spark, str(tmp_path / name), str(tmp_path / "out"))

    assert sorted(read_combined_dimensions(spark, str(tmp_path / "out")).collect()) == [
        (1, "Sheet1", 1, "a", None, None, None, None),
        (1, "Sheet1", 2, None, None, None, None, None),
        (20, "Thresholds", 1, None, None, None, None, [None, 7, *[None] * 20]),
    ]
    assert (
        output_table(spark, str(tmp_path / "out"), f"{MAPPING_TABLE}_rejected")
        .read()
        .first()
        .upload_id
        == 2
    )


def test_same_day_hash_cdc_rerun_preserves_earlier_rows(spark, tmp_path):
    for run, priority in enumerate(["P2", "P1", "P1"]):
        source_dir = write_incident_sources(tmp_path / str(run), priority=priority)
        history.incident_hash_cdc_append(spark, source_dir, str(tmp_path / "out"))
    change_log_df = output_table(
        spark, str(tmp_path / "out"), history.CHANGE_LOG_TABLE
    ).read()
    assert sorted(row.priority for row in change_log_df.collect()) == ["P1", "P2", "P4"]


def test_strict_jobs_write_to_separate_tables(spark, tmp_path):
    source_dir = write_incident_sources(tmp_path, priority="P4", is_active=False)
    for job in (
        history.incident_full_hash_append,
        history.incident_hash_cdc_append,
        history.incident_history_strict_upsert,
        history.incident_history_upsert,
    ):
        job(spark, source_dir, str(tmp_path / "out"))
    assert {
        name: rows.total()
        for name, rows in read_published_rows(spark, tmp_path / "out").items()
        if rows
    } == {
        history.FULL_CHANGE_LOG_TABLE: 2,
        history.CHANGE_LOG_TABLE: 1,
        history.AUDIT_TRAIL_TABLE: 2,
        history.HISTORY_TABLE: 1,
    }


def test_streaming_upsert_matches_batch_upsert_over_two_days(spark, tmp_path):
    for day, priority in [(JULY_1, "P2"), (JULY_2, "P1")]:
        source_dir = write_incident_sources(tmp_path / priority, priority=priority)
        streamed_df = stream_incident_history_upsert(
            spark, source_dir, str(tmp_path / "stream"), day
        )
        batch_df = history.incident_history_upsert(
            spark, source_dir, str(tmp_path / "batch"), day
        )
    assert row_multiset(streamed_df) == row_multiset(batch_df)
    assert row_multiset(streamed_df.select("priority", "is_current")) == Counter(
        [("P4", False), ("P2", False), ("P1", True)]
    )

    late_source_dir = write_sources(tmp_path / "P2", incidents=[("too late",)])
    with pytest.raises(TableError, match="Another load"):
        stream_incident_history_upsert(
            spark, late_source_dir, str(tmp_path / "stream"), JULY_1
        )
    assert row_multiset(
        history.incident_history_compaction(spark, source_dir, str(tmp_path / "stream"))
    ) == row_multiset(batch_df)


def test_backfill_keeps_latest_report_published(spark, tmp_path):
    sources = ReportSources.read(
        spark, write_sources(tmp_path, **make_portfolio_sources(in_scope("a")))
    )
    report = PublishedReport(spark, str(tmp_path / "out"))
    report.refresh(sources, JULY_1)
    report.backfill(sources, [JUNE_17, JULY_1])
    assert report.current.read().first().load_timestamp.date() == JULY_1
    assert sorted(
        row.load_timestamp.date() for row in report.history.read().collect()
    ) == [JUNE_17, JULY_1]
