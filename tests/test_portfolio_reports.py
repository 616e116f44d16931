"""Test the delivery portfolio reports against manually calculated results."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from itertools import pairwise

import pytest

from milepost.definitions import load_sql_definition
from milepost.functions.labels import SOW_APPROVED
from milepost.jobs import JOBS
from milepost.sources.schemas import SOURCES
from milepost.sources.tables import output_table
from tests.builders import (
    FETCH_DATE,
    row_multiset,
    by_key,
    make_test_run_responses,
    in_scope,
    write_sources,
    make_mapping_sheet,
    make_portfolio_sources,
    make_threshold_sheet,
)
from tests.compare import connect_duckdb

NORTH, SOUTH = "North Europe", "South Europe"
MAY, JUNE, JULY = (date(2025, month, 1) for month in (5, 6, 7))


def at(month, day, hour=0):
    return datetime(2025, month, day, hour)


def test_rollup_level_distinguishes_null_region_from_subtotal(run_job):
    sources = make_portfolio_sources(
        in_scope(
            "a",
            country_name="Spain",
            domain="x",
            planned_gld_date=at(5, 1),
            actual_gld_date=at(5, 2),
        ),
        in_scope("b", country_name="Spain", domain="X", planned_hours=2.5),
        in_scope("c"),
        {"project_id": "unreported"},
        a=10,
        b=5,
        unreported=99,
    )
    assert row_multiset(run_job("portfolio_value_rollup", **sources)) == Counter(
        [
            (0, None, None, None, 3, 15, 3, 1, 1),
            (1, SOUTH, None, None, 2, 15, 3, 1, 1),
            (2, SOUTH, "Spain", None, 2, 15, 3, 1, 1),
            (3, SOUTH, "Spain", "x", 1, 10, None, 1, 1),
            (3, SOUTH, "Spain", "X", 1, 5, 3, 0, 0),
            *((level, None, None, None, 1, None, None, 0, 0) for level in (1, 2, 3)),
        ]
    )


def test_milestone_counts_as_completed_on_run_date_and_overdue_only_after_due_date(
    run_job,
):
    forecast = {"latest_uat_date": at(6, 27)}
    projects = [
        {
            "project_id": "same day",
            "planned_uat_date": at(6, 10),
            "actual_uat_date": at(6, 10, 23),
        },
        {
            "project_id": "today",
            "planned_uat_date": at(6, 30),
            "actual_uat_date": at(7, 1, 23),
        },
        {
            "project_id": "ahead",
            "planned_uat_date": at(6, 30),
            "actual_uat_date": at(7, 2),
            **forecast,
        },
        {"project_id": "due", "planned_uat_date": at(7, 1)},
        {"project_id": "unplanned", "actual_uat_date": at(6, 1)},
    ]
    assert row_multiset(
        run_job("milestone_monthly_trend", projects=projects)
    ) == Counter(
        [("uat", JUNE, 3, 2, 1, 1, 0.5, -3), ("uat", JULY, 1, 0, 0, 0, None, None)]
    )


def test_high_value_ranking_includes_threshold_and_breaks_ties_by_id(run_job):
    spanish_projects = (
        in_scope(name, country_name="Spain") for name in ("a", "B", "c", "low")
    )
    sources = make_portfolio_sources(
        *spanish_projects,
        in_scope("d"),
        in_scope("e"),
        a=100,
        B=100,
        c=300,
        low=99,
        d=100,
    )
    ranked_df = run_job(
        "high_value_projects",
        **sources,
        sheet_rows=make_threshold_sheet(high_value_projects_dasb=100),
    )
    assert by_key(
        ranked_df.select(
            "project_id", "project_region", "value_rank", "cumulative_value"
        )
    ) == {
        "c": (SOUTH, 1, 300),
        "B": (SOUTH, 2, 400),
        "a": (SOUTH, 3, 500),
        "d": (None, 1, 100),
    }


def test_uat_at_risk_requires_active_project_pending_uat_and_gap_below_threshold(
    run_job,
):
    at_risk_fields = {
        "is_active": True,
        "planned_uat_date": at(6, 21, 23),
        "planned_gld_date": at(6, 30),
    }
    sources = make_portfolio_sources(
        in_scope("tight", **at_risk_fields),
        in_scope("at the limit", **at_risk_fields | {"planned_uat_date": at(6, 20)}),
        in_scope("tested", **at_risk_fields, actual_uat_date=at(6, 1)),
        in_scope("perhaps inactive", **at_risk_fields | {"is_active": None}),
        in_scope("unplanned", is_active=True),
    )
    at_risk_df = run_job(
        "uat_at_risk_projects",
        **sources,
        sheet_rows=make_threshold_sheet(uat_at_risk=10),
    )
    assert at_risk_df.collect() == [("tight", None, None, 9, 1, -1)]


@pytest.fixture
def troubled():
    """Return sources for one project that triggers every health warning and one that triggers none."""
    pending_uat_fields = {"planned_uat_date": at(5, 30), "is_active": True}
    sources = make_portfolio_sources(
        in_scope(
            "bad",
            planned_gld_date=at(6, 1),
            actual_gld_date=at(6, 2),
            **pending_uat_fields,
        ),
        in_scope("quiet", sow_final_available=SOW_APPROVED),
        bad=100,
    )
    limits = dict.fromkeys(
        ["gld_ticket_threshold_p1", "gld_ticket_threshold_p2", "hypercare_incident_p1"],
        0,
    )
    threshold_sheet = make_threshold_sheet(
        **limits,
        hypercare_incident_p2=0,
        uat_pass_rate=50,
        high_value_projects_dasb=100,
    )
    return sources | {
        "sheet_rows": make_mapping_sheet(["bad", "", "c", "1"], ["bad", "", "c", "1"])
        + threshold_sheet,
        "incidents": [
            {
                "incident_number": "i",
                "company": "c",
                "priority": "P1",
                "opened_on_timestamp": at(6, 3),
            }
        ],
        "api_responses": make_test_run_responses(
            FETCH_DATE, [{"id": 1, "resultText": "Failed"}]
        ),
    }


def test_null_metrics_do_not_count_as_warnings(run_job, troubled):
    assert by_key(run_job("project_health_overview", **troubled)) == {
        "bad": (None, 100, "Delayed", "Yes", 0, False, True, 5),
        "quiet": (None, None, "Not Started", "No", None, None, None, 0),
    }


def test_limit_checks_require_only_published_tables(spark, tmp_path, troubled):
    expected = {
        "high_value_projects_dasb": (100, 100, True),
        "uat_at_risk": (2, None, None),
        "gld_ticket_threshold_p1": (1, 0, True),
        "gld_ticket_threshold_p2": (0, 0, False),
        "hypercare_incident_p1": (1, 0, True),
        "hypercare_incident_p2": (0, 0, False),
    }
    output_listings = []
    for source_dir in (write_sources(tmp_path, **troubled), "nowhere"):
        checks_df = JOBS["project_limit_checks"](
            spark, source_dir, str(tmp_path / "out")
        )
        assert (
            by_key(checks_df.select("kpi", "value", "threshold", "beyond")) == expected
        )
        output_listings.append(sorted((tmp_path / "out").rglob("*")))
    assert output_listings[0] == output_listings[1]


@pytest.fixture
def three_runs():
    """Return sources for the May, June and July report runs.

    The May report is empty. From June to July, one project changes region, one is updated, one is removed and one is added.
    """
    june_projects = [
        in_scope("moves", country_name="Spain"),
        in_scope(
            "revised",
            country_name="Spain",
            domain="",
            is_active=True,
            end_date=at(9, 1),
        ),
        in_scope("leaves"),
    ]
    sources = make_portfolio_sources(
        in_scope("moves", country_name="Norway"),
        in_scope(
            "revised",
            country_name="Spain",
            is_active=False,
            end_date=at(9, 1, 12),
            start_date=at(1, 31),
        ),
        in_scope("enters"),
        moves=10,
        revised=20,
        leaves=40,
    )
    sources["project_orders"] += [
        ("on the day", "revised", "3*EUR", at(6, 1)),
        ("undated", "revised", "4*EUR"),
    ]
    snapshots = [
        {"project_id": "unreported", "snapshot_date": MAY},
        in_scope("too new", snapshot_date=JULY),
    ]
    return sources | {
        "project_snapshots": snapshots
        + [project | {"snapshot_date": JUNE} for project in june_projects]
    }


def test_changes_between_runs_are_reported_as_strings(run_job, three_runs):
    assert row_multiset(run_job("delivery_report_changes", **three_runs)) == Counter(
        [
            *(
                (JUNE, MAY, name, "entered", None, None, None)
                for name in ("moves", "revised", "leaves")
            ),
            (JULY, JUNE, "enters", "entered", None, None, None),
            (JULY, JUNE, "leaves", "left", None, None, None),
            (JULY, JUNE, "moves", "changed", "project_country", "Spain", "Norway"),
            (JULY, JUNE, "moves", "changed", "project_region", SOUTH, NORTH),
            (JULY, JUNE, "revised", "changed", "domain", "", None),
            (JULY, JUNE, "revised", "changed", "project_is_active", "true", "false"),
            (
                JULY,
                JUNE,
                "revised",
                "changed",
                "project_start_date",
                None,
                "2025-01-31",
            ),
            (JULY, JUNE, "revised", "changed", "net_value", "20", "27"),
            (JULY, JUNE, "revised", "changed", "curr_net_value", "20.00", "27.00"),
        ]
    )


def test_changes_match_diff_of_independently_built_reports(spark, data_dir):
    def cast_to_string(value):
        return (
            str(value).lower()
            if isinstance(value, bool)
            else None if value is None else str(value)
        )

    def build_reference_report(run_date):
        statement = load_sql_definition("delivery_report_refresh").replace(
            str(JULY), str(run_date)
        )
        snapshot_ctes = f"""WITH projects AS (FROM project_snapshots WHERE snapshot_date = '{run_date}'),
                        project_orders AS (FROM main.project_orders WHERE booked_on_timestamp < '{run_date}')"""
        relation = connect_duckdb(data_dir("sf0.01")).sql(
            f"{snapshot_ctes if run_date < JULY else ''} FROM ({statement})"
        )
        return {
            row["project_id"]: row | {"load_timestamp": None}
            for row in relation.to_arrow_table().to_pylist()
        }

    expected = Counter()
    for previous_date, current_date in pairwise([MAY, JUNE, JULY]):
        old_report, new_report = build_reference_report(
            previous_date
        ), build_reference_report(current_date)
        for project in old_report.keys() ^ new_report.keys():
            expected[
                current_date,
                previous_date,
                project,
                "left" if project in old_report else "entered",
                None,
                None,
                None,
            ] += 1
        for project in old_report.keys() & new_report.keys():
            comparisons = (
                (
                    column,
                    cast_to_string(value),
                    cast_to_string(new_report[project][column]),
                )
                for column, value in old_report[project].items()
            )
            expected.update(
                (current_date, previous_date, project, "changed", *comparison)
                for comparison in comparisons
                if comparison[1] != comparison[2]
            )
    assert (
        row_multiset(JOBS["delivery_report_changes"](spark, data_dir("sf0.01")))
        == expected
    )


def test_value_bridge_reconciles_for_every_region(run_job, three_runs):
    assert row_multiset(run_job("portfolio_value_bridge", **three_runs)) == Counter(
        [
            (JUNE, SOUTH, 0, 2, 30, 0, 0, 0, 30),
            (JUNE, None, 0, 1, 40, 0, 0, 0, 40),
            (JULY, SOUTH, 30, 0, 0, 1, 10, 7, 27),
            (JULY, NORTH, 0, 1, 10, 0, 0, 0, 10),
            (JULY, None, 40, 1, 0, 1, 40, 0, 0),
        ]
    )


def test_utilization_uses_only_latest_time_entry_revision(spark, tmp_path):
    def make_entry(
        entry_id, revision, work_date, total_hours, billable_hours, project="a"
    ):
        return (
            entry_id,
            revision,
            project,
            1,
            work_date,
            *(hours and Decimal(hours) for hours in (total_hours, billable_hours)),
        )

    entries = [
        make_entry(1, 2, date(2025, 6, 30), "0.10", "0.07"),
        make_entry(1, 2, date(2025, 6, 30), "0.10", "0.07"),
        make_entry(1, 1, MAY, "8", "8"),
        make_entry(2, 1, JULY, "0", None),
        make_entry(3, 1, JUNE, "8", "8"),
        make_entry(3, 2, JUNE, "8", "9"),
        make_entry(4, 1, None, "8", "8"),
        make_entry(5, 1, JUNE, "-1", None),
        make_entry(6, 1, JUNE, "8", "8", project="A"),
    ]
    sheets = make_threshold_sheet(billable_utilization=70)
    source_dir = write_sources(
        tmp_path, time_entries=entries, projects=[("a",)], sheet_rows=sheets
    )
    output_dir = str(tmp_path)
    assert row_multiset(
        JOBS["billable_utilization_monthly"](spark, source_dir, output_dir)
    ) == Counter(
        [
            ("a", JUNE, 1, Decimal("0.10"), Decimal("0.07"), 70, True),
            ("a", JULY, 1, 0, 0, None, None),
        ]
    )
    quarantine_df = (
        output_table(spark, output_dir, "time_entry_quarantine")
        .read()
        .select("entry_id", "reason")
    )
    assert by_key(quarantine_df) == {
        3: "more_billed_than_worked",
        4: "no_work_date",
        5: "negative_hours",
    }


def test_account_feedback_counts_once_per_mapped_project(run_job):
    feedback = [
        (1, "a", "x", 9),
        (1, "a", "x", 9),
        (2, None, "x", 6),
        (3, None, "y", 7),
        (4, "a", None, 11),
    ]
    feedback += [(5, "unknown", "x", 0), (6, None, None, 10), (7, "b", "x", None)]
    sheets = make_mapping_sheet(
        ["a", "", "x"], ["a", "", "x"], ["b", "", "x"], ["b", "", "y"], ["c"]
    )
    sheets += make_threshold_sheet(nps=0)
    scores_df = run_job(
        "project_promoter_scores",
        customer_feedback=feedback,
        projects=["a", "b", "c"],
        sheet_rows=sheets,
    )
    assert by_key(scores_df) == {"a": (2, 1, 1, 0, True), "b": (2, 0, 1, -50, False)}


def test_review_outcomes_ignore_case_whitespace_and_input_order(run_job):
    reviews = [
        (2, "a", at(6, 1, 23), "\tREADY "),
        (1, "a", at(6, 1, 23), "sent back"),
        (1, "a", at(6, 1, 23), "sent back"),
        (9, "a", None, "not ready"),
        (3, "b", at(6, 2), "ready"),
        (4, "b", at(6, 3), "postponed"),
        (5, "c", None, "ready"),
        (6, "d", at(6, 1), "sent bac\N{KELVIN SIGN}"),
    ]
    projects = [{"project_id": name, "actual_htd_date": at(6, 1)} for name in "abd"] + [
        {"project_id": "c"}
    ]
    assert by_key(
        run_job("handover_review_outcomes", handover_reviews=reviews, projects=projects)
    ) == {
        "a": (3, 1, "ready", JUNE, False),
        "b": (1, 0, "ready", date(2025, 6, 2), True),
        "c": (1, 0, "ready", None, None),
    }


@pytest.mark.parametrize(
    "name",
    """
    account_service_overview api_schema_drift approx_heavy_accounts billable_utilization_monthly case_coverage
    case_detail_records case_steps close_note_themes delivery_report_changes fetch_summary handover_review_outcomes
    high_value_projects incident_backlog_daily incident_change_rule_audit incident_history_audit
    incident_month_end_state incident_reopen_rate link_impact mapping_account_suggestions mapping_integrity
    milestone_monthly_trend portfolio_value_bridge portfolio_value_rollup problem_aging project_health_overview
    project_limit_checks project_promoter_scores uat_at_risk_projects uat_test_progress uat_test_rework
    """.split(),
)
def test_empty_sources_produce_empty_report(run_job, name):
    assert run_job(name, **dict.fromkeys(SOURCES, ())).collect() == []
