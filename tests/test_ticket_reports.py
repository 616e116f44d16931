"""Test incident, problem and account reports against hand-calculated results."""

from collections import Counter
from datetime import date, datetime

from tests.builders import row_multiset, by_key, make_mapping_sheet

SENTINEL_TIMESTAMP = datetime(1900, 1, 1)


def june_timestamp(day, hour=0):
    return datetime(2025, 6, day, hour)


def version(incident_number, day, **columns):
    return {
        "incident_number": incident_number,
        "load_date": day if isinstance(day, date) else date(2025, 6, day),
        **columns,
    }


def test_history_audit_reports_each_current_flag_violation(run_job):
    history = [
        version("fine", 1, is_current=True),
        *[version("twice", 1, is_current=True)] * 2,
        version("", 1),
        version("stale", 1, is_current=True),
        version("stale", 2, is_current=False),
        version(None, 1),
    ]
    incidents = [("fine",), ("twice",), ("new",), ("new",), (None,)]
    assert row_multiset(
        run_job("incident_history_audit", incident_history=history, incidents=incidents)
    ) == Counter(
        [
            ("twice", "several_current", 2, 2),
            ("", "no_current", 1, 0),
            ("stale", "stale_current", 2, 1),
            ("stale", "gone_from_source", 2, 1),
            ("new", "never_loaded", 0, 0),
        ]
    )


def test_change_detection_rules_differ_on_empty_strings_flags_and_shifted_values(
    run_job,
):
    changes = {
        "same": {},
        "urgent": {"priority": "P1"},
        "emptied": {"close_notes": ""},
        "activated": {"is_active": True},
        "slid": {"priority": None, "contact_type": "P3"},
    }
    incidents = [
        {"incident_number": number, "priority": "P3"} | change
        for number, change in changes.items()
    ]
    history = [version(number, 1, priority="P3") for number in changes]
    audit_df = run_job(
        "incident_change_rule_audit",
        incident_history=history,
        incidents=[*incidents * 2, ("new",)],
    )
    assert row_multiset(audit_df) == Counter(
        [
            ("emptied", False, True, True),
            ("activated", True, True, False),
            ("slid", True, True, False),
        ]
        * 2
    )


def test_month_end_snapshot_includes_versions_loaded_on_or_before_month_end(run_job):
    history = [
        version(
            "a",
            date(2025, 4, 30),
            is_active=True,
            resolved_on_timestamp=SENTINEL_TIMESTAMP,
        ),
        version("a", 1, priority="P1", resolved_on_timestamp=june_timestamp(1)),
        version("b", 30, priority="P1"),
        version("c", date(2025, 7, 1)),
    ]
    assert row_multiset(
        run_job("incident_month_end_state", incident_history=history)
    ) == Counter(
        [
            (date(2025, 4, 30), None, 1, 1, 1),
            (date(2025, 5, 31), None, 1, 1, 1),
            (date(2025, 6, 30), "P1", 2, 0, 1),
        ]
    )


def test_reopens_are_attributed_to_latest_company(run_job):
    resolutions = enumerate(
        [june_timestamp(1), SENTINEL_TIMESTAMP, june_timestamp(3), None], start=1
    )
    history = [
        *(
            version("a", day, resolved_on_timestamp=resolved_at, company=f"c{day}")
            for day, resolved_at in resolutions
        ),
        version("b", 1, priority="P3", company="c4"),
        version(
            "b", 2, priority="P2", company="c4", resolved_on_timestamp=june_timestamp(2)
        ),
        version("c", 1, priority="p3"),
        version("c", 2, priority="P1"),
    ]
    assert by_key(run_job("incident_reopen_rate", incident_history=history)) == {
        "c4": (2, 2, 1, 1, 2, 0.5),
        None: (1, 0, 0, 0, 0, None),
    }


def test_backlog_includes_earlier_incidents_and_covers_every_day(run_job):
    lifecycles = {
        "old": (datetime(2022, 12, 31), datetime(2023, 1, 2), False),
        "last day": (june_timestamp(30, 23), None, True),
        "same day": (june_timestamp(30), june_timestamp(30), False),
        "reversed": (june_timestamp(2), june_timestamp(1), False),
        "abandoned": (june_timestamp(1), SENTINEL_TIMESTAMP, None),
    }
    columns = [
        "incident_number",
        "opened_on_timestamp",
        "resolved_on_timestamp",
        "is_active",
    ]
    incidents = [
        dict(zip(columns, [number, *lifecycle]))
        for number, lifecycle in lifecycles.items()
    ]
    backlog_by_day = by_key(run_job("incident_backlog_daily", incidents=incidents))
    assert len(backlog_by_day) == 912
    assert {day: counts for day, counts in backlog_by_day.items() if any(counts)} == {
        date(2023, 1, 1): (None, 0, 0, 1),
        date(2023, 1, 2): (None, 0, 1, 0),
        date(2025, 6, 30): (None, 2, 1, 1),
    }


def test_problem_ages_until_resolved_or_closed(run_job):
    problems = [
        ("closed", "z", "P1", june_timestamp(1, 23)),
        (
            "closed",
            "c",
            "P2",
            june_timestamp(1, 23),
            june_timestamp(3),
            june_timestamp(9),
        ),
        ("unresolved", "c", "P2", june_timestamp(1), None, june_timestamp(5)),
        ("early", "c", "P2", june_timestamp(5), june_timestamp(4)),
        ("open", "B", None, june_timestamp(30, 23)),
        ("open", "a", None, june_timestamp(30, 23)),
        ("undated",),
        (None,),
    ]
    assert by_key(
        run_job("problem_aging", problems=problems).drop(
            "priority", "opened_on_timestamp"
        )
    ) == {
        "closed": ("c", "closed", 2),
        "unresolved": ("c", "closed", 4),
        "early": ("c", "resolved", -1),
        "open": ("a", "open", 1),
        "undated": (None, "open", None),
    }


def test_account_overview_uses_most_frequent_name_and_defaults_counts_to_zero(run_job):
    overview_df = run_job(
        "account_service_overview",
        customer_accounts=[
            ("a", "Zeta"),
            ("a", "Zeta"),
            ("a", "Alpha"),
            ("b", "x"),
            ("b", "Y"),
            ("c",),
            (None, "n"),
        ],
        incidents=[
            *[
                {
                    "incident_number": "1",
                    "company": "a",
                    "is_active": True,
                    "opened_on_timestamp": june_timestamp(2),
                }
            ]
            * 2,
            {
                "incident_number": "2",
                "company": "a",
                "opened_on_timestamp": june_timestamp(1),
            },
            {
                "incident_number": "3",
                "company": "b",
                "opened_on_timestamp": SENTINEL_TIMESTAMP,
            },
        ],
        problems=[("p1", "a"), ("p2", "a", None, None, june_timestamp(1))],
        projects=[("p",)],
        sheet_rows=make_mapping_sheet(
            ["p", "", "a"], ["p", "", "a"], ["unknown", "", "a"], ["p", "", "B"]
        ),
    )
    assert by_key(overview_df) == {
        "a": ("Zeta", 2, 1, june_timestamp(2), 1, 1),
        "b": ("Y", 1, 0, None, 0, 0),
        "c": (None, 0, 0, None, 0, 0),
    }


def test_mapping_integrity_reports_each_violation(run_job):
    mapping_rows = [
        ["a", "", "x", "1"],
        ["a", "", "x", "1"],
        ["b", "", "", "2"],
        ["c", "", "x"],
        ["c", "", "X"],
    ]
    sheet_rows = make_mapping_sheet(
        *mapping_rows, ["gone", "", "x", "2"], ["", "", "x", "1"]
    )
    assert row_multiset(
        run_job(
            "mapping_integrity",
            projects="abcd",
            customer_accounts="x",
            sheet_rows=sheet_rows,
        )
    ) == Counter(
        [
            ("b", "no_account"),
            ("b", "shared_test_project"),
            ("c", "several_accounts"),
            ("c", "unknown_account"),
            ("d", "unmapped"),
            ("gone", "unknown_project"),
            ("gone", "shared_test_project"),
        ]
    )


def test_heavy_hitter_threshold_is_two_per_thousand_versions(run_job):
    version_counts = {"large": 1995, "just": 4, "small": 1, None: 500}
    history = [
        version("i", 1, company=company)
        for company, count in version_counts.items()
        for _ in range(count)
    ]
    heavy_hitters_df = run_job("approx_heavy_accounts", incident_history=history)
    assert by_key(heavy_hitters_df) == {"large": (1995, 2000), "just": (4, 2000)}


def test_table_report_distinguishes_empty_strings_from_nulls(run_job):
    problems = [("",), ("p",), ("P",), ("p",), (None, None, None, june_timestamp(1))]
    rows = run_job(
        "service_table_report", incidents=[], incident_history=[], problems=problems
    ).collect()
    report = {row[:2]: row[2:] for row in rows}
    assert len(report) == 9 + 10 + 7
    assert report["problems", "problem_number"] == (1, "string", 5, 1, 3)
    assert report["problems", "opened_on_timestamp"] == (4, "timestamp", 5, 4, 1)
    assert report["incident_history", "load_date"] == (10, "date", 0, 0, 0)
