"""Check reports on fetched tests and test cases against manually calculated results."""

import json
from collections import Counter
from datetime import date

import pytest

from tests.builders import (
    FETCH_DATE,
    row_multiset,
    by_key,
    make_test_run_responses,
    make_mapping_sheet,
    make_response,
    make_threshold_sheet,
)

EARLIEST = date(2025, 6, 17)
EARLIER = date(2025, 6, 24)
STEPS = [
    {"action": "open", "expected": 7},
    {"action": "open", "expected": 7},
    "no object",
    {"expected": " done "},
]


@pytest.fixture
def fetches():
    """Return a full fetch for one of three mapped projects, plus an earlier fetch with only a test case list."""

    def make_execution(test_id, case_id, outcome, execution_date=None, links=None):
        return {
            "id": test_id,
            "testCase": {"id": case_id},
            "resultText": outcome,
            "executionDate": execution_date,
            "links": links,
        }

    bug_link = {"type": "bug", "id": 5}
    first_run = [
        make_execution(
            1,
            20,
            "Failed",
            "2025-06-02",
            [bug_link, {"type": "bug", "id": "5"}, {"type": "Bug", "id": 6}],
        ),
        make_execution(2, "20", "Passed", "2025-06-02", [bug_link]),
    ]
    second_run = [
        make_execution(3, 20, "Failed", links=bug_link),
        make_execution(4, 21, "Blocked", "2025-06-09", [bug_link, "text"]),
    ]
    responses = [
        make_response("project"),
        make_response("project", project_id=2, http_code=404),
        make_response("testruns", [{"id": 10}, {"id": 11}]),
        make_response("contents", first_run, parent_id=10),
        make_response("contents", second_run, parent_id=11),
        make_response(
            "testcases", [{"id": 20}, {"id": "20"}, {"id": 21}, {"id": 22}, {}]
        ),
        make_response("testcase_detail", parent_id=20, http_code=500),
        make_response(
            "testcase_detail",
            {"id": "20", "name": 7, "testSteps": STEPS, "tags": None},
            parent_id=20,
            attempt=2,
        ),
        make_response("testcase_detail", [], parent_id=21),
        make_response("testcase_detail", {"name": "no id", "testSteps": STEPS}),
        make_response("testcase_detail", {"name": "unlisted"}, parent_id=99),
        make_response("testcases", [{"id": 30}], fetch_date=EARLIER),
    ]
    return {
        "api_responses": responses,
        "sheet_rows": make_mapping_sheet(
            *(["p", "", "", project_id] for project_id in "123")
        ),
    }


def test_every_listed_case_has_details_or_fetch_error(run_job, fetches):
    details = run_job("case_detail_records", **fetches).collect()
    assert Counter(
        (row.testcase_id, row.id, row.name, row.tags, row.fetch_failed)
        for row in details
    ) == Counter(
        [
            *[(20, 20, None, None, False)] * 2,
            (21, None, None, None, True),
            (22, None, None, None, True),
            (None, None, "no id", None, False),
        ]
    )
    assert all(bool(row.fetch_error) == row.fetch_failed for row in details)
    assert all(
        json.loads(row.test_steps) == STEPS for row in details if not row.fetch_failed
    )


def test_summary_counts_per_fetch_and_defaults_to_zero(run_job, fetches):
    assert by_key(run_job("fetch_summary", **fetches)) == {
        FETCH_DATE: (1, 1, 1, 2, 4, 5, 5, 2),
        EARLIER: (0, 0, 3, 0, 0, 0, 0, 0),
    }


def test_steps_preserve_order_and_keep_only_string_values(run_job, fetches):
    assert row_multiset(run_job("case_steps", **fetches)) == Counter(
        [
            (1, 20, 1, "open", None),
            (1, 20, 2, "open", None),
            (1, 20, 3, None, None),
            (1, 20, 4, None, " done "),
        ]
    )


def test_latest_case_result_is_selected_by_date_then_id(run_job, fetches):
    assert by_key(run_job("case_coverage", **fetches).drop("project_id")) == {
        20: (2, 3, 3, "Passed"),
        21: (1, 1, 0, None),
        22: (0, 0, 0, None),
    }


def test_link_impact_counts_each_test_once_per_linked_bug(run_job, fetches):
    assert run_job("link_impact", **fetches).collect() == [(1, 5, 3, 2, 2)]


def test_schema_drift_tracks_first_seen_date_per_field_and_type(run_job):
    responses = [
        make_response("testruns", [{"id": 1}], fetch_date=EARLIER),
        make_response(
            "testruns",
            [
                {"id": 1.5},
                {"id": 2},
                {"id": "2", "ID": None},
                {"tags": [], "owner": {}},
                "no object",
            ],
        ),
    ]
    assert row_multiset(
        run_job("api_schema_drift", api_responses=responses).drop("endpoint")
    ) == Counter(
        [
            (EARLIER, "id", "number", 1, EARLIER),
            (FETCH_DATE, "id", "number", 2, EARLIER),
            (FETCH_DATE, "id", "string", 1, FETCH_DATE),
            (FETCH_DATE, "ID", "null", 1, FETCH_DATE),
            (FETCH_DATE, "tags", "array", 1, FETCH_DATE),
            (FETCH_DATE, "owner", "object", 1, FETCH_DATE),
        ]
    )


def test_progress_aggregates_across_mapped_test_projects(run_job):
    outcomes_by_project = {1: ["Passed", "Failed", "passed"], 2: ["Not run"]}
    responses = [
        response
        for project_id, outcomes in outcomes_by_project.items()
        for response in make_test_run_responses(
            FETCH_DATE, [{"resultText": outcome} for outcome in outcomes], project_id
        )
    ]
    mapping_rows = [
        ["a", "", "", "1"],
        ["a", "", "", "1"],
        ["a", "", "", "2"],
        ["b", "", "", "2"],
        ["gone", "", "", "1"],
    ]
    sheets = make_mapping_sheet(*mapping_rows) + make_threshold_sheet(
        uat_completion=50, uat_pass_rate=51
    )
    assert by_key(
        run_job(
            "uat_test_progress",
            api_responses=responses,
            sheet_rows=sheets,
            projects="abc",
        )
    ) == {
        "a": (4, 2, 1, 50, 50, True, False),
        "b": (1, 0, 0, 0, None, False, None),
    }


def test_rework_uses_history_and_ignores_conflicting_rows(run_job):
    outcomes_by_date = {
        EARLIEST: [(1, "Failed"), (2, "Failed"), (3, "Blocked"), (None, "Failed")],
        EARLIER: [(1, "Passed"), (2, "Passed"), ("2", "Blocked"), (None, "Passed")],
        FETCH_DATE: [(1, "Failed")],
    }
    responses = [
        response
        for fetch_date, outcomes in outcomes_by_date.items()
        for response in make_test_run_responses(
            fetch_date,
            [{"id": test_id, "resultText": outcome} for test_id, outcome in outcomes],
        )
    ]
    sheets = make_mapping_sheet(["a", "", "", "1"]) + make_threshold_sheet(
        uat_rework=50
    )
    rework = run_job("uat_test_rework", api_responses=responses, sheet_rows=sheets)
    assert rework.collect() == [(1, 3, 2, 1, 1, 50, True)]
