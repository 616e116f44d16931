from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from milepost.errors import SourceError
from milepost.plans.testing.api import api_call_outcomes
from milepost.plans.testing.availability import (
    classify_availability,
    parse_check_attempts,
    project_availability,
)
from milepost.plans.testing.fetches import fetch_resume_plan
from milepost.plans.testing.results import (
    RESULT_TABLE,
    SKIPPED_PROJECTS_TABLE,
    join_runs_and_contents,
    result_fact_refresh,
    result_history_upsert,
)
from milepost.sources import files
from milepost.sources.tables import output_table
from tests.builders import (
    FETCH_DATE,
    row_multiset,
    by_key,
    make_df,
    write_sources,
    make_mapping_sheet,
    make_response,
)


def make_test_project_mapping(*test_project_ids):
    return make_mapping_sheet(
        *(["p", "", "", str(project_id)] for project_id in test_project_ids)
    )


def test_availability_checks_map_to_status_and_reason(spark):
    no_access_prefix = "No access or project does not exist (401): "
    cases = [
        ({"body": "{}"}, "found", None),
        ({"body": '{"isSuccess":"yes"}'}, "found", None),
        (
            {"body": '{"isSuccess":null,"message":5}'},
            "error",
            "API returned isSuccess=false: unknown",
        ),
        (
            {"body": '{"isSuccess":false,"message":"Not FOUND"}'},
            "missing",
            "API returned isSuccess=false: Not FOUND",
        ),
        ({"body": "[]"}, "error", "Invalid JSON"),
        ({"body": None}, "error", "Invalid JSON"),
        ({"http_code": 404}, "missing", "Project not found (404)"),
        (
            {"http_code": 401, "body": '{"exception":{"message":"not found"}}'},
            "missing",
            no_access_prefix + "not found",
        ),
        (
            {"http_code": 401, "body": "é" * 200 + "404"},
            "error",
            no_access_prefix + "é" * 200,
        ),
        ({"http_code": 401, "body": None}, "error", no_access_prefix),
        (
            {"http_code": 403},
            "error",
            "Access denied (403) — PAT lacks permission for this project",
        ),
        ({"http_code": 204}, "error", "Unexpected HTTP 204"),
        (
            {"http_code": None, "error": "Reset after 1404 bytes"},
            "missing",
            "Reset after 1404 bytes",
        ),
        ({"http_code": None}, "error", None),
    ]
    retries = [
        make_response("project", project_id=project_id, attempt=2)
        for project_id in range(len(cases))
    ]
    checks = [
        make_response("project", project_id=project_id, **case[0])
        for project_id, case in enumerate(cases)
    ]
    project_ids = spark.range(len(cases) + 1).toDF("project_id")
    availability = classify_availability(
        parse_check_attempts(make_df(spark, "api_responses", retries + checks)),
        project_ids,
        [FETCH_DATE],
    )
    assert by_key(availability.drop("fetch_date")) == dict(
        enumerate([*(case[1:] for case in cases), ("error", "Not checked")])
    )


def test_results_join_runs_and_tests_on_run_id_only(spark, tmp_path):
    responses = [
        *(make_response("project", project_id=project_id) for project_id in (1, 2, 9)),
        make_response("project", project_id=3, http_code=404),
        make_response(
            "testruns",
            [
                {"id": 10, "customId": 1},
                {"id": "10", "customId": 2},
                {"customId": 3},
                {"id": 11},
            ],
        ),
        *(
            make_response(
                "testruns", [{"id": 10, "customId": 4}], project_id=project_id
            )
            for project_id in (2, 3, 9)
        ),
        make_response("contents", [{"id": 100}], parent_id=10),
        make_response("contents", [{"id": 101}], parent_id=None),
        make_response("contents", [{"id": 102}], parent_id=11, project_id=2),
        make_response(
            "contents", [{"id": 103}], parent_id=11, fetch_date=date(2025, 6, 24)
        ),
    ]
    output_dir = str(tmp_path / "out")
    output_table(spark, output_dir, RESULT_TABLE).replace(spark.range(1))
    facts = result_fact_refresh(
        spark,
        write_sources(
            tmp_path,
            api_responses=responses,
            sheet_rows=make_test_project_mapping(1, 2, 3),
        ),
        output_dir,
    )
    assert row_multiset(
        facts.select("project_id", "custom_id", "test_run_id", "test_run_content_id")
    ) == Counter([(1, 1, 10, 100), (1, 2, 10, 100), (2, 4, 10, 100), (1, 3, None, 101)])
    skipped_projects = output_table(spark, output_dir, SKIPPED_PROJECTS_TABLE).read()
    assert by_key(skipped_projects.select("project_id", "status")) == {3: "missing"}


def test_refresh_fails_when_mapping_has_no_test_projects(spark, tmp_path):
    source_dir = write_sources(
        tmp_path,
        api_responses=[make_response("project")],
        sheet_rows=make_test_project_mapping("n/a"),
    )
    with pytest.raises(SourceError, match="no test project"):
        result_fact_refresh(spark, source_dir, str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_history_upsert_resumes_from_first_unfinished_fetch(
    spark, tmp_path, monkeypatch
):
    first_date = date(2025, 6, 24)
    second_date = date(2025, 7, 1)
    responses = [
        make_response(endpoint, result, fetch_date=fetch_date, parent_id=parent_id)
        for fetch_date, outcome in [(first_date, "Failed"), (second_date, "Passed")]
        for endpoint, parent_id, result in [
            ("project", None, {}),
            ("testruns", None, [{"id": 10}]),
            (
                "contents",
                10,
                [{"id": 1, "resultText": outcome}, {"resultText": "Blocked"}],
            ),
        ]
    ]
    source_dir = write_sources(tmp_path, sheet_rows=make_test_project_mapping(1))
    output_dir = str(tmp_path / "out")
    result_history_upsert(
        spark, write_sources(tmp_path, api_responses=responses[:3]), output_dir
    )
    write_sources(tmp_path, api_responses=responses[3:])
    original_create_text = files.create_text

    def create_text_then_interrupt(*args):
        original_create_text(*args)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(files, "create_text", create_text_then_interrupt)
        result_history_upsert(spark, source_dir, output_dir)

    history = result_history_upsert(spark, source_dir, output_dir)
    assert row_multiset(
        history.select(
            "test_run_content_id", "execution_result", "is_current", "load_date"
        )
    ) == Counter(
        [
            (1, "Failed", False, first_date),
            (1, "Passed", True, second_date),
            (None, "Blocked", True, first_date),
            (None, "Blocked", True, second_date),
        ]
    )


def test_resume_plan_lists_all_missing_and_failed_calls(spark, tmp_path):
    responses = [
        make_response("project"),
        make_response("project", project_id=2, http_code=500),
        make_response("project", project_id=3, http_code=404),
        make_response(
            "testruns", [{"id": 10}, {"id": "10"}, {"id": 11}, {"id": 12}, {}]
        ),
        make_response(
            "contents", [{"id": test_id} for test_id in range(100)], parent_id=11
        ),
        make_response("contents", parent_id=12, http_code=503),
        make_response("testcases", [{"id": 20}, {"id": 21}, {"id": 22}, {}]),
        make_response("testcase_detail", {}, parent_id=20),
        make_response("testcase_detail", [], parent_id=21),
    ]
    source_dir = write_sources(
        tmp_path,
        api_responses=responses,
        sheet_rows=make_test_project_mapping(1, 2, 3, 4),
    )
    assert row_multiset(fetch_resume_plan(spark, source_dir)) == Counter(
        [
            (2, "project", None, 1, "failed"),
            (4, "project", None, 1, "missing"),
            (1, "contents", 10, 1, "missing"),
            (1, "contents", 11, 2, "missing"),
            (1, "contents", 12, 1, "failed"),
            (1, "testcase_detail", 21, 1, "failed"),
            (1, "testcase_detail", 22, 1, "missing"),
        ]
    )


@pytest.mark.parametrize(
    "own_setting", [{}, {"spark.sql.variant.allowDuplicateKeys": "false"}]
)
def test_json_validation_is_independent_of_session_config(
    spark, tmp_path, configure, own_setting
):
    configure(own_setting)
    # Synthetic response bodies: one has a duplicate key, the other has trailing data after the JSON object.
    bodies = {
        1: '{"isSuccess":true,"result":[{"id":1,"type":"a","type":"b"}]}',
        2: '{"isSuccess":true},"end"',
    }
    responses = [
        make_response(endpoint, project_id=project_id, body=bodies[project_id])
        for project_id in bodies
        for endpoint in ("project", "testruns")
    ]
    source_dir = write_sources(
        tmp_path, api_responses=responses, sheet_rows=make_test_project_mapping(1, 2)
    )
    outcomes = api_call_outcomes(spark, source_dir)
    projects = project_availability(spark, source_dir)

    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"
    assert by_key(outcomes.select("project_id", "succeeded")) == {1: True, 2: False}
    assert by_key(projects.select("project_id", "reason")) == {
        1: None,
        2: "Invalid JSON",
    }


def test_join_on_null_run_ids_is_spread_across_partitions(spark):
    projects = spark.range(200, numPartitions=1).selectExpr(
        "DATE '2025-07-01' AS fetch_date", "id AS project_id"
    )
    fields = [
        "test_suite_name",
        "type",
        "test_suite_id",
        "name",
        "result_text",
        "custom_id",
    ]
    runs = projects.withColumns(
        {name: F.lit(None).cast("long") for name in ["id", *fields]}
    )
    joined = join_runs_and_contents(
        runs, runs.withColumnRenamed("custom_id", "testrun_id")
    )
    partition_sizes = [
        row["count"] for row in joined.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 200 > 4 * max(partition_sizes)
