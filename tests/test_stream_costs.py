"""Test that small late batches scan a fraction of the stored data and large batches are distributed across tasks."""

from datetime import datetime, timedelta

from milepost.sources.tables import Table
from milepost.streaming.api import stream_result_fact
from milepost.streaming.history import live_incident_load
from milepost.streaming.incidents import stream_incident_bursts
from milepost.streaming.sinks import KeyedTable
from tests.builders import (
    FETCH_DATE,
    make_df,
    write_sources,
    make_mapping_sheet,
    make_response,
)

STORED_ROW_COUNT = 60_000


def count_input_records(spark, action):
    """Run the action and return the number of input records its tasks read, according to Spark's stage metrics."""

    def get_records_by_stage():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stages = context.statusStore().stageList(None, False, False, no_quantiles, None)
        recent_stages = (
            stages.apply(index) for index in range(min(stages.size(), 300))
        )
        return {stage.stageId(): stage.inputRecords() for stage in recent_stages}

    baseline_stage_id = max(get_records_by_stage())
    action()
    return sum(
        records
        for stage_id, records in get_records_by_stage().items()
        if stage_id > baseline_stage_id
    )


def test_late_incident_avoids_full_scan_of_daily_history(spark, tmp_path):
    incidents = [
        {"incident_number": str(number), "priority": "P3"}
        for number in range(STORED_ROW_COUNT)
    ]
    history = [
        {**incident, "is_current": True, "load_date": FETCH_DATE - timedelta(1)}
        for incident in incidents
    ]
    load = live_incident_load(
        spark,
        write_sources(tmp_path, incident_history=history),
        str(tmp_path / "out"),
        FETCH_DATE,
    )
    load.open()
    load.apply(make_df(spark, "incidents", incidents).drop("category").coalesce(1), "0")

    late_df = make_df(
        spark, "incidents", [{"incident_number": "77", "priority": "P1"}]
    ).drop("category")
    assert (
        0
        < count_input_records(spark, lambda: load.apply(late_df, "1"))
        < STORED_ROW_COUNT / 10
    )
    assert load.quarantine.read().count() == 2


def test_late_incident_avoids_full_scan_of_stored_bursts(spark, tmp_path):
    def make_incident(number, company, day):
        opened_at = datetime(2025, 1, 1, 12) + timedelta(days=day)
        return {
            "incident_number": str(number),
            "company": str(company),
            "opened_on_timestamp": opened_at,
        }

    def run_stream():
        return stream_incident_bursts(spark, str(tmp_path), str(tmp_path / "out"))

    write_sources(
        tmp_path,
        incidents=[
            make_incident(number, *divmod(number, 100))
            for number in range(STORED_ROW_COUNT)
        ],
    )
    run_stream()
    write_sources(
        tmp_path,
        incidents=[make_incident("late", 7, 50), make_incident("later", 7, 50)],
    )
    assert 0 < count_input_records(spark, run_stream) < STORED_ROW_COUNT / 10
    assert [
        (burst.company, burst.incident_count) for burst in run_stream().collect()
    ] == [("7", 3)]


def test_late_response_avoids_full_scan_of_open_fetch(spark, tmp_path):
    def make_page(run_id, number):
        return make_response(
            "contents",
            [{"id": 100 * number + item} for item in range(100)],
            parent_id=run_id,
            page=number,
        )

    def run_stream():
        return stream_result_fact(spark, str(tmp_path), str(tmp_path / "out"))

    runs = make_response("testruns", [{"id": run_id} for run_id in range(61)])
    pages = [
        make_page(run_id, number) for run_id in range(60) for number in range(1, 11)
    ]
    write_sources(
        tmp_path,
        api_responses=[make_response("project"), runs, *pages],
        sheet_rows=make_mapping_sheet(["p", "", "", "1"]),
    )
    run_stream()
    write_sources(
        tmp_path, api_responses=[make_response("contents", [{"id": 1}], parent_id=60)]
    )
    assert 0 < count_input_records(spark, run_stream) < STORED_ROW_COUNT / 5
    assert run_stream().count() == STORED_ROW_COUNT + 1


def test_upsert_distributes_replaced_keys_across_tasks(spark, tmp_path):
    table = KeyedTable(Table(spark, str(tmp_path)), ["key"])
    keys_df = spark.range(STORED_ROW_COUNT).selectExpr("string(id) AS key").distinct()
    table.upsert(
        keys_df.filter("key = '7'").selectExpr("key", "1 AS value"),
        "0",
        replacing=keys_df,
    )

    rows_per_file_df = table.table.stored().groupBy("_metadata.file_path").count()
    assert (
        max(row["count"] for row in rows_per_file_df.collect()) < STORED_ROW_COUNT / 4
    )
    assert table.read().collect() == [("7", 1)]


def test_only_quarantined_incidents_get_tombstones(spark, tmp_path):
    incidents = [
        {"incident_number": str(number), "priority": "P3"} for number in range(20)
    ]
    incidents.append({"incident_number": "7", "priority": "P1"})
    load = live_incident_load(
        spark,
        write_sources(tmp_path, incident_history=[]),
        str(tmp_path / "out"),
        FETCH_DATE,
    )
    load.open()
    load.apply(make_df(spark, "incidents", incidents).drop("category"), "0")

    assert load.merged.table.stored().filter("NOT _present").select(
        "incident_number"
    ).collect() == [("7",)]
    assert load.merged.read().count() == 19


def test_batch_key_lookups_use_sort_merge_join_instead_of_broadcast(
    spark, tmp_path, monkeypatch
):
    incidents = [
        {"incident_number": str(number), "priority": "P3"} for number in range(20)
    ]
    history = [
        {**incident, "is_current": True, "load_date": FETCH_DATE - timedelta(1)}
        for incident in incidents
    ]
    load = live_incident_load(
        spark,
        write_sources(tmp_path, incident_history=history),
        str(tmp_path / "out"),
        FETCH_DATE,
    )
    load.open()
    upserted_dfs = []
    monkeypatch.setattr(load.merged, "upsert", lambda df, *_: upserted_dfs.append(df))
    load.apply(make_df(spark, "incidents", incidents).drop("category"), "0")

    plan = upserted_dfs[0]._jdf.queryExecution().executedPlan().toString()
    semi_joins = [line for line in plan.splitlines() if "LeftSemi" in line]
    assert semi_joins and all("SortMergeJoin" in line for line in semi_joins)
