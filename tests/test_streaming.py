"""Test that streaming output matches batch output regardless of micro-batch boundaries or interruptions."""

import random
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from milepost.sources.tables import Table, output_table
from milepost.streaming.api import stream_result_fact
from milepost.streaming.history import (
    live_incident_load,
    stream_incident_history_upsert,
)
from milepost.streaming.incidents import stream_incident_bursts
from milepost.streaming.orders import stream_project_net_value
from milepost.streaming.sinks import KeyedTable
from tests.builders import (
    row_multiset,
    make_df,
    write_sources,
    make_mapping_sheet,
    make_response,
)

# (stream name, source table, whether the test interrupts the stream just before or just after it publishes)
STREAMS = [
    ("stream_api_health", "api_responses", "before"),
    ("stream_hypercare_alerts", "incidents", "after"),
    ("stream_incident_bursts", "incidents", "after"),
    ("stream_incident_current_table", "incident_history", "before"),
    ("stream_incident_history_upsert", "incidents", "before"),
    ("stream_incident_hourly_counts", "incidents", "after"),
    ("stream_project_net_value", "project_orders", "after"),
    ("stream_result_fact", "api_responses", "before"),
]

TABLES = {
    "stream_api_health": "api_health",
    "stream_hypercare_alerts": "hypercare_alerts",
    "stream_incident_bursts": "incident_bursts",
    "stream_incident_current_table": "incident_current_state",
    "stream_incident_history_upsert": "incident_history",
    "stream_incident_hourly_counts": "incident_hourly_counts",
    "stream_project_net_value": "project_order_totals",
    "stream_result_fact": "test_results_live",
}


def test_late_incident_merges_two_bursts(spark, tmp_path):
    def process_incidents(*minutes):
        incidents = [
            {
                "incident_number": f"i{minute}",
                "company": "c",
                "opened_on_timestamp": datetime(2025, 1, 1, *divmod(minute, 60)),
            }
            for minute in minutes
        ]
        bursts_df = stream_incident_bursts(
            spark, write_sources(tmp_path, incidents=incidents), str(tmp_path / "out")
        )
        return [
            (
                f"{burst.first_opened:%H:%M}",
                f"{burst.last_opened:%H:%M}",
                burst.incident_count,
            )
            for burst in bursts_df.collect()
        ]

    assert process_incidents(0, 29, 59, 60, 90) == []
    assert process_incidents(40, 29) == [("00:00", "01:00", 5)]


def test_uses_off_heap_state_store_without_changing_session_config(spark, tmp_path):
    incident = {
        "incident_number": "i1",
        "company": "c",
        "opened_on_timestamp": datetime(2025, 1, 1),
    }
    stream_incident_bursts(
        spark, write_sources(tmp_path, incidents=[incident]), str(tmp_path / "out")
    )
    assert list((tmp_path / "out").rglob("*.changelog"))
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_late_conflict_rolls_back_applied_changes(spark, tmp_path):
    load_date = date(2025, 7, 1)
    output_dir = str(tmp_path / "out")
    write_sources(
        tmp_path,
        incident_history=[
            {
                "incident_number": "old",
                "priority": "P4",
                "is_current": True,
                "load_date": date(2025, 1, 1),
            }
        ],
    )

    def upsert_incidents(priority):
        source_dir = write_sources(
            tmp_path,
            incidents=[
                {"incident_number": number, "priority": priority}
                for number in ("old", "new", None)
            ],
        )
        history_df = stream_incident_history_upsert(
            spark, source_dir, output_dir, load_date
        )
        return row_multiset(
            history_df.select("incident_number", "priority", "is_current")
        )

    assert upsert_incidents("P1") == Counter(
        [("old", "P4", False), ("old", "P1", True), ("new", "P1", True)]
    )
    assert upsert_incidents("P2") == Counter([("old", "P4", True)])
    assert (
        live_incident_load(spark, str(tmp_path), output_dir, load_date)
        .quarantine.read()
        .count()
        == 4
    )
    assert (
        output_table(spark, output_dir, "incident_history_quarantine").read().count()
        == 4
    )


def test_failed_page_retracts_results_until_retry_succeeds(spark, tmp_path):
    write_sources(tmp_path, sheet_rows=make_mapping_sheet(["p", "", "", "1"]))

    def ingest_and_count(*responses):
        return stream_result_fact(
            spark,
            write_sources(tmp_path, api_responses=responses),
            str(tmp_path / "out"),
        ).count()

    full_page = make_response("testruns", [{"id": number} for number in range(100)])
    assert (
        ingest_and_count(
            make_response("project"),
            full_page,
            make_response("contents", [{"id": 1}], parent_id=7),
        )
        == 1
    )
    assert ingest_and_count(make_response("testruns", page=2, http_code=500)) == 0
    assert ingest_and_count(make_response("testruns", [], page=2, attempt=2)) == 1


def test_keyed_table_preserves_upserts_and_deletes_across_compactions(spark, tmp_path):
    schema = {"key": "string", "batch": "int"}
    table, expected = (
        KeyedTable(Table(spark, str(tmp_path / "keyed")), ["key"], max_pending=2),
        [],
    )
    for batch_id, (upsert_keys, delete_keys) in enumerate(
        [("aab", ""), ([None, "a"], ""), ("c", "b"), ("d", [None]), ("b", "c")]
    ):
        rows = [(key, batch_id) for key in upsert_keys]
        table.upsert(
            make_df(spark, schema, rows),
            str(batch_id),
            replacing=make_df(spark, schema, [(key,) for key in delete_keys]),
        )
        expected = [
            row for row in expected if row[0] not in {*upsert_keys, *delete_keys}
        ] + rows
        assert row_multiset(table.read()) == Counter(expected)
        assert len(table.table.version().parts) <= 3


def test_orders_for_late_arriving_project_appear_in_next_batch(spark, tmp_path):
    def ingest_and_get_project_ids(**sources):
        stream_project_net_value(
            spark, write_sources(tmp_path, **sources), str(tmp_path / "out")
        )
        totals_df = output_table(
            spark, str(tmp_path / "out"), TABLES["stream_project_net_value"]
        ).read()
        return sorted(row.project_id for row in totals_df.collect())

    assert ingest_and_get_project_ids(
        projects=[("a",)],
        exchange_rates=[],
        project_orders=[("1", "a", "5"), ("2", "b", "5")],
    ) == ["a"]
    assert ingest_and_get_project_ids(
        projects=[("b",)], project_orders=[("3", "a", "5")]
    ) == ["a", "b"]
