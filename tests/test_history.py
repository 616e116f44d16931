import random
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import date

import pytest

from milepost.functions.change import strict_state
from milepost.operators import duplicates
from milepost.operators.history import (
    HistorySpec,
    close_changed_rows,
    compact,
    build_change_log,
    get_latest_versions,
    upsert,
)
from milepost.operators.stored_history import ARCHIVE_PART, StoredHistory
from milepost.plans.incidents.history import CHANGE_LOG_TABLE, incident_hash_cdc_append
from milepost.plans.incidents.history_checks import summarise_load_progress
from milepost.sources.tables import Table, output_table
from tests.builders import row_multiset, make_df, write_sources

SOURCE_SCHEMA = {"id": "string", "note": "string", "size": "bigint"}
HISTORY_SCHEMA = {**SOURCE_SCHEMA, "is_current": "boolean", "load_date": "date"}
SPEC = HistorySpec("id", {"note": "string", "size": "bigint"})

MONDAY, TUESDAY, WEDNESDAY, THURSDAY = (date(2025, 6, day) for day in (2, 3, 4, 5))


def random_records(rng, count):
    keys = [None, None, None, "", *map(str, range(150))]
    return [
        (rng.choice(keys), rng.choice([None, "", "a"]), rng.choice([None, -1, 1]))
        for _ in range(count)
    ]


def random_history(rng):
    return [
        (*record, rng.choice([True, True, False, None]), MONDAY)
        for record in random_records(rng, 300)
    ]


def load_row_by_row(history, source, spec, load_date):
    def get_state(row):
        return (
            row[1:3]
            if spec.rule is strict_state
            else (row[1] or "", -1 if row[2] is None else row[2])
        )

    rows_by_key = defaultdict(set)
    for row in source:
        rows_by_key[row[0]].add(row)
    accepted = {
        key: next(iter(rows))
        for key, rows in rows_by_key.items()
        if key is not None and len(rows) == 1
    }
    history = [
        (
            (*row[:3], False, row[4])
            if row[3]
            and row[0] in accepted
            and get_state(row) != get_state(accepted[row[0]])
            else row
        )
        for row in history
    ]
    current_keys = {row[0] for row in history if row[3]}
    inserts = [row for key, row in accepted.items() if key not in current_keys]
    inserts += [row for row in source if row[0] is None and spec.insert_keyless]
    return history + [(*row, True, load_date) for row in inserts]


@pytest.mark.parametrize(
    "spec",
    [SPEC, replace(SPEC, insert_keyless=True, rule=strict_state)],
    ids=["lenient", "strict"],
)
def test_stored_history_matches_row_by_row_reference(
    spark, tmp_path, like_a_cluster, spec
):
    rng = random.Random(3)
    expected = random_history(rng)
    history = StoredHistory(Table(spark, str(tmp_path / "history")), spec)
    history.table.replace(make_df(spark, HISTORY_SCHEMA, expected))
    for load_date in (TUESDAY, WEDNESDAY):
        archive_before = history.table.version().parts.get(ARCHIVE_PART, [])
        source = random_records(rng, 150)
        history.load({load_date: make_df(spark, SOURCE_SCHEMA, source + source[:30])})
        expected = load_row_by_row(expected, source + source[:30], spec, load_date)
        assert row_multiset(history.table.read()) == Counter(expected)
        assert (
            history.table.version().parts[ARCHIVE_PART][: len(archive_before)]
            == archive_before
        )
    assert history.last_load() == WEDNESDAY


def test_rerun_replaces_quarantined_rows_for_its_load_date_only(spark, tmp_path):
    history = StoredHistory(Table(spark, str(tmp_path / "history")), SPEC)
    history.create(SOURCE_SCHEMA)
    invalid_df = make_df(
        spark, SOURCE_SCHEMA, [("clash", "a", 1), ("clash", "b", 1), (None, "c", 1)]
    )
    history.load({MONDAY: invalid_df, TUESDAY: invalid_df})
    history.load({TUESDAY: make_df(spark, SOURCE_SCHEMA, [("clash", "b", 1)])})
    assert row_multiset(
        history.quarantine.read().select("note", "reason", "load_date")
    ) == Counter(
        [
            ("a", "conflicting_rows", MONDAY),
            ("b", "conflicting_rows", MONDAY),
            ("c", "null_key", MONDAY),
        ]
    )
    assert history.table.read().collect() == [("clash", "b", 1, True, TUESDAY)]


def test_upsert_is_idempotent_and_resumes_partial_load(spark):
    rng = random.Random(4)
    history_df = make_df(spark, HISTORY_SCHEMA, random_history(rng))
    source_df = make_df(
        spark,
        SOURCE_SCHEMA,
        {record[0]: record for record in random_records(rng, 150)}.values(),
    )
    first_result = row_multiset(upsert(history_df, source_df, SPEC, TUESDAY))
    assert (
        row_multiset(
            upsert(
                make_df(spark, HISTORY_SCHEMA, first_result.elements()),
                source_df,
                SPEC,
                WEDNESDAY,
            )
        )
        == first_result
    )
    assert (
        row_multiset(
            upsert(
                close_changed_rows(history_df, source_df, SPEC),
                source_df,
                SPEC,
                TUESDAY,
            )
        )
        == first_result
    )


@pytest.mark.parametrize("broadcast_bytes", [0, duplicates.MAX_BROADCAST_BYTES])
def test_screen_deduplicates_rows_and_rejects_conflicts_and_null_keys(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(duplicates, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rows = [
        ("copy", "a", 1),
        ("copy", "a", 1),
        ("", None, None),
        ("clash", None, 1),
        ("clash", "", 1),
        (None, "a", 1),
    ]
    result = duplicates.screen(make_df(spark, SOURCE_SCHEMA, rows), "id")
    assert row_multiset(result.accepted) == Counter(
        [("copy", "a", 1, 2), ("", None, None, 1)]
    )
    assert row_multiset(result.rejected) == Counter(
        [
            ("clash", None, 1, "conflicting_rows"),
            ("clash", "", 1, "conflicting_rows"),
            (None, "a", 1, "null_key"),
        ]
    )


def test_latest_version_is_ranked_by_load_date_then_current_flag_then_values(spark):
    latest = [
        ("date", "a", 1, None, TUESDAY),
        ("flag", "a", 1, False, MONDAY),
        ("text", "𝄞", 1, True, MONDAY),
    ]
    superseded = [
        ("date", "z", 9, True, MONDAY),
        ("flag", "z", 9, None, MONDAY),
        ("text", "\uffee", 9, True, MONDAY),
    ]
    history_df = make_df(
        spark,
        HISTORY_SCHEMA,
        [*superseded, *latest, *superseded, (None, "a", 1, True, MONDAY)],
    )
    assert row_multiset(get_latest_versions(history_df, SPEC)) == Counter(latest)


FLAPPING_HISTORY = [
    ("k", None, 1, True, MONDAY),
    ("k", "", 1, True, TUESDAY),
    ("k", "fixed", 2, None, WEDNESDAY),
    ("k", None, 1, False, THURSDAY),
    (None, "lost", 1, True, MONDAY),
]


def test_compaction_preserves_state_changes_including_reverts(spark, tmp_path):
    history = StoredHistory(Table(spark, str(tmp_path / "history")), SPEC)
    history.table.replace(make_df(spark, HISTORY_SCHEMA, FLAPPING_HISTORY))
    history.compact()
    expected = Counter(
        [
            ("k", None, 1, False, MONDAY),
            ("k", "fixed", 2, False, WEDNESDAY),
            ("k", None, 1, True, THURSDAY),
        ]
    )
    assert row_multiset(history.table.read()) == expected
    assert row_multiset(compact(history.table.read(), SPEC)) == expected
    assert row_multiset(history.set_aside.read()) == Counter(FLAPPING_HISTORY[-1:])


def test_change_log_reports_stored_values(spark):
    assert row_multiset(
        build_change_log(make_df(spark, HISTORY_SCHEMA, FLAPPING_HISTORY), SPEC)
    ) == Counter(
        [
            ("k", WEDNESDAY, "note", "", "fixed"),
            ("k", WEDNESDAY, "size", "1", "2"),
            ("k", THURSDAY, "note", "fixed", None),
            ("k", THURSDAY, "size", "2", "1"),
        ]
    )


def test_hash_cdc_append_is_idempotent(spark, tmp_path):
    history = [
        {"incident_number": number, "priority": "P3", "load_date": MONDAY}
        for number in ("same", "slid", "urgent")
    ]
    incidents = [
        {"incident_number": "same", "priority": "P3", "is_active": True},
        {"incident_number": "slid", "contact_type": "P3"},
        {"incident_number": "urgent", "priority": "P1"},
        {"incident_number": None},
    ]
    source_dir = write_sources(tmp_path, incidents=incidents, incident_history=history)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        appended_df = incident_hash_cdc_append(spark, source_dir, output_dir, TUESDAY)
        assert row_multiset(
            appended_df.select("incident_number", "change_type")
        ) == Counter([("urgent", "changed"), (None, "new")])
    assert output_table(spark, output_dir, CHANGE_LOG_TABLE).read().count() == 5


def test_load_progress_counts_detect_partial_load(spark):
    rows = [
        ("closed", False, MONDAY),
        ("fine", False, MONDAY),
        ("fine", True, TUESDAY),
        (None, None, MONDAY),
    ]
    history_df = make_df(
        spark,
        {"incident_number": "string", "is_current": "boolean", "load_date": "date"},
        rows,
    )
    assert summarise_load_progress(history_df, TUESDAY).collect() == [(4, 1, 1, 1)]
