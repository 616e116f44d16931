from datetime import date, datetime

import pytest
from milepost.periods import Period
from milepost.plans.kpis.catalogue import KPIS
from milepost.plans.kpis.dashboard import kpi_dashboard_all_measures, score
from milepost.plans.kpis.go_live import (
    go_live_week,
    hypercare,
    count_daily_hypercare_projects,
    count_phase_incidents,
)
from milepost.plans.kpis.targets import Targets
from tests.builders import by_key, make_df


def june_timestamp(day, hour=0):
    return datetime(2025, 6, day, hour)


def test_phase_incidents_are_counted_by_date_and_missing_threshold_yields_null(spark):
    projects = [
        {
            "project_id": "handed over",
            "actual_gld_date": june_timestamp(1, 23),
            "actual_tts_date": june_timestamp(8, 23),
        },
        {"project_id": "ongoing", "actual_gld_date": june_timestamp(7)},
        {
            "project_id": "reversed",
            "actual_gld_date": june_timestamp(8),
            "actual_tts_date": june_timestamp(1),
        },
        {"project_id": "live today", "actual_gld_date": june_timestamp(10)},
        {"project_id": "unmapped", "actual_gld_date": june_timestamp(1)},
    ]
    mapping = [(project["project_id"], "a") for project in projects[:4]] * 2 + [
        ("ongoing", "b"),
        ("unmapped", None),
    ]
    incidents = [
        ("a", "P1", june_timestamp(1)),
        ("a", "P2", june_timestamp(7, 23)),
        ("a", "p1", june_timestamp(8)),
        ("b", "P1", june_timestamp(10, 23)),
        (None, "P1", june_timestamp(2)),
    ]
    counts_df = count_phase_incidents(
        make_df(spark, "projects", projects),
        make_df(
            spark, {"psa_project_id": "string", "snow_account_id": "string"}, mapping
        ),
        make_df(
            spark,
            {
                "company": "string",
                "priority": "string",
                "opened_on_timestamp": "timestamp_ntz",
            },
            incidents,
        ),
        Targets(
            {
                "gld_ticket_threshold_p1": 0,
                "gld_ticket_threshold_p2": 1,
                "hypercare_incident_p1": 0,
            }
        ),
        date(2025, 6, 10),
        go_live_week(),
        hypercare(date(2025, 6, 10)),
    )
    columns = [
        "project_id",
        "go_live_incidents",
        "go_live_calm",
        "hypercare_days",
        "hypercare_incidents",
        "hypercare_calm",
    ]
    assert by_key(counts_df.select(columns)) == {
        "handed over": (2, False, 6, 1, None),
        "ongoing": (3, False, 3, 2, None),
        "reversed": (1, True, 0, 0, None),
    }


@pytest.mark.parametrize(
    "allowed, extended",
    [
        (1, [0, 0, 1, 1, 0]),
        (-9, [0, 1, 1, 1, 0]),
        (2**31 - 1, [0] * 5),
        (None, [None] * 5),
    ],
)
def test_daily_hypercare_counts_track_project_entry_and_exit(spark, allowed, extended):
    projects = [
        {"actual_gld_date": june_timestamp(1), "actual_tts_date": june_timestamp(5)},
        {"country_name": "Spain"},
    ]
    period = Period(date(2025, 6, 1), date(2025, 6, 5))
    daily_counts = count_daily_hypercare_projects(
        make_df(spark, "projects", projects),
        Targets({"tts_lead_time": allowed}),
        period,
    )
    daily_counts = daily_counts.orderBy("project_region", "day").collect()
    assert [row.in_hypercare for row in daily_counts] == [0, 1, 1, 1, 0] + [0] * 5
    assert [row.extended_count for row in daily_counts[:5]] == extended


def test_kpi_met_is_null_without_observations_or_threshold(spark):
    kpis = [
        kpi
        for kpi in KPIS
        if kpi.name in ("go_live_success_ratio", "htd_lead_time", "tts_lead_time")
    ]
    schema = {
        "region": "string",
        "go_live_calm": "boolean",
        "htd_lead_time": "int",
        "tts_lead_time": "int",
    }
    projects_df = make_df(
        spark,
        schema,
        [("north", True, 30, 5), ("north", False, 32), ("north",), (None, None, 30)],
    )
    scores_df = score(
        projects_df,
        kpis,
        Targets({"go_live_success_ratio": 50, "htd_lead_time": 30}),
        by=["region"],
    )
    assert {
        (row.region, row.kpi): (row.basis, row.value, row.met)
        for row in scores_df.collect()
    } == {
        ("north", "go_live_success_ratio"): (2, 50, True),
        ("north", "htd_lead_time"): (2, 31, False),
        ("north", "tts_lead_time"): (1, 5, None),
        (None, "go_live_success_ratio"): (0, None, None),
        (None, "htd_lead_time"): (1, 30, True),
        (None, "tts_lead_time"): (0, None, None),
    }


def test_single_breach_fails_kpi_even_when_mean_is_within_limit(spark):
    projects_df = make_df(
        spark, {"hypercare_p1": "int"}, [(0,), (0,), (0,), (3,), (None,)]
    )
    kpis = [kpi for kpi in KPIS if kpi.name == "hypercare_incident_p1"]
    [row] = score(projects_df, kpis, Targets({"hypercare_incident_p1": 1})).collect()
    assert (row.basis, row.beyond_count, row.value, row.met) == (4, 1, 25, False)
