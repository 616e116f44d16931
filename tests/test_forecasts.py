"""Test that each model beats its baseline on a holdout period, avoids label leakage and handles empty training data."""

import math
from datetime import date, datetime
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from milepost.definitions import load_sql_definition
from milepost.periods import Period
from milepost.plans.forecasts import go_live_delay, incident_volume, resolution_time
from milepost.plans.forecasts.scoring import error_table
from milepost.plans.incidents.records import read_clean_records
from milepost.sources.tables import output_table
from milepost.sources.warehouse import read_source
from tests.builders import by_key, make_df
from tests.compare import connect_duckdb

JUNE = Period(date(2025, 6, 3), date(2025, 6, 30))


def test_delay_model_beats_base_rate_baseline(spark, data_dir, tmp_path):
    rows = go_live_delay.go_live_delay_model(
        spark, data_dir("sf0.01"), str(tmp_path)
    ).collect()
    [(base_rate, holdout_count)] = (
        connect_duckdb(data_dir("sf0.01"))
        .sql(
            """SELECT avg((actual_gld_date::DATE > planned_gld_date::DATE)::INT) FILTER (planned_gld_date < '2024-10-01'),
                  count(*) FILTER (planned_gld_date >= '2024-10-01')
           FROM projects"""
        )
        .fetchall()
    )
    assert len(rows) == holdout_count
    assert all(0 <= row.delay_probability <= 1 for row in rows)

    labeled_rows = [row for row in rows if row.delayed is not None]
    model_error = mean(
        (row.delay_probability - row.delayed) ** 2 for row in labeled_rows
    )
    baseline_error = mean((base_rate - row.delayed) ** 2 for row in labeled_rows)
    assert model_error <= 0.9 * baseline_error
    metrics = (
        error_table(output_table(spark, str(tmp_path), go_live_delay.DELAY_TABLE))
        .read()
        .first()
    )
    assert tuple(metrics) == pytest.approx(
        (len(labeled_rows), model_error, baseline_error)
    )

    projects_df = read_source(spark, data_dir("sf0.01"), "projects")
    masked_df = projects_df.withColumn(
        "actual_gld_date",
        F.expr("if(planned_gld_date < '2024-10-01', actual_gld_date, NULL)"),
    )
    predictions = by_key(
        go_live_delay.predict_delay_probabilities(
            masked_df, go_live_delay.CUTOFF
        ).select("project_id", "delay_probability")
    )
    assert predictions == pytest.approx(
        {row.project_id: row.delay_probability for row in rows}
    )


def test_resolution_model_beats_median_baseline(spark, data_dir):
    rows = resolution_time.incident_resolution_model(
        spark, data_dir("sf0.01")
    ).collect()
    training_query = f"SELECT hours FROM ({load_sql_definition('incident_durations')}) WHERE resolved_on_timestamp < '2025-01-01'"
    median_hours = median(
        hours
        for (hours,) in connect_duckdb(data_dir("sf0.01"))
        .sql(training_query)
        .fetchall()
    )
    assert all(0 <= row.predicted_hours < math.inf for row in rows)

    labeled_rows = [row for row in rows if row.actual_hours is not None]
    model_error = mean(
        abs(math.log1p(row.predicted_hours) - math.log1p(row.actual_hours))
        for row in labeled_rows
    )
    assert model_error <= 0.8 * mean(
        abs(math.log1p(median_hours) - math.log1p(row.actual_hours))
        for row in labeled_rows
    )

    incidents_df = read_source(spark, data_dir("sf0.01"), "incidents")
    delay_expr = "if(opened_on_timestamp >= '2025-01-01', resolved_on_timestamp + INTERVAL 9 DAYS, resolved_on_timestamp)"
    predictions_df = resolution_time.predicted_hours(
        incidents_df.withColumn("resolved_on_timestamp", F.expr(delay_expr)),
        resolution_time.CUTOFF,
    )
    expected = {row.incident_number: row.predicted_hours for row in rows}
    assert by_key(
        predictions_df.select("incident_number", "predicted_hours")
    ) == pytest.approx(expected)


def test_volume_forecast_beats_mean_baseline(spark, data_dir):
    rows = sorted(
        incident_volume.incident_volume_forecast(spark, data_dir("sf0.1")).collect()
    )
    query = f"""SELECT priority, opened_on_timestamp::DATE AS day, count(*)
                FROM ({load_sql_definition("incident_clean_records")})
                WHERE day >= DATE '2025-05-06' GROUP BY ALL"""
    counts = {
        (priority, day): count
        for priority, day, count in connect_duckdb(data_dir("sf0.1"))
        .sql(query)
        .fetchall()
    }
    assert len(rows) == 112
    assert all(
        row.actual_count == counts.get((row.priority, row.day), 0) for row in rows
    )

    def compute_daily_mean(priority):
        return (
            sum(
                count
                for (row_priority, day), count in counts.items()
                if row_priority == priority and day < JUNE.first
            )
            / 28
        )

    baseline_error = mean(
        abs(compute_daily_mean(row.priority) - row.actual_count) for row in rows
    )
    assert (
        mean(abs(row.forecast_count - row.actual_count) for row in rows)
        <= 0.8 * baseline_error
    )

    training_df = read_clean_records(spark, data_dir("sf0.1")).filter(
        "opened_on_timestamp < '2025-06-03'"
    )
    predictions = sorted(incident_volume.forecast_volume(training_df, JUNE).collect())
    assert [row.forecast_count for row in predictions] == pytest.approx(
        [row.forecast_count for row in rows]
    )


def test_volume_forecast_is_robust_to_single_day_spike(spark):
    incidents_with_spike_df = spark.range(6000).selectExpr(
        "string(id) AS incident_number",
        "'P1' AS priority",
        "TIMESTAMP_NTZ '2025-06-02 12:00:00' - make_dt_interval(if(id < 4000, int(id / 10), 9)) AS opened_on_timestamp",
    )
    forecast = (
        incident_volume.forecast_volume(incidents_with_spike_df, JUNE)
        .filter("priority = 'P1'")
        .collect()
    )
    assert [row.forecast_count for row in forecast] == pytest.approx(
        [10] * 28, rel=0.05
    )


def test_models_fall_back_when_training_data_is_insufficient(spark):
    training_date = datetime(2024, 1, 1)
    holdout_date = datetime(2025, 6, 5)
    projects_df = make_df(
        spark,
        "projects",
        [
            {
                "project_id": "p",
                "planned_gld_date": holdout_date,
                "planned_hours": math.nan,
            }
        ],
    )
    assert (
        go_live_delay.predict_delay_probabilities(projects_df, go_live_delay.CUTOFF)
        .first()
        .delay_probability
        == 0.5
    )

    holdout_row = {"incident_number": "new", "opened_on_timestamp": holdout_date}
    training_row = {
        "incident_number": "old",
        "opened_on_timestamp": training_date,
        "resolved_on_timestamp": training_date.replace(hour=5),
    }
    for incidents, expected_hours in [
        ([holdout_row], 0),
        ([holdout_row, training_row], 5),
    ]:
        predictions_df = resolution_time.predicted_hours(
            make_df(spark, "incidents", incidents), resolution_time.CUTOFF
        )
        assert predictions_df.first().predicted_hours == pytest.approx(expected_hours)

    forecast = incident_volume.forecast_volume(
        make_df(spark, "incidents", [holdout_row]), JUNE
    ).collect()
    assert [row.forecast_count for row in forecast] == [0] * 112
