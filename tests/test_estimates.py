import math
from collections import defaultdict
from datetime import date, datetime, timedelta

from milepost.definitions import load_sql_definition
from milepost.periods import Period
from milepost.plans.incidents.accounts import (
    estimate_affected_accounts,
    approx_affected_accounts,
)
from milepost.plans.incidents.service_levels import (
    approx_resolution_quantiles,
    estimate_resolution_quantiles,
)
from tests.builders import by_key, make_df
from tests.compare import connect_duckdb


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    durations = defaultdict(list)
    query = f"""SELECT company, hours FROM ({load_sql_definition("incident_durations")})
                    WHERE company IS NOT NULL ORDER BY hours"""
    for company, hours in connect_duckdb(data_dir("sf0.1")).sql(query).fetchall():
        durations[company].append(hours)
        durations[None].append(hours)

    estimates = by_key(approx_resolution_quantiles(spark, data_dir("sf0.1")))
    assert estimates.keys() == durations.keys()
    for company, (count, *quantiles) in estimates.items():
        assert count == len(durations[company])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(math.floor((q - 0.005) * count), 1)
            max_rank = min(math.ceil((q + 0.005) * count), count)
            assert (
                durations[company][min_rank - 1]
                <= estimate
                <= durations[company][max_rank - 1]
            )


def test_quantiles_exclude_incidents_without_company_or_valid_duration(spark):
    opened = datetime(2025, 1, 1)
    schema = {
        "company": "string",
        "opened_on_timestamp": "timestamp_ntz",
        "resolved_on_timestamp": "timestamp_ntz",
    }
    invalid_rows = [
        (None, opened, opened),
        ("a", opened, None),
        ("a", None, opened),
        ("a", opened, opened - timedelta(1)),
    ]
    valid_rows = [
        ("", opened, opened),
        *(("a", opened, opened + timedelta(hours=hours)) for hours in (1, 2, 2, 9)),
    ]
    assert (
        estimate_resolution_quantiles(make_df(spark, schema, invalid_rows)).collect()
        == []
    )
    assert by_key(
        estimate_resolution_quantiles(make_df(spark, schema, invalid_rows + valid_rows))
    ) == {
        "": (1, 0, 0, 0),
        "a": (4, 2, 9, 9),
        None: (5, 2, 9, 9),
    }


def test_affected_account_counts_are_exact_within_sketch_capacity(spark, data_dir):
    companies_by_day = defaultdict(list)
    query = """SELECT opened_on_timestamp::DATE AS day, company FROM incidents
                   WHERE company IS NOT NULL AND day IS NOT NULL"""
    for opened, company in connect_duckdb(data_dir("sf0.01")).sql(query).fetchall():
        for offset in range(28):
            companies_by_day[opened + timedelta(offset)].append(company)
    days = [date(2023, 1, 1) + timedelta(day) for day in range(912)]
    assert by_key(approx_affected_accounts(spark, data_dir("sf0.01"))) == {
        day: (len(companies_by_day[day]), len(set(companies_by_day[day])))
        for day in days
    }


def test_high_cardinality_account_estimates_are_within_tolerance_and_ignore_duplicates(
    spark,
):
    incidents_df = spark.range(150_000).selectExpr(
        "if(id = 0, '', string(id)) AS company",
        "TIMESTAMP_NTZ '2025-01-02 00:00:00' + make_dt_interval(if(id = 0, 0, 1 + int(id % 2))) AS opened_on_timestamp",
    )
    period = Period(date(2025, 1, 1), date(2025, 1, 4))

    def collect_estimates(df):
        return [
            row.account_estimate
            for row in sorted(estimate_affected_accounts(df, period).collect())
        ]

    estimates = collect_estimates(incidents_df)
    assert all(
        abs(estimate - exact) <= 0.05 * exact
        for estimate, exact in zip(estimates, [0, 1, 75_000, 150_000], strict=True)
    )
    assert (
        collect_estimates(incidents_df.union(incidents_df).repartition(3)) == estimates
    )
