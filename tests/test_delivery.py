from datetime import date, datetime
from decimal import Decimal

import pytest

from milepost.plans.delivery.portfolio import (
    compute_manager_workload,
    compute_region_totals,
)
from milepost.plans.delivery.report import evaluate_scope, with_scope_attributes
from milepost.plans.delivery.value import (
    compute_conversion_differences,
    join_exchange_rates,
    with_net_value,
)
from tests.builders import by_key, make_df

RATES = [
    ("EUR", Decimal(1), 1),
    ("SEK", Decimal(9), 100),
    ("PLN", Decimal("0.2"), None),
    ("XTS", Decimal(1), 0),
]

ORDERS = {
    "plain": ["10.25", "10.25"],
    "kronor": ["1000*SEK"],
    "no quantity": ["100*PLN"],
    "zero quantity": ["100*XTS"],
    "unknown": ["100*eur"],
    "unreadable": ["tbd*EUR"],
    "mixed": ["1000*SEK", "100", "5*XTS"],
    "no orders": [],
}


@pytest.fixture
def booked(spark):
    """Return project, order and exchange rate DataFrames, including orders with no matching project."""
    orders = {**ORDERS, None: ["1*SEK", "1"], "gone": ["1*SEK", "1"]}
    return (
        make_df(spark, "projects", [(project,) for project in ORDERS]),
        make_df(
            spark,
            "project_orders",
            [("o", project, value) for project in orders for value in orders[project]],
        ),
        make_df(spark, "exchange_rates", RATES),
    )


def test_net_value_requires_valid_exchange_rate(booked):
    assert by_key(
        with_net_value(*booked).select(
            "project_id", "order_count", "currency_code", "net_value"
        )
    ) == {
        "plain": (2, None, 21),
        "kronor": (1, "SEK", 90),
        "no quantity": (1, "PLN", 20),
        "zero quantity": (1, "XTS", None),
        "unknown": (1, None, None),
        "unreadable": (1, "EUR", None),
        "mixed": (3, "XTS", 99),
        "no orders": (0, None, None),
    }


def test_conversion_differences_report_single_rate_error_for_mixed_currencies(booked):
    projects_df, orders_df, rates_df = booked
    assert compute_conversion_differences(
        projects_df, join_exchange_rates(orders_df, rates_df)
    ).collect() == [("mixed", 3, 1, 190, 99, -91)]


def test_scope_evaluation_reports_first_failed_condition(spark):
    defaults = {
        "practice_id": "ri",
        "region_id": "eu",
        "opportunity_id": "won",
        "solid_complexity_level": "Advanced",
    }
    cases = [
        ({}, "in_scope"),
        ({"practice_id": "padded", "region_id": None}, "practice"),
        ({"region_id": "beyond"}, "region"),
        ({"opportunity_id": "unknown", "solid_complexity_level": None}, "stage"),
        ({"solid_complexity_level": "advanced"}, "complexity"),
    ]
    enriched_df = with_scope_attributes(
        make_df(
            spark,
            "projects",
            [{**defaults, **case[0], "project_id": case[1]} for case in cases],
        ),
        make_df(spark, "opportunities", [("won", "Order Booked")]),
        make_df(
            spark,
            "org_regions",
            [("eu", "", "RG0009,RG0002,RG0001"), ("beyond", "", "RG0002,RG0001,")],
        ),
        make_df(spark, "practices", [("ri", "RI"), ("padded", "RI ")]),
    )
    assert by_key(evaluate_scope(enriched_df)) == {
        status: status for _, status in cases
    }


def test_region_totals_count_project_once_per_exact_id_in_region_path(spark):
    regions = [
        ("top", "Top", "top"),
        ("leaf", "Leaf", "leaf,top,top, side,"),
        ("side", "Side", None),
    ]
    schema = {"region_id": "string", "is_active": "boolean", "net_value": "bigint"}
    projects_df = make_df(
        spark,
        schema,
        [("leaf", True, 5), ("top", None, None), ("side", True, 7), (None, True, 9)],
    )
    assert by_key(
        compute_region_totals(projects_df, make_df(spark, "org_regions", regions))
    ) == {
        "top": ("Top", 2, 1, 5),
        "leaf": ("Leaf", 1, 1, 5),
        "side": ("Side", 0, 0, None),
    }


def test_workload_prorates_planned_hours_across_project_days(spark):
    schema = {
        "project_manager_name": "string",
        "start_date": "timestamp_ntz",
        "end_date": "timestamp_ntz",
        "planned_hours": "double",
    }
    projects = [
        ("m", datetime(2024, 1, 31, 23), datetime(2024, 3, 1), 62.0),
        ("m", datetime(2024, 3, 9, 18), datetime(2024, 3, 9, 6), float("inf")),
        ("m", datetime(2024, 3, 9), datetime(2099, 12, 31), 1.0),
        ("m", datetime(2024, 3, 9), datetime(2024, 3, 8), 1.0),
    ]
    assert by_key(
        compute_manager_workload(make_df(spark, schema, projects)).drop(
            "project_manager_name"
        )
    ) == {
        date(2024, 1, 1): (1, 2),
        date(2024, 2, 1): (1, 58),
        date(2024, 3, 1): (2, 2),
    }
