"""Test the physical plan properties that determine whether the jobs scale."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F

from milepost.jobs import JOBS
from milepost.operators.history import upsert
from milepost.operators.joins import hot_keys, null_safe_join, lookup_join, salted_join
from milepost.plans.delivery.report import build_current_report
from milepost.plans.incidents.history import INCIDENT_HISTORY
from milepost.plans.incidents.records import read_clean_records
from milepost.sources.warehouse import read_source
from milepost.sources.workspace import stage
from tests.compare import assert_same_table


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": 5000})

    def explain(df):
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return explain


def test_report_pushes_filters_down_to_scans(spark, data_dir, plan_of):
    pushed_filters = " ".join(
        re.findall(
            r"PushedFilters: .*?ReadSchema",
            plan_of(build_current_report(spark, data_dir("sf0.001"))),
        )
    )
    for predicate in (
        "In(practice_name",
        "StringEndsWith(region_id_chain",
        "EqualTo(stage_name",
        "In(solid_complexity_level",
    ):
        assert predicate in pushed_filters


def test_scans_push_down_date_filters_and_prune_columns(spark, data_dir, plan_of):
    assert "EqualTo(load_date,2025-06-30)" in plan_of(
        JOBS["incident_history_loaded_on"](spark, data_dir("sf0.001"))
    )
    assert "project_status_notes" not in plan_of(
        JOBS["portfolio_value_rollup"](spark, data_dir("sf0.001"))
    )
    assert "close_notes" not in plan_of(
        JOBS["incident_history_audit"](spark, data_dir("sf0.001"))
    )


@pytest.mark.parametrize(
    "name",
    [
        "account_service_overview",
        "approx_affected_accounts",
        "hypercare_daily_census",
        "hypercare_incidents",
        "incident_backlog_daily",
        "incident_month_end_state",
        "project_availability",
        "region_chain_rollup",
        "regional_kpi_scorecard",
    ],
)
def test_reports_avoid_cross_joins_broadcasts_single_partitions_and_python_udfs(
    spark, data_dir, plan_of, like_a_cluster, name
):
    plan = plan_of(JOBS[name](spark, data_dir("sf0.001")))
    assert not re.findall("Cartesian|Broadcast|SinglePartition|EvalPython", plan)


def test_history_upsert_shuffles_each_input_once(
    spark, data_dir, plan_of, like_a_cluster
):
    history_df = read_source(spark, data_dir("sf0.001"), "incident_history")
    merged_df = upsert(
        history_df,
        stage(read_clean_records(spark, data_dir("sf0.001"))),
        INCIDENT_HISTORY,
        date(2025, 7, 1),
    )
    merged_df.collect()
    # Expect one scan each for the pass-through history rows (not shuffled), the current rows and the source.
    assert plan_of(merged_df).count("FileScan") == 3


def test_clean_records_prune_unused_columns_from_aggregates(spark, data_dir, plan_of):
    plan = plan_of(read_clean_records(spark, data_dir("sf0.001")).select("priority"))
    assert not [
        line
        for line in plan.splitlines()
        if "Aggregate" in line and "close_notes" in line
    ]


def test_skew_join_optimization_applies_when_joining_to_aggregate(
    spark, plan_of, like_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, NULL, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), "key", "left"
    )
    assert len(joined_df.collect()) == 60_000
    assert "skew=true" in plan_of(joined_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_distributes_duplicates_and_matches_unsalted_join(
    spark, like_a_cluster, how
):
    skewed_df = spark.range(150_000, numPartitions=16).selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 150_000, 2).selectExpr("id AS key", "-id AS value")
    detected_hot_keys = hot_keys(skewed_df, "key")
    assert set(detected_hot_keys) == {0, None}

    salted_df = salted_join(skewed_df, lookup_df, "key", how, detected_hot_keys)
    assert_same_table(
        salted_df.toArrow(), null_safe_join(skewed_df, lookup_df, "key", how).toArrow()
    )
    assert (
        max(
            partition["count"]
            for partition in salted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 40_000
    )


@pytest.mark.parametrize(
    "key", ["unhex(md5(string(number)))", "if(number IS NULL, NULL, struct(number))"]
)
def test_lookup_join_detects_and_distributes_hot_keys_of_any_type(
    spark, like_a_cluster, key
):
    ids_df = spark.range(150_000, numPartitions=16)
    skewed_df = ids_df.selectExpr(
        "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS number", f"{key} AS key"
    )
    lookup_df = (
        spark.range(0, 150_000, 2)
        .toDF("number")
        .selectExpr(f"{key} AS key", "-number AS value")
    )

    joined_df = lookup_join(skewed_df, lookup_df, "key", "left")
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.expr("count_if(value <=> if(number % 2 = 0, -number, NULL))")
    )
    correct_row_counts = [count for _, count in partition_counts_df.collect()]
    assert sum(correct_row_counts) == 150_000
    assert max(correct_row_counts) < 40_000
