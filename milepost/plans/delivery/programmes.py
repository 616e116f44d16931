"""Hierarchy and rollups for programmes, which are projects that have sub-projects."""

from pyspark.sql import DataFrame, SparkSession

from milepost.operators.hierarchy import aggregate_subtrees, find_roots
from milepost.plans.delivery.value import VALUE_SOURCES, with_net_value
from milepost.sources.warehouse import read_source, read_sources

_LINK = ("project_id AS node", "parent_project_id AS parent")


def find_root_programmes(projects: DataFrame) -> DataFrame:
    """Return each project's root ancestor and depth, flagging broken parent links and cycles."""
    return find_roots(projects.selectExpr(*_LINK)).withColumnsRenamed(
        {"node": "project_id", "root": "root_project_id"}
    )


def compute_programme_totals(valued_projects: DataFrame) -> DataFrame:
    """Aggregate net value and go-live status over each programme and all its descendants."""
    nodes = valued_projects.selectExpr(
        *_LINK,
        "1L AS member_count",
        "CAST(net_value AS DECIMAL(38, 0)) AS net_value",
        "bigint(actual_gld_date IS NOT NULL) AS live_count",
        "date(planned_gld_date) AS last_planned_go_live",
    )
    subtree_totals = aggregate_subtrees(
        nodes, ["member_count", "net_value", "live_count"], ["last_planned_go_live"]
    )
    return subtree_totals.filter("member_count > 1").selectExpr(
        "node AS project_id",
        "member_count",
        "CAST(net_value AS DECIMAL(20, 0)) AS net_value",
        "live_count",
        "last_planned_go_live",
    )


def project_hierarchy_roots(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the root programme of every project and flag invalid parent links."""
    return find_root_programmes(read_source(spark, source_dir, "projects"))


def programme_value_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report totals for every programme, including its sub-projects at any depth."""
    return compute_programme_totals(
        with_net_value(*read_sources(spark, source_dir, *VALUE_SOURCES))
    )
