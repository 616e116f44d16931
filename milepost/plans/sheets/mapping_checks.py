"""Data quality checks and account suggestions for the manually maintained project mapping."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.functions.naming import explode_findings
from milepost.operators.components import find_connected_components
from milepost.operators.fuzzy import find_nearest_names
from milepost.operators.joins import null_safe_join, union_all
from milepost.plans.sheets.dimensions import project_accounts, read_mapping
from milepost.sources.warehouse import read_sources
from milepost.sources.workspace import stage

MAX_EDIT_DISTANCE = 2


def check_mapping_integrity(
    mapping: DataFrame, projects: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Report missing mappings, unknown IDs and ambiguous links, with one row per project ID and finding."""
    links = mapping.selectExpr(
        "psa_project_id AS project_id",
        "snow_account_id AS system_id",
        "test_project_id",
    )
    links = stage(links.filter("project_id IS NOT NULL").distinct())

    known_accounts = accounts.select("system_id").distinct()
    unknown_account_links = null_safe_join(
        links.filter("system_id IS NOT NULL"), known_accounts, "system_id", "left_anti"
    )
    test_links = links.filter("test_project_id IS NOT NULL")
    test_project_flags = test_links.groupBy("test_project_id").agg(
        F.expr("min(project_id) != max(project_id) AS shared")
    )
    shared_test_links = null_safe_join(
        test_links, test_project_flags.filter("shared"), "test_project_id"
    )

    flag_rows = union_all(
        projects.selectExpr("project_id", "true AS listed"),
        links.selectExpr("project_id", "system_id", "true AS mapped"),
        unknown_account_links.selectExpr("project_id", "true AS unknown"),
        shared_test_links.select("project_id", "shared"),
    )
    project_summary = flag_rows.groupBy("project_id").agg(
        *(
            F.expr(f"count({flag}) > 0 AS {flag}")
            for flag in ("listed", "mapped", "unknown", "shared")
        ),
        F.min("system_id").alias("least_account"),
        F.max("system_id").alias("greatest_account"),
    )
    return project_summary.select(
        "project_id",
        explode_findings(
            unmapped="NOT mapped",
            unknown_project="NOT listed",
            no_account="mapped AND least_account IS NULL",
            unknown_account="unknown",
            several_accounts="least_account != greatest_account",
            shared_test_project="shared",
        ),
    )


def normalise_name(column: str) -> Column:
    """Lowercase a name and strip non-alphanumeric characters. Return null if the result is empty."""
    return F.nullif(
        F.regexp_replace(F.lower(column), r"[^\p{L}\p{Nd}]+", ""), F.lit("")
    )


def suggest_accounts(
    mapping: DataFrame,
    projects: DataFrame,
    accounts: DataFrame,
    max_edits: int = MAX_EDIT_DISTANCE,
) -> DataFrame:
    """Suggest an account for each project without one by fuzzy matching its customer name to account names."""
    unmapped_projects = projects.join(
        project_accounts(mapping).select("project_id").distinct(),
        "project_id",
        "left_anti",
    )
    customer_names = stage(
        unmapped_projects.select(
            "project_id", normalise_name("opportunity_account_name").alias("name")
        )
    )
    account_names = accounts.filter("system_id IS NOT NULL").select(
        normalise_name("account_name").alias("name"), F.expr("system_id AS id")
    )
    matches = null_safe_join(
        customer_names,
        find_nearest_names(customer_names, account_names, max_edits),
        "name",
    )
    return matches.selectExpr("project_id", "id AS system_id", "distance")


def find_connected_projects(mapping: DataFrame) -> DataFrame:
    """Group mapped projects into connected components linked by shared accounts or test projects."""
    links_expr = "explode(array(concat('account ', snow_account_id), concat('test ', test_project_id))) AS link"
    memberships = mapping.filter("psa_project_id IS NOT NULL").selectExpr(
        "psa_project_id AS node", links_expr
    )
    return find_connected_components(memberships).withColumnRenamed(
        "node", "project_id"
    )


def mapping_integrity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check the mapping's integrity against the project and account source tables."""
    projects, accounts = read_sources(
        spark, source_dir, "projects", "customer_accounts"
    )
    return check_mapping_integrity(read_mapping(spark, source_dir), projects, accounts)


def mapping_account_suggestions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest accounts for unmapped projects, ignoring case and punctuation and allowing an edit distance of two."""
    projects, accounts = read_sources(
        spark, source_dir, "projects", "customer_accounts"
    )
    return suggest_accounts(read_mapping(spark, source_dir), projects, accounts)


def mapping_link_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group projects that share tickets or tests, where summing across projects would double count."""
    return find_connected_projects(read_mapping(spark, source_dir))
