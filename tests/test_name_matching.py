import random

import pytest

from milepost.definitions import load_sql_definition
from milepost.operators import fuzzy
from milepost.operators.fuzzy import (
    PAIRS_PER_NAME,
    generate_candidate_pairs,
    find_nearest_names,
)
from milepost.plans.sheets.mapping_checks import (
    mapping_account_suggestions,
    suggest_accounts,
)
from tests.builders import by_key, make_df
from tests.compare import connect_duckdb


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for row, left_char in enumerate(left, start=1):
        previous_costs, costs = costs, [row]
        for column, right_char in enumerate(right):
            costs.append(
                min(
                    previous_costs[column] + (left_char != right_char),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def brute_force_nearest_name(name, known_names):
    """Return the ID and distance of the nearest name within edit distance 2, using an exhaustive search."""
    candidates = [
        (edit_distance(name, known_name), key)
        for known_name, key in known_names
        if abs(len(known_name) - len(name)) <= 2
    ]
    return min(candidates)[::-1] if candidates and min(candidates)[0] <= 2 else None


@pytest.mark.parametrize(
    "per_name",
    [10**6, PAIRS_PER_NAME, 0],
    ids=["segments", "both", "deletion variants"],
)
def test_nearest_names_match_brute_force(spark, per_name):
    rng = random.Random(14)

    def random_name():
        stem = "".join(rng.choices("abcé𝄞", k=rng.randint(1, 8)))
        return (
            rng.choice(["", "", "saint"])
            + stem
            + rng.choice(["", "clinic", "clinic", "clnic"])
        )

    known_names = [(random_name(), f"id{rng.randrange(1000)}") for _ in range(250)]
    query_names = [random_name() for _ in range(400)]
    expected = {
        name: match
        for name in query_names
        if (match := brute_force_nearest_name(name, known_names))
    }
    assert {distance for _, distance in expected.values()} == {0, 1, 2}

    query_df = make_df(
        spark, {"name": "string"}, [(name,) for name in [*query_names, None]]
    )
    known_df = make_df(spark, {"name": "string", "id": "string"}, known_names)
    assert by_key(find_nearest_names(query_df, known_df, 2, per_name)) == expected


def test_suggests_accounts_only_for_unmapped_projects_with_account_name(spark):
    customers = {
        "shouted": "ST. ÉLOI-CLINIC",
        "accent": "St Eloi Clinic",
        "blank": " - ",
        "none": None,
        "mapped": "X",
    }
    projects = [
        {"project_id": project, "opportunity_account_name": name}
        for project, name in customers.items()
    ]
    accounts = [
        ("b", "St Éloi Clinic"),
        ("a", "st.éloi clinic"),
        (None, "St Eloi Clinic"),
        ("c", "X"),
        ("d", None),
    ]
    suggestions_df = suggest_accounts(
        make_df(
            spark,
            {"psa_project_id": "string", "snow_account_id": "string"},
            [("mapped", "z"), ("accent", None)],
        ),
        make_df(spark, "projects", projects),
        make_df(spark, "customer_accounts", accounts * 2),
    )
    assert by_key(suggestions_df) == {"shouted": ("a", 0), "accent": ("a", 1)}


def test_account_suggestions_match_brute_force(spark, data_dir):
    def normalize_name(name):
        return "".join(
            char for char in (name or "").lower() if char.isalpha() or char.isdecimal()
        )

    connection = connect_duckdb(data_dir("sf0.01"))
    mapped_projects = {
        project
        for project, _ in connection.sql(
            load_sql_definition("project_accounts")
        ).fetchall()
    }
    accounts = connection.sql(
        "SELECT account_name, system_id FROM customer_accounts WHERE system_id IS NOT NULL"
    ).fetchall()
    known_names = {
        (normalize_name(name), system_id)
        for name, system_id in accounts
        if normalize_name(name)
    }
    expected = {
        project: match
        for project, customer in connection.sql(
            "SELECT project_id, opportunity_account_name FROM projects"
        ).fetchall()
        if project not in mapped_projects
        and normalize_name(customer)
        and (match := brute_force_nearest_name(normalize_name(customer), known_names))
    }
    assert expected
    assert by_key(mapping_account_suggestions(spark, data_dir("sf0.01"))) == expected


def test_candidate_generation_scales_linearly_with_long_common_prefix_and_suffix(
    spark, monkeypatch
):
    staged_dfs, original_stage = [], fuzzy.stage
    monkeypatch.setattr(
        fuzzy,
        "stage",
        lambda df: staged_dfs.append(original_stage(df)) or staged_dfs[-1],
    )
    name_expr = "concat('stmarysuniversityhospital', left(md5(string(id)), 6), 'foundationtrust') AS name"
    for count in (500, 2000):
        known_df = spark.range(count).selectExpr(name_expr, "id")
        unmatched_df = spark.range(count, 2 * count).selectExpr(name_expr)
        pairs = (
            generate_candidate_pairs(unmatched_df, known_df, 2)
            .select("name", "known_name", "id")
            .collect()
        )
        assert len(set(pairs)) == len(pairs) <= PAIRS_PER_NAME * 2 * count
    assert staged_dfs[1].count() <= 5 * staged_dfs[0].count()
