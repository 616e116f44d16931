from collections import Counter, defaultdict
from datetime import date, datetime

from milepost.plans.incidents.records import read_clean_records
from milepost.plans.incidents.themes import (
    ThemeRules,
    assign_themes,
    extract_phrases,
    summarise_themes,
)
from milepost.sources.warehouse import read_source
from tests.builders import by_key, make_df


def test_extract_phrases_splits_on_punctuation_numbers_and_stop_words(spark):
    # These notes are synthetic test data.
    expected = {
        "The Sign-in fails in theatre on node-37.\nSign-in fails || läuft wieder": [
            "sign-in fails",
            "theatre",
            "node",
            "läuft wieder",
        ],
        "wait 1 ms; " * 20_000 + "root cause": ["wait", "ms", "root cause"],
        "of the 42 ...": [],
        "": [],
        None: None,
    }
    notes_df = make_df(spark, {"note": "string"}, [(note,) for note in expected])
    assert by_key(notes_df.select("note", extract_phrases("note"))) == expected


def test_theme_summary_includes_causes_and_excludes_boilerplate(spark):
    # These notes are synthetic test data.
    notes = [
        *(
            f"Printer jams on floor {floor}. Worn roller. Kind regards"
            for floor in range(6)
        ),
        *(
            f"Badge rejected at gate {gate}. Expired chip. Kind regards"
            for gate in range(5)
        ),
        "Unusual opening words: badge rejected. Kind regards",
        "Something entirely different",
        None,
    ]
    incidents = [
        {
            "incident_number": f"i{day:02}",
            "close_notes": note,
            "company": f"c{day % 2}",
            "opened_on_timestamp": datetime(2025, 6, day),
        }
        for day, note in enumerate(notes, start=1)
    ]
    themes_df = summarise_themes(
        assign_themes(make_df(spark, "incidents", incidents)), date(2025, 7, 1)
    )
    columns = [
        "theme",
        "incident_count",
        "company_count",
        "recent_count",
        "example_incident",
        "related_phrases",
    ]
    assert by_key(themes_df.select(columns)) == {
        "printer jams": (6, 2, 4, "i06", "floor; worn roller"),
        "badge rejected": (6, 2, 6, "i12", "expired chip; gate"),
        None: (1, 1, 1, "i13", None),
    }


def test_assign_themes_skips_leading_boilerplate_and_detects_single_word_faults(spark):
    # These notes are synthetic test data.
    templates = [
        "Dear customer, printer jams on floor {}",
        "Dear customer, badge rejected at gate {}",
        "User reports: timeout on host {}",
        "Seen during the night shift. Screen flickers in room {}",
        "Seen during the night shift. Fan rattles in rack {}",
        "Billing link {}: export crashes",
        "Hello, thanks! {}",
    ]
    notes = [
        template.format(number) for template in templates for number in range(8)
    ] + [" ", "Lamp dims"] * 2
    incidents_df = make_df(
        spark, "incidents", [(f"i{number}", note) for number, note in enumerate(notes)]
    )
    faults = [
        "printer jams",
        "badge rejected",
        "timeout",
        "screen flickers",
        "fan rattles",
        "export crashes",
    ]
    assert by_key(assign_themes(incidents_df).groupBy("theme").count()) == {
        **dict.fromkeys(faults, 8),
        None: 10,
    }
    assert (
        by_key(
            assign_themes(incidents_df, ThemeRules(min_incidents=2))
            .groupBy("theme")
            .count()
        )["lamp dims"]
        == 2
    )


def test_themes_match_held_out_category_labels(spark, data_dir):
    incidents_df = read_source(spark, data_dir("sf0.01"), "incidents").filter(
        "category IS NOT NULL AND close_notes != ''"
    )
    themed_df = assign_themes(read_clean_records(spark, data_dir("sf0.01"))).join(
        incidents_df, "incident_number"
    )
    themed_df = themed_df.filter("theme IS NOT NULL")
    categories_by_theme = defaultdict(Counter)
    for theme, category in themed_df.select("theme", "category").collect():
        categories_by_theme[theme][category] += 1
    themed_count = sum(counts.total() for counts in categories_by_theme.values())
    assert len(categories_by_theme) < 50
    assert themed_count >= 0.9 * incidents_df.count()
    assert (
        sum(max(counts.values()) for counts in categories_by_theme.values())
        >= 0.9 * themed_count
    )
