import hashlib
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from milepost.functions import json_values
from milepost.functions.change import row_fingerprint, lenient_state, strict_state
from milepost.functions.dates import hours_between, period_start
from milepost.functions.labels import label_columns
from milepost.functions.milestones import hypercare_flag, milestone_status
from milepost.functions.money import order_amount, order_currency, to_euros
from milepost.functions.naming import alias_columns
from milepost.functions.numbers import cell_parse_status, parse_int_cell
from tests.builders import by_key, make_df


def evaluate(spark, texts, *columns):
    return by_key(
        make_df(spark, {"text": "string"}, [(text,) for text in texts]).select(
            "text", *columns
        )
    )


def test_cells_parse_as_integers_only_when_lossless(spark):
    expected = {
        **{
            "12": ("ok", 12),
            " 12\t": ("ok", 12),
            "5.0": ("ok", 5),
            "1e3": ("ok", 1000),
            "+7.": ("ok", 7),
        },
        **{
            "1500e-2": ("ok", 15),
            ".5E1": ("ok", 5),
            "0e99999999999": ("ok", 0),
            "-0.0": ("ok", 0),
        },
        **{
            "2147483647": ("ok", 2**31 - 1),
            "-2147483648": ("ok", -(2**31)),
            "000000000012": ("ok", 12),
        },
        **dict.fromkeys([None, "", " \r\n\x0b\f"], ("blank", None)),
        **dict.fromkeys(
            ["nan", "70%", "12 345", "1,5", "1d", "0x10", ".", "e3", "١٢", "\u00a012"],
            ("text", None),
        ),
        **dict.fromkeys(
            ["1.5", "1e-999", "1.00000000000000000001", "99999999999.5", "150e-2"],
            ("fraction", None),
        ),
        **dict.fromkeys(
            ["inf", "-Infinity", "2147483648", "-2147483649", "1e999"],
            ("out_of_range", None),
        ),
    }
    assert (
        evaluate(spark, expected, cell_parse_status("text"), parse_int_cell("text"))
        == expected
    )


def test_order_values_split_into_amount_and_currency_on_asterisk(spark):
    expected = {
        "12.345*EUR": (Decimal("12.35"), "EUR"),
        "-0.005*eur ": (Decimal("-0.01"), "eur "),
        " 1.5E+2 *SEK*rev2": (Decimal(150), "SEK"),
        "7": (Decimal(7), None),
        "7*": (Decimal(7), ""),
        "0e50*USD": (Decimal(0), "USD"),
        "1e-999999999": (Decimal(0), None),
        "9999999999999999.99": (Decimal("9999999999999999.99"), None),
        "10000000000000000": (None, None),
        "1,5*GBP": (None, "GBP"),
        "*USD": (None, "USD"),
        "NaN": (None, None),
        None: (None, None),
    }
    assert (
        evaluate(spark, expected, order_amount("text"), order_currency("text"))
        == expected
    )


def test_currency_conversion_rounds_once(spark):
    rng = random.Random(1)
    cases = [
        (Decimal("0.04"), Decimal("12.49999"), 1),
        (Decimal("999999999.99"), Decimal(1), 2_000_000_000),
        (Decimal("-2.50"), Decimal(1), 1),
        (Decimal("0.50"), Decimal(3), 3),
        (Decimal("9999999999.50"), Decimal(1), 1),
        (Decimal(5), Decimal(1), 0),
        *(
            (
                Decimal(rng.randint(-(10**9), 10**9)) / 100,
                Decimal(rng.randint(1, 10**6)) / 10**5,
                rng.randint(-9, 999),
            )
            for _ in range(200)
        ),
    ]

    def convert_exactly(amount, factor, quantity):
        if quantity == 0:
            return None
        value = Fraction(amount) * Fraction(factor) / quantity
        rounded = int(abs(value) + Fraction(1, 2))
        return None if rounded >= 10**10 else rounded if value >= 0 else -rounded

    df = make_df(
        spark,
        {"amount": "decimal(28,2)", "factor": "decimal(12,5)", "quantity": "int"},
        cases,
    )
    converted = df.select(
        to_euros("amount", "factor", "quantity", digits=10, places=0)
    ).collect()
    assert [row[0] for row in converted] == [convert_exactly(*case) for case in cases]


def test_milestone_status_ignores_time_of_day(spark):
    morning = datetime(2025, 3, 1, 8)
    evening = datetime(2025, 3, 1, 22)
    next_day = datetime(2025, 3, 2)
    cases = [
        (None, None, "Not Started"),
        (morning, None, "Not Started"),
        (None, morning, "Not Planned"),
        (morning, evening, "On Time"),
        (next_day, morning, "On Time"),
        (evening, next_day, "Delayed"),
    ]
    df = make_df(
        spark,
        {"planned_gld_date": "timestamp_ntz", "actual_gld_date": "timestamp_ntz"},
        cases,
    )
    assert [row[0] for row in df.select(milestone_status("gld")).collect()] == [
        case[2] for case in cases
    ]


def test_hypercare_excludes_go_live_and_transfer_dates(spark):
    before = datetime(2025, 6, 30, 23)
    today = datetime(2025, 7, 1, 12)
    after = datetime(2025, 7, 2)
    cases = [
        (before, None, "Yes"),
        (before, after, "Yes"),
        (before, today, "No"),
        (today, None, "No"),
        (None, after, "No"),
    ]
    df = make_df(
        spark,
        {"actual_gld_date": "timestamp_ntz", "actual_tts_date": "timestamp_ntz"},
        cases,
    )
    assert [
        row[0] for row in df.select(hypercare_flag(date(2025, 7, 1))).collect()
    ] == [case[2] for case in cases]


def test_labels_distinguish_null_from_empty_string(spark):
    approved = "Available, and approved by Customer"
    projects = [
        {"project_id": "bare", "planned_hours": float("nan")},
        {
            "project_id": "empty",
            "project_number": "",
            "project_name": "N",
            "sow_final_available": "",
            "planned_hours": 1e10,
        },
        {
            "project_id": "odd",
            "project_name": "N",
            "project_status": "",
            "planned_hours": -2.5,
            "country_name": "spain",
        },
        {
            "project_id": "good",
            "project_number": "7",
            "sow_final_available": approved,
            "country_name": "Réunion",
        },
    ]
    assert by_key(
        make_df(spark, "projects", projects).select(
            "project_id", *alias_columns(label_columns())
        )
    ) == {
        "bare": ("", "Missing", "Missing", "Missing", None, None),
        "empty": (", N", "Off Target", "Missing", "Missing", None, None),
        "odd": ("N", "Missing", "", "Missing", -3, None),
        "good": ("7", "On Target", "Missing", "Missing", None, "South Europe"),
    }


def test_lenient_and_strict_change_detection_differ_on_nulls(spark):
    schema = {
        "text": "string",
        "number": "bigint",
        "moment": "timestamp_ntz",
        "flag": "boolean",
    }
    df = make_df(
        spark, schema, [(None, None, None, None), ("", -1, datetime(1900, 1, 1), False)]
    )
    nulls, sentinels = df.select(
        lenient_state(schema).alias("lenient"), strict_state(schema).alias("strict")
    ).collect()
    assert nulls.lenient == sentinels.lenient
    assert nulls.strict != sentinels.strict


def test_fingerprint_detects_shifted_values_only_with_null_markers(spark):
    timestamp = datetime(2025, 1, 31, 8, 5, 0, 120000)
    schema = {"a": "string", "b": "string", "moment": "timestamp_ntz"}
    df = make_df(
        spark,
        schema,
        [("é||x", None, timestamp), (None, "é||x", timestamp), ("é", "x", timestamp)],
    )
    unmarked, marked = zip(
        *df.select(
            row_fingerprint(schema), row_fingerprint(schema, mark_nulls=True)
        ).collect()
    )
    assert set(unmarked) == {
        hashlib.md5("é||x||2025-01-31 08:05:00.12".encode()).hexdigest()
    }
    assert len(set(marked)) == 3


def test_json_values_of_the_wrong_type_read_as_null(spark):
    expected = {
        "7": (None, 7, None, "7", "number"),
        "-7": (None, -7, None, "-7", "number"),
        '"007"': ("007", 7, None, '"007"', "string"),
        '"-7"': ("-7", None, None, '"-7"', "string"),
        '"true"': ("true", None, None, '"true"', "string"),
        "7.5": (None, None, None, "7.5", "number"),
        "9223372036854775808": (None, None, None, "9223372036854775808", "number"),
        "true": (None, None, True, "true", "boolean"),
        "null": (None, None, None, None, "null"),
        "[1]": (None, None, None, "[1]", "array"),
        "{}": (None, None, None, "{}", "object"),
    }
    readers = (
        json_values.as_string,
        json_values.as_bigint,
        json_values.as_boolean,
        json_values.as_json,
        json_values.json_type,
    )
    assert (
        evaluate(
            spark, expected, *(F.expr(reader("parse_json(text)")) for reader in readers)
        )
        == expected
    )


def test_time_arithmetic_ignores_daylight_saving(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    in_dst_gap = datetime(2025, 3, 30, 2, 35)
    pre_epoch = datetime(1900, 1, 1, 0, 9, 59, 999999)
    df = make_df(
        spark,
        {"a": "timestamp_ntz", "b": "timestamp_ntz"},
        [(in_dst_gap, datetime(2025, 3, 30, 4, 5)), (pre_epoch,)],
    )
    assert df.select(period_start("a", 10), hours_between("a", "b")).collect() == [
        (datetime(2025, 3, 30, 2, 30), 1.5),
        (datetime(1900, 1, 1), None),
    ]
