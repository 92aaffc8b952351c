"""Tests for business rules, monetary arithmetic, date functions and CSV field parsing."""

import csv
import io
import itertools
import math
import random
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tests.support import make_df
from tillhouse.functions import rules
from tillhouse.functions.csv_fields import field_text, split_record, parse_value
from tillhouse.functions.dates import truncate_to_hour, day_of_week
from tillhouse.functions.money import percent_change
from tillhouse.schemas import MONEY, PRICE


def assert_maps(spark, sql_type, expression, expected):
    """Assert that `expression`, evaluated on column `x`, maps each `expected` key to its value."""
    input_df = make_df(spark, {"x": sql_type}, [[value] for value in expected])
    assert dict(input_df.select("x", expression).collect()) == expected


def test_first_matching_keyword_rule_wins(spark):
    expected = {
        "Desk MOUSE": ("Accessories", 2),
        "Keyboard Hub": ("Peripherals", 2),
        "Headset with earbuds": ("Audio", 1),
        "Chubby": ("Hubs", 1),
        "Desktop HDD": ("Storage", 2),
        "Desktop Fan": ("Furniture", 1),
        "Mo use": ("Other", 0),
        None: ("Other", 0),
    }
    category_and_match_count = F.struct(
        rules.categorize_product("x"), rules.rules_matched("x")
    )
    assert_maps(spark, "string", category_and_match_count, expected)


def test_keywords_are_configurable_and_matched_literally(spark):
    category = rules.categorize_product("x", {"Sale": ("50%",), "Lamps": ("LED",)})
    assert_maps(
        spark,
        "string",
        category,
        {"50% led": "Sale", "500 led": "Lamps", "hub": "Other"},
    )


def test_default_region_is_west_for_negative_remainders(spark):
    expected = {
        4: "North",
        5: "South",
        6: "East",
        7: "West",
        -2: "West",
        -3: "West",
        -4: "North",
    }
    assert_maps(spark, "bigint", rules.default_region("x"), expected)


def test_price_bands_include_lower_bound(spark):
    bands = {
        "-1": "<1000",
        "999.99": "<1000",
        "1000": "1000-2999",
        "2999.50": "1000-2999",
    }
    bands |= {"3000": "3000-5999", "6000": "6000-9999", "10000": "10000+"}
    expected = {Decimal(price): band for price, band in bands.items()} | {
        None: "10000+"
    }
    assert_maps(spark, PRICE, rules.bucket_price("x"), expected)
    assert_maps(
        spark, "int", rules.bucket_price("x", [5, 9]), {4: "<5", 5: "5-8", 9: "9+"}
    )


def test_week_starts_on_sunday(spark):
    assert_maps(
        spark, "date", day_of_week("x"), {date(2024, 1, 7): 0, date(2024, 1, 13): 6}
    )


def test_truncate_to_hour_ignores_session_time_zone_dst(spark, configure):
    configure({"spark.sql.session.timeZone": "Europe/Berlin"})
    dst_gap_df = spark.sql("SELECT TIMESTAMP_NTZ '2025-03-30 02:30:00' AS x")
    assert dst_gap_df.select(truncate_to_hour("x")).first()[0] == datetime(
        2025, 3, 30, 2
    )


def test_percent_change_avoids_double_rounding(spark):
    rng = random.Random(1)
    cents = [
        (112344960, 100000000),
        (20001, 20000),
        (19999, 20000),
        (-20001, -20000),
        (10**21, 1),
    ]
    cents += [(20001 * 10**17 - 1, 20000 * 10**17)]
    cents += [
        (rng.randint(-(10**6), 10**6), rng.randint(1, 999) * sign)
        for sign in [1, -1] * 50
    ]
    amounts = [
        (Decimal(current).scaleb(-2), Decimal(base).scaleb(-2))
        for current, base in cents
    ]
    amounts += [(Decimal(5), Decimal(0)), (None, Decimal(1)), (Decimal(1), None)]
    amounts_df = make_df(spark, {"now": MONEY, "base": MONEY}, amounts)

    for current, base, growth in amounts_df.select(
        "*", percent_change("now", "base")
    ).collect():
        if current is None or not base:
            assert growth is None
        else:
            exact_bps = (Fraction(current) / Fraction(base) - 1) * 10000
            rounded_bps = math.floor(abs(exact_bps) + Fraction(1, 2)) * (
                1 if exact_bps > 0 else -1
            )
            assert Fraction(growth) == Fraction(rounded_bps, 100)


def test_fields_round_trip_through_csv_writer(spark):
    texts = [
        "",
        " a ",
        '"',
        '""',
        ",",
        "\\",
        '\\"',
        "é\U0001f600",
        "a\nb",
        '"x",' * 20000,
    ]
    expected = {}
    for record in itertools.product(texts, repeat=2):
        buffer = io.StringIO()
        csv.writer(buffer).writerow(record)
        expected[buffer.getvalue().removesuffix("\r\n")] = [
            text or None for text in record
        ]
    assert_maps(spark, "string", F.transform(split_record("x"), field_text), expected)


def test_split_record_returns_null_for_malformed_quoting(spark):
    # Synthetic lines with deliberately malformed quoting.
    malformed_lines = [
        '1,"open',
        '1,in"side',
        '1,"a"b',
        '1, "a"',
        '1,"a" ',
        '"',
        '1,"a"\n',
        '1,"""',
    ]
    assert_maps(spark, "string", split_record("x"), dict.fromkeys(malformed_lines))


@pytest.mark.parametrize(
    ("kind", "valid", "invalid"),
    [
        (
            "int",
            {"+7": 7, "007": 7, "-2147483648": -(2**31)},
            ["2147483648", " 1", "1.0", "1\n"],
        ),
        ("bigint", {str(2**63 - 1): 2**63 - 1}, [str(2**63), "1L", "-", "١"]),
        (
            PRICE,
            {"2.345": Decimal("2.35"), "-2.345": Decimal("-2.35")},
            ["99999999.995", ".5"],
        ),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-9", "2024-01-01T"],
        ),
    ],
)
def test_parse_value_enforces_format_and_range(spark, kind, valid, invalid):
    assert_maps(
        spark, "string", parse_value(F.col("x"), kind), valid | dict.fromkeys(invalid)
    )
