"""Tests for column expressions, using hand-picked values."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from shopwright.functions.dates import utc_date
from shopwright.functions.money import net_amount, parse_price, price_tier
from shopwright.functions.rows import row_digest
from shopwright.functions.text import parse_integer, strip_white_space
from tests.building import make_df
from tests.comparing import collect_values


def assert_maps_values(spark, column_fn, data_type, expected):
    input_df = make_df(spark, [(value,) for value in expected], f"value {data_type}")
    results = [row[0] for row in input_df.select(column_fn(col("value"))).collect()]
    assert dict(zip(expected, results)) == expected


@pytest.mark.parametrize("ansi", [True, False])
def test_parse_price_strips_formatting_and_returns_null_if_invalid(
    spark, configure, ansi
):
    configure({"spark.sql.ansi.enabled": ansi})
    valid_prices = {
        '"₹1,299.00"': 1299.0,
        "₹1,23,456.50": 123456.5,
        "\t₹ 75\n": 75.0,
        "\u00a0₹75\u2009\u3000": 75.0,
        "-1.5e3": -1500.0,
        ".5": 0.5,
        "+5.": 5.0,
    }
    invalid_prices = [
        None,
        "",
        "1 299",
        *"₹ . 12d 12f Infinity NaN 1e999 १२९९ $5".split(),
    ]
    assert_maps_values(
        spark, parse_price, "string", valid_prices | dict.fromkeys(invalid_prices)
    )


def test_parse_integer_accepts_only_64_bit_integers(spark):
    expected = {
        " +7 ": 7,
        str(-(2**63)): -(2**63),
        str(2**63): None,
        "7.0": None,
        "7\n": None,
    }
    assert_maps_values(spark, parse_integer, "string", expected)


def test_strips_only_leading_and_trailing_whitespace(spark):
    expected = {"\r\n a \u00a0b\x85": "a \u00a0b", "\u2028 ": "", "\u200ba": "\u200ba"}
    assert_maps_values(spark, strip_white_space, "string", expected)


def test_mid_range_tier_bounds_are_inclusive(spark):
    tiers = {
        "999.99": "Budget",
        "1000": "Mid-Range",
        "3000": "Mid-Range",
        "3000.01": "Premium",
    }
    expected = {Decimal(price): tier for price, tier in tiers.items()}
    assert_maps_values(spark, price_tier, "decimal(18,2)", expected)


def test_converts_timestamps_to_utc_dates(spark):
    expected = {
        datetime(2025, 3, 31, 23, 59, 59, 999_999, UTC): date(2025, 3, 31),
        datetime(2025, 4, 1, tzinfo=UTC): date(2025, 4, 1),
        datetime(1969, 12, 31, 23, 59, 59, 999_999, UTC): date(1969, 12, 31),
    }
    assert_maps_values(spark, utc_date, "timestamp", expected)


def test_net_amount_preserves_decimal_precision(spark):
    order_items_df = make_df(
        spark,
        [(1, Decimal("0.01"), Decimal("33.33")), (10**9, Decimal("99999999.99"), None)],
        "quantity bigint, unit_price decimal(18,2), discount_pct decimal(5,2)",
    )
    amounts = collect_values(order_items_df.withColumn("net", net_amount()), "net")
    assert amounts == [Decimal("0.006667"), Decimal("99999999990000000")]


def test_row_digest_is_consistent_with_row_equality(spark):
    string_pairs = [
        ("a", "b"),
        ("ab", ""),
        ("a:1", "b"),
        (None, "a"),
        ("a", None),
        ("", "a"),
        ("-1", "a"),
    ]
    df = make_df(
        spark,
        [(*pair, zero) for pair in string_pairs for zero in (0.0, -0.0)],
        "one string, `t.wo` string, number double",
    )
    assert df.select(row_digest(df.schema)).distinct().count() == len(string_pairs)
