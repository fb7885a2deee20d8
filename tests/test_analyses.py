"""Tests for analytics jobs on small synthetic datasets with hand-computed expected results."""

import re
from datetime import date

from shopwright.plans.analytics.customers import cohort_retention
from shopwright.plans.analytics.orders import build_sales_facts, monthly_revenue_trend
from shopwright.plans.analytics.prices import product_price_history
from shopwright.plans.analytics.products import stock_cover
from shopwright.plans.listings.reports import seller_scorecard
from shopwright.plans.quality.checks import spelling_variants
from shopwright.sources import monthly
from shopwright.sources.tables import save_table
from tests.building import (
    make_customer,
    make_order_item,
    make_order,
    make_product,
    make_request,
)
from tests.comparing import get_physical_plan, collect_rows


def test_cohort_includes_inactive_customers_and_excludes_cancelled_and_pre_signup_orders(
    spark, shop_with
):
    source = shop_with(
        shop_customers=[
            make_customer(n, join_date=date(2024, 1, 31)) for n in range(1, 5)
        ],
        shop_orders=[
            make_order(1, 1, order_date=date(2024, 1, 30)),
            make_order(2, 1, order_date=date(2024, 1, 31)),
            *(
                make_order(n, customer_id, order_date=date(2024, 2, 1))
                for n, customer_id in enumerate([1, 1, 2], 3)
            ),
            make_order(6, 3, order_date=date(2024, 2, 1), status="Cancelled"),
            make_order(7, 404, order_date=date(2024, 2, 1)),
        ],
    )
    assert collect_rows(cohort_retention(spark, source)) == [
        (date(2024, 1, 1), 0, 4, 1, 0.25, 100),
        (date(2024, 1, 1), 1, 4, 2, 0.5, 300),
    ]


def test_stock_cover_uses_90_day_lookback_from_latest_order(spark, shop_with):
    source = shop_with(
        shop_products=[
            make_product(1),
            make_product(2),
            make_product(3),
            make_product(4, stock_qty=0),
        ],
        shop_orders=[
            make_order(1, order_date=date(2024, 12, 31)),
            make_order(2, order_date=date(2025, 1, 1)),
            make_order(3, order_date=date(2025, 3, 31), status="Cancelled"),
        ],
        shop_order_items=[
            *(
                make_order_item(1, 2, 1, quantity=30),
                make_order_item(2, 2, 2, quantity=36),
                make_order_item(3, 2, 4),
            ),
            *(make_order_item(4, 1, 3), make_order_item(5, 3, 3)),
        ],
    )
    assert collect_rows(stock_cover(spark, source)) == [
        (1, 10, 30, 30, "ok"),
        (2, 10, 36, 25, "low"),
        (3, 10, 0, None, "idle"),
        (4, 0, 1, 0, "sold_out"),
    ]


def test_revenue_trend_fills_missing_months_and_growth_from_zero_is_null(
    spark, shop_with
):
    source = shop_with(
        shop_orders=[
            make_order(1, order_date=date(2024, 1, 31)),
            make_order(2, order_date=date(2024, 2, 1), total_amount=150),
            make_order(3, order_date=date(2024, 2, 2), status="Cancelled"),
            make_order(4, order_date=date(2025, 1, 1), total_amount=25),
        ]
    )
    assert collect_rows(monthly_revenue_trend(spark, source)) == [
        (date(2024, 1, 1), 1, 0, 100, None, None),
        (date(2024, 2, 1), 2, 1, 150, 0.5, None),
        (date(2024, 3, 1), 0, 0, 0, -1, None),
        *((date(2024, month, 1), 0, 0, 0, None, None) for month in range(4, 13)),
        (date(2025, 1, 1), 1, 0, 25, None, -0.75),
    ]


def test_seller_scorecard_deduplicates_listings_and_ignores_nulls_in_averages(
    spark, shop_with
):
    listing_a = {
        "seller_name": "A",
        "rating": 5.0,
        "final_price": "₹1,000",
        "ratings_count": 2,
    }
    listing_b = {
        "seller_name": "A",
        "rating": 4.0,
        "final_price": "500",
        "discount": 30.0,
    }
    source = shop_with(
        raw_listings=[
            listing_a,
            listing_a | {"discount": 0.0},
            listing_b,
            {"final_price": "free"},
        ]
    )
    assert collect_rows(seller_scorecard(spark, source)) == [
        ("A", 2, 1, 4.5, 750, 15, 2_000),
        ("Unknown Seller", 1, 0, None, None, 0, None),
    ]


def test_most_frequent_spelling_is_canonical_with_ties_broken_by_code_point(
    spark, shop_with
):
    cities = ["pune", "pune", "Pune", " pune ", "Puna"]
    source = shop_with(
        shop_customers=[make_customer(n, city=city) for n, city in enumerate(cities)],
        shop_products=[make_product(1, brand="acme"), make_product(2, brand="Acme")],
    )
    assert collect_rows(spelling_variants(spark, source)) == [
        ("brand", "acme", 1, "Acme"),
        ("city", " pune ", 1, "pune"),
        ("city", "Pune", 1, "pune"),
    ]


def test_price_history_merges_unchanged_prices_and_starts_new_period_on_revert(
    spark, shop_with
):
    changes = [
        make_request(n, make_product(1, unit_price=p))
        for n, p in enumerate([100, 90, 0, 90, 70], 1)
    ]
    changes.append(make_request(9, make_product(1), sent_at=changes[-1]["sent_at"]))
    source = shop_with(
        shop_products=[make_product(1), make_product(2)], incoming_products=changes * 2
    )
    decreased_at, increased_at = (
        changes[n]["sent_at"].replace(tzinfo=None) for n in (1, 4)
    )
    assert collect_rows(product_price_history(spark, source)) == [
        (1, 1, 100, None, decreased_at),
        (1, 2, 90, decreased_at, increased_at),
        (1, 3, 100, increased_at, None),
        (2, 1, 100, None, None),
    ]


def test_sales_facts_add_dimension_attributes_and_amounts_after_last_shuffle(
    spark, shop_with, monkeypatch
):
    shuffle_inputs = []

    def save_table_spy(df, *args, **kwargs):
        shuffle_inputs.extend(
            re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(df))
        )
        return save_table(df, *args, **kwargs)

    monkeypatch.setattr(monthly, "save_table", save_table_spy)
    source = shop_with(
        shop_customers=[make_customer(1, is_premium=None)],
        shop_products=[make_product(1)],
        shop_orders=[make_order(1), make_order(2, 404)],
        shop_order_items=[
            make_order_item(1, 1, 1, discount_pct=10),
            make_order_item(2, 2, 404),
            make_order_item(3, 404, 1),
        ],
    )
    order_date = date(2024, 8, 1)
    assert collect_rows(build_sales_facts(spark, source)) == [
        (
            1,
            1,
            order_date,
            "Delivered",
            1,
            "Goa",
            None,
            1,
            "Toys",
            "Brand",
            "Budget",
            1,
            100,
            90,
        ),
        (
            2,
            2,
            order_date,
            "Delivered",
            404,
            None,
            None,
            404,
            None,
            None,
            None,
            1,
            100,
            100,
        ),
        (
            3,
            404,
            None,
            None,
            None,
            None,
            None,
            1,
            "Toys",
            "Brand",
            "Budget",
            1,
            100,
            100,
        ),
    ]
    assert "month" in shuffle_inputs[-1]
    assert not re.search(
        "state|category|brand|price_tier|amount", " ".join(shuffle_inputs)
    )
