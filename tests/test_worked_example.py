"""Tests for every predefined query against known results for the 41-row sample in FIXTURES.md."""

from datetime import date

import pytest

from shopwright.plans.changes.inserts import insert_products
from shopwright.plans.changes.placement import place_orders
from shopwright.plans.sales import questions
from shopwright.plans.sales.report import sales_insights
from shopwright.shop import ORDER_ITEMS, PRODUCTS
from shopwright.sources.snapshots import open_snapshot
from tests.building import (
    START_TIME,
    make_customer,
    make_order_item,
    make_order,
    make_product,
    make_request,
    write_tables,
)
from tests.comparing import collect_rows, collect_values

# States of customers 101 to 108, who joined from January to August 2024.
STATES = (
    "Maharashtra,Gujarat,Delhi,Telangana,Rajasthan,Tamil Nadu,Maharashtra,Kerala".split(
        ","
    )
)

# product_id -> (category, unit_price, stock_qty)
CATALOGUE = {
    201: ("Electronics", 1499, 250),
    202: ("Clothing", 799, 500),
    203: ("Electronics", 2999, 150),
    204: ("Clothing", 4599, 120),
    205: ("Electronics", 3499, 200),
    206: ("Home", 1299, 300),
    207: ("Electronics", 899, 180),
    208: ("Home", 599, 400),
}

# order_id -> (customer_id, day of August 2024, status, total_amount, ordered product IDs)
ORDERS = {
    1001: (101, 1, "Delivered", 4498, [201, 207]),
    1002: (102, 3, "Delivered", 799, [202]),
    1003: (103, 5, "Shipped", 7498, [203, 204]),
    1004: (101, 10, "Delivered", 3499, [205]),
    1005: (104, 12, "Cancelled", 2999, [203]),
    1006: (105, 15, "Delivered", 5898, [201, 204]),
    1007: (106, 18, "Pending", 1299, [206]),
    1008: (103, 20, "Delivered", 899, [207]),
    1009: (107, 25, "Shipped", 6098, [205, 208]),
    1010: (108, 28, "Delivered", 1598, [206, 208]),
}

EXPECTED_KEYS = {
    questions.all_customers: [*range(101, 109)],
    questions.customers_joined_in: [*range(101, 109)],
    questions.state_customers_joined_in: [101, 107],
    questions.categories: ["Clothing", "Electronics", "Home"],
    questions.dear_products: [203, 205],
    questions.orders_with_status: [1001, 1002, 1004, 1006, 1008, 1010],
    questions.live_orders_between: [1004, 1006, 1007, 1008, 1009],
    questions.orders_since: [*range(1001, 1011)],
    questions.orders_with_names: [*range(1001, 1011)],
    questions.all_customers_with_orders: [101, 101, 102, 103, *range(103, 109)],
    questions.customer_names: [
        f"First{customer_id}" for customer_id in range(101, 109)
    ],
    questions.lines_with_products: sorted(
        [*range(1001, 1011), 1001, 1003, 1006, 1009, 1010]
    ),
}

EXPECTED_ROWS = {
    questions.order_count: [(10,)],
    questions.delivered_revenue: [(17191,)],
    questions.delivery_counts: [(6, 4)],
    questions.category_mean_prices: [
        ("Clothing", 2699),
        ("Electronics", 2224),
        ("Home", 949),
    ],
    questions.dear_categories: [("Clothing", 2699), ("Electronics", 2224)],
    questions.category_price_ranges: [
        ("Clothing", 4599, 799),
        ("Electronics", 3499, 899),
        ("Home", 1299, 599),
    ],
    questions.revenue_by_status: [
        ("Cancelled", 1, 2999),
        ("Delivered", 6, 17191),
        ("Pending", 1, 1299),
        ("Shipped", 2, 13596),
    ],
    sales_insights: [
        ("premium_categories", "Clothing", 1),
        ("premium_categories", "Electronics", 1),
        ("top_price_category", "Clothing", 2699),
        ("top_revenue_status", "Delivered", 17191),
    ],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    order_product_pairs = [
        (order_id, product_id)
        for order_id, (*_, product_ids) in ORDERS.items()
        for product_id in product_ids
    ]
    return write_tables(
        tmp_path_factory.mktemp("example"),
        shop_customers=[
            make_customer(100 + month, state=state, join_date=date(2024, month, 15))
            for month, state in enumerate(STATES, start=1)
        ],
        shop_products=[
            make_product(
                product_id, category=category, unit_price=price, stock_qty=stock
            )
            for product_id, (category, price, stock) in CATALOGUE.items()
        ],
        shop_orders=[
            make_order(
                order_id,
                customer_id,
                order_date=date(2024, 8, day),
                status=status,
                total_amount=total,
            )
            for order_id, (customer_id, day, status, total, _) in ORDERS.items()
        ],
        shop_order_items=[
            make_order_item(item_id, *pair)
            for item_id, pair in enumerate(order_product_pairs, start=5001)
        ],
        incoming_products=[make_request(1, make_product(999, unit_price=-50))],
        incoming_orders=[
            make_request(1, make_order(1011, 102, status="Pending", total_amount=1598))
        ],
        incoming_order_items=[
            make_request(1, make_order_item(5016, 1011, 206)),
            make_request(1, make_order_item(5017, 1011, 208)),
        ],
    )


@pytest.mark.parametrize("question", EXPECTED_KEYS)
def test_list_queries_return_expected_keys(spark, shop, question):
    result_df = question(spark, shop)
    assert collect_values(result_df, result_df.columns[0]) == EXPECTED_KEYS[question]


@pytest.mark.parametrize("question", EXPECTED_ROWS)
def test_aggregate_queries_return_expected_rows(spark, shop, question):
    assert collect_rows(question(spark, shop)) == EXPECTED_ROWS[question]


def test_products_are_assigned_expected_price_tiers(spark, shop):
    tiers = [
        tier for *_, tier in collect_rows(questions.product_price_tiers(spark, shop))
    ]
    assert (
        tiers
        == "Mid-Range Budget Mid-Range Premium Premium Mid-Range Budget Budget".split()
    )


def test_insert_rejects_negative_price(spark, shop, target):
    assert collect_rows(insert_products(spark, shop, target)) == [(1, 999, "check")]
    assert open_snapshot(spark, target).read(PRODUCTS).count() == 8


def test_placing_order_inserts_items_and_decrements_stock(spark, shop, target):
    place_orders(spark, shop, target)
    order_df = questions.find_order(spark, target, order_id=1011)
    assert collect_rows(order_df) == [(1011, 102, START_TIME.date(), "Pending", 1598)]

    snapshot = open_snapshot(spark, target)
    stock = dict(collect_rows(snapshot.read(PRODUCTS), "product_id", "stock_qty"))
    assert (snapshot.read(ORDER_ITEMS).count(), stock[206], stock[207], stock[208]) == (
        17,
        299,
        180,
        399,
    )
