"""Tests for job partitioning and shuffles, using synthetic data with scaled-down thresholds."""

import re

import pytest

from shopwright.operators.sizing import GROUP_LIMIT_CONF
from shopwright.plans.analytics.products import (
    category_brand_sales,
    top_products_by_state,
)
from shopwright.plans.models.recommendations import recommend_products
from tests.building import make_customer, make_order_item, make_order, make_product
from tests.comparing import (
    largest_task_share,
    get_physical_plan,
    collect_rows,
    get_shuffled_columns,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def make_shop_with_baskets(shop_with, buyers):
    """Build a shop with 100 products and one three-product order per entry in `buyers`."""
    return shop_with(
        shop_customers=[make_customer(buyer) for buyer in set(buyers)],
        shop_products=[make_product(n) for n in range(100)],
        shop_orders=[make_order(n, buyer) for n, buyer in enumerate(buyers)],
        shop_order_items=[
            make_order_item(n, n // 3, (n // 3 + n % 3) % 100)
            for n in range(3 * len(buyers))
        ],
    )


def test_recommendation_partitions_scale_with_data_volume(spark, shop_with, configure):
    source = make_shop_with_baskets(shop_with, range(400))
    expected = collect_rows(recommend_products(spark, source))
    configure({GROUP_LIMIT_CONF: 50})
    result_df = recommend_products(spark, source)
    assert largest_task_share(result_df) < 0.1
    assert collect_rows(result_df) == expected


def test_splitting_skewed_buyer_preserves_recommendations(spark, shop_with, configure):
    source = make_shop_with_baskets(shop_with, [0] * 70 + list(range(1, 200)))
    expected = collect_rows(recommend_products(spark, source))
    configure({GROUP_LIMIT_CONF: 50})
    result_df = recommend_products(spark, source)
    assert "piece" in get_physical_plan(result_df)
    assert collect_rows(result_df) == expected


@pytest.mark.parametrize("limit, tasks", [(5, 13), (100_000, 8)])
def test_orders_are_counted_once_per_rollup_level_in_bounded_partitions(
    spark, shop_with, configure, limit, tasks
):
    configure({GROUP_LIMIT_CONF: limit})
    category_brands = [("Toys", "A"), ("Toys", "B"), ("Books", "A"), (None, None)]
    order_product_ids = [(1, n % 3) for n in range(600)] + [
        (2, 0),
        (2, 1),
        (2, 0),
        (3, 3),
        (3, 3),
    ]
    source = shop_with(
        shop_products=[
            make_product(n, category=c, brand=b)
            for n, (c, b) in enumerate(category_brands)
        ],
        shop_orders=[make_order(n) for n in (1, 2, 3)],
        shop_order_items=[
            make_order_item(n, *ids) for n, ids in enumerate(order_product_ids)
        ],
    )
    sales_df = category_brand_sales(spark, source)
    assert re.search(
        rf"\(order_id#\w+, {tasks}\), REPARTITION_BY_NUM", get_physical_plan(sales_df)
    )
    assert "count(distinct" not in get_physical_plan(sales_df)
    assert collect_rows(sales_df) == [
        ("brand", "Books", "A", 1, 200, 20_000),
        ("brand", "Toys", "A", 2, 202, 20_200),
        ("brand", "Toys", "B", 2, 201, 20_100),
        ("brand", None, None, 1, 2, 200),
        ("category", "Books", None, 1, 200, 20_000),
        ("category", "Toys", None, 2, 403, 40_300),
        ("category", None, None, 1, 2, 200),
        ("total", None, None, 3, 605, 60_500),
    ]


def test_brand_sales_shuffle_line_items_twice_without_labels_or_amounts(
    spark, shop_with, configure
):
    configure({BROADCAST_THRESHOLD_KEY: "2k"})
    source = shop_with(
        shop_products=[make_product(n) for n in range(3_000)],
        shop_orders=[make_order(n) for n in range(3_000)],
        shop_order_items=[make_order_item(n, n // 2, n % 3_000) for n in range(6_000)],
    )
    sales_df = category_brand_sales(spark, source)
    line_item_shuffles = [
        columns for columns in get_shuffled_columns(sales_df) if columns > {"order_id"}
    ]
    assert len(line_item_shuffles) == 2
    assert not set.union(*line_item_shuffles) & {"category", "brand", "net_amount"}
    assert collect_rows(sales_df.where("level = 'total'")) == [
        ("total", None, None, 3_000, 6_000, 600_000)
    ]


@pytest.mark.parametrize(
    "threshold, limit", [("10m", 100), ("10m", 3), (-1, 100), (-1, 3)]
)
def test_brand_sales_with_null_and_duplicate_keys(
    spark, shop_with, configure, threshold, limit
):
    configure({BROADCAST_THRESHOLD_KEY: threshold, GROUP_LIMIT_CONF: limit})
    order_product_ids = [
        (1, 1),
        (1, 2),
        (1, None),
        (1, 404),
        (2, 1),
        (3, 1),
        (4, 1),
        (None, 1),
        (404, 1),
    ]
    source = shop_with(
        shop_products=[
            make_product(1),
            *[make_product(2, brand=None)] * 2,
            make_product(None),
        ],
        shop_orders=[
            *(
                make_order(1),
                make_order(1),
                make_order(2),
                make_order(2, status="Cancelled"),
            ),
            *(
                make_order(3, status="Cancelled"),
                make_order(4, status=None),
                make_order(None),
            ),
        ],
        shop_order_items=[
            *(make_order_item(n, *ids) for n, ids in enumerate(order_product_ids)),
            *(
                make_order_item(None, 2, 1, quantity=None),
                make_order_item(0, 2, 1, discount_pct=None),
            ),
        ],
    )
    assert collect_rows(category_brand_sales(spark, source)) == [
        ("brand", "Toys", "Brand", 2, 3, 300),
        ("brand", "Toys", None, 1, 2, 200),
        ("category", "Toys", None, 2, 5, 500),
        ("total", None, None, 2, 5, 500),
    ]


@pytest.mark.parametrize("limit, tasks", [(20, 19), (100_000, 8)])
def test_state_sales_aggregation_and_product_join_share_one_shuffle(
    spark, shop_with, configure, limit, tasks
):
    configure({BROADCAST_THRESHOLD_KEY: -1, GROUP_LIMIT_CONF: limit})
    top_products_df = top_products_by_state(
        spark, make_shop_with_baskets(shop_with, range(400))
    )
    assert re.search(
        rf"\(product_id#\w+, {tasks}\), REPARTITION_BY_NUM",
        get_physical_plan(top_products_df),
    )
    assert [
        columns
        for columns in get_shuffled_columns(top_products_df)
        if columns > {"state", "product_id"}
    ] == [
        {"state", "product_id", "customer_id", "quantity"},
        {"state", "product_id", "units", "buyers", "product_name", "category"},
    ]


@pytest.mark.parametrize(
    "threshold, limit", [("10m", 100), ("10m", 3), (-1, 100), (-1, 3)]
)
def test_top_products_with_null_and_duplicate_keys(
    spark, shop_with, configure, threshold, limit
):
    configure({BROADCAST_THRESHOLD_KEY: threshold, GROUP_LIMIT_CONF: limit})
    order_product_ids = [
        *((n, 1) for n in (1, 1, 2, 3, 4, 5, 6, 7, None)),
        (1, 2),
        (1, None),
        (1, 404),
    ]
    source = shop_with(
        shop_customers=[
            make_customer(1),
            *[make_customer(2)] * 2,
            make_customer(3, state=None),
            make_customer(None),
        ],
        shop_products=[
            make_product(1),
            *[make_product(2)] * 2,
            make_product(3, category=None),
            make_product(None),
        ],
        shop_orders=[
            *(
                make_order(1, 1),
                make_order(2, 1),
                make_order(2, 1),
                make_order(3, 2),
                make_order(4, 3),
            ),
            *(
                make_order(5, None),
                make_order(6, 404),
                make_order(7, 1, status=None),
                make_order(None, 1),
            ),
        ],
        shop_order_items=[
            *(make_order_item(n, *ids) for n, ids in enumerate(order_product_ids)),
            *(
                make_order_item(None, 1, 3, quantity=None),
                make_order_item(0, 3, 2, quantity=None),
            ),
        ],
    )
    assert collect_rows(top_products_by_state(spark, source)) == [
        ("Goa", "Toys", 1, 1, "Product 1", 6, 2),
        ("Goa", "Toys", 2, 2, "Product 2", 1, 2),
        ("Goa", "Toys", 3, 2, "Product 2", 1, 2),
        ("Goa", None, 1, 3, "Product 3", None, 1),
        (None, "Toys", 1, 1, "Product 1", 1, 1),
    ]
