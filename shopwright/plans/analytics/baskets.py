"""Market basket analysis. A basket is the set of products sold in one order."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopwright.operators.cooccurrence import find_top_cooccurring_items
from shopwright.operators.itemsets import find_frequent_itemsets
from shopwright.plans.analytics.sold import get_sold_lines
from shopwright.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from shopwright.sources.scratch import materialize
from shopwright.sources.tables import Source, read_tables


def bought_together(
    spark: SparkSession, source: Source, *, count: int = 3
) -> DataFrame:
    """Return each product's top `count` co-purchased products, with at least two shared orders.

    `confidence` is the fraction of the product's baskets that also contain the other product.
    """
    return find_top_cooccurring_items(
        _get_basket_items(spark, source), count
    ).selectExpr(
        "item AS product_id",
        "position",
        "partner AS other_product_id",
        "shared AS shared_orders",
        "shared / baskets AS confidence",
    )


def frequent_baskets(
    spark: SparkSession,
    source: Source,
    *,
    min_baskets: int = 20,
    min_share: float = 0.001,
) -> DataFrame:
    """Find bundle candidates: itemsets of two or more products that meet the minimum support."""
    basket_items = _get_basket_items(spark, source)
    total_baskets = basket_items.select("basket").distinct().count()
    min_support_count = max(min_baskets, ceil(total_baskets * Fraction(str(min_share))))
    return find_frequent_itemsets(basket_items, min_support_count).select(
        col("items").alias("product_ids"),
        "set_size",
        col("baskets").alias("basket_count"),
        (col("baskets") / total_baskets).alias("support"),
    )


def _get_basket_items(spark: SparkSession, source: Source) -> DataFrame:
    sold_lines = get_sold_lines(
        *read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    )
    return materialize(
        sold_lines.selectExpr("order_id AS basket", "product_id AS item").distinct()
    )
