"""Standard queries over customers, products and orders.

Each function's defaults are the values used by the sales report. String comparisons are
exact, date ranges are inclusive, and revenue is the stored order total.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from shopwright.functions.money import (
    MID_RANGE_MIN,
    MID_RANGE_MAX,
    cast_decimals_to_double,
    exact_mean,
    price_tier,
)
from shopwright.operators.joins import join_parents, lookup_join
from shopwright.shop import (
    CANCELLED,
    CUSTOMERS,
    DELIVERED,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    get_shop_table,
)
from shopwright.sources.tables import Source, read_table, read_tables


def all_customers(spark: SparkSession, source: Source) -> DataFrame:
    """List all customers with all their columns."""
    return read_table(spark, source, CUSTOMERS)


def customer_names(spark: SparkSession, source: Source) -> DataFrame:
    """List every customer's name and city."""
    return all_customers(spark, source).select("first_name", "last_name", "city")


def customers_joined_in(
    spark: SparkSession, source: Source, *, year: int = 2024
) -> DataFrame:
    """List the customers who joined in a calendar year."""
    # A range predicate is pushed down to the Parquet scan; a filter on year() would not be.
    in_year = col("join_date").between(date(year, 1, 1), date(year, 12, 31))
    return all_customers(spark, source).where(in_year)


def state_customers_joined_in(
    spark: SparkSession, source: Source, *, state: str = "Maharashtra", year: int = 2024
) -> DataFrame:
    """List the customers in the given state who joined in a calendar year."""
    return customers_joined_in(spark, source, year=year).where(col("state") == state)


def categories(spark: SparkSession, source: Source) -> DataFrame:
    """List the distinct product categories."""
    return read_table(spark, source, PRODUCTS).select("category").distinct()


def dear_products(
    spark: SparkSession,
    source: Source,
    *,
    category: str = "Electronics",
    above: int = 2000,
) -> DataFrame:
    """List the products in the given category priced above a threshold."""
    condition = (col("category") == category) & (col("unit_price") > above)
    return cast_decimals_to_double(read_table(spark, source, PRODUCTS).where(condition))


def product_price_tiers(
    spark: SparkSession,
    source: Source,
    *,
    low: int = MID_RANGE_MIN,
    high: int = MID_RANGE_MAX,
) -> DataFrame:
    """Classify each product as Budget, Mid-Range or Premium by price."""
    tier = price_tier(col("unit_price"), low, high).alias("price_tier")
    products = read_table(spark, source, PRODUCTS)
    return cast_decimals_to_double(products.select("product_name", "unit_price", tier))


def category_mean_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean catalogue price per category."""
    by_category = read_table(spark, source, PRODUCTS).groupBy("category")
    return by_category.agg(exact_mean(col("unit_price")).alias("avg_unit_price"))


def dear_categories(
    spark: SparkSession, source: Source, *, above: int = 2000
) -> DataFrame:
    """Find the categories whose mean price exceeds a threshold, using an exact comparison."""
    by_category = read_table(spark, source, PRODUCTS).groupBy("category")
    mean_prices = by_category.agg(
        exact_mean(col("unit_price")).alias("avg_unit_price"),
        (F.sum("unit_price") > F.count("unit_price") * above).alias("dear"),
    )
    return mean_prices.where("dear").drop("dear")


def category_price_ranges(spark: SparkSession, source: Source) -> DataFrame:
    """Return the maximum and minimum catalogue price per category."""
    by_category = read_table(spark, source, PRODUCTS).groupBy("category")
    max_price = F.max("unit_price").alias("max_price")
    min_price = F.min("unit_price").alias("min_price")
    return cast_decimals_to_double(by_category.agg(max_price, min_price))


def orders_with_status(
    spark: SparkSession, source: Source, *, status: str = DELIVERED
) -> DataFrame:
    """List the orders with the given status."""
    return _read_filtered_orders(spark, source, col("status") == status)


def live_orders_between(
    spark: SparkSession,
    source: Source,
    *,
    first_day: date = date(2024, 8, 10),
    last_day: date = date(2024, 8, 25),
) -> DataFrame:
    """List the non-cancelled orders in a date range."""
    in_range = col("order_date").between(first_day, last_day)
    return _read_filtered_orders(spark, source, in_range & (col("status") != CANCELLED))


def orders_since(
    spark: SparkSession, source: Source, *, first_day: date = date(2024, 8, 1)
) -> DataFrame:
    """List the orders placed on or after the given date."""
    return _read_filtered_orders(spark, source, col("order_date") >= first_day)


def find_order(
    spark: SparkSession, source: Source, *, order_id: int = 1011
) -> DataFrame:
    """Look up an order by primary key."""
    return _read_filtered_orders(spark, source, col("order_id") == order_id)


def order_count(spark: SparkSession, source: Source) -> DataFrame:
    """Count all orders."""
    return read_table(spark, source, ORDERS).agg(F.count("*").alias("total_orders"))


def delivered_revenue(spark: SparkSession, source: Source) -> DataFrame:
    """Sum the revenue of delivered orders; null if there are none."""
    delivered = read_table(spark, source, ORDERS).where(col("status") == DELIVERED)
    return cast_decimals_to_double(
        delivered.agg(F.sum("total_amount").alias("delivered_revenue"))
    )


def revenue_by_status(spark: SparkSession, source: Source) -> DataFrame:
    """Return the order count and total revenue per status, highest revenue first."""
    by_status = read_table(spark, source, ORDERS).groupBy("status")
    totals = by_status.agg(
        F.count("*").alias("order_count"), F.sum("total_amount").alias("total_revenue")
    )
    return cast_decimals_to_double(totals.orderBy(desc("total_revenue"), "status"))


def delivery_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Count delivered and undelivered orders in one row; both are null if there are no orders."""
    is_delivered = col("status") == DELIVERED
    return read_table(spark, source, ORDERS).agg(
        F.sum(when(is_delivered, 1).otherwise(0)).alias("delivered_orders"),
        F.sum(when(~is_delivered, 1).otherwise(0)).alias("not_delivered_orders"),
    )


def orders_with_names(spark: SparkSession, source: Source) -> DataFrame:
    """Inner join orders to customer names, dropping orders with no matching customer."""
    customers, orders = _read_customer_names_and_orders(spark, source)
    joined = lookup_join(
        orders, customers, "customer_id", "inner", spread_by="order_id"
    )
    return cast_decimals_to_double(
        joined.select(
            "order_id", "order_date", "first_name", "last_name", "total_amount"
        )
    )


def all_customers_with_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Left join customers to orders, keeping customers with no orders."""
    return _join_customers_and_orders(spark, source, keep="parents")


def all_orders_with_customers(spark: SparkSession, source: Source) -> DataFrame:
    """Right join customers to orders, keeping orders with no matching customer."""
    return _join_customers_and_orders(spark, source, keep="children")


def all_customers_and_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Full outer join customers and orders, keeping unmatched rows from both sides."""
    return _join_customers_and_orders(spark, source, keep="both")


def lines_with_products(spark: SparkSession, source: Source) -> DataFrame:
    """List the order items that have a matching order and product, with the price charged."""
    items, orders, products = read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    matched_items = lookup_join(
        items, orders.select("order_id"), "order_id", "left_semi", spread_by="item_id"
    )
    product_names = products.select("product_id", "product_name")
    joined = lookup_join(
        matched_items,
        product_names,
        "product_id",
        "inner",
        spread_by="item_id",
        origin=items,
    )
    return cast_decimals_to_double(
        joined.select(
            "order_id", "product_name", "quantity", "unit_price", "discount_pct"
        )
    )


def preview_table(
    spark: SparkSession, source: Source, *, table: str = ORDERS.name, count: int = 5
) -> DataFrame:
    """Return the first rows of a shop table, ordered by primary key for a deterministic result."""
    table_def = get_shop_table(table)
    df = read_table(spark, source, table_def)
    return cast_decimals_to_double(df.orderBy(table_def.key).limit(count))


def _read_filtered_orders(
    spark: SparkSession, source: Source, condition: Column
) -> DataFrame:
    return cast_decimals_to_double(read_table(spark, source, ORDERS).where(condition))


def _read_customer_names_and_orders(
    spark: SparkSession, source: Source
) -> tuple[DataFrame, DataFrame]:
    customers, orders = read_tables(spark, source, CUSTOMERS, ORDERS)
    return customers.select("customer_id", "first_name", "last_name"), orders


def _join_customers_and_orders(
    spark: SparkSession, source: Source, keep: str
) -> DataFrame:
    customers, orders = _read_customer_names_and_orders(spark, source)
    order_dates = orders.select("customer_id", "order_id", "order_date")
    joined = join_parents(order_dates, customers, "customer_id", keep)
    return joined.select(*customers.columns, "order_id", "order_date")
