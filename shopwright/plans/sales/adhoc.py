"""Ad hoc queries: user-supplied SQL and date range lookups on month-partitioned orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.money import cast_decimals_to_double
from shopwright.shop import DELIVERED, ORDERS
from shopwright.sources.monthly import filter_date_range, write_partitioned_by_month
from shopwright.sources.scratch import scratch_path
from shopwright.sources.tables import Source, read_table, register_shop_views

_STATE_CATEGORY_SALES = """
SELECT state, category, count(DISTINCT order_id) AS order_count, sum(quantity) AS units
FROM shop_orders
JOIN shop_customers USING (customer_id)
JOIN shop_order_items USING (order_id)
JOIN shop_products USING (product_id)
WHERE status = :status AND order_date BETWEEN :first_day AND :last_day
GROUP BY state, category
"""


def run_sql(
    spark: SparkSession, source: Source, *, text: str, parameters: dict | None = None
) -> DataFrame:
    """Run Spark SQL against the four shop tables, binding each `:name` from `parameters`."""
    register_shop_views(spark, source)
    return spark.sql(text, args=parameters)


def state_category_sales(
    spark: SparkSession,
    source: Source,
    *,
    status: str = DELIVERED,
    first_day: date = date(2024, 1, 1),
    last_day: date = date(2024, 12, 31),
) -> DataFrame:
    """Count orders and units by state and category for a date range, using parameterised SQL."""
    parameters = {"status": status, "first_day": first_day, "last_day": last_day}
    return run_sql(spark, source, text=_STATE_CATEGORY_SALES, parameters=parameters)


def store_orders_by_month(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    first_day: date = date(2024, 8, 1),
    last_day: date = date(2024, 8, 31),
) -> DataFrame:
    """Write all orders to `orders_by_month`, partitioned by month, and read back a date range."""
    orders = read_table(spark, source, ORDERS)
    target = target or scratch_path(spark, "orders")
    partitioned = write_partitioned_by_month(
        orders, "order_date", target, "orders_by_month"
    )
    return cast_decimals_to_double(
        filter_date_range(partitioned, "order_date", first_day, last_day)
    )
