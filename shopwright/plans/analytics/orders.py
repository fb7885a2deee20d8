"""Order and order line analytics."""

from __future__ import annotations

from decimal import Decimal
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lag,
    lead,
    percentile_approx,
    try_divide,
    when,
)

from shopwright.functions.dates import month_start
from shopwright.functions.money import (
    cast_decimals_to_double,
    gross_amount,
    net_amount,
    price_tier,
)
from shopwright.functions.rows import first_matching_label
from shopwright.operators.joins import lookup_join
from shopwright.operators.labels import code_labels
from shopwright.session import run_concurrently
from shopwright.shop import (
    CANCELLED,
    CUSTOMERS,
    DELIVERED,
    ORDER_ITEMS,
    ORDERS,
    SHOP_TABLES,
)
from shopwright.sources.monthly import MONTH_COLUMN, write_partitioned_by_month
from shopwright.sources.scratch import scratch_path
from shopwright.sources.tables import Source, read_table, read_tables

# Maximum difference, in rupees, for a stored order total to match the sum of its lines.
TOLERANCE = Decimal("0.01")

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The rank error of a quantile is at most the order count divided by this value.
QUANTILE_ACCURACY = 10_000


def build_sales_facts(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return `sales_facts`: order lines joined to their order, customer and product.

    The table is partitioned by month. Orphan rows are kept, with nulls for unmatched columns. To
    reduce shuffle size, labels are decoded and amounts are computed only in the write task.
    """
    customers, products, orders, lines = read_tables(spark, source, *SHOP_TABLES)
    customer_dim = customers.select("customer_id", "state", "is_premium")
    tier = price_tier(col("unit_price")).alias("price_tier")
    product_dim = products.select("product_id", "category", "brand", tier)
    dimensions = [(customer_dim, "customer_id"), (product_dim, "product_id")]
    customer_codes, product_codes = run_concurrently(
        spark, [partial(code_labels, *args) for args in dimensions]
    )

    order_columns = ["order_id", "order_date", "status"]
    headers = lookup_join(
        orders, customer_codes.table, "customer_id", spread_by="order_id"
    )
    headers = headers.select(*order_columns, *customer_codes.table.columns)
    facts = lookup_join(lines, product_codes.table, "product_id", spread_by="item_id")
    facts = lookup_join(facts, headers, "order_id", spread_by="item_id", origin=lines)

    def decode_and_add_amounts(df: DataFrame) -> DataFrame:
        amounts = [
            gross_amount().alias("gross_amount"),
            net_amount().alias("net_amount"),
        ]
        columns = [
            "item_id",
            *order_columns,
            *customer_dim.columns,
            *product_dim.columns,
            "quantity",
            *amounts,
        ]
        decoded = product_codes.decode(customer_codes.decode(df))
        return cast_decimals_to_double(decoded.select(*columns, MONTH_COLUMN))

    target = target or scratch_path(spark, "facts")
    return write_partitioned_by_month(
        facts, "order_date", target, "sales_facts", decode_and_add_amounts
    ).drop(MONTH_COLUMN)


def reconcile_order_totals(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each order's stored total with the net and gross totals of its lines."""
    orders, lines = read_tables(spark, source, ORDERS, ORDER_ITEMS)
    line_totals = lines.groupBy("order_id").agg(
        count("*").alias("line_count"),
        F.sum(gross_amount()).alias("gross_amount"),
        F.sum(net_amount()).alias("net_amount"),
    )

    def matches_total(amount_column: str) -> Column:
        return F.abs(col("total_amount") - col(amount_column)) <= TOLERANCE

    match_status = first_matching_label(
        [
            ("no_lines", isnull("line_count")),
            ("matches_net", matches_total("net_amount")),
            ("matches_gross", matches_total("gross_amount")),
        ],
        "differs",
    )
    joined = orders.select("order_id", "total_amount").join(
        line_totals, "order_id", "left"
    )
    return cast_decimals_to_double(joined.withColumn("verdict", match_status)).fillna(
        0, line_totals.columns[1:]
    )


def monthly_revenue_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate orders, cancellations and delivered revenue by month, with MoM and YoY growth.

    Months without orders are included. The unpartitioned windows process only one row per month.
    """
    status = col("status")
    by_month = read_table(spark, source, ORDERS).groupBy(
        month_start(col("order_date")).alias("active_month")
    )
    monthly_totals = by_month.agg(
        count("*").alias("order_count"),
        count_if(status == CANCELLED).alias("cancelled_count"),
        F.sum(when(status == DELIVERED, col("total_amount"))).alias(
            "delivered_revenue"
        ),
    )

    gap_end = add_months(lead("active_month").over(Window.orderBy("active_month")), -1)
    has_orders = col("month_start") == col("active_month")
    calendar = (
        cast_decimals_to_double(monthly_totals)
        .withColumn("quiet_until", coalesce(gap_end, "active_month"))
        .withColumn(
            "month_start",
            expr("explode(sequence(active_month, quiet_until, INTERVAL 1 MONTH))"),
        )
        .select(
            "month_start",
            *(when(has_orders, col(c)).alias(c) for c in monthly_totals.columns[1:]),
        )
        .fillna(0)
    )

    def compute_growth(lag_months: int) -> Column:
        prior_revenue = lag("delivered_revenue", lag_months).over(
            Window.orderBy("month_start")
        )
        return try_divide("delivered_revenue", prior_revenue) - 1

    return calendar.withColumns(
        {"month_growth": compute_growth(1), "year_growth": compute_growth(12)}
    )


def order_value_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the median and upper percentiles of order value for each state and status."""
    orders, customers = read_tables(spark, source, ORDERS, CUSTOMERS)
    states = customers.select("customer_id", "state")
    orders_with_state = lookup_join(
        orders, states, "customer_id", "inner", spread_by="order_id"
    )
    amount = col("total_amount").cast("double")
    quantiles = percentile_approx(amount, list(QUANTILES.values()), QUANTILE_ACCURACY)
    return orders_with_state.groupBy("state", "status").agg(
        count("*").alias("order_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )
