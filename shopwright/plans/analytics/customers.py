"""Analytics on customers and their purchasing behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    to_json,
    when,
)

from shopwright.functions.dates import calendar_months_between, month_start
from shopwright.functions.money import cast_decimals_to_double, exact_mean
from shopwright.functions.rows import any_true
from shopwright.functions.text import normalize_text
from shopwright.operators.components import connected_components
from shopwright.operators.joins import lookup_join
from shopwright.operators.profiling import SKETCH_BITS
from shopwright.operators.ranking import first_per_group
from shopwright.operators.running import (
    count_before,
    max_before,
    sum_before,
    with_running_aggregates,
)
from shopwright.operators.sizing import materialize_if_large
from shopwright.plans.analytics.sold import filter_active_orders, get_sold_lines
from shopwright.shop import (
    CANCELLED,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from shopwright.sources.tables import Source, read_table, read_tables

# Two accounts are linked if they match on all columns of any one of these keys.
IDENTITY_KEYS = (("email",), ("first_name", "last_name", "city", "state"))


def purchase_summaries(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's order frequency, recency, spend and top category.

    Cancelled orders are counted separately and excluded from all other metrics.
    """
    customers, products, orders, lines = read_tables(spark, source, *SHOP_TABLES)
    is_active = col("status") != CANCELLED
    amount = when(is_active, col("total_amount"))
    order_date = when(is_active, col("order_date"))
    order_stats = orders.groupBy("customer_id").agg(
        count_if(is_active).alias("order_count"),
        count_if(~is_active).alias("cancelled_count"),
        F.sum(amount).cast("double").alias("total_spent"),
        exact_mean(amount).alias("avg_order_value"),
        F.min(order_date).alias("first_order_date"),
        F.max(order_date).alias("last_order_date"),
    )
    sold_lines = get_sold_lines(
        lines, orders, products, of_order=("customer_id",), of_product=("category",)
    )
    category_units = sold_lines.groupBy("customer_id", "category").agg(
        F.sum("quantity").alias("units")
    )
    top_categories = first_per_group(
        category_units, ["customer_id"], [desc("units"), "category"]
    )
    return (
        customers.select("customer_id")
        .join(order_stats, "customer_id", "left")
        .join(top_categories.drop("units"), "customer_id", "left")
        .withColumnRenamed("category", "top_category")
        .fillna(0, ["order_count", "cancelled_count", "total_spent"])
    )


def order_histories(spark: SparkSession, source: Source) -> DataFrame:
    """Number each customer's active orders, with days since the prior one and cumulative spend."""
    amount = col("total_amount")
    order_date = col("order_date")
    history = with_running_aggregates(
        filter_active_orders(read_table(spark, source, ORDERS)).drop("status"),
        "customer_id",
        ["order_date", "order_id"],
        {
            "orders_before": count_before(),
            "spent": sum_before(amount),
            "last_day": max_before(order_date),
        },
    )
    return history.select(
        "order_id",
        "customer_id",
        "order_date",
        (col("orders_before") + 1).alias("order_number"),
        datediff(order_date, "last_day").alias("days_since_previous"),
        (col("spent") + amount).cast("double").alias("spent_so_far"),
    )


def cohort_retention(spark: SparkSession, source: Source) -> DataFrame:
    """Compute monthly retention and revenue for each signup-month cohort."""
    customers, orders = read_tables(spark, source, CUSTOMERS, ORDERS)
    join_date = col("join_date")
    order_date = col("order_date")
    cohort = month_start(join_date).alias("cohort_month")
    cohort_sizes = customers.groupBy(cohort).agg(count("*").alias("cohort_size"))

    signups = customers.select("customer_id", join_date)
    activity = (
        lookup_join(
            filter_active_orders(orders),
            signups,
            "customer_id",
            "inner",
            spread_by="order_id",
        )
        .where(order_date >= join_date)
        .groupBy(
            cohort,
            calendar_months_between(order_date, join_date).alias("months_since_join"),
        )
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            F.sum("total_amount").alias("revenue"),
        )
    )
    return cast_decimals_to_double(
        activity.join(cohort_sizes, "cohort_month")
    ).selectExpr(
        "cohort_month",
        "months_since_join",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "revenue",
    )


def category_buyers(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate distinct buyers per category and month, plus an all-time row with a null month.

    The all-time estimate merges the monthly HLL sketches, so order lines are aggregated only once.
    """
    lines, orders, products = read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    month = month_start(col("order_date")).alias("month_start")
    sold_lines = get_sold_lines(
        lines,
        orders,
        products,
        of_order=("customer_id", month),
        of_product=("category",),
    )
    monthly_sketches = sold_lines.groupBy("category", "month_start").agg(
        count("*").alias("line_count"),
        hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"),
    )
    grouping_sets = [("category", "month_start"), ("category",)]
    return monthly_sketches.groupingSets(grouping_sets, "category", "month_start").agg(
        F.sum("line_count").alias("line_count"),
        hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers"),
    )


def duplicate_accounts(spark: SparkSession, source: Source) -> DataFrame:
    """Group likely duplicate accounts, linked transitively by matching identity keys.

    Matching ignores case and leading or trailing spaces, and skips keys with an empty field. Each
    group's ID is its smallest customer ID.
    """
    customers = read_table(spark, source, CUSTOMERS)
    components = connected_components(_link_duplicate_accounts(customers))
    groups = components.groupBy("component").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    members = lookup_join(components, groups, "component", "inner").withColumnRenamed(
        "node", "customer_id"
    )
    return customers.join(members, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def _link_duplicate_accounts(customers: DataFrame) -> DataFrame:
    """Link each account to the smallest ID sharing its identity key: n - 1 edges for n accounts."""
    identity_exprs = []
    for columns in IDENTITY_KEYS:
        key_parts = [normalize_text(col(name)) for name in columns]
        is_incomplete = any_true(part == "" for part in key_parts)
        identity_exprs.append(when(~is_incomplete, to_json(array(*key_parts))))
    account_identities = customers.select(
        col("customer_id").alias("node"),
        explode(array(*identity_exprs)).alias("identity"),
    ).where("identity IS NOT NULL")

    identity_groups = account_identities.groupBy("identity").agg(
        F.min("node").alias("other"), count("*").alias("holders")
    )
    shared_identities = materialize_if_large(identity_groups.where("holders > 1"))
    return lookup_join(
        account_identities, shared_identities, "identity", "inner"
    ).where("node != other")
