"""The full sales analysis: all standard queries, plus insights derived from the data."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, struct

from shopwright.functions.money import MID_RANGE_MAX, exact_mean
from shopwright.operators.joins import union_all
from shopwright.operators.profiling import shape
from shopwright.plans.sales import questions
from shopwright.session import run_concurrently
from shopwright.shop import ORDERS, PRODUCTS
from shopwright.sources.scratch import scratch_path
from shopwright.sources.tables import Source, read_shop, read_tables, save_table

# The report queries, keyed by output directory name.
REPORT_QUERIES = {
    "table_scan": questions.all_customers,
    "project_columns": questions.customer_names,
    "distinct_values": questions.categories,
    "filter_equals": questions.orders_with_status,
    "filter_conjunction": questions.dear_products,
    "filter_range_and_equals": questions.state_customers_joined_in,
    "filter_range_excluding": questions.live_orders_between,
    "filter_date_from": questions.orders_since,
    "filter_calendar_year": questions.customers_joined_in,
    "count_rows": questions.order_count,
    "filtered_sum": questions.delivered_revenue,
    "group_avg": questions.category_mean_prices,
    "group_count_sum": questions.revenue_by_status,
    "group_min_max": questions.category_price_ranges,
    "group_having": questions.dear_categories,
    "join_inner": questions.orders_with_names,
    "join_left": questions.all_customers_with_orders,
    "join_three_way": questions.lines_with_products,
    "price_tier": questions.product_price_tiers,
    "conditional_counts": questions.delivery_counts,
}


def sales_report(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Save the result of each report query and return its row and column counts.

    The queries run concurrently against the same snapshot of the tables.
    """
    shop = read_shop(spark, source)
    target = target or scratch_path(spark, "report")

    def run_query(name: str) -> DataFrame:
        saved = save_table(REPORT_QUERIES[name](spark, shop), target, name)
        return shape(saved).select(lit(name).alias("question"), "*")

    return union_all(
        run_concurrently(spark, [partial(run_query, name) for name in REPORT_QUERIES])
    )


def sales_insights(spark: SparkSession, source: Source) -> DataFrame:
    """Find the top status by revenue and top categories by mean price and premium product count.

    Groups are ranked on exact values, and ties are included.
    """
    orders, products = read_tables(spark, source, ORDERS, PRODUCTS)
    price = col("unit_price")
    revenue = F.sum("total_amount")
    count = F.count("*")
    premium_products = products.where(price > MID_RANGE_MAX)
    insights = {
        "top_revenue_status": _select_top_ranked(
            orders, "status", revenue, revenue, places=1
        ),
        "top_price_category": _select_top_ranked(
            products, "category", exact_mean(price), _mean_for_ranking(price), places=1
        ),
        "premium_categories": _select_top_ranked(
            premium_products, "category", count, count, places=2
        ),
    }
    return union_all(
        top_ranked.select(lit(name).alias("finding"), "subject", "measure")
        for name, top_ranked in insights.items()
    )


def _select_top_ranked(
    df: DataFrame, group_column: str, measure: Column, score: Column, places: int
) -> DataFrame:
    scored = df.groupBy(col(group_column).alias("subject")).agg(
        measure.cast("double").alias("measure"), score.alias("score")
    )
    # Spark applies the rank limit per partition first, so only candidates reach the global sort.
    rank = F.rank().over(Window.orderBy(desc("score")))
    return scored.withColumn("place", rank).where(col("place") <= places)


def _mean_for_ranking(price: Column) -> Column:
    """Return the mean as a sortable struct of whole paise and a fraction to 25 decimal places.

    Two distinct means of fewer than 10**12 prices each differ by more than 10**-24 paise, so this
    precision is enough to order them exactly.
    """
    total_paise = (F.sum(price) * 100).cast("decimal(30,0)")
    count = F.count(price)
    remainder = total_paise % count
    fraction = remainder.cast("decimal(38,25)") / count.cast("decimal(13,0)")
    return struct(
        ((total_paise - remainder) / count).alias("whole"), fraction.alias("fraction")
    )
