"""Item-based product recommendations from co-occurrence in orders."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    explode,
    least,
    lit,
    sequence,
    when,
)

from shopwright.operators.cooccurrence import find_top_cooccurring_items
from shopwright.operators.joins import lookup_join, union_all
from shopwright.operators.ranking import top_per_group
from shopwright.operators.running import count_before, with_running_aggregates
from shopwright.operators.sizing import find_hot_keys, estimate_num_partitions
from shopwright.plans.analytics.sold import get_sold_lines
from shopwright.session import run_concurrently
from shopwright.shop import SHOP_TABLES
from shopwright.sources.scratch import materialize
from shopwright.sources.tables import Source, read_tables

# Smoothing added to a product's basket count to down-weight chance co-occurrences of rare products.
PRIOR_BASKETS = 10

_RANKS_PER_PAGE = 1_000


def recommend_products(
    spark: SparkSession,
    source: Source,
    *,
    before: date = date(2025, 1, 1),
    count: int = 10,
    neighbours: int = 10,
) -> DataFrame:
    """Recommend products each buyer has not yet purchased, based on orders prior to `before`.

    The model is each product's nearest `neighbours` by co-occurrence across all purchases. Each
    product a customer bought votes for its neighbours, weighted by the share of its baskets that
    contain them. Any remaining slots are filled with the products that have the most buyers.
    """
    customers, products, orders, lines = read_tables(spark, source, *SHOP_TABLES)
    past_orders = orders.where(col("order_date") < before)
    past_orders = lookup_join(
        past_orders, customers.select("customer_id"), "customer_id", "left_semi"
    )
    sold_lines = get_sold_lines(lines, past_orders, products, of_order=("customer_id",))
    purchases = materialize(
        sold_lines.selectExpr(
            "customer_id", "order_id AS basket", "product_id AS item"
        ).distinct()
    )
    owned = materialize(purchases.select("customer_id", "item").distinct())

    owned_count = owned.count()
    max_votes = owned_count * neighbours
    max_fallbacks = owned_count + customers.count() * count
    vote_job = partial(
        _compute_neighbour_votes,
        purchases,
        owned,
        neighbours,
        estimate_num_partitions(spark, max_votes),
    )
    fallback_job = partial(
        _get_best_seller_candidates,
        owned,
        count,
        estimate_num_partitions(spark, max_fallbacks),
    )
    candidate_dfs = run_concurrently(spark, [vote_job, fallback_job])
    num_partitions = estimate_num_partitions(
        spark, max_votes + max_fallbacks + owned_count
    )
    candidates = _score_candidates(union_all(candidate_dfs), owned, num_partitions)
    sort_order = [desc_nulls_last("score"), asc_nulls_last("rank"), "item"]
    recommendations = top_per_group(
        candidates.where("owned IS NULL"), ["customer_id"], sort_order, count
    )
    return recommendations.selectExpr("customer_id", "position", "item AS product_id")


def _score_candidates(candidates: DataFrame, owned: DataFrame, tasks: int) -> DataFrame:
    """Aggregate the `score`, `rank` and `owned` flag for each customer and item.

    Rows are shuffled before aggregating, since map-side aggregation would combine few of them.
    Each customer stays in one partition, so its task emits only their top items. Customers with
    too many purchases for one task (hot keys) are also partitioned by item.
    """
    combined = union_all([candidates, owned.withColumn("owned", lit(True))])
    partition_keys = ["customer_id"]
    if hot_keys := find_hot_keys(owned, "customer_id"):
        combined = combined.withColumn("piece", when(hot_keys.holds_row(), col("item")))
        partition_keys.append("piece")
    by_item = combined.repartition(tasks, *partition_keys).groupBy(
        *partition_keys, "item"
    )
    return by_item.agg(
        F.sum("vote").alias("score"),
        F.min("rank").alias("rank"),
        F.max("owned").alias("owned"),
    )


def _compute_neighbour_votes(
    purchases: DataFrame, owned: DataFrame, neighbours: int, tasks: int
) -> DataFrame:
    # Store votes as integers scaled by 1e6 so that their sum does not depend on row order.
    vote = (col("shared") * 1e6 / (col("baskets") + PRIOR_BASKETS)).cast("bigint")
    item_neighbours = find_top_cooccurring_items(
        purchases.select("basket", "item"), neighbours
    )
    weights = materialize(item_neighbours.select("item", "partner", vote.alias("vote")))
    votes = lookup_join(owned, weights, "item", "inner", tasks=tasks)
    return votes.selectExpr("customer_id", "partner AS item", "vote")


def _get_best_seller_candidates(owned: DataFrame, count: int, tasks: int) -> DataFrame:
    """Return enough best sellers per customer to leave `count` after excluding their purchases."""
    buyer_counts = owned.groupBy("item").agg(F.count("*").alias("buyers"))
    ranking = with_running_aggregates(
        buyer_counts, None, [desc("buyers"), "item"], {"rank": count_before()}
    )

    # Generate ranks in pages to spread customers with many purchases across several tasks.
    max_ranks = owned.groupBy("customer_id").agg(
        (F.count("*") + count - 1).alias("last")
    )
    page_start = explode(sequence(lit(0), "last", lit(_RANKS_PER_PAGE))).alias("first")
    pages = max_ranks.select("*", page_start).repartition(tasks, "customer_id", "first")
    ranks = sequence("first", least("last", col("first") + _RANKS_PER_PAGE - 1))
    customer_ranks = pages.select("customer_id", explode(ranks).alias("rank"))
    return lookup_join(
        customer_ranks, materialize(ranking.select("rank", "item")), "rank", "inner"
    )
