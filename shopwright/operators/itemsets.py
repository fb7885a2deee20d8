"""Level-wise frequent itemset mining.

Each basket is first pruned to its frequent items. After that, a candidate is counted only if it
joins two frequent itemsets that differ in their last item, and identical basket suffixes are
merged. MLlib's FPGrowth is not used because its tree is serialised recursively: one basket with a
few hundred frequent items overflows the executor's stack.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    explode,
    lit,
    sort_array,
)

from shopwright.operators.joins import lookup_join, union_all
from shopwright.sources.scratch import materialize


def find_frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find all itemsets of two or more items that appear in at least `min_baskets` baskets.

    `basket_items` must contain distinct (`basket`, `item`) rows and is scanned twice. Returns
    `items` (ascending, comma-separated), `set_size` and `baskets`.
    """
    levels = []
    suffixes = _collect_frequent_items(basket_items, min_baskets)
    while not levels or not suffixes.isEmpty():
        candidates = _extend_prefixes(suffixes)
        frequent_itemsets = materialize(
            candidates.select("prefix", explode("rest").alias("item"), "baskets")
            .groupBy("prefix", "item")
            .agg(F.sum("baskets").alias("baskets"))
            .where(col("baskets") >= min_baskets)
        )
        levels.append(frequent_itemsets.withColumn("set_size", lit(len(levels) + 2)))

        extensions = frequent_itemsets.groupBy("prefix").agg(
            collect_list("item").alias("endings")
        )
        extendable = lookup_join(
            candidates, extensions.where("size(endings) > 1"), "prefix", "inner"
        )
        suffixes = _merge_suffixes(
            extendable.withColumn("rest", array_intersect("rest", "endings"))
        )
    return union_all(levels).selectExpr(
        "concat(prefix, item) AS items", "set_size", "baskets"
    )


def _collect_frequent_items(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Collect each basket's frequent items. Array size is bounded by row count / `min_baskets`."""
    frequent_items = (
        basket_items.groupBy("item")
        .count()
        .where(col("count") >= min_baskets)
        .select("item")
    )
    by_basket = lookup_join(basket_items, frequent_items, "item", "left_semi").groupBy(
        "basket"
    )
    return _merge_suffixes(
        by_basket.agg(collect_list("item").alias("rest")).selectExpr(
            "'' AS prefix", "rest", "1 AS baskets"
        )
    )


def _merge_suffixes(suffixes: DataFrame) -> DataFrame:
    """Merge identical suffixes, dropping those too short to extend their prefix by two items."""
    return materialize(
        suffixes.where("size(rest) > 1")
        .groupBy("prefix", sort_array("rest").alias("rest"))
        .agg(F.sum("baskets").alias("baskets"))
    )


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend the prefix with each suffix item in turn, keeping later items as the new suffix."""
    return suffixes.selectExpr("*", "posexplode(rest) AS (index, item)").selectExpr(
        "concat(prefix, item, ',') AS prefix",
        "slice(rest, index + 2, size(rest)) AS rest",
        "baskets",
    )
