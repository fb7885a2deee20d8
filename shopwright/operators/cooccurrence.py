"""Exact top-N co-occurring items per item, for baskets of any size.

Small baskets are exploded into pairs, with the basket size bounding the fan-out per row. For large
baskets, items that appear in exactly the same baskets are grouped into an equivalence *class*, so
a single huge basket or a recurring order collapses to one class. Classes are hashed into blocks,
each block pair is counted within one task, and only top-N candidates are shuffled downstream.
"""

from __future__ import annotations

from dataclasses import replace
from math import ceil, sqrt

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    when,
    xxhash64,
)

from shopwright.operators.joins import lookup_join
from shopwright.operators.ranking import top_per_group
from shopwright.operators.sizing import (
    HotKeys,
    find_hot_keys,
    get_shuffle_partitions,
    estimate_num_partitions,
)
from shopwright.sources.scratch import materialize

MAX_SMALL_BASKET_SIZE = 256

_CLASSES_PER_BLOCK = 1_000
_SYMMETRIC_PAIRS_EXPR = "stack(2, item, partner, partner, item) AS (item, partner)"

# A task may buffer each row three times: in the partial aggregate, the final aggregate and a sort.
_COPIES_WHILE_GROUPING = 3


def find_top_cooccurring_items(
    basket_items: DataFrame, top_n: int, max_small_size: int = MAX_SMALL_BASKET_SIZE
) -> DataFrame:
    """Return each item's `top_n` co-occurring items, requiring at least two shared baskets.

    `basket_items` must contain distinct (`basket`, `item`) rows and is scanned several times.
    Returns `item`, `partner`, `shared`, `position` and the item's total `baskets`; ties are broken
    by ascending partner. `max_small_size` only selects the algorithm used for each basket and
    does not affect the result.
    """
    large_baskets, small_row_count = _measure_baskets(basket_items, max_small_size)
    hot_items = find_hot_keys(basket_items, "item")
    if large_baskets.isEmpty():
        small_pairs = _count_small_basket_pairs(
            basket_items, small_row_count, hot_items
        )
        pairs = small_pairs.where("shared >= 2").selectExpr(
            _SYMMETRIC_PAIRS_EXPR, "shared"
        )
    else:
        small_basket_items = lookup_join(
            basket_items, large_baskets, "basket", "left_anti"
        )
        small_pairs = materialize(
            _count_small_basket_pairs(small_basket_items, small_row_count, hot_items)
        )
        large_basket_items = materialize(
            lookup_join(basket_items, large_baskets, "basket", "left_semi")
        )
        pairs = _add_large_basket_counts(small_pairs, large_basket_items, top_n).where(
            "shared >= 2"
        )

    top_pairs = top_per_group(pairs, ["item"], [desc("shared"), "partner"], top_n)
    return top_pairs.join(
        basket_items.groupBy("item").agg(count("*").alias("baskets")), "item"
    )


def _measure_baskets(
    basket_items: DataFrame, max_small_size: int
) -> tuple[DataFrame, int]:
    """Return the large basket IDs and the total number of items and pairs in small baskets."""
    hot_baskets = find_hot_keys(basket_items, "basket")
    sizes = _repartition_and_group(
        basket_items.where(~hot_baskets.holds_row()), basket_items.count(), "basket"
    ).count()
    if hot_baskets:
        sizes = sizes.union(
            basket_items.where(hot_baskets.holds_row()).groupBy("basket").count()
        )

    size = col("count")
    # Each large basket gets its own row; all small baskets are aggregated under a null key.
    group_key = when(size > max_small_size, col("basket")).alias("basket")
    summary = materialize(
        sizes.groupBy(group_key).agg(F.sum(size * (size + 1) / 2).alias("rows"))
    )
    small_summary = summary.where("basket IS NULL").first()
    return summary.select("basket").dropna(), (
        int(small_summary.rows) if small_summary else 0
    )


def _count_small_basket_pairs(
    basket_items: DataFrame, row_count: int, hot_items: HotKeys
) -> DataFrame:
    """Count baskets per item pair (smaller item first), sizing partitions for `row_count` rows.

    Only a pair of two hot items can be frequent enough to skew a task, so those pairs are
    partially aggregated before the shuffle.
    """
    num_partitions = estimate_num_partitions(basket_items.sparkSession, row_count)
    both_hot = hot_items.holds_row() & replace(hot_items, column="partner").holds_row()
    non_hot_pairs = _generate_pairs(basket_items, num_partitions).where(~both_hot)
    counts = _repartition_and_group(non_hot_pairs, row_count, "item", "partner").count()
    if hot_items:
        hot_pairs = _generate_pairs(
            basket_items.where(hot_items.holds_row()), num_partitions
        )
        counts = counts.union(hot_pairs.groupBy("item", "partner").count())
    return counts.withColumnRenamed("count", "shared")


def _generate_pairs(basket_items: DataFrame, num_partitions: int) -> DataFrame:
    """Generate all item pairs within each basket, smaller item first."""
    window = (
        Window.partitionBy("basket")
        .orderBy("item")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        basket_items.repartition(num_partitions, "basket")
        .select(collect_list("item").over(window).alias("smaller"), "item")
        .selectExpr("explode(smaller) AS item", "item AS partner")
    )


def _repartition_and_group(df: DataFrame, row_count: int, *keys: str) -> GroupedData:
    """Group by high-cardinality keys, repartitioning first to bound the keys per task."""
    num_partitions = estimate_num_partitions(
        df.sparkSession, row_count * _COPIES_WHILE_GROUPING
    )
    return df.repartition(num_partitions, *keys).groupBy(*keys)


def _add_large_basket_counts(
    small_pairs: DataFrame, large_basket_items: DataFrame, top_n: int
) -> DataFrame:
    """Return total counts, in both directions, for `small_pairs` and all other top-N candidates.

    A pair absent from the small baskets can reach the top N only on its large-basket count. Its
    partner must then be among the first `top_n` + 1 items of one of the top `top_n` + 1 classes.
    """
    item_classes = _assign_item_classes(large_basket_items)
    classified_pairs = lookup_join(small_pairs, item_classes, "item")
    classified_pairs = lookup_join(
        classified_pairs,
        item_classes.toDF("partner", "other"),
        "partner",
        origin=small_pairs,
    )
    classified_pairs = materialize(classified_pairs)
    required_pairs = classified_pairs.select("class", "other").dropna().distinct()
    representatives = item_classes.where("item = class")
    basket_classes = lookup_join(large_basket_items, representatives, "item", "inner")
    counts = materialize(
        _count_class_pairs(
            basket_classes, required_pairs, representatives.count(), top_n
        )
    )

    pair_key = concat_ws(":", "class", "other").alias("pair")
    required_counts = counts.where("asked").select(pair_key, "in_large")
    pair_totals = lookup_join(
        classified_pairs.select("*", pair_key), required_counts, "pair"
    ).selectExpr(_SYMMETRIC_PAIRS_EXPR, "shared + coalesce(in_large, 0) AS shared")

    first_items = top_per_group(item_classes, ["class"], ["item"], top_n + 1)
    first_items = materialize(
        first_items.selectExpr("class AS other", "item AS partner")
    )
    top_classes = materialize(
        top_per_group(counts, ["class"], [desc("in_large"), "other"], top_n + 1)
    )
    top_partners = top_per_group(
        lookup_join(top_classes, first_items, "other"),
        ["class"],
        [desc("in_large"), "partner"],
        top_n + 1,
    )
    candidates = lookup_join(
        item_classes, materialize(top_partners), "class", "inner"
    ).where("item != partner")
    all_pairs = pair_totals.union(candidates.select("item", "partner", "in_large"))
    max_rows = 2 * small_pairs.count() + (top_n + 1) * item_classes.count()
    return _repartition_and_group(all_pairs, max_rows, "item", "partner").agg(
        F.max("shared").alias("shared")
    )


def _assign_item_classes(large_basket_items: DataFrame) -> DataFrame:
    """Map each `item` to its `class`: the smallest item with the same 128-bit basket-set hash."""
    hash_halves = [bit_xor(xxhash64("basket", lit(seed))) for seed in (0, 1)]
    signatures = materialize(
        large_basket_items.groupBy("item").agg(
            concat_ws(":", *hash_halves).alias("signature")
        )
    )
    class_ids = signatures.groupBy("signature").agg(F.min("item").alias("class"))
    return materialize(
        lookup_join(signatures, class_ids, "signature").select("item", "class")
    )


def _count_class_pairs(
    basket_classes: DataFrame, required_pairs: DataFrame, num_classes: int, top_n: int
) -> DataFrame:
    """Count shared baskets (`in_large`) per (`class`, `other`) pair, including self-pairs.

    Returns all `required_pairs`, plus each class's top `top_n` + 1 pairs in every block.
    """
    num_partitions = get_shuffle_partitions(basket_classes.sparkSession)
    num_blocks = ceil(max(num_classes / _CLASSES_PER_BLOCK, 3 * sqrt(num_partitions)))
    block, other_block = (
        pmod(F.hash(name), lit(num_blocks)) for name in ("class", "other")
    )
    basket_blocks = basket_classes.groupBy("basket", block.alias("block"))
    basket_blocks = materialize(basket_blocks.agg(collect_list("class").alias("ones")))
    # Self-join only the block IDs first, so no task processes all class arrays of a huge basket.
    block_ids = basket_blocks.drop("ones")
    block_pairs = (
        block_ids.join(block_ids.toDF("basket", "other_block"), "basket")
        .where("block <= other_block")
        .join(basket_blocks, ["basket", "block"])
        .join(
            basket_blocks.toDF("basket", "other_block", "others"),
            ["basket", "other_block"],
        )
    )
    required_markers = required_pairs.select(
        least(block, other_block),
        greatest(block, other_block),
        array(least("class", "other")),
        array(greatest("class", "other")),
        lit(0),
    )
    tile_keys = ["block", "other_block"]
    # All later steps group by tile (block pair), so they need no further shuffle.
    tiles = (
        block_pairs.select(*tile_keys, "ones", "others", lit(1).alias("baskets"))
        .union(required_markers)
        .repartition(num_partitions, *tile_keys)
    )
    pair_counts = (
        tiles.select(*tile_keys, "baskets", "others", explode("ones").alias("one"))
        .select(*tile_keys, "baskets", "one", explode("others").alias("two"))
        .where("block != other_block OR one < two")
        .groupBy(
            *tile_keys,
            least("one", "two").alias("low"),
            greatest("one", "two").alias("high"),
        )
        .agg(F.sum("baskets").alias("in_large"), expr("bool_or(baskets = 0) AS asked"))
        .selectExpr(
            *tile_keys,
            "stack(2, low, high, high, low) AS (class, other)",
            "in_large",
            "asked",
        )
    )
    tile_window = Window.partitionBy(*tile_keys, "class").orderBy(
        desc("in_large"), "other"
    )
    candidates = pair_counts.withColumn("place", row_number().over(tile_window))
    candidates = candidates.where(col("asked") | (col("place") <= top_n + 1)).drop(
        *tile_keys, "place"
    )
    self_pairs = (
        basket_classes.groupBy("class")
        .count()
        .select("class", "class", "count", lit(True))
    )
    return candidates.union(self_pairs)
