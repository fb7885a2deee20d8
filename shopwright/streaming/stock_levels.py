"""Stock level tracking over a stream of order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, pmod

from shopwright.functions.counts import UNITS_TYPE, exact_sum, clamp_to_bigint
from shopwright.operators.joins import lookup_join, prefilter_by_keys
from shopwright.operators.running import sum_before, with_running_aggregates
from shopwright.shop import ORDER_ITEM_FEED, PRODUCTS
from shopwright.sources.keyed import KeyedTable
from shopwright.sources.scratch import materialize
from shopwright.sources.snapshots import Snapshot
from shopwright.streaming.runner import (
    commit_each_batch,
    union_and_deduplicate,
    read_stream,
)

STOCK_LEVELS = KeyedTable(
    "stock_levels",
    key=("product_id",),
    ddl=f"product_id bigint, stock_qty bigint, demand {UNITS_TYPE}, remaining {UNITS_TYPE}, "
    "oversold_at timestamp",
)

_DEMAND_LOG_TABLE = "demand_log"
_DEMAND_LOG_BUCKETS = 4_096


def track_stock_levels(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain demand, remaining stock and the first oversold time for each ordered product.

    A late line can move `oversold_at` earlier, so lines are retained in `demand_log`, sorted by
    product hash bucket. A micro-batch reads only the buckets of products whose `oversold_at` must
    be set or recomputed, if any. Returned sums are clamped to the bigint range.
    """
    incoming = read_stream(spark, feeds or source, ORDER_ITEM_FEED)
    lines = union_and_deduplicate(
        incoming.where("quantity > 0"), key=ORDER_ITEM_FEED.columns
    )
    name = STOCK_LEVELS.name
    tables = commit_each_batch(
        lines,
        _upsert_stock_levels,
        source,
        target,
        name=name,
        every=every,
        outputs=[name, _DEMAND_LOG_TABLE],
    )
    return STOCK_LEVELS.read(tables).select(
        "product_id",
        "stock_qty",
        clamp_to_bigint("demand"),
        clamp_to_bigint("remaining"),
        "oversold_at",
    )


def _upsert_stock_levels(tables: Snapshot, batch: DataFrame) -> Snapshot:
    bucket = pmod(F.hash("product_id"), lit(_DEMAND_LOG_BUCKETS)).alias("bucket")
    lines = materialize(
        batch.select("product_id", bucket, "received_at", "quantity"), tables.spark
    )
    batch_demand = lines.groupBy("product_id", "bucket").agg(
        exact_sum("quantity").alias("added"), F.min("received_at").alias("earliest")
    )
    previous_levels = STOCK_LEVELS.read(tables).withColumnRenamed(
        "stock_qty", "earlier_stock"
    )
    levels = materialize(
        batch_demand.join(
            tables.read(PRODUCTS).select("product_id", "stock_qty"), "product_id"
        )
        .join(
            prefilter_by_keys(previous_levels, lines, "product_id"),
            "product_id",
            "left",
        )
        .withColumn("demand", expr("coalesce(demand, 0) + added"))
        .withColumn("remaining", col("stock_qty") - col("demand"))
        .withColumn(
            "oversold_at",
            expr(
                "if(earliest >= oversold_at AND stock_qty = earlier_stock, oversold_at, NULL)"
            ),
        )
    )
    needs_recompute = expr("remaining < 0 AND oversold_at IS NULL")
    buckets = [
        row.bucket
        for row in levels.where(needs_recompute).select("bucket").distinct().collect()
    ]
    if buckets:
        logged_lines = tables.read_or_empty(_DEMAND_LOG_TABLE, lines.schema).where(
            col("bucket").isin(buckets)
        )
        oversold_times = _find_first_oversold_times(
            lines.unionByName(logged_lines), levels.where(needs_recompute)
        )
        recomputed = (
            levels.where(needs_recompute)
            .drop("oversold_at")
            .join(oversold_times, "product_id")
        )
        levels = levels.where(~needs_recompute).unionByName(recomputed)
    updates = levels.select(
        "product_id", "stock_qty", "demand", "remaining", "oversold_at"
    )
    return STOCK_LEVELS.upsert(
        tables,
        updates,
        append={_DEMAND_LOG_TABLE: lines.sortWithinPartitions("bucket")},
    )


def _find_first_oversold_times(log: DataFrame, oversold: DataFrame) -> DataFrame:
    """Return the earliest timestamp at which each product's cumulative demand exceeds its stock."""
    demand_by_time = materialize(
        lookup_join(
            log, oversold.select("product_id", "stock_qty"), "product_id", "inner"
        )
        .groupBy("product_id", "stock_qty", "received_at")
        .agg(exact_sum("quantity").alias("quantity"))
    )
    aggregates = {"earlier": sum_before(col("quantity"))}
    return (
        with_running_aggregates(
            demand_by_time, "product_id", ["received_at"], aggregates
        )
        .where("earlier + quantity > stock_qty")
        .groupBy("product_id")
        .agg(F.min("received_at").alias("oversold_at"))
    )
