"""Stock updates that deduct ordered quantities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopwright.functions.counts import exact_sum, clamp_to_bigint
from shopwright.functions.rows import row_digest
from shopwright.operators.joins import lookup_join
from shopwright.shop import ORDER_ITEM_FEED, PRODUCTS
from shopwright.sources.scratch import materialize
from shopwright.sources.snapshots import open_target
from shopwright.sources.tables import read_table


def with_demand(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Add `demand`, the exact total quantity ordered per product, aggregated before the join."""
    demand = lines.groupBy("product_id").agg(exact_sum("quantity").alias("demand"))
    return products.join(demand, "product_id", "left").fillna({"demand": 0})


def lowered_stock(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the catalogue with the quantities in `lines` deducted from stock."""
    remaining_stock = (col("stock_qty") - col("demand")).cast("bigint")
    return (
        with_demand(products, lines)
        .withColumn("stock_qty", remaining_stock)
        .drop("demand")
    )


def decrement_stock(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
) -> DataFrame:
    """Decrement each product's stock by its requested quantity, unless it would go negative.

    Returns every product's stock before and after, with demand clamped to the bigint maximum.
    Applied lines are committed to `stock_lines` together with the new stock and skipped on later
    runs, so a restart or a feed with appended rows never applies a line twice. Rejected lines are
    retried, and `refused_demand` lists their products until a run finds enough stock for them.
    """
    tables = open_target(spark, source, target)
    incoming = read_table(spark, feeds or source, ORDER_ITEM_FEED).where("quantity > 0")
    lines = incoming.select(
        "product_id", "quantity", row_digest(incoming.schema).alias("digest")
    )
    applied_digests = tables.read_or_empty("stock_lines", lines.schema).select("digest")
    lines = materialize(lines.distinct().join(applied_digests, "digest", "left_anti"))

    movements = materialize(
        with_demand(tables.read(PRODUCTS), lines).selectExpr(
            "*",
            "demand > greatest(stock_qty, 0) AS refused",
            "if(refused, stock_qty, bigint(stock_qty - demand)) AS stock_after",
        )
    )
    catalogue = movements.withColumn("stock_qty", col("stock_after")).select(
        *PRODUCTS.columns
    )
    rejected_demand = movements.where("refused").select(
        "product_id", "stock_qty", "demand"
    )
    fulfilled_ids = movements.where("demand > 0 AND NOT refused").select("product_id")
    tables.commit(
        overwrite={PRODUCTS.name: catalogue, "refused_demand": rejected_demand},
        append={
            "stock_lines": lookup_join(lines, fulfilled_ids, "product_id", "left_semi")
        },
    )
    stock_before = col("stock_qty").alias("stock_before")
    return movements.select(
        "product_id", stock_before, clamp_to_bigint("demand"), "refused", "stock_after"
    )
