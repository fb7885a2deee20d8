"""Catalogue price history as a type 2 slowly changing dimension (SCD2)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, max_by, struct

from shopwright.functions.money import cast_decimals_to_double
from shopwright.operators.constraints import is_invalid
from shopwright.operators.intake import with_defaults
from shopwright.operators.joins import union_all
from shopwright.operators.running import (
    count_before,
    max_before,
    with_running_aggregates,
)
from shopwright.shop import PRODUCT_FEED, PRODUCTS
from shopwright.sources.scratch import materialize, scratch_path, scratch_scope
from shopwright.sources.tables import Source, read_tables, save_table


def product_price_history(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write and return `price_history`: each product's prices with their validity periods.

    The stored price is the initial value, and each valid feed price takes effect at its `sent_at`.
    Ties on `sent_at` resolve to the highest `request_id`. Periods run from `valid_from` up to
    `valid_to`, where null means unbounded.
    """
    target = target or scratch_path(spark, "prices")
    products, updates = read_tables(spark, source, PRODUCTS, PRODUCT_FEED)
    valid_updates = with_defaults(updates, PRODUCT_FEED).where(~is_invalid(PRODUCTS))
    deduplicated = valid_updates.groupBy(
        "product_id", col("sent_at").alias("valid_from")
    ).agg(max_by("unit_price", "request_id").alias("unit_price"))
    with scratch_scope(spark):
        prices = materialize(
            union_all([products.select("product_id", "unit_price"), deduplicated])
        )
        previous_price_agg = {"last": max_before(struct("valid_from", "unit_price"))}
        changes = with_running_aggregates(
            prices, "product_id", ["valid_from"], previous_price_agg
        )
        changes = materialize(
            changes.where("NOT unit_price <=> last.unit_price").drop("last")
        )
        periods = with_running_aggregates(
            changes, "product_id", ["valid_from"], {"earlier": count_before()}
        )
        periods = materialize(periods)

        period_starts = periods.withColumn("period_number", col("earlier") + 1).drop(
            "earlier"
        )
        period_ends = periods.selectExpr(
            "product_id", "earlier AS period_number", "valid_from AS valid_to"
        )
        history = period_starts.join(
            period_ends, ["product_id", "period_number"], "left"
        )
        return cast_decimals_to_double(save_table(history, target, "price_history"))
