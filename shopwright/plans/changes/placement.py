"""Order placement jobs that process each order as an atomic transaction, in request order."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, lit, when

from shopwright.functions.money import cast_decimals_to_double
from shopwright.operators.admission import ARRIVAL_ORDER, find_rejected_requests
from shopwright.operators.joins import join_parents, lookup_join
from shopwright.plans.changes.delivery import (
    COMMITTED,
    DECISIONS,
    DUPLICATE_KEY,
    OUT_OF_STOCK,
    Delivery,
    commit_orders,
    read_decisions,
    validate_requests,
    find_unprocessed,
)
from shopwright.shop import ORDER_ITEM_FEED, ORDER_ITEMS, ORDER_FEED, ORDERS, PRODUCTS
from shopwright.sources.scratch import materialize, scratch_scope
from shopwright.sources.snapshots import Snapshot, open_target
from shopwright.sources.tables import read_tables


def place_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Place each incoming order as its own transaction and return the outcomes.

    Outcomes match running the transactions sequentially in the order they were sent. A rejected
    order reserves no keys or stock and is quarantined in `refused_orders` and
    `refused_order_items`. Committed orders are dated `as_of` if given, otherwise by the day they
    were sent, and are read back by key. The job is idempotent: a replay changes nothing and
    returns the recorded outcomes.
    """
    shop, decisions = _place_order_batch(spark, source, target, feeds, as_of)
    is_committed = col("outcome") == COMMITTED
    committed_orders = shop.read(ORDERS).join(
        decisions.where(is_committed).drop("order_date"), "order_id"
    )
    columns = ["request_id", "order_id", "order_date", "outcome"]
    return committed_orders.select(columns).union(
        decisions.where(~is_committed).select(columns)
    )


def book_orders_on_day(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    as_of: date = date(2025, 5, 1),
) -> DataFrame:
    """Place incoming orders dated `as_of` and return them with their lines and remaining stock.

    An order without lines produces one row. A replay on any day keeps the original order dates.
    """
    shop, decisions = _place_order_batch(spark, source, target, feeds, as_of)
    committed_ids = decisions.where(col("outcome") == COMMITTED).select("order_id")
    orders = materialize(shop.read(ORDERS).join(committed_ids, "order_id", "left_semi"))
    lines = shop.read(ORDER_ITEMS)
    stock = shop.read(PRODUCTS).selectExpr("product_id", "stock_qty AS stock_left")
    orders_with_lines = join_parents(lines, orders, "order_id", keep="parents")
    columns = dict.fromkeys([*ORDERS.columns, *ORDER_ITEMS.columns, "stock_left"])
    return cast_decimals_to_double(
        lookup_join(orders_with_lines, stock, "product_id", origin=lines).select(
            *columns
        )
    )


def book_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Run `book_orders_on_day` with `as_of` defaulting to the current UTC date."""
    order_date = as_of or datetime.now(UTC).date()
    return book_orders_on_day(spark, source, target, feeds=feeds, as_of=order_date)


def allocate_stock_in_order(batch: Delivery) -> Delivery:
    """Reject requests that have a duplicate key or insufficient stock when processed in order."""
    rejected = find_rejected_requests(batch.sound().claims())
    has_key_conflict = arrays_overlap("beaten_to", lit(["order_id", "item_id"]))
    reason = when(has_key_conflict, DUPLICATE_KEY).otherwise(OUT_OF_STOCK)
    return batch.refuse(rejected.select("request_id", reason.alias("reason")))


def _place_order_batch(
    spark: SparkSession,
    source: str,
    target: str | None,
    feeds: str | None,
    as_of: date | None,
) -> tuple[Snapshot, DataFrame]:
    """Process a batch and return the resulting snapshot and the decisions for all its requests."""
    shop = open_target(spark, source, target)
    is_first_batch = not shop.has(DECISIONS)
    headers, lines = read_tables(spark, feeds or source, ORDER_FEED, ORDER_ITEM_FEED)
    with scratch_scope(spark):
        if unprocessed := find_unprocessed(shop, headers, lines):
            batch = allocate_stock_in_order(
                validate_requests(shop, *unprocessed, as_of)
            )
            accepted = batch.sound()
            shop = commit_orders(
                shop, accepted.headers, accepted.lines, batch.logs(shop)
            )
    if is_first_batch:
        return shop, read_decisions(shop)
    return shop, read_decisions(shop).join(
        headers.select(*ARRIVAL_ORDER).distinct(), list(ARRIVAL_ORDER), "left_semi"
    )
