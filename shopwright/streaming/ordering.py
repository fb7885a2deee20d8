"""Streaming order validation and placement."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from shopwright.functions.rows import first_matching_label
from shopwright.operators.constraints import row_violation_conditions
from shopwright.operators.intake import with_defaults
from shopwright.operators.joins import (
    flag_key_conflicts,
    lookup_join,
    union_all,
    key_range_filter,
)
from shopwright.plans.changes.delivery import (
    COMMITTED,
    DUPLICATE_KEY,
    Delivery,
    commit_orders,
    read_decisions,
    validate_requests,
    find_unprocessed,
)
from shopwright.plans.changes.placement import allocate_stock_in_order
from shopwright.shop import CUSTOMERS, ORDER_ITEM_FEED, ORDER_ITEMS, ORDER_FEED, ORDERS
from shopwright.sources.scratch import materialize
from shopwright.sources.snapshots import (
    Snapshot,
    create_empty_df,
    open_snapshot,
    open_target,
)
from shopwright.sources.tables import read_table
from shopwright.streaming.runner import (
    commit_each_batch,
    union_and_deduplicate,
    read_stream,
)

_VALIDATION_RESULT_SCHEMA = (
    "request_id bigint, order_id bigint, order_date date, status string, first_name string, "
    "last_name string, verdict string"
)
_ROUTING_TABLES = ("passed_headers", "quarantined_headers")

# Snapshot metadata key for the table version that the order stream started from.
_FIRST_VERSION_KEY = "orders_first_version"


def check_order_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Validate each header independently and route it to `passed_headers` or `quarantined_headers`.

    Returns the validation result and customer name for every request processed so far.
    """
    headers = union_and_deduplicate(
        read_stream(spark, feeds or source, ORDER_FEED), key=["request_id"]
    )
    tables = commit_each_batch(
        headers,
        _route_headers,
        source,
        target,
        name="order_checks",
        every=every,
        outputs=_ROUTING_TABLES,
    )
    routed = union_all(
        tables.read_or_empty(name, _VALIDATION_RESULT_SCHEMA)
        for name in _ROUTING_TABLES
    )
    return routed.select(*create_empty_df(spark, _VALIDATION_RESULT_SCHEMA).columns)


def place_order_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Place each incoming order atomically and idempotently, without overselling.

    A request consists of its header and the lines available when the header is processed. Later
    lines go to `refused_order_items` as "late_line". Requests in a micro-batch are processed in
    the order they were sent, against the snapshot committed by the previous batch.

    Returns two flags per request: `committed` and `eligible`. A request is eligible if it is valid
    on its own and its keys were unused before the stream first ran.
    """
    shop, feeds = open_target(spark, source, target), feeds or source
    if _FIRST_VERSION_KEY not in shop.marks:
        shop = shop.marked(_FIRST_VERSION_KEY, shop.version + 1).commit()
    incoming = union_all(
        read_stream(spark, feeds, feed).withColumn("feed", lit(feed.name))
        for feed in (ORDER_FEED, ORDER_ITEM_FEED)
    )
    place_batch = partial(_place_order_batch, feeds=feeds)
    shop = commit_each_batch(
        incoming, place_batch, source, shop.folder, name="orders", every=every
    )
    committed = (col("outcome") == COMMITTED).alias("committed")
    return read_decisions(shop).select("request_id", "order_id", "eligible", committed)


def _route_headers(tables: Snapshot, batch: DataFrame) -> Snapshot:
    headers = materialize(with_defaults(batch, ORDER_FEED), tables.spark)
    customer_names = tables.read(CUSTOMERS).select(
        "customer_id", "first_name", "last_name"
    )
    enriched = lookup_join(
        headers, customer_names.withColumn("named", lit(True)), "customer_id"
    )
    enriched = flag_key_conflicts(
        enriched, tables.read(ORDERS), "order_id", "stored", headers
    )
    key_violations = [("primary_key", col("stored")), ("foreign_key", isnull("named"))]
    verdict = first_matching_label(
        [*row_violation_conditions(ORDERS), *key_violations], "passed"
    )
    validated = materialize(
        enriched.withColumn("verdict", verdict).drop("stored", "named")
    )
    return tables.commit(
        append={
            "passed_headers": validated.where("verdict = 'passed'"),
            "quarantined_headers": validated.where("verdict != 'passed'"),
        }
    )


def _place_order_batch(shop: Snapshot, batch: DataFrame, feeds: str) -> Snapshot:
    unprocessed = find_unprocessed(
        shop, *_get_ready_rows(shop, materialize(batch, shop.spark), feeds)
    )
    if not unprocessed:
        return shop
    baseline = open_snapshot(shop.spark, shop.folder, shop.marks[_FIRST_VERSION_KEY])
    validated = validate_requests(
        shop.with_tables_of(baseline, [ORDERS.name, ORDER_ITEMS.name]), *unprocessed
    )
    if shop.tables != baseline.tables:
        validated = _reject_new_key_conflicts(baseline, shop, validated)
    allocated = allocate_stock_in_order(validated)
    accepted = allocated.sound()
    return commit_orders(shop, accepted.headers, accepted.lines, allocated.logs(shop))


def _get_ready_rows(
    shop: Snapshot, batch: DataFrame, feeds: str
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's headers and their lines, plus its lines for already processed requests.

    All other lines stay in the feed until their header arrives.
    """
    headers, batch_lines = (
        batch.where(col("feed") == feed.name).select(feed.columns)
        for feed in (ORDER_FEED, ORDER_ITEM_FEED)
    )
    candidate_lines = read_table(shop.spark, feeds, ORDER_ITEM_FEED).where(
        key_range_filter(headers, "request_id")
    )
    decisions = read_decisions(shop).where(key_range_filter(batch_lines, "request_id"))
    lines = union_all(
        lookup_join(
            df, requests.select("request_id").distinct(), "request_id", "left_semi"
        )
        for df, requests in (
            (candidate_lines.distinct(), headers),
            (batch_lines.distinct(), decisions),
        )
    )
    return headers, materialize(lines)


def _reject_new_key_conflicts(
    baseline: Snapshot, shop: Snapshot, delivery: Delivery
) -> Delivery:
    """Reject requests whose keys conflict with rows added since the `baseline` snapshot."""
    conflicts = []
    for table, df in ((ORDERS, delivery.headers), (ORDER_ITEMS, delivery.lines)):
        added = shop.read_added(table, baseline.paths(table.name))
        candidates = added.where(key_range_filter(df, table.key))
        flagged = flag_key_conflicts(df, candidates, table.key, "taken", df)
        conflicts.append(flagged.where("taken").select("request_id"))
    return delivery.refuse(
        union_all(conflicts).distinct().withColumn("reason", lit(DUPLICATE_KEY))
    )
