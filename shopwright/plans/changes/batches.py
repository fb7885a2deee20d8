"""Commit a batch of incoming orders as a single transaction."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shopwright.errors import DataQualityError
from shopwright.operators.constraints import list_violations, with_violations
from shopwright.operators.intake import deduplicate_requests
from shopwright.operators.joins import union_all
from shopwright.operators.sizing import materialize_if_large
from shopwright.plans.changes.delivery import (
    DUPLICATE_KEY,
    OUT_OF_STOCK,
    Delivery,
    commit_orders,
    deduplicate_order_requests,
    validate_requests,
    find_unprocessed,
)
from shopwright.plans.changes.stock import with_demand
from shopwright.shop import (
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
)
from shopwright.sources.scratch import materialize
from shopwright.sources.snapshots import Snapshot, create_empty_df, open_target
from shopwright.sources.tables import read_tables

# Tables modified by an order, each paired with the column summed for its control total.
_CONTROL_TOTALS = (
    (ORDERS, "total_amount"),
    (ORDER_ITEMS, "quantity"),
    (PRODUCTS, "stock_qty"),
)


@dataclass(frozen=True)
class BatchResult:
    """Batch outcome: whether it was accepted, the resulting snapshot and any violations."""

    accepted: bool
    shop: Snapshot
    violations: DataFrame


def attempt_order_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Commit the whole batch as received, or leave the shop tables unchanged on any violation.

    The order date is `as_of` if given, otherwise the date sent. `batch_violations` holds the
    violations of the latest rejected batch. Returns one row per table with the acceptance flag,
    the invalid row count and the resulting control totals.
    """
    headers, lines = read_tables(spark, feeds or source, ORDER_FEED, ORDER_ITEM_FEED)
    headers = materialize_if_large(deduplicate_order_requests(headers, as_of))
    lines = materialize_if_large(deduplicate_requests(lines, ORDER_ITEM_FEED))
    delivery = Delivery(
        headers.selectExpr("*", "string(NULL) AS fault", "true AS eligible"), lines
    )
    result = apply_batch(open_target(spark, source, target), headers, lines, delivery)
    invalid_rows = result.violations.where("rule_no = 1").select("table_name")
    totals = _compute_control_totals(result.shop, invalid_rows, "bad_rows")
    accepted = lit(result.accepted).alias("accepted")
    return totals.select(
        "table_name", accepted, "bad_rows", "row_count", "max_key", "total"
    )


def commit_screened_batch(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Quarantine invalid and conflicting requests, and commit the rest as one batch.

    Arrival order gives no priority: all requests that compete for a key or for insufficient stock
    go to `refused_orders` and `refused_order_items`. The order date is `as_of` if given, otherwise
    the date sent. The job is idempotent: each request is processed once, so a replay writes
    nothing. Returns each table's changed row count and resulting control totals.
    """
    snapshot = open_target(spark, source, target)
    changed_rows = create_empty_df(spark, "table_name string")
    if unprocessed := find_unprocessed(
        snapshot, *read_tables(spark, feeds or source, ORDER_FEED, ORDER_ITEM_FEED)
    ):
        snapshot, changed_rows = _commit_non_conflicting(
            snapshot, validate_requests(snapshot, *unprocessed, as_of)
        )
    totals = _compute_control_totals(snapshot, changed_rows, "changed_rows")
    return totals.select("table_name", "row_count", "changed_rows", "max_key", "total")


def apply_batch(
    snapshot: Snapshot, headers: DataFrame, lines: DataFrame, origin: Delivery
) -> BatchResult:
    """Commit new orders and lines if the resulting state satisfies all constraints.

    The decision logs of their source delivery, `origin`, are written in the same commit.
    """
    violations = materialize(_find_violations(snapshot, headers, lines))
    if violations.isEmpty():
        return BatchResult(
            True,
            commit_orders(snapshot, headers, lines, origin.logs(snapshot)),
            violations,
        )
    return BatchResult(
        False, snapshot.commit(overwrite={"batch_violations": violations}), violations
    )


def _commit_non_conflicting(
    snapshot: Snapshot, delivery: Delivery
) -> tuple[Snapshot, DataFrame]:
    """Return the committed snapshot and the `table_name` of each changed row."""
    # A request rejected for an existing key can still cause conflicts on its other keys.
    well_formed = delivery.requests(f"fault IS NULL OR fault = '{DUPLICATE_KEY}'")
    delivery = _reject_conflicting_requests(
        delivery, well_formed.claims(stock=False), DUPLICATE_KEY
    )
    delivery = _reject_conflicting_requests(
        delivery, delivery.sound().claims(keys=False), OUT_OF_STOCK
    )

    batch = delivery.sound()
    headers = batch.headers
    lines = materialize(batch.lines.select("request_id", *ORDER_ITEMS.columns))
    result = apply_batch(snapshot, headers, lines, delivery)
    if not result.accepted:
        raise DataQualityError(
            f"The screened batch breaks rules; see {snapshot.folder} for which."
        )

    product_ids = lines.select("product_id").distinct()
    return result.shop, union_all(
        df.select(lit(table.name).alias("table_name"))
        for table, df in (
            (ORDERS, headers),
            (ORDER_ITEMS, lines),
            (PRODUCTS, product_ids),
        )
    )


def _find_violations(
    snapshot: Snapshot, headers: DataFrame, lines: DataFrame
) -> DataFrame:
    existing = {table.name: snapshot.read(table) for table in SHOP_TABLES}
    order_ids = (
        existing[ORDERS.name]
        .select("order_id")
        .union(headers.select("order_id"))
        .distinct()
    )
    parent_tables = {**existing, ORDERS.name: order_ids}
    violations = [
        list_violations(
            with_violations(new_rows, table, parent_tables, existing[table.name]),
            table,
            table.name,
        )
        for table, new_rows in ((ORDERS, headers), (ORDER_ITEMS, lines))
    ]
    oversold_products = with_demand(existing[PRODUCTS.name], lines).where(
        "demand > stock_qty"
    )
    violations.append(
        oversold_products.select(
            lit(PRODUCTS.name).alias("table_name"),
            col("product_id").alias("row_key"),
            lit("check").alias("rule"),
            lit(["stock_qty"]).alias("column_names"),
            lit(1).alias("rule_no"),
        )
    )
    return union_all(violations)


def _reject_conflicting_requests(
    delivery: Delivery, claims: DataFrame, reason: str
) -> Delivery:
    conflicting_ids = claims.select("request_id").distinct()
    return delivery.refuse(conflicting_ids.withColumn("reason", lit(reason)))


def _compute_control_totals(
    snapshot: Snapshot, rows_to_count: DataFrame, count_column: str
) -> DataFrame:
    """Return each table's control totals, with the count of `rows_to_count` by `table_name`."""
    totals = union_all(
        snapshot.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            F.max(table.key).alias("max_key"),
            F.sum(column).cast("double").alias("total"),
        )
        for table, column in _CONTROL_TOTALS
    )
    counts = rows_to_count.groupBy("table_name").agg(count("*").alias(count_column))
    return totals.join(counts, "table_name", "left").fillna({count_column: 0})
