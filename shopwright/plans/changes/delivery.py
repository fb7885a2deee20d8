"""Validation and commit steps for incoming order requests, shared by all order jobs."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from shopwright.functions.rows import first_matching_label
from shopwright.operators.admission import ARRIVAL_ORDER, contested_claims
from shopwright.operators.constraints import is_invalid
from shopwright.operators.intake import conform_to_schema, deduplicate_requests
from shopwright.operators.joins import (
    flag_key_membership,
    flag_key_conflicts,
    flag_unknown_keys,
    lookup_join,
    union_all,
    key_range_filter,
)
from shopwright.plans.changes.stock import lowered_stock
from shopwright.session import run_concurrently
from shopwright.shop import (
    CUSTOMERS,
    ORDER_ITEM_FEED,
    ORDER_ITEMS,
    ORDER_FEED,
    ORDERS,
    PRODUCTS,
)
from shopwright.sources.scratch import materialize
from shopwright.sources.snapshots import TableChanges, Snapshot

# Request rejection reasons, in order of precedence.
INVALID = "invalid"
UNKNOWN_PARENT = "unknown_parent"
DUPLICATE_KEY = "duplicate_key"
OUT_OF_STOCK = "out_of_stock"

# Rejection reasons for orphan lines and for lines arriving after their request was processed.
NO_HEADER = "no_header"
LATE_LINE = "late_line"

# Log tables that track requests and lines so that each is processed only once.
DECISIONS = "order_decisions"
JUDGED_LINES = "judged_lines"
COMMITTED = "committed"
_DECISION_COLUMNS = (
    "sent_at timestamp, request_id bigint, order_id bigint, order_date date, eligible boolean, "
    "outcome string"
)


@dataclass(frozen=True)
class OrderRequests:
    """A set of order request headers and only their matching lines, each with its `sent_at`."""

    headers: DataFrame
    lines: DataFrame

    def claims(self, *, keys: bool = True, stock: bool = True) -> DataFrame:
        """Return conflicting claims on duplicate IDs and on products whose demand exceeds stock."""
        claim_specs = (
            [(self.headers, "order_id"), (self.lines, "item_id")] if keys else []
        )
        if stock:
            claim_specs.append((self.lines, "product_id", "quantity", "stock_qty"))
        conflict_checks = [partial(contested_claims, *spec) for spec in claim_specs]
        return union_all(run_concurrently(self.headers.sparkSession, conflict_checks))


@dataclass(frozen=True)
class Delivery:
    """The deduplicated headers and lines of an incoming batch, linked by `request_id`.

    A header's `fault` is its rejection reason, or null if it has none. A request is `eligible` if
    it passed validation before conflict resolution. Lines include their product's `stock_qty`.
    """

    headers: DataFrame
    lines: DataFrame

    def requests(self, condition: str) -> OrderRequests:
        """Return the requests whose header matches the SQL `condition`."""
        headers = self.headers.where(condition)
        return OrderRequests(
            headers,
            lookup_join(
                self.lines, headers.select(*ARRIVAL_ORDER), "request_id", "inner"
            ),
        )

    def sound(self) -> OrderRequests:
        return self.requests("fault IS NULL")

    def refuse(self, reasons: DataFrame) -> Delivery:
        """Reject the listed requests, setting `fault` to their `reason` unless already set."""
        joined = self.headers.join(reasons, "request_id", "left")
        headers = joined.withColumn("fault", coalesce("fault", "reason")).drop("reason")
        return Delivery(materialize(headers), self.lines)

    def logs(self, snapshot: Snapshot) -> dict[str, DataFrame]:
        """Return the rows to append to the quarantine and log tables, keyed by table name."""
        header_reasons = self.headers.selectExpr(
            "request_id", "fault", "true AS has_header"
        )
        lines = lookup_join(self.lines, header_reasons, "request_id").withColumn(
            "late", lit(False)
        )
        if snapshot.has(DECISIONS):
            prior_decisions = read_decisions(snapshot).where(
                key_range_filter(self.lines, "request_id")
            )
            processed_ids = prior_decisions.select("request_id").distinct()
            lines = flag_key_membership(
                lines.drop("late"), processed_ids, "request_id", "late", self.lines
            )
        reason_expr = (
            f"if(has_header, fault, if(late, '{LATE_LINE}', '{NO_HEADER}')) AS fault"
        )
        outcome_exprs = "eligible", f"coalesce(fault, '{COMMITTED}') AS outcome"
        is_rejected = "fault IS NOT NULL"
        return {
            "refused_orders": self.headers.select(*ORDER_FEED.columns, "fault").where(
                is_rejected
            ),
            "refused_order_items": lines.selectExpr(
                *ORDER_ITEM_FEED.columns, reason_expr
            ).where(is_rejected),
            DECISIONS: self.headers.selectExpr(
                *ARRIVAL_ORDER, "order_id", "order_date", *outcome_exprs
            ),
            JUDGED_LINES: self.lines.select("request_id", _line_hash()),
        }


def read_decisions(snapshot: Snapshot) -> DataFrame:
    """Return the `outcome` of every request processed as of this snapshot."""
    return snapshot.read_or_empty(DECISIONS, _DECISION_COLUMNS)


def find_unprocessed(
    snapshot: Snapshot, headers: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame] | None:
    """Return the unprocessed headers with all their lines, plus any other lines not seen before.

    Returns None if the input is a replay with no new headers or lines.
    """
    if not snapshot.has(DECISIONS):
        return headers, lines
    prior_decisions = read_decisions(snapshot).where(
        key_range_filter(headers, "request_id")
    )
    headers = materialize(
        headers.distinct().join(prior_decisions, list(ARRIVAL_ORDER), "left_anti")
    )
    processed_lines = snapshot.read(JUDGED_LINES).where(
        key_range_filter(lines, "request_id")
    )
    lines_to_skip = lookup_join(
        processed_lines, headers.select("request_id"), "request_id", "left_anti"
    )
    hashed_lines = lines.distinct().select("*", _line_hash())
    lines = materialize(
        hashed_lines.join(lines_to_skip, processed_lines.columns, "left_anti").drop(
            "line_hash"
        )
    )
    return None if headers.isEmpty() and lines.isEmpty() else (headers, lines)


def deduplicate_order_requests(raw_headers: DataFrame, as_of: date | None) -> DataFrame:
    """Deduplicate headers and set `order_date` to `as_of`, defaulting to the UTC date sent."""
    requests = deduplicate_requests(raw_headers, ORDER_FEED)
    return requests.withColumn("order_date", lit(as_of)) if as_of else requests


def validate_requests(
    snapshot: Snapshot,
    raw_headers: DataFrame,
    raw_lines: DataFrame,
    as_of: date | None = None,
) -> Delivery:
    """Validate each request independently against the constraints and the existing tables."""
    stock = snapshot.read(PRODUCTS).select("product_id", "stock_qty")
    lines = lookup_join(
        deduplicate_requests(raw_lines, ORDER_ITEM_FEED),
        stock,
        "product_id",
        origin=raw_lines,
    )
    lines = flag_key_conflicts(
        lines, snapshot.read(ORDER_ITEMS), "item_id", "item_stored", raw_lines
    )
    lines = materialize(lines)

    has_duplicate_item = count("item_id") > count_distinct("item_id")
    line_checks = lines.groupBy("request_id").agg(
        bool_or(is_invalid(ORDER_ITEMS)).alias("invalid_line"),
        F.min("order_id").alias("lowest_order_id"),
        F.max("order_id").alias("highest_order_id"),
        bool_or(isnull("stock_qty")).alias("unknown_product"),
        (bool_or("item_stored") | has_duplicate_item).alias("duplicate_item"),
    )

    requests = deduplicate_order_requests(raw_headers, as_of)
    headers = requests.join(line_checks, "request_id", "left")
    headers = flag_unknown_keys(
        headers, snapshot.read(CUSTOMERS), "customer_id", "stranger", raw_headers
    )
    headers = flag_key_conflicts(
        headers, snapshot.read(ORDERS), "order_id", "order_stored", raw_headers
    )
    has_order_id_mismatch = expr(
        "lowest_order_id != order_id OR highest_order_id != order_id"
    )
    rejection_reason = first_matching_label(
        [
            (INVALID, is_invalid(ORDERS) | col("invalid_line") | has_order_id_mismatch),
            (UNKNOWN_PARENT, expr("stranger OR unknown_product")),
            (DUPLICATE_KEY, expr("order_stored OR duplicate_item")),
        ]
    )
    validated_headers = headers.select(
        *requests.columns, rejection_reason.alias("fault")
    )
    return Delivery(
        materialize(validated_headers).withColumn("eligible", isnull("fault")), lines
    )


def commit_orders(
    snapshot: Snapshot, headers: DataFrame, lines: DataFrame, logs: TableChanges
) -> Snapshot:
    """Append orders, their lines and the `logs`, and decrement stock, in a single commit."""
    new_rows = {
        ORDERS.name: conform_to_schema(headers, ORDERS),
        ORDER_ITEMS.name: conform_to_schema(lines, ORDER_ITEMS),
    }
    return snapshot.commit(
        append={**new_rows, **logs},
        overwrite={PRODUCTS.name: lowered_stock(snapshot.read(PRODUCTS), lines)},
    )


def _line_hash() -> Column:
    """Return a hash identifying a line within its request, unaffected by applied defaults."""
    without_defaults = {
        name: when(~col(flag), col(name))
        for name, flag in ORDER_ITEM_FEED.omitted.items()
    }
    hash_columns = [
        without_defaults.get(name, col(name)) for name in ORDER_ITEM_FEED.columns
    ]
    return xxhash64(*hash_columns, *map(isnull, hash_columns)).alias("line_hash")
