"""First-come, first-served admission control for requests that need multiple limited resources.

A *claim* states that a request needs `amount` of a `resource` with `capacity` remaining: units
of a product, or a unique key, whose capacity is 1. In arrival order, a request is granted if all
of its claims fit, and is otherwise rejected and consumes nothing. This module computes the result
of that sequential process in parallel passes:

1. Claims on a resource whose capacity covers total demand can never fail. They are dropped, which
   resolves most requests immediately.
2. A request is granted if it fits even when every earlier pending request is granted, and
   rejected if it exceeds the remaining capacity. This takes one running sum per resource.
3. When requests form dependency chains, step 2 stalls. The pending requests are then partitioned
   into queues that share no resource. The queues are processed in parallel, with a bounded number
   of each queue's earliest claims per pass.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, struct, when

from shopwright.operators.components import connected_components
from shopwright.operators.joins import lookup_join, union_all
from shopwright.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from shopwright.operators.sizing import (
    get_group_limit,
    materialize_if_large,
    get_shuffle_partitions,
)
from shopwright.shipping import ship_library
from shopwright.sources.scratch import materialize

# The order in which requests are processed.
ARRIVAL_ORDER = ("sent_at", "request_id")

# A pass has stalled if it leaves more than this fraction of the claims pending.
_STALL_RATIO = 0.9

log = logging.getLogger(__name__)


def contested_claims(
    rows: DataFrame, column: str, amount: str = "1L", capacity: str = "1L"
) -> DataFrame:
    """Build claims on the values in `column`, keeping only those on oversubscribed resources.

    `amount` and `capacity` name bigint columns; the defaults treat the value as a unique key. Rows
    with the same request and value are aggregated into one claim.
    """
    # Cap the amount at capacity + 1. It still fails, and the sums are kept from overflowing.
    capped_amount = f"least({amount}, try_add({capacity}, 1)) AS amount"
    claims = rows.selectExpr(
        *ARRIVAL_ORDER, column, capped_amount, f"{capacity} AS capacity"
    )
    return (
        _filter_oversubscribed(claims, column)
        .groupBy(*ARRIVAL_ORDER, column, "capacity")
        .agg(F.sum("amount").alias("amount"))
        .selectExpr(
            *ARRIVAL_ORDER,
            f"'{column}' AS kind",
            f"concat('{column}:', {column}) AS resource",
            "amount",
            "capacity",
        )
    )


def find_rejected_requests(claims: DataFrame) -> DataFrame:
    """Return the `request_id` of every rejected request; all others are granted.

    `beaten_to` lists the kinds of the claimed resources that were at least partly allocated to an
    earlier request. For a unique key, this means that it was already taken.
    """
    contested = materialize(claims)
    rejected_ids = _resolve_contested_claims(contested)

    arrival_key = struct(*ARRIVAL_ORDER)
    granted_claims = lookup_join(contested, rejected_ids, "request_id", "left_anti")
    first_grants = granted_claims.groupBy("resource").agg(
        F.min(arrival_key).alias("first_taken")
    )
    rejected_claims = lookup_join(contested, rejected_ids, "request_id", "left_semi")
    conflict_kind = when(col("first_taken") < arrival_key, col("kind"))
    return (
        lookup_join(rejected_claims, first_grants, "resource", origin=contested)
        .groupBy("request_id")
        .agg(collect_set(conflict_kind).alias("beaten_to"))
    )


def _filter_oversubscribed(claims: DataFrame, resource_col: str) -> DataFrame:
    demand = claims.groupBy(resource_col).agg(
        expr("sum(amount) > min(capacity) AS short")
    )
    oversubscribed = materialize_if_large(demand.where("short").select(resource_col))
    return lookup_join(claims, oversubscribed, resource_col, "left_semi")


def _resolve_contested_claims(claims: DataFrame) -> DataFrame:
    """Resolve all contested claims and return the ids of the rejected requests."""
    rejected_dfs = [claims.select("request_id").limit(0)]
    stalled, pending_count = False, claims.count()
    while pending_count:
        log.info(
            "Pass %d: %d contested claims are open.", len(rejected_dfs), pending_count
        )
        if stalled and "queue" not in claims.columns:
            claims = _assign_queues(claims)
        decisions = (
            _serve_queues(claims)
            if stalled
            else _decide_unambiguous_requests(claims, pending_count)
        )
        decisions = materialize(decisions)
        rejected_dfs.append(decisions.where("NOT granted").select("request_id"))
        claims = materialize(_update_pending_claims(claims, decisions))
        prev_count = pending_count
        pending_count = claims.count()
        stalled = not stalled and pending_count > prev_count * _STALL_RATIO
    return union_all(rejected_dfs)


def _decide_unambiguous_requests(claims: DataFrame, count: int) -> DataFrame:
    """Decide the requests that no pending request can affect. The earliest always qualifies."""
    rejected_ids = claims.where("amount > capacity").select("request_id").distinct()
    candidates = lookup_join(claims, rejected_ids, "request_id", "left_anti")
    queued = with_running_aggregates(
        candidates,
        "resource",
        ARRIVAL_ORDER,
        {"ahead": sum_before(col("amount"))},
        count,
    )
    all_claims_fit = expr("bool_and(ahead + amount <= capacity) AS granted")
    granted = queued.groupBy("request_id").agg(all_claims_fit).where("granted")
    return granted.union(rejected_ids.withColumn("granted", lit(False)))


def _update_pending_claims(claims: DataFrame, decisions: DataFrame) -> DataFrame:
    """Drop the decided claims and subtract the granted amounts from the remaining capacities.

    This is also safe for a request granted out of order, since it left enough capacity for all
    earlier pending claims.
    """
    granted_claims = lookup_join(
        claims, decisions.where("granted"), "request_id", "left_semi"
    )
    allocated = granted_claims.groupBy("resource").agg(F.sum("amount").alias("taken"))
    pending_claims = lookup_join(claims, decisions, "request_id", "left_anti")
    return (
        lookup_join(pending_claims, allocated, "resource", origin=claims)
        .withColumn("capacity", expr("capacity - coalesce(taken, 0)"))
        .drop("taken")
    )


def _assign_queues(claims: DataFrame) -> DataFrame:
    """Add a `queue` id for each connected component of requests linked by shared resources."""
    min_request_ids = materialize(
        claims.groupBy("resource").agg(F.min("request_id").alias("other"))
    )
    edges = lookup_join(claims, min_request_ids, "resource").selectExpr(
        "request_id AS node", "other"
    )
    queues = connected_components(edges.where("node != other")).toDF(
        "request_id", "queue"
    )
    queued = lookup_join(claims, materialize(queues), "request_id")
    return materialize(queued.withColumn("queue", coalesce("queue", "request_id")))


def _serve_queues(queued: DataFrame) -> DataFrame:
    """Decide the earliest requests in each queue, distributing the queues across tasks."""
    spark = queued.sparkSession
    ranked = with_running_aggregates(
        queued, "queue", [*ARRIVAL_ORDER, "resource"], {"place": count_before()}
    )
    earliest = ranked.where(col("place") <= get_group_limit(spark))
    ship_library(spark)
    return (
        earliest.withColumn("is_cut", col("place") == get_group_limit(spark))
        .repartition(get_shuffle_partitions(spark), "queue")
        .sortWithinPartitions("queue", "place")
        .select("queue", "request_id", "resource", "amount", "capacity", "is_cut")
        .mapInArrow(_decide_sequentially, "request_id bigint, granted boolean")
    )


def _decide_sequentially(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decide requests in order. A request whose claims may be truncated stays pending."""
    rows = (row for batch in batches for row in batch.to_pylist())
    for _, queue in groupby(rows, itemgetter("queue")):
        remaining, decisions = {}, []
        for request_id, (*claims,) in groupby(queue, itemgetter("request_id")):
            if claims[-1]["is_cut"]:
                break
            remaining_if_granted = {
                claim["resource"]: remaining.get(claim["resource"], claim["capacity"])
                - claim["amount"]
                for claim in claims
            }
            granted = min(remaining_if_granted.values()) >= 0
            if granted:
                remaining.update(remaining_if_granted)
            decisions.append({"request_id": request_id, "granted": granted})
        if decisions:
            yield pa.RecordBatch.from_pylist(decisions)
