"""Streaming revenue totals by status, covering base order files and orders committed by jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.money import cast_decimals_to_double
from shopwright.operators.joins import union_all
from shopwright.shop import ORDERS
from shopwright.sources.scratch import materialize
from shopwright.sources.snapshots import Snapshot, open_snapshot
from shopwright.streaming.runner import (
    commit_each_batch,
    read_base_file_stream,
    read_version_stream,
)

STATUS_TOTALS = "status_totals"

_TOTALS_SCHEMA = "status string, order_count bigint, total_revenue decimal(38,2), latest_order_date date"

# Totals for orders added by versioned commits, and the metadata key for the last version included.
_PLACED_TOTALS_TABLE = "placed_status_totals"
_SOURCE_VERSION_KEY = "status_totals_source_version"


def track_revenue_by_status(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Incrementally maintain the order count, revenue and latest order date per status.

    Base files are aggregated in streaming state. Each new source version also triggers a
    micro-batch, which reads only the order directories added since the last processed version.
    A full recompute happens only when a job rewrites the orders for cancellation or compaction.
    """
    base = open_snapshot(spark, source).base
    orders = _select_measures(read_base_file_stream(spark, base, ORDERS))
    tables = commit_each_batch(
        _aggregate_totals(union_all([orders, read_version_stream(spark, source)])),
        partial(_update_status_totals, source=source),
        source,
        target,
        name=STATUS_TOTALS,
        every=every,
        outputs=[STATUS_TOTALS, _PLACED_TOTALS_TABLE],
        mode="complete",
    )
    return cast_decimals_to_double(tables.read_or_empty(STATUS_TOTALS, _TOTALS_SCHEMA))


def _update_status_totals(
    tables: Snapshot, plain_totals: DataFrame, source: str
) -> Snapshot:
    spark = tables.spark
    totals = materialize(plain_totals.where("order_count > 0"), spark)
    shop, changes = open_snapshot(spark, source), {}
    if ORDERS.name in shop.tables:
        base_paths = set(shop.without([ORDERS.name]).paths(ORDERS.name))
        current_paths = set(shop.paths(ORDERS.name))
        last_version = tables.marks.get(_SOURCE_VERSION_KEY)
        processed_paths = (
            open_snapshot(spark, source, last_version).paths(ORDERS.name)
            if last_version
            else []
        )
        placed_totals = tables.read_or_empty(_PLACED_TOTALS_TABLE, _TOTALS_SCHEMA)
        if not processed_paths or not current_paths.issuperset(processed_paths):
            placed_totals = placed_totals.limit(0)
            processed_paths = []
        if current_paths != set(processed_paths):
            added = _select_measures(
                shop.read_added(ORDERS, base_paths.union(processed_paths))
            )
            changes[_PLACED_TOTALS_TABLE] = placed_totals = materialize(
                _aggregate_totals(placed_totals.unionByName(added))
            )
            tables = tables.marked(_SOURCE_VERSION_KEY, shop.version)
        totals = (
            _aggregate_totals(placed_totals.unionByName(totals))
            if base_paths <= current_paths
            else placed_totals
        )

    # Skip no-op commits, or a stream that writes to its own source would retrigger itself forever.
    if not changes and tables.has(STATUS_TOTALS):
        if totals.subtract(tables.read(STATUS_TOTALS)).isEmpty():
            return tables
    return tables.commit(overwrite={**changes, STATUS_TOTALS: totals})


def _select_measures(orders: DataFrame) -> DataFrame:
    return orders.selectExpr(
        "status",
        "1 AS order_count",
        "total_amount AS total_revenue",
        "order_date AS latest_order_date",
    )


def _aggregate_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("status").agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.max("latest_order_date").alias("latest_order_date"),
    )
