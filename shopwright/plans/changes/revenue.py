"""Incremental refresh of the daily revenue table as orders arrive."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from shopwright.functions.money import cast_decimals_to_double
from shopwright.operators.constraints import is_invalid
from shopwright.operators.intake import conform_to_schema, with_defaults
from shopwright.operators.joins import prefilter_by_keys, union_all
from shopwright.operators.ranking import first_per_group
from shopwright.shop import ORDER_FEED, ORDERS
from shopwright.sources.files import escape_glob
from shopwright.sources.keyed import KeyedTable
from shopwright.sources.scratch import materialize, scratch_scope
from shopwright.sources.snapshots import Snapshot, open_target
from shopwright.sources.tables import read_table

DAILY_REVENUE = KeyedTable(
    "daily_revenue",
    key=("order_date", "status"),
    ddl="order_date date, status string, order_count bigint, total_revenue decimal(38,2), "
    "new_orders bigint",
)

_MEASURES = ("order_count", "total_revenue", "new_orders")
_COUNTED_ORDERS_TABLE = "counted_orders"
_FILE_TOTALS_TABLE = "order_file_totals"
_FILE_ID_EXPR = "concat_ws(' ', _metadata.file_path, unix_millis(_metadata.file_modification_time)) AS file"


def refresh_daily_revenue(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    received_from: datetime | None = None,
    received_before: datetime | None = None,
) -> DataFrame:
    """Merge a batch of order headers into `daily_revenue` and return that table.

    The table counts each stored order once, in its current state, plus each incoming order that
    is not yet stored. The batch is the whole feed, or the rows received in the given time range.
    A late-arriving order updates the day it was sent on; unchanged days are not rewritten.

    Incoming orders are recorded in `counted_orders` to prevent double counting after a replay or
    restart. Per-file totals of stored orders are cached in `order_file_totals`, so only new files
    need to be aggregated.
    """
    tables = open_target(spark, source, target)
    batch = read_table(spark, feeds or source, ORDER_FEED)
    if received_from:
        batch = batch.where(col("received_at") >= received_from)
    if received_before:
        batch = batch.where(col("received_at") < received_before)
    with scratch_scope(spark):
        tables = _upsert_daily_revenue(tables, batch)
    return cast_decimals_to_double(DAILY_REVENUE.read(tables).where("order_count > 0"))


def _upsert_daily_revenue(tables: Snapshot, batch: DataFrame) -> Snapshot:
    counted = tables.read_or_empty(_COUNTED_ORDERS_TABLE, ORDERS.ddl)
    valid = with_defaults(batch, ORDER_FEED).where(~is_invalid(ORDERS))
    earliest = conform_to_schema(
        first_per_group(valid, ["order_id"], ["received_at", "request_id"]), ORDERS
    )
    counted_ids = prefilter_by_keys(counted.select("order_id"), batch, "order_id")
    new_orders = materialize(earliest.join(counted_ids, "order_id", "left_anti"))
    feed_orders = counted.unionByName(new_orders)
    stored_ids = prefilter_by_keys(
        tables.read(ORDERS).select("order_id"), feed_orders, "order_id"
    )
    feed_only_orders = _with_measures(
        feed_orders.join(stored_ids, "order_id", "left_anti"), new=True
    )

    cached_totals, new_file_totals = _get_totals_by_file(tables)
    previous_totals = DAILY_REVENUE.read(tables)
    # Reset a (date, status) group to zero when all of its orders have moved to another group.
    zero_totals = previous_totals.withColumns(dict.fromkeys(_MEASURES, lit(0)))
    current_totals = _aggregate_totals(
        union_all([cached_totals, new_file_totals, feed_only_orders, zero_totals])
    )
    logs = {_COUNTED_ORDERS_TABLE: new_orders, _FILE_TOTALS_TABLE: new_file_totals}
    return DAILY_REVENUE.upsert(
        tables, current_totals.subtract(previous_totals), append=logs
    )


def _get_totals_by_file(tables: Snapshot) -> tuple[DataFrame, DataFrame]:
    """Return per-file totals of stored orders as (cached totals, totals for new files)."""
    spark, orders = tables.spark, tables.read(ORDERS)
    cached_totals = tables.read_or_empty(
        _FILE_TOTALS_TABLE, f"file string, {DAILY_REVENUE.ddl}"
    )
    if tables.has(_FILE_TOTALS_TABLE):
        files = spark.read.format("binaryFile").load(tables.paths(ORDERS.name))
        files = files.select("path", expr(_FILE_ID_EXPR))
        cached_totals = cached_totals.join(files, "file", "left_semi")
        # This collects only file names, from a listing Spark holds in memory for any file scan.
        new_files = files.join(
            cached_totals.select("file").distinct(), "file", "left_anti"
        ).collect()
        paths = [escape_glob(row.path) for row in new_files]
        orders = (
            spark.read.schema(ORDERS.ddl).parquet(*paths) if paths else orders.limit(0)
        )
    order_measures = _with_measures(orders.selectExpr("*", _FILE_ID_EXPR), new=False)
    return cached_totals, materialize(_aggregate_totals(order_measures, "file"))


def _with_measures(orders: DataFrame, new: bool) -> DataFrame:
    values = lit(1), col("total_amount"), lit(int(new))
    return orders.withColumns(dict(zip(_MEASURES, values)))


def _aggregate_totals(totals: DataFrame, *extra_group_columns: str) -> DataFrame:
    return totals.groupBy(*extra_group_columns, *DAILY_REVENUE.key).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"),
        F.sum("new_orders").alias("new_orders"),
    )
