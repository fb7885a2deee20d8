"""Initial load and bulk append jobs for the shop tables."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from shopwright.functions.dates import utc_date
from shopwright.functions.money import cast_decimals_to_double
from shopwright.operators.constraints import list_violations, with_violations
from shopwright.operators.intake import conform_to_schema, deduplicate_requests
from shopwright.operators.joins import union_all
from shopwright.operators.sizing import materialize_if_large
from shopwright.schema import Table
from shopwright.session import run_concurrently
from shopwright.shop import ORDER_FEED, ORDERS, SHOP_TABLES, get_feed
from shopwright.sources.scratch import materialize, scratch_path
from shopwright.sources.snapshots import Snapshot, open_snapshot, open_target
from shopwright.sources.tables import Source, read_shop, read_table, register_shop_views


def load_shop_tables(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Create the four typed tables from a source, validate them and register them as SQL views.

    Every row is loaded; constraint violations are also recorded in `load_violations`. The source
    is read once, and constraints are checked on the staged rows before the commit. The load
    overwrites the tables, so it is idempotent. Returns one summary row per table.
    """
    source_tables = read_shop(spark, source)
    shop = {
        table.name: conform_to_schema(source_tables[table.name], table)
        for table in SHOP_TABLES
    }
    staged = open_snapshot(spark, target or scratch_path(spark, "shop")).staged(
        overwrite=shop
    )
    checks = [partial(_find_stored_violations, staged, table) for table in SHOP_TABLES]
    committed = staged.commit(
        overwrite={"load_violations": union_all(run_concurrently(spark, checks))}
    )
    register_shop_views(spark, committed.folder)
    return _summarize_load(committed)


def bulk_append(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    feeds: str | None = None,
    table: str = ORDERS.name,
) -> DataFrame:
    """Append all valid incoming rows to one table in a single write and return the table.

    Request order is ignored, so rows that conflict with each other are all rejected. Rejection
    reasons are recorded in `append_violations`. No other table changes: this is a historical
    backfill and does not decrement stock.
    """
    feed = get_feed(table)
    tables = open_target(spark, source, target)
    shop = {shop_table.name: tables.read(shop_table) for shop_table in SHOP_TABLES}
    incoming = read_table(spark, feeds or source, feed)
    requests = materialize_if_large(deduplicate_requests(incoming, feed))
    validated = materialize(with_violations(requests, feed.table, shop, shop[table]))
    committed = tables.commit(
        append={
            table: conform_to_schema(validated.where("sound"), feed.table),
            "append_violations": list_violations(validated, feed.table, table),
        }
    )
    return cast_decimals_to_double(committed.read(feed.table))


def compact_table(spark: SparkSession, source: str, *, table: str) -> DataFrame:
    """Compact a table's small files and commit the result as the source's next version."""
    tables = open_snapshot(spark, source)
    return tables.commit(overwrite={table: tables.read(table).hint("rebalance")}).read(
        table
    )


def typed_requests(
    spark: SparkSession, source: Source, *, table: str = ORDERS.name
) -> DataFrame:
    """Return a feed's deduplicated rows, conformed to its table's columns, types and defaults."""
    feed = get_feed(table)
    requests = deduplicate_requests(read_table(spark, source, feed), feed)
    return cast_decimals_to_double(conform_to_schema(requests, feed.table))


def dated_orders(
    spark: SparkSession, source: Source, *, as_of: date | None = None
) -> DataFrame:
    """Return each incoming order's date: `as_of` if given, otherwise the UTC date of `sent_at`."""
    order_date = lit(as_of) if as_of else utc_date(col("sent_at"))
    headers = read_table(spark, source, ORDER_FEED)
    return headers.select(
        "request_id", "order_id", order_date.alias("order_date")
    ).distinct()


def _find_stored_violations(shop: Snapshot, table: Table) -> DataFrame:
    parents = table.parents.values()
    parent_keys = {
        parent.name: shop.read(parent).select(parent.key).distinct()
        for parent in parents
    }
    return list_violations(
        with_violations(shop.read(table), table, parent_keys), table, table.name
    )


def _summarize_load(snapshot: Snapshot) -> DataFrame:
    table_stats = union_all(
        snapshot.read(table).agg(
            lit(table.name).alias("table_name"),
            count("*").alias("row_count"),
            lit(len(table.fields)).alias("column_count"),
            F.min(table.key).alias("min_key"),
            F.max(table.key).alias("max_key"),
        )
        for table in SHOP_TABLES
    )
    violation_counts = (
        snapshot.read("load_violations")
        .groupBy("table_name")
        .agg(
            expr("count_if(rule = 'check') AS invalid_rows"),
            expr("count_if(rule = 'foreign_key') AS orphan_rows"),
        )
    )
    return table_stats.join(violation_counts, "table_name", "left").fillna(
        0, ["invalid_rows", "orphan_rows"]
    )
