"""Maintenance jobs that cancel stale orders and build a consistent copy of the shop for reports."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, when

from shopwright.errors import DataQualityError, ShopwrightError
from shopwright.functions.counts import MAX_BIGINT, exact_sum
from shopwright.functions.rows import first_matching_label
from shopwright.operators.joins import flag_unknown_keys, lookup_join, union_all
from shopwright.plans.changes.stock import with_demand
from shopwright.plans.quality.checks import LABEL_COLUMNS, spelling_variants
from shopwright.schema import Table
from shopwright.shop import CANCELLED, ORDER_ITEMS, ORDERS, PENDING, PRODUCTS
from shopwright.sources.files import StoragePath
from shopwright.sources.scratch import materialize, scratch_path, scratch_scope
from shopwright.sources.snapshots import open_snapshot, open_target
from shopwright.sources.tables import read_shop


def cancel_stale_orders(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    before: date = date(2025, 3, 1),
) -> DataFrame:
    """Atomically cancel pending orders dated earlier than `before` and restock their units.

    Returns each cancelled order with its restocked units, and each restocked product. If no orders
    are stale, or a stock quantity would overflow, nothing is committed and the result is empty.
    """
    shop = open_target(spark, source, target)
    orders = shop.read(ORDERS)
    products = shop.read(PRODUCTS)
    is_stale = (col("status") == PENDING) & (col("order_date") < before)
    stale_ids = materialize(orders.where(is_stale).select("order_id"))
    lines = shop.read(ORDER_ITEMS).select(
        "item_id", "order_id", "product_id", "quantity"
    )
    restock_lines = lookup_join(
        lines.where("quantity > 0"), stale_ids, "order_id", "left_semi"
    )
    product_ids = products.select("product_id")
    restock_lines = materialize(
        lookup_join(restock_lines, product_ids, "product_id", "left_semi", origin=lines)
    )

    updated_products = with_demand(products, restock_lines).withColumn(
        "stock_qty", expr("stock_qty + demand")
    )
    units_by_order = restock_lines.groupBy("order_id").agg(
        exact_sum("quantity").alias("units")
    )
    cancelled = stale_ids.join(units_by_order, "order_id", "left").selectExpr(
        f"'{ORDERS.name}' AS table_name",
        "order_id AS row_key",
        f"bigint(least(coalesce(units, 0), {MAX_BIGINT})) AS units",
        f"'{CANCELLED}' AS status",
    )
    restocked = updated_products.where("demand > 0").selectExpr(
        f"'{PRODUCTS.name}' AS table_name",
        "product_id AS row_key",
        "bigint(demand) AS units",
        "bigint(stock_qty)",
    )
    report = union_all([cancelled, restocked])
    if (
        stale_ids.isEmpty()
        or not updated_products.where(col("stock_qty") > MAX_BIGINT).isEmpty()
    ):
        return report.limit(0)

    updated_orders = orders.withColumn(
        "status", when(is_stale, CANCELLED).otherwise(col("status"))
    )
    catalogue = updated_products.withColumn(
        "stock_qty", col("stock_qty").cast("bigint")
    ).drop("demand")
    shop.commit(overwrite={ORDERS.name: updated_orders, PRODUCTS.name: catalogue})
    return report


def repair_shop_tables(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Copy the shop with label spellings normalized and orphan rows removed; return the log.

    Orders with unknown customers are removed first, then lines with missing orders or products.
    The full rows are saved in `removed_shop_orders` and `removed_shop_order_items` with their
    `broken_reference`. `repair_log` lists these rows and each normalized value. The source is not
    modified.
    """
    snapshot = open_snapshot(spark, target or scratch_path(spark, "shop"))
    if snapshot.folder == StoragePath(spark, source).uri:
        raise ShopwrightError("The repaired copy needs another folder than its source.")
    shop = read_shop(spark, source)
    removed = {}
    repair_logs = []
    with scratch_scope(spark):
        variants = materialize(spelling_variants(spark, shop))
        for table, columns in LABEL_COLUMNS:
            for column in columns:
                shop[table.name], changes = _normalize_spellings(
                    shop[table.name], table, column, variants
                )
                repair_logs.append(changes)
        for table in (ORDERS, ORDER_ITEMS):
            flagged = _with_foreign_key_violation(shop, table)
            shop[table.name] = flagged.where("broken_reference IS NULL").select(
                table.columns
            )
            orphans = materialize(flagged.where("broken_reference IS NOT NULL"))
            removed[f"removed_{table.name}"] = orphans
            repair_logs.append(_build_removal_log(orphans, table))
        snapshot = snapshot.commit(
            overwrite={**shop, **removed, "repair_log": union_all(repair_logs)}
        )

        repaired_shop = read_shop(spark, snapshot.folder)
        for table in (ORDERS, ORDER_ITEMS):
            if (
                _with_foreign_key_violation(repaired_shop, table)
                .where("broken_reference IS NOT NULL")
                .head()
            ):
                raise DataQualityError(
                    f"{table.name} in {snapshot.folder} still has orphans."
                )
    return snapshot.read("repair_log")


def _normalize_spellings(
    df: DataFrame, table: Table, column: str, variants: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Map one column to its canonical spellings and return the updated rows and a change log."""
    spelling_lookup = variants.where(col("column_name") == column)
    spelling_lookup = spelling_lookup.select(
        col("spelling").alias(column), "usual_spelling"
    )
    joined = lookup_join(df, spelling_lookup, column, spread_by=table.key)
    changes = joined.where("usual_spelling IS NOT NULL").selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS row_key",
        f"'{column}' AS column_name",
        "'respelled' AS action",
        f"{column} AS old_value",
        "usual_spelling AS new_value",
    )
    normalized = joined.withColumn(column, coalesce("usual_spelling", column))
    return normalized.select(table.columns), changes


def _with_foreign_key_violation(shop: dict[str, DataFrame], table: Table) -> DataFrame:
    """Add `broken_reference`: the name of each row's first unmatched foreign key, or null."""
    flagged = df = shop[table.name]
    for column, parent in table.parents.items():
        flagged = flag_unknown_keys(
            flagged, shop[parent.name], column, f"{column}_unknown", df
        )
    first_violation = first_matching_label(
        (column, col(f"{column}_unknown")) for column in table.parents
    )
    return flagged.select(*table.columns, first_violation.alias("broken_reference"))


def _build_removal_log(orphans: DataFrame, table: Table) -> DataFrame:
    foreign_key_entries = ", ".join(f"'{column}', {column}" for column in table.parents)
    return orphans.selectExpr(
        f"'{table.name}' AS table_name",
        f"{table.key} AS row_key",
        "broken_reference AS column_name",
        "'removed' AS action",
        f"string(map({foreign_key_entries})[broken_reference]) AS old_value",
    )
