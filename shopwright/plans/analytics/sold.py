"""Sold lines: order lines that reference an existing product and a non-cancelled order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from shopwright.operators.joins import lookup_join
from shopwright.operators.sizing import fits_broadcast
from shopwright.shop import CANCELLED


def filter_active_orders(orders: DataFrame) -> DataFrame:
    """Keep the orders that are not cancelled."""
    return orders.where(col("status") != CANCELLED)


def join_active_orders(
    lines: DataFrame,
    orders: DataFrame,
    *columns: str | Column,
    origin: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return the lines of non-cancelled orders, with the given order `columns` added.

    `origin` and `tasks` are passed to `lookup_join`. Each task holds one partition of the orders.
    """
    headers = filter_active_orders(orders).select("order_id", *columns)
    join_type = "inner" if columns else "left_semi"
    if tasks and not columns and not fits_broadcast(headers):
        # Spark would push a semi join down the plan; an inner join stays in these partitions.
        headers = headers.repartition(tasks, "order_id").distinct().hint("shuffle_hash")
        join_type = "inner"
    return lookup_join(
        lines,
        headers,
        "order_id",
        join_type,
        spread_by="item_id",
        origin=origin,
        tasks=tasks,
    )


def get_sold_lines(
    lines: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    *,
    of_order: tuple[str | Column, ...] = (),
    of_product: tuple[str | Column, ...] = (),
    order_tasks: int | None = None,
) -> DataFrame:
    """Return the sold lines with the requested order and product columns.

    Set `order_tasks` to the partition count if the result will next be repartitioned by order.
    Orders are then joined last, using that partitioning, which saves a shuffle of the lines.
    """

    def join_products(df: DataFrame) -> DataFrame:
        product_dim = products.select("product_id", *of_product)
        join_type = "inner" if of_product else "left_semi"
        return lookup_join(
            df, product_dim, "product_id", join_type, spread_by="item_id", origin=lines
        )

    if not order_tasks:
        return join_products(join_active_orders(lines, orders, *of_order))
    return join_active_orders(
        join_products(lines), orders, *of_order, origin=lines, tasks=order_tasks
    )
