"""Product analytics: prices, sales and stock."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_sub,
    dense_rank,
    desc,
    explode,
    expr,
    grouping,
    isnull,
    lag,
    lead,
    lit,
    try_divide,
    when,
)

from shopwright.functions.money import (
    cast_decimals_to_double,
    discount_amount,
    net_amount,
)
from shopwright.functions.rows import first_matching_label, matching_names
from shopwright.operators.joins import lookup_join
from shopwright.operators.labels import code_labels
from shopwright.operators.ranking import top_per_group
from shopwright.operators.running import (
    count_before,
    sum_before,
    with_running_aggregates,
)
from shopwright.operators.sizing import find_hot_keys, estimate_num_partitions
from shopwright.plans.analytics.sold import join_active_orders, get_sold_lines
from shopwright.shop import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES
from shopwright.sources.scratch import materialize
from shopwright.sources.tables import Source, read_table, read_tables

# Percent thresholds: a product gets the first class that higher-ranked sales have not reached.
ABC_SHARES = {"A": 80, "B": 95}


def category_price_extremes(spark: SparkSession, source: Source) -> DataFrame:
    """Return the highest- and lowest-priced products in each category, including ties."""
    products = read_table(spark, source, PRODUCTS)
    price = col("unit_price")
    price_bounds = products.groupBy("category").agg(
        F.max(price).alias("highest"), F.min(price).alias("lowest")
    )
    extremes = matching_names(
        {name: price == col(name) for name in ("highest", "lowest")}
    )
    return lookup_join(
        products, price_bounds, "category", "inner", spread_by="product_id"
    ).select(
        "category",
        explode(extremes).alias("extreme"),
        "product_id",
        "product_name",
        price.cast("double"),
    )


def price_leakage(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the revenue lost to below-catalogue prices and discounts for each sold product."""
    lines, orders, products = read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    unit_price = col("unit_price")
    list_price = col("catalogue_price")
    sold_lines = get_sold_lines(
        lines, orders, products, of_product=(unit_price.alias("catalogue_price"),)
    )
    leakage = sold_lines.groupBy("product_id", list_price).agg(
        F.count("*").alias("line_count"),
        count_if(unit_price < list_price).alias("lines_below"),
        count_if(unit_price > list_price).alias("lines_above"),
        F.sum(col("quantity") * (list_price - unit_price)).alias("price_gap"),
        F.sum(discount_amount()).alias("discount_amount"),
    )
    return cast_decimals_to_double(leakage)


def category_brand_sales(spark: SparkSession, source: Source) -> DataFrame:
    """Roll up orders, units and net sales by category and brand, by category, and overall.

    Distinct orders are counted by flagging each order's first line in a group. These counts are
    additive, so no task has to track the order IDs it has seen. To reduce shuffle size, label
    decoding, amount calculation and counting all run in the task that joins lines to orders.
    """
    lines, orders, products = read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    product_codes = code_labels(
        products.select("product_id", "category", "brand"), "product_id"
    )
    label_columns = tuple(product_codes.table.drop("product_id").columns)
    # Besides its lines, a task holds each order ID twice for deduplication and once for the join.
    num_partitions = estimate_num_partitions(spark, lines.count() + 3 * orders.count())
    keys = ["order_id", "category", "brand"]
    sum_aggs = [F.sum(name).alias(name) for name in ("units", "net_amount")]
    keys_by_flag = {"in_total": keys[:1], "in_category": keys[:2], "in_brand": keys}

    def compute_line_sales(order_lines: DataFrame) -> DataFrame:
        sold_lines = get_sold_lines(
            order_lines,
            orders,
            product_codes.table,
            of_product=label_columns,
            order_tasks=num_partitions,
        )
        measures = [col("quantity").alias("units"), net_amount().alias("net_amount")]
        return product_codes.decode(sold_lines).select(*keys, *measures)

    def flag_first_lines(df: DataFrame) -> DataFrame:
        flags = {
            name: _is_first_line_of(group_keys)
            for name, group_keys in keys_by_flag.items()
        }
        return df.repartition(num_partitions, "order_id").withColumns(flags)

    hot_keys = find_hot_keys(lines, "order_id")
    sales = flag_first_lines(compute_line_sales(lines.where(~hot_keys.holds_row())))
    if hot_keys:
        # Pre-aggregate each order too large for one task to one row per category and brand.
        preaggregated = (
            compute_line_sales(lines.where(hot_keys.holds_row()))
            .groupBy(*keys)
            .agg(*sum_aggs)
        )
        sales = sales.union(flag_first_lines(preaggregated))

    level = first_matching_label(
        [("total", grouping("category") == 1), ("category", grouping("brand") == 1)],
        "brand",
    )
    totals = (
        sales.groupBy("category", "brand")
        .agg(*sum_aggs, *(count_if(name).alias(name) for name in keys_by_flag))
        .rollup("category", "brand")
        .agg(
            level.alias("level"),
            *sum_aggs,
            *(F.sum(name).alias(name) for name in keys_by_flag),
        )
    )
    order_count = expr(
        "CASE level WHEN 'total' THEN in_total WHEN 'category' THEN in_category ELSE in_brand END"
    ).alias("order_count")
    return cast_decimals_to_double(
        totals.select("level", "category", "brand", order_count, "units", "net_amount")
    )


def _is_first_line_of(group_keys: list[str]) -> Column:
    window = Window.partitionBy("order_id").orderBy("category", "brand")
    return ~reduce(
        and_, (col(name).eqNullSafe(lag(name).over(window)) for name in group_keys)
    )


def top_products_by_state(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Return the top `count` products by units sold in each state and category.

    Sold lines are repartitioned by product once. Each task then aggregates its lines, joins them
    to the catalogue and emits only its local top products.
    """
    customers, products, orders, lines = read_tables(spark, source, *SHOP_TABLES)
    state_codes = code_labels(customers.select("customer_id", "state"), "customer_id")
    (state_column,) = state_codes.table.drop("customer_id").columns
    orders_with_state = lookup_join(
        orders, state_codes.table, "customer_id", "inner", spread_by="order_id"
    )
    sold_lines = join_active_orders(
        lines, orders_with_state, "customer_id", state_column
    )
    product_dim = products.select("product_id", "product_name", "category")
    keys = ["product_id", state_column]

    hot_keys = find_hot_keys(lines, "product_id")
    # A task sorts its lines, then their totals, which are about twice as wide with a product name.
    num_partitions = estimate_num_partitions(
        spark, 3 * lines.count() + products.count()
    )
    by_product = sold_lines.where(~hot_keys.holds_row()).repartition(
        num_partitions, "product_id"
    )
    sales = _aggregate_units_and_buyers(by_product, keys).join(
        product_dim, "product_id"
    )
    if hot_keys:
        # Skewed products have too many lines for one task, so aggregate them across tasks.
        aggs = [
            F.sum("quantity").alias("units"),
            count_distinct("customer_id").alias("buyers"),
        ]
        hot_key_sales = sold_lines.where(hot_keys.holds_row()).groupBy(*keys).agg(*aggs)
        sales = sales.union(hot_key_sales.join(product_dim, "product_id"))

    top_products = top_per_group(
        sales, [state_column, "category"], [desc("units"), "product_id"], count
    )
    return state_codes.decode(top_products).select(
        "state", "category", "position", "product_id", "product_name", "units", "buyers"
    )


def _aggregate_units_and_buyers(sold_lines: DataFrame, keys: list[str]) -> DataFrame:
    """Compute total `units` and distinct `buyers` per group. `customer_id` must not be null.

    The dense rank of a group's last customer equals its distinct buyer count. This needs a single
    sort, whereas a distinct count would keep four hash tables in the same task.
    """
    customer_window = Window.partitionBy(*keys).orderBy("customer_id")
    running_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = sold_lines.select(
        *keys,
        F.sum("quantity").over(running_window).alias("units"),
        dense_rank().over(customer_window).cast("bigint").alias("buyers"),
        lead("customer_id").over(customer_window).alias("next_buyer"),
    )
    return running_totals.where(isnull("next_buyer")).drop("next_buyer")


def product_abc_classes(spark: SparkSession, source: Source) -> DataFrame:
    """Rank products by net sales and assign ABC classes by cumulative share of sales."""
    lines, orders, products = read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    by_product = join_active_orders(lines, orders).groupBy("product_id")
    sales = by_product.agg(F.sum(net_amount()).alias("net"))
    product_sales = materialize(
        products.join(sales, "product_id", "left").selectExpr(
            "product_id", "coalesce(net, 0) AS net_amount"
        )
    )
    amount = col("net_amount")
    preceding_amount = col("amount_before")
    total = col("total")
    ranked = with_running_aggregates(
        product_sales,
        None,
        [amount.desc(), "product_id"],
        {"products_before": count_before(), "amount_before": sum_before(amount)},
    ).withColumn("total", product_sales.agg(F.sum(amount)).scalar())

    class_rules = [
        (name, preceding_amount * 100 < total * share)
        for name, share in ABC_SHARES.items()
    ]
    return ranked.select(
        "product_id",
        amount.cast("double"),
        (col("products_before") + 1).alias("position"),
        try_divide((preceding_amount + amount).cast("double"), total).alias(
            "running_share"
        ),
        first_matching_label(class_rules, "C").alias("abc_class"),
    )


def stock_cover(
    spark: SparkSession, source: Source, *, days: int = 90, low_below: int = 30
) -> DataFrame:
    """Compute each product's days of stock cover from its sales rate over the last `days` days."""
    lines, orders, products = read_tables(spark, source, ORDER_ITEMS, ORDERS, PRODUCTS)
    max_order_date = orders.agg(F.max("order_date")).first()[0]
    recent_orders = orders.where(
        col("order_date") > date_sub(lit(max_order_date), days)
    )
    by_product = join_active_orders(lines, recent_orders).groupBy("product_id")
    stock = col("stock_qty")
    units_sold = col("units_sold")
    days_of_cover = try_divide(stock.cast("double") * days, units_sold)
    stock_flag = first_matching_label(
        [
            ("sold_out", stock == 0),
            ("idle", units_sold == 0),
            ("low", days_of_cover < low_below),
        ],
        "ok",
    )
    return (
        products.select("product_id", stock)
        .join(
            by_product.agg(F.sum("quantity").alias("units_sold")), "product_id", "left"
        )
        .fillna({"units_sold": 0})
        .withColumns({"days_of_cover": days_of_cover, "stock_flag": stock_flag})
    )


def best_sellers(
    spark: SparkSession, source: Source, *, share: float = 0.005
) -> DataFrame:
    """Return the products that appear on at least the given `share` of all order lines.

    A fixed-size frequent-items sketch finds candidates in one pass, and a second pass counts only
    those candidates. The lines are never shuffled, regardless of product cardinality.
    """
    lines = read_table(spark, source, ORDER_ITEMS).select("product_id")
    candidates = lines.freqItems(["product_id"], share / 2).first()[0]
    product_id = col("product_id")
    counts = lines.groupBy(
        when(product_id.isin(candidates), product_id).alias("product_id")
    ).agg(F.count("*").alias("approx_lines"))
    return counts.withColumn("total_lines", expr("sum(approx_lines) OVER ()")).where(
        product_id.isNotNull() & (col("approx_lines") / col("total_lines") >= share)
    )
