"""Data quality checks that list violations by rule type. Duplicate feed rows are counted once."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    first,
    isnotnull,
    lit,
    when,
)

from shopwright.functions.money import cast_decimals_to_double
from shopwright.functions.rows import any_true, matching_names
from shopwright.functions.text import normalize_text
from shopwright.operators.constraints import (
    count_conflicting_values,
    failed_check_conditions,
    missing_value_conditions,
)
from shopwright.operators.intake import deduplicate_requests
from shopwright.operators.joins import lookup_join, union_all
from shopwright.schema import Feed
from shopwright.shop import (
    CUSTOMER_FEED,
    CUSTOMERS,
    FEEDS,
    ORDER_ITEM_FEED,
    ORDER_FEED,
    PRODUCTS,
    SHOP_TABLES,
)
from shopwright.sources.tables import Source, read_shop, read_table, read_tables

# The free-text columns that reports group by.
LABEL_COLUMNS = ((CUSTOMERS, ["city", "state"]), (PRODUCTS, ["category", "brand"]))


def key_clashes(
    spark: SparkSession, source: Source, *, feeds: Source | None = None
) -> DataFrame:
    """Find the primary keys that would be null or duplicated if the feeds were appended."""
    shop = read_shop(spark, source)
    return union_all(
        count_conflicting_values(
            shop[feed.table.name], requests, feed.table.key
        ).select(
            lit(feed.table.name).alias("table_name"),
            col(feed.table.key).alias("key_value"),
            "stored_rows",
            "incoming_rows",
        )
        for feed, requests in _read_distinct_requests(spark, feeds or source)
    )


def email_clashes(
    spark: SparkSession, source: Source, *, feeds: Source | None = None
) -> DataFrame:
    """Find duplicate emails across stored and incoming customers."""
    stored = read_table(spark, source, CUSTOMERS)
    incoming = read_table(spark, feeds or source, CUSTOMER_FEED)
    return count_conflicting_values(stored, incoming.distinct(), "email").where(
        "email IS NOT NULL"
    )


def missing_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """List the required values missing from the feeds after defaults are applied."""
    return union_all(
        _explode_violations(requests, missing_value_conditions(feed.table)).select(
            *_identifier_columns(feed), "column_name"
        )
        for feed, requests in _read_distinct_requests(spark, source)
    )


def values_below_minimum(spark: SparkSession, source: Source) -> DataFrame:
    """List the incoming prices, quantities, stock levels and totals below their minimum."""
    violation_dfs = []
    for feed, requests in _read_distinct_requests(spark, source):
        conditions = failed_check_conditions(feed.table, "lower_bound")
        if conditions:
            values = (
                when(col("column_name") == name, col(name)) for name in conditions
            )
            bad_value = coalesce(*values).cast("double").alias("bad_value")
            violations = _explode_violations(requests, conditions)
            violation_dfs.append(
                violations.select(*_identifier_columns(feed), "column_name", bad_value)
            )
    return union_all(violation_dfs)


def unknown_statuses(spark: SparkSession, source: Source) -> DataFrame:
    """List the incoming orders whose status is not an allowed value."""
    invalid = _find_failing_requests(spark, source, ORDER_FEED, "allowed_values")
    return invalid.select("request_id", "order_id", "status")


def discounts_out_of_range(spark: SparkSession, source: Source) -> DataFrame:
    """List the incoming order items whose discount is outside 0 to 100 percent."""
    invalid = _find_failing_requests(spark, source, ORDER_ITEM_FEED, "range")
    return cast_decimals_to_double(
        invalid.select("request_id", "item_id", "discount_pct")
    )


def orphans(spark: SparkSession, source: Source) -> DataFrame:
    """Find the stored orders and lines whose customer, order or product does not exist."""
    shop = read_shop(spark, source)
    orphan_dfs = []
    for table in SHOP_TABLES:
        for column, parent in table.parents.items():
            children = shop[table.name].where(isnotnull(column))
            parent_keys = shop[parent.name].select(col(parent.key).alias(column))
            orphan_dfs.append(
                lookup_join(
                    children, parent_keys, column, "left_anti", spread_by=table.key
                ).select(
                    lit(table.name).alias("table_name"),
                    col(table.key).alias("row_key"),
                    lit(column).alias("column_name"),
                    col(column).alias("missing_key"),
                )
            )
    return union_all(orphan_dfs)


def defaulted_values(spark: SparkSession, source: Source) -> DataFrame:
    """Return the columns that have a default for each incoming row, with omitted values filled."""
    return cast_decimals_to_double(
        union_all(
            requests.select(*_identifier_columns(feed), *feed.omitted)
            for feed, requests in _read_distinct_requests(spark, source)
        )
    )


def spelling_variants(spark: SparkSession, source: Source) -> DataFrame:
    """Find stored labels that differ from a more frequent one only in case or surrounding spaces.

    Variants violate no constraint, but string comparison is exact, so each forms a separate group
    in reports. Ties for the most frequent spelling are broken by code point order.
    """
    shop = read_shop(spark, source)
    labels = union_all(
        shop[table.name].unpivot([], columns, "column_name", "spelling")
        for table, columns in LABEL_COLUMNS
    )
    counts = labels.groupBy("column_name", "spelling").agg(
        count("*").alias("row_count")
    )
    label_window = Window.partitionBy("column_name", normalize_text(col("spelling")))
    most_frequent = first("spelling").over(
        label_window.orderBy(desc("row_count"), "spelling")
    )
    return counts.withColumn("usual_spelling", most_frequent).where(
        "spelling != usual_spelling"
    )


def _read_distinct_requests(
    spark: SparkSession, source: Source
) -> Iterator[tuple[Feed, DataFrame]]:
    for feed, incoming in zip(FEEDS, read_tables(spark, source, *FEEDS)):
        yield feed, deduplicate_requests(incoming, feed)


def _identifier_columns(feed: Feed) -> list[Column | str]:
    key = col(feed.table.key)
    return [lit(feed.name).alias("table_name"), "request_id", key.alias("row_key")]


def _explode_violations(
    requests: DataFrame, conditions: Mapping[str, Column]
) -> DataFrame:
    """Explode to one row per failing `column_name`. Valid rows are dropped before any shuffle."""
    invalid = requests.where(any_true(conditions.values()))
    return invalid.withColumn("column_name", explode(matching_names(conditions)))


def _find_failing_requests(
    spark: SparkSession, source: Source, feed: Feed, kind: str
) -> DataFrame:
    requests = deduplicate_requests(read_table(spark, source, feed), feed)
    return requests.where(any_true(failed_check_conditions(feed.table, kind).values()))
