"""Streaming aggregations of order requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    count_if,
    expr,
    lit,
    when,
    window,
)

from shopwright.functions.money import cast_decimals_to_double, gross_amount
from shopwright.functions.rows import first_matching_label
from shopwright.shop import ORDER_ITEM_FEED, ORDER_FEED
from shopwright.sources.keyed import KeyedTable
from shopwright.streaming.runner import (
    commit_each_batch,
    union_and_deduplicate,
    read_stream,
)

HOURLY_REQUESTS = KeyedTable(
    "hourly_requests",
    key=("hour_start",),
    ddl="hour_start timestamp, request_count bigint, late_count bigint, requested_amount double",
)

REQUEST_MATCHES = KeyedTable(
    "request_matches",
    key=("request_id",),
    ddl="request_id bigint, order_id bigint, total_amount double, line_count bigint, "
    "gross_amount double, match_state string",
)


def track_hourly_requests(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Count deduplicated order requests and sum their amounts by the UTC hour of `sent_at`."""
    requests = read_stream(spark, source, ORDER_FEED).selectExpr(
        "request_id",
        "sent_at",
        "unix_micros(received_at) - unix_micros(sent_at) > 3600 * 1000000L AS late",
        "greatest(total_amount, 0) AS amount",
    )
    hourly_totals = (
        union_and_deduplicate(requests, key=["request_id"])
        .groupBy(window("sent_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            count("*").alias("request_count"),
            count_if("late").alias("late_count"),
            F.sum("amount").alias("requested_amount"),
        )
    )
    return _run_upsert_stream(HOURLY_REQUESTS, hourly_totals, source, target, every)


def match_headers_and_lines(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Match headers to lines by request ID and flag requests that are missing either.

    The two streams are unioned and aggregated. A stream-stream outer join would need a watermark
    and could not retract an unmatched row if its match arrived later.
    """
    lines = read_stream(spark, source, ORDER_ITEM_FEED).withColumn("is_line", lit(True))
    headers = read_stream(spark, source, ORDER_FEED).withColumn("is_line", lit(False))
    line_amount = when(
        expr("quantity > 0 AND unit_price > 0"), gross_amount()
    ).otherwise(0)
    requests = (
        union_and_deduplicate(lines, headers, key=["is_line", *ORDER_ITEM_FEED.columns])
        .groupBy("request_id")
        .agg(
            expr("max(order_id) FILTER (WHERE NOT is_line) AS order_id"),
            F.max("total_amount").alias("total_amount"),
            count_if("is_line").alias("line_count"),
            F.sum(line_amount).alias("gross_amount"),
            bool_and("is_line").alias("headerless"),
        )
    )
    match_state = first_matching_label(
        [("no_header", col("headerless")), ("no_lines", col("line_count") == 0)],
        "matched",
    )
    matches = requests.withColumn("match_state", match_state).drop("headerless")
    return _run_upsert_stream(REQUEST_MATCHES, matches, source, target, every)


def _run_upsert_stream(
    table: KeyedTable,
    totals: DataFrame,
    source: str,
    target: str | None,
    every: str | None,
) -> DataFrame:
    """Upsert each micro-batch's updated aggregates into a keyed table and return its current rows."""
    stream = cast_decimals_to_double(totals)
    tables = commit_each_batch(
        stream,
        table.upsert,
        source,
        target,
        name=table.name,
        every=every,
        outputs=[table.name],
        mode="update",
    )
    return table.read(tables)
