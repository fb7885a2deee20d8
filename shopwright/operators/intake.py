"""Conform incoming records to their target table's schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shopwright.functions.dates import utc_date
from shopwright.schema import Dataset, Feed


def conform_to_schema(df: DataFrame, table: Dataset) -> DataFrame:
    """Select, order and cast columns to match the table, using defaults for missing columns."""
    return df.select(
        *(
            (col(field.name) if field.name in df.columns else lit(field.default))
            .cast(field.type)
            .alias(field.name)
            for field in table.fields
        )
    )


def with_defaults(requests: DataFrame, feed: Feed) -> DataFrame:
    """Default omitted fields and derive the date from `sent_at`. Explicit nulls are preserved."""
    column_exprs = {
        field.name: when(
            col(feed.omitted[field.name]), lit(field.default).cast(field.type)
        ).otherwise(col(field.name))
        for field in feed.table.fields
        if field.name in feed.omitted
    }
    if feed.dated:
        column_exprs[feed.dated] = utc_date(col("sent_at"))
    return requests.withColumns(column_exprs)


def deduplicate_requests(requests: DataFrame, feed: Feed) -> DataFrame:
    """Drop duplicate deliveries of the same request and apply defaults."""
    return with_defaults(requests.distinct(), feed)
