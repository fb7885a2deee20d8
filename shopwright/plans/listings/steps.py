"""Cleaning steps shared by the batch and streaming jobs.

Order matters: fill missing values, deduplicate, then parse prices. Rows that become equal after
filling are deduplicated, while rows with the same price in different formats are both kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, isnan, isnotnull

from shopwright.errors import UnreadablePriceError
from shopwright.functions.money import strip_price_formatting, parse_price
from shopwright.functions.rows import first_matching_label
from shopwright.operators.tidying import fill_missing

# Defaults for missing values, by column.
NUMERIC_FILL_VALUES = {"discount": 0.0}
TEXT_FILL_VALUES = {
    "what_customers_said": "No Review",
    "seller_name": "Unknown Seller",
    "videos": "No video",
    "seller_information": "Not available",
    "variations": "No variations",
}
FILL_VALUES = NUMERIC_FILL_VALUES | TEXT_FILL_VALUES

# A listing is high-rated if its rating is strictly above this threshold.
HIGH_RATING_THRESHOLD = 4.0

_MAX_ERROR_EXAMPLES = 5


def rated_above(threshold: float) -> Column:
    """Return a filter for non-NaN ratings above `threshold` that allows predicate pushdown."""
    return (col("rating") > threshold) & ~isnan("rating")


def fill_listing_defaults(listings: DataFrame) -> DataFrame:
    return fill_missing(listings, FILL_VALUES)


def with_amounts(listings: DataFrame) -> DataFrame:
    """Parse `final_price` and add `total_amount`, using `ratings_count` as the quantity."""
    parsed = listings.withColumn("final_price", parse_price(col("final_price")))
    return parsed.withColumn("total_amount", col("final_price") * col("ratings_count"))


def parse_distinct_prices(listings: DataFrame) -> DataFrame:
    """Parse each distinct price string once and label it `parsed`, `empty` or `unreadable`."""
    price_text = col("price_text")
    by_price_text = listings.where("final_price IS NOT NULL").groupBy(
        col("final_price").alias("price_text")
    )
    outcome = first_matching_label(
        [
            ("parsed", isnotnull("price")),
            ("empty", strip_price_formatting(price_text) == ""),
        ],
        "unreadable",
    )
    return (
        by_price_text.agg(count("*").alias("row_count"))
        .withColumn("price", parse_price(price_text))
        .withColumn("outcome", outcome)
    )


def require_parseable_prices(parse_results: DataFrame) -> None:
    """Raise `UnreadablePriceError` if any price is unparseable, listing the most frequent ones."""
    unparseable = parse_results.where("outcome = 'unreadable'").orderBy(
        desc("row_count"), "price_text"
    )
    examples = unparseable.take(_MAX_ERROR_EXAMPLES)
    if examples:
        summary = ", ".join(
            f"{row.price_text!r} ({row.row_count} rows)" for row in examples
        )
        raise UnreadablePriceError(f"Some prices are no number, such as {summary}.")
