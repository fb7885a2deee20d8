"""Views of the raw listings after individual cleaning steps, for inspecting each step's effect."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopwright.functions.money import PRICE_FORMAT_CHARS
from shopwright.functions.text import remove_characters, strip_white_space
from shopwright.operators.tidying import (
    deduplicate_with_counts,
    distinct_then_select,
    fill_missing,
    nan_to_null,
)
from shopwright.plans.listings.steps import (
    HIGH_RATING_THRESHOLD,
    NUMERIC_FILL_VALUES,
    TEXT_FILL_VALUES,
    fill_listing_defaults,
    rated_above,
    with_amounts,
)
from shopwright.shop import LISTINGS
from shopwright.sources.csv_export import save_csv
from shopwright.sources.scratch import scratch_path
from shopwright.sources.tables import Source, read_table


def listings_as_text(spark: SparkSession, source: Source) -> DataFrame:
    """Cast every column to string. Missing values stay null rather than becoming 'NaN'."""
    listings = nan_to_null(read_table(spark, source, LISTINGS))
    return listings.select(*(col(name).cast("string") for name in listings.columns))


def listings_with_numbers_filled(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing discounts with 0."""
    return fill_missing(read_table(spark, source, LISTINGS), NUMERIC_FILL_VALUES)


def listings_with_text_filled(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing reviews, seller details, videos and variations with placeholders."""
    return fill_missing(read_table(spark, source, LISTINGS), TEXT_FILL_VALUES)


def listings_with_text_stripped(spark: SparkSession, source: Source) -> DataFrame:
    """Trim leading and trailing whitespace from every string column."""
    listings = nan_to_null(read_table(spark, source, LISTINGS))
    string_columns = [name for name, dtype in listings.dtypes if dtype == "string"]
    return listings.withColumns(
        {name: strip_white_space(col(name)) for name in string_columns}
    )


def prices_without_marks(spark: SparkSession, source: Source) -> DataFrame:
    """Return each raw price alongside a copy with rupee signs, commas and quotes removed."""
    stripped_price = remove_characters(col("final_price"), PRICE_FORMAT_CHARS).alias(
        "unmarked_price"
    )
    return read_table(spark, source, LISTINGS).select(
        "listing_id", "final_price", stripped_price
    )


def listing_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return each listing's parsed price, ratings count and their product, `total_amount`."""
    listings = read_table(spark, source, LISTINGS)
    return with_amounts(listings.select("listing_id", "final_price", "ratings_count"))


def distinct_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Deduplicate the raw listings, recording each row's occurrence count in `copies`."""
    return deduplicate_with_counts(nan_to_null(read_table(spark, source, LISTINGS)))


def well_rated_listings(
    spark: SparkSession, source: Source, *, above: float = HIGH_RATING_THRESHOLD
) -> DataFrame:
    """Return the filled, deduplicated listings that are rated above a threshold."""
    return fill_listing_defaults(
        read_table(spark, source, LISTINGS).where(rated_above(above))
    ).distinct()


def slim_listings(spark: SparkSession, source: Source) -> DataFrame:
    """Select the title, rating and raw price of each filled, deduplicated listing."""
    filled = fill_listing_defaults(read_table(spark, source, LISTINGS))
    return distinct_then_select(filled, ["title", "rating", "final_price"])


def export_listings(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Write all listings to the CSV directory `exported_listings` and return the exported rows."""
    listings = nan_to_null(read_table(spark, source, LISTINGS))
    return save_csv(
        listings, target or scratch_path(spark, "export"), "exported_listings"
    )
