"""Data profiling, price and seller reports on the raw listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct, count_if, expr, isnull

from shopwright.functions.money import parse_price, price_tier
from shopwright.operators.profiling import (
    estimate_distinct_counts,
    count_missing_values,
    shape,
)
from shopwright.operators.ranking import top_with_ties
from shopwright.operators.tidying import (
    digest_except,
    distinct_then_select,
    nan_to_null,
)
from shopwright.plans.listings.steps import (
    HIGH_RATING_THRESHOLD,
    FILL_VALUES,
    fill_listing_defaults,
    parse_distinct_prices,
    rated_above,
    require_parseable_prices,
    with_amounts,
)
from shopwright.shop import LISTINGS
from shopwright.sources.scratch import materialize
from shopwright.sources.tables import Source, read_table


def listing_shape(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and columns of the raw listings."""
    return shape(read_table(spark, source, LISTINGS))


def listing_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Count the missing values in each column of the raw listings."""
    return count_missing_values(read_table(spark, source, LISTINGS))


def listing_cardinalities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the missing, non-missing and approximate distinct counts for each column."""
    return estimate_distinct_counts(read_table(spark, source, LISTINGS))


def parsed_prices(
    spark: SparkSession, source: Source, *, strict: bool = False
) -> DataFrame:
    """Return the parse result of each distinct price string; if `strict`, raise on unparseable ones."""
    parse_results = parse_distinct_prices(read_table(spark, source, LISTINGS))
    if strict:
        require_parseable_prices(parse_results)
    return parse_results


def cleaning_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Report cleaning metrics: filled cells, row counts, and missing or unparseable prices.

    Each step only merges rows, so one scan with successively coarser aggregations yields every
    count. A raw row is identified by its filled values plus a bitmask of the columns that were null.
    """
    listings = nan_to_null(read_table(spark, source, LISTINGS))
    null_mask = sum(
        isnull(name).cast("int") * 2**bit for bit, name in enumerate(FILL_VALUES)
    )
    filled = digest_except(
        fill_listing_defaults(listings.withColumn("gaps", null_mask)),
        ["final_price", "gaps"],
    )

    raw_counts = filled.groupBy("digest", "final_price", "gaps").agg(
        F.count("*").alias("copies")
    )
    cleaned_counts = raw_counts.groupBy("digest", "final_price").agg(
        expr("sum(copies) AS input_rows"),
        expr("count(*) AS distinct_rows"),
        expr("sum(copies * bit_count(gaps)) AS filled_cells"),
    )
    parsed_counts = (
        cleaned_counts.withColumn("price", parse_price(col("final_price")))
        .groupBy("digest", "price")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("input_rows", "distinct_rows", "filled_cells")
            ),
            expr("count(*) AS cleaned_rows"),
            expr("count_if(final_price IS NULL) AS missing_prices"),
            expr(
                "count_if(final_price IS NOT NULL AND price IS NULL) AS unreadable_prices"
            ),
            expr("count(*) - 1 AS leftover_duplicates"),
        )
    )
    metric_columns = parsed_counts.drop("digest", "price").columns
    return parsed_counts.agg(
        *(F.sum(name).alias(name) for name in metric_columns)
    ).fillna(0)


def seller_scorecard(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate cleaned listings by seller: counts, mean rating, price and discount, and total amount."""
    filled = fill_listing_defaults(read_table(spark, source, LISTINGS))
    columns = ["seller_name", "rating", "ratings_count", "final_price", "discount"]
    return (
        with_amounts(distinct_then_select(filled, columns))
        .groupBy("seller_name")
        .agg(
            F.count("*").alias("listing_count"),
            count_if(rated_above(HIGH_RATING_THRESHOLD)).alias("high_rated_count"),
            avg("rating").alias("avg_rating"),
            avg("final_price").alias("avg_price"),
            avg("discount").alias("avg_discount"),
            F.sum("total_amount").alias("total_amount"),
        )
    )


def top_rated_listings(
    spark: SparkSession, source: Source, *, count: int = 20
) -> DataFrame:
    """Return the top `count` high-rated listings by total amount per price tier, including ties."""
    columns = ["listing_id", "title", "rating", "ratings_count", "final_price"]
    high_rated = read_table(spark, source, LISTINGS).where(
        rated_above(HIGH_RATING_THRESHOLD)
    )
    candidates = (
        materialize(with_amounts(high_rated.select(*columns)).distinct())
        .where("total_amount IS NOT NULL")
        .withColumn("price_tier", price_tier(col("final_price")))
    )
    ranked = top_with_ties(candidates, "price_tier", "total_amount", count)
    return ranked.select(
        "price_tier", col("rank").alias("amount_rank"), *columns, "total_amount"
    )


def conflicting_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Find listings with more than one distinct price, which deduplication cannot merge."""
    listings = read_table(spark, source, LISTINGS).where("listing_id IS NOT NULL")
    prices = listings.select(
        "listing_id", parse_price(col("final_price")).alias("price")
    )
    return (
        prices.groupBy("listing_id")
        .agg(
            count_distinct("price").alias("price_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
        )
        .where("price_count > 1")
    )
