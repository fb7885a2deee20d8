"""Streaming job that cleans and deduplicates listings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.rows import row_digest
from shopwright.plans.listings.steps import fill_listing_defaults, with_amounts
from shopwright.shop import LISTINGS
from shopwright.sources.scratch import scratch_path
from shopwright.streaming.runner import union_and_deduplicate, read_stream, run_stream


def clean_listing_stream(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    every: str | None = None,
) -> DataFrame:
    """Append cleaned listings to `cleaned_listings`, deduplicating across micro-batches.

    The state store holds a digest of each row rather than its full contents.
    """
    target = target or scratch_path(spark, "listings")
    filled = fill_listing_defaults(read_stream(spark, source, LISTINGS))
    deduplicated = union_and_deduplicate(
        filled.withColumn("digest", row_digest(filled.schema)), key=["digest"]
    )
    cleaned = with_amounts(deduplicated.drop("digest"))

    path = f"{target}/cleaned_listings.parquet"
    writer = cleaned.writeStream.format("parquet").option("path", path)
    run_stream(spark, writer, target, "cleaned_listings", every)
    return spark.read.schema(cleaned.schema).parquet(path)
