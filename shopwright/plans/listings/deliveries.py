"""Jobs that preview, profile, load and clean raw listing files.

Each job's `source` is either a directory of CSV files or a source containing the `listing_csv`
table, which stores one row per CSV record.
"""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, struct

from shopwright.errors import ShopwrightError
from shopwright.operators.profiling import profile_text_columns
from shopwright.plans.listings.steps import (
    fill_listing_defaults,
    parse_distinct_prices,
    require_parseable_prices,
    with_amounts,
)
from shopwright.session import run_concurrently
from shopwright.shop import LISTING_RECORDS, LISTINGS
from shopwright.sources.csv_export import save_csv
from shopwright.sources.csv_files import list_csv_files, read_csv_records
from shopwright.sources.csv_records import (
    select_malformed,
    parse_records,
    select_well_formed,
    with_declared_types,
)
from shopwright.sources.scratch import materialize, scratch_path, scratch_scope
from shopwright.sources.tables import Source, has_table, read_table, save_table

_RECORD_POSITION_COLUMNS = ("file_name", "record_no")

log = logging.getLogger(__name__)


def preview_listings(
    spark: SparkSession, source: Source, *, count: int = 5
) -> DataFrame:
    """Return a deterministic preview of the first `count` listings before and after cleaning.

    Records are ordered by file name and record number, and a deduplicated row takes the position
    of its first source record. `price_text` holds the raw price string.
    """
    well_formed = select_well_formed(
        _parse_source_records(spark, source), keep=_RECORD_POSITION_COLUMNS
    )
    loaded = with_declared_types(well_formed, LISTINGS).withColumn(
        "place", struct(*_RECORD_POSITION_COLUMNS)
    )
    deduplicated = (
        fill_listing_defaults(loaded)
        .groupBy(*LISTINGS.columns)
        .agg(F.min("place").alias("place"))
    )

    def build_preview(df: DataFrame, stage: str) -> DataFrame:
        position = row_number().over(Window.partitionBy("stage").orderBy("place"))
        first_rows = df.orderBy("place").limit(count).withColumn("stage", lit(stage))
        return first_rows.withColumns(
            {"position": position, "price_text": col("final_price")}
        )

    loaded_preview = build_preview(loaded, "loaded").withColumn(
        "final_price", lit(None).cast("string")
    )
    combined = with_amounts(
        loaded_preview.drop(*_RECORD_POSITION_COLUMNS).unionByName(
            build_preview(deduplicated, "cleaned")
        )
    )
    columns = ["stage", "position", *LISTINGS.columns, "total_amount"]
    columns.insert(columns.index("final_price"), "price_text")
    return combined.select(columns)


def profile_listing_files(
    spark: SparkSession, source: Source, *, preview: int = 5
) -> DataFrame:
    """Profile raw listing files before cleaning: shape, inferred types and missing values.

    Types are inferred from all well-formed records, without a predefined schema. The first
    `preview` records are logged; use `preview_listings` to get them as a DataFrame.
    """
    parsed = _parse_source_records(spark, source)
    if preview and log.isEnabledFor(logging.INFO):
        first_rows = (
            select_well_formed(parsed, keep=_RECORD_POSITION_COLUMNS)
            .orderBy(*_RECORD_POSITION_COLUMNS)
            .limit(preview)
            .drop(*_RECORD_POSITION_COLUMNS)
        )
        log.info("First records:\n%s", first_rows.toPandas().to_string(max_colwidth=24))
    return profile_text_columns(select_well_formed(parsed))


def infer_listing_schema(spark: SparkSession, source: Source) -> DataFrame:
    """Return each column of the raw listing files with the narrowest type that fits its values."""
    profile = profile_listing_files(spark, source, preview=0)
    return profile.select("position", "column_name", "inferred_type")


def load_listing_files(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Load raw listing files into a typed table without cleaning them, and return the table.

    Writes well-formed records to `listings` and unparseable records to `malformed_records`.
    """
    target = target or scratch_path(spark, "listings")
    with scratch_scope(spark):
        parsed = _parse_source_records(spark, source, reused=True)
        save_table(select_malformed(parsed), target, "malformed_records")
        return save_table(
            with_declared_types(select_well_formed(parsed), LISTINGS),
            target,
            "listings",
        )


def clean_listing_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Clean raw listing files: fill missing values, deduplicate, parse prices and derive amounts.

    Writes `cleaned_listings` as CSV and returns it; extra input columns pass through. Also writes
    the `profile`, `malformed_records` and `unreadable_prices` reports. An unparseable price
    becomes null or, if `strict` is set, fails the job before any cleaned row is written.
    """
    target = target or scratch_path(spark, "listings")
    with scratch_scope(spark):
        return _clean_and_write(
            _parse_source_records(spark, source, reused=True, further_columns=True),
            target,
            strict,
        )


def _clean_and_write(parsed: DataFrame, target: str, strict: bool) -> DataFrame:
    typed = with_declared_types(select_well_formed(parsed), LISTINGS)
    unparseable_prices = (
        parse_distinct_prices(typed).where("outcome = 'unreadable'").drop("price")
    )
    reports = {
        "profile": profile_text_columns(select_well_formed(parsed)),
        "malformed_records": select_malformed(parsed),
    }
    if strict:
        require_parseable_prices(
            save_table(unparseable_prices, target, "unreadable_prices")
        )
    else:
        reports["unreadable_prices"] = unparseable_prices

    cleaned = with_amounts(fill_listing_defaults(typed).distinct())
    writes = [partial(save_csv, cleaned, target, "cleaned_listings")]
    writes += [
        partial(save_table, report, target, name) for name, report in reports.items()
    ]
    return run_concurrently(parsed.sparkSession, writes)[0]


def _parse_source_records(
    spark: SparkSession,
    source: Source,
    *,
    reused: bool = False,
    further_columns: bool = False,
) -> DataFrame:
    """Parse the source's CSV records. Set `reused` to avoid reparsing them on each use."""
    parse = partial(
        parse_records, expected=LISTINGS.columns, further_columns=further_columns
    )
    if has_table(spark, source, LISTING_RECORDS):
        parsed = parse(read_table(spark, source, LISTING_RECORDS))
        return materialize(parsed) if reused else parsed
    if list_csv_files(spark, source).isEmpty():
        raise ShopwrightError(f"There are no CSV files in {source}.")
    return parse(read_csv_records(spark, [source]))
