"""Incremental loading of new files into a deduplicated listing table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shopwright.functions.rows import row_digest
from shopwright.operators.joins import prefilter_by_keys, union_all
from shopwright.plans.listings.steps import fill_listing_defaults
from shopwright.shop import LISTING_RECORDS, LISTINGS
from shopwright.sources.csv_files import list_csv_files, read_csv_records
from shopwright.sources.csv_records import (
    select_malformed,
    parse_records,
    select_well_formed,
    with_declared_types,
)
from shopwright.sources.scratch import materialize, scratch_path, scratch_scope
from shopwright.sources.snapshots import Snapshot, create_empty_df, open_snapshot
from shopwright.sources.tables import Source, has_table, read_table

_FILE_COLUMNS = ["file_name", "file_date"]


def load_new_listing_files(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    *,
    until: date | None = None,
) -> DataFrame:
    """Load unprocessed files, dated up to `until` if given, and return the daily load history.

    Rows have their missing values filled and are appended to `listings` unless already present.
    Each keeps the file date on which it was first seen. `listings`, `malformed_records` and
    `loaded_files` are committed atomically, so each file is loaded exactly once across restarts.
    Physical files are tracked by path and are not reloaded when their contents change.
    """
    tables = open_snapshot(spark, target or scratch_path(spark, "listings"))
    with scratch_scope(spark):
        records = _read_new_records(source, tables, until)
        if not tables.has("loaded_files") or not records.isEmpty():
            tables = _load_records(records, tables)
    return _build_load_history(tables)


def _load_records(records: DataFrame, tables: Snapshot) -> Snapshot:
    parsed = materialize(parse_records(records, LISTINGS.columns))
    files = records.groupBy(*_FILE_COLUMNS).agg(
        expr("count_if(record_no > 0) AS record_count")
    )
    return tables.commit(
        append={
            "listings": _find_new_listings(parsed, tables),
            "malformed_records": select_malformed(parsed),
            "loaded_files": files,
        }
    )


def _read_new_records(
    source: Source, tables: Snapshot, until: date | None
) -> DataFrame:
    spark = tables.spark

    def filter_unprocessed(df: DataFrame, join_keys: list[str]) -> DataFrame:
        eligible = df.where(col("file_date") <= until) if until else df
        if not tables.has("loaded_files"):
            return eligible
        return eligible.join(tables.read("loaded_files"), join_keys, "left_anti")

    if has_table(spark, source, LISTING_RECORDS):
        return filter_unprocessed(
            read_table(spark, source, LISTING_RECORDS), _FILE_COLUMNS
        )
    # Only file names are collected, and Spark holds that listing in memory for any file scan.
    files = filter_unprocessed(list_csv_files(spark, source), ["file_name"])
    paths = [row.file_name for row in files.collect()]
    if not paths:
        return create_empty_df(spark, LISTING_RECORDS.ddl)
    return read_csv_records(spark, paths)


def _find_new_listings(parsed: DataFrame, tables: Snapshot) -> DataFrame:
    """Return the distinct rows not yet in `listings`, reading only that table's digest column."""
    filled = fill_listing_defaults(
        with_declared_types(select_well_formed(parsed, keep=["file_date"]), LISTINGS)
    )
    deduplicated = filled.groupBy(*LISTINGS.columns).agg(
        F.min("file_date").alias("file_date")
    )
    incoming = deduplicated.withColumn(
        "digest", row_digest(deduplicated.drop("file_date").schema)
    )
    if not tables.has("listings"):
        return incoming
    incoming = materialize(incoming)
    existing_digests = prefilter_by_keys(
        tables.read("listings").select("digest"), incoming, "digest"
    )
    return incoming.join(existing_digests, "digest", "left_anti").select(
        *incoming.columns
    )


def _build_load_history(tables: Snapshot) -> DataFrame:
    events = union_all(
        [
            tables.read("loaded_files").selectExpr(
                "file_date", "1 AS file_count", "record_count"
            ),
            tables.read("malformed_records").selectExpr(
                "file_date", "1 AS malformed_count"
            ),
            tables.read("listings").selectExpr("file_date", "1 AS added_rows"),
        ]
    ).fillna(0)
    daily_counts = events.groupBy("file_date").agg(
        *(F.sum(c).alias(c) for c in events.columns[1:])
    )
    return daily_counts.withColumn(
        "total_rows", F.sum("added_rows").over(Window.orderBy("file_date"))
    )
