"""Read report input tables and write report outputs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shopwright.schema import Dataset
from shopwright.shop import SHOP_TABLES
from shopwright.sources.files import replacing
from shopwright.sources.snapshots import open_snapshot

# A directory of tables, or a mapping of table names to DataFrames.
Source = str | Mapping[str, DataFrame]


def read_tables(
    spark: SparkSession, source: Source, *tables: Dataset
) -> list[DataFrame]:
    """Read several tables from the same snapshot of the source."""
    if isinstance(source, Mapping):
        return [source[table.name] for table in tables]
    snapshot = open_snapshot(spark, source)
    return [snapshot.read(table) for table in tables]


def read_table(spark: SparkSession, source: Source, table: Dataset) -> DataFrame:
    return read_tables(spark, source, table)[0]


def has_table(spark: SparkSession, source: Source, table: Dataset) -> bool:
    if isinstance(source, Mapping):
        return table.name in source
    return open_snapshot(spark, source).has(table.name)


def read_shop(spark: SparkSession, source: Source) -> dict[str, DataFrame]:
    """Read the four shop tables, pinned to the current version. The result is a valid `Source`."""
    dfs = read_tables(spark, source, *SHOP_TABLES)
    return {table.name: rows for table, rows in zip(SHOP_TABLES, dfs)}


def register_shop_views(spark: SparkSession, source: Source) -> None:
    """Register each of the four shop tables as a temporary view with the same name."""
    for name, rows in read_shop(spark, source).items():
        rows.createOrReplaceTempView(name)


def save_table(
    rows: DataFrame, target: str, name: str, divided_by: str | None = None
) -> DataFrame:
    """Write Parquet to `target`/`name`, replacing any previous output, and read it back."""
    with replacing(rows.sparkSession, target, name) as path:
        rows.write.parquet(path, partitionBy=divided_by)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{target}/{name}")
