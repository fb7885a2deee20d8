"""Profile all columns of a table in a single scan."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    map_from_arrays,
    posexplode,
)

from shopwright.functions.rows import first_matching_label, quoted
from shopwright.functions.text import is_decimal, parse_integer
from shopwright.operators.tidying import nan_to_null

# A HyperLogLog sketch with 2**15 registers uses 32 KB and has a standard error of about 0.6%.
SKETCH_BITS = 15


def shape(df: DataFrame) -> DataFrame:
    """Return one row with the `row_count` and the `column_count`."""
    return df.selectExpr("count(*) AS row_count", f"{len(df.columns)} AS column_count")


def count_missing_values(df: DataFrame) -> DataFrame:
    """Count the nulls and NaNs in each column."""
    return _aggregate_per_column(
        df, lambda column: f"count_if({column} IS NULL) AS missing_count"
    )


def estimate_distinct_counts(df: DataFrame) -> DataFrame:
    """Return the missing, non-missing and approximate distinct counts of each column."""

    # Hash values first, since the sketch does not support doubles and ignores empty strings.
    def build_agg_sql(column: str) -> str:
        sketch = (
            f"hll_sketch_agg(nvl2({column}, xxhash64({column}), NULL), {SKETCH_BITS})"
        )
        return f"""
            count_if({column} IS NULL) AS missing_count,
            count({column}) AS present_count,
            hll_sketch_estimate({sketch}) AS approx_distinct
        """

    return _aggregate_per_column(df, build_agg_sql)


def profile_text_columns(df: DataFrame) -> DataFrame:
    """Profile raw string columns: inferred type, missing count and the table's shape.

    Infers the narrowest type that fits all non-null values, or double if there are none.
    """
    text = col("text")
    cells = df.select(
        posexplode(array(*map(quoted, df.columns))).alias("index", "text")
    )
    counts = cells.groupBy("index").agg(
        count("*").alias("row_count"),
        count(text).alias("present"),
        count_if(is_decimal(text)).alias("decimals"),
        count(parse_integer(text)).alias("integers"),
    )
    inferred_type = first_matching_label(
        [
            ("string", expr("decimals < present")),
            ("bigint", expr("integers = present AND present > 0")),
        ],
        "double",
    )
    column_names = df.sparkSession.tvf.posexplode(lit(df.columns)).toDF(
        "index", "column_name"
    )
    return (
        column_names.join(counts, "index", "left")
        .fillna(0)
        .withColumn("inferred_type", inferred_type)
        .selectExpr(
            "column_name",
            "index + 1 AS position",
            "inferred_type",
            "row_count - present AS missing_count",
            "row_count",
            f"{len(df.columns)} AS column_count",
        )
    )


def _aggregate_per_column(
    df: DataFrame, build_agg_sql: Callable[[str], str]
) -> DataFrame:
    """Evaluate the same SQL aggregates for each column, and return one row per column."""
    structs_sql = ", ".join(
        f"struct({build_agg_sql(quoted(name))})" for name in df.columns
    )
    stats_by_column = map_from_arrays(lit(df.columns), expr(f"array({structs_sql})"))
    return (
        nan_to_null(df)
        .agg(stats_by_column.alias("by_name"))
        .select(explode("by_name").alias("column_name", "measures"))
        .select("column_name", "measures.*")
    )
