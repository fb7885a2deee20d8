"""Missing value handling and deduplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, nanvl

from shopwright.functions.rows import is_floating, quoted, row_digest


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, since Spark treats NaN as larger than any number."""
    float_cols = [field.name for field in df.schema if is_floating(field)]
    return df.withColumns({name: nanvl(quoted(name), lit(None)) for name in float_cols})


def fill_missing(df: DataFrame, fill_values: Mapping[str, str | float]) -> DataFrame:
    """Fill nulls and NaNs with per-column values. NaNs in other columns become null."""
    return nan_to_null(df).fillna(dict(fill_values))


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns, recording each row's number of occurrences in `copies`."""
    return df.groupBy(*map(quoted, df.columns)).agg(count("*").alias("copies"))


def digest_except(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Hash all columns except `keep_cols` into a single `digest` for equality comparisons."""
    hashed_fields = [field for field in df.schema if field.name not in keep_cols]
    return df.select(*keep_cols, row_digest(hashed_fields).alias("digest"))


def distinct_then_select(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Compute `df.distinct().select(keep_cols)`, shuffling only a digest of the other columns."""
    return digest_except(df, keep_cols).distinct().drop("digest")
