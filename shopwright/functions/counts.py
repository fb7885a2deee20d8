"""Overflow-safe sums for upstream quantities, whose totals can exceed 64 bits."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

MAX_BIGINT = 2**63 - 1
UNITS_TYPE = "decimal(38,0)"


def exact_sum(col_name: str) -> Column:
    """Sum 64-bit integers as decimals to avoid overflow."""
    return F.sum(col(col_name).cast(UNITS_TYPE))


def clamp_to_bigint(col_name: str) -> Column:
    """Clamp an exact sum to the signed 64-bit range and cast it to bigint."""
    clamped = least(greatest(col_name, lit(-MAX_BIGINT - 1)), lit(MAX_BIGINT))
    return clamped.cast("bigint").alias(col_name)
