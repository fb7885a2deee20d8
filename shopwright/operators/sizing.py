"""Size estimation and skew detection for choosing join and partitioning strategies."""

from __future__ import annotations

import re
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, desc, when

from shopwright.sources.scratch import materialize

# A group with more rows than this is split over several tasks.
GROUP_LIMIT_CONF = "spark.shopwright.maxGroupRows"
DEFAULT_GROUP_LIMIT = 100_000

# Row budget for a task that buffers its rows in memory, as a multiple of the group limit.
_GROUPS_PER_TASK = 10

# Any key beyond this cap accounts for less than 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000

# Expected number of sampled rows for a key at the group limit during hot key detection.
_SAMPLE_COUNT_AT_LIMIT = 100

# Maximum number of fixed-width values, such as IDs, allowed by the count-based broadcast check.
_MAX_BROADCAST_VALUES = 2_000_000

# Below this many bytes per core, an input tends to have fewer row groups than there are cores.
_SMALL_INPUT_BYTES_PER_CORE = 16 * 1024 * 1024


def get_group_limit(spark: SparkSession) -> int:
    return int(spark.conf.get(GROUP_LIMIT_CONF, str(DEFAULT_GROUP_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_num_partitions(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that uses all cores and bounds the rows per partition.

    Spark sizes partitions by compressed input bytes, which does not account for later fan-out.
    """
    min_partitions = ceil(row_count / (get_group_limit(spark) * _GROUPS_PER_TASK))
    return max(min_partitions, spark.sparkContext.defaultParallelism)


def estimated_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate, which is derived from the underlying files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(df: DataFrame, parts: int = 1) -> bool:
    """Check whether `df`, or one of `parts` equal partitions, fits the broadcast threshold."""
    return estimated_bytes(df) <= _get_broadcast_threshold(df.sparkSession) * parts


def fits_broadcast_by_count(df: DataFrame, num_values: int | None = None) -> bool:
    """Check by value count whether a materialized numeric table is small enough to broadcast.

    A count is exact, unlike an estimate from file size, so it can allow larger tables. Pass
    `num_values` if the table contains arrays. Returns False if broadcasting is disabled.
    """
    if _get_broadcast_threshold(df.sparkSession) < 0:
        return False
    return (num_values or df.count() * len(df.columns)) <= _MAX_BROADCAST_VALUES


def broadcast_if_small(df: DataFrame, num_values: int | None = None) -> DataFrame:
    """Add a broadcast hint if `fits_broadcast_by_count` passes; otherwise joins will shuffle."""
    return broadcast(df) if fits_broadcast_by_count(df, num_values) else df


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize `df` for reuse or accurate size statistics, unless it is known to be small."""
    return df if fits_broadcast(df) else materialize(df)


def repartition_if_small(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition a small input before costly per-row work. Large inputs already use all cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if estimated_bytes(df) > num_cores * _SMALL_INPUT_BYTES_PER_CORE:
        return df
    return df.repartition(num_cores, *partition_cols)


@dataclass(frozen=True)
class HotKeys:
    """The values of a column that have too many rows for one task."""

    column: str
    values: list
    most_rows: int

    def __bool__(self) -> bool:
        return bool(self.values)

    def holds_row(self) -> Column:
        """Return a predicate that matches rows with a hot key. It never evaluates to null."""
        key = col(self.column)
        non_null_values = [value for value in self.values if value is not None]
        return when(key.isNull(), None in self.values).otherwise(
            key.isin(non_null_values)
        )


def find_hot_keys(df: DataFrame, column: str) -> HotKeys:
    """Sample `column` to find keys whose estimated row count exceeds the group limit.

    The estimate only affects partitioning, never query results.
    """
    group_limit = get_group_limit(df.sparkSession)
    fraction = min(1.0, _SAMPLE_COUNT_AT_LIMIT / group_limit)
    sample = df.select(column).sample(fraction=fraction, seed=0)
    counts = sample.groupBy(column).agg((count("*") / fraction).alias("estimate"))
    hot_counts = (
        counts.where(col("estimate") > group_limit)
        .orderBy(desc("estimate"))
        .take(MAX_HOT_KEYS)
    )
    return HotKeys(
        column,
        [row[0] for row in hot_counts],
        round(hot_counts[0].estimate) if hot_counts else 0,
    )


def _get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's broadcast threshold in bytes, parsing size strings such as "10MB"."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)
