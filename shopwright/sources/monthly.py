"""Tables partitioned by month, so that date filters can prune partitions."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shopwright.functions.dates import month_start
from shopwright.sources.tables import save_table

MONTH_COLUMN = "month"


def write_partitioned_by_month(
    df: DataFrame,
    day: str,
    target: str,
    name: str,
    add_columns: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Write output `name` partitioned by the month of column `day`, and read it back.

    Null dates get their own partition. Rebalancing splits skewed months across tasks and coalesces
    small ones to produce evenly sized files. `add_columns` runs after the rebalance so that its
    derived columns are not shuffled. It must preserve the month column.
    """
    rebalanced = df.withColumn(MONTH_COLUMN, month_start(col(day))).hint(
        "rebalance", MONTH_COLUMN
    )
    return save_table(
        add_columns(rebalanced) if add_columns else rebalanced,
        target,
        name,
        divided_by=MONTH_COLUMN,
    )


def filter_date_range(
    df: DataFrame, day: str, first_day: date, last_day: date
) -> DataFrame:
    """Filter a month-partitioned table to an inclusive date range.

    Spark cannot infer the partition filter from the date filter, so both are applied.
    """
    partition_filter = col(MONTH_COLUMN).between(first_day.replace(day=1), last_day)
    return df.where(partition_filter & col(day).between(first_day, last_day)).drop(
        MONTH_COLUMN
    )
