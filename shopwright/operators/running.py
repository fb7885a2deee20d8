"""Running aggregates over ordered groups of any size.

A window function processes each group in a single task. Here, large groups are range-partitioned
into slices. Each slice is aggregated independently, then merged with the totals of earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    greatest,
    lit,
    spark_partition_id,
    struct,
)

from shopwright.operators.sizing import (
    find_hot_keys,
    get_group_limit,
    get_shuffle_partitions,
)
from shopwright.sources.scratch import materialize

Order = Sequence[str | Column]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of `value` whose partial results can be merged."""

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    when_empty: int | None


def sum_before(value: Column) -> RunningAggregate:
    """Return a running sum over the preceding rows; 0 for the first row."""
    return RunningAggregate(
        value, F.sum, lambda left, right: coalesce(left + right, left, right), 0
    )


def count_before() -> RunningAggregate:
    """Return a running count of the preceding rows."""
    return sum_before(lit(1))


def max_before(value: Column) -> RunningAggregate:
    """Return a running maximum over the preceding rows; null for the first row."""
    return RunningAggregate(value, F.max, greatest, None)


def with_running_aggregates(
    df: DataFrame,
    group_col: str | None,
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
    row_count: int | None = None,
) -> DataFrame:
    """Add aggregates over the rows that precede each row in its group.

    `order_by` must have no ties within a group. If `group_col` is None, all rows form one group.
    Pass `row_count`, if known, to skip hot key detection on inputs too small to have any.
    """
    if group_col is None:
        return _aggregate_in_slices(df, [], order_by, aggregates)
    is_small = row_count is not None and row_count <= get_group_limit(df.sparkSession)
    if is_small or not (hot_keys := find_hot_keys(df, group_col)):
        return _aggregate_in_single_window(df, group_col, order_by, aggregates)
    non_hot_df = _aggregate_in_single_window(
        df.where(~hot_keys.holds_row()), group_col, order_by, aggregates
    )
    return non_hot_df.unionByName(
        _aggregate_in_slices(
            df.where(hot_keys.holds_row()), [group_col], order_by, aggregates
        )
    )


def _preceding_rows_window(group_cols: Sequence[str], order_by: Order) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _coalesce_with_default(total: Column, agg: RunningAggregate) -> Column:
    return coalesce(total, lit(agg.when_empty))


def _aggregate_in_single_window(
    df: DataFrame,
    group_col: str,
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    window = _preceding_rows_window([group_col], order_by)
    return df.withColumns(
        {
            name: _coalesce_with_default(agg.aggregate(agg.value).over(window), agg)
            for name, agg in aggregates.items()
        }
    )


def _aggregate_in_slices(
    df: DataFrame,
    group_cols: list[str],
    order_by: Order,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across both
    # reads. Wrapping the key in a struct makes the join null-safe.
    partitioned = df.repartitionByRange(*group_cols, *order_by)
    slice_keys = {
        "_group": struct(*group_cols) if group_cols else lit(0),
        "_slice": spark_partition_id(),
    }
    sliced = materialize(partitioned.withColumns(slice_keys))

    slice_totals = sliced.groupBy(*slice_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in aggregates.items())
    )
    preceding_slices = _preceding_rows_window(["_group"], ["_slice"])
    preceding_totals = struct(
        *(
            agg.aggregate(col(name)).over(preceding_slices).alias(name)
            for name, agg in aggregates.items()
        )
    )
    # Safe to broadcast: at most one row per slice plus one per hot key, regardless of input size.
    offsets = broadcast(
        slice_totals.select(*slice_keys, preceding_totals.alias("_carried"))
    )

    preceding_rows = _preceding_rows_window(list(slice_keys), order_by)
    merged_cols = {}
    for name, agg in aggregates.items():
        local_total = agg.aggregate(agg.value).over(preceding_rows)
        merged_cols[name] = _coalesce_with_default(
            agg.merge(col("_carried")[name], local_total), agg
        )
    by_slice = sliced.repartitionById(get_shuffle_partitions(df.sparkSession), "_slice")
    return (
        by_slice.join(offsets, list(slice_keys))
        .withColumns(merged_cols)
        .drop(*slice_keys, "_carried")
    )
