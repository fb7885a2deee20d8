"""Select the top N rows per group without shuffling an entire group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, desc, row_number


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str | Column],
    top_n: int,
) -> DataFrame:
    """Return the first `top_n` rows of each group, with a 1-based `position`.

    Spark also applies the `row_number` limit before the shuffle, so each task emits at most
    `top_n` rows per group.
    """
    position = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).where(col("position") <= top_n)


def first_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, group_cols, order_by, 1).drop("position")


def top_with_ties(
    df: DataFrame, group_col: str, score_col: str, top_n: int
) -> DataFrame:
    """Return each group's `top_n` highest-scoring rows, including ties, with their `rank`.

    Any number of rows may tie, so the distinct scores are ranked and then joined back. `group_col`
    must have a small, fixed set of values, since up to `top_n` ranks per group are broadcast.
    """
    score_counts = df.groupBy(group_col, score_col).agg(count("*").alias("tied"))
    top_scores = top_per_group(score_counts, [group_col], [desc(score_col)], top_n)
    num_higher = F.sum("tied").over(
        Window.partitionBy(group_col).orderBy(desc(score_col))
    ) - col("tied")
    ranks = top_scores.withColumn("rank", num_higher + 1).where(col("rank") <= top_n)
    ranks = ranks.select(group_col, score_col, col("rank").cast("int"))
    return df.join(broadcast(ranks), [group_col, score_col])
