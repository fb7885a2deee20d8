"""Deduplication by id, and grouping of rows by digest or connected component."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, lit, max_by, struct

from shopwright.operators.components import connected_components
from shopwright.operators.joins import lookup_join
from shopwright.sources.scratch import materialize


def deduplicate_by_id(df: DataFrame, id_col: str, *order_by: str | Column) -> DataFrame:
    """Drop rows with a null id, and keep the row with the greatest `order_by` values for each id.

    Ids are almost always unique. Checking the id column first avoids shuffling the full rows.
    """
    df = df.where(isnotnull(id_col))
    if not df.groupBy(id_col).count().where("count > 1").count():
        return df
    max_row = max_by(struct("*"), struct(*order_by)).alias("row")
    return df.groupBy(id_col).agg(max_row).select("row.*")


def with_canonical_ids(df: DataFrame) -> DataFrame:
    """Add each digest's minimum id and row count to a materialized DataFrame (`id`, `digest`).

    The new columns are `original` and `copies`. Rows with a null digest are treated as unique.
    """
    by_digest = df.where("digest IS NOT NULL").groupBy("digest")
    digest_stats = by_digest.agg(
        F.min("id").alias("original"), count("*").alias("copies")
    )
    joined = lookup_join(
        df, materialize(digest_stats.where("copies > 1")), "digest", spread_by="id"
    )
    defaults = {
        "original": coalesce("original", "id"),
        "copies": coalesce("copies", lit(1)),
    }
    return materialize(joined.withColumns(defaults))


def with_components(df: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id` and `kept` to rows (`id`, `original`), given edges between canonical ids.

    `edges` has columns (`node`, `other`). `component_id` is the minimum id in the component, and
    `kept` is true for the row with that id.
    """
    labels = materialize(connected_components(edges))
    min_ids = materialize(
        labels.groupBy("component").agg(F.min("node").alias("component_id"))
    )
    id_mapping = lookup_join(labels, min_ids, "component").selectExpr(
        "node AS original", "component_id"
    )
    joined = lookup_join(df, materialize(id_mapping), "original", spread_by="id")
    component_id = coalesce("component_id", "original")
    return joined.withColumns(
        {"component_id": component_id, "kept": component_id == col("id")}
    )
