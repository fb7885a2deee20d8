"""Prune pairwise comparisons in hot near-duplicate buckets without losing connectivity.

Each `bucket` is keyed by its hub's id. Members have an `id`, a shingle set `size` and a `load`.
Two members that are both `settled` are never compared. Every step runs in linear time.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_size,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    xxhash64,
)

from shopwright.operators.components import connected_components
from shopwright.operators.joins import lookup_join
from shopwright.operators.sizing import broadcast_if_small
from shopwright.sources.scratch import materialize

# Returns whether two sets match, given their intersection size and their individual sizes.
LinkPredicate = Callable[[Column, Column, Column], Column]

_MEMBER_KEY = ["bucket", "id"]


def prune_hot_buckets(
    members: DataFrame,
    hot_buckets: DataFrame,
    shingle_sets: DataFrame,
    is_match: LinkPredicate,
) -> DataFrame:
    """Return `members` after pruning those in `hot_buckets` (`bucket`, `least_size`).

    Members that match the hub are marked `settled`. A member is dropped if it has so many unique
    shingles that even a best-case candidate would fall below the similarity threshold.
    """
    hot_members = materialize(
        lookup_join(members, hot_buckets, "bucket", "inner", spread_by="id")
    )
    shingle_sets = materialize(
        shingle_sets.join(hot_members, "id", "left_semi").drop("size")
    )
    by_shingle = shingle_sets.select(
        "id", explode("shingles").alias("shingle")
    ).groupBy("shingle")
    unique_counts = by_shingle.agg(
        F.min("id").alias("id"), count("*").alias("n")
    ).where("n = 1")
    unique_counts = unique_counts.groupBy("id").agg(count("*").alias("n_unique"))
    n_shared = col("size") - coalesce("n_unique", lit(0))
    candidates = hot_members.join(unique_counts, "id", "left").where(
        _could_link(n_shared, is_match)
    )

    hubs = shingle_sets.toDF("bucket", "hub_shingles").join(
        hot_buckets, "bucket", "left_semi"
    )
    hub_pairs = lookup_join(
        candidates.join(shingle_sets, "id"),
        materialize(hubs),
        "bucket",
        spread_by="id",
        origin=hot_members,
    )
    intersection_size = array_size(array_intersect("shingles", "hub_shingles")).cast(
        "long"
    )
    matches_hub = is_match(col("common"), col("size"), array_size("hub_shingles"))
    pruned = hub_pairs.withColumn("common", intersection_size).withColumn(
        "settled", matches_hub
    )
    non_hot_members = lookup_join(
        members, hot_buckets, "bucket", "left_anti", spread_by="id"
    )
    return materialize(non_hot_members.unionByName(pruned.select(members.columns)))


def get_hub_links(pruned: DataFrame) -> DataFrame:
    """Return the member-to-hub edges (`node`, `other`) verified by `prune_hot_buckets`."""
    return pruned.where("settled AND id != bucket").selectExpr(
        "id AS node", "bucket AS other"
    )


def prune_hub_clusters(
    pruned: DataFrame, shingle_sets: DataFrame, is_match: LinkPredicate, block_load: int
) -> DataFrame:
    """Mark more members `settled` in multi-cluster buckets, such as copies of related templates.

    A cluster (`family`) is a connected component of hub edges. The hub's own cluster is marked
    `settled`, as is a member of another large cluster if it shares too few shingles with all other
    large clusters combined to match any of their members. Two `settled` members are therefore
    either already connected or not a match.
    """
    pending_load = (
        pruned.where("NOT settled").groupBy("bucket").agg(F.sum("load").alias("total"))
    )
    mixed_buckets = materialize(pending_load.where(col("total") > block_load))
    if mixed_buckets.isEmpty():
        return pruned
    cluster_members = _get_large_cluster_members(pruned, mixed_buckets, block_load)

    shingles = shingle_sets.drop("size").join(broadcast_if_small(cluster_members), "id")
    shingles = shingles.select(
        *_MEMBER_KEY, "family", "has_hub", explode("shingles").alias("shingle")
    )
    shingles = shingles.withColumn("shingle", xxhash64("bucket", "shingle"))
    shingle_flags = shingles.groupBy("shingle").agg(
        expr("min(family) != max(family) AS several")
    )
    shared_shingles = materialize(shingle_flags.where("several"))
    overlap = lookup_join(
        shingles.where("NOT has_hub"),
        shared_shingles,
        "shingle",
        "left_semi",
        spread_by="id",
        narrow=False,
    )
    overlap_counts = cluster_members.join(
        overlap.groupBy(_MEMBER_KEY).count(), _MEMBER_KEY, "left"
    )
    cannot_match = ~_could_link(coalesce("count", lit(0)), is_match)
    settled = overlap_counts.where(col("has_hub") | cannot_match).select(
        *_MEMBER_KEY, lit(True).alias("settled")
    )
    members = pruned.drop("settled").join(settled, _MEMBER_KEY, "left")
    return materialize(members.fillna({"settled": False}))


def _get_large_cluster_members(
    pruned: DataFrame, mixed_buckets: DataFrame, block_load: int
) -> DataFrame:
    """Return members of `mixed_buckets` whose cluster exceeds `block_load` or contains the hub.

    `least_size` is the minimum shingle set size among the returned members of each bucket.
    """
    components = connected_components(get_hub_links(pruned)).toDF("id", "component")
    members = lookup_join(pruned, mixed_buckets, "bucket", "left_semi", spread_by="id")
    cluster_id = xxhash64("bucket", coalesce("component", "id"))
    members = materialize(
        members.join(components, "id", "left").withColumn("family", cluster_id)
    )

    clusters = members.groupBy("bucket", "family").agg(
        bool_or("settled").alias("has_hub"),
        F.sum("load").alias("total"),
        F.min("size").alias("smallest"),
    )
    large_clusters = clusters.where(col("has_hub") | (col("total") > block_load))
    min_sizes = large_clusters.groupBy("bucket").agg(
        F.min("smallest").alias("least_size")
    )
    large_clusters = materialize(
        large_clusters.join(min_sizes, "bucket").select(
            "family", "has_hub", "least_size"
        )
    )
    members = members.select(*_MEMBER_KEY, "family", "size")
    return materialize(
        lookup_join(members, large_clusters, "family", "inner", spread_by="id")
    )


def _could_link(n_shared: Column, is_match: LinkPredicate) -> Column:
    """Return whether the smallest possible candidate with all `n_shared` shingles would match."""
    return is_match(n_shared, col("size"), greatest(n_shared, "least_size"))
