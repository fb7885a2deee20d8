"""Detect near-duplicate embeddings with spherical-cap filters and exact cosine verification.

Each vector is decoded to the filters that contain it (see `product_code`), and vectors that share a
filter bucket are compared. A pair is counted only in its first shared bucket, so links are
aggregated within each task and individual pairs are never shuffled.

Large groups avoid quadratic cost. Exact duplicates are compared once, weighted by their count.
Vectors within half the threshold angle of a centroid form a *clique*: by the triangle inequality,
all of them are linked.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    mode,
    posexplode,
    struct,
)

from shopwright.llm.product_code import ProductCode, padded_width
from shopwright.llm.support.arrays import (
    RaggedArray,
    factorize,
    count_intersections,
    label_components,
)
from shopwright.llm.support.buckets import (
    TILE_ORDER,
    get_tile_pairs,
    filter_shared_buckets,
    tiles,
)
from shopwright.llm.support.identity import (
    deduplicate_by_id,
    with_components,
    with_canonical_ids,
)
from shopwright.llm.support.tasks import (
    Columns,
    map_sorted_groups,
    with_computed_columns,
)
from shopwright.operators.joins import lookup_join
from shopwright.sources.scratch import materialize

# With this many filters, fewer than half of the vectors collide with an unrelated one. The upper
# bound keeps the filter lists short; beyond it, buckets just grow larger.
_FILTERS_PER_VECTOR = 4000
_FILTER_RANGE = (1e6, 1e12)

_DECODE_BATCH_SIZE = 1 << 16
_CLIQUE_MARGIN = 1e-9
_DIMENSION_SHIFT = 41


def cluster_embeddings(
    vectors: DataFrame,
    threshold: float = 0.95,
    recall: float = 0.99,
    block_size: int = 128,
) -> DataFrame:
    """Cluster vectors (`vec_id`, `embedding`), linking pairs with cosine similarity >= `threshold`.

    Similarity is computed in double precision, and no pair below the threshold is linked. Vectors
    that are null, empty or zero, or contain a null or non-finite component, are never linked, nor
    are vectors of different dimensions. Other columns are ignored. Rows with a null id are dropped,
    and duplicate ids are resolved by keeping the vector that sorts last.

    Args:
        recall: the target recall for pairs exactly at the threshold. Recall is higher above it.
        block_size: the number of vectors per block when comparing a hot bucket.

    Returns one row per vector with `vec_id`, `n_links` (to other vectors), `component_id` (the
    smallest id in its connected component) and `kept` (whether `vec_id` equals `component_id`).
    """
    vectors = vectors.selectExpr("bigint(vec_id) AS id", "embedding")
    vectors = deduplicate_by_id(vectors, "id", "embedding")
    metadata = with_computed_columns(
        vectors, "embedding", _compute_vector_metadata, "digest binary, width int"
    )
    id_mapping = with_canonical_ids(materialize(metadata.drop("embedding")))
    canonical_ids = id_mapping.where("id = original AND digest IS NOT NULL").select(
        "id", "copies", "width"
    )
    unique_vectors = materialize(vectors.join(canonical_ids, "id"))

    members = filter_shared_buckets(
        _assign_filter_buckets(unique_vectors, threshold, recall)
    )
    cliques = _find_cliques(
        members.where(col("size") > block_size), unique_vectors, threshold
    )
    link_counts = materialize(
        _count_links(members, unique_vectors, cliques, threshold, block_size)
    )

    clique_stats = cliques.groupBy("clique").agg(
        F.sum("copies").alias("all"), F.min("id").alias("first")
    )
    clique_members = lookup_join(
        cliques, materialize(clique_stats), "clique", spread_by="id"
    )
    link_counts = link_counts.unionByName(
        clique_members.selectExpr("id", "`all` - copies AS n_links", "first")
    )

    links = link_counts.where("id != first").selectExpr("id AS node", "first AS other")
    link_totals = link_counts.groupBy(col("id").alias("original")).agg(
        F.sum("n_links").alias("n_links")
    )
    clustered = lookup_join(
        with_components(id_mapping, links),
        materialize(link_totals),
        "original",
        origin=id_mapping,
    )
    return clustered.selectExpr(
        "id AS vec_id",
        "copies - 1 + coalesce(n_links, 0) AS n_links",
        "component_id",
        "kept",
    )


def _compute_vector_metadata(embeddings: pa.Array) -> Columns:
    vectors = RaggedArray.of_lists(embeddings)
    valid_mask = (vectors.where(~np.isfinite(vectors.values)).lengths == 0) & (
        vectors.where(vectors.values != 0).lengths > 0
    )
    return {
        "digest": [
            xxhash.xxh3_128_digest(row) if is_valid else None
            for row, is_valid in zip(vectors, valid_mask)
        ],
        "width": [padded_width(length) for length in vectors.lengths.tolist()],
    }


def _normalize_vectors(embeddings: pa.Array) -> RaggedArray:
    """L2-normalize valid vectors, avoiding overflow and underflow."""
    vectors = RaggedArray.of_lists(embeddings)
    values = vectors.values.astype(np.float64)
    values /= np.maximum.reduceat(np.abs(values), vectors.offsets[:-1])[vectors.owners]
    norms = np.sqrt(RaggedArray(values**2, vectors.offsets).sums(np.float64))
    return RaggedArray(values / norms[vectors.owners], vectors.offsets)


def _assign_filter_buckets(
    unique_vectors: DataFrame, threshold: float, recall: float
) -> DataFrame:
    # Widths are powers of two, so there are few codes, each with at most 1,024 codewords per block.
    codes = {
        width: ProductCode.design(
            width,
            np.clip(count * _FILTERS_PER_VECTOR, *_FILTER_RANGE),
            threshold,
            recall,
        )
        for width, count in unique_vectors.groupBy("width").count().collect()
    }
    vector_filters = with_computed_columns(
        unique_vectors,
        "embedding",
        partial(_decode_filters, codes=codes),
        "filters array<long>",
        piece_size=_DECODE_BATCH_SIZE,
    )
    vector_filters = materialize(vector_filters.select("id", "filters"))
    return vector_filters.select(explode("filters").alias("bucket"), "id")


def _decode_filters(embeddings: pa.Array, codes: Mapping[int, ProductCode]) -> Columns:
    vectors = _normalize_vectors(embeddings)
    filter_lists = []
    for dimension in np.unique(vectors.lengths).tolist():
        matrix = vectors.values[(vectors.lengths == dimension)[vectors.owners]].reshape(
            -1, dimension
        )
        filters = codes[padded_width(dimension)].filters_of(matrix)
        bucket_keys = RaggedArray(
            filters.values + (dimension << _DIMENSION_SHIFT), filters.offsets
        )
        filter_lists.append(bucket_keys.to_lists())
    inverse_order = np.argsort(np.argsort(vectors.lengths, kind="stable"))
    return {"filters": pa.concat_arrays(filter_lists).take(inverse_order)}


def _find_cliques(
    hot_bucket_members: DataFrame, unique_vectors: DataFrame, threshold: float
) -> DataFrame:
    """Return (`id`, `copies`, `clique`) for vectors near the centroid of their largest bucket."""
    largest_buckets = hot_bucket_members.groupBy("id").agg(
        F.max(struct("size", "bucket"))["bucket"].alias("clique")
    )
    candidates = with_computed_columns(
        unique_vectors.join(largest_buckets, "id"),
        "embedding",
        lambda embeddings: {"unit": _normalize_vectors(embeddings).to_lists()},
        "unit array<double>",
    )
    candidates = materialize(candidates.drop("embedding"))
    grouped_coordinates = candidates.select("clique", posexplode("unit")).groupBy(
        "clique", "pos"
    )
    centroids = (
        grouped_coordinates.agg(F.sum("col").alias("total"))
        .groupBy("clique")
        .agg(expr("sort_array(collect_list(struct(pos, total))).total AS centre"))
    )

    def dot(left: str, right: str) -> str:
        return f"aggregate(zip_with({left}, {right}, (x, y) -> x * y), 0d, (s, x) -> s + x)"

    cosine = expr(
        f"try_divide({dot('unit', 'centre')}, sqrt({dot('centre', 'centre')}))"
    )
    half_angle_cosine = ((1 + threshold) / 2) ** 0.5 + _CLIQUE_MARGIN
    with_centroids = lookup_join(
        candidates, materialize(centroids), "clique", spread_by="id"
    )
    return materialize(
        with_centroids.where(cosine >= half_angle_cosine).select(
            "id", "copies", "clique"
        )
    )


def _count_links(
    members: DataFrame,
    unique_vectors: DataFrame,
    cliques: DataFrame,
    threshold: float,
    block_size: int,
) -> DataFrame:
    """Count non-clique links per tile as (`id`, `n_links`, `first` id of the local component)."""
    cliques = cliques.select("id", "clique")
    members = materialize(members.join(cliques, "id", "left"))
    main_cliques = members.where("clique IS NOT NULL").groupBy("bucket")
    main_cliques = materialize(main_cliques.agg(mode("clique").alias("main_clique")))
    flagged_members = lookup_join(
        members, main_cliques, "bucket", spread_by="id"
    ).selectExpr(
        "bucket", "id", "1 AS load", "coalesce(clique = main_clique, false) AS settled"
    )
    filters = members.groupBy("id", "clique").agg(
        collect_list("bucket").alias("filters")
    )
    return map_sorted_groups(
        tiles(materialize(flagged_members), block_size).join(
            unique_vectors.join(filters, "id"), "id"
        ),
        "tile",
        TILE_ORDER,
        partial(_count_tile_links, threshold=threshold),
        "id long, n_links long, first long",
    )


def _count_tile_links(tile: pa.RecordBatch, threshold: float) -> Columns:
    vectors = _normalize_vectors(tile["embedding"]).values.reshape(len(tile), -1)
    rows, columns, linked = get_tile_pairs(tile)
    linked &= vectors[rows] @ vectors[columns].T >= threshold
    if linked.any():
        filters = RaggedArray.of_lists(tile["filters"])
        earlier_filters = filters.where(filters.values < tile["bucket"][0].as_py())
        filter_indices, unique_filters = factorize(earlier_filters.values)
        earlier_filters = RaggedArray(filter_indices, earlier_filters.offsets)
        linked &= (
            count_intersections(
                earlier_filters.rows(rows),
                earlier_filters.rows(columns),
                len(unique_filters),
            )
            == 0
        )
        cliques = tile["clique"].fill_null(-1).to_numpy()
        linked &= (cliques[rows, None] != cliques[columns]) | (cliques[columns] < 0)

    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    counts = np.zeros(len(tile), np.int64)
    counts[rows] += linked @ copies[columns]
    counts[columns] += copies[rows] @ linked
    left, right = np.nonzero(linked)
    component_ids = ids[
        label_components(len(tile), left + rows.start, right + columns.start)
    ]
    return {
        "id": ids[counts > 0],
        "n_links": counts[counts > 0],
        "first": component_ids[counts > 0],
    }
