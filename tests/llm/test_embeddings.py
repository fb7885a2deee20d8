"""Tests for near-duplicate embedding detection against brute-force cosine similarity."""

from functools import reduce

import numpy as np
import pytest

from shopwright.llm import embeddings
from shopwright.llm.embeddings import cluster_embeddings
from shopwright.llm.product_code import ProductCode
from shopwright.llm.queries import near_duplicate_embeddings
from shopwright.llm.support.buckets import tiles
from shopwright.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import read_sample_rows, reference_connected_components


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def random_vectors_with_cosines(rng, vectors, cosines):
    """Return random unit vectors with the given cosine similarities to `vectors`."""
    vectors, orthogonal = l2_normalize(vectors), rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        orthogonal - vectors * np.sum(orthogonal * vectors, axis=1, keepdims=True)
    )
    cosines = np.reshape(cosines, (-1, 1))
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def table(spark, vectors, element_type="float"):
    rows = [(n, None if v is None else list(v), "clash") for n, v in enumerate(vectors)]
    return materialize(
        make_df(spark, rows, f"vec_id long, embedding array<{element_type}>, id string")
    )


def brute_force_duplicates(vectors):
    vectors = l2_normalize(np.float64(vectors))
    adjacency = (vectors @ vectors.T >= 0.95) & ~np.eye(len(vectors), dtype=bool)
    labels = reference_connected_components(
        range(len(vectors)), np.argwhere(np.triu(adjacency)).tolist()
    )
    return [
        (n, int(adjacency[n].sum()), label, n == label) for n, label in labels.items()
    ]


def test_list_decoding_finds_exactly_the_directions_above_threshold():
    code = ProductCode.design(64, 1.1e6, 0.95, 0.9)
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((20, 50)))
    scores = code.block_scores(vectors)
    assert len(scores) == 3
    for row, filter_ids in enumerate(code.filters_of(vectors)):
        dot_products = reduce(np.add.outer, [block[row] for block in scores]).ravel()
        threshold = min(code.threshold, np.sort(dot_products)[-code.least_filters])
        assert set(np.flatnonzero(dot_products >= threshold)) <= set(filter_ids)
        assert dot_products[filter_ids].min() > threshold - 1e-5


@pytest.mark.parametrize("dimensions", [64, 384])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions):
    rng = np.random.default_rng(dimensions)
    originals = rng.standard_normal((1_500, dimensions))
    cosines = np.repeat([0.9501, 0.9499], [1_000, 500])
    vectors = np.float32(
        [*originals, *random_vectors_with_cosines(rng, originals, cosines)]
    )
    actual_degrees = np.array(
        [row[1] for row in collect_rows(cluster_embeddings(table(spark, vectors)))]
    )
    expected_degrees = np.array([row[1] for row in brute_force_duplicates(vectors)])
    assert expected_degrees.sum() == 2_000
    assert (actual_degrees <= expected_degrees).all()
    assert actual_degrees.sum() >= 0.97 * expected_degrees.sum()


def test_links_are_counted_once_for_dense_clusters_and_duplicates(spark, as_if_large):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((3, 64)).repeat([200, 60, 5], axis=0)
    members = random_vectors_with_cosines(
        rng, centres, rng.uniform(0.96, 1, len(centres))
    )
    vectors = np.float32(
        [*members, *members[::7], *members[:3] * 8, *[members[9]] * 40]
    )
    actual = cluster_embeddings(table(spark, vectors), recall=1, block_size=16)
    actual, expected = collect_rows(actual), brute_force_duplicates(vectors)
    assert [row[2:] for row in actual] == [row[2:] for row in expected]
    assert all(
        actual_row[1] <= expected_row[1]
        for actual_row, expected_row in zip(actual, expected)
    )
    assert sum(row[1] for row in actual) >= 0.995 * sum(row[1] for row in expected)


def test_tight_cluster_links_are_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tile_dfs = []

    def spy_on_tiles(*args):
        tile_dfs.append(tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(embeddings, "tiles", spy_on_tiles)
    rng = np.random.default_rng(2)
    vectors = random_vectors_with_cosines(
        rng, rng.standard_normal((1, 64)).repeat(2_000, axis=0), 0.995
    )
    clusters_df = cluster_embeddings(table(spark, np.float32(vectors)))
    assert set(collect_rows(clusters_df, "n_links", "component_id")) == {(1_999, 0)}
    assert tile_dfs[0].isEmpty()


def test_invalid_vectors_and_mismatched_dimensions_are_not_linked(spark):
    invalid = [None, [], [0.0, 0.0], [1.0, None], [1.0, np.nan], [1.0, np.inf]] * 2
    valid = [
        [1e300, 1e300],
        [1.0, 1.0, 0.0],
        [1e-300, 1e-300],
        [-1.0, -1.0],
        [2.0, 2.0, 0.1],
    ]
    vectors_df = table(spark, invalid + valid, "double")
    null_id_df = make_df(spark, [(None, [1.0, 1.0], "")], vectors_df.schema.toDDL())
    assert collect_rows(
        cluster_embeddings(vectors_df.union(vectors_df).union(null_id_df))
    ) == [
        *((n, 0, n, True) for n in range(12)),
        *((12, 1, 12, True), (13, 1, 13, True), (14, 1, 12, False)),
        *((15, 0, 15, True), (16, 1, 13, False)),
    ]


def test_sample_embeddings_match_brute_force(spark, small_shop):
    rows = sorted(
        read_sample_rows(small_shop, "embeddings"), key=lambda row: row["vec_id"]
    )
    expected = brute_force_duplicates([row["embedding"] for row in rows])
    assert collect_rows(near_duplicate_embeddings(spark, small_shop)) == expected


def test_empty_input_returns_no_clusters(spark):
    assert cluster_embeddings(table(spark, [])).isEmpty()
