"""Tests for near-duplicate document detection against brute-force Jaccard similarity."""

from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from shopwright.llm import near_duplicates
from shopwright.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
    compute_similarity_sketches,
)
from shopwright.llm.queries import near_duplicate_documents
from shopwright.llm.support.arrays import RaggedArray, lengths_to_offsets
from shopwright.llm.support.buckets import tiles
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
    reference_connected_components,
    split_words,
)


def brute_force_duplicates(texts: dict) -> list[tuple]:
    def get_shingles(text):
        words = split_words((text or "").encode().lower().decode())
        return (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingles.items(), 2)
        if not a.isdisjoint(b) and 4 * len(a & b) >= 3 * len(a | b)
    ]
    labels = reference_connected_components(shingles, edges)
    return sorted(
        (doc_id, len(shingles[doc_id]), label, doc_id == label)
        for doc_id, label in labels.items()
    )


def build_sketches(sets, bins=128):
    return compute_similarity_sketches(
        RaggedArray(np.concatenate(sets), lengths_to_offsets([*map(len, sets)])), bins
    )


@pytest.fixture
def dealt(monkeypatch):
    """Capture the output of each `tiles` call: the rows that require pairwise comparison."""
    tile_dfs = []

    def spy_on_tiles(*args):
        tile_dfs.append(tiles(*args))
        return tile_dfs[-1]

    monkeypatch.setattr(near_duplicates, "tiles", spy_on_tiles)
    return tile_dfs


def test_sample_corpus_matches_brute_force(spark, medium_shop):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium_shop, "documents")
    }
    assert collect_rows(
        near_duplicate_documents(spark, medium_shop)
    ) == brute_force_duplicates(texts)


def test_handles_dense_clusters_chains_edge_cases_and_threshold_boundary(
    spark, as_if_large
):
    rng = Random(0)
    base_text = generate_text(rng, 150)
    long_text = generate_text(rng, 60_000)
    chain = [generate_text(rng, 200)]
    for _ in range(12):
        chain.append(replace_random_words(rng, chain[-1], 4))
    words = generate_text(rng, 104).split()
    texts = [
        *(replace_random_words(rng, base_text, rng.randint(0, 8)) for _ in range(150)),
        *EDGE_CASE_TEXTS * 2,
        *("ONE", "É", "é", "a b c d", "a  b\tc\nd", "a b c d e", "b c d e"),
        *chain,
        *(long_text, replace_random_words(rng, long_text, 100)),
        *(" ".join(part) for part in (words, words[:79], words[26:])),
    ]
    actual = collect_rows(
        cluster_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(block_size=8)
        )
    )
    assert actual == brute_force_duplicates(dict(enumerate(texts)))
    assert [row[1::2] for row in actual[-3:]] == [(100, True), (75, False), (74, True)]


def test_large_cluster_avoids_all_pairs_comparison(spark, dealt):
    rng = Random(1)
    base_text = generate_text(rng, 200)
    texts = [replace_random_words(rng, base_text, 2) for _ in range(3_000)]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_size=32)
    )
    assert clusters_df.where("kept").count() == 1
    assert dealt[0].count() < len(texts)


def test_similar_templates_avoid_cross_cluster_comparison(spark, dealt):
    rng = Random(2)
    prefix = generate_text(rng, 160)
    templates = [f"{prefix} {generate_text(rng, 40)}" for _ in range(3)]
    texts = [
        replace_random_words(rng, template, 1)
        for template in templates
        for _ in range(700)
    ]
    clusters_df = cluster_near_duplicates(
        make_documents(spark, texts), SimilarityConfig(block_size=32)
    )
    assert collect_rows(clusters_df.groupBy("component_id").count()) == [
        (0, 700),
        (700, 700),
        (1_400, 700),
    ]
    # Small neighbourhoods are still compared. Comparing two clusters would replicate each text to over 20 tiles.
    assert dealt[0].count() < 5 * len(texts)


def test_single_link_between_border_documents_merges_clusters(spark, as_if_large):
    rng = Random(3)
    prefix = generate_text(rng, 160)
    suffixes = [generate_text(rng, 40) for _ in range(3)]
    texts = [
        f"{prefix} {suffix} {generate_text(rng, 1)}"
        for suffix in suffixes
        for _ in range(40)
    ]
    # Add two bridge documents that match each other but only one cluster each.
    half_suffixes = [" ".join(suffix.split()[:20]) for suffix in suffixes]
    texts += [
        f"{prefix} {suffixes[0]} {half_suffixes[1]}",
        f"{prefix} {suffixes[1]} {half_suffixes[0]}",
    ]
    actual = collect_rows(
        cluster_near_duplicates(
            make_documents(spark, texts), SimilarityConfig(block_size=8)
        )
    )
    assert actual == brute_force_duplicates(dict(enumerate(texts)))
    assert [doc_id for doc_id, *_, kept in actual if kept] == [0, 80]
    assert (
        sum(kept for *_, kept in brute_force_duplicates(dict(enumerate(texts[:-1]))))
        == 3
    )


def test_sketches_have_no_empty_bins_and_are_independent_of_batch_and_order():
    rng = np.random.default_rng(0)
    sets = [rng.integers(2**62, size=size) for size in (1, 2, 7, 128, 5_000)]
    batch_sketches = build_sketches(sets)
    assert (batch_sketches < np.iinfo(np.uint64).max).all()
    assert (
        batch_sketches == [build_sketches([hashes[::-1]])[0] for hashes in sets]
    ).all()


@pytest.mark.parametrize("size", [4, 40, 2_000])
def test_sketches_estimate_jaccard_as_precisely_as_independent_hashes(size):
    unions = np.random.default_rng(size).integers(2**62, size=(400, size))
    estimates = (
        build_sketches(unions) == build_sketches(unions[:, : size * 3 // 4])
    ).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.75, abs=0.006)
    assert estimates.var() <= 1.15 * 0.75 * 0.25 / 128


def test_deduplication_keeps_all_columns_and_one_row_per_id(spark):
    rows = [
        ("x", 2, "a b"),
        ("x", 2, "a b"),
        ("y", 3, "A B"),
        ("z", None, "c"),
        (None, 4, None),
    ]
    rows += [("low", 5, "d"), ("high", 5, "e")]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, rows, "kept string, doc_id long, text string")
    )
    assert deduplicated_df.columns == ["kept", "doc_id", "text"]
    assert collect_rows(deduplicated_df) == [
        ("high", 5, "e"),
        ("x", 2, "a b"),
        (None, 4, None),
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(
        make_documents(spark, []).withColumn("id", lit(1))
    ).isEmpty()
