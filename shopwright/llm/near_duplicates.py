"""Detect near-duplicate documents using MinHash sketches of their word shingles.

The sketch follows Dahlgaard, Knudsen and Thorup, "Fast Similarity Sketching" (2017). Each round
hashes every shingle to one bin, and each bin keeps the minimum value from its earliest round. A
long text fills all bins in one or two rounds, and a short one needs at most twice as many rounds as
there are bins. The fraction of equal bins obeys the same Chernoff bounds as independent MinHashes.

Sketches only generate candidates: documents that match on an LSH band are verified against their
full shingle sets.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bitwise_not, ceil, col, explode, lit, max_by, struct

from shopwright.llm.crowds import get_hub_links, prune_hub_clusters, prune_hot_buckets
from shopwright.llm.support.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mark_run_starts,
    factorize,
    mix64,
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
from shopwright.llm.support.words import Words
from shopwright.operators.joins import lookup_join
from shopwright.operators.sizing import broadcast_if_small
from shopwright.sources.scratch import materialize

# A shingle set larger than this counts as multiple documents when sizing blocks.
_SHINGLES_PER_LOAD = 2048
_EMPTY_BIN = np.iinfo(np.uint64).max
_ROUND_BITS = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Attributes:
        threshold: the minimum Jaccard similarity for linking two documents.
        bands, band_width: a pair with similarity s is missed with a probability of about
            (1 - s ** band_width) ** bands, by default 5 in a million at the threshold.
        block_size: the number of documents per block when comparing a hot bucket.
    """

    shingle_words: int = 5
    threshold: Fraction = Fraction(3, 4)
    bands: int = 32
    band_width: int = 4
    block_size: int = 256

    def __post_init__(self) -> None:
        if not 0 < 2 * self.bands * self.band_width <= 1 << _ROUND_BITS:
            raise ValueError(f"A sketch has from 1 to {1 << _ROUND_BITS - 1} bins.")

    def reached(self, intersection_size, size, other_size):
        """Return whether the Jaccard similarity meets the threshold. Accepts columns or arrays."""
        ratio = Fraction(self.threshold).limit_denominator()
        return (
            intersection_size * ratio.denominator
            >= (size + other_size - intersection_size) * ratio.numerator
        )


def cluster_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Cluster documents (`doc_id`, `text`) into connected components of near duplicates.

    Each document is represented by its distinct shingles after ASCII lowercasing. A text shorter
    than `shingle_words` forms one shingle; a text that is null or has no words has none and is never
    linked. Shingles are compared by 64-bit hash. Texts are not truncated, and other columns are
    ignored. Rows with a null id are dropped, and duplicate ids are resolved by keeping the text
    that sorts last.

    Returns one row per document with `doc_id`, `n_shingles`, `component_id` (the smallest id in its
    cluster) and `kept` (whether `doc_id` equals `component_id`).
    """
    docs = deduplicate_by_id(
        docs.selectExpr("bigint(doc_id) AS id", "text"), "id", "text"
    )
    sketches = with_computed_columns(
        docs,
        "text",
        partial(_compute_signatures, similarity=similarity),
        "n_shingles long, digest binary, bands array<long>",
    )
    sketches = materialize(sketches.drop("text"))
    id_mapping = with_canonical_ids(sketches.drop("bands"))

    duplicate_ids = broadcast_if_small(id_mapping.where("id != original").select("id"))
    unique_sketches = sketches.join(duplicate_ids, "id", "left_anti")
    memberships = unique_sketches.where("n_shingles > 0").select(
        explode("bands").alias("bucket"), "id"
    )
    members = _merge_buckets_by_hub(filter_shared_buckets(memberships))
    candidates = broadcast_if_small(materialize(members.select("id").distinct()))
    shingle_sets = with_computed_columns(
        docs.join(candidates, "id", "left_semi"),
        "text",
        lambda texts: {
            "shingles": compute_shingle_sets(texts, similarity.shingle_words).to_lists()
        },
        "shingles array<long>",
    )
    shingle_sets = materialize(
        shingle_sets.selectExpr("id", "shingles", "bigint(size(shingles)) AS size")
    )

    clustered = with_components(
        id_mapping, _find_verified_links(members, shingle_sets, similarity)
    )
    return clustered.selectExpr("id AS doc_id", "n_shingles", "component_id", "kept")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns."""
    docs = deduplicate_by_id(docs, "doc_id", "text")
    duplicate_ids = (
        cluster_near_duplicates(docs, similarity).where("NOT kept").select("doc_id")
    )
    deduplicated = docs.join(
        broadcast_if_small(materialize(duplicate_ids)), "doc_id", "left_anti"
    )
    return deduplicated.select(docs["*"])


def compute_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct hashes of each text's shingles."""
    words, vocabulary = Words.of(pc.ascii_lower(texts)).numbered()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary.to_pylist()), np.uint64
    )
    hashes = np.append(hashes[words.values], np.zeros(shingle_words, np.uint64))

    total_words = len(words.values)
    remaining = np.repeat(words.offsets[1:], words.lengths) - np.arange(total_words)
    shingles = np.zeros(total_words, np.uint64)
    for offset in range(shingle_words):
        shingles *= GOLDEN_GAMMA
        np.add(
            shingles,
            hashes[offset : offset + total_words],
            out=shingles,
            where=remaining > offset,
        )
    is_complete = remaining >= np.repeat(
        np.minimum(words.lengths, shingle_words), words.lengths
    )

    shingle_sets = RaggedArray(shingles.view(np.int64), words.offsets).where(
        is_complete
    )
    for row in shingle_sets:
        row.sort()
    return shingle_sets.where(mark_run_starts(shingle_sets.values, shingle_sets.owners))


def compute_similarity_sketches(sets: RaggedArray, num_bins: int) -> np.ndarray:
    """Return a sketch of `num_bins` values per set. Only empty sets leave bins unfilled."""
    sketches = np.full((len(sets), num_bins), _EMPTY_BIN)
    elements = sets.values.view(np.uint64)
    set_indices = sets.owners
    completed_rounds = 0
    while len(elements):
        # Later rounds never overwrite a value, so small sets can run them in growing batches.
        rounds = np.arange(
            completed_rounds,
            min(2 * completed_rounds + 1, 2 * num_bins),
            dtype=np.uint64,
        )[:, None]
        hashes = mix64(elements + rounds * GOLDEN_GAMMA)
        bin_indices = ((hashes >> np.uint64(32)) * np.uint64(num_bins)) >> np.uint64(32)
        # Each round in the second half assigns all elements to one bin, a different one per round.
        is_fixed_bin = rounds[:, 0] >= num_bins
        bin_indices[is_fixed_bin] = rounds[is_fixed_bin] - np.uint64(num_bins)
        values = rounds << np.uint64(64 - _ROUND_BITS) | hashes & (
            _EMPTY_BIN >> _ROUND_BITS
        )
        flat_indices = set_indices * num_bins + bin_indices.view(np.int64)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())

        has_empty_bins = (sketches == _EMPTY_BIN).any(axis=1)[set_indices]
        elements = elements[has_empty_bins]
        set_indices = set_indices[has_empty_bins]
        completed_rounds = completed_rounds + len(rounds)
    return sketches


def _compute_signatures(texts: pa.Array, similarity: SimilarityConfig) -> Columns:
    shingle_sets = compute_shingle_sets(texts, similarity.shingle_words)
    sketches = compute_similarity_sketches(
        shingle_sets, similarity.bands * similarity.band_width
    )
    band_keys = np.arange(similarity.bands, dtype=np.uint64) * GOLDEN_GAMMA
    for values in np.split(sketches, similarity.band_width, axis=1):
        band_keys = mix64(band_keys + values)
    return {
        "n_shingles": shingle_sets.lengths,
        "digest": [
            xxhash.xxh3_128_digest(row) if len(row) else None for row in shingle_sets
        ],
        "bands": pa.FixedSizeListArray.from_arrays(
            band_keys.view(np.int64).ravel(), similarity.bands
        ),
    }


def _merge_buckets_by_hub(buckets: DataFrame) -> DataFrame:
    """Merge buckets that share a hub, using the hub's id as the new `bucket` key.

    The hub is the member with the largest total bucket size, which makes it representative of its
    near duplicates. Each shingle set is then shuffled once per merged bucket instead of per band.
    """
    collision_counts = materialize(
        buckets.groupBy("id").agg(F.sum("size").alias("company"))
    )
    hub_id = max_by("id", struct("company", bitwise_not("id"))).alias("hub")
    hubs = materialize(
        buckets.join(collision_counts, "id").groupBy("bucket").agg(hub_id)
    )
    merged = lookup_join(buckets, hubs, "bucket", spread_by="id")
    return materialize(merged.selectExpr("hub AS bucket", "id").distinct())


def _find_verified_links(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return verified links that give the same components as comparing all pairs in each bucket."""
    load = ceil(col("size") / _SHINGLES_PER_LOAD)
    members = members.join(shingle_sets.select("id", "size"), "id")
    members = materialize(members.withColumns({"load": load, "settled": lit(False)}))
    bucket_stats = members.groupBy("bucket").agg(
        F.sum("load").alias("total"), F.min("size").alias("least_size")
    )
    hot_buckets = materialize(bucket_stats.where(col("total") > similarity.block_size))
    if hot_buckets.isEmpty():
        return _find_links_by_tile(members, shingle_sets, similarity)
    pruned_members = prune_hot_buckets(
        members, hot_buckets, shingle_sets, similarity.reached
    )
    members = prune_hub_clusters(
        pruned_members, shingle_sets, similarity.reached, similarity.block_size
    )
    return _find_links_by_tile(members, shingle_sets, similarity).union(
        get_hub_links(pruned_members)
    )


def _find_links_by_tile(
    members: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    tile_assignments = broadcast_if_small(
        materialize(tiles(members, similarity.block_size).drop("bucket"))
    )
    return map_sorted_groups(
        shingle_sets.select("id", "shingles").join(tile_assignments, "id"),
        "tile",
        TILE_ORDER,
        partial(_link_tile, similarity=similarity),
        "node long, other long",
    )


def _link_tile(tile: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    """Compare a tile's shingle sets exactly and link each document to the first in its component."""
    shingle_sets = RaggedArray.of_lists(tile["shingles"])
    shingle_indices, unique_shingles = factorize(shingle_sets.values)
    encoded_sets = RaggedArray(shingle_indices, shingle_sets.offsets)
    rows, columns, candidate_mask = get_tile_pairs(tile)
    intersection_sizes = count_intersections(
        encoded_sets.rows(rows), encoded_sets.rows(columns), len(unique_shingles)
    )
    linked = similarity.reached(
        intersection_sizes,
        shingle_sets.lengths[rows, None],
        shingle_sets.lengths[columns],
    )
    left, right = np.nonzero(linked & candidate_mask)
    ids = tile["id"].to_numpy()
    component_ids = ids[
        label_components(len(ids), left + rows.start, right + columns.start)
    ]
    return {
        "node": ids[ids != component_ids],
        "other": component_ids[ids != component_ids],
    }
