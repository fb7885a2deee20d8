"""Exact substring deduplication using run-length indexes of the corpus.

A *window* is a substring of the minimum length that counts as a repeat. The corpus is too large to
index on one machine, so it is partitioned into blocks that co-locate identical windows:

1. A window's *anchor* is its minimizer, the smallest hash of its short substrings. Adjacent windows
   with the same anchor form a *fragment*, of which only the anchor and position are shuffled.
2. Fragments with a unique anchor cannot repeat. The rest get a *route*, a partition key determined
   by the anchor alone. A rare anchor is routed by the region of its first occurrence, so a copied
   passage is shuffled as one contiguous *span* to the same block as its source.
3. Each task builds a run-length index over a block of spans, which is repetitive by construction,
   streams its matching statistics, and marks each window linked to an earlier one by long matches.

An anchor too frequent for one block is salted across several. The windows left unmarked there,
one per distinct string per block, are then compared across blocks by 128-bit digest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    isnull,
    lit,
    pmod,
    row_number,
    struct,
    when,
    xxhash64,
)

from shopwright.llm.run_index import RunLengthIndex
from shopwright.llm.support.arrays import (
    GOLDEN_GAMMA,
    RaggedArray,
    mark_run_starts,
    factorize,
    mix64,
    sliding_uint64_view,
    lengths_to_offsets,
    ragged_ranges,
    label_components,
)
from shopwright.llm.support.identity import deduplicate_by_id
from shopwright.llm.support.tasks import (
    Columns,
    map_partitions,
    map_sorted_groups,
    iter_chunks,
)
from shopwright.operators.sizing import get_shuffle_partitions
from shopwright.sources.scratch import materialize

_ANCHOR_BYTES = 32
_FRAGMENT_WINDOWS = 4096
_REGION_BYTES = 2048
# Approximate number of rare anchors per region. They are all routed to the same block.
_ANCHORS_PER_REGION = 64
_SEPARATOR_BYTES = 4

_HASH_BATCH_SIZE = 1 << 17
_CHUNKS_PER_PACK = 256
_FRAGMENTS_PER_SHARD = 250_000
_SAMPLE_ONE_IN = 64
_MAX_HOT_ANCHORS = 200_000


@dataclass(frozen=True)
class _ShardLayout:
    """Partitioning plan for the corpus. Only `window` affects the result."""

    window: int
    block_bytes: int
    shards: int
    hot_anchors: np.ndarray
    hot_bytes: np.ndarray

    def estimated_bytes(self, anchors: np.ndarray) -> np.ndarray:
        """Return the estimated total fragment size for each hot anchor, and 0 for other anchors."""
        indices = self.hot_anchors.searchsorted(anchors)
        is_hot = np.append(self.hot_anchors, 0)[indices] == anchors
        return np.append(self.hot_bytes, 0)[indices] * is_hot


def remove_repeats(
    docs: DataFrame, window: int = 100, block_bytes: int = 1 << 18
) -> DataFrame:
    """Remove from documents (`doc_id`, `text`) every `window`-byte substring that occurs earlier.

    Occurrences are ordered by document ID, then start offset. Texts are processed in full as UTF-8,
    with null treated as empty. Matches never cross documents, may overlap their earlier occurrence,
    and are found in the original input, not in the text left after removal. Other columns are
    ignored.

    Args:
        window: the minimum repeat length in bytes, at least 8.
        block_bytes: the approximate amount of text per index. Does not affect the result.

    Returns one row per document with `doc_id`, `n_bytes`, `removed` (the maximal removed spans, as
    `start` and exclusive `end`) and `kept` (the remaining bytes). A span boundary may fall inside a
    multi-byte character.
    """
    if window < 8:
        raise ValueError("A window has at least 8 bytes.")
    docs = docs.selectExpr("bigint(doc_id) AS id", "binary(text) AS text")
    docs = deduplicate_by_id(docs, "id", "text")
    layout = _plan_layout(docs, window, block_bytes)

    shards = map_partitions(
        docs,
        partial(_pack_fragments_by_shard, layout=layout),
        "shard long, anchor array<long>, id array<long>, start array<int>, count array<short>,"
        "recurs array<boolean>",
    )
    routed_fragments = map_sorted_groups(
        shards,
        "shard",
        (),
        partial(_route_fragments, layout=layout),
        "id long, start int, count int, route long",
    )

    # Both joins reuse the same shuffle of the texts.
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    texts = docs.repartition(num_partitions, "id")

    def join_with_texts(runs: DataFrame, how: str) -> DataFrame:
        runs_agg = collect_list(struct(*runs.columns[1:])).alias("runs")
        return texts.join(
            runs.repartition(num_partitions, "id").groupBy("id").agg(runs_agg),
            "id",
            how,
        )

    spans = map_partitions(
        join_with_texts(routed_fragments, "inner"),
        partial(_extract_spans, window=window),
        "route long, id long, start int, text binary",
    )
    candidates = map_sorted_groups(
        spans,
        "route",
        (),
        partial(_mark_repeated_windows, window=window),
        "id long, start int, count int, digest binary",
        block_bytes,
    )
    # Rows with a null digest are confirmed repeats. For each digest, all but the first row repeat.
    digest_window = Window.partitionBy("digest", when(isnull("digest"), col("id")))
    repeats = candidates.withColumn(
        "turn", row_number().over(digest_window.orderBy("id", "start"))
    )
    repeats = repeats.where("digest IS NULL OR turn > 1").select("id", "start", "count")
    return map_partitions(
        join_with_texts(repeats, "left"),
        partial(_remove_repeated_spans, window=window),
        "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary",
    )


def _plan_layout(docs: DataFrame, window: int, block_bytes: int) -> _ShardLayout:
    """Sample the documents to choose the shard count and find the hot anchors that need salting."""
    sampled_fragments = map_partitions(
        docs.where(pmod(xxhash64("id"), lit(_SAMPLE_ONE_IN)) == 0),
        lambda batches: (
            _split_into_fragments(chunk, window)
            for chunk in iter_chunks(batches, "text")
        ),
        "anchor long, count short",
    )
    estimated_bytes = F.sum(col("count") + window - 1) * _SAMPLE_ONE_IN
    anchors = materialize(
        sampled_fragments.groupBy("anchor").agg(estimated_bytes.alias("bytes"))
    )
    hot_anchors = anchors.where(col("bytes") > 4 * block_bytes).orderBy(
        desc("bytes"), "anchor"
    )
    hot_anchors = hot_anchors.limit(_MAX_HOT_ANCHORS).toArrow().sort_by("anchor")
    num_shards = max(
        anchors.count() * _SAMPLE_ONE_IN // _FRAGMENTS_PER_SHARD,
        4 * get_shuffle_partitions(docs.sparkSession),
    )
    return _ShardLayout(
        window,
        block_bytes,
        num_shards,
        hot_anchors["anchor"].to_numpy(),
        hot_anchors["bytes"].to_numpy(),
    )


def _anchor_length(window: int) -> int:
    return min(_ANCHOR_BYTES, max(8, 1 << (window.bit_length() - 2)))


def _split_into_fragments(docs: pa.RecordBatch, window: int) -> dict[str, np.ndarray]:
    """Split a batch of documents into fragments of `count` consecutive windows from `start`.

    A fragment can contain an internal repeat only if its anchor `recurs` within it.
    """
    texts = RaggedArray.of_bytes(docs["text"])
    ngram_hashes = sliding_uint64_view(texts.values) * GOLDEN_GAMMA
    ngram_size = 8
    while ngram_size < _anchor_length(window):
        ngram_hashes = mix64(ngram_hashes[:-ngram_size]) + ngram_hashes[ngram_size:]
        ngram_size *= 2
    max_offset = window - ngram_size
    anchors = _sliding_extreme(np.minimum, ngram_hashes, max_offset + 1)
    # An n-gram is an anchor if its hash equals the maximum anchor of the windows containing it.
    max_anchors = _sliding_extreme(
        np.maximum, np.pad(anchors, max_offset), max_offset + 1
    )[: len(ngram_hashes)]
    occurrences = ngram_hashes[ngram_hashes == max_anchors]

    window_counts = np.maximum(texts.lengths - window + 1, 0)
    is_boundary = np.zeros(len(texts.values) + 1, bool)
    is_boundary[: len(anchors)] = mark_run_starts(anchors)
    is_boundary[texts.offsets] = is_boundary[texts.offsets[:-1] + window_counts] = True
    positions = np.flatnonzero(is_boundary)
    # Only periodic text keeps the same anchor long enough to need further splitting.
    parts = ragged_ranges(0, -(-np.diff(positions) // _FRAGMENT_WINDOWS))
    positions = positions[parts.owners] + parts.values * _FRAGMENT_WINDOWS
    counts = np.diff(positions, append=len(texts.values))
    doc_indices = texts.offsets.searchsorted(positions, "right") - 1
    starts = positions - texts.offsets[doc_indices]
    has_full_window = starts < window_counts[doc_indices]
    positions = positions[has_full_window]
    counts = counts[has_full_window]
    return {
        "anchor": anchors[positions].view(np.int64),
        "id": docs["id"].to_numpy()[doc_indices[has_full_window]],
        "start": starts[has_full_window].astype(np.int32),
        "count": counts.astype(np.int16),
        "recurs": np.isin(
            anchors[positions], occurrences[~mark_run_starts(occurrences)]
        ),
    }


def _sliding_extreme(reducer: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """Return the rolling minimum or maximum over `width` consecutive values."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = reducer(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_rows(*columns: np.ndarray) -> np.ndarray:
    """Hash rows of integers to non-negative integers."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for column in columns:
        hashes = mix64(hashes + column.astype(np.uint64) + GOLDEN_GAMMA)
    return (hashes >> np.uint64(1)).view(np.int64)


def _pack_fragments_by_shard(
    batches: Iterator[pa.RecordBatch], layout: _ShardLayout
) -> Iterator[Columns]:
    """Pack batches of fragments into one row per shard, salting hot anchors by document ID."""
    chunks = iter_chunks(batches, "text", _HASH_BATCH_SIZE)
    for parts in batched(
        (_split_into_fragments(chunk, layout.window) for chunk in chunks),
        _CHUNKS_PER_PACK,
    ):
        fragments = {
            name: np.concatenate([part[name] for part in parts]) for name in parts[0]
        }
        is_hot = layout.estimated_bytes(fragments["anchor"]) > 0
        shard_ids = (
            _hash_rows(fragments["anchor"], fragments["id"] * is_hot) % layout.shards
        )
        order = np.argsort(shard_ids, kind="stable")
        shard_starts = np.flatnonzero(mark_run_starts(shard_ids[order]))
        offsets = np.append(shard_starts, len(order))
        packed = {
            name: RaggedArray(values[order], offsets).to_lists()
            for name, values in fragments.items()
        }
        yield {"shard": shard_ids[order[shard_starts]], **packed}


def _route_fragments(shard: pa.RecordBatch, layout: _ShardLayout) -> Columns:
    """Assign a route to each fragment that may contain a repeat. Odd routes mark salted anchors."""
    anchors, ids, starts, counts = (
        shard[name].flatten().to_numpy().astype(np.int64)
        for name in ("anchor", "id", "start", "count")
    )
    anchor_codes, _ = factorize(anchors)
    estimates = layout.estimated_bytes(anchors)
    recurs = RaggedArray.of_lists(shard["recurs"]).values
    selected = np.flatnonzero(
        (np.bincount(anchor_codes)[anchor_codes] > 1) | recurs | (estimates > 0)
    )
    selected = selected[np.lexsort((starts[selected], ids[selected]))]
    anchors = anchors[selected]
    ids = ids[selected]
    starts = starts[selected]
    counts = counts[selected]

    _, first_indices, anchor_codes = np.unique(
        anchors, return_index=True, return_inverse=True
    )
    sizes = np.bincount(anchor_codes, counts + layout.window - 1).astype(np.int64)[
        anchor_codes
    ]
    sizes = np.where(estimates[selected] > 0, estimates[selected], sizes)
    num_splits = -(-sizes // layout.block_bytes)
    routes = np.where(
        sizes * _ANCHORS_PER_REGION <= layout.block_bytes,
        _hash_rows(ids[first_indices], starts[first_indices] // _REGION_BYTES)[
            anchor_codes
        ],
        _hash_rows(anchors, _hash_rows(ids, starts) % num_splits),
    )
    return {
        "id": ids,
        "start": starts,
        "count": counts,
        "route": routes & ~1 | (num_splits > 1),
    }


def _flatten_runs(docs: pa.RecordBatch) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Flatten the `runs` list column, returning each run's document row index and its fields."""
    runs = docs["runs"].flatten()
    doc_indices = np.repeat(
        np.arange(len(docs)), docs["runs"].value_lengths().fill_null(0)
    )
    return doc_indices, {
        field.name: runs.field(field.name).to_numpy() for field in runs.type
    }


def _extract_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[Columns]:
    for docs in iter_chunks(batches, "text"):
        texts = RaggedArray.of_bytes(docs["text"])
        doc_indices, runs = _flatten_runs(docs)
        order = np.lexsort((runs["start"], doc_indices))
        doc_indices, starts, counts, routes = (
            column[order] for column in (doc_indices, *runs.values())
        )
        gaps = starts - lengths_to_offsets(counts)[:-1]
        first_indices = np.flatnonzero(
            mark_run_starts(doc_indices, routes, gaps, starts // _FRAGMENT_WINDOWS)
        )
        lengths = np.add.reduceat(counts, first_indices) + window - 1
        positions, text_bytes = (
            texts.offsets[doc_indices[first_indices]] + starts[first_indices],
            texts.values.tobytes(),
        )
        yield {
            "route": routes[first_indices],
            "id": docs["id"].take(doc_indices[first_indices]),
            "start": starts[first_indices],
            "text": [
                text_bytes[start:end]
                for start, end in zip(positions, positions + lengths)
            ],
        }


def _mark_repeated_windows(block: pa.RecordBatch, window: int) -> Columns:
    """Return runs of repeated windows, plus digests of windows that need a cross-block check."""
    block = block.sort_by([("id", "ascending"), ("start", "ascending")])
    spans = RaggedArray.of_bytes(block["text"])
    # Append each span's index as a separator so that matches cannot extend into the next span.
    separators = np.arange(len(block), dtype=f"u{_SEPARATOR_BYTES}").view(np.uint8)
    text = np.insert(
        spans.values, spans.offsets[1:].repeat(_SEPARATOR_BYTES), separators
    )
    offsets = lengths_to_offsets(spans.lengths + _SEPARATOR_BYTES)

    pointers, lengths = RunLengthIndex.build(text).matching_statistics(window)
    full_matches = np.flatnonzero(lengths == window)
    windows = ragged_ranges(offsets[:-1], spans.lengths - window + 1)
    components = label_components(len(text), full_matches, pointers[full_matches])[
        windows.values
    ]
    # Text bytes can collide with a separator, so only valid windows count as first occurrences.
    first_positions = np.full(len(text), len(text))
    np.minimum.at(first_positions, components, windows.values)
    is_repeat = first_positions[components] < windows.values

    repeats = windows.values[is_repeat]
    run_starts = np.flatnonzero(mark_run_starts(repeats - np.arange(len(repeats))))
    is_salted = block["route"].to_numpy() % 2 == 1
    unresolved = windows.values[~is_repeat & is_salted[windows.owners]]
    digests = [
        xxhash.xxh3_128_digest(text[pos : pos + window]) for pos in unresolved.tolist()
    ]
    positions = np.append(repeats[run_starts], unresolved)
    span_indices = offsets.searchsorted(positions, "right") - 1
    return {
        "id": block["id"].take(span_indices),
        "start": block["start"].to_numpy()[span_indices]
        + positions
        - offsets[span_indices],
        "count": np.append(
            np.diff(run_starts, append=len(repeats)), np.ones_like(unresolved)
        ),
        "digest": [None] * len(run_starts) + digests,
    }


def _remove_repeated_spans(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[Columns]:
    for docs in iter_chunks(batches, "text"):
        texts = RaggedArray.of_bytes(docs["text"])
        doc_indices, runs = _flatten_runs(docs)
        order = np.lexsort((runs["start"], doc_indices))
        starts = texts.offsets[doc_indices] + runs["start"][order]
        ends = starts + runs["count"][order] + window - 1
        # Window runs are disjoint, so their ends are sorted too. Merge overlapping/adjacent spans.
        is_new_span = mark_run_starts(doc_indices) | (starts > np.roll(ends, 1))
        doc_indices = doc_indices[is_new_span]
        starts = starts[is_new_span]
        ends = ends[np.roll(is_new_span, -1)]

        boundaries = np.column_stack([starts, ends]).ravel()
        lengths = np.diff(boundaries, prepend=0, append=len(texts.values))
        keep_mask = np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)
        spans = pa.StructArray.from_arrays(
            [starts - texts.offsets[doc_indices], ends - texts.offsets[doc_indices]],
            ["start", "end"],
        )
        span_offsets = lengths_to_offsets(np.bincount(doc_indices, minlength=len(docs)))
        yield {
            "doc_id": docs["id"],
            "n_bytes": texts.lengths,
            "removed": pa.LargeListArray.from_arrays(span_offsets, spans),
            "kept": texts.where(keep_mask).to_binary(),
        }
