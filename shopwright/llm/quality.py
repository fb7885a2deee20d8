"""Document quality filtering based on classifying each line as content or boilerplate.

A conditional random field (CRF) combines each line's features with the labels of its neighbours,
so a short heading within prose is content while the same words within a menu are boilerplate.
"""

from __future__ import annotations

from dataclasses import dataclass
from enum import IntEnum
from functools import partial
from string import ascii_uppercase, digits, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, posexplode, struct, xxhash64

from shopwright.llm.crf import ChainCrf
from shopwright.llm.support.arrays import RaggedArray, mark_run_starts, factorize
from shopwright.llm.support.tasks import Columns, with_computed_columns
from shopwright.llm.support.words import Words

SYMBOLS = "#*$%&|<>"
SENTENCE_ENDS = b".!?\"')"

# Line features and their weights before training. Positive weights favour the content label.
PRIOR_WEIGHTS = {
    "constant": 1.5,
    "log_words": 1.0,
    "is_fragment": -1.0,
    "symbols_per_word": -16.0,
    "exclamations_per_word": -4.0,
    "capital_share": -6.0,
    "digit_share": -6.0,
    "punctuation_share": -4.0,
    "excess_repetition": -6.0,
    "is_repeated_line": -2.0,
}
DEFAULT_LINE_MODEL = ChainCrf(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([[1.0, -1.0], [-1.0, 1.0]])
)

# A line with fewer words than this and no terminal punctuation is a fragment, e.g. a menu item.
_FRAGMENT_WORDS = 6
_RUN_LINES = 2
_CHAIN_LINES = 32
_PRIOR_WEIGHT = 1.0


class _ByteClass(IntEnum):
    """Character classes for bytes. The lead byte of a non-ASCII character counts as a letter."""

    LETTER, CAPITAL, DIGIT, PUNCTUATION, EXCLAMATION, SYMBOL, UNCOUNTED = range(7)


_BYTE_CLASS_LOOKUP = np.full(256, _ByteClass.LETTER, np.uint8)
_BYTE_CLASS_LOOKUP[list(ascii_uppercase.encode())] = _ByteClass.CAPITAL
_BYTE_CLASS_LOOKUP[list(digits.encode())] = _ByteClass.DIGIT
_BYTE_CLASS_LOOKUP[list(punctuation.encode())] = _ByteClass.PUNCTUATION
_BYTE_CLASS_LOOKUP[ord("!")] = _ByteClass.EXCLAMATION
_BYTE_CLASS_LOOKUP[list(SYMBOLS.encode())] = _ByteClass.SYMBOL
_BYTE_CLASS_LOOKUP[[*whitespace.encode(), *range(0x80, 0xC0)]] = _ByteClass.UNCOUNTED


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a document must meet to pass the filter. The first two are the base rules."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_content_share: float = 0.5


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5000,
    max_lines: int = 50_000,
) -> ChainCrf:
    """Train the line classifier on documents (`doc_id`, `text`) and labels (`doc_id`, `quality`).

    Each line inherits its document's label: content if quality is above 0. Short runs of lines are
    concatenated in random order, so content and boilerplate alternate as on a real page. Null
    labels are ignored and conflicts resolve to the minimum. With no labels, the prior is unchanged.

    Args:
        max_documents, max_lines: limits on the training sample, which is selected by ID hash.
    """
    labels_by_doc = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = labels_by_doc.agg((F.min("quality") > 0).alias("content"))
    doc_labels = doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_documents)
    sample = with_computed_columns(
        docs.select("doc_id", "text").join(broadcast(doc_labels), "doc_id"),
        "text",
        _extract_line_features,
        "lines array<array<double>>",
    )
    lines = sample.select(
        "doc_id", "content", posexplode("lines").alias("place", "features")
    )
    run_hash = expr(f"xxhash64(doc_id, place DIV {_RUN_LINES})")
    lines = (
        lines.orderBy(run_hash, "doc_id", "place", "features")
        .limit(max_lines)
        .toArrow()
    )
    lines = lines[: len(lines) // _CHAIN_LINES * _CHAIN_LINES]
    features = pc.list_flatten(lines["features"]).to_numpy()
    return DEFAULT_LINE_MODEL.fitted(
        features.reshape(-1, _CHAIN_LINES, len(PRIOR_WEIGHTS)),
        lines["content"].to_numpy().reshape(-1, _CHAIN_LINES),
        _PRIOR_WEIGHT,
    )


def assess_quality(
    docs: DataFrame,
    model: ChainCrf = DEFAULT_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Compute quality metrics on each row's full `text`. Null or blank text has no words and fails.

    Adds these columns:
        n_words, word_chars, n_symbols: counts of words, their code points and `SYMBOLS` characters.
        n_dup_lines: the number of non-blank lines that duplicate an earlier line.
        n_repeat_words: the number of words in trigrams that occur more than once in the text.
        is_content: the predicted label of each non-blank line.
        content_share: the fraction of `word_chars` in content lines, or 0 if there are no words.
        base_failed, kept: whether any base rule fails, and whether all rules pass.
    """
    metrics_df = with_computed_columns(
        docs,
        "text",
        partial(_compute_quality_metrics, model=model),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        "is_content array<boolean>, content_share double",
    )
    base_failed = (col("n_words") < rules.min_words) | (
        col("n_repeat_words") * 100 > col("n_words") * rules.max_repeat_percent
    )
    passes_rules = ~base_failed & (col("content_share") >= rules.min_content_share)
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def drop_low_quality(
    docs: DataFrame,
    model: ChainCrf = DEFAULT_LINE_MODEL,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return the input rows that pass `assess_quality`, unchanged."""
    nested_df = docs.select(struct("*").alias("row"), "text")
    return assess_quality(nested_df, model, rules).where("kept").select("row.*")


def _compute_quality_metrics(texts: pa.Array, model: ChainCrf) -> Columns:
    counts, features = _measure_lines(texts)
    is_content = model.decode(features)
    totals = {
        name: RaggedArray(values, features.offsets).sums()
        for name, values in counts.items()
    }
    content_chars = RaggedArray(
        counts["word_chars"] * is_content, features.offsets
    ).sums()
    return {
        **totals,
        "is_content": RaggedArray(is_content, features.offsets).to_lists(),
        "content_share": content_chars / np.maximum(totals["word_chars"], 1),
    }


def _extract_line_features(texts: pa.Array) -> Columns:
    _, features = _measure_lines(texts)
    rows = pa.FixedSizeListArray.from_arrays(
        features.values.ravel(), len(PRIOR_WEIGHTS)
    )
    return {"lines": pa.LargeListArray.from_arrays(features.offsets, rows)}


def _measure_lines(texts: pa.Array) -> tuple[dict[str, np.ndarray], RaggedArray]:
    """Return counts for each non-blank line, and those lines' feature vectors grouped by text."""
    split = pc.split_pattern(RaggedArray.of_bytes(texts).to_binary(), b"\n")
    lines = RaggedArray(np.arange(len(split.values)), split.offsets.to_numpy())
    words = Words.of(split.values)
    nonblank = lines.where(words.starts.lengths > 0)
    n_words = words.starts.lengths[nonblank.values]

    bins = np.repeat(lines.values * len(_ByteClass), words.texts.lengths)
    bins += _BYTE_CLASS_LOOKUP[words.texts.values]
    class_counts = np.bincount(
        bins, minlength=len(lines.values) * len(_ByteClass)
    ).reshape(-1, len(_ByteClass))
    class_counts = class_counts[nonblank.values].T
    n_chars = class_counts[: _ByteClass.UNCOUNTED].sum(axis=0)

    word_ids, vocabulary = words.numbered()
    words_by_text = RaggedArray(word_ids.values, word_ids.offsets[lines.offsets])
    repeat_counts = RaggedArray(
        _mark_repeated_trigrams(words_by_text, len(vocabulary)), word_ids.offsets
    ).sums()
    line_codes, unique_lines = factorize(split.values)
    doc_line_codes, _ = factorize(
        nonblank.owners * len(unique_lines) + line_codes[nonblank.values]
    )
    is_duplicate = ~mark_run_starts(np.maximum.accumulate(doc_line_codes))
    last_bytes = words.texts.values[
        words.ends[word_ids.offsets[nonblank.values + 1] - 1] - 1
    ]

    counts = {
        "n_words": n_words,
        "word_chars": n_chars,
        "n_symbols": class_counts[_ByteClass.SYMBOL],
        "n_dup_lines": is_duplicate,
        "n_repeat_words": repeat_counts[nonblank.values],
    }
    features = {
        "constant": np.ones(len(n_words)),
        "log_words": np.log(np.minimum(n_words, 50)),
        "is_fragment": (n_words < _FRAGMENT_WORDS)
        & ~np.isin(last_bytes, list(SENTENCE_ENDS)),
        "symbols_per_word": np.minimum(class_counts[_ByteClass.SYMBOL] / n_words, 1),
        "exclamations_per_word": np.minimum(
            class_counts[_ByteClass.EXCLAMATION] / n_words, 1
        ),
        "capital_share": class_counts[_ByteClass.CAPITAL] / np.maximum(n_chars, 1),
        "digit_share": class_counts[_ByteClass.DIGIT] / np.maximum(n_chars, 1),
        "punctuation_share": class_counts[_ByteClass.PUNCTUATION]
        / np.maximum(n_chars, 1),
        # Long texts repeat many trigrams by chance, so only repetition above 50% counts.
        "excess_repetition": np.maximum(2 * counts["n_repeat_words"] / n_words - 1, 0),
        "is_repeated_line": is_duplicate,
    }
    matrix = np.column_stack([features[name] for name in PRIOR_WEIGHTS])
    return counts, RaggedArray(matrix, nonblank.offsets)


def _mark_repeated_trigrams(words: RaggedArray, vocabulary_size: int) -> np.ndarray:
    """Return a mask of the words in trigrams that occur more than once within the same text."""
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    bigrams = words.values[starts] * vocabulary_size + words.values[starts + 1]
    bigrams, _ = factorize(bigrams * len(words) + words.owners[starts])
    trigrams, _ = factorize(bigrams * vocabulary_size + words.values[starts + 2])
    repeat_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(words.values), bool)
    mask[repeat_starts] = mask[repeat_starts + 1] = mask[repeat_starts + 2] = True
    return mask
