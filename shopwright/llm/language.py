"""Language identification using kernel ridge regression with a string kernel.

The kernel of two texts is the number of distinct byte n-grams they share, over all lengths up to
`MAX_NGRAM_LENGTH`, normalized so that self-similarity is 1 (the blended spectrum presence kernel of
Ionescu, Popescu and Cahill, 2014). In the Nyström approximation, each language's one-vs-rest
regression is a weighted sum of the kernel values against a few landmark texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    isnotnull,
    lit,
    make_valid_utf8,
    when,
    xxhash64,
)

from shopwright.llm.support.arrays import (
    RaggedArray,
    mark_run_starts,
    sliding_uint64_view,
    lengths_to_offsets,
    count_intersections,
)
from shopwright.llm.support.tasks import Columns, with_computed_columns
from shopwright.operators.joins import lookup_join
from shopwright.operators.ranking import top_per_group
from shopwright.operators.sizing import repartition_if_small
from shopwright.sources.scratch import materialize

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4

# Maximum number of examples that one language contributes to the training sample.
MAX_EXAMPLES_PER_LANGUAGE = 1000

_NGRAM_BITS = 8 * MAX_NGRAM_LENGTH
_SCORE_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class Landmarks:
    """The landmarks' sorted n-gram vocabulary (`grams`) and each landmark's indices into it."""

    grams: np.ndarray
    present: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> Landmarks:
        vocabulary = np.unique(
            np.concatenate([spectrum.values for spectrum in _extract_ngrams(texts)])
        )
        return cls(vocabulary, _compute_ngram_presence(texts, vocabulary)[0])

    def kernel(self, texts: pa.Array) -> np.ndarray:
        """Return the kernel matrix, with one row per text and one column per landmark."""
        presence, norms = _compute_ngram_presence(texts, self.grams)
        shared_counts = count_intersections(presence, self.present, len(self.grams))
        return shared_counts / np.outer(norms, np.sqrt(self.present.lengths))

    def gram_weights(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the transpose of the normalized landmark presence matrix by `coefficients`."""
        weights = np.zeros((len(self.grams), coefficients.shape[1]), np.float32)
        for indices, row in zip(self.present, coefficients):
            weights[indices] += row / np.sqrt(len(indices))
        return weights


@dataclass(frozen=True)
class LanguageModel:
    """Fitted one-vs-rest regressions, stored as one weight per n-gram and language.

    The scores of a batch are its kernel matrix times the coefficients. Since that matrix is itself
    a product of presence matrices, a single multiplication by `weights` gives the same scores.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the regression scores, with one row per text and one column per language."""
        presence, norms = _compute_ngram_presence(texts, self.grams)
        raw_scores = RaggedArray(self.weights[presence.values], presence.offsets).sums(
            np.float64
        )
        return raw_scores / norms[:, None]


def fit_language_model(
    examples: DataFrame,
    max_examples: int = 4000,
    landmarks: int = 256,
    landmark_chars: int = 2000,
    ridge: float = 1e-3,
) -> LanguageModel:
    """Fit a model on (`text`, `lang`) rows, ignoring those with a null language or no letters.

    Args:
        max_examples: the maximum number of distinct, untruncated texts to sample. Languages are
            sampled round-robin, each in text hash order, up to `MAX_EXAMPLES_PER_LANGUAGE`.
        landmarks, landmark_chars: the number of examples also used as landmarks, and the character
            budget per landmark. Together they bound the model size. Landmarks are never truncated:
            a language with too few short texts gets fewer, longer ones, but at least its shortest.
        ridge: the regularization penalty on the norm of each regression function.
    """
    hashed_examples = examples.where(isnotnull("lang") & _has_letter()).select(
        xxhash64("text", "lang").alias("key"),
        "lang",
        make_valid_utf8("text").alias("text"),
    )
    sample_keys = (
        _select_lowest_keys(hashed_examples)
        .orderBy("position", "lang")
        .limit(max_examples)
    )
    sample = materialize(
        hashed_examples.join(broadcast(sample_keys), ["lang", "key"]).distinct()
    )

    landmark_texts = _select_landmark_texts(sample, landmarks, landmark_chars)
    if not len(landmark_texts):
        return LanguageModel(
            (UNDETERMINED,), np.zeros(0, np.int64), np.zeros((0, 1), np.float32)
        )
    landmark_set = Landmarks.of(landmark_texts)
    features = with_computed_columns(
        repartition_if_small(sample, "key"),
        "text",
        lambda texts: {"kernel": list(landmark_set.kernel(texts))},
        "kernel array<double>",
    )
    features = features.select("key", "lang", "kernel").toArrow().sort_by("key")

    kernel = pc.list_flatten(features["kernel"]).to_numpy().reshape(len(features), -1)
    languages, labels = np.unique(features["lang"].to_numpy(), return_inverse=True)
    coefficients, *_ = np.linalg.lstsq(
        kernel.T @ kernel + ridge * landmark_set.kernel(landmark_texts),
        kernel.T @ np.eye(len(languages))[labels],
    )
    return LanguageModel(
        tuple(languages), landmark_set.grams, landmark_set.gram_weights(coefficients)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred` and its `score` in [0, 1], using only the full `text`.

    Ties go to the language that sorts first. A text that is null or has no letters gets "und" with
    score 0, as does every text if the model was fitted on no examples.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> Columns:
        scores = broadcast_model.value.scores(texts)
        predictions = pa.array(broadcast_model.value.languages).take(
            scores.argmax(axis=1)
        )
        return {
            "lang_pred": pc.if_else(texts.is_valid(), predictions, UNDETERMINED),
            "score": pc.if_else(texts.is_valid(), scores.max(axis=1).clip(0, 1), 0.0),
        }

    text = when(_has_letter(), make_valid_utf8("text"))
    return with_computed_columns(
        docs, text, predict, "lang_pred string, score double", _SCORE_BATCH_SIZE
    )


def _select_lowest_keys(hashed_examples: DataFrame) -> DataFrame:
    """Return the `MAX_EXAMPLES_PER_LANGUAGE` lowest keys per language, with their `position`.

    Hashes are uniformly distributed, so a key's value closely predicts its rank. Only keys with an
    expected rank within twice the limit are sorted, however many examples the language has.
    """
    keys = materialize(hashed_examples.select("lang", "key").distinct())
    keys_with_counts = lookup_join(
        keys, materialize(keys.groupBy("lang").count()), "lang", spread_by="key"
    )
    expected_rank = (col("key") / 2.0**64 + 0.5) * col("count")
    candidates = keys_with_counts.where(
        expected_rank <= 2 * MAX_EXAMPLES_PER_LANGUAGE
    ).drop("count")
    return top_per_group(candidates, ["lang"], ["key"], MAX_EXAMPLES_PER_LANGUAGE)


def _select_landmark_texts(
    sample: DataFrame, max_landmarks: int, landmark_chars: int
) -> pa.Array:
    """Select landmarks round-robin across languages, within each language's character budget."""
    length = F.length("text")
    ranked = top_per_group(
        sample, ["lang"], [greatest(length, lit(landmark_chars)), "key"], max_landmarks
    )
    language_window = Window.partitionBy("lang")
    cumulative_chars = F.sum(length).over(language_window.orderBy("position"))
    within_budget = (
        cumulative_chars <= count("*").over(language_window) * landmark_chars
    )
    selected = (
        ranked.orderBy("position", "lang")
        .limit(max_landmarks)
        .withColumn("fits", within_budget)
    )
    selected = selected.where("fits OR position = 1").select("key", "text").toArrow()
    return selected.sort_by("key")["text"].combine_chunks()


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")


def _extract_ngrams(texts: pa.Array) -> Iterator[RaggedArray]:
    """Yield, for each n-gram length, the distinct n-grams of each lowercased, space-padded text.

    Each n-gram is packed into an integer, right-padded with zero bytes, so sorting the longest
    n-grams once also sorts their prefixes. Zeros appended to each text keep n-grams from spanning
    two texts.
    """
    lowercased = pc.utf8_lower(texts.cast(pa.string()))
    text_bytes = RaggedArray.of_bytes(
        pc.binary_join_element_wise(" ", lowercased, " " + "\0" * MAX_NGRAM_LENGTH, "")
    )
    ngrams = (
        sliding_uint64_view(text_bytes.values, ">") >> np.uint64(64 - _NGRAM_BITS)
    ).astype(np.int64)
    keys = np.sort((text_bytes.owners << _NGRAM_BITS | ngrams)[text_bytes.values > 0])
    bounds = np.arange(len(texts) + 1) << _NGRAM_BITS
    for unused_bits in range(0, _NGRAM_BITS, 8):
        keys = keys >> unused_bits << unused_bits
        keys = keys[mark_run_starts(keys)]
        full_length_keys = keys[keys >> unused_bits & 0xFF > 0]
        yield RaggedArray(
            full_length_keys & (1 << _NGRAM_BITS) - 1,
            full_length_keys.searchsorted(bounds),
        )


def _compute_ngram_presence(
    texts: pa.Array, vocabulary: np.ndarray
) -> tuple[RaggedArray, np.ndarray]:
    """Return each text's n-gram indices in `vocabulary` and the L2 norm of its presence vector.

    The norm is the square root of the distinct n-gram count, including out-of-vocabulary n-grams.
    """
    spectra = list(_extract_ngrams(texts))
    counts = sum(spectrum.lengths for spectrum in spectra)
    order = np.argsort(
        np.concatenate([spectrum.owners for spectrum in spectra]), kind="stable"
    )
    ngrams = np.concatenate([spectrum.values for spectrum in spectra])[order]
    indices = vocabulary.searchsorted(ngrams)
    in_vocabulary = np.append(vocabulary, -1)[indices] == ngrams
    return RaggedArray(indices, lengths_to_offsets(counts)).where(
        in_vocabulary
    ), np.sqrt(np.maximum(counts, 1))
