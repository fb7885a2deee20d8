"""Tests for the line-level CRF against brute force, and for quality filtering of synthetic and held-out texts."""

import re
from collections import Counter
from itertools import product
from random import Random

import numpy as np
import pytest

from shopwright.llm.crf import ChainCrf
from shopwright.llm.quality import (
    DEFAULT_LINE_MODEL,
    assess_quality,
    drop_low_quality,
    fit_line_model,
)
from shopwright.llm.queries import read_corpus_table, document_quality
from shopwright.llm.support.arrays import RaggedArray, lengths_to_offsets
from tests.building import make_df
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def reference_base_counts(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [n for n, trigram in enumerate(trigrams) if counts[trigram] > 1]
    n_repeat_words = len({n + k for n in repeat_starts for k in range(3)})
    n_dup_lines = len(lines) - len({*lines})
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        failed,
    )


def score_label_sequence(model, features, labels):
    labels = np.array(labels, int)
    return (
        features @ model.weights @ labels
        + model.transitions[labels[:-1], labels[1:]].sum()
    )


@pytest.fixture
def model():
    rng = np.random.default_rng(0)
    return ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))


def test_viterbi_finds_highest_scoring_label_sequence(model):
    lengths = [0, 1, 2, 0, 5, 9, 9, 9]
    chains = RaggedArray(
        np.random.default_rng(1).normal(size=(sum(lengths), 3)),
        lengths_to_offsets(lengths),
    )
    for chain, labels in zip(chains, RaggedArray(model.decode(chains), chains.offsets)):
        expected = max(
            product([False, True], repeat=len(chain)),
            key=lambda y: score_label_sequence(model, chain, y),
        )
        assert tuple(labels) == expected


def test_loss_matches_brute_force_negative_log_likelihood(model):
    rng = np.random.default_rng(2)
    features = rng.normal(size=(1, 6, 3))
    labels = rng.random((1, 6)) < 0.5
    all_scores = [
        score_label_sequence(model, features[0], y) for y in product([0, 1], repeat=6)
    ]
    expected = np.logaddexp.reduce(all_scores) - score_label_sequence(
        model, features[0], labels[0]
    )
    assert model.loss(features, labels)[0] == pytest.approx(expected)


def test_training_recovers_true_model_parameters(model):
    rng = np.random.default_rng(3)
    sequences = np.array(list(product([False, True], repeat=4)))
    features = rng.normal(size=(2_000, 4, 3))
    scores = np.array(
        [
            [score_label_sequence(model, chain, y) for y in sequences]
            for chain in features
        ]
    )
    labels = sequences[(scores + rng.gumbel(size=scores.shape)).argmax(axis=1)]
    fitted_model = ChainCrf(np.zeros(3), np.zeros((2, 2))).fitted(
        features, labels, 0.01
    )
    assert fitted_model.weights == pytest.approx(model.weights, abs=0.1)
    centred_transitions = model.transitions - model.transitions.mean()
    assert fitted_model.transitions == pytest.approx(centred_transitions, abs=0.1)


def test_sample_corpus_counts_match_python_reference(spark, medium_shop):
    rows = read_sample_rows(medium_shop, "documents")
    expected = sorted(reference_base_counts(row["doc_id"], row["text"]) for row in rows)
    assert collect_rows(document_quality(spark, medium_shop), *BASE_COLUMNS) == expected


def test_edge_case_counts_match_python_reference(spark):
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        "a b\nc a\nb c",
        "x\nx\r\nx\n \n \nx",
        "a b c",
        "a b c",
    ]
    texts += [generate_text(rng, n_words) for n_words in (49, 50, 200_000)]
    texts += ["ha " * n_repeats + generate_text(rng, 30) for n_repeats in (30, 31)]
    texts += ["".join(rng.choices("ab#é \n", k=80)) for _ in range(100)]
    quality_df = assess_quality(make_documents(spark, texts))
    assert collect_rows(quality_df, *BASE_COLUMNS) == [
        reference_base_counts(*row) for row in enumerate(texts)
    ]
    assert quality_df.where("kept AND base_failed OR kept IS NULL").isEmpty()


def test_held_out_predictions_have_low_error_rates(spark, medium_shop):
    docs_df, labels_df = (
        read_corpus_table(spark, medium_shop, name) for name in ("documents", "labels")
    )
    model = fit_line_model(docs_df, labels_df.where("doc_id % 2 = 0"))
    unpunctuated = "\n".join(generate_text(Random(seed), 12) for seed in range(9))
    assert collect_values(
        assess_quality(make_documents(spark, [unpunctuated]), model), "kept"
    ) == [True]

    quality_df = assess_quality(docs_df, model)
    held_out_df = quality_df.join(labels_df.where("doc_id % 2 = 1"), "doc_id").where(
        "NOT base_failed"
    )
    confusion_matrix = Counter(collect_rows(held_out_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_ambiguous_line_takes_label_of_adjacent_lines(spark):
    rng, ambiguous_line = Random(1), "Top 10"
    article = [
        generate_text(rng, 40) + ".",
        ambiguous_line,
        generate_text(rng, 40) + ".",
    ]
    menu = [
        line if line == ambiguous_line else line.replace(" ", " | ") for line in article
    ]
    texts = ["\n".join(lines) for lines in (article, menu, [*article, menu[0]])]
    assert collect_rows(
        assess_quality(make_documents(spark, texts)), "doc_id", "is_content", "kept"
    ) == [
        (0, [True, True, True], True),
        (1, [False, False, False], False),
        (2, [True, True, True, False], True),
    ]


def test_filtering_preserves_duplicate_rows_and_colliding_columns(spark):
    valid_row = (None, generate_text(Random(2), 60), "mine")
    docs_df = make_df(
        spark,
        [valid_row, valid_row, (1, None, "")],
        "doc_id long, text string, kept string",
    )
    assert collect_rows(drop_low_quality(docs_df)) == [valid_row, valid_row]


def test_falls_back_to_default_model_without_valid_labels(spark):
    labels_df = make_df(spark, [(None, 1), (0, None)], "doc_id long, quality int")
    assert (
        fit_line_model(make_documents(spark, EDGE_CASE_TEXTS), labels_df)
        is DEFAULT_LINE_MODEL
    )
    assert collect_values(assess_quality(make_documents(spark, [])), "kept") == []
