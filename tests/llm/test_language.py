"""Tests for the n-gram string kernel and for language predictions on held-out documents."""

from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr, lit

from shopwright.llm import language
from shopwright.llm.language import (
    MAX_NGRAM_LENGTH,
    Landmarks,
    LanguageModel,
    fit_language_model,
    identify_languages,
)
from shopwright.llm.queries import read_corpus_table, document_languages
from shopwright.operators.ranking import top_per_group
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import make_documents, read_sample_rows, read_sample_texts

# Synthetic training examples.
EXAMPLES = [
    ("the cat and the dog are in the house", "en"),
    ("кошка и собака сидят дома", "ru"),
    ("猫和狗都在家里", "zh"),
    ("12345", "digits"),
    (None, "none"),
    ("unlabelled", None),
]


def kernel(left, right):
    def get_ngrams(text):
        encoded = f" {text.lower()} ".encode()
        lengths = range(1, MAX_NGRAM_LENGTH + 1)
        return {
            encoded[i : i + n] for n in lengths for i in range(len(encoded) - n + 1)
        }

    return (
        len(get_ngrams(left) & get_ngrams(right))
        / (len(get_ngrams(left)) * len(get_ngrams(right))) ** 0.5
    )


def test_scores_equal_kernel_matrix_times_coefficients(small_shop):
    texts = [*read_sample_texts(small_shop)[:12], "É", "a", "😀 x"]
    landmarks = Landmarks.of(pa.array(texts[::3]))
    expected = np.array(
        [[kernel(text, landmark) for landmark in texts[::3]] for text in texts]
    )
    assert landmarks.kernel(pa.array(texts)) == pytest.approx(expected)

    coefficients = np.random.default_rng(0).normal(size=(5, 2))
    model = LanguageModel(
        ("a", "b"), landmarks.grams, landmarks.gram_weights(coefficients)
    )
    assert model.scores(pa.array(texts)) == pytest.approx(
        expected @ coefficients, abs=1e-6
    )


def test_identifies_language_of_held_out_documents(spark, medium_shop):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_rows(medium_shop, "documents")
    }
    predictions = collect_rows(document_languages(spark, medium_shop))
    assert [row[:2] for row in predictions] == [
        (n, crc32(b"%d" % n) % 4 == 2) for n in sorted(labels)
    ]
    assert (
        np.mean([lang == labels[n] for n, held_out, lang, _ in predictions if held_out])
        >= 0.98
    )
    assert all(0 <= score <= 1 for *_, score in predictions)


def test_predictions_do_not_depend_on_sources_or_held_out_labels(
    spark, small_shop, tmp_path
):
    corrupted_columns = {
        "lang": expr("if(crc32(string(doc_id)) % 4 = 2, 'xx', lang)"),
        "source": lit("other"),
    }
    docs_df = read_corpus_table(spark, small_shop, "documents").withColumns(
        corrupted_columns
    )
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    expected = collect_rows(document_languages(spark, small_shop))
    assert collect_rows(document_languages(spark, str(tmp_path))) == expected


def test_learns_rare_languages_and_marks_texts_without_letters_undetermined(spark):
    majority_examples = [(f"the {n} cats are here", "en") for n in range(200)]
    train_df = make_df(
        spark, majority_examples + EXAMPLES * 2, "text string, lang string"
    )
    model = fit_language_model(train_df, max_examples=20, landmarks=6)
    assert model.languages == ("en", "ru", "zh")

    expected = {
        None: "und",
        "": "und",
        "1 + 2 😀": "und",
        "СОБАКА ДОМА": "ru",
        "狗在家": "zh",
    }
    expected["0 " * 400_000 + "the cats are here"] = "en"
    docs_df = make_df(
        spark, [(text, "old") for text in expected] * 2, "text string, score string"
    )
    predictions = collect_rows(
        identify_languages(docs_df, model), "text", "lang_pred", "score"
    )
    assert [lang for _, lang, _ in predictions] == [
        expected[text] for text, *_ in predictions
    ]
    assert [score > 0 for *_, score in predictions] == [
        lang != "und" for _, lang, _ in predictions
    ]
    assert len(predictions) == 2 * len(expected)


def test_language_with_only_long_texts_uses_shortest_as_untruncated_landmark(spark):
    long_examples = [
        ("0 " * 50 + "кошка и собака", "ru"),
        ("0 " * 60 + "кошка и ёж", "ru"),
    ]
    train_df = make_df(spark, [EXAMPLES[0], *long_examples], "text string, lang string")
    model = fit_language_model(train_df, landmark_chars=40)
    assert np.array_equal(
        model.grams, Landmarks.of(pa.array([EXAMPLES[0][0], long_examples[0][0]])).grams
    )
    predictions_df = identify_languages(make_documents(spark, ["собака"]), model)
    assert collect_rows(predictions_df, "lang_pred") == [("ru",)]


def test_downsampling_large_language_matches_full_sort(spark):
    keyed_df = spark.range(50_000).selectExpr(
        "if(id < 5, 'a', 'b') AS lang", "xxhash64(id) AS key"
    )
    expected_df = top_per_group(
        keyed_df, ["lang"], ["key"], language.MAX_EXAMPLES_PER_LANGUAGE
    )
    assert collect_rows(language._select_lowest_keys(keyed_df)) == collect_rows(
        expected_df
    )


def test_predicts_undetermined_without_valid_training_examples(spark):
    model = fit_language_model(make_df(spark, EXAMPLES[3:], "text string, lang string"))
    predictions_df = identify_languages(make_documents(spark, ["hello"]), model)
    assert collect_rows(predictions_df) == [(0, "hello", "und", 0)]
    assert identify_languages(make_documents(spark, []), model).isEmpty()
