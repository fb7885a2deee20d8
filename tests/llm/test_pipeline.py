"""End-to-end tests for the corpus pipeline, where each stage consumes the previous stage's output."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from shopwright.llm.pieces import decode_tokens
from shopwright.sources.scratch import materialize
from tests.building import make_df
from tests.comparing import collect_rows, collect_values
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    generate_text,
    split_words,
)

DOCS_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, kept string"
)
FOOTER = "All rights reserved."


def write_corpus(spark, corpus_dir, texts):
    rows = [
        (n, text, None, ["a", None][n % 2], 0, "mine") for n, text in enumerate(texts)
    ]
    docs_df = make_df(spark, rows + rows[:2], DOCS_SCHEMA)
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return docs_df


def test_each_stage_produces_expected_output(spark, tmp_path, piece_model):
    rng = Random(0)
    clean_texts = [generate_text(rng, 100) + "." for _ in range(30)]
    duplicates = [clean_texts[0], replace_random_words(rng, clean_texts[1], 1)]
    # Synthetic texts, deliberately corrupted for this test.
    corrupted_texts = [*EDGE_CASE_TEXTS, generate_text(rng, 80).replace(" ", "### ")]
    docs_df = write_corpus(
        spark,
        tmp_path,
        [f"{text}\n{FOOTER}" for text in clean_texts] + duplicates + corrupted_texts,
    )

    results = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        results.append(materialize(stage(spark, results[-1], str(tmp_path))))
    _, filtered_df, stripped_df, deduplicated_df, mixed_df, encoded_df = results

    assert set(collect_values(filtered_df, "doc_id")) == set(range(32))
    assert collect_rows(stripped_df, "doc_id", "text") == list(
        enumerate(clean_texts + duplicates)
    )
    assert collect_rows(deduplicated_df, "doc_id", "text") == list(
        enumerate(clean_texts)
    )
    word_counts = Counter()
    for source, text, n_chars in collect_rows(mixed_df, "source", "text", "n_chars"):
        assert n_chars == len(text)
        word_counts[source] += len(split_words(text))
    assert word_counts == {"a": 3_000, None: 1_500}
    assert collect_rows(
        decode_tokens(encoded_df, piece_model), *mixed_df.columns
    ) == collect_rows(mixed_df)


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_empty_or_fully_filtered_corpus_returns_no_tokens(spark, tmp_path, texts):
    write_corpus(spark, tmp_path, texts)
    assert collect_values(corpus_pipeline.run(spark, str(tmp_path)), "token_ids") == []
