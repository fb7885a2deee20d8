"""Tests for tokenization against SentencePiece and brute-force segmentation, and for lossless round trips."""

import os
from dataclasses import replace
from math import log
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from shopwright.errors import ShopwrightError
from shopwright.llm.automaton import NO_PATTERN, ROOT, AhoCorasickAutomaton
from shopwright.llm.piece_model import (
    DEFAULT_MODEL_FILE,
    TOKENIZER_DIR_ENV_VAR,
    PieceType,
    PieceModel,
)
from shopwright.llm.pieces import Tokenizer, decode_tokens, encode_texts
from shopwright.llm.queries import encoded_documents
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    read_sample_rows,
)

TEXT_FRAGMENTS = [*"aeinrst .=-\n\r1é梦😀", " " * 7, "<s>", "the", "inter" * 9]
EDGE_CASE_TEXT_STRATEGY = st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join)
hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_MODEL_FILE))
    )


@pytest.fixture(scope="module")
def tokenizer(piece_model):
    return Tokenizer(piece_model)


@pytest.fixture(scope="module")
def unigram(piece_model):
    """Return a unigram tokenizer with the vocabulary of `piece_model` and synthetic log probabilities."""
    scores = tuple(-log(rank + 10) - 2 for rank in range(len(piece_model.texts)))
    return Tokenizer(replace(piece_model, scores=scores, is_bpe=False))


def test_output_links_list_all_patterns_ending_at_each_position():
    patterns = [b"a", b"ab", b"bab", b"bc", b"bca", b"c", b"caa"]
    automaton = AhoCorasickAutomaton(
        {pattern: pattern_id for pattern_id, pattern in enumerate(patterns)}
    )
    text = bytes(Random(0).choices(b"abcd", k=300))
    state = ROOT
    for end, byte in enumerate(text, start=1):
        state = automaton.moves[state, byte]
        matches = [automaton.longest[state]]
        while matches[-1] != NO_PATTERN:
            matches.append(automaton.output[matches[-1]])
        expected = [
            n for n, pattern in enumerate(patterns) if text[:end].endswith(pattern)
        ]
        assert sorted(matches[:-1]) == expected


def test_sample_corpus_matches_sentencepiece_and_round_trips(
    spark, medium_shop, library
):
    rows = read_sample_rows(medium_shop, "documents")
    tokens_by_doc = {row["doc_id"]: library.encode(row["text"]) for row in rows}
    expected = [
        (doc_id, tokens, len(tokens), True)
        for doc_id, tokens in sorted(tokens_by_doc.items())
    ]
    assert collect_rows(encoded_documents(spark, medium_shop)) == expected


@hypothesis_settings
@given(
    st.lists(
        EDGE_CASE_TEXT_STRATEGY
        | st.text(st.characters(codec="utf-8", exclude_characters="▁")),
        min_size=1,
    )
)
def test_arbitrary_texts_match_sentencepiece_and_round_trip(tokenizer, library, texts):
    token_ids = tokenizer.encode(pa.array(texts))
    assert [row.tolist() for row in token_ids] == library.encode(texts, num_threads=1)
    assert [row.tobytes().decode() for row in tokenizer.decode(token_ids)] == texts


@hypothesis_settings
@given(st.text("aeinrst ", min_size=1, max_size=10))
def test_unigram_model_returns_most_probable_segmentation(unigram, text):
    scores = unigram.model.scores
    vocab = unigram.model.ids_of(PieceType.NORMAL)

    def score_segmentations(suffix):
        if not suffix:
            return [0]
        ends = [end for end in range(1, len(suffix) + 1) if suffix[:end] in vocab]
        return [
            scores[vocab[suffix[:end]]] + total
            for end in ends
            for total in score_segmentations(suffix[end:])
        ]

    token_ids = unigram.encode(pa.array([text])).values
    assert sum(scores[token_id] for token_id in token_ids) == pytest.approx(
        max(score_segmentations(" " + text))
    )


def test_edge_case_and_duplicate_rows_round_trip(spark, piece_model):
    texts = [
        *EDGE_CASE_TEXTS,
        "▁ a▁b",
        "x" * 50_000,
        generate_text(Random(0), 30_000),
        "one",
    ]
    rows = [(None, text, "old") for text in texts]
    docs_df = make_df(spark, rows, "doc_id long, text string, n_tokens string")
    encoded_df = encode_texts(docs_df, piece_model)
    assert encoded_df.columns == ["doc_id", "text", "n_tokens", "token_ids"]
    assert collect_rows(encoded_df.where("n_tokens = 0"), "text", "token_ids") == [
        ("", []),
        (None, None),
    ]
    decoded_df = decode_tokens(encoded_df.drop("text"), piece_model)
    assert collect_rows(decoded_df, "text") == collect_rows(docs_df, "text")


def test_decoding_skips_control_tokens_and_replaces_invalid_ids(
    spark, piece_model, library
):
    lead_byte_id = piece_model.ids_of(PieceType.BYTE)["<0xC3>"]
    token_ids = [1, *library.encode("ok"), 2, 0, -1, 10**6, None, lead_byte_id]
    decoded_df = decode_tokens(
        make_df(spark, [(token_ids,)], "token_ids array<int>"), piece_model
    )
    assert collect_rows(decoded_df, "text") == [("ok" + "�" * 5,)]


def test_empty_input_returns_no_tokens(spark, piece_model):
    assert decode_tokens(
        encode_texts(make_documents(spark, []), piece_model), piece_model
    ).isEmpty()


def test_rejects_model_without_byte_fallback():
    with pytest.raises(ShopwrightError, match="no byte fallback"):
        PieceModel.parse(b"")
