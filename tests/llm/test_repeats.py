"""Tests for the run-length index and substring deduplication, using a brute-force reference."""

from hashlib import sha256
from itertools import groupby
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shopwright.llm.queries import repeated_passages
from shopwright.llm.repeats import remove_repeats
from shopwright.llm.run_index import RunLengthIndex, build_suffix_array
from tests.building import make_df
from tests.comparing import collect_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    generate_text,
    read_sample_rows,
)

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"ab" * 9, b"\0" * 70])
).map(b"".join)


def find_repeats_reference(texts: dict, window: int) -> list[tuple]:
    seen, rows = set(), []
    for doc_id, text in sorted(texts.items()):
        content = (text or "").encode()
        repeat_mask = np.zeros(len(content), bool)
        for start in range(len(content) - window + 1):
            if content[start : start + window] in seen:
                repeat_mask[start : start + window] = True
            seen.add(content[start : start + window])
        runs = [
            list(run)
            for is_repeat, run in groupby(range(len(content)), repeat_mask.__getitem__)
            if is_repeat
        ]
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        rows.append(
            (
                doc_id,
                len(content),
                spans,
                np.frombuffer(content, np.uint8)[~repeat_mask].tobytes(),
            )
        )
    return rows


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(REPETITIVE_BYTES.filter(len) | st.binary(min_size=1), st.integers(1, 120))
def test_index_matches_each_suffix_to_its_lexicographic_predecessor(text, limit):
    suffixes = sorted(range(len(text) + 1), key=lambda start: text[start:])
    assert build_suffix_array(np.frombuffer(text, np.uint8)).tolist() == suffixes

    index = RunLengthIndex.build(np.frombuffer(text, np.uint8))
    pointers, lengths = index.matching_statistics(limit)
    for prev_start, start in zip(suffixes, suffixes[1:]):
        assert pointers[start] == prev_start
        assert lengths[start] == min(
            len(commonprefix([text[prev_start:], text[start:]])), limit
        )


def test_repeated_text_adds_few_index_runs():
    text = np.frombuffer(generate_text(Random(0), 300).encode(), np.uint8)
    base_index = RunLengthIndex.build(text)
    repeated_index = RunLengthIndex.build(np.tile(text, 50))
    assert len(repeated_index.run_starts) <= len(base_index.run_starts) + 10


def test_repeated_passages_matches_reference_on_sample_corpus(spark, medium_shop):
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(medium_shop, "documents")
    }
    assert collect_rows(repeated_passages(spark, medium_shop)) == [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in find_repeats_reference(texts, 100)
    ]


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(100, 1 << 18), (100, 2_000), (8, 500), (37, 1)]
)
def test_remove_repeats_matches_reference_for_any_block_size(
    spark, as_if_large, window, block_bytes
):
    rng = Random(window)
    passage, line, page, long_text = (
        generate_text(rng, word_count) for word_count in (40, 9, 120, 20_000)
    )
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(
            f"{generate_text(rng, 3)} {passage} {generate_text(rng, rng.randrange(9))}"
            for _ in range(300)
        ),
        *(
            f"{generate_text(rng, 4)}\n{line}\n{generate_text(rng, 4)}"
            for _ in range(200)
        ),
        *(replace_random_words(rng, page, rng.randrange(3)) for _ in range(100)),
        *(
            "x" * window,
            "y" * (window + 1),
            "x" * (window - 1),
            "x" * window,
            "é😀" * 5_000,
        ),
        *("".join(rng.choices("ab\0", k=period)) * 4 for period in range(20, 120, 3)),
        *(
            page[:60],
            page[60:120],
            long_text + long_text[777:999],
            long_text[5:105] + long_text[300:400],
        ),
    ]
    result_df = remove_repeats(make_documents(spark, texts), window, block_bytes)
    assert collect_rows(result_df) == find_repeats_reference(
        dict(enumerate(texts)), window
    )


def test_deduplicates_rows_and_orders_doc_ids_numerically(spark):
    text = generate_text(Random(1), 30)
    rows = [(5, text, 0), (-(2**63), text, 0), (-(2**63), text, 0), (None, text, 0)]
    result_df = remove_repeats(make_df(spark, rows, "doc_id long, text string, id int"))
    assert collect_rows(result_df, "doc_id", "kept") == [
        (-(2**63), text.encode()),
        (5, b""),
    ]


@pytest.mark.parametrize("texts", [[], [None], ["short"]])
def test_corpus_without_a_full_window_is_unchanged(spark, texts):
    expected = find_repeats_reference(dict(enumerate(texts)), 100)
    assert collect_rows(remove_repeats(make_documents(spark, texts))) == expected
