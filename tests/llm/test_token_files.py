"""Tests that documents in flat token files are located regardless of block boundaries."""

import numpy as np
import pytest

from shopwright.errors import ShopwrightError
from shopwright.llm import token_files
from shopwright.llm.token_files import count_document_tokens
from tests.comparing import collect_rows

SEPARATOR_TOKEN_ID = 2

# File name -> (document lengths, whether a separator follows the last document).
TOKEN_FILES = {
    "a+b 100%.bin": ([0, 0, 5, 300, 1, 0, 6, 7, 8, *range(40)], True),
    "empty.bin": ([], True),
    "nested/open.bin": ([13, 200], False),
    "no_separator.bin": ([50], False),
    "separator_only.bin": ([0], True),
}


def write_token_files(folder, token_bytes):
    expected = []
    for name, (lengths, has_trailing_separator) in TOKEN_FILES.items():
        tokens = []
        for doc_index, length in enumerate(lengths):
            terminated = has_trailing_separator or doc_index < len(lengths) - 1
            expected.append(
                (f"file:{folder}/{name}", doc_index, len(tokens), length, terminated)
            )
            # When adjacent, these token IDs contain the separator's bytes at an unaligned offset.
            tokens += [(0x0200, 0x0100)[n % 2] for n in range(length)] + [
                SEPARATOR_TOKEN_ID
            ] * terminated
        (folder / name).parent.mkdir(exist_ok=True)
        np.array(tokens, f"<u{token_bytes}").tofile(folder / name)
    return expected


@pytest.mark.parametrize(
    ("token_bytes", "block_tokens"), [(2, 1), (2, 7), (4, 64), (2, 1 << 22)]
)
def test_documents_are_merged_across_block_boundaries(
    spark, as_if_large, tmp_path, token_bytes, block_tokens
):
    expected = write_token_files(tmp_path, token_bytes)
    result_df = count_document_tokens(
        spark, str(tmp_path), SEPARATOR_TOKEN_ID, token_bytes, block_tokens
    )
    assert collect_rows(result_df) == expected


def test_spark_reader_fallback_returns_same_counts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(token_files, "RANGE_READABLE", {})
    expected = write_token_files(tmp_path, 2)
    assert (
        collect_rows(
            count_document_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID, 2, 7)
        )
        == expected
    )


def test_empty_folder_returns_no_documents_and_truncated_file_raises(spark, tmp_path):
    assert count_document_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID).isEmpty()
    (tmp_path / "torn.bin").write_bytes(bytes(3))
    with pytest.raises(ShopwrightError, match="torn.bin"):
        count_document_tokens(spark, str(tmp_path), SEPARATOR_TOKEN_ID)
