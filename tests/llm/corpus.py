"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shopwright.sources.scratch import materialize
from tests.building import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "\n\nx\n",
    "a b c d \0 É é 😀",
    "a " * 300,
]

_SYLLABLES = "ba de fi go ku la me ni po ru sa té vi wo zu".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(rng: Random, num_words: int) -> str:
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    )
    return " ".join(words)


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with newly generated ones."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = generate_text(rng, 1)
    return " ".join(words)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Assign document IDs from 0 and materialize the texts in reverse order across several files."""
    return materialize(
        make_df(spark, list(enumerate(texts))[::-1], "doc_id long, text string")
    )


def read_sample_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()


def read_sample_texts(folder: str) -> list[str]:
    return [row["text"] for row in read_sample_rows(folder, "documents")]


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}
