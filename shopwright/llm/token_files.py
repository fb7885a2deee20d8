"""Per-document token counts for flat token files that have no index.

Each file contains only little-endian token ids, with a separator id after each document. Files are
split into blocks that are scanned independently. A prefix scan over the blocks then gives each one
the number of preceding documents and the start offset of the document that spans into it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    arrays_zip,
    col,
    expr,
    lit,
    posexplode,
    try_element_at,
)

from shopwright.errors import ShopwrightError
from shopwright.llm.support.tasks import Columns, map_partitions
from shopwright.operators.running import max_before, sum_before, with_running_aggregates
from shopwright.operators.sizing import get_shuffle_partitions
from shopwright.sources.files import StoragePath
from shopwright.sources.scratch import materialize

# URI schemes for which tasks can read byte ranges directly, mapped to the matching Arrow scheme.
RANGE_READABLE = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def count_document_tokens(
    spark: SparkSession,
    path: str,
    separator: int,
    token_bytes: int = 2,
    block_tokens: int = 1 << 22,
) -> DataFrame:
    """Count tokens per document in the token files under a directory or matching a glob pattern.

    Two consecutive separators delimit an empty document. Tokens after a file's last separator form
    a document with `terminated` set to false; documents never span files. An empty file has no
    documents, and a file that ends mid-token raises an error.

    Files can be any size on the filesystems in `RANGE_READABLE`. Elsewhere Spark must read each
    file in full before splitting it into blocks, which limits files to 2 GB.

    Returns one row per document with `file`, `document` (zero-based index within the file), `start`
    (token offset), `n_tokens` (excluding the separator) and `terminated`.
    """
    if token_bytes not in (1, 2, 4, 8) or not 0 <= separator < 256**token_bytes:
        raise ValueError(
            "Tokens have 1, 2, 4 or 8 bytes, and the separator must fit in them."
        )
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    if (
        truncated_file := files.where(col("length") % token_bytes != 0)
        .select("path")
        .head()
    ):
        raise ShopwrightError(
            f"{truncated_file.path} does not consist of {token_bytes}-byte tokens."
        )

    blocks = files.withColumn("tokens", expr(f"length DIV {token_bytes}")).where(
        "tokens > 0"
    )
    blocks = blocks.withColumn(
        "first", expr(f"explode(sequence(0, tokens - 1, {block_tokens}))")
    )
    if StoragePath(spark, path).uri.partition(":")[0] in RANGE_READABLE:
        blocks = blocks.drop("content").repartition(
            get_shuffle_partitions(spark), "path", "first"
        )
    else:
        block_content_sql = (
            f"substr(content, first * {token_bytes} + 1, {block_tokens * token_bytes})"
        )
        blocks = blocks.withColumn("content", expr(block_content_sql))
    scanned = map_partitions(
        blocks.drop("modificationTime", "length"),
        partial(
            _find_document_ends,
            separator=separator,
            token_bytes=token_bytes,
            block_tokens=block_tokens,
        ),
        "file string, tokens long, first long, ends array<long>",
    )

    aggregates = {
        "documents_before": sum_before(array_size("ends")),
        "end_before": max_before(try_element_at("ends", lit(-1))),
    }
    with_offsets = with_running_aggregates(
        materialize(scanned), "file", ["first"], aggregates
    )
    prev_ends_sql = (
        "slice(array_prepend(ends, coalesce(end_before, -1)), 1, size(ends))"
    )
    documents = with_offsets.withColumn("previous", expr(prev_ends_sql)).select(
        "file", "tokens", "documents_before", posexplode(arrays_zip("previous", "ends"))
    )
    return documents.selectExpr(
        "file",
        "documents_before + pos AS document",
        "col.previous + 1 AS start",
        "col.ends - col.previous - 1 AS n_tokens",
        "col.ends < tokens AS terminated",
    )


def _find_document_ends(
    batches: Iterator[pa.RecordBatch],
    separator: int,
    token_bytes: int,
    block_tokens: int,
) -> Iterator[Columns]:
    """Yield each block's document end offsets: separators, and the end of an unterminated file."""
    for block in (row for batch in batches for row in batch.to_pylist()):
        path = block["path"]
        start = block["first"]
        file_tokens = block["tokens"]
        count = min(block_tokens, file_tokens - start)
        content = block.get("content") or _read_byte_range(
            path, start * token_bytes, count * token_bytes
        )
        tokens = np.frombuffer(content, f"<u{token_bytes}", count)
        ends = np.flatnonzero(tokens == separator) + start
        if start + count == file_tokens and tokens[-1] != separator:
            ends = np.append(ends, file_tokens)
        yield {
            "file": [path],
            "tokens": [file_tokens],
            "first": [start],
            "ends": [ends],
        }


def _read_byte_range(path: str, offset: int, length: int) -> bytes:
    scheme, _, location = path.partition(":")
    filesystem, file_path = FileSystem.from_uri(
        f"{RANGE_READABLE[scheme]}:{quote(location, safe='/:')}"
    )
    with filesystem.open_input_file(file_path) as file:
        return file.read_at(length, offset)
