"""Helpers for running vectorized code in Spark tasks, in chunks that keep memory usage bounded."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import pairwise
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopwright.llm.support.arrays import RaggedArray, mark_run_starts
from shopwright.operators.sizing import get_shuffle_partitions
from shopwright.shipping import ship_library

# Bytes or list elements per chunk. Rows are never split, so a chunk may exceed this by one row.
CHUNK_SIZE = 1 << 20

# Spark's default 64 MB batch is buffered several times over, off-heap and in each worker.
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * CHUNK_SIZE

# Maps each column name to an Arrow array, a NumPy array or a list.
Columns = Mapping[str, object]


def with_computed_columns(
    df: DataFrame,
    source: str | Column,
    func: Callable[[pa.Array], Columns],
    schema: str,
    piece_size: int = CHUNK_SIZE,
) -> DataFrame:
    """Add the columns in `schema` by applying `func` to the string or array column `source`.

    Only that column is serialized to the Python workers.
    """
    _prepare_session(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in _chunk_slices(batch, piece_size):
                yield _to_record_batch(
                    func(batch[chunk]), arrow_schema
                ).to_struct_array()
        _release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    udf = arrow_udf(process_chunks, schema).asNondeterministic()
    temp_col = f"computed_{uuid4().hex}"
    computed = df.withColumn(temp_col, udf(source))
    return computed.withColumns(
        {name: col(temp_col)[name] for name in arrow_schema.names}
    ).drop(temp_col)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each partition's record batches, producing rows with `schema`."""
    _prepare_session(df.sparkSession)
    arrow_schema = _ddl_to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        _release_memory()

    return df.mapInArrow(process_partition, schema)


def map_sorted_groups(
    df: DataFrame,
    key: str,
    order_by: Iterable[str | Column],
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    min_batch_bytes: int = 0,
) -> DataFrame:
    """Apply `func` to each group, sorted by `order_by`, producing rows with `schema`.

    The caller must bound the group size, and `key` must be a non-null integer column. If
    `min_batch_bytes` is set, whole groups are batched together until they reach that size.
    """
    # An explicit count stops Spark from coalescing partitions that are small but costly to process.
    num_partitions = get_shuffle_partitions(df.sparkSession)
    grouped = df.repartition(num_partitions, key).sortWithinPartitions(key, *order_by)
    return map_partitions(
        grouped,
        lambda batches: map(func, _rebatch_by_group(batches, key, min_batch_bytes)),
        schema,
    )


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, piece_size: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about `piece_size` bytes or elements of a string or list column."""
    return (
        batch[chunk]
        for batch in batches
        for chunk in _chunk_slices(batch[column], piece_size)
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and lower the Arrow batch size, unless already configured."""
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, _BATCH_BYTES)


def _release_memory() -> None:
    """Release unused Arrow memory to the OS, since Python workers are reused across tasks."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _chunk_slices(values: pa.Array, piece_size: int) -> Iterator[slice]:
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    starts = (RaggedArray.of_lists if is_list else RaggedArray.of_bytes)(
        values
    ).offsets[:-1]
    boundaries = np.flatnonzero(mark_run_starts(starts // piece_size)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(values)]))


def _rebatch_by_group(
    batches: Iterator[pa.RecordBatch], key: str, min_batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    buffer, buffer_bytes, last_key = [], 0, None
    for batch in batches:
        keys = batch[key].to_numpy()
        for start, end in pairwise(
            [*np.flatnonzero(mark_run_starts(keys)).tolist(), len(keys)]
        ):
            if buffer and keys[start] != last_key and buffer_bytes >= min_batch_bytes:
                yield pa.concat_batches(buffer)
                buffer, buffer_bytes = [], 0
            buffer.append(batch[start:end])
            buffer_bytes = buffer_bytes + buffer[-1].nbytes
            last_key = keys[start]
    if buffer:
        yield pa.concat_batches(buffer)


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_array(values: object, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return pa.record_batch(
        [to_array(columns[field.name], field.type) for field in schema], schema
    )
