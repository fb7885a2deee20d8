"""Intermediate tables, written to shared storage so that they survive executor loss.

Each application creates its own directory under `spark.checkpoint.dir` and deletes only that
directory on exit.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopwright.errors import ShopwrightError
from shopwright.sources.files import OwnedDirectory

_WRITE_OPTIONS = {
    # Dictionary encoding would double the write time for a table that is read only a few times.
    "parquet.enable.dictionary": False,
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": False,
}

_application_dirs: dict[str, str] = {}
_scope_dir: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared storage for this run's temporary data."""
    return f"{_scope_dir.get() or _get_application_dir(spark)}/{prefix}-{uuid4().hex}"


def application_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path outside any `scratch_scope`, valid until the application exits."""
    return f"{_get_application_dir(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, session: SparkSession | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, optionally in another session.

    This truncates the lineage and lets later steps reuse the result. Unlike `checkpoint()`, it
    also gives the planner accurate size statistics and allows column pruning on read.
    """
    spark = session or df.sparkSession
    path = scratch_path(spark, "table")
    df.write.options(**_WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so that long-running jobs do not accumulate it."""
    directory = OwnedDirectory(spark, _get_application_dir(spark), "scope")
    token = _scope_dir.set(directory.uri)
    try:
        yield
    finally:
        _scope_dir.reset(token)
        directory.remove()


def _get_application_dir(spark: SparkSession) -> str:
    shared_dir = _get_shared_dir(spark)
    if shared_dir not in _application_dirs:
        directory = OwnedDirectory(spark, shared_dir, "shopwright")
        directory.remove_at_exit()
        _application_dirs[shared_dir] = directory.uri
    return _application_dirs[shared_dir]


def _get_shared_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] == "local":
        return f"file:{tempfile.gettempdir()}"
    raise ShopwrightError(
        "Set spark.checkpoint.dir to a folder that every executor can reach."
    )
