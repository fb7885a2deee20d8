"""Helpers for creating a Spark session and running actions concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 partitions Spark averages shuffle block sizes, which would hide skew.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Recording the Python call site of every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Jobs with many stages would otherwise evict and recompile generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Let identical stages reuse compiled code, regardless of plan position or streaming query.
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session tuned for these jobs. The tuning does not affect their results."""
    merged = {**SESSION_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("shopwright").config(map=merged).getOrCreate()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so straggler tasks don't leave cores idle."""
    inherit_session = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_session(action))
            for action in actions
        ]
        return [future.result() for future in futures]
