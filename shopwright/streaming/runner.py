"""File stream readers, streaming deduplication and exactly-once micro-batch commits."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from shopwright.errors import ShopwrightError
from shopwright.operators.joins import union_all
from shopwright.schema import Dataset
from shopwright.sources.files import escape_glob
from shopwright.sources.scratch import scratch_path, scratch_scope
from shopwright.sources.snapshots import Snapshot, open_snapshot, open_target

FILES_PER_BATCH_SETTING = "spark.shopwright.filesPerBatch"
DEFAULT_FILES_PER_BATCH = 1_000

# Fixed when a stream first starts. Defaults to one partition per core.
STATE_PARTITIONS_SETTING = "spark.shopwright.statePartitions"

# State grows with the stream, so it is kept on disk and only its changes are checkpointed.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add an extra read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_SALT_BUCKETS = 1_024

# Start streams one at a time, because startup temporarily overrides the session config.
_stream_start_lock = Lock()


def read_stream(spark: SparkSession, source: str, table: Dataset) -> DataFrame:
    """Read an unversioned table as a file stream, using its declared schema."""
    if table.name in open_snapshot(spark, source).tables:
        raise ShopwrightError(
            f"{table.name} in {source} has versions; a stream needs plain files."
        )
    return read_base_file_stream(spark, source, table)


def read_base_file_stream(
    spark: SparkSession, source: str, table: Dataset
) -> DataFrame:
    """Stream a table's unversioned base files, ignoring changes made by later versions."""
    files_per_batch = spark.conf.get(
        FILES_PER_BATCH_SETTING, str(DEFAULT_FILES_PER_BATCH)
    )
    reader = spark.readStream.schema(table.ddl).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A literal path must be a directory; a glob pattern also matches a single file.
    return reader.parquet(f"{escape_glob(source)}/{table.name}[.]parquet")


def read_version_stream(spark: SparkSession, source: str) -> DataFrame:
    """Return a zero-column stream with one row per version committed to `source`."""
    return spark.readStream.text(f"{escape_glob(source)}/versions/*.json").select()


def union_and_deduplicate(*file_streams: DataFrame, key: Sequence[str]) -> DataFrame:
    """Union streams and deduplicate by key, no matter how late a duplicate arrives.

    Streaming deduplication has no map-side combine, so all duplicates of a row would be shuffled
    to one task. Deduplicating on a salted key first limits that skew.
    """
    salt = col("_metadata.row_index") % _SALT_BUCKETS
    salted = union_all(stream.withColumn("_lane", salt) for stream in file_streams)
    return (
        salted.dropDuplicates([*key, "_lane"]).drop("_lane").dropDuplicates(list(key))
    )


def run_stream(
    spark: SparkSession,
    writer: DataStreamWriter,
    target: str,
    name: str,
    every: str | None,
) -> None:
    """Run a stream from its checkpoint until it catches up, or until stopped if `every` is set."""
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", f"{target}/checkpoints/{name}"
    )
    with _stream_start_lock, _override_state_settings(spark):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def commit_each_batch(
    stream: DataFrame,
    apply_batch: Callable[[Snapshot, DataFrame], Snapshot],
    source: str,
    target: str | None,
    *,
    name: str,
    every: str | None,
    outputs: Collection[str] = (),
    mode: str = "append",
) -> Snapshot:
    """Run a stream, commit each micro-batch exactly once, and return the final snapshot.

    `apply_batch` makes one commit on the snapshot it receives. The batch ID is stored in that
    commit, so a batch that Spark replays after a restart is not applied again. Like the checkpoint,
    the tables in `outputs` start empty in a new target, even if they exist in the source.
    """
    spark = stream.sparkSession
    target = target or scratch_path(spark, name)

    def load_snapshot() -> Snapshot:
        tables = open_target(spark, source, target)
        return tables if name in tables.marks else tables.without(outputs)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tables = load_snapshot()
        if tables.marks.get(name, -1) >= batch_id:
            # A replayed batch must still be evaluated to update the state store.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope(spark):
            apply_batch(tables.marked(name, batch_id), batch)

    run_stream(
        spark,
        stream.writeStream.outputMode(mode).foreachBatch(process_batch),
        target,
        name,
        every,
    )
    return load_snapshot()


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply state store settings while a stream starts and copies the session config."""
    cores = str(spark.sparkContext.defaultParallelism)
    settings = {
        name: spark.conf.get(name, value)
        for name, value in _ROCKSDB_STATE_SETTINGS.items()
    }
    settings["spark.sql.shuffle.partitions"] = spark.conf.get(
        STATE_PARTITIONS_SETTING, cores
    )
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
