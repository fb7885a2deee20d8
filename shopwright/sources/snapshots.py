"""Versioned Parquet tables with atomic multi-table commits.

Parquet has no transactions, so a commit first writes its data to new directories that are not
yet visible to readers, then publishes a small numbered manifest listing each table's directories:

    shop/data/<table>/<id>/       immutable data written by one commit
    shop/versions/<n>.json        manifest of each table's directories in version n

A job that fails midway publishes nothing, and appends never rewrite existing data. A plain
directory of `<table>.parquet` files or directories is version 0.

To keep manifests small, each lists only the paths added since a parent version, whose number is
the manifest's own version number with the lowest set bit cleared.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shopwright.errors import ConcurrentChangeError, ShopwrightError
from shopwright.schema import Dataset
from shopwright.session import run_concurrently
from shopwright.shop import SHOP_TABLES
from shopwright.sources.files import StoragePath
from shopwright.sources.scratch import scratch_path

TableChanges = Mapping[str, DataFrame]


@dataclass(frozen=True)
class TableFiles:
    """A table's data paths, oldest first, and its schema in Spark's JSON format."""

    paths: list[str]
    schema: dict


@dataclass(frozen=True)
class Snapshot:
    """One version of a directory of tables.

    Unmodified tables are read from the unversioned directory `base`. `marks` are progress markers
    that jobs commit with their data to detect work they have already processed.
    """

    spark: SparkSession
    folder: str
    base: str
    version: int = 0
    tables: Mapping[str, TableFiles] = field(default_factory=dict)
    marks: Mapping[str, int] = field(default_factory=dict)

    def has(self, name: str) -> bool:
        return (
            name in self.tables or StoragePath(self.spark, self.paths(name)[0]).exists()
        )

    def paths(self, name: str) -> list[str]:
        return (
            self.tables[name].paths
            if name in self.tables
            else [f"{self.base}/{name}.parquet"]
        )

    def read(self, table: Dataset | str) -> DataFrame:
        """Read a `Dataset` with its declared schema, or any other table by name."""
        reader = self.spark.read
        if isinstance(table, Dataset):
            return reader.schema(table.ddl).parquet(*self.paths(table.name))
        if table in self.tables:
            reader = reader.schema(StructType.fromJson(self.tables[table].schema))
        return reader.parquet(*self.paths(table))

    def read_or_empty(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table, or return an empty DataFrame if it does not exist yet."""
        return (
            self.read(name) if self.has(name) else create_empty_df(self.spark, schema)
        )

    def read_added(self, table: Dataset, known_paths: Collection[str]) -> DataFrame:
        """Read a table incrementally, skipping `known_paths`."""
        paths = sorted(set(self.paths(table.name)).difference(known_paths))
        reader = self.spark.read.schema(table.ddl)
        return (
            reader.parquet(*paths) if paths else create_empty_df(self.spark, table.ddl)
        )

    def without(self, names: Collection[str]) -> Snapshot:
        """Return a copy with all changes to the named tables discarded."""
        return replace(
            self, tables={n: f for n, f in self.tables.items() if n not in names}
        )

    def with_tables_of(self, other: Snapshot, names: Collection[str]) -> Snapshot:
        """Return a copy with the named tables from `other`, which must have the same `base`."""
        overrides = {
            name: files for name, files in other.tables.items() if name in names
        }
        return replace(self, tables={**self.without(names).tables, **overrides})

    def marked(self, name: str, value: int) -> Snapshot:
        """Return a copy with a progress marker to publish on `commit`."""
        return replace(self, marks={**self.marks, name: value})

    def commit(
        self,
        *,
        append: TableChanges | None = None,
        overwrite: TableChanges | None = None,
    ) -> Snapshot:
        """Atomically publish the changes as the next version and return its snapshot.

        Raises `ConcurrentChangeError` if this snapshot is no longer the latest, because the
        changes may have been computed from stale data.
        """
        staged_snapshot = self.staged(append=append, overwrite=overwrite)
        next_snapshot = replace(staged_snapshot, version=self.version + 1)
        next_snapshot._publish()
        return next_snapshot

    def staged(
        self,
        *,
        append: TableChanges | None = None,
        overwrite: TableChanges | None = None,
    ) -> Snapshot:
        """Write the changes and return a snapshot that includes them, unpublished until `commit`."""
        append, overwrite = append or {}, overwrite or {}
        tables, writes = dict(self.tables), []
        for name, df in {**append, **overwrite}.items():
            existing_paths = self._paths_to_extend(name, df) if name in append else []
            path = f"{self.folder}/data/{name}/{uuid4().hex}"
            tables[name] = TableFiles([*existing_paths, path], df.schema.jsonValue())
            writes.append(partial(df.write.parquet, path))
        run_concurrently(self.spark, writes)
        return replace(self, tables=tables)

    def _paths_to_extend(self, name: str, df: DataFrame) -> list[str]:
        if not self.has(name):
            return []
        existing_types = dict(self.read(name).dtypes)
        new_types = dict(df.dtypes)
        if existing_types != new_types:
            raise ShopwrightError(
                f"Cannot append columns {new_types} to {name}, which has {existing_types}."
            )
        return self.paths(name)

    def _publish(self) -> None:
        parent_paths = _get_paths_at_version(self.spark, self.folder, self.version)
        tables = {}
        for name, files in self.tables.items():
            previous_paths = parent_paths.get(name, [])
            inherited_count = (
                len(previous_paths)
                if files.paths[: len(previous_paths)] == previous_paths
                else 0
            )
            tables[name] = {
                "kept": inherited_count,
                "paths": files.paths[inherited_count:],
                "schema": files.schema,
            }
        manifest_json = json.dumps(
            {"base": self.base, "tables": tables, "marks": self.marks}
        )
        if not _version_file_path(self.spark, self.folder, self.version).publish_text(
            manifest_json
        ):
            raise ConcurrentChangeError(
                f"Version {self.version} of {self.folder} already exists."
            )


def open_snapshot(
    spark: SparkSession, folder: str, version: int | None = None
) -> Snapshot:
    """Open the given version of a directory of tables, defaulting to the latest."""
    folder = StoragePath(spark, folder).uri
    version = _find_latest_version(spark, folder) if version is None else version
    if version == 0:
        return Snapshot(spark, folder, base=folder)
    manifest = json.loads(_version_file_path(spark, folder, version).read_text())
    parent_paths = _get_paths_at_version(spark, folder, version)
    tables = {}
    for name, entry in manifest["tables"].items():
        inherited_paths = parent_paths.get(name, [])[: entry.get("kept", 0)]
        tables[name] = TableFiles(inherited_paths + entry["paths"], entry["schema"])
    return Snapshot(spark, folder, manifest["base"], version, tables, manifest["marks"])


def open_target(spark: SparkSession, source: str, target: str | None) -> Snapshot:
    """Open the snapshot that a job will write to.

    An unversioned target starts as a shallow clone of `source`, which is not modified. A versioned
    target resumes from its latest version, and tracks the current tables in `source` until it
    modifies a shop table. If no target is given, a scratch directory is used.
    """
    snapshot = open_snapshot(spark, target or scratch_path(spark, "tables"))
    if StoragePath(spark, source).uri == snapshot.folder:
        return snapshot
    source_snapshot = open_snapshot(spark, source)
    if not snapshot.version:
        return replace(source_snapshot, folder=snapshot.folder, version=0, marks={})
    data_dir = f"{snapshot.folder}/data/"
    modified_tables = {
        name
        for name, files in snapshot.tables.items()
        if files.paths[-1].startswith(data_dir)
    }
    if source_snapshot.base != snapshot.base or any(
        table.name in modified_tables for table in SHOP_TABLES
    ):
        return snapshot
    return snapshot.with_tables_of(
        source_snapshot, source_snapshot.tables.keys() - modified_tables
    )


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame. `limit(0)` lets the optimizer prune it as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def _get_paths_at_version(
    spark: SparkSession, folder: str, version: int
) -> dict[str, list[str]]:
    parent_snapshot = open_snapshot(spark, folder, version & (version - 1))
    return {name: files.paths for name, files in parent_snapshot.tables.items()}


def _version_file_path(spark: SparkSession, folder: str, version: int) -> StoragePath:
    return StoragePath(spark, f"{folder}/versions/{version:010d}.json")


def _find_latest_version(spark: SparkSession, folder: str) -> int:
    """Find the latest version by exponential search; versions have no gaps, so no listing is needed."""
    latest, step = 0, 1
    while step:
        if _version_file_path(spark, folder, latest + step).exists():
            latest, step = latest + step, step * 2
        else:
            step //= 2
    return latest
