"""Result tables that support upserts by key."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from shopwright.operators.ranking import first_per_group
from shopwright.sources.snapshots import TableChanges, Snapshot

# Compact a table after this many upserts to remove superseded rows.
CHANGES_BEFORE_REWRITE = 16


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: upserts append rows, and reads return the latest row per key."""

    name: str
    key: tuple[str, ...]
    ddl: str

    def read(self, tables: Snapshot) -> DataFrame:
        df = tables.read_or_empty(self.name, self.ddl)
        if len(tables.paths(self.name)) > 1:
            df = self._latest(df)
        return df.drop("revision")

    def upsert(
        self, tables: Snapshot, updates: DataFrame, append: TableChanges | None = None
    ) -> Snapshot:
        """Upsert `updates` and `append` to other tables in one commit. Keys must be unique."""
        revision = len(tables.paths(self.name)) if tables.has(self.name) else 0
        versioned_updates = updates.withColumn("revision", lit(revision))
        if revision < CHANGES_BEFORE_REWRITE:
            return tables.commit(
                append={self.name: versioned_updates, **(append or {})}
            )
        merged = self._latest(tables.read(self.name).unionByName(versioned_updates))
        compacted = {self.name: merged.withColumn("revision", lit(0))}
        return tables.commit(append=append, overwrite=compacted)

    def _latest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.key, [desc("revision")])
