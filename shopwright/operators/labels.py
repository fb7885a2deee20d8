"""Dictionary encoding of low-cardinality label columns to reduce shuffle size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, monotonically_increasing_id, struct

from shopwright.operators.sizing import fits_broadcast
from shopwright.sources.scratch import materialize


@dataclass(frozen=True)
class EncodedTable:
    """An encoded `table` to join in place of the original. It is unencoded if `legend` is None."""

    table: DataFrame
    code: str
    legend: DataFrame | None = None

    def decode(self, df: DataFrame) -> DataFrame:
        """Restore the label columns on rows joined to the encoded table, without a shuffle."""
        if self.legend is None:
            return df
        return df.join(broadcast(self.legend), self.code, "left").drop(self.code)


def code_labels(table: DataFrame, key: str) -> EncodedTable:
    """Encode all columns except `key` as one integer, if the dictionary can be broadcast."""
    code_col = f"_{key}_labels"
    labelled = table.select(key, struct(*table.drop(key).columns).alias("labels"))
    # The generated IDs depend on row order, so materialize them to keep them stable.
    distinct_labels = labelled.select("labels").distinct()
    dictionary = materialize(
        distinct_labels.withColumn(code_col, monotonically_increasing_id())
    )
    if not fits_broadcast(dictionary):
        return EncodedTable(table, code_col)
    encoded = materialize(
        labelled.join(broadcast(dictionary), "labels").select(key, code_col)
    )
    return EncodedTable(encoded, code_col, dictionary.select(code_col, "labels.*"))
