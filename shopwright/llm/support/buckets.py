"""Pairwise comparison of rows within hash buckets of any size.

Candidate pairs are never materialized. Each bucket is split into blocks, and a task receives one
tile: the rows of one or two blocks, which it compares in memory. Rows already known to be in the
same cluster are flagged `settled`. They go into separate blocks, and no tile contains only settled
blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, broadcast, count, expr, lit, xxhash64

from shopwright.operators.joins import lookup_join
from shopwright.operators.sizing import fits_broadcast_by_count
from shopwright.sources.scratch import materialize

# The sort order that `get_tile_pairs` expects within a tile.
TILE_ORDER = ("side", "id")


def filter_shared_buckets(memberships: DataFrame) -> DataFrame:
    """Filter memberships (`bucket`, `id`) to buckets with multiple members, and add their `size`.

    Near-duplicates collide in many buckets, so buckets with identical members are deduplicated.
    """
    fingerprints = [
        bit_xor(xxhash64("id", lit(seed))).alias(f"half_{seed}") for seed in (0, 1)
    ]
    buckets = memberships.groupBy("bucket").agg(count("*").alias("size"), *fingerprints)
    by_fingerprint = buckets.where("size > 1").groupBy("size", "half_0", "half_1")
    unique_buckets = materialize(
        by_fingerprint.agg(F.min("bucket").alias("bucket")).select("bucket", "size")
    )
    if fits_broadcast_by_count(unique_buckets):
        return materialize(memberships.join(broadcast(unique_buckets), "bucket"))
    return materialize(
        lookup_join(
            memberships, unique_buckets, "bucket", "inner", spread_by="id", narrow=False
        )
    )


def tiles(members: DataFrame, max_block_load: int) -> DataFrame:
    """Assign materialized bucket members (`bucket`, `id`, `load`, `settled`) to tiles.

    Returns `tile`, `bucket`, `id` and `side`, which is 0 in a single-block tile and otherwise 1 or
    2. Each pair of members in a bucket is compared in exactly one tile, unless both are settled.
    `max_block_load` is an approximate upper bound on a block's total load.
    """

    def block_count_sql(predicate: str) -> str:
        return f"least(count_if({predicate}), ceil(sum(if({predicate}, load, 0)) / {max_block_load}))"

    block_counts = members.groupBy("bucket").agg(
        expr(block_count_sql("NOT settled")).alias("loose_blocks"),
        expr(block_count_sql("settled")).alias("settled_blocks"),
        count("*").alias("members"),
    )
    block_counts = materialize(block_counts.where("loose_blocks > 0 AND members > 1"))
    # Unsettled blocks are numbered first and pair with all blocks. Settled ones pair only with them.
    assignments = lookup_join(
        members, block_counts, "bucket", "inner", spread_by="id"
    ).selectExpr(
        "bucket",
        "id",
        """if(settled, loose_blocks + pmod(xxhash64(id), settled_blocks),
              pmod(xxhash64(id), loose_blocks)) AS block""",
        "explode(sequence(0, loose_blocks + if(settled, 0, settled_blocks) - 1)) AS partner",
    )
    return assignments.selectExpr(
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile",
        "bucket",
        "id",
        "CASE WHEN block = partner THEN 0 WHEN block < partner THEN 1 ELSE 2 END AS side",
    )


def get_tile_pairs(tile: pa.RecordBatch) -> tuple[slice, slice, np.ndarray]:
    """Return a tile's left and right row slices, and a mask of the pairs to compare."""
    sides = tile["side"].to_numpy()
    if sides[0] == 0:
        slice_length = len(sides) - 1
        return (
            slice(0, slice_length),
            slice(1, len(sides)),
            np.tri(slice_length, dtype=bool).T,
        )
    split = int(sides.searchsorted(2))
    return (
        slice(0, split),
        slice(split, len(sides)),
        np.ones((split, len(sides) - split), bool),
    )
