"""Skew-resistant joins."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from shopwright.operators.sizing import (
    HotKeys,
    estimated_bytes,
    find_hot_keys,
    fits_broadcast,
    get_group_limit,
    get_shuffle_partitions,
)
from shopwright.sources.scratch import materialize

# Use several times more salts than a hot key needs, since salts may hash to the same partition.
_SALTS_PER_GROUP = 8
_MAX_SALTS = 8_192

# Prefiltering only pays off for a sizeable table that is several times larger than the key set.
_PREFILTER_MIN_BYTES = 1024 * 1024
_PREFILTER_MIN_RATIO = 2


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "left",
    *,
    spread_by: str | None = None,
    origin: DataFrame | None = None,
    narrow: bool = True,
    tasks: int | None = None,
) -> DataFrame:
    """Join `df`, whose join key may be skewed, to a lookup table with few rows per key.

    The lookup table is broadcast if it fits the broadcast threshold. Otherwise hot keys are
    salted, and their lookup rows are replicated once per salt. If each partition of the lookup
    table fits the threshold, a shuffle hash join is used to avoid sorting `df`.

    Args:
        how: "inner", "left", "left_semi" or "left_anti".
        spread_by: column to salt by, which should vary within a key. Defaults to all columns.
        origin: base table that the keys of `df` come from. Key statistics are taken from it to
            avoid computing `df` twice.
        narrow: whether to prefilter the lookup table when `df` is small. Disable it for exploded
            rows, whose count the planner underestimates.
        tasks: number of join partitions. Set it when the join fans out, since Spark sizes
            partitions by their input.
    """
    origin = df if origin is None else origin
    salt_cols = [spread_by] if spread_by else df.columns
    if narrow:
        lookup_df = prefilter_by_keys(lookup_df, origin, key)
    if fits_broadcast(lookup_df):
        return _maybe_repartition(df, tasks, *salt_cols).join(
            broadcast(lookup_df), key, how
        )
    if fits_broadcast(lookup_df, parts=get_shuffle_partitions(df.sparkSession)):
        lookup_df = lookup_df.hint("shuffle_hash")
    hot_keys = find_hot_keys(origin, key)
    if not hot_keys:
        return _maybe_repartition(df, tasks, key).join(
            _maybe_repartition(lookup_df, tasks, key), key, how
        )
    return _salted_join(df, lookup_df, hot_keys, how, salt_cols, tasks)


def prefilter_by_keys(lookup_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Filter `lookup_df` to the keys in `df`, if they are few enough for a cheap semi join.

    A small batch then costs one scan of a large stored table instead of a shuffle.
    """
    lookup_bytes = estimated_bytes(lookup_df)
    if lookup_bytes < _PREFILTER_MIN_BYTES:
        return lookup_df
    keys = df.select(key).distinct()
    if (
        fits_broadcast(keys)
        and estimated_bytes(keys) * _PREFILTER_MIN_RATIO < lookup_bytes
    ):
        return lookup_df.join(broadcast(keys), key, "left_semi")
    return lookup_df


def key_range_filter(df: DataFrame, key: str) -> Column:
    """Return a predicate on the key range of `df`, which lets a scan skip older files."""
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return col(key).between(min_key, max_key)


def flag_key_membership(
    df: DataFrame, keys: DataFrame, key: str, flag_col: str, origin: DataFrame
) -> DataFrame:
    """Add a boolean `flag_col` marking rows whose key is in `keys`, which must be distinct."""
    joined = lookup_join(
        df, keys.select(key, lit(True).alias(flag_col)), key, origin=origin
    )
    return joined.withColumn(flag_col, isnotnull(flag_col))


def flag_key_conflicts(
    df: DataFrame, keys: DataFrame, key: str, flag_col: str, origin: DataFrame
) -> DataFrame:
    """Flag rows (normally few) whose key already exists in the distinct `keys`.

    If `keys` is too large to broadcast, conflicts are computed first to avoid shuffling `df`. New
    keys are usually above the existing range, in which case `keys` is not shuffled either.
    """
    keys = keys.select(key)
    if not fits_broadcast(keys):
        in_range = col(key) <= keys.agg(F.max(key)).scalar()
        candidate_keys = materialize(origin.select(key).where(in_range).distinct())
        keys = materialize(keys.join(candidate_keys, key, "left_semi"))
    return flag_key_membership(df, keys, key, flag_col, origin)


def flag_unknown_keys(
    df: DataFrame, keys: DataFrame, key: str, flag_col: str, origin: DataFrame
) -> DataFrame:
    """Flag rows (normally few) whose key is non-null and missing from the distinct `keys`.

    If `keys` is too large to broadcast, unknown keys are computed first to avoid shuffling `df`.
    """
    keys = keys.select(key)
    if fits_broadcast(keys):
        flagged = flag_key_membership(df, keys, key, flag_col, origin)
        return flagged.withColumn(flag_col, isnotnull(key) & ~col(flag_col))
    unknown_keys = (
        origin.select(key)
        .distinct()
        .join(prefilter_by_keys(keys, origin, key), key, "left_anti")
    )
    return flag_key_membership(df, materialize(unknown_keys), key, flag_col, origin)


def join_parents(
    children: DataFrame, parents: DataFrame, key: str, keep: str
) -> DataFrame:
    """Join children to their parent, keeping the unmatched "parents", "children" or "both".

    An outer join cannot split a hot key on its nullable side. Instead, children use a lookup join,
    and parents without children are found in a separate join against the distinct child keys.
    """
    how = {"parents": "inner", "children": "left", "both": "left"}[keep]
    joined = lookup_join(children, parents, key, how)
    if keep == "children":
        return joined
    child_keys = children.select(key).distinct()
    # Keys alone compress so well that Spark would otherwise coalesce millions into one partition.
    num_partitions = (
        None
        if fits_broadcast(child_keys)
        else get_shuffle_partitions(parents.sparkSession)
    )
    # Use a left join and a filter, since an anti join would be pushed below the repartition.
    flagged = _maybe_repartition(parents, num_partitions, key).join(
        child_keys.withColumn("_met", lit(True)), key, "left"
    )
    return union_all([joined, flagged.where(isnull("_met")).drop("_met")])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _maybe_repartition(df: DataFrame, tasks: int | None, *keys: str) -> DataFrame:
    return df.repartition(tasks, *keys) if tasks else df


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    hot_keys: HotKeys,
    how: str,
    spread_by: list[str],
    tasks: int | None,
) -> DataFrame:
    num_groups = ceil(hot_keys.most_rows / get_group_limit(df.sparkSession))
    num_salts = min(num_groups * _SALTS_PER_GROUP, _MAX_SALTS)
    is_hot = hot_keys.holds_row()
    row_salt = when(is_hot, pmod(xxhash64(*spread_by), lit(num_salts))).otherwise(0)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    join_keys = [hot_keys.column, "_salt"]
    salted = _maybe_repartition(
        df.withColumn("_salt", row_salt.cast("int")), tasks, *join_keys
    )
    replicated = _maybe_repartition(
        lookup_df.withColumn("_salt", explode(all_salts)), tasks, *join_keys
    )
    return salted.join(replicated, join_keys, how).drop("_salt")
