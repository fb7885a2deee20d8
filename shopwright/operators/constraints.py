"""Validation of DataFrames against a table's declared constraints."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, isnull, lit, map_from_arrays

from shopwright.functions.rows import any_true, matching_names
from shopwright.operators.joins import (
    flag_key_membership,
    flag_key_conflicts,
    flag_unknown_keys,
)
from shopwright.operators.sizing import materialize_if_large
from shopwright.schema import Table

RULES = ("not_null", "check", "primary_key", "unique", "foreign_key")


def missing_value_conditions(table: Table) -> dict[str, Column]:
    """Return an is-null condition for each required column."""
    return {field.name: isnull(field.name) for field in table.fields if field.required}


def failed_check_conditions(table: Table, kind: str | None = None) -> dict[str, Column]:
    """Return the failure condition of each column's check constraint, optionally filtered by `kind`."""
    return {
        field.name: ~field.check.holds(col(field.name))
        for field in table.fields
        if field.check and kind in (None, field.check.kind)
    }


def row_violation_conditions(table: Table) -> list[tuple[str, Column]]:
    """Return (rule, violation condition) pairs for the row-level constraints."""
    return [
        ("not_null", any_true(missing_value_conditions(table).values())),
        ("check", any_true(failed_check_conditions(table).values())),
    ]


def is_invalid(table: Table) -> Column:
    """Return a condition that is true for rows violating a not-null or check constraint."""
    return any_true(condition for _, condition in row_violation_conditions(table))


def count_conflicting_values(
    stored: DataFrame, incoming: DataFrame, column: str
) -> DataFrame:
    """Count the stored and incoming rows for each null or duplicate value."""
    combined = stored.select(column, lit(True).alias("stored")).union(
        incoming.select(column, lit(False))
    )
    counts = combined.groupBy(column).agg(
        count_if("stored").alias("stored_rows"),
        count_if(~col("stored")).alias("incoming_rows"),
    )
    return counts.where(
        isnull(column) | (col("stored_rows") + col("incoming_rows") > 1)
    )


def get_distinct_stored_values(
    stored: DataFrame, table: Table, column: str
) -> DataFrame:
    """Return the distinct values of a stored column, skipping the shuffle for the primary key."""
    return (
        stored.select(column)
        if column == table.key
        else stored.select(column).distinct()
    )


def with_violations(
    df: DataFrame,
    table: Table,
    parent_keys: Mapping[str, DataFrame],
    stored: DataFrame | None = None,
) -> DataFrame:
    """Validate rows against each of the table's constraints independently.

    Adds `violations`, which maps each constraint type to the violating columns, and `sound`, which
    is true if there are none. A primary key or unique constraint is violated if the value also
    appears in another row of `df` or in `stored`. `parent_keys` maps each parent table name to the
    distinct keys that foreign keys may reference.
    """
    conditions = {rule: {} for rule in RULES}
    conditions.update(
        not_null=missing_value_conditions(table), check=failed_check_conditions(table)
    )
    flagged = df
    for column, rule in table.unique_rules.items():
        duplicates = materialize_if_large(df.groupBy(column).count().where("count > 1"))
        flagged = flag_key_membership(
            flagged, duplicates, column, f"{column}_repeated", df
        )
        conditions[rule][column] = col(f"{column}_repeated")
        if stored is not None:
            stored_values = get_distinct_stored_values(stored, table, column)
            flagged = flag_key_conflicts(
                flagged, stored_values, column, f"{column}_stored", df
            )
            conditions[rule][column] |= col(f"{column}_stored")
    for column, parent in table.parents.items():
        keys = parent_keys[parent.name].select(col(parent.key).alias(column))
        flagged = flag_unknown_keys(flagged, keys, column, f"{column}_unknown", df)
        conditions["foreign_key"][column] = col(f"{column}_unknown")

    rules = [rule for rule in RULES if conditions[rule]]
    violating_columns = array(*(matching_names(conditions[rule]) for rule in rules))
    return flagged.select(
        *df.columns,
        map_from_arrays(lit(rules), violating_columns).alias("violations"),
        (
            ~any_true(
                condition for rule in rules for condition in conditions[rule].values()
            )
        ).alias("sound"),
    )


def list_violations(validated: DataFrame, table: Table, table_name: str) -> DataFrame:
    """Flatten the result of `with_violations` to one row per input row and violated constraint.

    `rule_no` numbers each row's violations from 1, so counting the entries with `rule_no` 1 gives
    the number of invalid rows even when keys are null or duplicated.
    """
    violated_rules_sql = "map_filter(violations, (rule, names) -> size(names) > 0)"
    return (
        validated.where("NOT sound")
        .selectExpr(
            f"'{table_name}' AS table_name",
            (
                "request_id"
                if "request_id" in validated.columns
                else "bigint(NULL) AS request_id"
            ),
            f"{table.key} AS row_key",
            f"posexplode({violated_rules_sql}) AS (rule_no, rule, column_names)",
        )
        .withColumn("rule_no", col("rule_no") + 1)
    )
