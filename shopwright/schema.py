"""Table schema definitions: columns, types, defaults and constraints."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column


@dataclass(frozen=True)
class CheckConstraint:
    """A single-column CHECK constraint. As in SQL, it fails only when false, so null passes."""

    kind: str
    holds: Callable[[Column], Column]


def greater_than(bound: int) -> CheckConstraint:
    return CheckConstraint("lower_bound", lambda value: value > bound)


def at_least(bound: int) -> CheckConstraint:
    return CheckConstraint("lower_bound", lambda value: value >= bound)


def between(low: int, high: int) -> CheckConstraint:
    return CheckConstraint("range", lambda value: value.between(low, high))


def one_of(*allowed: str) -> CheckConstraint:
    return CheckConstraint("allowed_values", lambda value: value.isin(*allowed))


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints."""

    name: str
    type: str
    required: bool = True
    unique: bool = False
    default: object = None
    check: CheckConstraint | None = None
    parent: Table | None = None


@dataclass(frozen=True)
class Dataset:
    """A named list of typed columns."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


@dataclass(frozen=True)
class Table(Dataset):
    """A stored table. Its first column is the primary key."""

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def unique_rules(self) -> dict[str, str]:
        """The columns that must be unique, mapped to their rule names."""
        unique_columns = {field.name: "unique" for field in self.fields if field.unique}
        return {self.key: "primary_key", **unique_columns}

    @property
    def parents(self) -> dict[str, Table]:
        """The foreign key columns, mapped to the tables they reference."""
        return {field.name: field.parent for field in self.fields if field.parent}


@dataclass(frozen=True)
class Feed(Dataset):
    """The schema of a table's incoming rows, before validation.

    `omitted` maps a column to the flag indicating that the producer omitted it. `dated` names the
    table column, if any, that is derived from the date of `sent_at` rather than supplied.
    """

    table: Table
    omitted: dict[str, str]
    dated: str | None = None


def define_feed(
    table: Table,
    name: str,
    *,
    timestamps: tuple[str, ...],
    omitted: dict[str, str],
    dated: str | None = None,
) -> Feed:
    """Define a feed with a request ID, timestamps, the table's columns and the omission flags."""
    fields = (
        Field("request_id", "bigint"),
        *(Field(timestamp, "timestamp") for timestamp in timestamps),
        *(
            Field(f.name, f.type, required=False)
            for f in table.fields
            if f.name != dated
        ),
        *(Field(flag, "boolean") for flag in omitted.values()),
    )
    return Feed(name, fields, table, omitted, dated)
