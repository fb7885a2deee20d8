"""Row-level expressions over multiple columns."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, coalesce, expr, lit, when
from pyspark.sql.types import DoubleType, FloatType, StructField


def quoted(name: str) -> str:
    """Quote a column name, since names read from files may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def any_true(conditions: Iterable[Column]) -> Column:
    """Return whether any condition is true. The result is never null."""
    return coalesce(reduce(or_, conditions, lit(False)), lit(False))


def first_matching_label(
    cases: Iterable[tuple[str, Column]], default: str | None = None
) -> Column:
    """Return the label of the first matching (label, condition) pair, or `default` if none match."""
    labels = [when(condition, label) for label, condition in cases]
    return coalesce(*labels, lit(default).cast("string"))


def matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true."""
    return array_compact(
        array(*(when(cond, name) for name, cond in conditions.items()))
    )


def row_digest(fields: Iterable[StructField]) -> Column:
    """Return a 32-byte SHA-256 digest of the given scalar columns for row equality checks.

    The digest replaces long text where rows only need to be compared. Each value is
    length-prefixed, so nulls and embedded delimiters are unambiguous.
    """
    parts = []
    for field in fields:
        # Adding zero normalizes -0.0 to 0.0.
        value_expr = (
            f"string({quoted(field.name)}{' + 0' if is_floating(field) else ''})"
        )
        parts += [f"coalesce(octet_length({value_expr}), -1)", value_expr]
    return expr(f"unhex(sha2(concat_ws(':', {', '.join(parts)}), 256))")
