"""Parse raw CSV records into columns.

Fields are comma-separated. A field that starts with a double quote may contain commas, newlines
and doubled quotes, and must end with its closing quote. Other quotes and all backslashes are
literal. Spark's CSV reader silently repairs malformed quoting and supports only one null token,
so records are split with a regex instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    explode,
    expr,
    get,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    replace,
    struct,
    transform,
    when,
)

from shopwright.functions.rows import first_matching_label, quoted
from shopwright.functions.text import parse_decimal, parse_integer
from shopwright.operators.joins import lookup_join
from shopwright.operators.sizing import repartition_if_small
from shopwright.schema import Dataset
from shopwright.sources.scratch import materialize

# Field values that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# Patterns for the contents of a quoted field and for a complete, well-formed field.
QUOTED_TEXT_PATTERN = r'(?:[^"]++|"")*+'
FIELD_PATTERN = rf'(?:"{QUOTED_TEXT_PATTERN}"|(?!")[^,]*+)'

ORIGIN_COLUMNS = ("file_name", "file_date", "record_no")
_ERROR_COLUMNS = ("record_fault", "record_text")


def parse_records(
    records: DataFrame, expected: Sequence[str], *, further_columns: bool = False
) -> DataFrame:
    """Parse data records into the `expected` string columns.

    Headers are resolved per file. If a header has exactly these columns, in any order or case,
    fields are mapped by name. With `further_columns`, extra header columns are allowed and added.
    With any other header, or none, a record must have exactly the expected fields, in order.

    Each record yields a row with its origin columns. Malformed records have `record_fault` and
    `record_text` instead of values.
    """
    layouts = _find_nonstandard_headers(records, expected, further_columns)
    data, names = records.where("record_no > 0"), list(expected)
    if "fields" not in data.columns:
        data = with_fields(repartition_if_small(data, "file_name", "record_no"))
    field_count, positions = lit(len(names)), range(len(names))
    if not layouts.isEmpty():
        layouts = materialize(layouts)
        names += _get_extra_column_names(layouts, expected)
        data = lookup_join(
            data, layouts.drop("header"), "file_name", spread_by="record_no"
        )
        layout = coalesce("layout", lit(list(expected)))
        field_count = array_size(layout)
        positions = [
            array_position(layout, lower(lit(name))).cast("int") - 1 for name in names
        ]

    parse_error = first_matching_label(
        [
            ("broken_quoting", col("broken")),
            ("field_count", array_size("fields") != field_count),
        ]
    )
    is_valid = col("record_fault").isNull()
    return (
        data.withColumn("record_fault", parse_error)
        .withColumn(
            "values",
            when(is_valid, transform(transform("fields", _unquote), _nullify_missing)),
        )
        .select(
            *ORIGIN_COLUMNS,
            "record_fault",
            when(~is_valid, col("record_text")).alias("record_text"),
            *(
                get("values", position).alias(name)
                for name, position in zip(names, positions)
            ),
        )
    )


def split_raw_fields(text: Column) -> Column:
    """Split a record into raw fields, stopping at the first one with malformed quoting."""
    return regexp_extract_all(concat(text, lit(",")), lit(rf"\G({FIELD_PATTERN}),"), 1)


def with_fields(records: DataFrame) -> DataFrame:
    """Add the raw `fields` of each `record_text` and a `broken` flag for malformed quoting."""
    # Explode a single-element array so each record is split only once. Otherwise, predicate
    # pushdown would re-evaluate the split in downstream filters.
    split_df = records.withColumn(
        "fields", explode(array(split_raw_fields(col("record_text"))))
    )
    return split_df.withColumn(
        "broken", array_join("fields", ",") != col("record_text")
    )


def select_well_formed(parsed: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the values of the well-formed records, with the origin columns in `keep`."""
    columns_to_drop = [
        name for name in (*ORIGIN_COLUMNS, *_ERROR_COLUMNS) if name not in keep
    ]
    return parsed.where("record_fault IS NULL").drop(*columns_to_drop)


def select_malformed(parsed: DataFrame) -> DataFrame:
    """Return the raw text, origin columns and parse error of each malformed record."""
    return parsed.where("record_fault IS NOT NULL").select(
        *ORIGIN_COLUMNS, *_ERROR_COLUMNS
    )


def with_declared_types(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Put the declared columns first and parse the numeric ones; extra columns remain strings.

    Unparseable numbers become null.
    """
    parsers = {"bigint": parse_integer, "double": parse_decimal}
    typed_columns = {
        field.name: parsers[field.type](col(field.name))
        for field in dataset.fields
        if field.type in parsers
    }
    extra_columns = [quoted(name) for name in df.columns if name not in dataset.columns]
    return df.withColumns(typed_columns).select(*dataset.columns, *extra_columns)


def _unquote(field: Column) -> Column:
    inner = field.substr(lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _nullify_missing(value: Column) -> Column:
    return when(~value.isin(*NULL_TOKENS), value)


def _find_nonstandard_headers(
    records: DataFrame, expected: Sequence[str], allow_extra: bool
) -> DataFrame:
    """Return valid headers that differ from `expected`, with a lowercase copy as `layout`."""
    headers = records.where("record_no = 0").select(
        "file_name",
        transform(split_raw_fields(col("record_text")), _unquote).alias("header"),
    )
    layout = col("layout")
    expected_layout = lit(list(expected))
    extra_count = array_size(
        array_except(layout, lit([*expected, *ORIGIN_COLUMNS, *_ERROR_COLUMNS]))
    )
    return (
        headers.withColumn("layout", expr("transform(header, name -> lower(name))"))
        .where(
            (layout != expected_layout)
            & (array_size(array_except(expected_layout, layout)) == 0)
        )
        .where(
            array_size(layout) == len(expected) + (extra_count if allow_extra else 0)
        )
    )


def _get_extra_column_names(layouts: DataFrame, expected: Sequence[str]) -> list[str]:
    """Return extra column names, using the case and order of the first file containing each."""
    header_columns = layouts.select(
        "file_name", posexplode("header").alias("place", "name")
    )
    extras_by_name = header_columns.where(~lower("name").isin(*expected)).groupBy(
        lower("name")
    )
    first_seen = extras_by_name.agg(
        F.min(struct("file_name", "place", "name")).alias("first")
    )
    return [row.first.name for row in first_seen.orderBy("first").collect()]
