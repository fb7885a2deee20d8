"""String cleaning and numeric parsing expressions."""

from unicodedata import category

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, lit, lower, translate, trim, when

# Unicode whitespace: six control characters plus all separators (the highest is U+3000).
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    character
    for character in map(chr, range(0x3001))
    if category(character).startswith("Z")
)

# A plain cast would also accept "12d", "0x1p3", "NaN" and "Infinity".
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def strip_white_space(text: Column) -> Column:
    """Strip surrounding Unicode whitespace; `trim` would leave tabs and non-breaking spaces."""
    return btrim(text, lit(WHITE_SPACE))


def remove_characters(text: Column, characters: str) -> Column:
    """Remove all occurrences of the given characters."""
    return translate(text, characters, "")


def normalize_text(text: Column) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return lower(trim(text))


def is_decimal(text: Column) -> Column:
    """Return whether text is an ASCII decimal number, with optional sign, exponent and spaces."""
    return text.rlike(_DECIMAL)


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, returning null if invalid."""
    return when(text.rlike(_INTEGER), text.try_cast("bigint"))


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number as a double, returning null if invalid."""
    parsed = text.try_cast("double")
    return when(is_decimal(text) & (F.abs(parsed) < float("inf")), parsed)
