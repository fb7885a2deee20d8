"""Price and amount expressions. Amounts stay decimal until output, so sums are order-independent."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide, when
from pyspark.sql.types import DecimalType

from shopwright.functions.text import (
    parse_decimal,
    remove_characters,
    strip_white_space,
)

# Formatting characters in price strings: the rupee sign, digit separators and quotes.
PRICE_FORMAT_CHARS = '₹,"'

# Inclusive bounds of the Mid-Range price tier, in rupees.
MID_RANGE_MIN = 1000
MID_RANGE_MAX = 3000

# Multiplying by this is exact, whereas decimal division can lose precision.
_ONE_PERCENT = Decimal("0.01")


def strip_price_formatting(displayed: Column) -> Column:
    """Remove formatting characters and surrounding whitespace from a price string."""
    return strip_white_space(
        remove_characters(displayed.cast("string"), PRICE_FORMAT_CHARS)
    )


def parse_price(displayed: Column) -> Column:
    """Read a displayed price such as `"₹1,23,456.50"`; one that is no number is null."""
    return parse_decimal(strip_price_formatting(displayed))


def price_tier(
    price: Column, low: int = MID_RANGE_MIN, high: int = MID_RANGE_MAX
) -> Column:
    """Classify a price as Budget (below `low`), Mid-Range (up to `high` inclusive) or Premium."""
    return (
        when(price < low, "Budget")
        .when(price <= high, "Mid-Range")
        .otherwise("Premium")
    )


def gross_amount() -> Column:
    """Return the order line amount before discount."""
    return col("quantity") * col("unit_price")


def discount_amount() -> Column:
    """Return the order line discount amount, treating a null discount as zero."""
    return gross_amount() * _discount_rate()


def net_amount() -> Column:
    """Return the unrounded order line amount after discount."""
    return gross_amount() * (1 - _discount_rate())


def _discount_rate() -> Column:
    return coalesce("discount_pct", lit(0)) * _ONE_PERCENT


def exact_mean(amount: Column) -> Column:
    """Average decimals using their exact sum; Spark's `avg` would round to six decimal places."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast all decimal columns to double for final report output."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: col(name).cast("double") for name in decimal_cols})
