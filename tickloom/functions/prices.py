"""Column expressions for parsing, cleaning and comparing prices."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnan, lit, try_divide, when
from pyspark.sql.types import DecimalType

from tickloom.schemas import PRICE_TYPE

_MANTISSA_PATTERN = r"[+-]?(?:\d+(?:\.\d*)?|\.\d+)"
_PLAIN_NUMBER_PATTERN = rf"\A *{_MANTISSA_PATTERN} *\z"
_EXPONENT_NUMBER_PATTERN = rf"\A *{_MANTISSA_PATTERN}[eE][+-]?\d+ *\z"


def parse_decimal(text: Column, kind: DecimalType = PRICE_TYPE) -> Column:
    """Parse ``text`` as decimal type ``kind``, rounding half up; null if invalid or on overflow.

    A sign, an exponent and surrounding spaces are allowed. The patterns reject input that a plain
    cast would accept, such as non-ASCII digits. Values that underflow become zero without the
    decimal cast, which would compute a power of ten with as many digits as the exponent's value.
    """
    decimal_value = text.try_cast(kind)
    underflows = F.abs(text.try_cast("double")) < 10.0 ** -(kind.scale + 1)
    return when(text.rlike(_PLAIN_NUMBER_PATTERN), decimal_value).when(
        text.rlike(_EXPONENT_NUMBER_PATTERN),
        when(underflows, lit(0).cast(kind)).otherwise(decimal_value),
    )


def nan_to_null(col_name: str) -> Column:
    """Replace NaN with null, the library's only representation of a missing value."""
    return when(~isnan(col_name), col(col_name))


def finite_or_null(col_name: str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(col_name) < float("inf"), col(col_name))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def exact_mean(value: Column | str) -> Column:
    """Aggregate decimals to their mean, summing exactly so that row order cannot affect it."""
    return safe_divide(F.sum(value), count(value))


def differs(value: Column, expected: Column, tolerance: float) -> Column:
    """Check if only one side is null or the error relative to ``expected`` exceeds tolerance."""
    exceeds_tolerance = F.abs(value - expected) > tolerance * F.abs(expected)
    return coalesce(exceeds_tolerance, value.isNull() != expected.isNull())


def is_valid_quote() -> Column:
    """Check that a tick has a positive bid and an ask at or above the bid."""
    return (col("bid_price") > 0) & (col("ask_price") >= col("bid_price"))


def twice_midpoint() -> Column:
    """Return ask plus bid, an exact decimal proxy for the midpoint when sorting and summing."""
    return col("ask_price") + col("bid_price")


def spread_bps() -> Column:
    """Return the bid-ask spread in basis points of the midpoint."""
    return 20_000 * safe_divide(col("ask_price") - col("bid_price"), twice_midpoint())
