"""Column expressions for cleaning, dividing and formatting numbers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tripyard.functions.columns import ColumnOrName, as_column

# A number format with enough decimal places for any double.
_PLAIN_DECIMAL_FORMAT = "0." + "#" * 340


def finite_or_null(column: ColumnOrName) -> Column:
    """Replace NaN and infinite values with null."""
    value = as_column(column)
    return F.when(F.abs(value) < math.inf, value)


def whole_number(column: ColumnOrName) -> Column:
    """Truncate a double to a bigint; null if it is not finite or overflows 64 bits."""
    value = as_column(column)
    return F.when((value >= -(2.0**63)) & (value < 2.0**63), value.try_cast("bigint"))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Floor-divide an integer by a positive divisor, without precision loss at any magnitude."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def plain_decimal(column: ColumnOrName) -> Column:
    """Format a double as its shortest decimal string with no exponent: 12, 2.5, and 0 for -0.0."""
    value = as_column(column)
    magnitude = F.abs(value)
    return (
        F.when(
            (magnitude < 1e15) & (value == F.rint(value)),
            value.try_cast("bigint").cast("string"),
        )
        # Spark uses scientific notation only outside this range.
        .when((magnitude >= 1e-3) & (magnitude < 1e7), value.cast("string"))
        .when((magnitude >= 1e16) & (magnitude < math.inf), _format_large_double(value))
        .otherwise(
            F.call_function("format_number", value, F.lit(_PLAIN_DECIMAL_FORMAT))
        )
    )


def _format_large_double(value: Column) -> Column:
    """Format a large double with the fewest digits that round-trip, as Java 17 may emit extras."""
    candidates = (
        F.format_string(f"%.{precision - 1}e", value) for precision in (15, 16, 17)
    )
    shortest = F.coalesce(
        *(F.when(text.cast("double") == value, text) for text in candidates)
    )
    digits = F.replace(F.substring_index(shortest, "e", 1), F.lit("."))
    length = (
        F.substring_index(shortest, "e", -1).cast("int") + 1 + (value < 0).cast("int")
    )
    return F.rpad(digits, length, "0")
