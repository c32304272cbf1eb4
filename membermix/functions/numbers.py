"""Floating-point guards, rounding and display formats."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    when,
)

# Display strings: the currency prefix and the placeholder for null or non-finite values.
CURRENCY_PREFIX = "NT$ "
MISSING_VALUE_TEXT = "—"


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Spark orders NaN above infinity."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def finite_or_default(value: Column, default: Column | float | None = None) -> Column:
    """Return `value` if it is finite, otherwise `default`."""
    return when(is_finite(value), value).otherwise(default)


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: Column, lower_bound: float, upper_bound: float) -> Column:
    """Clamp `value` to the inclusive bounds; null becomes `lower_bound`."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def two_places(value: Column) -> Column:
    """Round a double's exact binary value HALF_EVEN to two decimals; null if it is not finite.

    ``round`` and ``bround`` use the shortest decimal representation instead, so they treat 25.045
    as a tie even though its binary value is slightly larger.
    """
    return when(is_finite(value), _format_with_pattern(value, "0.00").cast("double"))


def percent_text(value: Column) -> Column:
    """Format a percentage with one decimal and '%', rounding its exact binary value HALF_UP."""
    # Only odd multiples of 0.25 are exact ties at one decimal. Adding 0.0 normalizes -0.0 to 0.0.
    is_tie = F.abs(value) % 0.5 == 0.25
    adjusted_value = when(is_tie, F.round(value, 1)).otherwise(value + 0.0)
    formatted = concat(_format_with_pattern(adjusted_value, "0.0"), lit("%"))
    return when(is_finite(value), formatted).otherwise(MISSING_VALUE_TEXT)


def amount_text(amount: Column) -> Column:
    """Format an amount with a currency prefix, thousands separators and no trailing zeros."""
    return concat(
        lit(CURRENCY_PREFIX),
        _format_with_pattern(finite_or_default(amount, 0.0), "#,##0.###"),
    )


def _format_with_pattern(value: Column, pattern: str) -> Column:
    return call_function("format_number", value, lit(pattern))
