"""Exact monetary arithmetic and member-mix calculations.

Order amounts are summed as 64-bit integer cents. This is exact, independent of row order, has a
wider range than the stored ``decimal(18,2)`` and is much cheaper per row than a decimal sum.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, expr, floor, lit, when

MONEY = "decimal(18,2)"


def to_cents(amount: Column) -> Column:
    """Convert a decimal amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column, data_type: str = MONEY) -> Column:
    """Convert integer cents to an amount of type `data_type`."""
    return (cents * expr("0.01BD")).cast(data_type)


def mix_percent(member_cents: Column, total_cents: Column) -> Column:
    """Return members' percentage of sales, rounded HALF_UP to two decimals; null for zero sales."""
    # Truncating to three decimal places and then rounding is exact for totals of any size, whereas
    # decimal division would cause double rounding.
    scaled_member_cents = member_cents.cast("decimal(20,0)") * 100_000
    thousandths = call_function(
        "div", scaled_member_cents, when(total_cents != 0, total_cents)
    )
    return (thousandths * expr("0.001BD")).cast(MONEY)


def dashboard_mix_percent(member_amount: Column, total_amount: Column) -> Column:
    """Compute the mix in double precision, as the dashboard does; 0 unless sales are positive.

    On a rounding tie it can be 0.01 below `mix_percent`: 57 of 800 gives 7.12 rather than 7.13.
    """
    basis_points = floor(member_amount / total_amount * 10_000 + 0.5)
    return when(total_amount > 0, basis_points / 100).otherwise(0.0)


def exact_sum(amount: Column) -> Column:
    """Sum doubles as decimals so the result is independent of row order."""
    return coalesce(F.sum(amount.try_cast("decimal(38,10)")).cast("double"), lit(0.0))
