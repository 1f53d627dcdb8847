"""Exact sums and ratios of decimals."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide, try_mod, when


def total(amount: Column | str, where: Column | None = None) -> Column:
    """Return the exact sum of the non-null values matching ``where``, or 0 if there are none."""
    if where is not None:
        amount = when(where, col(amount) if isinstance(amount, str) else amount)
    return coalesce(F.sum(amount), lit(0))


def total_as_double(amount: Column | str, where: Column | None = None) -> Column:
    """Return :func:`total` as a double, casting only after aggregation."""
    return total(amount, where).cast("double")


def percent(numerator: Column, denominator: Column) -> Column:
    """Return an unrounded percentage, or null if the denominator is 0."""
    return try_divide((numerator * 100).cast("double"), denominator.cast("double"))


def rounded_ratio(dividend: Column, divisor: Column) -> Column:
    """Divide two decimals exactly and round half to even to two places. Return 0 if the divisor is 0.

    Decimal division applies its own rounding, which would turn near ties into ties. The quotient is
    therefore split into an even number of hundredths and an exact remainder that determines the rounding.
    """
    scaled_dividend, abs_divisor = (
        F.abs(value).cast("decimal(38,5)") for value in (dividend * 100, divisor)
    )
    remainder = try_mod(scaled_dividend, abs_divisor * 2)
    even_quotient = try_divide(scaled_dividend - remainder, abs_divisor).cast(
        "decimal(32,0)"
    )
    increment = (
        when(remainder * 2 <= abs_divisor, 0)
        .when(remainder * 2 < abs_divisor * 3, 1)
        .otherwise(2)
    )
    sign = when((dividend < 0) == (divisor < 0), 1).otherwise(-1).cast("decimal(1,0)")
    return coalesce((even_quotient + increment) * sign * lit(Decimal("0.01")), lit(0))
