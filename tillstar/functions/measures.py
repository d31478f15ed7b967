"""Sums and ratios that follow the warehouse's data types and null handling."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, try_divide

from tillstar.schemas import TOTAL_MONEY


def coalesce_zero(value: Column | str) -> Column:
    """Replace null with zero."""
    return coalesce(value, lit(0))


def money_sum(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return F.sum(amount).cast(TOTAL_MONEY)


def money_sum_or_zero(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or zero if there are none."""
    return coalesce_zero(money_sum(amount))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the floating-point quotient, or null if `denominator` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def rounded_ratio(
    numerator: Column, denominator: Column, decimal_places: int = 4
) -> Column:
    """Return the quotient, rounded half away from zero.

    It is scaled before rounding because `round(x, decimal_places)` breaks ties using a double's
    decimal representation, so the last digit could differ from tools that round its binary value.
    """
    scale = float(10**decimal_places)
    return F.round(ratio(numerator, denominator) * scale) / scale
