"""Type conversions for raw export values. Invalid values become null instead of raising."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tillstar.schemas import DATE, FRACTION, TIMESTAMP_NTZ, MONEY

# Spark's cast also accepts bare years, padding and zone suffixes, which would parse malformed
# strings as plausible timestamps. POS exports contain an ISO date and an optional local time.
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?\z"


def to_local_time(text: Column) -> Column:
    """Parse a timestamp independent of the session time zone; date-only values map to midnight."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast(TIMESTAMP_NTZ))


def to_day(text: Column) -> Column:
    """Return the date of a timestamp string, or null if it cannot be parsed."""
    return to_local_time(text).cast(DATE)


def day_sql(text: str) -> str:
    """Return the Spark SQL equivalent of `to_day` for the column named by `text`."""
    return f"if({text} RLIKE r'{_TIMESTAMP_PATTERN}', date(try_cast({text} AS TIMESTAMP_NTZ)), NULL)"


def to_money(amount: Column) -> Column:
    """Cast an amount to two decimal places, rounding half away from zero."""
    return amount.try_cast(MONEY)


def to_fraction(ratio: Column) -> Column:
    """Cast a ratio to four decimal places, rounding half away from zero."""
    return ratio.try_cast(FRACTION)


def to_flag(number: Column) -> Column:
    """Convert a number to a boolean: false for zero, true for nonzero."""
    return number != 0


def local_time_literal(timestamp: datetime) -> Column:
    """Convert a naive datetime to a literal; plain `lit` would apply the system time zone."""
    return lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)
