"""Calendar arithmetic on dates."""

from pyspark.sql import Column
from pyspark.sql.functions import date_format, explode, expr, sequence, trunc, weekday


def month_start(day: Column | str) -> Column:
    return trunc(day, "month")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return trunc(day, "week")


def day_name(day: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return date_format(day, "EEEE")


def is_weekend(day: Column | str) -> Column:
    """Return whether the date is a Saturday or a Sunday."""
    return weekday(day) >= 5


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per day from `start_date` to `end_date`, inclusive."""
    return explode(sequence(start_date, end_date, expr("interval 1 day")))
