"""Calendar key expressions. None casts to a timestamp, so the session time zone has no effect."""

from pyspark.sql import Column
from pyspark.sql.functions import floor, lit, make_date, month, substring_index, year


def year_month(day: Column) -> Column:
    """Format a date as a year-month string, such as ``'2023-04'``."""
    return substring_index(day.cast("string"), "-", 2)


def month_index(day: Column) -> Column:
    """Return a sequential index for the date's month; consecutive months differ by one."""
    return year(day) * 12 + month(day) - 1


def month_start(index: Column) -> Column:
    """Return the first day of the month for a ``month_index`` value."""
    return make_date(floor(index / 12).cast("int"), index % 12 + 1, lit(1))
