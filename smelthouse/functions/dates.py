"""Date expressions."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    dayofmonth,
    expr,
    lit,
    make_date,
    month,
    sequence,
    trunc,
    when,
)


def int_to_date(digits: Column) -> Column:
    """Convert an eight-digit yyyymmdd integer to a date, or null if it is invalid.

    Uses arithmetic, which is several times faster than string parsing.
    """
    year = (digits / 10_000).cast("int")
    month_and_day = digits % 10_000
    day = digits % 100
    is_leap_year = when(year % 100 == 0, year % 400).otherwise(year % 4) == 0
    is_valid = (
        digits.between(10_000_000, 99_999_999)
        & month_and_day.between(101, 1231)
        & day.between(1, 31)
        & ~month_and_day.isin(230, 231, 431, 631, 931, 1131)
        & ((month_and_day != 229) | is_leap_year)
    )
    return make_date(when(is_valid, year), (month_and_day / 100).cast("int"), day)


def null_if_after(day: Column, cutoff_date: date) -> Column:
    """Replace dates after `cutoff_date` with null."""
    return when(day <= lit(cutoff_date), day)


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def month_sequence(start: Column | str, end: Column | str) -> Column:
    """Return an array with the first day of every month from `start` to `end`, inclusive."""
    return sequence(month_start(start), month_start(end), expr("INTERVAL 1 MONTH"))


def completed_years(born: Column | str, day: Column | str) -> Column:
    """Return the age on `day`, negative before birth. A 29 February birthday falls on 1 March in non-leap years."""

    def to_month_day(column: Column | str) -> Column:
        return month(column) * 100 + dayofmonth(column)

    return (
        F.year(day)
        - F.year(born)
        - (to_month_day(day) < to_month_day(born)).cast("int")
    )
