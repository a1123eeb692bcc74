"""Calendar parsing and naming expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bizlytics.functions.numeric import as_column


def parse_day_month_year(value) -> Column:
    """Read unpadded 'd/M/yy' text; two-digit years fall in 2000-2099."""
    return F.try_to_date(as_column(value), "d/M/yy")


def parse_month_year(value) -> Column:
    """Read 'MM-yyyy' text as the first day of that month (NULL if unreadable)."""
    return F.try_to_date(as_column(value), "MM-yyyy")


def iso_week(value) -> Column:
    """ISO-8601 week number (weeks start on Monday, week 1 holds 4 January)."""
    return F.weekofyear(as_column(value))


def weekday_name(value) -> Column:
    """Full English weekday name, e.g. 'Monday'."""
    return F.date_format(as_column(value), "EEEE")


def month_name(value) -> Column:
    """Full English month name, e.g. 'January'."""
    return F.date_format(as_column(value), "MMMM")


def month_start(value) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(F.to_date(as_column(value)), "month")
