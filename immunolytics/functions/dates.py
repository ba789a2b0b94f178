"""Date expressions: lenient parsing of typed-in dates, ages and weekday names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable date text starts with year-month-day; anything may follow it.
DATE_PREFIX = r"^(\d{4}-\d{1,2}-\d{1,2})"


def as_column(value) -> Column:
    """A column for a value given as a column, a date, or ISO date text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, (dt.date, dt.datetime)):
        return F.lit(value)
    return F.to_date(F.lit(value))


def parse_date(text: Column | str) -> Column:
    """Date from text such as '2021-05-07', '2021-5-7' or '2021-05-07 00:00:00'.

    NULL when the text does not start with a real calendar date: leading
    spaces, spreadsheet day numbers, '2021-02-29', empty text and words all fail.
    """
    text = F.col(text) if isinstance(text, str) else text
    prefix = F.regexp_extract(text, DATE_PREFIX, 1)
    return F.when(prefix != "", F.try_to_date(prefix, "yyyy-M-d"))


def age_years(dob: Column | str, as_of) -> Column:
    """Completed years from ``dob`` to ``as_of``.

    A birthday counts once its month and day are reached, so a 29 February
    birthday is reached on 1 March in other years.
    """
    dob = F.col(dob) if isinstance(dob, str) else dob
    as_of = as_column(as_of)
    not_yet = (F.month(as_of) * 100 + F.dayofmonth(as_of)) < (F.month(dob) * 100 + F.dayofmonth(dob))
    return (F.year(as_of) - F.year(dob) - F.when(not_yet, 1).otherwise(0)).cast("int")


def weekday_name(date: Column | str) -> Column:
    """Full English day name, such as 'Monday'."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_format(date, "EEEE")
