"""Date rules: integer ``yyyyMMdd`` dates, calendar spans and period starts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from strata.functions.text import ColumnOrName, _col


def _plausible_int_date(c: Column) -> Column:
    """Positive and 8 digits long (``10000000`` to ``99999999``)."""
    return c.between(10_000_000, 99_999_999)


def _int_date_parts(c: Column) -> tuple[Column, Column, Column]:
    year = F.call_function("div", c, F.lit(10_000))
    month = F.call_function("div", c, F.lit(100)) % 100
    day = c % 100
    return year, month, day


def _calendar_day(c: Column) -> Column:
    """The date of an 8-digit value, or NULL when it is no calendar day.

    Pure integer arithmetic: the day is added to the first of the (clamped)
    month, and the result is kept only when it is still in the stated month,
    so an impossible day such as Feb 30 gives NULL.  No text is parsed per row.
    """
    year, month, day = _int_date_parts(c)
    first = F.make_date(year, F.when(month.between(1, 12), month).otherwise(F.lit(1)), F.lit(1))
    candidate = F.date_add(first, (day - 1).cast("int"))
    return F.when(F.month(candidate) == month, candidate)


def parse_int_date(c: ColumnOrName, strict: bool = False) -> Column:
    """The calendar day spelled by an integer ``yyyyMMdd`` value.

    NULL when the value is NULL, 0 or negative, or not 8 digits long.  An 8-digit
    value that is no calendar day (``20230230``) is NULL too, unless ``strict``
    asks for such a value to fail the job.
    """
    c = _col(c)
    if strict:
        return F.when(_plausible_int_date(c), F.to_date(c.cast("string"), "yyyyMMdd"))
    return F.when(_plausible_int_date(c), _calendar_day(c))


def impossible_int_date(c: ColumnOrName) -> Column:
    """True for a positive 8-digit value that spells no calendar day."""
    c = _col(c)
    return _plausible_int_date(c) & _calendar_day(c).isNull()


def whole_months(lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """Completed months from ``lo`` to ``hi``.

    12 times the year difference plus the month difference, minus one when the
    later day of month is smaller.  Written out so it never depends on the
    session time zone.
    """
    lo, hi = _col(lo), _col(hi)
    return ((F.year(hi) - F.year(lo)) * 12 + F.month(hi) - F.month(lo)
            - (F.dayofmonth(hi) < F.dayofmonth(lo)).cast("int"))


def completed_years(lo: ColumnOrName, hi: ColumnOrName) -> Column:
    """Completed years from ``lo`` to ``hi`` (``lo <= hi``)."""
    return F.floor(whole_months(lo, hi) / F.lit(12)).cast("int")


def null_after(c: ColumnOrName, as_of: dt.date | str) -> Column:
    """The date itself, or NULL when it lies after ``as_of``."""
    c = _col(c)
    return F.when(c <= F.lit(as_of).cast("date"), c)


def month_start(c: ColumnOrName) -> Column:
    """First day of the date's month, as a date."""
    return F.trunc(_col(c), "month")


def year_start(c: ColumnOrName) -> Column:
    """January 1 of the date's year, as a date."""
    return F.trunc(_col(c), "year")
