"""Calendar attributes as Spark Columns.

Day of week counts from 0 = Sunday; week of year is the ISO week; the fiscal
year equals the calendar year.  Names are English.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(date: Column | str) -> Column:
    """A date as the integer ``yyyymmdd``."""
    d = _c(date)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast(T.IntegerType())


def key_to_date(key: Column | str) -> Column:
    """An integer ``yyyymmdd`` key back to a date."""
    k = _c(key)
    return F.make_date(F.floor(k / 10000).cast("int"), F.floor(k % 10000 / 100).cast("int"),
                       (k % 100).cast("int"))


def calendar_date_key(date: Column | str, start: dt.date, end: dt.date) -> Column:
    """``date_key`` of a date inside the calendar, null outside it or when null.

    Equals a left join to the date dimension built over ``[start, end]``, whose
    keys are unique, without joining it.
    """
    d = _c(date)
    return F.when(d.between(F.lit(start), F.lit(end)), date_key(d))


def utc(time: Column | str) -> Column:
    """A timestamp that dates and texts show in UTC, whatever the session's time zone."""
    return F.to_utc_timestamp(_c(time), F.current_timezone())


def day_of_week(date: Column | str) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(_c(date)) - 1).cast(T.IntegerType())


def month_name(date: Column | str) -> Column:
    return F.date_format(_c(date), "MMMM")


def month_name_short(date: Column | str) -> Column:
    return F.date_format(_c(date), "MMM")


def day_name(date: Column | str) -> Column:
    return F.date_format(_c(date), "EEEE")


def month_name_of(year: Column | str, month: Column | str) -> Column:
    """English month name from a year and month; null when either is null."""
    return F.date_format(F.make_date(_c(year), _c(month), F.lit(1)), "MMMM")


def year_month(date: Column | str) -> Column:
    """``yyyy-MM``."""
    return F.date_format(_c(date), "yyyy-MM")


def running_month(date: Column | str) -> Column:
    """A date's month as a running number: twelve a year."""
    return F.year(_c(date)) * 12 + F.month(_c(date)) - 1


def month_start(running: Column | str) -> Column:
    """First day of a running month."""
    return F.make_date(F.floor(_c(running) / 12).cast("int"), _c(running) % 12 + 1, F.lit(1))


def quarter_name(year: Column | str, quarter: Column | str) -> Column:
    """``Q1 2022``."""
    return F.format_string("Q%d %d", _c(quarter), _c(year))


def fiscal_period_name(year: Column | str, quarter: Column | str) -> Column:
    """``FY2022-Q1``."""
    return F.format_string("FY%d-Q%d", _c(year), _c(quarter))


def elapsed_years(start: Column | str, as_of: dt.date) -> Column:
    """Whole days from ``start`` to ``as_of`` over 365.25, half-up to 2 dp."""
    days = F.datediff(F.lit(as_of), _c(start)).cast(T.DecimalType(12, 0))
    return F.round(days * F.lit(4) / F.lit(1461), 2).cast(T.DoubleType())
