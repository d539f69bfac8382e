"""Text Columns: joined names and addresses, and display formats of measures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def join_text(sep: str, *cols: Column | str) -> Column:
    """Join the parts with ``sep``, skipping nulls and keeping empty strings."""
    return F.concat_ws(sep, *[_c(c) for c in cols])


def derive_flag(col: Column | str, value: str) -> Column:
    """True when the column equals ``value`` exactly; null stays null."""
    return _c(col) == F.lit(value)


def _grouped(value: Column, dp: int) -> Column:
    """Half-up to ``dp`` places with comma thousands separators."""
    rounded = F.round(value.cast(T.DecimalType(38, 10)), dp)
    return F.format_number(rounded, dp)


def format_amount(value: Column | str) -> Column:
    """Pattern ``#,##0.00``: e.g. ``1,234,567.89``, minus sign first."""
    return _grouped(_c(value), 2)


def format_count(value: Column | str) -> Column:
    """Pattern ``#,##0``: e.g. ``12,345``."""
    return _grouped(_c(value), 0)


def format_percent(value: Column | str) -> Column:
    """Pattern ``0.00%``: the value times 100, half-up to 2 dp, then ``%``."""
    v = _c(value).cast(T.DecimalType(38, 10)) * 100
    return F.when(v.isNotNull(), F.concat(F.round(v, 2).cast(T.DecimalType(38, 2)).cast("string"),
                                          F.lit("%")))
