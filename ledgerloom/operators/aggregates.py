"""Aggregation operators: totals, distinct counts, spans, splits, year pivots, shares.

All run as Spark's partial + final aggregation, so a hot group is combined
map-side before the shuffle.  Money columns are summed exactly in cents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import money


def grouped_totals(df: DataFrame, by: Sequence[str], money_cols: Sequence[str] = (),
                   sum_cols: Sequence[str] = (), count_name: str | None = "row_count"
                   ) -> DataFrame:
    """Per group: exact money sums (``<col>`` as double), plain sums and a row count."""
    aggs = [money.sum_cents(c).alias(f"_c_{c}") for c in money_cols]
    aggs += [F.sum(c).alias(c) for c in sum_cols]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    out = df.groupBy(*by).agg(*aggs)
    for c in money_cols:
        out = out.withColumn(c, money.cents_to_double(f"_c_{c}")).drop(f"_c_{c}")
    return out


def distinct_counts(df: DataFrame, by: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Exact distinct counts of several columns per group (``<col>_count``)."""
    return df.groupBy(*by).agg(*[F.count_distinct(c).alias(f"{c}_count") for c in cols])


def activity_span(df: DataFrame, by: Sequence[str], date: str) -> DataFrame:
    """First and last date per group."""
    return df.groupBy(*by).agg(F.min(date).alias(f"first_{date}"), F.max(date).alias(f"last_{date}"))


def conditional_split(flag: Column | str, value: Column | str) -> tuple[Column, Column]:
    """Aggregates: sum of ``value`` where the flag is true, and where it is false.

    A null flag counts in neither; a side without rows is null.
    """
    f = F.col(flag) if isinstance(flag, str) else flag
    v = F.col(value) if isinstance(value, str) else value
    return F.sum(F.when(f, v)), F.sum(F.when(~f, v))


def pivot_year_sum(year: Column | str, value: Column | str, years: Sequence[int]
                   ) -> list[Column]:
    """Aggregates: one sum of ``value`` per year; null for a year without rows."""
    y = F.col(year) if isinstance(year, str) else year
    v = F.col(value) if isinstance(value, str) else value
    return [F.sum(F.when(y == yr, v)) for yr in years]


def pivot_year_distinct(year: Column | str, item: Column | str, years: Sequence[int]
                        ) -> list[Column]:
    """Aggregates: one distinct count of ``item`` per year; 0 for a year without rows."""
    y = F.col(year) if isinstance(year, str) else year
    i = F.col(item) if isinstance(item, str) else item
    return [F.count_distinct(F.when(y == yr, i)) for yr in years]


def share_of_total(value: Column | str, dp: int = 4) -> Column:
    """Each row's value over the total of all rows, half-up to ``dp`` places.

    The total is a window over the whole result, so use it on aggregates whose
    row count is bounded (a few dozen groups), not on row-level data.
    """
    v = F.col(value) if isinstance(value, str) else value
    dec = v.cast("decimal(28,2)")
    total = F.sum(dec).over(Window.partitionBy())
    return money.ratio_or_null(dec, total, dp).cast("double")
