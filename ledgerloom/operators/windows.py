"""Window operators over small, ordered results: period comparisons and top items.

``prior_period`` and ``rolling_sum`` count either rows (a period without sales
shifts them) or calendar months (``by="calendar"``, a range frame over a
month index).  They run on aggregates with one row per month, so the single
window partition stays small.  ``top_per_group`` partitions by its groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _month_index(year: str, month: str) -> Column:
    return F.col(year) * 12 + F.col(month)


def _order(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def prior_period(df: DataFrame, order: Sequence[str], col: str, out: str, n: int = 12,
                 by: str = "rows") -> DataFrame:
    """``out`` = ``col`` of the row ``n`` periods earlier; null when there is none.

    ``by="rows"`` counts rows in ``order``; ``by="calendar"`` expects
    ``order = (year, month)`` and looks exactly ``n`` months back.
    """
    if by == "rows":
        return df.withColumn(out, F.lag(col, n).over(Window.orderBy(*_order(order))))
    w = Window.orderBy(_month_index(*order)).rangeBetween(-n, -n)
    return df.withColumn(out, F.sum(col).over(w))


def rolling_sum(df: DataFrame, order: Sequence[str], col: str, out: str, n: int = 3,
                by: str = "rows") -> DataFrame:
    """``out`` = sum of ``col`` over this and the ``n - 1`` preceding periods.

    Short leading frames count what they have.
    """
    if by == "rows":
        w = Window.orderBy(*_order(order)).rowsBetween(-(n - 1), 0)
    else:
        w = Window.orderBy(_month_index(*order)).rangeBetween(-(n - 1), 0)
    return df.withColumn(out, F.sum(col).over(w))


def top_per_group(df: DataFrame, by: Sequence[str], item: str, value: str, n: int = 1
                  ) -> DataFrame:
    """The ``n`` items with the largest ``value`` in each group; ties to the smaller item."""
    w = Window.partitionBy(*by).orderBy(F.col(value).desc(), F.col(item).asc_nulls_last())
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn"))


def top_n(df: DataFrame, value: str, n: int, tiebreak: str | None = None) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties to the smaller ``tiebreak``.

    A distributed top-k: each task keeps its best ``n`` before the final merge.
    """
    order = [F.col(value).desc()]
    if tiebreak:
        order.append(F.col(tiebreak).asc_nulls_last())
    return df.orderBy(*order).limit(n)
