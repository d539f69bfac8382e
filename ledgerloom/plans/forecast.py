"""Revenue of the coming months per product category, for production and stock planning.

A category's mean month of the last year is carried forward with the season and growth of
all categories together: one category alone has too few orders to tell either from chance.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions import money
from ledgerloom.operators.joins import skew_split_lookup_join
from ledgerloom.session import materialize

#: Share of the last year's growth that is expected to go on.
LASTING_GROWTH = 0.5
#: Sales have begun once a month reaches this share of the mean month; a few back-dated orders lie before.
BEGUN = 0.1


def first_month_of_sales(totals: Mapping[int, float]) -> int:
    """First running month with sales of a usual size."""
    least = BEGUN * sum(totals.values()) / len(totals)
    return min((m for m, total in totals.items() if total >= least), default=min(totals))


def month_factors(totals: Mapping[int, float], start: int, months: int) -> list[float]:
    """What to multiply the mean month of the last year by, for each of ``months`` (up to 12) from ``start``.

    ``totals`` has the revenue of running months before ``start``.  The season is a month's
    mean share of the whole years before ``start``; without a whole year all factors are 1.
    """
    spans = [[totals.get(m, 0) for m in range(end - 12, end)]
             for end in range(start, first_month_of_sales(totals) + 11, -12)]
    years = [span for span in spans if sum(span) > 0]
    if not years:
        return [1.0] * months
    growth = 1 + LASTING_GROWTH * (sum(years[0]) / sum(years[1]) - 1) if len(years) > 1 else 1.0
    return [growth * sum(12 * year[k] / sum(year) for year in years) / len(years) for k in range(months)]


def category_revenue_forecast(clean: DataFrame, products: DataFrame, start: dt.date, months: int = 6) -> DataFrame:
    """Forecast and actual revenue per category for ``months`` from the month of ``start``.

    ``clean`` are trusted sales lines.  Only lines ordered before ``start`` teach the forecast,
    and only categories with such a line have one; it is never negative.  The actual sum is
    null for months after the last line's.  The driver sees one total per calendar month.
    """
    first = start.year * 12 + start.month - 1
    known = skew_split_lookup_join(clean.select("product_id", "order_date", "revenue_usd"),
                                   products.select("product_id", "category_id").distinct(), "product_id", ["category_id"])
    usd = money.cents_to_double(F.coalesce(money.sum_cents("revenue_usd"), F.lit(0)))
    sums = materialize(known.where("order_date is not null").groupBy(
        "category_id", cal.running_month("order_date").alias("at")).agg(usd.alias("usd")), "category-months")
    totals = dict(sums.groupBy("at").agg(F.sum(F.col("usd").cast(money.WIDE)).cast("double")).collect())
    past = {m: usd for m, usd in totals.items() if m < first}
    factors, span = [1.0] * months, 1
    if past:
        factors, span = month_factors(past, first, months), min(12, first - first_month_of_sales(past))
    recent = F.when(F.col("at") >= first - span, F.col("usd").cast(money.WIDE))
    level = sums.where(F.col("at") < first).groupBy("category_id").agg(
        (F.coalesce(F.sum(recent), F.lit(0)).cast("double") / span).alias("level"))
    ahead = level.select("category_id", "level", F.posexplode(F.array(*map(F.lit, factors))).alias("k", "factor"))
    ahead = ahead.withColumn("at", F.col("k") + first).join(sums, ["category_id", "at"], "left")
    return ahead.select(
        "category_id", F.date_format(cal.month_start("at"), "yyyy-MM").alias("month"),
        F.greatest(F.round(F.col("level") * F.col("factor"), 2), F.lit(0.0)).alias("forecast_usd"),
        F.when(F.col("at") <= max(totals, default=0), F.coalesce("usd", F.lit(0.0))).alias("actual_usd"))
