"""Distinct orders at any grain from one small stored summary.

Counts of distinct orders can't be added up: an order with lines in two territories counts
in both, and once in the total.  So the summary keeps bitmaps of numbered orders per day and
dimension keys.  Bitmaps of finer rows merge into those of coarser ones, and counting their
bits gives the distinct orders there.  Orders are numbered by day, so a day's orders share
one or two bitmaps of fixed size, however large the warehouse is.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators.keys import dense_key
from ledgerloom.plans.measures import MEASURES, attr, measure_column, star_attributes

_SUMS = ("_rev", "_cost", "_profit", "_units")


def order_days(fact: DataFrame, dims: Sequence[str]) -> DataFrame:
    """Sums in cents and a bitmap of orders for every date_key, ``dims`` and range of order numbers."""
    lines = fact.groupBy("date_key", *dims, "order_id").agg(
        money.sum_cents("extended_price_usd").alias("_rev"), money.sum_cents("standard_cost_usd").alias("_cost"),
        money.sum_cents("gross_profit_usd").alias("_profit"), F.sum("quantity").alias("_units"))
    days = fact.groupBy("order_id").agg(F.min("date_key").alias("day"))
    numbers = dense_key(days, ["day", "order_id"], "number").select("order_id", "number")
    return lines.join(numbers, "order_id").groupBy("date_key", *dims, F.bitmap_bucket_number("number").alias("range")).agg(
        *[F.sum(c).alias(c) for c in _SUMS], F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("orders"))


def measures_at_grains(t: Mapping[str, DataFrame], days: DataFrame, by: Sequence[str],
                       measures: Sequence[str] = MEASURES) -> DataFrame:
    """Measures by every combination of the attributes ``by``, down to the grand total, from :func:`order_days`.

    ``grain`` names the attributes that a row is for, joined by commas; "total" for none.
    """
    attrs = [attr(b) for b in by]
    keys = [a.alias for a in attrs]
    rows = star_attributes(t, attrs, days)
    grains = [[k for k in some] for n in range(len(keys), -1, -1) for some in combinations(keys, n)]
    named = [F.when(F.grouping(k) == 0, F.lit(k)) for k in keys]
    merged = rows.groupingSets([[*grain, "range"] for grain in grains], *keys, "range").agg(
        F.concat_ws(",", *named).alias("grain"), *[F.sum(c).alias(c) for c in _SUMS], F.bitmap_or_agg("orders").alias("orders"))
    total = merged.groupBy("grain", *keys).agg(*[F.sum(c).alias(c) for c in _SUMS],
                                               F.sum(F.bitmap_count("orders")).alias("_orders"))
    return total.select(F.when(F.col("grain") == "", "total").otherwise(F.col("grain")).alias("grain"), *keys,
                        *[measure_column(m) for m in measures])
