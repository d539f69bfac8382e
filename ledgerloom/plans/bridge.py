"""From reported to trusted revenue: what each fault of the feed costs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators.joins import skew_split_lookup_join
from ledgerloom.plans.cleansing import unified_code


def _repeated(rows: DataFrame, own_id: str, flag: str) -> DataFrame:
    """Ids with several rows: few, so their join moves little."""
    return rows.groupBy(own_id).agg(F.count("*").alias("copies")).where("copies > 1").select(own_id, F.lit(True).alias(flag))


def revenue_bridge(fact: DataFrame, cleansed: DataFrame, raw: Mapping[str, DataFrame]) -> DataFrame:
    """Lines, reported and trusted revenue per order year and cause of their difference.

    Every line counts once, under the first cause that holds: why cleansing rejects it, "none"
    without a difference, a repeated line, order, customer or product, the spelling of its
    currency, a day without a rate, and else a second rate for the day.
    """
    reported = fact.groupBy("line_id").agg(money.sum_cents("extended_price_usd").alias("reported"))
    orders, rates = raw["raw_sales_orders"], raw["raw_exchange_rates"]
    written = orders.groupBy("order_id").agg(F.max("currency_code").alias("written"),
                                             (F.count("*") > 1).alias("order repeats"))
    rated = rates.select(unified_code("to_currency").alias("currency_code"), F.col("rate_date").alias("order_date"),
                         F.lit(True).alias("rated")).distinct()
    lines = (cleansed.join(reported, "line_id", "left")
             .join(_repeated(raw["raw_sales_order_lines"], "line_id", "line repeats"), "line_id", "left")
             .join(written, "order_id", "left").join(rated, ["currency_code", "order_date"], "left"))
    for table in ("customer", "product"):
        repeated = _repeated(raw[f"raw_{table}s"], f"{table}_id", f"{table} repeats")
        lines = skew_split_lookup_join(lines, repeated, f"{table}_id", [f"{table} repeats"])
    zero = F.lit(0).cast(money.CENTS)
    given = F.coalesce("reported", zero)
    trusted = F.coalesce(money.cents("revenue_usd").cast(money.CENTS), zero)
    cause = F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason")).when(given == trusted, "none")
    for table in ("line", "order", "customer", "product"):
        cause = cause.when(F.col(f"{table} repeats"), f"repeated {table}")
    cause = (cause.when(F.col("written") != F.col("currency_code"), "code spelling")
             .when(F.col("rated").isNull(), "missing rate").otherwise("second rate"))
    sums = lines.groupBy(F.year("order_date").alias("year"), cause.alias("cause")).agg(
        F.count("*").alias("lines"), F.sum(given).alias("reported"), F.sum(trusted).alias("trusted"))
    return sums.select("year", "cause", "lines", money.cents_to_double("reported").alias("reported_usd"),
                       money.cents_to_double("trusted").alias("trusted_usd"),
                       money.cents_to_double(F.col("reported") - F.col("trusted")).alias("difference_usd"))
