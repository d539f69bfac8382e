"""Trusted sales lines from the raw feed.

The silver layer keeps every repeat and every spelling of the feed.  This plan removes
repeats, unifies currency codes and statuses, bridges days without an exchange rate, and
gives each unusable line the reason why it is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators.joins import header_line_join, skew_split_lookup_join
from ledgerloom.schemas import RATE
from ledgerloom.session import materialize


def unified_code(code: str) -> Column:
    """A currency code whatever its case and surrounding blanks."""
    return F.upper(F.trim(code))


def rates_in_force(days: DataFrame, rates: DataFrame) -> DataFrame:
    """Rate of each (currency_code, order_date) of ``days``: the latest one known up to that day.

    Of several rates for a day the one that arrived last counts, then the larger id.
    Days before a currency's first rate have none.
    """
    daily = rates.groupBy(unified_code("to_currency").alias("currency_code"), F.col("rate_date").alias("order_date")).agg(
        F.max_by("exchange_rate", F.struct("created_at", "rate_id")).alias("day_rate"))
    # One row per currency and day of the calendar, whatever the number of orders.
    so_far = Window.partitionBy("currency_code").orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return (days.distinct().join(daily, ["currency_code", "order_date"], "full")
            .select("currency_code", "order_date",
                    F.last("day_rate", ignorenulls=True).over(so_far).alias("exchange_rate")))


def _without_repeats(rows: DataFrame, key: str) -> DataFrame:
    """Distinct rows, dealt and sorted by ``key``.

    One sort finds the repeats and serves a later join on the key; hash tables of all rows would
    come on top of that join's own sort.
    """
    copies = Window.partitionBy(key, *[c for c in rows.columns if c != key]).orderBy(key)
    return rows.repartition(key).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1").drop("_copy")


def _known(table: DataFrame, key: str, flag: str) -> DataFrame:
    return table.select(key).distinct().withColumn(flag, F.lit(True))


def cleansed_sales_lines(lines: DataFrame, orders: DataFrame, customers: DataFrame, products: DataFrame,
                         rates: DataFrame) -> DataFrame:
    """One row per order line, in USD, with ``reject_reason`` set on lines that can't be used.

    The reasons, the first that holds: unknown order, unknown customer, unknown product,
    no rate.  Rejected lines have no revenue.  Cancelled orders, returns and free lines stay.
    Lines and orders are dealt by order once; removing repeats and joining both reuse that.
    """
    headers = orders.select("order_id", "order_date", "customer_id", unified_code("currency_code").alias("currency_code"),
                            F.initcap(F.trim("status")).alias("status"))
    in_force = materialize(rates_in_force(headers.select("currency_code", "order_date"), rates), "rates-in-force")
    headers = _without_repeats(headers, "order_id").join(in_force, ["currency_code", "order_date"], "left")
    headers = skew_split_lookup_join(headers, _known(customers, "customer_id", "known_customer"), "customer_id",
                                     ["known_customer"]).withColumn("known_order", F.lit(True))
    sold = _without_repeats(lines.select("line_id", "order_id", "product_id", "quantity", "extended_price"), "order_id")
    sold = skew_split_lookup_join(sold, _known(products, "product_id", "known_product"), "product_id", ["known_product"])
    rate = F.when(F.col("currency_code") == "USD", F.lit(1).cast(RATE)).otherwise(F.col("exchange_rate"))
    reason = (F.when(F.col("known_order").isNull(), "unknown order")
              .when(F.col("known_customer").isNull(), "unknown customer")
              .when(F.col("known_product").isNull(), "unknown product")
              .when(F.col("exchange_rate").isNull(), "no rate"))
    revenue = F.when(F.col("reject_reason").isNull(), money.to_base_currency("extended_price", "exchange_rate"))
    return (header_line_join(sold, headers, "left").withColumn("exchange_rate", rate)
            .withColumn("reject_reason", reason)
            .select("line_id", "order_id", "order_date", "customer_id", "product_id", "quantity", "currency_code",
                    "status", "exchange_rate", revenue.cast("double").alias("revenue_usd"), "reject_reason"))
