"""Order-level table operators: representative assignment, fulfilment dates,
and local list prices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators.joins import fx_rate_join, skew_split_lookup_join


def assign_from_pool(orders: DataFrame, employees: DataFrame, fallback: int = 1) -> DataFrame:
    """Give each (order, territory) a representative from the territory's pool.

    The pool is the territory's employees ordered by id and numbered from 0;
    the order takes member ``order_id mod k``.  An empty pool or a null
    territory gives ``fallback``.
    """
    pool = employees.where(F.col("territory_id").isNotNull()).select("territory_id", "employee_id")
    pool = pool.withColumn(
        "_idx", F.row_number().over(Window.partitionBy("territory_id").orderBy("employee_id")) - 1)
    sizes = pool.groupBy("territory_id").agg(F.count(F.lit(1)).alias("_k"))
    o = orders.select("order_id", "territory_id").distinct()
    o = o.join(sizes, "territory_id", "left")
    o = o.withColumn("_idx", F.when(F.col("_k") > 0, F.pmod(F.col("order_id"), F.col("_k"))))
    o = o.join(pool, ["territory_id", "_idx"], "left")
    return o.select(
        "order_id", "territory_id",
        F.coalesce(F.col("employee_id"), F.lit(fallback).cast("bigint")).alias("assigned_employee_id"),
        F.col("employee_id").isNull().alias("is_fallback"))


def order_fulfilment(orders: DataFrame, cutoff: dt.date, order_date: str = "order_date",
                     lead_days: str = "lead_days", ship_offset: str = "ship_offset_days",
                     cancelled: str = "is_cancelled", slack_days: int = 7) -> DataFrame:
    """Required date, ship date and status from lead time, ship offset and a cutoff.

    Required date is order date + lead + ``slack_days``.  The order would ship
    ``max(1, offset)`` days after it was placed; if that is after ``cutoff``
    the order is still Processing, otherwise it is Cancelled when flagged or
    Shipped.  Only Shipped orders keep a ship date.
    """
    d = F.col(order_date)
    ship = F.date_add(d, F.greatest(F.lit(1), F.col(ship_offset)).cast("int"))
    status = (F.when(ship > F.lit(cutoff), F.lit("Processing"))
              .when(F.col(cancelled), F.lit("Cancelled"))
              .otherwise(F.lit("Shipped")))
    return (orders
            .withColumn("required_date", F.date_add(d, (F.col(lead_days) + slack_days).cast("int")))
            .withColumn("status", status)
            .withColumn("shipped_date", F.when(F.col("status") == "Shipped", ship)))


def localize_list_prices(lines: DataFrame, orders: DataFrame, products: DataFrame,
                         rates: DataFrame) -> DataFrame:
    """Each line's expected local unit price from the USD list price and the day's rate.

    Lines lacking an order or a product are left out; every matching order,
    product and rate row gives its own row.  ``matches`` is true when the
    stored unit price equals ``round(list_price_usd * rate, 2)``.
    """
    o = fx_rate_join(orders.select("order_id", "order_date", "currency_code"), rates)
    o = o.withColumn("_rate", money.fx_rate("currency_code", "exchange_rate"))
    ln = lines.select("line_id", "order_id", "product_id", "unit_price")
    j = skew_split_lookup_join(ln.join(o, "order_id"), products, "product_id",
                               ["list_price_usd"], how="inner")
    expected = money.localize_price("list_price_usd", "_rate")
    return j.select("line_id", "order_id", "product_id", "currency_code", "unit_price",
                    expected.alias("expected_unit_price"),
                    (F.col("unit_price") == expected).alias("matches"))
