"""Stand-in orders and order lines of any size, drawn from real customers, products and rates.

Every choice is a hash of the seed and the row's id, so the same seed and input give the
same rows, on any cluster and after any retry.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators.joins import fx_rate_join, skew_split_lookup_join
from ledgerloom.operators.keys import dense_key
from ledgerloom.operators.sampling import weighted_sample
from ledgerloom.schemas import DISCOUNT, MONEY
from ledgerloom.session import materialize

YEARS = (2022, 2023, 2024)
#: Weight of a day in each quarter.
QUARTER_WEIGHTS = (0.22, 0.26, 0.24, 0.28)
CAPITAL_SHARE = 0.3
#: Share of orders with 1, 2, ... lines.
CAPITAL_LINES = (0.7, 0.3)
OTHER_LINES = (0.3, 0.35, 0.2, 0.1, 0.05)
DELIVERY_DAYS = 14


def _uniform(seed: int, purpose: str, *ids: str) -> Column:
    """A number in [0, 1) fixed by the seed, the purpose and the row's ids."""
    return F.pmod(F.xxhash64(F.lit(seed), F.lit(purpose), *ids), F.lit(2**53)) / F.lit(float(2**53))


def _choice(u: Column, weights, values) -> Column:
    """The value in whose share of the weights ``u`` falls."""
    total, below, chosen = sum(weights), 0.0, F
    for weight, value in list(zip(weights, values))[:-1]:
        below += weight
        chosen = chosen.when(u < below / total, value)
    return chosen.otherwise(values[-1])


def _order_date(seed: int) -> Column:
    """A quarter by its weight and length, then any of its days."""
    starts = [dt.date(y, m, 1) for y in YEARS for m in (1, 4, 7, 10)]
    days = [(b - a).days for a, b in zip(starts, [*starts[1:], dt.date(YEARS[-1] + 1, 1, 1)])]
    weights = [QUARTER_WEIGHTS[k % 4] * n for k, n in enumerate(days)]
    quarter = _choice(_uniform(seed, "quarter", "order_id"), weights,
                      [F.struct(F.lit(s).alias("start"), F.lit(n).alias("days")) for s, n in zip(starts, days)])
    return F.date_add(quarter["start"], F.floor(_uniform(seed, "day", "order_id") * quarter["days"]).cast("int"))


def stand_in_orders(customers: DataFrame, n: int, seed: int) -> DataFrame:
    """``n`` orders of customers drawn by purchase weight, with is_capital and the columns of raw orders.

    A customer's latest record counts.  Orders have no employee and no notes.
    """
    kept = ["territory_id", "currency_code", "address_line1", "city", "state_province", "country_code"]
    latest = materialize(customers.groupBy("customer_id").agg(
        F.max_by(F.struct("purchase_weight", *kept), "created_at").alias("c")).select("customer_id", "c.*"), "customers")
    drawn = weighted_sample(latest, "customer_id", "purchase_weight", n, seed).withColumnRenamed("draw_id", "order_id")
    due = F.date_add("order_date", DELIVERY_DAYS)
    return (skew_split_lookup_join(drawn, latest, "customer_id", kept)
            .withColumn("order_date", _order_date(seed))
            .select("order_id", F.format_string("SO-%d-%d", F.year("order_date"), "order_id").alias("order_number"),
                    "customer_id", F.lit(None).cast("long").alias("employee_id"), "territory_id", "order_date",
                    due.alias("required_date"), due.alias("shipped_date"),
                    F.col("address_line1").alias("ship_address_line1"), F.col("city").alias("ship_city"),
                    F.col("state_province").alias("ship_state_prov"), F.col("country_code").alias("ship_country_code"),
                    "currency_code", F.lit("Shipped").alias("status"), F.lit(None).cast("string").alias("notes"),
                    F.col("order_date").cast("timestamp").alias("created_at"),
                    (_uniform(seed, "capital", "order_id") < CAPITAL_SHARE).alias("is_capital")))


def _product_pool(products: DataFrame, categories: DataFrame) -> tuple[DataFrame, Column]:
    """Products of known categories, numbered from 1 among capital goods and among others; and both counts."""
    known = products.join(categories.select("category_id", F.col("is_capital_equip").alias("is_capital")), "category_id")
    known = known.groupBy("product_id", "is_capital").agg(
        F.first("list_price_usd").alias("list_price_usd"), F.first("standard_cost_usd").alias("unit_cost_usd"))
    capital, other = (materialize(dense_key(known.where(c), ["product_id"], "pick"), "product-pool")
                      for c in ("is_capital", "not is_capital"))
    return capital.unionByName(other), F.when(F.col("is_capital"), capital.count()).otherwise(other.count())


def stand_in_lines(orders: DataFrame, products: DataFrame, categories: DataFrame, rates: DataFrame,
                   seed: int) -> DataFrame:
    """Lines of the orders with the columns of raw order lines: price near the list price at the day's rate."""
    day_rate = rates.groupBy("rate_date", "to_currency").agg(
        F.max_by("exchange_rate", F.struct("created_at", "rate_id")).alias("exchange_rate"))
    lines = F.when(F.col("is_capital"), _choice(_uniform(seed, "lines", "order_id"), CAPITAL_LINES, [1, 2])).otherwise(
        _choice(_uniform(seed, "lines", "order_id"), OTHER_LINES, [1, 2, 3, 4, 5]))
    pool, size = _product_pool(products, categories)

    def drawn(purpose: str) -> Column:
        return _uniform(seed, purpose, "order_id", "line_number")

    local = (F.col("list_price_usd") * money.fx_rate("currency_code", "exchange_rate")).cast("decimal(28,8)")
    return (fx_rate_join(orders.select("order_id", "order_date", "currency_code", "is_capital", "created_at"), day_rate)
            .withColumn("line_number", F.explode(F.sequence(F.lit(1), lines)))
            .withColumn("pick", F.floor(drawn("product") * size) + 1)
            .join(pool, ["is_capital", "pick"])
            .withColumn("quantity", F.when(F.col("is_capital"), 1).otherwise(
                10 + F.floor(drawn("quantity") * 291)).cast("int"))
            .withColumn("discount_pct", F.when(F.col("is_capital"), 0.05 + drawn("discount") * 0.15).otherwise(
                drawn("discount") * 0.15).cast(DISCOUNT))
            .withColumn("unit_price", F.round(local * (0.955 + drawn("price") * 0.09).cast(DISCOUNT), 2).cast(MONEY))
            .select((F.col("order_id") * 10 + F.col("line_number")).alias("line_id"), "order_id", "line_number",
                    "product_id", "quantity", "unit_price", "discount_pct",
                    money.net_line_amount("quantity", "unit_price", "discount_pct").alias("extended_price"),
                    "unit_cost_usd", "created_at"))
