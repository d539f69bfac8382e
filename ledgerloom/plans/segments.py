"""Lifetime revenue and segment per customer, kept current without a full rebuild.

Revenue is a sum over lines joined to orders and rates, so what newly arrived rows change is
the difference of two sums over the orders they touch: with all rows, and with the earlier
ones.  Adding it to the stored sums equals a full build, also when a line leaves the unknown
customer because its order arrived, or a late rate multiplies lines already counted.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.plans.arrivals import created_before
from ledgerloom.plans.silver import customer_totals, segment_label, segment_thresholds
from ledgerloom.sources.files import layer_scan, table_overwrite

REVENUE_SOURCES = ("raw_sales_order_lines", "raw_sales_orders", "raw_exchange_rates")
_STATE = "customer_id bigint, cents decimal(38,0), lines bigint, load string"


def _orders_touched(raw: Mapping[str, DataFrame], since: dt.datetime) -> DataFrame:
    """Ids of orders whose revenue rows created from ``since`` on can change."""
    lines, orders, rates = (raw[t].where(~created_before(since)) for t in REVENUE_SOURCES)
    rated = raw["raw_sales_orders"].join(
        rates.select(F.col("rate_date").alias("order_date"), F.col("to_currency").alias("currency_code")),
        ["order_date", "currency_code"], "left_semi")
    return reduce(DataFrame.union, (df.select("order_id") for df in (lines, orders, rated))).distinct()


def revenue_changes(raw: Mapping[str, DataFrame], since: dt.datetime) -> DataFrame:
    """Signed changes of each customer's cents and line count by rows created from ``since`` on."""
    touched = _orders_touched(raw, since)
    lines, orders = (raw[t].join(touched, "order_id", "left_semi") for t in REVENUE_SOURCES[:2])
    rates = raw["raw_exchange_rates"]
    before = customer_totals(*(df.where(created_before(since)) for df in (lines, orders, rates)))
    return customer_totals(lines, orders, rates).unionByName(
        before.select("customer_id", (-F.col("cents")).alias("cents"), (-F.col("lines")).alias("lines")))


def load_revenue(spark: SparkSession, raw: Mapping[str, DataFrame], root: str, since: dt.datetime | None = None) -> DataFrame:
    """Store revenue per customer over all rows of ``raw``; returns customer_id and revenue_usd.

    Without ``since`` it is built whole.  With it, rows created before ``since`` are in the
    sums of the load before, which are changed by the rest.  Each load keeps its own sums,
    so one that stopped halfway, or is repeated, starts from the same state.
    """
    load = since.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") if since else "0"
    if since is None:
        totals = customer_totals(*(raw[t] for t in REVENUE_SOURCES))
    else:
        stored = spark.read.schema(_STATE).parquet(root).where(F.col("load") < load)
        last = stored.agg(F.max("load")).first()[0]
        totals = stored.where(F.col("load") == last).drop("load").unionByName(revenue_changes(raw, since))
        totals = totals.groupBy("customer_id").agg(F.sum("cents").alias("cents"), F.sum("lines").alias("lines"))
    table_overwrite(totals.where("lines > 0").select("customer_id", F.col("cents").cast("decimal(38,0)"), "lines"),
                    root, f"load={load}")
    return layer_scan(spark, root, f"load={load}").select("customer_id", money.cents_to_money("cents").alias("revenue_usd"))


def with_segments(revenue: DataFrame) -> DataFrame:
    """Revenue with the segment that its own percentiles give, for the unknown customer too."""
    label = segment_label(F.col("revenue_usd"), segment_thresholds(revenue))
    return revenue.select("customer_id", F.col("revenue_usd").cast("double"), label.alias("segment"))


def segment_moves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Revenue and segment of every customer in either load."""
    old, new = (with_segments(df).toDF("customer_id", f"revenue_{name}_usd", f"segment_{name}")
                for df, name in ((before, "before"), (after, "after")))
    new = new.withColumnRenamed("customer_id", "new_id")
    return old.join(new, F.col("customer_id").eqNullSafe(F.col("new_id")), "full").select(
        F.coalesce("customer_id", "new_id").alias("customer_id"), "revenue_before_usd", "revenue_after_usd",
        "segment_before", "segment_after")
