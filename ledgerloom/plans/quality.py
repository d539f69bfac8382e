"""Data-quality checks.

Checks return rows, with a ``status`` of ``OK`` or ``WARN`` where a rule
applies; a warning never stops a run.  No layer of the warehouse trims or
deduplicates, so these checks are where repeats, gaps and mismatches show.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.functions import calendar as cal
from ledgerloom.functions import money
from ledgerloom.operators.basic import preview
from ledgerloom.operators.joins import skew_split_lookup_join
from ledgerloom.operators.keys import exact_lower_percentiles

MIN_ROW_TOLERANCE = 0.98
NULL_KEY_COLUMNS = ("date_key", "customer_key", "product_key", "employee_key", "territory_key",
                    "currency_key")


def _status(ok: F.Column) -> F.Column:
    return F.when(ok, F.lit("OK")).otherwise(F.lit("WARN"))


def table_row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Row count of every table, one row per table (repeats counted)."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    return reduce(DataFrame.unionByName, parts)


def counted_rows(spark: SparkSession, counts: Mapping[str, int]) -> DataFrame:
    """Row counts that were taken while the tables were written."""
    return spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


def expectations(spark: SparkSession, expected: Mapping[str, int | None],
                 col: str = "expected_min") -> DataFrame:
    """A small table of expected sizes."""
    schema = T.StructType([T.StructField("table_name", T.StringType()),
                           T.StructField(col, T.LongType())])
    return spark.createDataFrame([(k, v) for k, v in expected.items()], schema)


def check_min_rows(counts: DataFrame, expected: DataFrame, tol: float = MIN_ROW_TOLERANCE
                   ) -> DataFrame:
    """OK at ``tol`` of the expected minimum or more; no expectation always passes."""
    j = counts.join(expected, "table_name", "left")
    ok = F.col("expected_min").isNull() | (F.col("row_count") >= F.col("expected_min") * F.lit(tol))
    return j.select("table_name", "row_count", "expected_min", _status(ok).alias("status"))


def check_rows(counts: DataFrame, minimum: Mapping[str, int | None],
               exact: Mapping[str, int], tol: float = MIN_ROW_TOLERANCE) -> DataFrame:
    """An exact expectation overrides a minimum; none at all passes."""
    spark = counts.sparkSession
    schema = "table_name string, expected bigint, is_exact boolean"
    rows = [(k, exact.get(k, v), k in exact) for k, v in minimum.items()]
    rows += [(k, v, True) for k, v in exact.items() if k not in minimum]
    exp = spark.createDataFrame(rows, schema)
    j = counts.join(exp, "table_name", "left")
    ok = (F.when(F.col("expected").isNull(), F.lit(True))
          .when(F.col("is_exact"), F.col("row_count") == F.col("expected"))
          .otherwise(F.col("row_count") >= F.col("expected") * F.lit(tol)))
    return j.select("table_name", "row_count", "expected", _status(ok).alias("status"))


def null_key_counts(fact: DataFrame, keys: Sequence[str] = NULL_KEY_COLUMNS) -> DataFrame:
    """Fact rows with a null foreign key, one row per key column, in one pass."""
    wide = fact.agg(*[F.count_if(F.col(k).isNull()).alias(k) for k in keys])
    long = wide.unpivot([], list(keys), "key_column", "null_count")
    return long.select("key_column", F.col("null_count").cast("bigint"),
                       _status(F.col("null_count") == 0).alias("status"))


def year_totals(fact: DataFrame, label: str) -> DataFrame:
    """Lines and USD revenue of the fact per order year, named ``lines_<label>`` and ``revenue_<label>_usd``."""
    totals = fact.groupBy("year").agg(F.count(F.lit(1)).alias(f"lines_{label}"),
                                      money.sum_cents("extended_price_usd").alias("_cents"))
    return totals.select("year", f"lines_{label}", money.cents_to_double("_cents").alias(f"revenue_{label}_usd"))


def column_profile(df: DataFrame, col: str) -> DataFrame:
    """Minimum, lower quartiles (observed values) and maximum of a column."""
    spark = df.sparkSession
    ext = df.agg(F.min(col).alias("mn"), F.max(col).alias("mx")).first()
    _n, (p25, p50, p75) = exact_lower_percentiles(df, col, (0.25, 0.5, 0.75))
    schema = ("min_margin double, p25 double, p50 double, p75 double, max_margin double")

    def f(v):
        return None if v is None else float(v)
    return spark.createDataFrame([(f(ext["mn"]), f(p25), f(p50), f(p75), f(ext["mx"]))], schema)


def as_text(value: Column, dtype: str) -> Column:
    """A value as the raw files write it: True or False, and times in UTC to the second."""
    if dtype == "boolean":
        return F.initcap(value.cast("string"))
    return F.date_format(cal.utc(value), "yyyy-MM-dd HH:mm:ss") if dtype == "timestamp" else value.cast("string")


def _column_profile(name: str, df: DataFrame, c: str, dtype: str) -> DataFrame:
    """One column's counts and bounds, taken from the rows per value, so that only this column is moved."""
    def bound(fn) -> Column:
        return F.lit(None).cast("string") if dtype == "double" else as_text(fn("value"), dtype)

    values = df.groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    return values.agg(
        F.lit(name).alias("table_name"), F.lit(c).alias("column_name"), F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"), bound(F.min).alias("min_value"), bound(F.max).alias("max_value"))


def column_profiles(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows, nulls, distinct values, smallest and largest value of every column of the tables.

    Bounds are written as in the raw files; floating-point columns have none.
    """
    return reduce(DataFrame.unionByName, (
        _column_profile(name, df, c, dtype) for name, df in tables.items() for c, dtype in df.dtypes))


def segment_distribution(dim_customer: DataFrame) -> DataFrame:
    """Customer dimension rows per segment, null segment included, null first."""
    return (dim_customer.groupBy("customer_segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.col("customer_segment").asc_nulls_first()))


def month_coverage(gold_month: DataFrame) -> DataFrame:
    """Monthly gold rows in order with revenue and growth (no month added for gaps)."""
    return (gold_month.select("year_month", "total_revenue_usd", "yoy_growth_pct")
            .orderBy(F.col("year_month").asc_nulls_first()))


def fx_rate_coverage(rates: DataFrame, currencies: DataFrame,
                     start: dt.date = dt.date(2022, 1, 1),
                     end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per non-base currency: days with a rate, missing, repeated and conflicting days.

    A missing day silently converts at rate 1 and a repeated day multiplies
    sales lines, so either makes the currency WARN.
    """
    span_days = (end - start).days + 1
    per_day = (rates.where(F.col("rate_date").between(F.lit(start), F.lit(end)))
               .groupBy("to_currency", "rate_date")
               .agg(F.count(F.lit(1)).alias("_rows"),
                    F.count_distinct("exchange_rate").alias("_rates")))
    per_ccy = per_day.groupBy(F.col("to_currency").alias("currency_code")).agg(
        F.count(F.lit(1)).alias("days_with_rate"),
        F.count_if(F.col("_rows") > 1).alias("repeated_days"),
        F.count_if(F.col("_rates") > 1).alias("conflicting_days"))
    codes = currencies.where(~F.col("is_base_currency")).select("currency_code")
    j = codes.join(per_ccy, "currency_code", "left")
    days = F.coalesce(F.col("days_with_rate"), F.lit(0)).cast("bigint")
    missing = (F.lit(span_days) - days).cast("bigint")
    repeated = F.coalesce(F.col("repeated_days"), F.lit(0)).cast("bigint")
    return j.select("currency_code", days.alias("days_with_rate"), missing.alias("missing_days"),
                    repeated.alias("repeated_days"),
                    F.coalesce(F.col("conflicting_days"), F.lit(0)).cast("bigint")
                    .alias("conflicting_days"),
                    _status((missing == 0) & (repeated == 0)).alias("status"))


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order does not exist (repeats kept)."""
    return (lines.join(orders.select("order_id"), "order_id", "left_anti")
            .select("line_id", "order_id", "product_id", "quantity", "extended_price"))


def line_amount_mismatches(lines: DataFrame) -> DataFrame:
    """Lines whose stored net amount differs from quantity x price less discount."""
    expected = money.net_line_amount("quantity", "unit_price", "discount_pct")
    j = lines.withColumn("expected_price", expected)
    bad = j.where(F.col("expected_price").isNull()
                  | (F.col("expected_price") != F.col("extended_price")))
    return bad.select("line_id", "order_id", "quantity", "unit_price", "discount_pct",
                      "extended_price", "expected_price",
                      (F.col("extended_price") - F.col("expected_price")).cast(money.MONEY)
                      .alias("difference"))


def duplicate_rows(df: DataFrame) -> DataFrame:
    """Rows, distinct whole rows and repeated first-column values of one table.

    Whole rows are compared on every column, nulls equal to nulls.  One
    aggregation chain: distinct rows with their multiplicity, then per id.
    """
    first = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    per_id = per_row.groupBy(first).agg(F.sum("_c").alias("_n"), F.count(F.lit(1)).alias("_d"))
    return per_id.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
                      F.coalesce(F.sum("_d"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                      F.count_if(F.col("_n") > 1).cast("bigint").alias("repeated_ids"))


def duplicate_raw_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`duplicate_rows` for every table, with a status."""
    parts = [duplicate_rows(df).select(F.lit(name).alias("table_name"), "*")
             for name, df in tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    ok = (F.col("row_count") == F.col("distinct_rows")) & (F.col("repeated_ids") == 0)
    return out.withColumn("status", _status(ok))


def territory_domestic_conflicts(orders: DataFrame, customers: DataFrame,
                                 territories: DataFrame) -> DataFrame:
    """Orders booked in a territory whose type differs from the customer's home territory.

    Both sides are reduced to distinct (id, territory) pairs before the
    customer join; territories are a small fixed table.
    """
    terr = territories.select("territory_id", "territory_type")
    o = (orders.select("order_id", "customer_id", F.col("territory_id").alias("order_territory_id"))
         .distinct()
         .join(terr.withColumnRenamed("territory_id", "order_territory_id")
               .withColumnRenamed("territory_type", "_ot"), "order_territory_id"))
    c = (customers.select("customer_id", F.col("territory_id").alias("customer_territory_id"))
         .distinct()
         .join(terr.withColumnRenamed("territory_id", "customer_territory_id")
               .withColumnRenamed("territory_type", "_ct"), "customer_territory_id"))
    j = skew_split_lookup_join(o, c, "customer_id", ["customer_territory_id", "_ct"],
                               how="inner").where(F.col("_ot") != F.col("_ct"))
    return j.select("order_id", "customer_id", "order_territory_id",
                    "customer_territory_id").distinct()


def table_preview(df: DataFrame, n: int = 5, tie: str = "created_at") -> DataFrame:
    """First ``n`` rows by the first column, then ``tie``: a repeatable spot check."""
    return preview(df, n, [df.columns[0], tie])
