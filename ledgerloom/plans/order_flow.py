"""How orders move through time: the backlog of open orders, restated revenue, and sales by customer version."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.functions import calendar as cal
from ledgerloom.functions import money
from ledgerloom.operators.as_of import as_of_join
from ledgerloom.operators.joins import header_line_join, skew_split_lookup_join
from ledgerloom.session import materialize


def order_backlog(clean: DataFrame, orders: DataFrame, products: DataFrame, categories: DataFrame,
                  first: dt.date, last: dt.date) -> DataFrame:
    """Open and overdue orders and their value at each month's end, per product category.

    ``clean`` are trusted sales lines.  An order is open from its order date until it ships.
    Lines are first summed per order and category.  Each such sum enters and leaves the
    backlog once, so the months hold changes, and a running total over them gives the state:
    the work doesn't grow with the time that an order stays open.
    """
    dates = orders.select("order_id", "required_date", "shipped_date").distinct()
    known = skew_split_lookup_join(clean, products.select("product_id", "category_id").distinct(), "product_id", ["category_id"])
    sums = (header_line_join(known.groupBy("order_id", "order_date", "status", "category_id").agg(
        money.sum_cents("revenue_usd").alias("value")), dates)
        .where("status != 'Cancelled' and (status != 'Shipped' or shipped_date is not null)"))
    opens, closes = cal.running_month("order_date"), cal.running_month("shipped_date")
    late = F.when(F.col("required_date").isNotNull(), F.greatest(opens, cal.running_month(F.date_add("required_date", 1))))

    is_open = closes.isNull() | (closes > opens)
    is_late = is_open & (closes.isNull() | (closes > late))
    changes = F.array(F.when(is_open, _change(opens, 1, 0)), F.when(is_open, _change(closes, -1, 0)),
                      F.when(is_late, _change(late, 0, 1)), F.when(is_late, _change(closes, 0, -1)))
    start, end = first.year * 12 + first.month - 1, last.year * 12 + last.month - 1
    sizes = ("open_orders", "open_value", "overdue_orders", "overdue_value")
    # One row per category and month, read twice: stored, so that the lines are joined once.
    moved = materialize(sums.select("category_id", F.explode(changes).alias("c")).where("c.month is not null")
                        .groupBy("category_id", F.greatest("c.month", F.lit(start)).alias("month"))
                        .agg(*[F.sum(f"c.{s}").alias(s) for s in sizes]).where(F.col("month") <= end), "backlog-changes")
    grid = moved.select("category_id").distinct().select(
        "category_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("month"))
    # One row per category and month: small windows.
    so_far = Window.partitionBy("category_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    state = grid.join(moved, ["category_id", "month"], "left").select(
        "category_id", "month", *[F.coalesce(F.sum(s).over(so_far), F.lit(0)).alias(s) for s in sizes]).where("open_orders > 0")
    month_end = F.last_day(cal.month_start("month"))
    return state.join(categories.select("category_id", "category_name"), "category_id", "left").select(
        month_end.alias("month_end"), "category_id", "category_name", "open_orders",
        money.cents_to_double("open_value").alias("open_value_usd"), "overdue_orders",
        money.cents_to_double("overdue_value").alias("overdue_value_usd"))


def _change(month: Column, is_open: int, overdue: int) -> Column:
    """One order's step into or out of the backlog in a month."""
    return F.struct(month.alias("month"), F.lit(is_open).alias("open_orders"), (F.col("value") * is_open).alias("open_value"),
                    F.lit(overdue).alias("overdue_orders"), (F.col("value") * overdue).alias("overdue_value"))


def revenue_restatement(lines: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Each month's revenue at every later month's end that changed it.

    At a close only rows that had arrived by then are known.  A line enters with its order, at
    rate 1 until the first rate of its day arrives; each of that day's rates then gives a row of
    its own.  Every arrival is one signed change, so the table is read once for all closes.
    """
    arrived = F.date_format(cal.utc("created_at"), "yyyy-MM")
    by_day = rates.groupBy(F.col("rate_date").alias("order_date"), F.col("to_currency").alias("currency_code")).agg(
        F.collect_list(F.struct(arrived.alias("month"), "exchange_rate")).alias("rates"))
    headers = orders.select("order_id", "order_date", "currency_code", arrived.alias("order_month")).join(
        by_day, ["order_date", "currency_code"], "left")
    known = F.greatest("order_month", "line_month")
    joined = header_line_join(lines.select("order_id", "extended_price", arrived.alias("line_month")), headers)

    def entry(month: Column, rate: Column, sign: int = 1) -> Column:
        cents = money.cents(money.to_base_currency("extended_price", rate)).cast(money.CENTS)
        return F.struct(month.alias("month"), (cents * sign).alias("cents"), F.lit(sign).alias("lines"))

    one, first_rate = F.lit(1), F.array_min("rates.month")
    unrated = F.when(first_rate.isNull() | (known < first_rate), entry(known, one))
    replaced = F.when(known < first_rate, entry(first_rate, one, -1))
    rated = F.transform(F.coalesce("rates", F.array()), lambda r: entry(
        F.greatest(known, r["month"]), money.fx_rate("currency_code", r["exchange_rate"])))
    changes = (joined.select(cal.year_month("order_date").alias("year_month"),
                             F.explode(F.concat(F.array(unrated, replaced), rated)).alias("c")).where("c is not null")
               .groupBy("year_month", F.col("c.month").alias("close_month"))
               .agg(F.sum("c.cents").alias("change"), F.sum("c.lines").alias("more")).where("change != 0 or more != 0"))
    # One row per order month and close: small windows.
    so_far = Window.partitionBy("year_month").orderBy("close_month").rowsBetween(Window.unboundedPreceding, 0)
    return changes.select("year_month", "close_month", money.cents_to_double(F.sum("change").over(so_far)).alias("revenue_usd"),
                          F.sum("more").over(so_far).alias("lines"), money.cents_to_double("change").alias("change_usd"))


def sales_by_version(clean: DataFrame, history: DataFrame) -> DataFrame:
    """Orders and revenue under each version of a customer, those without sales included.

    A line belongs to the version in force on its order date, or to the customer's first.
    Lines are summed per customer and day before versions are looked up, so a customer with a
    large share of all orders is no larger than the calendar.
    """
    days = clean.groupBy("customer_id", "order_date").agg(
        F.count_distinct("order_id").alias("orders"), money.sum_cents("revenue_usd").alias("cents"))
    begins = F.when(F.col("version") > 1, F.to_date(cal.utc("valid_from"))).otherwise(F.lit("0001-01-01").cast("date"))
    versions = history.select("customer_id", "version", begins.alias("since"))
    sums = as_of_join(days, versions, "customer_id", "order_date", "since", "version").groupBy(
        "customer_id", F.col("record.version").alias("version")).agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents"))
    return history.join(sums, ["customer_id", "version"], "left").select(
        "customer_id", "version", "city", "country_name", "territory_id", "credit_limit_usd",
        F.coalesce("orders", F.lit(0)).alias("orders"), money.cents_to_double(F.coalesce("cents", F.lit(0))).alias("revenue_usd"))
