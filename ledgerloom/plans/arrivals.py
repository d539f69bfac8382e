"""Which order years of the sales fact do newly arrived raw rows change?

A fact row combines an order line, its order, the day's rate and the matching dimension
rows, so a new row of any of these tables can add, multiply or change fact rows of
orders that were loaded long ago.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def created_before(moment: dt.datetime) -> Column:
    """True for raw rows that arrived before ``moment``; rows without a time count as new."""
    return F.coalesce(F.col("created_at") < F.lit(moment), F.lit(False))


def in_years(year: Column, years: Sequence[int | None]) -> Column:
    """Whether the year is one of ``years``, among which None stands for a missing year."""
    known = [y for y in years if y is not None]
    return F.coalesce(year.isin(known), F.lit(None in years))


def touched_order_years(raw: Mapping[str, DataFrame], since: dt.datetime) -> list[int | None]:
    """Years of all orders that have a fact row which rows created from ``since`` on add or change."""
    new = {table: df.where(~created_before(since)) for table, df in raw.items()}

    def with_new_parents(table: str, parents: str, parent_id: str, own_id: str) -> DataFrame:
        """Ids of new rows, and of rows that take attributes from new parent rows."""
        children = raw[table].join(new[parents], parent_id, "left_semi")
        return new[table].select(own_id).union(children.select(own_id))

    orders, lines = raw["raw_sales_orders"], raw["raw_sales_order_lines"].select("order_id", "product_id")
    products = with_new_parents("raw_products", "raw_product_categories", "category_id", "product_id")
    customers = with_new_parents("raw_customers", "raw_territories", "territory_id", "customer_id")
    rates = new["raw_exchange_rates"].select(F.col("rate_date").alias("order_date"),
                                             F.col("to_currency").alias("currency_code"))
    changed_lines = new["raw_sales_order_lines"].select("order_id").union(
        lines.join(products, "product_id", "left_semi").select("order_id"))
    changed_orders = [new["raw_sales_orders"]] + [orders.join(rows, on, "left_semi") for rows, on in (
        (customers, "customer_id"), (new["raw_employees"], "employee_id"), (new["raw_territories"], "territory_id"),
        (new["raw_currencies"], "currency_code"), (rates, ["order_date", "currency_code"]))]
    # An order without lines has no fact rows to change.
    with_lines = reduce(DataFrame.union, [o.select("order_id", "order_date") for o in changed_orders]).join(
        lines, "order_id", "left_semi")
    touched = orders.join(changed_lines, "order_id", "left_semi").select("order_id", "order_date").union(with_lines)
    # One row per order year reaches the driver.
    return [r[0] for r in touched.select(F.year("order_date")).distinct().collect()]
