"""Silver layer: a USD star schema conformed from the raw tables.

Seven dimensions (calendar, territory, currency, product category, product,
employee, customer) and one fact with a row per order line.  Silver keeps
the raw data's repeats and dirt: every raw row becomes a dimension row with
its own dense surrogate key, and the fact has a row per matching dimension
row.  Surrogate keys follow the ids, so they are stable only for identical input; numbered
``by_arrival`` instead, a row keeps its key when later rows are added.

Build order is forced by the data: territory before employee and customer,
category before product, customer revenue before the customer segments, and
every dimension before the fact.
"""

from __future__ import annotations

import datetime as dt
from collections import ChainMap
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.config import RunConfig
from ledgerloom.functions import calendar as cal
from ledgerloom.functions import money
from ledgerloom.functions.text import derive_flag, join_text
from ledgerloom.operators.joins import (fx_rate_join, header_line_join, lookup_join,
                                       skew_split_lookup_join)
from ledgerloom.operators.keys import (approx_lower_percentiles, dense_key, dense_key_in_place,
                                       exact_lower_percentiles)
from ledgerloom.schemas import RAW_TABLES
from ledgerloom.session import materialize
from ledgerloom.sources.files import raw_scan

SEGMENT_PERCENTILES = (0.6, 0.9)
SEGMENTS = ("Enterprise", "Mid-Market", "SMB")

FACT_COLUMNS: list[tuple[str, str]] = [
    ("sales_key", "bigint"), ("order_id", "bigint"), ("line_id", "bigint"),
    ("order_number", "string"), ("line_number", "int"), ("date_key", "int"),
    ("shipped_date_key", "int"), ("customer_key", "bigint"), ("product_key", "bigint"),
    ("category_key", "bigint"), ("employee_key", "bigint"), ("territory_key", "bigint"),
    ("currency_key", "bigint"), ("quantity", "int"), ("unit_price_local", "double"),
    ("discount_pct", "double"), ("extended_price_local", "double"),
    ("unit_price_usd", "double"), ("extended_price_usd", "double"),
    ("standard_cost_usd", "double"), ("gross_profit_usd", "double"),
    ("gross_margin_pct", "double"), ("is_domestic", "boolean"), ("order_status", "string"),
    ("year", "int"),
]
FACT_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in FACT_COLUMNS)


def read_raw(spark: SparkSession, root: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All nine raw tables, each with its declared schema."""
    return {t: raw_scan(spark, root, t, fmt) for t in RAW_TABLES}


def _stamp(as_of: dt.datetime) -> F.Column:
    return F.lit(as_of).cast(T.TimestampType())


def _key_order(id_column: str, by_arrival: bool) -> list[F.Column | str]:
    """What a dimension is numbered by: its id, or the time of arrival before that."""
    return [F.col("created_at").asc_nulls_last(), id_column] if by_arrival else [id_column]


# --------------------------------------------------------------------------- dimensions

def dim_date(spark: SparkSession, start: dt.date, end: dt.date) -> DataFrame:
    """One row per day of ``[start, end]`` with calendar, fiscal and label columns."""
    if start > end:
        raise ValueError("calendar start must not be after its end")
    days = (end - start).days + 1
    d = F.date_add(F.lit(start), F.col("id").cast("int"))
    base = spark.range(days).select(d.alias("full_date"))
    fd = F.col("full_date")
    year, quarter, month = F.year(fd), F.quarter(fd), F.month(fd)
    dow = cal.day_of_week(fd)
    return base.select(
        cal.date_key(fd).alias("date_key"),
        fd.alias("full_date"),
        year.alias("year"),
        quarter.alias("quarter"),
        month.alias("month"),
        cal.month_name(fd).alias("month_name"),
        cal.month_name_short(fd).alias("month_name_short"),
        F.weekofyear(fd).alias("week_of_year"),
        dow.alias("day_of_week"),
        cal.day_name(fd).alias("day_name"),
        F.dayofmonth(fd).alias("day_of_month"),
        F.dayofyear(fd).alias("day_of_year"),
        dow.isin(0, 6).alias("is_weekend"),
        (~dow.isin(0, 6)).alias("is_weekday"),
        year.alias("fiscal_year"),
        quarter.alias("fiscal_quarter"),
        month.alias("fiscal_month"),
        cal.fiscal_period_name(year, quarter).alias("fiscal_period_name"),
        cal.quarter_name(year, quarter).alias("quarter_name"),
        cal.year_month(fd).alias("year_month"),
    )


def dim_territory(territories: DataFrame, as_of: dt.datetime, by_arrival: bool = False) -> DataFrame:
    """Territories keyed 1..N by id, with ``is_domestic`` from the exact type text."""
    keyed = dense_key(territories, _key_order("territory_id", by_arrival), "territory_key", bounded=True)
    return keyed.select(
        "territory_key", "territory_id", "territory_name", "territory_type", "region_code",
        derive_flag("territory_type", "Domestic").alias("is_domestic"),
        "manager_name", _stamp(as_of).alias("dw_created_at"))


def dim_currency(currencies: DataFrame, as_of: dt.datetime, by_arrival: bool = False) -> DataFrame:
    """Currencies keyed 1..N in binary code order; holds no rates."""
    keyed = dense_key(currencies, _key_order("currency_code", by_arrival), "currency_key", bounded=True)
    return keyed.select(
        "currency_key", "currency_code", "currency_name", "currency_symbol", "is_base_currency",
        F.col("decimal_places").cast("bigint").alias("decimal_places"),
        _stamp(as_of).alias("dw_created_at"))


def dim_product_category(categories: DataFrame, as_of: dt.datetime, by_arrival: bool = False) -> DataFrame:
    """Categories keyed 1..N by id, with the capital-equipment flag."""
    keyed = dense_key(categories, _key_order("category_id", by_arrival), "category_key", bounded=True)
    return keyed.select("category_key", "category_id", "category_name", "category_desc",
                        "is_capital_equip", _stamp(as_of).alias("dw_created_at"))


def dim_product(products: DataFrame, categories: DataFrame, as_of: dt.datetime,
                by_arrival: bool = False) -> DataFrame:
    """Products with category key, name and flag, list-price margin; keyed by id.

    ``categories`` is the category dimension; it has a fixed, small size.
    """
    joined = lookup_join(products, categories, "category_id",
                         ["category_key", "category_name", "is_capital_equip"])
    keyed = dense_key(joined, _key_order("product_id", by_arrival), "product_key")
    margin = money.ratio_or_null(F.col("list_price_usd") - F.col("standard_cost_usd"),
                                 F.col("list_price_usd"), 4)
    return keyed.select(
        "product_key", "product_id", "category_key", "category_id", "category_name",
        "product_code", "product_name", "description",
        F.col("list_price_usd").cast("double").alias("list_price_usd"),
        F.col("standard_cost_usd").cast("double").alias("standard_cost_usd"),
        margin.cast("double").alias("gross_margin_pct"),
        "weight_kg", "lead_time_days", "is_capital_equip", "is_active",
        _stamp(as_of).alias("dw_created_at"), _stamp(as_of).alias("dw_updated_at"))


def dim_employee(employees: DataFrame, territories: DataFrame, as_of: dt.datetime,
                 by_arrival: bool = False) -> DataFrame:
    """Sales representatives with territory key, full name and tenure in years."""
    joined = lookup_join(employees, territories, "territory_id", ["territory_key"])
    keyed = dense_key(joined, _key_order("employee_id", by_arrival), "employee_key", bounded=True)
    as_of_date = as_of.astimezone(dt.timezone.utc).date()
    return keyed.select(
        "employee_key", "employee_id", join_text(" ", "first_name", "last_name").alias("full_name"),
        "email", "territory_key", "hire_date",
        cal.elapsed_years("hire_date", as_of_date).alias("tenure_years"),
        "is_active", _stamp(as_of).alias("dw_created_at"), _stamp(as_of).alias("dw_updated_at"))


# --------------------------------------------------------------------------- customers

def rated_orders(orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Orders with the day's rate to divide by (1 for USD or a missing day).

    Each matching rate row gives its own order row.
    """
    joined = fx_rate_join(orders, rates)
    return joined.withColumn("fx_rate", money.fx_rate("currency_code", "exchange_rate"))


def customer_revenue(lines: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """Lifetime USD revenue per customer id, the input to segmentation.

    Columns: customer_id, revenue_usd (exact decimal).
    """
    totals = customer_totals(lines, orders, rates)
    return totals.select("customer_id", money.cents_to_money("cents").alias("revenue_usd"))


def customer_totals(lines: DataFrame, orders: DataFrame, rates: DataFrame) -> DataFrame:
    """USD cents and rated lines per customer id.

    Lines are left-joined to orders, so lines of unknown orders form one
    null-customer row.  Each line contributes its net amount over the day's
    rate, rounded to the cent.
    """
    o = rated_orders(orders.select("order_id", "customer_id", "order_date", "currency_code"),
                     rates).select("order_id", "customer_id", "fx_rate")
    joined = header_line_join(lines.select("order_id", "extended_price"), o, "left")
    usd = money.to_base_currency("extended_price",
                                 F.coalesce(F.col("fx_rate"), F.lit(1).cast("decimal(18,6)")))
    return joined.groupBy("customer_id").agg(money.sum_cents(usd).alias("cents"), F.count("*").alias("lines"))


@dataclass(frozen=True)
class SegmentThresholds:
    """Revenue cut-offs: ``>= p90`` Enterprise, else ``>= p60`` Mid-Market, else SMB."""

    n: int
    p60: object
    p90: object


def segment_thresholds(revenue: DataFrame, exact: bool = True) -> SegmentThresholds:
    """The 60th and 90th lower percentiles of customer revenue (observed values).

    Exact by default, via a distributed ordering of the revenue values; the
    approximate form reads a bounded sketch and suits very large customer bases.
    """
    if exact:
        n, (p60, p90) = exact_lower_percentiles(revenue, "revenue_usd", SEGMENT_PERCENTILES)
    else:
        n, (p60, p90) = approx_lower_percentiles(revenue, "revenue_usd", SEGMENT_PERCENTILES)
    return SegmentThresholds(n, p60, p90)


def segment_label(revenue: F.Column, t: SegmentThresholds) -> F.Column:
    """Enterprise / Mid-Market / SMB by threshold; null without revenue."""
    if t.p90 is None or t.p60 is None:
        return F.lit(None).cast("string")
    return (F.when(revenue.isNull(), F.lit(None).cast("string"))
            .when(revenue >= F.lit(t.p90), F.lit(SEGMENTS[0]))
            .when(revenue >= F.lit(t.p60), F.lit(SEGMENTS[1]))
            .otherwise(F.lit(SEGMENTS[2])))


def keyed_customers(customers: DataFrame, territories: DataFrame, by_arrival: bool = False) -> DataFrame:
    """Customers keyed 1..N by id, with territory key and flag; all that the fact needs of them."""
    with_terr = lookup_join(customers, territories, "territory_id",
                            ["territory_key", "is_domestic"])
    return dense_key(with_terr, _key_order("customer_id", by_arrival), "customer_key")


def dim_customer(keyed: DataFrame, revenue: DataFrame, thresholds: SegmentThresholds,
                 as_of: dt.datetime) -> DataFrame:
    """Keyed customers with contact, address and revenue segment."""
    keyed = lookup_join(keyed, revenue, "customer_id", ["revenue_usd"])
    return keyed.select(
        "customer_key", "customer_id", "company_name",
        join_text(" ", "contact_first", "contact_last").alias("contact_name"),
        "contact_email", "phone",
        join_text(", ", "address_line1", "city", "state_province", "postal_code",
                  "country_code").alias("full_address"),
        "city", "state_province", "postal_code", "country_code", "country_name",
        "territory_key", "is_domestic",
        segment_label(F.col("revenue_usd"), thresholds).alias("customer_segment"),
        "is_active", "customer_since",
        _stamp(as_of).alias("dw_created_at"), _stamp(as_of).alias("dw_updated_at"))


# --------------------------------------------------------------------------- fact

def fact_sales(lines: DataFrame, orders: DataFrame, rates: DataFrame, dims: Mapping[str, DataFrame],
               cfg: RunConfig, numbered: bool = True, in_place: bool = False) -> DataFrame:
    """Order-line sales fact in USD with surrogate keys, cost, profit and margin.

    Order-side keys (customer, employee, territory, currency, rate) are
    attached to the order headers and product keys to the lines before the
    header-line join, so each large join moves the narrower side.  With
    ``numbered`` the fact gets ``sales_key`` = 1..N by (order_id, line_number).  A fact that is
    written once is best numbered ``in_place``: its rows are neither shuffled nor stored on the way.
    """
    o = rated_orders(orders.select("order_id", "order_number", "customer_id", "employee_id",
                                   "territory_id", "order_date", "shipped_date",
                                   "currency_code", "status"), rates)
    o = skew_split_lookup_join(o, dims["dim_customer"], "customer_id",
                               ["customer_key", "is_domestic"])
    o = lookup_join(o, dims["dim_employee"], "employee_id", ["employee_key"])
    o = lookup_join(o, dims["dim_territory"], "territory_id", ["territory_key"])
    o = lookup_join(o, dims["dim_currency"], "currency_code", ["currency_key"])
    o = o.drop("customer_id", "employee_id", "territory_id", "exchange_rate")

    ln = lines.select("line_id", "order_id", "line_number", "product_id", "quantity",
                      "unit_price", "discount_pct", "extended_price", "unit_cost_usd")
    ln = skew_split_lookup_join(ln, dims["dim_product"], "product_id",
                                ["product_key", "category_key"])

    j = header_line_join(ln, o, "inner")
    ext_usd = money.to_base_currency("extended_price", "fx_rate")
    cost = money.line_cost("unit_cost_usd", "quantity")
    j = j.withColumn("_ext_usd", ext_usd).withColumn("_cost", cost)
    j = j.withColumn("_profit", money.line_profit("_ext_usd", "_cost"))
    margin = F.when(F.col("_ext_usd") == 0, F.lit(0).cast("decimal(38,4)")).otherwise(
        F.round(F.try_divide(F.col("_profit"), F.col("_ext_usd")), 4))
    out = j.select(
        "order_id", "line_id", "order_number", "line_number",
        cal.calendar_date_key("order_date", cfg.calendar_start, cfg.calendar_end).alias("date_key"),
        cal.calendar_date_key("shipped_date", cfg.calendar_start,
                              cfg.calendar_end).alias("shipped_date_key"),
        "customer_key", "product_key", "category_key", "employee_key", "territory_key",
        "currency_key", "quantity",
        F.col("unit_price").cast("double").alias("unit_price_local"),
        F.col("discount_pct").cast("double").alias("discount_pct"),
        F.col("extended_price").cast("double").alias("extended_price_local"),
        money.to_base_currency("unit_price", "fx_rate").cast("double").alias("unit_price_usd"),
        F.col("_ext_usd").cast("double").alias("extended_price_usd"),
        F.col("_cost").cast("double").alias("standard_cost_usd"),
        F.col("_profit").cast("double").alias("gross_profit_usd"),
        margin.cast("double").alias("gross_margin_pct"),
        "is_domestic", F.col("status").alias("order_status"),
        F.year("order_date").alias("year"),
    )
    if not numbered:
        return out
    keyed = (dense_key_in_place(out, "order_id", ["line_number"], "sales_key") if in_place
             else dense_key(out, ["order_id", "line_number"], "sales_key"))
    return keyed.select([F.col(c).cast(t).alias(c) for c, t in FACT_COLUMNS])


# --------------------------------------------------------------------------- the layer

SILVER_TABLES = ("dim_date", "dim_territory", "dim_currency", "dim_product_category",
                 "dim_product", "dim_employee", "dim_customer", "fact_sales")


class LazyTables(dict):
    """A table mapping whose entries are built on first access.

    Building some silver tables runs small jobs (key numbering, hot-key
    detection), so tables a caller never reads are never built.
    """

    def __init__(self, factories: dict[str, Callable[[], DataFrame]]):
        super().__init__()
        self._factories = dict(factories)

    def __missing__(self, name: str) -> DataFrame:
        if name not in self._factories:
            raise KeyError(name)
        df = self._factories[name]()
        self[name] = df
        return df

    def __contains__(self, name: object) -> bool:
        return name in self._factories or dict.__contains__(self, name)

    def keys(self):
        return self._factories.keys()

    def items(self):
        return [(k, self[k]) for k in self._factories]

    def values(self):
        return [self[k] for k in self._factories]

    def __iter__(self):
        return iter(self._factories)

    def __len__(self) -> int:
        return len(self._factories)


class SilverStar:
    """The silver tables and the inputs of customer segments, each built when first read.

    Revenue per customer takes a join of all order lines, so it is computed only for
    readers of the customer dimension; the fact needs no more than the customers' keys.
    """

    def __init__(self, raw: Mapping[str, DataFrame], exact_segments: bool, by_arrival: bool,
                 revenue: DataFrame | None):
        self._raw, self._exact, self._by_arrival, self._revenue = raw, exact_segments, by_arrival, revenue
        self.tables = LazyTables({})

    @cached_property
    def revenue(self) -> DataFrame:
        if self._revenue is not None:
            return self._revenue
        # Customer-sized and read three times (count, ordering, join): store it.
        return materialize(customer_revenue(self._raw["raw_sales_order_lines"], self._raw["raw_sales_orders"],
                                            self._raw["raw_exchange_rates"]), "customer-revenue")

    @cached_property
    def thresholds(self) -> SegmentThresholds:
        return segment_thresholds(self.revenue, exact=self._exact)

    @cached_property
    def customers(self) -> DataFrame:
        return keyed_customers(self._raw["raw_customers"], self.tables["dim_territory"], self._by_arrival)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_sales"]


def build_silver(spark: SparkSession, raw: Mapping[str, DataFrame], cfg: RunConfig,
                 number_fact: bool = True, exact_segments: bool = True,
                 by_arrival: bool = False, revenue: DataFrame | None = None) -> SilverStar:
    """Build every silver table from the raw tables, dimensions first.

    Each table is built when first read.  Tables are lazy DataFrames apart
    from the small jobs that fix surrogate keys, the two segment thresholds
    and the hot keys of the fact's joins.  ``revenue`` per customer is computed unless given.
    """
    as_of = cfg.as_of
    star = SilverStar(raw, exact_segments, by_arrival, revenue)
    t = star.tables = LazyTables({
        "dim_date": lambda: dim_date(spark, cfg.calendar_start, cfg.calendar_end),
        "dim_territory": lambda: dim_territory(raw["raw_territories"], as_of, by_arrival),
        "dim_currency": lambda: dim_currency(raw["raw_currencies"], as_of, by_arrival),
        "dim_product_category": lambda: dim_product_category(raw["raw_product_categories"], as_of,
                                                             by_arrival),
        "dim_product": lambda: dim_product(raw["raw_products"], t["dim_product_category"], as_of, by_arrival),
        "dim_employee": lambda: dim_employee(raw["raw_employees"], t["dim_territory"], as_of, by_arrival),
        "dim_customer": lambda: dim_customer(star.customers, star.revenue, star.thresholds, as_of),
        "fact_sales": lambda: fact_sales(
            raw["raw_sales_order_lines"], raw["raw_sales_orders"], raw["raw_exchange_rates"],
            ChainMap({"dim_customer": star.customers}, t), cfg, numbered=number_fact),
    })
    return star
