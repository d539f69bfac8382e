"""Datasets behind the sales report's visuals, and other star-schema views.

Each function takes the silver tables (and optional slicer ``filters``) and
returns the rows one visual shows.  They are thin compositions of
:func:`ledgerloom.plans.measures.measure_query`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.functions.text import format_amount, format_count, format_percent
from ledgerloom.operators.aggregates import share_of_total
from ledgerloom.operators.windows import top_n
from ledgerloom.plans.measures import MEASURES, attr, measure_query, measure_totals

Tables = Mapping[str, DataFrame]
Filters = Mapping[str, Sequence] | None


def sales_kpis(t: Tables, filters: Filters = None) -> DataFrame:
    """Four headline cards: revenue, gross profit, orders and margin."""
    return measure_query(t, ["total_revenue", "gross_profit", "total_orders", "gross_margin"],
                         filters=filters)


def sales_measures_overall(t: Tables, filters: Filters = None) -> DataFrame:
    """All seven measures over the whole fact in one row."""
    return measure_query(t, MEASURES, filters=filters)


def revenue_by_month(t: Tables, filters: Filters = None) -> DataFrame:
    """Revenue per calendar month of the order date, months in order (null first)."""
    return (measure_query(t, ["total_revenue"], ["year_month"], filters)
            .orderBy(F.col("year_month").asc_nulls_first()))


def revenue_by_territory(t: Tables, filters: Filters = None) -> DataFrame:
    """Revenue per name of the order's territory."""
    return measure_query(t, ["total_revenue"], ["territory_name"], filters)


def year_slicer(t: Tables) -> DataFrame:
    """Calendar years offered by the year slicer, including years without sales."""
    return t["dim_date"].select("year").distinct().orderBy("year")


def revenue_by_segment(t: Tables, filters: Filters = None) -> DataFrame:
    """Revenue per customer segment with each segment's share of the total.

    At most four rows (three segments and null), so the share's window is small.
    """
    m = measure_query(t, ["total_revenue"], ["customer_segment"], filters)
    return m.select("customer_segment", "total_revenue",
                    share_of_total("total_revenue").alias("pct_of_total"))


def product_kpis(t: Tables, filters: Filters = None) -> DataFrame:
    """Two cards: units sold and average order value."""
    return measure_query(t, ["total_units_sold", "avg_order_value"], filters=filters)


def revenue_by_category(t: Tables, filters: Filters = None) -> DataFrame:
    """Revenue per product category, reached through the product."""
    return measure_query(t, ["total_revenue"], ["category_name"], filters)


def top_products(t: Tables, n: int = 15, filters: Filters = None) -> DataFrame:
    """The ``n`` product names with the highest revenue; ties go to the smaller name.

    Products sharing a name are one value.  A distributed top-k: each task
    keeps its best ``n`` before the final merge.
    """
    return top_n(measure_query(t, ["total_revenue"], ["product_name"], filters),
                 "total_revenue", n, tiebreak="product_name")


def product_detail(t: Tables, filters: Filters = None) -> DataFrame:
    """Units, revenue and margin per product name and category name."""
    return measure_query(t, ["total_units_sold", "total_revenue", "gross_margin"],
                         ["product_name", "category_name"], filters)


def revenue_by_country(t: Tables, filters: Filters = None) -> DataFrame:
    """Revenue per customer country name, for the map."""
    return measure_query(t, ["total_revenue"], ["country_name"], filters)


def customer_detail(t: Tables, filters: Filters = None) -> DataFrame:
    """Revenue and orders per company name, segment and country name."""
    return measure_query(t, ["total_revenue", "total_orders"],
                         ["company_name", "customer_segment", "country_name"], filters)


def customer_names(t: Tables) -> DataFrame:
    """Distinct company names of the customer dimension, buyers or not."""
    return t["dim_customer"].select("company_name").distinct()


def kpi_display_text(kpis: DataFrame) -> DataFrame:
    """Display strings of the headline cards in the report's number formats."""
    return kpis.select(format_amount("total_revenue").alias("revenue_text"),
                       format_amount("gross_profit").alias("gross_profit_text"),
                       format_count("total_orders").alias("orders_text"),
                       format_percent("gross_margin").alias("margin_text"))


#: Datasets behind the sales report's visuals, each with the columns that identify its rows.
DATASETS = {
    "report_sales_kpis": (sales_kpis, ()),
    "report_revenue_by_month": (revenue_by_month, ("year_month",)),
    "report_revenue_by_territory": (revenue_by_territory, ("territory_name",)),
    "report_revenue_by_segment": (revenue_by_segment, ("customer_segment",)),
    "report_product_kpis": (product_kpis, ()),
    "report_revenue_by_category": (revenue_by_category, ("category_name",)),
    "report_top_products": (top_products, ("product_name",)),
    "report_product_detail": (product_detail, ("product_name", "category_name")),
    "report_revenue_by_country": (revenue_by_country, ("country_name",)),
    "report_customer_detail": (customer_detail, ("company_name", "customer_segment", "country_name")),
}


def all_datasets(t: Tables) -> DataFrame:
    """Every dataset of the report in one long table: dataset, member_1 to member_3, measure, value."""
    parts = []
    for dataset, (build, keys) in DATASETS.items():
        df = build(t)
        members = [F.col(keys[k]) if k < len(keys) else F.lit(None).cast("string") for k in range(3)]
        values = F.array(*(F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                           for c in df.columns if c not in keys))
        parts.append(df.select(F.lit(dataset).alias("dataset"), *(m.alias(f"member_{k}") for k, m in enumerate(members, 1)),
                               F.inline(values)))
    return reduce(DataFrame.unionByName, parts)


# ----------------------------------------------------------------- star-schema queries

def measures_by_year_territory(t: Tables) -> DataFrame:
    """All measures by calendar year of the order and territory name."""
    return measure_query(t, MEASURES, ["year", "territory_name"])


def measures_by_category_year(t: Tables) -> DataFrame:
    """All measures by category (through the product) and calendar year."""
    return measure_query(t, MEASURES, ["category_name", "year"])


def measures_by_ship_month(t: Tables) -> DataFrame:
    """All measures by the month an order shipped; unshipped lines form the null row."""
    return measure_query(t, MEASURES, [attr("ship_date.year_month", "ship_year_month")])


def measures_filtered(t: Tables, segments: Sequence[str] | None = ("Enterprise", "Mid-Market"),
                      years: Sequence[int] | None = (2023, 2024)) -> DataFrame:
    """All measures by territory under segment and order-year slicers."""
    return measure_query(t, MEASURES, ["territory_name"],
                         {"customer_segment": segments, "year": years})


def measures_with_totals(t: Tables) -> DataFrame:
    """Category detail rows plus a grand-total row recomputed from the fact."""
    return measure_totals(t, MEASURES, ["category_name"])


def measures_by_employee(t: Tables) -> DataFrame:
    """All measures per sales representative (id and full name)."""
    return measure_query(t, MEASURES, ["employee_id", "full_name"])


def measures_by_currency(t: Tables) -> DataFrame:
    """All measures per order currency, with revenue in the local currency too."""
    return measure_query(t, MEASURES, ["currency_code"],
                         extra={"local_revenue": F.sum(money.cents("extended_price_local"))}
                         ).withColumn("local_revenue", money.cents_to_double("local_revenue"))


def measures_by_order_status(t: Tables) -> DataFrame:
    """All measures per order status exactly as stored."""
    return measure_query(t, MEASURES, ["order_status"])


def measures_by_weekday(t: Tables) -> DataFrame:
    """All measures by weekday of the order date (0 = Sunday)."""
    return measure_query(t, MEASURES, ["day_of_week", "day_name"])
