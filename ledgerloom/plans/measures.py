"""Business measures and star-schema queries.

Seven named measures are evaluated at whatever grain a query asks for,
always recomputed from the fact (distinct orders and ratios are never summed
from finer groups).  Attributes are reached through the fact's active
relationships; category goes through the product, and the ship-date role of
the calendar is available on request.  Only the dimensions a query names are
joined; filters are applied first, as joins with the filtered dimension's keys.

Measures are not rounded; :mod:`ledgerloom.functions.text` formats them for
display.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators.joins import skew_split_lookup_join

MEASURES = ("total_revenue", "total_cost", "gross_profit", "gross_margin", "total_orders",
            "total_units_sold", "avg_order_value")

# Dimension roles: (dimension table, fact key, dimension key).  Category is
# reached through the product's own category key.
ROLES: dict[str, tuple[str, str, str]] = {
    "order_date": ("dim_date", "date_key", "date_key"),
    "ship_date": ("dim_date", "shipped_date_key", "date_key"),
    "territory": ("dim_territory", "territory_key", "territory_key"),
    "customer": ("dim_customer", "customer_key", "customer_key"),
    "product": ("dim_product", "product_key", "product_key"),
    "category": ("dim_product_category", "category_key", "category_key"),
    "employee": ("dim_employee", "employee_key", "employee_key"),
    "currency": ("dim_currency", "currency_key", "currency_key"),
}

# Dimensions with a size fixed by the business (calendar span, a dozen
# territories, ten currencies and categories, a few dozen employees).
SMALL_ROLES = {"order_date", "ship_date", "territory", "category", "employee", "currency"}

# Role of each attribute when it is named without one.
DEFAULT_ROLE = {
    **{c: "order_date" for c in (
        "year", "quarter", "month", "month_name", "month_name_short", "week_of_year",
        "day_of_week", "day_name", "day_of_month", "day_of_year", "is_weekend", "is_weekday",
        "fiscal_year", "fiscal_quarter", "fiscal_month", "fiscal_period_name", "quarter_name",
        "year_month", "full_date")},
    **{c: "territory" for c in ("territory_id", "territory_name", "territory_type",
                                "region_code", "manager_name")},
    **{c: "customer" for c in ("customer_id", "company_name", "contact_name", "city",
                               "state_province", "postal_code", "country_code", "country_name",
                               "customer_segment")},
    **{c: "product" for c in ("product_id", "product_code", "product_name", "list_price_usd")},
    **{c: "category" for c in ("category_id", "category_name", "is_capital_equip")},
    **{c: "employee" for c in ("employee_id", "full_name", "email")},
    **{c: "currency" for c in ("currency_code", "currency_name", "currency_symbol")},
}


@dataclass(frozen=True)
class Attr:
    """An attribute of a dimension role, output under ``alias``."""

    role: str  # a key of ROLES, or "fact" for a column of the fact itself
    column: str
    alias: str


def attr(spec: str | Attr, alias: str | None = None) -> Attr:
    """Resolve ``"column"``, ``"role.column"`` or ``"fact.column"`` to an :class:`Attr`."""
    if isinstance(spec, Attr):
        return spec
    if "." in spec:
        role, column = spec.split(".", 1)
    else:
        column = spec
        role = DEFAULT_ROLE.get(spec, "fact")
    if role != "fact" and role not in ROLES:
        raise ValueError(f"unknown dimension role {role!r}")
    return Attr(role, column, alias or column)


def _role_table(t: Mapping[str, DataFrame], role: str, cols: Sequence[tuple[str, str]]
                ) -> tuple[DataFrame, str]:
    """The dimension of a role, keyed on a private column, with aliased attributes."""
    dim_name, _fact_key, dim_key = ROLES[role]
    key = f"_k_{role}"
    dim = t[dim_name].select(F.col(dim_key).alias(key), *[F.col(c).alias(a) for c, a in cols])
    return dim, key


def _fact_key(fact: DataFrame, t: Mapping[str, DataFrame], role: str) -> tuple[DataFrame, str]:
    """The fact with the column that joins the role (category via the product)."""
    if role != "category":
        return fact, ROLES[role][1]
    if "_product_category_key" not in fact.columns:
        prod = t["dim_product"].select("product_key", F.col("category_key").alias("_product_category_key"))
        fact = skew_split_lookup_join(fact, prod, "product_key", ["_product_category_key"])
    return fact, "_product_category_key"


def star_attributes(t: Mapping[str, DataFrame], by: Iterable[Attr],
                    fact: DataFrame | None = None) -> DataFrame:
    """The fact with the named attributes joined by left match on their roles."""
    fact = t["fact_sales"] if fact is None else fact
    by = list(by)
    for role in dict.fromkeys(a.role for a in by if a.role != "fact"):
        cols = [(a.column, f"_attr_{a.alias}") for a in by if a.role == role]
        fact, fk = _fact_key(fact, t, role)
        dim, key = _role_table(t, role, cols)
        if role in SMALL_ROLES:
            fact = fact.join(dim, fact[fk] == dim[key], "left").drop(key)
        else:
            # Customers and products grow: broadcast when counted small, else
            # split hot keys off the shuffle.
            fact = skew_split_lookup_join(fact, dim.withColumnRenamed(key, fk), fk,
                                          [a for _c, a in cols])
    for a in by:
        if a.role == "fact":
            if a.alias != a.column:
                fact = fact.withColumn(a.alias, F.col(a.column))
        else:
            # A dimension attribute wins over a fact column of the same name.
            fact = fact.drop(a.alias).withColumnRenamed(f"_attr_{a.alias}", a.alias)
    return fact


def apply_filters(t: Mapping[str, DataFrame], fact: DataFrame,
                  filters: Mapping[str | Attr, Sequence] | None) -> DataFrame:
    """Slicers: allowed values per attribute, OR within one and AND across.

    A null attribute never passes.  Each filter becomes a join with the
    filtered dimension's keys; an order-year filter also prunes the fact by its
    ``year`` column, which equals the calendar year wherever ``date_key`` is set.
    """
    for spec, values in (filters or {}).items():
        if values is None:
            continue
        a = attr(spec)
        vals = list(values)
        if a.role == "fact":
            fact = fact.where(F.col(a.column).isin(vals))
            continue
        if a.role == "order_date" and a.column == "year":
            fact = fact.where(F.col("year").isin(vals))
        fact, fk = _fact_key(fact, t, a.role)
        dim, key = _role_table(t, a.role, [(a.column, "_f")])
        allowed = dim.where(F.col("_f").isin(vals)).select(key)
        if a.role in SMALL_ROLES:
            fact = fact.join(allowed, fact[fk] == allowed[key], "left_semi")
        else:
            # A dimension key is unique, so an inner join keeps each row once.
            fact = skew_split_lookup_join(fact, allowed.withColumnRenamed(key, fk), fk, [], how="inner")
    return fact


def _aggregates() -> list[Column]:
    return [money.sum_cents("extended_price_usd").alias("_rev"),
            money.sum_cents("standard_cost_usd").alias("_cost"),
            money.sum_cents("gross_profit_usd").alias("_profit"),
            F.count_distinct("order_id").alias("_orders"),
            F.sum("quantity").alias("_units")]


def measure_column(name: str) -> Column:
    """A measure from the aggregated helper columns."""
    rev = money.cents_to_money("_rev")
    exprs = {
        "total_revenue": money.cents_to_double("_rev"),
        "total_cost": money.cents_to_double("_cost"),
        "gross_profit": money.cents_to_double("_profit"),
        "gross_margin": F.try_divide(money.as_count("_profit"), money.as_count("_rev")).cast("double"),
        "total_orders": F.col("_orders").cast("bigint"),
        "total_units_sold": F.col("_units").cast("bigint"),
        "avg_order_value": F.try_divide(rev, money.as_count("_orders")).cast("double"),
    }
    return exprs[name].alias(name)


def measure_query(t: Mapping[str, DataFrame], measures: Sequence[str] = MEASURES,
                  by: Sequence[str | Attr] = (), filters: Mapping[str | Attr, Sequence] | None = None,
                  extra: Mapping[str, Column] | None = None) -> DataFrame:
    """Measures by any attributes over the star; one row per attribute combination.

    Unmatched fact rows form one null member per attribute; members without
    sales are absent; equal display names merge.  ``extra`` adds further
    named aggregates of the fact.
    """
    attrs = [attr(b) for b in by]
    fact = apply_filters(t, t["fact_sales"], filters)
    fact = star_attributes(t, attrs, fact)
    extra = dict(extra or {})
    aggs = [*_aggregates(), *[c.alias(n) for n, c in extra.items()]]
    keys = [a.alias for a in attrs]
    grouped = fact.groupBy(*keys).agg(*aggs) if keys else fact.agg(*aggs)
    return grouped.select(*keys, *[measure_column(m) for m in measures], *extra)


def measure_totals(t: Mapping[str, DataFrame], measures: Sequence[str] = MEASURES,
                   by: Sequence[str | Attr] = ()) -> DataFrame:
    """Detail rows plus one grand-total row recomputed from the fact.

    ``is_total`` marks the total row, whose attributes are null.
    """
    attrs = [attr(b) for b in by]
    fact = star_attributes(t, attrs)
    keys = [a.alias for a in attrs]
    rolled = fact.groupingSets([keys, []], *keys).agg(
        *_aggregates(), F.grouping_id().alias("_gid"))
    return rolled.select(*keys, (F.col("_gid") > 0).alias("is_total"),
                         *[measure_column(m) for m in measures])


def default_summary(df: DataFrame, by: Sequence[str], cols: Sequence[str],
                    count_name: str = "rows") -> DataFrame:
    """Plain sums of the named columns per group, plus a row count.

    Only the named columns are summed: keys, ranks and ratios never are, and
    a summed distinct count is not a distinct count of the wider group.
    """
    aggs = [F.sum(c).alias(f"sum_{c}") for c in cols]
    return df.groupBy(*by).agg(*aggs, F.count(F.lit(1)).alias(count_name))
