"""Declared schemas of the nine raw source tables.

Types are declared rather than inferred so that ids stay 64-bit, postcodes
keep their leading zeros and money is exact.  ``MONEY`` is the decimal used
for every amount, ``RATE`` for exchange rates and ``DISCOUNT`` for discount
fractions.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
RATE = T.DecimalType(18, 6)
DISCOUNT = T.DecimalType(5, 4)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    cols = [T.StructField(name, dtype, True) for name, dtype in fields]
    cols.append(T.StructField("created_at", T.TimestampType(), True))
    return T.StructType(cols)


S, L, I, B, D, F = (T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(),
                    T.DateType(), T.DoubleType())

RAW_SCHEMAS: dict[str, T.StructType] = {
    "raw_product_categories": _schema(
        ("category_id", L), ("category_name", S), ("category_desc", S), ("is_capital_equip", B)),
    "raw_territories": _schema(
        ("territory_id", L), ("territory_name", S), ("territory_type", S), ("region_code", S),
        ("manager_name", S)),
    "raw_currencies": _schema(
        ("currency_code", S), ("currency_name", S), ("currency_symbol", S),
        ("is_base_currency", B), ("decimal_places", I)),
    "raw_employees": _schema(
        ("employee_id", L), ("first_name", S), ("last_name", S), ("email", S),
        ("territory_id", L), ("hire_date", D), ("is_active", B)),
    "raw_exchange_rates": _schema(
        ("rate_id", L), ("rate_date", D), ("from_currency", S), ("to_currency", S),
        ("exchange_rate", RATE)),
    "raw_customers": _schema(
        ("customer_id", L), ("company_name", S), ("contact_first", S), ("contact_last", S),
        ("contact_email", S), ("phone", S), ("address_line1", S), ("city", S),
        ("state_province", S), ("postal_code", S), ("country_code", S), ("country_name", S),
        ("territory_id", L), ("currency_code", S), ("credit_limit_usd", MONEY),
        ("is_active", B), ("customer_since", D), ("purchase_weight", F)),
    "raw_products": _schema(
        ("product_id", L), ("category_id", L), ("product_code", S), ("product_name", S),
        ("description", S), ("list_price_usd", MONEY), ("standard_cost_usd", MONEY),
        ("weight_kg", F), ("lead_time_days", I), ("is_active", B)),
    "raw_sales_orders": _schema(
        ("order_id", L), ("order_number", S), ("customer_id", L), ("employee_id", L),
        ("territory_id", L), ("order_date", D), ("required_date", D), ("shipped_date", D),
        ("ship_address_line1", S), ("ship_city", S), ("ship_state_prov", S),
        ("ship_country_code", S), ("currency_code", S), ("status", S), ("notes", S)),
    "raw_sales_order_lines": _schema(
        ("line_id", L), ("order_id", L), ("line_number", I), ("product_id", L),
        ("quantity", I), ("unit_price", MONEY), ("discount_pct", DISCOUNT),
        ("extended_price", MONEY), ("unit_cost_usd", MONEY)),
}

# Load order of the raw tables: reference tables first, then the growing ones.
RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# Topic folder of each raw CSV in a production drop: <root>/<folder>/<table>.csv.
RAW_FOLDERS: dict[str, str] = {
    "raw_product_categories": "Products",
    "raw_products": "Products",
    "raw_territories": "Reference",
    "raw_employees": "Reference",
    "raw_currencies": "Reference",
    "raw_exchange_rates": "Reference",
    "raw_customers": "Customers",
    "raw_sales_orders": "Sales",
    "raw_sales_order_lines": "Sales",
}

# Tables with free text that may hold line breaks: all but those of codes and numbers.
MULTI_LINE_TABLES = frozenset(RAW_SCHEMAS) - {"raw_exchange_rates", "raw_sales_order_lines"}

# Fixed sizes of the reference tables, and sizes per unit of scale of the
# growing ones.  Order lines carry no expectation.
FIXED_ROWS = {
    "raw_product_categories": 10,
    "raw_territories": 13,
    "raw_currencies": 10,
    "raw_employees": 28,
    "raw_exchange_rates": 9864,  # 9 non-USD currencies x 1,096 days
}
ROWS_PER_SCALE = {
    "raw_customers": 21_000,
    "raw_products": 10_000,
    "raw_sales_orders": 1_100_000,
}


def expected_raw_rows(scale: float) -> dict[str, int | None]:
    """Nominal row count of each raw table at a scale; ``None`` when unchecked."""
    out: dict[str, int | None] = {}
    for table in RAW_TABLES:
        if table in FIXED_ROWS:
            out[table] = FIXED_ROWS[table]
        elif table in ROWS_PER_SCALE:
            out[table] = int(round(ROWS_PER_SCALE[table] * scale))
        else:
            out[table] = None
    return out
