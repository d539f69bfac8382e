"""The worked example: four orders, six lines, one EUR rate.

Territory 1 is Domestic and 2 International.  Customers 1 and 3 belong to
territory 1, customer 2 to territory 2.  Line 6 belongs to an order that does
not exist.  All names are made up for the test.
"""

from __future__ import annotations

from tests.conftest import raw_table


def worked_example(spark):
    t = {}
    t["raw_product_categories"] = raw_table(spark, "raw_product_categories", [
        dict(category_id=1, category_name="Lathes", category_desc="d", is_capital_equip=True),
        dict(category_id=2, category_name="Inserts", category_desc="d", is_capital_equip=False)])
    t["raw_territories"] = raw_table(spark, "raw_territories", [
        dict(territory_id=1, territory_name="East", territory_type="Domestic", region_code="E"),
        dict(territory_id=2, territory_name="Europe", territory_type="International",
             region_code="EU")])
    t["raw_currencies"] = raw_table(spark, "raw_currencies", [
        dict(currency_code="USD", currency_name="Dollar", currency_symbol="$",
             is_base_currency=True, decimal_places=2),
        dict(currency_code="EUR", currency_name="Euro", currency_symbol="€",
             is_base_currency=False, decimal_places=2)])
    t["raw_employees"] = raw_table(spark, "raw_employees", [
        dict(employee_id=1, first_name="Ann", last_name="Lee", territory_id=1,
             hire_date="2020-01-01", is_active=True),
        dict(employee_id=2, first_name="Bo", last_name=None, territory_id=2,
             hire_date="2021-06-30", is_active=True)])
    t["raw_exchange_rates"] = raw_table(spark, "raw_exchange_rates", [
        dict(rate_id=1, rate_date="2022-01-03", from_currency="USD", to_currency="EUR",
             exchange_rate="0.8")])
    t["raw_customers"] = raw_table(spark, "raw_customers", [
        dict(customer_id=c, company_name=f"Co {c}", contact_first="A", contact_last="B",
             address_line1="1 Main", city="Town", state_province=None, postal_code="01234",
             country_code=cc, country_name=cn, territory_id=terr, currency_code=cur,
             credit_limit_usd="1000", is_active=True, customer_since="2020-01-01",
             purchase_weight=1.0)
        for c, terr, cc, cn, cur in [(1, 1, "US", "United States", "USD"),
                                     (2, 2, "DE", "Germany", "EUR"),
                                     (3, 1, "US", "United States", "USD")]])
    t["raw_products"] = raw_table(spark, "raw_products", [
        dict(product_id=1, category_id=1, product_code="P1", product_name="Lathe",
             list_price_usd="100", standard_cost_usd="60", lead_time_days=30, is_active=True),
        dict(product_id=2, category_id=2, product_code="P2", product_name="Insert",
             list_price_usd="10", standard_cost_usd="5", lead_time_days=3, is_active=True)])
    orders = [(1, 1, 1, "2022-01-03", "2022-01-10", "USD", "Shipped"),
              (2, 2, 2, "2022-01-03", "2022-01-05", "EUR", "Shipped"),
              (3, 2, 2, "2023-01-04", None, "EUR", "Cancelled"),
              (4, 1, 2, "2023-03-01", None, "USD", "Processing")]
    t["raw_sales_orders"] = raw_table(spark, "raw_sales_orders", [
        dict(order_id=o, order_number=f"SO-{o}", customer_id=c, employee_id=1, territory_id=tr,
             order_date=d, required_date=d, shipped_date=s, ship_address_line1="x",
             ship_city="y", ship_country_code="US", currency_code=cur, status=st)
        for o, c, tr, d, s, cur, st in orders])
    lines = [(1, 1, 1, 1, 2, "100.00", "0.10", "180.00", "60.00"),
             (2, 1, 2, 2, 1, "0.00", "0", "0.00", "5.00"),
             (3, 2, 1, 1, 1, "80.02", "0", "80.02", "60.00"),
             (4, 3, 1, 1, 1, "90.00", "0", "90.00", "60.00"),
             (5, 4, 1, 2, 10, "10.00", "0", "100.00", "5.00"),
             (6, 99, 1, 1, 1, "50.00", "0", "50.00", "60.00")]
    t["raw_sales_order_lines"] = raw_table(spark, "raw_sales_order_lines", [
        dict(line_id=li, order_id=o, line_number=n, product_id=p, quantity=q, unit_price=up,
             discount_pct=dp, extended_price=ep, unit_cost_usd=uc)
        for li, o, n, p, q, up, dp, ep, uc in lines])
    return t
