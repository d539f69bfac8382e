"""CSV drops without loss, column profiles, and report datasets from tables read by name."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans import quality, reports
from ledgerloom.sources.files import csv_export, raw_scan
from tests.conftest import raw_table


def test_csv_keeps_every_character_of_text(spark, tmp_path):
    # Texts made up to hold everything that a CSV file could lose.
    texts = [" blank before", "blank after ", "two\nlines", "carriage\r\nreturn", 'a "quoted", text', "back\\slash",
             "007", "Größe", None]
    rows = [{"territory_id": k, "territory_name": t, "region_code": "x"} for k, t in enumerate(texts)]
    table = raw_table(spark, "raw_territories", rows)
    csv_export(table.select(*(quality.as_text(F.col(n), t).alias(n) for n, t in table.dtypes)).coalesce(1),
               f"{tmp_path}/Reference/raw_territories.csv")
    loaded = raw_scan(spark, str(tmp_path), "raw_territories", "csv")
    assert loaded.schema == table.schema
    assert {tuple(r) for r in loaded.collect()} == {tuple(r) for r in table.collect()}


def test_column_profile_counts_repeats_nulls_and_bounds(spark):
    table = raw_table(spark, "raw_currencies", [
        {"currency_code": "b", "is_base_currency": True}, {"currency_code": "b", "is_base_currency": False},
        {"currency_code": "B"}, {"currency_code": None}])
    profile = {r["column_name"]: tuple(r)[2:] for r in quality.column_profiles({"raw_currencies": table}).collect()}
    assert profile["currency_code"] == (4, 1, 2, "B", "b")
    assert profile["is_base_currency"] == (4, 2, 2, "False", "True")
    assert profile["decimal_places"] == (4, 4, 0, None, None)
    assert profile["created_at"] == (4, 0, 1, "2024-01-01 00:00:00", "2024-01-01 00:00:00")


def test_report_refresh_reads_tables_by_name_and_can_be_repeated(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    first, again = (jobs.sales_report_refresh(spark, folder, "report_test") for _ in range(2))
    rows = {tuple(r) for r in first.collect()}
    assert rows == {tuple(r) for r in again.collect()}
    assert {r[0] for r in rows} == set(reports.DATASETS)
    countries = {(r["country_name"], r["total_revenue"]) for r in jobs.report_revenue_by_country(spark, folder).collect()}
    assert {(r[1], r[5]) for r in rows if r[0] == "report_revenue_by_country"} == countries
    totals = [sum(r[5] for r in rows if r[0] == d and r[4] == "total_revenue")
              for d in ("report_sales_kpis", "report_revenue_by_month", "report_customer_detail")]
    assert max(totals) - min(totals) < 0.01


def test_stand_in_sales_follow_their_shares_and_repeat(spark, data_dir):
    folder, n = os.path.join(data_dir, "sf0.001"), 4000
    first, again = (jobs.stand_in_sales_data(spark, folder, n, seed=7) for _ in range(2))
    rows = first.collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, again.collect()))
    orders = {r["order_id"]: r for r in rows}
    assert sorted(orders) == list(range(1, n + 1))
    days = [r["order_date"] for r in orders.values()]
    assert {d.year for d in days} == {2022, 2023, 2024}
    capital = [r for r in orders.values() if r["is_capital"]]
    assert abs(len(capital) - 0.3 * n) < 5 * (0.21 * n) ** 0.5 + 1
    weights = [0.22 * 90, 0.26 * 91, 0.24 * 92, 0.28 * 92]
    for quarter, weight in enumerate(weights, 1):
        share = weight / sum(weights)
        found = sum((d.month + 2) // 3 == quarter for d in days)
        assert abs(found - share * n) < 5 * (share * (1 - share) * n) ** 0.5 + 5
    for r in rows:
        assert (r["quantity"] == 1) if r["is_capital"] else (10 <= r["quantity"] <= 300)
        assert (0.05 if r["is_capital"] else 0) <= float(r["discount_pct"]) <= (0.2 if r["is_capital"] else 0.15)
        exact = r["quantity"] * r["unit_price"] * (1 - r["discount_pct"])
        assert abs(exact - r["extended_price"]) <= 0.005


def test_column_profiles_do_not_multiply_rows(spark, capsys):
    rows = spark.createDataFrame([(1, "b"), (1, None), (2, "a")], "id long, name string")
    profiles = quality.column_profiles({"t": rows, "none": rows.where("id > 5")})
    assert sorted(map(tuple, profiles.collect())) == [
        ("none", "id", 0, 0, 0, None, None), ("none", "name", 0, 0, 0, None, None),
        ("t", "id", 3, 0, 2, "1", "2"), ("t", "name", 3, 1, 2, "a", "b")]
    profiles.explain()
    assert "Expand" not in capsys.readouterr().out
