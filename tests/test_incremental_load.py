"""Fact loads of newly arrived rows against full builds, and what they leave alone."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.config import RunConfig
from ledgerloom.plans import pipeline, silver
from ledgerloom.plans.arrivals import created_before, touched_order_years
from ledgerloom.session import shared_dir
from ledgerloom.sources.files import layer_scan
from tests.conftest import raw_table
from tests.fixtures import worked_example

LATE = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
KEYS = {"dim_customer": ("customer_key", "customer_id"), "dim_product": ("product_key", "product_id"),
        "dim_employee": ("employee_key", "employee_id"), "dim_territory": ("territory_key", "territory_id"),
        "dim_currency": ("currency_key", "currency_code"), "dim_product_category": ("category_key", "category_id")}


def by_ids(spark, root):
    """The stored fact's rows with the ids that its keys stand for in the stored dimensions."""
    fact = layer_scan(spark, root, "fact_sales")
    for table, (key, own_id) in KEYS.items():
        fact = fact.join(layer_scan(spark, root, table).select(key, own_id), key, "left").drop(key)
    return Counter(map(tuple, fact.drop("sales_key").select(*sorted(set(fact.columns) - {"sales_key"})).collect()))


def year_files(root):
    return {y: sorted(glob.glob(f"{root}/fact_sales/year={y}/*.parquet")) for y in (2021, 2022, 2023, 2024)}


@pytest.mark.parametrize("table, row, years", [
    ("raw_sales_orders", dict(order_id=99, order_date="2021-05-01"), {2021}),
    ("raw_sales_orders", dict(order_id=98, order_date="2021-05-01"), set()),  # has no lines
    ("raw_sales_order_lines", dict(order_id=3, product_id=1), {2023}),
    ("raw_customers", dict(customer_id=2), {2022, 2023}),
    ("raw_territories", dict(territory_id=7), set()),
    ("raw_product_categories", dict(category_id=2), {2022, 2023}),
    ("raw_exchange_rates", dict(rate_date="2023-01-04", to_currency="EUR"), {2023}),
    ("raw_exchange_rates", dict(rate_date="2023-01-04", to_currency="CHF"), set()),
])
def test_years_touched_by_one_late_row(spark, table, row, years):
    raw = worked_example(spark)
    raw[table] = raw[table].union(raw_table(spark, table, [row | {"created_at": LATE}]))
    assert set(touched_order_years(raw, LATE)) == years


def test_late_rows_give_the_fact_of_a_full_build(spark, data_dir, tmp_path):
    raw = silver.read_raw(spark, os.path.join(data_dir, "sf0.001"))
    # Customers and products arrive late too, made up by moving the arrival of every fifth of them.
    for table, own_id in (("raw_customers", "customer_id"), ("raw_products", "product_id")):
        moved = F.when((F.col(own_id) % 5 == 0) & (F.col(own_id) > 5), F.lit(LATE)).otherwise(F.col("created_at"))
        raw[table] = raw[table].withColumn("created_at", moved)
    grown, full, cfg = str(tmp_path / "grown"), str(tmp_path / "full"), RunConfig()
    pipeline.load_fact(spark, {t: df.where(created_before(LATE)) for t, df in raw.items()}, grown, cfg)
    fact = pipeline.load_fact(spark, raw, grown, cfg, since=LATE)
    assert fact.count() == fact.select("sales_key").distinct().count()
    pipeline.silver_refresh(spark, raw, full, cfg)
    expected = by_ids(spark, full)
    assert by_ids(spark, grown) == expected
    first = sorted(map(str, fact.collect()))
    assert sorted(map(str, pipeline.load_fact(spark, raw, grown, cfg, since=LATE).collect())) == first


def test_untouched_years_stay_as_stored(spark, tmp_path):
    raw, root, cfg = worked_example(spark), str(tmp_path), RunConfig()
    pipeline.load_fact(spark, raw, root, cfg)
    before = year_files(root)
    late = dict(order_id=99, order_date="2023-05-01", customer_id=3, currency_code="USD", created_at=LATE)
    raw["raw_sales_orders"] = raw["raw_sales_orders"].union(raw_table(spark, "raw_sales_orders", [late]))
    fact = pipeline.load_fact(spark, raw, root, cfg, since=LATE)
    after = year_files(root)
    assert before[2022] and after[2022] == before[2022]
    assert not set(after[2023]) & set(before[2023])
    assert sorted(r.line_id for r in fact.collect()) == [1, 2, 3, 4, 5, 6]


def test_job_reports_years_of_both_loads_and_leaves_one_set_of_tables(spark, data_dir, tmp_path):
    folder, warehouse = os.path.join(data_dir, "sf0.001"), str(tmp_path)
    scratch = os.path.join(shared_dir(spark).removeprefix("file:"), "tables")
    left = set(glob.glob(f"{scratch}/*"))
    rows = jobs.incremental_fact_load(spark, folder, warehouse=warehouse).collect()
    made = set(glob.glob(f"{scratch}/*")) - left
    assert [os.path.basename(f).startswith("year-totals") for f in made] == [True]  # the result reads it
    assert sorted(os.listdir(f"{warehouse}/silver")) == sorted(silver.SILVER_TABLES)
    assert all(0 <= r.lines_before <= r.lines_after for r in rows)
    assert sum(r.lines_after for r in rows) == layer_scan(spark, f"{warehouse}/silver", "fact_sales").count()
