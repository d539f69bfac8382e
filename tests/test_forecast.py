"""The revenue forecast beats simple guesses and learns only from the past."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.plans.forecast import category_revenue_forecast, month_factors

START = dt.date(2024, 7, 1)
LINES = "product_id long, order_date date, revenue_usd double"


def test_forecast_beats_simple_guesses(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {(r.category_id, r.month): r for r in jobs.category_revenue_forecast(spark, folder).collect()}
    categories = dict(spark.read.parquet(f"{folder}/raw_products.parquet").select("product_id", "category_id").collect())
    actual = {}
    for r in jobs.cleansed_sales_lines(spark, folder).where("reject_reason is null").collect():
        key = categories[r.product_id], f"{r.order_date:%Y-%m}"
        actual[key] = actual.get(key, 0) + r.revenue_usd
    months = [f"2024-{m:02}" for m in range(7, 13)]
    past_year = [f"2023-{m:02}" for m in range(7, 13)] + [f"2024-{m:02}" for m in range(1, 7)]
    assert set(got) == {(c, m) for c, before in actual if before < "2024-07" for m in months}
    error = last_year = mean = 0
    for (c, m), row in got.items():
        true = actual.get((c, m), 0)
        assert row.actual_usd == pytest.approx(true) and row.forecast_usd >= 0
        error += abs(row.forecast_usd - true)
        last_year += abs(actual.get((c, m.replace("2024", "2023")), 0) - true)
        mean += abs(sum(actual.get((c, p), 0) for p in past_year) / 12 - true)
    assert error < min(last_year, mean)


def _rows(lines, products, start=START):
    return {(r.category_id, r.month): (r.forecast_usd, r.actual_usd)
            for r in category_revenue_forecast(lines, products, start).collect()}


def test_only_the_past_teaches(spark):
    products = spark.createDataFrame([(1, 10), (1, 10), (2, 20), (3, 30)], "product_id long, category_id long")
    past = [(p, dt.date(2022 + m // 12, m % 12 + 1, 5), p * 100.0 * (2 if m % 12 == 11 else 1)) for m in range(30) for p in (1, 2)]
    past += [(2, dt.date(2024, 6, 30), -9000.0)]  # returns outweigh the year's sales
    alone = _rows(spark.createDataFrame(past, LINES), products)
    assert {a for _, a in alone.values()} == {None} and len(alone) == 12
    assert alone[10, "2024-12"][0] > 1.5 * alone[10, "2024-07"][0] > 0 == alone[20, "2024-12"][0]
    later = [(1, dt.date(2024, 7, 1), 1e9), (3, dt.date(2024, 9, 1), 5.0), (1, None, 7.0)]
    both = _rows(spark.createDataFrame(past + later, LINES), products)
    assert {k: f for k, (f, _) in both.items()} == {k: f for k, (f, _) in alone.items()}
    assert [both[10, f"2024-{m:02}"][1] for m in range(7, 13)] == [1e9, 0, 0, None, None, None]


def test_short_and_empty_history(spark):
    products = spark.createDataFrame([(1, 10)], "product_id long, category_id long")
    short = spark.createDataFrame([(1, dt.date(2024, 5, 1), 100.0), (1, dt.date(2024, 6, 1), 300.0)], LINES)
    assert {f for f, _ in _rows(short, products).values()} == {200.0}
    assert _rows(short.where(F.lit(False)), products) == {}
    assert _rows(short, products, dt.date(2024, 1, 1)) == {}


def test_factors_follow_season_and_growth():
    season = [1.0] * 11 + [2.0]
    totals = {m: season[m % 12] * (100 if m < 12 else 120) for m in range(24)} | {-1: 1.0}  # one back-dated order
    factors = month_factors(totals, 24, 12)
    assert factors == pytest.approx([1.1 * 12 * s / 13 for s in season])
