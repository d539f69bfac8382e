"""The worked example end to end: silver, measures, gold and segments."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.config import RunConfig
from ledgerloom.plans import reports, silver
from ledgerloom.plans.measures import measure_query
from tests.fixtures import worked_example

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def star(spark):
    cfg = RunConfig(as_of=AS_OF)
    built = silver.build_silver(spark, worked_example(spark), cfg)
    return built, cfg


def test_fact_lines_in_usd(star):
    built, _ = star
    rows = {r["line_id"]: r for r in built.fact.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5]  # the orphan line 6 is dropped
    assert [rows[i]["extended_price_usd"] for i in range(1, 6)] == [180.0, 0.0, 100.03, 90.0, 100.0]
    assert [rows[i]["standard_cost_usd"] for i in range(1, 6)] == [120.0, 5.0, 60.0, 60.0, 50.0]
    assert [rows[i]["gross_profit_usd"] for i in range(1, 6)] == [60.0, -5.0, 40.03, 30.0, 50.0]
    assert [rows[i]["gross_margin_pct"] for i in range(1, 6)] == [0.3333, 0.0, 0.4002, 0.3333, 0.5]
    assert sorted(r["sales_key"] for r in rows.values()) == [1, 2, 3, 4, 5]
    assert rows[1]["sales_key"] < rows[2]["sales_key"] < rows[3]["sales_key"]
    assert rows[4]["shipped_date_key"] is None and rows[1]["shipped_date_key"] == 20220110
    assert rows[3]["date_key"] == 20220103 and rows[3]["year"] == 2022


def test_measures(star):
    built, _ = star
    m = measure_query(built.tables).first()
    assert m["total_revenue"] == pytest.approx(470.03)
    assert m["total_cost"] == pytest.approx(295.00)
    assert m["gross_profit"] == pytest.approx(175.03)
    assert round(m["gross_margin"], 4) == 0.3724
    assert m["total_orders"] == 4 and m["total_units_sold"] == 15
    assert m["avg_order_value"] == pytest.approx(117.5075)


def test_segments_count_orphan_lines(star):
    built, _ = star
    assert float(built.thresholds.p90) == 280.0 and float(built.thresholds.p60) == 190.03
    seg = {r["customer_id"]: r["customer_segment"] for r in built["dim_customer"].collect()}
    assert seg == {1: "Enterprise", 2: "Mid-Market", 3: None}


def test_employee_and_kpi_text(star):
    built, _ = star
    emp = {r["employee_id"]: r for r in built["dim_employee"].collect()}
    assert emp[2]["full_name"] == "Bo"
    assert emp[1]["tenure_years"] == 5.0
    text = reports.kpi_display_text(reports.sales_kpis(built.tables)).first()
    assert text["revenue_text"] == "470.03" and text["orders_text"] == "4"
    assert text["margin_text"] == "37.24%"
