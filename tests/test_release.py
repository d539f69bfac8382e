"""Published refreshes, a warehouse before its first sale, and joins of stored orders without a shuffle."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from ledgerloom import jobs
from ledgerloom.config import RunConfig
from ledgerloom.plans import pipeline, silver
from ledgerloom.schemas import RAW_SCHEMAS, RAW_TABLES
from ledgerloom.sources.files import conform_to_schema, layer_scan
from tests.fixtures import worked_example


@pytest.fixture(scope="module")
def folder_without_sales(spark, data_dir, tmp_path_factory):
    """The smallest tables, but no order has a line yet."""
    folder = str(tmp_path_factory.mktemp("raw"))
    for table in RAW_TABLES:
        rows = spark.read.parquet(os.path.join(data_dir, "sf0.001", f"{table}.parquet"))
        rows = rows.limit(0) if table == "raw_sales_order_lines" else rows
        conform_to_schema(rows, RAW_SCHEMAS[table]).write.parquet(f"{folder}/{table}.parquet")
    return folder


@pytest.mark.parametrize("job, rows", [
    ("silver_fact_sales", 0), ("fact_sales_for_year", 0), ("cleansed_sales_lines", 0), ("gold_build", 6),
    ("incremental_fact_load", 0), ("sales_measures_overall", 1), ("order_backlog", 0),
    ("revenue_restatement", 0), ("customer_segment_update", 0)])
def test_jobs_before_the_first_sale(spark, folder_without_sales, job, rows):
    assert getattr(jobs, job)(spark, folder_without_sales).count() == rows


def test_report_before_the_first_sale(spark, folder_without_sales):
    values = {r.measure: r.value for r in jobs.sales_report_refresh(spark, folder_without_sales).collect()
              if r.dataset == "report_sales_kpis"}
    assert values["total_orders"] == 0


def test_stored_orders_and_lines_join_without_a_shuffle(spark, tmp_path):
    raw, cfg, bronze = worked_example(spark), RunConfig(), str(tmp_path)
    pipeline.store_bronze(spark, raw, bronze)
    stored = pipeline.read_bronze(spark, bronze)
    dims = {name: df.checkpoint() for name, df in silver.build_silver(spark, raw, cfg).tables.items() if name != "fact_sales"}

    def fact(tables):
        return silver.fact_sales(*(tables[t] for t in ("raw_sales_order_lines", "raw_sales_orders", "raw_exchange_rates")),
                                 dims, cfg, numbered=False)

    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        # Only joins with small tables may broadcast, so that orders and lines meet as large tables do.
        plans = [fact(t).hint("merge")._jdf.queryExecution().executedPlan().toString() for t in (raw, stored)]
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    shuffled = [plan.count("Exchange hashpartitioning(order_id") for plan in plans]
    assert shuffled[1] == 0, plans[1]
    rows = [sorted(map(str, fact(t).collect())) for t in (raw, stored)]
    assert rows[0] == rows[1]
    assert sorted(map(str, layer_scan(spark, bronze, "raw_sales_orders").collect())) == sorted(
        map(str, raw["raw_sales_orders"].collect()))
