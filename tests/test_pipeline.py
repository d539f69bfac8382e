"""Stored layers: refresh twice, read one year, CSV in and out, a restarted stream, plans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.config import RunConfig
from ledgerloom.plans import pipeline, silver
from ledgerloom.schemas import RAW_FOLDERS, RAW_TABLES
from ledgerloom.session import scratch_path
from ledgerloom.sources.files import csv_export, layer_scan
from ledgerloom.streaming import monthly_revenue as stream

AS_OF = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def small_dir(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def warehouse(spark, small_dir):
    root = scratch_path(spark, "warehouse-test")
    first = {(r["layer"], r["table_name"]): r["row_count"] for r in pipeline.full_refresh(
        spark, small_dir, root, RunConfig(as_of=AS_OF), scale=0.001).collect()}
    return root, first


def test_refresh_is_repeatable(spark, small_dir, warehouse):
    root, first = warehouse
    assert len(first) == 9 + 8 + 6
    again = {(r["layer"], r["table_name"]): r["row_count"] for r in pipeline.full_refresh(
        spark, small_dir, root, RunConfig(as_of=AS_OF), scale=0.001).collect()}
    assert again == first
    for t in RAW_TABLES:
        raw = spark.read.parquet(f"{small_dir}/{t}.parquet").count()
        assert first[("bronze", t)] == raw


def test_gold_reconciles_with_stored_fact(spark, warehouse):
    root, _ = warehouse
    fact = layer_scan(spark, pipeline.layer_root(root, "silver"), "fact_sales")
    total = fact.agg(F.sum("extended_price_usd")).first()[0]
    for name, df in pipeline.read_gold(spark, pipeline.layer_root(root, "gold")).items():
        assert df.agg(F.sum("total_revenue_usd")).first()[0] == pytest.approx(total), name


def test_year_read_touches_one_partition(spark, warehouse):
    root, _ = warehouse
    fact = layer_scan(spark, pipeline.layer_root(root, "silver"), "fact_sales")
    one = fact.where(F.col("year") == 2023)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan and "(year#" in plan
    assert one.count() == fact.where(F.col("year") == 2023).count()
    assert {r["year"] for r in one.select("year").distinct().collect()} <= {2023}


def test_sales_keys_are_dense_and_unique(spark, warehouse):
    root, _ = warehouse
    fact = layer_scan(spark, pipeline.layer_root(root, "silver"), "fact_sales")
    n = fact.count()
    stats = fact.agg(F.min("sales_key"), F.max("sales_key"), F.count_distinct("sales_key")).first()
    assert tuple(stats) == (1, n, n)


def test_csv_ingest_matches_parquet(spark, small_dir):
    drop = scratch_path(spark, "csv-drop")
    for t in RAW_TABLES:
        src = spark.read.parquet(f"{small_dir}/{t}.parquet")
        csv_export(src.coalesce(1), os.path.join(drop, RAW_FOLDERS[t], f"{t}.csv"))
    bronze = scratch_path(spark, "bronze-csv")
    checks = pipeline.bronze_ingest(spark, drop, bronze, fmt="csv", scale=0.001).collect()
    assert len(checks) == 9
    for t in ("raw_customers", "raw_sales_order_lines", "raw_exchange_rates"):
        via_csv = layer_scan(spark, bronze, t)
        direct = silver.read_raw(spark, small_dir)[t]
        assert via_csv.schema == direct.schema
        assert via_csv.exceptAll(direct).count() == 0 and direct.exceptAll(via_csv).count() == 0


def test_stream_restart_counts_each_file_once(spark, small_dir):
    raw = silver.read_raw(spark, small_dir)
    lines = raw["raw_sales_order_lines"]
    inbox = scratch_path(spark, "line-inbox")
    parts = lines.randomSplit([0.5, 0.5], seed=3)
    parts[0].write.parquet(os.path.join(inbox, "batch1"))
    run = scratch_path(spark, "stream-run")
    totals, ck = os.path.join(run, "totals"), os.path.join(run, "checkpoint")

    def go():
        src = stream.line_stream(spark, inbox + "/*", "*.parquet")
        return stream.run_monthly_revenue_stream(spark, src, raw["raw_sales_orders"],
                                                 raw["raw_exchange_rates"], totals, ck)
    go().collect()
    parts[1].write.parquet(os.path.join(inbox, "batch2"))
    got = {r["year_month"]: (r["revenue_usd"], r["lines"]) for r in go().collect()}
    go().collect()  # a rerun with nothing new changes nothing
    again = {r["year_month"]: (r["revenue_usd"], r["lines"])
             for r in spark.read.parquet(totals).collect()}
    want = {r["year_month"]: (r["revenue_usd"], r["lines"]) for r in stream.monthly_revenue(
        lines, raw["raw_sales_orders"], raw["raw_exchange_rates"]).collect()}
    assert got == want and again == want


def test_no_python_udfs_and_no_single_task_fact_window(spark, small_dir):
    raw = silver.read_raw(spark, small_dir)
    star = silver.build_silver(spark, raw, RunConfig(as_of=AS_OF))
    plan = star.fact._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    # The numbered rows are not shuffled again: only the small table of offsets is exchanged.
    rows, _, offsets = plan.partition("BroadcastExchange")
    assert "BroadcastHashJoin" in rows and "Exchange" not in rows.replace("BroadcastExchange", "") and "Window" not in rows
    assert "_range_bucket" in offsets
