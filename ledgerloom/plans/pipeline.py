"""Refreshing the stored layers: raw files -> bronze -> silver -> gold.

Each layer is a folder of tables, every table fully replaced on each run, so
a run restarted after a failure, or repeated, leaves the same tables (audit
stamps aside).  Each step reads the previous layer back from storage, which
cuts the lineage between layers.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import RunConfig
from ledgerloom.plans import gold as gold_plan
from ledgerloom.plans import quality
from ledgerloom.plans import silver as silver_plan
from ledgerloom.plans.arrivals import in_years, touched_order_years
from ledgerloom.plans.erasure import remembered_customers, without_personal_data
from ledgerloom.plans.segments import load_revenue
from ledgerloom.schemas import RAW_SCHEMAS, RAW_TABLES, expected_raw_rows
from ledgerloom.session import temporary_tables
from ledgerloom.sources.files import (Tally, bucketed_scan, bucketed_write, layer_scan, partitioned_write,
                                      raw_scan, table_overwrite, table_path)

LAYERS = ("bronze", "silver", "gold")
#: Bronze tables that are joined by order.
BY_ORDER = ("raw_sales_orders", "raw_sales_order_lines")


def layer_root(warehouse: str, layer: str) -> str:
    return table_path(warehouse, layer)


def expected_silver_rows(cfg: RunConfig, scale: float) -> dict[str, int | None]:
    """Nominal sizes of the silver tables; the fact has no expectation."""
    raw = expected_raw_rows(scale)
    return {
        "dim_date": (cfg.calendar_end - cfg.calendar_start).days + 1,
        "dim_territory": raw["raw_territories"],
        "dim_currency": raw["raw_currencies"],
        "dim_product_category": raw["raw_product_categories"],
        "dim_product": raw["raw_products"],
        "dim_employee": raw["raw_employees"],
        "dim_customer": raw["raw_customers"],
        "fact_sales": None,
    }


def expected_gold_rows(scale: float) -> tuple[dict[str, int | None], dict[str, int]]:
    """(minimums, exact counts) of the gold tables."""
    raw = expected_raw_rows(scale)
    minimum = {
        "gold_sales_by_customer": raw["raw_customers"],
        "gold_sales_by_product": raw["raw_products"],
        "gold_sales_by_territory": raw["raw_territories"],
        "gold_sales_by_month": 36,
        "gold_product_category_performance": 10,
        "gold_international_vs_domestic": 2,
    }
    exact = {"gold_sales_by_month": 36, "gold_product_category_performance": 10,
             "gold_international_vs_domestic": 2}
    return minimum, exact


def read_layer(spark: SparkSession, root: str, tables: tuple[str, ...]) -> dict[str, DataFrame]:
    """Stored tables of a layer; those that may have no files yet are read with their declared schema."""
    declared = RAW_SCHEMAS | {"fact_sales": silver_plan.FACT_SCHEMA}
    return {t: layer_scan(spark, root, t, schema=declared.get(t)) for t in tables}


def read_fact(spark: SparkSession, silver: str) -> DataFrame:
    """The stored sales fact, also before the first sale."""
    return layer_scan(spark, silver, "fact_sales", schema=silver_plan.FACT_SCHEMA)


# --------------------------------------------------------------------------- bronze

def bronze_ingest(spark: SparkSession, source: str, bronze: str, fmt: str = "parquet",
                  scale: float = 1.0, erased: DataFrame | None = None) -> DataFrame:
    """Load the nine raw files unchanged, one bronze table each, and check sizes.

    Only the personal data of ``erased`` customers is left out.  Returns one row per table:
    table_name, row_count (as stored), expected_min and status.
    """
    return store_bronze(spark, {t: raw_scan(spark, source, t, fmt) for t in RAW_TABLES}, bronze, scale, erased)


def store_bronze(spark: SparkSession, raw: Mapping[str, DataFrame], bronze: str, scale: float = 1.0,
                 erased: DataFrame | None = None) -> DataFrame:
    """Store the raw tables and check the sizes counted on the way.

    Orders and their lines are stored in matching buckets, so silver joins them without a shuffle.
    """
    counts = {}
    for table in RAW_TABLES:
        tally, rows = Tally(), without_personal_data(raw[table], table, erased)
        if table in BY_ORDER:
            bucketed_write(rows, bronze, table, "order_id", tally)
        else:
            table_overwrite(rows, bronze, table, tally=tally)
        counts[table] = tally.rows
    return quality.check_min_rows(quality.counted_rows(spark, counts),
                                  quality.expectations(spark, expected_raw_rows(scale)))


def read_bronze(spark: SparkSession, bronze: str) -> dict[str, DataFrame]:
    return read_layer(spark, bronze, RAW_TABLES) | {t: bucketed_scan(spark, bronze, t, RAW_SCHEMAS[t]) for t in BY_ORDER}


# --------------------------------------------------------------------------- silver

@dataclass
class SilverRun:
    """What a silver refresh reports besides the stored tables."""

    checks: DataFrame
    segments: DataFrame


def store_dimensions(spark: SparkSession, raw: Mapping[str, DataFrame], silver: str, cfg: RunConfig,
                     by_arrival: bool = False, revenue: DataFrame | None = None,
                     erased: DataFrame | None = None) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """Build and store the seven dimensions; returns them as stored, and their row counts."""
    star = silver_plan.build_silver(spark, raw, cfg, by_arrival=by_arrival, revenue=revenue)
    stored: dict[str, DataFrame] = {}
    counts: dict[str, int] = {}
    for name in silver_plan.SILVER_TABLES[:-1]:
        tally = Tally()
        table_overwrite(without_personal_data(star[name], name, erased), silver, name, tally=tally)
        stored[name], counts[name] = layer_scan(spark, silver, name), tally.rows
    return stored, counts


def silver_refresh(spark: SparkSession, raw: Mapping[str, DataFrame], silver: str,
                   cfg: RunConfig, scale: float = 1.0,
                   expected: Mapping[str, int | None] | None = None,
                   erased: DataFrame | None = None) -> SilverRun:
    """Build and store the eight silver tables, dimensions before the fact.

    Dimensions are written and read back before the fact is built from them;
    the fact is stored in one folder per order year, in buckets of orders.  Rows and null keys are
    counted during the writes.  The personal data of ``erased`` customers is left out.
    """
    tally = Tally(*quality.NULL_KEY_COLUMNS)
    with temporary_tables(spark):
        stored, counts = store_dimensions(spark, raw, silver, cfg, erased=erased)
        fact = silver_plan.fact_sales(raw["raw_sales_order_lines"], raw["raw_sales_orders"],
                                      raw["raw_exchange_rates"], stored, cfg, in_place=True)
        bucketed_write(fact, silver, "fact_sales", "order_id", tally, by=["year"], deal=False)
    exp = expected if expected is not None else expected_silver_rows(cfg, scale)
    checks = quality.check_min_rows(quality.counted_rows(spark, counts | {"fact_sales": tally.rows}),
                                    quality.expectations(spark, exp))
    null_keys = sum(tally.nulls.values())
    checks = checks.withColumn(
        "null_keys", F.when(F.col("table_name") == "fact_sales", F.lit(null_keys)).cast("bigint"))
    return SilverRun(checks, quality.segment_distribution(stored["dim_customer"]))


def load_fact(spark: SparkSession, raw: Mapping[str, DataFrame], silver: str, cfg: RunConfig,
              since: dt.datetime | None = None, erased: DataFrame | None = None) -> DataFrame:
    """Bring the stored dimensions and sales fact up to date with ``raw``; returns the stored fact.

    ``raw`` holds all rows so far.  Without ``since`` the whole fact is built.  With it, rows
    created before ``since`` are known to be in the fact already: only the order years that
    newer rows touch are built again, from all their rows, and replaced.  What is rebuilt
    depends on the raw rows alone, so a load that stopped halfway, or is repeated, ends the same.

    Dimensions are numbered by arrival, which keeps the keys in the untouched years valid.
    This needs unique territory and category ids.  Rebuilt years are numbered after the
    highest sales key of the others, so sales keys stay unique but may have gaps.  Revenue per
    customer, which segments follow, is kept beside the layer and changed by the new rows.
    The personal data of ``erased`` customers is left out.
    """
    with temporary_tables(spark):
        orders, last_key = raw["raw_sales_orders"], 0
        revenue = load_revenue(spark, raw, f"{silver.rstrip('/')}_revenue", since)
        dims, _ = store_dimensions(spark, raw, silver, cfg, by_arrival=True, revenue=revenue, erased=erased)
        if since is not None:
            years = touched_order_years(raw, since)
            kept = read_fact(spark, silver).where(~in_years(F.col("year"), years))
            last_key = kept.agg(F.max("sales_key")).first()[0] or 0
            orders = orders.where(in_years(F.year("order_date"), years))
        fact = silver_plan.fact_sales(raw["raw_sales_order_lines"], orders, raw["raw_exchange_rates"], dims, cfg,
                                      in_place=True)
        partitioned_write(fact.withColumn("sales_key", F.col("sales_key") + F.lit(last_key)), silver,
                          "fact_sales", ["year"], keep_others=since is not None, deal=False)
    return read_fact(spark, silver)


def read_silver(spark: SparkSession, silver: str) -> dict[str, DataFrame]:
    return read_layer(spark, silver, silver_plan.SILVER_TABLES)


def read_refreshed_silver(spark: SparkSession, silver: str) -> dict[str, DataFrame]:
    """The tables that :func:`silver_refresh` has just stored, with the fact in its buckets of orders."""
    return read_silver(spark, silver) | {"fact_sales": bucketed_scan(spark, silver, "fact_sales", silver_plan.FACT_SCHEMA)}


# --------------------------------------------------------------------------- gold

def gold_refresh(spark: SparkSession, silver_tables: Mapping[str, DataFrame], gold: str,
                 cfg: RunConfig, scale: float = 1.0) -> DataFrame:
    """Build and store the six gold tables from stored silver, then check sizes.

    Returns table_name, row_count, expected and status; exact expectations
    (36 months, 10 categories, 2 domestic flags) override minimums.
    """
    counts = {}
    with temporary_tables(spark):
        tables = gold_plan.with_shared_totals(silver_tables)
        for name, build in gold_plan.GOLD_BUILDERS.items():
            tally = Tally()
            with temporary_tables(spark):
                table_overwrite(build(tables, cfg), gold, name, tally=tally)
            counts[name] = tally.rows
    minimum, exact = expected_gold_rows(scale)
    return quality.check_rows(quality.counted_rows(spark, counts), minimum, exact)


def read_gold(spark: SparkSession, gold: str) -> dict[str, DataFrame]:
    return read_layer(spark, gold, gold_plan.GOLD_TABLES)


# --------------------------------------------------------------------------- all

def full_refresh(spark: SparkSession, source: str, warehouse: str, cfg: RunConfig,
                 fmt: str = "parquet", scale: float = 1.0) -> DataFrame:
    """Bronze, then silver, then gold, with one ``as_of``; sizes of every stored table.

    The size checks of each layer are shown as it is done.
    """
    refresh_layers(spark, {t: raw_scan(spark, source, t, fmt) for t in RAW_TABLES}, warehouse, cfg, scale,
                   erased=remembered_customers(spark, warehouse))
    return layer_row_counts(spark, warehouse)


def refresh_layers(spark: SparkSession, raw: Mapping[str, DataFrame], warehouse: str, cfg: RunConfig,
                   scale: float = 1.0, on_layer: Callable[[str], None] | None = None,
                   erased: DataFrame | None = None) -> None:
    """Store all layers from the raw tables; ``on_layer`` gets the name of each once it is stored.

    The personal data of ``erased`` customers is left out.
    """
    roots = {layer: layer_root(warehouse, layer) for layer in LAYERS}
    steps = {"bronze": lambda: store_bronze(spark, raw, roots["bronze"], scale, erased),
             "silver": lambda: silver_refresh(spark, read_bronze(spark, roots["bronze"]), roots["silver"], cfg, scale,
                                               erased=erased).checks,
             "gold": lambda: gold_refresh(spark, read_refreshed_silver(spark, roots["silver"]), roots["gold"], cfg, scale)}
    for layer, step in steps.items():
        step().show(truncate=False)
        if on_layer:
            on_layer(layer)


def read_warehouse(spark: SparkSession, warehouse: str, layers: Sequence[str] = LAYERS) -> dict[str, dict[str, DataFrame]]:
    """Every stored table by layer and name."""
    names = {"bronze": RAW_TABLES, "silver": silver_plan.SILVER_TABLES, "gold": gold_plan.GOLD_TABLES}
    return {layer: read_layer(spark, layer_root(warehouse, layer), names[layer]) for layer in layers}


def layer_row_counts(spark: SparkSession, warehouse: str,
                     layers: tuple[str, ...] = LAYERS) -> DataFrame:
    """(layer, table_name, row_count) of every stored table of the given layers."""
    return count_layers(read_warehouse(spark, warehouse, layers))


def count_layers(tables: Mapping[str, Mapping[str, DataFrame]]) -> DataFrame:
    """(layer, table_name, row_count) of tables by layer and name."""
    parts = [quality.table_row_counts(named).select(F.lit(layer).alias("layer"), "table_name", "row_count")
             for layer, named in tables.items()]
    return reduce(DataFrame.unionByName, parts)
