"""Runnable jobs: one function per query, each taking ``(spark, source_dir)``.

``source_dir`` holds the nine raw tables as ``<table>.parquet``.  Jobs that refresh whole
layers take the ``warehouse`` folder that holds them and replace its tables on each run.
Without one, and in all other jobs that must store tables, these go to a fresh folder per
run under the session's shared folder (``spark.checkpoint.dir``).  Jobs return what they
stored read back from storage.  Everything else is lazy: the returned
DataFrame runs when the caller collects or writes it.
"""

from __future__ import annotations

import datetime as dt
from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.config import RunConfig
from ledgerloom.functions import calendar as cal
from ledgerloom.functions import money
from ledgerloom.operators import orders as order_ops
from ledgerloom.operators import stand_in
from ledgerloom.operators.basic import table_scan
from ledgerloom.operators.sampling import latest_value, weighted_sample
from ledgerloom.operators.windows import prior_period, rolling_sum, top_per_group
from ledgerloom.plans import (baskets, bridge, cleansing, erasure, forecast, gold, margins, measures, order_days, order_flow,
                              pipeline, quality, release, reports, segments, silver)
from ledgerloom.plans.arrivals import created_before
from ledgerloom.plans.history import record_history
from ledgerloom.schemas import RAW_SCHEMAS, ROWS_PER_SCALE
from ledgerloom.session import materialize, scratch_path
from ledgerloom.sources.files import (conform_to_schema, csv_export, csv_read_back, layer_scan,
                                      partitioned_write, register_tables, table_overwrite)
from ledgerloom.streaming import monthly_revenue as stream

Star = dict[str, DataFrame]

#: Rows created before this moment count as loaded earlier, where a job shows two loads.
CUTOFF = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)


def _raw(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return silver.read_raw(spark, source_dir)


def _star(spark: SparkSession, source_dir: str, cfg: RunConfig | None = None,
          numbered: bool = False) -> Star:
    """The silver tables built lazily from the raw tables."""
    cfg = cfg or RunConfig()
    return silver.build_silver(spark, _raw(spark, source_dir), cfg, number_fact=numbered).tables


def _store(spark: SparkSession, df: DataFrame, name: str, by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as table ``name`` in a fresh folder and read it back."""
    root = scratch_path(spark, name)
    if by:
        partitioned_write(df, root, name, by)
    else:
        table_overwrite(df, root, name)
    return layer_scan(spark, root, name, schema=df.schema)


# --------------------------------------------------------------------------- bronze

def _layer(spark: SparkSession, warehouse: str | None, layer: str) -> str:
    """The layer's folder in the warehouse, or a fresh one."""
    return pipeline.layer_root(warehouse or scratch_path(spark, "warehouse"), layer)


def _erased(spark: SparkSession, warehouse: str | None) -> DataFrame | None:
    """Customers whose personal data the warehouse must not hold again."""
    return erasure.remembered_customers(spark, warehouse) if warehouse else None


def bronze_ingest(spark: SparkSession, source_dir: str, scale: float = 1.0,
                  warehouse: str | None = None) -> DataFrame:
    """Load the nine raw tables unchanged into bronze and check their sizes.

    ``scale`` multiplies the nominal sizes of the growing tables.
    """
    return pipeline.bronze_ingest(spark, source_dir, _layer(spark, warehouse, "bronze"), "parquet", scale,
                                  _erased(spark, warehouse))


# --------------------------------------------------------------------------- silver

def silver_dim_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Territory dimension, stored and read back."""
    cfg = RunConfig()
    dim = silver.dim_territory(_raw(spark, source_dir)["raw_territories"], cfg.as_of)
    return _store(spark, dim, "dim_territory")


def silver_dim_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """Currency dimension, stored and read back."""
    cfg = RunConfig()
    dim = silver.dim_currency(_raw(spark, source_dir)["raw_currencies"], cfg.as_of)
    return _store(spark, dim, "dim_currency")


def silver_dim_product_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product category dimension, stored and read back."""
    cfg = RunConfig()
    dim = silver.dim_product_category(_raw(spark, source_dir)["raw_product_categories"], cfg.as_of)
    return _store(spark, dim, "dim_product_category")


def silver_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product dimension (category built first), stored and read back."""
    cfg = RunConfig()
    raw = _raw(spark, source_dir)
    cats = _store(spark, silver.dim_product_category(raw["raw_product_categories"], cfg.as_of),
                  "dim_product_category")
    return _store(spark, silver.dim_product(raw["raw_products"], cats, cfg.as_of), "dim_product")


def silver_dim_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """Employee dimension (territory built first), stored and read back."""
    cfg = RunConfig()
    raw = _raw(spark, source_dir)
    terr = _store(spark, silver.dim_territory(raw["raw_territories"], cfg.as_of), "dim_territory")
    return _store(spark, silver.dim_employee(raw["raw_employees"], terr, cfg.as_of),
                  "dim_employee")


def silver_customer_revenue(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lifetime USD revenue per customer id, including the orphan-line null row."""
    raw = _raw(spark, source_dir)
    rev = silver.customer_revenue(raw["raw_sales_order_lines"], raw["raw_sales_orders"],
                                  raw["raw_exchange_rates"])
    return rev.select("customer_id", F.col("revenue_usd").cast("double"))


def silver_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension with revenue segments, stored and read back; shows customers per segment."""
    star = _star(spark, source_dir)
    stored = _store(spark, star["dim_customer"], "dim_customer")
    quality.segment_distribution(stored).show(truncate=False)
    return stored


def _silver_run(spark: SparkSession, source_dir: str, cfg: RunConfig | None = None,
                scale: float = 1.0, warehouse: str | None = None) -> tuple[str, pipeline.SilverRun]:
    cfg = cfg or RunConfig()
    root = _layer(spark, warehouse, "silver")
    run = pipeline.silver_refresh(spark, _raw(spark, source_dir), root, cfg, scale, erased=_erased(spark, warehouse))
    return root, run


def silver_fact_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact, built after all dimensions and stored by order year."""
    root, run = _silver_run(spark, source_dir)
    run.checks.collect()
    return pipeline.read_fact(spark, root).select(*[c for c, _ in silver.FACT_COLUMNS])


def silver_build(spark: SparkSession, source_dir: str, scale: float = 1.0,
                 warehouse: str | None = None) -> DataFrame:
    """Store the whole silver layer; per-table size checks and null fact keys.

    Customers per segment and the quartiles of line margin are shown on the way.
    """
    root, run = _silver_run(spark, source_dir, scale=scale, warehouse=warehouse)
    run.segments.show(truncate=False)
    quality.column_profile(pipeline.read_fact(spark, root), "gross_margin_pct").show(truncate=False)
    return run.checks


def fact_sales_for_year(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """One order year of the stored fact, reading only that year's folder."""
    root, run = _silver_run(spark, source_dir)
    run.checks.collect()
    fact = pipeline.read_fact(spark, root).where(F.col("year") == year)
    return fact.select(*[c for c, _ in silver.FACT_COLUMNS])


def incremental_fact_load(spark: SparkSession, source_dir: str,
                          cutoff: dt.datetime = CUTOFF, warehouse: str | None = None) -> DataFrame:
    """Load the fact from rows created before ``cutoff``, then bring it up to date with the rest.

    Returns lines and revenue per order year after either load.
    """
    cfg, root = RunConfig(), _layer(spark, warehouse, "silver")
    raw, erased = _raw(spark, source_dir), _erased(spark, warehouse)
    earlier = {table: df.where(created_before(cutoff)) for table, df in raw.items()}
    # The second load replaces files of the first, so its totals are stored before that.
    before = materialize(quality.year_totals(pipeline.load_fact(spark, earlier, root, cfg, erased=erased), "before"),
                         "year-totals")
    after = quality.year_totals(pipeline.load_fact(spark, raw, root, cfg, since=cutoff, erased=erased), "after")
    return before.join(after, "year", "full").na.fill(0).select(
        "year", "lines_before", "lines_after", "revenue_before_usd", "revenue_after_usd")


# --------------------------------------------------------------------------- checks

def fact_null_key_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fact rows with a null foreign key, per checked key."""
    return quality.null_key_counts(_star(spark, source_dir)["fact_sales"])


def fact_margin_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minimum, quartiles and maximum of line gross margin."""
    return quality.column_profile(_star(spark, source_dir)["fact_sales"], "gross_margin_pct")


def margin_profile_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """Spread of line margins per order year and over all years, from one stored sketch per year."""
    fact = _star(spark, source_dir)["fact_sales"]
    sketches = margins.store_margin_sketches(spark, fact, scratch_path(spark, "margins"))
    return (margins.margin_profile(sketches, "year").withColumn("all_years", F.lit(False))
            .unionByName(margins.margin_profile(sketches).withColumns({"year": F.lit(None).cast("int"), "all_years": F.lit(True)})))


def customer_segment_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer dimension rows per segment."""
    return quality.segment_distribution(_star(spark, source_dir)["dim_customer"])


def gold_month_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly gold rows in order with revenue and growth."""
    cfg = RunConfig()
    return quality.month_coverage(gold.gold_sales_by_month(_star(spark, source_dir, cfg), cfg))


def fx_rate_coverage(spark: SparkSession, source_dir: str,
                     start: dt.date = dt.date(2022, 1, 1),
                     end: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Per currency, completeness and ambiguity of daily rates over the sales span."""
    raw = _raw(spark, source_dir)
    return quality.fx_rate_coverage(raw["raw_exchange_rates"], raw["raw_currencies"], start, end)


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order does not exist."""
    raw = _raw(spark, source_dir)
    return quality.orphan_order_lines(raw["raw_sales_order_lines"], raw["raw_sales_orders"])


def line_amount_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose stored net amount is not quantity x price less discount."""
    return quality.line_amount_mismatches(_raw(spark, source_dir)["raw_sales_order_lines"])


def duplicate_raw_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whole-row and id repeats in every raw table."""
    return quality.duplicate_raw_rows(_raw(spark, source_dir))


def territory_domestic_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders booked in a territory of another domestic type than the customer's."""
    raw = _raw(spark, source_dir)
    return quality.territory_domestic_conflicts(raw["raw_sales_orders"], raw["raw_customers"],
                                                raw["raw_territories"])


def layer_row_counts(spark: SparkSession, source_dir: str, layer: str = "bronze") -> DataFrame:
    """Row count of every stored table of one layer, after refreshing it."""
    cfg, scale = RunConfig(), 1.0
    warehouse = scratch_path(spark, "warehouse")
    bronze, silver_root, gold_root = (pipeline.layer_root(warehouse, x) for x in pipeline.LAYERS)
    pipeline.bronze_ingest(spark, source_dir, bronze, "parquet", scale).collect()
    if layer in ("silver", "gold"):
        pipeline.silver_refresh(spark, pipeline.read_bronze(spark, bronze), silver_root, cfg,
                                scale).checks.collect()
    if layer == "gold":
        pipeline.gold_refresh(spark, pipeline.read_silver(spark, silver_root), gold_root, cfg,
                              scale).collect()
    return pipeline.layer_row_counts(spark, warehouse, (layer,)).select("table_name", "row_count")


def table_preview(spark: SparkSession, source_dir: str, table: str = "raw_sales_orders",
                  n: int = 5) -> DataFrame:
    """First rows of a raw table by its first column, then arrival time."""
    out = quality.table_preview(_raw(spark, source_dir)[table], n)
    if table == "raw_sales_orders":
        return out.select("order_id", "order_number", "order_date", "status", "created_at")
    return out


# --------------------------------------------------------------------------- order tools

def localize_list_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected local unit price per line from list price and rate, and whether it matches."""
    raw = _raw(spark, source_dir)
    return order_ops.localize_list_prices(raw["raw_sales_order_lines"], raw["raw_sales_orders"],
                                          raw["raw_products"], raw["raw_exchange_rates"])


def order_rep_assignment(spark: SparkSession, source_dir: str, fallback: int = 1) -> DataFrame:
    """A representative from each order's territory pool, or the fallback."""
    raw = _raw(spark, source_dir)
    return order_ops.assign_from_pool(raw["raw_sales_orders"], raw["raw_employees"], fallback)


def weighted_customer_sample(spark: SparkSession, source_dir: str, n: int = 100_000,
                             seed: int = 42) -> DataFrame:
    """``n`` customer draws with replacement in proportion to purchase weight."""
    customers = _raw(spark, source_dir)["raw_customers"]
    weights = latest_value(customers, "customer_id", "purchase_weight")
    return weighted_sample(weights, "customer_id", "purchase_weight", n, seed)


def stand_in_sales_data(spark: SparkSession, source_dir: str, n: int = 50_000, seed: int = 42) -> DataFrame:
    """``n`` stand-in orders and their lines, stored like the raw tables and returned line by line."""
    raw = _raw(spark, source_dir)
    root = scratch_path(spark, "stand_in")
    orders = materialize(stand_in.stand_in_orders(raw["raw_customers"], n, seed), "stand-in-orders")
    lines = stand_in.stand_in_lines(orders, raw["raw_products"], raw["raw_product_categories"],
                                    raw["raw_exchange_rates"], seed)
    for table, rows in (("raw_sales_orders", orders), ("raw_sales_order_lines", lines)):
        table_overwrite(conform_to_schema(rows, RAW_SCHEMAS[table]), root, f"{table}.parquet")
    return (layer_scan(spark, root, "raw_sales_order_lines.parquet").drop("created_at").join(orders, "order_id")
            .select("order_id", "line_number", "customer_id", "order_date", "currency_code", "is_capital",
                    "product_id", "quantity", "unit_price", "discount_pct", "extended_price"))


# --------------------------------------------------------------------------- segments

def _thresholds(spark: SparkSession, source_dir: str, exact: bool) -> DataFrame:
    raw = _raw(spark, source_dir)
    rev = silver.customer_revenue(raw["raw_sales_order_lines"], raw["raw_sales_orders"],
                                  raw["raw_exchange_rates"])
    t = silver.segment_thresholds(rev, exact=exact)
    schema = "n bigint, p60 double, p90 double"

    def f(v):
        return None if v is None else float(v)
    return spark.createDataFrame([(t.n, f(t.p60), f(t.p90))], schema)


def customer_segment_thresholds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact 60th and 90th lower percentiles of lifetime customer revenue."""
    return _thresholds(spark, source_dir, exact=True)


def customer_segment_thresholds_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate segment thresholds from a bounded sketch."""
    return _thresholds(spark, source_dir, exact=False)


# --------------------------------------------------------------------------- analyses

def monthly_revenue_calendar_growth(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly revenue with prior year and rolling three months by calendar month."""
    fact = _star(spark, source_dir)["fact_sales"].where(F.col("date_key").isNotNull())
    d = cal.key_to_date("date_key")
    m = fact.groupBy(F.year(d).alias("year"), F.month(d).alias("month")).agg(
        money.sum_cents("extended_price_usd").alias("_rev"))
    # One row per month of the sales span: a small, bounded window.
    m = prior_period(m, ["year", "month"], "_rev", "_prior", 12, by="calendar")
    m = rolling_sum(m, ["year", "month"], "_rev", "_roll", 3, by="calendar")
    return m.select(
        "year", "month", money.cents_to_double("_rev").alias("total_revenue_usd"),
        money.cents_to_double("_prior").alias("prior_year_revenue_usd"),
        money.growth_rate(money.as_count("_rev"), money.as_count("_prior")).cast("double")
        .alias("yoy_growth_pct"),
        money.cents_to_double("_roll").alias("rolling_3m_revenue_usd"))


def top_customers(spark: SparkSession, source_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the highest lifetime revenue, ties to the smaller id."""
    from pyspark.sql import Window

    star = _star(spark, source_dir)
    per_key = (star["fact_sales"].where(F.col("customer_key").isNotNull())
               .groupBy("customer_key").agg(money.sum_cents("extended_price_usd").alias("_rev")))
    per_key = per_key.join(star["dim_customer"].select("customer_key", "customer_id",
                                                       "company_name"), "customer_key")
    per_id = per_key.groupBy("customer_id").agg(
        F.sum("_rev").alias("_rev"), F.max_by("company_name", "customer_key").alias("company_name"))
    top = per_id.orderBy(F.col("_rev").desc(), F.col("customer_id").asc()).limit(n)
    # At most n rows remain, so the numbering window is small.
    w = Window.orderBy(F.col("_rev").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank_no"), "customer_id",
                      "company_name", money.cents_to_double("_rev").alias("total_revenue_usd"))


def top_country_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each category name, the customer country with the most revenue."""
    star = _star(spark, source_dir)
    per_key = star["fact_sales"].groupBy("category_key", "customer_key").agg(
        money.sum_cents("extended_price_usd").alias("_rev"))
    per_key = per_key.join(star["dim_product_category"].select(
        "category_key", "category_name"), "category_key", "left")
    per_key = per_key.join(star["dim_customer"].select("customer_key", "country_code"),
                           "customer_key", "left")
    per_country = per_key.groupBy("category_name", "country_code").agg(F.sum("_rev").alias("_rev"))
    top = top_per_group(per_country, ["category_name"], "country_code", "_rev")
    return top.select("category_name", F.col("country_code").alias("top_country_code"),
                      money.cents_to_double("_rev").alias("country_revenue_usd"))


GOLD_MONTH_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in [
    ("year_month", "string"), ("year", "int"), ("month", "int"), ("month_name", "string"),
    ("quarter", "int"), ("quarter_name", "string"), ("fiscal_year", "int"),
    ("fiscal_quarter", "int"), ("fiscal_month", "int"), ("total_revenue_usd", "double"),
    ("total_cost_usd", "double"), ("total_gross_profit_usd", "double"),
    ("gross_margin_pct", "double"), ("total_orders", "bigint"), ("total_lines", "bigint"),
    ("total_units_sold", "bigint"), ("avg_order_value_usd", "double"),
    ("domestic_revenue_usd", "double"), ("international_revenue_usd", "double"),
    ("prior_year_revenue_usd", "double"), ("yoy_growth_pct", "double"),
    ("rolling_3m_revenue_usd", "double"), ("refreshed_at", "timestamp")])


def gold_csv_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Export the monthly gold table to a header CSV folder and read it back."""
    cfg = RunConfig()
    month = gold.gold_sales_by_month(_star(spark, source_dir, cfg), cfg)
    target = scratch_path(spark, "gold_sales_by_month_csv")
    csv_export(month, target)
    return csv_read_back(spark, target, GOLD_MONTH_SCHEMA)


def monthly_revenue_stream(spark: SparkSession, source_dir: str, state: str | None = None) -> DataFrame:
    """Monthly USD revenue kept by a stream over the order-line files.

    ``state`` is the folder that keeps the totals and what the stream has read; run again
    with the same folder, the job reads only files that are new.
    """
    raw = _raw(spark, source_dir)
    lines = stream.line_stream(spark, f"{source_dir}/raw_sales_order_lines.parquet")
    run = state or scratch_path(spark, "monthly_revenue_stream")
    return stream.run_monthly_revenue_stream(spark, lines, raw["raw_sales_orders"],
                                             raw["raw_exchange_rates"], f"{run}/totals",
                                             f"{run}/checkpoint")


def cleansed_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Trusted sales lines in USD in one table, rejected lines with their reason in another; both read back."""
    raw = _raw(spark, source_dir)
    lines = _cleansed(raw)
    root = scratch_path(spark, "sales_lines")
    # One pass writes both tables, each in a folder of its own.
    outcome = F.when(F.col("reject_reason").isNull(), "clean").otherwise("rejected")
    lines.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(root)
    return spark.read.schema(lines.schema).parquet(root).select(lines.columns)


def _cleansed(raw: dict[str, DataFrame]) -> DataFrame:
    return cleansing.cleansed_sales_lines(*(raw[f"raw_{t}"] for t in (
        "sales_order_lines", "sales_orders", "customers", "products", "exchange_rates")))


def _clean_lines(raw: dict[str, DataFrame]) -> DataFrame:
    return _cleansed(raw).where("reject_reason is null")


def revenue_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Why reported revenue differs from trusted revenue, by order year and cause."""
    raw = _raw(spark, source_dir)
    return bridge.revenue_bridge(_star(spark, source_dir)["fact_sales"], _cleansed(raw), raw)


def order_backlog(spark: SparkSession, source_dir: str, first: dt.date = dt.date(2022, 1, 1),
                  last: dt.date = dt.date(2024, 12, 31)) -> DataFrame:
    """Orders not yet shipped at each month's end from ``first`` to ``last``, and how many are overdue."""
    raw = _raw(spark, source_dir)
    return order_flow.order_backlog(_clean_lines(raw), raw["raw_sales_orders"], raw["raw_products"],
                                    raw["raw_product_categories"], first, last)


def category_revenue_forecast(spark: SparkSession, source_dir: str, start: dt.date = dt.date(2024, 7, 1)) -> DataFrame:
    """Revenue per product category expected in the six months from ``start``, beside the actual one."""
    raw = _raw(spark, source_dir)
    return forecast.category_revenue_forecast(_clean_lines(raw), raw["raw_products"], start)


def revenue_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each month's revenue changed at later month ends, as late rows arrived."""
    raw = _raw(spark, source_dir)
    return order_flow.revenue_restatement(*(raw[t] for t in segments.REVENUE_SOURCES))


def sales_by_customer_version(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and revenue under the customer record of their time."""
    raw = _raw(spark, source_dir)
    history = materialize(record_history(raw["raw_customers"], "customer_id"), "customer-history")
    return order_flow.sales_by_version(_clean_lines(raw), history)


def customer_segment_update(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF,
                            warehouse: str | None = None) -> DataFrame:
    """Revenue and segment per customer from rows created before ``cutoff``, then updated with the rest."""
    raw, root = _raw(spark, source_dir), _layer(spark, warehouse, "customer_revenue")
    earlier = {table: df.where(created_before(cutoff)) for table, df in raw.items()}
    before = segments.load_revenue(spark, earlier, root)
    return segments.segment_moves(before, segments.load_revenue(spark, raw, root, since=cutoff))


def warehouse_release(spark: SparkSession, source_dir: str, cutoff: dt.datetime = CUTOFF,
                      warehouse: str | None = None) -> DataFrame:
    """What readers find after each of four refreshes: before the first sale, of rows before ``cutoff``,
    one that fails once silver is stored, and of all rows."""
    raw, cfg, root = _raw(spark, source_dir), RunConfig(), warehouse or scratch_path(spark, "warehouse")
    growing = {*ROWS_PER_SCALE, "raw_sales_order_lines"}

    def fail(layer: str) -> None:
        if layer == "silver":
            raise InterruptedError("refresh stopped after the silver layer")

    refreshes = {"empty": ({t: df.limit(0) if t in growing else df for t, df in raw.items()}, None),
                 "first": ({t: df.where(created_before(cutoff)) for t, df in raw.items()}, None),
                 "failed": (raw, fail), "full": (raw, None)}
    found = []
    for name, (rows, on_layer) in refreshes.items():
        with suppress(InterruptedError):
            release.publish_refresh(spark, rows, root, cfg, on_layer=on_layer)
        found.append(pipeline.count_layers(release.open_release(spark, root)).select(F.lit(name).alias("refresh"), "*"))
    return reduce(DataFrame.unionByName, found)


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every version of each customer's record with its period, stored and read back."""
    return _store(spark, record_history(_raw(spark, source_dir)["raw_customers"], "customer_id"), "customer_history")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pairs of products that share an order, and how much more often than by chance."""
    return baskets.products_bought_together(_raw(spark, source_dir)["raw_sales_order_lines"])


# --------------------------------------------------------------------------- gold

def _gold(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    cfg = RunConfig()
    return _store(spark, gold.GOLD_BUILDERS[name](_star(spark, source_dir, cfg), cfg), name)


def gold_sales_by_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-customer sales summary, stored and read back."""
    return _gold(spark, source_dir, "gold_sales_by_customer")


def gold_sales_by_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-product sales summary, stored and read back."""
    return _gold(spark, source_dir, "gold_sales_by_product")


def gold_sales_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-territory and domestic-flag sales summary, stored and read back."""
    return _gold(spark, source_dir, "gold_sales_by_territory")


def gold_sales_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales summary, stored and read back; shows the months with revenue and growth."""
    stored = _gold(spark, source_dir, "gold_sales_by_month")
    quality.month_coverage(stored).show(120, truncate=False)
    return stored


def gold_product_category_performance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-category sales summary, stored and read back."""
    return _gold(spark, source_dir, "gold_product_category_performance")


def gold_international_vs_domestic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Domestic versus international summary, stored and read back."""
    return _gold(spark, source_dir, "gold_international_vs_domestic")


def gold_build(spark: SparkSession, source_dir: str, scale: float = 1.0,
               warehouse: str | None = None) -> DataFrame:
    """Store silver, then all six gold tables; per-table size checks. Shows the months with revenue and growth."""
    cfg = RunConfig()
    silver_root, run = _silver_run(spark, source_dir, cfg, scale, warehouse)
    run.checks.collect()
    gold_root = _layer(spark, warehouse, "gold")
    checks = pipeline.gold_refresh(spark, pipeline.read_refreshed_silver(spark, silver_root), gold_root, cfg,
                                   scale)
    quality.month_coverage(layer_scan(spark, gold_root, "gold_sales_by_month")).show(120, truncate=False)
    return checks


def full_refresh(spark: SparkSession, source_dir: str, scale: float = 1.0,
                 warehouse: str | None = None) -> DataFrame:
    """Raw files to bronze to silver to gold; sizes of every stored table."""
    return pipeline.full_refresh(spark, source_dir, warehouse or scratch_path(spark, "warehouse"), RunConfig(),
                                 "parquet", scale)


def customer_data_erasure(spark: SparkSession, source_dir: str, customers: list[int] | None = None,
                          warehouse: str | None = None) -> DataFrame:
    """Refresh the warehouse, then erase the personal data of ``customers``, by default of all inactive ones."""
    root = warehouse or scratch_path(spark, "warehouse")
    full_refresh(spark, source_dir, warehouse=root)
    chosen = (erasure.inactive_customers(_raw(spark, source_dir)["raw_customers"]) if customers is None
              else spark.createDataFrame([(c,) for c in customers], "customer_id long"))
    return erasure.erase_customers(spark, root, chosen)


def gold_default_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer revenue and orders summed by segment from the customer gold table."""
    cfg = RunConfig()
    g = gold.gold_sales_by_customer(_star(spark, source_dir, cfg), cfg)
    return measures.default_summary(g, ["customer_segment"],
                                    ["total_revenue_usd", "total_orders"], "customers")


# --------------------------------------------------------------------------- measures

def sales_measures_overall(spark: SparkSession, source_dir: str) -> DataFrame:
    """All seven measures over the whole fact."""
    return reports.sales_measures_overall(_star(spark, source_dir))


def measures_by_year_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures by order year and territory name."""
    return reports.measures_by_year_territory(_star(spark, source_dir))


def measures_by_grain(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures by year and territory, by either, and in total, from one stored summary of orders per day."""
    star = _star(spark, source_dir)
    days = _store(spark, order_days.order_days(star["fact_sales"], ["territory_key"]), "order_days")
    return order_days.measures_at_grains(star, days, ["order_date.year", "territory_name"])


def measures_by_category_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures by category name (through the product) and year."""
    return reports.measures_by_category_year(_star(spark, source_dir))


def measures_by_ship_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures by ship month."""
    return reports.measures_by_ship_month(_star(spark, source_dir))


def measures_filtered(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures by territory for Enterprise and Mid-Market customers in 2023-2024."""
    return reports.measures_filtered(_star(spark, source_dir))


def measures_with_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Category rows plus a recomputed grand total."""
    return reports.measures_with_totals(_star(spark, source_dir))


def measures_by_employee(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures per sales representative."""
    return reports.measures_by_employee(_star(spark, source_dir))


def measures_by_currency(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures per order currency, with local revenue."""
    return reports.measures_by_currency(_star(spark, source_dir))


def measures_by_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures per order status."""
    return reports.measures_by_order_status(_star(spark, source_dir))


def measures_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    """All measures by weekday of the order date."""
    return reports.measures_by_weekday(_star(spark, source_dir))


# --------------------------------------------------------------------------- report

def report_sales_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue, gross profit, orders and margin cards."""
    return reports.sales_kpis(_star(spark, source_dir))


def kpi_display_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The headline cards as display strings."""
    return reports.kpi_display_text(reports.sales_kpis(_star(spark, source_dir)))


def report_revenue_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per calendar month."""
    return reports.revenue_by_month(_star(spark, source_dir))


def report_revenue_by_territory(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per order territory name."""
    return reports.revenue_by_territory(_star(spark, source_dir))


def report_revenue_by_segment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and share per customer segment."""
    return reports.revenue_by_segment(_star(spark, source_dir))


def report_product_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units sold and average order value cards."""
    return reports.product_kpis(_star(spark, source_dir))


def report_revenue_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per product category."""
    return reports.revenue_by_category(_star(spark, source_dir))


def report_top_products(spark: SparkSession, source_dir: str, n: int = 15) -> DataFrame:
    """The top product names by revenue."""
    return reports.top_products(_star(spark, source_dir), n)


def report_product_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Units, revenue and margin per product and category name."""
    return reports.product_detail(_star(spark, source_dir))


def report_revenue_by_country(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue per customer country name."""
    return reports.revenue_by_country(_star(spark, source_dir))


def report_customer_detail(spark: SparkSession, source_dir: str) -> DataFrame:
    """Revenue and orders per company, segment and country."""
    return reports.customer_detail(_star(spark, source_dir))


def sales_report_refresh(spark: SparkSession, source_dir: str, database: str = "sales_silver") -> DataFrame:
    """Every dataset of the sales report, computed from silver tables that are stored once and read by name."""
    root, run = _silver_run(spark, source_dir)
    run.checks.show(truncate=False)
    register_tables(spark, root, silver.SILVER_TABLES, database, {"fact_sales": (silver.FACT_SCHEMA, "year")})
    return reports.all_datasets({t: table_scan(spark, f"{database}.{t}") for t in silver.SILVER_TABLES})


def report_customer_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct company names of the customer dimension."""
    return reports.customer_names(_star(spark, source_dir))
