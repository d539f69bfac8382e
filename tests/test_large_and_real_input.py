"""Inputs as production delivers them, and values and groups of a size that tests rarely reach."""

from __future__ import annotations

import datetime as dt
import glob

from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators.aggregates import share_of_total
from ledgerloom.operators.keys import exact_lower_percentiles
from ledgerloom.sources.files import partitioned_write, raw_scan
from ledgerloom.streaming.monthly_revenue import line_stream


def test_production_csv_keeps_its_timestamps(spark, tmp_path):
    folder = tmp_path / "Products"
    folder.mkdir()
    (folder / "raw_product_categories.csv").write_text(
        "category_id,category_name,category_desc,is_capital_equip,created_at\n"
        '1,"Lathes, large",Turning,True,2026-03-01 20:26:44\n'
        "2,Inserts,,False,2026-03-01T20:26:44.000001Z\n", encoding="utf-8")
    rows = raw_scan(spark, str(tmp_path), "raw_product_categories", "csv").orderBy("category_id").collect()
    assert [r.category_name for r in rows] == ["Lathes, large", "Inserts"]
    assert [r.category_desc for r in rows] == ["Turning", None]
    assert [r.created_at for r in rows] == [dt.datetime(2026, 3, 1, 20, 26, 44), dt.datetime(2026, 3, 1, 20, 26, 44, 1)]


def test_totals_beyond_64_bits(spark):
    one = 9e13  # dollars; its cents fit a double exactly, a few thousand of them exceed 64 bits
    sums = (spark.range(3000).select((F.col("id") % 2).alias("g"), F.lit(one).alias("v"))
            .groupBy("g").agg(money.sum_cents("v").alias("c")))
    rows = sums.withColumn("usd", money.cents_to_money("c")).withColumn("share", share_of_total("usd")).collect()
    assert [int(r.c) for r in rows] == [1500 * int(one) * 100] * 2
    assert [r.share for r in rows] == [0.5, 0.5]


def test_percentiles_when_most_values_are_equal(spark):
    values = [7] * 600 + list(range(1000, 1400))
    df = spark.createDataFrame([(v,) for v in values] + [(None,)], "v long")
    n, found = exact_lower_percentiles(df, "v", [0.25, 0.5, 0.6, 0.75, 1.0])
    assert (n, found) == (1000, [7, 7, 7, 1149, 1399])


def test_one_partition_value_is_written_by_several_tasks(spark, tmp_path):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = spark.range(4000).select("id", F.lit(2023).alias("year"))
        path = partitioned_write(df, str(tmp_path), "t", ["year"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(glob.glob(f"{path}/year=2023/*.parquet")) > 2
    assert spark.read.parquet(path).count() == 4000


def test_lines_stream_from_a_file_or_a_folder(spark, tmp_path, data_dir):
    table = f"{data_dir}/sf0.001/raw_sales_order_lines.parquet"
    folder = str(tmp_path / "lines.parquet")
    spark.read.parquet(table).repartition(3).write.parquet(folder)
    counts = []
    for k, path in enumerate((table, folder)):
        query = (line_stream(spark, path).writeStream.format("memory").queryName(f"lines_{k}")
                 .option("checkpointLocation", str(tmp_path / f"ck{k}")).trigger(availableNow=True).start())
        query.awaitTermination()
        counts.append(spark.table(f"lines_{k}").count())
    assert counts == [spark.read.parquet(table).count()] * 2
