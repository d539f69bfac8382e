"""Large CSV files with line breaks inside quoted text, read by several tasks.

Spark's own reader gives such a file to one task, because a line break in the middle of the
file may or may not end a record.  That depends on whether the quotes before it are closed,
which an even number of them tells.  So quotes are counted in every byte range, the counts
are summed in file order, and each range then knows whether it begins inside quoted text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Every physical line with its file, byte range, place and number of quotes."""
    text = spark.read.text(path, lineSep="\n")
    return text.select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range"),
                       F.monotonically_increasing_id().alias("place"),
                       (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))).alias("quotes"))


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of header CSV files as text, without the headers: column record.

    Only records of several lines are moved a second time, to join their lines.
    """
    lines = _lines(spark, path)
    earlier_ranges = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    # One row per byte range.
    ranges = lines.groupBy("file", "range").agg(F.sum("quotes").alias("all")).select(
        "file", "range", F.coalesce(F.sum("all").over(earlier_ranges), F.lit(0)).alias("before"))
    so_far = Window.partitionBy("file", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    counted = lines.join(ranges, ["file", "range"]).withColumn("total", F.col("before") + F.sum("quotes").over(so_far))
    begins, ends = (F.col("total") - F.col("quotes")) % 2 == 0, F.col("total") % 2 == 0
    first = (F.col("range") == 0) & (F.row_number().over(Window.partitionBy("file", "range").orderBy("place")) == 1)
    opener = F.when(begins & ~ends, F.struct("range", "place"))
    placed = counted.select("file", "range", "place", "value", (begins & ends).alias("whole"), first.alias("header"),
                            opener.alias("opener"), F.last(opener, ignorenulls=True).over(so_far).alias("opened"))
    whole = placed.where("whole and not header").select(F.col("value").alias("record"))
    # A line belongs to the record that was opened last, in its own range or in one before.
    carried = placed.groupBy("file", "range").agg(F.max("opener").alias("last")).select(
        "file", "range", F.last("last", ignorenulls=True).over(earlier_ranges).alias("carried"))
    parts = placed.where("not whole").join(carried, ["file", "range"])
    joined = (parts.groupBy("file", F.coalesce("opened", "carried").alias("opened")).agg(
        F.sort_array(F.collect_list(F.struct("range", "place", "value"))).alias("lines"), F.max("header").alias("header"))
        .where("not header").select(F.array_join("lines.value", "\n").alias("record")))
    return whole.unionByName(joined).select(F.regexp_replace("record", "\r$", "").alias("record")).where("record != ''")


def split_csv_scan(spark: SparkSession, path: str, schema: T.StructType, options: Mapping[str, str]) -> DataFrame:
    """Header CSV files of any size with the declared schema; line breaks in quoted text are kept."""
    parsed = F.from_csv("record", schema.toDDL(),
                        {**options, "header": "false", "multiLine": "true", "lineSep": "\n"})
    return csv_records(spark, path).select(parsed.alias("row")).select("row.*")
