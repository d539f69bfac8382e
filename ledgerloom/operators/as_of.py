"""As-of join: each row with the record of its key that was in force on the row's day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(rows: DataFrame, records: DataFrame, key: str, day: str, since: str, version: str,
               out: str = "record", span: str = "year") -> DataFrame:
    """Add ``out``: the last record, by ``since`` and then ``version``, that begins on or before ``day``.

    Rows and records are merged in date order and the latest record is carried forward.  A
    key's history is split into spans of time, each sorted by a task of its own; what a span
    begins with comes from a summary of one row per key and span.  Rows without a key, or
    before its first record, get null.
    """
    place = {"_key": F.col(key), "_span": F.trunc("_day", span)}
    marks = records.select(F.col(since).alias("_day"), F.col(version).alias("_version"),
                           F.struct(*records.columns).alias("_record"), F.lit(None).alias("_row"), key)
    events = rows.select(F.col(day).alias("_day"), F.lit(None).alias("_version"), F.lit(None).alias("_record"),
                         F.struct(*rows.columns).alias("_row"), key)
    both = marks.where(F.col(key).isNotNull()).unionByName(events).select(
        "*", *[c.alias(n) for n, c in place.items()])
    in_span = (Window.partitionBy("_key", "_span").orderBy("_day", F.col("_row").isNotNull(), "_version")
               .rowsBetween(Window.unboundedPreceding, 0))
    spans = both.groupBy("_key", "_span").agg(
        F.max_by("_record", F.when(F.col("_record").isNotNull(), F.struct("_day", "_version"))).alias("_record"))
    earlier = Window.partitionBy("_key").orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = spans.select("_key", "_span", F.last("_record", ignorenulls=True).over(earlier).alias("_carried"))
    merged = both.withColumn("_record", F.last("_record", ignorenulls=True).over(in_span)).where("_row is not null")
    return (merged.join(carried, ["_key", "_span"], "left")
            .select("_row.*", F.coalesce("_record", "_carried").alias(out)))
