"""Weighted sampling with replacement, distributed and repeatable.

Each row owns the interval ``[start, start + weight)`` of ``[0, total)``,
built from an exact decimal prefix sum.  Draw ``i`` is a uniform point from a
seeded 64-bit hash of ``(seed, i)``; it selects the row whose interval holds
it.  The lookup is an equi-join on a coarse *cell* of ``[0, total)``: every
interval is listed under each cell it overlaps, so a heavy row is spread over
many cells and no cell holds more than a few intervals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators.keys import prefix_sum

WEIGHT = T.DecimalType(30, 9)
_STEP = "0.000000001"
_UNIT = 2 ** 53


def latest_value(df: DataFrame, key: str, value: str, order: str = "created_at") -> DataFrame:
    """One row per ``key`` with ``value`` from its row with the greatest ``order``."""
    return df.groupBy(key).agg(F.max_by(value, order).alias(value))


def weighted_sample(df: DataFrame, key: str, weight: str, n: int, seed: int = 42) -> DataFrame:
    """Draw ``n`` keys with replacement, each with probability weight / total.

    Returns ``draw_id`` (1..n) and ``key``; rows with weight 0 are never drawn.
    The same seed and input give the same draws.
    """
    spark = df.sparkSession
    w = (df.select(key, F.col(weight).cast(WEIGHT).alias("_w"))
         .where(F.col("_w") > 0))
    stats = w.agg(F.count(F.lit(1)).alias("k"), F.sum("_w").alias("total")).first()
    k, total = int(stats["k"]), stats["total"]
    if k == 0 or n <= 0:
        schema = T.StructType([T.StructField("draw_id", T.LongType()),
                               T.StructField(key, df.schema[key].dataType)])
        return spark.createDataFrame([], schema)
    cells = k
    iv = (prefix_sum(w, [key], "_w", "_lo").withColumn("_lo", F.col("_lo").cast(WEIGHT))
          .withColumn("_hi", F.col("_lo") + F.col("_w")))
    tot = F.lit(total).cast(WEIGHT)

    def cell(x: F.Column) -> F.Column:
        return F.least(F.floor(x * F.lit(cells) / tot).cast("long"), F.lit(cells - 1))

    listed = iv.select(key, "_lo", "_hi",
                       F.explode(F.sequence(cell(F.col("_lo")), cell(F.col("_hi"))))
                       .alias("_cell"))
    frac = (F.pmod(F.xxhash64(F.lit(seed), F.col("id")), F.lit(_UNIT)).cast(T.DecimalType(20, 0))
            / F.lit(_UNIT).cast(T.DecimalType(20, 0)))
    draws = (spark.range(1, n + 1)
             .select(F.col("id").alias("draw_id"),
                     F.least((frac * tot).cast(WEIGHT), tot - F.lit(_STEP).cast(WEIGHT)).alias("_u"))
             .withColumn("_cell", cell(F.col("_u"))))
    hit = draws.join(listed, "_cell").where((F.col("_u") >= F.col("_lo")) & (F.col("_u") < F.col("_hi")))
    return hit.select("draw_id", key)
