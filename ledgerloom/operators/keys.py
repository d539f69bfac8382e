"""Dense numbering and ranking without funnelling rows through one task.

A window with ``orderBy`` but no ``partitionBy`` runs in a single partition.
These operators instead range-partition the rows on the sort key and write them to a table
in the shared folder, so retries and recomputation see the same ranges.  The ranges are
counted, and a prefix sum over that small table gives the offset of each.  Keys need one
shuffle: a row's place in its sorted range is stored with it, and adding the offset is a
map-only pass.  Equal sort keys always fall in the same range, so ranks with ties stay exact.

``bounded=True`` is for tables whose size is fixed by the business (a dozen
territories, ten currencies); those are numbered with a plain window.  All others
take the distributed method at every size.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import materialize, shuffle_partitions

_BUCKET = "_range_bucket"
_OFFSET = "_range_offset"
_PLACE = "_range_place"
#: Spark's increasing ids hold the partition above these bits and the row's place in it below.
_PLACE_BITS = 33


def _sort_cols(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order_by]


def _bucketed(df: DataFrame, order_by: Sequence[Column | str], buckets: int | None) -> DataFrame:
    """Rows range-partitioned on the sort key, each tagged with its bucket, materialised."""
    n = buckets or shuffle_partitions(df.sparkSession)
    staged = df.repartitionByRange(n, *_sort_cols(order_by)).withColumn(
        _BUCKET, F.spark_partition_id())
    return materialize(staged, "range-buckets")


def _numbered(df: DataFrame, order_by: Sequence[Column | str], out: str, buckets: int | None,
              ties: Sequence[str] = ()) -> DataFrame:
    """Number rows by their place in a sorted range plus the rows of all ranges before it.

    The columns ``ties`` serve the order alone and are not stored.
    """
    order = _sort_cols(order_by)
    ranges = df.repartitionByRange(buckets, *order) if buckets else df.repartitionByRange(*order)
    staged = materialize(ranges.sortWithinPartitions(*order).withColumn(_PLACE, F.monotonically_increasing_id()).drop(*ties),
                         "sorted-ranges")
    bucket = F.shiftright(_PLACE, _PLACE_BITS)
    counts = staged.groupBy(bucket.alias(_BUCKET)).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(_BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias(_OFFSET))
    # One row per range, at most the session's shuffle width: this side has a known, small size.
    place = F.col(_PLACE).bitwiseAND((1 << _PLACE_BITS) - 1)
    return (staged.withColumn(_BUCKET, bucket).join(F.broadcast(offsets), _BUCKET)
            .withColumn(out, (F.col(_OFFSET) + place + 1).cast(T.LongType()))
            .drop(_BUCKET, _OFFSET, _PLACE))


def _row_hashes(df: DataFrame) -> list[Column]:
    """Two independent hashes of the whole row."""
    cols = [F.col(c) for c in df.columns]
    return [F.xxhash64(*cols), F.hash(*cols)]


def dense_key(df: DataFrame, order_by: Sequence[Column | str], out: str,
              bounded: bool = False, buckets: int | None = None) -> DataFrame:
    """Add ``out`` = 1..N in ``order_by`` order; rows with equal keys in any order.

    Rows with equal keys are ordered by hashes of the whole row, so every
    recomputation gives every distinct row the same number (only identical
    copies may trade numbers, which nothing can observe).
    """
    h1, h2 = _row_hashes(df)
    if bounded:
        w = Window.orderBy(*_sort_cols(order_by), h1, h2)
        return df.withColumn(out, F.row_number().over(w).cast(T.LongType()))
    staged = df.withColumn("_h1", h1).withColumn("_h2", h2)
    ties = ["_h1", "_h2"]
    return _numbered(staged, [*order_by, *ties], out, buckets, ties)


def dense_key_in_place(df: DataFrame, group: str, order_by: Sequence[Column | str], out: str) -> DataFrame:
    """The numbers of :func:`dense_key` by ``group``, then ``order_by``, for rows that are dealt by ``group``.

    Rows that a join by ``group`` has brought together are numbered where they are: by their
    place in the group plus the rows of all groups before it.  Only one count per group is
    sorted across tasks, so wide rows are neither shuffled nor stored for their numbers.  The rows are
    computed twice, and ``group`` must not be null.
    """
    placed = Window.partitionBy(group).orderBy(*_sort_cols(order_by), *_row_hashes(df))
    sizes = materialize(df.groupBy(group).agg(F.count(F.lit(1)).alias("_n")), "group-sizes")
    before = prefix_sum(sizes, [group], "_n", "_before").select(group, "_before")
    return (df.withColumn(_PLACE, F.row_number().over(placed)).join(before, group)
            .withColumn(out, (F.col("_before") + F.col(_PLACE)).cast(T.LongType())).drop("_before", _PLACE))


def rank_by(df: DataFrame, col: str, out: str, descending: bool = True,
            bounded: bool = False) -> DataFrame:
    """Add ``out`` = 1 + number of rows whose ``col`` comes strictly before.

    Ties share a rank and leave gaps, as SQL ``rank()``; nulls come last.  For
    large inputs the rows are counted per distinct value (map-side partial
    aggregation absorbs a huge tie group), the counts are prefix-summed in
    value order, and each row takes its value's rank by a join.
    """
    order = F.col(col).desc_nulls_last() if descending else F.col(col).asc_nulls_last()
    if bounded:
        return df.withColumn(out, F.rank().over(Window.orderBy(order)).cast(T.LongType()))
    values = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    before = prefix_sum(values, [order], "_n", "_before")
    ranks = before.select(F.col(col).alias("_rank_value"),
                          (F.col("_before") + 1).cast(T.LongType()).alias(out))
    joined = df.join(ranks, F.col(col).eqNullSafe(F.col("_rank_value")), "left")
    return joined.drop("_rank_value")


def lower_percentile_positions(n: int, ps: Sequence[float]) -> list[int]:
    """1-based positions ``ceil(p * n)`` (at least 1), computed exactly."""
    return [max(1, math.ceil(Fraction(str(p)) * n)) for p in ps]


def exact_lower_percentiles(df: DataFrame, col: str, ps: Sequence[float]) -> tuple[int, list]:
    """Observed values at positions ``ceil(p * n)`` of ``col`` in ascending order.

    The smallest value ``v`` with at least ``p`` of the non-null values at or
    below ``v``; never interpolated.  Returns ``(n, values)``; values are
    ``None`` when ``n`` is 0.  Rows are counted per distinct value first, so a value
    that most rows share is one row afterwards; only the requested values reach the driver.
    """
    counted = materialize(df.select(F.col(col).alias("_v")).where(F.col("_v").isNotNull())
                          .groupBy("_v").agg(F.count(F.lit(1)).alias("_n")), "value-counts")
    n = int(counted.agg(F.sum("_n")).first()[0] or 0)
    if n == 0:
        return 0, [None for _ in ps]
    targets = lower_percentile_positions(n, ps)
    at = F.explode(F.array(*(F.lit(t) for t in sorted(set(targets))))).alias("_at")
    placed = prefix_sum(counted, ["_v"], "_n", "_before").select("_v", "_n", "_before", at)
    found = {r["_at"]: r["_v"] for r in placed.where(
        (F.col("_at") > F.col("_before")) & (F.col("_at") <= F.col("_before") + F.col("_n"))).collect()}
    return n, [found[t] for t in targets]


def approx_lower_percentiles(df: DataFrame, col: str, ps: Sequence[float],
                             accuracy: int = 100_000) -> tuple[int, list]:
    """Approximate thresholds from a bounded-size sketch; values are observed ones.

    The rank error is at most ``n / accuracy``.
    """
    row = df.agg(F.count(F.col(col)).alias("n"),
                 F.percentile_approx(F.col(col), list(ps), accuracy).alias("q")).first()
    n = int(row["n"])
    if n == 0:
        return 0, [None for _ in ps]
    return n, list(row["q"])


def prefix_sum(df: DataFrame, order_by: Sequence[Column | str], value: str, out: str,
               buckets: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``value`` over all rows before this one in ``order_by`` order.

    Exclusive running total, distributed like :func:`dense_key`.  Exact when
    ``value`` is a decimal, so consecutive intervals ``[out, out + value)``
    tile ``[0, total)`` without gaps or overlaps.
    """
    zero = F.lit(0).cast(df.schema[value].dataType)
    staged = _bucketed(df, order_by, buckets)
    sums = staged.groupBy(_BUCKET).agg(F.sum(value).alias("_s"))
    before = Window.orderBy(_BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(_BUCKET, F.coalesce(F.sum("_s").over(before), zero).alias(_OFFSET))
    within = (Window.partitionBy(_BUCKET).orderBy(*_sort_cols(order_by))
              .rowsBetween(Window.unboundedPreceding, -1))
    return (staged.join(F.broadcast(offsets), _BUCKET)
            .withColumn(out, F.col(_OFFSET) + F.coalesce(F.sum(value).over(within), zero))
            .drop(_BUCKET, _OFFSET))
