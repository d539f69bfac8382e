"""Join operators of the star schema.

All joins are equi-joins.  Spark broadcasts reference tables (calendar, exchange rates,
currencies, territories, categories, employees) by their estimated size, which its
``spark.sql.autoBroadcastJoinThreshold`` bounds.  Customer and product dimensions grow with the
business: they are broadcast while their measured size is small and shuffle-joined beyond it.  A
single customer or product may hold a large share of all order lines, so those shuffle
joins split hot keys off (:func:`skew_split_lookup_join`).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def header_line_join(lines: DataFrame, orders: DataFrame, how: str = "inner") -> DataFrame:
    """Lines with their order header; inner drops orphan lines and empty orders.

    Repeated order rows repeat the line, one row per matching header.
    """
    return lines.join(orders, "order_id", how)


def lookup_join(df: DataFrame, dim: DataFrame, on: str | Sequence[str] | None = None,
                cols: Sequence[str] = (), left_on: str | None = None,
                right_on: str | None = None) -> DataFrame:
    """Add dimension attributes; unmatched rows stay, with nulls.

    Either ``on`` (same name on both sides) or ``left_on``/``right_on``.  A
    dimension row repeated for one key repeats the matching rows.
    """
    if on is not None:
        keys = [on] if isinstance(on, str) else list(on)
        return df.join(dim.select(*keys, *cols), keys, "left")
    assert left_on is not None and right_on is not None
    tmp = f"_lk_{right_on}"
    right = dim.select(F.col(right_on).alias(tmp), *cols)
    return df.join(right, F.col(left_on) == F.col(tmp), "left").drop(tmp)


def fx_rate_join(df: DataFrame, rates: DataFrame, date_col: str = "order_date",
                 currency_col: str = "currency_code", out: str = "exchange_rate") -> DataFrame:
    """Left join the day's rate on exact (date, currency) text.

    Not an as-of join: a missing day stays unmatched, and every rate row of a
    (day, currency) gives its own output row.
    """
    r = rates.select(F.col("rate_date").alias("_fx_date"), F.col("to_currency").alias("_fx_ccy"),
                     F.col("exchange_rate").alias(out))
    cond = (F.col(date_col) == F.col("_fx_date")) & (F.col(currency_col) == F.col("_fx_ccy"))
    return df.join(r, cond, "left").drop("_fx_date", "_fx_ccy")


def aggregate_join_back(df: DataFrame, agg: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Attach a per-group result to its owner rows (null-safe on the keys)."""
    keys = [on] if isinstance(on, str) else list(on)
    renamed = agg
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_jb_{k}")
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_jb_{k}"))
        cond = c if cond is None else cond & c
    out = df.join(renamed, cond, "left")
    return out.drop(*[f"_jb_{k}" for k in keys])


# Share of sampled rows at which a key counts as hot, and the sample fraction.
HOT_KEY_SHARE = 0.01
HOT_KEY_SAMPLE = 0.01
# The most bytes of dimension rows that are broadcast.
BROADCAST_BYTES = 64 << 20


def row_bytes(df: DataFrame) -> int:
    """Measured size of the rows: 8 bytes a value, the length of each text, 16 bytes a row."""
    texts = [F.coalesce(F.octet_length(n), F.lit(0)) for n, t in df.dtypes if t == "string"]
    width = sum(texts, F.lit(16 + 8 * len(df.columns)))
    return int(df.agg(F.sum(width.cast("long"))).first()[0] or 0)


def hot_keys(df: DataFrame, key: str, share: float = HOT_KEY_SHARE,
             fraction: float = HOT_KEY_SAMPLE, seed: int = 17) -> list:
    """Keys holding at least ``share`` of a sample of ``df``: at most ``1 / share`` values.

    The sample only nominates candidates; no row is dropped anywhere.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=fraction, seed=seed)
    counts = sample.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    floor = max(2.0, share * total)
    return [r[key] for r in counts.where(F.col("_n") >= F.lit(floor))
            .orderBy(F.col("_n").desc()).limit(int(1 / share)).collect()]


def skew_split_lookup_join(df: DataFrame, dim: DataFrame, on: str, cols: Sequence[str],
                           how: str = "left", share: float = HOT_KEY_SHARE,
                           fraction: float = HOT_KEY_SAMPLE,
                           max_hot_bytes: int = BROADCAST_BYTES,
                           broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """A dimension join that keeps keys holding a large share of ``df`` off the shuffle.

    A dimension of at most ``broadcast_bytes`` is broadcast whole, so nothing shuffles.
    For a larger one, rows whose key is hot (nominated on a sample; at most ``1 / share``
    keys) join the dimension rows of those keys by broadcast, once these are checked to
    take at most ``max_hot_bytes``; every other row, null keys
    included, takes the ordinary shuffle join.  The two parts are disjoint and
    together hold every row.  Without hot keys, or past the size check, this is
    the plain join.  ``how`` is ``"left"`` or ``"inner"``.
    """
    right = dim.select(on, *cols)
    if row_bytes(right) <= broadcast_bytes:
        return df.join(F.broadcast(right), on, how)
    hot = hot_keys(df, on, share, fraction)
    if not hot:
        return df.join(right, on, how)
    is_hot = F.col(on).isin(hot)
    hot_dim = right.where(is_hot)
    if row_bytes(hot_dim) > max_hot_bytes:
        return df.join(right, on, how)
    not_hot = F.col(on).isNull() | ~is_hot
    hot_rows = df.where(is_hot).join(F.broadcast(hot_dim), on, how)
    cold_rows = df.where(not_hot).join(right.where(not_hot), on, how)
    return hot_rows.unionByName(cold_rows)
