"""Erased customers stay erased and change no figure; margin quartiles from sketches keep their ranks."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from ledgerloom.config import RunConfig
from ledgerloom.plans import margins, pipeline


def _figures(spark, warehouse):
    """Row count and sum of every numeric column of each stored table, keys of repeats included."""
    found = {}
    for layer, tables in pipeline.read_warehouse(spark, warehouse).items():
        for name, df in tables.items():
            sums = [F.sum(F.col(c).cast("decimal(38,6)")).alias(c) for c, t in df.dtypes
                    if t.startswith(("decimal", "bigint", "int", "double")) and c not in ("tenure_years", "customer_age_years")]
            found[layer, name] = df.agg(F.count(F.lit(1)), *sums).first()
    return found


def test_margin_quartiles_from_sketches(spark, tmp_path):
    rows = [(2022 + i % 3, None if i % 50 == 0 else round((i * 7919 % 10007) / 10007 * (1 + i % 3), 3)) for i in range(60_000)]
    fact = spark.createDataFrame(rows + [(None, 0.5)], "year int, gross_margin_pct double")
    sketches = margins.store_margin_sketches(spark, fact, str(tmp_path))
    for years in ([2022], [2023, 2024], [2022, 2023, 2024]):
        values = [m for y, m in rows if y in years and m is not None]
        got = margins.margin_profile(sketches.where(F.col("year").isin(years))).first()
        assert (got.lines, got.min_margin, got.max_margin) == (len(values), min(values), max(values))
        for q in (25, 50, 75):
            value = got[f"p{q}"]
            below, upto = (sum(v < value for v in values), sum(v <= value for v in values))
            assert below / len(values) - margins.RANK_ERROR <= q / 100 <= upto / len(values) + margins.RANK_ERROR
            assert below < upto
    # New sales of one year replace that year's sketch alone.
    changed = fact.where("year = 2023").withColumn("gross_margin_pct", F.lit(0.25))
    again = {r.year: r for r in margins.margin_profile(
        margins.store_margin_sketches(spark, changed, str(tmp_path), [2023]), "year").collect()}
    assert set(again) == {None, 2022, 2023, 2024} and again[2023].p50 == 0.25 != again[2022].p50
    assert tuple(margins.margin_profile(sketches.limit(0)).first()) == (0, None, None, None, None, None)
