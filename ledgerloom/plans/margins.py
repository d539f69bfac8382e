"""Spread of line margins for any set of order years, from one stored sketch per year.

A sketch holds a bounded sample of a year's margins that still tells their ranks, and sketches
of several years merge into one.  So quartiles over any years need no second look at the
fact, and new sales change only the sketches of their own years.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.plans.arrivals import in_years
from ledgerloom.sources.files import layer_scan, partitioned_write

#: Size of a sketch, and how far a quartile's true rank may lie from the stated one, as a share of all lines.
SKETCH_SIZE, RANK_ERROR = 800, 0.01
SKETCH_SCHEMA = "lines long, min_margin double, max_margin double, sketch binary, year int"


def margin_sketches(fact: DataFrame) -> DataFrame:
    """One row per order year: lines with a margin, the extremes and a sketch of the margins."""
    margin = F.col("gross_margin_pct")
    return fact.where(margin.isNotNull()).groupBy("year").agg(
        F.count(margin).alias("lines"), F.min(margin).alias("min_margin"), F.max(margin).alias("max_margin"),
        F.kll_sketch_agg_double(margin, SKETCH_SIZE).alias("sketch"))


def store_margin_sketches(spark: SparkSession, fact: DataFrame, root: str,
                          years: Sequence[int | None] | None = None) -> DataFrame:
    """Store the sketches of all years, or replace those of ``years`` only; returns all stored ones."""
    rows = fact if years is None else fact.where(in_years(F.col("year"), years))
    partitioned_write(margin_sketches(rows), root, "margin_sketches", ["year"], keep_others=years is not None)
    return layer_scan(spark, root, "margin_sketches", schema=SKETCH_SCHEMA)


def margin_profile(sketches: DataFrame, *by: str) -> DataFrame:
    """Lines, extremes and quartiles of the sketches together, or for each value of ``by``.

    Quartiles are margins that occur, with ranks within ``RANK_ERROR``; all are null without lines.
    """
    merged = sketches.groupBy(*by).agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("lines"), F.min("min_margin").alias("min_margin"),
        F.max("max_margin").alias("max_margin"), F.kll_merge_agg_double("sketch").alias("sketch"))
    quartiles = [F.when(F.col("lines") > 0, F.kll_sketch_get_quantile_double("sketch", F.lit(q / 100))).alias(f"p{q}")
                 for q in (25, 50, 75)]
    return merged.select(*by, "lines", "min_margin", *quartiles, "max_margin")
