"""Find passages of benchmark items in documents, with DataFrame functions only.

A window is ten consecutive words of an item; a shorter item is one window.  Every
occurrence of a window in a document is found, yet only a part of the document's word
runs is looked up.  Any ten words in a row hold a run of six that starts at a multiple of
five, so a document sends its six-word runs at every fifth place (the *anchors*), and the
benchmark offers the hashes of all six-word runs inside its windows.  An anchor that hits
carries the words around it, and those are compared with whole windows, word by word.
Shorter windows use a step and run length of their own by the same rule.

The hashes and windows are broadcast while their stored size is under ``BROADCAST_BYTES``;
a larger benchmark is joined by shuffling instead.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.session import materialize

WINDOW_WORDS = 10
BROADCAST_BYTES = 64 << 20

_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def plain_words(text: Column) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters; null has none."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER), _SEPARATORS), "")


def _step(length: int) -> int:
    return (length + 1) // 2


def _runs(words: Column, size: int, step: int, made) -> Column:
    """``made(place)`` for every ``step``-th run of ``size`` words."""
    places = F.sequence(F.lit(0), F.greatest(F.size(words) - size, F.lit(0)), F.lit(step))
    return F.transform(F.when(F.size(words) >= size, places).otherwise(F.array().cast("array<int>")), made)


def _windows(benchmark: DataFrame) -> DataFrame:
    """Distinct windows of each item: item_id, length, window (its words)."""
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    length = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    return items.select("item_id", length.alias("length"), F.explode(F.transform(
        F.sequence(F.lit(1), F.size("words") - length + 1), lambda at: F.slice("words", at, length))).alias("window")
    ).distinct()


def _join_ready(table: DataFrame, text_bytes: Column) -> DataFrame:
    """Marked for broadcast if its rows are proven small, else left to a shuffle join."""
    size = table.agg(F.coalesce(F.sum(text_bytes + 32), F.lit(0))).first()[0]
    return F.broadcast(table) if size <= BROADCAST_BYTES else table


def _anchors(words: Column, length: int) -> Column:
    """Every anchor of a document for windows of ``length`` words, with the words around it."""
    step = _step(length)
    size = length - step + 1
    return _runs(words, size, step, lambda at: F.struct(
        F.lit(length).alias("length"), at.alias("at"),
        F.xxhash64(F.lit(length), F.slice(words, at + 1, size)).alias("run"),
        F.slice(words, F.greatest(at - step + 2, F.lit(1)), F.least(at, F.lit(step - 1)) + length).alias("around")))


def _window_runs(windows: DataFrame, length: int) -> DataFrame:
    """Every run that an anchor could meet inside the windows of ``length`` words."""
    size = length - _step(length) + 1
    return windows.where(F.col("length") == length).select(F.explode(_runs(
        F.col("window"), size, 1, lambda at: F.xxhash64(F.lit(length), F.slice("window", at + 1, size)))).alias("run"))


def _covered(spans: Column) -> Column:
    """Number of words inside at least one of the (start, length) spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))
    return F.aggregate(F.array_sort(spans), start, lambda seen, s: F.struct(
        (seen["n"] + F.greatest(s["start"] + s["length"] - F.greatest(s["start"], seen["end"]), F.lit(0))).alias("n"),
        F.greatest(seen["end"], s["start"] + s["length"]).alias("end")))["n"]


def benchmark_overlap(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of every document lies inside passages of the benchmark.

    Returns doc_id, n_words, n_hit (words inside an occurring window), n_items (items
    with such windows), items_sha256 (of their ids, sorted as strings and joined with
    commas), contaminated (n_hit > 0) and spans (start word and length of each
    occurrence).  Null and empty texts have no words; items without words and an empty
    benchmark match nothing; rows that repeat a doc_id count as one document.
    """
    windows = materialize(_windows(benchmark), "windows")
    lengths = [r[0] for r in windows.select("length").distinct().orderBy("length").collect()]
    runs = [_window_runs(windows, n) for n in lengths]
    counted = documents.select("doc_id", plain_words(F.col("text")).alias("words"))
    # One row per document keeps its word count, also where no anchor hits.
    none = F.struct(F.lit(None).cast("int").alias("length"), F.size("words").alias("at"),
                    F.lit(None).cast("long").alias("run"), F.array().cast("array<string>").alias("around"))
    sent = counted.select("doc_id", F.explode(F.concat(
        F.array(none), *(_anchors(F.col("words"), n) for n in lengths))).alias("a")).select("doc_id", "a.*")
    if lengths:
        known = reduce(DataFrame.union, runs).distinct().withColumn("known", F.lit(True))
        sent = (sent.join(_join_ready(known, F.lit(8)), "run", "left")
                .where("known or length is null"))
    before = F.least("at", (F.col("length") + 1).cast("int") / 2 - 1).cast("int")
    tried = sent.select("doc_id", "length", "at", F.explode_outer(F.when(F.col("length").isNotNull(), F.transform(
        F.sequence(F.lit(0), before), lambda k: F.struct(
            (F.col("at") - before + k).alias("start"), F.slice("around", k + 1, F.col("length")).alias("window"))))
    ).alias("w")).select("doc_id", "length", "at", "w.*")
    text_bytes = F.length(F.array_join("window", " "))
    found = tried.join(_join_ready(windows, text_bytes), ["length", "window"], "left")
    hit = F.col("item_id").isNotNull()
    item_ids = F.array_sort(F.collect_set(F.col("item_id").cast("string")))
    return (found.groupBy("doc_id")
            .agg(F.max(F.when(F.col("length").isNull(), F.col("at"))).cast("long").alias("n_words"),
                 F.collect_set(F.when(hit, F.struct("start", "length"))).alias("spans"), item_ids.alias("items"))
            .select("doc_id", "n_words", _covered(F.col("spans")).cast("long").alias("n_hit"),
                    F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                    (F.size("spans") > 0).alias("contaminated"), "spans"))


def without_benchmark(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage, whole and with all their columns."""
    leaked = materialize(benchmark_overlap(documents, benchmark).where("contaminated").select("doc_id"), "leaked")
    return documents.join(leaked, "doc_id", "left_anti").select(documents.columns)


def documents_benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Overlap of every row of ``documents`` with the ``benchmark`` table."""
    return benchmark_overlap(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             spark.read.parquet(f"{source_dir}/benchmark.parquet")).drop("spans")
