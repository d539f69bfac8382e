"""One CSV file cut into many byte ranges, in the middle of quoted text and of characters."""

from __future__ import annotations

import csv
import random

import pytest

from ledgerloom.sources.files import CSV_READ_OPTIONS, csv_scan
from ledgerloom.sources.split_csv import split_csv_scan
from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("note", T.StringType()), T.StructField("more", T.StringType())])


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_ranges_lose_nothing(spark, tmp_path, line_end):
    rng, path = random.Random(2), str(tmp_path / "notes.csv")
    # Notes made up to hold what a reader could take for the end of a record.
    pieces = ["\n", "\n\n", ",", '"', '""', "é漢", " ", "word", '"\n"', "\r\n", "1,2\n3,"]
    rows = [(k, "".join(rng.choices(pieces, k=rng.choice([1, 3, 60]))), rng.choice(["", "x", "two\nlines"])) for k in range(600)]
    with open(path, "w", encoding="utf-8", newline="") as f:
        out = csv.writer(f, lineterminator=line_end)
        out.writerow(["id", "note", "more"])
        out.writerows(rows)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    try:
        read = split_csv_scan(spark, path, SCHEMA, CSV_READ_OPTIONS)
        assert spark.read.text(path, lineSep="\n").rdd.getNumPartitions() > 20
        got = sorted(map(tuple, read.collect()))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
        spark.conf.unset("spark.sql.files.openCostInBytes")
    assert got == [(k, note, more or None) for k, note, more in rows]
    if line_end == "\n":  # the plain reader shortens line breaks in files that end lines otherwise
        assert got == sorted(map(tuple, csv_scan(spark, path, SCHEMA, multi_line=True).collect()))
