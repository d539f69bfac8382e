"""Numbering of rows that a join has already dealt by their group."""

from __future__ import annotations

import random

from ledgerloom.config import RunConfig
from ledgerloom.operators import keys
from ledgerloom.plans import pipeline
from tests.fixtures import worked_example


def test_numbers_equal_those_of_the_sorted_table(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(-20, 200), rnd.choice([None, 1, 2, 3]), rnd.randint(1, 4)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "grp long, line int, v int")
    here, sorted_table = keys.dense_key_in_place(df, "grp", ["line"], "k"), keys.dense_key(df, ["grp", "line"], "k")
    assert sorted(map(str, here.collect())) == sorted(map(str, sorted_table.collect()))


def test_storing_the_fact_keeps_no_other_copy_of_its_lines(spark, tmp_path, monkeypatch):
    stored, materialize = [], keys.materialize

    def seen(df, name):
        stored.append(df.columns)
        return materialize(df, name)

    monkeypatch.setattr(keys, "materialize", seen)
    pipeline.silver_refresh(spark, worked_example(spark), str(tmp_path), RunConfig())
    assert stored and not any("line_id" in columns for columns in stored)
    fact = pipeline.read_fact(spark, str(tmp_path)).select("sales_key", "order_id", "line_number").collect()
    assert [r.sales_key for r in sorted(fact, key=lambda r: (r.order_id, r.line_number))] == list(range(1, len(fact) + 1))
