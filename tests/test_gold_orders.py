"""Distinct orders of the gold tables, with orders that stand in several groups."""

from __future__ import annotations

import random

import pytest

from ledgerloom.plans import cleansing

#: The mark of each group and the columns that make it.
GROUPS = {"_of_flag": ["is_domestic"], "_of_territory": ["is_domestic", "territory_key"],
          "_of_customer": ["is_domestic", "customer_key"], "_of_category": ["category_key"],
          "_of_product": ["category_key", "product_key"], "_of_month": ["year", "_month"],
          "_of_customer_year": ["is_domestic", "customer_key", "year"]}


@pytest.fixture(scope="module")
def fact(spark):
    rng = random.Random(5)
    rows = [(rng.randrange(60), y := rng.choice([2022, 2023]), rng.choice([None, y * 10000 + 101, y * 10000 + 115, y * 10000 + 201]),
             rng.choice([None, 1, 2]), rng.choice([None, True, False]), rng.choice([None, 1, 2]), rng.choice([None, 1, 2, 3]),
             rng.choice([None, 1, 2]), 1, 10.0, 4.0, 6.0) for _ in range(400)]
    return spark.createDataFrame(rows, "order_id long, year int, date_key int, customer_key long, is_domestic boolean, "
                                 "territory_key long, product_key long, category_key long, quantity int, "
                                 "extended_price_usd double, gross_profit_usd double, standard_cost_usd double")


def test_repeats_are_found_by_the_sort_that_the_join_uses(spark):
    rows = spark.createDataFrame([(1, 1, "a"), (1, 1, "a"), (1, 1, None), (1, 1, None), (None, 2, "b"), (None, 2, "b")],
                                 "order_id long, line_id long, note string")
    kept = cleansing._without_repeats(rows, "order_id")
    assert sorted(map(str, kept.collect())) == sorted(map(str, rows.distinct().collect()))
    assert "Aggregate" not in kept._jdf.queryExecution().executedPlan().toString()
