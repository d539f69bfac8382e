"""Operators against brute-force versions on small built rows, odd rows included."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import money
from ledgerloom.operators.keys import (approx_lower_percentiles, dense_key,
                                       exact_lower_percentiles, prefix_sum, rank_by)
from ledgerloom.operators.orders import assign_from_pool, order_fulfilment
from ledgerloom.operators.sampling import weighted_sample
from ledgerloom.plans import quality


def test_dense_key_matches_global_numbering(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(-50, 400), rnd.randint(1, 3), i) for i in range(3000)]
    rows += [(None, 1, 5000), (None, 2, 5001)]  # null keys sort first
    rows += [(77, 2, 6000 + i) for i in range(1500)]  # one large group of equal keys
    df = spark.createDataFrame(rows, "a long, b int, id long")
    for limit in (0, 10_000):  # distributed, then single task behind the size check
        got = dense_key(df, ["a", "b"], "k", buckets=7).collect()
        assert sorted(r["k"] for r in got) == list(range(1, len(rows) + 1))
        by_key = sorted(got, key=lambda r: r["k"])
        keys = [(r["a"] is not None, r["a"] if r["a"] is not None else 0, r["b"]) for r in by_key]
        assert keys == sorted(keys)


def test_rank_by_has_sql_rank_semantics(spark):
    vals = [5, 3, 3, 9, 9, 9, 1, 0, 3] + [4] * 500
    df = spark.createDataFrame([(v,) for v in vals], "v long")
    for limit in (0, 10_000):
        got = rank_by(df, "v", "r").collect()
        assert len(got) == len(vals)
        for r in got:
            assert r["r"] == 1 + sum(1 for v in vals if v > r["v"])
    asc = rank_by(df, "v", "r", descending=False).collect()
    for r in asc:
        assert r["r"] == 1 + sum(1 for v in vals if v < r["v"])


def test_exact_lower_percentiles(spark):
    rnd = random.Random(3)
    vals = [Decimal(rnd.randint(0, 10_000)) / 100 for _ in range(997)] + [None]
    df = spark.createDataFrame([(v,) for v in vals], "v decimal(18,2)")
    s = sorted(v for v in vals if v is not None)
    for limit in (0, 10_000):
        n, (p60, p90) = exact_lower_percentiles(df, "v", [0.6, 0.9])
        assert n == len(s)
        assert p60 == s[math.ceil(0.6 * n) - 1] and p90 == s[math.ceil(0.9 * n) - 1]
    n_a, (a60, _a90) = approx_lower_percentiles(df, "v", [0.6, 0.9])
    assert n_a == n and a60 in s
    pos = [i + 1 for i, v in enumerate(s) if v == a60]
    assert min(abs(p - math.ceil(0.6 * n)) for p in pos) <= 0.001 * n + 1


def test_percentiles_of_empty_input(spark):
    df = spark.createDataFrame([], "v double")
    assert exact_lower_percentiles(df, "v", [0.5]) == (0, [None])


def test_prefix_sum_tiles_the_total(spark):
    rows = [(i, Decimal(i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "k long, w decimal(30,9)")
    for limit in (0, 10_000):
        got = sorted(prefix_sum(df, ["k"], "w", "lo", buckets=4).collect(),
                     key=lambda r: r["k"])
        acc = Decimal(0)
        for r in got:
            assert r["lo"] == acc
            acc += r["w"]


def test_weighted_sample_is_exact_size_and_proportional(spark):
    weights = {1: 1.0, 2: 3.0, 3: 0.0, 4: 6.0, 5: 40.0}
    df = spark.createDataFrame(list(weights.items()), "customer_id long, w double")
    n = 20_000
    draws = weighted_sample(df, "customer_id", "w", n, seed=11).collect()
    assert sorted(r["draw_id"] for r in draws) == list(range(1, n + 1))
    counts = Counter(r["customer_id"] for r in draws)
    total = sum(weights.values())
    assert counts[3] == 0
    for c, w in weights.items():
        p = w / total
        assert abs(counts[c] - n * p) <= 5 * math.sqrt(n * p * (1 - p)) + 1
    again = weighted_sample(df, "customer_id", "w", n, seed=11).collect()
    assert sorted((r["draw_id"], r["customer_id"]) for r in again) == \
        sorted((r["draw_id"], r["customer_id"]) for r in draws)


def test_assign_from_pool(spark):
    emps = spark.createDataFrame([(10, 1), (12, 1), (11, 1), (20, 2), (30, None)],
                                 "employee_id long, territory_id long")
    orders = spark.createDataFrame([(1, 1), (2, 1), (3, 1), (4, 2), (5, 3), (6, None), (6, None)],
                                   "order_id long, territory_id long")
    got = {r["order_id"]: (r["assigned_employee_id"], r["is_fallback"])
           for r in assign_from_pool(orders, emps, fallback=99).collect()}
    # Pool of territory 1 in id order: 10, 11, 12.
    assert got == {1: (11, False), 2: (12, False), 3: (10, False), 4: (20, False),
                   5: (99, True), 6: (99, True)}


def test_order_fulfilment(spark):
    rows = [(1, dt.date(2024, 12, 1), 10, 5, False), (2, dt.date(2024, 12, 1), 10, 40, False),
            (3, dt.date(2024, 12, 1), 10, -3, True), (4, dt.date(2024, 12, 30), 1, 0, False)]
    df = spark.createDataFrame(rows, "order_id long, order_date date, lead_days int, "
                                     "ship_offset_days int, is_cancelled boolean")
    got = {r["order_id"]: r for r in order_fulfilment(df, dt.date(2024, 12, 31)).collect()}
    assert got[1]["status"] == "Shipped" and got[1]["shipped_date"] == dt.date(2024, 12, 6)
    assert got[1]["required_date"] == dt.date(2024, 12, 18)
    assert got[2]["status"] == "Processing" and got[2]["shipped_date"] is None
    assert got[3]["status"] == "Cancelled" and got[3]["shipped_date"] is None
    assert got[4]["status"] == "Shipped" and got[4]["shipped_date"] == dt.date(2024, 12, 31)


def test_money_rounding_is_half_up(spark):
    df = spark.createDataFrame([(Decimal("80.02"), Decimal("0.8")),
                                (Decimal("-0.05"), Decimal("2")),
                                (Decimal("1.00"), Decimal("3"))],
                               "a decimal(18,2), r decimal(18,6)")
    got = [r[0] for r in df.select(money.to_base_currency("a", "r")).collect()]
    assert got == [Decimal("100.03"), Decimal("-0.03"), Decimal("0.33")]
    net = spark.createDataFrame([(-3, Decimal("0.05"), Decimal("0.5"))],
                                "q int, p decimal(18,2), d decimal(5,4)")
    assert net.select(money.net_line_amount("q", "p", "d")).first()[0] == Decimal("-0.08")


def test_duplicate_rows_treats_nulls_as_equal(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "b"), (3, "c")],
                               "id long, s string")
    r = quality.duplicate_rows(df).first()
    assert (r["row_count"], r["distinct_rows"], r["repeated_ids"]) == (5, 4, 2)


def test_fx_rate_coverage(spark):
    rates = spark.createDataFrame(
        [(dt.date(2022, 1, 1), "EUR", Decimal("0.9")), (dt.date(2022, 1, 1), "EUR", Decimal("0.91")),
         (dt.date(2022, 1, 2), "EUR", Decimal("0.9")), (dt.date(2022, 1, 1), "eur", Decimal("1"))],
        "rate_date date, to_currency string, exchange_rate decimal(18,6)")
    cur = spark.createDataFrame([("EUR", False), ("USD", True), ("JPY", False)],
                                "currency_code string, is_base_currency boolean")
    got = {r["currency_code"]: r for r in quality.fx_rate_coverage(
        rates, cur, dt.date(2022, 1, 1), dt.date(2022, 1, 3)).collect()}
    assert set(got) == {"EUR", "JPY"}
    e = got["EUR"]
    assert (e["days_with_rate"], e["missing_days"], e["repeated_days"], e["conflicting_days"],
            e["status"]) == (2, 1, 1, 1, "WARN")
    assert got["JPY"]["missing_days"] == 3


def test_skew_split_join_equals_plain_join(spark):
    from ledgerloom.operators.joins import skew_split_lookup_join

    rows = [(i, 7 if i % 2 == 0 else (None if i % 13 == 0 else i % 50)) for i in range(4000)]
    df = spark.createDataFrame(rows, "id long, k long")
    # Key 7 holds half the rows and has two dimension rows; key 49 has none.
    dim = spark.createDataFrame([(k, f"v{k}") for k in range(49)] + [(7, "v7b")],
                                "k long, v string")
    for how in ("left", "inner"):
        want = sorted(map(tuple, df.join(dim, "k", how).select("id", "k", "v").collect()),
                      key=repr)
        got_df = skew_split_lookup_join(df, dim, "k", ["v"], how=how, fraction=0.5,
                                        broadcast_bytes=0)
        got = sorted(map(tuple, got_df.select("id", "k", "v").collect()), key=repr)
        assert got == want
    # Past the size check the plain join is used, with the same result.
    got_df = skew_split_lookup_join(df, dim, "k", ["v"], fraction=0.5, max_hot_bytes=0,
                                    broadcast_bytes=0)
    assert got_df.count() == df.join(dim, "k", "left").count()
    # A small dimension is broadcast whole.
    small = skew_split_lookup_join(df, dim, "k", ["v"])
    assert "BroadcastHashJoin" in small._jdf.queryExecution().executedPlan().toString()
    assert small.count() == df.join(dim, "k", "left").count()


def test_period_windows_rows_and_calendar(spark):
    from ledgerloom.operators.windows import prior_period, rolling_sum

    # Revenue 280.03 in 2022-01, 90.00 in 2023-01 and 100.00 in 2023-03.
    df = spark.createDataFrame([(2022, 1, 28003), (2023, 1, 9000), (2023, 3, 10000)],
                               "year int, month int, rev long")
    rows = rolling_sum(prior_period(df, ["year", "month"], "rev", "prior"), ["year", "month"],
                       "rev", "roll").orderBy("year", "month").collect()
    assert [r["prior"] for r in rows] == [None, None, None]
    assert [r["roll"] for r in rows] == [28003, 37003, 47003]
    cal = rolling_sum(prior_period(df, ["year", "month"], "rev", "prior", by="calendar"),
                      ["year", "month"], "rev", "roll", by="calendar").orderBy("year", "month")
    rows = cal.collect()
    assert [r["prior"] for r in rows] == [None, 28003, None]
    assert [r["roll"] for r in rows] == [28003, 9000, 19000]


def test_top_operators_and_conform(spark):
    from ledgerloom.operators.basic import conform_columns
    from ledgerloom.operators.windows import top_n, top_per_group

    df = spark.createDataFrame([("a", "x", 5), ("a", "y", 5), ("a", None, 9), ("b", "z", 1)],
                               "g string, item string, v long")
    top = {r["g"]: r["item"] for r in top_per_group(df, ["g"], "item", "v").collect()}
    assert top == {"a": None, "b": "z"}
    top2 = top_n(df.where(F.col("item").isNotNull()), "v", 2, tiebreak="item").collect()
    assert [r["item"] for r in top2] == ["x", "y"]
    out = conform_columns(df, [("v", "value"), ("g", "group")], {"value": "double"})
    assert out.columns == ["value", "group"] and dict(out.dtypes)["value"] == "double"


def test_aggregate_operators(spark):
    from ledgerloom.operators.aggregates import (activity_span, distinct_counts, grouped_totals,
                                                 pivot_year_distinct, pivot_year_sum)

    rows = [("a", 1, 2022, dt.date(2022, 1, 5), 0.1), ("a", 1, 2022, dt.date(2022, 3, 1), 0.2),
            ("a", 2, 2023, dt.date(2023, 1, 1), 0.3), ("b", None, 2023, None, None)]
    df = spark.createDataFrame(rows, "g string, o long, y int, d date, amt double")
    tot = {r["g"]: r for r in grouped_totals(df, ["g"], money_cols=["amt"]).collect()}
    assert tot["a"]["amt"] == 0.6 and tot["a"]["row_count"] == 3 and tot["b"]["amt"] is None
    dc = {r["g"]: r["o_count"] for r in distinct_counts(df, ["g"], ["o"]).collect()}
    assert dc == {"a": 2, "b": 0}
    span = {r["g"]: (r["first_d"], r["last_d"]) for r in activity_span(df, ["g"], "d").collect()}
    assert span["a"] == (dt.date(2022, 1, 5), dt.date(2023, 1, 1)) and span["b"] == (None, None)
    piv = df.groupBy("g").agg(*[c.alias(f"r{y}") for c, y in
                                zip(pivot_year_sum("y", "amt", [2022, 2024]), [2022, 2024])],
                              *[c.alias(f"o{y}") for c, y in
                                zip(pivot_year_distinct("y", "o", [2022, 2024]), [2022, 2024])])
    got = {r["g"]: r for r in piv.collect()}
    assert got["a"]["r2022"] == pytest.approx(0.3) and got["a"]["r2024"] is None
    assert got["a"]["o2022"] == 1 and got["a"]["o2024"] == 0
