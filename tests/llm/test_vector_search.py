"""Hard negatives and exact search against brute force over small tables with ties, copies and odd rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import exact_search, hard_negatives, vectors

ROWS = "id long, label int, vector array<double>"
ODD = [(3000, 1, None), (3050, 1, [1.0, None]), (3100, 2, [float("nan"), 1.0]), (3150, 2, [float("inf")]), (None, 1, [1.0]),
       (3200, None, [0.5] * 5), (3250, 3, []), (3300, 1, [0.25, -0.5])]


def made_rows(n=1200, width=13, seed=1):
    """Vectors around a few centres, a third of them equal, so that scores tie."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(6, width))
    rows = [(int(i), int(rng.integers(4)), [float(x) for x in centres[i % 6] + (i % 3 > 0) * rng.normal(size=width) / 4])
            for i in rng.permutation(n)]
    return rows + rows[:5] + ODD


def usable(rows, scale):
    known = {i: (label, np.floor(np.array(v, dtype=float) * scale)) for i, label, v in rows
             if i is not None and v is not None and None not in v and np.isfinite(v).all()}
    width = max(len(v) for _, v in known.values())
    return {i: (label, np.pad(v, (0, width - len(v))).astype(int)) for i, (label, v) in sorted(known.items())}


def nearest(known, query, among):
    scores = {i: int(known[i][1] @ known[query][1]) for i in among if i != query}
    return sorted(scores.items(), key=lambda item: (-item[1], item[0]))


def table(spark, rows, scale):
    given = spark.createDataFrame(rows, ROWS).withColumns({"block": F.lit("x"), "rank": F.lit(1), "score": F.lit(None).cast("int")})
    return vectors.integer_vectors(given, "vector", scale)


@pytest.fixture
def small_blocks(monkeypatch):
    monkeypatch.setattr(exact_search, "SHARD", 300)
    monkeypatch.setattr(exact_search, "QUERIES", 10)
    monkeypatch.setattr(exact_search, "LEAF", 8)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 300)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 10)
    monkeypatch.setattr(hard_negatives, "SLICE", 4)


def test_exact_search(spark, small_blocks):
    rows = made_rows()
    known = usable(rows, 1024)
    expected = sorted((q, k, i, score) for q in known if q % 50 == 0
                      for k, (i, score) in enumerate(nearest(known, q, known)[:10], 1))
    got = exact_search.exact_top_k(table(spark, rows, 1024), vectors.divisible("id", 50))
    assert sorted(map(tuple, got.collect())) == expected


def test_hard_negatives(spark, small_blocks):
    rows = made_rows(seed=2)
    known = {i: row for i, row in usable(rows, 64).items() if row[0] is not None}
    expected = []
    for q in (q for q in known if q % 50 == 0):
        same = nearest(known, q, [i for i in known if known[i][0] == known[q][0]])[:5]
        others = nearest(known, q, [i for i in known if known[i][0] != known[q][0]])
        expected += [(q, p, k, i, high, score) for p, high in same for k, (i, score) in enumerate(
            [(i, s) for i, s in others if 50 * high <= 100 * s <= 95 * high][:3], 1)]
    got = hard_negatives.hard_negatives(table(spark, rows, 64), vectors.divisible("id", 50))
    assert len(expected) > 100 and sorted(map(tuple, got.collect())) == sorted(expected)


def test_few_rows_and_none(spark):
    for rows in ([], ODD[:4], [(0, 1, [1.0]), (50, 1, [2.0])]):
        found = exact_search.exact_top_k(table(spark, rows, 1), vectors.divisible("id", 50)).collect()
        assert sorted(map(tuple, found)) == ([(0, 1, 50, 2), (50, 1, 0, 2)] if len(rows) == 2 else [])
        assert hard_negatives.hard_negatives(table(spark, rows, 1), vectors.divisible("id", 50)).collect() == []


def test_lookup_scores_equal_products():
    rng = np.random.default_rng(3)
    for width in (1, 8, 21):
        anchors, rows = rng.integers(-900, 900, (5, width)), rng.integers(-4000, 4000, (40, width))
        found = hard_negatives.lookup_scores(hard_negatives.subset_sums(anchors), hard_negatives.bit_planes(rows))
        assert (found == anchors @ rows.T).all()


def test_too_large_components_are_refused():
    with pytest.raises(OverflowError):
        vectors.check_range(np.full((1, 4), 2 ** 40), np.full((1, 4), 2 ** 40))
