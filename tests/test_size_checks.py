"""Size checks at the edge of what they tolerate."""

from __future__ import annotations

from ledgerloom.plans import quality


def status(checks):
    return {r.table_name: r.status for r in checks.collect()}


def test_least_rows_with_two_per_cent_missing(spark):
    counts = quality.counted_rows(spark, {"at the edge": 980, "below": 979, "above": 5000, "empty": 0, "unchecked": 0})
    expected = quality.expectations(spark, {"at the edge": 1000, "below": 1000, "above": 1000, "empty": 1, "unchecked": None})
    assert status(quality.check_min_rows(counts, expected)) == {
        "at the edge": "OK", "below": "WARN", "above": "OK", "empty": "WARN", "unchecked": "OK"}


def test_exact_rows_override_the_least(spark):
    counts = quality.counted_rows(spark, {"equal": 36, "one less": 35, "one more": 37, "least only": 98})
    least = {"equal": 1, "one less": 1, "one more": 1, "least only": 100}
    exact = {"equal": 36, "one less": 36, "one more": 36}
    assert status(quality.check_rows(counts, least, exact)) == {
        "equal": "OK", "one less": "WARN", "one more": "WARN", "least only": "OK"}
