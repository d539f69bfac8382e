"""Each Spark job against its reference SQL, run in DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from ledgerloom import jobs
from ledgerloom.plans.sql import REFERENCE_QUERIES, reference_sql
from ledgerloom.plans.sql.gold import CLOCK_COLUMNS, GOLD_REFERENCE_QUERIES, gold_reference_sql
from ledgerloom.schemas import RAW_TABLES


def _norm(v):
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 2))
                 for v in row)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


# The scale-0.01 tables, and the small copy with nulls, repeated rows and keys.
FOLDERS = [f for f in ("sf0.01", "odd") if os.path.isdir(os.path.join(os.environ["TEST_DATA_DIR"], f))]


@pytest.fixture(scope="module", params=FOLDERS)
def sf_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.fixture(scope="module")
def duck(sf_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in RAW_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_sql(spark, duck, sf_dir, name):
    want_rel = duck.execute(reference_sql(name))
    cols = [d[0] for d in want_rel.description]
    want = [tuple(_norm(v) for v in r) for r in want_rel.fetchall()]
    got_df = getattr(jobs, name)(spark, sf_dir)
    assert got_df.columns == cols
    got = [tuple(_norm(v) for v in r) for r in got_df.collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)



@pytest.mark.parametrize("name", GOLD_REFERENCE_QUERIES)
def test_gold_table_matches_reference_sql(spark, duck, sf_dir, name):
    want_rel = duck.execute(gold_reference_sql(name))
    cols = [d[0] for d in want_rel.description]
    want = [tuple(_norm(v) for v in r) for r in want_rel.fetchall()]
    got_df = getattr(jobs, name)(spark, sf_dir)
    assert [c for c in got_df.columns if c not in CLOCK_COLUMNS] == cols
    got = [tuple(_norm(v) for v in r) for r in got_df.select(*cols).collect()]
    assert len(got) == len(want)
    for g, w in zip(sorted(got, key=_key), sorted(want, key=_key)):
        assert all(_same(x, y) for x, y in zip(g, w)), (g, w)
