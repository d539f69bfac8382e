"""Shared Spark session and small-table builders for the tests."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

from ledgerloom.schemas import RAW_SCHEMAS


@pytest.fixture(scope="session")
def spark():
    ck = tempfile.mkdtemp(prefix="ledgerloom-test-")
    session = (SparkSession.builder.master("local[4]")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.driver.memory", "4g")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", ck)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    root = os.environ["TEST_DATA_DIR"]
    return root


def raw_table(spark, name, rows):
    """A raw table from dicts; missing columns are null, created_at defaults."""
    schema = RAW_SCHEMAS[name]
    stamp = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    tuples = []
    for r in rows:
        r = dict(r)
        r.setdefault("created_at", stamp)
        tuples.append(tuple(_coerce(r.get(f.name), f.dataType) for f in schema.fields))
    return spark.createDataFrame(tuples, schema)


def _coerce(v, dtype):
    from pyspark.sql import types as T
    if v is None:
        return None
    if isinstance(dtype, T.DecimalType):
        return Decimal(str(v))
    if isinstance(dtype, T.DateType) and isinstance(v, str):
        return dt.date.fromisoformat(v)
    return v
