"""Versions of customer records with the period in which each was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def record_history(records: DataFrame, key: str, arrived: str = "created_at") -> DataFrame:
    """One row per version of each ``key``, in order of arrival.

    A version begins with a record that differs from the one before it in any column but
    ``arrived``; null equals null.  Repeated and unchanged records begin none.  Adds
    version (from 1), valid_from, valid_to (null for the last) and is_current.
    """
    values = [c for c in records.columns if c not in (key, arrived)]
    by_arrival = Window.partitionBy(key).orderBy(arrived)
    content = F.struct(*values)
    opens = ~content.eqNullSafe(F.lag(content).over(by_arrival))
    versions = records.withColumn("_opens", opens).where("_opens")
    until = F.lead(arrived).over(by_arrival)
    return versions.select(
        key, F.row_number().over(by_arrival).alias("version"), *values, F.col(arrived).alias("valid_from"),
        until.alias("valid_to"), until.isNull().alias("is_current"))
