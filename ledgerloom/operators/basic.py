"""Projection, ordering and lookup operators."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def conform_columns(df: DataFrame, mapping: Mapping[str, str] | Sequence[tuple[str, str]],
                    types: Mapping[str, str] | None = None) -> DataFrame:
    """Select, order and rename columns to a table's declared column list (``source -> target``).

    ``types`` optionally casts target columns.
    """
    pairs = list(mapping.items()) if isinstance(mapping, Mapping) else list(mapping)
    types = types or {}
    cols = []
    for src, dst in pairs:
        c = F.col(src)
        if dst in types:
            c = c.cast(types[dst])
        cols.append(c.alias(dst))
    return df.select(*cols)


def sort_rows(df: DataFrame, by: Sequence[str], nulls_first: bool = True) -> DataFrame:
    """Ascending sort on one or more keys."""
    return df.orderBy(*[F.col(c).asc_nulls_first() if nulls_first else F.col(c).asc_nulls_last()
                        for c in by])


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows, in ``order_by`` order when given (repeatable only then)."""
    return (sort_rows(df, order_by) if order_by else df).limit(n)


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """A stored table by its catalog name, such as ``silver.dim_date``."""
    return spark.table(table)
