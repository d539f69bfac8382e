"""Table I/O.

A *layer* is a folder root; a table is ``<root>/<table>`` in a columnar
format (Parquet by default, any Spark data source by name).  Every write is a
full overwrite of data and schema, so a rerun never accumulates rows and a
run restarted after a failure simply writes again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.schemas import MULTI_LINE_TABLES, RAW_FOLDERS, RAW_SCHEMAS
from ledgerloom.session import shuffle_partitions
from ledgerloom.sources.split_csv import split_csv_scan

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
#: Reading accepts a blank or a T before the time, with or without fractions and zone.
CSV_READ_OPTIONS = CSV_OPTIONS | {"timestampFormat": "yyyy-MM-dd[' ']['T']HH:mm:ss[.SSSSSS][.SSS][XXX]"}


def table_path(root: str, table: str) -> str:
    return os.path.join(root, table) if "://" not in root else f"{root.rstrip('/')}/{table}"


def csv_scan(spark: SparkSession, path: str, schema: T.StructType | str | None = None,
             multi_line: bool = False) -> DataFrame:
    """Read a header CSV (quoted commas, UTF-8, empty field = null).

    With ``schema`` the declared types are used; without one they are inferred,
    which costs an extra pass and may change between loads.  ``multi_line`` allows line
    breaks inside quoted fields; a file is then read by one task.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS, multiLine=multi_line)
    reader = reader.schema(schema) if schema is not None else reader.option("inferSchema", "true")
    return reader.csv(path)


def raw_scan(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """Read one raw source table with its declared schema.

    ``fmt="parquet"`` reads ``<root>/<table>.parquet``; ``fmt="csv"`` reads the
    production drop ``<root>/<topic folder>/<table>.csv``; files of any size are read by several tasks.
    """
    schema = RAW_SCHEMAS[table]
    if fmt == "csv":
        path = table_path(table_path(root, RAW_FOLDERS[table]), f"{table}.csv")
        if table in MULTI_LINE_TABLES:
            return split_csv_scan(spark, path, schema, CSV_READ_OPTIONS)
        return csv_scan(spark, path, schema)
    df = spark.read.format(fmt).load(table_path(root, f"{table}.{fmt}"))
    return conform_to_schema(df, schema)


def conform_to_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


class Tally:
    """Rows of a table, and those without a value in some columns, counted while it is written."""

    def __init__(self, *columns: str):
        self._columns, self._seen = columns, Observation()

    def on(self, df: DataFrame) -> DataFrame:
        """The rows, to be written next and only once."""
        return df.observe(self._seen, F.count(F.lit(1)).alias("rows"),
                          *[F.count_if(F.col(c).isNull()).alias(f"null {c}") for c in self._columns])

    @property
    def rows(self) -> int:
        return self._seen.get["rows"]

    @property
    def nulls(self) -> dict[str, int]:
        return {c: self._seen.get[f"null {c}"] for c in self._columns}


def table_overwrite(df: DataFrame, root: str, table: str, fmt: str = "parquet", tally: Tally | None = None) -> str:
    """Replace a table's data and schema; returns its path."""
    path = table_path(root, table)
    (tally.on(df) if tally else df).write.format(fmt).mode("overwrite").save(path)
    return path


def partitioned_write(df: DataFrame, root: str, table: str, by: Sequence[str],
                      fmt: str = "parquet", keep_others: bool = False, deal: bool = True,
                      tally: Tally | None = None) -> str:
    """Overwrite laid out in one folder per value of ``by``.

    With ``keep_others`` only the folders of values in ``df`` are replaced; all others stay
    as they are.

    Each value's rows are dealt to several tasks, as many as the session's shuffle
    width at most; adaptive execution joins small ones, so files keep a useful size.  Without
    ``deal`` every task writes the rows that it has, which suits rows in large partitions.
    Without rows no file is written, so such a table is read with its declared schema.
    """
    path = table_path(root, table)
    if deal:
        df = df.repartition(*by, F.pmod(F.xxhash64(*df.columns), F.lit(shuffle_partitions(df.sparkSession))))
    ((tally.on(df) if tally else df).write.format(fmt).mode("overwrite").partitionBy(*by)
     .option("partitionOverwriteMode", "dynamic" if keep_others else "static").save(path))
    return path


def bucketed_write(df: DataFrame, root: str, table: str, key: str, tally: Tally | None = None,
                   by: Sequence[str] = (), deal: bool = True) -> str:
    """Overwrite laid out in one sorted file per hash bucket of ``key``, known to the catalog.

    Tables with equal buckets join on the key without moving a row.  The bucket count is the
    session's shuffle width.  The catalog entry only points to the files; readers by path see a
    plain table.  With ``by`` each value of these columns has a folder with buckets of its own.
    Without ``deal`` every task writes the rows that it has, which suits rows that a join or a
    window has dealt by ``key`` already.
    """
    path, n = table_path(root, table), shuffle_partitions(df.sparkSession)
    dealt = df.repartition(n, key) if deal else df
    writer = (tally.on(dealt) if tally else dealt).write.format("parquet").mode("overwrite").bucketBy(n, key).sortBy(key)
    if by:
        writer = writer.partitionBy(*by).option("partitionOverwriteMode", "static")
    writer.option("path", path).saveAsTable(_bucketed_name(path))
    return path


def bucketed_scan(spark: SparkSession, root: str, table: str, schema: T.StructType | None = None) -> DataFrame:
    """Read a table of :func:`bucketed_write` with its buckets, or by path where the catalog doesn't know it."""
    name = _bucketed_name(table_path(root, table))
    return spark.table(name) if spark.catalog.tableExists(name) else layer_scan(spark, root, table, schema=schema)


def _bucketed_name(path: str) -> str:
    return f"bucketed_{hashlib.sha256(path.encode()).hexdigest()[:16]}"


def layer_scan(spark: SparkSession, root: str, table: str, fmt: str = "parquet",
               schema: T.StructType | str | None = None) -> DataFrame:
    """Read a stored table of a layer by path; with its ``schema`` also if it has no rows and no files."""
    reader = spark.read.format(fmt)
    return (reader.schema(schema) if schema is not None else reader).load(table_path(root, table))


def scan_if_stored(spark: SparkSession, root: str, table: str, schema: str) -> DataFrame | None:
    """A stored table, or None where there is none yet."""
    try:
        return layer_scan(spark, root, table, schema=schema)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def register_tables(spark: SparkSession, root: str, tables: Sequence[str], database: str,
                    partitioned: Mapping[str, tuple[str, str]] | None = None) -> None:
    """Make stored tables of a layer readable as ``<database>.<table>``, in place of earlier ones.

    ``partitioned`` has the schema and the partition column of tables that may have no files.

    The catalog only points to the layer's files, so replacing an entry removes no data.  A
    table of that name whose files the catalog owns is left alone and raises an error.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}` LOCATION '{table_path(root, '_database')}'")
    for table in tables:
        name = f"{database}.{table}"
        if spark.catalog.tableExists(name):
            if spark.catalog.getTable(name).tableType != "EXTERNAL":
                raise ValueError(f"{name} exists and owns its files; choose another database")
            spark.sql(f"DROP TABLE {name}")
        if table in (partitioned or {}):
            schema, by = partitioned[table]
            spark.sql(f"CREATE TABLE {name} ({schema}) USING parquet PARTITIONED BY ({by}) "
                      f"LOCATION '{table_path(root, table)}'")
            spark.catalog.recoverPartitions(name)
        else:
            spark.catalog.createTable(name, path=table_path(root, table), source="parquet")


def csv_export(df: DataFrame, path: str) -> str:
    """Write a header CSV folder (UTF-8, quoted where needed, null = empty field)."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return path


def csv_read_back(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read a folder written by :func:`csv_export` with the table's own schema."""
    return csv_scan(spark, path, schema)
