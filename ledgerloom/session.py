"""Where a job may write intermediate and result tables.

On a cluster the shared folder is the one the cluster names in
``spark.checkpoint.dir``; it is read from the session and never replaced.
Only when the session has none (a laptop or a test) is a fresh private folder
created and registered, so that ``DataFrame.checkpoint`` works.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, creating a private one if unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    folder = tempfile.mkdtemp(prefix="ledgerloom-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the shared folder for one run's tables."""
    return os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex[:12]}")


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle width, which the cluster sizes to its data."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


_blocks: list[list[str]] = []


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that :func:`materialize` makes inside the block once it ends.

    For steps that store their result elsewhere.  Only folders created in the block itself
    are deleted, so nothing that is read after it may still depend on them.
    """
    made: list[str] = []
    _blocks.append(made)
    try:
        yield
    finally:
        _blocks.remove(made)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a new folder under the shared folder; read it back.

    Cuts the lineage, so retries and later reads see exactly the stored rows,
    and gives later stages a columnar, splittable source.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    if _blocks:
        _blocks[-1].append(path)
    return df.sparkSession.read.parquet(path)
