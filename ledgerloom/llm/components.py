"""Connected components of a link table, as DataFrame joins.

Alternates two rewrites that keep components intact: every node's larger neighbours
are linked to its smallest neighbour, then its smaller ones are.  The table turns into
stars around each component's smallest node in a number of rounds that grows with the
logarithm of its size.  Each round is stored in the shared folder, so lineage stays
short and a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("low"))
    return (both.where("dst > src").join(least, "src")
            .select(F.col("dst").alias("src"), F.col("low").alias("dst")).where("src != dst").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    least = down.groupBy("src").agg(F.min("dst").alias("low"))
    moved = down.join(least, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return (moved.unionByName(least.select("src", F.col("low").alias("dst")))
            .where("src != dst").distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: ``links(src, dst)`` to ``(node, component)``.

    ``component`` is the smallest node reachable.  Nodes without a link to another
    node have no row; an empty table gives an empty one.
    """
    edges = materialize(links.select("src", "dst").where("src != dst"), "links")
    before = None
    while (now := _state(edges)) != before and now[0]:
        before = now
        edges = materialize(_small_star(_large_star(edges)), "links")
    least = edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()
    return edges.select(F.col("src").alias("node"), F.col("dst").alias("component")).unionByName(least)
