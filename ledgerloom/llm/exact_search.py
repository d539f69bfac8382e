"""Exact top-k search by inner product with a k-d tree in every shard.

The vectors are dealt into shards.  A shard's tree splits its vectors at the median of their
widest dimension until few are left, and keeps the tight bounding box of every node.  The
largest product that a query can have with any point of a box bounds all vectors inside.  A
query visits the nodes of a tree from the highest bound down and stops when no bound can
enter its list of best rows.

The score of a query's k-th best row travels ahead of it: a first search of one shard gives
every query a score that it reaches anyway, so the other shards are pruned from the start,
and within a task it carries on from one shard to the next.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import vectors
from ledgerloom.llm.textops import arrow_map
from ledgerloom.session import materialize

SHARD, QUERIES, LEAF = 8192, 512, 256
_TREE = pa.schema([("block", pa.int64()), ("id", pa.binary()), ("vector", pa.binary()), ("box", pa.binary()),
                   ("node", pa.binary())])


def kd_tree(ids: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the rows by leaf, the lowest and highest corner of each node's box, and the nodes.

    A node is (first row, end, left child, right child, smallest id); a leaf has no children (0).
    Equal vectors are split by id.
    """
    order, boxes, nodes = np.argsort(ids, kind="stable"), [], [[0, len(ids), 0, 0, 0]]
    for node in nodes:  # grows on the way
        start, end = node[:2]
        own = order[start:end]
        box = rows[own].min(axis=0), rows[own].max(axis=0)
        boxes.append(box)
        node[4] = int(ids[own].min())
        if end - start > LEAF:
            middle = (end - start) // 2
            widest = int(np.argmax(box[1] - box[0]))
            order[start:end] = own[np.lexsort((ids[own], rows[own, widest]))]
            node[2:4] = len(nodes), len(nodes) + 1
            nodes += [[start, start + middle, 0, 0, 0], [start + middle, end, 0, 0, 0]]
    return order, np.array(boxes), np.array(nodes)


def _grow(batch: pa.RecordBatch) -> dict:
    made = {name: [] for name in _TREE.names}
    for at in range(batch.num_rows):
        ids = batch.column("id")[at].values.to_numpy()
        first = vectors.first_of_each(ids)
        ids, rows = ids[first], vectors.matrix(batch.column("vector")[at])[first]
        order, boxes, nodes = kd_tree(ids, rows)
        for name, value in zip(made, (batch.column("block")[at].as_py(), ids[order].tobytes(), rows[order].tobytes(),
                                      boxes.tobytes(), nodes.tobytes())):
            made[name].append(value)
    return made


def _search_tree(tree: tuple, query: np.ndarray, own_id: int, bounds: np.ndarray, floor: int, best: tuple, k: int) -> tuple:
    """The query's best rows after this tree; ``floor`` is a score that its k-th row reaches for certain."""
    ids, rows, nodes = tree
    scores, found = best
    heap = [(-int(bounds[0]), int(nodes[0, 4]), 0)]
    while heap:
        bound, low_id, at = heapq.heappop(heap)
        if -bound < floor or len(scores) == k and (bound, low_id) > (-scores[-1], found[-1]):
            break
        start, end, left, right, _ = nodes[at]
        if left:
            for child in (left, right):
                heapq.heappush(heap, (-int(bounds[child]), int(nodes[child, 4]), int(child)))
            continue
        new = rows[start:end] @ query
        near = np.flatnonzero((new >= (scores[-1] if len(scores) == k else floor)) & (ids[start:end] != own_id))
        if len(near):
            scores, found = vectors.merge_best((scores, found), new[near].astype(np.int64), ids[start:end][near], k)
    return scores, found


def _search_shards(k: int):
    def visit(row, query, best):
        own_ids, queries = query["id"].values.to_numpy(), vectors.matrix(query["vector"])
        floors = query["floor"].values.to_numpy()
        ids, nodes = (np.frombuffer(row[c].as_py(), dtype=np.int64) for c in ("id", "node"))
        rows = np.frombuffer(row["vector"].as_py(), dtype=np.int64).reshape(len(ids), -1)
        nodes = nodes.reshape(-1, 5)
        boxes = np.frombuffer(row["box"].as_py(), dtype=np.int64).reshape(len(nodes), 2, -1)
        # Doubles multiply faster and are exact for sums below 2 ** 53.
        kind = np.float64 if vectors.check_range(queries, rows) < 2 ** 53 else np.int64
        width = min(rows.shape[1], queries.shape[1])
        rows, boxes, queries = rows[:, :width].astype(kind), boxes[:, :, :width].astype(kind), queries[:, :width].astype(kind)
        bounds = np.maximum(queries, 0) @ boxes[:, 1].T + np.minimum(queries, 0) @ boxes[:, 0].T
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        return own_ids, [_search_tree((ids, rows, nodes), queries[q], own_ids[q], bounds[q], int(floors[q]),
                                      best[1][q] if best else nothing, k) for q in range(len(own_ids))]

    def results(state):
        own_ids, best = state
        return (np.repeat(own_ids, [len(s) for s, _ in best]), np.concatenate([i for _, i in best]),
                np.concatenate([s for s, _ in best]))

    return visit, results


def exact_top_k(rows: DataFrame, is_query: Column, k: int = 10) -> DataFrame:
    """The ``k`` rows with the highest inner product for every query, over all rows (id, vector of integers).

    A query is itself a row and never its own answer; ties go to the smaller id.  Shorter
    vectors count as ending in zeros.  Rows without an id take no part; of several rows with
    one id the smallest vector counts.  Returns query_id, rank, vec_id and score; an empty
    table gives an empty one.
    """
    known = rows.select(F.col("id").cast("long"), "vector")
    trees = materialize(vectors.blocks(known, SHARD).mapInArrow(
        arrow_map(_grow, _TREE), "block long, id binary, vector binary, box binary, node binary"), "kd-trees")
    queries = materialize(known.where(is_query).groupBy("id").agg(F.min("vector").alias("vector")), "queries")

    def searched(shards: DataFrame, floors: Column) -> DataFrame:
        asked = vectors.blocks(queries.select("id", "vector", floors.alias("floor")), QUERIES)
        return vectors.search(shards, asked, *_search_shards(k), "query_id long, vec_id long, score long")

    nothing = F.lit(int(vectors.NONE)).cast("long")
    reached = searched(trees.where("block = 0"), nothing).groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("reached"))
    queries = materialize(queries.join(reached, F.col("id") == F.col("query_id"), "left").drop("query_id"), "queries")
    found = searched(trees, F.coalesce("reached", nothing))
    return vectors.best_rows(found, ["query_id"], "score", "vec_id", k).select("query_id", "rank", "vec_id", "score")


def embeddings_exact_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest rows of every hundredth id over the ``embeddings`` table."""
    rows = vectors.integer_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "embedding", 1024)
    return exact_top_k(rows.select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector")),
                       vectors.divisible("id", 100))
