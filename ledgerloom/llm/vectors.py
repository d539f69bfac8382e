"""Tables of integer vectors, cut into blocks, and searches of one table's blocks for another's.

A search scores a stated set of queries against all rows.  Both sides are dealt into blocks
of a bounded number of vectors by a hash of their id, and every pair of blocks is one row
for a task.  A task keeps the best rows of each query over all blocks that it sees, so what
is left to merge grows with the number of tasks, not with the number of scores.  Spark sends
the queries to all tasks while they are small, and pairs up the parts of both tables beyond.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import shuffle_partitions

#: Score of a place in a list of best rows that no row fills.
NONE = np.iinfo(np.int64).min


def integer_vectors(rows: DataFrame, vector: str, scale: int) -> DataFrame:
    """Rows whose vector is whole and finite, with each component x as floor(scale * x)."""
    whole = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf")))
    return rows.where(F.col(vector).isNotNull() & whole).withColumn(
        vector, F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")))


def blocks(rows: DataFrame, size: int) -> DataFrame:
    """``rows`` (id first) in blocks of about ``size``: column block, and a list for each column, by id.

    Rows without an id are left out.
    """
    known = rows.where(F.col(rows.columns[0]).isNotNull())
    n_blocks = max(1, -(-known.count() // size))
    dealt = known.groupBy(F.pmod(F.xxhash64(rows.columns[0]), F.lit(n_blocks)).alias("block"))
    return (dealt.agg(F.sort_array(F.collect_list(F.struct(*rows.columns))).alias("rows"))
            .select("block", *[F.col("rows")[c].alias(c) for c in rows.columns]))


def matrix(vectors: pa.ListScalar) -> np.ndarray:
    """A list of vectors as rows of a matrix; shorter vectors end in zeros."""
    lists = vectors.values
    edges = lists.offsets.to_numpy()
    lengths = np.diff(edges)
    out = np.zeros((len(lists), max(1, lengths.max(initial=0))), dtype=np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.values.to_numpy()[edges[0]:edges[-1]]
    return out


def first_of_each(ids: np.ndarray) -> np.ndarray:
    """Places where a new id begins in a sorted list."""
    return np.flatnonzero(np.diff(ids, prepend=ids[:1] - 1))


def check_range(a: np.ndarray, b: np.ndarray, room: int = 1) -> int:
    """The largest size that a product of a row of ``a`` and one of ``b`` can have; an error if 64 bits can't hold it."""
    most = max(a.shape[1], b.shape[1]) * int(np.abs(a).max(initial=0)) * int(np.abs(b).max(initial=0))
    if most * room >= 2 ** 62 or NONE in (a.min(initial=0), b.min(initial=0)):
        raise OverflowError("vector components are too large for 64-bit inner products")
    return most


def merge_best(best: tuple | None, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` along the last axis by falling score, then rising id, of earlier and new rows."""
    if best:
        scores, ids = np.concatenate([best[0], scores], axis=-1), np.concatenate([best[1], ids], axis=-1)
    order = np.lexsort((ids, -np.maximum(scores, NONE + 1)), axis=-1)[..., :k]
    return np.take_along_axis(scores, order, -1), np.take_along_axis(ids, order, -1)


def search(stored: DataFrame, queries: DataFrame, visit: Callable, results: Callable, schema: str) -> DataFrame:
    """Run ``visit(row, query_row, state)`` on every pair of blocks, then ``results(state)`` for each query block.

    ``visit`` returns the new state of the query block in this task, None at first.
    ``results`` returns a list for each column of ``schema``.
    """
    named = [f"query_{c}" for c in queries.columns]
    pairs = stored.repartition(shuffle_partitions(stored.sparkSession), "block").crossJoin(queries.toDF(*named))
    width, fields = len(stored.columns), [part.split() for part in schema.split(", ")]
    types = {"long": pa.int64(), "int": pa.int32()}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states = {}
        for batch in batches:
            for at in range(batch.num_rows):
                row = [c[at] for c in batch.columns]
                query = dict(zip(queries_columns, row[width:]))
                states[query["block"].as_py()] = visit(dict(zip(stored_columns, row[:width])), query,
                                                       states.get(query["block"].as_py()))
        for state in states.values():
            yield pa.RecordBatch.from_arrays([pa.array(v, types[t]) for v, (_, t) in zip(results(state), fields)],
                                             names=[name for name, _ in fields])

    queries_columns, stored_columns = queries.columns, stored.columns
    return pairs.mapInArrow(scan, schema)


def best_rows(found: DataFrame, by: list[str], score: str, tie: str, k: int) -> DataFrame:
    """The first ``k`` rows of each group by falling score, then rising ``tie``, numbered in column rank."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def divisible(column: str, by: int) -> Column:
    """Whether an id is a multiple of ``by``; false for null."""
    return F.coalesce(F.col(column) % by == 0, F.lit(False))
