"""Hard negatives for contrastive training, with exact scores from table lookups.

An anchor's positives are its nearest rows of the same label.  Its hard negatives for one of
them are the nearest rows of another label whose score lies in a band below the positive's:
close enough to teach, not so close that the label is in doubt.

Scores are inner products of integer vectors, found without multiplying.  For every eight
dimensions of an anchor, a table holds the sum of each of the 256 subsets of its components.
A candidate's components are stored as bit planes, eight dimensions to a byte, so a byte
picks its subset's sum directly.  The sums of a plane are added, and the planes are joined
from the highest bit down by doubling; the highest one is the sign and counts negative.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm import vectors
from ledgerloom.llm.textops import arrow_map
from ledgerloom.session import materialize

CANDIDATES, ANCHORS = 4096, 512
#: Anchors scored at once, so that their sums stay in the processor's cache.
SLICE = 64
_PACKED = pa.schema([("block", pa.int64()), ("id", pa.binary()), ("label", pa.binary()), ("planes", pa.binary()),
                     ("n_planes", pa.int32()), ("largest", pa.int64())])


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bits of the components, from the lowest to the sign: an array of (plane, group of eight, row) bytes."""
    padded = np.pad(rows, ((0, 0), (0, -rows.shape[1] % 8))).reshape(len(rows), -1, 8)
    n_planes = int(np.abs(rows).max(initial=0)).bit_length() + 1
    return np.stack([np.packbits((padded >> b & 1).astype(np.uint8), axis=2, bitorder="little")[:, :, 0].T
                     for b in range(n_planes)])


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Sums of every subset of each eight components: an array of (group of eight, subset, anchor)."""
    groups = np.pad(anchors, ((0, 0), (0, -anchors.shape[1] % 8))).T.reshape(-1, 8, len(anchors))
    sums = np.zeros((len(groups), 256, len(anchors)), dtype=np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit:bit + 1]
    return sums


def lookup_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Inner products of all anchors (rows) and candidates (columns); the shorter vectors end in zeros."""
    total = np.zeros((planes.shape[2], sums.shape[2]), dtype=np.int64)
    for k, plane in enumerate(planes[::-1]):
        total += total
        for table, subsets in zip(sums, plane):
            (np.subtract if k == 0 else np.add)(total, table[subsets], out=total)
    return np.ascontiguousarray(total.T)


def _pack(batch: pa.RecordBatch) -> dict:
    """Blocks of candidates as bit planes, one row for each id."""
    made = {name: [] for name in _PACKED.names}
    for at in range(batch.num_rows):
        ids = batch.column("id")[at].values.to_numpy()
        first = vectors.first_of_each(ids)
        rows = vectors.matrix(batch.column("vector")[at])[first]
        planes = bit_planes(rows)
        for name, value in zip(made, (batch.column("block")[at].as_py(), ids[first].tobytes(),
                                      batch.column("label")[at].values.to_numpy()[first].tobytes(), planes.tobytes(),
                                      len(planes), int(np.abs(rows).max(initial=0)))):
            made[name].append(value)
    return made


def _scored(row: dict, query: dict):
    """Slices of anchors with the order of all candidates: (slice, same label, scores, order, ids)."""
    ids, labels = (np.frombuffer(row[c].as_py(), dtype=np.int64) for c in ("id", "label"))
    planes = np.frombuffer(row["planes"].as_py(), dtype=np.uint8).reshape(row["n_planes"].as_py(), -1, len(ids))
    anchors = vectors.matrix(query["vector"])
    vectors.check_range(anchors, np.full((1, 8 * planes.shape[1]), row["largest"].as_py()), room=100 * len(ids))
    own_ids, own_labels = (query[c].values.to_numpy() for c in ("id", "label"))
    for at in range(0, len(anchors), SLICE):
        part = slice(at, at + SLICE)
        scores = lookup_scores(subset_sums(anchors[part]), planes)
        same = own_labels[part, None] == labels
        # Candidates come by id, so of equal scores the smaller id is first.
        order = scores * len(ids) - np.arange(len(ids))
        order[own_ids[part, None] == ids] = vectors.NONE
        yield part, same, scores, order, ids


def _first(order: np.ndarray, allowed: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> tuple:
    """Scores and ids of the first ``k`` allowed candidates of each anchor."""
    order = np.where(allowed, order, vectors.NONE)
    k = min(k, len(ids))
    at = np.argpartition(order, len(ids) - k, axis=1)[:, len(ids) - k:]
    missing = np.take_along_axis(order, at, 1) == vectors.NONE
    return np.where(missing, vectors.NONE, np.take_along_axis(scores, at, 1)), ids[at]


def _nearest_same(k: int):
    def visit(row, query, best):
        found = [_first(order, same, scores, ids, k) for _, same, scores, order, ids in _scored(row, query)]
        merged = vectors.merge_best(best and best[1], *(np.concatenate(x) for x in zip(*found)), k)
        return query["id"].values.to_numpy(), merged

    def results(state):
        anchors, (scores, ids) = state
        at, place = np.nonzero(scores != vectors.NONE)
        return anchors[at], ids[at, place], scores[at, place]

    return visit, results


def _nearest_in_band(k: int, low: int, high: int):
    def visit(row, query, best):
        positives = vectors.matrix(query["positive_scores"])
        counts = np.diff(query["positive_scores"].values.offsets.to_numpy())
        least, most = -(-low * positives // 100), high * positives // 100
        least[np.arange(positives.shape[1]) >= counts[:, None]] = np.iinfo(np.int64).max
        found = [[_first(order, ~same & (scores >= least[part, p, None]) & (scores <= most[part, p, None]), scores, ids, k)
                  for p in range(positives.shape[1])] for part, same, scores, order, ids in _scored(row, query)]
        new = (np.concatenate([np.stack([f[x] for f in part], axis=1) for part in found]) for x in (0, 1))
        return query["id"].values.to_numpy(), vectors.matrix(query["positives"]), positives, vectors.merge_best(
            best and best[3], *new, k)

    def results(state):
        anchors, positives, positive_scores, (scores, ids) = state
        at, p, place = np.nonzero(scores != vectors.NONE)
        return anchors[at], positives[at, p], ids[at, p, place], positive_scores[at, p], scores[at, p, place]

    return visit, results


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50,
                   high: int = 95) -> DataFrame:
    """Hard negatives of every anchor and positive, over all rows (id, label, vector of integers).

    The positives are the ``positives`` highest-scoring other rows with the anchor's label.  For
    each, the ``negatives`` highest-scoring rows of other labels follow whose score is between
    ``low`` and ``high`` per cent of the positive's; ties go to the smaller id.  Rows without an
    id or a label take no part; of several rows with one id, the first by label and components
    counts.  Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score; anchors without positives or negatives have no rows, an empty table none.
    """
    known = rows.select(F.col("id").cast("long"), F.col("label").cast("long"), "vector").where("label is not null")
    packed = vectors.blocks(known, CANDIDATES).mapInArrow(
        arrow_map(_pack, _PACKED), "block long, id binary, label binary, planes binary, n_planes int, largest long")
    packed = materialize(packed, "bit-planes")
    anchors = materialize(known.where(is_anchor).groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
                          .select("id", "row.*"), "anchors")
    near = vectors.search(packed, vectors.blocks(anchors, ANCHORS), *_nearest_same(positives),
                          "id long, positive_id long, score long")
    near = vectors.best_rows(near, ["id"], "score", "positive_id", positives)
    by_anchor = near.groupBy("id").agg(F.collect_list(F.struct("positive_id", "score")).alias("near")).select(
        "id", F.col("near.positive_id").alias("positives"), F.col("near.score").alias("positive_scores"))
    with_positives = materialize(anchors.join(by_anchor, "id"), "anchors")
    found = vectors.search(packed, vectors.blocks(with_positives, ANCHORS), *_nearest_in_band(negatives, low, high),
                           "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long")
    ranked = vectors.best_rows(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def embeddings_hard_negatives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hard negatives over the ``embeddings`` table for every fiftieth id.

    One label in seven is moved on by one first, as stand-in for the noise of real labels.
    """
    label = F.when(vectors.divisible("vec_id", 7), (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = vectors.integer_vectors(spark.read.parquet(f"{source_dir}/embeddings.parquet"), "embedding", 256)
    return hard_negatives(rows.select(F.col("vec_id").alias("id"), label.alias("label"), F.col("embedding").alias("vector")),
                          vectors.divisible("id", 50))
