"""Quartile bucket digests of documents: short fingerprints whose distance follows the text's.

Byte triplets of a sliding window are hashed into buckets and counted.  A fingerprint
holds, per bucket, the quartile its count falls in, and the text's length on a
logarithmic scale.  Comparing two fingerprints adds up the quartile steps between them;
the sum is bounded, and the likeness falls from 1 (equal) to 0 (as far apart as
unrelated texts).
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.textops import CHUNK_BYTES, mix, text_bytes
from ledgerloom.session import shuffle_partitions

BUCKETS = 256
#: Places of the three bytes of a triplet inside a window of five bytes.
TRIPLETS = ((0, 1, 2), (0, 1, 3), (0, 2, 3), (0, 1, 4), (0, 2, 4), (0, 3, 4))
#: Weight of a difference of 0 to 3 quartiles, and the sum at which likeness ends.
STEP_SCORES = np.array([0, 1, 2, 6])
LENGTH_SCORE = 2
SCORE_BOUND = 500
RANGES_PER_PARTITION = 4

_MIXED = [mix(np.arange(256, dtype=np.uint64), 31 + k).astype(np.uint16) for k in range(3 * len(TRIPLETS))]


def fingerprint(raw: bytes) -> str:
    """Hexadecimal digest: two digits of length, then two bits per bucket."""
    counts = np.zeros(BUCKETS, dtype=np.int64)
    for at in range(0, len(raw), CHUNK_BYTES):
        data = np.frombuffer(raw, dtype=np.uint8)[at:at + CHUNK_BYTES + 4]
        for k, (a, b, c) in enumerate(TRIPLETS):
            n = min(len(data) - c, CHUNK_BYTES)
            if n > 0:
                x, y, z = _MIXED[3 * k:3 * k + 3]
                hashed = x[data[a:a + n]] + y[data[b:b + n]]
                hashed ^= hashed >> 7
                hashed += z[data[c:c + n]]
                counts += np.bincount((hashed ^ (hashed >> 8)) & (BUCKETS - 1), minlength=BUCKETS)
    ordered = np.sort(counts)
    limits = ordered[[BUCKETS // 4 - 1, BUCKETS // 2 - 1, 3 * BUCKETS // 4 - 1]]
    codes = (counts[:, None] > limits).sum(1).reshape(-1, 4)
    packed = (codes << np.array([6, 4, 2, 0])).sum(1).astype(np.uint8)
    length = min(255, int(round(8 * np.log2(1 + len(raw)))))
    return f"{length:02x}" + packed.tobytes().hex()


def likeness(one: str, other: str) -> float:
    """1 for equal fingerprints down to 0 at the bound of the difference score."""
    a, b = (np.frombuffer(bytes.fromhex(x), dtype=np.uint8) for x in (one, other))
    shifts = np.array([[6], [4], [2], [0]], dtype=np.uint8)
    steps = np.abs(((a[1:] >> shifts) & 3).astype(np.int64) - ((b[1:] >> shifts) & 3))
    score = STEP_SCORES[steps].sum() + LENGTH_SCORE * abs(int(a[0]) - int(b[0]))
    return 1.0 - min(int(score), SCORE_BOUND) / SCORE_BOUND


_ROWS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                   ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                   ("near_edited", pa.float64()), ("near_next", pa.float64())])
_ROWS_DDL = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
             "edited_fingerprint string, near_edited double, near_next double")


def _compare(doc_id: int, text: str, own: str, following: str, its: str) -> tuple:
    half = len(text) // 2
    edited = (text[:len(text) - half] + following[:half]).encode()
    changed = fingerprint(edited)
    return (doc_id, len(text), hashlib.sha256(edited).hexdigest(), own, changed,
            likeness(own, changed), likeness(own, its))


def _with_next(batches):
    """Compare each row with the next one of its range; a range's last row only serves its predecessor."""
    held = None
    for batch in batches:
        made = []
        rows = zip(batch.column("part").to_pylist(), batch.column("tail").to_pylist(),
                   batch.column("doc_id").to_pylist(), text_bytes(batch.column("text")))
        for part, tail, doc_id, raw in rows:
            text, digest = raw.decode("utf-8", "replace"), fingerprint(raw)
            if held and held[0] == part:
                made.append(_compare(*held[1:], text, digest))
            held = None if tail else (part, doc_id, text, digest)
        if made:
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, f.type) for column, f in zip(zip(*made), _ROWS)], schema=_ROWS)


def _range_of(doc_id: Column, starts: list[int]) -> Column:
    """Number of the id's range; ``starts`` are the ranges' highest ids, in falling order."""
    width = math.isqrt(len(starts)) + 1
    nested = F.array(*(F.array(*map(F.lit, starts[k:k + width])) for k in range(0, len(starts), width)))
    group = F.size(F.filter(F.array(*map(F.lit, starts[::width])), lambda s: s >= doc_id))
    inside = F.size(F.filter(F.get(nested, group - 1), lambda s: s >= doc_id))
    return F.when(group > 0, (group - 1) * width + inside - 1).otherwise(-1)


def edited_fingerprints(documents: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited one, and how near they are.

    The edited text ends in the beginning of the next document (by descending doc_id,
    the first after the last) in place of its own second half.  Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next (likeness
    to the edited text and to the next document, 0 to 1).  Null counts as empty; empty
    texts are alike; a single document follows itself; rows that repeat a doc_id follow
    each other in the order of their texts.

    Documents are dealt to ranges of ids and sorted there, so each text is shuffled once.
    The first document of a range also goes to the range before it, as its tail.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    ids = texts.select("doc_id")
    ranges = RANGES_PER_PARTITION * shuffle_partitions(documents.sparkSession)
    shares = [(k + 1) / ranges for k in range(ranges)]
    starts = ids.agg(F.percentile_approx("doc_id", shares, 100 * ranges)).first()[0]
    part = _range_of(F.col("doc_id"), sorted(set(starts or [0]), reverse=True))
    in_order, all_ranges = Window.orderBy("own"), Window.orderBy("own").rowsBetween(0, Window.unboundedFollowing)
    # One row per range: its first document, and the range that this document ends.
    heads = (ids.groupBy(part.alias("own")).agg(F.max("doc_id").alias("doc_id"))
             .select("doc_id", F.coalesce(F.lag("own").over(in_order), F.last("own").over(all_ranges)).alias("ends")))
    own, tail = (F.struct(p.alias("part"), F.lit(t).alias("tail")) for p, t in ((part, False), (F.col("ends"), True)))
    dealt = (texts.join(F.broadcast(heads), "doc_id", "left")
             .select("doc_id", "text", F.explode(F.when(F.col("ends").isNull(), F.array(own))
                                                 .otherwise(F.array(own, tail))).alias("to"))
             .select("to.part", "to.tail", "doc_id", "text"))
    return (dealt.repartition("part").sortWithinPartitions("part", "tail", F.desc("doc_id"), "text")
            .mapInArrow(_with_next, _ROWS_DDL))


def documents_fingerprints(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprints over the ``documents`` table."""
    return edited_fingerprints(spark.read.parquet(f"{source_dir}/documents.parquet"))
