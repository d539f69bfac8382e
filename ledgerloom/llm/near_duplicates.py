"""Near-duplicate documents by MinHash with tensored banding and exact confirmation.

Two documents are linked when their sets of five-word shingles overlap by at least
75 % (intersection over union).  The search has three steps:

1. *Keys.*  ``LEFT`` + ``RIGHT`` small collections of ``HALF`` minhashes are computed per
   distinct shingle set.  A table key is a pair of one left and one right collection, so
   ``LEFT * RIGHT`` tables cost only ``HALF * (LEFT + RIGHT)`` minhashes.  Two sets that
   overlap by 75 % share a key with probability 0.999, closer ones more surely; at 30 % it
   is 0.02.  Keys are formed only from collections that another set has too, as no other
   key can be shared, so most documents form none.
2. *Groups.*  Sets that share keys are joined to the key's smallest document and the
   connected groups are found; no pairs are listed.
3. *Confirmation.*  Each group's full shingle sets are compared exactly.  A large group is
   cut into blocks of bounded size, and every pair of blocks is a task of its own, so a
   group of any size is compared whole.  Documents already known to be connected are
   not compared again.

Documents with equal shingle sets are handled as one, so exact copies cost one row.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.components import connected_components
from ledgerloom.llm.textops import arrow_map, mix, shingle_set, text_bytes
from ledgerloom.session import materialize

HALF = 4
LEFT = RIGHT = 20
MIN_SHARED, OF = 75, 100
BLOCK_BYTES = 8 << 20
#: Shingles that are hashed at a time, which keeps the products in the processor's cache.
STRIDE = 512

#: Shingle hashes are random already, so multiplying by an odd number puts them in another random order.
_ORDERS = mix(np.arange(HALF * (LEFT + RIGHT), dtype=np.uint64), 100)[:, None] | np.uint64(1)

_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("n_bytes", pa.int64()),
                        ("set_a", pa.int64()), ("set_b", pa.int64()),
                        ("left_keys", pa.list_(pa.int64())), ("right_keys", pa.list_(pa.int64()))])
_SIGNATURE_DDL = ("doc_id long, n_shingles long, n_bytes long, set_a long, set_b long, "
                  "left_keys array<long>, right_keys array<long>")


def _half_keys(shingles: np.ndarray) -> np.ndarray:
    low = np.full(len(_ORDERS), 2**64 - 1, dtype=np.uint64)
    for at in range(0, len(shingles), STRIDE):
        np.minimum(low, (_ORDERS * shingles[at:at + STRIDE]).min(axis=1), out=low)
    keys = np.zeros(LEFT + RIGHT, dtype=np.uint64)
    for k in range(HALF):
        keys = mix(keys ^ low[k::HALF], k)
    return keys.view(np.int64)


def _signatures(batch: pa.RecordBatch) -> dict:
    out = {name: [] for name in _SIGNATURE.names}
    for doc_id, raw in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
        shingles = shingle_set(raw)
        keys = _half_keys(shingles) if len(shingles) else np.empty(0, np.int64)
        total = [int(mix(shingles, s).sum(dtype=np.uint64).astype(np.int64)) for s in (1, 2)]
        row = (doc_id, len(shingles), len(raw), *total, keys[:LEFT], keys[LEFT:])
        for name, value in zip(_SIGNATURE.names, row):
            out[name].append(value)
    return out


def _shared_collections(distinct_sets: DataFrame) -> DataFrame:
    """Each document's left and right collections that another document has too."""
    every = distinct_sets.select("doc_id", F.posexplode(F.concat("left_keys", "right_keys")).alias("place", "low"))
    shared = every.groupBy("place", "low").agg(F.count("*").alias("n")).where("n > 1")
    found, left = F.struct("place", "low"), F.col("place") < LEFT
    return (every.join(shared, ["place", "low"], "left_semi").groupBy("doc_id")
            .agg(F.collect_list(F.when(left, found)).alias("lefts"), F.collect_list(F.when(~left, found)).alias("rights")))


def _candidate_links(distinct_sets: DataFrame) -> DataFrame:
    """Each document to the smallest one with which it shares a table key."""
    keys = (_shared_collections(distinct_sets)
            .select("doc_id", "rights", F.explode("lefts").alias("left"))
            .select("doc_id", "left", F.explode("rights").alias("right"))
            .select("doc_id", F.xxhash64("left", "right").alias("table_key")))
    shared = (keys.groupBy("table_key").agg(F.min("doc_id").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    return (keys.join(shared, "table_key").where("doc_id != first")
            .select(F.col("doc_id").alias("src"), F.col("first").alias("dst")).distinct())


def _root(parent: list[int], x: int) -> int:
    while parent[x] != x:
        parent[x] = parent[parent[x]]
        x = parent[x]
    return x


def _confirm(members: list[tuple[int, int, bytes]], crossing: bool) -> list[tuple[int, int]]:
    """Links that connect one task's documents, compared on full shingle sets.

    ``members`` are (doc_id, block, text); when ``crossing``, only pairs from
    different blocks are compared, as each block also has a task of its own.
    """
    members = sorted(members, key=lambda m: m[:2])
    sets = [shingle_set(raw) for _, _, raw in members]
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    names, flat = np.unique(np.concatenate(sets), return_inverse=True)
    blocks = np.array([block for _, block, _ in members])
    parent, links = list(range(len(members))), []
    group = np.arange(len(members))
    held = np.zeros(len(names), dtype=np.int32)
    for i in range(len(members)):
        open_ = group != group[i]
        open_[:i] = False
        if crossing:
            open_ &= blocks != blocks[i]
        if not open_.any():
            continue
        own = flat[starts[i]:starts[i] + sizes[i]]
        held[own] = 1
        common = np.add.reduceat(held[flat], starts)
        held[own] = 0
        near = open_ & (OF * common >= MIN_SHARED * (sizes + sizes[i] - common))
        for j in np.flatnonzero(near):
            a, b = _root(parent, i), _root(parent, int(j))
            if a != b:
                parent[max(a, b)] = min(a, b)
                links.append((members[i][0], members[j][0]))
                group[group == group[j]] = group[i]
    return links


def _confirm_sorted(batches):
    """Confirm task by task over rows sorted by (part, low, high)."""
    schema = pa.schema([("src", pa.int64()), ("dst", pa.int64())])
    task, members = None, []

    def done():
        links = _confirm(members, task[1] != task[2]) if len(members) > 1 else []
        return pa.RecordBatch.from_arrays(
            [pa.array([link[k] for link in links], pa.int64()) for k in (0, 1)], schema=schema)

    for batch in batches:
        columns = [batch.column(c).to_pylist() for c in ("part", "low", "high", "doc_id", "block")]
        for part, low, high, doc_id, block, raw in zip(*columns, text_bytes(batch.column("text"))):
            if task != (part, low, high):
                if task:
                    yield done()
                task, members = (part, low, high), []
            members.append((doc_id, block, raw))
    if task:
        yield done()


def _confirmed_links(texts: DataFrame, groups: DataFrame, sizes: DataFrame) -> DataFrame:
    """Exact links inside candidate groups, in blocks of about ``BLOCK_BYTES``."""
    sized = groups.join(sizes, groups.node == sizes.doc_id).select("doc_id", "component", "n_bytes")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.sum("n_bytes") / BLOCK_BYTES).cast("int").alias("n_blocks"))
    tasks = (sized.join(blocks, "component")
             .withColumn("block", F.pmod(F.xxhash64("doc_id"), F.greatest("n_blocks", F.lit(1))).cast("int"))
             .select("doc_id", F.col("component").alias("part"), "block",
                     F.explode(F.sequence(F.lit(0), F.greatest("n_blocks", F.lit(1)) - 1)).alias("other"))
             .select("doc_id", "part", "block", F.least("block", "other").alias("low"),
                     F.greatest("block", "other").alias("high")))
    return (texts.join(tasks, "doc_id")
            .repartition("part", "low", "high").sortWithinPartitions("part", "low", "high")
            .select("part", "low", "high", "doc_id", "block", "text")
            .mapInArrow(_confirm_sorted, "src long, dst long"))


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Near-duplicate component of every document.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links,
    itself included) and kept (whether the document is its component's smallest).  A
    document with fewer than five words is one shingle; a null, empty or blank text
    has none and stays alone.  Other columns of ``documents`` are ignored; an empty
    table gives an empty one.
    """
    texts = documents.select("doc_id", "text")
    signed = materialize(texts.mapInArrow(arrow_map(_signatures, _SIGNATURE), _SIGNATURE_DDL), "signatures")
    equal_sets = (signed.where("n_shingles > 0").groupBy("set_a", "set_b", "n_shingles")
                  .agg(F.min("doc_id").alias("first"), F.count("*").alias("copies")))
    distinct_sets = signed.join(equal_sets.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    groups = connected_components(_candidate_links(distinct_sets))
    near = connected_components(_confirmed_links(texts, groups, signed.select("doc_id", "n_bytes")))
    moved = (equal_sets.join(near, F.col("first") == F.col("node"), "left")
             .where("copies > 1 or component is not null")
             .select("set_a", "set_b", "n_shingles", F.coalesce("component", "first").alias("component")))
    component = F.coalesce("component", "doc_id")
    return (signed.join(moved, ["set_a", "set_b", "n_shingles"], "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def without_near_duplicates(documents: DataFrame) -> DataFrame:
    """One document of each component, the smallest doc_id, with all its columns."""
    copies = materialize(near_duplicates(documents).where("not kept").select("doc_id"), "copies")
    return documents.join(copies, "doc_id", "left_anti").select(documents.columns)


def documents_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate components over the ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{source_dir}/documents.parquet"))
