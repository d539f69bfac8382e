"""Merkle manifest of a dataset: one root digest, and for each record a proof that it belongs.

Every record is a leaf.  The leaves of one part of the dataset (one language, say) are in
key order; runs of eight neighbouring nodes get a common parent, level by level, up to the
part's root.  The roots of the parts, in order, grow a last tree to the root of the dataset.

A record's proof is the list of its siblings on each level.  Proofs are found by pointer
jumping: every inner node starts with its siblings and a pointer to its parent.  Joining the
nodes with themselves appends to each the siblings of the ancestor that it points to and
takes over that ancestor's pointer, so the distance doubles with every join.  A run of
leaves then takes the finished list of its parent.  Ancestors that many nodes share are few,
so Spark can broadcast them where the key of a join is crowded.

All steps are DataFrame functions; each level and each join is stored, so a lost executor
repeats one of them at most.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.operators.joins import skew_split_lookup_join
from ledgerloom.operators.keys import dense_key
from ledgerloom.session import materialize

#: Nodes that share a parent.
RUN = 8
#: The tree over the roots of the parts; the trees of the parts are numbered from 1.
TOP = 0
PROOF = "array<struct<before:string,after:string>>"
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def leaf_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of a record: each field as its length in bytes, a colon and its text; null as a dash."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*written), 256)


def proof_digest(proof: Column | str) -> Column:
    """SHA-256 over all siblings of a proof, level by level, left to right."""
    return F.sha2(F.concat_ws("", F.flatten(F.transform(proof, lambda s: F.array(s.before, s.after)))), 256)


def folded_root(leaf: Column | str, proof: Column | str) -> Column:
    """The root that a leaf's digest and its proof lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(proof, leaf, lambda digest, s: F.sha2(F.concat(s.before, digest, s.after), 256))


def _levels(size: Column) -> Column:
    """Levels above the leaves of a tree with so many leaves; 0 for a single one."""
    return sum((size > F.lit(RUN ** k)).cast("int") for k in range(21))


def _runs(nodes: DataFrame, level: int, name: str) -> DataFrame:
    """Parents of neighbouring nodes, with their children; a tree's only leaf passes its own digest on."""
    parents = nodes.groupBy("tree", "levels", F.floor(F.col("at") / RUN).alias("parent_at")).agg(
        F.sort_array(F.collect_list(F.struct("at", *[c for c in nodes.columns if c not in ("tree", "levels", "at")])))
        .alias("children"))
    digest = F.when(F.col("levels") == 0, F.col("children")[0].digest).otherwise(
        F.sha2(F.concat_ws("", "children.digest"), 256))
    return materialize(parents.select(
        "tree", "levels", F.col("parent_at").alias("at"), digest.alias("digest"),
        F.concat_ws(".", "tree", F.lit(level), "parent_at").alias("node"), "children"), name)


def _tree_runs(nodes: DataFrame, level: int, levels: int) -> list[DataFrame]:
    """Every level of parents above nodes of ``level``; ``levels`` is the height of the tallest tree."""
    made = []
    for k in range(levels):
        made.append(_runs(nodes, level + k + 1, "tree-level"))
        nodes = made[-1].where(F.col("levels") > k + 1).select("tree", "levels", "at", "digest", "node")
    return made


def _siblings(place: str) -> Column:
    """The digests before and after the child at ``place``."""
    others = [F.slice("children.digest", F.lit(1), F.col(place)),
              F.slice("children.digest", F.col(place) + 2, F.lit(RUN))]
    return F.struct(*[F.concat_ws("", o).alias(n) for o, n in zip(others, ("before", "after"))])


def _paths(levels: Sequence[DataFrame]) -> DataFrame:
    """Siblings of every inner node from its own level up to the root, by pointer jumping."""
    steps = [runs.select("*", F.posexplode("children").alias("place", "child")).select(
        F.lit(level).alias("level"), F.col("child.node").alias("node"), F.col("node").alias("up"),
        F.array(_siblings("place")).alias("path")) for level, runs in enumerate(levels, 1)]
    nodes, reach = materialize(reduce(DataFrame.unionByName, steps), "node-paths"), 1
    while reach < len(levels):
        above = nodes.where(F.col("level") > reach).select(
            F.col("node").alias("up"), F.col("up").alias("further"), F.col("path").alias("rest"))
        nodes = materialize(nodes.join(above, "up", "left").select(
            "level", "node", F.coalesce("further", "up").alias("up"),
            F.when(F.col("rest").isNull(), F.col("path")).otherwise(F.concat("path", "rest")).alias("path")), "node-paths")
        reach *= 2
    return nodes.select("node", "path")


def manifest(records: DataFrame, key: str, part: str, leaf: str) -> DataFrame:
    """Add subroot, root and proof to records that have their digest in column ``leaf``.

    The records of each ``part`` are ordered by ``key``, nulls first and equal keys by digest;
    parts are ordered by their UTF-8 bytes, null first.  ``proof`` has before and after, the
    joined digests of the siblings, for every level from the leaf to the root.  Repeated rows
    are leaves of their own; an empty table gives an empty one.  All other columns of
    ``records`` stay; one named like an added column is replaced.
    """
    named = F.coalesce(F.concat(F.lit("="), F.col(part).cast("string")), F.lit(""))
    leaves = materialize(records.select(named.alias("part"), F.col(key).alias("key"), F.col(leaf).alias("digest"),
                                        F.struct(*records.columns).alias("record")), "leaves")
    numbered = dense_key(leaves, ["part", "key", "digest"], "number")
    parts = dense_key(numbered.groupBy("part").agg(F.min("number").alias("first"), F.count("*").alias("size")),
                      ["part"], "tree").withColumn("levels", _levels(F.col("size")))
    parts = materialize(parts, "parts")
    n_parts, tallest = parts.agg(F.count("*"), F.max("levels")).first()
    tallest = max(1, tallest or 0)
    placed = skew_split_lookup_join(numbered, parts, "part", ["tree", "levels", "first"]).select(
        "tree", "levels", (F.col("number") - F.col("first")).alias("at"), "digest", "record")
    levels = _tree_runs(placed, 0, tallest)
    tops = [runs.where(F.greatest("levels", F.lit(1)) == k).select("tree", "digest", "node")
            for k, runs in enumerate(levels, 1)]
    subroots = materialize(reduce(DataFrame.unionByName, tops), "subroots")
    above = next(k for k in range(21) if RUN ** k >= n_parts)
    levels += _tree_runs(subroots.select(F.lit(TOP).cast("long").alias("tree"), F.lit(above).alias("levels"),
                                         (F.col("tree") - 1).alias("at"), "digest", "node"), tallest, above)
    root = (levels[-1] if above else subroots).select("digest").first()
    runs = skew_split_lookup_join(levels[0], subroots.select("tree", F.col("digest").alias("subroot")), "tree", ["subroot"])
    runs = runs.join(_paths(levels[1:]), "node", "left") if len(levels) > 1 else runs.withColumn("path", F.lit(None))
    nothing = F.array().cast(PROOF)
    own = F.when(F.col("levels") > 0, F.array(_siblings("place"))).otherwise(nothing)
    proof = F.concat(own, F.coalesce(F.col("path").cast(PROOF), nothing))
    kept = [F.col(f"record.`{c}`") for c in records.columns if c not in ("subroot", "root", "proof")]
    return (runs.select("*", F.posexplode("children").alias("place", "child"))
            .select("child.record", "subroot", F.lit(root and root[0]).cast("string").alias("root"), proof.alias("proof"))
            .select(*kept, "subroot", "root", "proof"))


def documents_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Manifest of the ``documents`` table, checked against a copy in which every third text is lower-cased.

    The copy stands for data that changed after the manifest was made: ``verified`` tells
    whether a document of the copy still leads to the root.
    """
    changed = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.lit(False))
    text = F.when(changed, F.translate("text", ascii_uppercase, ascii_lowercase)).otherwise(F.col("text"))
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    records = documents.select("doc_id", "lang", leaf_digest(DOCUMENT_FIELDS).alias("leaf"),
                               leaf_digest([*DOCUMENT_FIELDS[:-1], text]).alias("received"))
    proven = manifest(records, "doc_id", "lang", "leaf")
    folded = proven.select("doc_id", "leaf", "subroot", "root", proof_digest("proof").alias("proof_sha256"),
                           folded_root("received", "proof").alias("folded_root"))
    return folded.withColumn("verified", F.col("folded_root") == F.col("root"))
