"""The manifest's digests and proofs against a tree built in plain Python; the records are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from pyspark.sql import functions as F

from ledgerloom.llm.manifest import folded_root, leaf_digest, manifest, proof_digest


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves):
    """Root of the leaves, and for each the digests before and after it on every level."""
    proofs, below, nodes = [[] for _ in leaves], [[i] for i in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(at, min(at + 8, len(nodes))) for at in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in below[k]:
                    proofs[leaf].append(("".join(nodes[i] for i in run if i < k), "".join(nodes[i] for i in run if i > k)))
        below = [[leaf for k in run for leaf in below[k]] for run in runs]
        nodes = [digest("".join(nodes[i] for i in run)) for run in runs]
    return nodes[0], proofs


def expected(rows):
    parts = defaultdict(list)
    for key, part, text in rows:
        leaf = digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (key, part, text)))
        parts[part].append((key is not None, key or 0, leaf, key))
    order = sorted(parts, key=lambda p: (p is not None, (p or "").encode()))
    trees = [tree([leaf for *_, leaf, _ in sorted(parts[p], key=lambda r: r[:3])]) for p in order]
    root, tops = tree([subroot for subroot, _ in trees])
    return sorted((str(key), leaf, subroot, root, proof + top) for p, (subroot, proofs), top in zip(order, trees, tops)
                  for (*_, leaf, key), proof in zip(sorted(parts[p], key=lambda r: r[:3]), proofs))


def proven(spark, rows):
    records = spark.createDataFrame(rows, "key long, part string, text string")
    records = records.withColumn("leaf", leaf_digest(["key", "part", "text"])).withColumns(
        {"root": F.lit("old"), "node": F.lit(1), "tree": F.lit("x"), "digest": F.lit(None).cast("int")})
    return manifest(records, "key", "part", "leaf")


def check(spark, rows):
    made = proven(spark, rows)
    got = made.select("*", folded_root("leaf", "proof").alias("folded"), proof_digest("proof").alias("joined")).collect()
    assert sorted((str(r.key), r.leaf, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got) == expected(rows)
    assert all(r.folded == r.root and r.tree == "x" for r in got)
    assert all(r.joined == digest("".join(b + a for b, a in r.proof)) for r in got)


def test_parts_of_all_sizes(spark):
    """Trees of no level to four, with a null part, null values, long texts and repeated rows."""
    rng, rows = random.Random(5), []
    for part, size in ((None, 9), ("", 1), ("a", 520), ("b", 64), ("é", 65), ("😀", 8)):
        rows += [(rng.randrange(10 ** 9), part, rng.choice([None, "", "Éa", "word " * 3000])) for _ in range(size)]
    check(spark, rows + rows[:3] + [(None, "a", "x"), (None, "a", None)])


def test_many_parts(spark):
    check(spark, [(i, f"part {i % 70}", "text") for i in range(150)])


def test_single_record_and_empty_table(spark):
    check(spark, [(1, None, None)])
    assert proven(spark, []).collect() == []


def test_changed_record_leads_elsewhere(spark):
    made = proven(spark, [(i, "a", f"text {i}") for i in range(100)])
    other = F.when(F.col("key") == 7, F.sha2("text", 256)).otherwise(F.col("leaf"))
    assert [r.key for r in made.where(folded_root(other, "proof") != F.col("root")).collect()] == [7]
