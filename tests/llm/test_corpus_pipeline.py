"""The whole pipeline over the smallest tables."""

from __future__ import annotations

from collections import defaultdict

import corpus_pipeline
from ledgerloom.llm.decontamination import benchmark_overlap
from ledgerloom.llm.near_duplicates import near_duplicates


def test_pipeline_from_documents_to_sequences(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
    left = documents.where(documents.doc_id.isin(list(pieces)))
    assert 0 < len(pieces) == left.count() < documents.count()
    for own in pieces.values():  # every document that stays is packed whole
        assert sum(length for _, length, _ in own) == own[0][2]
    assert near_duplicates(left).where("not kept").count() == 0
    assert benchmark_overlap(left, spark.read.parquet(f"{folder}/benchmark.parquet")).where("contaminated").count() == 0
