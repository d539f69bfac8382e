"""Packing of tokenized documents into training sequences by concatenate and cut.

All documents' token ids form one long stream in storage order, cut every
``length`` tokens.  Where a document starts in the stream follows from two prefix
sums: tokens before it in its own partition, kept while tokenizing, and the totals
of the partitions before that one.  Only the last sequence needs padding.

Token ids are stored once in the shared folder, so a lost executor repeats its own
partition alone and every piece is cut from the same ids.
"""

from __future__ import annotations

import functools
import os
import re

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from ledgerloom.llm.textops import text_bytes
from ledgerloom.session import materialize

SEQUENCE_TOKENS = 2048
END_ID = 1
VOCABULARY = "word_bpe_49k.json"
CACHED_PIECES = 1_000_000

_LETTERS = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")
_PARTS = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]++(?=[!-&(-/:-@\[-`{-~])|[^ \n]+")
_TOKENS = pa.schema([("doc_id", pa.int64()), ("part", pa.int32()), ("before", pa.int64()),
                     ("n_tokens", pa.int64()), ("ids", pa.binary())])
_TOKENS_DDL = "doc_id long, part int, before long, n_tokens long, ids binary"


class WordTokenizer(dict):
    """Token ids of whole texts for a vocabulary that drops white space and lower-cases.

    Such a vocabulary never joins two words, nor a word and the punctuation after it,
    so the ids of each piece of text are kept here and looked up when it comes again.
    The store is emptied when it is full.
    """

    def __init__(self, path: str):
        super().__init__()
        self._whole = Tokenizer.from_file(path)
        self._letters = Tokenizer.from_file(path)
        self._letters.normalizer = normalizers.Sequence([])
        self._letters.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)

    def __missing__(self, piece: str) -> bytes:
        if _LETTERS.fullmatch(piece):
            coded = self._coded(self._letters, piece.lower())
        elif len(parts := _PARTS.findall(piece)) > 1:
            coded = b"".join([self[p] for p in parts])
        else:
            coded = self._coded(self._whole, piece)
        if len(self) >= CACHED_PIECES:
            self.clear()
        self[piece] = coded
        return coded

    @staticmethod
    def _coded(tokenizer: Tokenizer, piece: str) -> bytes:
        return np.array(tokenizer.encode(piece, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def ids(self, text: str) -> bytes:
        """Little-endian unsigned 32-bit ids of ``text``."""
        return b"".join(map(self.__getitem__, text.split(" ")))


@functools.lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker process's own tokenizer, kept for the tasks that follow."""
    return WordTokenizer(path)


def _tokenize(tokenizer_dir: str | None, end_id: int):
    end = np.array([end_id], dtype="<u4").tobytes()

    def apply(batches):
        tokenizer = word_tokenizer(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY))
        part, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            ids = [tokenizer.ids(raw.decode("utf-8", "replace")) + end for raw in text_bytes(batch.column("text"))]
            counts = np.array([len(i) // 4 for i in ids], dtype=np.int64)
            starts = before + np.concatenate(([0], np.cumsum(counts)))
            before = int(starts[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").cast(pa.int64()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts[:-1], pa.int64()), pa.array(counts, pa.int64()), pa.array(ids, pa.binary())],
                schema=_TOKENS)
    return apply


def pack(documents: DataFrame, length: int = SEQUENCE_TOKENS, tokenizer_dir: str | None = None,
         end_id: int = END_ID) -> DataFrame:
    """Pieces of documents in sequences of ``length`` tokens.

    Every document is its token ids and then ``end_id``; a null or empty text is
    ``end_id`` alone.  Returns one row per piece: doc_id, start (its document's ids
    before it), length, ids_crc32, doc_tokens, sequence_id, offset (its place in the
    sequence), continued (whether the document goes on in the next sequence) and ids
    (little-endian unsigned 32-bit).  Repeated rows are packed as often as they come.
    ``tokenizer_dir`` holds the vocabulary file and defaults to TOKENIZER_DIR.
    """
    tokens = materialize(
        documents.select("doc_id", "text").mapInArrow(_tokenize(tokenizer_dir, end_id), _TOKENS_DDL), "tokens")
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("part_tokens"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("part_tokens").over(earlier), F.lit(0)).alias("part_start"))
    # One row per partition of the input, so the broadcast stays small at any size.
    placed = tokens.join(F.broadcast(offsets), "part").withColumn("at", F.col("part_start") + F.col("before"))
    first = F.expr(f"at div {length}")
    last = F.expr(f"(at + n_tokens - 1) div {length}")
    pieces = placed.select(
        "doc_id", "at", "n_tokens", "ids", F.explode(F.sequence(first, last)).alias("sequence_id"))
    begin = F.greatest("at", F.col("sequence_id") * length)
    end = F.least(F.col("at") + F.col("n_tokens"), (F.col("sequence_id") + 1) * length)
    cut = pieces.select(
        "doc_id", (begin - F.col("at")).alias("start"), (end - begin).alias("length"),
        F.col("n_tokens").alias("doc_tokens"), "sequence_id", (begin - F.col("sequence_id") * length).alias("offset"),
        (end < F.col("at") + F.col("n_tokens")).alias("continued"), "ids")
    own = F.substring("ids", (F.col("start") * 4 + 1).cast("int"), (F.col("length") * 4).cast("int"))
    return cut.withColumn("ids", own).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset",
        "continued", "ids")


def documents_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ``documents`` table packed into sequences, each piece described by its checksum."""
    return pack(spark.read.parquet(f"{source_dir}/documents.parquet")).drop("ids")
