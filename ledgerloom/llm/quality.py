"""Quality of documents from how well they compress with good or with bad examples.

One zstandard dictionary is trained on texts labelled good and one on texts labelled
bad.  Every block of a text is compressed with both; the dictionary of the class that a
text resembles saves more.  The size difference, normalised by the size, over the whole
text and in its worst block, and the plain compression ratio become a probability by
logistic calibration on labelled texts that the dictionaries haven't seen.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.labelled import SAMPLE_DOCUMENTS, Calibration, fold, training_sample
from ledgerloom.llm.textops import arrow_map, text_bytes

BLOCK_BYTES = 1024
DICTIONARY_BYTES = 256 << 10
LEVEL = 3
ACCEPTED = 0.3
FOLDS, HELD_OUT_FOLD = 5, 0


def _blocks(raw: bytes) -> list[bytes]:
    return [raw[i:i + BLOCK_BYTES] for i in range(0, len(raw), BLOCK_BYTES)] or [b""]


def _dictionary(texts: list[bytes]) -> bytes:
    """A dictionary for the texts; with too few of them to train one, the texts themselves."""
    blocks = [b for t in texts for b in _blocks(t) if b]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[-DICTIONARY_BYTES:] or bytes(8)


@functools.lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    loaded = zstandard.ZstdCompressionDict(dictionary)
    loaded.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=loaded, write_content_size=False, write_checksum=False,
                                    write_dict_id=False)


def compression_scores(raw: bytes, good: bytes, bad: bytes) -> tuple[float, float, float]:
    """Size difference over the whole text and in its worst block, and the compression ratio."""
    blocks = _blocks(raw)
    sizes = np.array([[len(_compressor(d).compress(b)) for d in (good, bad)] for b in blocks], dtype=float)
    saved = sizes[:, 1] - sizes[:, 0]
    largest = sizes.max(1)
    return saved.sum() / largest.sum(), (saved / largest).min(), len(raw) / sizes.min(1).sum()


class QualityModel:
    """Dictionaries of both classes and the calibrated score on top of them."""

    def __init__(self, sample: list[tuple[bytes, int]]):
        taught, checked = sample[0::2] + sample[1::4], sample[3::4]
        self.good, self.bad = (_dictionary([t for t, y in taught if y == label]) for label in (1, 0))
        checked = checked or sample or [(b"", 1)]
        self.calibration = Calibration(np.array([self.scores(t) for t, _ in checked]),
                                       np.array([y for _, y in checked]))

    def scores(self, raw: bytes) -> tuple[float, float, float]:
        return compression_scores(raw, self.good, self.bad)


def good_documents(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """The documents that the model accepts, with all their columns, in one pass without a shuffle."""
    model = QualityModel(training_sample(documents, labels, "quality", F.lit(True), sample))

    def accept(batches):
        for batch in batches:
            scores = model.calibration([model.scores(raw) for raw in text_bytes(batch.column("text"))]
                                       or np.empty((0, 3)))
            yield batch.filter(pa.array(scores >= ACCEPTED))

    return documents.mapInArrow(accept, documents.schema)


def quality_scores(documents: DataFrame, labels: DataFrame, used_for_training=None,
                   sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Probability that each document is of good quality: doc_id, score, predicted.

    ``labels`` has doc_id and quality (1 good, 0 bad); rows that meet
    ``used_for_training`` (all by default) may teach, at most ``sample`` of them.
    ``predicted`` is 1 from a score of ``ACCEPTED`` on.  Null and empty texts are scored
    as texts that save nothing with either dictionary.  Every row gives one row, also
    repeated ones; without labels the score is the same for all.
    """
    used = F.lit(True) if used_for_training is None else used_for_training
    model = QualityModel(training_sample(documents, labels, "quality", used, sample))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"),
                "score": model.calibration([model.scores(raw) for raw in text_bytes(batch.column("text"))])}

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(arrow_map(score, schema), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int")))


def documents_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the ``documents`` table from a model that never saw the held-out fold's labels."""
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    scored = quality_scores(spark.read.parquet(f"{source_dir}/documents.parquet"),
                            spark.read.parquet(f"{source_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
