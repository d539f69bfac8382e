"""Score documents with a language model learned from the corpus.

Word counts come from all training documents.  The commonest words have an output of
their own in a recurrent model (``recurrent``); all others belong to classes by their last
two letters, and inside a class a word's share is its count in the corpus.  Classes hold words that
are used in the same kind of documents, counted over all training documents.  A few whole
documents only give the search for kinds of documents and the recurrent model their start.  The
model then learns from every training document: each task trains a copy on its part, and the
copies' parameters are averaged, weighted by tokens.  The counts of up to
``FREQUENT_WORDS`` words travel with the model; rarer words are looked up by a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.labelled import fold
from ledgerloom.llm.recurrent import RecurrentModel
from ledgerloom.llm.textops import text_bytes, words_of_each
from ledgerloom.session import materialize

FREQUENT_WORDS = 300_000
MODEL_WORDS = 1024
CLASS_WORDS = 32
TOPICS = 8
SAMPLE_DOCUMENTS = 1500
#: Tokens that one copy of the recurrent model learns from, those it holds at once, and texts read side by side.
TAUGHT_TOKENS, TAUGHT_AT_ONCE, TAUGHT_WIDTH = 4_000_000, 2_000_000, 256
ENDINGS = 1 << 16
COUNTED_AT_ONCE = 4_000_000
FOLDS, HELD_OUT_FOLD = 5, 1

#: Stands for the end of a text among the word hashes.
END = np.uint64(0xE0D)
_LOG10 = math.log(10)


def _tokens(texts: Iterable[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes and endings of each text's words and its end."""
    for hashes, endings in words_of_each(texts):
        yield np.append(hashes, END), np.append(endings, np.int32(0))


def _count_words(batches):
    """Counts of the partition's words, given out whenever many tokens have gathered."""
    schema = pa.schema([("word", pa.int64()), ("ending", pa.int32()), ("n", pa.int64())])
    hashes, endings, size = [], [], 0

    def counted():
        names, first, n = np.unique(np.concatenate(hashes), return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays([
            pa.array(names.view(np.int64)), pa.array(np.concatenate(endings)[first].astype(np.int32)),
            pa.array(n.astype(np.int64))], schema=schema)

    for batch in batches:
        for h, e in _tokens(text_bytes(batch.column("text"))):
            hashes.append(h)
            endings.append(e)
            size += len(h)
            if size >= COUNTED_AT_ONCE:
                yield counted()
                hashes, endings, size = [], [], 0
    if hashes:
        yield counted()


class Topics:
    """Kinds of documents, told apart by the commonest words, such as those in one language."""

    def __init__(self, top: np.ndarray, texts: list[np.ndarray]):
        """Spherical k-means over the word hashes of some texts; ``top``: the sorted words to look at."""
        self.top, uses = top, np.zeros((len(texts), len(top)), dtype=np.float32)
        for i, hashes in enumerate(texts):
            uses[i] = self._uses(hashes)
        centres = uses[:1]
        while len(centres) < min(TOPICS, len(texts)):
            centres = np.vstack([centres, uses[(uses @ centres.T).max(1).argmin()]])
        for _ in range(10):
            group = (uses @ centres.T).argmax(1)
            centres = np.stack([uses[group == k].sum(0) if (group == k).any() else c for k, c in enumerate(centres)])
            centres /= np.linalg.norm(centres, axis=1, keepdims=True) + 1e-9
        self.centres = centres

    def _uses(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.top):
            return np.zeros(0, dtype=np.float32)
        at = np.minimum(np.searchsorted(self.top, hashes), len(self.top) - 1)
        uses = np.sqrt(np.bincount(at[self.top[at] == hashes], minlength=len(self.top)).astype(np.float32))
        return uses / (np.linalg.norm(uses) + 1e-9)

    def of(self, hashes: np.ndarray) -> int:
        return int((self.centres @ self._uses(hashes)).argmax())


def _topic_uses(texts: DataFrame, topics: Topics, common: np.ndarray) -> np.ndarray:
    """How often each topic's documents use each ending and, after those, each of the ``common`` words."""
    order = np.argsort(common)
    ordered = common[order]

    def count(batches):
        uses = np.zeros((TOPICS, ENDINGS + len(common)), dtype=np.int64)
        for batch in batches:
            for hashes, endings in _tokens(text_bytes(batch.column("text"))):
                topic = uses[topics.of(hashes)]
                np.add.at(topic, endings, 1)
                if len(common):
                    at = np.minimum(np.searchsorted(ordered, hashes), len(common) - 1)
                    np.add.at(topic, ENDINGS + order[at[ordered[at] == hashes]], 1)
        place = np.flatnonzero(uses)
        yield pa.RecordBatch.from_arrays([pa.array(place.astype(np.int32)), pa.array(uses.reshape(-1)[place])],
                                         names=["place", "n"])

    found = texts.select("text").mapInArrow(count, "place int, n long").groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    uses = np.zeros(TOPICS * (ENDINGS + len(common)))
    uses[found["place"].to_numpy()] = found["n"].to_numpy()
    return uses.reshape(TOPICS, -1)


class CorpusModel:
    """Frequent words with their counts, classes of words, and the recurrent model over both."""

    def __init__(self, frequent, endings, weights, sample: list[bytes], training: DataFrame):
        """``frequent`` and ``weights``: (word, n) and, for all words, (ending, sum of n + 1/2)."""
        order = np.argsort(frequent[0])
        self.names, self.counts = frequent[0][order], frequent[1][order]
        ending_of = endings[order]
        texts = list(_tokens(sample or [b""]))
        common = np.argsort(-self.counts, kind="stable")[:MODEL_WORDS]
        topics = Topics(np.sort(self.names[common[:256]]), [hashes for hashes, _ in texts])
        uses = _topic_uses(training, topics, self.names[common])
        self.ending_class = self._likeliest_topic(uses[:, :ENDINGS])
        # Words with an output of their own, neighbours in a class being of one topic.
        common = common[np.lexsort((np.arange(len(common)), self._likeliest_topic(uses[:, ENDINGS:])))]
        n_word_classes = -(-len(common) // CLASS_WORDS)
        self.own_words = len(common)
        self.own_id = np.argsort(common).astype(np.int32)
        self.own_names, self.logs = self.names[common[self.own_id]], np.log(self.counts + 0.5)
        place = np.arange(len(common))
        self.rest = np.full(TOPICS, 0.5)
        np.add.at(self.rest, self.ending_class[weights[0]], weights[1])
        np.add.at(self.rest, self.ending_class[ending_of[common]], -(self.counts[common] + 0.5))
        self.rest = np.maximum(self.rest, 0.5)
        self.network = RecurrentModel(
            np.concatenate([place // CLASS_WORDS, n_word_classes + np.arange(TOPICS)]).astype(np.int32),
            np.concatenate([place % CLASS_WORDS, np.full(TOPICS, -1)]).astype(np.int32),
            n_word_classes + TOPICS, CLASS_WORDS)
        self.network.train([self.model_tokens(*t) for t in texts])

    @staticmethod
    def _likeliest_topic(uses: np.ndarray) -> np.ndarray:
        return (uses / (uses.sum(1, keepdims=True) + 1)).argmax(0)

    def model_tokens(self, hashes: np.ndarray, endings: np.ndarray) -> np.ndarray:
        """The recurrent model's token of each word: its own, or that of its class."""
        tokens = self.own_words + self.ending_class[endings].astype(np.int32)
        if self.own_words:
            at = np.minimum(np.searchsorted(self.own_names, hashes), self.own_words - 1)
            tokens = np.where(self.own_names[at] == hashes, self.own_id[at], tokens)
        return tokens.astype(np.int32)

    def look_up(self, hashes: np.ndarray, endings: np.ndarray):
        """Model tokens, sum of ln(n + 1/2) for all and for class words, number known, and the rare words."""
        tokens = self.model_tokens(hashes, endings)
        classes = tokens[tokens >= self.own_words] - self.own_words
        inside = -np.log(self.rest)[classes].sum()
        if not len(self.names):
            return tokens, 0.0, float(inside), 0, hashes
        at = np.searchsorted(self.names, hashes)
        at[at == len(self.names)] = 0
        known = self.names[at] == hashes
        logs = np.where(known, self.logs[at], 0)
        inside += logs[tokens >= self.own_words].sum()
        return tokens, float(logs.sum()), float(inside), int(known.sum()), hashes[~known]


_SCORED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("known", pa.int64()),
                     ("base", pa.float64()), ("model", pa.float64()), ("rare", pa.list_(pa.int64()))])
_SCORED_DDL = "row long, doc_id long, n_tokens long, known long, base double, model double, rare array<long>"


def _score_with(shared):
    def apply(batches):
        model, row = shared.value, TaskContext.get().partitionId() << 40
        for batch in batches:
            found = [model.look_up(*t) for t in _tokens(text_bytes(batch.column("text")))]
            if not found:
                continue
            tokens, base, inside, known, rare = zip(*found)
            scores = model.network.score(list(tokens)) + np.array(inside)
            columns = (np.arange(row, row + len(found)), batch.column("doc_id"), [len(t) for t in tokens], known,
                       base, scores, [r.view(np.int64) for r in rare])
            row += len(found)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _SCORED)], schema=_SCORED)
    return apply


def _frequent(counts: DataFrame) -> tuple[DataFrame, int, int]:
    """The words counted often enough to be at most ``FREQUENT_WORDS``; number of tokens and of words.

    Words are tallied by the size of their count, so a few hundred rows reach the driver at most.
    """
    sizes = counts.groupBy(F.floor(8 * F.log2("n")).alias("size")).agg(
        F.min("n").alias("least"), F.count("*").alias("words"), F.sum("n").alias("tokens")).collect()
    spread = sorted(sizes, key=lambda size: -size.least)
    held, least = 0, spread[0].least + 1 if spread and spread[0].words > FREQUENT_WORDS else 1
    for size in spread:
        held += size.words
        if held > FREQUENT_WORDS:
            break
        least = size.least
    return counts.where(F.col("n") >= least), sum(size.tokens for size in spread), sum(size.words for size in spread)


def _taught(spark: SparkSession, model: CorpusModel, texts: DataFrame, n_tokens: int) -> dict[str, np.ndarray]:
    """The recurrent model's parameters after learning from all of ``texts`` in separate tasks."""
    parts = max(1, -(-n_tokens // TAUGHT_TOKENS))
    shared, names = spark.sparkContext.broadcast(model), list(model.network.parts)

    def teach(batches):
        own, held, size, weight, so_far = shared.value, [], 0, 0.0, None
        pupil = replace(own.network, parts={k: v.copy() for k, v in own.network.parts.items()})
        for batch in batches:
            for hashes, endings in _tokens(text_bytes(batch.column("text"))):
                held.append(own.model_tokens(hashes, endings))
                size += len(held[-1])
                if size >= TAUGHT_AT_ONCE:
                    so_far, weight = pupil.train(held, 1, TAUGHT_WIDTH, so_far), weight + size
                    held, size = [], 0
        if size:
            pupil.train(held, 1, TAUGHT_WIDTH, so_far)
            weight += size
        if weight:
            flat = np.concatenate([pupil.parts[k].ravel() for k in names]).astype(np.float64)
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat), dtype=np.int32)), pa.array(flat * weight),
                                              pa.array(np.full(len(flat), weight))], names=["place", "value", "weight"])

    # One row for each of the model's parameters, whose number is fixed.
    average = (texts.repartition(parts, "doc_id").sortWithinPartitions("doc_id").select("text")
               .mapInArrow(teach, "place int, value double, weight double")
               .groupBy("place").agg((F.sum("value") / F.sum("weight")).alias("value"))).toArrow().sort_by("place")
    if not average.num_rows:
        return model.network.parts
    cuts = np.cumsum([model.network.parts[k].size for k in names])[:-1]
    return {k: v.reshape(model.network.parts[k].shape).astype(np.float32)
            for k, v in zip(names, np.split(average["value"].to_numpy(), cuts))}


def language_scores(documents: DataFrame, used_for_training=None, sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Log10 probability of every whole document under the corpus's own language model.

    Counts, classes of words and the recurrent model come from all rows that meet
    ``used_for_training`` (all by default).  The model begins with ``sample`` of them, those with
    the smallest id hashes, and then learns from every one.  Without training rows every word
    counts as unseen.
    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in training),
    train_tokens, base_score (each word by its smoothed share of the training tokens)
    and score.  Null and empty texts are an end alone; repeated rows are scored one by one.
    """
    spark = documents.sparkSession
    used = F.lit(True) if used_for_training is None else used_for_training
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    counts = materialize(
        texts.where(used).select("text").mapInArrow(_count_words, "word long, ending int, n long")
        .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "counts")
    frequent, n_tokens, n_words = _frequent(counts)
    table = frequent.toArrow()
    names = table["word"].to_numpy().view(np.uint64)
    weights = counts.groupBy("ending").agg(F.sum(F.col("n") + 0.5).alias("weight")).toArrow()
    chosen = texts.where(used).select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    sampled = (texts.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi")
               .select("doc_id", F.coalesce("text", F.lit("")).alias("text")).toArrow().sort_by("doc_id"))
    model = CorpusModel((names, table["n"].to_numpy()), table["ending"].to_numpy(),
                        (weights["ending"].to_numpy(), weights["weight"].to_numpy()),
                        [t.encode() for t in sampled["text"].to_pylist()], texts.where(used))
    model.network.parts = _taught(spark, model, texts.where(used), n_tokens)
    shared = spark.sparkContext.broadcast(model)
    scored = materialize(texts.mapInArrow(_score_with(shared), _SCORED_DDL), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("uses"))
            .join(counts.select("word", "n"), "word", "left").groupBy("row")
            .agg(F.sum(F.col("uses") * F.log(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_log"),
                 F.sum(F.when(F.col("n").isNotNull(), F.col("uses"))).alias("rare_known")))
    rare_log = F.coalesce("rare_log", F.lit(0.0))
    total = math.log(n_tokens + 0.5 * (n_words + 1))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        ((F.col("base") + rare_log - F.col("n_tokens") * total) / _LOG10).alias("base_score"),
        ((F.col("model") + rare_log) / _LOG10).alias("score"))


def documents_language_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the ``documents`` table by a model that never saw the held-out fold."""
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    scored = language_scores(spark.read.parquet(f"{source_dir}/documents.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")
