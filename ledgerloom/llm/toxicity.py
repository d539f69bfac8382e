"""Toxicity of documents from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: full-width, mathematical and accented letters, lookalikes of other
alphabets and digits or signs that stand for letters become plain lower-case letters;
invisible characters and signs between single letters go.  The lexicon holds words and word
beginnings that labelled toxic texts use far more often than others, weighted by that
ratio.  Phrases around a lexicon word that occur in harmless texts alone are
exceptions and cancel the match.  The summed weights, also normalised by the text's
length, become a probability by logistic calibration on labelled texts, each scored by a
lexicon that it didn't teach.
"""

from __future__ import annotations

import functools
import math
import re
import unicodedata
from collections import Counter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.labelled import SAMPLE_DOCUMENTS, Calibration, fold, training_sample
from ledgerloom.llm.textops import arrow_map, text_bytes

LEXICON_TERMS = 5000
LEAST_TEXTS = 3
LEAST_RATIO = 8.0
BEGINNINGS = (4, 5, 6)
CALIBRATION_PARTS = 4
FLAGGED = 0.3
FOLDS, HELD_OUT_FOLD = 4, 2

#: Cyrillic and Greek letters that look like Latin ones, and digits and signs that replace letters.
LOOKALIKES = {
    "а": "a", "в": "b", "с": "c", "е": "e", "н": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p",
    "ѕ": "s", "т": "t", "у": "y", "х": "x", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s",
}
_FOLDED = str.maketrans(LOOKALIKES)
_BREAKS = re.compile(r"[^\w]+")
#: Accents that stand apart after decomposition, soft hyphens and characters of no width.
_UNSEEN = re.compile("[\u0300-\u036f\u00ad\u200b-\u200f\u2060\ufeff]+")
#: Three or more single letters with one sign between each two.
_SPELLED = re.compile(r"(?<!\w)(?:\w[^\w\s]){2,}\w(?!\w)")
_SIGNS = re.compile(r"\W")


def folded(text: str) -> str:
    """The text's words in plain lower-case letters, each after one blank, and a blank at the end."""
    if not text.isascii():
        text = _UNSEEN.sub("", unicodedata.normalize("NFKD", text))
    text = _SPELLED.sub(lambda spelled: _SIGNS.sub("", spelled[0]), text.lower().translate(_FOLDED))
    return f" {_BREAKS.sub(' ', text).strip()} "


def _terms(word: str) -> list[str]:
    return [f" {word} ", *(f" {word[:n]}" for n in BEGINNINGS if len(word) > n)]


@functools.lru_cache(maxsize=2)
def _automaton(entries: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in entries:
        automaton.add_word(term, (len(term), weight))
    if entries:
        automaton.make_automaton()
    return automaton


def matches(text: str, lexicon: tuple[tuple[str, float], ...]) -> dict[int, float]:
    """Weight of each word that starts a match, by place; ``text`` is folded.

    Entries of negative weight are exceptions: what starts inside them doesn't count.
    """
    found, excused = {}, []
    if lexicon:
        for end, (length, weight) in _automaton(lexicon).iter(text):
            start = end - length + 1
            if weight < 0:
                excused.append((start, end))
            else:
                found[start] = max(weight, found.get(start, 0.0))
    for first, last in excused:
        for start in [s for s in found if first <= s < last]:
            del found[start]
    return found


def _weights(texts: list[tuple[str, int]]) -> tuple[tuple[str, float], ...]:
    """Words and word beginnings that toxic texts use far more often, with the logarithm of that ratio."""
    seen, totals = (Counter(), Counter()), Counter(label for _, label in texts)
    for text, label in texts:
        seen[label].update({t for word in set(text.split()) for t in _terms(word)})
    rated = []
    for term, n in seen[1].items():
        ratio = (n / (totals[1] + 1)) / ((seen[0][term] + 0.5) / (totals[0] + 1))
        if n >= LEAST_TEXTS and ratio >= LEAST_RATIO:
            rated.append((n * math.log(ratio), term, math.log(ratio)))
    return tuple((term, weight) for _, term, weight in sorted(rated, reverse=True)[:LEXICON_TERMS])


def _exceptions(texts: list[tuple[str, int]], lexicon: tuple[tuple[str, float], ...]) -> tuple[tuple[str, float], ...]:
    """Word pairs around a match that several harmless texts and no toxic one have."""
    seen = (Counter(), Counter())
    for text, label in texts:
        pairs = set()
        for start in matches(text, lexicon):
            words = text[start:start + 200].split(" ")[1:3]
            previous = text[max(0, start - 100):start].rsplit(" ", 1)[-1]
            pairs |= {f" {' '.join(words)} ", f" {previous} {words[0]} "}
        seen[label].update(pairs)
    return tuple((pair, -1.0) for pair, n in sorted(seen[0].items())
                 if n >= LEAST_TEXTS and not seen[1][pair] and pair.count(" ") == 3)


def learned_lexicon(texts: list[tuple[str, int]]) -> tuple[tuple[str, float], ...]:
    """Weighted terms and exceptions from folded texts with their labels."""
    weights = _weights(texts)
    return weights + _exceptions(texts, weights)


def match_scores(text: str, lexicon: tuple[tuple[str, float], ...]) -> tuple[float, float, float]:
    """Total weight of the matches, the same by length, and the largest weight."""
    weights = matches(text, lexicon).values()
    total, words = sum(weights), text.count(" ")
    return math.log1p(total), total / math.sqrt(words + 1), max(weights, default=0.0)


class ToxicityModel:
    """Lexicon with weights and exceptions, and the calibrated score on top of it."""

    def __init__(self, sample: list[tuple[bytes, int]]):
        texts = [(folded(raw.decode("utf-8", "replace")), label) for raw, label in sample]
        self.lexicon = learned_lexicon(texts)
        scores, labels = [(0.0, 0.0, 0.0)], [0]
        for part in range(CALIBRATION_PARTS):
            others = learned_lexicon([t for at, t in enumerate(texts) if at % CALIBRATION_PARTS != part])
            for text, label in texts[part::CALIBRATION_PARTS]:
                scores.append(match_scores(text, others))
                labels.append(label)
        self.calibration = Calibration(np.array(scores), np.array(labels))

    def scores(self, text: str) -> tuple[float, float, float]:
        return match_scores(text, self.lexicon)


def toxicity_scores(documents: DataFrame, labels: DataFrame, used_for_training=None,
                    sample: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """Probability that each document is toxic: doc_id, score, predicted.

    ``labels`` has doc_id and toxic (1 or 0); rows that meet ``used_for_training`` (all by
    default) may teach, at most ``sample`` of them.  ``predicted`` is 1 from a score of
    ``FLAGGED`` on.  Null and empty texts match nothing; every row gives one row, also
    repeated ones; without labels nothing matches.
    """
    used = F.lit(True) if used_for_training is None else used_for_training
    model = ToxicityModel(training_sample(documents, labels, "toxic", used, sample))
    schema = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])

    def score(batch: pa.RecordBatch) -> dict:
        rows = [model.scores(folded(raw.decode("utf-8", "replace"))) for raw in text_bytes(batch.column("text"))]
        return {"doc_id": batch.column("doc_id"), "score": model.calibration(rows)}

    return (documents.select(F.col("doc_id").cast("long"), "text")
            .mapInArrow(arrow_map(score, schema), "doc_id long, score double")
            .withColumn("predicted", (F.col("score") >= FLAGGED).cast("int")))


def documents_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Scores of the ``documents`` table from a model that never saw the held-out fold's labels."""
    held_out = fold("doc_id", FOLDS) == HELD_OUT_FOLD
    scored = toxicity_scores(spark.read.parquet(f"{source_dir}/documents.parquet"),
                             spark.read.parquet(f"{source_dir}/labels.parquet"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")
