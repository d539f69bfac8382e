"""Operators that learn, by their accuracy on held-out or hand-made rows."""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import language_model
from ledgerloom.llm.language_model import documents_language_scores
from ledgerloom.llm.licenses import license_notices
from ledgerloom.llm.main_text import main_text, page_texts, pages_main_text
from ledgerloom.llm.personal_data import mask_personal_data
from ledgerloom.llm.quality import documents_quality, good_documents
from ledgerloom.llm.recurrent import _sums_by
from ledgerloom.llm.textops import words, words_of_each
from ledgerloom.llm.toxicity import documents_toxicity, folded, matches

ODD = [(9001, None), (9002, ""), (9003, " \n"), (9004, "x")]


@pytest.mark.parametrize("job, label, least", [(documents_quality, "quality", 0.95), (documents_toxicity, "toxic", 0.93)])
def test_held_out_accuracy(spark, data_dir, job, label, least):
    rows = job(spark, f"{data_dir}/sf0.01").collect()
    truth = {r.doc_id: r[label] for r in spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").collect()}
    held = [r for r in rows if r.held_out and r.doc_id in truth]
    assert len(held) > 50 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in rows)
    assert sum(r.predicted == truth[r.doc_id] for r in held) / len(held) >= least


def test_classifier_takes_odd_rows_and_no_labels(spark):
    docs = spark.createDataFrame(ODD, "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert good_documents(docs, labels).columns == ["doc_id", "text"]


def test_lexicon_matches_disguised_words_but_not_exceptions():
    lexicon = ((" fool ", 2.0), (" fool proof ", -1.0))
    assert list(matches(folded("You F00L, fооl"), lexicon).values()) == [2.0, 2.0]  # zeros, then Cyrillic letters
    assert not matches(folded("a fool proof plan"), lexicon)
    # Full-width and mathematical letters, accents, a character of no width, and signs between letters.
    for disguised in ("ｆｏｏｌ", "𝐟𝐨𝐨𝐥", "fóöl", "fo\u200bol", "f.o.o.l!", "(F-0-0-L)"):
        assert matches(folded(disguised), lexicon), disguised
    assert folded("e.g. a, b, c; 漢字") == " e g a b c 漢字 "


def test_language_scores(spark, data_dir, monkeypatch):
    monkeypatch.setattr(language_model, "FREQUENT_WORDS", 500)  # so that most words take the join
    monkeypatch.setattr(language_model, "MODEL_WORDS", 128)
    rows = documents_language_scores(spark, f"{data_dir}/sf0.001").collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    words = {i: [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), t or "")), ""]
             for i, t in docs.items()}
    counts = Counter(w for i, ws in words.items() if zlib.crc32(str(i).encode()) % 5 != 1 for w in ws)
    total = sum(counts.values())
    for r in rows:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (
            len(words[r.doc_id]), sum(counts[w] > 0 for w in words[r.doc_id]), total)
        assert r.base_score == pytest.approx(base)
    held = [r for r in rows if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_license_notices(spark):
    rows = [(1, "Intro\nLicensed under the Apache License, Version 2.0.\nmore"), (2, "we license nothing here"),
            (3, "This software is released under the terms of the MIT License"), *ODD]
    found = {r.doc_id: r for r in license_notices(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {i: r.license for i, r in found.items()} == {1: "Apache-2.0", 3: "MIT"}
    assert (found[1].start, found[1].missing, found[3].added) == (6, "", "terms of the")


PAGE = ('<body><header>H</header><nav><a>m</a></nav><article class="post"><h1>T&amp;t</h1><p>one <b>bo</b>ld<br>x&nbsp;y</p>'
        '<div class="share">S</div><form>f</form><section class="comments"><p>c</p></section><p>end</p></article>'
        '<div id="cookie-notice">k</div></body>')


def test_main_text(spark, data_dir):
    assert main_text(PAGE) == "T&t\n\none bold x y\n\nend"
    rows = [(1, "http://a.example/1", PAGE), (2, "http://a.example/2", PAGE.replace("<p>end</p>", "")),
            (3, None, None), (4, "", ""), (5, "http://a.example/3", "<article><p>cut <!-- off")]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {1: "T&t\n\none bold x y\n\nend", 2: "T&t\n\none bold x y", 3: "", 4: "", 5: "cut"}
    pages = pages_main_text(spark, f"{data_dir}/sf0.001")
    assert pages.where("n_chars = 0").count() == 0 and pages.count() == 50


def test_main_text_keeps_parts_whose_names_only_contain_a_noise_word():
    page = ('<article class="post hentry category-search"><h2 id="related-work">R</h2><section id="side-effects">S</section>'
            '<h3 class="banner">B</h3><p>a <span class="share">no</span> <img class="ad">b</p><div class="related-posts">no</div>'
            '<p>c</p></article>')
    assert main_text(page) == "R\n\nS\n\nB\n\na\n\nb\n\nc"


def test_main_text_is_where_the_text_varies(spark):
    page = ('<body><div class="top"><p>Our site</p></div><div class="content">Welcome</div><div class="c7"><h1>Title {0}</h1>'
            '<p>{1}</p><p>Same end</p><p>{2}</p></div><div class="low"><p>Written by us</p></div></body>')
    texts = {i: (i, f"First part {i} " * 5, f"last part {i}") for i in range(6)}
    rows = [(i, f"http://b.example/{i}", page.format(*t)) for i, t in texts.items()]
    rows += [(6, "http://b.example/copy", rows[0][2])]
    got = {r.page_id: r.text for r in page_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"Title {t[0]}\n\n{t[1].strip()}\n\nSame end\n\n{t[2]}" for i, t in (texts | {6: texts[0]}).items()}


def test_language_scores_without_training_rows(spark):
    rows = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    scored = language_model.language_scores(rows, F.lit(False)).collect()
    assert [(r.doc_id, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in scored] == [(1, 3, 0, 0, 0), (2, 1, 0, 0, 0)]
    assert all(r.score < 0 for r in scored)
    assert language_model.language_scores(rows.limit(0)).collect() == []


def test_masking_with_a_column_named_like_its_own(spark):
    rows = spark.createDataFrame([(1, "write to someone@example.org", 5)], "doc_id long, text string, found int")
    assert [tuple(r) for r in mask_personal_data(rows).collect()] == [(1, "write to [EMAIL]", 5)]


def test_language_model_learns_from_every_training_document(spark, monkeypatch):
    """Two made-up languages, one of them in few documents and in none that the model starts from."""
    monkeypatch.setattr(language_model, "TAUGHT_WIDTH", 4)
    rows = [(i, ("eins zwei drei vier " if i % 25 == 7 else "one two three four ") * 25) for i in range(1000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    start = docs.where("doc_id < 900").orderBy(F.xxhash64("doc_id")).limit(2).collect()
    assert all(r.text.startswith("one") for r in start)
    scored = language_model.language_scores(docs, F.col("doc_id") < 900, sample=2).collect()
    rare = [r for r in scored if r.doc_id >= 900 and r.doc_id % 25 == 7]
    assert sum(r.score for r in rare) > 0.1 * sum(r.base_score for r in rare)


def test_texts_hashed_together_have_the_words_of_each():
    texts = [b"", b"One two", b" three\n", b"", b"x" * 40_000, b"one", "größer als".encode(), b" "]
    for raw, (hashes, endings) in zip(texts, words_of_each(texts), strict=True):
        alone = words(raw)
        assert hashes.tolist() == alone[0].tolist() and endings.tolist() == alone[1].tolist()


def test_sums_by_name_of_frequent_and_rare_names():
    names = np.array([3, 1, 3, 7] + [5] * 40, np.int32)
    found, sums = _sums_by(names, np.arange(88, dtype=np.float32).reshape(44, 2))
    assert found.tolist() == [1, 3, 5, 7]
    assert sums.tolist() == [[2, 3], [4, 6], [1880, 1920], [6, 7]]
