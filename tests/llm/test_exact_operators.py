"""Operators with an exact answer against brute-force versions; the texts are made up for the tests."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerloom.llm import near_duplicates as near
from ledgerloom.llm.decontamination import benchmark_overlap, without_benchmark
from ledgerloom.llm.fingerprints import edited_fingerprints, fingerprint, likeness
from ledgerloom.llm.packing import VOCABULARY, WordTokenizer, pack
from ledgerloom.llm.personal_data import mask_personal_data, personal_data_report

DOCUMENTS = "doc_id long, text string"
ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "word"), (9005, "Éa 漢字 😀 ñ")]


def lower(text):
    return re.sub("[A-Z]", lambda m: m.group().lower(), text or "")


def table(spark, rows, schema=DOCUMENTS):
    """A table with columns whose names the operators use themselves."""
    return spark.createDataFrame(rows, schema).withColumns({"n": F.lit(1), "part": F.lit("x"), "row": F.lit(None).cast("int")})


def shingles(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else ({tuple(w)} if w else set())


@pytest.mark.parametrize("block_bytes", [near.BLOCK_BYTES, 700])
def test_near_duplicates(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(near, "BLOCK_BYTES", block_bytes)
    rng, rows = random.Random(3), []
    for group in range(12):
        base = [f"w{rng.randrange(500)}" for _ in range(rng.choice([3, 20, 60]))]
        for _ in range(rng.choice([1, 4, 12])):
            words = [w if rng.random() > 0.015 else "changed" for w in base]
            rows.append((len(rows) * 7, rng.choice([" ", "\n"]).join(words)))
    rows += ODD
    sets = {i: shingles(t) for i, t in rows}
    component = {i: i for i in sets}
    for a in sets:
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((component[a], component[b]))
                component = {i: low if c == high else c for i, c in component.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near.near_duplicates(table(spark, rows)).collect()}
    assert got == {i: (len(sets[i]), component[i], component[i] == i) for i in sets}
    kept = near.without_near_duplicates(table(spark, rows))
    assert {r.doc_id for r in kept.collect()} == set(component.values()) and "part" in kept.columns


@pytest.mark.parametrize("overlap, least, most", [(0.76, 0.99, 1), (0.9, 1, 1), (0.3, 0, 0.06), (0.1, 0, 0)])
def test_share_of_pairs_with_a_common_table_key(overlap, least, most):
    rng, size, pairs, found = np.random.default_rng(5), 900, 600, 0
    own = round(size * (1 - overlap) / (1 + overlap))
    for _ in range(pairs):
        drawn = rng.integers(0, 2**64, size + own, dtype=np.uint64)
        equal = near._half_keys(drawn[:size]) == near._half_keys(drawn[own:])
        found += equal[:near.LEFT].any() and equal[near.LEFT:].any()
    assert least <= found / pairs <= most


def test_benchmark_overlap(spark):
    word = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    rng, pool = random.Random(1), "a b c d E é Ü x1 9".split()
    docs = [(i, rng.choice([" ", "-", "\n"]).join(rng.choices(pool[:rng.randint(2, 9)], k=rng.randint(0, 40))))
            for i in range(150)] + ODD
    items = [(i, " ".join(rng.choices(pool[:rng.randint(2, 9)], k=rng.randint(4, 14)))) for i in range(20)]
    items += [(77, None), (78, "--"), (79, "x1")]
    windows = {}
    for i, text in items:
        w = word.findall(lower(text))
        for s in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[s:s + 10]), set()).add(i)
    expected = {}
    for i, text in docs:
        w, hit, found = word.findall(lower(text)), set(), set()
        for window, of in windows.items():
            for s in range(len(w) - len(window) + 1):
                if tuple(w[s:s + len(window)]) == window:
                    hit.update(range(s, s + len(window)))
                    found |= of
        digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
        expected[i] = (len(w), len(hit), len(found), digest, bool(hit))
    benchmark = table(spark, items, "item_id long, text string")
    result = benchmark_overlap(table(spark, docs), benchmark)
    assert {r[0]: tuple(r)[1:6] for r in result.collect()} == expected
    kept = {r.doc_id for r in without_benchmark(table(spark, docs), benchmark).collect()}
    assert kept == {i for i, e in expected.items() if not e[4]}
    assert not benchmark_overlap(table(spark, docs), benchmark.limit(0)).where("contaminated").count()


def test_fingerprints_of_edited_texts(spark):
    rows = [(i * i, f"text {i} " * (i % 9)) for i in range(200)] + ODD
    got = {r.doc_id: r for r in edited_fingerprints(table(spark, rows)).collect()}
    ordered = sorted(rows, reverse=True, key=lambda r: r[0])
    assert len(got) == len(rows)
    for k, (i, text) in enumerate(ordered):
        text, following = text or "", ordered[(k + 1) % len(ordered)][1] or ""
        edited = text[:len(text) - len(text) // 2] + following[:len(text) // 2]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].fingerprint == fingerprint(text.encode()) and got[i].n_chars == len(text)
        assert got[i].near_edited == likeness(fingerprint(text.encode()), fingerprint(edited.encode()))
    assert edited_fingerprints(table(spark, [])).count() == 0


def test_packing_keeps_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    whole, quick = Tokenizer.from_file(path), WordTokenizer(path)
    rng = random.Random(5)
    texts = ["it's 12 3!? a.b", "<|endoftext|> z a<|startoftext|>b", "ΑΣ ΣΑΣ İi", "á b\xa0c\r\nd", *(t or "" for _, t in ODD)]
    texts += ["".join(rng.choices("ab É.,!'-\n 1<|>", k=60)) for _ in range(200)]
    for text in texts:
        assert np.frombuffer(quick.ids(text), "<u4").tolist() == whole.encode(text, add_special_tokens=False).ids
    rows = [*enumerate(texts), *ODD]
    expected = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 1] for i, t in rows}
    pieces = sorted(pack(table(spark, rows).repartition(3), length=50).collect(), key=lambda p: (p.sequence_id, p.offset))
    at = 0
    for p in pieces:
        ids = np.array(expected[p.doc_id][p.start:p.start + p.length], "<u4").tobytes()
        assert p.sequence_id * 50 + p.offset == at and ids == bytes(p.ids) and p.ids_crc32 == zlib.crc32(ids)
        at += p.length
    assert at == sum(map(len, expected.values()))


STRICT = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
          "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def strict_spans(text):
    out = []
    for rank, (kind, pattern) in enumerate(STRICT.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m.group())
            check = sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits)))
            if {"email": True, "ip": kind == "ip" and all(int(x) < 256 for x in m.group().split(".")),
                    "card": 14 <= len(digits) <= 19 and check % 10 == 0, "phone": 10 <= len(digits) <= 15}[kind]:
                out.append((m.start(), rank, f"{kind}:{m.start()}:{m.end()}"))
    return [s for _, _, s in sorted(out)]


def test_personal_data(spark):
    rng = random.Random(2)
    # Invented addresses and numbers; the card number is a public test number.
    parts = ["a@b.c", "@", ".", "-", "x", "4111 1111 1111 1111", "1", "255", "1.2.3.4", "300.1.1.1", "+",
             "+1 (415) 555-0199", "+49 30 1234567", " ", "é😀", "%", "_", "\n", "d@e.f_g@h.i",
             "10.0.0.1", "0.0.0.0", "192.168.000.010", "0"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 14)))) for i in range(400)] + ODD
    for r in personal_data_report(table(spark, rows)).collect():
        spans = strict_spans(dict(rows)[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(s.startswith(k) for s in spans) for k in STRICT]
        assert set(spans) <= set(r.spans.split(",")) or not spans
    masked = {r.doc_id: r.text for r in mask_personal_data(table(spark, [
        (1, "mail a.b@example.com or +1 (415) 555-0199 now"), (2, "nothing 12 here"), (3, "from 10.0.0.1 on"),
        *ODD])).collect()}
    assert masked == {1: "mail [EMAIL] or [PHONE] now", 2: "nothing 12 here", 3: "from [IP] on", **dict(ODD)}


def test_common_forms_of_numbers_and_passwords_are_masked(spark):
    # Invented numbers and passwords, announced in most texts, and plain numbers that are not private.
    rng, rows = random.Random(4), []
    for i in range(60):
        digits = "".join(rng.choices("123456789", k=10))
        rows += [(4 * i, f"phone: {digits} now"), (4 * i + 1, f"call 0{digits[:3]} {digits[3:]} now"),
                 (4 * i + 2, f"password: hun{digits[:2]}er now"), (4 * i + 3, f"in {digits[:4]} we sold {digits[:3]} call me")]
    rows += [(1000, "ring 4155550199 now"), (1001, "password=open&Shut now"), (1002, "tel 01 23 45 67 89 now")]
    masked = {r.doc_id: r.text for r in mask_personal_data(table(spark, rows)).collect()}
    for i, text in rows[:240]:
        first = text.split()[0]
        assert masked[i] == {"phone:": "phone: [NUMBER] now", "call": "call [NUMBER] now",
                             "password:": "password: [SECRET] now"}.get(first, text)
    assert [masked[i] for i in (1000, 1001, 1002)] == ["ring [NUMBER] now", "password=[SECRET] now", "tel [NUMBER] now"]
