"""Find license notices in documents by how much a known notice helps to compress them.

Text around the words that license notices use is a candidate block, whatever its line
breaks.  Each block is compressed once alone and once with each template as a raw zstandard
dictionary, and templates are ranked by the share that they save.  From the best down, each
is confirmed by the exact difference between the wordings at its place in the block.  A
difference in a deciding word, such as a version, "Lesser" or "NC", means another license.
The words of a confirmed notice are taken out, so a block can hold several.
"""

from __future__ import annotations

import functools
import re
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.textops import text_bytes

#: Wordings of common notices, by SPDX identifier.
TEMPLATES = {
    "Apache-1.1": ["under the Apache Software License, Version 1.1", "under the Apache License, Version 1.1"],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0.", "under the Apache License, Version 2.0",
                   "under the Apache License 2.0"],
    "GPL-2.0": ["under the GNU General Public License, version 2", "under the terms of the GNU General Public License as "
                "published by the Free Software Foundation; either version 2 of the License", "under the GPL v2", "under GPLv2"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3.",
                "under the GNU General Public License, version 3", "under the terms of the GNU General Public License as "
                "published by the Free Software Foundation, either version 3 of the License", "under the GPL v3", "under GPLv3"],
    "LGPL-2.1": ["under the GNU Lesser General Public License, version 2.1", "under the LGPL v2.1", "under LGPLv2.1"],
    "LGPL-3.0": ["under the GNU Lesser General Public License, version 3", "under the LGPL v3", "under LGPLv3"],
    "AGPL-3.0": ["under the GNU Affero General Public License, version 3", "under the AGPL v3", "under AGPLv3"],
    "MIT": ["Released under the MIT License.", "under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation "
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"],
    "ISC": ["under the ISC License", "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
            "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"],
    "BSD-2-Clause": ["under the BSD 2-Clause License"],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.", "under the BSD 3-Clause License",
                     "may be used to endorse or promote products derived from this software without specific prior written permission"],
    "MPL-1.1": ["under the Mozilla Public License, version 1.1"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
                "under the Mozilla Public License, version 2.0"],
    "all-rights-reserved": ["All rights reserved."],
}
#: The parts of Creative Commons licenses by their letters, and the versions in use.
CREATIVE_COMMONS = {"BY": "Attribution", "NC": "NonCommercial", "ND": "NoDerivatives", "SA": "ShareAlike"}
for _letters in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND"):
    for _version in ("2.0", "3.0", "4.0"):
        _name = "-".join(CREATIVE_COMMONS[part] for part in _letters.split("-"))
        TEMPLATES[f"CC-{_letters}-{_version}"] = [f"Licensed under CC {_letters} {_version}.",
                                                  f"under a Creative Commons {_name} {_version} License"]
#: Words that tell licenses apart, besides those with a digit.
DECIDING = set("apache mit isc bsd gnu gpl lgpl agpl mozilla lesser library affero cc creative by by-sa by-nc by-nd by-nc-sa "
               "by-nc-nd attribution attribution-sharealike attribution-noncommercial attribution-noderivatives sharealike "
               "noncommercial noderivatives attribution-noncommercial-sharealike attribution-noncommercial-noderivatives".split())
#: Words of which a block needs one to be a candidate.
HINTS = re.compile(rb"(?i)licen[sc]e|copyright|rights reserved|permission|warrant|\(c\)|\xc2\xa9|under (?:the )?[al]?gpl")
#: Bytes before and after a hint that belong to its block, and the size from which hints begin a new one.
BEFORE, AFTER, BLOCK_BYTES = 250, 450, 2000
LEAST_SAVED = 0.25
LEAST_WORDS = 0.8

_WORDS = re.compile(r"\w+(?:[.-]\w+)*")
_SCHEMA = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("license", pa.string()), ("saved", pa.float64()),
                     ("matched", pa.float64()), ("missing", pa.string()), ("added", pa.string()),
                     ("block", pa.string())])
_DDL = ("doc_id long, start long, license string, saved double, matched double, missing string, "
        "added string, block string")


@functools.lru_cache(maxsize=1024)
def _compressor(template: str) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(template.lower().encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False)


_PLAIN = zstandard.ZstdCompressor(level=3, write_content_size=False)


def candidate_blocks(raw: bytes):
    """(start byte, block) around hint words; neighbouring hints share a block, and long rows of them overlap."""
    start = end = -1
    for hint in HINTS.finditer(raw):
        if end < 0 or hint.start() >= end or end - start >= BLOCK_BYTES:
            if end >= 0:
                yield start, raw[start:end]
            start = max(0, hint.start() - BEFORE)
            while start < len(raw) and raw[start] & 0xC0 == 0x80:  # never begin inside a character
                start += 1
        end = min(len(raw), hint.end() + AFTER)
    if end >= 0:
        yield start, raw[start:end]


@functools.lru_cache(maxsize=1024)
def _wording(template: str) -> tuple[list[str], frozenset[str]]:
    """A template's words, and the deciding ones."""
    known = _WORDS.findall(template.lower())
    return known, frozenset(filter(_decides, known))


def _decides(word: str) -> bool:
    return word in DECIDING or any(c.isdigit() for c in word) and not re.fullmatch(r"(19|20)\d\d(-\d+)?", word)


def wording_difference(known: list[str], given: list[str]) -> tuple[float, list[int], list[str], list[str]]:
    """How a template stands in a block: share of its words found in order, their places, missing and added words.

    The longest run of equal words gives the place; only words around it count.
    """
    longest = SequenceMatcher(None, known, given, autojunk=False).find_longest_match()
    slack = 2 + len(known) // 10
    first = max(0, longest.b - longest.a - slack)
    near = given[first:longest.b + len(known) - longest.a + slack]
    same = [m for m in SequenceMatcher(None, known, near, autojunk=False).get_matching_blocks() if m.size]
    kept = {k for m in same for k in range(m.a, m.a + m.size)}
    used = sorted(first + k for m in same for k in range(m.b, m.b + m.size))
    inside = range(used[0], used[-1] + 1) if used else ()
    return (len(kept) / len(known), used, [w for k, w in enumerate(known) if k not in kept],
            [given[k] for k in inside if k not in used])


def find_licenses(block: bytes, templates: dict[str, list[str]]) -> list[tuple]:
    """Confirmed notices of a block: (start byte, license, saved, matched, missing, added), best saving first."""
    folded, text = block.lower(), block.decode("utf-8", "replace")
    places = [m.span() for m in _WORDS.finditer(text)]
    given = [text[a:b].lower() for a, b in places]
    there = set(given)
    # A template without one of its deciding words could not be confirmed.
    possible = [(name, t) for name, wordings in templates.items() for t in wordings if _wording(t)[1] <= there]
    if not possible:
        return []
    alone = len(_PLAIN.compress(folded))
    saved = {(name, t): 1 - len(_compressor(t).compress(folded)) / alone for name, t in possible}
    found = []
    for (name, template), share in sorted(saved.items(), key=lambda s: (-s[1], s[0])):
        if share < LEAST_SAVED * min(1.0, len(template) / max(1, len(block))):
            continue
        matched, used, missing, added = wording_difference(_wording(template)[0], given)
        if matched >= LEAST_WORDS and not any(map(_decides, missing + added)):
            start = len(text[:places[used[0]][0]].encode("utf-8", "replace"))
            found.append((start, name, share, matched, " ".join(missing), " ".join(w for w in added if w)))
            for k in range(used[0], used[-1] + 1):
                given[k] = ""
    return found


def license_notices(documents: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per license notice found in the documents' whole texts.

    Returns doc_id, start (byte in the text), license, saved (share of the block's
    compressed size), matched (share of the template's words), missing and added
    (words) and block.  Null and empty texts and empty tables have none; repeated rows repeat their rows.
    """
    known = TEMPLATES if templates is None else templates

    def scan(batches):
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), text_bytes(batch.column("text"))):
                seen = set()  # blocks overlap
                for start, block in candidate_blocks(raw):
                    for at, name, *rest in find_licenses(block, known):
                        if (start + at, name) not in seen:
                            seen.add((start + at, name))
                            rows.append((doc_id, start + at, name, *rest, block.decode("utf-8", "replace")))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, f.type) for c, f in zip(zip(*rows), _SCHEMA)], schema=_SCHEMA)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, _DDL)


def documents_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """License notices in the ``documents`` table."""
    return license_notices(spark.read.parquet(f"{source_dir}/documents.parquet"))
