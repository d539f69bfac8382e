"""License names of common notices and of their near relatives; the notices stand in made-up text."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm.licenses import TEMPLATES, license_notices

MIT_TEXT = next(t for t in TEMPLATES["MIT"] if t.startswith("Permission"))
CASES = [
    ("This library is free software under the GNU Lesser General Public License, version 3.", ["LGPL-3.0"]),
    ("Licensed under CC BY-SA 4.0.", ["CC-BY-SA-4.0"]),
    ("Licensed under CC BY 3.0.", ["CC-BY-3.0"]),
    ("Licensed under CC BY 4.0.", ["CC-BY-4.0"]),
    ("Licensed under CC BY 9.0.", []),
    ("Shared under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
    ("Licensed under the Apache License, Version 1.1", ["Apache-1.1"]),
    ("Licensed under the MIT License or the Apache License, Version 2.0.", ["Apache-2.0", "MIT"]),
    ("Copyright (c) 2020 Someone\n\n" + MIT_TEXT.replace(" of this ", " of\nthis ") + ", subject to conditions", ["MIT"]),
    ("released under\nthe MIT\nLicense. All rights reserved.", ["MIT", "all-rights-reserved"]),
    ("You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, "
     "either version 3 of the License, or any later version.", ["GPL-3.0"]),
    ("The permission to license a dog is warranted by the town.", []),
]


def test_names_of_notices(spark):
    filler = "plain words about nothing at all " * 40
    rows = [(k, text) for k, (text, _) in enumerate(CASES)]
    rows += [(100 + k, filler + text + " " + filler) for k, (text, _) in enumerate(CASES)]
    table = spark.createDataFrame(rows + [(200, None), (201, "")], "doc_id long, text string").withColumn("license", F.lit("x"))
    got = {}
    for r in license_notices(table).collect():
        got.setdefault(r.doc_id, []).append(r.license)
    for k, (text, names) in enumerate(CASES):
        assert sorted(got.get(k, [])) == names, text
        assert sorted(got.get(100 + k, [])) == names, text
    assert not {200, 201} & set(got)
    assert license_notices(table.limit(0)).collect() == []


@pytest.mark.parametrize("before", ["", "é漢 " * 200])
def test_place_of_a_notice(spark, before):
    text = before + "Released under the MIT License."
    found = license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(r.start, r.license) for r in found] == [(len(before.encode()), "MIT")]
