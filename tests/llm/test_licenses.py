"""License signatures on small texts made up for the tests."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from evenkeel.llm.license_scan import LONGEST, scan_licenses, without_overlaps
from evenkeel.llm.license_signatures import signatures

NAMES = {"apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
TEXTS = [
    ("Licensed under the Apache License, Version 2.0.", ["apache-2.0"], [(3, "apache")]),
    ("SPDX-License-Identifier: GPL-3.0-or-later", ["gpl-3.0-or-later"], []),
    ("CC BY-NC-SA 4.0; see MIT_license", ["cc-by-nc-sa-4.0", "mit"], [(0, "cc-by"), (7, "mit")]),
    ("summit license", [], []),
    ("GNU General Public License version 2 or (at your option) any later version", ["gpl-2.0-or-later"], []),
    ("The mit\nLICENSE. " * 3, ["mit"] * 3, [(1, "mit"), (4, "mit"), (7, "mit")]),
    ("x " * 30_000 + "Mozilla Public License 2.0", ["mpl-2.0"], []),
    ("", [], []),
    (None, [], []),
    ("Ärger mit license", ["mit"], [(1, "mit")]),
]


def test_licenses_of_texts(spark):
    rows = [(i, t, "clash") for i, (t, _, _) in enumerate(TEXTS)] + [(0, TEXTS[0][0], "again"), (None, "MIT License", None)]
    found = scan_licenses(spark.createDataFrame(rows, "doc_id long, text string, words string"), NAMES).collect()
    assert len(found) == len(rows)
    for row in found:
        text, labels, phrases = TEXTS[row.doc_id] if row.doc_id is not None else ("MIT License", ["mit"], [(0, "mit")])
        assert [s.label for s in row.licenses] == labels
        assert sorted((p.start, p.label) for p in row.phrases) == phrases
        assert row.n_words == len(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", text or ""))


def test_spans_inside_others_go_and_the_first_rule_wins_where_two_cross(spark):
    spans = [(0, 5, 9, "long", 1.0), (1, 3, 0, "inside", 1.0), (4, 8, 2, "first rule", 1.0), (8, 9, 5, "apart", 1.0), (8, 9, 6, "same place", 1.0)]
    df = spark.createDataFrame([(spans,), ([],)], "s array<struct<start:int,end:int,rank:int,label:string,weight:double>>")
    kept = [[s.label for s in r[0]] for r in df.select(without_overlaps(F.col("s"))).collect()]
    assert kept == [["first rule", "apart"], []]


def test_signatures_begin_with_their_word_and_fit_the_window():
    held = signatures()
    assert len(held) > 150
    for label, weight, word, pattern in held:
        assert re.fullmatch("[a-z0-9]+", word) and pattern.startswith(word)
        assert label == label.lower() and 0 < weight <= 1
        repeats = sum(int(n) for n in re.findall(r"\{\d+,(\d+)\}", pattern))
        assert len(pattern.split()) + repeats <= LONGEST
