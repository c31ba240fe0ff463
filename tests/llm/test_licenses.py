"""License rules: fixed phrases against a plain search, examples of the families, and containment."""

import re

from basketry.llm import jobs, licenses
from basketry.llm.license_rules import PHRASES, Rule
from tests.llm.tables import write_documents

# Made-up texts.
TEXTS = [
    "Published UNDER the MIT-License, and under the\nMIT license. Under the MIT licenses not.", "CC BY-NC, CC BY NC cc by ncx", None, "", " \t\n",
    "été apache\tlicense\x01version 2.0 " * 3, "word " * 20000 + "cc by nc " + "word " * 20000, "Apache License, version 22", "日本 CC-BY-NC-4.0 日本",
]


def labels(spark, text, **options):
    frame = spark.createDataFrame([(text, 1, "own")], "text string, n_words int, tried string")
    return [(d.label, d.first_word, d.last_word) for d in licenses.find_licenses(frame, **options).first().detections]


def test_fixed_phrases_of_documents(spark, scratch):
    write_documents(spark, scratch, [(i, t, "en", "s") for i, t in enumerate(TEXTS)] + [(None, TEXTS[0], None, None)] * 2)
    rows = jobs.document_licenses(spark, scratch).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), TEXTS[r.doc_id or 0] or ""))
        places = [(i, label) for label, _, p in PHRASES for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
        starts = [i for i, _ in places] or [None]
        assert (r.n_words, r.n_base, r.first_word, r.last_word) == (len(words), len(places), min(starts), max(starts))
        assert r.base_labels == ",".join(sorted({label for _, label in places}))
        assert {*r.base_labels.split(",")} <= {*r.labels.split(","), ""} and 0 <= r.score <= 1 and (r.score > 0) == (r.labels != "")


def test_families_and_spelling(spark):
    assert labels(spark, "SPDX-License-Identifier: GPL-3.0-or-later") == [("gpl-3.0", 0, 7)]
    assert labels(spark, "You may use it under the terms of the GNU Lesser General Public License.") == [("lgpl", 9, 13)]
    assert labels(spark, "Licensed under the BSD 3-Clause license") == [("bsd-3-clause", 0, 6)]
    assert labels(spark, "available under CC BY-NC-SA 4.0") == [("cc-by-nc-sa", 0, 7), ("cc-by-nc", 2, 4)]
    assert labels(spark, "He came home mit der Bahn and apache is a word") == []


def test_a_detection_within_a_stronger_one_is_dropped(spark):
    rules = [Rule(0, "a", "x", "x", 1.0), Rule(1, "b", "x", "w x y", 1.0), Rule(2, "c", "y", "y", 1.0), Rule(2, "d", "y", "y z", 1.0), Rule(2, "e", "z", "z", 1.0)]
    assert labels(spark, "w x y z", signatures=rules) == [("b", 0, 2), ("a", 1, 1), ("d", 2, 3)]


def test_an_empty_table_gives_no_rows(spark):
    assert licenses.find_licenses(spark.createDataFrame([], "text string")).count() == 0
