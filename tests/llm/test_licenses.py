"""License notices against a plain walk with Python's regular expressions; the texts are made up for the test."""

import re

import pytest

from tidelog.llm.licenses import PHRASES, license_notices, licensed_documents, signature_rules

TEXTS = {
    1: "Released under the MIT License. This work is licensed under the GNU General Public License, version 3.",
    2: "Dual: Apache License, Version 2.0 or (at your option) CC BY-NC 4.0; see also CC-BY-NC-SA and the GPL.",
    3: "wir gehen mit der Katze, ohne Lizenz", 4: "", 5: None, 6: " \n", 7: "émit license", 8: "cc by nc cc by nc cc\tby\nnc",
    9: "SPDX-License-Identifier: GPL-2.0-or-later", 10: "UNDER THE MIT LICENSE", 11: "under the mit licenses", 12: "漢字 apache license version 2",
    13: "All rights reserved. THIS IS FREE AND UNENCUMBERED SOFTWARE RELEASED INTO THE PUBLIC DOMAIN!",
}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x") for i, t in TEXTS.items()], "doc_id long, text string, words string")


def expected(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    line = " " + " ".join(words) + " "
    found = []
    for place, (priority, label, _, pattern) in enumerate(signature_rules(PHRASES)):
        for m in re.finditer(f" (?:{pattern})(?= )", line):
            first = line[:m.start()].count(" ")
            found.append((first, first + m[0].count(" "), place, priority, label))

    def held(a):
        return any(b[0] <= a[0] and a[1] <= b[1] and b[3] >= a[3] and (b[:2] != a[:2] or b[3] > a[3] or b[2] < a[2]) for b in found)

    return len(words), sorted((label, first, last, priority) for first, last, place, priority, label in found
                              if not held((first, last, place, priority)))


def test_equal_to_a_plain_walk(docs):
    rows = {r.doc_id: (r.n_words, sorted(map(tuple, r.notices))) for r in license_notices(docs, PHRASES).collect()}
    assert rows == {i: expected(t) for i, t in TEXTS.items()}


def test_labels(docs):
    found = {r.doc_id: {n.label for n in r.notices} for r in license_notices(docs, PHRASES).collect()}
    assert found[1] == {"mit", "gpl-3"} and found[2] == {"apache-2", "cc-by-nc", "cc-by-nc-sa"}
    assert found[9] == {"gpl-2"} and found[13] == {"proprietary", "unlicense"} and found[3] == set()


def test_documents_table(spark, docs, tmp_path):
    docs.select("doc_id", "text").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in licensed_documents(spark, str(tmp_path)).collect()}
    assert tuple(rows[8])[1:7] == (9, 3, 0, 6, "cc-by-nc", "cc-by-nc") and rows[8].score == 1.0
    assert tuple(rows[5])[1:] == (0, 0, None, None, "", "", 0.0)
    assert rows[10].base_labels == "mit" and rows[11].n_base == 0 and rows[7].n_base == 0


def test_rules_can_be_reached():
    """Each pattern holds its stems at word starts, or the rule would never be tried."""
    for _, label, stems, pattern in signature_rules(PHRASES):
        for stem in stems:
            assert re.search(r"(?:^|[ (|:?])" + re.escape(stem), pattern), (label, stem, pattern)


def test_no_rows(spark):
    assert license_notices(spark.createDataFrame([], "doc_id long, text string")).collect() == []
