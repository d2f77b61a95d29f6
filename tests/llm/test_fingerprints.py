"""Fingerprints: edits against plain string slicing, and the sums' promises."""

import hashlib
import random

import numpy as np
import pyarrow as pa

from tidelog.llm import fingerprints as prints

SCHEMA = "text string, doc_id long, range int, last boolean, fingerprint string"


def made_up_texts(count=80):
    """Texts made up for the test: lines of invented words, with odd ones between."""
    rng = random.Random(1)
    line = lambda: " ".join(rng.choice("aeiou") + str(rng.randrange(300)) for _ in range(rng.randrange(4, 30)))
    texts = {i * 3: "\n".join(line() for _ in range(rng.randrange(1, 9))) for i in range(count)}
    return texts | {1: None, 2: "", 4: "é", 5: "日本 🙂 text", 7: "x" * 200_000, 8: "\n\n \n"}


def run(spark, texts):
    rows = [(t, i, 1, True, "f") for i, t in texts.items()]
    random.Random(3).shuffle(rows)
    return {r.doc_id: r for r in prints.edited_fingerprints(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_edits_equal_plain_slicing(spark, monkeypatch):
    monkeypatch.setattr(prints, "RANGE_ROWS", 7)
    texts = made_up_texts()
    got, ids = run(spark, texts), sorted(texts)
    assert sorted(got) == ids
    for i, after in zip(ids, ids[1:] + ids[:1]):
        text, following = texts[i] or "", texts[after] or ""
        half = len(text) // 2
        assert got[i].n_chars == len(text)
        edited = text[:len(text) - half] + following[:half]
        assert got[i].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i].edited_fingerprint == prints.fingerprints(pa.array([edited]))[0].astype("<u4").tobytes().hex()
        assert 0 <= got[i].near_edited <= 1 and 0 <= got[i].near_next <= 1
    plain = [got[i] for i in ids if i % 3 == 0]
    assert np.mean([r.near_edited > r.near_next for r in plain]) > 0.97


def test_order_does_not_matter_and_paragraphs_can_be_added_and_removed():
    a, b, c = "first line here", "second line, longer than that", "third"
    whole, turned, part, extra = prints.fingerprints(pa.array(["\n".join(x) for x in ((a, b, c), (c, a, b), (a, b), (c,))]))
    assert (whole == turned).all()
    assert (part + extra == whole).all() and (whole - extra == part).all()
    assert not (prints.fingerprints(pa.array([a + "\n" + a]))[0] == prints.fingerprints(pa.array([a]))[0]).all()


def test_one_run_repeated_very_often():
    whole, half = (prints.fingerprints(pa.array(["word " * n])) for n in (40_000, 20_000))
    assert prints.likeness(whole, half)[0] > 0.99


def test_one_row_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([("abcd", 5, 1, True, "f")], SCHEMA)
    assert prints.edited_fingerprints(df).first().edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    many = df.union(df).union(spark.createDataFrame([("xy", None, 1, True, "f")], SCHEMA))
    got = prints.edited_fingerprints(many).collect()
    assert sorted((r.doc_id or -1, r.n_chars) for r in got) == [(-1, 2), (5, 4), (5, 4)]
    assert prints.edited_fingerprints(df.limit(0)).collect() == []
