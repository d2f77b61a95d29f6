"""Text scores against counting in plain Python."""

import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tidelog.llm import language_model

SCHEMA = "text string, doc_id long, learn string, block string, score string"


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) + [None]


def brute(rows, learned):
    runs = Counter()
    for i, text in rows:
        if i in learned:
            own = tokens(text)
            runs.update(tuple(own[at:at + size]) for size in (1, 2, 3) for at in range(len(own) - size + 1))
    words = {run[0]: count for run, count in runs.items() if len(run) == 1}
    n, once = sum(words.values()), sum(c == 1 for c in words.values())

    def chance(run):
        if len(run) == 1:
            return (1 - once / n) * runs[run] / n if runs[run] else once / n
        return (runs[run] + 2 * chance(run[1:])) / (runs[run[:-1]] + 2)

    results = {}
    for i, text in rows:
        own = tokens(text)
        base = sum(math.log10((runs[w,] + 0.5) / (n + 0.5 * (len(words) + 1))) for w in own)
        score = sum(math.log10(chance(tuple(own[max(0, at - 2):at + 1]))) for at in range(len(own)))
        results[i] = (len(own), sum(runs[w,] > 0 for w in own), n, base, score)
    return results


@pytest.mark.parametrize("block_bytes, fan", [(16 << 20, 8192), (20_000, 8192), (20_000, 2)])
def test_equals_plain_counting(spark, monkeypatch, block_bytes, fan):
    monkeypatch.setattr(language_model, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(language_model, "FAN", fan)
    rows = [(i, f"The cat {i % 7} sat on the mat {i % 3} and saw CAT {i}") for i in range(60)]
    rows += [(60, None), (61, ""), (62, " \n"), (63, "the " * 9000), (64, "x" * 50_000), (65, "ünseen Ünseen"), (66, rows[0][1])]
    learned = {i for i, _ in rows if i % 4}
    df = spark.createDataFrame([(t, i, "n", "b", "s") for i, t in rows], SCHEMA)
    got = language_model.text_scores(df, F.col("doc_id") % 4 != 0).collect()
    expected = brute(rows, learned)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) == pytest.approx(expected[r.doc_id])


def test_nothing_to_learn_from_and_empty_table(spark):
    df = spark.createDataFrame([("a b", 1, None, "b", "s"), ("a b", None, None, "b", "s")], SCHEMA)
    assert [(r.n_known, r.train_tokens, r.score) for r in language_model.text_scores(df, F.lit(None).cast("boolean")).collect()] == [(0, 0, 0.0)] * 2
    assert language_model.text_scores(df.limit(0), F.lit(True)).collect() == []


def test_held_out_documents_are_likelier_than_under_single_words(spark, medium):
    rows = language_model.document_scores(spark, medium).where("held_out").agg(F.sum("score").alias("s"), F.sum("base_score").alias("b")).first()
    assert rows.s > rows.b
