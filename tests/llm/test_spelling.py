"""Spelling variants against a comparison of all words; the words are made up for the test."""

import random

from tidelog.llm.spelling import near_words, spelling_variants, words_of


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) - len(short) == 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def expected(counts, ratio=10):
    rows = {}
    for word, n in counts.items():
        others = [w for w in counts if near(word, w)]
        best = min(others, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= ratio * n else None
        rows[word] = [form, n, len(others), counts[form] if form else None]

    def root(word):
        return root(rows[word][0]) if rows[word][0] else word

    return {(word, form, root(word), n, n_near, form_n) for word, (form, n, n_near, form_n) in rows.items()}


def made_up_counts():
    rng = random.Random(5)
    words = {"".join(rng.choice("abcé") for _ in range(rng.choice([7, 7, 8, 9]))): rng.choice([2, 3, 30, 400]) for _ in range(250)}
    long = "ab" * 40
    return words | {"committee": 2000, "comittee": 150, "comitee": 3, "commmittee": 2, long: 30, long[:-1]: 2, long + "b": 2,
                    "aaaaaaaa": 2, "aaaaaaa": 25, "straßen": 50, "strassen": 4, "straßem": 5}


def result(spark, counts):
    rows = [(w,) for w, n in counts.items() for _ in range(n)]
    return {tuple(r) for r in spelling_variants(spark.createDataFrame(rows, "word string")).collect()}


def test_equal_to_comparing_all_words(spark):
    counts = made_up_counts()
    extra = {"seldom": 50, "onlyonce": 1}
    assert result(spark, counts | extra) == expected(counts)


def test_many_passes_give_the_same(spark):
    counts = made_up_counts()
    vocabulary = spark.createDataFrame(list(counts.items()), "word string, n long")
    whole = {tuple(r) for r in near_words(vocabulary).collect()}
    assert whole == {(a, b, counts[b]) for a in counts for b in counts if near(a, b)}
    assert {tuple(r) for r in near_words(vocabulary, slice_blocks=16, pass_bytes=256).collect()} == whole


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "Éclairage, ÉCLAIRAGE short lengthy-WORDING 漢字 x9abcdefgh"), (None, "Somewhere"), (3, None), (4, "")],
                                 "doc_id long, text string")
    assert [tuple(r) for r in words_of(docs).collect()] == [
        (1, "Éclairage"), (1, "Éclairage"), (1, "lengthy"), (1, "wording"), (1, "abcdefgh"), (None, "somewhere")]


def test_odd_tables(spark):
    assert result(spark, {}) == set()
    rows = [(None, 1), (None, 2), ("repeated", 3), ("repeated", 3)]
    words = spark.createDataFrame(rows, "word string, n long")  # a column of its own named like a result's
    assert [tuple(r) for r in spelling_variants(words).collect()] == [("repeated", None, "repeated", 2, 0, None)]
