"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from tidelog.llm import near_duplicates as near
from tidelog.llm.words import distinct, shingles, word_hashes

SCHEMA = "text string, doc_id long, source string, set_id long, key string"


def word_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1)))


def brute_groups(texts, size, hundredths):
    """The smallest reachable id for every id of ``texts`` (id -> text)."""
    sets = {k: word_set(v, size) for k, v in texts.items()}
    group = {k: k for k in texts}

    def root(k):
        while group[k] != k:
            k = group[k]
        return k

    ids = sorted(texts)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= hundredths * len(sets[a] | sets[b]):
                x, y = sorted((root(a), root(b)))
                group[y] = x
    return {k: root(k) for k in ids}, {k: len(v) for k, v in sets.items()}


def made_up_texts():
    """Texts made up for the test: bases, copies with growing edits, odd ones."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {}
    for base in range(12):
        words = rng.choices(vocabulary, k=rng.choice([30, 120, 300]))
        for copy in range(10):
            edited = list(words)
            for _ in range(len(words) * copy // 90):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts[len(texts) * 7 + 3] = " ".join(edited)
    texts |= {1: None, 2: "", 4: " \t\n", 5: "One two", 6: "one  TWO", 8: "one", 9: "Ünï cødé " * 4, 11: "ünï cødé " * 4,
              12: "x" * 300_000, 13: "long " * 50_000 + "end", 15: "long " * 50_001 + "end"}
    return texts


@pytest.mark.parametrize("size,similarity", [(3, 0.85), (5, 0.8)])
def test_equals_comparing_all_pairs(spark, size, similarity):
    texts = made_up_texts()
    rows = [(t, i, "s", 1, "k") for i, t in texts.items()]
    got = {r.doc_id: r for r in near.near_duplicates(spark.createDataFrame(rows, SCHEMA), size, similarity).collect()}
    groups, sizes = brute_groups(texts, size, round(100 * similarity))
    assert {k: r.component_id for k, r in got.items()} == groups
    assert {k: r.n_shingles for k, r in got.items()} == sizes
    assert all(r.kept == (r.component_id == k) for k, r in got.items())


def test_groups_larger_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(near, "TILE", 4)
    monkeypatch.setattr(near, "TILE_ELEMENTS", 500)
    texts = made_up_texts()
    got = near.near_duplicates(spark.createDataFrame([(t, i, "s", 1, "k") for i, t in texts.items()], SCHEMA), 3, 0.85)
    assert {r.doc_id: r.component_id for r in got.collect()} == brute_groups(texts, 3, 85)[0]


def test_family_members_are_linked_by_whole_texts():
    """A chain of texts made up for the test: neighbours are similar, the ends are not; one row has another set's text."""
    import pyarrow as pa

    texts = [" ".join(f"w{i}" for i in range(at, at + 100)) for at in (0, 5, 10, 15, 60)] + ["w1 w2 w3"]
    ids = near._sets(pa.array(texts), 3)[2].copy()
    ids[-1] = ids[0] ^ 1
    table = pa.table({"family": [1] * 6, "tile": [0] * 6, "across": [False] * 6, "set_id": ids, "component": ids, "text": texts})
    links = near._link_families(3, 0.85)(table)
    place = {x: i for i, x in enumerate(ids.tolist())}
    a, b = ([place[x] for x in links.column(c).to_pylist()] for c in "ab")
    assert near._families(np.array(a), np.array(b), 6).tolist() == [0, 0, 0, 0, 4, 5]


def test_repeated_rows_and_null_ids(spark):
    rows = [("a b c d", 4, None, 1, "k"), ("a b c d", 4, None, 1, "k"), ("a b c d", None, None, 1, "k"),
            ("no id here at all", None, "s", 1, "k"), ("A B C D", 2, "s", 1, "k")]
    got = near.near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or -1, r.component_id or -1, r.kept) for r in got) == [
        (-1, -1, True), (-1, 2, False), (2, 2, True), (4, 2, False), (4, 2, False)]


def test_empty_table(spark):
    assert near.near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []


def test_estimates_follow_the_true_similarity():
    rng = np.random.default_rng(3)
    for overlap in (0.5, 0.8, 0.9):
        shared = rng.integers(1, 2**63, 900, dtype=np.uint64)
        extra = round(900 * (1 - overlap) / overlap / 2)
        guesses = []
        for _ in range(40):
            a, b = (np.concatenate([shared, rng.integers(1, 2**63, extra, dtype=np.uint64)]) for _ in range(2))
            levels = near.set_registers(np.concatenate([a, b]), np.array([len(a), len(b)]))
            sizes = np.array([float(len(a))])
            guesses.append(near.estimate_similarity(levels[:1], levels[1:], sizes, sizes)[0])
            shared = rng.integers(1, 2**63, 900, dtype=np.uint64)
        assert abs(np.mean(guesses) - overlap) < 0.02
        assert overlap < 0.8 or np.std(guesses) < near.MARGIN / 3


def test_merged_sketches_equal_the_union():
    rng = np.random.default_rng(4)
    a, b = (rng.integers(1, 2**63, n, dtype=np.uint64) for n in (50, 700))
    union = near.set_registers(np.concatenate([a, b]), np.array([750]))[0]
    assert (np.maximum(*near.set_registers(np.concatenate([a, b]), np.array([50, 700]))) == union).all()


def test_word_sets_match_a_plain_reading():
    import pyarrow as pa

    texts = list(made_up_texts().values())[:60] + ["a\vb\fc\rd\x1ce\x85f", "É é", None, "A a A a A"]
    for size in (1, 3, 5):
        _, counts = distinct(*shingles(*word_hashes(pa.array(texts)), size))
        assert counts.tolist() == [len(word_set(t, size)) for t in texts]
