"""Vector links against a brute-force comparison of all pairs."""

import numpy as np

from tidelog.llm import similar_vectors as similar

SCHEMA = "embedding array<float>, vec_id long, label int, node string, keys string"


def brute(vectors, similarity):
    ids = sorted(vectors)
    units = {}
    for i in ids:
        v = vectors[i]
        if v and all(x is not None and np.isfinite(x) for x in v) and any(v):
            v = np.array(v, np.float32).astype(float)
            units[i] = v / np.linalg.norm(v)
    links = {i: [j for j in units if i in units and j != i and len(units[i]) == len(units[j]) and units[i] @ units[j] >= similarity] for i in ids}
    group = {}
    for i in ids:
        if i not in group:
            stack = [i]
            while stack:
                j = stack.pop()
                if j not in group:
                    group[j] = i
                    stack += links[j]
    return {i: (len(links[i]), group[i], group[i] == i) for i in ids}


def made_up_vectors(groups=30, size=24):
    """Vectors made up for the test: tight groups, chains of slow turns, copies and broken ones."""
    rng = np.random.default_rng(1)
    vectors = {}
    for _ in range(groups):
        base = rng.standard_normal(size)
        for step in range(12):
            vectors[len(vectors) * 3 + 5] = (base + rng.standard_normal(size) * 0.03 * step).tolist()
    vectors |= {0: None, 1: [], 2: [0.0] * size, 3: [float("nan")] * size, 4: [None] + [1.0] * (size - 1),
                6: vectors[5], 7: [2 * x for x in vectors[5]], 9: [1.0, -0.0], 10: [1.0, 0.0], 12: [float("inf")] + [1.0] * (size - 1)}
    return vectors


def result(spark, vectors):
    rows = [(v, i, 0, "n", "k") for i, v in vectors.items()]
    return {r.vec_id: (r.n_links, r.component_id, r.kept) for r in similar.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}


def test_equals_comparing_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "GROUP_ROWS", 64)
    monkeypatch.setattr(similar, "MISS", 1e-6)
    vectors = made_up_vectors()
    assert result(spark, vectors) == brute(vectors, 0.95)


def test_groups_larger_than_a_tile(spark, monkeypatch):
    monkeypatch.setattr(similar, "TILE", 16)
    vectors = made_up_vectors(8)
    assert result(spark, vectors) == brute(vectors, 0.95)


def test_recall_of_the_tables():
    rng = np.random.default_rng(2)
    a = rng.standard_normal((4000, 64))
    b = a + rng.standard_normal((4000, 64)) * np.tan(np.arccos(0.955))
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in (a, b))
    near = (a * b).sum(axis=1) >= 0.95
    bits, count = similar.table_plan(10_000_000, 0.95)
    met = (similar.table_keys(a, bits, count) == similar.table_keys(b, bits, count)).any(axis=1)
    assert near.sum() > 500 and met[near].mean() > 0.99


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(3)
    units = rng.standard_normal((600, 64))
    units[300:] = units[:300] + 0.3 * units[300:]
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    guess, bound = similar.estimated_cosines(*similar.stored_codes(units))
    error = guess - units @ units.T
    np.fill_diagonal(error, 0)
    assert abs(error.mean()) < 0.01
    assert (np.abs(error) <= bound).mean() > 0.999
    _, narrow = similar.estimated_cosines(*similar.stored_codes(units), 0.95)
    near = units @ units.T >= 0.95
    assert near.sum() > 600 and (np.abs(error) <= narrow)[near].all() and narrow.max() < bound.min()


def test_repeated_rows_null_ids_and_empty_table(spark):
    rows = [([1.0, 2.0], 4, 0, "n", "k")] * 2 + [([1.0, 2.0], None, 0, "n", "k"), ([-1.0, 2.0], None, 0, "n", "k")]
    got = similar.similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.vec_id or -1, r.n_links, r.component_id or -1, r.kept) for r in got) == [(-1, 0, -1, True), (-1, 2, 4, False), (4, 2, 4, True), (4, 2, 4, True)]
    assert similar.similar_vectors(spark.createDataFrame([], SCHEMA)).collect() == []
