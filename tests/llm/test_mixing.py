"""The mix: targets against a plain loop, totals near them, unequal chances."""

import random
from collections import defaultdict

import pytest

from tidelog.llm import mixing

SCHEMA = "text string, doc_id long, source string, size int, target int, weight int, cut int"


def plain_targets(sizes, share=1.5, most=2.0):
    """Shares words by weight, again and again, until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    left, target, free = share * sum(sizes.values()), {}, set(names)
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > most * sizes[s]}
        if not over:
            return target | {s: weight[s] * level for s in free}
        for s in over:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_and_totals(spark):
    rng = random.Random(4)
    rows = []
    for i in range(6000):
        source = rng.choice(["a", "a", "a", "b", "c", "d", "é", None, "Z"])
        rows.append((" ".join(["w"] * int(rng.paretovariate(1.2) * 5)), i, source, 1, 1, 1, 1))
    rows += [(None, 9001, "a", 1, 1, 1, 1), ("", 9002, "empty", 1, 1, 1, 1), (" \n", 9003, None, 1, 1, 1, 1)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.doc_id: r for r in mixing.mix_sources(df).collect()}
    assert sorted(got) == sorted(r[1] for r in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for text, i, source, *_ in rows:
        n = len((text or "").split())
        assert got[i].size == n and got[i].taken == n * got[i].copies <= 2 * n
        sizes[source] += n
        taken[source] += got[i].taken
        largest[source] = max(largest[source], n)
    targets = plain_targets(dict(sizes))
    for _, i, source, *_ in rows:
        assert (got[i].source_size, got[i].target) == (sizes[source], pytest.approx(targets[source]))
    for source, target in targets.items():
        assert abs(taken[source] - target) <= largest[source] / 2 + 1
    assert {r.doc_id: r.copies for r in mixing.mix_sources(df.repartition(5)).collect()} == {i: r.copies for i, r in got.items()}


def test_repeated_rows_and_empty_table(spark):
    df = spark.createDataFrame([("a b c", 1, None, 1, 1, 1, 1)] * 4 + [("a b c", None, None, 1, 1, 1, 1)], SCHEMA)
    got = mixing.mix_sources(df).collect()
    assert len(got) == 5 and sum(r.taken for r in got) in (21, 24)
    assert mixing.mix_sources(df.limit(0)).collect() == []
