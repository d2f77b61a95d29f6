"""Shards: equal sizes, gapless places, and maps that change no more than they must."""

import random
import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from tidelog.llm import sharding

SCHEMA = "text string, doc_id long, shard int, size int"


def test_sizes_places_and_checksums(spark):
    rng = random.Random(1)
    texts = {i: "é" * rng.randrange(300) for i in range(3000)} | {5000: None, 5001: "", 5002: "x" * 20_000}
    got = sharding.shard_documents(spark.createDataFrame([(t, i, 1, 1) for i, t in texts.items()], SCHEMA), 8).collect()
    assert sorted(r.doc_id for r in got) == sorted(texts)
    sizes, places = defaultdict(int), defaultdict(list)
    for r in got:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        sizes[r.shard] += r.size
        places[r.shard].append(r.place)
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert all(sorted(p) == list(range(len(p))) for p in places.values()) and set(places) == set(range(8))


def test_repeated_rows_null_ids_and_empty_table(spark):
    df = spark.createDataFrame([("a", 1, 1, 1)] * 3 + [("a", None, 1, 1), (None, None, 1, 1)], SCHEMA)
    got = sharding.shard_documents(df, 2).collect()
    assert len(got) == 5 and len({(r.shard, r.place) for r in got}) == 5
    assert sharding.shard_documents(df.limit(0), 2).collect() == []


def test_rebalancing_moves_little():
    rng = random.Random(2)
    sizes = [rng.randrange(500, 1500) for _ in range(sharding.SLOTS)]
    before = sharding.first_map(sizes, 8)
    assert sharding.rebalanced(before, sizes, 8) == before or sum(a != b for a, b in zip(before, sharding.rebalanced(before, sizes, 8))) < 10
    for shards, share in ((9, 1 / 9), (7, 1 / 8)):
        after = sharding.rebalanced(before, sizes, shards)
        held = [sum(s for s, m in zip(sizes, after) if m == shard) for shard in range(shards)]
        assert max(held) < 1.02 * min(held)
        moved = sum(s for s, a, b in zip(sizes, before, after) if a != b) / sum(sizes)
        assert moved < share + 0.02


def test_few_documents_move_when_the_last_map_is_edited(spark, tmp_path):
    docs = lambda count: spark.range(count).select(F.col("id").alias("doc_id"), F.expr("repeat('x', cast(pmod(hash(id), 300) as int))").alias("text"))
    paths = [str(tmp_path / name) for name in ("first", "second")]
    before = {r.doc_id: r.shard for r in sharding.shard_documents(docs(20_000), 8, map_path=paths[0]).collect()}
    got = sharding.shard_documents(docs(22_000), 8, spark.read.parquet(paths[0]), paths[1]).collect()
    assert len(got) == 22_000 and sum(before.get(r.doc_id, r.shard) != r.shard for r in got) < 600
    sizes = defaultdict(int)
    for r in got:
        sizes[r.shard] += r.size
    assert max(sizes.values()) < 1.01 * min(sizes.values())
    assert {r.version for r in spark.read.parquet(paths[1]).collect()} == {2}
