"""Near-duplicate embeddings by rotated binary codes with correction factors.

Unit vectors are turned by a fixed random rotation.  The signs of the turned
vector are its binary code; the stored correction factor (the inner product of
code and vector) makes ``code . query / factor`` an unbiased estimate of the
cosine with a known error bound.  The query side is the turned vector in one byte
per number, whose signs are the code, so both are stored once in a quarter of the
vector's size.

Vectors meet where a few code bits of one of several rotations agree.  Only ids and
codes are sent there.  The estimates and their bounds decide which pairs stay open;
only vectors of open pairs are fetched and those pairs computed exactly, in double
precision.  Tasks return one row per vector (its number of links and a group
label), never the pairs; groups beyond ``TILE`` vectors are cut into tiles that are
compared two by two.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.components import connected_components
from tidelog.llm.storage import saved
from tidelog.operators.sizing import broadcast_if_small

#: Vectors that agree on the bits of one table, on average.
GROUP_ROWS = 512
#: Most vectors of a group that are compared within one task.
TILE = 1024
#: Chance that no table brings together a pair that is just similar enough.
MISS = 1e-3
#: Most bytes of codes with open pairs that are sent to all executors; beyond it, vectors are shuffled to them.
BROADCAST_BYTES = 64 << 20
#: Width of the confidence bound on an estimate, in standard deviations.
DEVIATIONS = 4.0


def table_plan(rows: int, similarity: float) -> tuple[int, int]:
    """Bits per table, so that groups keep their size as the rows grow, and tables for the wanted recall."""
    bits = min(48, max(1, math.ceil(math.log2(max(2.0, rows / GROUP_ROWS)))))
    agree = (1 - math.acos(similarity) / math.pi) ** bits
    return bits, math.ceil(math.log(MISS) / math.log1p(-agree))


@functools.lru_cache(maxsize=64)
def rotation(size: int, seed: int) -> np.ndarray:
    """A random orthogonal matrix; the same for the same size and seed."""
    turned, corner = np.linalg.qr(np.random.RandomState(seed).standard_normal((size, size)))
    return turned * np.sign(np.diag(corner))


def table_keys(units: np.ndarray, bits: int, count: int) -> np.ndarray:
    """One key per table for each unit vector: sign bits under as many rotations as are needed."""
    size = units.shape[1]
    turns = [np.sign(units @ rotation(size, 1 + seed).T) > 0 for seed in range(-(-bits * count // size))]
    signs = np.concatenate(turns, axis=1)[:, :bits * count].reshape(len(units), count, bits)
    return (signs * (np.int64(1) << np.arange(bits, dtype=np.int64))).sum(axis=2)


def _matrix(column: pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64) if len(column) else np.zeros((0, 1))


def _units(column: pa.Array) -> np.ndarray:
    vectors = _matrix(column)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def stored_codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Turned unit vectors in steps from -127 to 127, the size of a step, and the correction factor of their signs."""
    turned = units @ rotation(units.shape[1], 0).T
    step = np.abs(turned).max(axis=1) / 127
    steps = np.rint(turned / step[:, None]).astype(np.int8)
    return steps, step, (_signs(steps) * turned).sum(axis=1)


def _signs(steps: np.ndarray) -> np.ndarray:
    return np.where(steps > 0, 1.0, -1.0) / math.sqrt(steps.shape[1])


def _add_codes(bits: int, count: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                units = _units(batch.column("embedding"))
                steps, step, factor = stored_codes(units)
                offsets = pa.array(np.arange(len(batch) + 1, dtype=np.int32) * count)
                keys = pa.ListArray.from_arrays(offsets, pa.array(table_keys(units, bits, count).reshape(-1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("node"), pa.array([row.tobytes() for row in steps], pa.binary()), pa.array(step), pa.array(factor), keys],
                    names=["node", "steps", "step", "factor", "keys"])
    return run


def estimated_cosines(steps: np.ndarray, step: np.ndarray, factor: np.ndarray, similarity: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """Cosine estimates of all stored vectors with all codes, and each code's error bound for pairs of at least ``similarity``.

    Only the part of a vector that is at right angles to the other one can mislead, and similar pairs have little of it.
    """
    size = steps.shape[1]
    rounding = math.sqrt(size) * step.max() / 2
    apart = math.sqrt(1 - similarity ** 2) / math.sqrt(max(1, size - 1))
    bound = (DEVIATIONS * apart * np.sqrt(np.maximum(0, 1 - factor ** 2)) + rounding) / factor
    return (steps * step[:, None]) @ _signs(steps).T / factor, bound


def _open_pairs(table: pa.Table, similarity: float) -> np.ndarray:
    """Which pairs of a group may be similar enough, by their codes alone."""
    steps = np.frombuffer(b"".join(table.column("steps").to_pylist()), np.int8).reshape(len(table), -1)
    guess, bound = estimated_cosines(steps, table.column("step").to_numpy(), table.column("factor").to_numpy(), similarity)
    maybe = np.maximum(guess + bound, guess.T + bound[:, None]) >= similarity
    if table.column("across")[0].as_py():
        tile = table.column("tile").to_numpy()
        maybe &= tile[:, None] != tile[None, :]
    np.fill_diagonal(maybe, False)
    return maybe


def _in_open_pairs(similarity: float):
    def run(table: pa.Table) -> pa.Table:
        return table.filter(pa.array(_open_pairs(table, similarity).any(axis=1)))
    return run


def _count_links(similarity: float, bits: int, count: int):
    """For each vector of one group: links not seen in an earlier table, and the smallest id linked to it here."""
    def run(table: pa.Table) -> pa.Table:
        units = _units(table.column("embedding"))
        keys = table_keys(units, bits, count)
        ids, copies = table.column("node").to_numpy(), table.column("copies").to_numpy()
        number = int(table.column("number")[0].as_py())
        a, b = np.nonzero(np.triu(_open_pairs(table, similarity), 1))
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        pairs_a, pairs_b = [], []
        for at in range(0, len(a), 1 << 17):
            x, y = a[at:at + (1 << 17)], b[at:at + (1 << 17)]
            close = np.einsum("ij,ij->i", units[x], units[y]) >= similarity
            x, y = x[close], y[close]
            pairs_a.append(x)
            pairs_b.append(y)
            new = ~(keys[x, :number] == keys[y, :number]).any(axis=1)
            np.add.at(links, x[new], copies[y[new]])
            np.add.at(links, y[new], copies[x[new]])
        x, y = (np.concatenate(p) if p else np.zeros(0, np.int64) for p in (pairs_a, pairs_b))
        while (label[x] != label[y]).any():
            low = np.minimum(label[x], label[y])
            np.minimum.at(label, x, low)
            np.minimum.at(label, y, low)
        some = np.unique(np.concatenate([x, y]))
        return pa.table({"node": ids[some], "links": links[some], "label": ids[label[some]]})
    return run


def similar_vectors(vectors: DataFrame, similarity: float = 0.95) -> DataFrame:
    """How many vectors each one is linked to, and its group over links.

    Takes ``vec_id`` and ``embedding`` and gives a row for each input row:
    ``vec_id, n_links`` (other rows with a cosine of at least ``similarity``),
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether that is its own id).

    Vectors that are null, empty, all zero or hold a null or non-finite number
    are linked with nothing, as are vectors of different lengths.  Equal vectors
    are compared once for all; repeated rows count as links of each other.  A
    null id counts as a link, and keeps a null ``component_id`` only where its
    whole group has no id.
    """
    sound = F.expr("size(embedding) > 0 and exists(embedding, x -> x != 0) "
                   "and forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))")
    vectors = vectors.select("vec_id", "embedding", F.coalesce(sound, F.lit(False)).alias("sound"))
    # adding 0 turns -0 into 0, so that equal vectors have equal hashes
    vectors = vectors.withColumn("node", F.when(F.col("sound"), F.xxhash64(F.expr("transform(embedding, x -> x + 0)"))))
    distinct = saved(vectors.where("sound").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("low_id"), F.first("embedding").alias("embedding")), "vectors")
    results = []
    for size, rows in sorted((r[0], r[1]) for r in distinct.groupBy(F.size("embedding")).count().collect()):
        bits, count = table_plan(rows, similarity)
        alike = distinct.where(F.size("embedding") == size).select("node", "copies", "embedding")
        codes = saved(alike.mapInArrow(_add_codes(bits, count), "node long, steps binary, step double, factor double, keys array<long>"), "vector-codes")
        keyed = codes.select("node", "steps", "step", "factor", F.posexplode("keys").alias("number", "key"))
        sizes = keyed.groupBy("number", "key").count().where("count > 1")
        tiles = (keyed.join(F.broadcast(sizes) if (1 << bits) * count <= 100_000 else sizes, ["number", "key"])
                 .withColumn("tiles", F.ceil(F.col("count") / TILE)).withColumn("tile", F.pmod(F.hash("node"), "tiles"))
                 .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
                 .withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))
                 .withColumn("across", F.col("tile") != F.col("other")))
        group = ["number", "key", "low", "high"]
        tiles = tiles.select(*group, "tile", "across", "node", "steps", "step", "factor")
        still_open = saved(tiles.groupBy(*group).applyInArrow(_in_open_pairs(similarity), tiles.schema), "open-vectors")
        results.append(broadcast_if_small(still_open, BROADCAST_BYTES // (size + 100)).join(alike, "node").groupBy(*group)
                       .applyInArrow(_count_links(similarity, bits, count), "node long, links long, label long"))
    if not results:
        results = [vectors.where("false").selectExpr("node", "0L as links", "node as label")]
    found = results[0]
    for more in results[1:]:
        found = found.union(more)
    found = saved(found, "vector-links")
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select("node", "label").distinct())
    named = distinct.join(counts, "node", "left").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    lowest = named.groupBy("component").agg(F.min("low_id").alias("component_id"))
    named = named.join(lowest, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return (vectors.join(named, "node", "left").withColumn("component_id", F.coalesce("component_id", "vec_id"))
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
                    F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept")))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding's links and group at a cosine of 0.95."""
    return similar_vectors(tables.embeddings(spark, folder))
