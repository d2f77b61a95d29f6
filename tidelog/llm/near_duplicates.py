"""Near-duplicate documents by SetSketch registers, checked on full word sets.

A document's set holds the hashes of its runs of a few words.  Its sketch has
512 registers: every element visits them in an order of its own at growing
random times, and a register keeps the level of the earliest visit on a scale
of equal ratios.  Merging two sets keeps the larger level, and similar sets
agree on many registers.

1. Exact copies (equal sets) collapse into one set each.
2. Runs of neighbouring registers are hashed into band keys; sets that share a
   key are candidates.
3. In every key's group each set is first compared with one hub, the member
   that shares most keys with others, so a group of thousands of copies costs
   one comparison a member.
4. Only members still in different components are then compared with each
   other, inside tasks, on sketches alone.  Each one with a likely partner is
   written once, with the family of likely partners it belongs to.
5. Families are compared on whole texts, inside tasks, until their members are
   linked or known to be apart.  No pair counts as a link without that check.

No step gathers a group of unbounded size in one task or writes all its pairs:
large groups and families are cut into tiles that are compared two by two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.components import connected_components
from tidelog.llm.storage import saved
from tidelog.llm.words import distinct, mix, segment_sums, shingles, slices, word_hashes
from tidelog.operators.sizing import broadcast_if_small

REGISTERS = 512
#: Ratio of neighbouring register levels; close to 1, registers agree about as often as sets overlap.
LEVEL_RATIO = 1.001
#: How far an estimate may lie below the wanted similarity; about four standard deviations.
MARGIN = 0.065
#: Chance that the bands miss a pair that is just similar enough.
MISS = 1e-4
#: Most members of a group that are compared within one task.
TILE = 1024
#: Candidate rows that one task compares.
CELL_ROWS = 4096
#: Set elements of a family that are compared within one task.
TILE_ELEMENTS = 1 << 18

_ODD = np.uint64(0xD6E8FEB86659FD93)


def band_width(similarity: float) -> int:
    """Registers in a band: as many as keep the chance of missing a pair below ``MISS``."""
    fits = [r for r in range(1, 33) if (1 - similarity ** r) ** (REGISTERS // r) <= MISS]
    return max(fits, default=1)


def set_registers(elements: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of register levels (uint16) for each set of element hashes; 0 for empty sets.

    An element's visits come at times with growing rates, so that the earliest
    visit of each register is exponentially distributed; an element stops once
    its next visit is later than every register's earliest one.
    """
    earliest = np.full((len(counts), REGISTERS), np.inf, np.float32)
    flat = earliest.reshape(-1)
    owner = np.repeat(np.arange(len(counts)), counts)
    seeds = elements.copy()
    at = (seeds & np.uint64(REGISTERS - 1)).astype(np.int64)
    stride = ((seeds >> np.uint64(8)) & np.uint64(REGISTERS - 1)).astype(np.int64) | 1
    when = np.zeros(len(seeds), np.float32)
    for step in range(REGISTERS):
        seeds = mix(seeds + _ODD)
        chance = ((seeds >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0 ** -24)
        when = when - np.log(chance) / np.float32(REGISTERS - step)
        np.minimum.at(flat, owner * REGISTERS + at, when)
        going = when < earliest.max(axis=1)[owner]
        if not going.all():
            owner, seeds, at, stride, when = (x[going] for x in (owner, seeds, at, stride, when))
        if not len(owner):
            break
        at = (at + stride) & (REGISTERS - 1)
    with np.errstate(divide="ignore"):
        levels = (np.log(64.0) - np.log(earliest.astype(np.float64))) / np.log(LEVEL_RATIO)
    return np.clip(np.where(np.isfinite(levels), levels, 0), 0, 65535).astype(np.uint16)


def estimate_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """The most likely Jaccard similarity of each pair of sets, from registers and set sizes together.

    With ``u`` and ``v`` the shares of the two sizes and ``j`` the similarity, a
    register agrees with chance ``j`` and is higher in the first or second set
    with chance ``u - v*j`` or ``v - u*j``; the likelihood has one maximum.
    """
    same = (a == b).sum(axis=1)
    more = (a > b).sum(axis=1)
    less = REGISTERS - same - more
    u = size_a / (size_a + size_b)
    v = 1 - u
    low, high = np.zeros(len(a)), np.minimum(u / v, v / u)
    for _ in range(14):
        j = (low + high) / 2
        slope = same / j - more * v / np.maximum(u - v * j, 1e-12) - less * u / np.maximum(v - u * j, 1e-12)
        low, high = np.where(slope > 0, j, low), np.where(slope > 0, high, j)
    return (low + high) / 2


def _sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    elements, counts = distinct(*shingles(*word_hashes(texts), words))
    ids = mix(segment_sums(mix(elements + _ODD), counts) + mix(segment_sums(mix(elements ^ _ODD), counts)))
    return elements, counts, ids.view(np.int64)


def _sketch(words: int, width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                elements, counts, ids = _sets(texts, words)
                levels = set_registers(elements, counts)
                bands = levels[:, :REGISTERS // width * width].reshape(len(texts), -1, width)
                keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
                for column in range(width):
                    keys = mix(keys * _ODD + bands[:, :, column])
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(at, len(texts)), pa.array(counts), pa.array(ids),
                    pa.array([x.tobytes() for x in levels], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(np.arange(len(texts) + 1, dtype=np.int32) * keys.shape[1]),
                                             pa.array(np.ascontiguousarray(keys).view(np.int64).reshape(-1))),
                ], names=["doc_id", "n_shingles", "set_id", "registers", "keys"])
    return run


def _levels(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint16).reshape(-1, REGISTERS)


def _keep_likely(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                guess = estimate_similarity(
                    _levels(batch.column("registers_a")), _levels(batch.column("registers_b")),
                    batch.column("n_a").to_numpy(), batch.column("n_b").to_numpy())
                yield batch.select(["a", "b"]).filter(pa.array(guess >= least))
    return run


def _keep_similar(words: int, similarity: float):
    """Pairs whose whole texts have sets similar enough; similarity is compared in whole hundredths."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, first in slices(batch.column("text_a")):
                part = batch.slice(at, len(first))
                for to, second in slices(part.column("text_b")):
                    pairs = part.slice(to, len(second))
                    left, n_left, id_left = _sets(pairs.column("text_a"), words)
                    right, n_right, id_right = _sets(second, words)
                    row = np.concatenate([np.repeat(np.arange(len(pairs)), n_left), np.repeat(np.arange(len(pairs)), n_right)])
                    value = np.concatenate([left, right])
                    order = np.lexsort((value, row))
                    row, value = row[order], value[order]
                    both = np.bincount(row[1:][(row[1:] == row[:-1]) & (value[1:] == value[:-1])], minlength=len(pairs))
                    close = 100 * both >= round(100 * similarity) * (n_left + n_right - both)
                    close &= (id_left == pairs.column("a").to_numpy()) & (id_right == pairs.column("b").to_numpy())
                    yield pairs.select(["a", "b"]).filter(pa.array(close))
    return run


def _families(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The smallest of the numbers below ``size`` that each one reaches over the pairs (a, b)."""
    low = np.arange(size)
    while True:
        before = low.copy()
        least = np.minimum(low[a], low[b])
        np.minimum.at(low, a, least)
        np.minimum.at(low, b, least)
        low = low[low]
        if (low == before).all():
            return low


def _compare_cells(least: float, similarity: float):
    """Sets with a likely partner of the same key, another component and a fitting size; each with one set of its family."""
    def run(table: pa.Table) -> pa.Table:
        key, tile = table.column("key").to_numpy(), table.column("tile").to_numpy()
        order = np.lexsort((tile, key))
        key, tile = key[order], tile[order]
        across = table.column("across").to_numpy(zero_copy_only=False)[order]
        ids, sizes, groups = (table.column(c).to_numpy()[order] for c in ("set_id", "n_shingles", "component"))
        levels = _levels(table.column("registers"))[order]
        ids, place = np.unique(ids, return_inverse=True)
        found = [np.zeros((2, 0), np.int64)]
        at, shift = np.arange(len(key)), 1
        while len(at := at[at + shift < len(key)]) and len(at := at[key[at] == key[at + shift]]):
            a, b = at, at + shift
            small, large = np.minimum(sizes[a], sizes[b]), np.maximum(sizes[a], sizes[b])
            fits = (groups[a] != groups[b]) & (100 * small >= round(100 * similarity) * large) & (~across[a] | (tile[a] != tile[b]))
            a, b = a[fits], b[fits]
            likely = estimate_similarity(levels[a], levels[b], sizes[a], sizes[b]) >= least
            found.append(np.stack([place[a[likely]], place[b[likely]]]))
            shift += 1
        a, b = np.concatenate(found, axis=1)
        family, members = _families(a, b, len(ids)), np.union1d(a, b)
        return pa.table({"a": ids[members], "b": ids[family[members]]})
    return run


def _link_families(words: int, similarity: float):
    """Links that join all members of a family whose whole texts are similar enough, one for each two components."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by("family")
        elements, sizes, found = (np.concatenate(x) for x in zip(*(_sets(texts, words) for _, texts in slices(table.column("text")))))
        values, elements = np.unique(elements, return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        ids, family, tile = (table.column(c).to_numpy() for c in ("set_id", "family", "tile"))
        across = table.column("across").to_numpy(zero_copy_only=False)
        right = found == ids  # an id may stand for several texts
        components = np.unique(table.column("component").to_numpy(), return_inverse=True)[1]
        marked, links = np.zeros(len(values), bool), []
        edges = np.flatnonzero(np.diff(family)) + 1
        for low, high in zip([0, *edges], [*edges, len(family)]):
            group, size = components[low:high], sizes[low:high]
            inside = elements[starts[low]:starts[high - 1] + size[-1]]
            # two members of different components cannot both be of the largest one
            for a in np.flatnonzero(right[low:high] & (group != np.bincount(group).argmax())):
                open_ = (group != group[a]) & (100 * np.minimum(size, size[a]) >= round(100 * similarity) * np.maximum(size, size[a]))
                open_ &= right[low:high] & (~across[low:high] | (tile[low:high] != tile[low + a]))
                if not open_.any():
                    continue
                own = inside[starts[low + a] - starts[low]:][:size[a]]
                marked[own] = True
                both = np.add.reduceat(marked[inside], starts[low:high] - starts[low], dtype=np.int64)
                marked[own] = False
                close = np.flatnonzero(open_ & (100 * both >= round(100 * similarity) * (size + size[a] - both)))
                joined, first = np.unique(group[close], return_index=True)
                links += [(ids[low + a], ids[low + b]) for b in close[first]]
                group[np.isin(group, joined)] = group[a]
        pairs = np.array(links, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})
    return run


def _dealt(rows: DataFrame, group: str, tiles: Column, cells: int) -> DataFrame:
    """``rows`` dealt into cells, so that any two of a group meet in one.

    Small groups share ``cells`` cells.  Members of a group with more than one
    tile go into a cell for each pair of tiles, where ``across`` tells that only
    members of different tiles are to be compared.
    """
    return (rows.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.hash("set_id"), "tiles"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("cell", F.when(F.col("tiles") == 1, F.pmod(F.xxhash64(group), F.lit(cells))).otherwise(
                F.xxhash64(group, F.least("tile", "other"), F.greatest("tile", "other"))))
            .withColumn("across", F.col("tile") != F.col("other")))


def _confirmed(pairs: DataFrame, sets: DataFrame, docs: DataFrame, words: int, similarity: float, name: str) -> DataFrame:
    """The links among candidate ``pairs`` (a, b), each checked on both whole texts."""
    wanted = saved(pairs.select(F.col("a").alias("set_id")).union(pairs.select("b")).distinct()
                   .join(sets.select("set_id", "doc_id"), "set_id"), f"{name}-documents")
    texts = docs.join(broadcast_if_small(wanted), "doc_id").select("set_id", "text")
    return saved(
        pairs.join(texts.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
        .join(texts.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        .select("a", "b", "text_a", "text_b").mapInArrow(_keep_similar(words, similarity), "a long, b long"), name)


def near_duplicates(docs: DataFrame, words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents linked by similar word sets.

    Takes ``doc_id`` and ``text`` and gives a row for each input row:
    ``doc_id, n_shingles`` (size of its set of ``words``-word runs),
    ``component_id`` (the smallest id reachable over links, itself included)
    and ``kept`` (whether that is its own id).  Two documents are linked when
    their sets' Jaccard similarity is at least ``similarity``.

    A text with fewer words has its whole word sequence as only element.  Null,
    empty and blank texts have an empty set and are linked with nothing.  Rows
    that repeat an id with the same text get the same result; a null id keeps a
    null ``component_id`` only where no copy has an id, and then counts as kept.
    An empty table gives an empty result.  Sets are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text")
    least = similarity - MARGIN
    sketches = saved(docs.mapInArrow(_sketch(words, band_width(similarity)),
                                     "doc_id long, n_shingles long, set_id long, registers binary, keys array<long>"), "sketches")
    first = sketches.where("n_shingles > 0 and doc_id is not null").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    sets = saved(sketches.join(first, ["set_id", "doc_id"]).dropDuplicates(["set_id"]), "sets")

    keys = sets.select(F.explode("keys").alias("key"), "set_id", "n_shingles")
    shared = keys.groupBy("key").count().where("count > 1")
    members = saved(keys.join(shared, "key"), "members")

    # one comparison for each member of a group: with its hub
    reach = members.groupBy("set_id").agg(F.sum("count").alias("reach"))
    hubs = members.join(reach, "set_id").groupBy("key").agg(
        F.max(F.struct("reach", "set_id", "n_shingles")).alias("hub"))
    fits = F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * round(100 * similarity)
    to_hubs = members.join(hubs, "key").select(
        F.col("set_id").alias("a"), F.col("n_shingles").alias("n_a"),
        F.col("hub.set_id").alias("b"), F.col("hub.n_shingles").alias("n_b")).where((F.col("a") != F.col("b")) & fits).distinct()
    registers = sets.select("set_id", "registers")
    likely = saved(to_hubs.join(registers.toDF("a", "registers_a"), "a").join(registers.toDF("b", "registers_b"), "b")
                   .mapInArrow(_keep_likely(least), "a long, b long"), "hub-pairs")
    links = _confirmed(likely, sets, docs, words, similarity, "hub-links")

    # whoever is still apart is compared with the rest of the group
    joined = connected_components(links)
    apart = members.join(joined.withColumnRenamed("node", "set_id"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    open_keys = apart.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high").select("key")
    apart = saved(apart.join(open_keys, "key"), "apart")
    rows = _dealt(apart, "key", F.ceil(F.col("count") / TILE), max(1, apart.count() // CELL_ROWS))
    likely = saved(rows.join(registers, "set_id").select("cell", "key", "tile", "across", "set_id", "n_shingles", "component", "registers")
                   .groupBy("cell").applyInArrow(_compare_cells(least, similarity), "a long, b long").distinct(), "likely")
    families = connected_components(likely).toDF("set_id", "family")
    families = saved(families.join(sets.select("set_id", "doc_id", "n_shingles"), "set_id")
                     .join(joined.withColumnRenamed("node", "set_id"), "set_id", "left")
                     .withColumn("component", F.coalesce("component", "set_id")), "families")
    loads = families.groupBy("family").agg(F.sum("n_shingles").alias("load"))
    whole = families.agg(F.sum("n_shingles")).first()[0] or 0
    rows = _dealt(families.join(loads, "family"), "family", F.ceil(F.col("load") / TILE_ELEMENTS), whole // TILE_ELEMENTS + 1)
    texts = docs.join(broadcast_if_small(families.select("doc_id")), "doc_id").dropDuplicates(["doc_id", "text"])
    more = saved(rows.join(texts, "doc_id").select("cell", "family", "tile", "across", "set_id", "component", "text")
                 .groupBy("cell").applyInArrow(_link_families(words, similarity), "a long, b long"), "links")

    joined = connected_components(links.union(more)).withColumnRenamed("node", "set_id")
    joined = joined.join(first, "set_id")
    lowest = joined.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    of_sets = joined.join(lowest, "component").select("set_id", "component_id")
    return (sketches.select("doc_id", "n_shingles", "set_id").join(first.withColumnRenamed("doc_id", "first_id"), "set_id", "left")
            .join(of_sets, "set_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "first_id", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group, by runs of three words and a similarity of 0.85."""
    return near_duplicates(tables.documents(spark, folder, "doc_id", "text"), words=3, similarity=0.85)
