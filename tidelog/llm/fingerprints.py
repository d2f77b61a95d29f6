"""Document fingerprints that add up: a multiset hash over paragraphs.

Every paragraph (a line that is not blank) is hashed into a wide vector of
integers; a document's fingerprint is the sum of its paragraphs' vectors modulo
2^32.  So the order of paragraphs does not matter, equal texts
have equal fingerprints, and inserting or deleting a paragraph adds or subtracts
its vector without reading the rest.

The vector has two parts.

* Identity: 8 numbers from a SHA-256 digest of the paragraph.
  Different multisets of paragraphs agree on all of them with chance 2^-256.
* Likeness: 128 counters.  Each run of three words in the paragraph adds 1 or -1
  to one of them, so that the angle between two documents' counters estimates how
  many runs they share, even when every paragraph was touched.  No text is long
  enough for a counter to change its sign by overflow.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.words import shingles, slices, word_hashes

IDENTITY = 8
LIKENESS = 128
#: Documents of neighbouring ids that are handled as one range, while there are few enough ranges.
RANGE_ROWS = 2_000
MOST_RANGES = 16_384


def fingerprints(texts: pa.Array) -> np.ndarray:
    """One row of ``IDENTITY + LIKENESS`` numbers modulo 2^32 for each text; zeros for null and blank texts."""
    lines, counts = [], []
    for text in texts.cast(pa.binary()).to_pylist():
        own = [line for line in (text or b"").split(b"\n") if line.strip()]
        lines += own
        counts.append(len(own))
    sums = np.zeros((len(texts), IDENTITY + LIKENESS), np.uint32)
    if not lines:
        return sums
    owner = np.repeat(np.arange(len(texts)), counts)
    digests = np.frombuffer(b"".join(hashlib.sha256(line).digest() for line in lines), "<u4").reshape(-1, IDENTITY)
    ends = np.concatenate([[0], np.cumsum(counts)])
    totals = np.concatenate([np.zeros((1, IDENTITY), np.uint32), np.cumsum(digests, axis=0, dtype=np.uint32)])
    sums[:, :IDENTITY] = totals[ends[1:]] - totals[ends[:-1]]
    runs, per_line = shingles(*word_hashes(pa.array(lines, pa.binary()).cast(pa.string())), 3)
    counter = (runs >> np.uint64(8)).astype(np.int64) % LIKENESS + LIKENESS * np.repeat(owner, per_line)
    signs = np.where(runs & np.uint64(1), 1.0, -1.0)
    sums[:, IDENTITY:] = np.bincount(counter, signs, LIKENESS * len(texts)).reshape(-1, LIKENESS).astype(np.int64).astype(np.uint32)
    return sums


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How alike the documents behind two rows of fingerprints are: 1 for equal ones, about 0 for strangers."""
    x, y = (m[:, IDENTITY:].astype(np.int32).astype(np.float64) for m in (a, b))
    size = np.sqrt((x * x).sum(axis=1) * (y * y).sum(axis=1))
    close = np.clip((x * y).sum(axis=1) / np.maximum(size, 1), 0, 1)
    return np.where((a == b).all(axis=1), 1.0, close)


def _written(sums: np.ndarray) -> pa.Array:
    return pa.array([row.astype("<u4").tobytes().hex() for row in sums])


def _edited(text: str, following: str) -> str:
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come range by range in order; the last row of a range only serves as the next one of the row before."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [held, batch]).combine_chunks()
        held = table.slice(len(table) - 1).to_batches()[0]
        for at, texts in slices(table.column("text").slice(0, len(table) - 1)):
            part = table.slice(at, len(texts) + 1)
            real = ~part.column("last").to_numpy(zero_copy_only=False)[:-1]
            text = [t or "" for t in part.column("text").to_pylist()]
            edited = [_edited(a, b) for a, b in zip(text, text[1:])]
            own, changed = fingerprints(pa.array(text)), fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id").combine_chunks().slice(0, len(edited)), pa.array([len(t) for t in text[:-1]], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited]), _written(own[:-1]), _written(changed),
                pa.array(likeness(own[:-1], changed)), pa.array(likeness(own[:-1], own[1:])),
            ], names=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]).filter(pa.array(real))


def _range_of(column: Column, limits: list[int]) -> Column:
    """How many sorted ``limits`` the column reaches, found among groups of limits first."""
    step = max(1, math.isqrt(len(limits)))
    groups = [limits[i:i + step] for i in range(0, len(limits), step)]
    reached = lambda values: F.size(F.filter(values, lambda limit: limit <= column))
    if not groups:
        return F.lit(0)
    group = F.greatest(reached(F.lit([g[0] for g in groups]).cast("array<long>")), F.lit(1))
    inner = F.array(*[F.lit(g).cast("array<long>") for g in groups])
    return F.when(column.isNull(), 0).otherwise((group - 1) * step + reached(F.element_at(inner, group)))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of an edit of each, with their likeness.

    The edit replaces the last half of a text by as much of the start of the
    next document (or all of it), in the order of ``doc_id``; after the last
    comes the first.  Takes ``doc_id`` and ``text`` and gives a row for each
    input row: ``doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next``.

    Null texts count as empty.  Rows without an id come first, and rows that
    share one are ordered by their text's hash.  A table of one row is its own
    next document; an empty one gives an empty result.

    The table is cut into ranges of neighbouring ids, and each range also gets
    the first row of the next one, so texts are shuffled once.
    """
    docs = docs.select("doc_id", "text")
    ranges = min(MOST_RANGES, docs.count() // RANGE_ROWS + 1)
    limits = docs.approxQuantile("doc_id", [i / ranges for i in range(1, ranges)], 0.1 / ranges) if ranges > 1 else []
    order = F.struct(F.col("doc_id"), F.xxhash64("text"))
    docs = docs.withColumn("range", _range_of(F.col("doc_id"), sorted({int(x) for x in limits})))
    heads = [(r[0], r[1][0], r[1][1]) for r in docs.groupBy("range").agg(F.min(order)).orderBy("range").collect()]
    if not heads:
        heads = [(0, None, 0)]
    before = [heads[i - 1][0] for i in range(len(heads))]
    spark = docs.sparkSession
    heads = spark.createDataFrame([(*h, b) for h, b in zip(heads, before)], "at int, head long, hash long, before int")
    is_head = F.col("range").eqNullSafe(F.col("at")) & F.col("doc_id").eqNullSafe(F.col("head")) & (F.xxhash64("text") == F.col("hash"))
    firsts = docs.join(F.broadcast(heads), is_head).select(F.col("before").alias("range"), "doc_id", "text").dropDuplicates(["range"])
    both = docs.select("range", "doc_id", "text", F.lit(False).alias("last")).union(firsts.select("range", "doc_id", "text", F.lit(True)))
    return (both.repartition("range").sortWithinPartitions("range", "last", "doc_id", F.xxhash64("text"))
            .select("doc_id", "text", "last").mapInArrow(
                _with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
                            "near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, its edit and their likeness."""
    return edited_fingerprints(tables.documents(spark, folder, "doc_id", "text"))
