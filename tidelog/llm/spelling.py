"""Grouping spelling variants: words that differ by one inserted, deleted or replaced letter.

Comparing all words with each other is out of the question, and so is joining
every word's possible edits with the vocabulary: a word of ten letters has
hundreds.  Instead the edits are tried against Bloom filters first:

1. The vocabulary is hashed into blocked Bloom filters, one for each word
   length.  A filter is cut into slices of bounded size.
2. Every task holds the slices of one pass and generates the edits of its words
   as hashes, without writing the words themselves.  Only edits that a filter
   may hold become rows.
3. An exact join with the vocabulary removes the false positives.

A vocabulary too large for one pass takes several, each with other slices; what
is broadcast at once never exceeds ``PASS_BYTES``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidelog.llm.storage import saved
from tidelog.llm.words import mix

#: Letters of a word, A-Z and a-z and the letters from U+00C0 to U+00FF.
LETTERS = r"[A-Za-zÀ-ÿ]"
#: Words of at least this length share one filter.
LONG = 48
#: Words per 64-bit block of a filter; about one in 3,000 absent edits then passes it.
WORDS_PER_BLOCK = 2
#: Blocks in one slice of a filter.
SLICE_BLOCKS = 1 << 19
#: Most bytes of filters that are broadcast at once.
PASS_BYTES = 32 << 20
#: Letters compared at once.
PORTION = 1 << 19

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
#: The five bits that a word sets in its block, by the low bits of its hash.
_BITS = np.bitwise_or.reduce(
    np.uint64(1) << (mix(np.arange(5 << 14, dtype=np.uint64)) >> np.uint64(58)).reshape(5, -1), axis=0)


def words_of(docs: DataFrame, least: int = 7) -> DataFrame:
    """``doc_id, word``: every run of at least ``least`` letters in the texts, with A-Z as a-z; null texts have none."""
    runs = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{least},}}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select("doc_id", F.explode(runs).alias("word")).withColumn("word", F.translate("word", upper, upper.lower()))


class Hashes:
    """Hashes of equally long words, from which those of their edits follow."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes
        length = codes.shape[1]
        self.powers = np.full(length, _BASE, np.uint64)
        self.powers[:1] = 1
        self.powers = np.cumprod(self.powers, dtype=np.uint64)
        self.terms = mix(codes.astype(np.uint64) + np.uint64(1)) * self.powers
        self.sums = self.terms.sum(axis=1, dtype=np.uint64)

    def whole(self) -> np.ndarray:
        return mix(self.sums)

    def without_letter(self) -> np.ndarray:
        """One column per place: the word without the letter there."""
        before = np.cumsum(self.terms, axis=1, dtype=np.uint64)
        return mix(before - self.terms + (self.sums[:, None] - before) * _BASE_INVERSE)

    def with_letter(self, letter: int) -> np.ndarray:
        """One column per place: the word with ``letter`` there."""
        return mix(self.sums[:, None] - self.terms + mix(np.array([letter + 1], np.uint64)) * self.powers)


def _equal_lengths(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and code points of all words, some equally long ones at a time."""
    text = words.to_pylist()
    codes = np.frombuffer("".join(text).encode("utf-32-le"), np.uint32)
    lengths = np.fromiter(map(len, text), np.int64, len(text))
    starts = np.cumsum(lengths) - lengths
    for length in np.unique(lengths).tolist():
        places = np.flatnonzero(lengths == length)
        for part in np.array_split(places, len(places) * length // PORTION + 1):
            if len(part):
                yield part, codes[starts[part][:, None] + np.arange(length)]


def _slots(hashes: np.ndarray, blocks: int) -> np.ndarray:
    """The block of each hash in a filter of ``blocks`` blocks."""
    return ((hashes >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)


def _hashed(blocks: dict[int, int], slice_blocks: int):
    """Each word's filter, slice, block and bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, codes in _equal_lengths(batch.column("word")):
                shard, hashes = min(codes.shape[1], LONG), Hashes(codes).whole()
                slots = _slots(hashes, blocks[shard])
                bits = _BITS[(hashes & np.uint64(len(_BITS) - 1)).astype(np.int64)].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(part), shard, np.int32)), pa.array((slots // slice_blocks).astype(np.int32)),
                     pa.array((slots % slice_blocks).astype(np.int32)), pa.array(bits)], names=["shard", "slice", "block", "bits"])
    return run


def _slice_of_filter(rows: pa.Table) -> pa.Table:
    """All words of one slice in one run of blocks."""
    at = rows.column("block").to_numpy()
    blocks = np.zeros(at.max() + 1, np.uint64)
    np.bitwise_or.at(blocks, at, rows.column("bits").to_numpy().view(np.uint64))
    return pa.table({"shard": rows.column("shard")[:1], "slice": rows.column("slice")[:1],
                     "blocks": pa.array([blocks.tobytes()], pa.binary())})


class Filters:
    """The slices of one pass."""

    def __init__(self, blocks: dict[int, int], slices: dict[tuple[int, int], bytes], slice_blocks: int):
        self.blocks = blocks
        self.slices = {}
        for (shard, place), data in slices.items():
            self.slices.setdefault(shard, []).append((place * slice_blocks, np.frombuffer(data, np.uint64)))

    def may_hold(self, length: int, hashes: np.ndarray) -> np.ndarray:
        """Whether a word of this length and hash may be in one of the slices."""
        shard = min(length, LONG)
        found = np.zeros(hashes.shape, bool)
        if shard in self.slices:
            slots = _slots(hashes, self.blocks[shard])
            bits = _BITS[(hashes & np.uint64(len(_BITS) - 1)).astype(np.int64)]
            for first, blocks in self.slices[shard]:
                inside = (slots >= first) & (slots < first + len(blocks))
                held = blocks[np.where(inside, slots - first, 0)]
                found |= inside & (held & bits == bits)
        return found


def _likely_edits(filters, letters: np.ndarray):
    """Each word with those of its edits that may be words: fewer letters, or one replaced by a later letter."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Filters(*filters.value)
        for batch in batches:
            words, rows, edits = batch.column("word"), [], []
            for part, codes in _equal_lengths(words):
                length, hashes = codes.shape[1], Hashes(codes)
                own = [words[i].as_py() for i in part.tolist()]
                # of equal neighbours one is left out; leaving out the other gives the same word
                last = np.ones(codes.shape, bool)
                last[:, :-1] = codes[:, 1:] != codes[:, :-1]
                for word, at in np.argwhere(known.may_hold(length - 1, hashes.without_letter()) & last).tolist():
                    rows.append(part[word])
                    edits.append(own[word][:at] + own[word][at + 1:])
                for letter in letters.tolist():
                    for word, at in np.argwhere(known.may_hold(length, hashes.with_letter(letter)) & (codes < letter)).tolist():
                        rows.append(part[word])
                        edits.append(own[word][:at] + chr(letter) + own[word][at + 1:])
            found = batch.take(pa.array(np.array(rows, np.int64)))
            yield pa.RecordBatch.from_arrays([found.column("word"), found.column("n"), pa.array(edits, pa.string())],
                                             names=["word", "n", "other"])
    return run


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        codes = np.frombuffer("".join(batch.column("word").to_pylist()).encode("utf-32-le"), np.uint32)
        yield pa.RecordBatch.from_arrays([pa.array(np.unique(codes).astype(np.int32))], names=["letter"])


def near_words(vocabulary: DataFrame, slice_blocks: int = SLICE_BLOCKS, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``word, other, other_n`` for all words that are one inserted, deleted or replaced letter apart, both ways round.

    Takes distinct words ``word`` with their counts ``n``.  Filters are cut into
    slices of ``slice_blocks`` 64-bit blocks; slices of up to ``pass_bytes`` are
    broadcast together.
    """
    spark = vocabulary.sparkSession
    shard = F.least(F.char_length("word"), F.lit(LONG))
    counts = {r.shard: r["count"] for r in vocabulary.groupBy(shard.alias("shard")).count().collect()}  # LONG rows at most
    blocks = {s: n // WORDS_PER_BLOCK + 1 for s, n in counts.items()}
    # an alphabet; its size bounds what is gathered here
    letters = np.array(sorted(r.letter for r in vocabulary.mapInArrow(_letters, "letter int").distinct().collect()), np.int64)
    slices = saved(vocabulary.mapInArrow(_hashed(blocks, slice_blocks), "shard int, slice int, block int, bits long")
                   .groupBy("shard", "slice").applyInArrow(_slice_of_filter, "shard int, slice int, blocks binary"), "word-filters")
    passes, room = [], 0
    for s in sorted(blocks):
        for place in range((blocks[s] - 1) // slice_blocks + 1):
            size = 8 * min(slice_blocks, blocks[s] - place * slice_blocks)
            if size > room:
                passes.append([])
                room = pass_bytes
            passes[-1].append((s, place))
            room -= size
    likely = []
    for number, wanted in enumerate(passes):
        here = F.struct("shard", "slice").isin([F.struct(F.lit(s), F.lit(p)) for s, p in wanted])
        held = {(r.shard, r.slice): bytes(r.blocks) for r in slices.where(here).collect()}
        lengths = {s for s, _ in wanted}
        reached = vocabulary.where(shard.isin(sorted(lengths | {min(s + 1, LONG) for s in lengths})))
        likely.append(saved(reached.mapInArrow(_likely_edits(spark.sparkContext.broadcast((blocks, held, slice_blocks)), letters),
                                               "word string, n long, other string"), f"likely-edits-{number}"))
    if not likely:
        return vocabulary.select("word", F.col("word").alias("other"), F.col("n").alias("other_n"))
    pairs = likely[0]
    for more in likely[1:]:
        pairs = pairs.union(more)
    pairs = saved(pairs.join(vocabulary.select(F.col("word").alias("other"), F.col("n").alias("other_n")), "other"), "near-words")
    return pairs.select("word", "other", "other_n").union(pairs.select("other", "word", "n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``forms`` (``word, form``) gets by following forms to the last.

    Each round doubles how far a word looks ahead.  There must be no circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = saved(roots.join(ahead, "root", "left"), "word-roots")
        roots = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.where("next is not null").isEmpty():
            return roots


def spelling_variants(words: DataFrame, least: int = 7, least_count: int = 2, ratio: int = 10) -> DataFrame:
    """The vocabulary of ``words`` with each word's usual spelling.

    Takes one row per occurrence, ``word``, and gives a row for each distinct
    word of at least ``least`` code points and ``least_count`` occurrences:
    ``word, form, root, n`` (occurrences), ``n_near`` (how many such words are
    exactly one inserted, deleted or replaced code point away) and ``form_n``.

    ``form`` is the most frequent of the near words (of equally frequent ones
    the first in code-point order) if it occurs at least ``ratio`` times as often
    as the word; else it and ``form_n`` are null.  ``root`` is the last word
    reached by following forms, the word itself if it has none.  Null words are
    left out; an empty table gives an empty result.  Every letter of the
    vocabulary is tried at every place, so it should be written in an alphabet.
    """
    if ratio < 2:
        raise ValueError("a usual spelling must occur at least twice as often")
    vocabulary = saved(words.where(F.char_length("word") >= least).groupBy("word").agg(F.count("*").alias("n"))
                       .where(F.col("n") >= least_count), "vocabulary")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.less") >= ratio * F.col("n")
    forms = saved(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.other")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "word-forms")
    return forms.join(last_forms(forms.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
