"""Language identification that allows for texts in several languages.

Each language has a table of smoothed byte-trigram likelihoods.  A text is read
as windows of a few words; expectation maximisation estimates which share of
the windows each language wrote.  The set of languages is the one whose
likelihood, less a penalty for every member, is highest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.llm import tables
from tidelog.llm.words import slices, text_bytes

#: Different labelled texts per language that the tables are counted on, about.
SAMPLE_TEXTS = 1_000
#: Tasks that count the sample.
SAMPLE_TASKS = 8
WINDOW_BYTES = 64
#: Trigrams overlap, so their likelihoods count for less than independent ones would.
TEMPER = 0.3
#: What every further language of a text must gain in log-likelihood, besides half the log of its windows.
PENALTY = 3.0
STEPS = 12
UNKNOWN = "und"

_LETTERS = np.zeros(256, np.uint32)
for _byte in range(256):
    if _byte >= 128 or chr(_byte).isalpha():
        _LETTERS[_byte] = _byte | 0x20 if _byte < 128 else _byte
_GRAMS = 1 << 16


def trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the three letters ending at each byte (0 where there are none), and where texts start."""
    raw, starts = text_bytes(texts)
    letters = _LETTERS[raw]
    codes = letters.copy()
    codes[1:] += letters[:-1] * np.uint32(0x9E3B)
    codes[2:] += letters[:-2] * np.uint32(0x85EBCA6B)
    hashed = ((codes * np.uint32(0x9E3779B1)) >> np.uint32(16)).astype(np.int64)
    hashed[codes == 0] = 0
    return hashed, starts


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch.column("lang").to_pylist(), object)
        for at, texts in slices(batch.column("text")):
            grams, starts = trigrams(texts)
            for row, lang in enumerate(langs[at:at + len(texts)]):
                totals.setdefault(lang, np.zeros(_GRAMS, np.int64))
                totals[lang] += np.bincount(grams[starts[row]:starts[row + 1]], minlength=_GRAMS)
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.string()), pa.array([t.tobytes() for t in totals.values()], pa.binary())],
                                     names=["lang", "counts"])


def language_tables(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Log-likelihoods of trigrams for each value of ``lang``, from about ``SAMPLE_TEXTS`` different texts of each, or all it has.

    The sample is chosen by a hash of the text, and copies count once.  Rows
    without text or language are left out.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = {r[0]: r[1] for r in labelled.groupBy("lang").agg(F.count_distinct(F.xxhash64("text"))).collect()}
    chosen = F.lit(False)
    for lang, size in sizes.items():
        chosen |= (F.col("lang") == lang) & (F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < 1_000_000 * SAMPLE_TEXTS / size)
    totals: dict[str, np.ndarray] = {}
    for lang, counts in labelled.where(chosen).distinct().repartition(SAMPLE_TASKS).mapInArrow(_count, "lang string, counts binary").collect():
        totals[lang] = totals.get(lang, 0) + np.frombuffer(counts, np.int64)
    result = {}
    for lang in sorted(totals):
        counts = totals[lang].astype(np.float64)
        counts[0] = 0
        likely = np.log((counts + 0.5) / (counts.sum() + 0.5 * _GRAMS))
        likely[0] = 0
        result[lang] = likely.astype(np.float32)
    return result


def _shares(likely: np.ndarray, allowed: np.ndarray, starts: np.ndarray, owner: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each text's language shares by expectation maximisation over its windows, and the log-likelihood."""
    shares = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(STEPS):
        parts = likely * shares[owner]
        parts /= parts.sum(axis=1, keepdims=True)
        shares = np.add.reduceat(parts, starts) / sizes[:, None]
    total = np.log(np.maximum((likely * shares[owner]).sum(axis=1), 1e-300))
    return shares, np.add.reduceat(total, starts)


def mixtures(texts: pa.Array, model: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Language shares of each text (zero outside its language set) and its number of windows; texts must not be empty."""
    grams, starts = trigrams(texts)
    sizes = -(-np.diff(starts) // WINDOW_BYTES)
    ends = np.cumsum(sizes)
    owner = np.repeat(np.arange(len(texts)), sizes)
    windows = starts[:-1][owner] + WINDOW_BYTES * (np.arange(len(owner)) - (ends - sizes)[owner])
    likely = np.stack([np.add.reduceat(table[grams], windows) for table in model.values()], axis=1).astype(np.float64) * TEMPER
    likely = np.exp(np.maximum(likely - likely.max(axis=1, keepdims=True), -30))
    first = ends - sizes
    everyone = np.ones((len(texts), len(model)))
    shares, _ = _shares(likely, everyone, first, owner, sizes)
    rank = np.argsort(np.argsort(-shares, axis=1, kind="stable"), axis=1)
    best, best_value = np.zeros_like(shares), np.full(len(texts), -np.inf)
    for members in range(1, len(model) + 1):
        penalty = members * (PENALTY + np.log(sizes) / 2)
        # log-likelihoods are at most 0, so other texts gain nothing from this many languages or more
        left = best_value < -penalty
        if not left.any():
            break
        own, inside = sizes[left], left[owner]
        some, value = _shares(likely[inside], (rank[left] < members).astype(float), np.cumsum(own) - own, np.repeat(np.arange(len(own)), own), own)
        value = value - penalty[left]
        better = value > best_value[left]
        rows = np.flatnonzero(left)[better]
        best[rows], best_value[rows] = some[better], value[better]
    return best, sizes


def _identify(model: dict[str, np.ndarray], keep: tuple[str, ...]):
    names = np.array([*model, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts.to_pylist()], bool)
                language, score = np.full(len(texts), len(model)), np.zeros(len(texts))
                sets: list[list[str]] = [[] for _ in range(len(texts))]
                if model and lettered.any():
                    shares, sizes = mixtures(texts.filter(pa.array(lettered)), model)
                    language[lettered] = shares.argmax(axis=1)
                    # one more window in which all languages are equally likely
                    score[lettered] = (shares.max(axis=1) * sizes + 1 / len(model)) / (sizes + 1)
                    for row, own in zip(np.flatnonzero(lettered), shares):
                        sets[row] = [names[i] for i in np.argsort(-own, kind="stable") if own[i] > 0]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(at, len(texts)) for c in keep), pa.array(names[language], pa.string()), pa.array(score),
                     pa.array(sets, pa.list_(pa.string()))],
                    names=[*keep, "lang_pred", "score", "languages"])
    return run


def identify_languages(docs: DataFrame, labelled: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The main language of each text, its share and the whole language set.

    ``docs`` holds ``text`` and the columns to ``keep``, ``labelled`` holds
    ``text`` and ``lang``.  Gives a row for each row of ``docs``: the kept
    columns, ``lang_pred`` (a value of ``lang``, or ``und`` for texts that are null or have no letter),
    ``score`` (about the share of the text in that language, lower for very
    short texts) and ``languages`` (largest share first).

    Equal texts get equal results.  Without any labelled text every result is
    ``und``.  An empty table gives an empty result.
    """
    kept = T.StructType([docs.schema[c] for c in keep])
    results = T.StructType().add("lang_pred", "string").add("score", "double").add("languages", T.ArrayType(T.StringType()))
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(
        _identify(language_tables(labelled), keep), T.StructType(kept.fields + results.fields))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language; a fifth of them, chosen by a checksum of the id, is not learned from."""
    docs = tables.documents(spark, folder, "doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    return identify_languages(docs, docs.where(~held_out)).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")
