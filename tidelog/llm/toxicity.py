"""Toxicity scores by weak supervision.

1. Words that labelled toxic texts use far more often than others become
   lexicons, next to a small fixed one.
2. Many voters read each text: one per lexicon, and patterns (a hit soon after
   another, several different hits, a word that starts like a listed one).
3. A generative label model estimates by expectation maximisation how often
   each voter fires on toxic and on other texts, and how the voters' errors are
   correlated, so that voters who repeat each other do not count twice.
4. A logistic regression on word presence learns the model's posterior labels;
   it alone scores texts, and it also knows words that no lexicon lists.

Only the fit uses a sample, of at most ``SAMPLE_TEXTS`` labelled texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidelog.llm import tables
from tidelog.llm.storage import saved

#: Labelled texts that voters and classifier are fitted on, about.
SAMPLE_TEXTS = 12_000
#: Words that the classifier knows.
VOCABULARY = 1_500
LEXICONS = 8
#: Toxic texts are rare; each counts for several others in the classifier.
EMPHASIS = 4.0

_WORD = re.compile(r"[^\W\d_]+")


def words_of(text: str | None) -> list[str]:
    """Runs of letters in lower case."""
    return _WORD.findall(text.lower()) if text else []


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: tuple[Counter[str], Counter[str]] = (Counter(), Counter())
    for batch in batches:
        for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
            counts[toxic].update(set(words_of(text)))
    words = sorted(counts[0].keys() | counts[1].keys())
    yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), *(pa.array([c[w] for w in words], pa.int64()) for c in counts)],
                                     names=["word", "clean", "toxic"])


def _votes(text: str | None, lexicon: dict[str, int], stems: set[str]) -> list[bool]:
    words = words_of(text)
    hits = [(i, w) for i, w in enumerate(words) if w in lexicon]
    fired = {lexicon[w] for _, w in hits}
    return [*(n in fired for n in range(LEXICONS)), len({w for _, w in hits}) > 1,
            any(b[0] - a[0] < 25 for a, b in zip(hits, hits[1:])), any(w[:6] in stems for w in words if len(w) > 5)]


def _features(vocabulary: dict[str, int], lexicon: dict[str, int]):
    stems = {w[:6] for w in lexicon if len(w) > 5}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays([
                batch.column("toxic"), pa.array([_votes(t, lexicon, stems) for t in texts], pa.list_(pa.bool_())),
                pa.array([sorted({vocabulary[w] for w in words_of(t) if w in vocabulary}) for t in texts], pa.list_(pa.int32())),
            ], names=["toxic", "votes", "words"])
    return run


def label_posteriors(votes: np.ndarray, start: np.ndarray, steps: int = 10) -> np.ndarray:
    """Each text's chance of being toxic under the label model.

    Voters have a firing rate per class and share one covariance of errors.
    ``start`` holds first guesses of the chances.
    """
    votes, chance = votes.astype(float), np.clip(start.astype(float), 0.02, 0.98)
    for _ in range(steps):
        prior = np.clip(chance.mean(), 1e-3, 1 - 1e-3)
        rates = [(votes.T @ c + 0.5 * r) / (c.sum() + 0.5) for c, r in ((1 - chance, 0.01), (chance, 0.5))]
        errors = [votes - r for r in rates]
        spread = ((errors[0] * (1 - chance)[:, None]).T @ errors[0] + (errors[1] * chance[:, None]).T @ errors[1]) / len(votes)
        weights = np.linalg.solve(spread + 0.02 * np.eye(len(spread)), rates[1] - rates[0])
        odds = (votes - (rates[0] + rates[1]) / 2) @ weights + np.log(prior / (1 - prior))
        chance = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return chance


def fit_logistic(rows: list[list[int]], target: np.ndarray, size: int, steps: int = 600) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic regression on word presence, with a small quadratic penalty."""
    present = np.zeros((len(rows), size + 1), np.float32)
    for row, words in enumerate(rows):
        present[row, words] = 1
    present[:, size] = 1
    target, weights = target.astype(np.float32), np.zeros(size + 1, np.float32)
    share = 1 + (np.float32(EMPHASIS) - 1) * target
    ahead, pace = weights, 4 / float(share.mean()) / max(1.0, float(np.linalg.norm(present, ord="fro") ** 2) / len(rows))
    for step in range(steps):
        slope = present.T @ (share * (1 / (1 + np.exp(-(present @ ahead))) - target)) / len(rows)
        slope[:size] += 1e-5 * ahead[:size]
        after = ahead - pace * slope
        ahead, weights = after + step / (step + 3) * (after - weights), after
    return weights[:size], float(weights[size])


def fit_toxicity(labelled: DataFrame) -> tuple[dict[str, float], float]:
    """Word weights and intercept learned from ``text, toxic`` rows; nothing to learn from gives a chance of a tenth."""
    labelled = labelled.where("text is not null and toxic in (0, 1)")
    counts = (labelled.mapInArrow(_word_counts, "word string, clean long, toxic long").groupBy("word")
              .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")))
    sizes = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    if not sizes:
        return {}, float(np.log(1 / 9))
    clean, toxic = sizes.get(0, 0) + 1.0, sizes.get(1, 0) + 1.0
    ratio = F.log((F.col("toxic") + 0.1) / toxic) - F.log((F.col("clean") + 0.1) / clean)
    typical = (counts.where("toxic > 1").withColumn("ratio", ratio).where("ratio > 1")
               .orderBy(F.desc(F.col("ratio") * F.sqrt("toxic")), "word").limit(VOCABULARY).collect())
    vocabulary = {w: i for i, w in enumerate(r.word for r in typical)}
    strong = [r.word for r in typical if r.ratio > 3 and r.toxic > 2]
    lexicon = {w: i % LEXICONS for i, w in enumerate(strong)}
    rows = labelled.mapInArrow(_features(vocabulary, lexicon), "toxic int, votes array<boolean>, words array<int>").collect()
    posterior = label_posteriors(np.array([r.votes for r in rows]), np.array([r.toxic for r in rows]))
    weights, intercept = fit_logistic([r.words for r in rows], posterior, len(vocabulary))
    return {w: float(weights[i]) for w, i in vocabulary.items()}, intercept


def _score(weights: dict[str, float], intercept: float, keep: tuple[str, ...]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = weights.keys()
        for batch in batches:
            odds = np.array([intercept + sum(weights[w] for w in sorted(known & set(words_of(text.as_py())))) for text in batch.column("text")], float)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(1 / (1 + np.exp(-odds)))], names=[*keep, "score"])
    return run


def toxicity_scores(docs: DataFrame, labelled: DataFrame, keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The chance that each text is toxic.

    ``docs`` holds ``text`` and the columns to ``keep``; ``labelled`` holds
    ``text`` and ``toxic`` (0 or 1; other rows are left out).  Gives the kept
    columns and ``score`` for each row of ``docs``.  Null and empty texts have
    no words and get the lowest score; equal texts get equal ones.  An empty
    table gives an empty result.
    """
    weights, intercept = fit_toxicity(labelled)
    fields = [*(docs.schema[c] for c in keep), T.StructField("score", T.DoubleType())]
    return docs.select(*dict.fromkeys([*keep, "text"])).mapInArrow(_score(weights, intercept, keep), T.StructType(fields))


def labelled_sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``text, toxic`` of about ``SAMPLE_TEXTS`` labelled documents, chosen by a hash of the id."""
    labels = labels.where("doc_id is not null and toxic is not null")
    share = min(1.0, SAMPLE_TEXTS / max(1, labels.count()))
    chosen = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share * 1_000_000).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    # the sample's size is bounded above, so it can be sent to where the texts are
    return saved(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("toxic").cast("int")), "labelled")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity; a third of them, chosen by a checksum of the id, is not learned from."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    docs = tables.documents(spark, folder, "doc_id", "text")
    learn = labelled_sample(docs, tables.labels(spark, folder).where(~held_out))
    return toxicity_scores(docs, learn).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))
