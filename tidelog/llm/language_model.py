"""Scoring texts with a weighted backoff automaton learned from all documents.

The automaton has a root and one state for every run of one or two words seen in
training.  A seen run of up to three words is an arc: it leaves the state of all
its words but the last and carries the chance of the last.  A word without an arc
is looked for over the state's failure arc, which leads to the state without the
first word, down to the root.  With ``c`` the training counts, ``n`` the training
tokens and ``h`` the words seen once:

* root arc of a word: ``(1 - h/n) * c(w) / n``; all unseen words share ``h/n``,
  which is kept between one token's share and a half;
* arc of a longer run: ``(c(run) + PRIOR * arc(run without its first word)) / (c(state) + PRIOR)``;
* failure arc of a state: ``PRIOR / (c(state) + PRIOR)``.

One pass over a text carries the state from word to word and adds up
logarithms.  The end of a text is a token like any other.

The counts grow with the corpus, so they are never gathered in one place.
Documents are dealt into blocks.  Each block sends its distinct words and runs
once, with their counts in its training texts, to buckets chosen by hash;
buckets add up the blocks and answer each with the counts of the others.  A block
then builds just the part of the automaton that its own texts can reach.  Beyond
``FAN`` blocks, counts are added up in levels: a bucket of some of the blocks
sends its sums on to buckets with narrower ranges of hashes, so the rows a block
sends stay bounded however many blocks there are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.words import mix, segment_sums, slices, word_hashes

#: Text bytes per block; more memory for executors allows larger blocks, which repeat fewer runs.
BLOCK_BYTES = 5 << 20
#: Most rows that a block or bucket sends at a time.
FAN = 8192
#: How many observations the shorter state's opinion counts for in every state.
PRIOR = 2.0
#: A run shares its hash with a stranger at most once in 2 to this power; words always have 64 bits.
SPARE_BITS = 20

END = np.uint64(0x5851F42D4C957F2D)
_RUN = np.uint64(0xDA942042E4DD58B5)
_SENT = "width int, sender long, span long, part long, grams binary, counts binary"
_ANSWER = "width int, sender long, span long, part long, others binary"


def _packed(values: np.ndarray) -> bytes:
    """The number of 64-bit integers and their compressed bytes, all lowest ones first, so that empty ones cost nothing."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    planes = pa.decompress(memoryview(packed)[8:], 8 * int.from_bytes(packed[:8], "little"), codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(8, -1).T).view(kind).reshape(-1)


def _joined(parts: list[np.ndarray], kind: type) -> np.ndarray:
    return np.concatenate(parts) if parts else np.zeros(0, kind)


def _distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted values without repeats, and each value's place among them in half the memory of a usual index."""
    order = np.argsort(values)
    values = values[order]
    new = np.ones(len(values), bool)
    new[1:] = values[1:] != values[:-1]
    place = np.empty(len(values), np.int32)
    place[order] = np.cumsum(new, dtype=np.int32) - 1
    return values[new], place


def _parts(grams: np.ndarray, counts: np.ndarray, width: int, sender: int, span: int, spans: int, fan: int) -> pa.Table:
    """Sorted hashes of ``width`` bits in the given one of ``spans`` equal ranges, cut into up to ``fan`` rows by narrower ranges."""
    limits = np.array([((span * fan + part) << width) // (spans * fan) for part in range(1, fan)], np.uint64)
    cuts = np.concatenate([[0], np.searchsorted(grams, limits), [len(grams)]])
    filled = np.flatnonzero(np.diff(cuts))
    ranges = [slice(cuts[i], cuts[i + 1]) for i in filled]
    same = lambda value, kind: pa.array(np.full(len(filled), value), kind)
    return pa.table({
        "width": same(width, pa.int32()), "sender": same(sender, pa.int64()), "span": same(span, pa.int64()), "part": pa.array(filled, pa.int64()),
        "grams": pa.array([_packed(np.diff(grams[r], prepend=np.uint64(0))) for r in ranges], pa.binary()),
        "counts": pa.array([_packed(counts[r]) for r in ranges], pa.binary())})


def _added_up(sent: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The distinct hashes of all rows and their sums; each row's own places among them and its own counts."""
    grams = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in sent.column("grams").to_pylist()]
    counts = [_unpacked(x, np.int64) for x in sent.column("counts").to_pylist()]
    distinct, place = _distinct(_joined(grams, np.uint64))
    sums = np.zeros(len(distinct), np.int64)
    np.add.at(sums, place, _joined(counts, np.int64))
    return distinct, sums, np.split(place, np.cumsum([len(g) for g in grams])[:-1]), counts


def _answers(sent: pa.Table, sums: np.ndarray, places: list[np.ndarray], counts: list[np.ndarray]) -> pa.Table:
    others = [_packed(sums[place] - own) for place, own in zip(places, counts)]
    return sent.select(["width", "sender", "span", "part"]).append_column("others", pa.array(others, pa.binary()))


def _answer(sent: pa.Table) -> pa.Table:
    _, sums, places, counts = _added_up(sent)
    return _answers(sent, sums, places, counts)


def _counts_of_others(answers: pa.Table, width: int) -> np.ndarray:
    answers = answers.filter(pa.array(answers.column("width").to_numpy() == width)).sort_by("part")
    return _joined([_unpacked(x, np.int64) for x in answers.column("others").to_pylist()], np.int64)


def _answer_after(sent: pa.Table, answers: pa.Table) -> pa.Table:
    _, sums, places, counts = _added_up(sent)
    return _answers(sent, sums + _counts_of_others(answers, sent.column("width")[0].as_py()), places, counts)


def counts_of_others(sent: DataFrame, senders: int, fan: int, spans: int = 1) -> DataFrame:
    """For each row of hashes and counts, how often all other senders counted the same hashes.

    Up to ``fan`` senders are added up at once.  More of them are added up in
    groups of ``fan``, whose sums are sent on as if each group were a sender.
    """
    sent = sent.withColumn("group", F.floor(F.col("sender") / fan)).withColumn("place", F.col("span") * fan + F.col("part"))
    received = sent.groupBy("width", "group", "place")
    if senders <= fan:
        return received.applyInArrow(_answer, _ANSWER)

    def forward(rows: pa.Table) -> pa.Table:
        grams, sums, _, _ = _added_up(rows)
        width, group, place = (rows.column(c)[0].as_py() for c in ("width", "group", "place"))
        return _parts(grams, sums, width, group, place, spans * fan, fan)

    answers = counts_of_others(received.applyInArrow(forward, _SENT), -(-senders // fan), fan, spans * fan)
    return received.cogroup(answers.groupBy("width", "sender", "span")).applyInArrow(_answer_after, _ANSWER)


class Block:
    """The tokens of one block's texts and its distinct words and runs of two and three words, ordered by hash.

    Words and runs are numbered together, words first.
    """

    def __init__(self, docs: pa.Table, width: int):
        parts = [word_hashes(part) for _, part in slices(docs.column("text"))]
        self.lengths = _joined([p[1] for p in parts], np.int64) + 1
        ends = np.cumsum(self.lengths) - 1
        tokens = np.full(self.lengths.sum(), END, np.uint64)
        is_word = np.ones(len(tokens), bool)
        is_word[ends] = False
        tokens[is_word] = _joined([p[0] for p in parts], np.uint64)
        # how many tokens of its text stand before each token, two at most
        before = np.full(len(tokens), 2, np.int8)
        starts = ends - self.lengths + 1
        before[starts[self.lengths > 1] + 1] = 1
        before[starts] = 0
        self.second, self.third = (np.flatnonzero(before >= n).astype(np.int32) for n in (1, 2))
        pairs = np.zeros(len(tokens), np.uint64)
        pairs[1:] = mix(tokens[1:] + mix(tokens[:-1] ^ _RUN))
        triples = mix(tokens[self.third] + mix(pairs[self.third - 1] ^ _RUN))
        self.width = width
        self.words, self.word_at = _distinct(tokens)
        self.runs, place = _distinct(np.concatenate([pairs[self.second], triples]) >> np.uint64(64 - width))
        place += len(self.words)
        self.pair_at = np.zeros(len(tokens), np.int32)
        self.pair_at[self.second] = place[:len(self.second)]
        self.triple_at = place[len(self.second):]
        learning = np.repeat(docs.column("learn").to_numpy(zero_copy_only=False), self.lengths)
        self.counts = np.zeros(len(self.words) + len(self.runs), np.int64)
        for at, tokens_at in ((self.word_at, slice(None)), (self.pair_at[self.second], self.second), (self.triple_at, self.third)):
            self.counts += np.bincount(at[learning[tokens_at]], minlength=len(self.counts))

    def parts(self, number: int, fan: int) -> pa.Table:
        cut = len(self.words)
        return pa.concat_tables([_parts(self.words, self.counts[:cut], 64, number, 0, 1, fan),
                                 _parts(self.runs, self.counts[cut:], self.width, number, 0, 1, fan)])


class Automaton:
    """The part of the corpus automaton that a block's texts can reach: a state and an arc for each of its words and runs."""

    def __init__(self, block: Block, counts: np.ndarray, tokens: int, once: int):
        second, third, words = block.second, block.third, len(block.words)
        self.counts = counts
        #: the state that a run's arc leaves, and the run that its failure arc leads to
        self.state, self.shorter = np.zeros(len(counts), np.int32), np.zeros(len(counts), np.int32)
        self.state[block.pair_at[second]], self.shorter[block.pair_at[second]] = block.word_at[second - 1], block.word_at[second]
        self.state[block.triple_at], self.shorter[block.triple_at] = block.pair_at[third - 1], block.pair_at[third]
        self.failure = np.log10(PRIOR / (counts + PRIOR))
        unseen = min(max(once, 1) / max(tokens + (once == 0), 1), 0.5)
        chance = np.zeros(len(counts))
        chance[:words] = np.where(counts[:words] > 0, (1 - unseen) * counts[:words] / max(tokens, 1), unseen if tokens else 1.0)
        for runs in (block.pair_at[second], block.triple_at):
            runs = runs[counts[runs] > 0]
            chance[runs] = (counts[runs] + PRIOR * chance[self.shorter[runs]]) / (counts[self.state[runs]] + PRIOR)
        self.arc = np.log10(chance, out=np.zeros(len(chance)), where=chance > 0)
        self.words = words

    def walk(self, runs: np.ndarray) -> np.ndarray:
        """What each token adds to its text's score, given the longest run that ends in it.

        Tokens without an arc go over failure arcs until they have one; the root has one for every word.
        """
        runs, score = runs.copy(), np.zeros(len(runs))
        lost = np.flatnonzero((self.counts[runs] == 0) & (runs >= self.words))
        while len(lost):
            score[lost] += self.failure[self.state[runs[lost]]]
            runs[lost] = self.shorter[runs[lost]]
            lost = lost[(self.counts[runs[lost]] == 0) & (runs[lost] >= self.words)]
        return score + self.arc[runs]


def _score(width: int, tokens: int, distinct: int, once: int):
    def run(docs: pa.Table, answers: pa.Table) -> pa.Table:
        block = Block(docs, width)
        counts = block.counts + np.concatenate([_counts_of_others(answers, 64), _counts_of_others(answers, width)])
        longest = block.word_at.copy()
        longest[block.second] = block.pair_at[block.second]
        longest[block.third] = block.triple_at
        seen = counts[block.word_at]
        plain = np.log10((seen + 0.5) / (tokens + 0.5 * (distinct + 1)))
        return pa.table({
            "doc_id": docs.column("doc_id"), "learn": docs.column("learn"), "n_tokens": pa.array(block.lengths),
            "n_known": pa.array(segment_sums((seen > 0).astype(np.int64), block.lengths)),
            "train_tokens": pa.array(np.full(len(docs), tokens, np.int64)), "base_score": pa.array(segment_sums(plain, block.lengths)),
            "score": pa.array(segment_sums(Automaton(block, counts, tokens, once).walk(longest), block.lengths))})
    return run


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words, counts = np.unique(_joined([word_hashes(part)[0] for _, part in slices(batch.column("text"))], np.uint64), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(words, END).view(np.int64)), pa.array(np.append(counts, len(batch)))], names=["word", "n"])


def text_scores(docs: DataFrame, learn: Column) -> DataFrame:
    """Log probabilities of whole texts under a model of runs of up to three words of those marked by ``learn``.

    Takes ``doc_id`` and ``text`` and gives a row for each input row: ``doc_id,
    learn, n_tokens`` (words and one end), ``n_known`` (tokens seen in
    training), ``train_tokens, base_score`` (log10 probability under single-word
    counts, each raised by a half) and ``score`` (under the automaton).

    Null, empty and blank texts consist of their end alone.  A null mark counts
    as false.  Repeated rows are scored, and learned from, once each.  Without
    any training text every token has the same chance under ``score``: 1.  An
    empty table gives an empty result.
    """
    docs = docs.select("doc_id", F.coalesce(learn, F.lit(False)).alias("learn"), "text")
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 0
    words = docs.where("learn").select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")
    tokens, distinct, once = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    blocks, width = size // BLOCK_BYTES + 1, min(63, SPARE_BITS + size.bit_length())
    fan = min(blocks, FAN)
    docs = docs.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))
    sent = docs.groupBy("block").applyInArrow(lambda rows: Block(rows, width).parts(rows.column("block")[0].as_py(), fan), _SENT)
    return docs.groupBy("block").cogroup(counts_of_others(sent, blocks, fan).groupBy("sender")).applyInArrow(
        _score(width, tokens, distinct, once),
        "doc_id long, learn boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's score; a fifth of them, chosen by a checksum of the id, is not learned from."""
    docs = tables.documents(spark, folder, "doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 1, F.lit(False))
    return text_scores(docs, ~held_out).select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
