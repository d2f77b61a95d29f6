"""Aligning the tokens of two tokenizers over the same texts.

The first is a byte-level BPE (``A``), the second a sentencepiece model (``B``).
Where a token of each ends at the same byte, the text can be cut; the tokens
between two cuts form a group, and every A and B token of a group are linked.

1. Every text is tokenised whole by both, once, and the ids are stored.
2. Cuts before a token that begins with a blank in both tokenizers divide a text
   into windows, mostly words.  A window's groups depend on its ids alone, so
   they are worked out once for all equal windows of a portion of texts.
3. For each linked pair of ids the documents that hold it are counted over the
   whole corpus.  Pairs in many documents are broadcast, as many as fit a fixed
   table; links of rarer pairs get their counts by a join.
"""

from __future__ import annotations

import functools
import json
import os
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidelog.llm import tables
from tidelog.llm.storage import saved
from tidelog.llm.words import mix, segment_sums, slices

#: How a byte-level tokenizer divides a text before it joins bytes.
PRETOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Pairs of ids whose counts are broadcast.
COMMON_PAIRS = 1_000_000
#: An id pair as one number: the A id times this, plus the B id.
PAIR = 1 << 31


def byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in a byte-level vocabulary: printable ones for themselves, then U+0100 and on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(0x100 + i): b for i, b in enumerate(others)}


@dataclass
class Tokens:
    """What is known of each id of a vocabulary."""

    as_bytes: list[bytes]

    def __post_init__(self):
        self.sizes = np.array([len(b) for b in self.as_bytes], np.int64)
        self.spaced = np.array([b[:1] == b" " for b in self.as_bytes], bool)


class Tokenizers:
    """Both tokenizers, read from their files."""

    def __init__(self, bytes_path: str, pieces_path: str):
        import sentencepiece
        import tiktoken

        with open(bytes_path, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        letters = byte_letters()
        ranks = {bytes(letters[c] for c in token): i for token, i in vocabulary.items()}
        self._bytes = tiktoken.Encoding("bytes", pat_str=PRETOKENS, mergeable_ranks=ranks, special_tokens={})
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=pieces_path)
        self.a = Tokens(sorted(ranks, key=ranks.get))  # ids are dense
        model = self._pieces
        self.b = Tokens([bytes([int(model.id_to_piece(i)[3:5], 16)]) if model.is_byte(i)
                         else model.id_to_piece(i).replace("▁", " ").encode() for i in range(model.vocab_size())])

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """Each text's A and B ids as 32-bit integers; none where the tokens don't give back a blank and the text."""
        for text, b in zip(texts, self._pieces.encode(texts, num_threads=1), strict=True):
            a = array("I", self._bytes.encode_ordinary(" " + text))  # far quicker than numpy to fill from a list
            whole = (" " + text).encode()
            # a byte-level vocabulary holds every byte, so its tokens can only give back the whole text
            if text and self.a.sizes[np.frombuffer(a, np.uint32)].sum() == len(whole) and b"".join(map(self.b.as_bytes.__getitem__, b)) == whole:
                yield a.tobytes(), array("I", b).tobytes()
            else:
                yield b"", b""


@functools.lru_cache(maxsize=1)
def _tokenizers(bytes_path: str, pieces_path: str) -> Tokenizers:
    """One of each per worker process."""
    return Tokenizers(bytes_path, pieces_path)


def _tokenise(paths: tuple[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                a, b = zip(*_tokenizers(*paths).encode([t or "" for t in texts.to_pylist()]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(first, first + len(texts))), batch.column("doc_id").slice(at, len(texts)),
                     pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["row", "doc_id", "a", "b"])
                first += len(texts)
    return run


def _runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The places ``start, start + 1, ...`` of every run, one run after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def _distinct(values: np.ndarray) -> np.ndarray:
    """The values sorted and without repeats; for mostly distinct ones this beats ``np.unique``."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


class Windows:
    """The windows of some texts, the distinct ones worked out side by side.

    ``order`` has all texts' windows as places among the distinct ones, and
    ``counts`` how many each text has.  ``groups`` and ``n_links`` tell how many
    groups and links each distinct window has.
    """

    def __init__(self, a: Tokens, b: Tokens, ids_a: pa.Array, ids_b: pa.Array):
        counts = pc.binary_length(ids_a).to_numpy(zero_copy_only=False).astype(np.int64) // 4
        filled = np.flatnonzero(counts)
        firsts = (np.cumsum(counts) - counts)[filled]
        ids = [np.frombuffer(b"".join(column.to_pylist()), np.uint32).astype(np.int64) for column in (ids_a, ids_b)]
        sizes = [t.sizes[i] for t, i in zip((a, b), ids)]
        begins = [np.cumsum(size) - size for size in sizes]
        spaced = [np.flatnonzero(t.spaced[i]) for t, i in zip((a, b), ids)]
        _, *both = np.intersect1d(begins[0][spaced[0]], begins[1][spaced[1]], assume_unique=True, return_indices=True)
        cuts = [np.append(places[where], len(i)) for places, where, i in zip(spaced, both, ids)]
        self.counts = np.zeros(len(ids_a), np.int64)
        self.counts[filled] = np.diff(np.searchsorted(cuts[0], np.append(firsts, len(ids[0]))))
        hashes = np.zeros(len(cuts[0]) - 1, np.uint64)
        for side, (i, begin, cut) in enumerate(zip(ids, begins, cuts)):
            many = np.diff(cut)
            within = begin - np.repeat(begin[cut[:-1]], many)
            hashes = mix(hashes + segment_sums(mix((within << 20 | i).view(np.uint64)), many) + np.uint64(side))
        _, first, self.order = np.unique(hashes, return_index=True, return_inverse=True)
        many = [cut[first + 1] - cut[first] for cut in cuts]
        places = [_runs(cut[first], n) for cut, n in zip(cuts, many)]
        self.a, self.b = (i[place] for i, place in zip(ids, places))
        self._align(*(np.cumsum(size[place]) for size, place in zip(sizes, places)), np.cumsum(many[0]) - 1)

    def _align(self, ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray) -> None:
        """A group ends wherever tokens of both end; ``last`` are the windows' last A tokens."""
        partner = np.searchsorted(ends_b, ends_a)
        self.closes_a, self.closes_b = ends_b[partner] == ends_a, np.zeros(len(ends_b), bool)
        self.closes_b[partner[self.closes_a]] = True
        stops_b = np.flatnonzero(self.closes_b) + 1
        self.group_a = np.cumsum(self.closes_a) - self.closes_a
        self.firsts_b = np.append(0, stops_b)[:-1]
        self.partners = (stops_b - self.firsts_b)[self.group_a]
        self.last_b = partner[last]
        self.groups = np.diff(self.group_a[last] + 1, prepend=0)
        self.n_links = np.diff(np.cumsum(self.partners)[last], prepend=0)

    def links(self) -> np.ndarray:
        """The links of all distinct windows in order, as pairs of ids."""
        return np.repeat(self.a, self.partners) * PAIR + self.b[_runs(self.firsts_b[self.group_a], self.partners)]

    def texts(self, printed_a: np.ndarray, printed_b: np.ndarray) -> list[str]:
        """The groups of every distinct window, printed with :func:`_printed` ids."""
        pieces = np.empty(len(self.a) + len(self.b), object)
        pieces[np.arange(len(self.a)) + self.firsts_b[self.group_a]] = printed_a[self.closes_a.astype(np.int8), self.a]
        ending = self.closes_b.astype(np.int8)
        ending[self.last_b] = 2
        stops_a = np.flatnonzero(self.closes_a) + 1
        pieces[np.arange(len(self.b)) + stops_a[np.cumsum(self.closes_b) - self.closes_b]] = printed_b[ending, self.b]
        return "".join(pieces.tolist()).splitlines()


def _printed(tokens: Tokens, ends: str) -> np.ndarray:
    """Every id as text, followed by each of ``ends``."""
    return np.array([[f"{i}{end}" for i in range(len(tokens.as_bytes))] for end in ends], object)


def _portions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    for at, part in slices(batch.column("a")):
        yield batch.slice(at, len(part))


def _document_counts(paths: tuple[str, str]):
    """Linked pairs with the number of documents of a portion that hold them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(*paths).a, _tokenizers(*paths).b
        for batch in batches:
            held = []
            for part in _portions(batch):
                windows = Windows(a, b, part.column("a"), part.column("b"))
                pairs, place = np.unique(windows.links(), return_inverse=True)
                both = _distinct(np.repeat(np.arange(len(part)), windows.counts) << 32 | windows.order)
                distinct = both & 0xFFFFFFFF
                each = windows.n_links[distinct]
                links = place[_runs((np.cumsum(windows.n_links) - windows.n_links)[distinct], each)]
                links = _distinct(np.repeat(both >> 32, each) << 32 | links)
                held.append((pairs, np.bincount(links & 0xFFFFFFFF, minlength=len(pairs))))
            pairs, place = np.unique(np.concatenate([np.zeros(0, np.int64), *(p for p, _ in held)]), return_inverse=True)
            documents = np.zeros(len(pairs), np.int64)
            np.add.at(documents, place, np.concatenate([np.zeros(0, np.int64), *(n for _, n in held)]))
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(documents)], names=["pair", "documents"])
    return run


def _rare_links(paths: tuple[str, str], common):
    """Each text's links whose pair is not among the common ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(*paths).a, _tokenizers(*paths).b
        known = common.value[0]
        for batch in batches:
            for part in _portions(batch):
                windows = Windows(a, b, part.column("a"), part.column("b"))
                links = windows.links()
                place = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
                rare = known[place] != links if len(known) else np.ones(len(links), bool)
                owner = np.repeat(np.arange(len(windows.n_links)), windows.n_links)
                many = np.bincount(owner[rare], minlength=len(windows.n_links))
                each = many[windows.order]
                rows = np.repeat(np.repeat(part.column("row").to_numpy(), windows.counts), each)
                found = links[rare][_runs((np.cumsum(many) - many)[windows.order], each)]
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(found)], names=["row", "pair"])
    return run


def _describe(paths: tuple[str, str], common):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = _tokenizers(*paths).a, _tokenizers(*paths).b
        printed = _printed(a, ",|"), _printed(b, ",;\n")
        known, documents, best = common.value
        for batch in batches:
            for part in _portions(batch):
                windows = Windows(a, b, part.column("a"), part.column("b"))
                links, place = np.unique(windows.links(), return_inverse=True)
                at = np.minimum(np.searchsorted(known, links), max(len(known) - 1, 0))
                hit = known[at] == links if len(known) else np.zeros(len(links), bool)
                values = {"n_groups": windows.groups, "n_links": windows.n_links}
                for name, column in (("n_best", best), ("count_sum", documents)):
                    of_link = np.zeros(len(links), np.int64)
                    of_link[hit] = column[at[hit]]
                    values[name] = segment_sums(of_link[place], windows.n_links)
                text, ends = windows.texts(*printed), np.cumsum(windows.counts).tolist()
                in_order = list(map(text.__getitem__, windows.order.tolist()))
                groups = [";".join(in_order[end - n:end]) for end, n in zip(ends, windows.counts.tolist())]
                sizes = [pa.array(pc.binary_length(part.column(c)).to_numpy(zero_copy_only=False).astype(np.int64) // 4) for c in ("a", "b")]
                yield pa.RecordBatch.from_arrays(
                    [part.column("row"), part.column("doc_id"), *sizes,
                     *(pa.array(segment_sums(v[windows.order], windows.counts)) for v in values.values()), pa.array(groups, pa.string())],
                    names=["row", "doc_id", "n_a", "n_b", *values, "groups"])
    return run


def aligned_tokens(docs: DataFrame, bytes_path: str, pieces_path: str, common_pairs: int = COMMON_PAIRS) -> DataFrame:
    """How the tokens of two tokenizers go together in every text.

    Takes ``doc_id`` and ``text`` and gives a row for each input row: ``doc_id,
    n_a, n_b`` (tokens), ``n_groups`` (smallest stretches at whose ends both
    tokenizers have a token end), ``n_links`` (pairs of an A and a B token in one
    group), ``n_best`` (links whose pair of ids is held linked by as many
    documents as any pair of that A id), ``count_sum`` (those numbers of
    documents, added up over all links) and ``groups``: the ids, as
    ``a1,a2|b1;a3|b2,b3``.

    Both tokenizers read a blank and then the text; special tokens in it count
    as plain text.  ``bytes_path`` names a byte-level BPE's JSON file,
    ``pieces_path`` a sentencepiece model that puts the blank in front itself;
    every executor must be able to open both.  Null and empty texts have no
    tokens, and neither have texts that one of the models doesn't give back byte
    by byte: their numbers are 0 and ``groups`` is empty.  Repeated rows are
    documents of their own.  An empty table gives an empty result.

    ``common_pairs`` bounds the table of counts that is broadcast.
    """
    spark, paths = docs.sparkSession, (bytes_path, pieces_path)
    tokens = saved(docs.select("doc_id", "text").mapInArrow(_tokenise(paths), "row long, doc_id long, a binary, b binary"),
                   "tokens", compression="zstd")
    pairs = tokens.mapInArrow(_document_counts(paths), "pair long, documents long").groupBy("pair").agg(F.sum("documents").alias("documents"))
    pairs = saved(pairs, "pairs")
    highest = pairs.groupBy(F.expr(f"pair div {PAIR}").alias("a")).agg(F.max("documents").alias("highest"))
    pairs = pairs.withColumn("a", F.expr(f"pair div {PAIR}")).join(F.broadcast(highest), "a").select(  # a row per A id at most
        "pair", "documents", (F.col("documents") == F.col("highest")).cast("long").alias("best"))
    # the least number of documents, a power of two, from which on all pairs fit the table
    level = F.floor(F.log2("documents")).cast("int")
    room, least = common_pairs, 64
    for r in sorted(pairs.groupBy(level.alias("level")).count().collect(), reverse=True):
        if r["count"] > room:
            break
        room, least = room - r["count"], r.level
    common = pairs.where(level >= least).toPandas().sort_values("pair")
    held = spark.sparkContext.broadcast(tuple(common[c].to_numpy(np.int64) for c in ("pair", "documents", "best")))
    result = tokens.mapInArrow(_describe(paths, held), "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                                       "n_best long, count_sum long, groups string")
    if least:
        rare = tokens.mapInArrow(_rare_links(paths, held), "row long, pair long").join(pairs, "pair").groupBy("row").agg(
            F.sum("best").alias("rare_best"), F.sum("documents").alias("rare_sum"))
        result = result.join(saved(rare, "rare-links"), "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("rare_best", F.lit(0)),
            "count_sum": F.col("count_sum") + F.coalesce("rare_sum", F.lit(0))})
    return result.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents' alignment, the groups as a checksum; both tokenizers lie in ``TOKENIZER_DIR``."""
    where = os.environ["TOKENIZER_DIR"]
    aligned = aligned_tokens(tables.documents(spark, folder, "doc_id", "text"),
                             os.path.join(where, "byte_bpe_50k.json"), os.path.join(where, "piece_bpe_32k.model"))
    return aligned.select(*aligned.columns[:-1], F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))
