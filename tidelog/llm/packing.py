"""Packing tokenised documents into training sequences, best fit with few open bins.

Every task packs the documents of its partition some hundred pieces at a time,
the largest first, so that small ones fill what those leave.  It keeps a fixed number of sequences open, filed by their free space, with one bit
per amount of free space that some open sequence has.  A document goes into the
open sequence it fills best; when it fits into none, the fullest one closes and
a new one opens.  Memory is bounded by the open sequences and a word cache,
and nothing is shuffled.
"""

from __future__ import annotations

import functools
import json
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from tidelog.llm import tables
from tidelog.llm.alignment import byte_letters
from tidelog.llm.storage import saved
from tidelog.llm.words import slices

#: Sequences a task keeps open.
OPEN_SEQUENCES = 512
#: Pieces that are sorted by size before they are placed; with more, sequences close before small pieces reach them.
SORTED_PIECES = 512
#: Distinct words whose ids a task remembers in each of two generations, about 17 MB.
CACHED_WORDS = 120_000
#: How much text Spark hands to a task at a time, unless the session sets it.  Spark and the worker each hold up to twice as much.
BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "4m")
#: Words tokenised in one go.
WORDS_AT_ONCE = 2_000
#: Marks that the tokenizer never joins with the letter or digit before them.
MARKS = b".,;:!?*#%&$|"
#: How the tokenizer divides a word before it joins bytes.
PARTS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
#: What stands for the end of a part in its vocabulary.
PART_END = "</w>"
#: The first byte of U+0180 in UTF-8. Letters before it are lower-cased one by one and never composed anew.
BEYOND_LATIN = 0xC6


class OpenSequences:
    """Open sequences filed by free space; the bits of ``spaces`` tell which amounts exist."""

    def __init__(self, length: int, most_open: int, first_id: int):
        self.length, self.most_open, self.next_id = length, most_open, first_id
        self.spaces, self.count = 0, 0
        self.by_space: list[list[int]] = [[] for _ in range(length + 1)]

    def _take(self, space: int) -> int:
        sequence = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.count -= 1
        return sequence

    def place(self, size: int) -> tuple[int, int]:
        """The sequence and the offset in it for a piece of ``size`` tokens."""
        fitting = self.spaces >> size
        if fitting:
            space = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(space)
        else:
            if self.count == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            space, sequence, self.next_id = self.length, self.next_id, self.next_id + 1
        left = space - size
        if left:
            self.by_space[left].append(sequence)
            self.spaces |= 1 << left
            self.count += 1
        return sequence, self.length - space


class LatinWords:
    """The same token ids as the tokenizer's for Latin words, many times faster.

    A blank stands for the end of a part, as no part holds one.  Joining it to the
    byte before comes first, so that the rest goes as in the tokenizer's own merges.
    """

    def __init__(self, vocabulary: dict[str, int]):
        import regex
        import tiktoken

        letters = byte_letters()
        ids = {}
        for token, i in vocabulary.items():
            stem = token.removesuffix(PART_END)
            ids[bytes(letters[c] for c in stem) + b" " * (stem != token)] = i
        # a part's last byte with its end comes first, all others as in the vocabulary
        tokens = sorted(ids, key=lambda token: (len(token) != 2 or token[1:] != b" ", ids[token]))
        joined = {token: rank for rank, token in enumerate(tokens)}
        self.ids = np.array([ids[token] for token in tokens], "<u4")
        self.parts = regex.compile(PARTS)
        self.encoding = tiktoken.Encoding("latin words", pat_str=r"[^ ]+ ", mergeable_ranks=joined, special_tokens={})
        self.between = joined[b"\n "]

    def __call__(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word."""
        parts = []
        for word in b"\n".join(words).decode().lower().split("\n"):
            parts += (word, "\n") if word.isalpha() else (*self.parts.findall(word), "\n")
        parts.pop()
        found = np.array(self.encoding.encode_ordinary(" ".join(parts) + " "), np.int64)
        ends = 4 * np.append(np.flatnonzero(found == self.between), len(found))
        ids = self.ids[found].tobytes()
        return [ids[start:end] for start, end in zip([0, *(ends[:-1] + 4).tolist()], ends.tolist())]


class WordTokenizer:
    """Token ids of whole texts, word by word, for a tokenizer that drops white space.

    As no token reaches over white space, a text's ids are those of its words in
    a row, and each distinct word is tokenised once.  New words that
    :class:`LatinWords` can't take go through the tokenizer together, kept apart by
    ``separator``, a special token.
    """

    def __init__(self, path: str, separator: str = "<|endoftext|>"):
        with open(path, encoding="utf-8") as file:
            parts = json.load(file)
        model, steps = parts["model"], (parts["pre_tokenizer"] or {}).get("pretokenizers", [])
        known = model.get("end_of_word_suffix") == PART_END and {"Regex": PARTS} in [step.get("pattern") for step in steps]
        self.latin = LatinWords(model["vocab"]) if known else None
        self.path, self.separator = path, separator
        self.ids: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}  # words not met lately are forgotten with this generation

    @functools.cached_property
    def tokenizer(self):
        """Loaded with the first word that needs it; where all words are Latin, its memory is saved."""
        from tokenizers import Tokenizer

        return Tokenizer.from_file(self.path)

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def learn(self, words: set[bytes]) -> None:
        if self.latin:
            latin = [word for word in words if (word.isascii() or max(word) < BEYOND_LATIN) and b"<|" not in word]
            self.ids.update(zip(latin, self.latin(latin), strict=True) if latin else ())
            words = words.difference(latin)
        parts, plain = {}, set()
        for word in words:
            stem = word.lower()
            if b"<|" in stem:  # may hold a special token itself
                self.ids[word] = self._encode(word.decode()).tobytes()
                continue
            bare = stem.rstrip(MARKS)
            parts[word] = (bare, stem[len(bare):]) if bare[-1:].isalnum() else (stem, b"")
            plain.update(p for p in parts[word] if p and p not in self.ids)
        plain = sorted(plain)
        for at in range(0, len(plain), WORDS_AT_ONCE):
            some = plain[at:at + WORDS_AT_ONCE]
            ids = self._encode(self.separator.join(w.decode() for w in some))
            ends = np.flatnonzero(ids == self.tokenizer.token_to_id(self.separator)).tolist() + [len(ids)]
            start = 0
            for word, end in zip(some, ends, strict=True):
                self.ids[word] = ids[start:end].tobytes()
                start = end + 1
        for word, (stem, marks) in parts.items():
            self.ids[word] = self.ids[stem] + (self.ids[marks] if marks else b"")

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit integers."""
        split = [text.split() for text in texts]  # bytes split at ASCII white space only
        distinct = set().union(*split)
        new = distinct.difference(self.ids)
        if new:
            if len(self.ids) + len(new) > CACHED_WORDS:
                self.older, self.ids, new = self.ids, {}, distinct
            self.ids.update((word, self.older[word]) for word in new if word in self.older)
            self.learn(new.difference(self.older))
        return [b"".join(map(self.ids.__getitem__, words)) for words in split]


@functools.lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that later tasks know the words of earlier ones."""
    return WordTokenizer(path)


def _pack(path: str, length: int, end_id: int, most_open: int):
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = OpenSequences(length, most_open, TaskContext.get().partitionId() << 40)
        for batch in batches:
            tokenize = _tokenizer(path)
            pieces = []
            for first, texts in slices(batch.column("text")):
                for at, ids in enumerate(tokenize([text or b"" for text in texts.cast(pa.binary()).to_pylist()]), first):
                    ids += end
                    for piece, start in enumerate(range(0, len(ids), 4 * length)):
                        part = ids[start:start + 4 * length]
                        pieces.append((at, piece, start // 4, len(part) // 4, zlib.crc32(part)))
            portions = (sorted(pieces[at:at + SORTED_PIECES], key=lambda p: -p[3]) for at in range(0, len(pieces), SORTED_PIECES))
            rows = np.array([(*p, *bins.place(p[3])) for some in portions for p in some], np.int64).reshape(-1, 7).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows[0])), pa.array(rows[1].astype(np.int32)), *(pa.array(r) for r in rows[2:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def packed_sequences(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0) -> DataFrame:
    """Where every document's tokens go among sequences of at most ``length`` tokens.

    Takes ``doc_id`` and ``text``.  A document is its text's token ids and then
    ``end_id``; only longer ones are cut, into pieces of ``length`` tokens and a
    rest.  Gives a row per piece: ``doc_id, piece`` (from 0), ``start`` (tokens
    of the document before it), ``length, ids_crc32`` (checksum of the ids as
    little-endian 32-bit integers), ``sequence_id`` and ``offset`` (its place in
    the sequence; places have no gaps).

    ``tokenizer_path`` names a tokenizer file that every executor can open and
    whose tokens do not reach over white space.  Null texts count as empty and
    give one piece that holds the end alone.  Repeated rows and null ids are
    packed like any others.  An empty table gives an empty result.  The rows are
    written to the shared folder once, so that reading them again packs nothing anew.
    """
    packed = docs.select("doc_id", "text").mapInArrow(
        _pack(tokenizer_path, length, end_id, OPEN_SEQUENCES),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long")
    conf, (setting, size) = docs.sparkSession.conf, BATCH_BYTES
    if conf.get(setting, None):
        return saved(packed, "packed")
    conf.set(setting, size)
    try:
        return saved(packed, "packed")
    finally:
        conf.unset(setting)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; the tokenizer lies in ``TOKENIZER_DIR``."""
    return packed_sequences(tables.documents(spark, folder, "doc_id", "text"),
                            os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
