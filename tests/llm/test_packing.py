"""Packed sequences read back against the tokenizer itself."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tidelog.llm import packing

SCHEMA = "text string, doc_id long, length int, piece string"


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check(rows, texts, path, length):
    """Every document's pieces are its ids in order, and sequences have no gaps; returns their number."""
    tokenizer, pieces, sequences = Tokenizer.from_file(path), defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert set(pieces) == set(texts)
    for i, text in texts.items():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected = [(n, s, len(p := ids[s:s + length]), zlib.crc32(p.tobytes())) for n, s in enumerate(range(0, len(ids), length))]
        assert sorted((r.piece, r.start, r.length, r.ids_crc32) for r in pieces[i]) == expected
    for parts in sequences.values():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length
    return len(sequences)


def test_pieces_hold_the_tokenizers_ids(spark, path, monkeypatch):
    monkeypatch.setattr(packing, "CACHED_WORDS", 300)
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["The", "it's", "ünï", "é", "42nd", "a<|endoftext|>b", "<|", "日本", "x y", "c\x1cd", "!!?", f"w{i}"], k=rng.randrange(1, 40))) for i in range(300)}
    texts |= {1000: None, 1001: "", 1002: "  \n", 1003: "word " * 5000, 1004: "z" * 20_000, 1005: "É\tÉ é 's ́a"}
    rows = packing.packed_sequences(spark.createDataFrame([(t, i, 1, "p") for i, t in texts.items()], SCHEMA).coalesce(1), path, 256).collect()
    count = check(rows, texts, path, 256)
    assert count <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_many_texts_nearly_fill_their_sequences(spark, path):
    rng = random.Random(4)
    texts = {i: "a " * int(rng.lognormvariate(4.5, 1)) for i in range(11_000)}
    rows = packing.packed_sequences(spark.createDataFrame([(t, i, 1, "p") for i, t in texts.items()], SCHEMA).coalesce(1), path).collect()
    assert len({r.sequence_id for r in rows}) <= 1.01 * sum(r.length for r in rows) / 2048 + 1


def test_best_fit_with_bounded_open_sequences():
    bins = packing.OpenSequences(10, 2, 0)
    assert [bins.place(n) for n in (6, 7, 3, 4, 10, 5, 9)] == [(0, 0), (1, 0), (1, 7), (0, 6), (2, 0), (3, 0), (4, 0)]
    assert bins.count == 2
    assert bins.place(6) == (5, 0)  # the fullest, with one free place, has closed
    assert bins.place(1) == (5, 6)


def test_repeated_rows_and_empty_table(spark, path):
    df = spark.createDataFrame([("a b", 1, 1, "p"), ("a b", 1, 1, "p"), ("c", None, 1, "p")], SCHEMA).coalesce(1)
    assert sorted((r.doc_id or -1, r.length, r.offset) for r in packing.packed_sequences(df, path).collect()) == [(-1, 2, 6), (1, 3, 0), (1, 3, 3)]
    assert packing.packed_sequences(df.limit(0), path).collect() == []


def test_latin_words_get_the_tokenizers_ids_without_it(path, monkeypatch):
    rng = random.Random(5)
    letters = [chr(c) for c in range(0x21, 0x180)] + list("'strevmdlaeiou")
    words = {"".join(rng.choices(letters, k=rng.randrange(1, 12))) for _ in range(5000)} | {"don't", "x1½", "İŸ", "a\u00a0b"}
    words = [w for w in sorted(words) if "<|" not in w]
    tokenizer = packing.WordTokenizer(path)
    expected = [tokenizer._encode(w).tobytes() for w in words]
    monkeypatch.setattr(tokenizer, "_encode", None)
    assert tokenizer([w.encode() for w in words]) == expected


def test_long_texts_reach_a_task_in_small_batches(spark, path, monkeypatch):
    def sizes(*_):
        def run(batches):
            for batch in batches:
                n = [batch.column("text").nbytes]
                yield pa.RecordBatch.from_arrays([pa.array(n), pa.array([0], pa.int32()), *[pa.array(n)] * 5],
                                                 names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
        return run

    monkeypatch.setattr(packing, "_pack", sizes)
    setting = packing.BATCH_BYTES[0]
    usual = spark.conf.get(setting)
    docs = spark.range(0, 4000, 1, 1).selectExpr("id doc_id", "repeat('word ', 1000) text")
    found = [r.length for r in packing.packed_sequences(docs, path).collect()]
    assert sum(found) >= 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get(setting) == usual


def test_latin_words_do_not_load_the_tokenizer(path):
    tokenizer = packing.WordTokenizer(path)
    tokenizer([b"plain words", "é".encode()])
    assert "tokenizer" not in vars(tokenizer)
    tokenizer(["日本".encode()])
    assert "tokenizer" in vars(tokenizer)
