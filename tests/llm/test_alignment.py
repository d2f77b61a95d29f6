"""Aligned tokens against plain counting; the texts are made up for the test."""

import os
from collections import Counter

import pyarrow as pa
import pytest

from tidelog.llm.alignment import Tokenizers, Windows, aligned_tokens

TEXTS = ["Whitespace-token anchors split documents.", "Whitespace-token anchors split documents.", "", None, " ", "  two blanks, début\n\tetc. ",
         "▁marked", "漢字 und Straßenbahn \U0001F600!", "<|endoftext|> <s> </s>", "ab" * 3000, "a\x00b", "don't STOP at 12345.678 tokens", "x"]


@pytest.fixture(scope="module")
def paths():
    where = os.environ["TOKENIZER_DIR"]
    return os.path.join(where, "byte_bpe_50k.json"), os.path.join(where, "piece_bpe_32k.model")


def expected(texts, paths):
    import sentencepiece
    from tokenizers import Tokenizer

    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True

    def ends(sizes):
        return [sum(sizes[:i + 1]) for i in range(len(sizes))]

    aligned = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        size_a = [len(first.id_to_token(i)) for i in a]  # a letter stands for a byte
        pieces = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        groups = []
        if text and b"".join(pieces) == (" " + text).encode():
            ends_a, ends_b = ends(size_a), ends([len(p) for p in pieces])
            start = 0
            for end in sorted(set(ends_a) & set(ends_b)):
                groups.append(([i for i, e in zip(a, ends_a) if start < e <= end], [i for i, e in zip(b, ends_b) if start < e <= end]))
                start = end
        aligned.append(groups)
    links = [[(x, y) for a, b in groups for x in a for y in b] for groups in aligned]
    count = Counter(pair for pairs in links for pair in set(pairs))
    highest = Counter()
    for (x, _), n in count.items():
        highest[x] = max(highest[x], n)
    return [(i, sum(len(a) for a, _ in g), sum(len(b) for _, b in g), len(g), len(pairs), sum(count[p] == highest[p[0]] for p in pairs),
             sum(count[p] for p in pairs), ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in g))
            for i, (g, pairs) in enumerate(zip(aligned, links))]


@pytest.mark.parametrize("common_pairs", [1_000_000, 12, 0])
def test_equal_to_plain_counting(spark, paths, common_pairs):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    rows = sorted(tuple(r) for r in aligned_tokens(docs, *paths, common_pairs=common_pairs).collect())
    assert rows == expected(TEXTS, paths)
    assert [r[1] > 0 for r in rows[:9]] == [True, True, False, False, True, True, False, True, True]


def test_odd_tables(spark, paths):
    empty = spark.createDataFrame([], "doc_id long, text string, row int")
    assert aligned_tokens(empty, *paths).collect() == []
    rows = spark.createDataFrame([(None, "same words", 1), (None, "same words", 1)], "doc_id long, text string, row int")
    first, second = aligned_tokens(rows, *paths).collect()
    assert first == second and first.count_sum == 2 * first.n_links


def test_equal_windows_are_worked_out_once(paths):
    tokenizers = Tokenizers(*paths)
    a, b = (pa.array(ids, pa.binary()) for ids in zip(*tokenizers.encode(["one two", "", "two one one"])))
    windows = Windows(tokenizers.a, tokenizers.b, a, b)
    one, two = windows.order[:2].tolist()
    assert (len(windows.groups), windows.counts.tolist(), windows.order.tolist()) == (2, [2, 0, 3], [one, two, two, one, one])
