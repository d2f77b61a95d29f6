"""Stages of the corpus pipeline on small texts that are made up for the test."""

from collections import Counter

import pytest

import corpus_pipeline
from corpus_pipeline import COLUMNS, drop_near_duplicates, drop_toxic, drop_unknown_languages, mix_to_weights, pack

LONG = " ".join(f"word{i}" for i in range(100))
ROWS = [(1, LONG, "en", "a", 1), (2, LONG + " end", "en", "a", 1), (2, LONG + " end", "en", "a", 1), (3, "quite another text of some words", None, None, 1),
        (4, None, None, "b", None), (None, "a text without an id stays here", "en", "b", 1), (None, "so does this second one without an id", "en", "b", 1)]


def documents(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")


def test_one_document_of_each_group_stays(spark):
    kept = drop_near_duplicates(spark, documents(spark, ROWS), "")
    assert kept.columns == list(COLUMNS)
    assert sorted((r.doc_id or 0, r.text or "")[0] for r in kept.collect()) == [0, 0, 1, 3, 4]


def test_near_duplicates_go_by_row_not_by_id(spark):
    other = " ".join(f"other{i}" for i in range(100))
    rows = [(1, LONG, "en", "a", 1), (2, LONG + " end", "en", "a", 1), (2, "a clean text that shares its id", "en", "a", 1),
            (None, LONG + " close", "en", "a", 1), (None, other, "en", "a", 1), (None, other + " end", "en", "a", 1)]
    kept = [(r.doc_id, r.text[:5]) for r in drop_near_duplicates(spark, documents(spark, rows), "").collect()]
    assert sorted(kept, key=str) == [(1, "word0"), (2, "a cle"), (None, "other")]


def test_mix_takes_documents_that_lack_or_share_an_id(spark):
    texts = [f"text {i} has six words here" for i in range(40)]
    rows = [(None if i % 2 else 7, text, "en", "a", i) for i, text in enumerate(texts)]
    got = mix_to_weights(spark, documents(spark, rows), "")
    assert got.columns == list(COLUMNS)
    taken = Counter(tuple(r) for r in got.collect())
    assert set(taken) == set(rows) and max(taken.values()) == 2 and abs(sum(taken.values()) - 60) <= 1


def test_stages_take_an_empty_table(spark):
    for stage in (drop_near_duplicates, mix_to_weights):
        assert stage(spark, documents(spark, []), "").count() == 0


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Documents in two languages, a tenth of them marked as toxic by a made-up word, and labels for most."""
    path, rows = tmp_path_factory.mktemp("corpus"), []
    words = {"en": "the river runs past old houses and a mill where children play with their dog".split(),
             "fr": "le vieux moulin est près de la rivière où les enfants jouent avec leur chien".split()}
    for i in range(400):
        lang = ("en", "fr")[i % 2]
        text = " ".join(words[lang][(i * 7 + k * k) % 15] for k in range(12 + i % 9)) + (" grumblebug you grumblebug" if i % 10 == 3 else f" n{i}")
        rows.append((i, text, lang if i % 5 else None, f"s{i % 3}", len(text)))
    rows += [(400, None, None, "s0", 0), (401, "123 456", "en", "s0", 7), (402, rows[0][1], "en", "s1", 1)]
    documents(spark, rows).write.parquet(str(path / "documents.parquet"))
    spark.createDataFrame([(i, int(i % 10 == 3)) for i in range(400) if i % 7], "doc_id long, toxic int").write.parquet(str(path / "labels.parquet"))
    return str(path)


def test_toxic_documents_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id for r in drop_toxic(spark, docs, folder).collect()}
    assert kept == {i for i in range(403) if i % 10 != 3 or i > 399}


def test_texts_without_letters_go(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = {r.doc_id: r.lang for r in drop_unknown_languages(spark, docs, folder).collect()}
    assert set(kept) == set(range(403)) - {400, 401}
    assert all(kept[i] == ("en", "fr")[i % 2] for i in range(400))


def test_whole_run(spark, folder):
    packed = corpus_pipeline.run(spark, folder).collect()
    taken = Counter(r.doc_id for r in packed)
    assert not any(i % 10 == 3 for i in taken if i < 400) and not {400, 401, 402} & set(taken) and max(taken.values()) <= 2
    assert sum(r.length for r in packed) <= 2048 * len({r.sequence_id for r in packed})
    assert pack(spark, documents(spark, []), folder).count() == 0
