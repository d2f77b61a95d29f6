"""Language identification on held-out documents and texts mixed for the test."""

import random

import pyarrow as pa
from pyspark.sql import functions as F

from tidelog.llm import languages, tables


def test_held_out_accuracy(spark, medium):
    got = languages.document_languages(spark, medium)
    truth = tables.documents(spark, medium, "doc_id", "lang")
    right = got.where("held_out").join(truth, "doc_id").where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_mixed_texts_name_both_languages(spark, medium):
    docs = tables.documents(spark, medium, "doc_id", "text", "lang").where("length(text) between 2000 and 6000")
    long = {r.lang: r.text for r in docs.where("lang is not null").orderBy(F.desc("doc_id")).collect()}
    a, b = sorted(long)[:2]
    mixed = long[a][:2000] + "\n" + long[b][:1000]
    df = spark.createDataFrame([(1, mixed, "x"), (2, long[a], "x")], "doc_id long, text string, score string")
    got = {r.doc_id: r for r in languages.identify_languages(df, docs).collect()}
    assert got[1].languages == [a, b] and got[1].lang_pred == a and 0.5 < got[1].score < 0.8
    assert got[2].languages == [a] and got[2].score > 0.9


def test_odd_rows(spark):
    learn = spark.createDataFrame([("the cat sat on the mat", "en"), ("le chat est sur la table", "fr"), (None, "de"), ("x", None)], "text string, lang string")
    texts = [None, "", " 12 !?\n", "the mat", "THE MAT", "le " * 60_000, "日本語"]
    df = spark.createDataFrame([(i, t, 0.0) for i, t in enumerate(texts)] + [(None, "the mat", 0.0)], "doc_id long, text string, score double")
    got = {r.doc_id: r for r in languages.identify_languages(df, learn).collect()}
    assert [got[i].lang_pred for i in range(6)] == ["und", "und", "und", "en", "en", "fr"]
    assert got[6].lang_pred in ("en", "fr") and got[None].lang_pred == "en"
    assert {r.lang_pred for r in languages.identify_languages(df, learn.limit(0)).collect()} == {"und"}
    assert languages.identify_languages(df.limit(0), learn).collect() == []


def test_copies_count_once_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(languages, "SAMPLE_TEXTS", 10)
    texts = spark.createDataFrame([(f"l{i}", f"some words of language {i} {'abcdefgh'[i] * 9}") for i in range(8)], "lang string, text string")
    once, often = languages.language_tables(texts), languages.language_tables(texts.crossJoin(spark.range(100)))
    assert sorted(often) == [f"l{i}" for i in range(8)]
    assert all((often[lang] == once[lang]).all() for lang in once)


def test_a_text_in_six_languages_names_them_all(spark):
    """Languages made up for the test: each writes words of four letters of its own."""
    rng = random.Random(6)
    write = lambda i, count: " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwx"[4 * i:4 * i + 4], k=5)) for _ in range(count))
    learn = spark.createDataFrame([(f"l{i}", write(i, 2000)) for i in range(6)], "lang string, text string")
    model = languages.language_tables(learn)
    shares, _ = languages.mixtures(pa.array(["\n".join(write(i, 200) for i in range(6)), write(2, 200)]), model)
    assert (shares > 0.1).sum(axis=1).tolist() == [6, 1]
