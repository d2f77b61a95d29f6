"""Toxicity scores on held-out labels, and the label model on made-up votes."""

import numpy as np

from tidelog.llm import tables, toxicity


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    got = toxicity.document_toxicity(spark, folder).where("held_out")
    rows = got.join(tables.labels(spark, folder), "doc_id").where("toxic is not null").collect()
    toxic, clean = ([r for r in rows if r.toxic == t] for t in (1, 0))
    assert sum(r.predicted for r in toxic) > 0.75 * len(toxic)
    assert sum(r.predicted for r in clean) < 0.01 * len(clean)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)


def test_correlated_voters_do_not_count_twice():
    """Votes made up for the test: one good voter, and one poor voter copied five times."""
    rng = np.random.default_rng(1)
    truth = rng.random(4000) < 0.3
    good = np.where(rng.random(4000) < 0.9, truth, ~truth)
    other = np.where(rng.random(4000) < 0.88, truth, ~truth)
    poor = np.where(rng.random(4000) < 0.65, truth, ~truth)
    votes = np.stack([good, other, *[poor] * 5], axis=1)
    chance = toxicity.label_posteriors(votes, votes[:, :2].mean(axis=1))
    assert ((chance > 0.5) == truth).mean() > 0.85 > (votes.mean(axis=1) > 0.5).__eq__(truth).mean()


def test_odd_rows(spark):
    df = spark.createDataFrame([(1, None, 0.0), (2, "", 0.0), (3, "you stupid idiot", 0.0), (None, "calm words", 0.0), (5, "calm " * 60_000, 0.0)],
                               "doc_id long, text string, score double")
    learn = spark.createDataFrame([*[("stupid idiot", 1), ("idiot moron", 1)] * 3, *[("calm words", 0)] * 9, ("more words", 0), (None, 1), ("x", None), ("y", 7)], "text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(df, learn).collect()}
    assert got[1] == got[2] <= got[5] < 0.5 < got[3] and got[None] < 0.5
    assert toxicity.toxicity_scores(df.limit(0), learn).collect() == []
    assert len({r.score for r in toxicity.toxicity_scores(df, learn.limit(0)).collect()}) == 1
