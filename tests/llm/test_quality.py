"""The quality classifier on made-up prose and symbol soup."""

import random

import numpy as np

from tagmesh.llm.quality import N_FEATURES, features, fit_risk, score_quality, train_quality

DOCS, LABELS = "doc_id bigint, text string", "doc_id bigint, quality int"


def text(rng, good):
    made = ["".join(rng.choice("abcdefghilmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(rng.randint(20, 120))]
    return " ".join(made) + "." if good else " ".join(w.upper() + rng.choice(["$$$", "!!!", "###"]) for w in made)


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(1)
    kinds = [i % 4 != 0 for i in range(600)]
    docs = spark.createDataFrame([(i, text(rng, good)) for i, good in enumerate(kinds)], DOCS)
    labels = spark.createDataFrame([(i, int(good)) for i, good in enumerate(kinds) if i < 300], LABELS)
    model = train_quality(docs.where("doc_id < 300"), labels)
    found = score_quality(docs.where("doc_id >= 300"), model).collect()
    assert sum(r.predicted == kinds[r.doc_id] for r in found) / len(found) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)


def test_unlabelled_good_text_does_not_count_as_bad():
    rng = np.random.default_rng(0)
    good, bad = rng.normal(2, 1, (400, N_FEATURES)), rng.normal(-2, 1, (100, N_FEATURES))
    model = fit_risk(good[:200], np.vstack([good[200:], bad]), prior=2 / 3)
    assert (model.probability(good) > 0.5).mean() > 0.95 and (model.probability(bad) < 0.5).mean() > 0.95


def test_odd_rows(spark):
    rows = [(None, "a b"), (1, None), (2, ""), (3, " \n"), (4, "word " * 300_000), (4, "x"), (4, "x")]
    docs = spark.createDataFrame([(*r, "old", 1) for r in rows], DOCS + ", score string, predicted int")
    labels = spark.createDataFrame([(4, 1), (4, 0), (4, None), (1, None), (None, 1), (99, 0)], LABELS)
    found = score_quality(docs, train_quality(docs, labels), carry=docs.columns)
    assert found.columns == ["doc_id", "text", "score", "predicted"] and found.count() == len(rows)
    assert all(0 <= r.score <= 1 for r in found.collect())
    unlearnt = train_quality(docs, labels.limit(0))
    assert {r.score for r in score_quality(docs, unlearnt).collect()} == {0.5}
    assert score_quality(docs.limit(0), unlearnt).count() == 0
    assert len(features(b"")) == len(features(b"a b")) == N_FEATURES
