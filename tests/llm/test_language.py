"""The language network on made-up languages."""

import random

import numpy as np

from tagmesh.llm.language import WINDOW, LanguageModel, add_languages, train_languages

SYLLABLES = {"aa": ["the", "ing", "wh", "er", "and"], "bb": ["sch", "ung", "ei", "der", "ü"], "cc": ["ção", "que", "os", "nh", "ei"]}
DOCS = "doc_id bigint, text string, lang string"


def text(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_documents_get_their_language(spark):
    rng = random.Random(1)
    rows = [(i, text(rng, lang, rng.randint(5, 80)), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    docs = spark.createDataFrame(rows, DOCS)
    found = add_languages(docs.where("doc_id >= 150"), train_languages(docs.where("doc_id < 150")), carry=["doc_id", "lang"]).collect()
    assert sum(r.lang == r.lang_pred for r in found) / len(found) > 0.95
    assert all(0 <= r.score <= 1 for r in found)


def test_gradients_match_small_changes():
    rng = np.random.default_rng(0)
    model = LanguageModel(["x", "y", "z"], units=3)
    for name in ("bytes", "state", "out", "bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    x, wanted = rng.integers(97, 104, (12, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])

    def loss():
        p = model.positions(model.run(0, x), model.run(1, x[::-1]))
        return -np.log(p[:, wanted, np.arange(5)]).mean()

    for weights, slopes in zip((model.state, model.out, model.bias), model.gradients(x, wanted)[1:]):
        at = np.unravel_index(np.abs(slopes).argmax(), slopes.shape)
        old, step = weights[at], 1e-2
        weights[at] = old + step
        up = loss()
        weights[at] = old - step
        down = loss()
        weights[at] = old
        assert abs((up - down) / (2 * step) - slopes[at]) < 0.05 * abs(slopes[at]) + 1e-3


def test_every_position_counts_and_texts_do_not_mix():
    model = LanguageModel(["x", "y"])
    texts = [b"", b"a", b"abc " * WINDOW, "déf ".encode() * 3]
    alone = np.concatenate([model.probabilities([t]) for t in texts])
    assert np.allclose(model.probabilities(texts), alone, atol=1e-6)
    assert np.allclose(alone.sum(axis=1), [0, 1, 1, 1])


def test_odd_rows(spark):
    rng = random.Random(2)
    rows = [(None, "the and", None), (1, None, "aa"), (2, "", "bb"), (3, "12 ½² !?", "aa"), (4, text(rng, "aa", 200_000), "aa"),
            (5, text(rng, "bb", 50), "bb"), (5, text(rng, "bb", 50), "bb")]
    docs = spark.createDataFrame(rows, DOCS)
    found = sorted(((r.doc_id or 0), r.lang_pred) for r in add_languages(docs, train_languages(docs)).collect())
    assert [lang for i, lang in found if i in (1, 2, 3)] == ["und"] * 3
    assert [lang for i, lang in found if i in (4, 5)] == ["aa", "bb", "bb"]
    nothing = train_languages(docs.limit(0))
    assert {r.lang_pred for r in add_languages(docs, nothing).collect()} == {"und"}
    assert add_languages(docs.limit(0), nothing).count() == 0
