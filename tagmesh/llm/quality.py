"""Document quality from trusted examples and unlabelled text.

Only good documents are trusted as labelled; the rest of the web is unlabelled
and holds good and bad alike.  The classifier minimises the non-negative
unbiased risk (Kiryo et al., 2017): with class prior ``p``, the risk on bad
documents is estimated as the risk on unlabelled text less ``p`` times that on
good text, and where that estimate falls below zero, training steps back
instead of overfitting.  The prior is the share of good documents among those
that people judged.

A text is described by how it is written, whatever its language: shares of
letters, capitals, digits and symbols, repeated words, word and line lengths.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmesh.llm.texts import held_out, map_texts
from tagmesh.sources.tables import read_table

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#$%&*+/<=>@[\\]^_`{|}~")] = True
N_FEATURES = 14

#: Most rows of each kind, trusted and unlabelled, that the classifier is fitted on.
MAX_ROWS = 20_000


def features(text: bytes) -> list[float]:
    """How a text is written, from counts over the whole of it."""
    words = text.split()
    n = len(words)
    if not n:
        return [0.0] * N_FEATURES
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    size = len(text)
    upper, lower = counts[65:91].sum(), counts[97:123].sum()
    distinct = len(set(words))
    again = sum(map(bytes.__eq__, words, words[1:]))
    lines = int(counts[10]) + 1
    return [
        1.0, upper / (upper + lower + 1), (upper + lower + counts[128:].sum()) / size, counts[48:58].sum() / size,
        10 * counts[SYMBOLS].sum() / size, 10 * counts[33] / size, 10 * counts[124] / size,
        10 * (counts[44] + counts[46]) / size, again / n, distinct / n, np.log1p(distinct) / np.log1p(n),
        np.log1p(n) / 10, (size - n) / n / 10, np.log1p(n / lines) / 10,
    ]


def feature_table(texts: list[bytes]) -> np.ndarray:
    return np.array([features(t) for t in texts], np.float64).reshape(-1, N_FEATURES)


class QualityModel:
    """One hidden layer over standardised features."""

    def __init__(self, mean, scale, w1, b1, w2, b2):
        self.mean, self.scale, self.w1, self.b1, self.w2, self.b2 = mean, scale, w1, b1, w2, b2

    def probability(self, x: np.ndarray) -> np.ndarray:
        hidden = np.tanh((x - self.mean) / self.scale @ self.w1 + self.b1)
        return 1 / (1 + np.exp(-np.clip(hidden @ self.w2 + self.b2, -30, 30)))


def fit_risk(good: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 16, steps: int = 600,
             rate: float = 0.02, seed: int = 5) -> QualityModel:
    """Fit by the non-negative unbiased risk with the logistic loss."""
    x = np.vstack([good, unlabelled])
    mean, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - mean) / scale
    rng, g = np.random.default_rng(seed), len(good)
    p = [rng.normal(0, 0.3, (x.shape[1], hidden)), np.zeros(hidden), rng.normal(0, 0.3, hidden), np.zeros(1)]
    first, second = [np.zeros_like(v) for v in p], [np.zeros_like(v) for v in p]
    for step in range(1, steps + 1):
        h = np.tanh(x @ p[0] + p[1])
        z = h @ p[2] + p[3]
        s = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        bad_loss = np.logaddexp(0, z)
        bad_risk = bad_loss[g:].mean() - prior * bad_loss[:g].mean()
        # d/dz of the loss as bad is s, as good s - 1.
        as_bad = np.concatenate([-prior * s[:g] / g, s[g:] / len(unlabelled)])
        dz = -as_bad if bad_risk < 0 else as_bad
        if bad_risk >= 0:
            dz[:g] += prior * (s[:g] - 1) / g
        dh = np.outer(dz, p[2]) * (1 - h * h)
        grads = [x.T @ dh + 1e-4 * p[0], dh.sum(0), h.T @ dz + 1e-4 * p[2], dz.sum(keepdims=True)]
        for i, grad in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad * grad
            p[i] = p[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
    return QualityModel(mean, scale, *p)


def train_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = MAX_ROWS) -> QualityModel:
    """Fit on at most about ``max_rows`` trusted and as many unlabelled documents.

    The rows are drawn by a hash of their id and each whole text is used.  The
    unlabelled sample stands for all text, judged or not.  Several labels of a
    document count by their maximum; null labels are ignored.  Without a good
    document every text scores 0.5.
    """
    judged = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(label_col).alias("label"))
    n_good, n_judged = judged.agg(F.coalesce(F.sum((F.col("label") > 0).cast("int")), F.lit(0)), F.count("*")).first()
    n_docs = docs.count()

    def drawn(n: int, salt: int):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1 << 30)) < int(min(1.0, max_rows / max(n, 1)) * (1 << 30))

    def described(rows: DataFrame) -> np.ndarray:
        found = map_texts(rows, "text", lambda texts: [list(feature_table(texts))], "features array<double>", [])
        return np.array([r[0] for r in found.collect()], np.float64).reshape(-1, N_FEATURES)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    # At most about max_rows ids, so they can go to every executor.
    trusted = F.broadcast(judged.where(F.col("label") > 0).where(drawn(n_good, 1)).select("id"))
    good, unlabelled = described(rows.join(trusted, "id", "left_semi")), described(rows.where(drawn(n_docs, 2)))
    if not len(good) or not len(unlabelled):
        return QualityModel(0.0, 1.0, np.zeros((N_FEATURES, 1)), 0.0, np.zeros(1), 0.0)
    return fit_risk(good, unlabelled, float(np.clip(n_good / n_judged, 0.05, 0.98)))


def score_quality(docs: DataFrame, model: QualityModel, text_col: str = "text", carry=("doc_id",)) -> DataFrame:
    """``carry`` columns with ``score`` (0 to 1, higher: better) and ``predicted`` (1 from 0.5 up).

    Null, empty and blank texts are described by zeros and scored like any
    other.  Carried columns of those names are replaced.
    """
    def score(texts):
        p = model.probability(feature_table(texts))
        return [p, (p >= 0.5).astype(np.int32)]

    return map_texts(docs, text_col, score, "score double, predicted int", list(carry))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt from two thirds of the judged ones."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    kept_away = held_out("doc_id", 3, 1)
    model = train_quality(docs.where(~kept_away), labels.where(~kept_away))
    return score_quality(docs, model).select("doc_id", kept_away.alias("held_out"), "score", "predicted")
