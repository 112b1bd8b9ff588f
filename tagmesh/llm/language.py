"""Language of documents by a bidirectional gated recurrent network over bytes.

The network reads a text's bytes in both directions and gives every position a
probability for each language; a document's probabilities are their mean.
Texts are read whole, in windows of ``WINDOW`` bytes that are stacked and
stepped through together.  A unit has one gate: it moves its state towards a
candidate by the gate's share.  Gate and candidate are clipped lines, which cost
a fraction of the usual curves.  Training is by backpropagation through time on
a bounded sample of windows.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmesh.llm.texts import held_out, map_texts
from tagmesh.sources.tables import read_table

WINDOW = 64
#: Most documents of each language, and windows of each document, to learn from.
MAX_DOCS, MAX_WINDOWS = 1_500, 6
#: Windows stepped through at once; their states stay in the processor's cache.
STACK = 2_048
LETTER = re.compile(r"[^\W\d_]")


def windows_of(text: bytes) -> np.ndarray:
    """The whole text in rows of ``WINDOW`` bytes, A-Z lower-cased, the last filled up with zeros."""
    n = -(-len(text) // WINDOW)
    return np.frombuffer(text.lower().ljust(n * WINDOW, b"\0"), np.uint8).reshape(n, WINDOW)


class LanguageModel:
    """Weights of both directions and of the output; ``languages`` in order."""

    def __init__(self, languages: list[str], units: int = 8, seed: int = 3):
        rng = np.random.default_rng(seed)
        self.languages, self.units = languages, units
        # Per direction: what each byte adds to gates and candidates, and what the state adds.
        self.bytes = rng.normal(0, 0.3, (2, 2 * units, 256)).astype(np.float32)
        self.bytes[:, :units] += 0.4
        self.state = rng.normal(0, 0.2, (2, 2 * units, units)).astype(np.float32)
        self.out = rng.normal(0, 0.3, (2, len(languages), units)).astype(np.float32)
        self.bias = np.zeros((len(languages), 1), np.float32)

    def run(self, direction: int, x: np.ndarray, keep: list | None = None) -> np.ndarray:
        """States after each step (step, unit, window) over ``x`` (step, window)."""
        h_size, n = self.units, x.shape[1]
        states = np.empty((len(x), h_size, n), np.float32)
        h, a, s = np.zeros((h_size, n), np.float32), np.empty((2 * h_size, n), np.float32), np.empty((2 * h_size, n), np.float32)
        gate, candidate = a[:h_size], a[h_size:]
        for t in range(len(x)):
            self.bytes[direction].take(x[t], axis=1, out=a, mode="clip")
            a += np.matmul(self.state[direction], h, out=s)
            np.maximum(gate, 0, out=gate)
            np.minimum(a, 1, out=a)
            np.maximum(candidate, -1, out=candidate)
            if keep is not None:
                keep.append((a.copy(), h))
            step = np.subtract(candidate, h, out=states[t])
            step *= gate
            h = np.add(step, h, out=states[t])
        return states

    def positions(self, ahead: np.ndarray, back: np.ndarray) -> np.ndarray:
        """Probabilities (step, language, window); ``back`` holds the states of the reversed run."""
        z = np.matmul(self.out[0], ahead)
        z += np.matmul(self.out[1], back)[::-1]
        z += self.bias
        z -= z.max(axis=1, keepdims=True)
        np.exp(z, out=z)
        z /= z.sum(axis=1, keepdims=True)
        return z

    def probabilities(self, texts: list[bytes]) -> np.ndarray:
        """Mean over all positions of each text; zeros for an empty one."""
        parts = [windows_of(t) for t in texts]
        x = np.ascontiguousarray(np.concatenate([np.zeros((0, WINDOW), np.uint8), *parts]).T)
        sums = np.zeros((x.shape[1], len(self.languages)))
        for start in range(0, x.shape[1], STACK):
            part = x[:, start : start + STACK]
            p = self.positions(self.run(0, part), self.run(1, part[::-1]))
            p *= (part > 0)[:, None]
            sums[start : start + STACK] = p.sum(axis=0).T
        ends = np.cumsum([0, *map(len, parts)])
        total = np.concatenate([np.zeros((1, sums.shape[1])), np.cumsum(sums, axis=0)])
        found = total[ends[1:]] - total[ends[:-1]]
        return found / np.maximum(found.sum(axis=1, keepdims=True), 1e-9)

    def gradients(self, x: np.ndarray, wanted: np.ndarray) -> list[np.ndarray]:
        """Backpropagation through time of the mean log loss over all positions."""
        kept = [[], []]
        states = [self.run(0, x, kept[0]), self.run(1, x[::-1], kept[1])]
        error = self.positions(*states)
        error[:, wanted, np.arange(x.shape[1])] -= 1
        error *= (x > 0)[:, None]
        error /= max(1, np.count_nonzero(x))
        h = self.units
        d_bytes, d_state, d_out = np.zeros_like(self.bytes), np.zeros_like(self.state), np.zeros_like(self.out)
        for k, (seen, miss) in enumerate(((x, error), (x[::-1], error[::-1]))):
            d_out[k] = np.einsum("tlb,thb->lh", miss, states[k], optimize=True)
            into = np.matmul(self.out[k].T, miss)
            d_h, all_d = np.zeros_like(into[0]), np.empty((len(x), 2 * h, x.shape[1]), np.float32)
            for t in range(len(x) - 1, -1, -1):
                a, before = kept[k][t]
                gate, candidate = a[:h], a[h:]
                d_h += into[t]
                d = all_d[t]
                d[:h] = d_h * (candidate - before) * ((gate > 0) & (gate < 1))
                d[h:] = d_h * gate * (np.abs(candidate) < 1)
                d_state[k] += d @ before.T
                d_h = d_h * (1 - gate) + self.state[k].T @ d
            flat = seen.ravel()
            for unit in range(2 * h):
                d_bytes[k, unit] = np.bincount(flat, all_d[:, unit].ravel(), 256)
        return [d_bytes, d_state, d_out, error.sum(axis=(0, 2))[:, None]]

    def fit(self, x: np.ndarray, wanted: np.ndarray, steps: int = 700, batch: int = 256, rate: float = 0.01, seed: int = 1):
        """Adam over random batches of windows, languages drawn alike."""
        rng = np.random.default_rng(seed)
        of = [np.flatnonzero(wanted == k) for k in range(len(self.languages))]
        weights = [self.bytes, self.state, self.out, self.bias]
        first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            rows = np.concatenate([rng.choice(rows, -(-batch // len(of))) for rows in of])
            now = rate * min(1.0, 2 * (1 - step / (steps + 1)))
            for w, m, v, g in zip(weights, first, second, self.gradients(np.ascontiguousarray(x[rows].T), wanted[rows])):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


def _spread(text: bytes) -> bytes:
    """Up to ``MAX_WINDOWS`` windows from all over a text, as one string of bytes."""
    rows = windows_of(text)
    return rows[np.unique(np.linspace(0, len(rows) - 1, MAX_WINDOWS).astype(int))].tobytes() if len(rows) else b""


def train_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    max_docs: int = MAX_DOCS) -> LanguageModel:
    """Learn from about ``max_docs`` documents of each language, drawn by a hash of their id.

    Rows without a language are left out.  Without any, no language is learnt
    and every text is ``und``.
    """
    known = docs.where(F.col(lang_col).isNotNull()).select(
        F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    counts = {r[0]: r[1] for r in known.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel([])
    share = F.create_map(*[F.lit(v) for lang, n in counts.items() for v in (lang, min(1.0, max_docs / n))])
    drawn = F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)
    rows = map_texts(known.where(drawn), "text", lambda texts: [[_spread(t) for t in texts]], "bytes binary", ["lang"]).collect()
    languages = sorted({r["lang"] for r in rows if r["bytes"]})
    x = [np.frombuffer(r["bytes"], np.uint8).reshape(-1, WINDOW) for r in rows if r["bytes"]]
    wanted = np.repeat([languages.index(r["lang"]) for r in rows if r["bytes"]], [len(v) for v in x])
    model = LanguageModel(languages)
    return model.fit(np.concatenate(x), wanted) if languages else model


def add_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", carry=("doc_id",)) -> DataFrame:
    """``carry`` columns with ``lang_pred`` and ``score``, the probability of that language.

    A text that is null or holds no letter is ``und`` with score 0.  Carried
    columns of those names are replaced.
    """
    def label(texts):
        if not model.languages:
            return [["und"] * len(texts), np.zeros(len(texts))]
        p = model.probabilities(texts)
        # The pattern also finds numbers such as one half, which are no letters.
        lettered = np.array([any(m[0].isalpha() for m in LETTER.finditer(t.decode("utf-8", "replace"))) for t in texts], bool)
        names = [model.languages[k] if known else "und" for k, known in zip(p.argmax(axis=1), lettered)]
        return [names, np.where(lettered, np.clip(p.max(axis=1), 0, 1), 0.0)]

    return map_texts(docs, text_col, label, "lang_pred string, score double", list(carry))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learnt from two thirds of those that name theirs."""
    docs = read_table(spark, data_dir, "documents")
    kept_away = held_out("doc_id", 3, 1)
    model = train_languages(docs.where(~kept_away))
    return add_languages(docs, model).select("doc_id", kept_away.alias("held_out"), "lang_pred", "score")
