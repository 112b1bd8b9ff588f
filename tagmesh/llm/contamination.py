"""Find documents that hold benchmark items.

The items are the indexed side: an inverted index with BM25 weights, which is
small enough to go to every task.  Every passage of every document is a query.
Weights are divided by the item's own best score, so one threshold suits items
of any length.  Retrieval is by block-max WAND: each term keeps its best weight
for every block of items, and blocks whose bounds cannot reach the threshold
are passed over; all items above it are returned.  An item counts as found only if both its question
and its answer appear in the passage, by word shingles.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import accumulate

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmesh.llm.texts import map_texts
from tagmesh.sources.tables import read_table

#: ASCII control characters and punctuation separate words.
SEPARATORS = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
LEAKS = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


def plain_words(text: bytes) -> list[bytes]:
    """Lower-cased words without punctuation."""
    return text.decode("utf-8", "replace").lower().encode().translate(SEPARATORS).split()


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item behind its last question mark.

    Without one, or with no words on one side, the whole text is both question
    and answer: a short last sentence alone would hide an item by one changed word.
    """
    text = text.strip()
    cut = text.rfind("?", 0, len(text) - 1) + 1
    question, answer = text[:cut], text[cut:]
    return (question, answer) if plain_words(question.encode()) and plain_words(answer.encode()) else (text, text)


def shingles(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    """Runs of ``size`` words; a shorter text is one run."""
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


class ItemIndex:
    """BM25 inverted index over benchmark items with block maxima."""

    def __init__(self, items: list[tuple[int, str]], threshold: float = 0.6, shingle: int = 5, overlap: float = 0.8,
                 block: int = 4, k1: float = 1.2, b: float = 0.75):
        self.threshold, self.shingle, self.overlap, self.block = threshold, shingle, overlap, block
        known = [(i, t, w) for i, t in sorted(items) if (w := plain_words(t.encode()))]
        self.ids = [i for i, _, _ in known]
        self.parts = [[shingles(plain_words(p.encode()), shingle) for p in question_and_answer(t)] for _, t, _ in known]
        self.longest = max((len(w) for *_, w in known), default=0)
        found_in = Counter(t for *_, w in known for t in set(w))
        mean = sum(len(w) for *_, w in known) / max(len(known), 1)
        lists: dict[bytes, list[tuple[int, float]]] = {}
        for n, (_, _, w) in enumerate(known):
            weights = {
                t: math.log(1 + (len(known) - found_in[t] + 0.5) / (found_in[t] + 0.5))
                * f * (k1 + 1) / (f + k1 * (1 - b + b * len(w) / mean))
                for t, f in Counter(w).items()
            }
            best = sum(weights.values())
            for t, weight in weights.items():
                lists.setdefault(t, []).append((n, weight / best))
        self.terms = {t: k for k, t in enumerate(lists, 1)}
        self.lists = [[]] + list(lists.values())
        self.best = np.array([max((w for _, w in found), default=0.0) for found in self.lists])
        self.block_best = np.zeros((len(self.lists), max(1, -(-len(known) // block))), np.float32)
        for t, found in enumerate(self.lists):
            for n, weight in found:
                self.block_best[t, n // block] = max(self.block_best[t, n // block], weight)

    def above(self, terms: list[int]) -> list[tuple[int, float]]:
        """Items whose score for the given distinct terms reaches the threshold, by block-max WAND."""
        found, least = [], self.threshold - 1e-6
        # One cursor per list: [item at the cursor, position, term].
        cursors = [[self.lists[t][0][0], 0, t] for t in terms]
        while cursors:
            cursors.sort()
            pivot = next((k for k, bound in enumerate(accumulate(self.best[c[2]] for c in cursors)) if bound >= least), None)
            if pivot is None:
                break
            item = cursors[pivot][0]
            while pivot + 1 < len(cursors) and cursors[pivot + 1][0] == item:
                pivot += 1
            block = item // self.block
            if sum(self.block_best[t, block] for *_, t in cursors[: pivot + 1]) < least:
                # Nothing in this block reaches the threshold, unless a list
                # behind the pivot joins in.
                ahead = cursors[pivot + 1][0] if pivot + 1 < len(cursors) else math.inf
                item = min((block + 1) * self.block, ahead)
            elif cursors[0][0] == item:
                score = sum(self.lists[t][position][1] for _, position, t in cursors[: pivot + 1])
                if score >= least:
                    found.append((item, score))
                item += 1
            for c in cursors[: pivot + 1]:
                postings, position = self.lists[c[2]], c[1]
                while position < len(postings) and postings[position][0] < item:
                    position += 1
                c[0], c[1] = (postings[position][0], position) if position < len(postings) else (math.inf, position)
            cursors = [c for c in cursors if c[0] < math.inf]
        return found

    def leaks(self, text: bytes) -> list[tuple[int, float, float, float]]:
        """(item id, score, share of its question, share of its answer) for each item found."""
        if not self.ids:
            return []
        words = plain_words(text)
        term = self.terms.get
        terms = np.array([term(w, 0) for w in words], np.int64)
        # Passages are twice as long as the longest item and start half a
        # passage apart, so every item lies whole in one of them.
        step = self.longest
        best: dict[int, tuple[float, float, float]] = {}
        for start in range(0, max(1, len(words) - step), step):
            asked = np.unique(terms[start : start + 2 * step])
            if self.block_best[asked].sum(axis=0).max() < self.threshold - 1e-6:
                continue
            passage = words[start : start + 2 * step]
            for item, score in self.above(asked[asked > 0].tolist()):
                shares = [len(part & shingles(passage, len(next(iter(part))))) / len(part) for part in self.parts[item]]
                if min(shares) >= self.overlap:
                    best[item] = max(best.get(item, (0.0, 0.0, 0.0)), (score, *shares))
        return [(self.ids[item], *values) for item, values in sorted(best.items())]


def add_leaks(docs: DataFrame, items: DataFrame, text_col: str = "text", carry=("doc_id",), item_col: str = "item_id",
              item_text_col: str = "text", items_at_once: int = 2_000) -> DataFrame:
    """``carry`` columns with ``leaks``, the benchmark items found in each whole text.

    Items are indexed in blocks of about ``items_at_once``, so the index that
    tasks load is bounded however many items there are; texts of over 100,000
    characters are indexed like others.  Items that are null, have no id or no
    words match nothing.  Null and blank documents hold no items.
    """
    known = items.select(F.col(item_col).alias("id"), F.col(item_text_col).alias("text")).where(
        "id is not null and text is not null").distinct()
    blocks = max(1, -(-known.count() // items_at_once))
    found = []
    for k in range(blocks):
        index = ItemIndex([tuple(r) for r in known.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == k).collect()])

        def leaks(texts, index=index):
            fields = ("item_id", "score", "question_overlap", "answer_overlap")
            return [[[dict(zip(fields, leak)) for leak in index.leaks(t)] for t in texts]]

        name = f"_leaks{k}"
        docs = map_texts(docs, text_col, leaks, f"{name} {LEAKS}", docs.columns if found else list({*carry, text_col}))
        found.append(name)
    return docs.select(*carry, F.concat(*found).alias("leaks"))


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item found in it."""
    found = add_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")
