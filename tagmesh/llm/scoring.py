"""Probability of texts under a hashed maximum-entropy language model.

A word's probability is that of its class, given the words before it, times its
share of the class.  The class softmax adds hashed weights of n-gram and skip
features: the last word, the one before it, and pairs of earlier classes.
Classes come in groups: one softmax chooses the group, a second one the class
within it, so a position handles two short rows of weights, not one for every class.
Frequent words have classes of their own, the others share one by their ending.
Shares within a class come from the counts of all training words.

The softmax learns from all training texts by distributed gradient steps:
tasks start from the same weights, step through their part, and the means of
their weights start the next round.  Texts are stored once as hashed words and
classes, dealt to more parts the more words there are.

Counts of words grow with the corpus, so they are never gathered.  The most
frequent ones go to every task; for the others, documents send the hashes of
their words to the stored counts.  No rest word is frequent, so no key is hot.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tagmesh.llm.texts import held_out, map_texts, text_groups, words
from tagmesh.sources.tables import materialize, read_table

#: Classes: word endings, then frequent words, then the end of a text.
ENDINGS, FREQUENT = 40, 23
CLASSES = ENDINGS + FREQUENT + 1
END = CLASSES - 1
#: Classes of a group, which is also the number of groups.
GROUP = 8
#: Rows of each feature's weight table.
ROWS = 4_096
#: Most frequent words whose counts go to every task.
SHARED = 100_000
#: Fewest parts that the softmax learns from, words of a part once there are more, and rounds over all parts.
PARTS, PART_WORDS, ROUNDS = 8, 4_000_000, 4
#: Pieces in which the weights of all parts are averaged; a task holds one piece of each part.
PIECES = 256
#: Distinct words that a task remembers before it starts anew.
REMEMBERED = 1_000_000


class Vocabulary(dict):
    """Numbers words as they come and keeps their hash, ending, class and shared count; 0 is the end of a text."""

    def __init__(self, shared: "SharedCounts"):
        super().__init__()
        self.shared, self.new = shared, []
        self[None] = 0
        self.columns = [np.array([v], t) for v, t in ((0, np.int64), (0, np.int64), (END, np.int64), (shared.texts, np.int64))]

    def __missing__(self, word: bytes) -> int:
        self[word] = n = len(self)
        self.new.append(word)
        return n

    def numbers(self, text_words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, text_words), np.int64, len(text_words))

    def known(self) -> list[np.ndarray]:
        """Hashes, endings, classes and counts (-1: not shared) by number."""
        if self.new:
            hashes = np.array([xxh64_intdigest(w) for w in self.new], np.uint64).view(np.int64)
            endings = np.array([int.from_bytes(w[-2:], "big") for w in self.new], np.int64) * 40503 % 65521 % ENDINGS
            added = hashes, endings, *self.shared.look_up(hashes, endings)
            self.columns = [np.concatenate(pair) for pair in zip(self.columns, added)]
            self.new = []
        return self.columns


class SharedCounts:
    """Counts of the most frequent words, the first of which have their own class."""

    def __init__(self, hashes=(), counts=(), texts: int = 0):
        hashes, counts, rank = np.array(hashes, np.int64), np.array(counts, np.int64), np.arange(len(hashes))
        order = np.argsort(hashes)
        self.hashes, self.counts, self.rank, self.texts = hashes[order], counts[order], rank[order], texts

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.hashes):
            return endings, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        found = self.hashes[at] == hashes
        return (np.where(found & (self.rank[at] < FREQUENT), ENDINGS + self.rank[at], endings),
                np.where(found, self.counts[at], -1))


def count_words(docs: DataFrame, text_col: str) -> DataFrame:
    """``(word, ending, n)``: how often each word, by its hash, comes in all texts."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary, totals = Vocabulary(SharedCounts()), np.zeros(1, np.int64)

        def packed():
            hashes, endings, *_ = vocabulary.known()
            return pa.RecordBatch.from_arrays([pa.array(a[1:]) for a in (hashes, endings, totals)], ["word", "ending", "n"])

        for batch in batches:
            for text in batch.column(0):
                found = vocabulary.numbers(words(text.as_py() or b""))
                if len(vocabulary) > len(totals):
                    totals = np.concatenate([totals, np.zeros(2 * len(vocabulary) - len(totals), np.int64)])
                np.add.at(totals, found, 1)
                if len(vocabulary) > REMEMBERED:
                    totals = totals[: len(vocabulary)]
                    yield packed()
                    vocabulary, totals = Vocabulary(SharedCounts()), np.zeros(1, np.int64)
        totals = np.concatenate([totals, np.zeros(len(vocabulary), np.int64)])[: len(vocabulary)]
        yield packed()

    counted = docs.select(F.col(text_col).cast("binary")).mapInArrow(count, "word bigint, ending bigint, n bigint")
    return counted.groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n"))


class ClassModel:
    """Log-linear weights of class groups, and of classes within a group, for hashed features of the words before.

    Each feature's table has ``GROUP + 1`` rows for every hashed value: one for
    the classes of each group, then one for the groups.
    """

    def __init__(self, weights: np.ndarray | None = None):
        self.weights = np.zeros((4, ROWS * (GROUP + 1), GROUP), np.float32) if weights is None else weights

    @staticmethod
    def features(hashed: np.ndarray, classes: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Hashed features (feature, position) from each position's word, hashed to a row, and class.

        ``place`` counts from each text's start; before it stands its end.
        """
        def before(values: np.ndarray, k: int, end: int) -> np.ndarray:
            return np.where(place >= k, np.concatenate([np.zeros(k, values.dtype), values])[: len(values)], end).astype(np.uint16)

        one, two, three = (before(classes, k, END) for k in (1, 2, 3))
        return np.stack([before(hashed, 1, 0), before(hashed, 2, 0), one * 64 + two, two * 64 + three])

    @staticmethod
    def choices(features: np.ndarray, classes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight rows (feature, choice) and what was chosen: first every position's group, then its class in there."""
        group, member = np.divmod(classes.astype(np.uint16), np.uint16(GROUP))
        rows = features * np.uint16(GROUP + 1)
        return np.concatenate([rows + np.uint16(GROUP), rows + group], axis=1), np.concatenate([group, member])

    def _sums(self, rows: np.ndarray) -> np.ndarray:
        z = self.weights[0].take(rows[0], axis=0)
        for table, row in zip(self.weights[1:], rows[1:]):
            z += table.take(row, axis=0)
        return z

    def of_classes(self, features: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Log probability of each position's own class."""
        found = np.empty(len(classes))
        for start in range(0, len(classes), 8192):
            part = slice(start, start + 8192)
            rows, chosen = self.choices(features[:, part], classes[part])
            z = self._sums(rows)
            own = z[np.arange(len(z)), chosen]
            found[part] = (own - np.log(np.exp(z, out=z) @ np.ones(GROUP, z.dtype))).reshape(2, -1).sum(axis=0)
        return found

    def step_through(self, features: np.ndarray, classes: np.ndarray, rate: float, seen: np.ndarray, order: np.ndarray,
                     batch: int = 32_768) -> None:
        """Gradient steps over all positions in ``order``, each weight with its own pace (AdaGrad), kept in ``seen``."""
        for start in range(0, len(order), batch):
            part = order[start : start + batch]
            rows, chosen = self.choices(features.take(part, axis=1), classes[part])
            # Weights are clipped between rounds and steps are short, so this does not overflow.
            slope = np.exp(self._sums(rows))
            slope /= (slope @ np.ones(GROUP, slope.dtype))[:, None]
            slope[np.arange(len(slope)), chosen] -= 1
            # A complex number holds two neighbouring weights, which halves the additions.
            slope = slope.view(np.complex64).ravel()
            for table, memory, row in zip(self.weights, seen, rows):
                pairs = np.zeros(table.size // 2, np.complex64)
                np.add.at(pairs, (row.astype(np.int64)[:, None] * (GROUP // 2) + np.arange(GROUP // 2)).ravel(), slope)
                g = pairs.view(np.float32).reshape(table.shape)
                g /= np.sqrt(np.float32(batch))
                memory += g * g
                g *= rate
                g /= np.sqrt(memory)
                table -= g


def _places(sizes: np.ndarray) -> np.ndarray:
    """Each position's place in its text."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def _numbered(texts: list[bytes], remembered: dict[int, Vocabulary], shared: SharedCounts) -> tuple[Vocabulary, np.ndarray, np.ndarray]:
    """The task's vocabulary, new if the last one was full, word numbers of all texts with their ends, and the texts' sizes."""
    vocabulary = remembered.get(0)
    if vocabulary is None or len(vocabulary) > REMEMBERED:
        vocabulary = remembered[0] = Vocabulary(shared)
    parts = [np.append(vocabulary.numbers(words(t)), 0) for t in texts]
    return vocabulary, np.concatenate(parts), np.array([len(p) for p in parts])


def train_classes(docs: DataFrame, shared: SharedCounts, n_words: int, text_col: str) -> ClassModel:
    """Fit the class softmax on all texts, which hold ``n_words`` with their ends."""
    remembered: dict[int, Vocabulary] = {}

    def encode(texts: list[bytes]):
        vocabulary, numbers, sizes = _numbered(texts, remembered, shared)
        hashes, _, classes, _ = vocabulary.known()
        ends = np.cumsum(sizes).tolist()
        hashed, classes = (hashes[numbers] % ROWS).astype(np.uint16), classes[numbers].astype(np.uint8)
        return [[a[s:e].tobytes() for s, e in zip([0, *ends], ends)] for a in (hashed, classes)]

    # Dealt in turn, so each part is like the whole and no text or id is hot.
    encoded = materialize(map_texts(docs.select(F.col(text_col).alias("text")), "text", encode, "hashed binary, classes binary", [])
                          .repartition(max(PARTS, -(-n_words // PART_WORDS))), "model-texts")
    weights = None
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model, n, rng = ClassModel(None if weights is None else weights.copy()), 0, np.random.default_rng(turn)
            seen = np.full(model.weights.shape, 1e-4, np.float32)
            for batch in batches:
                sizes = pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False).astype(np.int64)
                # A position's features take 8 bytes.
                for start, stop in text_groups(8 * sizes):
                    hashed, classes = (np.frombuffer(b"".join(batch.column(i).slice(start, stop - start).to_pylist()), kind)
                                       for i, kind in enumerate((np.uint16, np.uint8)))
                    features = model.features(hashed, classes, _places(sizes[start:stop]))
                    model.step_through(features, classes, 0.3 / (1 + turn), seen, rng.permutation(len(classes)))
                    n += len(classes)
            if n:
                pieces = [piece.tobytes() for piece in np.split(np.clip(model.weights, -20, 20).ravel(), PIECES)]
                yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([n] * PIECES, pa.int64()),
                                                  pa.array(pieces, pa.binary())], ["piece", "n", "weights"])

        def average(table):
            mean = np.average([np.frombuffer(w.as_py(), np.float32) for w in table["weights"]], axis=0, weights=table["n"].to_numpy())
            return pa.table({"piece": table["piece"][:1], "weights": pa.array([mean.astype(np.float32).tobytes()], pa.binary())})

        # The means are taken piece by piece in tasks, so one model comes back, not one for each part.
        found = encoded.mapInArrow(learn, "piece int, n bigint, weights binary").groupBy("piece").applyInArrow(
            average, "piece int, weights binary").collect()
        if not found:
            return ClassModel()
        weights = np.frombuffer(b"".join(w for _, w in sorted(found)), np.float32).reshape(4, -1, GROUP)
    return ClassModel(weights)


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, n_tokens, n_known, train_tokens, base_score, score)`` for every row of ``docs``.

    ``score`` is the log10 probability of the whole text and its end under the
    model learnt from ``training``; ``base_score`` that under smoothed word
    counts alone.  Both give words that training lacks the mass of one count.
    A null text is empty and holds only its end.  Without training texts, every
    word is unknown and ``base_score`` is 0.
    """
    counts = materialize(count_words(training, text_col), "word-counts")
    n_texts = training.count()
    groups = {r[0]: (r[1], r[2]) for r in counts.groupBy("ending").agg(F.sum("n"), F.count("*")).collect()}
    top = counts.orderBy(F.desc("n"), "word").limit(SHARED).toArrow()
    shared = SharedCounts(top["word"].to_numpy(), top["n"].to_numpy(), n_texts)
    train_tokens = sum(n for n, _ in groups.values()) + n_texts
    distinct = sum(v for _, v in groups.values()) + (n_texts > 0)
    # Mass of each class: its words, one more count for each, and one for an
    # unknown word.  Classes of a single word have no unknown words.
    mass = np.ones(CLASSES)
    for ending, (n, v) in groups.items():
        mass[ending] += n + v
    for rank, (n, ending) in enumerate(zip(top["n"].to_pylist()[:FREQUENT], top["ending"].to_pylist())):
        mass[ending] -= n + 1
        mass[ENDINGS + rank] = n + 1
    mass[END] = n_texts + 1
    model, log_mass = train_classes(training, shared, train_tokens, text_col), np.log10(mass)
    remembered: dict[int, Vocabulary] = {}

    def score(texts: list[bytes]):
        vocabulary, numbers, sizes = _numbered(texts, remembered, shared)
        hashes, _, classes, count = vocabulary.known()
        wanted, starts = classes[numbers], np.cumsum(sizes) - sizes
        chance = model.of_classes(model.features(hashes[numbers] % ROWS, wanted, _places(sizes)), wanted) / np.log(10) - log_mass[wanted]
        own = count[numbers]
        common = np.where(own >= 0, np.log10(np.maximum(own, 0) + 1.0), 0.0)
        rest = [hashes[part[own[s : s + n] < 0]] for s, n in zip(starts, sizes) for part in [numbers[s : s + n]]]
        return [sizes, np.add.reduceat((own > 0).astype(np.int64), starts), np.add.reduceat(common, starts),
                np.add.reduceat(chance, starts), rest]

    added = "n_tokens bigint, common bigint, common_sum double, class_sum double, rest array<bigint>"
    scored = materialize(map_texts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")), "text", score, added,
                                   ["id"]).withColumn("row", F.monotonically_increasing_id()), "text-scores")
    asked = scored.select("row", F.explode("rest").alias("word"))
    rare = asked.join(counts.select("word", "n"), "word").groupBy("row").agg(
        F.count("*").alias("rare"), F.sum(F.log10(F.col("n") + 1)).alias("rare_sum"))
    counted = F.col("common_sum") + F.coalesce("rare_sum", F.lit(0.0))
    return scored.drop("rest").join(rare, "row", "left").select(
        F.col("id").alias(id_col), "n_tokens", (F.col("common") + F.coalesce("rare", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (counted - F.col("n_tokens") * float(np.log10(train_tokens + distinct + 1))).alias("base_score"),
        (counted + F.col("class_sum")).alias("score"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document, learnt from six sevenths of them."""
    docs = read_table(spark, data_dir, "documents")
    kept_away = held_out("doc_id", 7, 2)
    return score_texts(docs, docs.where(~kept_away)).select(
        "doc_id", kept_away.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
