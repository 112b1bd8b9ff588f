"""Align the tokens that two public tokenizers make of the same texts.

Both tokenizers cut a text's bytes, so their tokens line up wherever a token
of each ends at the same byte.  A text's tokens are compared by whole columns
of such ends, and nothing is kept from one text to the next.

Two tokens that end together hold the same bytes up to the shorter one's
length.  So one is the end of the other, and the number of different linked
pairs is bounded by the summed token lengths of both vocabularies, whatever
the corpus: their counts fit in every task.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tagmesh.llm.texts import map_texts
from tagmesh.sources.tables import materialize, read_table

#: How the byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space this long exhausts the fast encoder's pattern engine; such texts go to the slower one.
LONG_SPACE = re.compile(r"\s{10000}")


class ByteTokenizer:
    """A byte-level BPE vocabulary file (``tokenizers`` format); special tokens in texts are plain text."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            vocab = json.load(file)["model"]["vocab"]
        # Bytes that print stand for themselves; the others are numbered from 256 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        byte = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
        ids = {bytes(byte[c] for c in token): i for token, i in vocab.items() if all(c in byte for c in token)}
        self.tokens = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.tokens[i] = token
        self._fast = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self._path = path

    def encode(self, text: str) -> list[int]:
        if len(text) >= 10000 and LONG_SPACE.search(text):
            slow = Tokenizer.from_file(self._path)
            slow.encode_special_tokens = True
            return slow.encode(text, add_special_tokens=False).ids
        return self._fast.encode_ordinary(text)


class PieceTokenizer:
    """A ``sentencepiece`` model file, which puts a space before each text by itself."""

    def __init__(self, path: str):
        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = range(self._model.get_piece_size())
        self.tokens = [bytes([int(self._model.id_to_piece(i)[1:-1], 16)]) if self._model.is_byte(i)
                       else self._model.id_to_piece(i).replace("▁", " ").encode() for i in pieces]

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text)


class Aligner:
    """Aligns the tokens of one text after another."""

    def __init__(self, byte_path: str, piece_path: str):
        self.sides = (ByteTokenizer(byte_path), PieceTokenizer(piece_path))
        most = max(len(side.tokens) for side in self.sides)
        if most > 1 << 16:
            raise ValueError("a vocabulary has more than 65,536 tokens")
        self._lengths = [np.array([*map(len, side.tokens)]) for side in self.sides]
        # What stands in the groups for an id, by what follows it: an id of its side, the other side, the next group.
        self._shown = np.array([f"{i}{mark}" for i in range(most) for mark in ",|;"], "S6")

    def align(self, text: bytes) -> tuple[int, int, str, np.ndarray]:
        """Tokens on either side, groups as text and linked tokens; nothing if a side changes the text."""
        if not text:
            return 0, 0, "", np.zeros(0, np.int32)
        string, whole = text.decode(), b" " + text
        found = self.sides[0].encode(" " + string), self.sides[1].encode(string)
        if any(b"".join(map(side.tokens.__getitem__, ids)) != whole for side, ids in zip(self.sides, found)):
            return 0, 0, "", np.zeros(0, np.int32)
        a, b = (np.array(array("q", ids)) for ids in found)
        ends_a, ends_b = (np.cumsum(lengths[ids]) for lengths, ids in zip(self._lengths, (a, b)))
        ended = np.zeros(len(whole) + 1, np.int64)  # tokens of the second side up to the one that ends at a byte
        ended[ends_b] = np.arange(1, len(b) + 1)
        upto_b = ended[ends_a]
        last_a = np.flatnonzero(upto_b)
        upto_b = upto_b[last_a]
        last_b = upto_b - 1
        links = (a[last_a] << 16 | b[last_b]).astype(np.uint32).view(np.int32)
        a, b = 3 * a, 3 * b
        a[last_a] += 1
        b[last_b] += 2
        # A group's tokens of the first side stand before those of the second.
        before = np.repeat(np.append(0, upto_b[:-1]), np.diff(last_a, prepend=-1))
        groups = self._shown[np.insert(b, before, a)].tobytes().translate(None, b"\0")
        return len(a), len(b), groups[:-1].decode(), links


@lru_cache(maxsize=2)
def _aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per Python worker, which outlives the task."""
    return Aligner(byte_path, piece_path)


def align_tokens(docs: DataFrame, byte_path: str, piece_path: str, text_col: str = "text",
                 carry: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``carry`` columns of ``docs`` with ``n_a``, ``n_b``, ``token_groups`` and ``links``.

    ``token_groups`` lists the smallest runs of tokens that cover the same
    bytes, as ``a1,a2|b1;a3|b2,b3`` with token ids of either side.  ``links``
    holds one number per group for its two last tokens: the 32 bits of ``a << 16 | b``.
    So a vocabulary may have at most 65,536 tokens.
    A null or empty text has no tokens, and neither has one whose bytes a
    tokenizer does not give back.  Repeated rows come back as often.
    The two paths name vocabulary files that every task can open.
    """
    def compute(texts: list[bytes]):
        return zip(*map(_aligner(byte_path, piece_path).align, texts))

    return map_texts(docs, text_col, compute, "n_a bigint, n_b bigint, token_groups string, links array<int>", list(carry))


def link_support(aligned: DataFrame) -> DataFrame:
    """``aligned`` without ``links``, but with how often the corpus links its pairs.

    ``n_links`` is the number of links, ``count_sum`` the sum of their pairs'
    counts over all rows, and ``n_best`` how many of them join a token of the
    second side to its most frequent partner, ties included.
    """
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").count().toPandas().sort_values("link")
    pairs, times = counts["link"].to_numpy(np.int32), counts["count"].to_numpy(np.int64)
    most = np.zeros(int((pairs & 0xFFFF).max(initial=0)) + 1, np.int64)
    np.maximum.at(most, pairs & 0xFFFF, times)
    known = aligned.sparkSession.sparkContext.broadcast((pairs, times, times == most[pairs & 0xFFFF]))
    kept = [c for c in aligned.columns if c not in ("links", "n_links", "n_best", "count_sum")]
    added = "n_links bigint, n_best bigint, count_sum bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times, best = known.value
        for batch in (whole.slice(start, 256) for whole in batches for start in range(0, len(whole), 256)):
            links = batch.column(len(kept))
            ends = links.offsets.to_numpy().astype(np.int64)
            ends -= ends[0]
            at = np.searchsorted(pairs, links.flatten().to_numpy())
            sums = [np.concatenate(([0], np.cumsum(v[at], dtype=np.int64)))[ends] for v in (best, times)]
            found = [np.diff(ends), *(np.diff(s) for s in sums)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, found)], names=[*kept, "n_links", "n_best", "count_sum"])

    source = aligned.select(*[F.col(f"`{c}`") for c in kept], "links")
    schema = ", ".join([f"`{c}` {t}" for c, t in source.drop("links").dtypes] + [added])
    return source.mapInArrow(run, schema)


def document_alignments(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document's token groups under two vocabularies (as a hash), and how usual its links are."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    aligned = align_tokens(read_table(spark, data_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"),
                           os.path.join(folder, "piece_bpe_32k.model"))
    groups = F.col("token_groups")
    stored = materialize(aligned.select(
        "doc_id", "n_a", "n_b", F.size("links").cast("bigint").alias("n_groups"),
        F.when(groups == "", "").otherwise(F.sha2(groups, 256)).alias("groups_sha256"), "links"), "token-links")
    return link_support(stored)
