"""Pack tokenised documents into training sequences with little padding.

Tokens of a document that fill whole sequences become such sequences.  What
remains of each document goes into windows by Karmarkar-Karp differencing:
starting from one partial partition per remainder, the two most uneven ones are
merged again and again, the fullest window of one with the emptiest of the
other, until one nearly even partition is left.  If a window then exceeds the
capacity, the partition is made anew with one window more.

Every task packs the documents it reads, in groups of bounded size, so nothing
is shuffled.  The few tokens of a group that would leave its last window half
empty go into short sequences instead, whose lengths are powers of two.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tagmesh.sources.tables import read_table

#: Windows that are balanced together; more even out better and take longer.
GROUP_WINDOWS = 128
#: Short sequences take a multiple of this many tokens, so that there are few of them.
SHORTEST = 64
#: The share of a window, one in so many tokens, that may stay empty so that differencing need not meet the capacity exactly.
ROOM = 128
#: For each window, tails of up to these lengths are cut off the longest remainders.
TAILS = (256, 32)
#: Words whose ids are kept per worker before the store of them starts anew.
MAX_WORDS = 1 << 20
#: Columns of a piece beside those carried along.
PIECE = ("start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


class WordTokenizer:
    """A BPE vocabulary that drops white space, so that words can be looked up one by one.

    Special tokens inside texts are plain text.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True
        self._ids: dict[str, bytes] = {"": b""}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text as unsigned 32-bit numbers."""
        # Only spaces and newlines certainly part words; other white space stays inside them.
        cut = [text.replace("\n", " ").split(" ") for text in texts]
        known = self._ids
        new = [*set().union(*cut).difference(known)]
        for word, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            known[word] = array("I", found.ids).tobytes()
        encoded = [np.frombuffer(b"".join(map(known.__getitem__, words)), "<u4") for words in cut]
        if len(known) > MAX_WORDS:
            self._ids = {"": b""}
        return encoded


@lru_cache(maxsize=2)
def _tokenizer(path: str) -> WordTokenizer:
    """One tokenizer per Python worker, which outlives the task."""
    # Every core has a task of its own, so further threads only cost time.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordTokenizer(path)


def balance(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window, from 0, of each item when ``sizes`` are spread evenly over ``windows``."""
    # A partial partition: its spread, then per window the load, ascending, and one of its items (-1: none).
    # Items of one window form a tree, whose root stands for them all.
    root = np.arange(len(sizes))
    start = np.full(windows, -1)
    heap = [(-int(size), item, None, None) for item, size in enumerate(sizes)]
    heapify(heap)

    def window_parts(entry):
        spread, item, loads, held = entry
        if loads is None:
            loads, held = np.zeros(windows, np.int64), start.copy()
            loads[-1], held[-1] = -spread, item
        return loads, held

    while len(heap) > 1:
        first = heappop(heap)
        (loads, held), (others, joined) = window_parts(first), window_parts(heappop(heap))
        loads, joined = loads + others[::-1], joined[::-1]
        both = (held >= 0) & (joined >= 0)
        root[joined[both]] = held[both]
        held = np.where(held >= 0, held, joined)
        order = np.argsort(loads, kind="stable")
        loads, held = loads[order], held[order]
        heappush(heap, (int(loads[0] - loads[-1]), first[1], loads, held))
    while (root[root] != root).any():
        root = root[root]
    return np.unique(root, return_inverse=True)[1]


def _short_lengths(total: int, capacity: int) -> list[int]:
    """Powers of two, longest first, that take what keeps ``total`` tokens from nearly filling whole windows."""
    fill = capacity - capacity // ROOM
    if total <= fill:
        return []
    spare = -(-(total % fill) // SHORTEST) * SHORTEST
    return [1 << bit for bit in range(spare.bit_length() - 1, -1, -1) if spare >> bit & 1]


def pack(sizes: list[int], capacity: int) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces ``(item, start, length)`` that hold every token of every item once."""
    left = list(sizes)  # tokens of each item not yet in a piece
    packed, item = [], len(left) - 1

    def cut(item: int, length: int) -> tuple[int, int, int]:
        left[item] -= length
        return item, left[item], length

    for length in _short_lengths(sum(left), capacity):
        packed.append([])
        while length:
            packed[-1].append(cut(item, min(length, left[item])))
            length -= packed[-1][-1][2]
            item -= not left[item]
    windows = -(-sum(left) // capacity)
    tails = []
    for longest in TAILS:  # small pieces of many lengths, with which the windows even out
        lengths = np.linspace(longest, 1, windows).astype(int).tolist()
        givers = np.argsort(left, kind="stable")[::-1].tolist()
        tails += [cut(i, length) for i, length in zip(givers, lengths) if left[i] > length]
    pieces = [(i, 0, size) for i, size in enumerate(left) if size] + tails
    loads = np.array([length for _, _, length in pieces], np.int64)
    while pieces:
        at = balance(loads, windows)
        if np.bincount(at, loads).max() <= capacity:
            sequences = [[] for _ in range(at.max() + 1)]
            for piece, window in zip(pieces, at.tolist()):
                sequences[window].append(piece)
            return packed + sequences
        windows += 1
    return packed


def pack_documents(docs: DataFrame, vocabulary: str, text_col: str = "text", carry: tuple[str, ...] = ("doc_id",),
                   capacity: int = 2048, end_id: int = 1) -> DataFrame:
    """The pieces of all documents: ``carry`` columns and those of :data:`PIECE`.

    A document is its token ids followed by ``end_id``, so a null or empty text
    is that id alone.  A piece holds ``length`` ids from position ``start``,
    as little-endian 32-bit numbers, and lies at ``offset`` in its sequence of
    at most ``capacity`` ids.  Repeated rows are documents of their own.
    Carried columns named as one of a piece are replaced by it.  Sequence
    numbers are unique, not dense.  ``vocabulary`` names a file that every task can open.
    """
    added = StructType.fromDDL(PIECE)
    kept = [c for c in carry if c not in added.names]
    source = docs.select(*[F.col(f"`{c}`") for c in kept], F.coalesce(F.col(f"`{text_col}`"), F.lit("")).alias("_text"))
    schema = StructType([source.schema[c] for c in kept] + added.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target, tokenizer = to_arrow_schema(schema), _tokenizer(vocabulary)
        number = TaskContext.get().partitionId() << 32
        rows, held, waiting = [], [], 0  # carried values, ids of documents, tokens not in whole windows

        def packed() -> pa.RecordBatch:
            nonlocal number
            pieces = []  # document, start, length, sequence, offset
            for doc, ids in enumerate(held):
                for start in range(0, len(ids) - capacity + 1, capacity):
                    pieces.append((doc, start, capacity, number, 0))
                    number += 1
            whole = [len(ids) // capacity * capacity for ids in held]
            for sequence in pack([len(ids) - w for ids, w in zip(held, whole)], capacity):
                offset = 0
                for doc, start, length in sequence:
                    pieces.append((doc, whole[doc] + start, length, number, offset))
                    offset += length
                number += 1
            at, starts, lengths, sequences, offsets = zip(*pieces)
            ids = [held[d][s : s + n].tobytes() for d, s, n in zip(at, starts, lengths)]
            columns = [starts, lengths, ids, [len(held[d]) for d in at], sequences, offsets]
            own = pa.Table.from_batches(rows).take(pa.array(at)).combine_chunks().columns if kept else []
            arrays = [c.chunk(0) if isinstance(c, pa.ChunkedArray) else c for c in own]
            return pa.RecordBatch.from_arrays([a.cast(f.type) for a, f in zip(arrays, target)] + [
                pa.array(c, f.type) for c, f in zip(columns, list(target)[len(kept):])], schema=target)

        for batch in batches:
            texts = batch.column(len(kept))
            for at in range(0, len(batch), 256):
                rows.append(batch.select(range(len(kept))).slice(at, 256))
                for ids in tokenizer.encode(texts.slice(at, 256).to_pylist()):
                    held.append(np.append(ids, np.uint32(end_id)))
                    waiting += len(held[-1]) % capacity
                if waiting >= GROUP_WINDOWS * capacity or sum(map(len, held[-256:])) > 1 << 24:
                    yield packed()
                    rows, held, waiting = [], [], 0
        if held:
            yield packed()

    return source.mapInArrow(run, schema)


def document_pieces(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every document's tokens lie in sequences of at most 2048, with a checksum of each piece."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(read_table(spark, data_dir, "documents"), os.path.join(folder, "word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
