import os
import tracemalloc
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tagmesh.llm.alignment import Aligner, ByteTokenizer, align_tokens, link_support

TEXTS = ["Hello wörld,  it's\n\tfine.", "日本語 テキスト 🙂!", "<|endoftext|> <s> x", "a", " ", "", None, "Hello wörld,  it's\n\tfine.",
         "word " * 3000, "x" + " " * 20000 + "y", "\x00\x1c odd \x85 bytes"]


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(tokens):
    """Each token's id by the byte behind it, from ``(id, bytes)``."""
    found, end = [], 0
    for token, size in tokens:
        end += size
        found.append((end, token))
    return found


def test_groups_and_counts_equal_brute_force(spark, paths):
    byte_level, pieces = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    byte_level.encode_special_tokens = True
    sizes = [len(t) for t in ByteTokenizer(paths[0]).tokens]
    wanted, counts = {}, Counter()
    for i, text in enumerate(TEXTS):
        if not text:
            wanted[i] = 0, 0, "", []
            continue
        a = [(t, sizes[t]) for t in byte_level.encode(" " + text, add_special_tokens=False).ids]
        b = [(t, 1 if pieces.is_byte(t) else len(pieces.id_to_piece(t).replace("▁", " ").encode())) for t in pieces.encode(text)]
        assert sum(s for _, s in a) == sum(s for _, s in b) == len(text.encode()) + 1
        ends_a, ends_b = spans(a), spans(b)
        shared = sorted({e for e, _ in ends_a} & {e for e, _ in ends_b})
        groups = ["|".join(",".join(str(t) for e, t in side if start < e <= end) for side in (ends_a, ends_b))
                  for start, end in zip([0, *shared], shared)] if len(shared) < 1000 else None
        links = [(dict(ends_a)[e], dict(ends_b)[e]) for e in shared]
        counts.update(links)
        wanted[i] = len(a), len(b), groups and ";".join(groups), links
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string").selectExpr("*", "7 as links", "8 as n_best")
    aligned = align_tokens(docs, *paths).cache()
    for row in aligned.collect():
        n_a, n_b, groups, links = wanted[row.doc_id]
        assert (row.n_a, row.n_b, [x & 0xFFFFFFFF for x in row.links]) == (n_a, n_b, [a << 16 | b for a, b in links])
        assert groups is None or row.token_groups == groups
    most = {}
    for (_, b), n in counts.items():
        most[b] = max(most.get(b, 0), n)
    for row in link_support(aligned).collect():
        links = wanted[row.doc_id][3]
        assert row.n_links == len(links) and row.count_sum == sum(counts[link] for link in links)
        assert row.n_best == sum(counts[link] == most[link[1]] for link in links)


def test_no_documents_and_no_tokens(spark, paths):
    for rows in ([], [(1, None), (1, "")]):
        docs = spark.createDataFrame(rows, "doc_id bigint, text string")
        assert [r.n_links for r in link_support(align_tokens(docs, *paths)).collect()] == [0] * len(rows)


def test_memory_does_not_grow_with_the_texts_seen(paths):
    aligner = Aligner(*paths)
    aligner.align(b"first text")
    tracemalloc.start()
    try:
        for i in range(100):  # 20,000 different words
            aligner.align(" ".join(f"w{n}x" for n in range(200 * i, 200 * i + 200)).encode())
        assert tracemalloc.get_traced_memory()[0] < 1 << 20
    finally:
        tracemalloc.stop()
