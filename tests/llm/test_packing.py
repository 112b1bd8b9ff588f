import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from tagmesh.llm.packing import _tokenizer, balance, pack, pack_documents


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_differencing_spreads_sizes_evenly():
    assert np.bincount(balance(np.array([8, 7, 6, 5, 4]), 2), [8, 7, 6, 5, 4]).tolist() in ([14, 16], [16, 14])
    sizes = np.random.default_rng(1).integers(1, 500, 400)
    loads = np.bincount(balance(sizes, 40), sizes)
    assert len(loads) == 40 and loads.max() - loads.min() < 30


def test_every_token_is_packed_once_with_little_padding():
    rng = random.Random(5)
    for n in (0, 1, 2, 7, 60, 900):
        sizes = [rng.choice([1, 2, rng.randint(1, 2047), rng.randint(1, 900)]) for _ in range(n)]
        sequences = pack(sizes, 2048)
        assert sorted((i, at) for s in sequences for i, start, length in s for at in range(start, start + length)) == [
            (i, at) for i, size in enumerate(sizes) for at in range(size)]
        lengths = [sum(length for _, _, length in s) for s in sequences]
        assert max(lengths, default=0) <= 2048
        if n == 900:
            assert sum(2048 - size for size in lengths if size & (size - 1)) < 0.01 * sum(sizes)


def test_pieces_give_back_every_document(spark, vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.encode_special_tokens = True
    texts = ["It's Über!\n\nTwo  words", "tab\tseparated \x1c odd \x85 space", "<|endoftext|> a", "", None, "long words " * 4000, "ΑΣ Σ. é e ́"]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts + texts)], "doc_id bigint, text string").selectExpr("*", "3 as start", "doc_id as ids")
    pieces = pack_documents(docs, vocabulary, carry=("doc_id", "start")).toPandas()
    for doc, rows in pieces.sort_values("start").groupby("doc_id"):
        ids = np.frombuffer(b"".join(rows.ids), "<u4").tolist()
        assert ids == tokenizer.encode((texts + texts)[doc] or "", add_special_tokens=False).ids + [1]
        assert rows.start.tolist() == [0, *rows.length.cumsum()[:-1]] and set(rows.doc_tokens) == {len(ids)}
    assert pieces.doc_id.nunique() == 2 * len(texts)
    for _, rows in pieces.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == [0, *rows.length.cumsum()[:-1]] and rows.length.sum() <= 2048
    assert pack_documents(docs.limit(0), vocabulary).count() == 0


def test_a_task_starts_no_threads_of_its_own(vocabulary, monkeypatch):
    monkeypatch.setenv("TOKENIZERS_PARALLELISM", "")  # so that the setting is restored after the test
    monkeypatch.delenv("TOKENIZERS_PARALLELISM")
    _tokenizer.cache_clear()
    _tokenizer(vocabulary)
    assert os.environ["TOKENIZERS_PARALLELISM"] == "false"
