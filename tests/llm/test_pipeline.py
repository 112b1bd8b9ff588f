"""The corpus pipeline on made-up documents."""

import os
import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {"aa": ["the", "ing", "wh", "er", "and"], "bb": ["sch", "ung", "ei", "der", "um"]}
ITEM = "why does the river turn green in the early days of spring? because of the small plants that grow in it."


def prose(rng, lang, n):
    return " ".join("".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n)) + "."


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(1), str(tmp_path_factory.mktemp("tables"))
    rows = [(i, prose(rng, lang, rng.randint(60, 200)), lang, f"s{i % 3}") for i, lang in enumerate(["aa", "bb"] * 150)]
    junk = [(i, " ".join(w.upper() + "$$#" for w in prose(rng, "aa", 100).split()), "aa", "s0") for i in range(300, 360)]
    copies = [(400 + i, rows[i][1] + (" " if i % 2 else ""), rows[i][2], "s1") for i in range(20)]
    leaked = [(500 + i, f"{prose(rng, 'aa', 80)} {ITEM} {prose(rng, 'aa', 80)}", "aa", "s2") for i in range(10)]
    blank = [(600, None, None, None), (601, "", "aa", "s1"), (602, "123 456", None, "s1")]
    docs = [(*r, len(r[1] or "")) for r in rows + junk + copies + leaked + blank]
    spark.createDataFrame(docs, COLUMNS).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(r[0], int(r[0] < 300)) for r in rows[:150] + junk[:30]]
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(os.path.join(folder, "labels.parquet"))
    spark.createDataFrame([(1, ITEM)], "item_id bigint, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_each_stage_drops_what_it_should(spark, tables):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    assert not [i for i in kept if 300 <= i]
    docs = spark.read.parquet(os.path.join(tables, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == [c.split()[0] for c in COLUMNS.split(", ")]
        assert {r.doc_id for r in docs.select("doc_id").collect()} >= set(range(300)), name
    for row in kept.values():
        assert 0 < row.taken <= 2 * row["size"]


def test_odd_rows_and_clashing_columns(spark, tables):
    """No stage loses a column, confuses one with its own or multiplies repeated rows."""
    rng = random.Random(2)
    text = prose(rng, "bb", 120)
    extra = {c: f"own {c}" for c in ("score", "predicted", "lang_pred", "leaks", "id", "features", "fingerprint", "component_id", "source_size")}
    rows = [(None, text), (None, None), (1, text), (1, text), (2, ""), (3, prose(rng, "aa", 100_000))]
    docs = spark.createDataFrame([(i, t, "bb", None, None, *extra.values()) for i, t in rows],
                                 COLUMNS + "".join(f", {c} string" for c in extra))
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, docs, tables)
        assert found.columns[: len(docs.columns)] == docs.columns, name
        kept = found.collect()
        assert len(kept) <= len(rows) and all(r[c] == v for r in kept for c, v in extra.items()), name
        assert stage(spark, docs.limit(0), tables).count() == 0, name
