"""Source targets and the documents that fill them."""

import pytest

from tagmesh.llm.mixing import mix_sources

COLUMNS = "doc_id bigint, text string, source string"


def filled(docs):
    """Per source: (size, target, words taken)."""
    found = {}
    for row in mix_sources(docs, carry=["source"]).collect():
        size, target, taken = found.get(row.source, (0, row.target, 0))
        assert row.taken <= 2 * row["size"] and target == row.target
        found[row.source] = (size + row["size"], target, taken + row.taken)
    return found


def targets(sizes):
    """Fill the sources step by step: whoever is full hands its excess on."""
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    found, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * sizes[s]}
        found |= {s: 2.0 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        open_ = open_ - full if full else set()
    return found


def test_targets_are_met_to_a_word(spark):
    sizes = {"a": 40, "b": 300, "c": 500, "d": 10, None: 150}
    rows = [(i, "w " * 10, s) for s, n in sizes.items() for i in range(n // 10)]
    found = filled(spark.createDataFrame([(k, t, s) for k, (_, t, s) in enumerate(rows)], COLUMNS))
    want = targets(sizes)
    assert {s: v[0] for s, v in found.items()} == sizes
    for source, (_, target, taken) in found.items():
        assert target == pytest.approx(want[source])
        assert abs(taken - target) <= 1


def test_complete_epochs_come_before_a_partial_one(spark):
    docs = spark.createDataFrame([(i, "one two three four", "a" if i < 5 else "b") for i in range(30)], COLUMNS)
    for row in mix_sources(docs).collect():
        assert row.taken >= int(row.target / row.source_size) * row["size"]


def test_better_documents_come_first(spark):
    rows = [(i, "plain words here again" if i % 2 else "#### $$$$ %%%% ****", s) for i in range(400) for s in ("a", "b")]
    taken = {0: 0, 1: 0}
    for row in mix_sources(spark.createDataFrame(rows, COLUMNS), share=0.2).collect():
        taken[row.doc_id % 2] += row.taken
    assert taken[1] > 3 * taken[0] > 0


def test_reruns_agree_however_rows_are_split(spark):
    docs = spark.createDataFrame([(i, "w " * (i % 9), f"s{i % 4}") for i in range(300)], COLUMNS)
    assert sorted(mix_sources(docs).collect()) == sorted(mix_sources(docs.repartition(7)).collect())


def test_odd_rows(spark):
    """Nulls, repeated rows, blank and very long texts, and words around unusual white space."""
    rows = [(None, None, None), (1, None, "a"), (2, "", None), (3, " \t\n\x0b\x0c\r ", "a"), (4, "x y z", "a"), (4, "x y z", "a"),
            (5, "word " * 200_000, "a")]
    found = mix_sources(spark.createDataFrame(rows, COLUMNS)).collect()
    assert sorted(((r.doc_id or 0), r["size"]) for r in found) == [(0, 0), (1, 0), (2, 0), (3, 0), (4, 2), (4, 2), (5, 200_000)]
    assert mix_sources(spark.createDataFrame([], COLUMNS)).count() == 0
