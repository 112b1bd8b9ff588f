"""Benchmark items inside documents.  Items and documents are made up for the test."""

import random

from tagmesh.llm.contamination import ItemIndex, add_leaks

WORDS = [f"{a}{b}{c}" for a in "bdkmst" for b in "aeiou" for c in "lnrx"]
DOCS, ITEMS = "doc_id bigint, text string", "item_id bigint, text string"


def passage(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def items(rng, n=30):
    return [(i, f"{passage(rng, rng.randint(8, 40))}? {passage(rng, rng.randint(3, 20))}.") for i in range(n)]


def test_planted_items_are_found_and_clean_documents_are_not(spark):
    rng = random.Random(1)
    tests = items(rng)
    docs = [(i, f"{passage(rng, rng.randint(0, 300))} {text.upper() if i % 2 else text.replace(' ', chr(10))} {passage(rng, 200)}")
            for i, text in tests]
    docs += [(100 + i, passage(rng, 500)) for i in range(30)]
    docs += [(200 + i, text.split("?")[0] + "? " + passage(rng, 40)) for i, text in tests]  # the question alone
    found = add_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(tests, ITEMS), items_at_once=11).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {i: [i] if i < 100 else [] for i, _ in docs}


def test_changed_items_without_a_question_are_found(spark):
    rng = random.Random(4)
    tests = [(i, f"{passage(rng, 60)}. {passage(rng, 4)}.") for i in range(20)]
    changed = [(i, text.rsplit(" ", 2)[0] + " other words.") for i, text in tests]
    cut = [(100 + i, text.split(".")[0]) for i, text in tests]
    docs = [(i, f"{passage(rng, 50)} {text} {passage(rng, 50)}") for i, text in changed + cut]
    found = add_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(tests, ITEMS)).collect()
    assert {r.doc_id: [x.item_id for x in r.leaks] for r in found} == {i: [i % 100] for i, _ in docs}


def test_retrieval_returns_all_above_the_threshold():
    rng = random.Random(2)
    index = ItemIndex(items(rng, 60), threshold=0.35)
    hits = 0
    for _ in range(300):
        terms = sorted(rng.sample(range(1, len(index.lists)), rng.randint(1, 70)))
        scores = {}
        for t in terms:
            for item, weight in index.lists[t]:
                scores[item] = scores.get(item, 0) + weight
        want = {i for i, s in scores.items() if s >= index.threshold}
        assert {i for i, _ in index.above(terms)} == want
        hits += len(want)
    assert hits > 100


def test_odd_rows(spark):
    question = "which of these is the right answer here? it is the second one of all."
    docs = spark.createDataFrame([(None, question), (1, None), (2, ""), (3, "filler " * 300_000 + question), (3, question), (3, question)], DOCS)
    tests = spark.createDataFrame([(7, question), (7, question), (8, None), (9, ""), (None, question), (10, "?!")], ITEMS)
    found = sorted(((r.doc_id or 0), [x.item_id for x in r.leaks]) for r in add_leaks(docs, tests).collect())
    assert found == [(0, [7]), (1, []), (2, []), (3, [7]), (3, [7]), (3, [7])]
    assert add_leaks(docs, tests.limit(0)).selectExpr("sum(size(leaks))").first()[0] == 0
    assert add_leaks(docs.limit(0), tests).count() == 0
