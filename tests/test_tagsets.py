import datetime as dt
import random
from collections import Counter
from itertools import combinations

from tagmesh.operators.tagsets import frequent_tag_sets, post_tag_sets

TWEETS = ("post_id bigint, ts timestamp, arrived_at timestamp, author_id bigint, "
          "entities struct<hashtags: array<struct<text: string, indices: array<int>>>>")


def test_sets_equal_brute_force_over_all_subsets(spark):
    rng = random.Random(4)
    rows = [sorted({rng.choice(["", "a", "b", "b-1", "c", "d", "e", "Z"]) for _ in range(rng.randint(1, 7))}) for _ in range(300)]
    rows += [["hot", "top"]] * 150
    table = spark.createDataFrame([(r,) for r in rows], "tags array<string>")
    counts = Counter(s for r in rows for k in range(2, len(r) + 1) for s in combinations(r, k))
    for one_in in (3, 7, 30, 450, 1000):
        found = {tuple(r.tags): (r.size, r.n) for r in frequent_tag_sets(table, one_in).select("tags", "size", "n").toLocalIterator()}
        assert found == {s: (len(s), n) for s, n in counts.items() if n * one_in >= len(rows)}


def test_no_frequent_sets(spark):
    for rows in ([], [(["a"],)] * 9 + [(["a", "b"],)]):
        assert frequent_tag_sets(spark.createDataFrame(rows, "tags array<string>"), 5).count() == 0


def test_the_first_delivery_of_a_post_holds(spark):
    def row(post, minute, *tags):
        time = dt.datetime(2025, 3, 1, 0, minute)
        return post, time, time, 7, ([(t, None) for t in tags],)

    rows = [row(1, 5, "Late"), row(1, 2, "B", "a", "b", "ü"), row(1, 2, "B", "a", "b", "ü"), row(2, 1, None), row(2, 3, "x"),
            row(3, 1, "é"), (4, None, dt.datetime(2025, 3, 1), 7, None), row(5, 1, "A\n", "a", "")]
    found = {r.post_id: r.tags for r in post_tag_sets(spark.createDataFrame(rows, TWEETS)).collect()}
    assert found == {1: ["a", "b"], 5: ["", "a", "a\n"]}
