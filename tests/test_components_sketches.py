"""Graph components against union-find; sketches against exact counts."""

import random

from pyspark.sql import functions as F

from tagmesh.operators import sketches
from tagmesh.operators.components import components_with_stats, connected_components
from tagmesh.operators.messages import normalized_tag_sets
from tests.conftest import rows


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    nodes = {n for e in edges for n in e}
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), set()).add(n)
    return {n: min(groups[find(n)]) for n in nodes}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    # a long path (large diameter), a star, and random sparse edges
    edges = [(f"p{i:03d}", f"p{i + 1:03d}") for i in range(60)]
    edges += [("s", f"leaf{i}") for i in range(30)]
    edges += [(f"r{rnd.randrange(80)}", f"r{rnd.randrange(80)}") for _ in range(70)]
    edges += [("p030", "p030")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df, "src", "dst").collect()}
    want = _union_find([e for e in edges if e[0] != e[1]])
    assert got == want


def test_components_per_group_and_weights(spark):
    df = spark.createDataFrame(
        [(1, "a", "b", 2), (1, "b", "c", 3), (1, "x", "y", 1), (2, "a", "b", 5)],
        "g int, tag_a string, tag_b string, n bigint")
    got = rows(components_with_stats(df, group=["g"]))
    assert got == [(1, "a", "a", 3, 5), (1, "b", "a", 3, 5), (1, "c", "a", 3, 5),
                   (1, "x", "x", 2, 1), (1, "y", "x", 2, 1), (2, "a", "a", 2, 5), (2, "b", "a", 2, 5)]


def _messages(spark, n=400, seed=5):
    rnd = random.Random(seed)
    vocab = ["hot"] * 10 + [f"t{i}" for i in range(40)]
    data = [(i, f"2025-03-0{1 + i % 3}T0{i % 9}:00:00Z", [rnd.choice(vocab) for _ in range(rnd.randint(1, 6))])
            for i in range(n)]
    df = spark.createDataFrame(data, "post_id bigint, t string, tags array<string>")
    return df.select("post_id", F.col("t").cast("timestamp").alias("ts"), "tags")


def test_count_min_never_undercounts(spark):
    msgs = _messages(spark)
    est = sketches.count_min_pair_counts(msgs, epsilon=0.01)
    occ = sketches._day_occurrences(msgs)
    exact = occ.groupBy("window_start", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("x"))
    totals = occ.groupBy("window_start").agg(F.count(F.lit(1)).alias("total"))
    j = est.join(exact, ["window_start", "tag_a", "tag_b"], "full").join(totals, "window_start")
    assert j.where("n is null or x is null").count() == 0
    assert j.where("n < x").count() == 0
    over = j.where(F.col("n") - F.col("x") > 0.01 * F.col("total")).count()
    assert over <= 0.01 * j.count() + 1


def test_heavy_pairs_threshold(spark):
    msgs = _messages(spark)
    got = sketches.heavy_pairs(msgs, phi=0.02)
    occ = sketches._day_occurrences(msgs)
    n_day = {r[0].date(): r[1] for r in occ.groupBy("window_start").count().collect()}
    counts = occ.groupBy("window_start", "tag_a", "tag_b").count().collect()
    want = sorted((r[0].date(), r[1], r[2], r[3]) for r in counts if r[3] >= 0.02 * n_day[r[0].date()])
    assert sorted(tuple(r) for r in got.collect()) == want


def test_approx_distinct_tags_close(spark):
    msgs = _messages(spark)
    got = {r[0]: r[1] for r in sketches.approx_distinct_tags(msgs).collect()}
    sets = normalized_tag_sets(msgs).select(
        F.timestamp_seconds(F.floor(F.unix_seconds("ts") / 3600) * 3600).alias("w"), F.explode("tags").alias("t"))
    exact = {r[0]: r[1] for r in sets.groupBy("w").agg(F.countDistinct("t")).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_component_labels_are_never_broadcast(spark, capsys):
    edges = spark.range(20).selectExpr("id AS a", "id + 1 AS b")
    connected_components(edges, "a", "b").explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
