"""Connected components of tag co-occurrence graphs, as Spark jobs.

Implements the alternating large-star / small-star algorithm (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014): every
round is one aggregate and one join over the edge list, the number of
rounds grows with the logarithm of the component size rather than its
diameter, and the result is a star around each component's smallest tag.
Graphs can be split into independent groups (for example one graph per
time window) by ``group`` columns.  Each step is written to the shared folder,
which cuts lineage and leaves every join between two stored tables: adaptive
execution can then split the rows of a node with very many neighbours.
Joins are merge joins: stored tables pack labels so well that Spark takes a
huge one for small, and would gather it in the driver's memory to broadcast it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.sources.tables import mark, materialize, remove_intermediates


def _large_star(e: DataFrame, g: list[str]) -> DataFrame:
    # m(u) = smallest of u and its smaller neighbours; every larger neighbour
    # v of u is re-attached to m(u).
    mins = materialize(e.groupBy(*g, F.col("v").alias("u")).agg(F.min("u").alias("m")), "component-minima")
    joined = e.join(mins.hint("merge"), g + ["u"], "left")
    return joined.select(*g, F.coalesce("m", "u").alias("u"), "v").distinct()


def _small_star(e: DataFrame, g: list[str]) -> DataFrame:
    # For each node v, m(v) = smallest neighbour; v and all its smaller
    # neighbours are attached to m(v).
    mins = materialize(e.groupBy(*g, "v").agg(F.min("u").alias("m")), "component-minima")
    joined = e.join(mins.hint("merge"), g + ["v"])
    to_node = joined.select(*g, F.col("m").alias("u"), "v")
    to_smaller = joined.where(F.col("u") != F.col("m")).select(*g, F.col("m").alias("u"), F.col("u").alias("v"))
    return to_node.unionByName(to_smaller).distinct()


def _is_star_forest(e: DataFrame, g: list[str]) -> bool:
    """True when every leaf has one parent and no parent is itself a leaf."""
    multi_parent = e.groupBy(*g, "v").count().where(F.col("count") > 1).select(*g, F.col("v").alias("x"))
    leaves = e.select(*g, F.col("v").alias("u"))
    parent_is_leaf = e.select(*g, "u").join(leaves.hint("merge"), g + ["u"], "left_semi").select(
        *g, F.col("u").alias("x"))
    return multi_parent.unionByName(parent_is_leaf).isEmpty()


def connected_components(edges: DataFrame, src: str, dst: str, group=(), max_rounds: int = 100) -> DataFrame:
    """``(*group, node, component)``: component is the smallest node of each component.

    ``edges`` holds undirected edges ``src``-``dst``; self loops and repeats
    are ignored.  Raises if ``max_rounds`` rounds do not reach the fixed point.
    """
    g = list(group)
    spark = edges.sparkSession
    e = materialize(edges.select(*g, F.least(src, dst).alias("u"), F.greatest(src, dst).alias("v")).where(
        F.col("u") != F.col("v")
    ).distinct(), "component-edges")
    nodes = e.select(*g, F.col("u").alias("node")).unionByName(e.select(*g, F.col("v").alias("node"))).distinct()
    start = mark()
    for _ in range(max_rounds):
        e = materialize(_small_star(materialize(_large_star(e, g), "component-edges"), g), "component-edges")
        remove_intermediates(spark, since=start, keep=1)
        if _is_star_forest(e, g):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    parent = e.select(*g, F.col("v").alias("node"), F.col("u").alias("component"))
    return nodes.join(parent.hint("merge"), g + ["node"], "left").select(
        *g, "node", F.coalesce("component", "node").alias("component")
    )


def components_with_stats(weighted: DataFrame, group=(), weight: str | None = "n") -> DataFrame:
    """Components of weighted edges ``(*group, tag_a, tag_b[, weight])`` with size and weight.

    Output: ``(*group, tag, component, size[, weight])``.
    """
    g = list(group)
    # The edges feed both the components and their weights; computing them
    # once keeps an expensive upstream plan (a history scan and ranking, say)
    # from running twice.
    weighted = materialize(
        weighted.select(*g, "tag_a", "tag_b", *([weight] if weight is not None else [])), "component-weights")
    labels = connected_components(weighted, "tag_a", "tag_b", g).withColumnRenamed("node", "tag")
    sizes = labels.groupBy(*g, "component").agg(F.count(F.lit(1)).alias("size"))
    out = labels.join(sizes.hint("merge"), g + ["component"])
    if weight is None:
        return out.select(*g, "tag", "component", "size")
    edge_label = weighted.select(*g, F.col("tag_a").alias("tag"), F.col(weight).alias("w")).join(
        labels.hint("merge"), g + ["tag"]
    )
    weights = edge_label.groupBy(*g, "component").agg(F.sum("w").cast("bigint").alias("weight"))
    return out.join(weights.hint("merge"), g + ["component"]).select(*g, "tag", "component", "size", "weight")


def cooccurrence_components(messages: DataFrame, min_count: int = 2) -> DataFrame:
    """Components of the graph of tag pairs seen together in at least ``min_count`` messages.

    ``messages`` holds ``(post_id, tags)``; each unordered pair of distinct
    tags counts once per message.  Output: ``(tag, component, size)``.
    """
    from tagmesh.operators.pairs import explode_pairs

    counts = explode_pairs(messages, keep=()).groupBy("tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
    edges = counts.where(F.col("n") >= min_count)
    return components_with_stats(edges, weight=None)
