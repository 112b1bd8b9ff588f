"""Tag vectors learned from pair counts.

The co-occurrence counts form a symmetric tag-by-tag matrix; implicit
feedback ALS (Spark MLlib, distributed block factorisation) factors it so
that a tag's vector has a large dot product with the vectors of the tags it
is used with.  Confidence grows with ``log(1 + n)`` so the dominant pair does
not swamp the rest.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.operators.ranking import global_position, top_within
from tagmesh.operators.search import both_sides
from tagmesh.sources.tables import materialize


def tag_ids(tags: DataFrame) -> DataFrame:
    """Dense integer ids ``0..V-1`` for distinct tags, assigned without collecting them to Spark's driver."""
    distinct = tags.select("tag").distinct()
    return global_position(distinct, [F.col("tag").asc()], "id").select(
        "tag", (F.col("id") - 1).cast("int").alias("id")
    )


def cooccurrence_matrix(current: DataFrame) -> DataFrame:
    """``(tag, partner, n)``: summed counts, both orientations of every pair."""
    return both_sides(current).groupBy("tag", "partner").agg(F.sum("n").alias("n"))


def learn_tag_vectors(current: DataFrame, rank: int = 8, iterations: int = 10,
                      reg: float = 0.5, alpha: float = 20.0, seed: int = 7) -> DataFrame:
    """``(tag, vector ARRAY<FLOAT>)`` for every tag in a stored pair."""
    matrix = cooccurrence_matrix(current)
    ids = tag_ids(matrix.select("tag"))
    rows = (
        matrix.join(ids, "tag")
        .join(ids.withColumnRenamed("tag", "partner").withColumnRenamed("id", "pid"), "partner")
        .select(F.col("id").alias("row"), F.col("pid").alias("col"), F.log1p("n").alias("w"))
    )
    als = ALS(rank=rank, maxIter=iterations, regParam=reg, alpha=alpha, implicitPrefs=True,
              userCol="row", itemCol="col", ratingCol="w", seed=seed, nonnegative=False,
              coldStartStrategy="drop")
    model = als.fit(rows)
    # The matrix is symmetric, so a tag has a row and a column factor; their
    # sum describes the tag from both sides.
    users = model.userFactors.select("id", F.col("features").alias("u"))
    items = model.itemFactors.select("id", F.col("features").alias("v"))
    both = users.join(items, "id", "full")
    zero = F.array_repeat(F.lit(0.0).cast("float"), rank)
    vector = F.zip_with(F.coalesce("u", zero), F.coalesce("v", zero), lambda x, y: x + y)
    return ids.join(both, "id").select("tag", vector.alias("vector"))


#: Vectors are searched in cells of about this many, and by so many searching tags at a time.
CELL_ROWS, QUERY_ROWS = 1024, 1 << 16


def nearest_tags(vectors: DataFrame, k: int = 10) -> DataFrame:
    """``(tag, rank, neighbour, similarity)``: each tag's ``k`` nearest others by cosine, all if fewer.

    ``vectors`` has one row per tag.  A vector of zeros has similarity 0 to all.
    Ties go to the smaller tag.

    The search is exact.  Vectors are dealt into cells around some of them.  A
    tag first looks in its own cell, then in every cell that, by its centre and
    widest angle, could hold a nearer one than the ``k`` found.
    """
    size = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    unit = F.transform("vector", lambda x: F.when(size > 0, x / size).otherwise(0.0))
    units = materialize(vectors.select("tag", unit.alias("unit")), "unit-vectors")
    total = units.count()
    # The last centre, all zeros, is that of the vectors without a direction.
    chosen = units.orderBy(F.xxhash64("tag")).limit(-(-total // CELL_ROWS)).collect()
    if not chosen:
        return units.sparkSession.createDataFrame([], "tag string, rank bigint, neighbour string, similarity double")
    centres = np.array([r.unit for r in chosen if any(r.unit)] + [[0.0] * len(chosen[0].unit)])

    @F.pandas_udf("cell int, angle double")
    def place(unit: pd.Series) -> pd.DataFrame:
        rows = np.stack(unit)
        near = rows @ centres.T
        near[:, -1] = np.where(rows.any(axis=1), -2, 2)
        return pd.DataFrame({"cell": near.argmax(axis=1), "angle": np.arccos(np.clip(near.max(axis=1), -1, 1))})

    placed = materialize(units.select("tag", "unit", place("unit").alias("at")).select("tag", "unit", "at.*"), "vector-cells")
    cells = placed.groupBy("cell").agg(F.max("angle").alias("widest"), F.count(F.lit(1)).alias("rows")).collect()
    widest, parts = np.zeros(len(centres)), [0] * len(centres)
    for cell in cells:
        widest[cell.cell], parts[cell.cell] = cell.widest, -(-cell.rows // (4 * CELL_ROWS))

    # A crowded cell is searched in parts, and very many tags in turns.
    n_parts, turns = F.element_at(F.array(*map(F.lit, parts)), F.col("cell") + 1), -(-total // QUERY_ROWS)
    members = placed.select("tag", "unit", "cell", F.pmod(F.hash("tag", F.lit(1)), n_parts).alias("part"),
                            F.explode(F.sequence(F.lit(0), F.lit(turns - 1))).alias("turn"))

    def search(queries: DataFrame) -> DataFrame:
        asked = queries.select("tag", "unit", "cell", F.explode(F.sequence(F.lit(0), n_parts - 1)).alias("part"),
                               F.pmod(F.hash("tag"), F.lit(turns)).alias("turn"))
        asked = asked.toDF(*asked.columns)  # columns of its own, apart from those of members
        key = ["cell", "part", "turn"]
        return asked.groupBy(*key).cogroup(members.groupBy(*key)).applyInPandas(
            partial(_nearest_in_cell, k=k), "tag string, neighbour string, similarity double")

    order = [F.col("similarity").desc(), F.col("neighbour").asc()]
    own = materialize(top_within(search(placed), ["tag"], order, k), "near-tags")
    reached = own.groupBy("tag").agg(F.when(F.count(F.lit(1)) >= k, F.min("similarity")).otherwise(-1.0).alias("reached"))

    @F.pandas_udf("array<int>")
    def other_cells(unit: pd.Series, cell: pd.Series, reached: pd.Series) -> pd.Series:
        rows = np.stack(unit)
        best = np.cos(np.maximum(np.arccos(np.clip(rows @ centres.T, -1, 1)) - widest, 0))
        best[:, -1] = 0
        best[~rows.any(axis=1)] = 0
        best[:, np.array(parts) == 0] = -2
        best[np.arange(len(rows)), cell] = -2
        return pd.Series([np.flatnonzero(row) for row in best >= reached.to_numpy()[:, None] - 1e-9])

    wider = placed.join(reached, "tag", "left").select("tag", "unit", F.explode(
        other_cells("unit", "cell", F.coalesce("reached", F.lit(-1.0)))).alias("cell"))
    return top_within(own.drop("rank").unionByName(search(wider)), ["tag"], order, k).select(
        "tag", "rank", "neighbour", "similarity")


def _nearest_in_cell(asking: pd.DataFrame, members: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` nearest members to each asking tag, itself left out."""
    if asking.empty or members.empty:
        return pd.DataFrame({"tag": pd.Series(dtype=object), "neighbour": pd.Series(dtype=object), "similarity": pd.Series(dtype=float)})
    names = members["tag"].to_numpy(object)
    names, stored = names[order := names.argsort()], np.stack(members["unit"])[order]
    found = []
    for start in range(0, len(asking), 1024):
        part = asking.iloc[start : start + 1024]
        near = np.clip(np.stack(part["unit"]) @ stored.T, -1, 1)
        near[part["tag"].to_numpy(object)[:, None] == names] = -2
        best = np.argsort(-near, axis=1, kind="stable")[:, :k]
        values = np.take_along_axis(near, best, axis=1).ravel()
        asked = np.repeat(part["tag"].to_numpy(object), best.shape[1])
        found.append(np.array([asked, names[best.ravel()], values], object)[:, values > -2])
    tags, neighbours, similarities = np.concatenate(found, axis=1)
    return pd.DataFrame({"tag": pd.Series(tags, dtype=object), "neighbour": pd.Series(neighbours, dtype=object),
                         "similarity": similarities.astype(float)})


def compare_partners(neighbours: DataFrame, pairs: DataFrame) -> DataFrame:
    """``neighbours`` with ``n``, how often both tags were used together, and the ``overlap`` of their partners.

    ``pairs`` holds every stored pair once with its count.  The overlap is the
    number of shared partners over that of all partners of either tag.
    """
    sides = materialize(both_sides(pairs).select("tag", "partner", "n"), "tag-partners")
    degrees = sides.groupBy("tag").agg(F.count(F.lit(1)).alias("partners"))
    other = sides.select(F.col("tag").alias("neighbour"), "partner")
    shared = neighbours.select("tag", "neighbour").join(sides.select("tag", "partner"), "tag").join(
        other, ["neighbour", "partner"]).groupBy("tag", "neighbour").agg(F.count(F.lit(1)).alias("shared"))
    together = sides.withColumnRenamed("partner", "neighbour")
    found = (neighbours.join(shared, ["tag", "neighbour"], "left").join(together, ["tag", "neighbour"], "left")
             .join(degrees, "tag").join(degrees.toDF("neighbour", "others"), "neighbour"))
    both = F.coalesce("shared", F.lit(0))
    return found.select("tag", "rank", "neighbour", "similarity", F.coalesce("n", F.lit(0)).alias("n"),
                        (both / (F.col("partners") + F.col("others") - both)).alias("overlap"))


def cosine(a: str, b: str):
    """Cosine similarity of two vector columns."""
    dot = F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    na = F.sqrt(F.aggregate(F.transform(F.col(a), lambda x: x * x), F.lit(0.0), lambda s, x: s + x))
    nb = F.sqrt(F.aggregate(F.transform(F.col(b), lambda x: x * x), F.lit(0.0), lambda s, x: s + x))
    return dot / (na * nb)
