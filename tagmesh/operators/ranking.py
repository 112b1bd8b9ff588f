"""Ranking and top-k with a deterministic tie order.

Per-group ranks use ``row_number`` over the group; a ``rank <= k`` filter is
planned as a partial ``WindowGroupLimit`` before the shuffle, so a group's
rows are cut to k per task before they meet.  Whole-table positions use a
distributed sort plus per-partition offsets rather than a one-task window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagmesh.sources.tables import materialize


def pair_order() -> list[Column]:
    """Strongest first, then tags ascending by code point."""
    return [F.col("n").desc(), F.col("tag_a").asc(), F.col("tag_b").asc()]


def rank_within(df: DataFrame, group: list[str], order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1, 2, ... per group in ``order``."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("bigint"))


def top_within(df: DataFrame, group: list[str], order: list[Column], k: int | None,
               name: str = "rank") -> DataFrame:
    """Rows with rank <= k per group (all rows when ``k`` is None)."""
    ranked = rank_within(df, group, order, name)
    return ranked if k is None else ranked.where(F.col(name) <= k)


def rank_pairs(counts: DataFrame) -> DataFrame:
    """Rank each window's pairs by n descending, then tag_a, tag_b."""
    return rank_within(counts, ["window_start"], pair_order())


def trending_pairs(counts: DataFrame, k: int | None = 5) -> DataFrame:
    """The top ``k`` pairs of every window (ranks as :func:`rank_pairs`)."""
    return top_within(counts, ["window_start"], pair_order(), k)


def global_top(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of the whole table in ``order``, numbered from 1.

    The limit runs as a distributed take-ordered; only ``k`` rows are ranked.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("bigint"))


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """Number all rows 1..N in ``order`` without pulling them into one task.

    The rows are range-partitioned and sorted; each partition's row count
    gives it an offset (one small row per partition), and a row's position is
    its offset plus its index inside the partition.  ``order`` must be a
    total order for the result to be deterministic.
    """
    sorted_df = df.orderBy(*order).withColumn("__pid", F.spark_partition_id()).withColumn(
        "__mid", F.monotonically_increasing_id()
    )
    # Write the numbered rows once so the partition ids and row ids are fixed
    # before they are counted and joined.
    sorted_df = materialize(sorted_df, "positions")
    sizes = sorted_df.groupBy("__pid").agg(F.count(F.lit(1)).alias("__cnt"), F.min("__mid").alias("__first"))
    offsets = sizes.withColumn(
        "__off",
        F.coalesce(
            F.sum("__cnt").over(Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("__pid", "__off", "__first")
    out = sorted_df.join(F.broadcast(offsets), "__pid")
    return out.withColumn(
        name, (F.col("__off") + F.col("__mid") - F.col("__first") + 1).cast("bigint")
    ).drop("__pid", "__mid", "__off", "__first")
