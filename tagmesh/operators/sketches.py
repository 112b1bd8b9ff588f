"""Approximate and bounded-memory summaries of tag and pair streams.

All summaries are mergeable aggregates, so Spark builds them map-side and
merges partial results after the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.timecols import utc_day, window_start
from tagmesh.operators.pairs import explode_pairs
from tagmesh.operators.search import both_sides


def approx_distinct_tags(messages: DataFrame, window="1 hour", rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct lower-cased tags per window."""
    tags = messages.where(F.col("ts").isNotNull()).select(
        window_start(F.col("ts"), window).alias("window_start"), F.explode("tags").alias("tag")
    )
    return tags.groupBy("window_start").agg(F.approx_count_distinct(F.lower("tag"), rsd).alias("n_tags"))


def _day_occurrences(messages: DataFrame) -> DataFrame:
    dated = messages.where(F.col("ts").isNotNull()).select(
        window_start(F.col("ts"), "1 day").alias("window_start"), "tags"
    )
    return explode_pairs(dated, keep=("window_start",))


def count_min_pair_counts(messages: DataFrame, epsilon: float = 1e-4, depth: int = 5) -> DataFrame:
    """Daily pair counts estimated from a count-min sketch.

    The sketch has ``depth`` rows of ``ceil(e / epsilon)`` counters per day;
    each pair occurrence adds one to a counter per row (chosen by seeded
    xxhash64).  A pair's estimate is the smallest of its counters, so it
    never undercounts and exceeds the true count by more than ``epsilon``
    times the day's pair occurrences with probability at most ``e^-depth``.
    Output: one row per day and pair seen, ``(window_start, tag_a, tag_b, n)``.
    """
    width = math.ceil(math.e / epsilon)
    # Counted first, so a pair reaches the sketch once a day, not at each occurrence.
    counts = _day_occurrences(messages).groupBy("window_start", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
    rows = F.explode(F.sequence(F.lit(0), F.lit(depth - 1))).alias("row")
    bucket = F.pmod(F.xxhash64("row", "tag_a", "tag_b"), F.lit(width))
    probes = counts.select("*", rows).withColumn("bucket", bucket)
    sketch = probes.groupBy("window_start", "row", "bucket").agg(F.sum("n").alias("cell"))
    return (
        probes.drop("n").join(sketch, ["window_start", "row", "bucket"])
        .groupBy("window_start", "tag_a", "tag_b")
        .agg(F.min("cell").alias("n"))
    )


def heavy_pairs(messages: DataFrame, phi: float = 0.001, epsilon: float = 1e-4) -> DataFrame:
    """Pairs holding at least ``phi`` of a day's pair occurrences.

    Counts are exact partial aggregates (combined in each task before the
    shuffle), so every pair at or above ``phi * N`` is reported and nothing
    below it; the estimate error is zero, inside the ``epsilon * N`` bound.
    """
    del epsilon  # exact counts meet any error bound
    occ = _day_occurrences(messages).withColumn("day", utc_day(F.col("window_start")))
    counts = occ.groupBy("day", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
    totals = counts.groupBy("day").agg(F.sum("n").alias("total"))
    # One row per UTC day (a year of data is 365 rows), so the broadcast stays
    # small however many pairs a day holds.
    return counts.join(F.broadcast(totals), "day").where(
        F.col("n") >= F.lit(phi) * F.col("total")
    ).select("day", "tag_a", "tag_b", "n")


def partner_counts(history: DataFrame) -> DataFrame:
    """Distinct partners per tag over the whole history, exactly.

    A stored key never goes away, so the distinct pairs need no resolved
    counts; each is mirrored after that and counted per tag, which takes one
    pass and one number of state per tag.
    """
    pairs = history.where("tag_a <> tag_b").select("tag_a", "tag_b").distinct()
    return both_sides(pairs.withColumn("n", F.lit(1))).groupBy("tag").agg(F.count(F.lit(1)).alias("n_partners"))
