"""Pair explosion and per-window counting.

Pairs are built inside each row with higher-order array functions (no
self-join, no Python); counting is a two-phase hash aggregate, so a hot pair
is combined map-side before the shuffle and never lands in one task whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.tags import tag_pairs, tag_set
from tagmesh.functions.timecols import window_start


def explode_pairs(messages: DataFrame, keep=("post_id", "ts")) -> DataFrame:
    """One row per unordered pair of distinct tags per message (``tag_a < tag_b``)."""
    keep = list(keep)
    # The tag set is projected once and referenced by name, so the pairing
    # lambdas do not each recompute the sort.
    sets = messages.select(*keep, tag_set(F.col("tags")).alias("__set"))
    return sets.select(*keep, F.inline(tag_pairs(F.col("__set"))))


def pair_counts(messages: DataFrame, window="1 second", time_col: str = "ts") -> DataFrame:
    """``(window_start, tag_a, tag_b, n)``: messages per window holding each pair."""
    timed = messages.where(F.col(time_col).isNotNull()).select(
        window_start(F.col(time_col), window).alias("window_start"), "tags"
    )
    return (
        explode_pairs(timed, keep=("window_start",))
        .groupBy("window_start", "tag_a", "tag_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def message_volume(messages: DataFrame, window="1 second", time_col: str = "ts") -> DataFrame:
    """``(window_start, n_messages)`` for windows with at least one message."""
    return (
        messages.where(F.col(time_col).isNotNull())
        .groupBy(window_start(F.col(time_col), window).alias("window_start"))
        .agg(F.count(F.lit(1)).alias("n_messages"))
    )


def distinct_pair_count(counts: DataFrame) -> DataFrame:
    """``(window_start, n_pairs)``: distinct pairs per window of a counts table."""
    return counts.groupBy("window_start").agg(F.count(F.lit(1)).alias("n_pairs"))
