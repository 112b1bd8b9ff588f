"""Where trends start: accounts that use tag pairs before they trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.timecols import utc_day
from tagmesh.operators.pairs import explode_pairs
from tagmesh.operators.ranking import global_position, pair_order, top_within
from tagmesh.sources.tables import materialize


def trend_days(daily_posts: DataFrame, k: int = 10) -> DataFrame:
    """``(tag_a, tag_b, trend_day)``: the first day on which a pair is among its day's ``k`` most used.

    ``daily_posts`` holds ``(day, tags)``, one row per post.
    """
    counts = explode_pairs(daily_posts, keep=("day",)).groupBy("day", "tag_a", "tag_b").agg(F.count(F.lit(1)).alias("n"))
    return top_within(counts, ["day"], pair_order(), k).groupBy("tag_a", "tag_b").agg(F.min("day").alias("trend_day"))


def trend_setters(posts: DataFrame, k: int = 10) -> DataFrame:
    """``(author_id, n_early, n_used, rank)``: authors who used a pair on a day before it first trended.

    ``posts`` has one row per post: ``author_id``, ``ts`` and ``tags``.
    ``n_early`` counts such pairs, ``n_used`` all pairs of the author that
    trend at some time.  Posts without a time or an author tell nothing about
    who was first; the former are left out, the latter only count towards
    trends.
    """
    daily = materialize(posts.where("ts is not null").select("author_id", utc_day(F.col("ts")).alias("day"), "tags"), "daily-posts")
    # At most k pairs a day trend.  Stored, their size is known, so Spark sends
    # them to every task if they are few and splits hot pairs if they are not.
    trends = materialize(trend_days(daily, k), "trend-days")
    used = explode_pairs(daily.where("author_id is not null"), keep=("author_id", "day")).join(trends, ["tag_a", "tag_b"])
    first = used.groupBy("author_id", "tag_a", "tag_b").agg((F.min("day") < F.min("trend_day")).alias("early"))
    authors = first.groupBy("author_id").agg(F.count_if("early").alias("n_early"), F.count(F.lit(1)).alias("n_used"))
    return global_position(authors.where("n_early > 0"), [F.col("n_early").desc(), F.col("author_id").asc()], "rank")
