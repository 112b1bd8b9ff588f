"""What the live dashboard shows, computed from the result feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.timecols import duration_seconds, window_start
from tagmesh.operators.ranking import global_position, rank_within


def latest_volume(volume: DataFrame) -> DataFrame:
    """One row: the largest window_start and its largest n_messages."""
    return volume.orderBy(F.col("window_start").desc(), F.col("n_messages").desc()).limit(1)


def one_per_rank(trending: DataFrame) -> DataFrame:
    """Drop repeated trending records: one row per window and rank."""
    first = F.min(F.struct("tag_a", "tag_b", "n"))
    return trending.groupBy("window_start", "rank").agg(first.alias("p")).select(
        "window_start", "rank", "p.tag_a", "p.tag_b", "p.n"
    )


def _latest_window(df: DataFrame) -> DataFrame:
    """One row (a global aggregate), so joining it as a broadcast is always safe."""
    return df.agg(F.max("window_start").alias("window_start"))


def latest_trending(trending: DataFrame, k: int = 3) -> DataFrame:
    """The latest window's top ``k`` pairs, weakest first (``position`` 1)."""
    latest = trending.join(F.broadcast(_latest_window(trending)), "window_start")
    top = one_per_rank(latest.where(F.col("rank") <= k))
    return rank_within(top, [], [F.col("rank").desc()], "position").select(
        "window_start", "position", "rank", "tag_a", "tag_b", "n"
    )


def trending_log(trending: DataFrame, k: int = 3) -> DataFrame:
    """Every window's top ``k`` as labelled ticker lines, newest and strongest first."""
    rows = one_per_rank(trending.where(F.col("rank") <= k))
    label = F.format_string("[ %s, %s ]   %d", "tag_a", "tag_b", "n")
    labelled = rows.select("window_start", "rank", label.alias("label"))
    ranked = global_position(labelled, [F.col("window_start").desc(), F.col("rank").asc()])
    return ranked.select("position", "window_start", "rank", "label")


def throughput_series(volume: DataFrame, window="1 minute") -> DataFrame:
    """Messages and messages per second per window, idle windows as zero.

    A repeated window_start counts once with its largest n_messages.  The
    time spine is built in two steps, days first and then the windows of
    each day, so it is generated in parallel instead of in one task.
    """
    secs = duration_seconds(window)
    if 86400 % secs:
        raise ValueError("the window must divide a day")
    per_record = volume.groupBy("window_start").agg(F.max("n_messages").alias("n_messages"))
    sums = per_record.groupBy(window_start(F.col("window_start"), secs).alias("window_start")).agg(
        F.sum("n_messages").cast("bigint").alias("n_messages")
    )
    bounds = sums.agg(F.min("window_start").alias("lo"), F.max("window_start").alias("hi"))
    day_us = 86_400_000_000
    days = bounds.select(
        F.explode(F.sequence(
            F.floor(F.unix_micros("lo") / day_us).cast("bigint"), F.floor(F.unix_micros("hi") / day_us).cast("bigint")
        )).alias("d"),
        "lo", "hi",
    ).repartition("d")
    spine = days.select(
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(86400 // secs - 1).cast("bigint"))).alias("i"), "d", "lo", "hi"
    ).select(
        F.timestamp_micros(F.col("d") * day_us + F.col("i") * (secs * 1_000_000)).alias("window_start"),
        "lo", "hi",
    ).where((F.col("window_start") >= F.col("lo")) & (F.col("window_start") <= F.col("hi")))
    series = spine.select("window_start").join(sums, "window_start", "left")
    n = F.coalesce(F.col("n_messages"), F.lit(0)).cast("bigint")
    return series.select("window_start", n.alias("n_messages"), (n / F.lit(float(secs))).alias("per_second"))


def dashboard_snapshot(volume: DataFrame, trending: DataFrame, k: int = 3) -> DataFrame:
    """One row: latest window, its message count and top ``k`` pairs weakest first."""
    latest = volume.join(F.broadcast(_latest_window(volume)), "window_start").groupBy("window_start").agg(
        F.max("n_messages").alias("n_messages")
    )
    top = one_per_rank(
        trending.join(F.broadcast(latest.select("window_start")), "window_start").where(F.col("rank") <= k)
    )
    listed = top.groupBy("window_start").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("rank")).alias("o"), "tag_a", "tag_b", "n"))).alias("l")
    ).select("window_start", F.transform("l", lambda s: F.struct(s["tag_a"].alias("tag_a"), s["tag_b"].alias("tag_b"), s["n"].alias("n"))).alias("top"))
    empty = F.array().cast("array<struct<tag_a:string,tag_b:string,n:bigint>>")
    return latest.join(listed, "window_start", "left").select(
        "window_start", "n_messages", F.coalesce("top", empty).alias("top")
    )
