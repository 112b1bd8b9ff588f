"""Co-occurrence searches over the pair history.

Every search filters the raw history on key columns (tag, window range and
the matching ``day`` partitions) *before* versions are resolved, which is
equivalent because resolution groups by those same keys, and lets the
filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.tags import canonical_pair, normalise_search_tag_py
from tagmesh.functions.timecols import days_between, parse_bound_py, utc_day
from tagmesh.operators.history import current_rows
from tagmesh.operators.ranking import global_position, global_top, top_within

def partner_order() -> list[Column]:
    """Largest total first, then tag ascending."""
    return [F.col("n").desc(), F.col("tag").asc()]


def in_range(history: DataFrame, start=None, end=None) -> DataFrame:
    """Rows with ``start <= window_start <= end`` (bounds inclusive, optional).

    Also bounds ``day`` so a day-partitioned store prunes whole partitions.
    """
    s = parse_bound_py(start) if start is not None else None
    e = parse_bound_py(end) if end is not None else None
    cond = F.lit(True)
    lo, hi = days_between(s, e)
    if s is not None:
        cond = cond & (F.col("window_start") >= F.lit(s))
    if e is not None:
        cond = cond & (F.col("window_start") <= F.lit(e))
    if "day" in history.columns:
        if lo is not None:
            cond = cond & (F.col("day") >= F.lit(lo))
        if hi is not None:
            cond = cond & (F.col("day") <= F.lit(hi))
    return history.where(cond)


def rank_partners(partners: DataFrame) -> DataFrame:
    """Number partners by total descending, then tag ascending."""
    return global_position(partners, partner_order(), "rank")


def _ranked_partners(rows: DataFrame, partner: Column) -> DataFrame:
    totals = rows.groupBy(partner.alias("tag")).agg(F.sum("n").cast("bigint").alias("n"))
    return rank_partners(totals)


def search_partners(history: DataFrame, tag: str, start, end) -> DataFrame:
    """The search as coded: partners stored after ``tag`` (exact match on tag_a)."""
    rows = in_range(history.where(F.col("tag_a") == F.lit(tag)), start, end)
    cur = current_rows(rows)
    return _ranked_partners(cur, F.col("tag_b")).select("tag", "n", "rank")


def cooccurring_tags(history: DataFrame, tag: str, start, end) -> DataFrame:
    """Every partner of a tag on either side of the stored pair, normalised tag."""
    t = normalise_search_tag_py(tag)
    rows = in_range(history.where((F.col("tag_a") == t) | (F.col("tag_b") == t)), start, end)
    cur = current_rows(rows)
    partner = F.when(F.col("tag_a") == t, F.col("tag_b")).otherwise(F.col("tag_a"))
    return _ranked_partners(cur, partner).select("tag", "n", "rank")


def pair_timeline(history: DataFrame, x: str, y: str, start=None, end=None) -> DataFrame:
    """One pair's current counts, newest first, numbered by ``position``."""
    a, b = canonical_pair(F.lit(x), F.lit(y))
    rows = in_range(history.where((F.col("tag_a") == a) & (F.col("tag_b") == b) & (a != b)), start, end)
    cur = current_rows(rows)
    return global_position(cur.select("window_start", "n"), [F.col("window_start").desc()], "position")


def history_in_range(history: DataFrame, start: str, end: str) -> DataFrame:
    """Current rows whose window lies in ``[start, end]``, bounds given as text."""
    parse_bound_py(start), parse_bound_py(end)  # an unparseable bound is an error
    cur = current_rows(in_range(history, start, end))
    return cur.select("window_start", "tag_a", "tag_b", "n", utc_day(F.col("window_start")).alias("day"))


def filter_anchor(history: DataFrame, tag: str) -> DataFrame:
    """Current rows whose first tag is exactly ``tag``."""
    return current_rows(history.where(F.col("tag_a") == F.lit(tag))).select(
        "window_start", "tag_a", "tag_b", "n"
    )


def partner_totals(history: DataFrame) -> DataFrame:
    """Per stored pair across all windows: total n and number of windows."""
    return current_rows(history).groupBy("tag_a", "tag_b").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_windows")
    )


def _pair_sums(history: DataFrame, start, end) -> DataFrame:
    """Each pair's summed current count over the range."""
    cur = current_rows(in_range(history, start, end))
    return cur.groupBy("tag_a", "tag_b").agg(F.sum("n").cast("bigint").alias("n"))


def both_sides(cur: DataFrame) -> DataFrame:
    """Each pair row as two directed rows ``(tag, partner, n)``."""
    sides = F.array(
        F.struct(F.col("tag_a").alias("tag"), F.col("tag_b").alias("partner")),
        F.struct(F.col("tag_b").alias("tag"), F.col("tag_a").alias("partner")),
    )
    return cur.select(F.explode(sides).alias("s"), "n").select("s.tag", "s.partner", "n")


def top_partners_all_tags(history: DataFrame, start, end, k: int = 5) -> DataFrame:
    """For every tag, its ``k`` strongest partners over the range."""
    return top_within(both_sides(_pair_sums(history, start, end)), ["tag"], [F.col("n").desc(), F.col("partner").asc()], k).select(
        "tag", "rank", "partner", "n"
    )


def tag_partner_counts(history: DataFrame, start, end) -> DataFrame:
    """Per tag: distinct partners and summed co-occurrence over the range."""
    return both_sides(_pair_sums(history, start, end)).groupBy("tag").agg(
        F.count(F.lit(1)).alias("n_partners"), F.sum("n").cast("bigint").alias("n")
    )


def global_top_pairs(history: DataFrame, start, end, k: int = 100) -> DataFrame:
    """The ``k`` pairs with the largest summed count over the range."""
    order = [F.col("n").desc(), F.col("tag_a").asc(), F.col("tag_b").asc()]
    return global_top(_pair_sums(history, start, end), order, k).select("rank", "tag_a", "tag_b", "n")
