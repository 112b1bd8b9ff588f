"""Jobs over the stored pair history: reads, retention, rankings, searches, graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmesh.functions.timecols import utc_day
from tagmesh.operators import history as hist
from tagmesh.operators import ranking, search, sketches
from tagmesh.operators.components import components_with_stats
from tagmesh.sources.feeds import PAIRS_TOPIC, encode_ranked_pairs, quarantined_feeds
from tagmesh.sources.tables import fresh_dir, materialize, read_table

# Searches cover the whole stored history unless they are given bounds.
SEARCH_TAG = "meraipa"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "pair_history")


def current(spark, data_dir) -> DataFrame:
    return hist.current_rows(history(spark, data_dir))


def scan_history(spark, data_dir):
    """Current stored counts: last write wins per key."""
    return hist.scan_history(history(spark, data_dir))


def expire_history(spark, data_dir, as_of="2025-03-01T00:00:00Z"):
    """Current counts alive at ``as_of`` under 90-day retention."""
    return hist.expire_history(history(spark, data_dir), as_of).select(
        "window_start", "tag_a", "tag_b", "n", "written_at"
    )


def history_as_of(spark, data_dir, t="2025-03-15T00:00:00Z"):
    """The store as seen at ``t``."""
    return hist.history_as_of(history(spark, data_dir), t).select(
        "window_start", "tag_a", "tag_b", "n", "written_at"
    )


def rollup_history(spark, data_dir, window="1 day"):
    """Per-second counts rolled up to ``window``."""
    return hist.rollup_history(history(spark, data_dir), window)


def daily_top_pairs(spark, data_dir, k=10):
    """The ``k`` strongest pairs of each UTC day."""
    daily = hist.rollup_history(history(spark, data_dir), "1 day")
    top = ranking.top_within(daily, ["window_start"], ranking.pair_order(), k)
    return top.select(utc_day(F.col("window_start")).alias("day"), "rank", "tag_a", "tag_b", "n")


def rising_pairs(spark, data_dir, k=10):
    """The pairs growing fastest against their own past week, per day."""
    return hist.rising_pairs(history(spark, data_dir), k)


def rank_pairs(spark, data_dir):
    """All pairs of each window ranked."""
    return ranking.rank_pairs(current(spark, data_dir).select("window_start", "tag_a", "tag_b", "n"))


def trending_pairs(spark, data_dir, k=5):
    """Top ``k`` pairs per window."""
    return ranking.trending_pairs(current(spark, data_dir).select("window_start", "tag_a", "tag_b", "n"), k)


def global_top_pairs(spark, data_dir, start=None, end=None, k=100):
    """Most frequent pairs over the range."""
    return search.global_top_pairs(history(spark, data_dir), start, end, k)


def encode_feed(spark, data_dir):
    """Ranked stored pairs as JSON feed records."""
    return encode_ranked_pairs(rank_pairs(spark, data_dir))


def compact_pair_history(spark, data_dir, as_of="2025-03-01T00:00:00Z", target: str | None = None):
    """Resolve versions, drop expired rows, write survivors to a new location."""
    target = target or fresh_dir(spark, "pair_history_compacted")
    return hist.compact_history(history(spark, data_dir), as_of, target).select(
        "window_start", "tag_a", "tag_b", "n", "written_at", "day"
    )


def repair_history_from_feeds(spark, data_dir, store_path: str | None = None, quarantine: str | None = None):
    """Restore counts that only the pair feed still has; undecodable feed records go to ``quarantine``.

    The stored table is only read; restored rows are appended under ``store_path``.
    """
    records = read_table(spark, data_dir, "feed_records")
    quarantined_feeds(records.where(F.col("topic") == PAIRS_TOPIC)).write.parquet(
        quarantine or fresh_dir(spark, "feed_quarantine"))
    path = store_path or fresh_dir(spark, "pair_history_repair")
    return hist.repair_from_feed(hist.HistoryStore(spark, path, history(spark, data_dir)).create_if_absent(), records)


def search_partners(spark, data_dir, tag=SEARCH_TAG, start=None, end=None):
    """Partners stored after ``tag``, as the coded search."""
    return search.search_partners(history(spark, data_dir), tag, start, end)


def cooccurring_tags(spark, data_dir, tag="#Meraipa", start=None, end=None):
    """Partners of a normalised tag on either side of the pair."""
    return search.cooccurring_tags(history(spark, data_dir), tag, start, end)


def pair_timeline(spark, data_dir, x="sotre", y="meraipa", start=None, end=None):
    """One pair's counts, newest first."""
    return search.pair_timeline(history(spark, data_dir), x, y, start, end)


def history_in_range(spark, data_dir, start="2025-01-01", end="2025-02-01 12:00"):
    """Current rows in a text-given range."""
    return search.history_in_range(history(spark, data_dir), start, end)


def filter_anchor(spark, data_dir, tag=SEARCH_TAG):
    """Current rows with ``tag_a`` exactly ``tag``."""
    return search.filter_anchor(history(spark, data_dir), tag)


def partner_totals(spark, data_dir):
    """Total count and window count per stored pair."""
    return search.partner_totals(history(spark, data_dir))


def top_partners_all_tags(spark, data_dir, start=None, end=None, k=5):
    """Every tag's ``k`` strongest partners."""
    return search.top_partners_all_tags(history(spark, data_dir), start, end, k)


def tag_partner_counts(spark, data_dir, start=None, end=None):
    """Distinct partners and total co-occurrence per tag."""
    return search.tag_partner_counts(history(spark, data_dir), start, end)


def approx_partner_counts(spark, data_dir):
    """Distinct partners per tag over the whole history."""
    return sketches.partner_counts(history(spark, data_dir))


def trending_clusters(spark, data_dir, k=5, min_count=1):
    """Per window: connected groups of the top-``k`` pairs."""
    ranked = current(spark, data_dir).select("window_start", "tag_a", "tag_b", "n")
    edges = ranking.top_within(ranked, ["window_start"], ranking.pair_order(), k).where(
        F.col("n") >= min_count
    )
    comps = components_with_stats(edges, group=["window_start"])
    return comps.select(
        "window_start", "tag", F.col("component").alias("cluster_id"),
        F.col("size").alias("cluster_size"), F.col("weight").alias("cluster_weight"),
    )


def tag_components(spark, data_dir, start=None, end=None, min_count=2):
    """Connected groups of the whole co-occurrence graph over the range."""
    cur = hist.current_rows(search.in_range(history(spark, data_dir), start, end))
    edges = cur.groupBy("tag_a", "tag_b").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)
    comps = components_with_stats(edges)
    return comps.select("tag", "component", "size", "weight")


def tag_embeddings(spark, data_dir, rank=8):
    """A learned vector per tag; tags used together lie close together."""
    from tagmesh.operators.embeddings import learn_tag_vectors

    return learn_tag_vectors(current(spark, data_dir), rank=rank)


def tag_neighbours(spark, data_dir, k=10, rank=8, vectors: str | None = None):
    """Each tag's ``k`` nearest tags by learned vector; the vectors are written under ``vectors``."""
    from tagmesh.operators import embeddings

    pairs = current(spark, data_dir).groupBy("tag_a", "tag_b").agg(F.sum("n").alias("n"))
    pairs = materialize(pairs, "pair-totals")
    path = vectors or fresh_dir(spark, "tag_vectors")
    embeddings.learn_tag_vectors(pairs, rank=rank).write.parquet(path)
    return embeddings.compare_partners(embeddings.nearest_tags(spark.read.parquet(path), k), pairs)


# Reference SQL (DuckDB) for the history reads and searches with the default
# parameters above; versions are resolved with a window function instead of
# the packed max() of the Spark plan.  Used by the test suite.
CURRENT_HISTORY_SQL = r"""
SELECT window_start, tag_a, tag_b, n, written_at FROM pair_history
QUALIFY row_number() OVER (PARTITION BY window_start, tag_a, tag_b ORDER BY written_at DESC, n DESC) = 1
"""

SCAN_HISTORY_SQL = r"""
SELECT window_start, tag_a, tag_b, n, written_at, CAST(timezone('UTC', window_start) AS DATE) AS day
FROM (""" + CURRENT_HISTORY_SQL + r""")
"""

RANK_PAIRS_SQL = r"""
SELECT window_start, tag_a, tag_b, n,
       row_number() OVER (PARTITION BY window_start ORDER BY n DESC, tag_a, tag_b) AS rank
FROM (""" + CURRENT_HISTORY_SQL + r""")
"""

SEARCH_PARTNERS_SQL = r"""
SELECT tag_b AS tag, CAST(sum(n) AS BIGINT) AS n,
       row_number() OVER (ORDER BY sum(n) DESC, tag_b) AS rank
FROM (""" + CURRENT_HISTORY_SQL + r""")
WHERE tag_a = 'meraipa'
GROUP BY tag_b
"""

COOCCURRING_TAGS_SQL = r"""
SELECT tag, CAST(sum(n) AS BIGINT) AS n, row_number() OVER (ORDER BY sum(n) DESC, tag) AS rank
FROM (SELECT CASE WHEN tag_a = 'meraipa' THEN tag_b ELSE tag_a END AS tag, n
      FROM (""" + CURRENT_HISTORY_SQL + r""")
      WHERE (tag_a = 'meraipa' OR tag_b = 'meraipa'))
GROUP BY tag
"""

EXPIRE_HISTORY_SQL = r"""
SELECT * FROM (""" + CURRENT_HISTORY_SQL + r""")
WHERE TIMESTAMPTZ '2025-03-01 00:00:00+00' < written_at + INTERVAL 7776000 SECOND
"""

TRENDING_PAIRS_SQL = r"""
SELECT * FROM (""" + RANK_PAIRS_SQL + r""") WHERE rank <= 5
"""

PARTNER_TOTALS_SQL = r"""
SELECT tag_a, tag_b, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_windows
FROM (""" + CURRENT_HISTORY_SQL + r""") GROUP BY tag_a, tag_b
"""

ROLLUP_HISTORY_SQL = r"""
SELECT to_timestamp((epoch_us(window_start) - (epoch_us(window_start) % 86400000000)) // 1000000) AS window_start,
       tag_a, tag_b, CAST(sum(n) AS BIGINT) AS n, count(*) AS n_windows
FROM (""" + CURRENT_HISTORY_SQL + r""") GROUP BY 1, 2, 3
"""

HISTORY_AS_OF_SQL = r"""
SELECT window_start, tag_a, tag_b, n, written_at FROM pair_history
WHERE written_at <= TIMESTAMPTZ '2025-03-15 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY window_start, tag_a, tag_b ORDER BY written_at DESC, n DESC) = 1
   AND TIMESTAMPTZ '2025-03-15 00:00:00+00' < written_at + INTERVAL 7776000 SECOND
"""
