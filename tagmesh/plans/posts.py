"""Jobs over parsed tweets: messages, pairs, windowed counts and sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmesh.functions.tags import normalise_search_tag_py, tag_set
from tagmesh.functions.timecols import parse_bound_py
from tagmesh.operators import messages as msg
from tagmesh.operators import pairs, sketches, tagsets, trends
from tagmesh.operators.history import HistoryStore, scan_history
from tagmesh.operators.ranking import global_position
from tagmesh.sources.feeds import encode_messages
from tagmesh.sources.tables import fresh_dir, read_table


def tweets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tweets")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag messages of all tweets rows (re-deliveries included)."""
    return msg.tweet_messages(tweets(spark, data_dir))


def tweet_messages(spark, data_dir):
    """Valid tags lower-cased, tweets without a valid tag dropped."""
    return messages(spark, data_dir)


def extract_tags(spark, data_dir):
    """Raw hashtag texts per tweet, unchanged."""
    return msg.extract_tags(tweets(spark, data_dir))


def filter_valid_tags(spark, data_dir):
    """Every hashtag occurrence with the tag-pattern verdict."""
    return msg.tag_occurrences(tweets(spark, data_dir))


def normalized_tag_sets(spark, data_dir):
    """Each message's sorted, distinct, lower-cased tag set."""
    return msg.normalized_tag_sets(messages(spark, data_dir))


def drop_pairless(spark, data_dir):
    """Messages with at least two distinct tags."""
    return msg.drop_pairless(messages(spark, data_dir))


def explode_pairs(spark, data_dir):
    """One row per unordered tag pair per message."""
    return pairs.explode_pairs(messages(spark, data_dir))


def message_volume(spark, data_dir, window="1 second"):
    """Messages per tumbling window of post time."""
    return pairs.message_volume(messages(spark, data_dir), window)


def pair_counts(spark, data_dir, window="1 second"):
    """Messages per window holding each pair."""
    return pairs.pair_counts(messages(spark, data_dir), window)


def distinct_pair_count(spark, data_dir, window="1 second"):
    """Distinct pairs per window."""
    return pairs.distinct_pair_count(pair_counts(spark, data_dir, window))


def arrival_pair_counts(spark, data_dir, window="1 second"):
    """Pair counts placed by arrival time, as the live job sees them."""
    tw = tweets(spark, data_dir)
    m = msg.messages_from_raw_tags(
        tw.select("post_id", "arrived_at", F.col("entities.hashtags.text").alias("raw_tags"))
    )
    return pairs.pair_counts(m, window, time_col="arrived_at")


def publish_tag_messages(spark, data_dir, target: str | None = None):
    """Message-feed records; written as Parquet (post_id, value) under ``target``."""
    records = encode_messages(messages(spark, data_dir))
    target = target or fresh_dir(spark, "message_feed")
    records.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def cooccurring_tags_from_posts(spark, data_dir, tag="meraipa",
                                start=None, end=None):
    """Partners of a tag counted straight from tweets in ``[start, end)``; a missing bound is open."""
    t = normalise_search_tag_py(tag)
    m = messages(spark, data_dir).where("ts is not null")
    if start is not None:
        m = m.where(F.col("ts") >= F.lit(parse_bound_py(start)))
    if end is not None:
        m = m.where(F.col("ts") < F.lit(parse_bound_py(end)))
    sets = m.select(tag_set(F.col("tags")).alias("tags")).where(F.array_contains("tags", t))
    partners = sets.select(F.explode(F.array_remove("tags", t)).alias("tag"))
    totals = partners.groupBy("tag").agg(F.count(F.lit(1)).alias("n"))
    return global_position(totals, [F.col("n").desc(), F.col("tag").asc()], "rank")


def frequent_tag_sets(spark, data_dir, one_in=200):
    """Groups of tags that at least one in ``one_in`` posts use together."""
    return tagsets.frequent_tag_sets(tagsets.post_tag_sets(tweets(spark, data_dir)), one_in)


def trend_setters(spark, data_dir, k=10):
    """Accounts that use tag pairs before these are among a day's ``k`` most used."""
    return trends.trend_setters(tagsets.post_tag_sets(tweets(spark, data_dir)), k)


def approx_distinct_tags(spark, data_dir):
    """HyperLogLog++ distinct tags per hour."""
    return sketches.approx_distinct_tags(messages(spark, data_dir), "1 hour")


def approx_heavy_pairs(spark, data_dir, phi=0.001, epsilon=0.0001):
    """Daily heavy-hitter pairs."""
    return sketches.heavy_pairs(messages(spark, data_dir), phi, epsilon)


def approx_pair_counts(spark, data_dir, epsilon=0.0001):
    """Daily pair counts from a count-min sketch."""
    return sketches.count_min_pair_counts(messages(spark, data_dir), epsilon)


def backfill_pair_history(spark, data_dir, window="1 second",
                          written_at: dt.datetime | None = None, store_path: str | None = None):
    """Backfill a day-partitioned history table from tweets; returns what a reader then sees of it."""
    written_at = written_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    store = HistoryStore(spark, store_path or fresh_dir(spark, "pair_history")).create_if_absent()
    counts = pairs.pair_counts(messages(spark, data_dir), window)
    store.upsert(counts, written_at, organize=True)
    return scan_history(store.raw().where(F.col("written_at") == F.lit(written_at).cast("timestamp")))


def upsert_history(spark, data_dir, window="1 second",
                   written_at="2025-06-01T00:00:00Z", store_path: str | None = None):
    """Merge fresh pair counts from tweets into the stored history; return its current state.

    The stored table is read only; new rows are appended as new day
    partitions under ``store_path`` and win over older versions of a key.
    """
    base = read_table(spark, data_dir, "pair_history")
    store = HistoryStore(spark, store_path or fresh_dir(spark, "pair_history_merge"), base).create_if_absent()
    store.upsert(pairs.pair_counts(messages(spark, data_dir), window), written_at, organize=True)
    return store.current()


# Reference SQL (DuckDB) stating what the message and pair queries return,
# written independently of the Spark plan: pairs come from a self-join on
# the message instead of array functions.  Used by the test suite.
TWEET_MESSAGES_SQL = r"""
WITH src AS (
  SELECT post_id, ts, entities.hashtags AS h FROM tweets
  WHERE entities IS NOT NULL AND entities.hashtags IS NOT NULL
    AND len(list_filter(entities.hashtags, lambda e: e.text IS NULL)) = 0
)
SELECT post_id, ts,
       list_transform(list_filter(h, lambda e: regexp_full_match(e.text, '[A-Za-z0-9_-]*\n?')),
                      lambda e: lower(e.text)) AS tags
FROM src
WHERE len(list_filter(h, lambda e: regexp_full_match(e.text, '[A-Za-z0-9_-]*\n?'))) > 0
"""

MESSAGE_VOLUME_SQL = r"""
WITH m AS (""" + TWEET_MESSAGES_SQL + r""")
SELECT to_timestamp((epoch_us(ts) - (epoch_us(ts) % 1000000)) // 1000000) AS window_start,
       count(*) AS n_messages
FROM m WHERE ts IS NOT NULL GROUP BY 1
"""

PAIR_COUNTS_SQL = r"""
WITH m AS (""" + TWEET_MESSAGES_SQL + r"""),
s AS (SELECT row_number() OVER () AS mid,
             to_timestamp((epoch_us(ts) - (epoch_us(ts) % 1000000)) // 1000000) AS window_start,
             list_distinct(tags) AS tags
      FROM m WHERE ts IS NOT NULL),
u AS (SELECT mid, window_start, unnest(tags) AS tag FROM s)
SELECT a.window_start, a.tag AS tag_a, b.tag AS tag_b, count(*) AS n
FROM u a JOIN u b ON a.mid = b.mid AND a.tag < b.tag
GROUP BY 1, 2, 3
"""

DISTINCT_PAIR_COUNT_SQL = r"""
SELECT window_start, count(*) AS n_pairs FROM (""" + PAIR_COUNTS_SQL + r""") GROUP BY window_start
"""
