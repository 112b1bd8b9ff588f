"""The result feeds: volume (batch_count), all ranked pairs (groups_count)
and trending pairs (trending_tags_pair), as JSON records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.jsonvalues import get, is_integer, is_string, iso_timestamp, with_single_object
from tagmesh.functions.timecols import iso_utc

VOLUME_TOPIC = "batch_count"
PAIRS_TOPIC = "groups_count"
TRENDING_TOPIC = "trending_tags_pair"
MESSAGES_TOPIC = "twitter_stream"


def decode_feeds(feed_records: DataFrame) -> DataFrame:
    """Decode feed records; ``decoded`` is false for records in no expected form.

    Output: topic, partition, offset, timestamp (if there is one), value,
    decoded, window_start, n_messages (volume), tag_a, tag_b, n, rank (pairs).
    """
    ws = iso_timestamp(get(F.col("__v"), "$.window_start", "string"))
    n_messages = get(F.col("__v"), "$.n_messages")
    n, rank = get(F.col("__v"), "$.n"), get(F.col("__v"), "$.rank")
    tag_a, tag_b = get(F.col("__v"), "$.tag_a"), get(F.col("__v"), "$.tag_b")
    is_volume = F.col("topic") == VOLUME_TOPIC
    is_pair = F.col("topic").isin(PAIRS_TOPIC, TRENDING_TOPIC)
    volume_ok = is_volume & ws.isNotNull() & is_integer(n_messages)
    pair_ok = is_pair & ws.isNotNull() & is_string(tag_a) & is_string(tag_b) & is_integer(n) & is_integer(rank)
    staged = with_single_object(feed_records, F.col("value"), readable="__ok")
    decoded = staged["__ok"] & (volume_ok | pair_ok)
    return staged.select(
        "topic", "partition", "offset", *[c for c in feed_records.columns if c == "timestamp"], "value",
        F.coalesce(decoded, F.lit(False)).alias("decoded"),
        F.when(decoded, ws).alias("window_start"),
        F.when(decoded & is_volume, get(F.col("__v"), "$.n_messages", "bigint")).alias("n_messages"),
        F.when(decoded & is_pair, get(F.col("__v"), "$.tag_a", "string")).alias("tag_a"),
        F.when(decoded & is_pair, get(F.col("__v"), "$.tag_b", "string")).alias("tag_b"),
        F.when(decoded & is_pair, get(F.col("__v"), "$.n", "bigint")).alias("n"),
        F.when(decoded & is_pair, get(F.col("__v"), "$.rank", "bigint")).alias("rank"),
    )


def decoded_feeds(feed_records: DataFrame) -> DataFrame:
    """Decoded records only, keyed by topic, partition and offset."""
    return decode_feeds(feed_records).where("decoded").drop("decoded", "value")


def quarantined_feeds(feed_records: DataFrame) -> DataFrame:
    """Records that did not decode, with their raw value."""
    return decode_feeds(feed_records).where(~F.col("decoded")).select("topic", "partition", "offset", "value")


def volume_records(feed_records: DataFrame) -> DataFrame:
    """Decoded volume records ``(window_start, n_messages)``."""
    return decoded_feeds(feed_records).where(F.col("topic") == VOLUME_TOPIC).select("window_start", "n_messages")


def trending_records(feed_records: DataFrame) -> DataFrame:
    """Decoded trending records ``(window_start, rank, tag_a, tag_b, n)``."""
    return decoded_feeds(feed_records).where(F.col("topic") == TRENDING_TOPIC).select(
        "window_start", "rank", "tag_a", "tag_b", "n"
    )


def ranked_pair_json():
    """JSON of a ranked pair: window_start (ISO UTC), tag_a, tag_b, n, rank."""
    return F.to_json(F.struct(
        iso_utc(F.col("window_start")).alias("window_start"), "tag_a", "tag_b",
        F.col("n").cast("bigint").alias("n"), F.col("rank").cast("bigint").alias("rank"),
    ))


def volume_json(n_messages: str = "n_messages"):
    """JSON of a window's message count: window_start (ISO UTC), n_messages."""
    return F.to_json(F.struct(
        iso_utc(F.col("window_start")).alias("window_start"),
        F.col(n_messages).cast("bigint").alias("n_messages"),
    ))


def message_json():
    """JSON of a tag message: hashtags (in order, repeats kept), post_id, ts; missing values as null."""
    return F.to_json(F.struct(F.col("tags").alias("hashtags"), "post_id", iso_utc(F.col("ts")).alias("ts")),
                     {"ignoreNullFields": "false"})


def encode_ranked_pairs(ranked: DataFrame) -> DataFrame:
    """``(window_start, tag_a, tag_b, value)`` with the pair's JSON record."""
    return ranked.select("window_start", "tag_a", "tag_b", ranked_pair_json().alias("value"))


def encode_messages(messages: DataFrame) -> DataFrame:
    """Message-feed records ``(post_id, value)``, value as UTF-8 JSON bytes."""
    return messages.select("post_id", F.encode(message_json(), "UTF-8").alias("value"))
