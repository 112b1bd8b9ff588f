"""From parsed posts to tag messages.

A *message* is a post that keeps at least one valid hashtag:
``(post_id, ts, tags ARRAY<STRING>)`` with the valid tags lower-cased, in
their original order, repeats kept.  All steps are narrow projections and
filters, so they fuse into the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.tags import hashtag_texts, is_valid_tag, tag_set, valid_lower_tags


def extract_tags(posts: DataFrame, entities: str = "entities") -> DataFrame:
    """Project posts to ``(post_id, ts, raw_tags)``: the hashtag texts, unchanged.

    ``raw_tags`` is null when ``entities`` or its ``hashtags`` is null.
    """
    return posts.select("post_id", "ts", hashtag_texts(F.col(entities)["hashtags"]).alias("raw_tags"))


def tag_occurrences(posts: DataFrame, entities: str = "entities") -> DataFrame:
    """One row per hashtag element with its 1-based position and pattern verdict."""
    exploded = posts.select(
        "post_id", F.posexplode(F.col(entities)["hashtags"]).alias("pos", "h")
    )
    return exploded.select(
        "post_id",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("h")["text"].alias("text"),
        is_valid_tag(F.col("h")["text"]).alias("kept"),
    )


def messages_from_raw_tags(posts: DataFrame, raw_tags: str = "raw_tags") -> DataFrame:
    """Turn ``raw_tags`` into message ``tags`` and drop posts left without one.

    A null list, or a null text anywhere in it, drops the whole post.
    """
    raw = F.col(raw_tags)
    usable = ~F.exists(raw, lambda t: t.isNull()) & F.exists(raw, lambda t: is_valid_tag(t))
    return posts.where(usable).withColumn("tags", valid_lower_tags(raw)).drop(raw_tags)


def tweet_messages(tweets: DataFrame) -> DataFrame:
    """Tag messages ``(post_id, ts, tags)`` from parsed tweets."""
    return messages_from_raw_tags(extract_tags(tweets)).select("post_id", "ts", "tags")


def normalized_tag_sets(messages: DataFrame) -> DataFrame:
    """Each message's tag set: lower-cased, distinct, sorted; with its size."""
    return messages.select(
        "post_id", "ts", tag_set(F.col("tags")).alias("tags")
    ).withColumn("n_tags", F.size("tags").cast("int"))


def drop_pairless(messages: DataFrame) -> DataFrame:
    """Keep messages with at least two distinct (lower-cased) tags, tags unchanged."""
    return messages.where(F.size(tag_set(F.col("tags"))) >= 2)
