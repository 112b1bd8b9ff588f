"""Groups of tags, of any size, that many posts use together.

Frequent sets come from parallel FP-growth (Spark MLlib): tasks merge posts
with the same frequent tags into prefix trees before anything is shuffled, so
a tag that most posts carry, or a post repeated a million times, costs no more
than its place in a tree.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.tags import hashtag_texts, is_valid_tag, tag_set
from tagmesh.sources.tables import materialize


def post_tag_sets(tweets: DataFrame) -> DataFrame:
    """``(post_id, author_id, ts, tags)``: every tagged post once, with its distinct lower-cased tags.

    Of rows that deliver a post again, the earliest by ``arrived_at`` holds,
    even if it has no valid tag.  Tags are in code-point order.
    """
    raw = hashtag_texts(F.col("entities")["hashtags"])
    tagged = F.coalesce(F.forall(raw, lambda t: t.isNotNull()) & F.exists(raw, is_valid_tag), F.lit(False))
    rows = tweets.select("post_id", "arrived_at", F.struct(
        "author_id", "ts", F.when(tagged, tag_set(F.filter(raw, is_valid_tag))).alias("tags")).alias("post"))
    first = rows.groupBy("post_id").agg(F.min(F.struct("arrived_at", "post")).alias("first"))
    return first.select("post_id", "first.post.*").where("tags is not null")


def frequent_tag_sets(tag_sets: DataFrame, one_in: int = 200) -> DataFrame:
    """``(tags, size, n)``: sets of two or more tags that at least one in ``one_in`` rows hold whole.

    ``tag_sets`` has one row per post with distinct ``tags``.  ``n`` counts the
    rows whose tags include the set.  No rows give no sets.
    """
    spark = tag_sets.sparkSession
    sets = materialize(tag_sets.select("tags"), "tag-sets")
    posts = sets.count()
    several = sets.where(F.size("tags") > 1)
    candidates = several.count()
    least = -(-posts // one_in)
    if not candidates or candidates < least:
        return spark.createDataFrame([], "tags array<string>, size int, n bigint")
    # MLlib takes a share and rounds the count up; half a post less keeps that exact.
    found = FPGrowth(itemsCol="tags", minSupport=(least - 0.5) / candidates).fit(several).freqItemsets
    return found.where(F.size("items") > 1).select(
        F.sort_array("items").alias("tags"), F.size("items").alias("size"), F.col("freq").alias("n"))
