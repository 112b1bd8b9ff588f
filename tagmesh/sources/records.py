"""Raw records of the tag-message topic: decode values, sort out bad ones.

Works the same on a batch table of records and on a streaming source
(Kafka or files with the Kafka record schema: topic, partition, offset,
timestamp, key, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagmesh.functions.jsonvalues import get, get_integer, iso_timestamp, string_list, with_single_object

RECORD_DDL = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT, key BINARY, value BINARY"
)


def decode_records(records: DataFrame) -> DataFrame:
    """Add ``reason`` (null when readable), ``ok``, ``post_id``, ``ts`` and ``tags``.

    Reasons, first that applies: null_value, bad_utf8, bad_json (not one JSON
    object), no_hashtags (key absent or null), bad_hashtags (not a list of
    strings).
    """
    text = F.col("value").cast("string")
    h = get(F.col("__v"), "$.hashtags")
    is_list = F.coalesce(F.size(F.array_compact("__tags")) == F.size("__tags"), F.lit(False))
    staged = with_single_object(
        records.withColumn("__text", F.when(F.col("value").isNotNull() & F.is_valid_utf8(text), text)),
        F.col("__text"),
    ).withColumn("__h", h)
    reason = (
        F.when(F.col("value").isNull(), "null_value")
        .when(F.col("__text").isNull(), "bad_utf8")
        .when(~F.col("__readable"), "bad_json")
        .when(F.col("__h").isNull() | F.is_variant_null(F.col("__h")), "no_hashtags")
        .when(~is_list, "bad_hashtags")
    )
    staged = string_list(staged, F.col("__h"), "__tags").withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return staged.select(
        *[c for c in records.columns],
        "reason",
        ok.alias("ok"),
        F.when(ok, get_integer(F.col("__v"), "$.post_id")).alias("post_id"),
        F.when(ok, iso_timestamp(get(F.col("__v"), "$.ts", "string"))).alias("ts"),
        F.when(ok, F.col("__tags")).alias("tags"),
    )


def decode_messages(records: DataFrame) -> DataFrame:
    """One row per record: ``(partition, offset, timestamp, ok, post_id, ts, tags)``."""
    return decode_records(records).select("partition", "offset", "timestamp", "ok", "post_id", "ts", "tags")


def reject_counts_by_partition(records: DataFrame) -> DataFrame:
    """Undecodable records per partition and reason."""
    return (
        decode_records(records).where(F.col("reason").isNotNull())
        .groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("n"))
    )
