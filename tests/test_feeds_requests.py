"""Feed encoding round trips and per-request history views.

Tags with quotes, newlines and non-ASCII text are made up for the test.
"""

import datetime as dt

from pyspark.sql import functions as F

from tagmesh.operators import dashboard
from tagmesh.sources import feeds
from tests.conftest import rows, utc


def test_ranked_pair_round_trip(spark):
    odd = ['say "hi"', "two\nlines", "日本", "back\\slash", ""]
    data = [(utc(2025, 3, 1, 0, 0, i), odd[i], odd[(i + 1) % 5], i + 1, 1) for i in range(5)]
    ranked = spark.createDataFrame(data, "window_start timestamp, tag_a string, tag_b string, n bigint, rank bigint")
    enc = feeds.encode_ranked_pairs(ranked).select(
        F.lit("groups_count").alias("topic"), F.lit(0).alias("partition"),
        F.monotonically_increasing_id().alias("offset"), "value")
    dec = feeds.decoded_feeds(enc).select("window_start", "tag_a", "tag_b", "n", "rank")
    assert rows(dec) == rows(ranked)


def test_feed_quarantine_and_snapshot(spark):
    recs = [
        ("batch_count", 0, 0, '{"window_start":"2025-03-01T00:00:01.000Z","n_messages":4}'),
        ("batch_count", 0, 1, '{"window_start":"2025-03-01T00:00:02.000Z","n_messages":3}'),
        ("batch_count", 0, 2, '{"window_start":"2025-03-01T00:00:02.000Z","n_messages":5}'),
        ("batch_count", 0, 3, "7"),
        ("trending_tags_pair", 0, 0, '{"window_start":"2025-03-01T00:00:02.000Z","tag_a":"a","tag_b":"b","n":3,"rank":1}'),
        ("trending_tags_pair", 0, 1, '{"window_start":"2025-03-01T00:00:02.000Z","tag_a":"a","tag_b":"c","n":2,"rank":2}'),
        ("trending_tags_pair", 0, 2, '{"window_start":"2025-03-01T00:00:02.000Z","tag_a":"a","tag_b":"c","n":2,"rank":2}'),
        ("trending_tags_pair", 0, 3, "((u'a', u'b'), 3)"),
        ("trending_tags_pair", 0, 4, '{"window_start":"2025-03-01T00:00:02.000Z","tag_a":"a","tag_b'),
    ]
    df = spark.createDataFrame(recs, "topic string, partition int, offset bigint, value string")
    assert feeds.quarantined_feeds(df).count() == 3
    snap = dashboard.dashboard_snapshot(feeds.volume_records(df), feeds.trending_records(df)).collect()
    assert len(snap) == 1
    assert snap[0].n_messages == 5
    assert [(t.tag_a, t.tag_b, t.n) for t in snap[0].top] == [("a", "c", 2), ("a", "b", 3)]
    series = rows(dashboard.throughput_series(feeds.volume_records(df), "1 second"))
    assert series == [(dt.datetime(2025, 3, 1, 0, 0, 1), 4, 4.0), (dt.datetime(2025, 3, 1, 0, 0, 2), 5, 5.0)]
