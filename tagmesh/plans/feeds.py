"""Jobs over the captured result feeds: decoding and the dashboard views."""

from __future__ import annotations

from tagmesh.operators import dashboard
from tagmesh.sources import feeds
from tagmesh.sources.tables import fresh_dir, read_table


def _feeds(spark, data_dir):
    return read_table(spark, data_dir, "feed_records")


def decode_result_feeds(spark, data_dir, quarantine: str | None = None):
    """Typed volume and ranked-pair rows; bad records written to a quarantine folder."""
    records = _feeds(spark, data_dir)
    feeds.quarantined_feeds(records).write.mode("errorifexists").parquet(
        quarantine or fresh_dir(spark, "feed_quarantine"))
    return feeds.decoded_feeds(records).select(
        "topic", "partition", "offset", "window_start", "n_messages", "tag_a", "tag_b", "n", "rank"
    )


def latest_volume(spark, data_dir):
    """The current message count."""
    return dashboard.latest_volume(feeds.volume_records(_feeds(spark, data_dir)))


def latest_trending(spark, data_dir, k=3):
    """The current top pairs, weakest first."""
    return dashboard.latest_trending(feeds.trending_records(_feeds(spark, data_dir)), k)


def trending_log(spark, data_dir, k=3):
    """The running ticker of top pairs."""
    return dashboard.trending_log(feeds.trending_records(_feeds(spark, data_dir)), k)


def throughput_series(spark, data_dir, window="1 minute"):
    """Messages per second over time, idle windows as zero."""
    return dashboard.throughput_series(feeds.volume_records(_feeds(spark, data_dir)), window)


def dashboard_snapshot(spark, data_dir, k=3):
    """Latest count and its top pairs in one row."""
    records = _feeds(spark, data_dir)
    return dashboard.dashboard_snapshot(feeds.volume_records(records), feeds.trending_records(records), k)
