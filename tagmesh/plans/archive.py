"""Jobs over the JSON-lines tweet archive."""

from __future__ import annotations

from tagmesh.sources import archive as arc
from tagmesh.sources.tables import fresh_dir, read_table


def _archive(spark, data_dir):
    return read_table(spark, data_dir, "tweet_archive")


def scan_posts(spark, data_dir):
    """Parse every archive line into post fields, raw line kept."""
    return arc.scan_posts(_archive(spark, data_dir))


def classify_archive_lines(spark, data_dir):
    """Ingest status of every line."""
    return arc.classify_lines(_archive(spark, data_dir))


def reject_counts(spark, data_dir):
    """Lines per ingest status."""
    return arc.status_counts(arc.classify_lines(_archive(spark, data_dir)))


def ingest_tweet_archive(spark, data_dir, target: str | None = None, strict: bool = False):
    """Write messages and quarantine, then return the messages table."""
    base = target or fresh_dir(spark, "archive_ingest")
    counts = arc.ingest_archive(_archive(spark, data_dir), f"{base}/lines", strict)
    spark.createDataFrame(sorted(counts.items()), "status string, n bigint").write.mode(
        "errorifexists").parquet(f"{base}/status_counts")
    return arc.ingested_messages(spark, f"{base}/lines")
