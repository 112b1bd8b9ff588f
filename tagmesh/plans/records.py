"""Batch jobs over captured message-topic records."""

from __future__ import annotations

from tagmesh.sources import records as rec
from tagmesh.sources.tables import read_table


def decode_messages(spark, data_dir):
    """Decoded tag messages, unreadable records marked ``ok = false``."""
    return rec.decode_messages(read_table(spark, data_dir, "stream_records"))
