"""Streaming jobs equal batch results, also after a stop and restart.

Records are made up for the test: JSON tag messages plus a few broken values.
"""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from tagmesh.operators.pairs import pair_counts
from tagmesh.operators.ranking import rank_pairs
from tagmesh.sources.records import RECORD_DDL, decode_records
from tagmesh.sources.tables import mark
from tagmesh.streaming import jobs
from tests.conftest import rows

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _records(start, count):
    out = []
    for i in range(start, start + count):
        ts = T0 + dt.timedelta(milliseconds=300 * i)
        tags = [["Spark", "kafka", "ai"], ["kafka", "spark"], ["x"], ["a", "b", "a"], []][i % 5]
        value = json.dumps({"hashtags": tags, "post_id": i, "ts": ts.isoformat().replace("+00:00", "Z")}).encode()
        if i % 17 == 0:
            value = b"\xff\xfe not utf8"
        if i % 19 == 0:
            value = b'{"hashtags": "spark"}'
        out.append(("twitter_stream", i % 3, i, ts, 0, None, bytearray(value)))
    return out


def _land(spark, folder, name, data):
    spark.createDataFrame(data, RECORD_DDL).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder):
    return spark.readStream.schema(RECORD_DDL).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def _at(i, tags, arrival, ts):
    value = json.dumps({"hashtags": tags, "post_id": i, "ts": ts.isoformat().replace("+00:00", "Z")}).encode()
    return ("twitter_stream", 0, i, arrival, 0, None, bytearray(value))


def _out_of_order():
    """Four batches: records far behind newer ones, and one message from the year 2031."""
    batches = [_records(i * 40, 40) for i in range(4)]
    batches[0].append(_at(900, ["a", "b"], T0 + dt.timedelta(seconds=1), dt.datetime(2031, 1, 1, tzinfo=dt.timezone.utc)))
    batches[2].append(_at(901, ["spark", "ai", "new"], T0 + dt.timedelta(seconds=2), T0))
    batches[3].append(_at(902, ["spark", "ai"], T0 - dt.timedelta(days=2), T0 - dt.timedelta(days=40)))
    return batches, [r for b in batches for r in b]


def _run_with_restart(spark, landing, batches, start):
    for i, batch in enumerate(batches):
        _land(spark, landing, f"f{i}", batch)
        if i == 1:
            start()
    return start()  # resumes from the checkpoint


def test_cooccurrence_job_restart_equals_batch(spark, scratch):
    batches, records = _out_of_order()

    def start():
        job = jobs.CooccurrenceJob(spark, scratch + "/job", clusters=True)
        job.start(_stream(spark, scratch + "/landing"))
        return job

    job = _run_with_restart(spark, scratch + "/landing", batches, start)
    every = spark.createDataFrame(records, RECORD_DDL)
    ok = decode_records(every).where("ok")
    want = rank_pairs(pair_counts(ok, "1 second", time_col="timestamp"))
    assert rows(job.pair_ranks()) == rows(want)
    vol = ok.groupBy(F.timestamp_seconds(F.floor(F.unix_seconds("timestamp"))).alias("w")).count()
    assert rows(job.volume()) == rows(vol)
    assert job.quarantine().count() == decode_records(every).where("not ok").count()

    # The feeds alone tell the same.
    assert rows(job.feed("batch_count")) == rows(vol)
    ranked = want.select("window_start", "rank", "tag_a", "tag_b", "n")
    assert rows(job.feed("groups_count")) == rows(ranked)
    assert rows(job.feed("trending_tags_pair")) == rows(ranked.where("rank <= 5"))
    clusters = jobs.trending_clusters(ranked.where("rank <= 5"))
    assert rows(job.feed(job.CLUSTERS_TOPIC)) == rows(clusters)
    assert rows(job.feed(job.CLUSTER_LIST_TOPIC)) == rows(jobs.cluster_lists(clusters))


def test_cluster_lists_put_the_heaviest_first(spark):
    edges = spark.createDataFrame([(1, "c", "d", 2), (1, "b", "d", 1), (1, "x", "y", 3), (1, "p", "q", 9), (2, "a", "b", 1)],
                                  "window_start int, tag_a string, tag_b string, n bigint")
    assert rows(jobs.cluster_lists(jobs.trending_clusters(edges))) == [
        (1, 1, "p", ("p", "q"), 2, 9), (1, 2, "b", ("b", "c", "d"), 3, 3), (1, 3, "x", ("x", "y"), 2, 3), (2, 1, "a", ("a", "b"), 2, 1)]


def test_replayed_batch_changes_nothing(spark, scratch):
    job = jobs.CooccurrenceJob(spark, scratch + "/job")
    job.store.create_if_absent()
    batches = [decode_records(spark.createDataFrame(_records(0, 40), RECORD_DDL)).where("ok").select("timestamp", "tags")] * 2
    job._handle_batch(batches[0], 0)
    job._handle_batch(batches[1], 1)
    before = rows(job.pair_ranks()), rows(job.volume()), rows(job.feed("groups_count"))
    job._handle_batch(batches[1], 1)
    assert (rows(job.pair_ranks()), rows(job.volume()), rows(job.feed("groups_count"))) == before


def test_event_time_counts_equal_batch(spark, scratch):
    batches, records = _out_of_order()
    store = _run_with_restart(spark, scratch + "/landing", batches, lambda: jobs.event_time_pair_counts(
        _stream(spark, scratch + "/landing"), scratch + "/job", window="1 second"))
    ok = decode_records(spark.createDataFrame(records, RECORD_DDL)).where("ok")
    want = pair_counts(ok.select(F.coalesce("ts", "timestamp").alias("et"), "tags"), "1 second", time_col="et")
    assert rows(store.totals()) == rows(want)


def test_reject_monitor(spark, scratch):
    landing = scratch + "/landing"
    data = _records(0, 60)
    _land(spark, landing, "f0", data)
    path = jobs.reject_monitor(_stream(spark, landing), scratch + "/job")
    got = {(r.partition, r.reason): r.n for r in spark.read.parquet(path).collect()}
    want = {}
    for r in decode_records(spark.createDataFrame(data, RECORD_DDL)).where("reason is not null").collect():
        want[(r.partition, r.reason)] = want.get((r.partition, r.reason), 0) + 1
    assert got == want and set(k[1] for k in got) == {"bad_utf8", "bad_hashtags"}


def test_compacted_counts_keep_their_totals(spark, scratch):
    w = [T0 + dt.timedelta(hours=h) for h in (0, 1, 30)]  # the last window falls on the next day
    ddl = "window_start timestamp, tag_a string, tag_b string"
    store = jobs.BatchCounts(spark, scratch + "/counts")
    assert store.totals().count() == 0
    for batch, windows in enumerate([[0, 0, 1], [0, 2], [2, 2]]):
        store.write_batch(spark.createDataFrame([(w[i], "a", "b") for i in windows], ddl), batch)
    compacted = store.compact(scratch + "/compacted")
    w = [x.replace(tzinfo=None) for x in w]  # collected timestamps are naive UTC
    assert rows(compacted.totals()) == rows(store.totals()) == [(w[0], "a", "b", 3), (w[1], "a", "b", 1), (w[2], "a", "b", 3)]
    again = spark.createDataFrame([(T0 + dt.timedelta(hours=30), "a", "b")] * 2, ddl)
    compacted.write_batch(again, 2)  # a replay of the newest batch
    assert rows(compacted.totals()) == rows(store.totals())


def test_clusters_of_a_batch_need_no_stored_steps(spark):
    edges = spark.createDataFrame([
        (T0, "a", "b", 5), (T0, "c", "d", 4), (T0, "x", "y", 3), (T0, "b", "c", 2), (T0 + dt.timedelta(seconds=1), "a", "x", 1),
    ], "window_start timestamp, tag_a string, tag_b string, n bigint")
    stored = mark()
    found = {(r.tag, r.cluster_id, r.cluster_size, r.cluster_weight) for r in jobs.trending_clusters(edges).collect()}
    assert found == {(tag, "a", 4, 11) for tag in "abcd"} | {(tag, "x", 2, 3) for tag in "xy"} | {(tag, "a", 2, 1) for tag in "ax"}
    assert mark() == stored
