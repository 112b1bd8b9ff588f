"""More streaming checks on made-up inputs: sliding windows, late records,
archive replay across a restart."""

import datetime as dt
import json
import os
from tagmesh.sources.records import RECORD_DDL, decode_records
from tagmesh.streaming import jobs
from tests.conftest import rows

T0 = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def _record(i, ts, tags, arrival):
    value = json.dumps({"hashtags": tags, "post_id": i, "ts": ts.isoformat().replace("+00:00", "Z")}).encode()
    return ("twitter_stream", 0, i, arrival, 0, None, bytearray(value))


def _land(spark, folder, name, data, ddl=RECORD_DDL):
    spark.createDataFrame(data, ddl).coalesce(1).write.parquet(os.path.join(folder, name))


def _stream(spark, folder, ddl=RECORD_DDL):
    return spark.readStream.schema(ddl).option("maxFilesPerTrigger", 1).option(
        "recursiveFileLookup", "true").parquet(folder)


def test_sliding_windows_match_brute_force(spark, scratch):
    data = []
    for i in range(90):
        ts = T0 + dt.timedelta(seconds=7 * i)
        data.append(_record(i, ts, [["a", "b"], ["b", "c", "a"], ["c", "d"]][i % 3], ts))
    _land(spark, scratch + "/in", "f0", data[:45])
    _land(spark, scratch + "/in", "f1", data[45:])
    store = jobs.sliding_pair_counts(_stream(spark, scratch + "/in"), scratch + "/job", "1 minute", "10 seconds")
    got = rows(jobs.top_pairs(store.totals(), 2))

    counts = {}
    for i in range(90):
        ts = T0 + dt.timedelta(seconds=7 * i)
        tags = sorted(set([["a", "b"], ["b", "c", "a"], ["c", "d"]][i % 3]))
        pairs = [(x, y) for j, x in enumerate(tags) for y in tags[j + 1:]]
        first = ts - dt.timedelta(seconds=ts.second % 10, microseconds=ts.microsecond) - dt.timedelta(seconds=50)
        for s in range(6):
            w = first + dt.timedelta(seconds=10 * s)
            if w <= ts < w + dt.timedelta(minutes=1):
                for p in pairs:
                    counts[(w, p)] = counts.get((w, p), 0) + 1
    want = []
    for w in {k[0] for k in counts}:
        ranked = sorted(((-n, p) for (ww, p), n in counts.items() if ww == w))[:2]
        want += [(w.replace(tzinfo=None), r + 1, p[0], p[1], -n) for r, (n, p) in enumerate(ranked)]
    assert got == sorted(want, key=repr)


def test_sliding_counts_store_each_pair_once_for_all_its_windows(spark, scratch):
    for i, second in enumerate((5, 25)):
        time = T0 + dt.timedelta(seconds=second)
        _land(spark, scratch + "/in", f"f{i}", [_record(i, time, ["a", "b"], time)])
    store = jobs.sliding_pair_counts(_stream(spark, scratch + "/in"), scratch + "/job", "1 minute", "10 seconds")
    assert store.raw().count() == 2
    totals = rows(store.totals())
    assert [r[3] for r in totals] == [1, 1, 2, 2, 2, 2, 1, 1]
    assert rows(store.compact(scratch + "/merged").totals()) == totals
    assert rows(store.changed(1)) == totals[2:]


def test_late_records_follow_the_watermark(spark, scratch):
    # arrival order: a steady stream, then one record 5 minutes behind it
    data = [_record(i, T0 + dt.timedelta(seconds=i), ["a", "b"], T0 + dt.timedelta(seconds=i)) for i in range(400)]
    late = _record(999, T0 + dt.timedelta(seconds=100), ["a", "b"], T0 + dt.timedelta(seconds=401))
    on_time = _record(998, T0 + dt.timedelta(seconds=399), ["a", "b"], T0 + dt.timedelta(seconds=401))
    _land(spark, scratch + "/in", "f0", data)
    _land(spark, scratch + "/in", "f1", [late, on_time])
    monitor = jobs.LateRecordMonitor(spark, scratch + "/job", window="1 second", delay="1 minute")
    monitor.start(_stream(spark, scratch + "/in"))
    got = monitor.late_records().collect()
    assert [r.offset for r in got] == [999]
    assert got[0].watermark == dt.datetime(2025, 3, 1, 0, 5, 39)


ARCHIVE_DDL = "line_id bigint, shard string, byte_offset bigint, raw string"


def _lines(start, count):
    out = []
    for i in range(start, start + count):
        if i % 7 == 0:
            raw = "not json"  # made-up broken line
        else:
            raw = json.dumps({"post_id": i, "ts": "2025-03-01T00:00:00.000Z",
                              "entities": {"hashtags": [{"text": f"T{i % 5}"}, {"text": "x y"}]}})
        out.append((i, "a.jsonl", i * 100, raw))
    return out


def test_late_records_same_across_a_restart(spark, scratch):
    data = [_record(i, T0 + dt.timedelta(seconds=i), ["a", "b"], T0 + dt.timedelta(seconds=i)) for i in range(400)]
    second = [_record(999, T0 + dt.timedelta(seconds=100), ["a"], T0 + dt.timedelta(seconds=401)),
              _record(998, T0 + dt.timedelta(seconds=399), ["a", "b"], T0 + dt.timedelta(seconds=401))]
    third = [_record(997, T0 + dt.timedelta(seconds=200), ["b"], T0 + dt.timedelta(seconds=402)),
             _record(996, T0 + dt.timedelta(seconds=350), ["a", "b"], T0 + dt.timedelta(seconds=402)),
             ("twitter_stream", 0, 995, T0 + dt.timedelta(seconds=402), 0, None,
              bytearray(json.dumps({"hashtags": ["a"], "post_id": 995}).encode()))]  # no ts: record time is used
    results = []
    for restart in (False, True):
        base = f"{scratch}/{restart}"
        _land(spark, base + "/in", "f0", data)
        _land(spark, base + "/in", "f1", second)
        if not restart:
            _land(spark, base + "/in", "f2", third)
        jobs.LateRecordMonitor(spark, base + "/job").start(_stream(spark, base + "/in"))
        if restart:
            _land(spark, base + "/in", "f2", third)
            jobs.LateRecordMonitor(spark, base + "/job").start(_stream(spark, base + "/in"))
        results.append(sorted((r.offset, r.watermark) for r in jobs.LateRecordMonitor(
            spark, base + "/job").late_records().collect()))
    wm = dt.datetime(2025, 3, 1, 0, 5, 39)
    assert results[0] == results[1] == [(997, wm), (999, wm)]


def test_counts_and_ranks_of_the_live_job_share_one_shuffle(spark, scratch, capsys):
    job = jobs.CooccurrenceJob(spark, scratch + "/job")
    job.store.create_if_absent()
    job.pair_ranks().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_a_message_is_decoded_and_sorted_once_for_all_its_pairs(spark, capsys):
    messages = decode_records(spark.createDataFrame([], RECORD_DDL)).where("ok").select("timestamp", "tags")
    jobs._window_pairs(messages, "1 second", "timestamp").explain()
    plan = capsys.readouterr().out
    assert plan.count("schemaOfVariant") == plan.count("sort_array") == 1


def test_both_cluster_feeds_come_from_one_grouping(spark, scratch, capsys, monkeypatch):
    plans = []

    def explained(records, sink, batch_id):
        records.explain()
        plans.append(capsys.readouterr().out)

    monkeypatch.setattr(jobs, "publish", explained)
    job = jobs.CooccurrenceJob(spark, scratch + "/job", clusters=True)
    job.store.create_if_absent()
    job._handle_batch(spark.createDataFrame([(T0, ["a", "b"])], "timestamp timestamp, tags array<string>"), 0)
    jobs.trending_clusters(spark.createDataFrame([], "window_start timestamp, tag_a string, tag_b string, n bigint")).explain()
    assert plans[-1].count("arrays_overlap") == capsys.readouterr().out.count("arrays_overlap") > 0
