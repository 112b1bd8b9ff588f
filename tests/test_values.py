"""What the jobs return for a few made-up rows, worked out by hand."""

import datetime as dt
import json
import os

import pytest

from tagmesh.operators.components import cooccurrence_components
from tagmesh.plans import archive, feeds, posts, records, store
from tagmesh.sources.feeds import encode_messages
from tests.conftest import rows


def at(second, day=1):
    return dt.datetime(2025, 3, day, 12, 0, second)


TAG = "struct<hashtags: array<struct<text: string, indices: array<int>>>>"
TWEETS = [  # post, written, arrived, tags
    (1, at(0), at(5), ["B", "a", "b"]),
    (1, at(0), at(6), ["B", "a", "b"]),  # delivered again
    (2, at(0), at(5), ["a", "b", "c!"]),
    (3, at(1), at(5), ["x", "X\n"]),
    (4, at(1), at(5), ["é", "", "a"]),
    (5, None, at(5), ["a", "b"]),
    (6, at(2), at(7), []),
    (7, at(2), at(7), None),
    (8, at(2), at(7), ["a", None]),
]
HISTORY = [  # window, pair, count, written
    (at(0), "a", "b", 5, at(1)), (at(0), "a", "b", 2, at(9)),  # written again
    (at(0), "a", "b", 2, at(9)),  # repeated row
    (at(1), "b", "c", 2, at(2)), (at(2), "a", "b", 1, at(3)), (at(0, day=2), "b", "c", 3, at(1, day=2)),
    (dt.datetime(2026, 1, 1), "c", "d", 9, dt.datetime(2026, 1, 1, 0, 0, 1)),
]
FEEDS = [
    ("batch_count", 0, {"window_start": "2025-03-01T12:00:00Z", "n_messages": 4}),
    ("batch_count", 1, {"window_start": "2025-03-01T12:00:01Z", "n_messages": 2}),
    ("batch_count", 2, {"window_start": "2025-03-01T12:00:01Z", "n_messages": 3}),
    ("batch_count", 3, 17),
] + [("trending_tags_pair", 9 * s + r, {"window_start": f"2025-03-01T12:00:0{s}Z", "tag_a": "a", "tag_b": f"t{r}", "n": 10 - r, "rank": r})
     for s in (0, 1) for r in (1, 2, 3, 4)]
GOOD = '{"post_id": 7, "ts": "2025-03-01T12:00:00Z", "entities": {"hashtags": [{"text": "Ab"}]}}'
LINES = {  # status of each made-up line
    GOOD: "ok",
    GOOD.replace("Ab", "a b"): "untagged",
    GOOD.replace('"Ab"', "5"): "malformed",
    '{"post_id": 8}': "unreadable",
    f"{GOOD}], [{GOOD}": "unreadable",
    f"{GOOD}] junk }}": "unreadable",
    f"{GOOD}{GOOD}": "unreadable",
    "": "unreadable",
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))

    def write(name, data, ddl):
        spark.createDataFrame(data, ddl).write.parquet(os.path.join(base, f"{name}.parquet"))

    write("tweets", [(i, ts, arrived, None if tags is None else ([(t, [0]) for t in tags],)) for i, ts, arrived, tags in TWEETS],
          f"post_id bigint, ts timestamp, arrived_at timestamp, entities {TAG}")
    write("pair_history", [(*r, r[0].date()) for r in HISTORY],
          "window_start timestamp, tag_a string, tag_b string, n bigint, written_at timestamp, day date")
    write("feed_records", [(t, 0, o, at(0), json.dumps(v)) for t, o, v in FEEDS],
          "topic string, partition int, offset bigint, timestamp timestamp, value string")
    write("tweet_archive", [(i, "s", i, raw) for i, raw in enumerate(LINES)], "line_id bigint, shard string, byte_offset bigint, raw string")
    write("stream_records", [("t", 0, i, at(0), 0, None, bytearray(v.encode())) for i, v in enumerate(
        ['{"hashtags": ["A"]}', '{"hashtags": ["A"]}], [{"hashtags": []}', '{"hashtags": ["A"]}] junk }'])],
        "topic string, partition int, offset bigint, timestamp timestamp, timestampType int, key binary, value binary")
    return base


DAY1, DAY2, LATER = dt.date(2025, 3, 1), dt.date(2025, 3, 2), dt.date(2026, 1, 1)
EXPECTED = {
    posts.extract_tags: [(i, ts, None if tags is None else tuple(tags)) for i, ts, _, tags in TWEETS],
    posts.drop_pairless: [(1, at(0), ("b", "a", "b"))] * 2 + [(2, at(0), ("a", "b")), (3, at(1), ("x", "x\n")), (4, at(1), ("", "a")), (5, None, ("a", "b"))],
    posts.arrival_pair_counts: [(at(5), "", "a", 1), (at(5), "a", "b", 3), (at(5), "x", "x\n", 1), (at(6), "a", "b", 1)],
    posts.cooccurring_tags_from_posts: [],
    store.daily_top_pairs: [(DAY1, 1, "a", "b", 3), (DAY1, 2, "b", "c", 2), (DAY2, 1, "b", "c", 3), (LATER, 1, "c", "d", 9)],
    store.global_top_pairs: [(1, "c", "d", 9), (2, "b", "c", 5), (3, "a", "b", 3)],
    store.top_partners_all_tags: [("a", 1, "b", 3), ("b", 1, "c", 5), ("b", 2, "a", 3), ("c", 1, "d", 9), ("c", 2, "b", 5), ("d", 1, "c", 9)],
    store.tag_partner_counts: [("a", 1, 3), ("b", 2, 8), ("c", 2, 14), ("d", 1, 9)],
    store.approx_partner_counts: [("a", 1), ("b", 2), ("c", 2), ("d", 1)],
    feeds.latest_volume: [(at(1), 3)],
    feeds.latest_trending: [(at(1), 4 - r, r, "a", f"t{r}", 10 - r) for r in (1, 2, 3)],
    feeds.trending_log: [(3 * (1 - s) + r, at(s), r, f"[ a, t{r} ]   {10 - r}") for s in (0, 1) for r in (1, 2, 3)],
    archive.reject_counts: [("malformed", 1), ("ok", 1), ("unreadable", 5), ("untagged", 1)],
}


@pytest.mark.parametrize("job", EXPECTED, ids=lambda job: job.__name__)
def test_rows(spark, folder, job):
    assert rows(job(spark, folder)) == sorted(EXPECTED[job], key=repr)


def test_filter_valid_tags(spark, folder):
    found = rows(posts.filter_valid_tags(spark, folder).where("post_id in (2, 3, 4, 8)"))
    assert found == sorted([(2, 1, "a", True), (2, 2, "b", True), (2, 3, "c!", False), (3, 1, "x", True), (3, 2, "X\n", True),
                            (4, 1, "é", False), (4, 2, "", True), (4, 3, "a", True), (8, 1, "a", True), (8, 2, None, None)], key=repr)


def test_searches_with_bounds(spark, folder):
    assert rows(posts.cooccurring_tags_from_posts(spark, folder, " #A")) == [("", 1, 2), ("b", 3, 1)]
    assert rows(posts.cooccurring_tags_from_posts(spark, folder, "a", "2025-03-01 12:00:00", "2025-03-01 12:00:01")) == [("b", 3, 1)]
    assert rows(store.history_in_range(spark, folder, "2025-03-01 12:00:01", "2025-03-01 12:00:02")) == [
        (at(1), "b", "c", 2, DAY1), (at(2), "a", "b", 1, DAY1)]
    assert rows(store.filter_anchor(spark, folder, "a")) == [(at(0), "a", "b", 2), (at(2), "a", "b", 1)]
    for x, y in (("A", "b"), ("b", "a")):
        assert rows(store.pair_timeline(spark, folder, x, y)) == [(at(0), 2, 2), (at(2), 1, 1)]
    assert rows(store.pair_timeline(spark, folder, "a", "a")) == []


def test_messages_keep_every_key(spark, folder):
    found = {(r.post_id, bytes(r.value).decode()) for r in posts.publish_tag_messages(spark, folder).collect()}
    assert (5, '{"hashtags":["a","b"],"post_id":5,"ts":null}') in found and len(found) == 5
    no_id = spark.createDataFrame([(None, None, ["a"])], "post_id bigint, ts timestamp, tags array<string>")
    assert json.loads(bytes(encode_messages(no_id).first().value)) == {"hashtags": ["a"], "post_id": None, "ts": None}


def test_backfill_rerun_supersedes(spark, folder, scratch):
    want = [(at(0), "a", "b", 3), (at(1), "", "a", 1), (at(1), "x", "x\n", 1)]
    for second in (1, 1, 2):
        written = dt.datetime(2025, 6, 1, 0, 0, second, tzinfo=dt.timezone.utc)
        found = posts.backfill_pair_history(spark, folder, written_at=written, store_path=scratch + "/store")
        assert rows(found) == sorted([(*r, written.replace(tzinfo=None), DAY1) for r in want], key=repr)


def test_only_single_objects_are_read(spark, folder):
    assert {r.raw: r.readable for r in archive.scan_posts(spark, folder).collect()} == {
        raw: status != "unreadable" or raw == '{"post_id": 8}' for raw, status in LINES.items()}
    assert [r.ok for r in records.decode_messages(spark, folder).orderBy("offset").collect()] == [True, False, False]


def test_components_of_a_graph_with_repeats(spark):
    baskets = [(1, ["a", "b", "c"]), (2, ["b", "a"]), (3, ["b", "c", "c"]), (4, ["x", "y"]), (5, ["y", "x"]), (6, ["c", "x"]), (7, ["z"])]
    found = cooccurrence_components(spark.createDataFrame(baskets, "post_id bigint, tags array<string>"), min_count=2)
    assert rows(found) == [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("x", "x", 2), ("y", "x", 2)]
