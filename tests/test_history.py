"""History store: last write wins, retention, as-of reads, upsert, compaction."""

import datetime as dt


from tagmesh.operators import history as hist
from tagmesh.operators.search import in_range
from tests.conftest import rows, utc

DDL = "window_start timestamp, tag_a string, tag_b string, n bigint, written_at timestamp, day date"


def _hist(spark, data):
    return spark.createDataFrame(data, DDL)


def test_rewrite_replaces_and_ties_take_larger(spark):
    w = utc(2024, 1, 1)
    h = _hist(spark, [
        (w, "a", "b", 2, utc(2024, 1, 1, 0, 0, 1), dt.date(2024, 1, 1)),
        (w, "a", "b", 7, utc(2024, 1, 1, 0, 0, 5), dt.date(2024, 1, 1)),
        (w, "a", "c", 3, utc(2024, 1, 1, 0, 0, 5), dt.date(2024, 1, 1)),
        (w, "a", "c", 4, utc(2024, 1, 1, 0, 0, 5), dt.date(2024, 1, 1)),
        (w, "a", "c", 4, utc(2024, 1, 1, 0, 0, 5), dt.date(2024, 1, 1)),
    ])
    got = rows(hist.scan_history(h).select("tag_b", "n"))
    assert got == [("b", 7), ("c", 4)]


def test_expiry_boundary_and_hidden_versions(spark):
    w = utc(2023, 12, 1)
    h = _hist(spark, [
        (w, "a", "b", 1, utc(2023, 12, 20), dt.date(2023, 12, 1)),
        (w, "a", "b", 5, utc(2024, 1, 1), dt.date(2023, 12, 1)),
    ])
    alive = hist.expire_history(h, dt.datetime(2024, 3, 30, 23, 59, 59, tzinfo=dt.timezone.utc))
    assert rows(alive.select("n")) == [(5,)]
    gone = hist.expire_history(h, utc(2024, 3, 31))
    assert gone.count() == 0  # the older version must not reappear
    seen = hist.history_as_of(h, utc(2023, 12, 25))
    assert rows(seen.select("n")) == [(1,)]


def test_upsert_twice_changes_nothing(spark, scratch):
    store = hist.HistoryStore(spark, scratch + "/store").create_if_absent()
    w = utc(2024, 1, 1)
    store.append(_hist(spark, [(w, "a", "b", 2, utc(2024, 1, 1, 1), dt.date(2024, 1, 1))]))
    new = spark.createDataFrame([(w, "a", "b", 9), (utc(2024, 1, 2), "x", "y", 1)],
                                "window_start timestamp, tag_a string, tag_b string, n bigint")
    store.upsert(new, utc(2024, 2, 1))
    first = rows(store.current())
    store.upsert(new, utc(2024, 2, 1))
    assert rows(store.current()) == first
    assert [r[3] for r in first] == [9, 1]
    days = sorted(p.name for p in __import__("pathlib").Path(scratch + "/store").glob("day=*"))
    assert days == ["day=2024-01-01", "day=2024-01-02"]


def test_compaction_writes_new_location(spark, scratch):
    w = utc(2024, 1, 1)
    src = scratch + "/src"
    _hist(spark, [
        (w, "a", "b", 2, utc(2024, 1, 1, 1), dt.date(2024, 1, 1)),
        (w, "a", "b", 3, utc(2024, 1, 1, 2), dt.date(2024, 1, 1)),
        (utc(2023, 1, 1), "c", "d", 1, utc(2023, 1, 1, 1), dt.date(2023, 1, 1)),
    ]).write.partitionBy("day").parquet(src)
    before = rows(spark.read.parquet(src))
    out = hist.compact_history(spark.read.parquet(src), utc(2024, 2, 1), scratch + "/dst")
    assert rows(out.select("tag_a", "n")) == [("a", 3)]
    assert rows(spark.read.parquet(src)) == before


def test_range_filter_prunes_day_partitions(spark, scratch):
    path = scratch + "/store"
    _hist(spark, [(utc(2024, 1, d), "a", "b", 1, utc(2024, 1, d, 1), dt.date(2024, 1, d)) for d in range(1, 10)]
          ).write.partitionBy("day").parquet(path)
    df = hist.current_rows(in_range(spark.read.parquet(path), "2024-01-03", "2024-01-04 12:00"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan
    assert df.count() == 2


def test_rollup_sums_finer_windows(spark):
    h = _hist(spark, [
        (utc(2024, 1, 1, 0, 0, s), "a", "b", s + 1, utc(2024, 1, 2), dt.date(2024, 1, 1)) for s in range(3)
    ] + [(utc(2024, 1, 1, 5), "a", "b", 10, utc(2024, 1, 2), dt.date(2024, 1, 1))])
    assert rows(hist.rollup_history(h, "1 hour").select("window_start", "n", "n_windows")) == [
        (dt.datetime(2024, 1, 1, 0), 6, 3), (dt.datetime(2024, 1, 1, 5), 10, 1)]
    assert rows(hist.rollup_history(h, "1 day").select("n", "n_windows")) == [(16, 4)]


def test_upsert_into_read_only_base(spark, scratch):
    w = utc(2024, 1, 1)
    base = _hist(spark, [
        (w, "a", "b", 2, utc(2024, 1, 1, 1), dt.date(2024, 1, 1)),
        (utc(2024, 1, 3), "c", "d", 5, utc(2024, 1, 3, 1), dt.date(2024, 1, 3)),
    ])
    store = hist.HistoryStore(spark, scratch + "/delta", base).create_if_absent()
    new = spark.createDataFrame([(w, "a", "b", 7)], "window_start timestamp, tag_a string, tag_b string, n bigint")
    store.upsert(new, utc(2024, 2, 1))
    store.upsert(new, utc(2024, 2, 1))
    assert rows(store.current().select("tag_a", "n")) == [("a", 7), ("c", 5)]
    assert rows(base.select("n")) == [(2,), (5,)]
