import datetime as dt
import random
from fractions import Fraction

from tagmesh.operators.history import HISTORY_DDL, HistoryStore, remove_author, rising_pairs
from tagmesh.operators.messages import tweet_messages
from tagmesh.operators.pairs import pair_counts

from .conftest import rows, utc
from .test_tagsets import TWEETS

KEY = ("window_start", "tag_a", "tag_b", "n")


def _tweets(spark):
    rng = random.Random(2)
    found = []
    for post in range(120):
        time = dt.datetime(2025, 3, 1 + post % 2, 12, 0, rng.randrange(6))
        tags = [(rng.choice("abcdE"), None) for _ in range(rng.randint(1, 4))]
        found += [(post, time, time, rng.choice([1, 1, 2, 3, None]), (tags,))] * rng.choice([1, 1, 2])
    return spark.createDataFrame(found, TWEETS)


def test_removing_an_author_equals_a_backfill_without_them(spark, scratch):
    tweets = _tweets(spark)
    store = HistoryStore(spark, f"{scratch}/store").create_if_absent()
    counts = pair_counts(tweet_messages(tweets))
    store.upsert(counts.withColumn("n", counts.n + 5), utc(2025, 3, 2))  # older counts, replaced below
    store.upsert(counts, utc(2025, 3, 3))
    everyone = rows(store.current())
    remove_author(store, tweets, 99)
    assert rows(store.current()) == everyone
    for author, kept in ((1, "author_id is null or author_id <> 1"), (2, "author_id is null or author_id not in (1, 2)")):
        remove_author(store, tweets.where("author_id is null or author_id <> 1") if author == 2 else tweets, author)
        assert rows(store.current().select(*KEY)) == rows(pair_counts(tweet_messages(tweets.where(kept))).select(*KEY))
        written = store.raw().count()
        remove_author(store, tweets.where("author_id is null or author_id <> 1") if author == 2 else tweets, author)
        assert store.raw().count() == written
    assert {r.written_at.replace(microsecond=0) for r in store.current().collect()} == {dt.datetime(2025, 3, 3)}


def test_rising_pairs_equal_exact_fractions(spark):
    rng, first = random.Random(6), dt.date(2025, 1, 1)
    big = 3_000_000_017
    counts = {(first, "a", "b"): 1, (first + dt.timedelta(9), "x", "y"): big, (first + dt.timedelta(9), "x", "z"): big + 1,
              (first + dt.timedelta(8), "x", "y"): big * 7, (first + dt.timedelta(8), "x", "z"): big * 7 + 7}
    for day in range(16):
        for pair in ("ab", "ac", "bc", "bd", "cd", "Zé"):
            if rng.random() < 0.5:
                counts[first + dt.timedelta(day), *pair] = rng.randint(1, 3)
    table = [(dt.datetime.combine(day, dt.time(5, 0, 1)), a, b, n, dt.datetime(2025, 4, 1), day) for (day, a, b), n in counts.items()]
    wanted = []
    for day in sorted({d for d, _, _ in counts if d >= first + dt.timedelta(7)}):
        grown = []
        for (d, a, b), n in counts.items():
            if d == day:
                before = sum(counts.get((day - dt.timedelta(i), a, b), 0) for i in range(1, 8))
                grown.append((-Fraction(7 * (n + 1), before + 7), a, b, n, before))
        wanted += [(day, rank, a, b, n, before, -float(g)) for rank, (g, a, b, n, before) in enumerate(sorted(grown)[:4], 1)]
    history = spark.createDataFrame(table, HISTORY_DDL)
    assert sorted(map(tuple, rising_pairs(history, 4).collect())) == wanted
    assert rising_pairs(history.limit(0)).count() == 0
