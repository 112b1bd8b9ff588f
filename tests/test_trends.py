import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

from tagmesh.operators.trends import trend_setters

POSTS = "post_id bigint, author_id bigint, ts timestamp, tags array<string>"


def _brute_force(posts, k):
    daily, used = defaultdict(Counter), defaultdict(set)
    for _, author, ts, tags in posts:
        if ts is None:
            continue
        for pair in combinations(sorted(set(tags)), 2):
            daily[ts.date()][pair] += 1
            if author is not None:
                used[author, pair].add(ts.date())
    trend = {}
    for day in sorted(daily):
        for pair, _ in sorted(daily[day].items(), key=lambda item: (-item[1], item[0]))[:k]:
            trend.setdefault(pair, day)
    early, every = Counter(), Counter()
    for (author, pair), days in used.items():
        if pair in trend:
            every[author] += 1
            early[author] += min(days) < trend[pair]
    order = sorted((-n, author) for author, n in early.items() if n)
    return [(author, -n, every[author], rank) for rank, (n, author) in enumerate(order, 1)]


def test_authors_equal_brute_force(spark):
    rng = random.Random(5)
    posts = []
    for post in range(400):
        day = rng.randrange(8)
        ts = dt.datetime(2025, 3, 1 + day, rng.choice([0, 23]), 59, 59)
        tags = sorted({rng.choice("abcdeé"[max(0, day - 4):]) for _ in range(rng.randint(1, 4))})
        posts.append((post, rng.choice([None, *range(12)]), rng.choice([ts] * 9 + [None]), tags))
    table = spark.createDataFrame(posts, POSTS)
    for k in (1, 2, 4, 100):
        assert sorted(map(tuple, trend_setters(table, k).collect()), key=lambda r: r[3]) == _brute_force(posts, k)
    assert _brute_force(posts, 2)


def test_a_pair_that_trends_at_once_has_no_early_author(spark):
    day = dt.datetime(2025, 3, 1)
    table = spark.createDataFrame([(1, 1, day, ["a", "b"]), (2, 2, day, ["a"]), (3, 2, day + dt.timedelta(1), ["a", "b"])], POSTS)
    assert trend_setters(table).count() == 0
    assert trend_setters(table.limit(0)).count() == 0
