"""The pair-history store: append-only Parquet, resolved on read.

History rows are ``(window_start, tag_a, tag_b, n, written_at, day)``,
partitioned by ``day``.  Writers only append; a key written again later
replaces its count (last write wins), and rows expire 90 days after they
are written.  Readers resolve versions with one hash aggregate per key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagmesh.functions.timecols import RETENTION_SECONDS, duration_seconds, utc_day, window_start
from tagmesh.operators.messages import tweet_messages
from tagmesh.operators.pairs import pair_counts
from tagmesh.operators.ranking import top_within
from tagmesh.sources.feeds import PAIRS_TOPIC, decoded_feeds
from tagmesh.sources.tables import existing_paths, materialize

KEY = ["window_start", "tag_a", "tag_b"]
HISTORY_COLUMNS = ["window_start", "tag_a", "tag_b", "n", "written_at", "day"]
HISTORY_DDL = (
    "window_start TIMESTAMP, tag_a STRING, tag_b STRING, n BIGINT, "
    "written_at TIMESTAMP, day DATE"
)

# A version is (written_at, n) packed into one DECIMAL(38,0):
# micros(written_at) * 10^19 + n.  For 0 <= n < 10^19 the packed value sorts
# exactly like the pair (latest write first, then larger n), so picking the
# current row is a plain max(), which Spark runs as a partial + final hash
# aggregate instead of a sort-based aggregate over a struct.
_DEC = "decimal(38,0)"


def _shift():
    return F.lit(str(10**19)).cast(_DEC)


def version_of(written_at: str = "written_at", n: str = "n"):
    """The packed (written_at, n) version of a history row."""
    return (F.unix_micros(F.col(written_at)).cast(_DEC) * _shift() + F.col(n).cast(_DEC)).cast(_DEC)


def unpack_version(version: str = "version"):
    """``(written_at, n)`` columns from a packed version."""
    v = F.col(version)
    n = F.pmod(v, _shift())
    us = ((v - n) / _shift()).cast("bigint")
    return F.timestamp_micros(us).alias("written_at"), n.cast("bigint").alias("n")


def current_rows(history: DataFrame, key=KEY) -> DataFrame:
    """One row per key: the latest write (ties: larger n); exact repeats once.

    A latest write of zero takes the key out of the history: it gives no row.
    Filters on key columns given before or after this call reach the scan.
    """
    key = list(key)
    resolved = history.groupBy(*key).agg(F.max(version_of()).alias("version"))
    written_at, n = unpack_version()
    return resolved.select(*key, n, written_at).where("n > 0")


def scan_history(history: DataFrame) -> DataFrame:
    """Current stored counts with ``day``, no expiry applied."""
    cur = current_rows(history)
    return cur.select(*KEY, "n", "written_at", utc_day(F.col("window_start")).alias("day"))


def alive(written_at, as_of) -> "F.Column":
    """True while ``as_of < written_at + 90 days``."""
    as_of_col = as_of if not isinstance(as_of, (dt.datetime, str)) else F.lit(as_of).cast("timestamp")
    return F.unix_micros(as_of_col) < F.unix_micros(written_at) + F.lit(RETENTION_SECONDS * 1_000_000)


def expire_history(history: DataFrame, as_of) -> DataFrame:
    """Current rows still alive at ``as_of``; an expired row hides older versions."""
    return current_rows(history).where(alive(F.col("written_at"), as_of))


def history_as_of(history: DataFrame, t) -> DataFrame:
    """The store as a reader saw it at ``t``: writes up to ``t``, retention applied."""
    t_col = F.lit(t).cast("timestamp")
    seen = history.where(F.col("written_at") <= t_col)
    return current_rows(seen).where(alive(F.col("written_at"), t_col))


def rollup_history(history: DataFrame, window="1 day") -> DataFrame:
    """Sum current per-second counts into coarser epoch-aligned windows."""
    secs = duration_seconds(window)
    if 86400 % secs:
        raise ValueError("the roll-up window must divide a day")
    cur = current_rows(history)
    return cur.groupBy(
        window_start(F.col("window_start"), secs).alias("window_start"), "tag_a", "tag_b"
    ).agg(F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_windows"))


def rising_pairs(history: DataFrame, k: int = 10) -> DataFrame:
    """Per day, the ``k`` pairs whose count grew most against the mean of the seven days before.

    ``growth`` is ``(n + 1) / (before / 7 + 1)``, where ``before`` sums the
    seven calendar days before, a day without rows counting as zero.  The first
    seven days of the history have no such past and give no rows.
    """
    daily = rollup_history(history, "1 day").select(
        utc_day(F.col("window_start")).alias("day"), "tag_a", "tag_b", "n")
    week = Window.partitionBy("tag_a", "tag_b").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    first = history.where("n > 0").agg(F.min("window_start").alias("first"))
    grown = daily.withColumn("before", F.coalesce(F.sum("n").over(week), F.lit(0))).where(
        F.col("day") >= F.date_add(utc_day(first.scalar()), 7))
    # A double cannot tell all fractions apart.  Their order is that of their whole parts, then of 36 decimals.
    above, below = F.col("n").cast(_DEC) + 1, F.col("before").cast(_DEC) + 7
    grown = grown.withColumn("whole", F.floor((above - above % below) / below)).withColumn("rest", (above % below).cast(_DEC))
    for digits in ("high", "low"):
        shifted = (F.col("rest") * F.lit(str(10**18)).cast(_DEC)).cast(_DEC)
        grown = grown.withColumn(digits, ((shifted - shifted % below) / below).cast(_DEC)).withColumn(
            "rest", (shifted % below).cast(_DEC))
    order = [F.col(c).desc() for c in ("whole", "high", "low")] + [F.col("tag_a"), F.col("tag_b")]
    growth = 7 * (F.col("n") + 1) / (F.col("before") + 7)
    return top_within(grown, ["day"], order, k).select("day", "rank", "tag_a", "tag_b", "n", "before", growth.alias("growth"))


def with_write_stamp(counts: DataFrame, written_at) -> DataFrame:
    """Shape window counts as history rows stamped with ``written_at``."""
    stamp = written_at if not isinstance(written_at, (dt.datetime, str)) else F.lit(written_at).cast("timestamp")
    return counts.select(
        *KEY,
        F.col("n").cast("bigint").alias("n"),
        stamp.alias("written_at"),
        utc_day(F.col("window_start")).alias("day"),
    )


class HistoryStore:
    """A pair-history table: day-partitioned Parquet files under ``path``.

    ``base`` optionally names an existing history table that is only read:
    the store is then the base plus everything appended under ``path``, so
    merging into an existing history never copies or rewrites it.
    """

    def __init__(self, spark: SparkSession, path: str, base: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.base = base

    def create_if_absent(self) -> "HistoryStore":
        """Create the (empty) table if the folder holds none yet."""
        if not existing_paths(self.spark, self.path):
            empty = self.spark.createDataFrame([], HISTORY_DDL)
            empty.write.partitionBy("day").mode("append").parquet(self.path)
        return self

    def append(self, rows: DataFrame, organize: bool = False) -> None:
        """Append history rows; only the days present in ``rows`` get new files.

        ``organize`` range-partitions large appends by (day, window_start)
        first, so each task writes one or two days in a few large files
        instead of one small file per day per task.  Small appends are
        gathered by day, so a micro-batch adds about one file to each.
        """
        rows = rows.select(*HISTORY_COLUMNS)
        rows = rows.repartitionByRange("day", "window_start") if organize else rows.hint("rebalance", F.col("day"))
        rows.write.partitionBy("day").mode("append").parquet(self.path)

    def upsert(self, counts: DataFrame, written_at, organize: bool = False) -> None:
        """Merge window counts: each key gets ``n`` and ``written_at``; others keep theirs.

        Appending the same counts again with the same ``written_at`` changes
        nothing once read, because exact repeats resolve to one row.
        """
        self.append(with_write_stamp(counts, written_at), organize)

    def correct(self, counts: DataFrame) -> None:
        """Set stored keys to the counts ``n`` given for them; zero takes a key out.

        Only keys whose count differs are written, so doing it again changes
        nothing.  A corrected row is stamped one microsecond after the one it
        replaces: it wins over that, and expires no later.
        """
        stored = self.current().select(*KEY, "day", "written_at", F.col("n").alias("stored_n"))
        changed = stored.join(counts.select(*KEY, "n"), KEY).where("n <> stored_n")
        # Written apart first: a store must not be read while it is appended to.
        self.append(materialize(changed.withColumn("written_at", F.timestamp_micros(F.unix_micros("written_at") + 1)),
                                "history-corrections"))

    def day_paths(self, days) -> list[str]:
        """Folders of the given days that exist in the appended part of the store."""
        return [path for d in days for path in existing_paths(self.spark, f"{self.path}/day={d.isoformat()}")]

    def raw(self, days=None) -> DataFrame:
        """All stored versions, or only those of the given ``days``.

        Reading given days opens only their folders, so the cost does not
        grow with the number of days kept.
        """
        if days is not None:
            paths = self.day_paths(days)
            reader = self.spark.read.schema(HISTORY_DDL).option("basePath", self.path)
            appended = reader.parquet(*paths) if paths else self.spark.createDataFrame([], HISTORY_DDL)
            if self.base is not None:
                appended = self.base.where(F.col("day").isin(list(days))).select(*HISTORY_COLUMNS).unionByName(
                    appended.select(*HISTORY_COLUMNS))
            return appended
        appended = self.spark.read.schema(HISTORY_DDL).parquet(self.path)
        if self.base is None:
            return appended
        return self.base.select(*HISTORY_COLUMNS).unionByName(appended.select(*HISTORY_COLUMNS))

    def current(self) -> DataFrame:
        """Current rows, as :func:`scan_history`."""
        return scan_history(self.raw())


def remove_author(store: HistoryStore, tweets: DataFrame, author_id: int, window="1 second") -> None:
    """Take what an author's rows added out of a history that was filled from ``tweets``.

    Every key that the author's messages touched is counted anew from the
    messages of all others.  Keys nobody else used are taken out, and their
    older counts stay hidden.  Removing an author again, or one without posts,
    changes nothing.  The rows replaced stay in the files until the store is
    compacted.
    """
    own = tweet_messages(tweets.where(F.col("author_id") == author_id))
    touched = materialize(pair_counts(own, window).select(*KEY), "author-pairs")
    others = tweet_messages(tweets.where(~F.col("author_id").eqNullSafe(author_id))).withColumn(
        "window_start", window_start(F.col("ts"), window))
    left = pair_counts(others.join(touched.select("window_start").distinct(), "window_start", "left_semi"), window)
    store.correct(touched.join(left, KEY, "left").select(*KEY, F.coalesce("n", F.lit(0)).alias("n")))


def repair_from_feed(store: HistoryStore, feed_records: DataFrame) -> DataFrame:
    """Restore counts that the pair feed published but the store lacks; compare the others.

    The latest record of a key holds, and of equally late ones that with the
    larger count.  A restored key is written with the time of its record, so
    retention runs from then.  One row per key of the feed: its count ``n``, the
    count ``stored_n`` from before the repair, ``status`` (``restored``,
    ``same`` or ``differs``) and the key's ``written_at`` after it.
    """
    published = decoded_feeds(feed_records).where(F.col("topic") == PAIRS_TOPIC).withColumnRenamed("timestamp", "written_at")
    stored = store.current().select(*KEY, F.col("n").alias("stored_n"), F.col("written_at").alias("stored_at"))
    compared = current_rows(published).join(stored, KEY, "left")
    status = F.when(F.col("stored_n").isNull(), "restored").when(F.col("n") == F.col("stored_n"), "same").otherwise("differs")
    report = materialize(compared.select(
        *KEY, "n", "stored_n", status.alias("status"), F.coalesce("stored_at", "written_at").alias("written_at")), "history-repair")
    store.append(report.where("status = 'restored'").withColumn("day", utc_day(F.col("window_start"))))
    return report


def compact_history(history: DataFrame, as_of, target: str) -> DataFrame:
    """Write the alive current rows, partitioned by day, to a new location.

    The source is only read.  Returns the compacted table read back.
    """
    survivors = expire_history(history, as_of).select(
        *KEY, "n", "written_at", utc_day(F.col("window_start")).alias("day")
    )
    # Range partitioning keeps tasks balanced even when one day is much
    # larger than the others; each task writes one or two days.
    survivors.repartitionByRange("day", "window_start").write.partitionBy("day").mode(
        "errorifexists").parquet(target)
    spark = history.sparkSession
    return spark.read.schema(HISTORY_DDL).parquet(target)
