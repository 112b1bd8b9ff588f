"""Streaming jobs.

Every job is a ``readStream`` source whose micro-batches go through the same
column operators as the batch jobs.  A batch stores only what it adds to each
window; readers sum over batches.  So no record comes too late to count, no
state grows on the executors, and a replayed batch overwrites its own part.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tagmesh.functions.tags import tag_pairs, tag_set
from tagmesh.functions.timecols import duration_seconds, utc_day, window_start
from tagmesh.operators.history import HistoryStore, scan_history
from tagmesh.operators.pairs import explode_pairs
from tagmesh.operators.ranking import pair_order, rank_pairs, rank_within, top_within
from tagmesh.sources.archive import archive_messages, parse_lines
from tagmesh.sources.feeds import (
    MESSAGES_TOPIC, PAIRS_TOPIC, TRENDING_TOPIC, VOLUME_TOPIC, message_json, ranked_pair_json, volume_json,
)
from tagmesh.sources.records import RECORD_DDL, decode_records
from tagmesh.sources.tables import existing_paths
from tagmesh.streaming.sinks import publish, read_published


def read_record_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream message-topic records landing as Parquet files in ``folder``."""
    return spark.readStream.schema(RECORD_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


def read_record_topic(spark: SparkSession, servers: str, topic: str = "twitter_stream") -> DataFrame:
    """Stream the message topic from Kafka (needs the Kafka connector)."""
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topic).option("startingOffsets", "earliest").load())


def read_feed_topics(spark: SparkSession, servers: str,
                     topics: str = "batch_count,trending_tags_pair,groups_count") -> DataFrame:
    """Stream the result feeds from Kafka as ``(topic, partition, offset, value)``.

    Pass the result to :func:`tagmesh.sources.feeds.decode_feeds`, which works
    on streaming and batch DataFrames alike.  Starts at the latest offsets,
    as a live dashboard does.
    """
    return (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("subscribe", topics).option("startingOffsets", "latest").load()
            .select("topic", "partition", "offset", F.col("value").cast("string").alias("value")))


def _run(writer, available_now: bool, checkpoint: str, wait: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.start()
    if available_now and wait:
        _await(query)
    return query


def _await(*queries: StreamingQuery) -> None:
    """Wait for queries started with ``availableNow`` and surface their errors."""
    for query in queries:
        query.awaitTermination()
        if query.exception():
            raise query.exception()


def _window_pairs(messages: DataFrame, window, time_col: str) -> DataFrame:
    """Pairs per message plus one null-pair marker row that counts the message."""
    marker = F.array(F.struct(F.lit(None).cast("string").alias("tag_a"), F.lit(None).cast("string").alias("tag_b")))
    # As in explode_pairs: referenced by name, the tag set is not made anew for every tag.
    sets = messages.select(window_start(F.col(time_col), window).alias("window_start"),
                           tag_set(F.coalesce(F.col("tags"), F.array().cast("array<string>"))).alias("__set"))
    return sets.select("window_start", F.inline(F.concat(marker, tag_pairs(F.col("__set")))))


def quarantine_records(decoded: DataFrame, folder: str, checkpoint: str, available_now: bool = True,
                       wait: bool = True):
    """Append undecodable records (partition, offset, reason, value) to ``folder``."""
    bad = decoded.where(F.col("reason").isNotNull()).select("partition", "offset", "timestamp", "reason", "value")
    return _run(bad.writeStream.format("parquet").option("path", folder).outputMode("append"),
                available_now, checkpoint, wait)


class BatchCounts:
    """Counts per window and pair, stored as what each micro-batch adds.

    Rows ``(window_start, tag_a, tag_b, n)`` lie under ``day=<utc day>/batch=<id>``.
    Replaying a batch overwrites its folders; totals are sums over batches.
    Rows without tags count messages.
    """

    DDL = "window_start TIMESTAMP, tag_a STRING, tag_b STRING, n BIGINT, day DATE, batch BIGINT"
    KEY = ["window_start", "tag_a", "tag_b"]

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def write_batch(self, occurrences: DataFrame, batch_id: int) -> None:
        """Count one micro-batch's ``(window_start, tag_a, tag_b)`` rows and store the counts."""
        counts = occurrences.groupBy(*self.KEY).agg(F.count(F.lit(1)).alias("n"))
        self._write(counts.withColumn("day", utc_day(F.col("window_start"))).withColumn("batch", F.lit(batch_id)), self.path)

    def _write(self, rows: DataFrame, path: str) -> None:
        (rows.hint("rebalance", F.col("day")).write.partitionBy("day", "batch").mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").parquet(path))

    def raw(self, day_paths: list[str] | None = None) -> DataFrame:
        """What every batch added, over all days or only those in the given folders."""
        paths = existing_paths(self.spark, self.path) if day_paths is None else day_paths
        if not paths:
            return self.spark.createDataFrame([], self.DDL)
        return self.spark.read.schema(self.DDL).option("basePath", self.path).parquet(*paths)

    def totals(self) -> DataFrame:
        """Counts per window and pair over all batches."""
        return self._summed(self.raw().where(F.col("tag_a").isNotNull()))

    def changed(self, batch_id: int) -> DataFrame:
        """Totals, up to ``batch_id``, of the windows that this batch added to.

        Opens only the days that hold such windows.  Rows are dealt by window, so
        that sums and ranks within windows need no further shuffle.
        """
        days = [os.path.dirname(p) for p in existing_paths(self.spark, f"{self.path}/day=*/batch={batch_id}")]
        rows = self.raw(days)
        windows = rows.where(F.col("batch") == batch_id).select("window_start").distinct()
        added = rows.where(F.col("batch") <= batch_id).repartition("window_start")
        return self._summed(added.join(windows, "window_start", "left_semi"))

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.KEY).agg(F.sum("n").alias("n"))

    def compact(self, target: str) -> "BatchCounts":
        """Write the counts to the new folder ``target`` with all batches but the newest merged.

        The newest may still be replayed, so it stays apart.  The job can go on
        with the compacted copy; the source is only read.
        """
        rows = self.raw()
        newest = rows.agg(F.max("batch")).first()[0]
        merged = rows.withColumn("batch", F.when(F.col("batch") < newest, F.lit(-1)).otherwise(F.col("batch")))
        self._write(merged.groupBy(*self.KEY, "day", "batch").agg(F.sum("n").alias("n")), target)
        return BatchCounts(self.spark, target)


class SlidingCounts(BatchCounts):
    """Counts per step of ``slide`` seconds, added up on read to windows of ``steps`` steps.

    So every pair of a message is stored once, not once per window that holds it.
    """

    def __init__(self, spark: SparkSession, path: str, slide: int, steps: int):
        super().__init__(spark, path)
        self.slide, self.steps = slide, steps

    def _in_windows(self, rows: DataFrame) -> DataFrame:
        """``rows`` once for each window that holds their step, under that window's start."""
        starts = F.transform(F.sequence(F.lit(0), F.lit(self.steps - 1)), lambda i: F.timestamp_micros(
            F.unix_micros("window_start") - i * F.lit(self.slide * 1_000_000)))
        return rows.select(F.explode(starts).alias("window_start"), "tag_a", "tag_b", "n")

    def _summed(self, rows: DataFrame) -> DataFrame:
        # Dealt by pair, a pair's steps meet in one task, and their windows are made and summed there.
        return super()._summed(self._in_windows(rows.repartition("tag_a", "tag_b")))

    def changed(self, batch_id: int) -> DataFrame:
        rows = self.raw()
        windows = self._in_windows(rows.where(F.col("batch") == batch_id)).select("window_start").distinct()
        return self._summed(rows.where(F.col("batch") <= batch_id)).join(windows, "window_start", "left_semi")

    def compact(self, target: str) -> "SlidingCounts":
        return SlidingCounts(self.spark, super().compact(target).path, self.slide, self.steps)


class CooccurrenceJob:
    """The live job: per one-second arrival window, count messages and pairs,
    rank pairs, publish the volume, pair-count and trending feeds (and, if
    asked, trending clusters) and append the counts to the pair history.

    Each micro-batch publishes the windows it touched and writes their new
    totals to the history.  If a later record adds to a window, it is published
    again; the newest publication of a window holds.

    Layout under ``out``: ``counts/``, ``history/`` (both by day),
    ``feeds/topic=<topic>/``, ``quarantine/`` and ``checkpoints/``.
    """

    CLUSTERS_TOPIC = "trending_clusters"  # one record per tag
    CLUSTER_LIST_TOPIC = "trending_cluster_list"  # one record per cluster, for a live view
    FIELDS = {
        VOLUME_TOPIC: "n_messages BIGINT",
        PAIRS_TOPIC: "rank BIGINT, tag_a STRING, tag_b STRING, n BIGINT",
        TRENDING_TOPIC: "rank BIGINT, tag_a STRING, tag_b STRING, n BIGINT",
        CLUSTERS_TOPIC: "tag STRING, cluster_id STRING, cluster_size BIGINT, cluster_weight BIGINT",
        CLUSTER_LIST_TOPIC: "position BIGINT, cluster_id STRING, tags ARRAY<STRING>, cluster_size BIGINT, cluster_weight BIGINT",
    }

    def __init__(self, spark: SparkSession, out: str, sink=None, window="1 second", k: int = 5,
                 clusters: bool = False, min_count: int = 1):
        self.spark = spark
        self.out = out
        self.sink = sink or os.path.join(out, "feeds")
        self.window = window
        self.k = k
        self.clusters = clusters
        self.min_count = min_count
        self.store = HistoryStore(spark, os.path.join(out, "history"))
        self.counts = BatchCounts(spark, os.path.join(out, "counts"))

    def _handle_batch(self, messages: DataFrame, batch_id: int) -> None:
        self.counts.write_batch(_window_pairs(messages, self.window, "timestamp"), batch_id)
        is_pair = F.col("tag_a").isNotNull()
        ranked = rank_within(self.counts.changed(batch_id).withColumn("is_pair", is_pair),
                             ["window_start", "is_pair"], pair_order()).persist()
        try:
            # A window without pairs stores nothing.
            self.store.upsert(ranked.where("is_pair"), dt.datetime.now(dt.timezone.utc))
            topics = (F.when(~F.col("is_pair"), F.array(F.lit(VOLUME_TOPIC)))
                      .when(F.col("rank") <= self.k, F.array(F.lit(PAIRS_TOPIC), F.lit(TRENDING_TOPIC)))
                      .otherwise(F.array(F.lit(PAIRS_TOPIC))))
            value = F.when(F.col("is_pair"), ranked_pair_json()).otherwise(volume_json("n"))
            records = ranked.withColumn("value", value).select("window_start", F.explode(topics).alias("topic"), "value")
            publish(records, self.sink, batch_id)
            if self.clusters:
                top = ranked.where(F.col("is_pair") & (F.col("rank") <= self.k) & (F.col("n") >= self.min_count))
                lists = cluster_lists(trending_clusters(top))
                # Each cluster once without a tag, for the list, and once per tag.
                rows = lists.withColumn("tag", F.explode(F.concat(F.array(F.lit(None).cast("string")), "tags")))
                of_tag = F.struct("window_start", "tag", "cluster_id", "cluster_size", "cluster_weight")
                is_list = F.col("tag").isNull()
                publish(rows.select("window_start", F.when(is_list, self.CLUSTER_LIST_TOPIC).otherwise(self.CLUSTERS_TOPIC).alias("topic"),
                                    F.when(is_list, F.to_json(F.struct(*lists.columns))).otherwise(F.to_json(of_tag)).alias("value")),
                        self.sink, batch_id)
        finally:
            ranked.unpersist()

    def start(self, records: DataFrame, available_now: bool = True) -> list[StreamingQuery]:
        """Start the counting query and the quarantine query on a record stream."""
        self.store.create_if_absent()
        decoded = decode_records(records)
        ckpt = os.path.join(self.out, "checkpoints")
        q1 = quarantine_records(decoded, os.path.join(self.out, "quarantine"), os.path.join(ckpt, "quarantine"),
                                available_now, wait=False)
        messages = decoded.where("ok").select("timestamp", "tags")
        q2 = _run(messages.writeStream.foreachBatch(self._handle_batch), available_now, os.path.join(ckpt, "counts"), wait=False)
        if available_now:
            _await(q1, q2)  # both run side by side until the input is consumed
        return [q1, q2]

    def pair_ranks(self) -> DataFrame:
        """Current pair counts of every window, ranked."""
        written = self.store.raw().repartition("window_start")  # counts and ranks share this shuffle
        return rank_pairs(scan_history(written).select("window_start", "tag_a", "tag_b", "n"))

    def history(self) -> DataFrame:
        return self.store.current()

    def volume(self) -> DataFrame:
        """Messages per window."""
        return self.counts.raw().where(F.col("tag_a").isNull()).groupBy("window_start").agg(F.sum("n").alias("n_messages"))

    def feed(self, topic: str) -> DataFrame:
        """The newest publication of every window in a feed, ``window_start`` first."""
        records = read_published(self.spark, self.sink, topic, "window_start TIMESTAMP, value STRING")
        newest = F.max("batch_id").over(Window.partitionBy("window_start"))
        return records.withColumn("newest", newest).where("batch_id = newest").select(
            "window_start", F.from_json("value", self.FIELDS[topic]).alias("record")).select("window_start", "record.*")

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.out, "quarantine"))


def trending_clusters(top: DataFrame) -> DataFrame:
    """Connected groups of each window's trending edges.

    The few edges of a window come together in one row and are joined into
    groups there, so the number of jobs and shuffles does not depend on them.
    """
    def add_edge(groups, edge):
        ends = F.array(edge["tag_a"], edge["tag_b"])
        touched = F.filter(groups, lambda g: F.arrays_overlap(g["tags"], ends))
        tags = F.array_distinct(F.concat(F.flatten(F.transform(touched, lambda g: g["tags"])), ends))
        weight = F.aggregate(touched, edge["n"], lambda total, g: total + g["weight"])
        return F.concat(F.filter(groups, lambda g: ~F.arrays_overlap(g["tags"], ends)),
                        F.array(F.struct(tags.alias("tags"), weight.alias("weight"))))

    none = F.array().cast("array<struct<tags:array<string>,weight:bigint>>")
    edges = top.groupBy("window_start").agg(F.collect_list(F.struct("tag_a", "tag_b", "n")).alias("edges"))
    groups = edges.select("window_start", F.inline(F.aggregate("edges", none, add_edge)))
    return groups.select("window_start", F.explode("tags").alias("tag"), F.array_min("tags").alias("cluster_id"),
                         F.size("tags").cast("bigint").alias("cluster_size"), F.col("weight").alias("cluster_weight"))


def cluster_lists(groups: DataFrame) -> DataFrame:
    """One row per window and cluster with its sorted ``tags``; the heaviest has ``position`` 1."""
    lists = groups.groupBy("window_start", "cluster_id", "cluster_size", "cluster_weight").agg(
        F.sort_array(F.collect_list("tag")).alias("tags"))
    return rank_within(lists, ["window_start"], [F.col("cluster_weight").desc(), F.col("cluster_id")], "position").select(
        "window_start", "position", "cluster_id", "tags", "cluster_size", "cluster_weight")


def _count_by_event_time(records: DataFrame, store: BatchCounts, out: str, window, available_now: bool) -> None:
    """Count the pairs of every message in the tumbling window that holds its event time."""
    decoded = decode_records(records).where("ok")
    windowed = decoded.select(window_start(F.coalesce("ts", "timestamp"), window).alias("window_start"), "tags")
    pairs = explode_pairs(windowed, keep=("window_start",))
    _run(pairs.writeStream.foreachBatch(store.write_batch), available_now, os.path.join(out, "checkpoints", "counts"))


def event_time_pair_counts(records: DataFrame, out: str, window="1 second", available_now: bool = True) -> BatchCounts:
    """Pair counts per tumbling window of event time (message ts, else record time)."""
    store = BatchCounts(records.sparkSession, os.path.join(out, "counts"))
    _count_by_event_time(records, store, out, window, available_now)
    return store


class LateCorrections:
    """Traces what late messages change: pair counts per event-time window, in time and late.

    A message is late if its record was appended ``grace`` or more after the end
    of its window, so neither batches nor restarts matter.  ``on_time/`` and
    ``late/`` hold what every batch adds to the counts, ``late_messages/`` every
    late message with its delay past the window's end.
    """

    def __init__(self, spark: SparkSession, out: str, window="1 second", grace="10 seconds"):
        self.spark, self.out, self.window, self.grace = spark, out, window, grace
        self.on_time, self.late = (BatchCounts(spark, os.path.join(out, part)) for part in ("on_time", "late"))

    def _handle_batch(self, messages: DataFrame, batch_id: int) -> None:
        start = window_start(F.coalesce("ts", "timestamp"), self.window)
        end = F.unix_micros("window_start") + duration_seconds(self.window) * 1_000_000
        delay = (F.unix_micros("timestamp") - end).alias("delay_us")
        late = F.col("delay_us") >= duration_seconds(self.grace) * 1_000_000
        timed = messages.withColumn("window_start", start).select("*", delay).withColumn(
            "late", late & F.col("ts").isNotNull()).persist()
        try:
            timed.where("late").select("partition", "offset", "timestamp", "ts", "delay_us").write.mode("overwrite").parquet(
                os.path.join(self.out, "late_messages", f"batch={batch_id}"))
            for counts, rows in ((self.on_time, timed.where("not late")), (self.late, timed.where("late"))):
                counts.write_batch(explode_pairs(rows, keep=("window_start",)), batch_id)
        finally:
            timed.unpersist()

    def start(self, records: DataFrame, available_now: bool = True) -> StreamingQuery:
        messages = decode_records(records).where("ok").select("partition", "offset", "timestamp", "ts", "tags")
        return _run(messages.writeStream.foreachBatch(self._handle_batch), available_now,
                    os.path.join(self.out, "checkpoints", "corrections"))

    def corrections(self) -> DataFrame:
        """``(window_start, tag_a, tag_b, n_on_time, n_late)`` for pairs that late messages hold."""
        late = self.late.totals().withColumnRenamed("n", "n_late")
        on_time = self.on_time.totals().withColumnRenamed("n", "n_on_time")
        return late.join(on_time, BatchCounts.KEY, "left").select(*BatchCounts.KEY, F.coalesce("n_on_time", F.lit(0)).alias("n_on_time"), "n_late")

    def late_messages(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.out, "late_messages")).drop("batch")


def sliding_pair_counts(records: DataFrame, out: str, length="1 minute", slide="10 seconds",
                        available_now: bool = True) -> SlidingCounts:
    """Pair counts per sliding event-time window of ``length`` every ``slide``."""
    long, step = duration_seconds(length), duration_seconds(slide)
    if long % step:
        raise ValueError("the slide must divide the window length")
    store = SlidingCounts(records.sparkSession, os.path.join(out, "counts"), step, long // step)
    _count_by_event_time(records, store, out, slide, available_now)
    return store


def top_pairs(counts: DataFrame, k: int = 5) -> DataFrame:
    """Top ``k`` per window of a counts table, in the trending column order."""
    return top_within(counts, ["window_start"], pair_order(), k).select("window_start", "rank", "tag_a", "tag_b", "n")


def reject_monitor(records: DataFrame, out: str, available_now: bool = True) -> str:
    """Running counts of undecodable records per partition and reason.

    The state is one row per (partition, reason); each batch rewrites the
    whole small table.  Returns the table's folder.
    """
    path = os.path.join(out, "reject_counts")
    counts = (decode_records(records).where(F.col("reason").isNotNull())
              .groupBy("partition", "reason").agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    _run(counts.writeStream.outputMode("complete").foreachBatch(write), available_now,
         os.path.join(out, "checkpoints", "reject_counts"))
    return path


ARCHIVE_DDL = "line_id BIGINT, shard STRING, byte_offset BIGINT, raw STRING"


def read_archive_files(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Stream archive lines ``(line_id, shard, byte_offset, raw)`` landing as Parquet files."""
    return spark.readStream.schema(ARCHIVE_DDL).option("maxFilesPerTrigger", files_per_batch).parquet(folder)


class ArchiveReplay:
    """The archive ingest as a restartable stream.

    Each micro-batch of lines is parsed and classified as in the batch
    ingest; messages go to ``messages/``, bad lines to ``quarantine/`` and
    one JSON record per message to the message feed.  Outputs are written
    per batch id and overwritten if the batch is replayed after a failure,
    so every line lands exactly once across restarts.
    """

    def __init__(self, spark: SparkSession, out: str, sink=None):
        self.spark, self.out = spark, out
        self.sink = sink or os.path.join(out, "feeds")

    def _handle_batch(self, lines: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(lines).persist()
        try:
            messages = archive_messages(parsed)
            messages.write.mode("overwrite").parquet(os.path.join(self.out, "messages", f"batch={batch_id}"))
            parsed.where(F.col("status").isin("unreadable", "malformed")).select(
                "line_id", "shard", "byte_offset", "status", "raw"
            ).write.mode("overwrite").parquet(os.path.join(self.out, "quarantine", f"batch={batch_id}"))
            publish(messages.select(F.lit(MESSAGES_TOPIC).alias("topic"), "line_id", "post_id",
                                    F.encode(message_json(), "UTF-8").alias("value")), self.sink, batch_id)
        finally:
            parsed.unpersist()

    def start(self, lines: DataFrame, available_now: bool = True) -> StreamingQuery:
        return _run(lines.writeStream.foreachBatch(self._handle_batch), available_now,
                    os.path.join(self.out, "checkpoints", "replay"))

    def messages(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.out, "messages")).select("line_id", "post_id", "ts", "tags")


class LateRecordMonitor:
    """Copies out records that come after a watermark has closed their event-time window.

    The counting jobs count them all the same; this shows how late they are.
    The watermark of a batch is the largest event time seen in earlier
    batches, minus ``delay``.  A record is late when its window ends at or
    before it.  Per batch, the largest event
    time is kept in a small table so a restart recomputes the same watermark;
    between restarts the running maximum is carried in memory.
    """

    def __init__(self, spark: SparkSession, out: str, window="1 second", delay="1 minute"):
        self.spark, self.out = spark, out
        self.window_us = duration_seconds(window) * 1_000_000
        self.delay_us = duration_seconds(delay) * 1_000_000
        self.window = window
        self._seen_batch, self._seen_us = None, None

    def _max_before(self, batch_id: int):
        """Largest event time (micros) in batches before ``batch_id``, or None.

        Carried in memory from the previous batch; read back from the
        per-batch table only after a restart, so a batch never re-reads the
        whole history of batches.
        """
        if self._seen_batch == batch_id - 1:
            return self._seen_us
        path = os.path.join(self.out, "max_event_time")
        if not existing_paths(self.spark, path):  # no batch finished yet
            return None
        return self.spark.read.parquet(path).where(F.col("batch") < batch_id).agg(F.max("max_us")).first()[0]

    def _handle_batch(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            before = self._max_before(batch_id)
            wm = None if before is None else before - self.delay_us
            ws_us = F.unix_micros(window_start(F.col("event_time"), self.window))
            late = F.lit(False) if wm is None else (ws_us + F.lit(self.window_us) <= F.lit(wm))
            marked = batch.withColumn("late", late).withColumn(
                "watermark", F.lit(None).cast("timestamp") if wm is None else F.timestamp_micros(F.lit(wm)))
            marked.where("late").select("partition", "offset", "timestamp", "event_time", "watermark").write.mode(
                "overwrite").parquet(os.path.join(self.out, "late", f"batch={batch_id}"))
            newest = batch.agg(F.max(F.unix_micros("event_time"))).first()[0]
            self.spark.createDataFrame([(newest, batch_id)], "max_us bigint, batch bigint").write.mode(
                "overwrite").parquet(os.path.join(self.out, "max_event_time", f"b={batch_id}"))
            candidates = [v for v in (before, newest) if v is not None]
            self._seen_batch, self._seen_us = batch_id, (max(candidates) if candidates else None)
        finally:
            batch.unpersist()

    def start(self, records: DataFrame, available_now: bool = True) -> StreamingQuery:
        decoded = decode_records(records).where("ok").select(
            "partition", "offset", "timestamp", F.coalesce("ts", "timestamp").alias("event_time"))
        return _run(decoded.writeStream.foreachBatch(self._handle_batch), available_now,
                    os.path.join(self.out, "checkpoints", "late"))

    def late_records(self) -> DataFrame:
        return self.spark.read.parquet(os.path.join(self.out, "late")).select(
            "partition", "offset", "timestamp", "event_time", "watermark")
