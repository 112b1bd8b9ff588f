"""Judge urls by host and path rules in one sorted sweep.

A host is keyed by its labels in reverse, ``www.example.com`` as
``com.example.www.``, so a rule's host and all its subdomains are one interval
of the sorted keys, and intervals are nested or apart.  Urls and rules are
range-partitioned by key and swept in order.  The sweep keeps a stack with one
slot per nesting depth: a rule fills the slot of its depth, and a slot is
active for as long as the keys still begin with its own.  A partition starts
with the stack that the ones before it left.  Only built-in functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tagmesh.sources.tables import materialize, read_table

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Hosts and paths that the page report allows or blocks.
PAGE_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def judge_urls(urls: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
               default: str = "allow") -> DataFrame:
    """``(id_col, host, path, rule, verdict)`` for every row of ``urls``.

    ``rules`` holds ``(host, path, verdict)``.  A rule fits its host and all
    subdomains if the url's path starts with the rule's (null: any path).  The
    longest rule wins; of equally long ones that with the longer host, then
    ``block`` before ``allow``.  Urls that no rule fits get ``default`` and a
    null rule; so do null urls and those without ``://``, whose host and path
    are empty.  Rules without a host are ignored.
    """
    path, host = F.coalesce("path", F.lit("")), F.translate("host", UPPER, LOWER)
    stacked = (
        rules.where("host <> ''").groupBy(host_key(host).alias("key"))
        .agg(F.sort_array(F.collect_set(F.struct(
            (F.length("host") + F.length(path)).alias("size"), F.length("host").alias("host_size"), "verdict",
            path.alias("path"), F.concat(host, path).alias("rule")))).alias("rules"))
        .select("key", (F.length("key") - F.length(F.replace("key", F.lit(".")))).alias("depth"), "rules"))
    depths = range(1, (stacked.agg(F.max("depth")).first()[0] or 0) + 1)
    address = F.col(url_col).cast("string")
    asked = urls.select(F.col(id_col).alias("id"), url_host(address).alias("host"), url_path(address).alias("path"))
    # Equal keys can spread over partitions, as the id's hash takes part in the
    # order; a rule sorts before the urls of its own host.
    mixed = asked.withColumn("key", host_key(F.col("host"))).withColumn("turn", F.xxhash64("id", "path")).withColumn(
        "is_url", F.lit(True)).unionByName(stacked.withColumn("is_url", F.lit(False)), allowMissingColumns=True)
    swept = materialize(
        mixed.repartitionByRange("key", "is_url", "turn").withColumn("part", F.spark_partition_id()), "url-sweep")
    slot = {d: F.when(F.col("depth") == d, F.struct("key", "rules")) for d in depths}
    ends = swept.groupBy("part").agg(F.count("*").alias("n"), *[F.max(slot[d]).alias(f"end{d}") for d in depths])
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select("part", *[F.max(f"end{d}").over(before).alias(f"carried{d}") for d in depths])
    so_far = Window.partitionBy("part").orderBy("key", "is_url", "turn").rowsBetween(Window.unboundedPreceding, 0)
    judged = swept.select("*", *[F.last(slot[d], ignorenulls=True).over(so_far).alias(f"slot{d}") for d in depths]).where(
        "is_url").join(carried, "part")
    active = [F.coalesce(f"slot{d}", f"carried{d}") for d in depths]
    fitting = F.flatten(F.array(*[
        F.when(F.startswith(F.col("key"), s["key"]),
               F.filter(s["rules"], lambda r: F.startswith(F.col("path"), r["path"]))).otherwise(F.array())
        for s in active])) if active else None
    best = F.array_max(F.when(F.lit(True), fitting)) if active else None
    judged = judged.withColumn("best", best) if active else judged.withColumn(
        "best", F.lit(None).cast("struct<rule:string,verdict:string>"))
    return judged.select(F.col("id").alias(id_col), "host", "path", F.col("best.rule").alias("rule"),
                         F.coalesce("best.verdict", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's url judged by :data:`PAGE_RULES`."""
    rules = spark.createDataFrame(PAGE_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, data_dir, "pages"), rules)
