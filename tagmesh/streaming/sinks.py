"""Where streaming jobs publish feed records.

A sink is either a folder (records land as Parquet under
``<folder>/topic=<topic>/batch_id=<id>``, overwritten if a batch is replayed, so
each batch is published exactly once) or Kafka options
(``{"kafka.bootstrap.servers": ...}``), written with the built-in Kafka
sink when the connector is on the class path.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tagmesh.sources.tables import existing_paths


def publish(records: DataFrame, sink, batch_id: int) -> None:
    """Write one micro-batch of ``records``, each with its ``topic`` and ``value``, in one job."""
    if isinstance(sink, dict):
        records.select("topic", F.col("value").cast("binary").alias("value")).write.format("kafka").options(**sink).save()
        return
    (records.withColumn("batch_id", F.lit(batch_id).cast("bigint")).hint("rebalance", F.col("topic"))
     .write.partitionBy("topic", "batch_id").mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(sink))


def read_published(spark: SparkSession, sink: str, topic: str, columns: str) -> DataFrame:
    """All records published to a folder sink: ``columns`` (DDL) and ``batch_id``; empty before the first."""
    schema = f"{columns}, batch_id BIGINT"
    path = os.path.join(sink, f"topic={topic}")
    return spark.read.schema(schema).parquet(path) if existing_paths(spark, path) else spark.createDataFrame([], schema)
