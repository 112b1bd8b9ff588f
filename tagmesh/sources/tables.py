"""Read the input tables of a data folder and locate the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder);
    jobs write lineage cuts, stream checkpoints and result tables below it.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by all executors "
            "(for example on HDFS or object storage)"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder below the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), "tagmesh", label, uuid.uuid4().hex)


def existing_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Files or folders that match ``pattern``; empty if there are none."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of
    recomputing the plan) and lets later steps reuse one computed copy.
    :func:`remove_intermediates` deletes the folders once results are written.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.mode("errorifexists").parquet(path)
    _made.append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Folders that :func:`materialize` wrote in this process, in order.
_made: list[str] = []


def mark() -> int:
    """A point in this process's intermediate tables, for :func:`remove_intermediates`."""
    return len(_made)


def remove_intermediates(spark: SparkSession, since: int = 0, keep: int = 0) -> None:
    """Delete the tables that :func:`materialize` wrote in this process after ``since``.

    The newest ``keep`` of them stay.  Call it when every result that reads
    them has been written or collected.
    """
    jvm = spark.sparkContext._jvm
    gone = _made[since : len(_made) - keep]
    for path in gone:
        folder = jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
        _made.remove(path)
