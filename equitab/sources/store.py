"""Append-only, versioned Parquet outputs under the cluster's shared work folder.

Every write goes to a new version folder ``<root>/<name>/v=<stamp>``; readers take the newest
version that finished (holds ``_SUCCESS``). A newer version therefore replaces earlier output of
the same name for every reader, and nothing is ever deleted, so a lost executor or a rerun can
only add a version, never damage the current one.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (set by the cluster)."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; equitab needs a shared work folder")
    return root.rstrip("/") + "/equitab"


def _stamp(tag: str | None) -> str:
    base = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    return f"{tag}-{base}" if tag else base


def publish(df: DataFrame, name: str, partition_by: list[str] | None = None,
            tag: str | None = None, fmt: str = "parquet") -> str:
    """Write ``df`` as a new version of table ``name`` and return the version's path."""
    spark = df.sparkSession
    path = f"{work_root(spark)}/{name}/v={_stamp(tag)}"
    writer = df.write.mode("errorifexists").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def publish_and_read(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write a new version and return a scan of it, which also cuts the lineage."""
    path = publish(df, name, partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)  # an empty partitioned table has no files to infer from


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath, jvm


def latest_version(spark: SparkSession, name: str) -> str | None:
    """Path of the newest finished version of ``name``, or None."""
    fs, base, jvm = _hadoop_fs(spark, f"{work_root(spark)}/{name}")
    if not fs.exists(base):
        return None
    done = []
    for status in fs.listStatus(base):
        p = status.getPath()
        if p.getName().startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS")):
            done.append(p.toString())
    return max(done, key=lambda s: s.rsplit("/v=", 1)[1]) if done else None
