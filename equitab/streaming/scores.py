"""Keep the tidy scores table and the hourly throughput current while the search log grows.

Both jobs read the log with Structured Streaming and commit each micro-batch through
``foreachBatch`` into a versioned table. Offsets live in a checkpoint under the shared work
folder, so a stopped job resumes where it left off. Every batch commit is idempotent: replaying
a batch after a failure yields the same table, so nothing is lost or counted twice.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.operators import results as RS
from equitab.sources import store
from equitab.sources.tables import declared_struct, table_path

WRITE = ["dataset", "experiment", "est_name", "candidate_id", "fold", "run_id", "finished_at"]
STATE_COLUMNS = RS.UNIT + ["split", "scorer", "params", "value", "run_id", "finished_at"]


def _name(kind: str, source: str) -> str:
    return f"streams/{kind}-{hashlib.sha1(source.encode()).hexdigest()[:12]}"


def _read_stream(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    """Stream a folder of log files; a single-file log is read through its folder and name filter."""
    reader = spark.readStream.schema(declared_struct("search_scores"))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.isFile(path):
        reader = reader.option("pathGlobFilter", path.getName())
        source = path.getParent().toString()
    return reader.parquet(source)


def _latest_state(spark: SparkSession, name: str) -> DataFrame | None:
    path = store.latest_version(spark, name)
    return spark.read.parquet(path) if path else None


def ingest_scores(spark: SparkSession, source: str, name: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """Upsert the log into the current-scores table and return the tidy scores.

    The state keeps, per unit, the rows of its newest write (best row per split and scorer).
    Merging a batch re-selects within the units it touches, which gives the same table however
    the log is split into batches: a newer rewrite replaces a unit, a late older one never does.
    """
    name = name or _name("scores", source)

    def commit(batch: DataFrame, epoch: int) -> None:
        rows = batch.select(*STATE_COLUMNS)
        current = _latest_state(spark, name)
        if current is None:
            merged = RS.latest_writes(rows)
        else:
            touched = rows.select(*RS.UNIT).distinct()
            keep = current.join(touched, RS.UNIT, "left_anti")
            redo = current.join(touched, RS.UNIT, "left_semi").unionByName(rows)
            merged = keep.unionByName(RS.latest_writes(redo).select(*STATE_COLUMNS))
        store.publish(merged.select(*STATE_COLUMNS), name, tag=f"e{epoch:012d}")

    query = (_read_stream(spark, source, max_files).writeStream.foreachBatch(commit)
             .option("checkpointLocation", f"{store.work_root(spark)}/{name}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    state = _latest_state(spark, name)
    if state is None:
        state = spark.createDataFrame([], declared_struct("search_scores")).select(*STATE_COLUMNS)
    return RS.parse_names(state)


def hourly_throughput(spark: SparkSession, source: str, name: str | None = None,
                      max_files: int | None = None, lateness: str = "48 hours") -> DataFrame:
    """Finished writes per hour of completion, updated as late writes arrive.

    A stateful streaming aggregate counts rows per write under a watermark of ``lateness``;
    each batch upserts the updated cumulative counts by write key, which is idempotent.
    """
    name = name or _name("writes", source)
    per_write = (_read_stream(spark, source, max_files).withWatermark("finished_at", lateness)
                 .groupBy(*WRITE).agg(F.count(F.lit(1)).alias("n_rows")))

    def commit(batch: DataFrame, epoch: int) -> None:
        current = _latest_state(spark, name)
        merged = batch if current is None else current.join(batch, WRITE, "left_anti").unionByName(batch)
        store.publish(merged, name, tag=f"e{epoch:012d}")

    query = (per_write.writeStream.outputMode("update").foreachBatch(commit)
             .option("checkpointLocation", f"{store.work_root(spark)}/{name}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    writes = _latest_state(spark, name)
    return (writes.groupBy(F.date_trunc("hour", "finished_at").alias("hour"))
            .agg(F.count(F.lit(1)).cast("long").alias("n_writes"), F.sum("n_rows").cast("long").alias("n_rows"),
                 F.countDistinct("dataset").cast("int").alias("n_datasets")))


def ingest_scores_stream(spark: SparkSession, root: str) -> DataFrame:
    return ingest_scores(spark, table_path(root, "search_scores"))


def hourly_unit_throughput(spark: SparkSession, root: str) -> DataFrame:
    return hourly_throughput(spark, table_path(root, "search_scores"))


HOURLY_UNIT_THROUGHPUT_SQL = """
with w as (select dataset, experiment, est_name, candidate_id, fold, run_id, finished_at, count(*) as n
           from search_scores group by all)
select date_trunc('hour', finished_at AT TIME ZONE 'UTC') as hour, count(*) as n_writes,
       cast(sum(n) as bigint) as n_rows, cast(count(distinct dataset) as int) as n_datasets
from w group by 1
"""
