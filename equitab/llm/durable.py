"""Intermediate results that outlive a lost executor, in the cluster's shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame


def durable(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the folder named by ``spark.checkpoint.dir`` and cut its lineage.

    Spark removes the files when the frame is no longer used, if
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` is on.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        folder = df.sparkSession.conf.get("spark.checkpoint.dir", None)
        if not folder:
            raise RuntimeError("spark.checkpoint.dir must name a folder that all executors share")
        context.setCheckpointDir(folder)
    # Earlier steps may have ended without any file being freed: Spark drops the shuffle files of
    # frames that are gone when the driver's memory is collected, which a long job may never need.
    context._jvm.System.gc()
    return df.checkpoint(eager=True)
