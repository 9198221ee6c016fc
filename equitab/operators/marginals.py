"""How well the normal, beta and uniform distributions follow a table's numerical columns."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equitab.functions.distributions import DISTRIBUTIONS, beta_shapes, cdf
from equitab.sources.store import publish_and_read

KEYS = ["dataset", "column_name"]
MOMENTS = ["mean", "std", "lower", "upper"]


def running_shares(values: DataFrame) -> DataFrame:
    """Add ``below`` and ``upto``: the shares of a column's rows below each of its distinct values and up to it.

    ``values`` has KEYS, ``value`` and its count ``n``. The values are dealt out in ranges of equal size and the
    ranges' sums put in front of each, so no task sorts a whole column.
    """
    parts = max(8, int(values.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    ranged = publish_and_read(values.repartitionByRange(parts, *KEYS, "value").withColumn("range", F.spark_partition_id()), "marginals/values")
    sums = ranged.groupBy(*KEYS, "range").agg(F.sum("n").alias("size"))
    by_range = Window.partitionBy(*KEYS).orderBy("range")  # as many rows as ranges
    before = sums.select(*KEYS, "range", (F.sum("size").over(by_range) - F.col("size")).alias("before"),
                         F.sum("size").over(Window.partitionBy(*KEYS)).alias("total"))
    inside = F.sum("n").over(Window.partitionBy(*KEYS, "range").orderBy("value"))
    upto = ranged.withColumn("inside", inside).join(before, [*KEYS, "range"])
    return upto.select(*KEYS, "value", ((F.col("before") + F.col("inside") - F.col("n")) / F.col("total")).alias("below"),
                       ((F.col("before") + F.col("inside")) / F.col("total")).alias("upto"))


def fit_marginals(cells: DataFrame) -> DataFrame:
    """Fit three distributions to every column of ``cells`` (KEYS, ``value``) and measure their distance from it.

    The distance is the largest difference between the share of rows up to a number and the distribution's
    probability, just below jumps too. Missing values are left out, repeated ones count each time. A constant
    column has no distances, and a beta distribution none where no shapes give the column's mean and deviation.
    """
    cells = cells.where(F.col("value").isNotNull() & ~F.isnan("value"))
    values = cells.groupBy(*KEYS, "value").agg(F.count(F.lit(1)).alias("n"))
    moments = cells.groupBy(*KEYS).agg(F.avg("value").alias("mean"), F.stddev_pop("value").alias("std"), F.min("value").alias("lower"), F.max("value").alias("upper"))
    moments = moments.withColumn("std", F.when(F.col("lower") == F.col("upper"), 0.0).otherwise(F.col("std")))
    moments = publish_and_read(moments, "marginals/moments")

    def measure(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for key, rows in frame.groupby([*KEYS, *MOMENTS], sort=False):
                for name in DISTRIBUTIONS:
                    expected = cdf(rows["value"].to_numpy(), name, *key[2:])
                    far = max(abs(rows["upto"] - expected).max(), abs(rows["below"] - expected).max())
                    yield pd.DataFrame({"dataset": [key[0]], "column_name": [key[1]], "distribution": [name], "distance": [None if far != far else far]})

    schema = "dataset string, column_name string, distribution string, distance double"
    joined = running_shares(values).join(F.broadcast(moments), KEYS)  # one row per column
    distances = joined.mapInPandas(measure, schema).groupBy(*KEYS, "distribution").agg(F.max("distance").alias("distance"))

    def with_shapes(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            shapes = [beta_shapes(*row) if name == "beta" else None for name, *row in frame[["distribution", *MOMENTS]].itertuples(index=False)]
            yield frame.assign(shape_a=[s and s[0] for s in shapes], shape_b=[s and s[1] for s in shapes])

    fitted = moments.join(distances, KEYS).select(*KEYS, "distribution", *MOMENTS, "distance")
    fitted = fitted.mapInPandas(with_shapes, "dataset string, column_name string, distribution string, mean double, std double, lower double, upper double, "
                                             "distance double, shape_a double, shape_b double")
    order = F.array_position(F.array(*map(F.lit, DISTRIBUTIONS)), F.col("distribution"))
    first = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.asc_nulls_last("distance"), order)) == 1
    return fitted.select(*KEYS, "distribution", *MOMENTS, "shape_a", "shape_b", "distance", (first & F.col("distance").isNotNull()).alias("best"))
