"""Shards of near-equal size from sampled splitters.

Records are range-partitioned by the hash of their text, so equal texts stay together as far as
equal sizes allow. A sample of keys, weighted by record size, gives the range boundaries at its
quantiles; ranges that turn out overfull are subdivided. Running sums over the ranges then place
every record, and each shard takes one sixteenth (or one n-th) of all bytes in that order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from equitab.llm.durable import durable
from equitab.sources.tables import read_table

ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 32


def _range_of(key: Column, tie: Column, bounds: list[tuple[int, int]]) -> Column:
    """How many of the sorted boundaries (key, tie) are not above the record, by binary search."""
    if not bounds:
        return F.lit(0)
    keys, ties = F.lit([b[0] for b in bounds]), F.lit([b[1] for b in bounds])
    steps = F.lit([1 << i for i in reversed(range(len(bounds).bit_length()))])

    def step(below: Column, width: Column) -> Column:
        other, other_tie = F.get(keys, below + width - 1), F.get(ties, below + width - 1)
        above = (key > other) | ((key == other) & (tie >= other_tie))
        return F.when((below + width <= len(bounds)) & above, below + width).otherwise(below)

    return F.aggregate(steps, F.lit(0), step)


def _splitters(records: DataFrame, n_ranges: int, total: int) -> list[tuple[int, int]]:
    """Boundaries at the quantiles of a sample in which a record's chance follows its size."""
    share = total / (n_ranges * SAMPLES_PER_RANGE)  # each sampled record stands for this many bytes, or its own size
    draw = F.pmod(F.xxhash64("tie", F.lit(17)), F.lit(1 << 30)) / float(1 << 30)
    sample = records.where(draw * share < F.col("size")).select("key", "tie", F.greatest("size", F.lit(share)).alias("weight"))
    bounds, seen, rows = [], 0.0, sorted(sample.collect())
    step = sum(r["weight"] for r in rows) / n_ranges
    for row in rows:
        if seen >= step * (len(bounds) + 1):
            bounds.append((row["key"], row["tie"]))
        seen += row["weight"]
    return bounds


def assign_shards(documents: DataFrame, n_shards: int = 16) -> DataFrame:
    """Give each document a shard from 0 to ``n_shards`` - 1 and a gapless slot in it.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus one), ``text_crc32``, ``shard`` and
    ``slot``. Shard sizes differ by about one document. A null text counts as empty; null and
    repeated keys keep all their rows; an empty table gives no rows; other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = durable(documents.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("key"), F.xxhash64("doc_id", F.lit(3)).alias("tie")))
    rows, total = records.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    n_ranges = max(4 * n_shards, math.ceil(rows / ROWS_PER_RANGE))
    ranged = records.withColumn("range", _range_of(F.col("key"), F.col("tie"), _splitters(records, n_ranges, total)))

    mean = total / n_ranges
    pieces = ranged.groupBy("range").agg(F.greatest(F.lit(1), F.ceil(F.sum("size") / F.lit(2 * mean or 1))).alias("pieces"))
    # One row per range: n_ranges is known, and so is the size of what is broadcast.
    placed = (ranged.join(F.broadcast(pieces), "range")
              .withColumn("part", F.pmod(F.xxhash64("tie", F.lit(5)), "pieces")))
    earlier = Window.orderBy("range", "part").rowsBetween(Window.unboundedPreceding, -1)
    sums = (placed.groupBy("range", "part").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
            .select("range", "part", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
                    F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("rows_before")))
    order = Window.partitionBy("range", "part").orderBy("key", "tie", "doc_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(upto) - F.col("size") / 2
    ordered = durable(placed.join(F.broadcast(sums), ["range", "part"]).select(
        "doc_id", "size", "text_crc32", (F.col("rows_before") + F.row_number().over(order) - 1).alias("place"),
        F.least(F.lit(n_shards - 1), F.floor(middle * n_shards / F.lit(total or 1))).cast("int").alias("shard")))
    first = ordered.groupBy("shard").agg(F.min("place").alias("first"))
    return ordered.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first")).alias("slot"))


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents into 16 shards of near-equal bytes."""
    return assign_shards(read_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
