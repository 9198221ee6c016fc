"""Connected components of a graph given as links, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equitab.llm.durable import durable


def _star(links: DataFrame, large: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours, and itself, on its smallest neighbour."""
    turned = links.select(F.col("b").alias("a"), F.col("a").alias("b"))
    around = links.union(turned) if large else links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    moved = around.join(lowest, "a").where(F.col("b") > F.col("a") if large else F.col("b") != F.col("low")).select(
        F.col("b").alias("a"), F.col("low").alias("b"))
    own = lowest.where("a <> low").select("a", F.col("low").alias("b"))
    return moved.union(own).where("a <> b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every node that has a link.

    ``links`` has two integer columns. Rounds grow with the logarithm of the longest chain, and each
    moves about as many rows as there are links. Links with a null end or to the same node are ignored.
    """
    first, second = links.columns
    current = durable(links.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a <> b").distinct())
    state = None
    while True:
        now = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", "b").distinct())
        state = now
        current = durable(_star(_star(current, large=True), large=False))
