"""Attribution jobs for the stand-in CREDIT rule: exact Shapley contributions of the rows it is
least sure about, against the clean (rule-abiding) and the plain background, and the tables behind
the waterfall, histogram and side-by-side comparison charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equitab.operators import attribution as AT
from equitab.operators import catalog as C
from equitab.plans.decision_rules import most_uncertain
from equitab.sources.tables import read_checked

# The rule z = u + d30 + 2 * d90 - 2 as feature weights and bias.
RULE_WEIGHTS = {"revolving_utilization": 1.0, "late_30_59_days": 1.0, "late_90_days": 2.0}
RULE_BIAS = -2.0
HISTOGRAM_BINS = 15


def _backgrounds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    feats = list(RULE_WEIGHTS)
    raw = read_checked(spark, root, "credit_history")
    present = [F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double")) for c in feats]
    plain = raw.filter(present[0] & present[1] & present[2]).select(*feats)
    return {"constrained": C.prepared(spark, root, "CREDIT").select(*feats), "plain": plain}


def _explained(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    chosen = most_uncertain(spark, root, k).select("row_id")
    return C.prepared(spark, root, "CREDIT").join(chosen, "row_id", "left_semi").select("row_id", *RULE_WEIGHTS)


def shapley_contributions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    explained = _explained(spark, root, k).cache()
    parts = [AT.shapley_linear_rule(spark, explained, bg, RULE_WEIGHTS, RULE_BIAS).select(F.lit(v).alias("variant"), "*")
             for v, bg in _backgrounds(spark, root).items()]
    return parts[0].unionByName(parts[1])


def contribution_waterfall(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    contrib = shapley_contributions(spark, root, k).filter(F.col("variant") == "constrained")
    base = most_uncertain(spark, root, k).agg(F.avg(F.col("prediction").cast("double")).alias("base"))
    step = F.row_number().over(Window.partitionBy("row_id").orderBy(F.abs("contribution").desc(), "feature"))
    ordered = contrib.withColumn("step", step.cast("int")).crossJoin(base)      # base: one row
    running = F.sum("contribution").over(Window.partitionBy("row_id").orderBy("step")
                                         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return ordered.select("row_id", "step", "feature", "contribution", "base", (F.col("base") + running).alias("running_total"))


def contribution_histogram(spark: SparkSession, root: str, k: int = 100, bins: int = HISTOGRAM_BINS) -> DataFrame:
    contrib = shapley_contributions(spark, root, k)
    ranges = contrib.groupBy("variant", "feature").agg(F.min("contribution").alias("lo"), F.max("contribution").alias("hi"))
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(
        F.least(F.floor((F.col("contribution") - F.col("lo")) / width).cast("int") + 1, F.lit(bins)))
    counts = contrib.join(ranges, ["variant", "feature"]).groupBy("variant", "feature", b.alias("bin")) \
                    .agg(F.count(F.lit(1)).alias("n"))
    grid = ranges.select("variant", "feature", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return grid.join(counts, ["variant", "feature", "bin"], "left").select(
        "variant", "feature", F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * width).alias("bin_low"),
        (F.col("lo") + F.col("bin") * width).alias("bin_high"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def compare_contributions(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    contrib = shapley_contributions(spark, root, k)
    wide = contrib.groupBy("row_id", "feature").pivot("variant", ["plain", "constrained"]).agg(F.first("contribution"))
    rows = most_uncertain(spark, root, k).select("row_id", "target", "score")
    position = F.dense_rank().over(Window.orderBy("target", "score", "row_id"))    # over the k explained rows
    return wide.join(rows, "row_id").select(position.cast("int").alias("position"), "row_id", "feature",
                                            "target", "score", "plain", "constrained")
