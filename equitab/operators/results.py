"""From the raw model-search log to tidy scores, fold summaries, best candidates and reports.

The search log holds one row per score written by a search worker. A *unit* is one candidate
on one fold; a restart rewrites the whole unit, so only a unit's newest write counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equitab.functions.metrics import METRICS, RATIO_METRICS, ratio_status

UNIT = ["dataset", "experiment", "est_name", "candidate_id", "fold"]
PIPELINE = ["dataset", "generator", "constrained", "classifier"]
CANDIDATE = ["dataset", "experiment", "generator", "constrained", "classifier", "candidate_id"]
SCORE_KEYS = ["split", "eval_on", "attribute", "grp", "metric"]
CLASSIFIER_COLUMNS = ["LR", "KNN", "DT", "RF"]
ROW_LABELS = ["NONE", "GC", "CONST_GC", "TVAE", "CONST_TVAE"]

EST_NAME = r"^(CONST_)?([A-Za-z0-9]+)\|PREP\|([A-Za-z0-9]+)$"
_METRIC_ALTERNATION = "|".join(sorted(METRICS, key=len, reverse=True))
SCORER = rf"^({_METRIC_ALTERNATION})(_(.+)_(dis|adv))?$"


def _reject(bad: Column, message: Column, value: Column) -> Column:
    """``value``, failing the job on the first row where ``bad`` holds."""
    return F.when(bad, F.raise_error(message)).otherwise(value)


def latest_writes(raw: DataFrame) -> DataFrame:
    """Rows of each unit's newest write, then one row per unit, split and scorer.

    Ties go to the greater run_id, then the greater value. The rows are dealt out by candidate, so that one
    shuffle serves the window, the aggregate and a later summary over a candidate's folds. Each column has
    its own aggregate: a job that does not use the long params does not move them either.
    """
    by_candidate = raw.repartition("dataset", "experiment", "candidate_id")
    newest = by_candidate.withColumn("_newest", F.max("finished_at").over(Window.partitionBy(*UNIT))) \
                         .filter(F.col("finished_at") == F.col("_newest"))
    order = F.struct("run_id", "value")
    return newest.groupBy(*UNIT, "split", "scorer").agg(
        *[F.max_by(c, order).alias(c) for c in ("params", "value", "run_id", "finished_at")])


def parse_names(df: DataFrame) -> DataFrame:
    """Split est_name into generator / constrained / classifier and scorer into its parts."""
    est_ok = F.col("est_name").rlike(EST_NAME)
    synth = F.col("scorer").endswith("_synth")
    base = F.when(synth, F.expr("substring(scorer, 1, length(scorer) - 6)")).otherwise(F.col("scorer"))
    scorer_ok = base.rlike(SCORER)
    generator = _reject(~est_ok, F.concat(F.lit("unparseable pipeline name: "), F.col("est_name")),
                        F.regexp_extract("est_name", EST_NAME, 2))
    metric = _reject(~scorer_ok, F.concat(F.lit("unparseable scorer name: "), F.col("scorer")),
                     F.regexp_extract(base, SCORER, 1))
    attribute = F.regexp_extract(base, SCORER, 3)
    grp = F.regexp_extract(base, SCORER, 4)
    return df.select(
        "dataset", "experiment", generator.alias("generator"),
        (F.regexp_extract("est_name", EST_NAME, 1) == "CONST_").alias("constrained"),
        F.regexp_extract("est_name", EST_NAME, 3).alias("classifier"),
        F.col("candidate_id").cast("int"), "params",
        F.when(F.col("experiment") == "synth_size",
               F.get_json_object("params", "$.n_rows").cast("double")).alias("size_factor"),
        F.col("fold").cast("int"), "split",
        F.when(synth, "synth").otherwise("real").alias("eval_on"),
        F.when(attribute == "", "overall").otherwise(attribute).alias("attribute"),
        F.when(grp == "", "overall").otherwise(grp).alias("grp"),
        metric.alias("metric"),
        F.when(~F.isnan("value"), F.col("value")).alias("value"))


def tidy_scores(raw: DataFrame) -> DataFrame:
    return parse_names(latest_writes(raw))


def fold_summary(tidy: DataFrame, *extra: str) -> DataFrame:
    """Mean and population deviation over folds (NULL if any fold is NULL) and rank in pipeline.

    ``extra`` names columns of a candidate, such as its params, to carry along.
    """
    keys = CANDIDATE + SCORE_KEYS
    complete = F.count("value") == F.count(F.lit(1))
    agg = tidy.groupBy(*keys).agg(F.count(F.lit(1)).cast("int").alias("n_folds"),
                                  F.when(complete, F.avg("value")).alias("mean"),
                                  F.when(complete, F.stddev_pop("value")).alias("std"),
                                  *[F.max(c).alias(c) for c in extra])
    peers = [k for k in keys if k != "candidate_id"]
    rank = F.rank().over(Window.partitionBy(*peers).orderBy(F.desc_nulls_last("mean"))).cast("int")
    return agg.select(*keys, "n_folds", "mean", "std", rank.alias("rank"), *extra)


def candidate_params(tidy: DataFrame) -> DataFrame:
    return tidy.groupBy(*CANDIDATE).agg(F.max("params").alias("params"), F.max("size_factor").alias("size_factor"))


def best_candidates(summary: DataFrame, metric: str = "f1") -> DataFrame:
    """Per pipeline, the param-tuning candidate with the best mean test metric on real rows."""
    f1 = summary.filter((F.col("experiment") == "param_tuning") & (F.col("split") == "test")
                        & (F.col("eval_on") == "real") & (F.col("attribute") == "overall")
                        & (F.col("metric") == metric))
    order = Window.partitionBy(*PIPELINE).orderBy(F.desc_nulls_last("mean"), F.asc("candidate_id"))
    return f1.withColumn("_r", F.row_number().over(order)).filter(F.col("_r") == 1).drop("_r")


def best_params(summary: DataFrame, tidy: DataFrame, metric: str = "f1") -> DataFrame:
    """The best candidate of each pipeline with its settings."""
    best = best_candidates(summary, metric)
    params = candidate_params(tidy.filter(F.col("experiment") == "param_tuning")).drop("experiment", "size_factor")
    return best.join(params, PIPELINE + ["candidate_id"], "left").select(
        *PIPELINE, "candidate_id", "params", F.col("mean").alias("mean_f1"))


def best_results(summary: DataFrame, best: DataFrame) -> DataFrame:
    rows = summary.filter((F.col("experiment") == "param_tuning") & (F.col("split") == "test")
                          & (F.col("eval_on") == "real"))
    return rows.join(best.select(*PIPELINE, "candidate_id"), PIPELINE + ["candidate_id"], "left_semi").select(
        *PIPELINE, "candidate_id", "attribute", "grp", "metric", "mean", "std", "n_folds")


def row_label(generator: Column, constrained: Column) -> Column:
    return F.concat(F.when(constrained, F.lit("CONST_")).otherwise(F.lit("")), generator)


def metric_matrix(best: DataFrame) -> DataFrame:
    labelled = best.withColumn("row_label", row_label(F.col("generator"), F.col("constrained")))
    wide = (labelled.groupBy("dataset", "attribute", "grp", "metric", "row_label")
            .pivot("classifier", CLASSIFIER_COLUMNS + ["CONSTANT"]).agg(F.first("mean")))
    return wide.select("dataset", "attribute", "grp", "metric", "row_label",
                       *[F.col(c).cast("double").alias(c) for c in CLASSIFIER_COLUMNS])


def disparity_ratio(best: DataFrame) -> DataFrame:
    groups = best.filter(F.col("grp").isin("dis", "adv") & F.col("metric").isin(*RATIO_METRICS))
    wide = groups.groupBy(*PIPELINE, "attribute", "metric").agg(
        F.max(F.when(F.col("grp") == "adv", F.col("mean"))).alias("adv_mean"),
        F.max(F.when(F.col("grp") == "dis", F.col("mean"))).alias("dis_mean"))
    ratio, status = ratio_status(F.col("adv_mean"), F.col("dis_mean"))
    return wide.select(*PIPELINE, "attribute", "metric", "adv_mean", "dis_mean", ratio.alias("ratio"),
                       status.alias("status"))


def fold_distribution(tidy: DataFrame, best: DataFrame) -> DataFrame:
    """Box-plot statistics of each best pipeline's per-fold test values."""
    keys = PIPELINE + ["attribute", "grp", "metric"]
    rows = (tidy.filter((F.col("experiment") == "param_tuning") & (F.col("split") == "test")
                        & (F.col("eval_on") == "real") & (F.col("classifier") != "CONSTANT")
                        & F.col("value").isNotNull())
            .join(best.select(*PIPELINE, "candidate_id"), PIPELINE + ["candidate_id"], "left_semi"))
    q = F.percentile("value", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).over(Window.partitionBy(*keys))
    with_q = rows.withColumn("_q", q)
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo_fence, hi_fence = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    out = with_q.groupBy(*keys).agg(
        F.count(F.lit(1)).cast("int").alias("n_values"),
        F.first(q1).alias("q1"), F.first(F.col("_q")[1]).alias("median"), F.first(q3).alias("q3"),
        F.min(F.when(F.col("value") >= lo_fence, F.col("value"))).alias("low_whisker"),
        F.max(F.when(F.col("value") <= hi_fence, F.col("value"))).alias("high_whisker"),
        F.count_if((F.col("value") < lo_fence) | (F.col("value") > hi_fence)).cast("int").alias("n_outliers"))
    return out


def results_table(best: DataFrame, primary: DataFrame) -> DataFrame:
    """Each dataset's adv / dis / overall means of its primary sensitive attribute."""
    rows = best.join(primary, ["dataset"], "left")
    keep = (F.col("attribute") == "overall") | (F.col("attribute") == F.col("primary_attribute"))
    column = F.when(F.col("attribute") == "overall", "ovr").otherwise(F.col("grp"))
    return rows.filter(keep).select(*PIPELINE, "metric", column.alias("column"), F.col("mean").alias("value"))


def constraint_effect(best: DataFrame) -> DataFrame:
    rows = best.filter(F.col("generator").isin("GC", "TVAE") & F.col("classifier").isin(*CLASSIFIER_COLUMNS))
    wide = rows.groupBy("dataset", "generator", "classifier", "attribute", "grp", "metric").agg(
        F.max(F.when(~F.col("constrained"), F.col("mean"))).alias("unconstrained"),
        F.max(F.when(F.col("constrained"), F.col("mean"))).alias("constrained_value"))
    return wide.withColumn("difference", F.col("unconstrained") - F.col("constrained_value"))


def size_curve(summary: DataFrame, tidy: DataFrame) -> DataFrame:
    rows = summary.filter((F.col("experiment") == "synth_size") & (F.col("split") == "test")
                          & (F.col("eval_on") == "real") & (F.col("attribute") == "overall")
                          & (F.col("classifier") != "CONSTANT"))
    factors = candidate_params(tidy.filter(F.col("experiment") == "synth_size")).drop("params")
    joined = rows.join(factors, CANDIDATE, "left").withColumn("size_factor", F.bround("size_factor", 1))
    complete = F.count("mean") == F.count(F.lit(1))
    return joined.groupBy("dataset", "generator", "constrained", "classifier", "metric", "size_factor").agg(
        F.when(complete, F.sum(F.col("mean") * F.col("n_folds")) / F.sum("n_folds")).alias("mean"),
        F.sum("n_folds").cast("int").alias("n_folds"))


def expected_scorers(spark, attributes: dict[str, list[str]]) -> DataFrame:
    """Every (dataset, split, scorer) a finished unit must hold: 7 metrics overall and per group,
    each also on synthetic rows, on both splits. Built from configuration, so its size is fixed."""
    rows = []
    for dataset, attrs in attributes.items():
        names = list(METRICS) + [f"{m}_{a}_{g}" for m in METRICS for a in attrs for g in ("dis", "adv")]
        names += [f"{n}_synth" for n in names]
        rows += [(dataset, split, n) for split in ("train", "test") for n in names]
    return spark.createDataFrame(rows, "dataset string, split string, scorer string")


def pending_units(raw: DataFrame, expected: DataFrame, n_folds: int = 5) -> DataFrame:
    """Grid units (seen candidates x folds 0..n-1) without a complete write."""
    need = expected.groupBy("dataset").agg(F.count(F.lit(1)).alias("n_needed"))
    have = (raw.join(F.broadcast(expected), ["dataset", "split", "scorer"], "left_semi")
            .select(*UNIT, "run_id", "finished_at", "split", "scorer").distinct()
            .groupBy(*UNIT, "run_id", "finished_at").agg(F.count(F.lit(1)).alias("n_have")))
    finished = have.join(F.broadcast(need), "dataset").filter(F.col("n_have") == F.col("n_needed")) \
                   .select(*UNIT).distinct()
    grid = raw.select("dataset", "experiment", "est_name", "candidate_id").distinct() \
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(n_folds - 1))).alias("fold"))
    seen = raw.groupBy(*UNIT).agg(F.count(F.lit(1)).alias("n_rows_seen"))
    return (grid.join(finished, UNIT, "left_anti").join(seen, UNIT, "left")
            .select("dataset", "experiment", "est_name", F.col("candidate_id").cast("int"), F.col("fold").cast("int"),
                    F.coalesce("n_rows_seen", F.lit(0)).cast("long").alias("n_rows_seen")))


def _fmt(v: Column) -> Column:
    """Three decimals rounded half-even; 'nan' for NULL or NaN, 'inf' for infinities."""
    return (F.when(v.isNull() | F.isnan(v), F.lit("nan"))
            .when(v == float("inf"), F.lit("inf")).when(v == float("-inf"), F.lit("-inf"))
            .otherwise(F.format_string("%.3f", F.bround(v, 3))))


def report_lines(matrix: DataFrame, file_name: Column) -> DataFrame:
    """CSV lines of generator x classifier matrices: columns file_name, dataset keys and values.

    ``matrix`` has one row per (file, row_label) with LR, KNN, DT, RF values; every file gets the
    header line and all five row labels, missing ones as 'nan'.
    """
    files = matrix.select(file_name.alias("file_name")).distinct()
    labels = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(l).alias("row_label")) for i, l in enumerate(ROW_LABELS)])
    grid = files.select("file_name", F.inline(labels))
    values = matrix.select(file_name.alias("file_name"), "row_label", *CLASSIFIER_COLUMNS)
    body = grid.join(values, ["file_name", "row_label"], "left").select(
        "file_name", (F.col("i") + 1).cast("int").alias("line_no"),
        F.concat_ws(",", F.col("i").cast("string"), F.replace(F.col("row_label"), F.lit("_"), F.lit("\\_")),
                    *[_fmt(F.col(c)) for c in CLASSIFIER_COLUMNS]).alias("line"))
    header = files.select("file_name", F.lit(0).alias("line_no"), F.lit(",," + ",".join(CLASSIFIER_COLUMNS)).alias("line"))
    return header.unionByName(body)


def report_files(matrix: DataFrame, disparity: DataFrame) -> DataFrame:
    """(file_name, line_no, line) of the overall-metric and disparity report files."""
    overall = matrix.filter((F.col("attribute") == "overall") & F.col("metric").isin(*RATIO_METRICS))
    overall_lines = report_lines(overall, F.concat(F.lit("overall_"), F.col("metric"), F.lit("_"),
                                                   F.col("dataset"), F.lit(".csv")))
    disp = (disparity.withColumn("row_label", row_label(F.col("generator"), F.col("constrained")))
            .groupBy("dataset", "attribute", "metric", "row_label")
            .pivot("classifier", CLASSIFIER_COLUMNS + ["CONSTANT"]).agg(F.first("ratio")))
    disp_lines = report_lines(disp, F.concat(F.lit("metric_disp_"), F.col("dataset"), F.lit("_"),
                                             F.col("attribute"), F.lit("_"), F.col("metric"), F.lit(".csv")))
    return overall_lines.unionByName(disp_lines)
