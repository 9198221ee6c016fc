import pytest
from pyspark.sql import functions as F

from equitab.operators import results as RS
from equitab.plans import analysis as A
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (A.tidy_results, A.TIDY_RESULTS_SQL),
    (A.fold_summary, A.FOLD_SUMMARY_SQL),
    (A.best_params, A.BEST_PARAMS_SQL),
    (A.best_results, A.BEST_RESULTS_SQL),
    (A.metric_matrix, A.METRIC_MATRIX_SQL),
    (A.disparity_ratio, A.DISPARITY_RATIO_SQL),
    (A.fold_distribution, A.FOLD_DISTRIBUTION_SQL),
    (A.results_table, A.RESULTS_TABLE_SQL),
    (A.constraint_effect, A.CONSTRAINT_EFFECT_SQL),
    (A.size_curve, A.SIZE_CURVE_SQL),
    (A.pending_units, A.PENDING_UNITS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    assert_matches(job(spark, sf_dir("0.01")), sf_dir("0.01"), sql)


def test_unparseable_names_are_rejected(spark):
    raw = spark.read.parquet(sf_dir() + "/search_scores.parquet").limit(3) \
               .withColumn("scorer", F.lit("recall_age_dis"))
    with pytest.raises(Exception, match="unparseable scorer"):
        RS.tidy_scores(raw).collect()


def test_restart_replaces_whole_unit(spark):
    rows = [("D", "param_tuning", "GC|PREP|LR", 1, "{}", 0, "test", "f1", 0.5, 1, "2026-01-01 00:00:00"),
            ("D", "param_tuning", "GC|PREP|LR", 1, "{}", 0, "test", "fnr", 0.2, 1, "2026-01-01 00:00:00"),
            ("D", "param_tuning", "GC|PREP|LR", 1, "{}", 0, "test", "f1", 0.7, 2, "2026-01-01 01:00:00")]
    raw = spark.createDataFrame(rows, "dataset string, experiment string, est_name string, candidate_id int, "
                                      "params string, fold int, split string, scorer string, value double, "
                                      "run_id long, finished_at string") \
               .withColumn("finished_at", F.to_timestamp("finished_at"))
    out = RS.tidy_scores(raw).collect()
    assert [(r.metric, r.value) for r in out] == [("f1", 0.7)]


def test_ties_and_missing_values_within_a_write(spark):
    key, at = ("D", "param_tuning", "GC|PREP|LR", 1), "2026-01-01 00:00:00"
    rows = [(*key, "first", 0, "test", "f1", 0.9, 1, at), (*key, "second", 0, "test", "f1", 0.3, 2, at), (*key, "third", 0, "test", "f1", 0.4, 2, at),
            (*key, "a", 0, "test", "fnr", 0.5, 1, at), (*key, "b", 0, "test", "fnr", None, 2, at),
            (*key, "a", 1, "test", "f1", 0.6, 1, at), (*key, "a", 1, "test", "f1", 0.6, 1, at),
            (None, None, None, None, None, None, None, None, None, None, at), (*key, "a", 2, "test", "f1", 0.6, 1, None)]
    raw = spark.createDataFrame(rows, "dataset string, experiment string, est_name string, candidate_id int, params string, fold int, "
                                      "split string, scorer string, value double, run_id long, finished_at string").withColumn("finished_at", F.to_timestamp("finished_at"))
    out = {(r.fold, r.scorer): (r.params, r.value, r.run_id) for r in RS.latest_writes(raw).collect()}
    assert out == {(0, "f1"): ("third", 0.4, 2), (0, "fnr"): ("b", None, 2), (1, "f1"): ("a", 0.6, 1), (None, None): (None, None, None)}


def test_summary_moves_the_log_once_and_without_params(spark, capsys):
    raw = spark.read.parquet(sf_dir() + "/search_scores.parquet")
    RS.fold_summary(RS.tidy_scores(raw)).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 2 and "params" not in plan      # the log by candidate, its summary by pipeline


def test_report_lines(spark):
    lines = A.write_report(spark, sf_dir("0.01"))
    files = {r.file_name for r in lines.collect()}
    assert any(f.startswith("overall_f1_") for f in files)
    one = sorted(lines.filter(F.col("file_name") == sorted(files)[0]).collect(), key=lambda r: r.line_no)
    assert one[0].line == ",,LR,KNN,DT,RF" and len(one) == 6
    assert one[3].line.startswith("2,CONST\\_GC,")
    for r in one[1:]:
        for v in r.line.split(",")[2:]:
            assert v in ("nan", "inf") or len(v.split(".")[1]) == 3
