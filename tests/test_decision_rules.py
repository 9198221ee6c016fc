import pytest
from pyspark.sql import functions as F
from equitab.plans import decision_rules as R
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (R.confusion_counts, R.CONFUSION_COUNTS_SQL),
    (R.fairness_report, R.FAIRNESS_REPORT_SQL),
    (R.fairness_report_last_present, R.FAIRNESS_REPORT_LAST_PRESENT_SQL),
    (R.fairness_report_literal_adv, R.FAIRNESS_REPORT_LITERAL_ADV_SQL),
    (R.fairness_report_traveltime, R.FAIRNESS_REPORT_TRAVELTIME_SQL),
    (R.filtered_score, R.FILTERED_SCORE_SQL),
    (R.decision_rule_disparity, R.DECISION_RULE_DISPARITY_SQL),
    (R.error_breakdown, R.ERROR_BREAKDOWN_SQL),
    (R.most_uncertain, R.MOST_UNCERTAIN_SQL),
    (R.score_density, R.SCORE_DENSITY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, job, sql):
    assert_matches(job(spark, sf_dir("0.01")), sf_dir("0.01"), sql)


def test_credit_age_bands(spark):
    df = R.bucket_age(spark, sf_dir()).filter("dataset = 'CREDIT'")
    assert_matches(df, sf_dir(), R.CREDIT_AGE_BANDS_SQL)
    bank = R.bucket_age(spark, sf_dir()).filter("dataset = 'BANK'")
    assert bank.filter((F.col("over_60") == 1) != (F.col("band") == "> 60")).count() == 0


# Hand-worked slices: (targets, predictions) -> fnr, fpr, f1, accuracy, selection_rate, ppv, size
EDGE = [
    ([1, 1, 1, 0, 0], [1, 1, 0, 1, 0], [1 / 3, 1 / 2, 2 / 3, 3 / 5, 3 / 5, 2 / 3, 5]),
    ([1, 0], [0, 0], [1, 0, 0, 1 / 2, 0, None, 2]),
    ([1, 1], [1, 1], [0, None, 1, 1, 1, 1, 2]),
    ([0, 0], [0, 0], [None, 0, 0, 1, 0, None, 2]),
]
