"""Integrity rules on worked values."""

from equitab.functions.rules import contacted_with_outcome, dtypes_of, inequality


def kept(df, rule):
    return [r.i for r in df.where(rule.holds(dtypes_of(df))).orderBy("i").collect()]


def test_inequality(spark):
    df = spark.createDataFrame([(0, 1.0, 2.0), (1, 2.0, 2.0), (2, 3.0, 2.0), (3, None, 2.0), (4, 3.0, float("nan"))], "i int, low double, high double")
    assert kept(df, inequality("low", "high")) == [0, 1, 3, 4]
    assert kept(df, inequality("low", "high", strict_boundaries=True)) == [0, 3, 4]


def test_a_known_outcome_needs_contacts(spark):
    df = spark.createDataFrame([(0, "success", 2), (1, "failure", 0), (2, "unknown", 0), (3, "success", None), (4, None, 0), (5, "success", 1)], "i int, outcome string, contacts int")
    assert kept(df, contacted_with_outcome(["outcome", "contacts"], min_contacts=1)) == [0, 2, 3, 4, 5]
    assert kept(df, contacted_with_outcome(["outcome", "contacts"])) == [0, 1, 2, 3, 4, 5]
