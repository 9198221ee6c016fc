import pytest
from pyspark.sql import functions as F

from equitab.functions import rules as RU
from equitab.plans import integrity as I
from tests.conftest import sf_dir
from tests.oracle import assert_matches


def test_pair_bounds_match_sql(spark):
    root = sf_dir("0.01")
    assert_matches(I.mine_pair_bounds(spark, root), root, I.MINE_PAIR_BOUNDS_SQL)
    assert_matches(I.check_pair_bounds(spark, root), root, I.CHECK_PAIR_BOUNDS_SQL)


def test_quarantine_and_valid_cover_prepared(spark):
    root = sf_dir("0.001")
    audit = I.audit_rule_violations(spark, root)
    assert audit.count() == 65
    quarantine = I.quarantine_invalid_rows(spark, root)
    valid = I.enforce_rule_set(spark, root)
    assert quarantine.join(valid, ["dataset", "row_ref"]).count() == 0
    totals = {r.dataset: r.n_rows for r in audit.select("dataset", "n_rows").distinct().collect()}
    q = {r.dataset: r["count"] for r in quarantine.groupBy("dataset").count().collect()}
    v = {r.dataset: r["count"] for r in valid.groupBy("dataset").count().collect()}
    for name, n in totals.items():
        assert q.get(name, 0) + v.get(name, 0) == n, name
    # per-rule failures in the audit equal the rule's occurrences in the quarantine lists
    per_rule = {(r.dataset, r.rule_no): r.n_failed for r in audit.collect()}
    exploded = quarantine.select("dataset", F.explode("failed_rules").alias("rule_no")).groupBy("dataset", "rule_no").count()
    for r in exploded.collect():
        assert per_rule[(r.dataset, r.rule_no)] == r["count"]
    assert quarantine.filter(F.col("n_failed") != F.size("failed_rules")).count() == 0


def test_rule_boundaries(spark):
    df = spark.createDataFrame(
        [(60, 75, "yes", 0, "no", "no", "failure", 1, None),
         (59, 75, "yes", -1, "no", "no", "success", 0, float("nan")),
         (12, 20, "no", 5, "no", "no", "unknown", 0, 3.0)],
        "months long, age long, default string, balance long, housing string, loan string, "
        "poutcome string, previous long, x double")
    dt = RU.dtypes_of(df)
    long_duration = RU.linear_bound(["months", "age"])
    credit = RU.default_has_credit(["default", "balance", "housing", "loan"])
    x_small = RU.scalar_inequality("x", "<", 2)
    got = df.select(long_duration.holds(dt).alias("a"), credit.holds(dt).alias("b"),
                    x_small.holds(dt).alias("c")).collect()
    assert [r.a for r in got] == [False, True, True]
    assert [r.b for r in got] == [False, True, True]
    assert [r.c for r in got] == [True, True, False]      # NULL and NaN operands hold
    with pytest.raises(RU.UnknownRuleColumn):
        RU.scalar_inequality("nope", "<", 1).holds(dt)


def test_custom_rule_transform(spark):
    out = {(r.stage, r.rule_no): r.n_failed for r in I.custom_rule_check(spark, sf_dir()).collect()}
    assert out[("transformed", 100)] == 0
    own = {rule: n for (stage, rule), n in out.items() if stage == "transformed" and rule < 100}
    assert own and own == {rule: n for (stage, rule), n in out.items() if stage == "restored"}
