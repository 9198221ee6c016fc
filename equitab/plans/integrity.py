"""Integrity-rule jobs over the prepared datasets."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.functions import rules as RU
from equitab.operators import catalog as C
from equitab.operators import validation as V
from equitab.plans.datasets import PREPARE_LAW_SCHOOL_SQL
from equitab.sources import store
from equitab.sources.tables import read_checked

PAIR_COLUMNS = ["lsat", "ugpa", "zfygpa"]
DOMAIN_COLUMNS = ["lsat", "ugpa", "zfygpa"]


def _rules(ds: C.Dataset):
    return [(s.rule_no, s.constraint_class, RU.rule_from_spec(s.constraint_class, s.parameters))
            for s in ds.rule_specs]


def audit_rule_violations(spark: SparkSession, root: str) -> DataFrame:
    """Failures per rule of every dataset: one aggregate scan per prepared dataset."""
    parts = [V.rule_failures(ds.df, _rules(ds), name) for name, ds in C.load_catalog(spark, root).items()]
    return reduce(DataFrame.unionByName, parts)


def _flagged(ds: C.Dataset) -> DataFrame:
    return V.flag_rows(ds.df, [(no, rule) for no, _, rule in _rules(ds)])


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write each dataset's valid rows and the quarantine table; return the quarantine."""
    parts = []
    for name, ds in C.load_catalog(spark, root).items():
        flagged = _flagged(ds)
        store.publish(flagged.filter(F.col("n_failed") == 0).drop("failed_rules", "n_failed"),
                      f"valid/{name.replace(' ', '_')}")
        parts.append(flagged.filter(F.col("n_failed") > 0).select(
            F.lit(name).alias("dataset"), C.row_ref(ds.df).alias("row_ref"),
            F.col("failed_rules").cast("array<int>"), "n_failed"))
    quarantine = reduce(DataFrame.unionByName, parts)
    return store.publish_and_read(quarantine, "quarantine", partition_by=["dataset"]) \
        .select("dataset", "row_ref", "failed_rules", "n_failed")


def enforce_rule_set(spark: SparkSession, root: str) -> DataFrame:
    """Rows passing the whole rule set of their dataset; each dataset's valid rows are written."""
    parts = []
    for name, ds in C.load_catalog(spark, root).items():
        dt = RU.dtypes_of(ds.df)
        valid = ds.df.filter(RU.all_hold([r for _, _, r in _rules(ds)], dt))
        written = store.publish_and_read(valid, f"valid/{name.replace(' ', '_')}")
        parts.append(written.select(F.lit(name).alias("dataset"), C.row_ref(written).alias("row_ref"),
                                    F.lit(len(ds.features)).cast("int").alias("n_features"),
                                    F.col("target").cast("int")))
    return reduce(DataFrame.unionByName, parts)


def mine_pair_bounds(spark: SparkSession, root: str) -> DataFrame:
    return V.mine_pair_bounds(C.prepared(spark, root, "LAW SCHOOL"), PAIR_COLUMNS)


def check_pair_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Raw law-school records checked against bounds frozen from the prepared table."""
    bounds = [tuple(r) for r in mine_pair_bounds(spark, root).collect()]   # 27 model parameters
    raw = read_checked(spark, root, "law_students")
    present = [F.col(c).isNotNull() & ~F.isnan(c) for c in PAIR_COLUMNS]
    checked = raw.filter(reduce(lambda a, b: a & b, present))
    return V.check_pair_bounds(checked, bounds)


def enforce_domain(spark: SparkSession, root: str) -> DataFrame:
    params = V.fit_domain(C.prepared(spark, root, "LAW SCHOOL"), DOMAIN_COLUMNS)
    raw = read_checked(spark, root, "law_students")
    cols = V.enforce_domain(raw, params)
    return raw.select("ID", *[cols[c].alias(c) for c in DOMAIN_COLUMNS])


def custom_rule_check(spark: SparkSession, root: str) -> DataFrame:
    """CREDIT's rule set plus user rules, one with a transform that derives the flag it checks.

    The derived-flag rule's transform sets the helper column ``over_60`` before checking and its
    reverse transform removes it again, after which the dataset's own rules are checked once more
    (stage ``restored``); a second user rule is a plain Column predicate.
    """
    ds = C.load_dataset(spark, root, "CREDIT")
    flag = replace(RU.derived_flag(["age", "over_60"], 60), reverse_transform=lambda df: df.drop("over_60"))
    positive_debt = RU.custom_rule("debt_ratio >= 0", lambda dt: F.col("debt_ratio") >= 0)
    df = ds.df.withColumn("over_60", F.lit(0))
    before = V.rule_failures(df, [(100, "IsAbove60", flag)], "CREDIT").withColumn("stage", F.lit("raw"))
    repaired = flag.transform(df)
    rules = _rules(ds) + [(100, "IsAbove60", flag), (101, "CustomRule", positive_debt)]
    after = V.rule_failures(repaired, rules, "CREDIT").withColumn("stage", F.lit("transformed"))
    restored = V.rule_failures(flag.reverse_transform(repaired), _rules(ds), "CREDIT").withColumn("stage", F.lit("restored"))
    return before.unionByName(after).unionByName(restored)


_LAW_PREPARED = f"({PREPARE_LAW_SCHOOL_SQL})"


def _pair_sql(fn: str) -> str:
    parts = []
    for op in ("+", "-", "*"):
        for a in PAIR_COLUMNS:
            for b in PAIR_COLUMNS:
                parts.append(f"select '{op}' as op, '{a}' as col_a, '{b}' as col_b, "
                             f"{fn.format(e=f'{a} {op} {b}')} from {_LAW_PREPARED} p")
    return " union all ".join(parts)


MINE_PAIR_BOUNDS_SQL = _pair_sql("cast(min({e}) as double) as lower, cast(max({e}) as double) as upper")

CHECK_PAIR_BOUNDS_SQL = f"""
with b as ({MINE_PAIR_BOUNDS_SQL}),
raw as (select * from law_students where lsat is not null and not isnan(lsat) and ugpa is not null
        and not isnan(ugpa) and zfygpa is not null and not isnan(zfygpa)),
v as ({" union all ".join(f"select '{op}' as op, '{a}' as col_a, '{b}' as col_b, {a} {op} {b} as e from raw"
                          for op in ("+", "-", "*") for a in PAIR_COLUMNS for b in PAIR_COLUMNS)})
select b.op, b.col_a, b.col_b, s.side, (select count(*) from raw) as n_checked,
       cast(count(v.e) filter (where (s.side = 'lower' and v.e < b.lower) or (s.side = 'upper' and v.e > b.upper)) as bigint) as n_failed
from b cross join (values ('lower'), ('upper')) s(side)
left join v on v.op = b.op and v.col_a = b.col_a and v.col_b = b.col_b
group by b.op, b.col_a, b.col_b, s.side
"""
