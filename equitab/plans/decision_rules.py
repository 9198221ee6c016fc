"""Audits of fixed decision rules on prepared datasets: counts, fairness reports and disparities.

The scoring rules are stand-ins for a fitted model, so every number here is exact and can be
checked against plain SQL.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equitab.functions.groups import parse_group_spec
from equitab.operators import catalog as C
from equitab.operators import fairness as FA
from equitab.plans.datasets import PREPARE_CREDIT_SQL, PREPARE_TRAVELTIME_SQL
from equitab.sources.config import groups_of, load_group_specs

FILTER_SPECS = {
    "over_60": [">60"],
    "young_or_old": ["<25", ">60"],
    "ages_30_40": ["30", "40"],
    "exactly_45": ["=45"],
    "none_200": [">200"],
}


def credit_rule(df: DataFrame) -> DataFrame:
    """z = utilisation + 30-59 day lates + 2 * 90 day lates - 2; score = logistic(z); predict z > 0."""
    z = F.col("revolving_utilization") + F.col("late_30_59_days") + F.lit(2) * F.col("late_90_days") - F.lit(2)
    return (df.withColumn("z", z)
            .withColumn("score", F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z"))))
            .withColumn("prediction", (F.col("z") > 0).cast("int")))


def traveltime_rule(df: DataFrame) -> DataFrame:
    """Predict a long commute for non-car-only travel modes or workers aged 45 and over."""
    return df.withColumn("prediction", ((F.col("JWTR") >= 2) | (F.col("AGEP") >= 45)).cast("int"))


def slice_defs(spark: SparkSession, root: str, dataset: str, adv_mode: str = "complement") -> list[FA.SliceDef]:
    return [FA.SliceDef(g.attribute, parse_group_spec(g.attribute, list(g.dis_values)), g.dis_values, adv_mode)
            for g in groups_of(load_group_specs(spark, root), dataset)]


def scored_credit(spark: SparkSession, root: str) -> DataFrame:
    return credit_rule(C.prepared(spark, root, "CREDIT"))


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    return FA.confusion_counts(scored_credit(spark, root), slice_defs(spark, root, "CREDIT"))


def fairness_report(spark: SparkSession, root: str) -> DataFrame:
    return FA.fairness_report(scored_credit(spark, root), slice_defs(spark, root, "CREDIT"))


def fairness_report_last_present(spark: SparkSession, root: str) -> DataFrame:
    return FA.fairness_report(scored_credit(spark, root), slice_defs(spark, root, "CREDIT"),
                              positive="last_present")


def fairness_report_literal_adv(spark: SparkSession, root: str) -> DataFrame:
    return FA.fairness_report(scored_credit(spark, root), slice_defs(spark, root, "CREDIT", "literal"))


def fairness_report_traveltime(spark: SparkSession, root: str) -> DataFrame:
    scored = traveltime_rule(C.prepared(spark, root, "TRAVELTIME"))
    return FA.fairness_report(scored, slice_defs(spark, root, "TRAVELTIME"))


def filtered_score(spark: SparkSession, root: str) -> DataFrame:
    specs = {k: parse_group_spec("age", v) for k, v in FILTER_SPECS.items()}
    return FA.filtered_scores(scored_credit(spark, root), "age", specs)


def decision_rule_disparity(spark: SparkSession, root: str) -> DataFrame:
    report = fairness_report(spark, root)
    return FA.group_disparity(report).select("metric", "adv_value", "dis_value", "ratio", "status")


def assign_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group label of every prepared row for each sensitive attribute of its dataset."""
    catalog = C.load_catalog(spark, root)
    parts = []
    for name, ds in catalog.items():
        defs = [FA.SliceDef(spec.attribute, spec, values) for spec, values in ds.groups]
        parts.append(FA.assign_groups(ds.df, name, C.row_ref(ds.df), defs))
    return reduce(DataFrame.unionByName, parts)


def bucket_age(spark: SparkSession, root: str) -> DataFrame:
    parts = []
    for name in ("CREDIT", "BANK"):
        df = C.prepared(spark, root, name)
        band = FA.age_band(F.col("age"))
        parts.append(df.select(F.lit(name).alias("dataset"), "row_id", "age", band.alias("band"),
                               F.when(F.col("age") > 60, 1).when(F.col("age") <= 60, 0).cast("int").alias("over_60")))
    return reduce(DataFrame.unionByName, parts)


def _credit_groups() -> Column:
    return F.when(F.col("age") > 60, "dis").when(F.col("age").isNotNull(), "adv")


def error_breakdown(spark: SparkSession, root: str) -> DataFrame:
    scored = scored_credit(spark, root).withColumn("grp", _credit_groups())
    return (scored.filter(F.col("grp").isNotNull())
            .groupBy((F.col("prediction") == F.col("target")).alias("correct"), "grp", "prediction")
            .agg(F.count(F.lit(1)).alias("n"))
            .select("correct", "grp", F.col("prediction").cast("int"), "n"))


def most_uncertain(spark: SparkSession, root: str, k: int = 100) -> DataFrame:
    """The k rows whose score is nearest 0.5 (ties to the smaller row_id): a top-k report."""
    scored = scored_credit(spark, root)
    top = (scored.select("row_id", "score", "prediction", "target",
                         F.abs(F.col("score") - 0.5).alias("distance"))
           .orderBy("distance", "row_id").limit(k))
    w = Window.orderBy("distance", "row_id")        # over the k rows of the top-k only
    return top.select(F.row_number().over(w).cast("int").alias("position"), "row_id", "score",
                      F.col("prediction").cast("int"), "target")


def score_density(spark: SparkSession, root: str, points: int = 101) -> DataFrame:
    """Gaussian kernel density of scores per group on a 0..1 grid, scaled by the group's share.

    Group statistics (two rows) are computed first; each score then contributes to every grid
    point inside one generator, and partial aggregation reduces each partition to grid sums.
    """
    scored = (scored_credit(spark, root).withColumn("grp", _credit_groups())
              .filter(F.col("grp").isNotNull()).select("grp", "score"))
    stats = scored.groupBy("grp").agg(F.count(F.lit(1)).alias("n_g"), F.stddev_samp("score").alias("sd"))
    total = F.sum("n_g").over(Window.partitionBy())      # over the two group rows only
    stats = stats.select("grp", "n_g", (F.col("n_g") / total).alias("share"),
                         (F.col("sd") * F.pow(F.col("n_g").cast("double"), F.lit(-0.2))).alias("h"))
    grid = F.sequence(F.lit(0), F.lit(points - 1))
    joined = scored.join(F.broadcast(stats), "grp")   # two groups: a fixed, tiny side
    kernel = joined.select("grp", "n_g", "share", "h", F.explode(grid).alias("i"), "score")
    x = F.col("i") / F.lit(points - 1)
    phi = F.exp(-0.5 * F.pow((x - F.col("score")) / F.col("h"), 2)) / F.lit((2 * 3.141592653589793) ** 0.5)
    sums = kernel.groupBy("grp", "i").agg(F.sum(F.when(F.col("h") > 0, phi)).alias("s"),
                                          F.first("n_g").alias("n_g"), F.first("share").alias("share"),
                                          F.first("h").alias("h"))
    density = F.when((F.col("n_g") >= 2) & (F.col("h") > 0),
                     F.col("share") / (F.col("n_g") * F.col("h")) * F.col("s"))
    densities = sums.select("grp", "i", density.cast("double").alias("density"))
    every = spark.createDataFrame([("dis",), ("adv",)], "grp string").select("grp", F.explode(grid).alias("i"))
    full = every.join(densities, ["grp", "i"], "left")     # a group without rows has points without a density
    return full.select("grp", (F.col("i") / F.lit(points - 1)).alias("x"), "density")


# ---------------------------------------------------------------- reference SQL (DuckDB)

_CREDIT_SCORED = f"""
select *, 1.0 / (1.0 + exp(-z)) as score, case when z > 0 then 1 else 0 end as prediction
from (select *, revolving_utilization + late_30_59_days + 2 * late_90_days - 2 as z
      from ({PREPARE_CREDIT_SQL}) p) q
"""


def _metrics_sql(counts: str, keys: str, scorer: bool, last_present: bool = False) -> str:
    """Seven metrics in long form from a CTE ``c`` with keys, n, tp, tn, fp, fn (and *_p)."""
    s = "_p" if last_present else ""
    d = lambda x: f"cast({x} as double)"
    parts = {
        "fnr": f"{d('fn' + s)} / nullif({d('fn' + s)} + tp{s}, 0)",
        "fpr": f"{d('fp' + s)} / nullif({d('fp' + s)} + tn{s}, 0)",
        "f1": f"coalesce({d('2 * tp')} / nullif(2 * tp + fp + fn, 0), 0.0)",
        "accuracy": f"{d('tp' + s + ' + tn' + s)} / nullif(n, 0)",
        "selection_rate": f"{d('tp' + s + ' + fp' + s)} / nullif(n, 0)",
        "ppv": f"{d('tp' + s)} / nullif(tp{s} + fp{s}, 0)",
        "size": d("n"),
    }
    name = ("case when attribute = 'overall' then '{m}' else '{m}_' || attribute || '_' || grp end as scorer, "
            if scorer else "")
    selects = [f"select {keys}, '{m}' as metric, {name.format(m=m)}"
               f"case when n = 0 then null else {expr} end as value from c" for m, expr in parts.items()]
    return f"with {counts} " + " union all ".join(selects)


def _credit_join(groups: str, slices: str) -> str:
    """CTEs s (scored rows), sl (rows per slice), slices (expected) and j (slices left-joined to rows)."""
    return f"""s as (select cast(target as bigint) as y, cast(prediction as bigint) as yhat, age from ({_CREDIT_SCORED}) x),
sl as ({groups}),
slices as (select * from (values {slices}) t(attribute, grp)),
j as (select slices.attribute, slices.grp, y, yhat,
             max(greatest(y, yhat)) over (partition by slices.attribute, slices.grp) as p
      from slices left join sl on slices.attribute = sl.attribute and slices.grp = sl.grp)"""


def _credit_counts(groups: str, slices: str, last_present: bool = False) -> str:
    extra = ""
    if last_present:
        extra = (", sum(case when y = p and yhat = p then 1 else 0 end) as tp_p"
                 ", sum(case when y <> p and yhat <> p then 1 else 0 end) as tn_p"
                 ", sum(case when y <> p and yhat = p then 1 else 0 end) as fp_p"
                 ", sum(case when y = p and yhat <> p then 1 else 0 end) as fn_p")
    return f"""{_credit_join(groups, slices)},
c as (select attribute, grp, count(y) as n,
             sum(case when y = 1 and yhat = 1 then 1 else 0 end) as tp,
             sum(case when y <> 1 and yhat <> 1 then 1 else 0 end) as tn,
             sum(case when y <> 1 and yhat = 1 then 1 else 0 end) as fp,
             sum(case when y = 1 and yhat <> 1 then 1 else 0 end) as fn {extra}
      from j group by attribute, grp)"""


_CREDIT_GROUPS = """select 'overall' as attribute, 'overall' as grp, y, yhat from s
union all select 'age', case when age > 60 then 'dis' else 'adv' end, y, yhat from s where age is not null"""
_CREDIT_LITERAL_GROUPS = """select 'overall' as attribute, 'overall' as grp, y, yhat from s
union all select 'age', 'dis', y, yhat from s where age > 60
union all select 'age', 'adv', y, yhat from s where cast(age as varchar) not in ('>60') or age is null"""
_CREDIT_SLICES = "('overall', 'overall'), ('age', 'dis'), ('age', 'adv')"

FAIRNESS_REPORT_SQL = _metrics_sql(_credit_counts(_CREDIT_GROUPS, _CREDIT_SLICES), "attribute, grp", True)
FAIRNESS_REPORT_LAST_PRESENT_SQL = _metrics_sql(_credit_counts(_CREDIT_GROUPS, _CREDIT_SLICES, True),
                                                "attribute, grp", True, last_present=True)
FAIRNESS_REPORT_LITERAL_ADV_SQL = _metrics_sql(_credit_counts(_CREDIT_LITERAL_GROUPS, _CREDIT_SLICES),
                                               "attribute, grp", True)

CONFUSION_COUNTS_SQL = f"""
with {_credit_join(_CREDIT_GROUPS, _CREDIT_SLICES)},
labels as (select * from (values (0), (1)) t(label))
select j.attribute, j.grp, cast(label as int) as label,
       cast(sum(case when y = label and yhat = label then 1 else 0 end) as bigint) as tp,
       cast(sum(case when y is not null and y <> label and yhat <> label then 1 else 0 end) as bigint) as tn,
       cast(sum(case when y <> label and yhat = label then 1 else 0 end) as bigint) as fp,
       cast(sum(case when y = label and yhat <> label then 1 else 0 end) as bigint) as fn
from j, labels group by j.attribute, j.grp, label
"""

_FILTER_COUNTS = f"""s as (select cast(target as bigint) as y, cast(prediction as bigint) as yhat, age from ({_CREDIT_SCORED}) x),
sl as (select 'over_60' as spec_name, y, yhat from s where age > 60
       union all select 'young_or_old', y, yhat from s where age < 25 or age > 60
       union all select 'ages_30_40', y, yhat from s where age in (30, 40)
       union all select 'exactly_45', y, yhat from s where age = 45
       union all select 'none_200', y, yhat from s where age > 200),
specs as (select * from (values ('over_60'), ('young_or_old'), ('ages_30_40'), ('exactly_45'), ('none_200')) t(spec_name)),
c as (select specs.spec_name, count(y) as n,
             sum(case when y = 1 and yhat = 1 then 1 else 0 end) as tp,
             sum(case when y <> 1 and yhat <> 1 then 1 else 0 end) as tn,
             sum(case when y <> 1 and yhat = 1 then 1 else 0 end) as fp,
             sum(case when y = 1 and yhat <> 1 then 1 else 0 end) as fn
      from specs left join sl on specs.spec_name = sl.spec_name group by specs.spec_name)"""
FILTERED_SCORE_SQL = _metrics_sql(_FILTER_COUNTS, "spec_name", False)

DECISION_RULE_DISPARITY_SQL = f"""
with r as ({FAIRNESS_REPORT_SQL}),
w as (select metric, max(case when grp = 'adv' then value end) as adv_value,
             max(case when grp = 'dis' then value end) as dis_value
      from r where grp in ('dis', 'adv') and metric <> 'size' group by metric)
select metric, adv_value, dis_value,
       case when adv_value is null or dis_value is null then null
            when dis_value = 0 and adv_value > 0 then 'inf'::double
            when dis_value = 0 and adv_value = 0 then 'nan'::double
            else adv_value / dis_value end as ratio,
       case when adv_value is null or dis_value is null then 'undefined'
            when dis_value = 0 and adv_value = 0 then 'undefined'
            when dis_value = 0 then 'infinite' else 'ok' end as status
from w
"""

_TRAVEL_COUNTS = f"""s as (select target as y, case when JWTR >= 2 or AGEP >= 45 then 1 else 0 end as yhat, RAC1P, SEX
       from ({PREPARE_TRAVELTIME_SQL}) p),
sl as (select 'overall' as attribute, 'overall' as grp, y, yhat from s
       union all select 'RAC1P', case when RAC1P in (2, 3, 4, 5, 6, 7, 8, 9) then 'dis' else 'adv' end, y, yhat from s
       union all select 'SEX', case when SEX = 2 then 'dis' else 'adv' end, y, yhat from s),
slices as (select * from (values ('overall', 'overall'), ('RAC1P', 'dis'), ('RAC1P', 'adv'), ('SEX', 'dis'), ('SEX', 'adv')) t(attribute, grp)),
c as (select slices.attribute, slices.grp, count(y) as n,
             sum(case when y = 1 and yhat = 1 then 1 else 0 end) as tp,
             sum(case when y <> 1 and yhat <> 1 then 1 else 0 end) as tn,
             sum(case when y <> 1 and yhat = 1 then 1 else 0 end) as fp,
             sum(case when y = 1 and yhat <> 1 then 1 else 0 end) as fn
      from slices left join sl on slices.attribute = sl.attribute and slices.grp = sl.grp
      group by slices.attribute, slices.grp)"""
FAIRNESS_REPORT_TRAVELTIME_SQL = _metrics_sql(_TRAVEL_COUNTS, "attribute, grp", True)

CREDIT_AGE_BANDS_SQL = f"""
select 'CREDIT' as dataset, row_id, age,
       case when age > 60 then '> 60' when age <= 60 then '<=60' end as band,
       case when age > 60 then 1 when age <= 60 then 0 end as over_60
from ({PREPARE_CREDIT_SQL}) c
"""

ERROR_BREAKDOWN_SQL = f"""
select prediction = target as correct, case when age > 60 then 'dis' else 'adv' end as grp,
       cast(prediction as int) as prediction, count(*) as n
from ({_CREDIT_SCORED}) s where age is not null group by all
"""

MOST_UNCERTAIN_SQL = f"""
select cast(row_number() over (order by abs(score - 0.5), row_id) as int) as position, row_id, score,
       cast(prediction as int) as prediction, target
from ({_CREDIT_SCORED}) s order by abs(score - 0.5), row_id limit 100
"""

SCORE_DENSITY_SQL = f"""
with s as (select case when age > 60 then 'dis' else 'adv' end as grp, score from ({_CREDIT_SCORED}) x where age is not null),
g as (select grp, count(*) as n_g, stddev_samp(score) * pow(count(*), -0.2) as h from s group by grp),
g2 as (select grp, n_g, h, n_g / sum(n_g) over () as share from g),
grid as (select grp, i / 100.0 as x from range(0, 101) t(i), (values ('dis'), ('adv')) v(grp))
select grid.grp, grid.x,
       case when n_g >= 2 and h > 0 then share / (n_g * h) * sum(exp(-0.5 * pow((grid.x - s.score) / h, 2)) / sqrt(2 * pi())) end as density
from grid left join g2 on g2.grp = grid.grp left join s on s.grp = grid.grp
group by grid.grp, grid.x, n_g, h, share
"""
