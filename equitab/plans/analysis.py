"""Analysis jobs over the model-search log: tidy scores, summaries, best pipelines and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.operators import results as RS
from equitab.sources import store
from equitab.sources.config import load_group_specs
from equitab.sources.tables import read_checked


CANDIDATE_COLUMNS = ("params", "size_factor")


def _raw(spark: SparkSession, root: str) -> DataFrame:
    return read_checked(spark, root, "search_scores")


def _tidy(spark: SparkSession, root: str) -> DataFrame:
    return RS.tidy_scores(_raw(spark, root))


def tidy_results(spark: SparkSession, root: str) -> DataFrame:
    """Tidy scores, written partitioned by experiment and dataset (a new version per run)."""
    written = store.publish_and_read(_tidy(spark, root), "scores", partition_by=["experiment", "dataset"])
    cols = ["dataset", "experiment", "generator", "constrained", "classifier", "candidate_id", "params",
            "size_factor", "fold", "split", "eval_on", "attribute", "grp", "metric", "value"]
    return written.select(*cols)


def fold_summary(spark: SparkSession, root: str) -> DataFrame:
    return RS.fold_summary(_tidy(spark, root))


def _stored_summary(spark: SparkSession, root: str) -> DataFrame:
    """The fold summary, written once: the jobs below read it more than once, but not the log."""
    return store.publish_and_read(RS.fold_summary(_tidy(spark, root)), "fold_summary")


def summary_with_params(spark: SparkSession, root: str) -> DataFrame:
    """The stored fold summary with each candidate's params and size factor."""
    return store.publish_and_read(RS.fold_summary(_tidy(spark, root), *CANDIDATE_COLUMNS), "fold_summary_with_params")


def best_params(spark: SparkSession, root: str) -> DataFrame:
    summary = summary_with_params(spark, root)
    return RS.best_params(summary.drop(*CANDIDATE_COLUMNS), summary)


def best_results(spark: SparkSession, root: str) -> DataFrame:
    summary = _stored_summary(spark, root)
    return RS.best_results(summary, RS.best_candidates(summary))


def metric_matrix(spark: SparkSession, root: str) -> DataFrame:
    return RS.metric_matrix(best_results(spark, root))


def disparity_ratio(spark: SparkSession, root: str) -> DataFrame:
    return RS.disparity_ratio(best_results(spark, root))


def fold_distribution(spark: SparkSession, root: str) -> DataFrame:
    return RS.fold_distribution(_tidy(spark, root), RS.best_candidates(_stored_summary(spark, root)))


# Of the datasets with two sensitive attributes.
PRIMARY_ATTRIBUTES = {"TRAVELTIME": "RAC1P", "LAW SCHOOL": "race"}


def primary_attributes(spark: SparkSession, root: str) -> DataFrame:
    """The sensitive attribute that stands for each dataset in reports."""
    first = {}
    for g in load_group_specs(spark, root):
        first.setdefault(g.dataset, PRIMARY_ATTRIBUTES.get(g.dataset, g.attribute))
    return spark.createDataFrame(list(first.items()), "dataset string, primary_attribute string")


def results_table(spark: SparkSession, root: str) -> DataFrame:
    return RS.results_table(best_results(spark, root), primary_attributes(spark, root))


def constraint_effect(spark: SparkSession, root: str) -> DataFrame:
    return RS.constraint_effect(best_results(spark, root))


def size_curve(spark: SparkSession, root: str) -> DataFrame:
    summary = summary_with_params(spark, root)
    return RS.size_curve(summary.drop(*CANDIDATE_COLUMNS), summary)


def pending_units(spark: SparkSession, root: str) -> DataFrame:
    attrs: dict[str, list[str]] = {}
    for g in load_group_specs(spark, root):
        attrs.setdefault(g.dataset, []).append(g.attribute)
    return RS.pending_units(_raw(spark, root), RS.expected_scorers(spark, attrs))


def write_report(spark: SparkSession, root: str) -> DataFrame:
    """Report lines, written as one CSV text file per report (a new version per run)."""
    best = best_results(spark, root)
    lines = store.publish_and_read(RS.report_files(RS.metric_matrix(best), RS.disparity_ratio(best)), "reports/lines")
    publish_reports(lines)
    return lines


def publish_reports(lines: DataFrame) -> str:
    """Each report lands in its own folder as one ordered text file."""
    ordered = lines.repartition("file_name").sortWithinPartitions("file_name", "line_no")
    return store.publish(ordered.select("file_name", "line"), "reports/tables", partition_by=["file_name"], fmt="text")


def export_reports(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole analysis and write every table; returns what was written and its size."""
    from equitab.plans.profiles import dataset_summary
    tidy = store.publish_and_read(_tidy(spark, root), "scores", partition_by=["experiment", "dataset"])
    summary = store.publish_and_read(RS.fold_summary(tidy), "fold_summary")
    best = RS.best_params(summary, tidy)
    results = store.publish_and_read(RS.best_results(summary, best), "best_results")
    tables = {
        "best_params": best,
        "metric_matrix": RS.metric_matrix(results),
        "disparity_ratio": RS.disparity_ratio(results),
        "fold_distribution": RS.fold_distribution(tidy, best),
        "results_table": RS.results_table(results, primary_attributes(spark, root)),
        "constraint_effect": RS.constraint_effect(results),
        "size_curve": RS.size_curve(summary, tidy),
        "datasets_summary": dataset_summary(spark, root),
    }
    written = []
    for name, df in tables.items():
        path = store.publish(df.coalesce(1), f"reports/{name}", fmt="csv")
        written.append((name, spark.read.option("header", False).csv(path).count(), path))
    lines = RS.report_files(RS.metric_matrix(results), RS.disparity_ratio(results))
    path = publish_reports(lines)
    written.append(("report_files", lines.count(), path))
    return spark.createDataFrame(written, "report string, n_rows long, path string")


# ---------------------------------------------------------------- reference SQL (DuckDB)

TIDY_RESULTS_SQL = f"""
with newest as (
  select *, max(finished_at) over (partition by dataset, experiment, est_name, candidate_id, fold) as m
  from search_scores),
picked as (
  select *, row_number() over (partition by dataset, experiment, est_name, candidate_id, fold, split, scorer
                               order by run_id desc, value desc) as r
  from newest where finished_at = m),
named as (
  select *, case when suffix(scorer, '_synth') then left(scorer, length(scorer) - 6) else scorer end as base
  from picked where r = 1)
select dataset, experiment, regexp_extract(est_name, '{RS.EST_NAME}', 2) as generator,
       regexp_extract(est_name, '{RS.EST_NAME}', 1) = 'CONST_' as constrained,
       regexp_extract(est_name, '{RS.EST_NAME}', 3) as classifier, candidate_id, params,
       case when experiment = 'synth_size' then cast(json_extract_string(params, '$.n_rows') as double) end as size_factor,
       fold, split, case when suffix(scorer, '_synth') then 'synth' else 'real' end as eval_on,
       coalesce(nullif(regexp_extract(base, '{RS.SCORER}', 3), ''), 'overall') as attribute,
       coalesce(nullif(regexp_extract(base, '{RS.SCORER}', 4), ''), 'overall') as grp,
       regexp_extract(base, '{RS.SCORER}', 1) as metric,
       case when isnan(value) or cast(value as varchar) = 'nan' then null else value end as value
from named
"""

_KEYS = "dataset, experiment, generator, constrained, classifier, candidate_id, split, eval_on, attribute, grp, metric"
_PEERS = "dataset, experiment, generator, constrained, classifier, split, eval_on, attribute, grp, metric"

FOLD_SUMMARY_SQL = f"""
with t as ({TIDY_RESULTS_SQL}),
a as (select {_KEYS}, cast(count(*) as int) as n_folds,
             case when count(value) = count(*) then avg(value) end as mean,
             case when count(value) = count(*) then stddev_pop(value) end as std
      from t group by {_KEYS})
select *, cast(rank() over (partition by {_PEERS} order by mean desc nulls last) as int) as rank from a
"""

BEST_PARAMS_SQL = f"""
with t as ({TIDY_RESULTS_SQL}),
s as ({FOLD_SUMMARY_SQL}),
f as (select *, row_number() over (partition by dataset, generator, constrained, classifier
                                   order by mean desc nulls last, candidate_id) as r
      from s where experiment = 'param_tuning' and split = 'test' and eval_on = 'real'
                   and attribute = 'overall' and metric = 'f1'),
p as (select dataset, generator, constrained, classifier, candidate_id, max(params) as params
      from t where experiment = 'param_tuning' group by all)
select f.dataset, f.generator, f.constrained, f.classifier, f.candidate_id, p.params, f.mean as mean_f1
from f left join p using (dataset, generator, constrained, classifier, candidate_id) where r = 1
"""

BEST_RESULTS_SQL = f"""
with s as ({FOLD_SUMMARY_SQL}), b as ({BEST_PARAMS_SQL})
select s.dataset, s.generator, s.constrained, s.classifier, s.candidate_id, s.attribute, s.grp, s.metric,
       s.mean, s.std, s.n_folds
from s semi join b on s.dataset = b.dataset and s.generator = b.generator and s.constrained = b.constrained
                  and s.classifier = b.classifier and s.candidate_id = b.candidate_id
where s.experiment = 'param_tuning' and s.split = 'test' and s.eval_on = 'real'
"""

METRIC_MATRIX_SQL = f"""
with b as ({BEST_RESULTS_SQL})
select dataset, attribute, grp, metric, case when constrained then 'CONST_' else '' end || generator as row_label,
       max(case when classifier = 'LR' then mean end) as LR, max(case when classifier = 'KNN' then mean end) as KNN,
       max(case when classifier = 'DT' then mean end) as DT, max(case when classifier = 'RF' then mean end) as RF
from b group by all
"""

DISPARITY_RATIO_SQL = f"""
with b as ({BEST_RESULTS_SQL}),
w as (select dataset, generator, constrained, classifier, attribute, metric,
             max(case when grp = 'adv' then mean end) as adv_mean, max(case when grp = 'dis' then mean end) as dis_mean
      from b where grp in ('dis', 'adv') and metric <> 'size' group by all)
select *, case when adv_mean is null or dis_mean is null then null
               when dis_mean = 0 and adv_mean > 0 then 'inf'::double
               when dis_mean = 0 and adv_mean = 0 then 'nan'::double else adv_mean / dis_mean end as ratio,
          case when adv_mean is null or dis_mean is null then 'undefined'
               when dis_mean = 0 and adv_mean = 0 then 'undefined'
               when dis_mean = 0 then 'infinite' else 'ok' end as status
from w
"""

FOLD_DISTRIBUTION_SQL = f"""
with t as ({TIDY_RESULTS_SQL}), b as ({BEST_PARAMS_SQL}),
v as (select t.* from t semi join b on t.dataset = b.dataset and t.generator = b.generator
                 and t.constrained = b.constrained and t.classifier = b.classifier and t.candidate_id = b.candidate_id
      where t.experiment = 'param_tuning' and t.split = 'test' and t.eval_on = 'real'
        and t.classifier <> 'CONSTANT' and t.value is not null),
q as (select dataset, generator, constrained, classifier, attribute, grp, metric,
             quantile_cont(value, 0.25) as q1, quantile_cont(value, 0.5) as median, quantile_cont(value, 0.75) as q3
      from v group by all)
select q.dataset, q.generator, q.constrained, q.classifier, q.attribute, q.grp, q.metric,
       cast(count(*) as int) as n_values, q1, median, q3,
       min(value) filter (where value >= q1 - 1.5 * (q3 - q1)) as low_whisker,
       max(value) filter (where value <= q3 + 1.5 * (q3 - q1)) as high_whisker,
       cast(count(*) filter (where value < q1 - 1.5 * (q3 - q1) or value > q3 + 1.5 * (q3 - q1)) as int) as n_outliers
from q join v using (dataset, generator, constrained, classifier, attribute, grp, metric)
group by q.dataset, q.generator, q.constrained, q.classifier, q.attribute, q.grp, q.metric, q1, median, q3
"""

RESULTS_TABLE_SQL = f"""
with b as ({BEST_RESULTS_SQL}),
p as (select dataset, case dataset when 'TRAVELTIME' then 'RAC1P' when 'LAW SCHOOL' then 'race' else min(attribute) end
             as primary_attribute from group_specs group by dataset)
select b.dataset, generator, constrained, classifier, metric,
       case when attribute = 'overall' then 'ovr' else grp end as "column", mean as value
from b join p on b.dataset = p.dataset where attribute = 'overall' or attribute = primary_attribute
"""

CONSTRAINT_EFFECT_SQL = f"""
with b as ({BEST_RESULTS_SQL})
select dataset, generator, classifier, attribute, grp, metric,
       max(case when not constrained then mean end) as unconstrained,
       max(case when constrained then mean end) as constrained_value,
       max(case when not constrained then mean end) - max(case when constrained then mean end) as difference
from b where generator in ('GC', 'TVAE') and classifier in ('LR', 'KNN', 'DT', 'RF') group by all
"""

SIZE_CURVE_SQL = f"""
with t as ({TIDY_RESULTS_SQL}), s as ({FOLD_SUMMARY_SQL}),
f as (select dataset, experiment, generator, constrained, classifier, candidate_id, max(size_factor) as size_factor
      from t where experiment = 'synth_size' group by all)
select s.dataset, s.generator, s.constrained, s.classifier, s.metric, round_even(f.size_factor, 1) as size_factor,
       case when count(mean) = count(*) then sum(mean * n_folds) / sum(n_folds) end as mean,
       cast(sum(n_folds) as int) as n_folds
from s left join f using (dataset, experiment, generator, constrained, classifier, candidate_id)
where s.experiment = 'synth_size' and s.split = 'test' and s.eval_on = 'real' and s.attribute = 'overall'
  and s.classifier <> 'CONSTANT'
group by s.dataset, s.generator, s.constrained, s.classifier, s.metric, round_even(f.size_factor, 1)
"""

PENDING_UNITS_SQL = """
with attrs as (select dataset, attribute from group_specs),
m as (select * from (values ('fnr'), ('fpr'), ('f1'), ('accuracy'), ('selection_rate'), ('ppv'), ('size')) t(metric)),
names as (select d.dataset, m.metric as scorer from (select distinct dataset from group_specs) d, m
          union all select a.dataset, m.metric || '_' || a.attribute || '_' || g.grp from attrs a, m,
                    (values ('dis'), ('adv')) g(grp)),
expected as (select dataset, split, scorer from names, (values ('train'), ('test')) s(split)
             union all select dataset, split, scorer || '_synth' from names, (values ('train'), ('test')) s(split)),
need as (select dataset, count(*) as n_needed from expected group by dataset),
have as (select dataset, experiment, est_name, candidate_id, fold, run_id, finished_at, count(distinct (split, scorer)) as n_have
         from search_scores x semi join expected e using (dataset, split, scorer) group by all),
finished as (select distinct dataset, experiment, est_name, candidate_id, fold from have join need using (dataset)
             where n_have = n_needed),
grid as (select distinct dataset, experiment, est_name, candidate_id, f.fold
         from search_scores, (select unnest(range(0, 5)) as fold) f),
seen as (select dataset, experiment, est_name, candidate_id, fold, count(*) as n_rows_seen from search_scores group by all)
select g.dataset, g.experiment, g.est_name, g.candidate_id, cast(g.fold as int) as fold,
       cast(coalesce(n_rows_seen, 0) as bigint) as n_rows_seen
from grid g anti join finished f using (dataset, experiment, est_name, candidate_id, fold)
left join seen s using (dataset, experiment, est_name, candidate_id, fold)
"""
