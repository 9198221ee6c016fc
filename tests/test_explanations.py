import itertools
import math

import numpy as np
from pyspark.sql import functions as F
from equitab.plans import explanations as X
from tests.conftest import sf_dir

FEATS = list(X.RULE_WEIGHTS)


def _brute(xs, bg):
    """Shapley values by evaluating the rule on every mixed row."""
    w = np.array([X.RULE_WEIGHTS[c] for c in FEATS])
    def pred(m):
        return ((m[:, 0] * w[0] + m[:, 1] * w[1] + m[:, 2] * w[2] + X.RULE_BIAS) > 0).astype(float)
    base = pred(bg).mean()
    out = {}
    for rid, x in xs.items():
        v = {}
        for r in range(4):
            for s in itertools.combinations(range(3), r):
                m = bg.copy()
                m[:, list(s)] = x[list(s)]
                v[s] = pred(m).mean() - base
        for i in range(3):
            phi = 0.0
            for s in v:
                if i in s:
                    continue
                t = tuple(sorted(s + (i,)))
                phi += math.factorial(len(s)) * math.factorial(2 - len(s)) / 6 * (v[t] - v[s])
            out[(rid, FEATS[i])] = phi
    return out, base


def test_credit_contributions_and_charts(spark):
    root = sf_dir("0.001")
    contrib = X.shapley_contributions(spark, root)
    rows = contrib.collect()
    n_explained = len({r.row_id for r in rows})
    assert len(rows) == 2 * 3 * n_explained
    wf = X.contribution_waterfall(spark, root).collect()
    assert len(wf) == 3 * n_explained
    by_row = {}
    for r in wf:
        by_row.setdefault(r.row_id, []).append(r)
    for steps in by_row.values():
        steps.sort(key=lambda r: r.step)
        assert [abs(s.contribution) for s in steps] == sorted((abs(s.contribution) for s in steps), reverse=True)
        assert abs(steps[-1].running_total - steps[0].base - sum(s.contribution for s in steps)) < 1e-12
    hist = X.contribution_histogram(spark, root).collect()
    assert len(hist) == 2 * 3 * 15
    totals = {}
    for r in hist:
        totals[(r.variant, r.feature)] = totals.get((r.variant, r.feature), 0) + r.n
    assert set(totals.values()) == {n_explained}
    cmp = X.compare_contributions(spark, root).collect()
    assert len(cmp) == 3 * n_explained
    assert sorted({r.position for r in cmp}) == list(range(1, n_explained + 1))


def test_credit_contributions_match_brute_force(spark):
    root = sf_dir("0.001")
    got = {(r.variant, r.row_id, r.feature): r.contribution for r in X.shapley_contributions(spark, root).collect()}
    explained = X._explained(spark, root).toPandas().set_index("row_id")
    xs = {rid: row[FEATS].to_numpy(float) for rid, row in explained.iterrows()}
    for variant, bg in X._backgrounds(spark, root).items():
        want, _ = _brute(xs, bg.toPandas()[FEATS].to_numpy(float))
        for (rid, f), v in want.items():
            assert abs(got[(variant, rid, f)] - v) < 1e-12
