"""The seven fairness metrics as expressions over confusion counts.

Rates are NULL on a zero denominator; F1 is 0 there. An empty slice is NULL for every metric,
size included, because nothing was scored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRICS = ("fnr", "fpr", "f1", "accuracy", "selection_rate", "ppv", "size")
RATIO_METRICS = METRICS[:-1]


def _ratio(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def metric_columns(tp: Column, tn: Column, fp: Column, fn: Column, n: Column,
                   tp1=None, fp1=None, fn1=None) -> dict[str, Column]:
    """Metric expressions; ``tp1/fp1/fn1`` (label-1 counts) feed F1 when the others use another label."""
    tp1 = tp if tp1 is None else tp1
    fp1 = fp if fp1 is None else fp1
    fn1 = fn if fn1 is None else fn1
    empty = F.coalesce(n, F.lit(0)) == 0
    values = {
        "fnr": _ratio(fn, fn + tp),
        "fpr": _ratio(fp, fp + tn),
        "f1": F.coalesce(_ratio(2 * tp1, 2 * tp1 + fp1 + fn1), F.lit(0.0)),
        "accuracy": _ratio(tp + tn, n),
        "selection_rate": _ratio(tp + fp, n),
        "ppv": _ratio(tp, tp + fp),
        "size": n.cast("double"),
    }
    return {k: F.when(~empty, v) for k, v in values.items()}


def ratio_status(adv: Column, dis: Column) -> tuple[Column, Column]:
    """adv / dis with +Infinity for x/0 (x > 0), NaN for 0/0 and NULL when either side is NULL."""
    ratio = (F.when(adv.isNull() | dis.isNull(), F.lit(None).cast("double"))
             .when(F.isnan(adv) | F.isnan(dis), F.lit(float("nan")))
             .when((dis == 0) & (adv > 0), F.lit(float("inf")))
             .when((dis == 0) & (adv < 0), F.lit(float("-inf")))
             .when((dis == 0) & (adv == 0), F.lit(float("nan")))
             .otherwise(adv / dis))
    status = (F.when(adv.isNull() | dis.isNull() | F.isnan(adv) | F.isnan(dis), "undefined")
              .when((dis == 0) & (adv == 0), "undefined")
              .when(dis == 0, "infinite")
              .otherwise("ok"))
    return ratio, status
