import numpy as np
from pyspark.sql import functions as F

from equitab.operators import catalog as C
from equitab.operators.neighbors import TIE_DECIMALS, knn_join
from equitab.sources.store import publish_and_read


def _accuracy(spark, root, df, dataset="CREDIT"):
    truth = C.prepared(spark, root, dataset).select("row_id", "target")
    return df.join(truth, "row_id").agg(F.avg((F.col("prediction") == F.col("target")).cast("double"))).first()[0]


def _brute_knn(train_x, train_keys, q, k):
    d = np.sqrt(((train_x - q) ** 2).sum(1))
    order = np.lexsort((train_keys, np.round(d * d, TIE_DECIMALS)))
    return [(train_keys[i], d[i]) for i in order[:k]]


def test_knn_join_is_exact_with_ties_duplicates_and_outliers(spark):
    rng = np.random.default_rng(3)
    pts = np.round(rng.normal(size=(400, 2)), 1)                # many repeated coordinates
    pts[:120] = pts[0]                                        # one hot coordinate
    pts[-3:] = [[40.0, 40.0], [-30.0, 5.0], [0.0, 90.0]]      # far outliers
    train = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "row_id long, a double, b double")
    qs = np.r_[pts[:5], [[50.0, -50.0], [0.05, 0.05], [np.nan, 1.0]]]
    queries = spark.createDataFrame([(1000 + i, float(x), float(y)) for i, (x, y) in enumerate(qs)], "qid long, a double, b double")
    got = knn_join(queries, train, ["a", "b"], 5, ["qid"], ["row_id"]).collect()
    keys = np.arange(len(pts))
    for i, q in enumerate(qs):
        mine = sorted((r.rank, r.nb_row_id, r.distance) for r in got if r.qid == 1000 + i)
        if np.isnan(q).any():
            assert mine == []
            continue
        want = _brute_knn(pts, keys, q, 5)
        assert [m[1] for m in mine] == [w[0] for w in want]
        assert np.allclose([m[2] for m in mine], [w[1] for w in want])


def test_knn_join_broadcasts_nothing_that_grows(spark, monkeypatch):
    plans = []
    def recorded(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return publish_and_read(df, name)
    monkeypatch.setattr("equitab.operators.neighbors.store.publish_and_read", recorded)
    rows = spark.range(300).select(F.col("id").alias("row_id"), F.rand(1).alias("a"), F.rand(2).alias("b"))
    found = knn_join(rows.withColumnRenamed("row_id", "qid"), rows, ["a", "b"], 3, ["qid"], ["row_id"])
    assert found.count() == 900
    plans.append(found._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in plan for plan in plans) and not any("Broadcast" in plan for plan in plans)
