"""SMOTE-style oversampling: new rows interpolated between real rows and same-class neighbours.

For every class the requested number of rows is made. Each new row picks a real row ``r`` of its
class uniformly (by a hash draw of its id), one of ``r``'s ``k`` nearest same-class neighbours
``q`` uniformly, and a gap ``t`` in [0, 1): numerical values are ``r + t (q - r)`` (whole-number
columns rounded), categorical values are the most frequent value among ``r``'s neighbours (ties
to the smaller value). A row without neighbours (a class of one row) is reproduced as it is.
The neighbours come from the grid kNN join; the picks are equi-joins on random keys, so no real
row, however often drawn, concentrates work in one task. They are merge joins by hint, because real
rows take far more memory than their files, by whose size Spark would choose what to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from equitab.functions.hashing import uniform
from equitab.operators.neighbors import knn_join
from equitab.operators.sampling import bucketed_rank


def same_class_neighbours(df: DataFrame, label: str, numerical: list[str], k: int,
                          key: str = "row_id") -> DataFrame:
    """(key, nb_rank 1..k, nb_key, nb_<numerical>...): nearest same-class rows other than itself."""
    nbs = knn_join(df, df, numerical, k + 1, [key], [key], payload=numerical, by=[label])
    nbs = nbs.filter(F.col(f"nb_{key}") != F.col(key))
    nbs = nbs.withColumn("nb_rank", F.row_number().over(Window.partitionBy(key).orderBy("rank")))
    return nbs.filter(F.col("nb_rank") <= k).drop("rank", "distance")


def neighbour_modes(df: DataFrame, nbs: DataFrame, categorical: list[str], key: str = "row_id") -> DataFrame:
    """(key, <categorical>...): the most frequent value of each column among a row's neighbours."""
    values = df.select(F.col(key).alias(f"nb_{key}"), F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("string").alias("value")) for c in categorical])))
    counts = nbs.select(key, f"nb_{key}").join(values.hint("merge"), f"nb_{key}") \
                .groupBy(key, "column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    modes = counts.groupBy(key, "column_name").agg(F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"))
    return modes.groupBy(key).pivot("column_name", categorical).agg(F.first("mode"))


def smote(spark: SparkSession, df: DataFrame, label: str, numerical: list[str], categorical: list[str],
          quotas: dict, k: int = 5, seed: int = 42, key: str = "row_id", with_sources: bool = False) -> DataFrame:
    """``sum(quotas)`` new rows: synth_id, label, then the feature columns in ``df``'s order
    (and, with ``with_sources``, the keys of the real row and neighbour each row came from)."""
    dtypes = {f.name: f.dataType for f in df.schema.fields}
    features = [c for c in df.columns if c in numerical or c in categorical]
    classes = sorted(c for c, q in quotas.items() if q > 0)
    counts = {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}  # one per class
    offsets, acc = {}, 0
    for c in classes:
        offsets[c] = acc
        acc += quotas[c]
    total = acc

    cls = F.lit(classes[-1]) if classes else F.lit(None)
    for c in reversed(classes[:-1]):
        cls = F.when(F.col("synth_id") < F.lit(offsets[c] + quotas[c]), F.lit(c)).otherwise(cls)
    size = F.lit(0)
    for c in classes:
        size = F.when(F.col(label) == F.lit(c), F.lit(counts.get(c, 0))).otherwise(size)
    picks = (spark.range(total).withColumnRenamed("id", "synth_id")
             .withColumn(label, cls.cast(dtypes[label]))
             .withColumn("pick", F.floor(uniform(seed, "smote/row", F.col("synth_id")) * size).cast("long"))
             .withColumn("u_nb", uniform(seed, "smote/neighbour", F.col("synth_id")))
             .withColumn("gap", uniform(seed, "smote/gap", F.col("synth_id")) - F.lit(0.5) / F.lit(2.0 ** 53)))

    ranked = bucketed_rank(df, label, seed, "smote/base", key).withColumnRenamed("rank", "pick")
    nbs = same_class_neighbours(df, label, numerical, k, key)
    n_nb = nbs.groupBy(key).agg(F.count(F.lit(1)).alias("n_nb"))
    modes = neighbour_modes(df, nbs, categorical, key).select(key, *[F.col(f"`{c}`").alias(f"mode_{c}") for c in categorical])

    base = picks.join(ranked.hint("merge"), [label, "pick"]).join(n_nb.hint("merge"), key, "left")
    base = base.withColumn("nb_rank", F.floor(F.col("u_nb") * F.coalesce("n_nb", F.lit(0))).cast("int") + 1)
    rows = base.join(nbs.select(key, "nb_rank", f"nb_{key}", *[f"nb_{c}" for c in numerical]).hint("merge"), [key, "nb_rank"], "left") \
               .join(modes.hint("merge"), key, "left")
    out = []
    for c in features:
        if c in numerical:
            r = F.col(f"`{c}`").cast("double")
            x = F.coalesce(r + F.col("gap") * (F.col(f"nb_{c}").cast("double") - r), r)
            if isinstance(dtypes[c], T.IntegralType):
                x = F.bround(x, 0)
            out.append(x.cast(dtypes[c]).alias(c))
        else:
            out.append(F.coalesce(F.col(f"mode_{c}"), F.col(f"`{c}`").cast("string")).cast(dtypes[c]).alias(c))
    sources = [F.col(key).alias("source_id"), F.col(f"nb_{key}").alias("neighbour_id")] if with_sources else []
    return rows.select("synth_id", F.col(label), *out, *sources)
