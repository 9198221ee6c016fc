"""k-nearest-neighbour join on Spark without pairing every query with every training row.

Training points are placed in a grid of cells. At level ``L`` the cell side is ``s * 2**L``; a query
probes the 3**d cells around its own. Every training point within one cell side of the query lies in
those cells, so once the k-th candidate is closer than that, the answer is exact. Queries that are not
settled go to the next, twice coarser level; the number of levels is logarithmic in the data extent.
Points are de-duplicated first: identical training coordinates keep only their k smallest keys
(nothing else can be chosen), and identical query coordinates are searched once, so repeated values
cost nothing extra. Each level's results are written to the work folder to cut lineage.

All joins are merge joins by hint: the stored tables are small as files but not in memory, and a query
becomes 3**d probes, so a join that Spark would broadcast by file size could fill the driver's memory.
"""

from __future__ import annotations

import itertools
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from equitab.sources import store


TIE_DECIMALS = 12


def _offsets(d: int) -> list[tuple[int, ...]]:
    return list(itertools.product(range(-1, 2), repeat=d))


def top_k_per_value(df: DataFrame, by: list[str], order: list[str], k: int, salts: int = 64) -> DataFrame:
    """The first k rows per value of ``by``: per salted slice first, then per value, so a value
    holding a third of all rows is split over ``salts`` tasks before the final pick."""
    salt = F.pmod(F.xxhash64(*order), F.lit(salts))
    first = df.withColumn("_salt", salt) \
              .withColumn("_r", F.row_number().over(Window.partitionBy(*by, "_salt").orderBy(*order))) \
              .filter(F.col("_r") <= k).drop("_salt", "_r")
    return first.withColumn("_r", F.row_number().over(Window.partitionBy(*by).orderBy(*order))) \
                .filter(F.col("_r") <= k).drop("_r")


def _choose_cell_size(tr: DataFrame, t: list[str], n: int, extent: list[float], target: float,
                      sample_rows: int = 2_000_000, steps: int = 16) -> float:
    """The largest side, among halvings of the uniform-density guess, whose cells hold on average
    (weighted by point) at most ``target`` points, measured on a sample of the training points."""
    d = len(t)
    guess = max((math.prod(extent) * target / max(n, 1)) ** (1.0 / d), max(extent) / 1e6)
    sides = [guess / 2.0 ** j for j in range(steps)]
    sample = tr if n <= sample_rows else tr.sample(fraction=sample_rows / n, seed=7)
    scale = max(1.0, n / sample_rows)
    grids = F.array(*[F.struct(F.lit(j).alias("j"), *[F.floor(F.col(c) / F.lit(side)).cast("long").alias(f"c{i}")
                                                      for i, c in enumerate(t)]) for j, side in enumerate(sides)])
    counts = sample.select(F.inline(grids)).groupBy("j", *[f"c{i}" for i in range(d)]).agg(F.count(F.lit(1)).alias("m"))
    occupancy = {r.j: r.occ * scale for r in counts.groupBy("j").agg(
        (F.sum(F.col("m") * F.col("m")) / F.sum("m")).alias("occ")).collect()}       # ``steps`` rows
    for j, side in enumerate(sides):
        if occupancy.get(j, 0.0) <= target:
            return side
    return sides[-1]


def knn_join(queries: DataFrame, train: DataFrame, features: list[str], k: int,
             query_keys: list[str], train_keys: list[str], payload: list[str] | None = None,
             exact: bool = True, cell_size: float | None = None, points_per_cell: float = 32.0,
             by: list[str] | None = None) -> DataFrame:
    """Rows (query_keys..., rank, nb_<train_keys>..., nb_<payload>..., distance), k per query.

    Ranks follow (distance, train keys). ``exact=False`` settles a query at the first level that
    gives it k candidates (their distances are still the true ones). With ``by``, a query only
    sees training rows with equal ``by`` values (a same-class search).
    """
    payload = payload or []
    by = by or []
    g = [f"g{i}" for i in range(len(by))]
    d = len(features)
    q = [f"q{i}" for i in range(d)]
    t = [f"t{i}" for i in range(d)]
    present = reduce(lambda a, b: a & b, [F.col(f).isNotNull() & ~F.isnan(F.col(f)) for f in features])
    tr = train.filter(present).select(*[F.col(b).alias(gi) for b, gi in zip(by, g)],
                                      *[F.col(f).cast("double").alias(ti) for f, ti in zip(features, t)],
                                      *[F.col(c).alias(f"nb_{c}") for c in train_keys + payload])
    tr = store.publish_and_read(top_k_per_value(tr, g + t, [f"nb_{c}" for c in train_keys], k), "tmp/knn_train")

    box = tr.agg(F.count(F.lit(1)).alias("n"), *[F.min(c).alias(f"lo{i}") for i, c in enumerate(t)],
                 *[F.max(c).alias(f"hi{i}") for i, c in enumerate(t)]).first()
    n = box["n"]
    extent = [max(box[f"hi{i}"] - box[f"lo{i}"], 1e-9) if n else 1.0 for i in range(d)]
    if cell_size is None:
        cell_size = _choose_cell_size(tr, t, n, extent, points_per_cell)
    lo = [box[f"lo{i}"] if n else 0.0 for i in range(d)]
    hi = [box[f"hi{i}"] if n else 0.0 for i in range(d)]

    active = store.publish_and_read(
        queries.filter(present).select(*[F.col(b).alias(gi) for b, gi in zip(by, g)],
                                       *[F.col(f).cast("double").alias(qi) for f, qi in zip(features, q)]).distinct(),
        "tmp/knn_queries")
    # distances equal up to float noise (mirror-image points) tie, and ties go to the smaller key
    order = [F.round("dist2", TIE_DECIMALS)] + [F.col(f"nb_{c}") for c in train_keys]
    nb_cols = [c for c in tr.columns if c.startswith("nb_")]
    dist2 = reduce(lambda a, b: a + b, [F.pow(F.col(qi) - F.col(ti), 2) for qi, ti in zip(q, t)])
    offsets = F.array(*[F.array(*[F.lit(x) for x in o]) for o in _offsets(d)])
    done = []
    level = 0
    while True:
        side = float(cell_size) * 2.0 ** level
        cell = lambda c: F.floor(F.col(c) / F.lit(side)).cast("long")
        # the 3**d block around the query covers the whole training box: nothing can be missed
        whole = reduce(lambda a, b: a & b, [(cell(qi) - 1 <= F.lit(math.floor(lo[i] / side)))
                                            & (cell(qi) + 1 >= F.lit(math.floor(hi[i] / side))) for i, qi in enumerate(q)])
        probe = active.select(*g, *q, F.explode(offsets).alias("o"))
        probe = probe.select(*g, *q, *[(cell(qi) + F.col("o")[i]).alias(f"c{i}") for i, qi in enumerate(q)])
        cells = tr.select("*", *[cell(ti).alias(f"c{i}") for i, ti in enumerate(t)])
        cand = probe.join(cells.hint("merge"), g + [f"c{i}" for i in range(d)]).select(*g, *q, *nb_cols, dist2.alias("dist2"))
        top = cand.withColumn("rank", F.row_number().over(Window.partitionBy(*g, *q).orderBy(*order))) \
                  .filter(F.col("rank") <= k)
        top = store.publish_and_read(top, "tmp/knn_level")
        status = top.groupBy(*g, *q).agg(F.count(F.lit(1)).alias("m"), F.max("dist2").alias("kth"))
        status = active.join(status.hint("merge"), g + q, "left")
        enough = F.coalesce(F.col("m") >= k, F.lit(False))
        settled = whole | (enough & (F.lit(not exact) | (F.col("kth") < F.lit(side * side))))
        status = store.publish_and_read(status.withColumn("settled", settled), "tmp/knn_status")
        done.append(top.join(status.filter("settled").select(*g, *q).hint("merge"), g + q, "left_semi"))
        active = store.publish_and_read(status.filter(~F.col("settled")).select(*g, *q), "tmp/knn_queries")
        if active.limit(1).count() == 0:
            break
        level += 1
    results = reduce(DataFrame.unionByName, done)
    keyed = queries.filter(present).select(*query_keys, *[F.col(b).alias(gi) for b, gi in zip(by, g)],
                                           *[F.col(f).cast("double").alias(qi) for f, qi in zip(features, q)])
    return keyed.join(results.hint("merge"), g + q).select(*query_keys, F.col("rank").cast("int"), *nb_cols,
                                         F.sqrt("dist2").alias("distance"))
