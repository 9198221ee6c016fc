import os
import tempfile

from pyspark.sql import functions as F

from equitab.operators import results as RS
from equitab.plans import analysis as A
from equitab.streaming import scores as S
from tests.conftest import sf_dir
from tests.oracle import assert_matches, normalise


def _split_log(spark, parts: int) -> str:
    """The search log cut into ``parts`` files, in arrival order, in a fresh folder."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.parquet(sf_dir("0.01") + "/search_scores.parquet") \
               .withColumn("_part", F.pmod(F.xxhash64("dataset", "est_name", "candidate_id", "fold", "run_id"), F.lit(parts)))
    for i in range(parts):
        raw.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(os.path.join(folder, f"batch={i:03d}"))
    return folder


def test_stream_matches_batch_tidy(spark):
    root = sf_dir("0.01")
    assert_matches(S.ingest_scores_stream(spark, root), root, A.TIDY_RESULTS_SQL)
    assert_matches(S.hourly_unit_throughput(spark, root), root, S.HOURLY_UNIT_THROUGHPUT_SQL)


def test_stream_batches_and_restart(spark):
    folder = _split_log(spark, 4)
    files = sorted(os.path.join(dp, f) for dp, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet"))
    src = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    name = "streams/test-" + os.path.basename(src)
    # first run sees two files, the restarted run sees all four
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(os.path.dirname(f)) + ".parquet"))
    S.ingest_scores(spark, src, name=name, max_files=1)
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(os.path.dirname(f)) + ".parquet"))
    streamed = S.ingest_scores(spark, src, name=name, max_files=1)
    batch = RS.tidy_scores(spark.read.parquet(sf_dir("0.01") + "/search_scores.parquet"))
    assert normalise([tuple(r) for r in streamed.collect()]) == normalise([tuple(r) for r in batch.collect()])
