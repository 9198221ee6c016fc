import pytest

from equitab.plans import datasets as D
from equitab.sources.tables import SchemaMismatch, require_schema
from tests.conftest import sf_dir
from tests.oracle import assert_matches

CASES = [
    (D.prepare_german_credit, D.PREPARE_GERMAN_CREDIT_SQL, ()),
    (D.prepare_cardio, D.PREPARE_CARDIO_SQL, ()),
    (D.prepare_credit, D.PREPARE_CREDIT_SQL, ()),
    (D.prepare_traveltime, D.PREPARE_TRAVELTIME_SQL, ()),
    (D.prepare_bank, D.PREPARE_BANK_SQL, ("row_id",)),
    (D.prepare_bank_deduped, D.PREPARE_BANK_DEDUPED_SQL, ("row_id",)),
    (D.prepare_law_school, D.PREPARE_LAW_SCHOOL_SQL, ()),
    (D.prepare_diabetes, D.PREPARE_DIABETES_SQL, ("row_id",)),
]


@pytest.mark.parametrize("job,sql,ignore", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("sf", ["0.001", "odd"])
def test_prepare_matches_sql(spark, job, sql, ignore, sf):
    root = sf_dir(sf) if sf != "odd" else sf_dir("0.001").replace("sf0.001", "odd")
    df = job(spark, root)
    assert_matches(df, root, sql, ignore=ignore)
    if "row_id" in df.columns:
        assert df.select("row_id").distinct().count() == df.count()


def test_schema_check_stops_dependent_jobs(spark):
    df = spark.createDataFrame([(1, "x")], "id long, age string")
    with pytest.raises(SchemaMismatch):
        require_schema(df, "cardio_exams")


def test_raw_schema_report(spark):
    report = D.check_raw_schemas(spark, sf_dir())
    statuses = {r.status for r in report.collect()}
    assert statuses == {"ok"}
    assert report.filter("table_name = 'german_credit'").count() == 22


def test_catalog_roles(spark):
    rows = {(r.dataset, r.column_name): r for r in D.build_catalog(spark, sf_dir()).collect()}
    assert rows[("CREDIT", "target")].role == "target"
    assert rows[("TRAVELTIME", "SERIALNO")].role == "id"
    assert rows[("GERMAN CREDIT", "Attribute9")].role == "categorical"
    assert rows[("CARDIO", "age")].data_type == "double"
    assert len({r[0] for r in rows}) == 7
