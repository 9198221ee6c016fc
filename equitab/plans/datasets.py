"""Dataset jobs: schema checks, the seven preparation recipes and the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from equitab.operators import catalog as C
from equitab.operators import prepare as P
from equitab.sources import store
from equitab.sources.tables import check_raw_schemas as _check_raw_schemas
from equitab.sources.tables import read_checked


def _publish_prepared(df: DataFrame, name: str) -> DataFrame:
    """Write the prepared dataset as a new version and return a scan of what was written."""
    return store.publish_and_read(df, f"prepared/{name.replace(' ', '_')}")


def prepare_german_credit(spark: SparkSession, root: str) -> DataFrame:
    return _publish_prepared(P.prepare_german_credit(read_checked(spark, root, "german_credit")), "GERMAN CREDIT")


def prepare_cardio(spark: SparkSession, root: str) -> DataFrame:
    return _publish_prepared(P.prepare_cardio(read_checked(spark, root, "cardio_exams")), "CARDIO")


def prepare_credit(spark: SparkSession, root: str) -> DataFrame:
    return _publish_prepared(P.prepare_credit(read_checked(spark, root, "credit_history")), "CREDIT")


def prepare_traveltime(spark: SparkSession, root: str) -> DataFrame:
    return _publish_prepared(P.prepare_traveltime(read_checked(spark, root, "census_persons")), "TRAVELTIME")


def prepare_bank(spark: SparkSession, root: str) -> DataFrame:
    full, extract = read_checked(spark, root, "bank_full"), read_checked(spark, root, "bank_extract")
    return _publish_prepared(P.prepare_bank(full, extract), "BANK")


def prepare_bank_deduped(spark: SparkSession, root: str) -> DataFrame:
    full, extract = read_checked(spark, root, "bank_full"), read_checked(spark, root, "bank_extract")
    return _publish_prepared(P.prepare_bank_deduped(full, extract), "BANK_DEDUPED")


def prepare_law_school(spark: SparkSession, root: str) -> DataFrame:
    return _publish_prepared(P.prepare_law_school(read_checked(spark, root, "law_students")), "LAW SCHOOL")


def prepare_diabetes(spark: SparkSession, root: str) -> DataFrame:
    return _publish_prepared(P.prepare_diabetes(read_checked(spark, root, "diabetes_survey")), "DIABETES")


def check_raw_schemas(spark: SparkSession, root: str) -> DataFrame:
    return _check_raw_schemas(spark, root)


def build_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Columns, types and roles of all seven prepared datasets (fails on a dataset without rules)."""
    return C.catalog_table(spark, C.load_catalog(spark, root))


PREPARE_GERMAN_CREDIT_SQL = """
select _c0 as row_id, Attribute1, Attribute2, Attribute3, Attribute4, Attribute5, Attribute6,
       Attribute7, Attribute8, Attribute9, Attribute10, Attribute11, Attribute12, Attribute13,
       Attribute14, Attribute15, Attribute16, Attribute17, Attribute18, Attribute19, Attribute20,
       Label - 1 as target
from german_credit
"""

PREPARE_CARDIO_SQL = """
select id as row_id, age / 365.25 as age, gender, height, weight, ap_hi, ap_lo, cholesterol, gluc,
       smoke, alco, active, cardio as target
from cardio_exams
where height > 100 and height < 250 and weight > 30 and weight < 200 and not isnan(weight)
  and ap_hi > 60 and ap_hi < 300 and ap_lo > 30 and ap_lo < 150 and ap_hi > ap_lo
"""

PREPARE_CREDIT_SQL = """
select borrower_id as row_id, revolving_utilization, age, late_30_59_days, debt_ratio, monthly_income,
       open_credit_lines, late_90_days, real_estate_loans, late_60_89_days, dependents,
       serious_dlq_2yrs as target
from credit_history
where borrower_id is not null and serious_dlq_2yrs is not null
  and revolving_utilization is not null and not isnan(revolving_utilization)
  and age is not null and late_30_59_days is not null
  and debt_ratio is not null and not isnan(debt_ratio)
  and monthly_income is not null and not isnan(monthly_income)
  and open_credit_lines is not null and late_90_days is not null and real_estate_loans is not null
  and late_60_89_days is not null and dependents is not null and not isnan(dependents)
  and revolving_utilization < 1.7 and age >= 18 and late_30_59_days < 20 and monthly_income < 40000
  and open_credit_lines <= 40 and late_90_days < 20 and real_estate_loans < 20
  and late_60_89_days < 10 and dependents <= 10 and real_estate_loans < open_credit_lines
"""

PREPARE_TRAVELTIME_SQL = """
select SERIALNO, SPORDER,
       coalesce(AGEP, -1) as AGEP, coalesce(SCHL, -1) as SCHL, coalesce(MAR, -1) as MAR,
       coalesce(SEX, -1) as SEX, coalesce(DIS, -1) as DIS, coalesce(ESP, -1) as ESP,
       coalesce(MIG, -1) as MIG, coalesce(RELP, -1) as RELP, coalesce(RAC1P, -1) as RAC1P,
       coalesce(PUMA, -1) as PUMA, coalesce(ST, -1) as ST, coalesce(CIT, -1) as CIT,
       coalesce(OCCP, -1) as OCCP, coalesce(JWTR, -1) as JWTR, coalesce(POWPUMA, -1) as POWPUMA,
       coalesce(POVPIP, -1) as POVPIP,
       case when JWMNP > 20 then 1 else 0 end as target
from census_persons
where AGEP > 16 and PWGTP >= 1 and ESR = 1
"""

_BANK_SQL_BODY = """
select age, job, marital, education, "default", balance, housing, loan, contact, day, month,
       duration, campaign, pdays, previous, poutcome,
       case when y = 'yes' then 1 else 0 end as target
from (select * from bank_full union all select * from bank_extract) s
where duration < 2000 and campaign <= 30
  and not coalesce("default" = 'yes' and balance >= 0
                   and not coalesce(housing = 'yes', false) and not coalesce(loan = 'yes', false), false)
"""

PREPARE_BANK_SQL = f"select row_number() over () as row_id, * from ({_BANK_SQL_BODY}) b"

PREPARE_BANK_DEDUPED_SQL = f"select row_number() over () as row_id, * from (select distinct * from ({_BANK_SQL_BODY}) b) d"

PREPARE_LAW_SCHOOL_SQL = """
select ID as row_id, decile1b, decile3, lsat, ugpa, zfygpa, zgpa,
       cast(trunc(fulltime) as int) as fulltime, cast(trunc(fam_inc) as int) as fam_inc,
       cast(trunc(male) as int) as male, cast(trunc(tier) as int) as tier,
       cast(trunc(race) as int) as race, cast(trunc(pass_bar) as int) as target
from law_students
where decile1b is not null and not isnan(decile1b) and decile3 is not null and not isnan(decile3)
  and lsat is not null and not isnan(lsat) and ugpa is not null and not isnan(ugpa)
  and zfygpa is not null and not isnan(zfygpa) and zgpa is not null and not isnan(zgpa)
  and fulltime is not null and not isnan(fulltime) and fam_inc is not null and not isnan(fam_inc)
  and male is not null and not isnan(male) and tier is not null and not isnan(tier)
  and race is not null and not isnan(race) and pass_bar is not null and not isnan(pass_bar)
"""

PREPARE_DIABETES_SQL = """
select row_number() over () as row_id, Age, Gender, Family_Diabetes, highBP, PhysicallyActive, BMI,
       Smoking, Alcohol, Sleep, SoundSleep, RegularMedicine, JunkFood, Stress, BPLevel, Pregancies,
       Pdiabetes, UriationFreq, case when Diabetic is not distinct from 'yes' then 1 else 0 end as target
from diabetes_survey
where Age is not null and Gender is not null and Family_Diabetes is not null and highBP is not null
  and PhysicallyActive is not null and BMI is not null and not isnan(BMI) and Smoking is not null
  and Alcohol is not null and Sleep is not null and SoundSleep is not null
  and RegularMedicine is not null and JunkFood is not null and Stress is not null
  and BPLevel is not null and Pregancies is not null and not isnan(Pregancies)
  and Pdiabetes is not null and UriationFreq is not null
"""
