"""Cleaning recipes that turn each raw table into a labelled dataset with a 0/1 ``target``.

Each recipe is a pure DataFrame transform (one scan, filters and projections, no shuffle), so
Catalyst can push its filters into the Parquet scan and prune unused columns downstream.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _present(df: DataFrame, cols: list[str]) -> Column:
    """True where none of ``cols`` is NULL or NaN."""
    conds = []
    for c in cols:
        col = F.col(f"`{c}`")
        conds.append(col.isNotNull())
        if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
            conds.append(~F.isnan(col))
    return reduce(lambda a, b: a & b, conds, F.lit(True))


def fresh_row_ids(df: DataFrame) -> DataFrame:
    """Add a distinct ``row_id`` without a shuffle (partition index and position within it).

    The id is fixed once the dataset is written; recomputing the same plan over the same files
    gives the same ids, also when a lost task is retried.
    """
    return df.select(F.monotonically_increasing_id().alias("row_id"), *[F.col(f"`{c}`") for c in df.columns])


def prepare_german_credit(raw: DataFrame) -> DataFrame:
    """Key from the file index, every attribute kept, ``target = Label - 1``."""
    attrs = [f"Attribute{i}" for i in range(1, 21)]
    return raw.select(F.col("_c0").alias("row_id"), *attrs, (F.col("Label") - 1).alias("target"))


def prepare_cardio(raw: DataFrame) -> DataFrame:
    """Age in years, strict physiological bounds, ``ap_hi > ap_lo``; NULL fails every bound."""
    keep = ((F.col("height") > 100) & (F.col("height") < 250)
            & (F.col("weight") > 30) & (F.col("weight") < 200)
            & (F.col("ap_hi") > 60) & (F.col("ap_hi") < 300)
            & (F.col("ap_lo") > 30) & (F.col("ap_lo") < 150)
            & (F.col("ap_hi") > F.col("ap_lo")))
    keep = F.coalesce(keep & ~F.isnan("weight"), F.lit(False))
    return raw.filter(keep).select(
        F.col("id").alias("row_id"), (F.col("age") / F.lit(365.25)).alias("age"),
        "gender", "height", "weight", "ap_hi", "ap_lo", "cholesterol", "gluc", "smoke", "alco",
        "active", F.col("cardio").alias("target"))


CREDIT_FEATURES = ["revolving_utilization", "age", "late_30_59_days", "debt_ratio", "monthly_income",
                   "open_credit_lines", "late_90_days", "real_estate_loans", "late_60_89_days",
                   "dependents"]


def prepare_credit(raw: DataFrame) -> DataFrame:
    """Complete rows (NaN is missing) that pass the plausibility bounds."""
    bounds = ((F.col("revolving_utilization") < 1.7) & (F.col("age") >= 18)
              & (F.col("late_30_59_days") < 20) & (F.col("monthly_income") < 40000)
              & (F.col("open_credit_lines") <= 40) & (F.col("late_90_days") < 20)
              & (F.col("real_estate_loans") < 20) & (F.col("late_60_89_days") < 10)
              & (F.col("dependents") <= 10)
              & (F.col("real_estate_loans") < F.col("open_credit_lines")))
    return (raw.filter(_present(raw, raw.columns) & bounds)
            .select(F.col("borrower_id").alias("row_id"), *CREDIT_FEATURES,
                    F.col("serious_dlq_2yrs").alias("target")))


TRAVELTIME_FEATURES = ["AGEP", "SCHL", "MAR", "SEX", "DIS", "ESP", "MIG", "RELP", "RAC1P", "PUMA",
                       "ST", "CIT", "OCCP", "JWTR", "POWPUMA", "POVPIP"]


def prepare_traveltime(raw: DataFrame, fill_value: int = -1) -> DataFrame:
    """Employed adults with a positive weight; commute over 20 minutes is the target."""
    keep = F.coalesce((F.col("AGEP") > 16) & (F.col("PWGTP") >= 1) & (F.col("ESR") == 1), F.lit(False))
    return raw.filter(keep).select(
        "SERIALNO", "SPORDER",
        *[F.coalesce(F.col(c), F.lit(fill_value)).cast("int").alias(c) for c in TRAVELTIME_FEATURES],
        F.coalesce(F.col("JWMNP") > 20, F.lit(False)).cast("int").alias("target"))


BANK_COLUMNS = ["age", "job", "marital", "education", "default", "balance", "housing", "loan",
                "contact", "day", "month", "duration", "campaign", "pdays", "previous", "poutcome"]


def _bank_rows(full: DataFrame, extract: DataFrame) -> DataFrame:
    stacked = full.select(*BANK_COLUMNS, "y").unionByName(extract.select(*BANK_COLUMNS, "y"))
    contradictory = ((F.col("default") == "yes") & (F.col("balance") >= 0)
                     & ~F.coalesce(F.col("housing") == "yes", F.lit(False))
                     & ~F.coalesce(F.col("loan") == "yes", F.lit(False)))
    keep = ((F.col("duration") < 2000) & (F.col("campaign") <= 30)
            & ~F.coalesce(contradictory, F.lit(False)))
    return (stacked.filter(F.coalesce(keep, F.lit(False)))
            .select(*BANK_COLUMNS, F.col("y").eqNullSafe("yes").cast("int").alias("target")))


def prepare_bank(full: DataFrame, extract: DataFrame) -> DataFrame:
    """Both call files stacked (copies kept), implausible calls and contradictory defaulters dropped."""
    return fresh_row_ids(_bank_rows(full, extract))


def prepare_bank_deduped(full: DataFrame, extract: DataFrame) -> DataFrame:
    """As ``prepare_bank`` with each repeated call kept once (map-side partial dedupe, then shuffle)."""
    return fresh_row_ids(_bank_rows(full, extract).dropDuplicates())


LAW_SCORES = ["decile1b", "decile3", "lsat", "ugpa", "zfygpa", "zgpa"]
LAW_CODES = ["fulltime", "fam_inc", "male", "tier", "race"]


def prepare_law_school(raw: DataFrame) -> DataFrame:
    """Twelve chosen columns, complete rows only, integer group codes (truncated)."""
    chosen = LAW_SCORES + LAW_CODES + ["pass_bar"]
    return (raw.filter(_present(raw, chosen))
            .select(F.col("ID").alias("row_id"), *LAW_SCORES,
                    *[F.col(c).cast("int").alias(c) for c in LAW_CODES],
                    F.col("pass_bar").cast("int").alias("target")))


DIABETES_COLUMNS = ["Age", "Gender", "Family_Diabetes", "highBP", "PhysicallyActive", "BMI", "Smoking",
                    "Alcohol", "Sleep", "SoundSleep", "RegularMedicine", "JunkFood", "Stress",
                    "BPLevel", "Pregancies", "Pdiabetes", "UriationFreq"]


def prepare_diabetes(raw: DataFrame) -> DataFrame:
    """Target from the exact answer text first, then incomplete forms dropped (a NULL label is 0)."""
    labelled = raw.select(*DIABETES_COLUMNS, F.col("Diabetic").eqNullSafe("yes").cast("int").alias("target"))
    return fresh_row_ids(labelled.filter(_present(raw, DIABETES_COLUMNS)))
