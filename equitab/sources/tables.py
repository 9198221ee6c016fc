"""Raw input tables, their declared schemas and the schema check run before any job reads them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or holds it with another type."""


def _german_credit() -> list[tuple[str, str]]:
    # Attribute codes held as text; the others are counts, amounts or ages.
    text_attributes = {1, 3, 4, 6, 7, 9, 10, 12, 14, 15, 17, 19, 20}
    cols = [("_c0", "bigint")]
    cols += [(f"Attribute{i}", "string" if i in text_attributes else "bigint") for i in range(1, 21)]
    return cols + [("Label", "bigint")]


def _census() -> list[tuple[str, str]]:
    codes = ["PUMA", "ST", "AGEP", "SCHL", "MAR", "SEX", "DIS", "ESP", "MIG", "RELP", "RAC1P", "CIT",
             "OCCP", "JWTR", "POWPUMA", "POVPIP", "PWGTP", "ESR", "JWMNP"]
    return [("SERIALNO", "string"), ("SPORDER", "int")] + [(c, "int") for c in codes]


_BANK = [("age", "bigint"), ("job", "string"), ("marital", "string"), ("education", "string"),
         ("default", "string"), ("balance", "bigint"), ("housing", "string"), ("loan", "string"),
         ("contact", "string"), ("day", "bigint"), ("month", "string"), ("duration", "bigint"),
         ("campaign", "bigint"), ("pdays", "bigint"), ("previous", "bigint"), ("poutcome", "string"),
         ("y", "string")]

# Declared column names and Spark simple type names of every raw input.
RAW_SCHEMAS: dict[str, list[tuple[str, str]]] = {
    "german_credit": _german_credit(),
    "cardio_exams": [("id", "bigint"), ("age", "bigint"), ("gender", "bigint"), ("height", "bigint"),
                     ("weight", "double"), ("ap_hi", "bigint"), ("ap_lo", "bigint"),
                     ("cholesterol", "bigint"), ("gluc", "bigint"), ("smoke", "bigint"),
                     ("alco", "bigint"), ("active", "bigint"), ("cardio", "bigint")],
    "credit_history": [("borrower_id", "bigint"), ("serious_dlq_2yrs", "bigint"),
                       ("revolving_utilization", "double"), ("age", "bigint"),
                       ("late_30_59_days", "bigint"), ("debt_ratio", "double"),
                       ("monthly_income", "double"), ("open_credit_lines", "bigint"),
                       ("late_90_days", "bigint"), ("real_estate_loans", "bigint"),
                       ("late_60_89_days", "bigint"), ("dependents", "double")],
    "census_persons": _census(),
    "bank_full": list(_BANK),
    "bank_extract": list(_BANK),
    "law_students": [("ID", "bigint"), ("decile1b", "double"), ("decile3", "double"),
                     ("lsat", "double"), ("ugpa", "double"), ("zfygpa", "double"), ("zgpa", "double"),
                     ("fulltime", "double"), ("fam_inc", "double"), ("male", "double"),
                     ("race", "double"), ("tier", "double"), ("pass_bar", "double"),
                     ("bar", "string"), ("cluster", "bigint"), ("Dropout", "string")],
    "diabetes_survey": [("Age", "string"), ("Gender", "string"), ("Family_Diabetes", "string"),
                        ("highBP", "string"), ("PhysicallyActive", "string"), ("BMI", "double"),
                        ("Smoking", "string"), ("Alcohol", "string"), ("Sleep", "bigint"),
                        ("SoundSleep", "bigint"), ("RegularMedicine", "string"),
                        ("JunkFood", "string"), ("Stress", "string"), ("BPLevel", "string"),
                        ("Pregancies", "double"), ("Pdiabetes", "string"),
                        ("UriationFreq", "string"), ("Diabetic", "string")],
    "search_scores": [("dataset", "string"), ("experiment", "string"), ("est_name", "string"),
                      ("candidate_id", "int"), ("params", "string"), ("fold", "int"),
                      ("split", "string"), ("scorer", "string"), ("value", "double"),
                      ("run_id", "bigint"), ("finished_at", "timestamp")],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Lazy scan of one input table; Catalyst prunes its columns and pushes filters into it."""
    return spark.read.parquet(table_path(root, name))


def declared_struct(name: str) -> T.StructType:
    """The declared schema as a StructType, for streaming reads that need one up front."""
    parse = {"bigint": T.LongType(), "int": T.IntegerType(), "double": T.DoubleType(),
             "string": T.StringType(), "timestamp": T.TimestampType()}
    return T.StructType([T.StructField(c, parse[t]) for c, t in RAW_SCHEMAS[name]])


def schema_problems(df: DataFrame, name: str) -> list[str]:
    """Declared columns that are absent or typed differently (extra columns are allowed)."""
    found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    problems = []
    for col, typ in RAW_SCHEMAS[name]:
        if col not in found:
            problems.append(f"{name}.{col} is missing")
        elif found[col] != typ:
            problems.append(f"{name}.{col} is {found[col]}, declared {typ}")
    return problems


def require_schema(df: DataFrame, name: str) -> DataFrame:
    """Stop a dependent job before it reads a table with a missing or mistyped column."""
    problems = schema_problems(df, name)
    if problems:
        raise SchemaMismatch("; ".join(problems))
    return df


def read_checked(spark: SparkSession, root: str, name: str) -> DataFrame:
    return require_schema(read_table(spark, root, name), name)


def check_raw_schemas(spark: SparkSession, root: str, names: list[str] | None = None) -> DataFrame:
    """One row per table and declared-or-found column, with status and NULL count.

    Types come from file metadata; the NULL counts take one aggregate scan per table.
    """
    parts = []
    for name in names or list(RAW_SCHEMAS):
        df = read_table(spark, root, name)
        declared = dict(RAW_SCHEMAS[name])
        found = {f.name: f.dataType.simpleString() for f in df.schema.fields}
        columns = list(declared) + [c for c in found if c not in declared]
        meta = spark.createDataFrame(
            [(name, c, declared.get(c), found.get(c)) for c in columns],
            "table_name string, column_name string, declared_type string, found_type string")
        present = [c for c in columns if c in found]
        counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in present])
        nulls = counts.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("n_null")) for c in present])))
        parts.append(meta.join(nulls, "column_name", "left"))
    table = reduce(DataFrame.unionByName, parts)
    status = (F.when(F.col("found_type").isNull(), "missing")
              .when(F.col("declared_type").isNull(), "extra")
              .when(F.col("declared_type") == F.col("found_type"), "ok")
              .otherwise("type_mismatch"))
    return table.select("table_name", "column_name", "declared_type", "found_type",
                        status.alias("status"), F.col("n_null").cast("long").alias("n_null"))
