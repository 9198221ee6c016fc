"""Source text files as typed tables, and a codebook of the values they hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from equitab.sources import store
from equitab.sources.tables import RAW_SCHEMAS, declared_struct

#: Tables whose files separate fields by a semicolon; the others use a comma.
SEMICOLON_TABLES = ("cardio_exams", "bank_full", "bank_extract")
KEYS = ("_c0", "id", "borrower_id", "ID")
ABSENT = "﷐absent﷑"  # stands for an empty field while it is read; Unicode keeps these characters out of text


def scan_csv(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a table's headed text files with its declared types.

    Fields may be quoted and then hold separators, line breaks, outer blanks and doubled quotes, which all survive. An
    empty field is missing, a pair of quotes is an empty text. A field that does not have its column's type stops the
    job. Text with line breaks cannot be split, so each file is read by one task.
    """
    reader = spark.read.schema(declared_struct(table)).option("header", True).option("enforceSchema", True).option("mode", "FAILFAST")
    reader = reader.option("sep", ";" if table in SEMICOLON_TABLES else ",").option("quote", '"').option("escape", '"')
    reader = reader.option("multiLine", True).option("lineSep", "\n").option("nullValue", ABSENT).option("emptyValue", "")
    return reader.csv(path)


def value_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, text_value, number_value, n_rows): how often each column, keys aside, holds each value.

    Missing values, NaN among them, have neither a text nor a number.
    """
    items = []
    for name, kind in RAW_SCHEMAS[table]:
        if name not in KEYS:
            text = F.col(f"`{name}`") if kind == "string" else F.lit(None).cast("string")
            number = F.lit(None).cast("double") if kind == "string" else F.nanvl(F.col(f"`{name}`").cast("double"), F.lit(None).cast("double"))
            items.append(F.struct(F.lit(name).alias("column_name"), text.alias("text_value"), number.alias("number_value")))
    values = df.select(F.lit(table).alias("table_name"), F.inline(F.array(*items)))
    return values.groupBy("table_name", "column_name", "text_value", "number_value").agg(F.count(F.lit(1)).alias("n_rows"))


def import_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Import each table of ``paths`` (table: folder or file), write it under ``imported/<table>`` and return the codebook."""
    return reduce(DataFrame.unionByName, [value_counts(store.publish_and_read(scan_csv(spark, path, table), f"imported/{table}"), table) for table, path in paths.items()])
