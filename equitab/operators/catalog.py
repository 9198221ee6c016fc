"""The dataset catalog: each prepared table with its roles, rules and sensitive groups."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from equitab.functions.groups import GroupSpec, parse_group_spec
from equitab.functions.rules import Rule, rule_from_spec
from equitab.operators import prepare as P
from equitab.sources.config import (GroupSpecRow, RuleSpec, groups_of, load_column_roles,
                                    load_group_specs, load_rule_specs, rules_of)
from equitab.sources.tables import read_checked

KEY_COLUMNS = ("row_id", "SERIALNO", "SPORDER")

# Raw inputs of each dataset, in the order its recipe takes them.
RAW_INPUTS = {
    "GERMAN CREDIT": ("german_credit",),
    "CARDIO": ("cardio_exams",),
    "CREDIT": ("credit_history",),
    "TRAVELTIME": ("census_persons",),
    "BANK": ("bank_full", "bank_extract"),
    "LAW SCHOOL": ("law_students",),
    "DIABETES": ("diabetes_survey",),
}

RECIPES = {
    "GERMAN CREDIT": P.prepare_german_credit,
    "CARDIO": P.prepare_cardio,
    "CREDIT": P.prepare_credit,
    "TRAVELTIME": P.prepare_traveltime,
    "BANK": P.prepare_bank,
    "LAW SCHOOL": P.prepare_law_school,
    "DIABETES": P.prepare_diabetes,
}


class MissingRuleSet(ValueError):
    """A dataset was registered without any integrity rule."""


@dataclass
class Dataset:
    name: str
    df: DataFrame
    roles: dict[str, str]
    rule_specs: list[RuleSpec] = field(default_factory=list)
    group_rows: list[GroupSpecRow] = field(default_factory=list)

    @property
    def keys(self) -> list[str]:
        return [c for c in self.df.columns if c in KEY_COLUMNS]

    @property
    def features(self) -> list[str]:
        return [c for c in self.df.columns if c not in KEY_COLUMNS and c != "target"]

    @property
    def rules(self) -> list[tuple[int, Rule]]:
        return [(s.rule_no, rule_from_spec(s.constraint_class, s.parameters)) for s in self.rule_specs]

    @property
    def groups(self) -> list[tuple[GroupSpec, tuple[str, ...]]]:
        return [(parse_group_spec(g.attribute, list(g.dis_values)), g.dis_values) for g in self.group_rows]

    def role(self, column: str) -> str:
        if column == "target":
            return "target"
        if column in KEY_COLUMNS:
            return "id"
        if column in self.roles:
            return self.roles[column]
        return "numerical" if isinstance(self.df.schema[column].dataType, T.NumericType) else "categorical"

    def columns_with_role(self, role: str) -> list[str]:
        return [c for c in self.features if self.role(c) == role]


def row_ref(df: DataFrame):
    """Text key of a prepared row: SERIALNO-SPORDER for census rows, row_id otherwise."""
    from pyspark.sql import functions as F
    if "SERIALNO" in df.columns:
        return F.concat_ws("-", F.col("SERIALNO"), F.col("SPORDER").cast("string"))
    return F.col("row_id").cast("string")


def prepared(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The lazy prepared table of one dataset (raw schemas checked first)."""
    raws = [read_checked(spark, root, t) for t in RAW_INPUTS[name]]
    return RECIPES[name](*raws)


def load_dataset(spark: SparkSession, root: str, name: str, rule_specs=None, group_rows=None,
                 roles=None) -> Dataset:
    rule_specs = load_rule_specs(spark, root) if rule_specs is None else rule_specs
    group_rows = load_group_specs(spark, root) if group_rows is None else group_rows
    roles = load_column_roles(spark, root) if roles is None else roles
    mine = rules_of(rule_specs, name)
    if not mine:
        raise MissingRuleSet(f"dataset {name!r} has no rule set")
    return Dataset(name, prepared(spark, root, name), roles.get(name, {}), mine, groups_of(group_rows, name))


def load_catalog(spark: SparkSession, root: str, names=None) -> dict[str, Dataset]:
    """Register the named datasets (all seven by default); configuration is read once."""
    from equitab import DATASETS
    rule_specs = load_rule_specs(spark, root)
    group_rows = load_group_specs(spark, root)
    roles = load_column_roles(spark, root)
    return {n: load_dataset(spark, root, n, rule_specs, group_rows, roles) for n in (names or DATASETS)}


def catalog_table(spark: SparkSession, catalog: dict[str, Dataset]) -> DataFrame:
    """One row per dataset and prepared column with its Spark type and role (schema only, no scan)."""
    rows = [(d.name, f.name, f.dataType.simpleString(), d.role(f.name))
            for d in catalog.values() for f in d.df.schema.fields]
    return spark.createDataFrame(rows, "dataset string, column_name string, data_type string, role string")
