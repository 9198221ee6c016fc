"""The three fixed configuration tables: column roles, integrity rule sets and group specs.

They describe how to build plans (which rules, which groups), never the data itself, and they
do not grow with the data, so they are read onto the driver as plain Python values.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

from pyspark.sql import SparkSession

from equitab.sources.tables import read_table


@dataclass(frozen=True)
class RuleSpec:
    dataset: str
    rule_no: int
    constraint_class: str
    parameters: dict


@dataclass(frozen=True)
class GroupSpecRow:
    dataset: str
    attribute: str
    dis_values: tuple[str, ...]


def load_rule_specs(spark: SparkSession, root: str) -> list[RuleSpec]:
    """Rule rows with parameters parsed as JSON data (never evaluated as code)."""
    rows = read_table(spark, root, "rule_sets").dropDuplicates(["dataset", "rule_no"]).collect()
    specs = [RuleSpec(r.dataset, int(r.rule_no), r.constraint_class,
                      json.loads(r.constraint_parameters)) for r in rows]
    return sorted(specs, key=lambda s: (s.dataset, s.rule_no))


def rules_of(specs: list[RuleSpec], dataset: str) -> list[RuleSpec]:
    return [s for s in specs if s.dataset == dataset]


def load_group_specs(spark: SparkSession, root: str) -> list[GroupSpecRow]:
    """Group specs in declaration order; the first attribute of a dataset is its primary one."""
    rows = read_table(spark, root, "group_specs").collect()
    seen, out = set(), []
    for r in rows:
        key = (r.dataset, r.attribute)
        if key not in seen:
            seen.add(key)
            out.append(GroupSpecRow(r.dataset, r.attribute, tuple(r.dis_values)))
    return out


def groups_of(specs: list[GroupSpecRow], dataset: str) -> list[GroupSpecRow]:
    return [s for s in specs if s.dataset == dataset]


def load_column_roles(spark: SparkSession, root: str) -> dict[str, dict[str, str]]:
    """dataset -> column -> sdtype; a 'Label' entry stands for the target column."""
    rows = read_table(spark, root, "column_roles").dropDuplicates(["dataset", "column_name"]).collect()
    roles: dict[str, dict[str, str]] = {}
    for r in rows:
        name = "target" if r.column_name == "Label" else r.column_name
        roles.setdefault(r.dataset, {})[name] = r.sdtype
    return roles
