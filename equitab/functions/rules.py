"""Row-level integrity rules as Boolean Column expressions.

``holds`` is true when a row satisfies a rule. A comparison with a NULL or NaN operand holds, so a
rule only fails on definite evidence. Rule parameters are data (parsed JSON), never code.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Relations accepted by scalar rules, mapped to Column operators.
RELATIONS = {"<": operator.lt, "<=": operator.le, ">=": operator.ge, ">": operator.gt,
             "==": operator.eq, "=": operator.eq, "!=": operator.ne}


class UnknownRuleColumn(KeyError):
    """A rule names a column the table does not have."""


def _known(col: str, dtypes: dict[str, T.DataType]) -> Column:
    if col not in dtypes:
        raise UnknownRuleColumn(f"rule names unknown column {col!r}")
    return F.col(f"`{col}`")


def _definite(cond: Column, *cols: tuple[Column, T.DataType]) -> Column:
    """``cond`` made False when any operand is NULL or NaN (it cannot be a definite failure)."""
    out = F.coalesce(cond, F.lit(False))
    for c, dtype in cols:
        if isinstance(dtype, (T.DoubleType, T.FloatType)):
            out = out & ~F.isnan(c)
    return out


@dataclass(frozen=True)
class Rule:
    """A named validity test over a row."""
    name: str
    fails: Callable[[dict[str, T.DataType]], Column]
    transform: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)
    reverse_transform: Callable[[DataFrame], DataFrame] | None = field(default=None, compare=False)

    def failed(self, dtypes: dict[str, T.DataType]) -> Column:
        return self.fails(dtypes)

    def holds(self, dtypes: dict[str, T.DataType]) -> Column:
        return ~self.fails(dtypes)


def scalar_inequality(column_name: str, relation: str, value: float) -> Rule:
    op = RELATIONS[relation]

    def fails(dt):
        c = _known(column_name, dt)
        return _definite(~op(c, F.lit(value)), (c, dt[column_name]))
    return Rule(f"{column_name} {relation} {value}", fails)


def inequality(low_column_name: str, high_column_name: str, strict_boundaries: bool = False) -> Rule:
    op = operator.lt if strict_boundaries else operator.le

    def fails(dt):
        lo, hi = _known(low_column_name, dt), _known(high_column_name, dt)
        return _definite(~op(lo, hi), (lo, dt[low_column_name]), (hi, dt[high_column_name]))
    return Rule(f"{low_column_name} {'<' if strict_boundaries else '<='} {high_column_name}", fails)


def linear_bound(column_names: list[str], divisors: tuple[float, ...] = (12.0, 1.0),
                 bound: float = 80.0) -> Rule:
    """sum(col / divisor) < bound; for months and age: duration in years plus age under 80."""
    def fails(dt):
        cols = [_known(c, dt) for c in column_names]
        total = reduce(operator.add, [c / F.lit(d) for c, d in zip(cols, divisors)])
        return _definite(~(total < F.lit(bound)), *[(c, dt[n]) for c, n in zip(cols, column_names)])
    return Rule(f"linear bound on {column_names}", fails)


def default_has_credit(column_names: list[str]) -> Rule:
    """A defaulter must have a negative balance or some credit ('yes' in a credit column)."""
    default, balance, *credit = column_names

    def fails(dt):
        d, b = _known(default, dt), _known(balance, dt)
        leaves = [_definite(d == F.lit("yes"), (d, dt[default])),
                  _definite(b >= F.lit(0), (b, dt[balance]))]
        for name in credit:
            c = _known(name, dt)
            leaves.append(_definite(c != F.lit("yes"), (c, dt[name])))
        return reduce(operator.and_, leaves)
    return Rule("defaulter has credit", fails)


def contacted_with_outcome(column_names: list[str], min_contacts: int = 0) -> Rule:
    """A known previous outcome needs at least ``min_contacts`` previous contacts."""
    outcome, contacts = column_names

    def fails(dt):
        o, n = _known(outcome, dt), _known(contacts, dt)
        return (_definite(o.isin("failure", "success"), (o, dt[outcome]))
                & _definite(n < F.lit(min_contacts), (n, dt[contacts])))
    return Rule("outcome needs contacts", fails)


def derived_flag(column_names: list[str], threshold: float = 60.0) -> Rule:
    """The flag column must equal (value > threshold)."""
    value, flag = column_names

    def fails(dt):
        v, f = _known(value, dt), _known(flag, dt)
        return _definite((v > F.lit(threshold)).cast("int") != f.cast("int"), (v, dt[value]))

    def repair(df: DataFrame) -> DataFrame:
        return df.withColumn(flag, (F.col(value) > F.lit(threshold)).cast(df.schema[flag].dataType))
    return Rule(f"{flag} = {value} > {threshold}", fails, repair, repair)


def custom_rule(name: str, is_valid: Callable[[dict[str, T.DataType]], Column],
                transform: Callable[[DataFrame], DataFrame] | None = None,
                reverse_transform: Callable[[DataFrame], DataFrame] | None = None) -> Rule:
    """A user rule: ``is_valid`` maps column types to a Boolean Column (NULL counts as valid)."""
    return Rule(name, lambda dt: ~F.coalesce(is_valid(dt), F.lit(True)), transform, reverse_transform)


_BUILDERS = {
    "ScalarInequality": lambda p: scalar_inequality(p["column_name"], p["relation"], p["value"]),
    "Inequality": lambda p: inequality(p["low_column_name"], p["high_column_name"],
                                       bool(p.get("strict_boundaries", False))),
    "IfLongDuration": lambda p: linear_bound(p["column_names"]),
    "IfDefaultHasCredit": lambda p: default_has_credit(p["column_names"]),
    "ContactedWithOutcome": lambda p: contacted_with_outcome(p["column_names"]),
    "IsAbove60": lambda p: derived_flag(p["column_names"]),
}


def rule_from_spec(constraint_class: str, parameters: dict) -> Rule:
    if constraint_class not in _BUILDERS:
        raise ValueError(f"unknown constraint class {constraint_class!r}")
    return _BUILDERS[constraint_class](parameters)


def dtypes_of(df: DataFrame) -> dict[str, T.DataType]:
    return {f.name: f.dataType for f in df.schema.fields}


def all_hold(rules: list[Rule], dtypes: dict[str, T.DataType]) -> Column:
    return reduce(operator.and_, [r.holds(dtypes) for r in rules], F.lit(True))
