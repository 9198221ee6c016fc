"""Sensitive-group specs: literals or comparisons that define the disadvantaged group.

A spec value beginning with ``<``, ``>``, ``=`` or ``==`` compares the column with the number
that follows (``<=`` and ``>=`` included; ``=5`` and ``==5`` both mean equal to 5). Any other value
is a literal: numeric equality on a numeric column, exact text equality otherwise. A list of
literals means IN, a list of comparisons means their OR, and a mixed list is rejected.
"""

from __future__ import annotations

import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Comparison prefixes, longest first so that '<=' is not read as '<' followed by '=5'.
_COMPARISONS = (("<=", operator.le), (">=", operator.ge), ("==", operator.eq),
                ("<", operator.lt), (">", operator.gt), ("=", operator.eq))


class MixedGroupSpec(ValueError):
    """A group spec mixes literal values with comparisons."""


@dataclass(frozen=True)
class GroupSpec:
    attribute: str
    comparisons: tuple[tuple[str, float], ...] = ()
    literals: tuple[str, ...] = ()


def _comparison(value: str):
    for prefix, op in _COMPARISONS:
        if value.startswith(prefix):
            return prefix, op, float(value[len(prefix):].strip())
    return None


def parse_group_spec(attribute: str, values) -> GroupSpec:
    """Parse a spec given as one value or a list of values."""
    if isinstance(values, (str, int, float)):
        values = [values]
    comps, lits = [], []
    for v in values:
        v = str(v) if not isinstance(v, str) else v
        c = _comparison(v)
        if c is None:
            lits.append(v)
        else:
            comps.append((c[0], c[2]))
    if comps and lits:
        raise MixedGroupSpec(f"group spec for {attribute} mixes literals and comparisons: {list(values)}")
    return GroupSpec(attribute, tuple(comps), tuple(lits))


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, T.NumericType)


def _missing(col: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def spec_matches(spec: GroupSpec, col: Column, dtype: T.DataType) -> Column:
    """True where the value is in the disadvantaged group (NULL for a NULL value)."""
    ops = dict((p, op) for p, op in _COMPARISONS)
    if spec.comparisons:
        if not _is_numeric(dtype):
            raise TypeError(f"comparison spec on non-numeric column {spec.attribute}")
        return reduce(lambda a, b: a | b, [ops[p](col, F.lit(v)) for p, v in spec.comparisons])
    if _is_numeric(dtype):
        return col.isin([float(v) for v in spec.literals])
    return col.isin(list(spec.literals))


def group_label(spec: GroupSpec, col: Column, dtype: T.DataType) -> Column:
    """'dis' where the spec matches, 'adv' for other non-NULL values, NULL for NULL."""
    return (F.when(_missing(col, dtype), F.lit(None).cast("string"))
            .when(spec_matches(spec, col, dtype), "dis").otherwise("adv"))


def literal_adv(spec: GroupSpec, values, col: Column) -> Column:
    """Compatibility group: rows whose value, as text, equals no spec entry taken literally."""
    texts = [str(v) for v in values]
    return ~F.coalesce(col.cast("string").isin(texts), F.lit(False))
