"""Filters supplied as data.

A filter spec is a list of ``{name, operator, value}`` conditions joined with AND.  Names
and operators come from allow-lists, and values are bound as typed literals, never
spliced into SQL text; anything else is rejected before a plan is built.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COMPARISONS = {
    "=": lambda c, v: c == F.lit(v),
    "!=": lambda c, v: c != F.lit(v),
    "<": lambda c, v: c < F.lit(v),
    "<=": lambda c, v: c <= F.lit(v),
    ">": lambda c, v: c > F.lit(v),
    ">=": lambda c, v: c >= F.lit(v),
    "in": lambda c, v: c.isin(*_as_list(v)),
    "is null": lambda c, v: c.isNull(),
    "is not null": lambda c, v: c.isNotNull(),
}


class SpecError(ValueError):
    """A filter names a column or operator outside the allow-list."""


def _as_list(v):
    if isinstance(v, (list, tuple, set)):
        return list(v)
    raise SpecError(f"operator 'in' needs a list value, got {v!r}")


def spec_predicate(spec: list[dict], allowed_columns) -> Column:
    """The AND of the conditions; raises :class:`SpecError` for unknown names or operators."""
    allowed = set(allowed_columns)
    preds = []
    for cond in spec:
        name, op = cond.get("name"), str(cond.get("operator", "")).strip().lower()
        if name not in allowed:
            raise SpecError(f"column not allowed in a filter: {name!r}")
        if op not in COMPARISONS:
            raise SpecError(f"operator not allowed in a filter: {op!r}")
        preds.append(COMPARISONS[op](F.col(name), cond.get("value")))
    return reduce(and_, preds) if preds else F.lit(True)


def where_spec(df: DataFrame, spec: list[dict], allowed_columns) -> DataFrame:
    return df.where(spec_predicate(spec, allowed_columns))
