"""Row filters given as (column, operator, value) triples, and projections.

A list of triples is an AND; a list of such lists is an OR of ANDs. The
result is one Column, so Catalyst pushes what it can (equality, ranges and
null-free ``in`` lists) into the Parquet scan.

Null rules: a comparison with a null value is false, so ``=``, ``!=`` and
the order comparisons drop nulls. ``in`` holds for a non-null value equal to
a list element, and for a null value when the list holds None. ``not in`` is
the exact negation of ``in``, so it keeps nulls when the list has no None.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Triple = tuple[str, str, Any]

_COMPARE = {
    "=": lambda c, v: c == F.lit(v),
    "==": lambda c, v: c == F.lit(v),
    "!=": lambda c, v: c != F.lit(v),
    "<": lambda c, v: c < F.lit(v),
    ">": lambda c, v: c > F.lit(v),
    "<=": lambda c, v: c <= F.lit(v),
    ">=": lambda c, v: c >= F.lit(v),
}


def _in(c: Column, values: Sequence[Any], pushable: bool) -> Column:
    values = list(values)
    non_null = [v for v in values if v is not None]
    has_null = len(non_null) != len(values)
    if not non_null:
        member = F.lit(False)
    elif pushable and not has_null:
        return c.isin(*non_null)
    else:
        member = F.coalesce(c.isin(*non_null), F.lit(False))
    return (member | c.isNull()) if has_null else member


def condition(triple: Triple) -> Column:
    """Column for one (column, operator, value) triple."""
    name, op, value = triple
    c = F.col(f"`{name}`")
    if op in _COMPARE:
        holds = _COMPARE[op](c, value)
        if op in (">", ">=") and isinstance(value, (int, float)) and not isinstance(value, bool):
            # Spark sorts NaN above infinity, but it is greater than no number; scans can apply this form
            holds = holds & (c <= F.lit(float("inf")))
        return holds
    if op == "in":
        return _in(c, value, pushable=True)
    if op == "not in":
        return ~_in(c, value, pushable=False)
    raise ValueError(f"unknown filter operator {op!r}")


def dnf_condition(filters: Sequence[Triple] | Sequence[Sequence[Triple]]) -> Column | None:
    """One Column for a list of triples (AND) or a list of lists (OR of ANDs); None for no filter."""
    if not filters:
        return None
    if isinstance(filters[0], tuple):
        groups = [filters]
    else:
        groups = [g for g in filters]
    ands = [reduce(lambda a, b: a & b, [condition(tuple(t)) for t in g]) if g else F.lit(True) for g in groups]
    return reduce(lambda a, b: a | b, ands)


def filter_dnf(df: DataFrame, filters: Sequence[Triple] | Sequence[Sequence[Triple]] | None) -> DataFrame:
    """Rows passing the filters; an empty or missing filter keeps every row."""
    cond = dnf_condition(filters or [])
    return df if cond is None else df.filter(cond)


def select_columns(df: DataFrame, columns: Sequence[str] | None) -> DataFrame:
    """Project to the given columns in the given order; all columns when none are given."""
    if not columns:
        return df
    return df.select(*[F.col(f"`{c}`") for c in columns])
