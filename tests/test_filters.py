"""Row filters follow Arrow's null rules; checked against pyarrow's own filter."""

import pyarrow as pa
import pyarrow.compute as pc
import pytest

from serieslake.operators.filters import filter_dnf

ROWS = [(1, "a", 1.5), (2, None, None), (3, "b", 0.5), (None, "a", 2.0), (5, "c", None)]
SCHEMA = "k long, s string, x double"


def arrow_filter(table, filters):
    def cond(t):
        name, op, value = t
        c = pc.field(name)
        return {
            "=": lambda: c == value,
            "==": lambda: c == value,
            "!=": lambda: c != value,
            "<": lambda: c < value,
            ">": lambda: c > value,
            "<=": lambda: c <= value,
            ">=": lambda: c >= value,
            "in": lambda: c.isin(value),
            "not in": lambda: ~c.isin(value),
        }[op]()

    groups = [filters] if isinstance(filters[0], tuple) else filters
    expr = None
    for g in groups:
        a = None
        for t in g:
            a = cond(t) if a is None else a & cond(t)
        expr = a if expr is None else expr | a
    return sorted((tuple(r.values()) for r in table.filter(expr).to_pylist()), key=repr)


CASES = [
    [("s", "=", "a")],
    [("s", "!=", "a")],
    [("x", ">=", 1.0), ("s", "==", "a")],
    [("s", "in", ["a", None])],
    [("s", "in", ["a"])],
    [("s", "not in", ["a"])],
    [("s", "not in", ["a", None])],
    [[("k", "<", 3)], [("x", ">", 1.9)]],
    [[("s", "not in", ["c"]), ("k", "<=", 3)], [("k", "in", [5])]],
]


@pytest.mark.parametrize("filters", CASES)
def test_matches_arrow(spark, filters):
    df = spark.createDataFrame(ROWS, SCHEMA)
    table = pa.Table.from_pylist([dict(zip(["k", "s", "x"], r)) for r in ROWS])
    got = sorted((tuple(r) for r in filter_dnf(df, filters).collect()), key=repr)
    assert got == arrow_filter(table, filters)


def test_empty_filter_keeps_all(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert filter_dnf(df, []).count() == len(ROWS)


def test_in_without_null_is_pushed_to_parquet(spark, scratch):
    spark.createDataFrame(ROWS, SCHEMA).write.parquet(f"{scratch}/t")
    plan = filter_dnf(spark.read.parquet(f"{scratch}/t"), [("s", "in", ["a", "b"])])._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [In(s" in plan
