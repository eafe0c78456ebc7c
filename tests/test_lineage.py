"""Lineage closure, impact and cycles against a Python breadth-first search."""

import random
from collections import deque

import pytest

from serieslake.operators import lineage
from serieslake.operators.lineage import attribute_lineage, dataset_lineage, lineage_closure, lineage_cycles, lineage_impact

EDGES = [
    (("A", "c1"), ("B", "c1")),
    (("B", "c1"), ("C", None)),
    (("C", None), ("A", "c1")),
    (("C", None), ("D", "c2")),
    (("D", "c2"), ("E", "c2")),
    (("E", "c2"), ("E", "c2")),
    (("X", "external"), ("D", "c2")),
    (("A", "c1"), ("B", "c1")),
    (("C", "c9"), ("F", "c9")),
]


def edges_df(spark):
    rows = [({"dataset": s[0], "catalog": s[1]}, {"dataset": d[0], "catalog": d[1]}) for s, d in EDGES]
    return spark.createDataFrame(rows, "source struct<dataset string, catalog string>, destination struct<dataset string, catalog string>")


def bfs():
    out = {}
    nodes = {n for e in EDGES for n in e}
    down = {}
    for s, d in EDGES:
        down.setdefault(s, set()).add(d)
    for a in nodes:
        dist = {}
        q = deque([(a, 0)])
        while q:
            n, h = q.popleft()
            for m in down.get(n, ()):
                if m not in dist:
                    dist[m] = h + 1
                    q.append((m, h + 1))
        for m, h in dist.items():
            out[(m, a)] = h
    return out


def test_closure(spark):
    got = {((r.dataset, r.catalog), (r.ancestor_dataset, r.ancestor_catalog)): r.hops for r in lineage_closure(edges_df(spark)).collect()}
    assert got == bfs()


def test_impact(spark):
    want = {}
    for (n, a), h in bfs().items():
        cnt, depth = want.get(a, (0, 0))
        if n != a:
            want[a] = (cnt + 1, max(depth, h))
        else:
            want[a] = (cnt, depth)
    got = {(r.dataset, r.catalog): (r.descendants, r.depth) for r in lineage_impact(edges_df(spark)).collect()}
    assert got == want
    assert got[("E", "c2")] == (0, 0)


def test_cycles(spark):
    got = {(r.dataset, r.catalog): (r.component_dataset, r.component_catalog, r.size) for r in lineage_cycles(edges_df(spark)).collect()}
    assert got == {("A", "c1"): ("A", "c1", 3), ("B", "c1"): ("A", "c1", 3), ("C", None): ("A", "c1", 3), ("E", "c2"): ("E", "c2", 1)}


def test_one_hop_masking(spark):
    datasets = spark.createDataFrame(
        [("B", "c1", "Bee", "Restricted"), ("C", "c9", None, "Available"), ("A", "c1", "Ay", "Available")],
        "identifier string, catalog string, title string, status string",
    )
    got = sorted(tuple(r) for r in dataset_lineage(edges_df(spark), datasets, "C").collect())
    assert got == sorted([
        ("source", "Access Restricted", "Access Restricted", "Access Restricted"),
        ("produced", "A", "Ay", "c1"),
        ("produced", "D", "Access Restricted", "c2"),
        ("produced", "F", "Access Restricted", "c9"),
    ])


def test_attribute_lineage_needs_data_space(spark):
    import pytest

    node = "struct<entity_type string, entity_identifier string, attribute_identifier string, data_space string>"
    df = spark.createDataFrame([(("Dataset", "S", "a", "Production"), ("Dataset", "T", "b", "Production"))], f"source {node}, target {node}")
    with pytest.raises(ValueError):
        attribute_lineage(df, "Dataset", "T", "b")
    assert attribute_lineage(df, "Dataset", "T", "b", "Production").count() == 1
    assert attribute_lineage(df, "Dataset", "T", "b", "UAT").count() == 0


def test_components_of_random_graphs(spark):
    draw = random.Random(11)
    for nodes, count in ((12, 14), (25, 40)):
        edges = {(draw.randrange(nodes), draw.randrange(nodes)) for _ in range(count)} | {(90, 91), (91, 90), (91, 92), (92, 93), (93, 93)}
        reach = {a: {b for s, b in edges if s == a} for a, _ in edges}
        for _ in range(nodes):
            reach = {a: found.union(*(reach.get(b, set()) for b in found)) for a, found in reach.items()}
        expected = {frozenset(b for b in found if a in reach.get(b, ())) for a, found in reach.items() if a in found}
        groups = {}
        for r in lineage.cycle_components(spark.createDataFrame(sorted(edges), "src long, dst long")).collect():
            groups.setdefault(r.component, []).append(r.node)
        assert sorted(map(sorted, groups.values())) == sorted(map(sorted, expected))


@pytest.mark.parametrize("query", [lineage_closure, lineage_impact])
def test_closures_hold_numbers_and_no_names(spark, monkeypatch, query):
    seen = []
    closure = lineage.transitive_closure
    monkeypatch.setattr(lineage, "transitive_closure", lambda edges: seen.append(edges.dtypes) or closure(edges))
    assert query(edges_df(spark)).count()
    assert seen == [[("src", "bigint"), ("dst", "bigint")]]


def test_rounds_of_spreading_send_no_table_to_every_executor(spark, monkeypatch):
    plans = []
    frame = type(spark.range(1))
    checkpoint = frame.checkpoint

    def watched(df):
        kept = checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())  # the final plan, once it has run
        return kept

    monkeypatch.setattr(frame, "checkpoint", watched)
    start = spark.createDataFrame([(1, 7)], "node long, value long")
    edges = spark.createDataFrame([(1, 2), (2, 3), (3, 1)], "src long, dst long").checkpoint()
    assert sorted(map(tuple, lineage._spread(start, edges).collect())) == [(1, 7), (2, 7), (3, 7)]
    assert len(plans) == 5
    assert not any("Broadcast" in plan for plan in plans)
