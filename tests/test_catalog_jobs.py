"""Traces, dataflows, settings, sheets and refreshed records against values worked out by hand, over rows made up for these tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from serieslake.operators.lineage import report_source_trace
from serieslake.operators.reports import mirror_freshness


def node(text):
    """'D ds.attr@space' or 'R report.attr' as a node."""
    kind, rest = text.split(" ")
    entity, attribute = rest.split("@")[0].split(".")
    return {"D": "Dataset", "R": "Report"}[kind], entity, attribute, rest.split("@")[1] if "@" in rest else None


def test_reports_are_traced_to_their_origins(spark):
    links = [
        ("D a.x@P", "D b.x@P"), ("D b.x@P", "D c.x@P"), ("D c.x@P", "D b.x@P"),  # a feeds a cycle
        ("D c.x@P", "R r.one"), ("R r.one", "R r.two"), ("D s.y@U", "R r.two"), ("D s.y@U", "D s.y@U"),
        ("D a.x@P", "D nowhere.x@P"), ("D loop.a", "D loop.b"), ("D loop.b", "D loop.a"), ("D loop.a", "R r.none"), ("D s.y@U", "R r.two"),
        ("R alone.x", "R r.two"),
    ]
    n = "struct<entity_type: string, entity_identifier: string, attribute_identifier: string, data_space: string>"
    edges = spark.createDataFrame([(node(a), node(b)) for a, b in links], f"source {n}, target {n}")
    specs = [("c1", "a", " x\t", "beta", None), ("c2", "a", "x", "alpha", True), ("c2", "a", "x", "alpha", False), ("c1", "s", "z", "gamma", True)]
    specs = spark.createDataFrame(specs, "catalog string, dataset string, identifier string, term string, is_key_data_element boolean")
    got = {tuple(r)[:5]: (r.terms, r.is_kde) for r in report_source_trace(edges, specs).collect()}
    assert got == {
        ("r", "one", "a", "x", "P"): (["alpha", "beta"], True),
        ("r", "two", "a", "x", "P"): (["alpha", "beta"], True),
        ("r", "two", "s", "y", "U"): ([], False),
    }


def test_lag_of_mirrored_files(spark):
    value = lambda at, member: (f"D/{member}", [at, "1", "SHA-256=x", "c", "D", member, "csv", "s", "1"])
    feed = [(1, "c", dt.datetime(2024, 1, 1), "", [("D", "", "", [value("2024-01-02T12:00:00Z", "m1"), value("2024-01-01T00:00:00Z", "m2"), value("?", "m3")])])]
    schema = (
        "poll_id long, catalog string, polled_at timestamp_ntz, last_modified string, datasets array<struct<key: string, lastModified: string, "
        "checksum: string, distributions: array<struct<key: string, values: array<string>>>>>"
    )
    files = [(f"x/D__c__{m}.{e}", dt.datetime(2024, 1, 2)) for m, e in (("m1", "csv"), ("m2", "csv"), ("m3", "csv"), ("m1", "json"), ("m4", "csv"))]
    got = mirror_freshness(spark.createDataFrame(files, "path string, modified_at timestamp_ntz"), spark.createDataFrame(feed, schema)).collect()
    assert [tuple(r) for r in got] == [("c", "D", 2, 1, pytest.approx(6.0), pytest.approx(12.0))]
