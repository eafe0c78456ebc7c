"""Versions of remote distributions and outdated datasets against values worked out by hand. All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

from serieslake.operators.lineage import outdated_datasets
from serieslake.sources.change_feed import distribution_versions

FEED = (
    "poll_id long, polled_at timestamp_ntz, "
    "datasets array<struct<key string, lastModified string, checksum string, distributions array<struct<key string, values array<string>>>>>"
)


def test_versions_of_a_distribution(spark):
    at = lambda poll: dt.datetime(2024, 1, poll)
    digest = {c: c * 44 for c in "abc"}

    def poll(number, *entries):
        values = lambda c, size, fmt: ["2024-01-01T00:00:00Z", str(size), "SHA-256=" + digest[c] if c else "", "cat", "D", "m", fmt, "s3", "1"]
        return number, at(number), [("D", None, None, [("k", values(*e)) for e in entries])]

    polls = [
        poll(1, ("a", 1, "csv"), ("c", 9, "json")),
        poll(2, ("a", 2, "csv")),
        poll(3, ("a", 3, "csv"), ("b", 4, "csv")),  # the last listing within a poll counts
        poll(4, ("", 5, "csv")),
        poll(5, ("b", 6, "csv")),
        poll(6, ("a", 7, "csv")),  # an earlier content returns
    ]
    got = distribution_versions(spark.createDataFrame(polls[::-1], FEED)).collect()
    assert sorted((r.format, r.version, r.sha256[0], r.size, r.valid_from, r.valid_to) for r in got if r.valid_to) == [
        ("csv", 1, "a", 1, at(1), at(3)),
        ("csv", 2, "b", 4, at(3), at(6)),
    ]
    assert sorted((r.format, r.version, r.sha256, r.size, r.valid_from) for r in got if not r.valid_to) == [
        ("csv", 3, digest["a"], 7, at(6)),
        ("json", 1, digest["c"], 9, at(1)),
    ]


def outdated(spark, edges, published):
    nodes = [tuple(dict(zip(("dataset", "catalog"), n)) for n in e) for e in edges]
    edges = spark.createDataFrame(nodes, "source struct<dataset string, catalog string>, destination struct<dataset string, catalog string>")
    latest = spark.createDataFrame([(c, d, "m", dt.datetime(2024, 1, day)) for (d, c), day in published.items()], "catalog string, dataset string, identifier string, created_date timestamp")
    rows = outdated_datasets(edges, latest).collect()
    return {(r.dataset, r.catalog): (r.published.day, (r.upstream_dataset, r.upstream_catalog), r.upstream_published.day) for r in rows}


def test_datasets_published_before_what_they_derive_from(spark):
    a, b, c, d, e, f, g = ((x, "c1") for x in "ABCDEFG")
    nowhere, b2 = ("N", None), ("B", "c2")
    edges = [(a, nowhere), (nowhere, c), (a, nowhere), (b, c), (b2, c), (c, d), (d, e), (e, c), (e, f), (f, f), (g, f), (f, ("unknown", "c1"))]
    published = {a: 5, b: 9, b2: 9, c: 3, d: 9, e: 4, f: 20, g: 19}
    # the cycle of C, D and E holds D, as recent as both B; the least name wins
    assert outdated(spark, edges, published) == {c: (3, b, 9), e: (4, b, 9)}
    assert outdated(spark, edges, {}) == {}
    assert outdated(spark, [(f, f)], published) == {}
