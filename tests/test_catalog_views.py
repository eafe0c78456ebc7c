"""Listings, the catalog tree and approximate counts on rows the tests build."""

import json

from serieslake.operators.catalog import children
from serieslake.operators.reports import distinct_digests_approx
from serieslake.sources.listing import scan_listing_pages


def test_listing_pages_keep_order_and_first_total(spark):
    pages = [
        (1, json.dumps({"resources": [{"identifier": "C", "catalog": "x", "title": None, "status": "S"}], "totalCount": 99, "next": None})),
        (0, json.dumps({"resources": [{"identifier": "A", "catalog": "x"}, {"identifier": "B", "catalog": "x", "title": "t"}], "totalCount": 3, "next": 1})),
        (2, json.dumps({"resources": [], "totalCount": 3})),
    ]
    got = [tuple(r) for r in scan_listing_pages(spark.createDataFrame(pages, "page int, text string")).orderBy("page", "position").collect()]
    assert got == [(0, 0, "A", "x", None, None, 3), (0, 1, "B", "x", "t", None, 3), (1, 0, "C", "x", None, "S", 3)]


def test_children_of_each_level(spark):
    tree = spark.createDataFrame(
        [("catalog", "c", None, None, None), ("dataset", "c", "D", None, None), ("member", "c", "D", "m1", None),
         ("distribution", "c", "D", "m1", "csv"), ("member", "c", "X", "m9", None)],
        "level string, catalog string, dataset string, series_member string, format string",
    )
    assert [r.catalog for r in children(tree).collect()] == ["c"]
    assert [r.dataset for r in children(tree, "c").collect()] == ["D"]
    assert sorted(r.series_member for r in children(tree, "c", "X").collect()) == ["m9"]
    assert [r.format for r in children(tree, "c", "D", "m1").collect()] == ["csv"]


def test_distinct_digests_exact_when_small(spark):
    def dist(i, sha):
        return {"key": f"k{i}", "values": ["2024-01-01T00:00:00Z", "10", f"SHA-256={sha}", "cat", f"D{i}", "m", "csv", "s3", "v"]}

    digests = [f"{i % 37:044d}" for i in range(150)]
    feed = [(1, "cat", [{"key": "d", "lastModified": None, "checksum": None, "distributions": [dist(i, s) for i, s in enumerate(digests)]}])]
    schema = "poll_id long, catalog string, datasets array<struct<key string, lastModified string, checksum string, distributions array<struct<key string, values array<string>>>>>"
    df = spark.createDataFrame(feed, schema).selectExpr("poll_id", "catalog", "current_timestamp() as polled_at", "'x' as last_modified", "datasets")
    row = distinct_digests_approx(df).first()
    assert (row.catalog, row.distributions, row.distinct_digests) == ("cat", 150, 37)
