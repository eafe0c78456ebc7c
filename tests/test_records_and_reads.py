"""Record merges and series reads on rows the tests build, including repeated keys and nulls."""

import pytest
from serieslake.operators.read import member_diff, read_series_label, read_series_latest, read_series_range

REC = "identifier string, catalog string, title string, description string, status string, created_date string, modified_date string"


MEM = "member_uri string, identifier string, dataset string, catalog string, created_date string, from_date string, to_date string"
ROWS = "dataset string, series_member string, date int, currency_pair string, instrument_name string, fx_rate double, bid double, ask double, source string"


@pytest.fixture
def series(spark):
    members = spark.createDataFrame(
        [
            ("c/datasets/D/datasetseries/20240105", "20240105", "D", "c", "2024-01-05T18:00:00Z", None, None),
            ("c/datasets/D/datasetseries/20240108", "20240108", "D", "c", "2024-01-08T18:00:00Z", None, None),
            ("c/datasets/D/datasetseries/sample", "sample", "D", "c", "2024-01-08T18:00:00Z", None, None),
            ("c/datasets/D/datasetseries/2024-01-09", "2024-01-09", "D", "c", None, None, None),
            ("x/datasets/D/datasetseries/20240110", "20240110", "D", "x", "2024-02-01T00:00:00Z", None, None),
        ],
        MEM,
    )
    rows = spark.createDataFrame(
        [
            ("D", "20240105", 20240105, "AB", "AB_SPOT", 1.0, None, None, "V"),
            ("D", "20240108", 20240108, "AB", "AB_SPOT", 2.0, None, None, "V"),
            ("D", "20240108", 20240108, "AB", "AB_SPOT", 2.0, None, None, "V"),
            ("D", "sample", 20240108, "CD", "CD_SPOT", None, None, None, "V"),
            ("D", "2024-01-09", 20240109, "EF", "EF_SPOT", 3.0, None, None, "V"),
        ],
        ROWS,
    )
    return members, rows


def test_member_diff_counts(spark, series):
    _, rows = series
    got = sorted((r.currency_pair, r.change, r["count"]) for r in member_diff(rows, "D", "20240105", "20240108").collect())
    assert got == [("AB", "added", 2), ("AB", "removed", 1)]
