"""Column functions against small rows the tests build, including odd ones."""

import csv
import datetime as dt
import io

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from serieslake.functions import dates, names, text
from serieslake.sources.files import csv_fields, glob_to_regex


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "raw,want",
    [("  a   b  ", "a b"), ("\tx/  y\n", "x/y"), ("", ""), (None, None), ("a /  b", "a /b")],
)
def test_tidy(spark, raw, want):
    assert one(spark, text.tidy, raw) == want


@pytest.mark.parametrize(
    "raw,want",
    [("F", False), (" false ", False), ("0", False), ("", False), ("   ", False), ("no", True), ("N", True), ("Yes", True), (None, None)],
)
def test_lenient_bool(spark, raw, want):
    assert one(spark, text.lenient_bool, raw) == want


@pytest.mark.parametrize("raw", ["fx2spot rate", "FX_SPOT", "a-b c", "x", "", "O'NEIL 3rd"])
def test_capitalize_runs_matches_python_title(spark, raw):
    assert one(spark, text.capitalize_runs, raw) == raw.title()


@pytest.mark.parametrize(
    "raw,want",
    [
        ("20240105", dt.datetime(2024, 1, 5)),
        ("2024-5-6", dt.datetime(2024, 5, 6)),
        (" 2024/05/06 ", dt.datetime(2024, 5, 6)),
        ("5/6/2024", dt.datetime(2024, 5, 6)),
        ("may 6, 2024", dt.datetime(2024, 5, 6)),
        ("MAY 16, 2024", dt.datetime(2024, 5, 16)),
        ("20240105T1230", dt.datetime(2024, 1, 5, 12, 30)),
        ("20240105T123045", dt.datetime(2024, 1, 5, 12, 30, 45)),
        ("2022-01-01T12-30", dt.datetime(2022, 1, 1, 12, 30)),
        ("2022-01-01T12-30-15", dt.datetime(2022, 1, 1, 12, 30, 15)),
        ("2024-01-05T12:30:00Z", dt.datetime(2024, 1, 5, 12, 30)),
        ("2023-13-01", None),
        ("2024-01-32", None),
        ("20240230", None),
        ("sample", None),
        ("", None),
        (None, None),
    ],
)
def test_parse_datetime(spark, raw, want):
    assert one(spark, dates.parse_datetime, raw) == want


def test_member_text_keeps_time(spark):
    assert one(spark, dates.member_text, "20240105T1200") == "2024-01-05T12:00:00"
    assert one(spark, dates.member_text, "20240105") == "2024-01-05"


def test_parse_range():
    s, e = dates.parse_range("20240108:20240114")
    assert s.value == dt.datetime(2024, 1, 8) and e.value == dt.datetime(2024, 1, 14) and s.is_midnight
    s, e = dates.parse_range("2024-01-05T12:00:2024-01-06")
    assert s.value == dt.datetime(2024, 1, 5, 12) and not s.is_midnight and e.value == dt.datetime(2024, 1, 6)
    assert dates.parse_range(":20240101") == (None, dates.Bound(dt.datetime(2024, 1, 1)))
    assert dates.parse_range("20240101:")[1] is None
    one_day = dates.parse_range("20240101")
    assert one_day[0] == one_day[1]
    with pytest.raises(ValueError):
        dates.parse_range("yesterday")


csv_cell = st.text(alphabet=st.sampled_from(list('ab,"  x1')), max_size=6)


@settings(max_examples=60, deadline=None)
@given(st.lists(csv_cell, min_size=1, max_size=5))
def test_csv_fields_round_trip(spark, cells):
    buf = io.StringIO()
    csv.writer(buf, lineterminator="").writerow(cells)
    line = buf.getvalue()
    expected = next(csv.reader(io.StringIO(line))) if line else [""]
    assert one(spark, csv_fields, line) == expected


def test_csv_fields_survive_junk(spark):
    junk = '"' * 20001 + ",x" * 5000
    assert isinstance(one(spark, csv_fields, junk), list)


@pytest.mark.parametrize(
    "path,parts",
    [
        ("c/d/m/DS__cat__20240101.csv", ("DS", "cat", "20240101", "csv")),
        ("flat/DS__cat__2024-03-31.parquet", ("DS", "cat", "2024-03-31", "parquet")),
        ("x/__cat__20240101.csv", None),
        ("x/DS__cat.csv", None),
        ("x/DS__cat__m__extra.csv", None),
        ("x/DS__cat__m.tar.gz", None),
        ("x/DS__cat__m", None),
        ("x/bad name:maturity_22.raw", None),
        ("x/DS____m.csv", None),
    ],
)
def test_route_parts(spark, path, parts):
    got = one(spark, names.route_parts, path)
    assert (tuple(got) if got is not None else None) == parts


@pytest.mark.parametrize("name,want", [("a b:c.csv", "a_b_c.csv"), ("x.tar.gz", "x_tar.gz"), ("plain", "plain"), ("ok-1_2.json", "ok-1_2.json")])
def test_sanitize_name(spark, name, want):
    assert one(spark, names.sanitize_name, name) == want


def test_glob_to_regex():
    import re

    assert re.fullmatch(glob_to_regex("*.csv"), "a.csv")
    assert not re.fullmatch(glob_to_regex("*.csv"), "a.CSV")
    assert re.fullmatch(glob_to_regex("a?c.[x]"), "abc.[x]")


def test_recase_round_trip(spark):
    import json

    from serieslake.operators.normalize import camel_key, recase_records, snake_columns, snake_name

    cols = ["identifier", "catalog", "dataset_type", "is_raw_data", "delivery_channel", "tags", "is_critical_data_element", "is_bcbs239_program"]
    assert [camel_key(c) for c in cols] == [
        "identifier", "catalog", "datasetType", "isRawData", "deliveryChannel", "tag", "isCriticalDataElement", "isBCBS239Program",
    ]
    assert [snake_name(camel_key(c)) for c in cols] == cols
    assert snake_name("Delivery Channel") == "delivery_channel"
    df = spark.createDataFrame([("A", "c", None, True, ["x", "y"])], "identifier string, catalog string, dataset_type string, is_raw_data boolean, delivery_channel array<string>")
    kept = recase_records(df, drop_nulls=True).first().json
    assert kept == '{"identifier":"A","catalog":"c","isRawData":true,"deliveryChannel":["x","y"]}'
    full = json.loads(recase_records(df, drop_nulls=False).first().json)
    assert list(full) == ["identifier", "catalog", "datasetType", "isRawData", "deliveryChannel"] and full["datasetType"] is None
    back = snake_columns(spark.createDataFrame([(1, 2)], "datasetType int, isBCBS239Program int"))
    assert back.columns == ["dataset_type", "is_bcbs239_program"]


@pytest.mark.parametrize(
    ("text", "valid"),
    [
        ('{"a":1}', True), ('{"a":1,"a":2}', True), (' [1, 2]\n', True), ("5", True),
        ('{"a":1} tail', False), ('{"a":1},{"a":2}', False), ('{"a":1}]', False), ('{"a":', False), ("", False), (None, False),
    ],
)
def test_one_json_value(spark, text, valid):
    from serieslake.functions.text import is_one_json_value

    assert spark.createDataFrame([(text,)], "t string").select(is_one_json_value("t")).first()[0] is valid
