"""Reading files that bring their own columns. All files are made up for these tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from serieslake.functions.types import narrowest, types_that_fit
from serieslake.sources.own_columns import read_own_columns


@pytest.fixture
def folder(scratch):
    root = Path(scratch)
    (root / "a").mkdir()
    (root / "a" / "one.csv").write_text('id,code,price,day,note,flag\n1,007,1.5,2024-02-29," x, ""y"" ",true\n2,12,2,2024-03-01,,FALSE\n')
    (root / "two.csv").write_text("﻿note,price,id\r\nlast,1E3,3\r\n")
    (root / "three.json").write_text('{"id": 4, "code": "9", "when": "2024-01-02T03:04:05", "more": {"a": [1, 2]}}\n{"id": 5.25, "note": ""}\n')
    pq.write_table(pa.table({"id": pa.array([6], pa.int32()), "flag": [None], "label": ["08"], "big": [b"\0"]}), root / "four.parquet")
    (root / "ignored.txt").write_text("id\n7\n")
    return scratch


def test_columns_line_up_and_have_one_type(spark, folder):
    got = read_own_columns(spark, folder)
    types = dict(got.dtypes)
    assert types == {
        "format": "string", "id": "double", "flag": types["flag"], "label": "string", "big": "binary", "code": "string", "price": "double",
        "day": "date", "note": "string", "when": "timestamp_ntz", "more": "string",
    }
    rows = {r.id: r for r in got.collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5.25, 6]
    assert (rows[1].code, rows[1].price, rows[1].day, rows[1].note) == ("007", 1.5, dt.date(2024, 2, 29), ' x, "y" ')
    assert (rows[2].code, rows[2].note, rows[3].note, rows[3].price, rows[3].day) == ("12", None, "last", 1000.0, None)
    assert (rows[4].when, rows[4].more, rows[5.25].note) == (dt.datetime(2024, 1, 2, 3, 4, 5), '{"a":["1","2"]}', "")
    assert (rows[6].format, rows[6].label, rows[6].code) == ("parquet", "08", None)


def test_names_that_clash_and_folders_without_files(spark, folder, scratch):
    with pytest.raises(ValueError):
        read_own_columns(spark, folder, format_column="note")
    (Path(scratch) / "none").mkdir()
    with pytest.raises(FileNotFoundError):
        read_own_columns(spark, str(Path(scratch) / "none"))


@pytest.mark.parametrize(
    ("values", "expected"),
    [
        (["1", "-20", None, ""], "Long"),
        (["9223372036854775807", "0"], "Long"),
        (["9223372036854775808"], "Double"),
        (["1", "2.50", "1e-3"], "Double"),
        (["007"], "String"),
        (["1", "twenty-five"], "String"),
        (["true", "False"], "Boolean"),
        (["true", "1"], "String"),
        (["2024-02-29", "2023-12-31"], "Date"),
        (["2023-02-29"], "String"),
        (["2024-01-01", "2024-01-01 10:00"], "Datetime"),
        (["2024-01-01T10:00:00.123Z", "2024-01-01T10:00:00"], "Timestamp"),
        ([None, ""], "String"),
        ([" 1"], "String"),
    ],
)
def test_narrowest_type(spark, values, expected):
    rows = spark.createDataFrame([(v,) for v in values], "v string").repartition(2)
    assert rows.agg(narrowest(F.bit_and(types_that_fit(F.col("v")))).alias("t")).first().t == expected
