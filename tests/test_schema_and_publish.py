"""Schema checks, schema drift, ingestion and publishing on files and rows the tests build."""

import datetime as dt
import io
import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from serieslake.operators.reports import schema_drift_report
from serieslake.operators.routing import RawBatchError, ingest_directory
from serieslake.operators.schema import SchemaViolationError, apply_attributes, check_before_publish, untyped_csv, validate_schema

FILES = "path string, size long, modified_at timestamp_ntz, content binary"
T0 = dt.datetime(2024, 1, 1)


def files(spark, blobs):
    return spark.createDataFrame([(p, len(b), T0, bytearray(b)) for p, b in blobs.items()], FILES)


DECLARED = [("date", "Long"), ("currency_pair", "String"), ("instrument_name", "String"), ("fx_rate", "Double")]


def test_validate_schema_reports_every_violation(spark):
    df = files(spark, {
        "c/D/1/D__c__1.csv": b"date,currency_pair,instrument_name,fx_rate\n20240101,AB,AB_SPOT,1.5\n",
        "c/D/2/D__c__2.csv": b"currency_pair,date,fx_rate,bid\nAB,20240102,twenty-five,1\nCD,x,2.0,2\nEF,,,\n",
    })
    got = sorted(tuple(r) for r in validate_schema(df, DECLARED).collect())
    assert got == sorted([
        ("c/D/2/D__c__2.csv", "missing_column", "instrument_name", None, None),
        ("c/D/2/D__c__2.csv", "extra_column", "bid", None, None),
        ("c/D/2/D__c__2.csv", "order", None, None, None),
        ("c/D/2/D__c__2.csv", "type", "fx_rate", 1, "twenty-five"),
        ("c/D/2/D__c__2.csv", "type", "date", 2, "x"),
    ])
    with pytest.raises(SchemaViolationError):
        check_before_publish(df, DECLARED)


def test_apply_attributes_casts_in_index_order(spark):
    df = files(spark, {"c/D/2/D__c__2.csv": b"fx_rate,date,extra\ntwenty-five,20240102,z\n3.5,20240103,z\n"})
    attrs = spark.createDataFrame([("fx_rate", "Double", 1), ("date", "Long", 0), ("flag", "Boolean", 2)], "identifier string, data_type string, index int")
    got = apply_attributes(untyped_csv(df, attrs), attrs)
    assert got.columns == ["path", "line", "date", "fx_rate", "flag"]
    assert sorted(tuple(r)[1:] for r in got.collect()) == [(1, 20240102, None, None), (2, 20240103, 3.5, None)]


def test_schema_drift_tracks_changes(spark):
    buf = io.BytesIO()
    pq.write_table(pa.table({"date": [1], "fx_rate": [1.0], "bid": [1.0]}), buf)
    df = files(spark, {
        "c/D/1/D__c__20240101.csv": b"date,fx_rate\n1,2\n",
        "c/D/2/D__c__20240102.csv": b"fx_rate,date\n1,2\n",
        "c/D/3/D__c__20240103.csv": b"date,fx_rate,bid\n1,2,3\n",
        "c/D/4/D__c__20240104.json": b'{"date": 1}\n{"fx_rate": 2}\n',
        "c/D/5/D__c__20240105.parquet": buf.getvalue(),
        "c/D/6/bad name.csv": b"x\n1\n",
    })
    got = {(r.format, r.series_member): (r.columns, r.changed) for r in schema_drift_report(df).collect()}
    assert got == {
        ("csv", "20240101"): (["date", "fx_rate"], False),
        ("csv", "20240102"): (["date", "fx_rate"], False),
        ("csv", "20240103"): (["bid", "date", "fx_rate"], True),
        ("json", "20240104"): (["date", "fx_rate"], False),
        ("parquet", "20240105"): (["bid", "date", "fx_rate"], False),
    }


def test_ingest_rejects_two_raw_files_and_copies(spark, scratch):
    ok = files(spark, {"in/a/x.csv": b"1", "in/a/sub/y.bin": b"2", "other/z.csv": b"3"})
    plan = {r.path: (r.series_member, r.format) for r in ingest_directory(ok, "in/a", "D", "c", scratch).collect()}
    assert plan == {"in/a/x.csv": ("a__x", "csv"), "in/a/sub/y.bin": ("a__sub__y", "raw")}
    with open(os.path.join(scratch, "c/D/a__sub__y/D__c__a__sub__y.raw"), "rb") as f:
        assert f.read() == b"2"
    bad = files(spark, {"in/a/x.bin": b"1", "in/a/y.weird": b"2"})
    with pytest.raises(RawBatchError):
        ingest_directory(bad, "in/a", "D", "c")
