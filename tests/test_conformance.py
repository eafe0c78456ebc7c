"""Columns found in payload files, against values worked out by hand. All files are made up for these tests."""

from __future__ import annotations

import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from serieslake.operators.conformance import infer_attributes, member_schema_conformance


def parquet(**columns):
    out = io.BytesIO()
    pq.write_table(pa.table(columns), out)
    return out.getvalue()


def zipped(*texts):
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as archive:
        for k, text in enumerate(texts):
            archive.writestr(f"{k}.csv", text)
    return out.getvalue()


FILES = {
    "D__c__m1.csv": b'day,name,rate\r\n20240101,"a, b",1.5\r\n20240102,,\r\n',
    "D__c__m1.json": b'[{"rate": 2, "day": 20240101, "name": "x"}, {"flag": true, "day": null}]',
    "D__c__m2.parquet": parquet(day=pa.array([1, 2], pa.int32()), name=["x", None], rate=[1.0, 2.5]),
    "D__c__m3.csv": b"name,day,rate\nx,1,1\n",
    "D__c__m4.zip": zipped("day,name,rate\n1,x,1\n", "day,name,rate\n1,x,twenty-five\n"),
    "D__c__m5.json": b'{"day": 1.5, "name": "x", "rate": ""}\n\n{"day": 1, "name": "x"}\n',
    "D__c__m6.csv": b"day,rate\n300,1\n",
    "D__c__m7.json": b"[]",
    "E__c__m1.csv": b"when,big,code,empty\n2024-02-29,9223372036854775808,007,\n",
    "F__c__m1.csv": b"x\n1\n",
    "bad name.csv": b"z\n1\n",
    "D__c__m1.pdf": b"%",
    "D__c__m8.csv": b"",
}


@pytest.fixture(scope="module")
def files(spark):
    rows = [(f"in/{name}", len(content), bytearray(content)) for name, content in FILES.items()]
    return spark.createDataFrame(rows, "path string, size long, content binary").repartition(4)


def test_proposed_attributes(files):
    got = {(r.dataset, r.column): (r.data_type, r.files) for r in infer_attributes(files).collect()}
    assert got == {
        ("D", "day"): ("Double", 7), ("D", "name"): ("String", 6), ("D", "rate"): ("String", 7), ("D", "flag"): ("Boolean", 1),
        ("E", "when"): ("Date", 1), ("E", "big"): ("Double", 1), ("E", "code"): ("String", 1), ("E", "empty"): ("String", 1), ("F", "x"): ("Long", 1),
    }
    index = {(r.dataset, r["index"]): r.column for r in infer_attributes(files).collect()}
    assert [index["D", k] for k in range(4)] == ["day", "name", "rate", "flag"]


def test_members_conform_or_name_their_first_violation(spark, files):
    specs = [("D", "c", "day", 0, "types.long "), ("D", "c", "name", 1, None), ("D", "c", "rate", 2, "Decimal"), ("D", "c", "day", 0, "types.long "), ("F", "c", "x", 0, "Byte")]
    specs = spark.createDataFrame(specs, "dataset string, catalog string, identifier string, index int, data_type string")
    members = [("D", f"m{k}") for k in (1, 1, 2, 3, 4, 5, 6, 7, 8)] + [("E", "m1"), ("F", "m1")]
    members = spark.createDataFrame([("c", *m) for m in members], "catalog string, dataset string, identifier string")
    datasets = spark.createDataFrame([("D", "c", False), ("E", "c", False), ("F", "c", False), ("F", "c", True)], "identifier string, catalog string, is_raw_data boolean")
    got = {(r.dataset, r.series_member): tuple(r)[3:] for r in member_schema_conformance(members, files, datasets, specs).collect()}
    assert got == {
        ("D", "m1"): (2, False, "in/D__c__m1.json", "extra_column", "flag"),
        ("D", "m2"): (1, True, None, None, None),
        ("D", "m3"): (1, False, "in/D__c__m3.csv", "order", None),
        ("D", "m4"): (1, False, "in/D__c__m4.zip", "type", "rate"),
        ("D", "m5"): (1, False, "in/D__c__m5.json", "type", "day"),
        ("D", "m6"): (1, False, "in/D__c__m6.csv", "missing_column", "name"),
        ("D", "m7"): (1, False, "in/D__c__m7.json", "missing_column", "day"),
        ("D", "m8"): (0, None, None, None, None),
    }
