"""Readers over a table of files the test builds: reordered headers, quotes, bad values, drift."""

import io
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from serieslake.sources.files import files_from_folder, list_files, read_mirror_files, scan_csv, scan_json, scan_parquet, scan_zipped_csv


def parquet_bytes(table):
    buf = io.BytesIO()
    pq.write_table(table, buf)
    return buf.getvalue()


def zip_bytes(entries):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in entries:
            z.writestr(name, text)
    return buf.getvalue()


BLOBS = {
    "c/D/1/D__c__20240101.csv": b"date,currency_pair,instrument_name,fx_rate\n20240101,ABCDEF,ABCDEF_SPOT,1.5\n20240101,\"GH,IJ\",x,twenty-five\n\n",
    "c/D/2/D__c__20240102.csv": b"fx_rate,date,bid,currency_pair\r\n2.5,20240102,2.4,KLMNOP\r\n",
    "c/D/3/D__c__20240103.json": b'{"date": 20240103, "currency_pair": "QR", "fx_rate": 3.5}\n\n{"date": "bad", "bid": 1}\n',
    "c/D/4/D__c__20240104.json": b'[{"date": 20240104, "fx_rate": 4.5}, {"currency_pair": "ST"}]',
    "c/D/6/D__c__20240106.parquet": parquet_bytes(pa.table({"date": pa.array([20240106], pa.int32()), "fx_rate": [6.5]})),
    "c/D/7/D__c__20240107.parquet": parquet_bytes(pa.table({"date": pa.array([20240107], pa.int64()), "bid": [7.4], "currency_pair": ["UV"]})),
    "c/D/8/D__c__20240108.raw": zip_bytes([("a.csv", "date,fx_rate\n20240108,8.5\n"), ("b.csv", "date,fx_rate\n20240108,8.5\n")]),
    "c/D/9/D__c__20240109.csv": b"",
    "c/D/9/D__c__20240109.pdf": b"%PDF-1.4 \xff\xfe binary",
}


@pytest.fixture(scope="module")
def files(spark):
    import datetime as dt

    rows = [(p, len(b), dt.datetime(2024, 1, 1), bytearray(b)) for p, b in BLOBS.items()]
    return spark.createDataFrame(rows, "path string, size long, modified_at timestamp_ntz, content binary")


def test_csv_aligns_by_header_and_flags_bad(files):
    got = {(r.path[-12:], r.line): r for r in scan_csv(files).collect()}
    assert got[("20240101.csv", 1)].fx_rate == 1.5 and not got[("20240101.csv", 1)].bad
    bad = got[("20240101.csv", 2)]
    assert bad.currency_pair == "GH,IJ" and bad.fx_rate is None and bad.bad
    moved = got[("20240102.csv", 1)]
    assert (moved.date, moved.fx_rate, moved.bid, moved.currency_pair, moved.instrument_name) == (20240102, 2.5, 2.4, "KLMNOP", None)
    assert len(got) == 3


def test_json_lines_and_arrays(files):
    got = sorted((r.path[-13:], r.position, r.date, r.currency_pair, r.fx_rate, r.bid) for r in scan_json(files).collect())
    assert got == [
        ("20240103.json", 0, 20240103, "QR", 3.5, None),
        ("20240103.json", 1, None, None, None, 1.0),
        ("20240104.json", 0, 20240104, None, 4.5, None),
        ("20240104.json", 1, None, "ST", None, None),
    ]


def test_invalid_json_fails(spark):
    df = spark.createDataFrame([("x/D__c__1.json", 5, bytearray(b'{"a": '))], "path string, size long, content binary")
    with pytest.raises(Exception, match="not valid JSON"):
        scan_json(df).collect()


def test_parquet_widens_and_pads(files):
    got = sorted((r.date, r.fx_rate, r.bid, r.currency_pair, r.position) for r in scan_parquet(files).collect())
    assert got == [(20240106, 6.5, None, None, 0), (20240107, None, 7.4, "UV", 0)]


def test_zip_entries_each_read(files):
    got = sorted((r.entry, r.line, r.date, r.fx_rate) for r in scan_zipped_csv(files).collect())
    assert got == [("a.csv", 1, 20240108, 8.5), ("b.csv", 1, 20240108, 8.5)]


def test_read_mirror_files_one_format(files):
    got = read_mirror_files(files, "D", "c", "csv").collect()
    assert sorted(r.series_member for r in got) == ["20240101", "20240101", "20240102"]
    raw = read_mirror_files(files, "D", "c", "raw").collect()
    assert len(raw) == 2


def test_list_files_prunes_content(files, spark):
    df = list_files(files, "c/D/9", "*.pdf")
    assert [r.name for r in df.collect()] == ["D__c__20240109.pdf"]


def test_files_from_folder(spark, scratch):
    import os

    os.makedirs(f"{scratch}/a/b")
    with open(f"{scratch}/a/b/D__c__1.csv", "wb") as f:
        f.write(b"date,fx_rate\n1,2.0\n")
    df = files_from_folder(spark, scratch)
    assert [r.path for r in df.collect()] == ["a/b/D__c__1.csv"]
    assert scan_csv(df).first().fx_rate == 2.0
