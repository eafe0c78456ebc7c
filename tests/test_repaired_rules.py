"""Rules that real data breaks easily: NaN in filters, names of any alphabet, numbers as written, shared payloads. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from serieslake.functions.text import capitalize_runs, numbers_as_text
from serieslake.operators.filters import filter_dnf
from serieslake.operators.reports import schema_drift_report


def test_nan_is_greater_than_nothing(spark):
    rows = spark.createDataFrame([(1, float("nan")), (2, 2.0), (3, None), (4, 0.5)], "i int, x double")
    assert [r.i for r in filter_dnf(rows, [("x", ">", 1)]).collect()] == [2]
    assert [r.i for r in filter_dnf(rows, [("x", ">=", 0.5)]).orderBy("i").collect()] == [2, 4]
    assert filter_dnf(rows.withColumn("t", F.lit("b")), [("t", ">", "a")]).count() == 4


def test_letters_of_any_alphabet(spark):
    rows = spark.createDataFrame([("éclair one 2ÜBER",)], "t string")
    assert rows.select(capitalize_runs("t")).first()[0] == "Éclair One 2Über"


def test_numbers_stay_as_written(spark):
    texts = ['{"a": 1.50, "b": "x 1.50 \\\\\\" 2", "c": [-1e5, true, null], "d7": "7"}', '{"long": "' + "a\\\\n 1 " * 20_000 + '"}']
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(numbers_as_text("t")).collect()]
    assert got == [texts[0].replace(" 1.50,", ' "1.50",').replace("-1e5", '"-1e5"'), texts[1]]


def test_members_whose_files_have_no_columns_are_reported(spark):
    files = [("D__c__m1.json", b"[]"), ("D__c__m2.json", b'{"x": 1}')]
    files = spark.createDataFrame([(p, len(c), bytearray(c)) for p, c in files], "path string, size long, content binary")
    assert [(r.series_member, r.columns, r.changed) for r in schema_drift_report(files).orderBy("series_member").collect()] == [("m1", [], False), ("m2", ["x"], True)]
