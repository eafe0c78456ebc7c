"""Declared attributes as table schemas: conforming payloads and reporting violations.

A dataset's attributes (identifier, data_type, index) are a small table; the
schema built from them is the only thing collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.sources.files import _text_lines, csv_fields, csv_records

# Attribute type name -> Spark type.
SPARK_TYPES = {
    "String": T.StringType(),
    "Boolean": T.BooleanType(),
    "Binary": T.BinaryType(),
    "Byte": T.ByteType(),
    "Short": T.ShortType(),
    "Integer": T.IntegerType(),
    "Long": T.LongType(),
    "Float": T.FloatType(),
    "Double": T.DoubleType(),
    "Decimal": T.DecimalType(38, 18),
    "Date": T.DateType(),
    "Timestamp": T.TimestampType(),
    "Datetime": T.TimestampType(),
}


def schema_of(attributes: DataFrame) -> T.StructType:
    """Struct type of ordered, typed attributes (identifier, data_type, index)."""
    rows = attributes.select("identifier", "data_type", "index").orderBy(F.col("index").asc_nulls_last(), "identifier").collect()
    return T.StructType([T.StructField(r["identifier"], SPARK_TYPES[r["data_type"]]) for r in rows])


def attributes_of(schema: T.StructType) -> list[tuple[str, str, int]]:
    """(identifier, type name, index) of each field of a schema, in order."""
    names = {type(v): k for k, v in SPARK_TYPES.items() if k != "Datetime"}
    return [(f.name, names[type(f.dataType)], i) for i, f in enumerate(schema.fields)]


def untyped_csv(files: DataFrame, attributes: DataFrame) -> DataFrame:
    """Records of the non-empty CSV files with the declared columns as text (path, line, ...)."""
    schema = T.StructType([T.StructField(f.name, T.StringType()) for f in schema_of(attributes).fields])
    src = files.filter(F.col("path").endswith(".csv") & (F.col("size") > 0)).select("path", F.col("content").cast("string").alias("text"))
    return csv_records(src, ["path"], "text", schema, typed=False)


def apply_attributes(records: DataFrame, attributes: DataFrame, keys: Sequence[str] = ("path", "line")) -> DataFrame:
    """Cast records to the attributes' schema: index order, values that do not convert become null.

    A declared column the records lack is null; undeclared columns are dropped.
    """
    schema = schema_of(attributes)
    cols = []
    for f in schema.fields:
        if f.name in records.columns:
            cols.append(F.col(f"`{f.name}`").try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return records.select(*keys, *cols)


def validate_schema(files: DataFrame, declared: Sequence[tuple[str, str]]) -> DataFrame:
    """Every column-name, order and value-type violation of the CSV files against declared (name, type) pairs.

    Kinds: 'missing_column', 'extra_column', 'order' (one per file, column
    null) and 'type' (one per failing non-empty Long or Double field, with
    its line and value).
    """
    names = [n for n, _ in declared]
    declared_arr = F.array(*[F.lit(n) for n in names])
    src = files.filter(F.col("path").endswith(".csv") & (F.col("size") > 0)).select("path", F.col("content").cast("string").alias("text"))
    headers = src.select("path", csv_fields(F.get(_text_lines(F.col("text")), 0)).alias("header"))
    s = F.lit(None).cast("string")
    n = F.lit(None).cast("long")
    missing = headers.select("path", F.explode(F.array_except(declared_arr, "header")).alias("column")).select(
        "path", F.lit("missing_column").alias("kind"), "column", n.alias("line"), s.alias("value")
    )
    extra = headers.select("path", F.explode(F.array_except("header", declared_arr)).alias("column")).select(
        "path", F.lit("extra_column").alias("kind"), "column", n.alias("line"), s.alias("value")
    )
    present_in_header_order = F.filter("header", lambda h: F.array_contains(declared_arr, h))
    present_in_declared_order = F.filter(declared_arr, lambda d: F.array_contains("header", d))
    order = headers.filter(F.array_distinct(present_in_header_order) != present_in_declared_order).select(
        "path", F.lit("order").alias("kind"), s.alias("column"), n.alias("line"), s.alias("value")
    )
    typed = [(nm, SPARK_TYPES[ty]) for nm, ty in declared if ty in ("Long", "Double")]
    raw = csv_records(src, ["path"], "text", T.StructType([T.StructField(nm, T.StringType()) for nm, _ in typed]), typed=False)
    type_rows = [
        raw.filter(F.col(nm).isNotNull() & (F.col(nm) != "") & F.col(nm).try_cast(t).isNull()).select(
            "path", F.lit("type").alias("kind"), F.lit(nm).alias("column"), "line", F.col(nm).alias("value")
        )
        for nm, t in typed
    ]
    return reduce(DataFrame.unionByName, [missing, extra, order, *type_rows])


class SchemaViolationError(ValueError):
    """Files to publish break their dataset's declared schema."""


def check_before_publish(files: DataFrame, declared: Sequence[tuple[str, str]]) -> None:
    """Refuse to publish files with schema violations."""
    bad = validate_schema(files, declared).select("path").distinct().limit(20).collect()
    if bad:
        raise SchemaViolationError("schema violations in: " + ", ".join(r[0] for r in bad))
