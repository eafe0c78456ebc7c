"""Folders of CSV, JSON and Parquet files that bring their own columns, as one typed table.

Nobody names columns or types. Spark's own readers read the files, so large
ones are split over tasks. One pass finds the columns, a second the type that
fits all values of each, and the resulting table is lazy.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.functions.names import file_name
from serieslake.functions.types import BITS, INFERRED, bits_of, types_that_fit
from serieslake.sources.files import csv_fields

FORMATS = ("csv", "json", "parquet")
#: Files whose column orders are sent to every executor, at about 100 bytes each.
BROADCAST_FILES = 500_000


@dataclass
class _Part:
    """All files of one format: rows, and an expression for each column found in them."""

    rows: DataFrame
    columns: dict[str, Column]
    declared: dict[str, T.DataType]
    #: Whether text columns may hold other types, as in formats without types.
    judged: bool = True

    def fitting(self) -> dict[str, int | None]:
        """The bits of the types that fit each column; None where it has no value."""
        known = {n: bits_of(t) for n, t in self.declared.items()}
        text = [n for n, t in self.declared.items() if isinstance(t, T.StringType)] if self.judged else []
        if text:
            bits = self.rows.agg(*[F.bit_and(types_that_fit(self.columns[n])).alias(str(k)) for k, n in enumerate(text)]).first()
            known |= dict(zip(text, bits))
        return known


def _reader(spark: SparkSession, fmt: str, **options):
    return spark.read.options(recursiveFileLookup=True, pathGlobFilter=f"*.{fmt}", **options)


def _csv(spark: SparkSession, folder: str, multi_line: bool) -> _Part:
    """CSV files, each with its own header; a column that a file lacks, and an empty field, is null."""
    first = _reader(spark, "csv").text(folder).select("value", "_metadata.file_path", "_metadata.file_block_start")
    first = first.withColumn("at", F.monotonically_increasing_id()).where("file_block_start = 0")
    line = F.regexp_replace(F.min_by("value", "at"), "^\ufeff|\r$", "")
    headers = first.groupBy("file_path").agg(line.alias("line")).select("file_path", csv_fields(F.col("line")).alias("header"))
    layouts = headers.groupBy("header").count().orderBy(F.desc("count"), "header").collect()
    names = list(dict.fromkeys(name for row in layouts for name in row["header"]))
    width = max((len(row["header"]) for row in layouts), default=1)
    places = F.array(*[F.array_position("header", n).cast("int") for n in names])
    places = headers.select("file_path", places.alias("places"))
    if sum(row["count"] for row in layouts) <= BROADCAST_FILES:
        places = F.broadcast(places)
    fields = [f"c{k}" for k in range(width)]
    rows = (
        _reader(spark, "csv", header=True, escape='"', multiLine=multi_line, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
        .schema(", ".join(f"{f} string" for f in fields))
        .csv(folder)
        .select(F.array(*fields).alias("fields"), "_metadata.file_path")
        .join(places, "file_path")
    )
    # a place of 0 means that the file lacks the column
    value = lambda k: F.when(F.col("places")[k] > 0, F.nullif(F.get("fields", F.col("places")[k] - 1), F.lit("")))
    return _Part(rows, {n: value(k) for k, n in enumerate(names)}, dict.fromkeys(names, T.StringType()))


def _json(spark: SparkSession, folder: str, multi_line: bool) -> _Part:
    """JSON files of one object per line, or with ``multi_line`` one document each; nested values become JSON text of texts."""
    rows = _reader(spark, "json", primitivesAsString=True, multiLine=multi_line, mode="FAILFAST").json(folder)
    plain = {f.name: isinstance(f.dataType, T.StringType) for f in rows.schema}
    columns = {n: F.col(f"`{n}`") if text else F.to_json(f"`{n}`") for n, text in plain.items()}
    return _Part(rows, columns, dict.fromkeys(columns, T.StringType()))


def _parquet(spark: SparkSession, folder: str) -> _Part:
    """Parquet files under the union of their schemas; their text columns stay text."""
    rows = _reader(spark, "parquet", mergeSchema=True).parquet(folder)
    return _Part(rows, {n: F.col(f"`{n}`") for n in rows.columns}, {f.name: f.dataType for f in rows.schema}, judged=False)


def _common_type(declared: list[T.DataType], bits: list[int | None]) -> T.DataType:
    """One declared type if all parts share it, else the narrowest type that fits all values."""
    if not isinstance(declared[0], T.StringType) and all(t == declared[0] for t in declared):
        return declared[0]
    left = sum(BITS.values())
    for own in bits:
        left &= left if own is None else own
    if all(own is None for own in bits):
        return T.StringType()
    return next(t for n, t in INFERRED.items() if left & BITS[n])


def read_own_columns(spark: SparkSession, folder: str, format_column: str = "format", multi_line: bool = False) -> DataFrame:
    """All rows of the '.csv', '.json' and '.parquet' files under ``folder``, at any depth.

    The result has every column found in any file, after ``format_column``
    with the file's format. Columns line up by name; one that a file lacks is
    null, and so is an empty CSV field. Each column has one type over all
    files: the narrowest that fits all its values. Text such as '007' stays
    text, as do columns that a Parquet file declares as text.

    Set ``multi_line`` when quoted CSV fields hold line breaks or a JSON file
    is one document over several lines; a file is then read by one task. A
    file with a column named like ``format_column`` is an error, and so are
    invalid JSON and Parquet files that declare different types for a column.
    """
    suffix = F.substring_index(file_name("path"), ".", -1)
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder).select(suffix.alias("suffix"))
    found = {r[0] for r in found.where(F.col("suffix").isin(*FORMATS)).distinct().collect()}
    readers = {"parquet": lambda: _parquet(spark, folder), "csv": lambda: _csv(spark, folder, multi_line), "json": lambda: _json(spark, folder, multi_line)}
    parts = {fmt: read() for fmt, read in readers.items() if fmt in found}
    if not parts:
        raise FileNotFoundError(f"no CSV, JSON or Parquet files under {folder}")
    names = list(dict.fromkeys(n for part in parts.values() for n in part.columns))
    if format_column in names:
        raise ValueError(f"a file has a column {format_column!r}; choose another name for the format")
    fitting = {fmt: part.fitting() for fmt, part in parts.items()}
    types = {}
    for name in names:
        having = [fmt for fmt, part in parts.items() if name in part.columns]
        types[name] = _common_type([parts[f].declared[name] for f in having], [fitting[f][name] for f in having])
    tables = [
        part.rows.select(
            F.lit(fmt).alias(format_column),
            *[(part.columns[n] if n in part.columns else F.lit(None)).cast(types[n]).alias(n) for n in names],
        )
        for fmt, part in parts.items()
    ]
    result = tables[0]
    for table in tables[1:]:
        result = result.unionByName(table)
    return result
