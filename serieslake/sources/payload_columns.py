"""The columns of payload files and what their values say, found in one pass over CSV, JSON, Parquet and zip files.

Each file's content is read once, by the task that holds it. Files give their
cells as texts, and tasks reduce these to a few numbers per file and column
before anything is shuffled.
"""

from __future__ import annotations

import csv
import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions import json_values
from serieslake.functions.names import route_parts
from serieslake.functions.types import declared_types_that_hold, types_that_fit
from serieslake.session import limit_batches, ship_package

PAYLOAD_FORMATS = ("csv", "json", "parquet", "raw", "zip")
_CHUNK = 20_000

#: (entry, column, position, value): a cell, or with value None just the column.
Cell = tuple[int, str | None, int | None, str | None]


def _fields(line: str) -> list[str]:
    line = line.removesuffix("\r")
    return next(csv.reader([line])) if '"' in line else line.split(",")


def _csv_cells(text: str, entry: int) -> Iterator[Cell]:
    lines = text.split("\n")
    header = _fields(lines[0])
    yield from ((entry, name, k, None) for k, name in enumerate(header))
    for line in lines[1:]:
        if line.strip("\r"):
            yield from ((entry, name, k, value) for k, (name, value) in enumerate(zip(header, _fields(line))))


def _json_cells(text: str) -> Iterator[Cell]:
    objects = json_values.parse(text) if re.match(r"\s*\[", text) else map(json_values.parse, filter(str.strip, text.split("\n")))
    for found in objects:
        if isinstance(found, dict):
            yield from ((0, name, None, json_values.shown(value)) for name, value in found.items())


def _parquet_cells(content: bytes) -> Iterator[Cell]:
    import pyarrow.parquet as pq

    file = pq.ParquetFile(io.BytesIO(content))
    yield from ((0, name, k, None) for k, name in enumerate(file.schema_arrow.names))
    for batch in file.iter_batches():
        for k, (name, column) in enumerate(zip(batch.schema.names, batch.columns)):
            yield from ((0, name, k, _shown(value)) for value in column.unique().to_pylist() if value is not None)


def _shown(value) -> str:
    if isinstance(value, float):
        return {"nan": "NaN", "inf": "Infinity", "-inf": "-Infinity"}.get(repr(value), repr(value))
    if isinstance(value, bool):
        return str(value).lower()
    return value.decode(errors="replace") if isinstance(value, bytes) else str(value)


def _cells(fmt: str, content: bytes) -> Iterator[Cell]:
    if fmt == "parquet":
        yield from _parquet_cells(content)
    elif fmt == "json":
        yield from _json_cells(content.decode(errors="replace"))
    elif fmt == "csv":
        yield from _csv_cells(content.decode(errors="replace"), 0)
    else:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for entry, info in enumerate(i for i in archive.infolist() if not i.is_dir()):
                yield from _csv_cells(archive.read(info).decode(errors="replace"), entry)


def payload_files(files: DataFrame) -> DataFrame:
    """The non-empty payload files with valid names: path, catalog, dataset, series_member, format, content."""
    part = route_parts("path")
    rows = files.where("size > 0").select("path", *[part[c].alias(c) for c in ("catalog", "dataset", "series_member")], part["extension"].alias("format"), "content")
    return rows.where(F.col("format").isin(*PAYLOAD_FORMATS))


def payload_columns(files: DataFrame) -> DataFrame:
    """One row per payload file, zip entry and column, with what all its values have in common.

    path, catalog, dataset, series_member, format, entry, column, position
    (null in JSON), ``fits`` (the types of ``functions.types`` that fit all
    values) and ``holds`` (the declared types that hold them all); both are
    null without values. A file without columns gives one row with a null
    column. Content that is not of its format fails the job.
    """
    ship_package(files.sparkSession)
    limit_batches(files.sparkSession)
    keys = ["path", "catalog", "dataset", "series_member", "format"]
    names = [*keys, "entry", "column", "position", "value"]
    types = [*[pa.string()] * 5, pa.int32(), pa.string(), pa.int32(), pa.string()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(1 << 30)
        for batch in batches:
            for row in batch.to_pylist():
                own = [row[k] for k in keys]
                emit = lambda cells: pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*((*own, *cell) for cell in cells)), types)], names=names)
                seen: set[Cell] = set()
                any_cell = False
                for cell in _cells(row["format"], row["content"]):
                    seen.add(cell)
                    if len(seen) >= _CHUNK:
                        yield emit(seen)
                        seen, any_cell = set(), True
                if seen or not any_cell:
                    yield emit(seen or {(0, None, None, None)})

    schema = ", ".join([*[f"{k} string" for k in keys], "entry int, column string, position int, value string"])
    cells = payload_files(files).mapInArrow(read, schema)
    value = F.col("value")
    return cells.groupBy(*keys, "entry", "column").agg(
        F.min("position").alias("position"), F.bit_and(types_that_fit(value)).alias("fits"), F.bit_and(declared_types_that_hold(value)).alias("holds")
    )
