"""Readers over a table of files: one row per file with ``path`` and ``content``.

The same shape comes from the mirror table or from
``spark.read.format("binaryFile")`` (see :func:`files_from_folder`), so every
reader works on either. A file is never split: one task reads one file's
bytes, and the files of a job spread over all tasks.

CSV and JSON are parsed with built-in expressions (``split``, ``from_json``)
so they stay in the JVM. Parquet bytes and zip archives need a decoder, so
they go through Arrow batches in ``mapInArrow`` on the executors.
"""

from __future__ import annotations

import io
import re
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.functions.names import file_name, route_parts
from serieslake.functions.text import is_one_json_value
from serieslake.session import ship_package

# Payload columns of the FX-like series and the types every reader returns.
PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("date", T.LongType()),
        T.StructField("currency_pair", T.StringType()),
        T.StructField("instrument_name", T.StringType()),
        T.StructField("fx_rate", T.DoubleType()),
        T.StructField("bid", T.DoubleType()),
    ]
)

# Marks field boundaries while a quoted line is split; it never occurs in text.
_SEP = "\u0001"


def files_from_folder(spark: SparkSession, folder: str, glob: str | None = None) -> DataFrame:
    """Files under a folder, recursively, as (path, size, modified_at, content).

    ``path`` is relative to the folder. Spark's binary file source skips empty
    files and names starting with '_' or '.'.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    df = reader.load(folder)
    prefix = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("path"), "^.*?" + re.escape(prefix.split("://")[-1].lstrip("/")), "")
    return df.select(
        rel.alias("path"),
        F.col("length").alias("size"),
        F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        "content",
    )


def glob_to_regex(glob: str) -> str:
    """Anchored regex for a file-name glob: '*' any run, '?' one character."""
    out = []
    for ch in glob:
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        else:
            out.append(re.escape(ch))
    return "^" + "".join(out) + "$"


def list_files(files: DataFrame, prefix: str = "", glob: str | None = None) -> DataFrame:
    """Files under a prefix, any depth, with name, extension, size and modification time.

    Only path, size and modified_at are read, so the content column is pruned
    from the scan.
    """
    name = file_name("path")
    df = files.select("path", "size", "modified_at")
    if prefix:
        df = df.filter(F.col("path").startswith(prefix))
    if glob:
        df = df.filter(name.rlike(glob_to_regex(glob)))
    ext = F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1)).otherwise(F.lit(""))
    return df.select("path", name.alias("name"), ext.alias("extension"), "size", "modified_at")


def scan_binary(
    files: DataFrame,
    dataset: str,
    catalog: str,
    series_member: str,
    fmt: str,
    stems: list[str] | None = None,
) -> DataFrame:
    """Bytes of the files of one distribution, by name rules; optionally only the named stems."""
    parts = route_parts("path")
    df = files.filter(
        (parts.dataset == dataset)
        & (parts.catalog == catalog)
        & (parts.series_member == series_member)
        & (parts.extension == fmt)
    )
    if stems is not None:
        df = df.filter(F.substring_index(file_name("path"), ".", 1).isin(*stems))
    return df.select("path", "size", "content")


# ---------------------------------------------------------------- CSV text


def _split_quoted(line: Column) -> Column:
    """Fields of a line holding quotes, in one linear pass with no backtracking.

    Splitting on '"' alternates outside and inside segments. Commas of outside
    segments separate fields; an empty outside segment between two inside
    segments is an escaped quote ('""'). Works on any text, so it is safe
    wherever Catalyst chooses to evaluate it.
    """
    segs = F.split(line, '"')
    last = F.size(segs) - 1

    def piece(seg: Column, i: Column) -> Column:
        outside = i % 2 == 0
        escaped = outside & (seg == "") & (i > 0) & (i < last)
        return F.when(escaped, F.lit('"')).when(outside, F.regexp_replace(seg, ",", _SEP)).otherwise(seg)

    return F.split(F.array_join(F.transform(segs, piece), ""), _SEP)


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: commas split fields except inside double quotes; quotes are removed."""
    return F.when(F.instr(line, '"') > 0, _split_quoted(line)).otherwise(F.split(line, ","))


def _text_lines(text: Column) -> Column:
    return F.transform(F.split(text, "\n"), lambda s: F.regexp_replace(s, "\r$", ""))


def csv_records(df: DataFrame, keys: list[str], text_col: str, schema: T.StructType = PAYLOAD_SCHEMA, typed: bool = True) -> DataFrame:
    """Records of CSV texts, one row per non-empty data line.

    Columns are matched by header name, so files with reordered headers line
    up; a column missing from a file is null. With ``typed``, values are cast
    to the schema's types and ``bad`` flags a row with a field that does not
    convert. ``line`` is the 1-based data line number.
    """
    staged = df.select(*keys, _text_lines(F.col(text_col)).alias("_lines"))
    staged = staged.select(*keys, "_lines", csv_fields(F.get(F.col("_lines"), 0)).alias("_header"))
    pos_cols = [F.array_position("_header", f.name).cast("int").alias(f"_p_{f.name}") for f in schema.fields]
    rows = staged.select(
        *keys,
        *pos_cols,
        F.posexplode(F.slice("_lines", 2, F.greatest(F.size("_lines") - 1, F.lit(0)))).alias("_i", "_line"),
    ).filter(F.col("_line") != "")
    rows = rows.select(*keys, *[f"_p_{f.name}" for f in schema.fields], (F.col("_i") + 1).cast("long").alias("line"), csv_fields(F.col("_line")).alias("_f"))
    raw = {f.name: F.when(F.col(f"_p_{f.name}") > 0, F.try_element_at("_f", F.col(f"_p_{f.name}"))) for f in schema.fields}
    if not typed:
        return rows.select(*keys, "line", *[raw[f.name].alias(f.name) for f in schema.fields])
    out = []
    bad = F.lit(False)
    for f in schema.fields:
        v = raw[f.name]
        if isinstance(f.dataType, T.StringType):
            out.append(v.alias(f.name))
            continue
        cast = v.try_cast(f.dataType)
        bad = bad | (v.isNotNull() & (v != "") & cast.isNull())
        out.append(F.when(v != "", cast).alias(f.name))
    return rows.select(*keys, "line", *out, bad.alias("bad"))


def scan_csv(files: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Every non-empty '.csv' file, records aligned by header name and typed."""
    src = files.filter(F.col("path").endswith(".csv") & (F.col("size") > 0)).select(
        "path", F.col("content").cast("string").alias("text")
    )
    return csv_records(src, ["path"], "text", schema)


# ---------------------------------------------------------------- JSON text


def json_records(df: DataFrame, keys: list[str], text_col: str, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Objects of JSON texts: one array document, or one object per non-blank line.

    ``position`` is the 0-based order of the object in its text. A text that
    is valid JSON in neither form fails the job. The check is made after the
    explode, so Catalyst cannot move it ahead of the caller's file filters.
    """
    text = F.col(text_col)
    is_array = text.rlike(r"^\s*\[")
    fail = F.raise_error(F.concat(F.lit("not valid JSON: "), F.col(keys[0])))
    arr_rows = (
        df.filter(is_array)
        .select(*keys, is_one_json_value(text).alias("_ok"), F.from_json(text, T.ArrayType(schema)).alias("_objs"))
        .select(*keys, "_ok", F.posexplode_outer("_objs").alias("position", "_o"))
        .filter(F.col("_o").isNotNull() | ~F.col("_ok"))
        .select(*keys, "position", F.when(~F.col("_ok"), fail.cast(T.StructType(schema.fields))).otherwise(F.col("_o")).alias("_o"))
    )
    line_rows = (
        df.filter(~is_array)
        .select(*keys, F.filter(_text_lines(text), lambda s: F.trim(s) != "").alias("_ls"))
        .select(*keys, F.posexplode("_ls").alias("position", "_l"))
        .select(
            *keys,
            "position",
            F.when(~is_one_json_value("_l"), fail.cast(T.StructType(schema.fields)))
            .otherwise(F.from_json("_l", schema))
            .alias("_o"),
        )
    )
    both = arr_rows.unionByName(line_rows)
    return both.select(*keys, F.col("position").cast("long").alias("position"), *[F.col("_o")[f.name].alias(f.name) for f in schema.fields])


def scan_json(files: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Every non-empty '.json' file, objects aligned by field name and typed."""
    src = files.filter(F.col("path").endswith(".json") & (F.col("size") > 0)).select(
        "path", F.col("content").cast("string").alias("text")
    )
    return json_records(src, ["path"], "text", schema)


# ---------------------------------------------------------------- Parquet bytes


def _arrow_column(table: pa.Table, field: T.StructField, n: int) -> pa.Array:
    target = {T.LongType: pa.int64(), T.DoubleType: pa.float64(), T.StringType: pa.string(), T.IntegerType: pa.int32()}[type(field.dataType)]
    if field.name not in table.column_names:
        return pa.nulls(n, target)
    col = table.column(field.name).combine_chunks()
    try:
        return col.cast(target)
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        import pandas as pd

        if pa.types.is_string(target):
            return pa.array(col.to_pandas().astype("string"), type=target)
        return pa.array(pd.to_numeric(col.to_pandas(), errors="coerce"), type=target, from_pandas=True)


def parquet_records(files: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Records of Parquet files held as bytes, aligned by column name.

    Columns are matched by name; a column a file lacks is null; integer
    widths widen to the schema's type. Unreadable bytes fail the job.
    """
    out_schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("position", T.LongType()), *schema.fields])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content").to_pylist()
            for path, content in zip(paths, contents):
                table = pq.read_table(io.BytesIO(content))
                n = table.num_rows
                arrays = [pa.array([path] * n, pa.string()), pa.array(range(n), pa.int64())]
                arrays += [_arrow_column(table, f, n) for f in schema.fields]
                yield pa.RecordBatch.from_arrays(arrays, schema=pa.schema([(f.name, a.type) for f, a in zip(out_schema.fields, arrays)]))

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(decode, out_schema)


def scan_parquet(files: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Every non-empty '.parquet' file under the union of the schemas."""
    return parquet_records(files.filter(F.col("path").endswith(".parquet") & (F.col("size") > 0)), schema)


# ---------------------------------------------------------------- zip archives


def zip_entries(files: DataFrame) -> DataFrame:
    """Entries of zip archives as (path, entry, text). An archive that cannot be opened fails the job."""
    out_schema = T.StructType(
        [T.StructField("path", T.StringType()), T.StructField("entry", T.StringType()), T.StructField("text", T.StringType())]
    )

    def unzip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, entries, texts = [], [], []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    for info in archive.infolist():
                        if info.is_dir():
                            continue
                        paths.append(path)
                        entries.append(info.filename)
                        texts.append(archive.read(info).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [pa.array(paths, pa.string()), pa.array(entries, pa.string()), pa.array(texts, pa.string())],
                names=["path", "entry", "text"],
            )

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(unzip, out_schema)


def scan_zipped_csv(files: DataFrame, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """Every entry of every non-empty '.raw' or '.zip' archive, read as CSV."""
    src = files.filter((F.col("path").endswith(".raw") | F.col("path").endswith(".zip")) & (F.col("size") > 0))
    return csv_records(zip_entries(src), ["path", "entry"], "text", schema)


# ---------------------------------------------------------------- one distribution


def read_mirror_files(files: DataFrame, dataset: str, catalog: str, fmt: str, schema: T.StructType = PAYLOAD_SCHEMA) -> DataFrame:
    """All payload files of one distribution in the mirror as one table.

    Files are chosen by their names (``dataset__catalog__member.ext``); raw
    means '.raw' or '.zip' archives of CSV entries. Columns line up by name
    across files, formats and schema drift; values that do not convert are
    null and their rows stay.
    """
    parts = route_parts("path")
    exts = ["raw", "zip"] if fmt == "raw" else [fmt]
    chosen = files.filter(
        (parts.dataset == dataset) & (parts.catalog == catalog) & parts.extension.isin(*exts) & (F.col("size") > 0)
    )
    cols = [f.name for f in schema.fields]
    if fmt == "csv":
        rows = scan_csv(chosen, schema).select("path", *cols)
    elif fmt == "json":
        rows = scan_json(chosen, schema).select("path", *cols)
    elif fmt == "parquet":
        rows = scan_parquet(chosen, schema).select("path", *cols)
    elif fmt == "raw":
        rows = scan_zipped_csv(chosen, schema).select("path", *cols)
    else:
        raise ValueError(f"format {fmt!r} does not load as a table")
    return rows.select("path", route_parts("path").series_member.alias("series_member"), *cols)
