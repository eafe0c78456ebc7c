"""File-name rules that tie mirrored files to dataset distributions.

A payload file is named ``dataset__catalog__member.ext``. These helpers take
the parts apart with built-in string expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The file extensions the catalog recognises as distribution formats; any other
# extension of a raw dataset is published as 'raw'.
RECOGNIZED_FORMATS = (
    "csv", "parquet", "psv", "json", "pdf", "txt", "doc", "docx", "htm", "html",
    "xls", "xlsx", "xlsm", "dot", "dotx", "docm", "dotm", "rtf", "odt", "xltx",
    "xlsb", "jpg", "jpeg", "bmp", "png", "tif", "gif", "mp3", "wav", "mp4",
    "mov", "mkv", "gz", "xml", "xltm", "pptx", "md", "ipynb", "css", "jsonl",
    "jsonld", "arrow", "m4a", "pdb", "sql", "sqlite", "tiff", "zip", "gtar", "tar",
)


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: Column | str) -> Column:
    """The last '/' segment of a path."""
    return F.substring_index(_c(path), "/", -1)


def route_parts(path: Column | str) -> Column:
    """Struct (dataset, catalog, series_member, extension) a file name routes to; null when not valid.

    The name is valid when the text before its first '.' splits on '__' into
    exactly three parts, the first two non-empty, and the text after that '.'
    holds no further '.'.
    """
    name = file_name(path)
    dot = F.instr(name, ".")
    stem = F.substring_index(name, ".", 1)
    rest = F.substring(name, dot + F.lit(1), F.lit(1 << 30))
    parts = F.split(stem, "__")
    valid = (
        (dot > 0)
        & (F.size(parts) == 3)
        & (F.get(parts, 0) != "")
        & (F.get(parts, 1) != "")
        & (F.instr(rest, ".") == 0)
    )
    return F.when(
        valid,
        F.struct(
            F.get(parts, 0).alias("dataset"),
            F.get(parts, 1).alias("catalog"),
            F.get(parts, 2).alias("series_member"),
            rest.alias("extension"),
        ),
    )


def recognized(ext: Column) -> Column:
    """True when the extension is one of the recognised formats (case-sensitive)."""
    return ext.isin(*RECOGNIZED_FORMATS)


def format_of(ext: Column, is_raw: Column) -> Column:
    """Distribution format: the extension, or 'raw' for an unrecognised extension of a raw dataset."""
    return F.when(is_raw & ~recognized(ext), F.lit("raw")).otherwise(ext)


def distribution_url(catalog: Column, dataset: Column, member: Column, fmt: Column) -> Column:
    """'catalog/datasets/dataset/datasetseries/member/distributions/format'."""
    return F.concat_ws(
        "/", catalog, F.lit("datasets"), dataset, F.lit("datasetseries"), member, F.lit("distributions"), fmt
    )


def sanitize_name(name: Column | str) -> Column:
    """Replace every character of the stem outside A-Z, a-z, 0-9, '_' and '-' by '_'; keep the extension.

    The extension is the text from the last '.', unless that dot starts the name.
    """
    n = _c(name)
    pattern = r"^(.+)(\.[^.]*)$"
    has_ext = n.rlike(pattern)
    stem = F.when(has_ext, F.regexp_extract(n, pattern, 1)).otherwise(n)
    ext = F.when(has_ext, F.regexp_extract(n, pattern, 2)).otherwise(F.lit(""))
    return F.concat(F.regexp_replace(stem, r"[^A-Za-z0-9_\-]", "_"), ext)
