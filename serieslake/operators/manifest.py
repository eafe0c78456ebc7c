"""Manifests of a file mirror and the diff that decides what a sync copies.

A manifest row is (path, url, mtime, sha256): the local path, the
distribution URL the file belongs to, its modification time and its chunked
SHA-256. Comparing a local manifest with the remote feed state by URL gives
the files to transfer; nothing is ever marked for deletion.

Files are hashed by the tasks that read them. Only digests are joined or
shuffled, never the bytes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from serieslake.functions.checksums import composite_sha256
from serieslake.functions.names import distribution_url, format_of, route_parts
from serieslake.operators.integrity import DEFAULT_CHUNK
from serieslake.plans.transfer import with_content

MANIFEST_COLUMNS = ["path", "url", "mtime", "sha256"]


def _raw_flags(cat_datasets: DataFrame) -> DataFrame:
    """Per (catalog, dataset) with a record: whether it is raw (is_raw_data true or null in a record)."""
    return cat_datasets.groupBy("catalog", F.col("identifier").alias("dataset")).agg(
        F.max(F.coalesce(F.col("is_raw_data"), F.lit(True))).alias("_raw")
    )


def manifest_files(
    files: DataFrame,
    cat_datasets: DataFrame,
    catalog: str | None,
    datasets: Sequence[str] | DataFrame = (),
    fmt: str | None = None,
    sha256: Column | None = None,
) -> DataFrame:
    """Manifest rows of a mirror: path, url and mtime, and ``sha256`` where an expression for it is given.

    Files lie under 'catalog/dataset/' for the chosen datasets (or under
    'catalog/') and have valid names. With no catalog, every catalog of the
    records is covered in one scan. A dataset without a record counts as raw.
    Listed dataset names filter the scan; names in a DataFrame are joined
    after the files are hashed, so their bytes stay where they are read.
    """
    parts = F.split("path", "/")
    scope = F.lit(True) if catalog is None else F.col("path").startswith(f"{catalog}/")
    joined = None
    if catalog is None:
        joined = cat_datasets.select(F.col("catalog").alias("_scope")).distinct()
    elif isinstance(datasets, DataFrame):
        joined = datasets.select(F.col(datasets.columns[0]).alias("_scope")).distinct()
        scope = scope & (F.size(parts) > 2)
    elif datasets:
        scope = scope & (F.size(parts) > 2) & F.get(parts, 1).isin(*datasets)
    p = route_parts("path")
    digest = [] if sha256 is None else [sha256.alias("sha256")]
    rows = files.filter(scope).select(
        "path",
        F.col("modified_at").alias("mtime"),
        p.dataset.alias("dataset"),
        p.catalog.alias("catalog"),
        p.series_member.alias("series_member"),
        p.extension.alias("extension"),
        F.get(parts, 0 if catalog is None else 1).alias("_scope"),
        *digest,
    ).filter(F.col("dataset").isNotNull())
    if joined is not None:
        rows = rows.join(joined, "_scope")
    rows = rows.join(_raw_flags(cat_datasets), ["catalog", "dataset"], "left")
    is_raw = F.coalesce(F.col("_raw"), F.lit(True))
    url = distribution_url(F.col("catalog"), F.col("dataset"), F.col("series_member"), format_of(F.col("extension"), is_raw))
    out = rows.select("path", url.alias("url"), "mtime", *([] if sha256 is None else ["sha256"]))
    if fmt is not None:
        out = out.filter(F.col("url").endswith(f"/{fmt}"))
    return out.dropDuplicates(["path"])


def build_manifest(files: DataFrame, cat_datasets: DataFrame, catalog: str | None, datasets: Sequence[str] | DataFrame = (), fmt: str | None = None, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """The local manifest of a mirror: one row per validly named file with url, mtime and chunked SHA-256."""
    return manifest_files(files, cat_datasets, catalog, datasets, fmt, composite_sha256(F.col("content"), chunk_size)).select(*MANIFEST_COLUMNS)


def refresh_manifest(current: DataFrame, previous: DataFrame, files: DataFrame, chunk_size: int = DEFAULT_CHUNK) -> DataFrame:
    """Reuse the previous digest where the path's mtime is unchanged; hash only new or changed files.

    ``current`` holds manifest rows without digests. The split happens
    before any content is read, so unchanged files are never hashed.
    """
    prev = previous.select("path", F.col("mtime").alias("_pm"), F.col("sha256").alias("_ps"))
    j = current.join(prev, "path", "left")
    same = F.col("_pm").isNotNull() & (F.col("_pm") == F.col("mtime"))
    kept = j.filter(same).select("path", "url", "mtime", F.col("_ps").alias("sha256"))
    stale = j.filter(~same).select(F.col("path").alias("key"), "url", "mtime")
    read = with_content(stale, files.select(F.col("path").alias("key"), "content"))
    hashed = read.select(F.col("key").alias("path"), "url", "mtime", composite_sha256(F.col("content"), chunk_size).alias("sha256"))
    return kept.unionByName(hashed.dropDuplicates(["path"]))


def sync_diff(local: DataFrame, remote: DataFrame, direction: str) -> DataFrame:
    """Files to transfer: missing at the target ('new') or with a different digest ('changed').

    ``local`` is a manifest, ``remote`` the feed state (url, sha256). Upload
    keeps every local file the remote lacks or differs on; download the
    reverse.
    """
    loc = local.select("url", "path", F.col("sha256").alias("local_sha256"))
    rem = remote.select("url", F.col("sha256").alias("remote_sha256"))
    if direction == "upload":
        j = loc.join(rem, "url", "left")
        missing = F.col("remote_sha256").isNull()
    elif direction == "download":
        j = rem.join(loc, "url", "left")
        missing = F.col("local_sha256").isNull()
    else:
        raise ValueError("direction is 'upload' or 'download'")
    changed = F.col("local_sha256") != F.col("remote_sha256")
    return j.filter(missing | changed).select(
        "url", "path", "local_sha256", "remote_sha256", F.when(missing, F.lit("new")).otherwise(F.lit("changed")).alias("label")
    )


def sync_status_report(local: DataFrame, remote: DataFrame) -> DataFrame:
    """Per (catalog, dataset): local files in sync, changed or local only, and remote-only distributions."""
    loc = local.select("url", F.col("sha256").alias("_l"), F.lit(1).alias("_has_l"))
    rem = remote.select("url", F.col("sha256").alias("_r"), F.lit(1).alias("_has_r"))
    j = loc.join(rem, "url", "full")
    parts = F.split("url", "/")
    both = F.col("_has_l").isNotNull() & F.col("_has_r").isNotNull()
    out = j.groupBy(F.get(parts, 0).alias("catalog"), F.get(parts, 2).alias("dataset")).agg(
        F.count(F.when(both & F.col("_l").eqNullSafe(F.col("_r")), 1)).alias("in_sync"),
        F.count(F.when(both & ~F.col("_l").eqNullSafe(F.col("_r")), 1)).alias("changed"),
        F.count(F.when(F.col("_has_l").isNotNull() & F.col("_has_r").isNull(), 1)).alias("local_only"),
        F.count(F.when(F.col("_has_l").isNull() & F.col("_has_r").isNotNull(), 1)).alias("remote_only"),
    )
    return out.filter((F.col("in_sync") + F.col("changed") + F.col("local_only") + F.col("remote_only")) > 0)
