"""Sync rounds between a local mirror and a remote store.

A round builds the source manifest, compares it with the target by URL
(``sync_diff``), copies what differs on the executors, and records one
status row per file. The status is written once; the saved manifest advances
to the source manifest only when every copy succeeded, so failed files are
retried by the next round. State is kept as numbered versions in a state
folder, each written to a fresh folder and never overwritten.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.operators.catalog import datasets_in_products
from serieslake.operators.manifest import MANIFEST_COLUMNS, build_manifest, sync_diff
from serieslake.plans.transfer import store_of, with_content, write_files
from serieslake.session import checkpoint_root
from serieslake.sources.change_feed import feed_state

log = logging.getLogger(__name__)

#: Up to this many dataset names become a filter of the file scan, so only their files are hashed.
NAMES_IN_FILTER = 10_000


def local_path_of(url: Column, flatten: bool = False) -> Column:
    """Mirror path of a distribution URL: 'catalog/dataset/member/dataset__catalog__member.format'."""
    p = F.split(url, "/")
    cat, ds, member, fmt = F.get(p, 0), F.get(p, 2), F.get(p, 4), F.get(p, 6)
    name = F.concat(ds, F.lit("__"), cat, F.lit("__"), member, F.lit("."), fmt)
    return F.concat_ws("/", cat, ds, name) if flatten else F.concat_ws("/", cat, ds, member, name)


def sync_apply(diff: DataFrame, direction: str, source: DataFrame, target_root: str, flatten: bool = False) -> DataFrame:
    """Copy every diff row from source to target; (url, path, success, error) per row.

    ``source`` holds (key, content): local paths for an upload, distribution
    URLs for a download. Upload targets are URLs under the remote root;
    download targets are mirror paths under the local root.
    """
    if direction == "upload":
        rows = diff.select("url", "path", F.col("path").alias("key"), F.col("url").alias("target"))
    elif direction == "download":
        path = F.coalesce(F.col("path"), local_path_of(F.col("url"), flatten))
        rows = diff.select("url", path.alias("path"), F.col("url").alias("key"), path.alias("target"))
    else:
        raise ValueError("direction is 'upload' or 'download'")
    checkpoint_root(rows.sparkSession)
    rows = rows.checkpoint()
    status = write_files(with_content(rows.select("key", "target"), source), target_root)
    missing = F.col("success").isNull()
    return rows.join(status, ["key", "target"], "left").select(
        "url",
        "path",
        F.coalesce("success", F.lit(False)).alias("success"),
        F.when(missing, F.lit("source not found")).otherwise(F.col("error")).alias("error"),
    )


# ---------------------------------------------------------------- saved state


class StateFolder:
    """Numbered versions of a table under one folder: v000001, v000002, ..."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name

    def _versions(self) -> list[int]:
        from pyarrow import fs

        filesystem, base = store_of(self.root)
        info = filesystem.get_file_info(fs.FileSelector(f"{base}/{self.name}", allow_not_found=True))
        out = []
        for i in info:
            leaf = i.path.rsplit("/", 1)[-1]
            if i.type == fs.FileType.Directory and leaf.startswith("v") and leaf[1:].isdigit():
                if filesystem.get_file_info(f"{i.path}/_SUCCESS").type == fs.FileType.File:
                    out.append(int(leaf[1:]))
        return sorted(out)

    def latest(self) -> DataFrame | None:
        v = self._versions()
        return self.spark.read.parquet(f"{self.root}/{self.name}/v{v[-1]:06d}") if v else None

    def save(self, df: DataFrame) -> DataFrame:
        v = self._versions()
        path = f"{self.root}/{self.name}/v{(v[-1] + 1 if v else 1):06d}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)


def run_round(diff: DataFrame, direction: str, source: DataFrame, target_root: str, new_manifest: DataFrame, state_root: str, flatten: bool = False) -> DataFrame:
    """Copy the diff, write the status once, and save the new manifest only if every copy succeeded."""
    spark = diff.sparkSession
    status = StateFolder(spark, state_root, "status").save(sync_apply(diff, direction, source, target_root, flatten))
    all_ok = status.agg(F.coalesce(F.bool_and("success"), F.lit(True))).first()[0]
    if all_ok:
        StateFolder(spark, state_root, "manifest").save(new_manifest)
    return status


def sync_upload(
    files: DataFrame,
    cat_datasets: DataFrame,
    cat_products: DataFrame,
    change_feed: DataFrame,
    catalog: str,
    products: Sequence[str] | DataFrame,
    datasets: Sequence[str] | DataFrame,
    remote_root: str,
    state_root: str,
) -> DataFrame:
    """One upload round: expand products, build and compare the local manifest, copy what differs."""
    spark = files.sparkSession
    chosen = datasets_in_products(cat_products, cat_datasets, catalog, products, datasets).checkpoint()
    local = StateFolder(spark, state_root, "local").save(_local(files, cat_datasets, catalog, chosen))
    empty = spark.createDataFrame([], "url string, path string, success boolean, error string")
    if local.isEmpty():
        log.warning("local manifest of %s is empty; nothing to upload", catalog)
        return empty
    saved = StateFolder(spark, state_root, "manifest").latest()
    if saved is not None and local.select(*MANIFEST_COLUMNS).exceptAll(saved.select(*MANIFEST_COLUMNS)).isEmpty() and saved.select(*MANIFEST_COLUMNS).exceptAll(local.select(*MANIFEST_COLUMNS)).isEmpty():
        return empty
    remote = _remote(change_feed, catalog, chosen)
    diff = sync_diff(local, remote, "upload")
    source = files.select(F.col("path").alias("key"), "content")
    return run_round(diff, "upload", source, remote_root, local, state_root)


def _local(files: DataFrame, cat_datasets: DataFrame, catalog: str, datasets: DataFrame) -> DataFrame:
    """Manifest of the chosen datasets' files; none if no dataset is chosen."""
    names = [r[0] for r in datasets.limit(NAMES_IN_FILTER + 1).collect()]
    return build_manifest(files, cat_datasets, catalog, names if 0 < len(names) <= NAMES_IN_FILTER else datasets)


def _remote(change_feed: DataFrame, catalog: str, datasets: DataFrame) -> DataFrame:
    """Feed state of the catalog's chosen datasets (a one-column DataFrame of names)."""
    remote = feed_state(change_feed).filter(F.col("catalog") == catalog)
    return remote.join(datasets.select(F.col(datasets.columns[0]).alias("dataset")), "dataset", "left_semi")


def sync_download(
    files: DataFrame,
    cat_datasets: DataFrame,
    cat_products: DataFrame,
    change_feed: DataFrame,
    remote_files: DataFrame,
    catalog: str,
    products: Sequence[str] | DataFrame,
    datasets: Sequence[str] | DataFrame,
    local_root: str,
    state_root: str,
    flatten: bool = False,
) -> DataFrame:
    """One download round: expand products, read the remote state, fetch what differs into the mirror.

    ``remote_files`` holds the remote store's bytes as (url, content).
    """
    spark = files.sparkSession
    chosen = datasets_in_products(cat_products, cat_datasets, catalog, products, datasets).checkpoint()
    remote = _remote(change_feed, catalog, chosen)
    if remote.isEmpty():
        log.warning("remote state of %s is empty; nothing to download", catalog)
        return spark.createDataFrame([], "url string, path string, success boolean, error string")
    local = _local(files, cat_datasets, catalog, chosen)
    diff = sync_diff(local, remote, "download")
    source = remote_files.select(F.col("url").alias("key"), "content")
    new_manifest = remote.select(local_path_of(F.col("url"), flatten).alias("path"), "url", F.lit(None).cast("timestamp_ntz").alias("mtime"), "sha256")
    return run_round(diff, "download", source, local_root, new_manifest, state_root, flatten)
