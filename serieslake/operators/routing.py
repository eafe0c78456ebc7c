"""Routing files to dataset distributions by name, and turning folders into members."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.names import format_of, recognized, route_parts


def dataset_flags(cat_datasets: DataFrame) -> DataFrame:
    """Per (dataset, catalog) record: whether it is raw (is_raw_data true or null in any record)."""
    return cat_datasets.groupBy(F.col("identifier").alias("dataset"), "catalog").agg(
        F.max(F.coalesce(F.col("is_raw_data"), F.lit(True))).alias("is_raw")
    )


def route_named_files(files: DataFrame, cat_datasets: DataFrame) -> DataFrame:
    """Every file routed to (dataset, catalog, member, format), or rejected as 'bad_name' or 'unknown_dataset'."""
    p = route_parts("path")
    named = files.select(
        "path",
        p.dataset.alias("dataset"),
        p.catalog.alias("catalog"),
        p.series_member.alias("series_member"),
        p.extension.alias("extension"),
    )
    j = named.join(dataset_flags(cat_datasets), ["dataset", "catalog"], "left")
    bad = F.col("dataset").isNull()
    unknown = ~bad & F.col("is_raw").isNull()
    ok = ~bad & ~unknown
    reason = F.when(bad, F.lit("bad_name")).when(unknown, F.lit("unknown_dataset"))
    return j.select(
        "path",
        F.when(ok, F.col("dataset")).alias("dataset"),
        F.when(ok, F.col("catalog")).alias("catalog"),
        F.when(ok, F.col("series_member")).alias("series_member"),
        F.when(ok, format_of(F.col("extension"), F.col("is_raw"))).alias("format"),
        reason.alias("reason"),
    )


class RawBatchError(ValueError):
    """A batch to ingest holds more than one raw file."""


def ingest_plan(files: DataFrame, folder: str, dataset: str, catalog: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Each file under the folder as a member named after its relative path, with its format.

    ``keep`` names further columns of ``files`` to carry along.

    The flattened name is the folder's last segment, then '__', then the path
    below the folder with '/' as '__'; the member is the name before its last
    '.', and the format is that extension when recognised (lower-cased), else
    'raw'.
    """
    root = folder.rstrip("/")
    last = root.split("/")[-1]
    rel = F.substring(F.col("path"), len(root) + 2, 1 << 30)
    staged = files.filter(F.col("path").startswith(root + "/")).select(
        "path", F.concat(F.lit(last + "__"), F.array_join(F.split(rel, "/"), "__")).alias("_flat"), *keep
    )
    pattern = r"^(.*)\.([^.]*)$"
    has_dot = F.col("_flat").rlike(pattern)
    ext = F.lower(F.regexp_extract("_flat", pattern, 2))
    member = F.when(has_dot, F.regexp_extract("_flat", pattern, 1)).otherwise(F.col("_flat"))
    fmt = F.when(has_dot & recognized(ext), ext).otherwise(F.lit("raw"))
    return staged.select(
        "path", F.lit(dataset).alias("dataset"), F.lit(catalog).alias("catalog"), member.alias("series_member"), fmt.alias("format"), *keep
    )


def ingest_directory(files: DataFrame, folder: str, dataset: str, catalog: str, target_root: str | None = None) -> DataFrame:
    """Each file of a folder as a member; a batch with two or more raw files is rejected as a whole.

    With ``target_root``, every file is copied to its member's distribution,
    'catalog/dataset/member/dataset__catalog__member.format', and the plan
    is returned once every copy succeeded.
    """
    plan = ingest_plan(files, folder, dataset, catalog)
    raw = plan.filter(F.col("format") == "raw").count()
    if raw > 1:
        raise RawBatchError(f"{raw} raw files under {folder!r}; at most one raw file per batch")
    if target_root is not None:
        from serieslake.plans.transfer import write_files

        target = F.concat_ws(
            "/", "catalog", "dataset", "series_member",
            F.concat("dataset", F.lit("__"), "catalog", F.lit("__"), "series_member", F.lit("."), "format"),
        )
        rows = ingest_plan(files, folder, dataset, catalog, ("content",)).select(F.col("path").alias("key"), target.alias("target"), "content")
        failed = write_files(rows, target_root).filter(~F.col("success")).limit(5).collect()
        if failed:
            raise OSError("ingest copies failed: " + "; ".join(f"{r.key}: {r.error}" for r in failed))
    return plan
