"""The remote store's change feed as typed rows.

Each poll response lists datasets, each with distributions whose ``values``
array is positional: last modified, size, checksum, catalog, dataset, series
member, format, storage provider, version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import parse_utc_iso
from serieslake.functions.names import distribution_url

# A values array with this many elements or fewer is incomplete and skipped.
MIN_VALUES = 6


def sha256_of_checksum(checksum):
    """The 44 characters after the last 'SHA-256=', or the first 44 characters when it has none."""
    return F.when(
        F.instr(checksum, "SHA-256=") > 0, F.substring(F.substring_index(checksum, "SHA-256=", -1), 1, 44)
    ).otherwise(F.substring(checksum, 1, 44))


def scan_change_feed(change_feed: DataFrame, fmt: str | None = None) -> DataFrame:
    """One typed row per distribution entry of every poll; short value arrays are skipped."""
    ds = change_feed.select(
        "poll_id", "polled_at", F.posexplode("datasets").alias("dataset_pos", "_d")
    )
    dist = ds.select(
        "poll_id",
        "dataset_pos",
        "polled_at",
        F.posexplode("_d.distributions").alias("dist_pos", "_x"),
    )
    v = F.col("_x.values")
    out = dist.filter(F.size(v) > MIN_VALUES).select(
        "poll_id",
        F.col("dataset_pos").cast("int").alias("dataset_pos"),
        F.col("dist_pos").cast("int").alias("dist_pos"),
        "polled_at",
        F.col("_x.key").alias("distribution_key"),
        parse_utc_iso(F.get(v, 0)).alias("last_modified"),
        F.get(v, 1).try_cast("bigint").alias("size"),
        F.get(v, 2).alias("checksum"),
        sha256_of_checksum(F.get(v, 2)).alias("sha256"),
        F.get(v, 3).alias("catalog"),
        F.get(v, 4).alias("dataset"),
        F.get(v, 5).alias("series_member"),
        F.get(v, 6).alias("format"),
        F.get(v, 7).alias("storage"),
        F.get(v, 8).alias("version"),
    )
    if fmt is not None:
        out = out.filter(F.col("format") == fmt)
    return out


def feed_state(change_feed: DataFrame) -> DataFrame:
    """The current remote state: the latest reported entry of every distribution.

    The greatest poll wins; within one poll the last listing wins. A single
    hash aggregate of ``max(struct(order, payload))`` with map-side partial
    aggregation, so no sort and no per-group buffering.
    """
    rows = scan_change_feed(change_feed)
    key = ["catalog", "dataset", "series_member", "format"]
    best = rows.groupBy(*key).agg(
        F.max(
            F.struct("poll_id", "dataset_pos", "dist_pos", "size", "sha256", "checksum", "last_modified")
        ).alias("_w")
    )
    return best.select(
        *key,
        distribution_url(F.col("catalog"), F.col("dataset"), F.col("series_member"), F.col("format")).alias("url"),
        F.col("_w.size").alias("size"),
        F.col("_w.sha256").alias("sha256"),
        F.col("_w.last_modified").alias("last_modified"),
        F.col("_w.poll_id").alias("poll_id"),
        F.col("_w.checksum").alias("checksum"),
    )


def distribution_versions(change_feed: DataFrame) -> DataFrame:
    """The content history of every distribution: one row per run of polls that report the same digest.

    Entries without a digest don't count. Size and last_modified are those of
    a version's first entry; it is valid from that poll to the next version's
    first, or to null. A digest that comes back starts a new version. Windows
    hold a distribution's polls, one row each.
    """
    key = ["catalog", "dataset", "series_member", "format"]
    rows = scan_change_feed(change_feed).where("sha256 <> ''")
    last = F.max(F.struct("dataset_pos", "dist_pos", "polled_at", "sha256", "size", "last_modified")).alias("_e")
    entries = rows.groupBy(*key, "poll_id").agg(last).select(*key, "poll_id", "_e.*")
    by_poll = Window.partitionBy(*key).orderBy("poll_id")
    before = F.lag("sha256").over(by_poll)
    firsts = entries.withColumn("_before", before).where("_before IS NULL OR _before <> sha256")
    return firsts.select(
        *key,
        F.row_number().over(by_poll).alias("version"),
        "sha256",
        "size",
        "last_modified",
        F.col("polled_at").alias("valid_from"),
        F.lead("polled_at").over(by_poll).alias("valid_to"),
    )
