"""Keeping a mirror in step with the remote store by streaming the change feed.

Each micro-batch holds the newly landed polls. The round folds them into the
saved remote state (latest entry per distribution), compares that state with
the saved mirror manifest, copies what differs, and saves the new manifest
and remote state as fresh versions. Copies that fail are simply not in the
new manifest, so the next round tries them again, as does every start, also
when no new poll has landed. The stream's checkpoint records finished rounds,
so a restart continues after the last one without copying finished files
again. ``keep_in_step`` starts anew every 10 seconds.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.operators.manifest import sync_diff
from serieslake.plans.sync import StateFolder, sync_apply
from serieslake.sources.change_feed import feed_state
from serieslake.streaming.events import read_stream

MIRROR_COLUMNS = ["path", "url", "sha256", "copied"]


def _merge_remote(previous: DataFrame | None, new: DataFrame) -> DataFrame:
    """Latest entry per distribution across the saved state and the new polls."""
    key = ["catalog", "dataset", "series_member", "format"]
    cols = key + ["url", "size", "sha256", "last_modified", "poll_id", "checksum"]
    both = new.select(*cols) if previous is None else previous.select(*cols).unionByName(new.select(*cols))
    best = both.groupBy(*key).agg(F.max(F.struct("poll_id", "url", "size", "sha256", "last_modified", "checksum")).alias("_m"))
    return best.select(*key, *[F.col(f"_m.{c}").alias(c) for c in ["url", "size", "sha256", "last_modified", "poll_id", "checksum"]])


def fold_polls(batch: DataFrame, catalog: str, state_root: str) -> DataFrame:
    """Add newly landed polls to the saved remote state; returns the new state."""
    remote_state = StateFolder(batch.sparkSession, state_root, "remote")
    return remote_state.save(_merge_remote(remote_state.latest(), feed_state(batch).filter(F.col("catalog") == catalog)))


def copy_outstanding(remote: DataFrame, remote_files: DataFrame, mirror_root: str, state_root: str, initial_manifest: DataFrame) -> None:
    """Copy every file that the mirror lacks or holds in another version, and save the new manifest.

    The whole manifest and the remote state take part in every round, so their
    joins are shuffled: a broadcast would send them through the driver each time.
    """
    spark = remote.sparkSession
    manifest_state = StateFolder(spark, state_root, "manifest")
    manifest = manifest_state.latest()
    known = manifest is not None
    if not known:
        manifest = initial_manifest.select("path", "url", "sha256", F.lit(False).alias("copied"))
    manifest, remote = manifest.hint("merge"), remote.hint("merge")
    diff = sync_diff(manifest, remote, "download")
    if known and diff.isEmpty():
        return
    source = remote_files.select(F.col("url").alias("key"), "content")
    status = StateFolder(spark, state_root, "status").save(sync_apply(diff, "download", source, mirror_root))
    done = status.filter("success").select("url", "path").join(remote.select("url", "sha256"), "url")
    kept = manifest.join(done.select("url"), "url", "left_anti")
    manifest_state.save(kept.unionByName(done.select("path", "url", "sha256", F.lit(True).alias("copied"))).select(*MIRROR_COLUMNS))


def start_continuous_sync(
    spark: SparkSession,
    change_feed_path: str,
    remote_files: DataFrame,
    catalog: str,
    mirror_root: str,
    state_root: str,
    initial_manifest: DataFrame,
):
    """Retry copies that failed before, then stream all landed polls, one round each. Returns the streaming query."""
    outstanding = StateFolder(spark, state_root, "remote").latest()
    if outstanding is not None:
        copy_outstanding(outstanding, remote_files, mirror_root, state_root, initial_manifest)
    schema = spark.read.parquet(change_feed_path).schema
    stream = read_stream(spark, change_feed_path, schema, files_per_trigger=1)

    def each(batch: DataFrame, batch_id: int) -> None:
        remote = fold_polls(batch, catalog, state_root)
        copy_outstanding(remote, remote_files, mirror_root, state_root, initial_manifest)

    w = stream.writeStream.option("checkpointLocation", f"{state_root}/_checkpoint").foreachBatch(each)
    return w.trigger(availableNow=True).start()


def keep_in_step(
    spark: SparkSession,
    change_feed_path: str,
    remote_files: DataFrame,
    catalog: str,
    mirror_root: str,
    state_root: str,
    initial_manifest: DataFrame,
    wait_seconds: float = 10,
) -> None:
    """Run until interrupted: new polls and failed copies are handled, then the job waits and looks again."""
    while True:
        start_continuous_sync(spark, change_feed_path, remote_files, catalog, mirror_root, state_root, initial_manifest).awaitTermination()
        time.sleep(wait_seconds)


def mirror_state(spark: SparkSession, state_root: str, remote: DataFrame) -> DataFrame:
    """Per remote URL: the mirror's sha256 and whether a round copied it."""
    manifest = StateFolder(spark, state_root, "manifest").latest()
    per_url = manifest.groupBy("url").agg(F.max(F.struct("copied", "sha256")).alias("_m"))
    j = remote.select("url").distinct().join(per_url, "url", "left")
    return j.select("url", F.col("_m.sha256").alias("sha256"), F.coalesce(F.col("_m.copied"), F.lit(False)).alias("copied"))
