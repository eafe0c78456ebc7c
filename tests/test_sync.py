"""Manifests, diffs and copies on a mirror the test builds in a temporary folder."""

import base64
import datetime as dt
import hashlib
import os

from pyspark.sql import functions as F

from serieslake.operators.manifest import build_manifest, manifest_files, refresh_manifest, sync_diff
from serieslake.plans.sync import StateFolder, run_round
from serieslake.operators.routing import route_named_files

T0 = dt.datetime(2024, 1, 1)


def mirror(spark):
    rows = [
        (1, "cat/DS/20240101/DS__cat__20240101.csv", T0, b"a,b\n1,2\n"),
        (2, "cat/DS/20240102/DS__cat__20240102.csv", T0, b"a,b\n3,4\n"),
        (3, "cat/DS/20240102/DS__cat__20240102.custom", T0, b"zz"),
        (4, "cat/DS/x/bad name.csv", T0, b"q"),
        (5, "cat/NEW/20240101/NEW__cat__20240101.csv", T0, b"n"),
    ]
    return spark.createDataFrame([(i, p, len(c), m, bytearray(c)) for i, p, m, c in rows], "file_id long, path string, size long, modified_at timestamp_ntz, content binary")


def datasets(spark):
    return spark.createDataFrame([("DS", "cat", True, ["glue"])], "identifier string, catalog string, is_raw_data boolean, delivery_channel array<string>")


def sha(b):
    return base64.b64encode(hashlib.sha256(b).digest()).decode()


def test_manifest_urls_and_digests(spark):
    m = {r.path: r for r in build_manifest(mirror(spark), datasets(spark), "cat").collect()}
    assert set(m) == {
        "cat/DS/20240101/DS__cat__20240101.csv",
        "cat/DS/20240102/DS__cat__20240102.csv",
        "cat/DS/20240102/DS__cat__20240102.custom",
        "cat/NEW/20240101/NEW__cat__20240101.csv",
    }
    assert m["cat/DS/20240102/DS__cat__20240102.custom"].url == "cat/datasets/DS/datasetseries/20240102/distributions/raw"
    assert m["cat/DS/20240101/DS__cat__20240101.csv"].sha256 == sha(b"a,b\n1,2\n")


def test_refresh_reuses_unchanged(spark):
    files = mirror(spark)
    previous = build_manifest(files, datasets(spark), "cat").withColumn(
        "sha256", F.when(F.col("path").contains("20240101"), F.lit("stale")).otherwise(F.col("sha256"))
    ).withColumn("mtime", F.when(F.col("path").contains("NEW"), F.col("mtime") - F.expr("INTERVAL 1 DAY")).otherwise(F.col("mtime")))
    got = {r.path: r.sha256 for r in refresh_manifest(manifest_files(files, datasets(spark), "cat"), previous, files).collect()}
    assert got["cat/DS/20240101/DS__cat__20240101.csv"] == "stale"
    assert got["cat/NEW/20240101/NEW__cat__20240101.csv"] == sha(b"n")


def test_diff_and_copy_round(spark, scratch):
    files = mirror(spark)
    local = build_manifest(files, datasets(spark), "cat")
    remote = spark.createDataFrame(
        [("cat/datasets/DS/datasetseries/20240101/distributions/csv", sha(b"a,b\n1,2\n")), ("cat/datasets/DS/datasetseries/20240102/distributions/csv", "other")],
        "url string, sha256 string",
    )
    diff = sync_diff(local, remote, "upload")
    labels = {r.path: r.label for r in diff.collect()}
    assert labels == {
        "cat/DS/20240102/DS__cat__20240102.csv": "changed",
        "cat/DS/20240102/DS__cat__20240102.custom": "new",
        "cat/NEW/20240101/NEW__cat__20240101.csv": "new",
    }
    source = files.select(F.col("path").alias("key"), "content")
    status = run_round(diff, "upload", source, f"{scratch}/remote", local, f"{scratch}/state").collect()
    assert all(r.success for r in status) and len(status) == 3
    with open(f"{scratch}/remote/cat/datasets/DS/datasetseries/20240102/distributions/csv", "rb") as f:
        assert f.read() == b"a,b\n3,4\n"
    assert not any(".tmp-" in n for _, _, names in os.walk(f"{scratch}/remote") for n in names)
    assert StateFolder(spark, f"{scratch}/state", "manifest").latest().count() == 4


def test_failed_copy_keeps_state(spark, scratch):
    files = mirror(spark)
    local = build_manifest(files, datasets(spark), "cat")
    diff = sync_diff(local, spark.createDataFrame([], "url string, sha256 string"), "upload")
    source = files.filter(~F.col("path").contains("NEW")).select(F.col("path").alias("key"), "content")
    status = run_round(diff, "upload", source, f"{scratch}/remote", local, f"{scratch}/state").collect()
    failed = [r for r in status if not r.success]
    assert len(failed) == 1 and failed[0].error == "source not found"
    assert StateFolder(spark, f"{scratch}/state", "manifest").latest() is None


def test_continuous_sync_restart_copies_only_changes(spark, scratch):
    from serieslake.plans.sync import StateFolder
    from serieslake.streaming import sync as csync

    def dist(member, sha):
        values = ["2024-01-01T00:00:00Z", "3", f"SHA-256={sha:<44}", "cat", "DS", member, "csv", "store", "v1"]
        return {"key": f"DS/{member}/csv", "values": values}

    def poll(pid, dists):
        return (pid, "cat", T0, "2024-01-01", [{"key": "DS", "lastModified": None, "checksum": None, "distributions": dists}])

    schema = (
        "poll_id long, catalog string, polled_at timestamp_ntz, last_modified string, "
        "datasets array<struct<key string, lastModified string, checksum string, distributions array<struct<key string, values array<string>>>>>"
    )
    feed = f"{scratch}/feed"
    spark.createDataFrame([poll(1, [dist("a", "a1"), dist("b", "b1")])], schema).coalesce(1).write.parquet(feed)
    url = "cat/datasets/DS/datasetseries/{}/distributions/csv".format
    # Remote bytes made up for the test.
    remote = spark.createDataFrame([(url("a"), bytearray(b"A")), (url("b"), bytearray(b"B")), (url("c"), bytearray(b"C"))], "url string, content binary")
    empty = spark.createDataFrame([], "path string, url string, sha256 string")
    state = f"{scratch}/state"
    csync.start_continuous_sync(spark, feed, remote, "cat", f"{scratch}/mirror", state, empty).awaitTermination()
    spark.createDataFrame([poll(2, [dist("a", "a2"), dist("c", "c1")])], schema).coalesce(1).write.mode("append").parquet(feed)
    csync.start_continuous_sync(spark, feed, remote, "cat", f"{scratch}/mirror", state, empty).awaitTermination()
    rounds = StateFolder(spark, state, "status")._versions()
    assert rounds == [1, 2]
    second = sorted(r.url for r in spark.read.parquet(f"{state}/status/v000002").collect())
    assert second == [url("a"), url("c")]
    remote_state = spark.createDataFrame([(url(m),) for m in "abc"], "url string")
    got = {r.url: (r.sha256.strip(), r.copied) for r in csync.mirror_state(spark, state, remote_state).collect()}
    assert got == {url("a"): ("a2", True), url("b"): ("b1", True), url("c"): ("c1", True)}
    with open(f"{scratch}/mirror/cat/DS/c/DS__cat__c.csv", "rb") as f:
        assert f.read() == b"C"
    # A copy that failed succeeds at a later start, though no poll has landed since.
    spark.createDataFrame([poll(3, [dist("d", "d1")])], schema).coalesce(1).write.mode("append").parquet(feed)
    csync.start_continuous_sync(spark, feed, remote, "cat", f"{scratch}/mirror", state, empty).awaitTermination()
    only_d = spark.createDataFrame([(url("d"),)], "url string")
    assert not csync.mirror_state(spark, state, only_d).first().copied
    remote = remote.union(spark.createDataFrame([(url("d"), bytearray(b"D"))], "url string, content binary"))
    csync.start_continuous_sync(spark, feed, remote, "cat", f"{scratch}/mirror", state, empty).awaitTermination()
    assert csync.mirror_state(spark, state, only_d).first().copied


def test_sync_rounds_do_not_send_the_manifest_to_every_executor(spark, scratch, monkeypatch):
    from serieslake.streaming import sync as csync

    diffs = []
    compare = csync.sync_diff
    monkeypatch.setattr(csync, "sync_diff", lambda *tables: diffs.append(compare(*tables)) or diffs[-1])
    # URLs, digests and bytes are made up for the test.
    remote = spark.createDataFrame([("c/datasets/D/datasetseries/a/distributions/csv", "new")], "url string, sha256 string")
    manifest = remote.select(F.lit("a.csv").alias("path"), "url", F.lit("old").alias("sha256"))
    files = remote.select("url", F.encode("url", "UTF-8").alias("content"))
    csync.copy_outstanding(remote, files, f"{scratch}/mirror", f"{scratch}/state", manifest)
    assert [r.label for r in diffs[0].collect()] == ["changed"]
    assert "Broadcast" not in diffs[0]._jdf.queryExecution().executedPlan().toString()
    assert csync.mirror_state(spark, f"{scratch}/state", remote).first().sha256 == "new"
