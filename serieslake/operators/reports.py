"""Catalog health and quality reports built from the catalog tables."""

from __future__ import annotations

import io
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from serieslake.functions.dates import epoch_seconds, ntz_to_utc, parse_date, parse_event_time, parse_utc_iso
from serieslake.functions.names import route_parts
from serieslake.functions.text import strip_ws
from serieslake.operators.catalog import product_links
from serieslake.operators.integrity import verify_checksums
from serieslake.operators.members import members_latest
from serieslake.session import ship_package
from serieslake.sources.change_feed import feed_state, scan_change_feed
from serieslake.sources.files import _text_lines, csv_fields, zip_entries

FAILED_STATUSES = ("mismatch", "missing", "unsupported")


def dataset_health_summary(cat_datasets: DataFrame, series_members: DataFrame, files: DataFrame, change_feed: DataFrame) -> DataFrame:
    """One row per catalogued dataset: members, member dates, latest member, formats, files, bytes, checksum failures."""
    ds = cat_datasets.select("catalog", F.col("identifier").alias("dataset")).distinct()
    members = series_members.select("catalog", "dataset", "identifier").distinct()
    mstats = members.groupBy("catalog", "dataset").agg(
        F.count("*").alias("members"),
        F.min(parse_date("identifier")).alias("first_member_date"),
        F.max(parse_date("identifier")).alias("last_member_date"),
    )
    latest = members_latest(series_members).select("catalog", "dataset", F.col("identifier").alias("latest_member"))
    formats = feed_state(change_feed).groupBy("catalog", "dataset").agg(F.sort_array(F.collect_set("format")).alias("formats"))
    p = route_parts("path")
    fstats = (
        files.select(p.catalog.alias("catalog"), p.dataset.alias("dataset"), "size")
        .filter(F.col("dataset").isNotNull())
        .groupBy("catalog", "dataset")
        .agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))
    )
    checks = verify_checksums(files, change_feed, cat_datasets).filter(F.col("status").isin(*FAILED_STATUSES))
    cp = route_parts("path")
    failures = checks.select(cp.catalog.alias("catalog"), cp.dataset.alias("dataset")).groupBy("catalog", "dataset").agg(
        F.count("*").alias("checksum_failures")
    )
    j = ds
    for part in (mstats, latest, formats, fstats, failures):
        j = j.join(part, ["catalog", "dataset"], "left")
    return j.select(
        "catalog",
        "dataset",
        F.coalesce("members", F.lit(0)).cast("long").alias("members"),
        "first_member_date",
        "last_member_date",
        "latest_member",
        F.coalesce("formats", F.array().cast("array<string>")).alias("formats"),
        F.coalesce("files", F.lit(0)).cast("long").alias("files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
        F.coalesce("checksum_failures", F.lit(0)).cast("long").alias("checksum_failures"),
    )


# Allowed days between dated members, by publication frequency.
FREQUENCY_ALLOWANCE = {"daily": 3, "weekly": 7, "monthly": 31}


def stale_datasets(cat_datasets: DataFrame, series_members: DataFrame, as_of: str, grace_days: int = 0) -> DataFrame:
    """Periodic datasets whose newest dated member (not after the date) is older than their frequency allows."""
    freq = F.lower(strip_ws("frequency"))
    allowance = F.create_map(*[x for kv in FREQUENCY_ALLOWANCE.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    ds = (
        cat_datasets.select("catalog", F.col("identifier").alias("dataset"), freq.alias("frequency"))
        .filter(F.col("frequency").isin(*FREQUENCY_ALLOWANCE))
        .distinct()
    )
    day = F.lit(as_of).cast("date")
    last = (
        series_members.select("catalog", "dataset", parse_date("identifier").alias("_d"))
        .filter(F.col("_d") <= day)
        .groupBy("catalog", "dataset")
        .agg(F.max("_d").alias("last_member_date"))
    )
    j = ds.join(last, ["catalog", "dataset"], "left")
    lag = F.datediff(day, F.col("last_member_date"))
    return j.filter(F.col("last_member_date").isNull() | (lag > allowance[F.col("frequency")] + F.lit(grace_days))).select(
        "catalog", "dataset", "frequency", "last_member_date", lag.cast("int").alias("lag_days")
    )


def _dated_members(series_members: DataFrame) -> DataFrame:
    """Members whose identifier is exactly eight digits forming a valid yyyyMMdd date."""
    d = F.when(F.col("identifier").rlike(r"^\d{8}$"), parse_date("identifier"))
    return series_members.select("catalog", "dataset", "identifier", "created_date", d.alias("member_date")).filter(
        F.col("member_date").isNotNull()
    )


def member_gaps(cat_datasets: DataFrame, series_members: DataFrame) -> DataFrame:
    """Weekdays with no member between the first and last dated member of each daily series."""
    daily = (
        cat_datasets.filter(F.lower(strip_ws("frequency")) == "daily")
        .select("catalog", F.col("identifier").alias("dataset"))
        .distinct()
    )
    dated = _dated_members(series_members).join(daily, ["catalog", "dataset"], "left_semi").select("catalog", "dataset", "member_date").distinct()
    spans = dated.groupBy("catalog", "dataset").agg(F.min("member_date").alias("_lo"), F.max("member_date").alias("_hi"), F.count("*").alias("_n"))
    days = spans.filter(F.col("_n") >= 2).select("catalog", "dataset", F.explode(F.sequence("_lo", "_hi")).alias("missing_date"))
    weekdays = days.filter(F.dayofweek("missing_date").between(2, 6))
    return weekdays.join(dated.withColumnRenamed("member_date", "missing_date"), ["catalog", "dataset", "missing_date"], "left_anti")


def publication_lag(series_members: DataFrame) -> DataFrame:
    """Per dataset, hours from each member's business date (midnight UTC) to its publication."""
    m = _dated_members(series_members).select("catalog", "dataset", "identifier", "created_date", "member_date").distinct()
    created = parse_utc_iso("created_date")
    midnight = F.try_make_timestamp(F.year("member_date"), F.month("member_date"), F.dayofmonth("member_date"), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    lag = (epoch_seconds(created) - epoch_seconds(midnight)) / F.lit(3600.0)
    rows = m.select("catalog", "dataset", lag.alias("lag_hours")).filter(F.col("lag_hours").isNotNull())
    return rows.groupBy("catalog", "dataset").agg(
        F.count("*").alias("members"),
        F.min("lag_hours").alias("min_lag_hours"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag_hours)").alias("median_lag_hours"),
        F.max("lag_hours").alias("max_lag_hours"),
        F.count(F.when(F.col("lag_hours") > 48, 1)).alias("late_members"),
    )


# Statuses a dataset record may carry.
STATUSES = ("Available", "Subscribed", "Restricted", "Unavailable")


def catalog_quality_report(cat_datasets: DataFrame, cat_products: DataFrame, attribute_specs: DataFrame) -> DataFrame:
    """Per catalog, datasets with missing titles, unreadable dates, odd statuses, no product link, no attributes."""
    linked = product_links(cat_products).select(F.lower("dataset").alias("_l")).distinct().withColumn("_linked", F.lit(True))
    attrs = attribute_specs.select("catalog", F.col("dataset").alias("identifier")).distinct().withColumn("_attrs", F.lit(True))
    rows = cat_datasets.join(linked, F.lower(cat_datasets["identifier"]) == linked["_l"], "left").join(attrs, ["catalog", "identifier"], "left")
    title = strip_ws("title")
    tests = {
        "missing_title": F.col("title").isNull() | (title == ""),
        "bad_created_date": F.col("created_date").isNotNull() & parse_date("created_date").isNull(),
        "odd_status": F.col("status").isNull() | ~F.col("status").isin(*STATUSES),
        "unlinked": F.col("_linked").isNull(),
        "no_attributes": F.col("_attrs").isNull(),
    }
    return rows.groupBy("catalog").agg(
        F.count_distinct("identifier").alias("datasets"),
        *[F.count_distinct(F.when(t, F.col("identifier"))).alias(n) for n, t in tests.items()],
    )


def notification_member_reconcile(events: DataFrame, series_members: DataFrame) -> DataFrame:
    """Members announced in the notification stream but not listed, and listed but never announced.

    ``events`` are de-duplicated events.
    """
    announced = (
        events.filter((F.col("type") == "DatasetSeriesMemberCreated") & F.col("catalog").isNotNull() & F.col("dataset").isNotNull() & F.col("series_member").isNotNull())
        .select("catalog", "dataset", "series_member")
        .distinct()
        .withColumn("_a", F.lit(True))
    )
    listed = series_members.select("catalog", "dataset", F.col("identifier").alias("series_member")).distinct().withColumn("_b", F.lit(True))
    j = announced.join(listed, ["catalog", "dataset", "series_member"], "full")
    return j.filter(F.col("_a").isNull() | F.col("_b").isNull()).select(
        "catalog", "dataset", "series_member", F.when(F.col("_a").isNotNull(), F.lit("announced_only")).otherwise(F.lit("listed_only")).alias("status")
    )


def event_lag_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per event type: exact count and extremes, approximate p50, p90, p99 of delivery lag in seconds.

    ``percentile_approx`` keeps a bounded sketch per group and merges the
    sketches across tasks; its rank error is at most count / accuracy.
    """
    lag = (F.unix_micros(ntz_to_utc(F.col("received_at"))) - F.unix_micros(parse_event_time("timestamp"))) / F.lit(1_000_000.0)
    rows = events.select("type", lag.alias("lag")).filter(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("type").agg(F.count("*").alias("events"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"), q.alias("_q"))
    return out.select("type", "events", "min_lag", "max_lag", F.get("_q", 0).alias("p50"), F.get("_q", 1).alias("p90"), F.get("_q", 2).alias("p99"))


def distinct_digests_approx(change_feed: DataFrame, rsd: float = 0.01, exact_below: int = 1000) -> DataFrame:
    """Per catalog: distributions with a digest (exact) and distinct digests (HyperLogLog estimate).

    Catalogs whose estimate is below ``exact_below`` are recounted exactly;
    that recount only touches small catalogs, so it stays cheap.
    """
    rows = feed_state(change_feed).filter(F.coalesce(F.col("sha256"), F.lit("")) != "").select("catalog", "sha256")
    est = rows.groupBy("catalog").agg(F.count("*").alias("distributions"), F.approx_count_distinct("sha256", rsd).alias("_est"))
    small = est.filter(F.col("_est") < exact_below).select("catalog")
    exact = rows.join(small, "catalog", "left_semi").groupBy("catalog").agg(F.count_distinct("sha256").alias("_exact"))
    return est.join(exact, "catalog", "left").select(
        "catalog", "distributions", F.coalesce("_exact", "_est").cast("long").alias("distinct_digests")
    )


# ---------------------------------------------------------------- schema drift


def _parquet_columns(files: DataFrame) -> DataFrame:
    """Column names of Parquet files held as bytes, read from the footer only."""
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("columns", T.ArrayType(T.StringType()))])

    def names(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.parquet as pq

        for batch in batches:
            paths, cols = [], []
            for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
                paths.append(path)
                cols.append(list(pq.ParquetFile(io.BytesIO(content)).schema_arrow.names))
            yield pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array(cols, pa.list_(pa.string()))], names=["path", "columns"])

    ship_package(files.sparkSession)
    return files.select("path", "content").mapInArrow(names, schema)


def _json_columns(files: DataFrame) -> DataFrame:
    text = F.col("content").cast("string")
    is_array = text.rlike(r"^\s*\[")
    arr = files.filter(is_array).select("path", F.explode(F.from_json(text, "array<map<string,string>>")).alias("_m")).select(
        "path", F.explode(F.map_keys("_m")).alias("c")
    )
    lines = (
        files.filter(~is_array)
        .select("path", F.explode(F.filter(_text_lines(text), lambda s: F.trim(s) != "")).alias("_l"))
        .select("path", F.explode(F.json_object_keys("_l")).alias("c"))
    )
    return arr.unionByName(lines).groupBy("path").agg(F.collect_set("c").alias("columns"))


def _csv_header(df: DataFrame, text_col: str) -> DataFrame:
    return df.select("path", csv_fields(F.get(_text_lines(F.col(text_col)), 0)).alias("columns"))


def schema_drift_report(files: DataFrame) -> DataFrame:
    """How the column sets of each dataset's payload files change from one member to the next, per format."""
    p = route_parts("path")
    named = files.filter(F.col("size") > 0).select(
        "path", "content", p.catalog.alias("catalog"), p.dataset.alias("dataset"), p.series_member.alias("series_member"), p.extension.alias("format")
    ).filter(F.col("format").isin("csv", "json", "parquet", "raw", "zip"))
    csv = _csv_header(named.filter(F.col("format") == "csv").select("path", F.col("content").cast("string").alias("t")), "t")
    js = _json_columns(named.filter(F.col("format") == "json"))
    pq = _parquet_columns(named.filter(F.col("format") == "parquet"))
    zipped = _csv_header(zip_entries(named.filter(F.col("format").isin("raw", "zip"))), "text")
    cols = csv.unionByName(js).unionByName(pq).unionByName(zipped)
    keyed = named.select("path", "catalog", "dataset", "series_member", "format").join(cols, "path", "left")
    per_member = keyed.select("catalog", "dataset", "format", "series_member", F.explode_outer("columns").alias("c")).groupBy(
        "catalog", "dataset", "format", "series_member"
    ).agg(F.sort_array(F.collect_set("c")).alias("columns"))
    w = Window.partitionBy("catalog", "dataset", "format").orderBy("series_member")
    prev = F.lag("columns").over(w)
    return per_member.select(
        "catalog", "dataset", "format", "series_member", "columns", F.when(prev.isNull(), F.lit(False)).otherwise(F.col("columns") != prev).alias("changed")
    )


def payload_quality(series_rows: DataFrame) -> DataFrame:
    """Per published member: rows, repeated rows, missing rates and rows dated away from the member's date.

    ``off_date_rows`` counts rows whose ``date`` differs from the member's
    identifier read as yyyyMMdd (members that are not dates count none);
    ``repeated_rows`` is rows minus distinct rows. One scan: identical rows
    are counted first (combined map-side, so a hot value costs one row per
    task), then rolled up per member.
    """
    cols = series_rows.columns
    same = series_rows.groupBy(*cols).agg(F.count("*").alias("_n"))
    member_day = F.when(F.col("series_member").rlike(r"^\d{8}$"), F.col("series_member").try_cast("int"))
    n = F.col("_n")
    return same.groupBy("dataset", "series_member").agg(
        F.sum(n).alias("rows"),
        F.sum(n - 1).alias("repeated_rows"),
        F.sum(F.when(F.col("fx_rate").isNull(), n).otherwise(0)).alias("null_rate_rows"),
        F.sum(F.when(F.col("bid").isNull() | F.col("ask").isNull(), n).otherwise(0)).alias("no_quote_rows"),
        F.sum(F.when(member_day.isNotNull() & (F.col("date") != member_day), n).otherwise(0)).alias("off_date_rows"),
    )


def feed_churn(change_feed: DataFrame) -> DataFrame:
    """Per catalog and poll month: distributions reported for the first time, with a new digest, or unchanged.

    Each report is compared with the previous report of the same
    distribution (by poll, then position), a window partitioned by the
    distribution, so per-distribution histories are the only sorted groups.
    """
    rows = scan_change_feed(change_feed)
    key = ["catalog", "dataset", "series_member", "format"]
    w = Window.partitionBy(*key).orderBy("poll_id", "dataset_pos", "dist_pos")
    prev = F.lag("sha256").over(w)
    first = F.row_number().over(w) == 1
    marked = rows.select("catalog", F.date_format("polled_at", "yyyy-MM").alias("month"), first.alias("_first"), (~prev.eqNullSafe(F.col("sha256"))).alias("_changed"))
    return marked.groupBy("catalog", "month").agg(
        F.count(F.when(F.col("_first"), 1)).alias("first_reports"),
        F.count(F.when(~F.col("_first") & F.col("_changed"), 1)).alias("changed_reports"),
        F.count(F.when(~F.col("_first") & ~F.col("_changed"), 1)).alias("unchanged_reports"),
    )


def mirror_freshness(files: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Per dataset, how many mirrored files are older than their remote distribution, and by how many hours."""
    parts = route_parts("path")
    names = {"catalog": "catalog", "dataset": "dataset", "series_member": "series_member", "extension": "format"}
    mirrored = files.select(*[parts[own].alias(name) for own, name in names.items()], ntz_to_utc(F.col("modified_at")).alias("modified_at"))
    remote = feed_state(change_feed).where("last_modified IS NOT NULL").select(*names.values(), "last_modified")
    hours = (F.unix_micros("last_modified") - F.unix_micros("modified_at")) / F.lit(3.6e9)
    lags = mirrored.join(remote, list(names.values())).select("catalog", "dataset", F.greatest(hours, F.lit(0.0)).alias("lag"))
    return lags.groupBy("catalog", "dataset").agg(
        F.count("*").alias("files"), F.count_if(F.col("lag") > 0).alias("behind"), F.avg("lag").alias("mean_lag_hours"), F.max("lag").alias("max_lag_hours")
    )
