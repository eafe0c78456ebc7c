"""Ready-to-run jobs over a folder of catalog tables.

Each job takes a SparkSession and the folder that holds the tables
(``<root>/<table>.parquet``), picks its parameters from the data where a
request would name them (for example the dataset with the most series
members), runs over the whole tables and returns a DataFrame. Jobs that
write (publishing, copying, streaming state) write under a fresh folder in
the session's checkpoint folder.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from serieslake.functions.dates import duckdb_datetime as _dt
from serieslake.functions.dates import parse_date
from serieslake.functions.names import RECOGNIZED_FORMATS as _FORMATS
from serieslake.functions.names import recognized, route_parts
from serieslake.operators import catalog as cat
from serieslake.operators import conformance, filters, governance, hybrid_search, integrity, lineage, manifest, members, normalize, rates, read, records, reports, routing, vector_index
from serieslake.operators.vectors import INDEX_COLUMNS, index_embeddings, index_settings, rejected_chunks, write_index
from serieslake.plans import download, publish, sync
from serieslake.session import scratch_dir
from serieslake.sources import change_feed as feed
from serieslake.sources import files as fsrc
from serieslake.sources import notifications
from serieslake.streaming import batches, delivery
from serieslake.streaming import events as ev
from serieslake.tables import Tables

# Fixed request values of the ready-made jobs.
TODAY = dt.date(2025, 1, 2)
NOW = dt.datetime(2025, 1, 2, 9, 30, 0)
AS_OF = "2024-06-30"
STALE_AS_OF = "2024-12-31"
MEMBER_RANGE = "20240101:20240331"
LABEL = "sample"
HOME_CATALOG = "common"


# ---------------------------------------------------------------- parameters from the data


def busiest_dataset(t: Tables) -> tuple[str, str]:
    """The dataset with the most payload rows, in the catalog that lists the most of its members; ties by name."""
    d = t.series_rows.groupBy("dataset").count().orderBy(F.desc("count"), "dataset").first()["dataset"]
    c = (
        t.series_members.filter(F.col("dataset") == d)
        .groupBy("catalog")
        .agg(F.count_distinct("identifier").alias("n"))
        .orderBy(F.desc("n"), "catalog")
        .first()["catalog"]
    )
    return c, d


def busiest_mirror_dataset(t: Tables) -> tuple[str, str]:
    """(catalog, dataset) with the most validly named files in the mirror."""
    p = route_parts("path")
    r = (
        t.file_blobs.select(p.catalog.alias("catalog"), p.dataset.alias("dataset"))
        .filter(F.col("dataset").isNotNull())
        .groupBy("catalog", "dataset")
        .count()
        .orderBy(F.desc("count"), "catalog", "dataset")
        .first()
    )
    return r["catalog"], r["dataset"]


def member_span(t: Tables, catalog: str, dataset: str) -> tuple[str, str]:
    """The first half of the dated members of a dataset that have payload rows, as ('yyyyMMdd', 'yyyyMMdd')."""
    with_rows = t.series_rows.filter(F.col("dataset") == dataset).select(F.col("series_member").alias("identifier")).distinct()
    mine = t.series_members.filter((F.col("catalog") == catalog) & (F.col("dataset") == dataset)).join(with_rows, "identifier", "left_semi")
    r = mine.select(parse_date("identifier").alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
    lo, hi = r["lo"], r["hi"]
    mid = lo + (hi - lo) / 2
    return lo.strftime("%Y%m%d"), mid.strftime("%Y%m%d")


# ---------------------------------------------------------------- members and reads


def members_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return members.members_latest(Tables(spark, root).series_members)


def members_in_range_job(spark: SparkSession, root: str) -> DataFrame:
    return members.members_in_range(Tables(spark, root).series_members, MEMBER_RANGE)


def member_by_label_job(spark: SparkSession, root: str) -> DataFrame:
    return members.member_by_label(Tables(spark, root).series_members, LABEL)


def resolve_format_job(spark: SparkSession, root: str) -> DataFrame:
    return members.resolve_format(Tables(spark, root).change_feed)


def subscribed_members_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return members.subscribed_members(t.series_members, t.cat_datasets)


# Row filter of the range read: rows of one venue at or above a rate, or any row of two other venues.
RANGE_FILTERS = [[("fx_rate", ">=", 1.0), ("source", "=", "VENUE_A")], [("source", "in", ["VENUE_B", "VENUE_C "])]]


def read_series_range_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    c, d = busiest_dataset(t)
    lo, hi = member_span(t, c, d)
    return read.read_series_range(t.series_members, t.series_rows, d, f"{lo}:{hi}", catalog=c, filters=RANGE_FILTERS)


def read_series_latest_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    c, d = busiest_dataset(t)
    return read.read_series_latest(t.series_members, t.series_rows, d, catalog=c)


def read_series_label_job(spark: SparkSession, root: str) -> DataFrame:
    """Reads the busiest dataset's first dated member, named by its date written 'yyyy-MM-dd'."""
    t = Tables(spark, root)
    c, d = busiest_dataset(t)
    lo, _ = member_span(t, c, d)
    label = f"{lo[:4]}-{lo[4:6]}-{lo[6:]}"
    return read.read_series_label(t.series_members, t.series_rows, d, label, catalog=c)


def read_as_of_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return read.read_as_of(t.series_members, t.series_rows, AS_OF)


def member_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows added and removed between the two newest dated members of the busiest dataset."""
    t = Tables(spark, root)
    c, d = busiest_dataset(t)
    two = (
        t.series_members.filter((F.col("catalog") == c) & (F.col("dataset") == d) & F.col("identifier").rlike(r"^\d{8}$"))
        .select("identifier")
        .distinct()
        .orderBy(F.desc("identifier"))
        .limit(2)
        .collect()
    )
    new, old = two[0][0], two[1][0]
    return read.member_diff(t.series_rows, d, old, new)


# Row filter of the filter job: rows of the hot pair above a rate, or rows whose bid is absent or one fixed value.
DNF_FILTERS = [[("currency_pair", "=", "VELTOM"), ("fx_rate", ">", 1.0)], [("bid", "in", [None, 1.0])], [("source", "not in", ["VENUE_A", "VENUE_B"])]]


def filter_dnf_job(spark: SparkSession, root: str) -> DataFrame:
    return filters.filter_dnf(Tables(spark, root).series_rows, DNF_FILTERS)


# ---------------------------------------------------------------- catalog


def search_products_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_products(Tables(spark, root).cat_products, HOME_CATALOG, contains=["fx", "rates"])


def search_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.search_datasets(t.cat_datasets, t.cat_products, HOME_CATALOG, contains=["fx", "eqty"], status="Available")


def search_product_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return cat.search_product_datasets(Tables(spark, root).cat_products, dataset="fx|eqty", product="prod")


def browse_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.browse_catalog(t.cat_datasets, t.series_members, t.change_feed)


def list_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    r = t.attribute_specs.groupBy("catalog", "dataset").count().orderBy(F.desc("count"), "catalog", "dataset").first()
    return cat.list_attributes(t.attribute_specs, r["catalog"], r["dataset"])


def _home_products(t: Tables) -> DataFrame:
    """Identifiers of the home catalog's products, as a DataFrame (joined, never collected)."""
    return t.cat_products.filter(F.col("catalog") == HOME_CATALOG).select(F.col("identifier").alias("product")).distinct()


def datasets_in_products_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cat.datasets_in_products(t.cat_products, t.cat_datasets, HOME_CATALOG, _home_products(t), ["EXTRA_NAMED_DATASET"])


def describe_entities_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    ids = t.cat_datasets.filter(F.col("catalog") == HOME_CATALOG).select("identifier").unionByName(
        spark.createDataFrame([("NO_SUCH_DATASET",)], "identifier string")
    )
    return cat.describe_entities(t.cat_datasets, t.cat_products, HOME_CATALOG, ids)


# ---------------------------------------------------------------- normalisation


def clean_columns_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize.clean_columns(Tables(spark, root).cat_datasets)


def normalize_dates_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return normalize.normalize_dates(t.cat_datasets, t.cat_products, t.attribute_specs, t.series_members)


def normalize_products_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_products(Tables(spark, root).cat_products)


def normalize_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_datasets(Tables(spark, root).cat_datasets)


def normalize_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize.normalize_attributes(Tables(spark, root).attribute_specs)


def recase_records_job(spark: SparkSession, root: str) -> DataFrame:
    return normalize.recase_records(Tables(spark, root).cat_datasets)


def copy_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Copies every dataset record of 'markets_core' into the home catalog."""
    t = Tables(spark, root)
    ids = t.cat_datasets.filter(F.col("catalog") == "markets_core").select("identifier")
    return records.copy_records(t.cat_datasets, "markets_core", HOME_CATALOG, ids)


# ---------------------------------------------------------------- files, integrity, sync


def list_files_job(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.list_files(Tables(spark, root).file_blobs)


def scan_csv_files_job(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.scan_csv(Tables(spark, root).file_blobs)


def scan_json_files_job(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.scan_json(Tables(spark, root).file_blobs)


def scan_parquet_files_job(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.scan_parquet(Tables(spark, root).file_blobs)


def scan_zipped_csv_job(spark: SparkSession, root: str) -> DataFrame:
    return fsrc.scan_zipped_csv(Tables(spark, root).file_blobs)


def scan_binary_files_job(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of the distribution with the most files (ties by name)."""
    t = Tables(spark, root)
    p = route_parts("path")
    r = (
        t.file_blobs.select(p.alias("p"))
        .filter(F.col("p").isNotNull())
        .groupBy("p.dataset", "p.catalog", "p.series_member", "p.extension")
        .count()
        .orderBy(F.desc("count"), "dataset", "catalog", "series_member", "extension")
        .first()
    )
    return fsrc.scan_binary(t.file_blobs, r["dataset"], r["catalog"], r["series_member"], r["extension"])


def read_mirror_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    c, d = busiest_mirror_dataset(t)
    return fsrc.read_mirror_files(t.file_blobs, d, c, "csv")


def scan_change_feed_job(spark: SparkSession, root: str) -> DataFrame:
    return feed.scan_change_feed(Tables(spark, root).change_feed)


def feed_state_job(spark: SparkSession, root: str) -> DataFrame:
    return feed.feed_state(Tables(spark, root).change_feed).drop("checksum")


def route_named_files_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return routing.route_named_files(t.file_blobs, t.cat_datasets)


def ingest_directory_job(spark: SparkSession, root: str) -> DataFrame:
    """Ingests the dataset folder with the most files among those holding at most one raw file.

    Every folder's file and raw-file counts come from one aggregate, so the
    choice is a single job whatever the number of folders.
    """
    t = Tables(spark, root)
    parts = F.split("path", "/")
    flat = F.concat(F.get(parts, 1), F.lit("__"), F.array_join(F.slice(parts, 3, F.size(parts)), "__"))
    pattern = r"^(.*)\.([^.]*)$"
    ext = F.lower(F.regexp_extract(flat, pattern, 2))
    is_raw = ~(flat.rlike(pattern) & recognized(ext))
    r = (
        t.file_blobs.filter(F.size(parts) > 2)
        .groupBy(F.concat_ws("/", F.get(parts, 0), F.get(parts, 1)).alias("folder"))
        .agg(F.count("*").alias("n"), F.count(F.when(is_raw, 1)).alias("raw"))
        .filter(F.col("raw") <= 1)
        .orderBy(F.desc("n"), "folder")
        .first()
    )
    if r is None:
        raise LookupError("no folder holds at most one raw file")
    catalog_name, dataset_name = r["folder"].split("/", 1)
    return routing.ingest_directory(t.file_blobs, r["folder"], dataset_name, catalog_name, scratch_dir(spark, "ingest"))


def file_checksums_job(spark: SparkSession, root: str) -> DataFrame:
    return integrity.file_checksums(Tables(spark, root).file_blobs)


def chunked_digest_job(spark: SparkSession, root: str) -> DataFrame:
    return integrity.chunked_digest(Tables(spark, root).file_blobs)


def verify_checksums_job(spark: SparkSession, root: str) -> DataFrame:
    """Checks every routed file, then writes only the files that verified to a fresh folder."""
    t = Tables(spark, root)
    work = scratch_dir(spark, "verify")
    integrity.verify_checksums(t.file_blobs, t.change_feed, t.cat_datasets).write.parquet(f"{work}/status")
    statuses = spark.read.parquet(f"{work}/status")
    publish.write_verified(t.file_blobs, statuses, f"{work}/verified").write.parquet(f"{work}/copies")
    return statuses


def duplicate_content_files_job(spark: SparkSession, root: str) -> DataFrame:
    return integrity.duplicate_content_files(Tables(spark, root).file_blobs)


def build_manifest_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return manifest.build_manifest(t.file_blobs, t.cat_datasets, HOME_CATALOG)


def sync_diff_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    local = manifest.build_manifest(t.file_blobs, t.cat_datasets, HOME_CATALOG)
    remote = feed.feed_state(t.change_feed).filter(F.col("catalog") == HOME_CATALOG)
    return manifest.sync_diff(local, remote, "upload")


def sync_status_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Mirror against remote state for every catalog of the records, one manifest scan."""
    t = Tables(spark, root)
    local = manifest.build_manifest(t.file_blobs, t.cat_datasets, None)
    return manifest.sync_status_report(local, feed.feed_state(t.change_feed))


def sync_apply_job(spark: SparkSession, root: str) -> DataFrame:
    """Uploads the home catalog's new and changed files to a fresh remote folder; status per file."""
    t = Tables(spark, root)
    local = manifest.build_manifest(t.file_blobs, t.cat_datasets, HOME_CATALOG)
    remote = feed.feed_state(t.change_feed).filter(F.col("catalog") == HOME_CATALOG)
    diff = manifest.sync_diff(local, remote, "upload")
    work = scratch_dir(spark, "sync-apply")
    source = t.file_blobs.select(F.col("path").alias("key"), "content")
    return sync.run_round(diff, "upload", source, f"{work}/remote", local, f"{work}/state")


def sync_upload_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    work = scratch_dir(spark, "sync-upload")
    return sync.sync_upload(t.file_blobs, t.cat_datasets, t.cat_products, t.change_feed, HOME_CATALOG, _home_products(t), [], f"{work}/remote", f"{work}/state")


def export_members_job(spark: SparkSession, root: str) -> DataFrame:
    """Exports every dated CSV member of the busiest mirror dataset in the nested layout; status per file."""
    t = Tables(spark, root)
    c, d = busiest_mirror_dataset(t)
    work = scratch_dir(spark, "export")
    target = f"{work}/target"
    chosen = members.members_in_range(t.series_members.filter((F.col("catalog") == c) & (F.col("dataset") == d)), ":")
    existing = spark.createDataFrame([], "path string")
    routed = routing.route_named_files(t.file_blobs, t.cat_datasets)
    plan = publish.export_plan(t.file_blobs, routed, chosen, c, d, "csv", "nested", existing)
    status = publish.export_members(plan, t.file_blobs, target)
    status.write.parquet(f"{work}/status")
    return spark.read.parquet(f"{work}/status")


def publish_series_members_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    work = scratch_dir(spark, "publish")
    return publish.publish_series_members(t.series_rows, t.series_members, HOME_CATALOG, TODAY, NOW, f"{work}/payload", f"{work}/members")


def delete_members_job(spark: SparkSession, root: str) -> DataFrame:
    """Deletes every member of the busiest dataset with its payload rows."""
    t = Tables(spark, root)
    c, d = busiest_dataset(t)
    work = scratch_dir(spark, "delete")
    return publish.delete_members(t.series_members, t.series_rows, c, d, "ALL", f"{work}/members", f"{work}/payload")


# ---------------------------------------------------------------- lineage and governance


def dataset_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """One-hop lineage of the dataset with the most edges."""
    t = Tables(spark, root)
    e = t.dataset_edges
    ends = e.select(F.col("source.dataset").alias("d")).unionAll(e.select(F.col("destination.dataset").alias("d")))
    d = ends.groupBy("d").count().orderBy(F.desc("count"), "d").first()["d"]
    return lineage.dataset_lineage(e, t.cat_datasets, d)


def attribute_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """Sources of the dataset attribute with the most incoming edges."""
    t = Tables(spark, root)
    r = (
        t.attribute_edges.filter((F.col("target.entity_type") == "Dataset") & F.col("target.data_space").isNotNull())
        .groupBy("target")
        .count()
        .orderBy(F.desc("count"), F.col("target.entity_identifier"), F.col("target.attribute_identifier"), F.col("target.data_space"))
        .first()["target"]
    )
    return lineage.attribute_lineage(t.attribute_edges, r["entity_type"], r["entity_identifier"], r["attribute_identifier"], r["data_space"])


def attribute_terms_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage.attribute_terms(Tables(spark, root).attribute_specs)


def lineage_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage.lineage_closure(Tables(spark, root).dataset_edges)


def lineage_impact_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage.lineage_impact(Tables(spark, root).dataset_edges)


def lineage_cycles_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage.lineage_cycles(Tables(spark, root).dataset_edges)


def attribute_lineage_closure_job(spark: SparkSession, root: str) -> DataFrame:
    return lineage.attribute_lineage_closure(Tables(spark, root).attribute_edges)


def load_reports_job(spark: SparkSession, root: str) -> DataFrame:
    """Loads the sheet, writes valid reports and rejected rows (with their missing fields) apart."""
    work = scratch_dir(spark, "reports")
    governance.load_reports(Tables(spark, root).report_sheet).write.partitionBy("valid").parquet(f"{work}/reports")
    loaded = spark.read.parquet(f"{work}/reports")
    return loaded.select(*[c for c in loaded.columns if c != "valid"], F.col("valid").cast("boolean").alias("valid"))


def flatten_records_job(spark: SparkSession, root: str) -> DataFrame:
    """Loaded reports with owner and publisher nodes flattened to dotted columns."""
    return governance.flatten_records(governance.load_reports(Tables(spark, root).report_sheet))


# ---------------------------------------------------------------- reports


def dataset_health_summary_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.dataset_health_summary(t.cat_datasets, t.series_members, t.file_blobs, t.change_feed)


def stale_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.stale_datasets(t.cat_datasets, t.series_members, STALE_AS_OF)


def member_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.member_gaps(t.cat_datasets, t.series_members)


def publication_lag_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.publication_lag(Tables(spark, root).series_members)


def catalog_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.catalog_quality_report(t.cat_datasets, t.cat_products, t.attribute_specs)


def schema_drift_report_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.schema_drift_report(Tables(spark, root).file_blobs)


def distinct_digests_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.distinct_digests_approx(Tables(spark, root).change_feed)


def payload_quality_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.payload_quality(Tables(spark, root).series_rows)


def feed_churn_job(spark: SparkSession, root: str) -> DataFrame:
    return reports.feed_churn(Tables(spark, root).change_feed)


def index_embeddings_job(spark: SparkSession, root: str) -> DataFrame:
    """Indexes the chunks at dimension 64: one folder per knowledge base, rejected rows with their reason apart."""
    t = Tables(spark, root)
    work = scratch_dir(spark, "index")
    index = index_embeddings(t.kb_chunks, 64)
    write_index(index, f"{work}/index")
    rejected_chunks(t.kb_chunks, 64).write.parquet(f"{work}/rejected")
    # the names of knowledge bases are folder names, which would be read as numbers where they look like some
    return spark.read.schema(index.schema).parquet(f"{work}/index").select(*INDEX_COLUMNS)


def verified_download_job(spark: SparkSession, root: str) -> DataFrame:
    """Fetches the remote store into a new mirror, keeping only files that pass their checksum."""
    t = Tables(spark, root)
    return download.verified_download(t.remote_store, t.cat_datasets, scratch_dir(spark, "mirror"))


def _saved_index(t: Tables) -> vector_index.VectorIndex:
    return vector_index.build_vector_index(index_embeddings(t.kb_chunks, 64), scratch_dir(t.spark, "vector-index"))


def ivf_knn_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest documents of every logged question, scoring under a quarter of its base."""
    t = Tables(spark, root)
    return vector_index.search(_saved_index(t), t.kb_queries, k=10, share=0.24)


def build_rag_prompts_job(spark: SparkSession, root: str) -> DataFrame:
    """A prompt for every logged question, with the five nearest texts of its base."""
    t = Tables(spark, root)
    return vector_index.build_prompts(_saved_index(t), t.kb_queries, k=5)


def hybrid_search_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten best documents of every logged question, by words and by meaning."""
    t = Tables(spark, root)
    return hybrid_search.hybrid_search(index_embeddings(t.kb_chunks, 64), t.kb_queries, k=10)


# ---------------------------------------------------------------- notifications


def parse_events_job(spark: SparkSession, root: str) -> DataFrame:
    return notifications.parse_events(Tables(spark, root).notifications)


def dedupe_events_job(spark: SparkSession, root: str) -> DataFrame:
    return ev.first_delivery(notifications.parse_events(Tables(spark, root).notifications))


def middle_event_id(t: Tables) -> str:
    """Id of the first event that arrived at or after the midpoint of the arrival times."""
    evs = notifications.parse_events(t.notifications)
    r = evs.agg(F.min("received_at").alias("lo"), F.max("received_at").alias("hi")).first()
    mid = r["lo"] + (r["hi"] - r["lo"]) / 2
    return evs.filter(F.col("received_at") >= F.lit(mid.isoformat(sep=" ")).cast("timestamp_ntz")).orderBy("seq").first()["id"]


def resume_events_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    x = middle_event_id(t)
    evs = notifications.parse_events(t.notifications)
    start = evs.filter(F.col("id") == x).agg(F.min("seq")).first()[0]
    return evs if start is None else evs.filter(F.col("seq") > start)


def event_listener_job(spark: SparkSession, root: str) -> DataFrame:
    """Streams the notifications through the listener, resuming after the middle event."""
    t = Tables(spark, root)
    work = scratch_dir(spark, "listener")
    return ev.run_listener(spark, t.path("notifications"), work, last_event_id=middle_event_id(t))


def _listened(spark: SparkSession, root: str) -> str:
    work = scratch_dir(spark, "events")
    ev.run_listener(spark, Tables(spark, root).path("notifications"), work)
    return f"{work}/events"


def event_counts_windowed_job(spark: SparkSession, root: str) -> DataFrame:
    events_path = _listened(spark, root)
    return ev.run_windowed_counts(spark, events_path, scratch_dir(spark, "counts"))


def member_arrival_stream_job(spark: SparkSession, root: str) -> DataFrame:
    events_path = _listened(spark, root)
    return ev.run_member_arrivals(spark, events_path, scratch_dir(spark, "arrivals"))


def member_delivery_wait_job(spark: SparkSession, root: str) -> DataFrame:
    """How long announced members wait for their first distribution, kept up to date by a stream."""
    return delivery.run_delivery_waits(spark, _listened(spark, root), scratch_dir(spark, "waits"))


def notification_member_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    deduped = ev.first_delivery(notifications.parse_events(t.notifications))
    return reports.notification_member_reconcile(deduped, t.series_members)


def event_lag_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.event_lag_quantiles(ev.first_delivery(notifications.parse_events(t.notifications)))


# ---------------------------------------------------------------- histories, traces and refreshed records


def rate_history_job(spark: SparkSession, root: str) -> DataFrame:
    return rates.rate_history(Tables(spark, root).series_rows)


def rate_volatility_job(spark: SparkSession, root: str) -> DataFrame:
    """Log returns of all series, and their volatility over 20 returns."""
    return rates.rate_volatility(rate_history_job(spark, root))


def rate_consensus_job(spark: SparkSession, root: str) -> DataFrame:
    """Rates that stray by more than 1% from what other datasets quote, and those that do not."""
    return rates.rate_consensus(rate_history_job(spark, root))


def rate_correlations_job(spark: SparkSession, root: str) -> DataFrame:
    """Correlations of all currency pairs with at least 20 shared days."""
    return rates.rate_correlations(rate_volatility_job(spark, root))


def distribution_versions_job(spark: SparkSession, root: str) -> DataFrame:
    return feed.distribution_versions(Tables(spark, root).change_feed)


def outdated_datasets_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lineage.outdated_datasets(t.dataset_edges, members.members_latest(t.series_members))


def update_batches_job(spark: SparkSession, root: str) -> DataFrame:
    """Data notifications of each dataset in batches that six quiet hours part, kept up to date by a stream."""
    return batches.run_update_batches(spark, _listened(spark, root), scratch_dir(spark, "batches"))


def report_source_trace_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return lineage.report_source_trace(t.attribute_edges, t.attribute_specs)


def index_settings_job(spark: SparkSession, root: str) -> DataFrame:
    return index_settings(Tables(spark, root).index_definitions)


def catalog_dataflows_job(spark: SparkSession, root: str) -> DataFrame:
    return governance.catalog_dataflows(Tables(spark, root).dataset_edges)


def infer_attributes_job(spark: SparkSession, root: str) -> DataFrame:
    return conformance.infer_attributes(Tables(spark, root).file_blobs)


def member_schema_conformance_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return conformance.member_schema_conformance(t.series_members, t.file_blobs, t.cat_datasets, t.payload_specs)


def mirror_freshness_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return reports.mirror_freshness(t.file_blobs, t.change_feed)


def refresh_catalog_records_job(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return records.refresh_records(t.cat_datasets, ev.first_delivery(notifications.parse_events(t.notifications)))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB SQL over the tables registered as views under their names. Each
# constant states what the job of the same name returns, with the same
# parameters chosen the same way; tests compare the two.

_BUSIEST = (
    "(SELECT m.catalog, m.dataset FROM series_members m JOIN "
    "(SELECT dataset FROM series_rows GROUP BY dataset ORDER BY count(*) DESC, dataset LIMIT 1) r ON m.dataset = r.dataset "
    "GROUP BY m.catalog, m.dataset ORDER BY count(DISTINCT m.identifier) DESC, m.catalog LIMIT 1)"
)
_SPAN = (
    "(SELECT lo, lo + CAST(floor(datediff('day', lo, hi) / 2) AS INTEGER) AS mid FROM "
    "(SELECT min(CAST(" + _dt("m.identifier") + " AS DATE)) AS lo, max(CAST(" + _dt("m.identifier") + " AS DATE)) AS hi "
    "FROM series_members m JOIN " + _BUSIEST + " b ON m.catalog = b.catalog AND m.dataset = b.dataset "
    "WHERE m.identifier IN (SELECT series_member FROM series_rows WHERE dataset = b.dataset)))"
)
_FEED_ROWS = """(
  WITH d AS (SELECT poll_id, polled_at, unnest(datasets) AS d, generate_subscripts(datasets, 1) - 1 AS dataset_pos FROM change_feed),
  x AS (SELECT poll_id, polled_at, dataset_pos, unnest(d.distributions) AS x, generate_subscripts(d.distributions, 1) - 1 AS dist_pos FROM d)
  SELECT poll_id, CAST(dataset_pos AS INTEGER) AS dataset_pos, CAST(dist_pos AS INTEGER) AS dist_pos, polled_at,
    x."key" AS distribution_key,
    CASE WHEN regexp_matches(x."values"[1], '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$')
      THEN try_strptime(x."values"[1], '%Y-%m-%dT%H:%M:%SZ') END AS last_modified,
    TRY_CAST(x."values"[2] AS BIGINT) AS size,
    x."values"[3] AS checksum,
    CASE WHEN strpos(x."values"[3], 'SHA-256=') > 0 THEN substr(string_split(x."values"[3], 'SHA-256=')[-1], 1, 44)
      ELSE substr(x."values"[3], 1, 44) END AS sha256,
    x."values"[4] AS catalog, x."values"[5] AS dataset, x."values"[6] AS series_member, x."values"[7] AS format,
    x."values"[8] AS storage, x."values"[9] AS version
  FROM x WHERE len(x."values") > 6)"""
_FEED_STATE = (
    "(SELECT catalog, dataset, series_member, format, "
    "concat_ws('/', catalog, 'datasets', dataset, 'datasetseries', series_member, 'distributions', format) AS url, "
    "size, sha256, last_modified, poll_id, checksum FROM (SELECT *, row_number() OVER (PARTITION BY catalog, dataset, series_member, format "
    "ORDER BY poll_id DESC, dataset_pos DESC, dist_pos DESC) AS _rn FROM " + _FEED_ROWS + ") WHERE _rn = 1)"
)
_LINKS = "(SELECT DISTINCT identifier AS product, unnest(dataset) AS ds FROM cat_products)"
_EVENTS = """(
  SELECT * FROM (
    SELECT seq, received_at,
      CASE WHEN json_exists(data, '$.metaData.id') THEN json_extract_string(data, '$.metaData.id') ELSE json_extract_string(data, '$.id') END AS id,
      CASE WHEN json_exists(data, '$.metaData.type') THEN json_extract_string(data, '$.metaData.type') ELSE json_extract_string(data, '$.type') END AS type,
      CASE WHEN json_exists(data, '$.metaData.timestamp') THEN json_extract_string(data, '$.metaData.timestamp') ELSE json_extract_string(data, '$.timestamp') END AS timestamp,
      json_extract_string(data, '$.metaData.catalog') AS catalog,
      json_extract_string(data, '$.metaData.dataset') AS dataset,
      json_extract_string(data, '$.metaData.seriesMember') AS series_member,
      json_extract_string(data, '$.metaData.distribution') AS distribution,
      json_extract_string(data, '$.metaData.product') AS product
    FROM notifications WHERE json_valid(data) AND regexp_matches(data, '^\\s*\\{'))
  WHERE type IS DISTINCT FROM 'HeartBeatNotification')"""
_DEDUPED = (
    "(SELECT seq, received_at, id, type, timestamp, catalog, dataset, series_member, distribution, product FROM "
    "(SELECT *, row_number() OVER (PARTITION BY id, type, timestamp ORDER BY seq) AS _rn FROM " + _EVENTS + ") WHERE _rn = 1)"
)
_NAMES = """(
  SELECT path, name, dot, rest, parts,
    (dot > 0 AND len(parts) = 3 AND parts[1] <> '' AND parts[2] <> '' AND strpos(rest, '.') = 0) AS valid
  FROM (SELECT path, name, strpos(name, '.') AS dot,
          CASE WHEN strpos(name, '.') > 0 THEN substr(name, strpos(name, '.') + 1) END AS rest,
          string_split(split_part(name, '.', 1), '__') AS parts
        FROM (SELECT path, regexp_extract(path, '[^/]*$') AS name FROM file_blobs)))"""
_FORMAT_LIST = ", ".join(f"'{f}'" for f in _FORMATS)

MEMBER_BY_LABEL_SQL = "SELECT DISTINCT catalog, dataset, member_uri, created_date FROM series_members WHERE identifier = 'sample'"

RESOLVE_FORMAT_SQL = (
    "SELECT catalog, dataset, formats, CASE WHEN len(formats) = 1 THEN formats[1] END AS chosen, "
    "CASE WHEN len(formats) = 1 THEN 'ok' ELSE 'ambiguous' END AS verdict FROM "
    "(SELECT catalog, dataset, list_sort(list_distinct(list(format))) AS formats FROM " + _FEED_ROWS + " GROUP BY catalog, dataset)"
)

SUBSCRIBED_MEMBERS_SQL = """
SELECT DISTINCT m.member_uri, m.identifier, m.dataset, m.catalog, m.created_date, m.from_date, m.to_date
FROM series_members m
WHERE EXISTS (SELECT 1 FROM cat_datasets d WHERE d.catalog = m.catalog AND d.identifier = m.dataset AND d.status = 'Subscribed')"""

SEARCH_PRODUCTS_SQL = """
SELECT identifier, title, array_to_string(region, ', ') AS region, array_to_string(category, ', ') AS category, status, description
FROM (SELECT DISTINCT * FROM cat_products WHERE catalog = 'common')
WHERE coalesce(regexp_matches(identifier, '(?i)fx|rates'), false) OR coalesce(regexp_matches(description, '(?i)fx|rates'), false)"""

SEARCH_DATASETS_SQL = """
SELECT identifier, title, array_to_string(region, ', ') AS region, array_to_string(category, ', ') AS category, description, status, dataset_type AS type
FROM (SELECT DISTINCT * FROM cat_datasets WHERE catalog = 'common')
WHERE (coalesce(regexp_matches(identifier, '(?i)fx|eqty'), false) OR coalesce(regexp_matches(description, '(?i)fx|eqty'), false))
  AND status = 'Available'"""

SEARCH_PRODUCT_DATASETS_SQL = (
    "SELECT product, ds AS dataset FROM " + _LINKS + " WHERE regexp_matches(ds, '(?i)fx|eqty') AND regexp_matches(product, '(?i)prod')"
)

BROWSE_CATALOG_SQL = (
    "SELECT DISTINCT * FROM ("
    "SELECT 'catalog' AS level, catalog, NULL::VARCHAR AS dataset, NULL::VARCHAR AS series_member, NULL::VARCHAR AS format FROM cat_datasets "
    "UNION ALL SELECT 'dataset', catalog, identifier, NULL, NULL FROM cat_datasets "
    "UNION ALL SELECT 'member', catalog, dataset, identifier, NULL FROM series_members "
    "UNION ALL SELECT 'distribution', catalog, dataset, series_member, format FROM " + _FEED_ROWS + ")"
)

LIST_ATTRIBUTES_SQL = """
WITH b AS (SELECT catalog, dataset FROM attribute_specs GROUP BY catalog, dataset ORDER BY count(*) DESC, catalog, dataset LIMIT 1),
r AS (SELECT DISTINCT a.* FROM attribute_specs a JOIN b ON a.catalog = b.catalog AND a.dataset = b.dataset)
SELECT CAST(row_number() OVER (ORDER BY "index" ASC NULLS LAST, identifier ASC NULLS FIRST, dataset NULLS FIRST, catalog NULLS FIRST,
  data_type NULLS FIRST, title NULLS FIRST, description NULLS FIRST, is_dataset_key NULLS FIRST, source_field_id NULLS FIRST,
  term NULLS FIRST, CAST(is_key_data_element AS VARCHAR) NULLS FIRST, publisher NULLS FIRST, application_id NULLS FIRST,
  available_from NULLS FIRST) AS INTEGER) AS rank,
  identifier, "index", data_type, title, description, is_dataset_key, source_field_id
FROM r"""

DATASETS_IN_PRODUCTS_SQL = (
    "SELECT DISTINCT dataset FROM (SELECT identifier AS dataset FROM cat_datasets WHERE catalog = 'common' AND lower(identifier) IN "
    "(SELECT lower(ds) FROM " + _LINKS + " WHERE product IN (SELECT identifier FROM cat_products WHERE catalog = 'common')) "
    "UNION ALL SELECT 'EXTRA_NAMED_DATASET')"
)

DESCRIBE_ENTITIES_SQL = (
    "SELECT r.identifier, r.title, r.description, r.status, r.dataset_type, r.modified_date, "
    "(SELECT min(l.product) FROM " + _LINKS + " l WHERE lower(l.ds) = lower(r.identifier)) AS first_product "
    "FROM (SELECT DISTINCT * FROM cat_datasets WHERE catalog = 'common') r"
)

_TIDY = "regexp_replace(regexp_replace(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'), ' +', ' ', 'g'), '/ +', '/', 'g')"

CLEAN_COLUMNS_SQL = (
    "SELECT identifier, catalog, " + _TIDY.format(x="title") + " AS title, " + _TIDY.format(x="description") + " AS description, "
    "list_transform(string_split(product, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS product, "
    "CASE WHEN is_restricted IS NULL THEN NULL ELSE upper(regexp_replace(is_restricted, '^\\s+|\\s+$', '', 'g')) NOT IN ('F', 'FALSE', '0', '') END AS is_restricted "
    "FROM (SELECT DISTINCT * FROM cat_datasets)"
)

MEMBERS_LATEST_SQL = """
SELECT catalog, dataset, identifier, c AS created_date FROM (
  SELECT *, row_number() OVER (PARTITION BY catalog, dataset ORDER BY c DESC, identifier DESC) AS _rn FROM (
    SELECT catalog, dataset, identifier, try_strptime(created_date, '%Y-%m-%dT%H:%M:%SZ') AS c FROM series_members
    WHERE regexp_matches(created_date, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$'))
  WHERE c IS NOT NULL)
WHERE _rn = 1"""

MEMBERS_IN_RANGE_SQL = (
    "SELECT DISTINCT catalog, dataset, identifier, t AS member_time FROM (SELECT catalog, dataset, identifier, "
    + _dt("identifier")
    + " AS t FROM series_members) WHERE t IS NOT NULL AND CAST(t AS DATE) BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'"
)

READ_SERIES_RANGE_SQL = (
    "SELECT r.* FROM series_rows r JOIN " + _BUSIEST + " b ON r.dataset = b.dataset "
    "WHERE r.series_member IN (SELECT m.identifier FROM series_members m, " + _SPAN + " s WHERE m.catalog = b.catalog AND m.dataset = b.dataset "
    "AND CAST(" + _dt("m.identifier") + " AS DATE) BETWEEN s.lo AND s.mid) "
    "AND ((r.fx_rate >= 1.0 AND r.source = 'VENUE_A') OR r.source IN ('VENUE_B', 'VENUE_C '))"
)

READ_SERIES_LATEST_SQL = (
    "SELECT r.* FROM series_rows r JOIN (SELECT l.* FROM (" + MEMBERS_LATEST_SQL + ") l JOIN " + _BUSIEST + " b "
    "ON l.catalog = b.catalog AND l.dataset = b.dataset) x ON r.dataset = x.dataset AND r.series_member = x.identifier"
)

READ_SERIES_LABEL_SQL = (
    "WITH b AS " + _BUSIEST + ", s AS " + _SPAN + ", lab AS (SELECT strftime(lo, '%Y-%m-%d') AS label, lo AS d FROM s), "
    "mine AS (SELECT m.identifier FROM series_members m JOIN b ON m.catalog = b.catalog AND m.dataset = b.dataset), "
    "exact AS (SELECT identifier FROM mine, lab WHERE identifier = lab.label), "
    "bydate AS (SELECT identifier FROM mine, lab WHERE CAST(" + _dt("identifier") + " AS DATE) = lab.d), "
    "chosen AS (SELECT identifier FROM exact UNION ALL SELECT identifier FROM bydate WHERE NOT EXISTS (SELECT 1 FROM exact)) "
    "SELECT r.* FROM series_rows r JOIN b ON r.dataset = b.dataset WHERE r.series_member IN (SELECT identifier FROM chosen)"
)

READ_AS_OF_SQL = (
    "WITH d AS (SELECT dataset, identifier, CAST(" + _dt("identifier") + " AS DATE) AS dd FROM series_members), "
    "c AS (SELECT dataset, identifier FROM (SELECT *, row_number() OVER (PARTITION BY dataset ORDER BY dd DESC, identifier DESC) AS _rn "
    "FROM d WHERE dd IS NOT NULL AND dd <= DATE '2024-06-30') WHERE _rn = 1) "
    "SELECT r.* FROM series_rows r JOIN c ON r.dataset = c.dataset AND r.series_member = c.identifier"
)

MEMBER_DIFF_SQL = (
    "WITH b AS " + _BUSIEST + ", two AS (SELECT DISTINCT m.identifier FROM series_members m JOIN b ON m.catalog = b.catalog AND m.dataset = b.dataset "
    "WHERE regexp_matches(m.identifier, '^\\d{8}$') ORDER BY m.identifier DESC LIMIT 2), "
    "p AS (SELECT max(identifier) AS new, min(identifier) AS old FROM two), "
    "cnt AS (SELECT currency_pair, instrument_name, fx_rate, bid, ask, source, "
    "count(*) FILTER (WHERE r.series_member = p.old) AS a, count(*) FILTER (WHERE r.series_member = p.new) AS n "
    "FROM series_rows r, b, p WHERE r.dataset = b.dataset AND r.series_member IN (p.old, p.new) "
    "GROUP BY currency_pair, instrument_name, fx_rate, bid, ask, source) "
    "SELECT currency_pair, instrument_name, fx_rate, bid, ask, source, CASE WHEN n > a THEN 'added' ELSE 'removed' END AS change, "
    "abs(n - a) AS count FROM cnt WHERE a <> n"
)

FILTER_DNF_SQL = """
SELECT * FROM series_rows
WHERE (currency_pair = 'VELTOM' AND fx_rate > 1.0) OR (bid IS NULL OR bid = 1.0) OR NOT coalesce(source IN ('VENUE_A', 'VENUE_B'), false)"""

SCAN_CHANGE_FEED_SQL = (
    "SELECT poll_id, dataset_pos, dist_pos, polled_at, distribution_key, last_modified, size, checksum, sha256, catalog, dataset, "
    "series_member, format, storage, version FROM " + _FEED_ROWS
)

FEED_STATE_SQL = "SELECT catalog, dataset, series_member, format, url, size, sha256, last_modified, poll_id FROM " + _FEED_STATE

ROUTE_NAMED_FILES_SQL = (
    "WITH fl AS (SELECT identifier AS dataset, catalog, bool_or(coalesce(is_raw_data, true)) AS is_raw FROM cat_datasets GROUP BY identifier, catalog) "
    "SELECT v.path, "
    "CASE WHEN v.valid AND fl.is_raw IS NOT NULL THEN v.parts[1] END AS dataset, "
    "CASE WHEN v.valid AND fl.is_raw IS NOT NULL THEN v.parts[2] END AS catalog, "
    "CASE WHEN v.valid AND fl.is_raw IS NOT NULL THEN v.parts[3] END AS series_member, "
    "CASE WHEN v.valid AND fl.is_raw IS NOT NULL THEN (CASE WHEN fl.is_raw AND v.rest NOT IN (" + _FORMAT_LIST + ") THEN 'raw' ELSE v.rest END) END AS format, "
    "CASE WHEN NOT v.valid THEN 'bad_name' WHEN fl.is_raw IS NULL THEN 'unknown_dataset' END AS reason "
    "FROM " + _NAMES + " v LEFT JOIN fl ON v.valid AND fl.dataset = v.parts[1] AND fl.catalog = v.parts[2]"
)

LIST_FILES_SQL = (
    "SELECT path, regexp_extract(path, '[^/]*$') AS name, "
    "CASE WHEN strpos(regexp_extract(path, '[^/]*$'), '.') > 0 THEN string_split(regexp_extract(path, '[^/]*$'), '.')[-1] ELSE '' END AS extension, "
    "size, modified_at FROM file_blobs"
)

DATASET_LINEAGE_SQL = """
WITH ends AS (SELECT source.dataset AS d FROM dataset_edges UNION ALL SELECT destination.dataset FROM dataset_edges),
dd AS (SELECT d FROM ends GROUP BY d ORDER BY count(*) DESC, d NULLS FIRST LIMIT 1),
nb AS (SELECT 'source' AS type, e.source.dataset AS ds, e.source.catalog AS cat FROM dataset_edges e, dd WHERE e.destination.dataset = dd.d
       UNION SELECT 'produced', e.destination.dataset, e.destination.catalog FROM dataset_edges e, dd WHERE e.source.dataset = dd.d),
k AS (SELECT identifier AS ds, catalog AS cat, bool_or(coalesce(status = 'Restricted', false)) AS restricted, max(title) AS title
      FROM cat_datasets GROUP BY identifier, catalog)
SELECT nb.type,
  CASE WHEN k.ds IS NOT NULL AND k.restricted THEN 'Access Restricted' ELSE nb.ds END AS dataset_identifier,
  CASE WHEN k.ds IS NULL OR k.restricted THEN 'Access Restricted' ELSE k.title END AS title,
  CASE WHEN k.ds IS NOT NULL AND k.restricted THEN 'Access Restricted' ELSE nb.cat END AS catalog
FROM nb LEFT JOIN k ON nb.ds = k.ds AND nb.cat = k.cat"""

ATTRIBUTE_LINEAGE_SQL = """
WITH t AS (SELECT target FROM attribute_edges WHERE target.entity_type = 'Dataset' AND target.data_space IS NOT NULL
           GROUP BY target ORDER BY count(*) DESC, target.entity_identifier, target.attribute_identifier, target.data_space LIMIT 1)
SELECT DISTINCT e.source.entity_type AS entity_type, e.source.entity_identifier AS entity_identifier,
  e.source.attribute_identifier AS attribute_identifier, e.source.data_space AS data_space
FROM attribute_edges e, t
WHERE e.target.entity_type = t.target.entity_type AND e.target.entity_identifier = t.target.entity_identifier
  AND e.target.attribute_identifier = t.target.attribute_identifier AND e.target.data_space = t.target.data_space"""

ATTRIBUTE_TERMS_SQL = """
SELECT catalog, dataset, regexp_replace(identifier, '^\\s+|\\s+$', '', 'g') AS attribute, term, bool_or(is_key_data_element) AS is_kde
FROM attribute_specs GROUP BY catalog, dataset, regexp_replace(identifier, '^\\s+|\\s+$', '', 'g'), term"""

_CLOSURE = """(
  WITH RECURSIVE e AS (SELECT DISTINCT source.dataset AS sd, source.catalog AS sc, destination.dataset AS dd, destination.catalog AS dc FROM dataset_edges),
  n AS (SELECT count(*) AS k FROM (SELECT sd, sc FROM e UNION SELECT dd, dc FROM e)),
  walk(nd, nc, ad, ac, hops) AS (
    SELECT dd, dc, sd, sc, 1 FROM e
    UNION
    SELECT w.nd, w.nc, e.sd, e.sc, w.hops + 1 FROM walk w JOIN e ON e.dd IS NOT DISTINCT FROM w.ad AND e.dc IS NOT DISTINCT FROM w.ac
    WHERE w.hops < (SELECT k FROM n))
  SELECT nd, nc, ad, ac, min(hops) AS hops FROM walk GROUP BY nd, nc, ad, ac)"""

LINEAGE_CLOSURE_SQL = (
    "SELECT nd AS dataset, nc AS catalog, ad AS ancestor_dataset, ac AS ancestor_catalog, CAST(hops AS INTEGER) AS hops FROM " + _CLOSURE
)

LINEAGE_IMPACT_SQL = (
    "SELECT ad AS dataset, ac AS catalog, "
    "count(DISTINCT CASE WHEN NOT (nd IS NOT DISTINCT FROM ad AND nc IS NOT DISTINCT FROM ac) THEN struct_pack(d := nd, c := nc) END) AS descendants, "
    "CAST(coalesce(max(CASE WHEN NOT (nd IS NOT DISTINCT FROM ad AND nc IS NOT DISTINCT FROM ac) THEN hops END), 0) AS INTEGER) AS depth "
    "FROM " + _CLOSURE + " GROUP BY ad, ac"
)

LINEAGE_CYCLES_SQL = (
    "WITH c AS " + _CLOSURE + ", m AS (SELECT a.nd, a.nc, a.ad, a.ac FROM c a JOIN c b ON a.nd IS NOT DISTINCT FROM b.ad "
    "AND a.nc IS NOT DISTINCT FROM b.ac AND a.ad IS NOT DISTINCT FROM b.nd AND a.ac IS NOT DISTINCT FROM b.nc), "
    "o AS (SELECT *, row_number() OVER (PARTITION BY nd, nc ORDER BY ad ASC NULLS FIRST, ac ASC NULLS FIRST) AS _rn, "
    "count(*) OVER (PARTITION BY nd, nc) AS size FROM m) "
    "SELECT nd AS dataset, nc AS catalog, ad AS component_dataset, ac AS component_catalog, size FROM o WHERE _rn = 1"
)

PUBLICATION_LAG_SQL = """
WITH m AS (SELECT DISTINCT catalog, dataset, identifier, created_date FROM series_members
           WHERE regexp_matches(identifier, '^\\d{8}$') AND try_strptime(identifier, '%Y%m%d') IS NOT NULL),
l AS (SELECT catalog, dataset,
        (epoch(try_strptime(created_date, '%Y-%m-%dT%H:%M:%SZ')) - epoch(try_strptime(identifier, '%Y%m%d'))) / 3600.0 AS lag
      FROM m WHERE regexp_matches(created_date, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}Z$'))
SELECT catalog, dataset, count(*) AS members, min(lag) AS min_lag_hours, quantile_disc(lag, 0.5) AS median_lag_hours,
  max(lag) AS max_lag_hours, count(*) FILTER (WHERE lag > 48) AS late_members
FROM l WHERE lag IS NOT NULL GROUP BY catalog, dataset"""

STALE_DATASETS_SQL = (
    "WITH ds AS (SELECT DISTINCT catalog, identifier AS dataset, lower(regexp_replace(frequency, '^\\s+|\\s+$', '', 'g')) AS frequency "
    "FROM cat_datasets WHERE lower(regexp_replace(frequency, '^\\s+|\\s+$', '', 'g')) IN ('daily', 'weekly', 'monthly')), "
    "last AS (SELECT catalog, dataset, max(d) AS last_member_date FROM (SELECT catalog, dataset, CAST(" + _dt("identifier") + " AS DATE) AS d "
    "FROM series_members) WHERE d <= DATE '2024-12-31' GROUP BY catalog, dataset) "
    "SELECT ds.catalog, ds.dataset, ds.frequency, l.last_member_date, CAST(DATE '2024-12-31' - l.last_member_date AS INTEGER) AS lag_days "
    "FROM ds LEFT JOIN last l ON ds.catalog = l.catalog AND ds.dataset = l.dataset "
    "WHERE l.last_member_date IS NULL OR (DATE '2024-12-31' - l.last_member_date) > "
    "CASE ds.frequency WHEN 'daily' THEN 3 WHEN 'weekly' THEN 7 ELSE 31 END"
)

MEMBER_GAPS_SQL = """
WITH daily AS (SELECT DISTINCT catalog, identifier AS dataset FROM cat_datasets WHERE lower(regexp_replace(frequency, '^\\s+|\\s+$', '', 'g')) = 'daily'),
dated AS (SELECT DISTINCT m.catalog, m.dataset, CAST(try_strptime(m.identifier, '%Y%m%d') AS DATE) AS d FROM series_members m
          JOIN daily y ON m.catalog = y.catalog AND m.dataset = y.dataset
          WHERE regexp_matches(m.identifier, '^\\d{8}$') AND try_strptime(m.identifier, '%Y%m%d') IS NOT NULL),
spans AS (SELECT catalog, dataset, min(d) AS lo, max(d) AS hi FROM dated GROUP BY catalog, dataset HAVING count(*) >= 2),
days AS (SELECT catalog, dataset, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS missing_date FROM spans)
SELECT catalog, dataset, missing_date FROM days
WHERE isodow(missing_date) BETWEEN 1 AND 5
  AND NOT EXISTS (SELECT 1 FROM dated WHERE dated.catalog = days.catalog AND dated.dataset = days.dataset AND dated.d = days.missing_date)"""

CATALOG_QUALITY_REPORT_SQL = (
    "WITH links AS (SELECT DISTINCT lower(ds) AS l FROM " + _LINKS + "), "
    "attrs AS (SELECT DISTINCT catalog, dataset FROM attribute_specs), "
    "r AS (SELECT d.*, (lk.l IS NOT NULL) AS linked, (a.dataset IS NOT NULL) AS has_attrs FROM cat_datasets d "
    "LEFT JOIN links lk ON lower(d.identifier) = lk.l LEFT JOIN attrs a ON a.catalog = d.catalog AND a.dataset = d.identifier) "
    "SELECT catalog, count(DISTINCT identifier) AS datasets, "
    "count(DISTINCT CASE WHEN title IS NULL OR regexp_replace(title, '^\\s+|\\s+$', '', 'g') = '' THEN identifier END) AS missing_title, "
    "count(DISTINCT CASE WHEN created_date IS NOT NULL AND " + _dt("created_date") + " IS NULL THEN identifier END) AS bad_created_date, "
    "count(DISTINCT CASE WHEN status IS NULL OR status NOT IN ('Available', 'Subscribed', 'Restricted', 'Unavailable') THEN identifier END) AS odd_status, "
    "count(DISTINCT CASE WHEN NOT linked THEN identifier END) AS unlinked, "
    "count(DISTINCT CASE WHEN NOT has_attrs THEN identifier END) AS no_attributes "
    "FROM r GROUP BY catalog"
)

PARSE_EVENTS_SQL = "SELECT * FROM " + _EVENTS

DEDUPE_EVENTS_SQL = "SELECT * FROM " + _DEDUPED

NOTIFICATION_MEMBER_RECONCILE_SQL = (
    "WITH a AS (SELECT DISTINCT catalog, dataset, series_member FROM " + _DEDUPED + " WHERE type = 'DatasetSeriesMemberCreated' "
    "AND catalog IS NOT NULL AND dataset IS NOT NULL AND series_member IS NOT NULL), "
    "l AS (SELECT DISTINCT catalog, dataset, identifier AS series_member FROM series_members) "
    "SELECT *, 'announced_only' AS status FROM (SELECT * FROM a EXCEPT SELECT * FROM l) "
    "UNION ALL SELECT *, 'listed_only' FROM (SELECT * FROM l EXCEPT SELECT * FROM a)"
)

def _chunked(size: int) -> str:
    """(path, parts, digest, part_digests) of every file at the chunk size, as DuckDB SQL."""
    return (
        "(WITH f AS (SELECT path, content, CAST(ceil(octet_length(content) / " + str(float(size)) + ") AS INTEGER) AS parts FROM file_blobs), "
        "c AS (SELECT f.path, t.i, sha256(from_hex(substring(hex(f.content), t.i * " + str(2 * size) + " + 1, " + str(2 * size) + "))) AS h "
        "FROM f, unnest(range(f.parts)) AS t(i)), "
        "g AS (SELECT path, string_agg(h, '' ORDER BY i) AS hs, list(to_base64(unhex(h)) ORDER BY i) AS pd FROM c GROUP BY path) "
        "SELECT f.path, f.parts, CASE WHEN f.parts <= 1 THEN to_base64(unhex(sha256(f.content))) "
        "ELSE to_base64(unhex(sha256(from_hex(g.hs)))) END AS digest, coalesce(g.pd, []::VARCHAR[]) AS part_digests "
        "FROM f LEFT JOIN g ON f.path = g.path)"
    )


BUILD_MANIFEST_SQL = (
    "WITH fl AS (SELECT catalog, identifier AS dataset, bool_or(coalesce(is_raw_data, true)) AS is_raw FROM cat_datasets GROUP BY catalog, identifier) "
    "SELECT v.path, concat_ws('/', v.parts[2], 'datasets', v.parts[1], 'datasetseries', v.parts[3], 'distributions', "
    "CASE WHEN coalesce(fl.is_raw, true) AND v.rest NOT IN (" + _FORMAT_LIST + ") THEN 'raw' ELSE v.rest END) AS url, "
    "f.modified_at AS mtime, d.digest AS sha256 "
    "FROM " + _NAMES + " v JOIN file_blobs f ON f.path = v.path JOIN " + _chunked(5 * 1024 * 1024) + " d ON d.path = v.path "
    "LEFT JOIN fl ON fl.catalog = v.parts[2] AND fl.dataset = v.parts[1] "
    "WHERE v.valid AND starts_with(v.path, 'common/')"
)

SYNC_DIFF_SQL = (
    "WITH l AS (" + BUILD_MANIFEST_SQL + "), r AS (SELECT url, sha256 FROM " + _FEED_STATE + " WHERE catalog = 'common') "
    "SELECT l.url, l.path, l.sha256 AS local_sha256, r.sha256 AS remote_sha256, CASE WHEN r.url IS NULL THEN 'new' ELSE 'changed' END AS label "
    "FROM l LEFT JOIN r ON l.url = r.url WHERE r.url IS NULL OR l.sha256 <> r.sha256"
)

CHUNKED_DIGEST_SQL = "SELECT * FROM " + _chunked(5 * 1024 * 1024)

DUPLICATE_CONTENT_FILES_SQL = (
    "SELECT to_base64(unhex(sha256(f.content))) AS digest, f.size, count(*) AS copies, list_sort(list(f.path)) AS paths, "
    "list_sort(list_distinct(list(CASE WHEN v.valid THEN v.parts[1] END))) AS datasets "
    "FROM file_blobs f JOIN " + _NAMES + " v ON v.path = f.path WHERE f.size > 0 GROUP BY f.content, f.size HAVING count(*) >= 2"
)

INDEX_EMBEDDINGS_SQL = """
SELECT knowledge_base, doc_uid, index_name, chunk_id, content, vector, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY knowledge_base, doc_uid ORDER BY loaded_at DESC) AS _rn
  FROM kb_chunks WHERE vector IS NOT NULL AND len(vector) = 64)
WHERE _rn = 1"""

PAYLOAD_QUALITY_SQL = """
WITH s AS (SELECT dataset, series_member, count(*) AS rows,
             count(*) FILTER (WHERE fx_rate IS NULL) AS null_rate_rows,
             count(*) FILTER (WHERE bid IS NULL OR ask IS NULL) AS no_quote_rows,
             count(*) FILTER (WHERE regexp_matches(series_member, '^\\d{8}$') AND date <> CAST(series_member AS INTEGER)) AS off_date_rows
           FROM series_rows GROUP BY dataset, series_member),
d AS (SELECT dataset, series_member, count(*) AS n FROM (SELECT DISTINCT * FROM series_rows) GROUP BY dataset, series_member)
SELECT s.dataset, s.series_member, s.rows, s.rows - d.n AS repeated_rows, null_rate_rows, no_quote_rows, off_date_rows
FROM s JOIN d ON s.dataset = d.dataset AND s.series_member = d.series_member"""

FEED_CHURN_SQL = (
    "WITH r AS (SELECT *, row_number() OVER w AS _n, lag(sha256) OVER w AS _prev FROM " + _FEED_ROWS + " "
    "WINDOW w AS (PARTITION BY catalog, dataset, series_member, format ORDER BY poll_id, dataset_pos, dist_pos)) "
    "SELECT catalog, strftime(polled_at, '%Y-%m') AS month, count(*) FILTER (WHERE _n = 1) AS first_reports, "
    "count(*) FILTER (WHERE _n > 1 AND _prev <> sha256) AS changed_reports, "
    "count(*) FILTER (WHERE _n > 1 AND NOT (_prev <> sha256)) AS unchanged_reports FROM r GROUP BY catalog, strftime(polled_at, '%Y-%m')"
)

NORMALIZE_DATES_SQL = (
    "WITH t AS (SELECT DISTINCT regexp_replace(x, '^\\s+|\\s+$', '', 'g') AS text FROM ("
    "SELECT created_date AS x FROM cat_datasets UNION ALL SELECT modified_date FROM cat_datasets "
    "UNION ALL SELECT release_date FROM cat_products UNION ALL SELECT available_from FROM attribute_specs "
    "UNION ALL SELECT identifier FROM series_members) WHERE x IS NOT NULL), "
    "p AS (SELECT text, " + _dt("text") + " AS ts FROM t) "
    "SELECT text, strftime(ts, '%Y-%m-%d') AS date_text, "
    "CASE WHEN strftime(ts, '%H:%M:%S') = '00:00:00' THEN strftime(ts, '%Y-%m-%d') ELSE strftime(ts, '%Y-%m-%dT%H:%M:%S') END AS member_text FROM p"
)

_TITLE_CASE = (
    "array_to_string(list_transform(regexp_extract_all({x}, '([A-Za-z]+|[^A-Za-z]+)', 1), "
    "lambda w: upper(substr(w, 1, 1)) || lower(substr(w, 2))), '')"
)
_LENIENT = "(CASE WHEN {x} IS NULL THEN NULL ELSE upper(regexp_replace({x}, '^\\s+|\\s+$', '', 'g')) NOT IN ('F', 'FALSE', '0', '') END)"


def _date_text(x: str) -> str:
    return "strftime(" + _dt(x) + ", '%Y-%m-%d')"


def _filled(x: str, default: str) -> str:
    return "coalesce(nullif(" + _TIDY.format(x=x) + ", ''), " + default + ")"


NORMALIZE_PRODUCTS_SQL = (
    "WITH n AS (SELECT *, replace(" + _TIDY.format(x="identifier") + ", ' ', '_') AS _id FROM (SELECT DISTINCT * FROM cat_products)), "
    "m AS (SELECT *, " + _filled("title", _TITLE_CASE.format(x="replace(_id, '_', ' ')")) + " AS _title FROM n) "
    "SELECT _id AS identifier, catalog, _title AS title, " + _filled("short_abstract", "_title") + " AS short_abstract, "
    + _filled("description", "_title") + " AS description, category, coalesce(region, ['Global']) AS region, "
    "coalesce(" + _LENIENT.format(x="is_active") + ", true) AS is_active, " + _date_text("release_date") + " AS release_date, "
    "status, dataset, tag FROM m"
)

NORMALIZE_DATASETS_SQL = (
    "WITH n AS (SELECT *, replace(" + _TIDY.format(x="identifier") + ", ' ', '_') AS _id FROM (SELECT DISTINCT * FROM cat_datasets)), "
    "m AS (SELECT *, " + _filled("title", _TITLE_CASE.format(x="replace(_id, '_', ' ')")) + " AS _title FROM n) "
    "SELECT _id AS identifier, catalog, _title AS title, " + _filled("description", "_title") + " AS description, "
    "list_transform(string_split(product, ','), lambda p: regexp_replace(p, '^\\s+|\\s+$', '', 'g')) AS product, "
    "status, dataset_type, is_raw_data, coalesce(delivery_channel, ['API']) AS delivery_channel, frequency, "
    + _date_text("created_date") + " AS created_date, " + _date_text("modified_date") + " AS modified_date, "
    + _LENIENT.format(x="is_restricted") + " AS is_restricted, "
    "CASE WHEN application_id IS NOT NULL THEN {'id': application_id, 'type': 'Application (SEAL)'} END AS application_id FROM m"
)

_CELL = "(CASE WHEN {x} = '' OR lower({x}) = 'nan' THEN NULL ELSE {x} END)"


def _cell(x: str) -> str:
    return _CELL.format(x=x)


def _flag(x: str) -> str:
    v = "lower(regexp_replace(" + _cell(x) + ", '^\\s+|\\s+$', '', 'g'))"
    return "(CASE WHEN " + v + " = 'yes' THEN true WHEN " + v + " = 'no' THEN false END)"


def _no_point_zero(x: str) -> str:
    return "regexp_replace(" + _cell(x) + ", '^(\\d+)\\.0$', '\\1')"


LOAD_REPORTS_SQL = (
    "WITH c AS (SELECT " + _cell("report_process_name") + " AS title, " + _cell("report_process_description") + " AS description, "
    + _cell("frequency") + " AS frequency, " + _cell("category") + " AS category, " + _cell("sub_category") + " AS sub_category, "
    + _cell("business_domain") + " AS business_domain, " + _cell("regulatory_designated") + " AS _reg, "
    + _flag("regulatory_designated") + " AS regulatory_related, " + _flag("bcbs_related") + " AS is_bcbs239_program, "
    + _flag("mnpi_indicator") + " AS mnpi_indicator, " + _cell("report_type") + " AS risk_stripe, " + _cell("tier_type") + " AS tier_designation, "
    + _no_point_zero("owner_node_name") + " AS _on, " + _cell("owner_node_type") + " AS _ot, "
    + _no_point_zero("publisher_node_name") + " AS _pn, " + _cell("publisher_node_type") + " AS _pt, "
    + _no_point_zero("publisher_node_identifier") + " AS _pi FROM report_sheet), "
    "d AS (SELECT *, "
    "CASE WHEN _on IS NOT NULL OR _ot IS NOT NULL THEN {'name': coalesce(_on, ''), 'type': coalesce(_ot, '')} END AS owner_node, "
    "CASE WHEN _pn IS NOT NULL OR _pt IS NOT NULL OR _pi IS NOT NULL THEN "
    "{'name': coalesce(_pn, ''), 'type': coalesce(_pt, ''), 'publisher_node_identifier': _pi} END AS publisher_node, "
    "list_filter([CASE WHEN title IS NULL THEN 'title' END, CASE WHEN description IS NULL THEN 'description' END, "
    "CASE WHEN frequency IS NULL THEN 'frequency' END, CASE WHEN category IS NULL THEN 'category' END, "
    "CASE WHEN sub_category IS NULL THEN 'sub_category' END, CASE WHEN business_domain IS NULL THEN 'business_domain' END, "
    "CASE WHEN _reg IS NULL THEN 'regulatory_related' END, "
    "CASE WHEN coalesce(_on, '') = '' OR coalesce(_ot, '') = '' THEN 'owner_node.name/type' END, "
    "CASE WHEN coalesce(_pn, '') = '' OR coalesce(_pt, '') = '' THEN 'publisher_node.name/type' END], lambda x: x IS NOT NULL) AS missing FROM c) "
    "SELECT title, description, frequency, category, sub_category, business_domain, regulatory_related, owner_node, publisher_node, "
    "is_bcbs239_program, mnpi_indicator, risk_stripe, tier_designation, missing, len(missing) = 0 AS valid FROM d"
)

DISTINCT_DIGESTS_APPROX_SQL = (
    "SELECT catalog, count(*) AS distributions, count(DISTINCT sha256) AS distinct_digests FROM " + _FEED_STATE + " "
    "WHERE coalesce(sha256, '') <> '' GROUP BY catalog"
)

_EVENT_TIME = (
    "(CASE WHEN regexp_matches(timestamp, '^\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}\\.\\d{3}Z$') "
    "THEN TRY_CAST(replace(replace(timestamp, 'T', ' '), 'Z', '') AS TIMESTAMP) "
    "WHEN regexp_matches(timestamp, '^\\d{4}-\\d{2}-\\d{2}$') THEN TRY_CAST(timestamp AS TIMESTAMP) END)"
)

EVENT_COUNTS_WINDOWED_SQL = (
    "SELECT catalog, type, date_trunc('hour', t) AS window_start, count(*) AS events, min(t) AS first_event, max(t) AS last_event "
    "FROM (SELECT catalog, type, " + _EVENT_TIME + " AS t FROM " + _DEDUPED + ") WHERE t IS NOT NULL GROUP BY catalog, type, date_trunc('hour', t)"
)

MEMBER_ARRIVAL_STREAM_SQL = (
    "SELECT catalog, dataset, series_member, t AS event_time, n AS announcements FROM ("
    "SELECT catalog, dataset, series_member, t, count(*) OVER w AS n, "
    "row_number() OVER (PARTITION BY catalog, dataset ORDER BY t DESC NULLS LAST, seq DESC) AS _rn FROM ("
    "SELECT catalog, dataset, series_member, seq, " + _EVENT_TIME + " AS t FROM " + _DEDUPED + " "
    "WHERE type = 'DatasetSeriesMemberCreated' AND catalog IS NOT NULL AND dataset IS NOT NULL AND series_member IS NOT NULL) "
    "WINDOW w AS (PARTITION BY catalog, dataset)) WHERE _rn = 1"
)

_RESUME_AFTER = (
    "(SELECT min(seq) FROM " + _EVENTS + " WHERE id = (SELECT id FROM " + _EVENTS + " WHERE received_at >= "
    "(SELECT make_timestamp(CAST((epoch_us(min(received_at)) + epoch_us(max(received_at))) / 2 AS BIGINT)) FROM " + _EVENTS + ") "
    "ORDER BY seq LIMIT 1))"
)

RESUME_EVENTS_SQL = "SELECT * FROM " + _EVENTS + " WHERE seq > coalesce(" + _RESUME_AFTER + ", -1)"

EVENT_LISTENER_SQL = "SELECT * FROM " + _DEDUPED + " WHERE seq > coalesce(" + _RESUME_AFTER + ", -1)"

SYNC_STATUS_REPORT_SQL = (
    "WITH fl AS (SELECT catalog, identifier AS dataset, bool_or(coalesce(is_raw_data, true)) AS is_raw FROM cat_datasets GROUP BY catalog, identifier), "
    "l AS (SELECT DISTINCT v.path, concat_ws('/', v.parts[2], 'datasets', v.parts[1], 'datasetseries', v.parts[3], 'distributions', "
    "CASE WHEN coalesce(fl.is_raw, true) AND v.rest NOT IN (" + _FORMAT_LIST + ") THEN 'raw' ELSE v.rest END) AS url, d.digest AS sha256 "
    "FROM " + _NAMES + " v JOIN " + _chunked(5 * 1024 * 1024) + " d ON d.path = v.path "
    "LEFT JOIN fl ON fl.catalog = v.parts[2] AND fl.dataset = v.parts[1] "
    "WHERE v.valid AND split_part(v.path, '/', 1) IN (SELECT catalog FROM cat_datasets)), "
    "r AS (SELECT url, sha256 FROM " + _FEED_STATE + "), "
    "j AS (SELECT coalesce(l.url, r.url) AS url, l.url IS NOT NULL AS hl, r.url IS NOT NULL AS hr, l.sha256 AS ls, r.sha256 AS rs "
    "FROM l FULL OUTER JOIN r ON l.url = r.url) "
    "SELECT split_part(url, '/', 1) AS catalog, split_part(url, '/', 3) AS dataset, "
    "count(*) FILTER (WHERE hl AND hr AND ls IS NOT DISTINCT FROM rs) AS in_sync, "
    "count(*) FILTER (WHERE hl AND hr AND ls IS DISTINCT FROM rs) AS changed, "
    "count(*) FILTER (WHERE hl AND NOT hr) AS local_only, count(*) FILTER (WHERE hr AND NOT hl) AS remote_only "
    "FROM j GROUP BY split_part(url, '/', 1), split_part(url, '/', 3)"
)

COPY_RECORDS_SQL = """
WITH r AS (SELECT DISTINCT identifier, catalog, title, description, status, created_date, modified_date FROM cat_datasets),
c AS (SELECT identifier, 'common' AS catalog, title, description, status, created_date, modified_date FROM r WHERE catalog = 'markets_core')
SELECT * FROM r WHERE NOT (catalog = 'common' AND identifier IN (SELECT identifier FROM c))
UNION ALL SELECT * FROM c"""

_ATTR_CLOSURE = """(
  WITH RECURSIVE e AS (SELECT DISTINCT source AS s, target AS t FROM attribute_edges),
  n AS (SELECT count(*) AS k FROM (SELECT s FROM e UNION SELECT t FROM e)),
  walk(nd, ad, hops) AS (
    SELECT t, s, 1 FROM e
    UNION
    SELECT w.nd, e.s, w.hops + 1 FROM walk w JOIN e ON e.t IS NOT DISTINCT FROM w.ad WHERE w.hops < (SELECT k FROM n))
  SELECT nd, ad, min(hops) AS hops FROM walk GROUP BY nd, ad)"""

ATTRIBUTE_LINEAGE_CLOSURE_SQL = (
    "SELECT nd.entity_type AS entity_type, nd.entity_identifier AS entity_identifier, nd.attribute_identifier AS attribute_identifier, "
    "nd.data_space AS data_space, ad.entity_type AS source_entity_type, ad.entity_identifier AS source_entity_identifier, "
    "ad.attribute_identifier AS source_attribute_identifier, ad.data_space AS source_data_space, CAST(hops AS INTEGER) AS hops FROM " + _ATTR_CLOSURE
)

_HOME_DATASETS = (
    "(SELECT DISTINCT identifier AS dataset FROM cat_datasets WHERE catalog = 'common' AND lower(identifier) IN "
    "(SELECT lower(ds) FROM " + _LINKS + " WHERE product IN (SELECT identifier FROM cat_products WHERE catalog = 'common')))"
)

SYNC_APPLY_SQL = "SELECT url, path, true AS success, NULL::VARCHAR AS error FROM (" + SYNC_DIFF_SQL + ")"

SYNC_UPLOAD_SQL = (
    "WITH l AS (SELECT * FROM (" + BUILD_MANIFEST_SQL + ") m WHERE split_part(m.path, '/', 2) IN (SELECT dataset FROM " + _HOME_DATASETS + ")), "
    "r AS (SELECT url, sha256 FROM " + _FEED_STATE + " WHERE catalog = 'common' AND dataset IN (SELECT dataset FROM " + _HOME_DATASETS + ")) "
    "SELECT l.url, l.path, true AS success, NULL::VARCHAR AS error FROM l LEFT JOIN r ON l.url = r.url WHERE r.url IS NULL OR l.sha256 <> r.sha256"
)

_MIRROR_BUSIEST = (
    "(SELECT parts[2] AS catalog, parts[1] AS dataset FROM " + _NAMES + " WHERE valid GROUP BY parts[2], parts[1] "
    "ORDER BY count(*) DESC, parts[2], parts[1] LIMIT 1)"
)

EXPORT_MEMBERS_SQL = (
    "WITH b AS " + _MIRROR_BUSIEST + ", "
    "fl AS (SELECT identifier AS dataset, catalog, bool_or(coalesce(is_raw_data, true)) AS is_raw FROM cat_datasets GROUP BY identifier, catalog), "
    "sel AS (SELECT DISTINCT m.identifier FROM series_members m JOIN b ON m.catalog = b.catalog AND m.dataset = b.dataset "
    "WHERE " + _dt("m.identifier") + " IS NOT NULL), "
    "src AS (SELECT v.path, v.name, v.parts[3] AS member FROM " + _NAMES + " v JOIN b ON v.parts[1] = b.dataset AND v.parts[2] = b.catalog "
    "JOIN fl ON fl.dataset = v.parts[1] AND fl.catalog = v.parts[2] "
    "WHERE v.valid AND (CASE WHEN fl.is_raw AND v.rest NOT IN (" + _FORMAT_LIST + ") THEN 'raw' ELSE v.rest END) = 'csv' "
    "AND v.parts[3] IN (SELECT identifier FROM sel)), "
    "t AS (SELECT path, concat_ws('/', (SELECT catalog FROM b), (SELECT dataset FROM b), member, "
    "CASE WHEN regexp_matches(name, '^(.+)(\\.[^.]*)$') THEN regexp_replace(regexp_extract(name, '^(.+)(\\.[^.]*)$', 1), '[^A-Za-z0-9_\\-]', '_', 'g') "
    "|| regexp_extract(name, '^(.+)(\\.[^.]*)$', 2) ELSE regexp_replace(name, '[^A-Za-z0-9_\\-]', '_', 'g') END) AS target FROM src) "
    "SELECT path, target, CASE WHEN count(*) OVER (PARTITION BY target) > 1 THEN 'error' ELSE 'copied' END AS status, "
    "CASE WHEN count(*) OVER (PARTITION BY target) > 1 THEN 'collision' END AS error FROM t"
)

_INGEST_FILES = (
    "(SELECT path, split_part(path, '/', 1) || '/' || split_part(path, '/', 2) AS folder, "
    "split_part(path, '/', 2) || '__' || array_to_string(string_split(path, '/')[3:], '__') AS flat "
    "FROM file_blobs WHERE len(string_split(path, '/')) > 2)"
)
_INGEST_ROWS = (
    "(SELECT path, folder, flat, "
    "CASE WHEN regexp_matches(flat, '^(.*)\\.([^.]*)$') THEN regexp_extract(flat, '^(.*)\\.([^.]*)$', 1) ELSE flat END AS series_member, "
    "CASE WHEN regexp_matches(flat, '^(.*)\\.([^.]*)$') AND lower(regexp_extract(flat, '^(.*)\\.([^.]*)$', 2)) IN (" + _FORMAT_LIST + ") "
    "THEN lower(regexp_extract(flat, '^(.*)\\.([^.]*)$', 2)) ELSE 'raw' END AS format FROM " + _INGEST_FILES + ")"
)

INGEST_DIRECTORY_SQL = (
    "WITH r AS " + _INGEST_ROWS + ", "
    "f AS (SELECT folder FROM r GROUP BY folder HAVING count(*) FILTER (WHERE format = 'raw') <= 1 ORDER BY count(*) DESC, folder LIMIT 1) "
    "SELECT path, split_part(folder, '/', 2) AS dataset, split_part(folder, '/', 1) AS catalog, series_member, format "
    "FROM r WHERE folder = (SELECT folder FROM f)"
)

PUBLISH_SERIES_MEMBERS_SQL = (
    "WITH p AS (SELECT DISTINCT dataset, CASE WHEN series_member = 'latest' THEN '20250102' ELSE series_member END AS identifier FROM series_rows), "
    "pub AS (SELECT 'common/datasets/' || dataset || '/datasetseries/' || identifier AS member_uri, identifier, dataset, 'common' AS catalog, "
    "'2025-01-02T09:30:00Z' AS created_date, '2025-01-02' AS from_date, '2199-12-31' AS to_date FROM p) "
    "SELECT * FROM (SELECT DISTINCT member_uri, identifier, dataset, catalog, created_date, from_date, to_date FROM series_members) "
    "WHERE member_uri NOT IN (SELECT member_uri FROM pub) UNION ALL SELECT * FROM pub"
)

DELETE_MEMBERS_SQL = (
    "SELECT DISTINCT member_uri, identifier, dataset, catalog, created_date, from_date, to_date FROM series_members "
    "WHERE NOT ((catalog, dataset) IN (SELECT (catalog, dataset) FROM " + _BUSIEST + "))"
)


_VERIFY = (
    "(WITH v AS (SELECT f.path, f.content, v.parts, v.rest FROM " + _NAMES + " v JOIN file_blobs f ON f.path = v.path WHERE v.valid), "
    "s AS (SELECT catalog, dataset, series_member, format, coalesce(checksum, '') AS cs FROM " + _FEED_STATE + "), "
    "g AS (SELECT DISTINCT catalog, identifier AS dataset FROM (SELECT catalog, identifier, unnest(delivery_channel) AS ch FROM cat_datasets) "
    "WHERE lower(trim(ch)) = 'glue'), "
    "j AS (SELECT v.path, v.content, s.cs, g.dataset IS NOT NULL AS glue, s.cs = '' AS empty, "
    "regexp_extract(s.cs, '^([^=]*)=', 1) AS algorithm, regexp_extract(s.cs, '^[^=]*=(.*)$', 1) AS value "
    "FROM v JOIN s ON s.dataset = v.parts[1] AND s.catalog = v.parts[2] AND s.series_member = v.parts[3] "
    "AND s.format = v.rest "
    "LEFT JOIN g ON g.catalog = v.parts[2] AND g.dataset = v.parts[1]), "
    "k AS (SELECT path, algorithm, regexp_replace(value, '-\\d+$', '') AS expected, regexp_matches(value, '-\\d+$') AS multi, glue, empty, "
    "CASE algorithm WHEN 'SHA-256' THEN unhex(sha256(content)) WHEN 'SHA-1' THEN unhex(sha1(content)) WHEN 'MD5' THEN unhex(md5(content)) END AS d "
    "FROM j) "
    "SELECT path, algorithm, expected, "
    "CASE WHEN empty OR algorithm NOT IN ('SHA-256', 'SHA-1', 'MD5', 'CRC32', 'CRC32C', 'CRC64NVME') THEN NULL "
    "WHEN multi THEN to_base64(CASE algorithm WHEN 'SHA-256' THEN unhex(sha256(d)) WHEN 'SHA-1' THEN unhex(sha1(d)) WHEN 'MD5' THEN unhex(md5(d)) END) "
    "ELSE to_base64(d) END AS computed, "
    "CASE WHEN empty AND glue THEN 'skipped' WHEN empty THEN 'missing' "
    "WHEN algorithm NOT IN ('SHA-256', 'SHA-1', 'MD5', 'CRC32', 'CRC32C', 'CRC64NVME') THEN 'unsupported' "
    "WHEN (CASE WHEN multi THEN to_base64(CASE algorithm WHEN 'SHA-256' THEN unhex(sha256(d)) WHEN 'SHA-1' THEN unhex(sha1(d)) "
    "WHEN 'MD5' THEN unhex(md5(d)) END) ELSE to_base64(d) END) = expected THEN 'ok' ELSE 'mismatch' END AS status FROM k)"
)

# Checksums in the feed use SHA-256, SHA-1 or MD5; DuckDB has no CRC32C or CRC64/NVME to state the other algorithms.
VERIFY_CHECKSUMS_SQL = "SELECT * FROM " + _VERIFY

DATASET_HEALTH_SUMMARY_SQL = (
    "WITH ds AS (SELECT DISTINCT catalog, identifier AS dataset FROM cat_datasets), "
    "m AS (SELECT catalog, dataset, count(DISTINCT identifier) AS members, min(CAST(" + _dt("identifier") + " AS DATE)) AS lo, "
    "max(CAST(" + _dt("identifier") + " AS DATE)) AS hi FROM series_members GROUP BY catalog, dataset), "
    "l AS (" + MEMBERS_LATEST_SQL + "), "
    "fm AS (SELECT catalog, dataset, list_sort(list_distinct(list(format))) AS formats FROM " + _FEED_STATE + " GROUP BY catalog, dataset), "
    "fs AS (SELECT parts[2] AS catalog, parts[1] AS dataset, count(*) AS files, sum(f.size) AS bytes FROM " + _NAMES + " v "
    "JOIN file_blobs f ON f.path = v.path WHERE v.valid GROUP BY parts[2], parts[1]), "
    "cf AS (SELECT split_part(regexp_extract(path, '[^/]*$'), '__', 2) AS catalog, split_part(regexp_extract(path, '[^/]*$'), '__', 1) AS dataset, "
    "count(*) AS failures FROM " + _VERIFY + " WHERE status IN ('mismatch', 'missing', 'unsupported') GROUP BY 1, 2) "
    "SELECT ds.catalog, ds.dataset, coalesce(m.members, 0) AS members, m.lo AS first_member_date, m.hi AS last_member_date, "
    "l.identifier AS latest_member, coalesce(fm.formats, []::VARCHAR[]) AS formats, coalesce(fs.files, 0) AS files, "
    "coalesce(fs.bytes, 0) AS bytes, coalesce(cf.failures, 0) AS checksum_failures FROM ds "
    "LEFT JOIN m ON m.catalog = ds.catalog AND m.dataset = ds.dataset LEFT JOIN l ON l.catalog = ds.catalog AND l.dataset = ds.dataset "
    "LEFT JOIN fm ON fm.catalog = ds.catalog AND fm.dataset = ds.dataset LEFT JOIN fs ON fs.catalog = ds.catalog AND fs.dataset = ds.dataset "
    "LEFT JOIN cf ON cf.catalog = ds.catalog AND cf.dataset = ds.dataset"
)

EVENT_LAG_QUANTILES_SQL = (
    "WITH e AS (SELECT type, (epoch_us(received_at) - epoch_us(" + _EVENT_TIME + ")) / 1000000.0 AS lag FROM " + _DEDUPED + "), "
    "g AS (SELECT type, count(*) AS n, min(lag) AS min_lag, max(lag) AS max_lag, list_sort(list(lag)) AS s FROM e WHERE lag IS NOT NULL GROUP BY type) "
    "SELECT type, n AS events, min_lag, max_lag, s[CAST(ceil(0.5 * n) AS INTEGER)] AS p50, s[CAST(ceil(0.9 * n) AS INTEGER)] AS p90, "
    "s[CAST(ceil(0.99 * n) AS INTEGER)] AS p99 FROM g"
)

SCAN_BINARY_FILES_SQL = (
    "WITH d AS (SELECT parts[1] AS dataset, parts[2] AS catalog, parts[3] AS member, rest AS ext FROM " + _NAMES + " WHERE valid "
    "GROUP BY parts[1], parts[2], parts[3], rest ORDER BY count(*) DESC, parts[1], parts[2], parts[3], rest LIMIT 1) "
    "SELECT f.path, f.size, f.content FROM " + _NAMES + " v JOIN d ON v.parts[1] = d.dataset AND v.parts[2] = d.catalog "
    "AND v.parts[3] = d.member AND v.rest = d.ext JOIN file_blobs f ON f.path = v.path WHERE v.valid"
)

FLATTEN_RECORDS_SQL = (
    "SELECT title, description, frequency, category, sub_category, business_domain, regulatory_related, "
    "owner_node.name AS \"owner_node.name\", owner_node.type AS \"owner_node.type\", publisher_node.name AS \"publisher_node.name\", "
    "publisher_node.type AS \"publisher_node.type\", publisher_node.publisher_node_identifier AS \"publisher_node.publisher_node_identifier\", "
    "is_bcbs239_program, mnpi_indicator, risk_stripe, tier_designation, missing, valid FROM (" + LOAD_REPORTS_SQL + ")"
)

# Columns of the dataset records, in table order, as the camelCase export writes them.
_DATASET_COLUMNS = [
    "identifier", "catalog", "title", "description", "category", "region", "product", "status", "dataset_type", "is_raw_data",
    "delivery_channel", "frequency", "created_date", "modified_date", "owners", "application_id", "is_restricted",
]

RECASE_RECORDS_SQL = (
    "SELECT identifier, catalog, CAST(json_merge_patch('{}', to_json({"
    + ", ".join(f"'{normalize.camel_key(c)}': {c}" for c in _DATASET_COLUMNS)
    + "})) AS VARCHAR) AS json FROM (SELECT DISTINCT * FROM cat_datasets)"
)

_ATTRIBUTE_SPEC_COLUMNS = [
    "dataset", "catalog", "identifier", "index", "data_type", "title", "description", "is_dataset_key", "source_field_id", "term",
    "is_key_data_element", "publisher", "application_id", "available_from",
]
_TYPE_NAME = (
    "(CASE WHEN data_type IS NULL THEN 'String' ELSE (SELECT CASE WHEN t = 'Datetime' THEN 'Timestamp' "
    "WHEN t IN ('String', 'Boolean', 'Decimal', 'Float', 'Double', 'Timestamp', 'Date', 'Binary', 'Long', 'Integer', 'Short', 'Byte') "
    "THEN t END FROM (SELECT upper(substr(n, 1, 1)) || lower(substr(n, 2)) AS t FROM "
    "(SELECT string_split(regexp_replace(data_type, '^\\s+|\\s+$', '', 'g'), '.')[-1] AS n))) END)"
)

NORMALIZE_ATTRIBUTES_SQL = (
    "WITH n AS (SELECT *, replace(" + _TIDY.format(x="identifier") + ", ' ', '_') AS _id FROM (SELECT DISTINCT * FROM attribute_specs)), "
    "m AS (SELECT *, " + _filled("title", _TITLE_CASE.format(x="replace(_id, '_', ' ')")) + " AS _title, " + _TYPE_NAME + " AS _type FROM n) "
    "SELECT catalog, dataset, _id AS identifier, coalesce(\"index\", CAST(row_number() OVER (PARTITION BY catalog, dataset ORDER BY _id NULLS FIRST, "
    + ", ".join(f"CAST(\"{c}\" AS VARCHAR) NULLS FIRST" for c in _ATTRIBUTE_SPEC_COLUMNS)
    + ") - 1 AS INTEGER)) AS \"index\", _type AS data_type, _title AS title, " + _filled("description", "_title") + " AS description, "
    "coalesce(" + _LENIENT.format(x="is_dataset_key") + ", false) AS is_dataset_key, "
    "coalesce(nullif(replace(" + _TIDY.format(x="source_field_id") + ", ' ', '_'), ''), _id) AS source_field_id, "
    + _date_text("available_from") + " AS available_from, _type IS NULL AS rejected FROM m"
)

CATALOG_DATAFLOWS_SQL = """
WITH tidied AS (
  SELECT DISTINCT regexp_replace(regexp_replace(trim(source.catalog), ' +', ' ', 'g'), '/ +', '/', 'g') AS provider,
    regexp_replace(regexp_replace(trim(destination.catalog), ' +', ' ', 'g'), '/ +', '/', 'g') AS consumer,
    regexp_replace(regexp_replace(trim(source.dataset), ' +', ' ', 'g'), '/ +', '/', 'g') AS dataset
  FROM dataset_edges),
numbered AS (
  SELECT *, (row_number() OVER (PARTITION BY provider, consumer ORDER BY dataset) - 1) // 100 + 1 AS record
  FROM tidied WHERE provider <> '' AND consumer <> '' AND dataset <> '' AND provider <> consumer)
SELECT provider, consumer, record, list(dataset ORDER BY dataset) AS datasets FROM numbered GROUP BY ALL"""
