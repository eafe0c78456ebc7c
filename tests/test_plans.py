"""Physical plans: filters reach the Parquet scan and relational jobs stay out of Python."""

import os
import re

import pytest

from serieslake import jobs

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInArrow", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_member_read_pushes_members_and_filters(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        text = plan(jobs.read_series_range_job(spark, os.path.join(data_dir, "sf0.01")))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "PushedFilters: [IsNotNull(dataset), EqualTo(dataset," in text
    assert "In(series_member, [" in text
    # the whole filter, with the bound that keeps NaN out
    assert "Or(And(And(GreaterThanOrEqual(fx_rate,1.0),LessThanOrEqual(fx_rate,Infinity)),EqualTo(source,VENUE_A)),In(source, [VENUE_B" in text


def test_projection_prunes_columns(spark, data_dir):
    from serieslake.sources.files import list_files
    from serieslake.tables import Tables

    text = plan(list_files(Tables(spark, os.path.join(data_dir, "sf0.01")).file_blobs, "common"))
    assert "ReadSchema: struct<path:string,size:bigint,modified_at:timestamp_ntz>" in text


@pytest.mark.parametrize(
    "job",
    [
        "filter_dnf_job", "members_latest_job", "members_in_range_job", "subscribed_members_job", "resolve_format_job",
        "search_datasets_job", "describe_entities_job", "datasets_in_products_job", "dataset_lineage_job", "attribute_terms_job",
        "clean_columns_job", "normalize_products_job", "normalize_datasets_job", "normalize_attributes_job", "normalize_dates_job",
        "recase_records_job", "feed_state_job", "route_named_files_job", "build_manifest_job", "sync_diff_job", "read_as_of_job",
        "payload_quality_job", "scan_csv_files_job", "scan_json_files_job", "parse_events_job", "dedupe_events_job",
    ],
)
def test_relational_jobs_have_no_python(spark, data_dir, job):
    text = plan(getattr(jobs, job)(spark, os.path.join(data_dir, "sf0.01")))
    assert not any(node in text for node in PYTHON_NODES), job


def test_aggregates_combine_map_side(spark, data_dir):
    text = plan(jobs.members_latest_job(spark, os.path.join(data_dir, "sf0.01")))
    assert text.count("HashAggregate") >= 2 or "ObjectHashAggregate" in text or "SortAggregate" in text
