"""Access to the catalog's Parquet tables in one folder.

Each table is ``<root>/<name>.parquet`` (a file or a folder of part files).
Reads are lazy, so projections and filters of the jobs reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "cat_products",
    "cat_datasets",
    "series_members",
    "change_feed",
    "file_blobs",
    "series_rows",
    "notifications",
    "dataset_edges",
    "attribute_specs",
    "attribute_edges",
    "kb_chunks",
    "kb_queries",
    "index_definitions",
    "remote_store",
    "payload_specs",
    "report_sheet",
)


class Tables:
    """Lazy loader for the tables of one catalog folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return self.load(name)
        raise AttributeError(name)


def key_frame(spark: SparkSession, keys, column: str) -> DataFrame:
    """A one-column DataFrame of keys from a list, or the named column of a DataFrame.

    Lets a job take a key set of any size: a list for a few keys, a
    DataFrame (joined, never collected) for many.
    """
    if isinstance(keys, DataFrame):
        return keys.select(keys[keys.columns[0]].alias(column) if column not in keys.columns else keys[column])
    return spark.createDataFrame([(k,) for k in keys], f"{column} string")
