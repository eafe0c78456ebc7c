"""Paged JSON listing responses concatenated into one table.

A page is JSON text with a ``resources`` list of record objects and scalar
fields such as ``totalCount``. Records keep their (page, position) order
key; scalars are taken from the first page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PAGE = "resources array<struct<identifier: string, catalog: string, title: string, status: string>>, totalCount bigint"


def scan_listing_pages(pages: DataFrame) -> DataFrame:
    """One row per record of every page (input: page int, text string), with the first page's total count."""
    parsed = pages.select(F.col("page").cast("int").alias("page"), F.from_json("text", _PAGE).alias("_p"))
    first = parsed.agg(F.min(F.struct("page", F.col("_p.totalCount").alias("total"))).alias("_f")).first()["_f"]
    total = None if first is None else first["total"]
    rows = parsed.select("page", F.posexplode("_p.resources").alias("position", "_r"))
    return rows.select(
        "page",
        F.col("position").cast("int").alias("position"),
        F.col("_r.identifier").alias("identifier"),
        F.col("_r.catalog").alias("catalog"),
        F.col("_r.title").alias("title"),
        F.col("_r.status").alias("status"),
        F.lit(total).cast("bigint").alias("total_count"),
    )
