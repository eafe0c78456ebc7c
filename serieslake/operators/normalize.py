"""Cleaning and normalising catalog records as DataFrame jobs.

Each job maps a table of raw records to a table of tidy ones with built-in
expressions only: text tidying, lenient flags, fixed-pattern dates, default
values and list splitting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.dates import date_text, member_text
from serieslake.functions.text import blank_to_null, capitalize_first, capitalize_runs, lenient_bool, split_list, strip_ws, tidy

# Attribute types the catalog declares; 'Datetime' is an alias of 'Timestamp'.
ATTRIBUTE_TYPES = (
    "String", "Boolean", "Decimal", "Float", "Double", "Timestamp", "Date", "Binary", "Long", "Integer", "Short", "Byte",
)


def clean_columns(cat_datasets: DataFrame) -> DataFrame:
    """Tidy title and description, split the product list, read the restricted flag leniently."""
    rows = cat_datasets.distinct()
    return rows.select(
        "identifier",
        "catalog",
        tidy("title").alias("title"),
        tidy("description").alias("description"),
        split_list("product").alias("product"),
        lenient_bool("is_restricted").alias("is_restricted"),
    )


def normalize_dates(cat_datasets: DataFrame, cat_products: DataFrame, attribute_specs: DataFrame, series_members: DataFrame) -> DataFrame:
    """Every distinct date text of the catalog read into 'yyyy-MM-dd' (and a member form with time)."""
    texts = (
        cat_datasets.select(F.col("created_date").alias("t"))
        .unionByName(cat_datasets.select(F.col("modified_date").alias("t")))
        .unionByName(cat_products.select(F.col("release_date").alias("t")))
        .unionByName(attribute_specs.select(F.col("available_from").alias("t")))
        .unionByName(series_members.select(F.col("identifier").alias("t")))
    )
    distinct = texts.filter(F.col("t").isNotNull()).select(strip_ws("t").alias("text")).distinct()
    return distinct.select("text", date_text("text").alias("date_text"), member_text("text").alias("member_text"))


def _identifier(c: str) -> Column:
    return F.regexp_replace(tidy(c), " ", "_")


def _title_default(identifier: Column) -> Column:
    return capitalize_runs(F.regexp_replace(identifier, "_", " "))


def normalize_products(cat_products: DataFrame) -> DataFrame:
    """Tidy products, fill title, description and abstract defaults, read flags, lists and dates."""
    rows = cat_products.distinct().withColumn("_id", _identifier("identifier"))
    rows = rows.withColumn("_title", F.coalesce(blank_to_null(tidy("title")), _title_default(F.col("_id"))))
    return rows.select(
        F.col("_id").alias("identifier"),
        "catalog",
        F.col("_title").alias("title"),
        F.coalesce(blank_to_null(tidy("short_abstract")), F.col("_title")).alias("short_abstract"),
        F.coalesce(blank_to_null(tidy("description")), F.col("_title")).alias("description"),
        "category",
        F.coalesce(F.col("region"), F.array(F.lit("Global"))).alias("region"),
        F.coalesce(lenient_bool("is_active"), F.lit(True)).alias("is_active"),
        date_text("release_date").alias("release_date"),
        "status",
        "dataset",
        "tag",
    )


def normalize_datasets(cat_datasets: DataFrame) -> DataFrame:
    """Tidy datasets, fill defaults, split product lists, read dates and wrap the application id."""
    rows = cat_datasets.distinct().withColumn("_id", _identifier("identifier"))
    rows = rows.withColumn("_title", F.coalesce(blank_to_null(tidy("title")), _title_default(F.col("_id"))))
    app = F.when(
        F.col("application_id").isNotNull(),
        F.struct(F.col("application_id").alias("id"), F.lit("Application (SEAL)").alias("type")),
    )
    return rows.select(
        F.col("_id").alias("identifier"),
        "catalog",
        F.col("_title").alias("title"),
        F.coalesce(blank_to_null(tidy("description")), F.col("_title")).alias("description"),
        split_list("product").alias("product"),
        "status",
        "dataset_type",
        "is_raw_data",
        F.coalesce(F.col("delivery_channel"), F.array(F.lit("API"))).alias("delivery_channel"),
        "frequency",
        date_text("created_date").alias("created_date"),
        date_text("modified_date").alias("modified_date"),
        lenient_bool("is_restricted").alias("is_restricted"),
        app.alias("application_id"),
    )


def canonical_type(c: Column | str) -> Column:
    """Canonical attribute type name; null for a name the catalog does not know."""
    x = F.col(c) if isinstance(c, str) else c
    name = capitalize_first(F.substring_index(strip_ws(x), ".", -1))
    name = F.when(name == "Datetime", F.lit("Timestamp")).otherwise(name)
    return F.when(x.isNull(), F.lit("String")).when(name.isin(*ATTRIBUTE_TYPES), name)


def normalize_attributes(attribute_specs: DataFrame) -> DataFrame:
    """Canonical types, key flags and defaults for attribute definitions; unknown types are rejected.

    A missing index becomes the row's 0-based position within its dataset,
    ordered by tidied identifier, then every column as text (a total order,
    since the rows are distinct).
    """
    source_columns = attribute_specs.columns
    rows = attribute_specs.distinct().withColumn("_id", _identifier("identifier"))
    rows = rows.withColumn("_title", F.coalesce(blank_to_null(tidy("title")), _title_default(F.col("_id"))))
    rows = rows.withColumn("_type", canonical_type("data_type"))
    w = Window.partitionBy("catalog", "dataset").orderBy(
        F.col("_id").asc_nulls_first(), *[F.col(c).cast("string").asc_nulls_first() for c in source_columns]
    )
    return rows.select(
        "catalog",
        "dataset",
        F.col("_id").alias("identifier"),
        F.coalesce(F.col("index"), (F.row_number().over(w) - 1).cast("int")).alias("index"),
        F.col("_type").alias("data_type"),
        F.col("_title").alias("title"),
        F.coalesce(blank_to_null(tidy("description")), F.col("_title")).alias("description"),
        F.coalesce(lenient_bool("is_dataset_key"), F.lit(False)).alias("is_dataset_key"),
        F.coalesce(blank_to_null(_identifier("source_field_id")), F.col("_id")).alias("source_field_id"),
        date_text("available_from").alias("available_from"),
        F.col("_type").isNull().alias("rejected"),
    )


# Column names whose camelCase key is not the plain conversion.
SPECIAL_KEYS = {"tags": "tag", "is_critical_data_element": "isCriticalDataElement", "is_bcbs239_program": "isBCBS239Program"}


def camel_key(name: str) -> str:
    """camelCase key of a snake_case column name, with the catalog's special keys."""
    if name in SPECIAL_KEYS:
        return SPECIAL_KEYS[name]
    head, *rest = name.split("_")
    return head + "".join(p[:1].upper() + p[1:] for p in rest)


def snake_name(name: str) -> str:
    """snake_case of a camelCase, snake_case or spaced header."""
    reverse = {v: k for k, v in SPECIAL_KEYS.items()}
    if name in reverse:
        return reverse[name]
    s = name.strip().replace(" ", "_")
    s = re.sub(r"(.)([A-Z][a-z]+)", r"\1_\2", s)
    s = re.sub(r"([a-z0-9])([A-Z])", r"\1_\2", s)
    return re.sub("_+", "_", s).lower()


def snake_columns(df: DataFrame) -> DataFrame:
    """Rename camelCase, snake_case or spaced headers to snake_case."""
    return df.withColumnsRenamed({c: snake_name(c) for c in df.columns})


def recase_records(records: DataFrame, drop_nulls: bool = True, keys: tuple[str, ...] = ("identifier", "catalog")) -> DataFrame:
    """Records as compact camelCase JSON objects, one key per column in table order."""
    rows = records.distinct()
    obj = F.struct(*[F.col(c).alias(camel_key(c)) for c in rows.columns])
    return rows.select(*keys, F.to_json(obj, {"ignoreNullFields": "true" if drop_nulls else "false"}).alias("json"))
