"""Searching and browsing catalog records.

Searches are case-insensitive regular expressions (Java regex syntax) over
identifiers and descriptions. Product links come from each product record's
list of dataset identifiers, matched to datasets ignoring case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from serieslake.sources.change_feed import scan_change_feed
from serieslake.tables import key_frame


def _pattern(contains: str | Sequence[str]) -> str:
    return contains if isinstance(contains, str) else "|".join(contains)


def _found(col: str, pattern: str):
    return F.coalesce(F.col(col).rlike(f"(?i){pattern}"), F.lit(False))


def product_links(cat_products: DataFrame) -> DataFrame:
    """Distinct (product, dataset) pairs from each product's dataset list, as stored."""
    return cat_products.select(F.col("identifier").alias("product"), F.explode("dataset").alias("dataset")).distinct()


def search_products(
    cat_products: DataFrame,
    catalog: str = "common",
    contains: str | Sequence[str] | None = None,
    id_only: bool = False,
    max_results: int = -1,
) -> DataFrame:
    """Products matching the pattern in identifier (or description), lists joined with ', '."""
    rows = cat_products.filter(F.col("catalog") == catalog).distinct()
    if contains is not None:
        p = _pattern(contains)
        hit = _found("identifier", p) if id_only else (_found("identifier", p) | _found("description", p))
        rows = rows.filter(hit)
    out = rows.select(
        "identifier",
        "title",
        F.array_join("region", ", ").alias("region"),
        F.array_join("category", ", ").alias("category"),
        "status",
        "description",
    )
    out = out.orderBy(*[F.col(c).asc_nulls_first() for c in ["identifier", "description", "title", "status", "region", "category"]])
    return out.limit(max_results) if max_results != -1 else out


def datasets_in_products(
    cat_products: DataFrame,
    cat_datasets: DataFrame,
    catalog: str,
    products: Sequence[str] | DataFrame,
    extra: Sequence[str] | DataFrame = (),
) -> DataFrame:
    """Datasets of the catalog linked to the products, united with explicitly named datasets.

    Products and extra datasets may be lists or DataFrames; either way they
    are joined, so a large key set never passes through the driver.
    """
    spark = cat_products.sparkSession
    wanted = (
        product_links(cat_products)
        .join(key_frame(spark, products, "product"), "product", "left_semi")
        .select(F.lower("dataset").alias("_l"))
        .distinct()
    )
    linked = (
        cat_datasets.filter(F.col("catalog") == catalog)
        .select(F.col("identifier").alias("dataset"))
        .join(wanted, F.lower(F.col("dataset")) == F.col("_l"), "left_semi")
    )
    return linked.unionByName(key_frame(spark, extra, "dataset")).distinct()


def search_datasets(
    cat_datasets: DataFrame,
    cat_products: DataFrame,
    catalog: str = "common",
    contains: str | Sequence[str] | None = None,
    id_only: bool = False,
    product: str | Sequence[str] | None = None,
    status: str | None = None,
    dataset_type: str | None = None,
    max_results: int = -1,
) -> DataFrame:
    """Datasets matching pattern, product, status and type, with an exact-identifier shortcut.

    When ``contains`` is one string equal to an identifier of the catalog,
    that identifier's records are returned and the other parameters ignored.
    """
    rows = cat_datasets.filter(F.col("catalog") == catalog).distinct()

    def shape(df: DataFrame) -> DataFrame:
        return df.select(
            "identifier",
            "title",
            F.array_join("region", ", ").alias("region"),
            F.array_join("category", ", ").alias("category"),
            "description",
            "status",
            F.col("dataset_type").alias("type"),
        )

    order = [F.col(c).asc_nulls_first() for c in ["identifier", "description", "title", "status", "type", "region", "category"]]
    if isinstance(contains, str):
        exact = rows.filter(F.col("identifier") == contains)
        if not exact.isEmpty():
            return shape(exact).orderBy(*order)
    if contains is not None:
        p = _pattern(contains)
        hit = _found("identifier", p) if id_only else (_found("identifier", p) | _found("description", p))
        rows = rows.filter(hit)
    if product is not None:
        prods = [product] if isinstance(product, str) else list(product)
        linked = datasets_in_products(cat_products, cat_datasets, catalog, prods)
        rows = rows.join(linked.withColumnRenamed("dataset", "identifier"), "identifier", "left_semi")
    if status is not None:
        rows = rows.filter(F.col("status") == status)
    if dataset_type is not None:
        rows = rows.filter(F.col("dataset_type") == dataset_type)
    out = shape(rows).orderBy(*order)
    return out.limit(max_results) if max_results != -1 else out


def search_product_datasets(cat_products: DataFrame, dataset: str | None = None, product: str | None = None) -> DataFrame:
    """Product-to-dataset links whose fields contain the patterns, ignoring case."""
    links = product_links(cat_products)
    if dataset is not None:
        links = links.filter(_found("dataset", dataset))
    if product is not None:
        links = links.filter(_found("product", product))
    return links


def browse_catalog(cat_datasets: DataFrame, series_members: DataFrame, change_feed: DataFrame) -> DataFrame:
    """The whole catalog tree, one row per node: catalog, dataset, member, distribution.

    Children of a node are the rows one level down whose higher columns equal
    the node's; a node is listed even when its parent has no record.
    """
    s = F.lit(None).cast("string")
    catalogs = cat_datasets.select(F.lit("catalog").alias("level"), "catalog", s.alias("dataset"), s.alias("series_member"), s.alias("format"))
    datasets = cat_datasets.select(F.lit("dataset").alias("level"), "catalog", F.col("identifier").alias("dataset"), s.alias("series_member"), s.alias("format"))
    members = series_members.select(F.lit("member").alias("level"), "catalog", "dataset", F.col("identifier").alias("series_member"), s.alias("format"))
    dists = scan_change_feed(change_feed).select(F.lit("distribution").alias("level"), "catalog", "dataset", "series_member", "format")
    return catalogs.unionByName(datasets).unionByName(members).unionByName(dists).distinct()


def children(tree: DataFrame, catalog: str | None = None, dataset: str | None = None, series_member: str | None = None) -> DataFrame:
    """Children of one node of :func:`browse_catalog`'s tree; no argument lists the catalogs."""
    if catalog is None:
        return tree.filter(F.col("level") == "catalog")
    if dataset is None:
        return tree.filter((F.col("level") == "dataset") & (F.col("catalog") == catalog))
    if series_member is None:
        return tree.filter((F.col("level") == "member") & (F.col("catalog") == catalog) & (F.col("dataset") == dataset))
    return tree.filter(
        (F.col("level") == "distribution")
        & (F.col("catalog") == catalog)
        & (F.col("dataset") == dataset)
        & (F.col("series_member") == series_member)
    )


ATTRIBUTE_KEY_COLUMNS = ["identifier", "index", "data_type", "title", "description", "is_dataset_key", "source_field_id"]


def list_attributes(attribute_specs: DataFrame, catalog: str, dataset: str, all_columns: bool = False) -> DataFrame:
    """A dataset's attributes ordered by index (nulls last), then identifier, then the rest as text."""
    rows = attribute_specs.filter((F.col("catalog") == catalog) & (F.col("dataset") == dataset)).distinct()
    rest = [c for c in rows.columns if c not in ("index", "identifier")]
    order = [F.col("index").asc_nulls_last(), F.col("identifier").asc_nulls_first()] + [
        F.col(c).cast("string").asc_nulls_first() for c in rest
    ]
    w = Window.partitionBy("catalog", "dataset").orderBy(*order)
    ranked = rows.withColumn("rank", F.row_number().over(w).cast("int"))
    cols = rows.columns if all_columns else ATTRIBUTE_KEY_COLUMNS
    return ranked.select("rank", *cols)


def describe_products(cat_products: DataFrame, catalog: str, identifiers: Sequence[str] | DataFrame) -> DataFrame:
    """Product records of the catalog by identifier, as stored; identifiers without a record give no row."""
    wanted = key_frame(cat_products.sparkSession, identifiers, "identifier")
    return cat_products.filter(F.col("catalog") == catalog).join(wanted, "identifier", "left_semi").distinct()


def describe_entities(cat_datasets: DataFrame, cat_products: DataFrame, catalog: str, identifiers: Sequence[str] | DataFrame) -> DataFrame:
    """Dataset records of the catalog by identifier, each with its smallest linked product."""
    wanted = key_frame(cat_datasets.sparkSession, identifiers, "identifier")
    rows = (
        cat_datasets.filter(F.col("catalog") == catalog)
        .join(wanted, "identifier", "left_semi")
        .distinct()
        .select("identifier", "title", "description", "status", "dataset_type", "modified_date")
    )
    first = product_links(cat_products).groupBy(F.lower("dataset").alias("_l")).agg(F.min("product").alias("first_product"))
    return rows.join(first, F.lower(rows["identifier"]) == first["_l"], "left").drop("_l")
