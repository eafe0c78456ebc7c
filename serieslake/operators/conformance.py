"""What payload files say about their datasets' columns: proposed definitions, and conformance to declared ones."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from serieslake.functions.types import declared_bit, narrowest
from serieslake.operators.normalize import canonical_type
from serieslake.sources.payload_columns import payload_columns

#: Kinds of violations, in the order in which they are reported.
KINDS = ("missing_column", "extra_column", "order", "type")
_PROPOSED = ("Long", "Double", "Boolean", "Date")


def infer_attributes(files: DataFrame) -> DataFrame:
    """An attribute definition for every column found in a dataset's payload files.

    catalog, dataset, column, index (from 0, by usual position, then name),
    data_type ('Long', 'Double', 'Boolean', 'Date' or 'String', the first that
    fits every value in all files) and files, the number that have the column.
    """
    per_file = payload_columns(files).where("column IS NOT NULL").groupBy("catalog", "dataset", "column", "path")
    per_file = per_file.agg(F.min("position").alias("position"), F.bit_and("fits").alias("fits"))
    columns = per_file.groupBy("catalog", "dataset", "column").agg(
        F.count("*").alias("files"), F.avg("position").alias("position"), narrowest(F.bit_and("fits"), _PROPOSED).alias("data_type")
    )
    order = Window.partitionBy("catalog", "dataset").orderBy(F.col("position").asc_nulls_last(), "column")
    return columns.select("catalog", "dataset", "column", (F.row_number().over(order) - 1).alias("index"), "data_type", "files")


def _declared(payload_specs: DataFrame) -> DataFrame:
    """Per dataset, its declared columns in order, each with the bit that its values need."""
    column = F.struct(F.col("index"), F.col("identifier").alias("name"), declared_bit(canonical_type("data_type")).alias("bit"))
    return payload_specs.groupBy("catalog", "dataset").agg(F.sort_array(F.collect_set(column)).alias("declared"))


def _first_violation() -> Column:
    """The first violation (kind as a number, column) of a file with its ``found`` and ``declared`` columns, or null."""
    violation = lambda kind, name: F.struct(F.lit(KINDS.index(kind)).alias("kind"), name.cast("string").alias("column"))
    declared = F.transform("declared", lambda d: d["name"])
    names = F.array_distinct(F.transform("found", lambda c: c["column"]))

    def out_of_order(entry: Column) -> Column:
        header = F.transform(F.filter("found", lambda c: (c["entry"] == entry) & c["position"].isNotNull()), lambda c: c["column"])
        return F.filter(header, lambda n: F.array_contains(declared, n)) != F.filter(declared, lambda n: F.array_contains(header, n))

    def wrong(c: Column) -> Column:
        return F.exists("declared", lambda d: (d["name"] == c["column"]) & (d["bit"] > 0) & (c["holds"].bitwiseAND(d["bit"]) == 0))

    entries = F.array_distinct(F.transform("found", lambda c: c["entry"]))
    return F.array_min(
        F.concat(
            F.transform(F.array_except(declared, names), lambda n: violation("missing_column", n)),
            F.transform(F.array_except(names, declared), lambda n: violation("extra_column", n)),
            F.transform(F.filter(entries, out_of_order), lambda e: violation("order", F.lit(None))),
            F.transform(F.filter("found", wrong), lambda c: violation("type", c["column"])),
        )
    )


def file_violations(files: DataFrame, payload_specs: DataFrame) -> DataFrame:
    """Every payload file of a dataset that declares columns: its keys, path, and its first violation (or null)."""
    column = F.struct("entry", "position", "column", "holds")
    keys = ["catalog", "dataset", "series_member", "path"]
    found = payload_columns(files).groupBy(*keys).agg(F.sort_array(F.collect_list(F.when(F.col("column").isNotNull(), column))).alias("found"))
    return found.join(_declared(payload_specs), ["catalog", "dataset"]).select(*keys, _first_violation().alias("violation"))


def member_schema_conformance(series_members: DataFrame, files: DataFrame, cat_datasets: DataFrame, payload_specs: DataFrame) -> DataFrame:
    """Per member of a dataset that declares columns and isn't raw, whether all its files conform, and the first violation.

    catalog, dataset, series_member, files, conforms (null without files),
    and path, kind and column of the violation that comes first by path.
    """
    key = ["catalog", "dataset"]
    typed = cat_datasets.groupBy("catalog", F.col("identifier").alias("dataset")).agg(F.min(F.coalesce(~F.col("is_raw_data"), F.lit(False))).alias("typed"))
    members = series_members.select(*key, F.col("identifier").alias("series_member")).distinct()
    members = members.join(typed.where("typed"), key, "left_semi").join(payload_specs.select(key).distinct(), key, "left_semi")
    first = F.min(F.when(F.col("violation").isNotNull(), F.struct("path", "violation.kind", "violation.column"))).alias("first")
    judged = file_violations(files, payload_specs).groupBy(*key, "series_member").agg(F.count("*").alias("files"), first)
    rows = members.join(judged, [*key, "series_member"], "left")
    kind = F.get(F.array(*map(F.lit, KINDS)), F.col("first.kind"))
    return rows.select(
        *key,
        "series_member",
        F.coalesce("files", F.lit(0)).alias("files"),
        F.when(F.col("files") > 0, F.col("first").isNull()).alias("conforms"),
        F.col("first.path").alias("path"),
        kind.alias("kind"),
        F.col("first.column").alias("column"),
    )
