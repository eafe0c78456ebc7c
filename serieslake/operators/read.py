"""Reading payload rows of chosen series members.

The member choice is a small lookup over the members table; its keys (the
members of one request) are collected and applied as an ``IN`` filter on the
payload table, which Parquet and partition pruning can use. Row filters and
projections follow, with filters first so they may use dropped columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from serieslake.functions.dates import in_range, parse_date, parse_datetime, parse_range
from serieslake.operators.filters import filter_dnf, select_columns
from serieslake.operators.members import members_latest

ROW_COLUMNS = ["dataset", "series_member", "date", "currency_pair", "instrument_name", "fx_rate", "bid", "ask", "source"]


class NoMemberError(LookupError):
    """No series member matches the request."""


def _member_ids(members: DataFrame) -> list[str]:
    return sorted({r[0] for r in members.select("identifier").distinct().collect()})


def _rows_of(series_rows: DataFrame, dataset: str, ids: list[str], filters, columns: Sequence[str] | None) -> DataFrame:
    rows = series_rows.filter((F.col("dataset") == dataset) & F.col("series_member").isin(*ids))
    return select_columns(filter_dnf(rows, filters), columns)


def union_members(frames: Sequence[DataFrame]) -> DataFrame:
    """Union of member reads by column name; a column missing from a member is null in its rows."""
    if not frames:
        raise ValueError("no member frames to union")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out


def read_series_range(
    series_members: DataFrame,
    series_rows: DataFrame,
    dataset: str,
    spec: str,
    catalog: str = "common",
    filters=None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Payload rows of the members of (catalog, dataset) whose identifiers fall in the date range."""
    start, end = parse_range(spec)
    mine = series_members.filter((F.col("catalog") == catalog) & (F.col("dataset") == dataset))
    chosen = mine.filter(in_range(parse_datetime("identifier"), start, end))
    ids = _member_ids(chosen)
    if not ids:
        raise NoMemberError(f"no member of {catalog}/{dataset} in {spec!r}")
    return _rows_of(series_rows, dataset, ids, filters, columns)


def read_series_latest(
    series_members: DataFrame,
    series_rows: DataFrame,
    dataset: str,
    catalog: str = "common",
    filters=None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Payload rows of the latest member of (catalog, dataset) by created date."""
    mine = series_members.filter((F.col("catalog") == catalog) & (F.col("dataset") == dataset))
    ids = _member_ids(members_latest(mine))
    if not ids:
        raise NoMemberError(f"{catalog}/{dataset} has no member with a created date")
    return _rows_of(series_rows, dataset, ids, filters, columns)


def read_series_label(
    series_members: DataFrame,
    series_rows: DataFrame,
    dataset: str,
    label: str,
    catalog: str = "common",
    filters=None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Payload rows of the member named exactly by the label, else of the members on the label's date."""
    mine = series_members.filter((F.col("catalog") == catalog) & (F.col("dataset") == dataset))
    ids = _member_ids(mine.filter(F.col("identifier") == label))
    if not ids:
        day = mine.sparkSession.range(1).select(parse_date(F.lit(label)).alias("d")).first()["d"]
        if day is not None:
            ids = _member_ids(mine.filter(parse_date("identifier") == F.lit(day)))
    if not ids:
        raise NoMemberError(f"no member of {catalog}/{dataset} named {label!r}")
    return _rows_of(series_rows, dataset, ids, filters, columns)


def read_as_of(series_members: DataFrame, series_rows: DataFrame, as_of: str) -> DataFrame:
    """Point-in-time read: per dataset, the rows of its newest dated member not after the date.

    The choice is one row per dataset; the payload side joins to it on
    (dataset, series_member), and AQE broadcasts the choice when it is small.
    """
    day = parse_date("identifier")
    dated = series_members.select("dataset", "identifier", day.alias("_d")).filter(
        F.col("_d").isNotNull() & (F.col("_d") <= F.lit(as_of).cast("date"))
    )
    chosen = dated.groupBy("dataset").agg(F.max(F.struct("_d", "identifier")).alias("_m")).select(
        "dataset", F.col("_m.identifier").alias("series_member")
    )
    return series_rows.join(chosen, ["dataset", "series_member"], "left_semi").select(*ROW_COLUMNS)


def member_diff(series_rows: DataFrame, dataset: str, old: str, new: str) -> DataFrame:
    """Payload rows added and removed between two members, compared as multisets.

    One grouped count per side; nulls group together and doubles compare by
    value. A hot value is reduced map-side before the shuffle.
    """
    keys = ["currency_pair", "instrument_name", "fx_rate", "bid", "ask", "source"]
    rows = series_rows.filter((F.col("dataset") == dataset) & F.col("series_member").isin(old, new))
    counts = rows.groupBy(*keys).agg(
        F.count(F.when(F.col("series_member") == old, 1)).alias("_a"),
        F.count(F.when(F.col("series_member") == new, 1)).alias("_b"),
    )
    return counts.filter(F.col("_a") != F.col("_b")).select(
        *keys,
        F.when(F.col("_b") > F.col("_a"), F.lit("added")).otherwise(F.lit("removed")).alias("change"),
        F.abs(F.col("_b") - F.col("_a")).alias("count"),
    )
