"""Reading mixed date text with a fixed list of accepted forms.

The catalog holds dates as text in several layouts, and series member
identifiers are usually dates. Each accepted form is one anchored regular
expression; the first that matches and forms a real calendar date wins.
Anything else reads as null, so it falls outside every date range.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from serieslake.functions.text import strip_ws

# Accepted forms: (anchored guard, Spark datetime pattern). The guard fixes the exact shape; the
# pattern reads the fields and rejects impossible dates. Month names match in any case.
_FORMS: tuple[tuple[str, str], ...] = (
    (r"^\d{8}$", "yyyyMMdd"),
    (r"^\d{4}-\d{1,2}-\d{1,2}$", "yyyy-M-d"),
    (r"^\d{4}/\d{1,2}/\d{1,2}$", "yyyy/M/d"),
    (r"^\d{1,2}/\d{1,2}/\d{4}$", "M/d/yyyy"),
    (r"^[A-Za-z]{3} \d{1,2}, \d{4}$", "MMM d, yyyy"),
    (r"^\d{8}T\d{4}$", "yyyyMMdd'T'HHmm"),
    (r"^\d{8}T\d{6}$", "yyyyMMdd'T'HHmmss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}-\d{2}$", "yyyy-MM-dd'T'HH-mm"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}-\d{2}-\d{2}$", "yyyy-MM-dd'T'HH-mm-ss"),
    (r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}Z?$", "yyyy-MM-dd'T'HH:mm:ss"),
)


def parse_datetime(c: Column | str) -> Column:
    """Timestamp without time zone read from mixed date text; null when no form fits."""
    text = strip_ws(F.col(c) if isinstance(c, str) else c)
    expr = None
    for guard, pattern in _FORMS:
        value = F.try_to_timestamp(F.regexp_replace(text, "Z$", ""), F.lit(pattern)).cast("timestamp_ntz")
        expr = F.when(text.rlike(guard), value) if expr is None else expr.when(text.rlike(guard), value)
    return expr


def parse_date(c: Column | str) -> Column:
    """Calendar date read from mixed date text; null when no form fits."""
    return F.to_date(parse_datetime(c))


def date_text(c: Column | str) -> Column:
    """'yyyy-MM-dd' of mixed date text, or null."""
    return F.date_format(parse_datetime(c), "yyyy-MM-dd")


def member_text(c: Column | str) -> Column:
    """'yyyy-MM-dd', or 'yyyy-MM-ddTHH:mm:ss' when the text carries a non-midnight time."""
    ts = parse_datetime(c)
    return F.when(F.date_format(ts, "HH:mm:ss") == "00:00:00", F.date_format(ts, "yyyy-MM-dd")).otherwise(
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    )


def ntz_to_utc(c: Column) -> Column:
    """Read a timestamp without time zone as a UTC instant, whatever the session time zone."""
    secs = F.date_format(c, "ss.SSSSSS").try_cast("decimal(8,6)")
    return F.try_make_timestamp(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.minute(c), secs, F.lit("UTC"))


def parse_utc_iso(c: Column | str) -> Column:
    """Instant from 'yyyy-MM-ddTHH:mm:ssZ' text, read as UTC; null when it does not fit."""
    text = F.col(c) if isinstance(c, str) else c
    pattern = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})Z$"
    return F.when(
        text.rlike(pattern),
        F.try_make_timestamp(*[F.regexp_extract(text, pattern, i).try_cast("int") for i in range(1, 7)], F.lit("UTC")),
    )


def parse_event_time(c: Column | str) -> Column:
    """Instant of an event timestamp: 'yyyy-MM-ddTHH:mm:ss.SSSZ', or 'yyyy-MM-dd' as midnight UTC."""
    text = F.col(c) if isinstance(c, str) else c
    full = r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2}\.\d{3})Z$"
    day = r"^(\d{4})-(\d{2})-(\d{2})$"
    secs = F.regexp_extract(text, full, 6).try_cast("decimal(8,6)")
    return F.when(
        text.rlike(full),
        F.try_make_timestamp(*[F.regexp_extract(text, full, i).try_cast("int") for i in range(1, 6)], secs, F.lit("UTC")),
    ).when(
        text.rlike(day),
        F.try_make_timestamp(*[F.regexp_extract(text, day, i).try_cast("int") for i in range(1, 4)], F.lit(0), F.lit(0), F.lit(0), F.lit("UTC")),
    )


# A range bound: yyyyMMdd or yyyy-MM-dd, optionally with THHmm, THH:mm, THHmmss or THH:mm:ss.
_BOUND = r"(\d{4})-?(\d{2})-?(\d{2})(?:T(\d{2}):?(\d{2})(?::?(\d{2}))?)?"


@dataclass(frozen=True)
class Bound:
    """One side of a member range: a date-time and whether it is a plain date (midnight)."""

    value: dt.datetime

    @property
    def is_midnight(self) -> bool:
        return self.value.time() == dt.time(0, 0, 0)


def _parse_bound(text: str) -> Bound:
    m = re.fullmatch(_BOUND, text)
    if not m:
        raise ValueError(f"{text!r} is not a date or date-time bound")
    y, mo, d, h, mi, s = (int(g) if g else 0 for g in m.groups())
    return Bound(dt.datetime(y, mo, d, h, mi, s))


def parse_range(spec: str) -> tuple[Bound | None, Bound | None]:
    """Split 'start:end' (either side may be empty) or a single bound into two bounds."""
    spec = spec.strip()
    m = re.fullmatch(f"({_BOUND})?:({_BOUND})?", spec)
    if m:
        start = m.group(1)
        end = m.group(8)
        return (_parse_bound(start) if start else None, _parse_bound(end) if end else None)
    one = _parse_bound(spec)
    return one, one


def _ntz_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def epoch_seconds(c: Column) -> Column:
    """Seconds since the epoch, fractional, of an instant (timestamp with local time zone)."""
    return F.unix_micros(c) / F.lit(1_000_000.0)


def in_range(member_time: Column, start: Bound | None, end: Bound | None) -> Column:
    """Inclusive range test: a midnight bound compares dates, a timed bound compares date-times."""
    cond = member_time.isNotNull()
    day = F.to_date(member_time)
    if start is not None:
        if start.is_midnight:
            cond = cond & (day >= F.lit(start.value.date()))
        else:
            cond = cond & (member_time >= _ntz_literal(start.value))
    if end is not None:
        if end.is_midnight:
            cond = cond & (day <= F.lit(end.value.date()))
        else:
            cond = cond & (member_time <= _ntz_literal(end.value))
    return cond


# The same accepted forms as DuckDB SQL, for reference queries that check the jobs; {x} is the text.
DUCKDB_DATETIME = (
    "(CASE "
    "WHEN regexp_matches({x}, '^\\d{{8}}$') THEN try_strptime({x}, '%Y%m%d') "
    "WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{1,2}}-\\d{{1,2}}$') THEN try_strptime({x}, '%Y-%m-%d') "
    "WHEN regexp_matches({x}, '^\\d{{4}}/\\d{{1,2}}/\\d{{1,2}}$') THEN try_strptime({x}, '%Y/%m/%d') "
    "WHEN regexp_matches({x}, '^\\d{{1,2}}/\\d{{1,2}}/\\d{{4}}$') THEN try_strptime({x}, '%m/%d/%Y') "
    "WHEN regexp_matches({x}, '^[A-Za-z]{{3}} \\d{{1,2}}, \\d{{4}}$') THEN try_strptime({x}, '%b %d, %Y') "
    "WHEN regexp_matches({x}, '^\\d{{8}}T\\d{{4}}$') THEN try_strptime({x}, '%Y%m%dT%H%M') "
    "WHEN regexp_matches({x}, '^\\d{{8}}T\\d{{6}}$') THEN try_strptime({x}, '%Y%m%dT%H%M%S') "
    "WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}-\\d{{2}}$') THEN try_strptime({x}, '%Y-%m-%dT%H-%M') "
    "WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}-\\d{{2}}-\\d{{2}}$') THEN try_strptime({x}, '%Y-%m-%dT%H-%M-%S') "
    "WHEN regexp_matches({x}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}:\\d{{2}}Z?$') "
    "THEN try_strptime(regexp_replace({x}, 'Z$', ''), '%Y-%m-%dT%H:%M:%S') END)"
)

# Python's str.strip() as DuckDB SQL; {x} is the text.
DUCKDB_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def duckdb_datetime(x: str) -> str:
    """DuckDB expression reading text x (stripped first) by the accepted forms."""
    return DUCKDB_DATETIME.format(x=DUCKDB_STRIP.format(x=x))
