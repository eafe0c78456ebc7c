"""Text, list and flag cleaning as built-in column expressions.

All functions map a Column to a Column, so they stay inside whole-stage
code generation and run on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: space, tab, newline, vertical tab,
# form feed, carriage return and the ASCII separators.
_OUTER_WS = r"^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"

# Upper-cased texts that the lenient flag rule reads as false.
FALSE_WORDS = ("F", "FALSE", "0", "")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip outer whitespace, tabs and newlines included."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def tidy(c: Column | str) -> Column:
    """Strip, collapse each run of spaces to one, drop spaces after '/'. Null stays null."""
    x = strip_ws(c)
    x = F.regexp_replace(x, " +", " ")
    return F.regexp_replace(x, "/ +", "/")


def blank_to_null(c: Column | str) -> Column:
    """Null for null or empty text, the text otherwise."""
    x = _col(c)
    return F.when(x != "", x)


def split_list(c: Column | str) -> Column:
    """Split comma-separated text into a list of stripped parts. Null stays null."""
    return F.transform(F.split(_col(c), ","), lambda part: strip_ws(part))


def lenient_bool(c: Column | str) -> Column:
    """False exactly for F, FALSE, 0 or blank in any case; any other text is true. Null stays null."""
    x = _col(c)
    return F.when(x.isNull(), F.lit(None).cast("boolean")).otherwise(
        ~F.upper(strip_ws(x)).isin(*FALSE_WORDS)
    )


def yes_no_bool(c: Column | str) -> Column:
    """True for 'yes', false for 'no' after trimming and lower-casing, else null."""
    x = F.lower(strip_ws(_col(c)))
    return F.when(x == "yes", F.lit(True)).when(x == "no", F.lit(False))


def capitalize_runs(c: Column | str) -> Column:
    """Capitalise each run of letters and lower-case the rest of it, as Python's str.title().

    'FX2SPOT rate' gives 'Fx2Spot Rate'. Built from splitting into runs of
    letters and runs of other characters, so it stays a JVM expression.
    """
    pieces = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.lower(F.substring(p, 2, 1 << 30)))),
        "",
    )


def capitalize_first(c: Column | str) -> Column:
    """Upper-case the first character and lower-case the rest, as Python's str.capitalize()."""
    x = _col(c)
    return F.concat(F.upper(F.substring(x, 1, 1)), F.lower(F.substring(x, 2, 1 << 30)))


def is_one_json_value(c: Column | str) -> Column:
    """True when the whole text is one JSON value, of any size and with repeated keys allowed. Null is false."""
    # The added 0 is only read when the text neither ends the list nor adds to it.
    held = F.from_json(F.concat(F.lit("["), _col(c), F.lit(",0]")), "array<string>")
    return F.coalesce(F.size(held) == 2, F.lit(False))


# A JSON string, or a number. Groups never give back what they took, so long strings need no backtracking.
_JSON_TOKEN = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?\d[\d.eE+-]*+)'


def numbers_as_text(json: Column | str) -> Column:
    """JSON text with its numbers as strings, so that they are read as written: 1.50 stays 1.50."""
    marked = F.regexp_replace(_col(json), _JSON_TOKEN, "$1\x01$2\x02")
    return F.translate(F.replace(marked, F.lit("\x01\x02"), F.lit("")), "\x01\x02", '""')
