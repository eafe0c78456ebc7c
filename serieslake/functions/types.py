"""The narrowest type that fits all of a column's values, judged by their text.

Every value gets a number with a bit for each type it fits. The bitwise AND of
these numbers over any rows, in any order, tells which types fit them all, so
tasks and files can be judged apart and put together later.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Type names from the narrowest to the widest, each with its Spark type. Datetime has no time zone.
INFERRED = {
    "Long": T.LongType(),
    "Double": T.DoubleType(),
    "Boolean": T.BooleanType(),
    "Date": T.DateType(),
    "Datetime": T.TimestampNTZType(),
    "Timestamp": T.TimestampType(),
    "String": T.StringType(),
}
BITS = {name: 1 << k for k, name in enumerate(INFERRED)}

_WHOLE = r"^(0|-?[1-9]\d{0,18})$"
_NUMBER = r"^(-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?|NaN|-?Infinity)$"
_DAY = r"^\d{4}-\d\d-\d\d$"
_MOMENT = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?$"
_ZONED = r"^\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:?\d\d)$"


def types_that_fit(text: Column) -> Column:
    """The bits of all types that fit a text; null for null and empty text, which fit any.

    Numbers with leading zeros or a plus sign are text, as casting them would lose what they say.
    """
    fits = {
        "Long": text.rlike(_WHOLE) & text.try_cast("bigint").isNotNull(),
        "Double": text.rlike(_NUMBER),
        "Boolean": F.lower(text).isin("true", "false"),
        "Date": text.rlike(_DAY) & text.try_cast("date").isNotNull(),
        "Datetime": (text.rlike(_DAY) | text.rlike(_MOMENT)) & text.try_cast("timestamp_ntz").isNotNull(),
        "Timestamp": (text.rlike(_DAY) | text.rlike(_MOMENT) | text.rlike(_ZONED)) & text.try_cast("timestamp").isNotNull(),
    }
    bits = reduce(Column.__add__, [F.when(ok, BITS[name]).otherwise(0) for name, ok in fits.items()], F.lit(BITS["String"]))
    return F.when(text != "", bits)


def narrowest(bits: Column, names: tuple[str, ...] = tuple(INFERRED)) -> Column:
    """The first of the named types that the ANDed ``bits`` allow; 'String' where there was no value."""
    chosen = [F.when(bits.bitwiseAND(BITS[n]) > 0, F.lit(n)) for n in names]
    return F.coalesce(*chosen, F.lit("String"))


def bits_of(declared: T.DataType) -> int:
    """The bits of the types that hold every value of a declared Spark type."""
    if isinstance(declared, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        fitting = ("Long", "Double")
    elif isinstance(declared, (T.FloatType, T.DoubleType)):
        fitting = ("Double",)
    elif isinstance(declared, T.DateType):
        fitting = ("Date", "Datetime", "Timestamp")
    elif isinstance(declared, T.TimestampNTZType):
        fitting = ("Datetime", "Timestamp")
    else:
        fitting = tuple(n for n in ("Boolean", "Timestamp") if INFERRED[n] == declared)
    return sum(BITS[n] for n in fitting) + BITS["String"]

#: Declared attribute types that restrict values, each with a bit of its own. Other types hold anything.
DECLARED_BITS = {name: 1 << k for k, name in enumerate(("Byte", "Short", "Integer", "Long", "Number", "Boolean", "Date", "Timestamp"))}
_NUMBERS = ("Double", "Float", "Decimal")
_ANY_WHOLE = r"^\s*[+-]?\d+\s*$"
_ANY_NUMBER = r"^\s*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|[+-]?Infinity)\s*$"


def declared_types_that_hold(text: Column) -> Column:
    """The DECLARED_BITS of the types whose values a text may be, however it is written; null for null and empty text."""
    whole = {"Byte": "tinyint", "Short": "smallint", "Integer": "int", "Long": "bigint"}
    holds = {name: text.rlike(_ANY_WHOLE) & text.try_cast(sql).isNotNull() for name, sql in whole.items()}
    holds["Number"] = text.rlike(_ANY_NUMBER)
    holds |= {name: text.try_cast(name.lower()).isNotNull() for name in ("Boolean", "Date", "Timestamp")}
    return F.when(text != "", reduce(Column.__add__, [F.when(ok, DECLARED_BITS[name]).otherwise(0) for name, ok in holds.items()]))


def declared_bit(canonical: Column) -> Column:
    """The bit that values of a canonical attribute type must have; 0 if the type holds anything."""
    name = F.when(canonical.isin(*_NUMBERS), "Number").otherwise(canonical)
    return F.coalesce(*[F.when(name == known, bit) for known, bit in DECLARED_BITS.items()], F.lit(0))
