"""A lossless text form of typed values, for tab-separated lines.

Tabs, line ends and backslashes inside a text are written as ``\\t``, ``\\n``,
``\\r`` and ``\\\\``, and null as ``\\N``, as database dumps in text form do.
So null, an empty text and the text ``null`` stay apart, and a line end always
ends a row.  Timestamps are written as UTC instants with microseconds, so they
read the same in every session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

NULL = r"\N"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}
_ATOMS = (T.StringType, T.NumericType, T.BooleanType, T.DateType, T.TimestampType)


def _instant_text(ts: Column) -> Column:
    """ISO form of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(ts)
    day = F.floor(micros / F.lit(86_400_000_000)).cast("int")
    rest = F.pmod(micros, F.lit(86_400_000_000))

    def digits(unit: int, size: int, width: int) -> Column:
        return F.lpad((F.floor(rest / unit) % size).cast("string"), width, "0")

    return F.concat(F.date_from_unix_date(day).cast("string"), F.lit("T"), digits(3_600_000_000, 24, 2), F.lit(":"), digits(60_000_000, 60, 2),
                    F.lit(":"), digits(1_000_000, 60, 2), F.lit("."), digits(1, 1_000_000, 6), F.lit("Z"))


def to_field(v: Column, kind: T.DataType) -> Column:
    """Text of a value inside a tab-separated line."""
    if not isinstance(kind, _ATOMS):
        raise ValueError(f"{kind.simpleString()} has no form in a delimited file")
    if isinstance(kind, T.TimestampType):
        text = _instant_text(v)
    else:
        text = v.cast("string")
    if isinstance(kind, T.StringType):
        text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
        for char, escaped in _ESCAPES.items():
            text = F.replace(text, F.lit(char), F.lit(escaped))
    return F.coalesce(text, F.lit(NULL))


def from_field(text: Column, kind: T.DataType) -> Column:
    """The value that :func:`to_field` wrote."""
    value = F.when(text != NULL, text)
    if not isinstance(kind, T.StringType):
        return value.cast(kind)

    def plain(part: Column) -> Column:
        for char, escaped in _ESCAPES.items():
            part = F.replace(part, F.lit(escaped), F.lit(char))
        return part

    # Between two escaped backslashes, every other backslash begins the escape of one character.
    return F.array_join(F.transform(F.split(value, r"\\\\", -1), plain), "\\")
