"""String column helpers: trimming, splitting, tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, LF, VT, FF, CR.
WHITESPACE = " \t\n\x0b\x0c\r"
# Every code point from 0 to 32: controls, tabs, newlines and the space.
CONTROL_AND_SPACE = "".join(chr(c) for c in range(33))

# A word: a maximal run of a-z neither preceded nor followed by a-z, 0-9 or underscore.
WORD_PATTERN = r"(?<![a-z0-9_])[a-z]+(?![a-z0-9_])"
# Runs of anything but ASCII white space.
TOKEN_PATTERN = r"[^ \t\n\x0B\f\r]+"
# A line terminator: CRLF, LF or CR.
LINE_BREAK = r"\r\n|\n|\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_control(c) -> Column:
    """Remove leading and trailing characters with code point 32 or below."""
    return F.btrim(_col(c), F.lit(CONTROL_AND_SPACE))


def tokenize_words(c) -> Column:
    """Lowercase, then all ASCII words of the text, in order (an array; null text gives null)."""
    return F.regexp_extract_all(F.lower(_col(c)), F.lit(WORD_PATTERN), 0)


def whitespace_tokens(c) -> Column:
    """Tokens of a line split on runs of ASCII white space, ignoring leading and trailing blanks."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def split_lines(c) -> Column:
    """Lines of a text at LF, CRLF or CR.

    A final terminator does not open an extra empty line and an empty text has
    no lines; empty lines inside the text are kept.
    """
    text = _col(c)
    body = F.regexp_replace(text, r"(\r\n|\n|\r)\z", "")
    return (F.when(text.isNull(), F.lit(None))
            .when(text == "", F.array().cast("array<string>"))
            .otherwise(F.split(body, LINE_BREAK, -1)))


def split_members(c, sep: str = ",", keep_empty: bool = False) -> Column:
    """Split a delimited list, trim code points <= 32 from each member, drop empty members."""
    parts = F.transform(F.split(_col(c), sep, -1), strip_control)
    if keep_empty:
        return parts
    return F.filter(parts, lambda m: F.length(m) > 0)
