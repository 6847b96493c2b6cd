"""Daily rate feed: XML fragments to dated rate documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import strip_whitespace

# XML element names of the eleven rates and the document field each becomes.
RATE_FIELDS = [
    ("BC_1MONTH", "bc1Month"),
    ("BC_3MONTH", "bc3Month"),
    ("BC_6MONTH", "bc6Month"),
    ("BC_1YEAR", "bc1Year"),
    ("BC_2YEAR", "bc2Year"),
    ("BC_3YEAR", "bc3Year"),
    ("BC_5YEAR", "bc5Year"),
    ("BC_7YEAR", "bc7Year"),
    ("BC_10YEAR", "bc10Year"),
    ("BC_20YEAR", "bc20Year"),
    ("BC_30YEAR", "bc30Year"),
]

# A plain decimal number, optionally signed, with an optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# The date form the feed uses: month-day-year with two, two and four digits.
FEED_DATE_TEXT = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}\z"

RATE_COLUMNS = ["entry_id", "_id", "dayOfWeek"] + [f for _, f in RATE_FIELDS]

_XML_SCHEMA = ", ".join(
    f"{name} string" for name in
    ["NEW_DATE", "DAY_OF_WEEK"] + [e for e, _ in RATE_FIELDS] + ["BOND_MKT_UNAVAIL"])


def parse_number(c) -> F.Column:
    """Trimmed decimal text to double; empty, 'N/A' or any other text gives null."""
    t = strip_whitespace(c)
    return F.when(t.rlike(DECIMAL_TEXT), t.try_cast("double"))


def parse_feed_date(c) -> F.Column:
    """Trimmed MM-DD-YYYY text to a UTC midnight timestamp; any other form gives null."""
    t = strip_whitespace(c)
    return F.when(
        t.rlike(FEED_DATE_TEXT), F.from_utc_timestamp(F.try_to_timestamp(t, F.lit("MM-dd-yyyy")), F.current_timezone()))


def parse_rate_entries(raw: DataFrame, xml_col: str = "xml", id_col: str = "entry_id") -> DataFrame:
    """Parse one XML entry per row; market-closed entries are skipped.

    Bad dates give a null ``_id`` but the entry is kept.  Nothing is deduplicated here.
    """
    x = F.from_xml(F.col(xml_col), _XML_SCHEMA, {"ignoreSurroundingSpaces": "false"})
    parsed = raw.select(F.col(id_col).alias("entry_id"), x.alias("x"))
    open_day = F.coalesce(F.length("x.BOND_MKT_UNAVAIL"), F.lit(0)) == 0
    return parsed.where(open_day).select(
        "entry_id",
        parse_feed_date("x.NEW_DATE").alias("_id"),
        F.col("x.DAY_OF_WEEK").alias("dayOfWeek"),
        *[parse_number(f"x.{e}").alias(f) for e, f in RATE_FIELDS],
    )


def one_entry_per_date(parsed: DataFrame) -> DataFrame:
    """Entries sharing a date are saved under one key: the greatest entry_id wins.

    Entries with no date cannot collide and all survive.  The keyed part is a
    plain aggregation (partial max_by before the shuffle), not a window.
    """
    cols = [c for c in parsed.columns]
    keyed = (parsed.where(F.col("_id").isNotNull())
             .groupBy("_id")
             .agg(F.max_by(F.struct(*cols), F.col("entry_id")).alias("r"))
             .select("r.*"))
    undated = parsed.where(F.col("_id").isNull())
    return keyed.unionByName(undated)
