"""Find credentials in texts: known formats, and random-looking strings of any format.

Known formats are assignments to a secret-like name, access key ids, and long
hexadecimal strings.  Beyond these, every long run of token characters is a
candidate.  A window slides over it, and for the characters of each class
(hexadecimal digits, letters and digits, all token characters) the Shannon
entropy of the window is kept up to date from its character counts.  Where a
window looks random for its class, the windows that do so form a span.  An
allow-list suppresses candidates that are known to be harmless: documentation
placeholders, file paths and URLs, UUIDs, and plain words.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tessera.sources.tables import read_table

from .scan import TextSlice, with_text_results

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")

WINDOW = 20
_CANDIDATE = re.compile(rf"[A-Za-z0-9+/_=-]{{{WINDOW},}}")


@dataclass(frozen=True)
class CharacterClass:
    """Characters, and the entropy in bits per character from which a window of them looks random."""

    name: str
    pattern: re.Pattern
    min_bits: float


#: A window belongs to the first class that holds all its characters.
CLASSES = (
    CharacterClass("hexadecimal", re.compile(r"[0-9a-fA-F]+"), 3.0),
    CharacterClass("alphanumeric", re.compile(r"[A-Za-z0-9]+"), 3.7),
    CharacterClass("token", re.compile(r"[A-Za-z0-9+/_=-]+"), 3.9),
)

#: Candidates that are not secrets.
ALLOWED = re.compile(
    r"(?i:example|placeholder|changeme|dummy|xxxx)"
    r"|^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$"  # UUID
    r"|^/?(?:[A-Za-z_-]+/)+[A-Za-z_-]*$"                        # path of words
)

#: One more than a window holds: a character enters before the oldest leaves.
_TERM = [0.0, *(n * math.log2(n) for n in range(1, WINDOW + 2))]


def random_windows(candidate: str, min_bits: float) -> list[tuple[int, int]]:
    """Merged spans of the windows whose entropy reaches ``min_bits``."""
    counts: dict[str, int] = {}
    spread, spans = 0.0, []  # spread: sum of n * log2(n) over the window's character counts
    for i, char in enumerate(candidate):
        n = counts.get(char, 0)
        counts[char] = n + 1
        spread += _TERM[n + 1] - _TERM[n]
        if i >= WINDOW:
            old = candidate[i - WINDOW]
            n = counts[old]
            counts[old] = n - 1
            spread += _TERM[n - 1] - _TERM[n]
        start = i - WINDOW + 1
        if start >= 0 and math.log2(WINDOW) - spread / WINDOW >= min_bits - 1e-9:
            if spans and start <= spans[-1][1]:
                spans[-1] = (spans[-1][0], i + 1)
            else:
                spans.append((start, i + 1))
    return spans


def _mixed(string: str) -> bool:
    """Random strings mix digits with letters; words, numbers and rules do not."""
    return not string.isalpha() and any(map(str.isdigit, string)) and any(map(str.isalpha, string))


def random_spans(candidate: str) -> list[tuple[int, int]]:
    """Merged spans of the windows that look random for their own class, whatever is joined to them."""
    spans: list[tuple[int, int]] = []
    for kind in CLASSES:
        for run in kind.pattern.finditer(candidate):
            if len(run[0]) >= WINDOW and _mixed(run[0]):
                spans += [(run.start() + a, run.start() + b) for a, b in random_windows(run[0], kind.min_bits)]
        if kind.pattern.fullmatch(candidate):
            break
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_secrets(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start and then kind; positions count code points."""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    found += [("hex", *m.span()) for m in _HEX.finditer(text)]
    for m in _CANDIDATE.finditer(text):
        if _mixed(m[0]) and not ALLOWED.search(m[0]):
            found += [("entropy", m.start() + a, m.start() + b) for a, b in random_spans(m[0])]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def scan_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Adds ``secrets``, an array of ``(kind, start, end)``, to every row.

    Whole texts are searched.  Null and empty texts have no secrets.  Spans of
    different kinds may overlap.  A carried column named ``secrets`` is replaced.
    """
    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])

    def scan_all():
        def scan(part: TextSlice):
            return [[[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(part.text(i).decode("utf-8", "replace"))]
                     for i in range(len(part))]]

        return scan

    return with_text_results(docs, text, StructType([StructField("secrets", ArrayType(span))]), scan_all, keep)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the known formats, a digest of their places, and all spans."""
    found = scan_secrets(read_table(spark, data_dir, "documents"), keep=["doc_id"])

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select("doc_id", count("assign"), count("access"), count("hex"),
                        F.sha2(_listed(known), 256).alias("base_sha256"), _listed(F.col("secrets")).alias("spans"))
