"""Judge URLs by rules on host and path, and all others by how their characters read.

Rules allow or block a host with its subdomains below a path.  The URLs they
decide train two Markov models of URL characters, one of accepted and one of
rejected URLs.  The models have variable order: the probability of a character
after the last ``ORDER`` ones is mixed with that after shorter contexts, the
more so the rarer the long context is.  A URL without a rule is blocked if the
difference of its log-likelihoods, divided by its length, exceeds a threshold.
It is calibrated on URLs that the models have not seen, so that few accepted
ones would be blocked.

Strings of up to ``ORDER + 1`` characters are counted by Spark over all decided
URLs, in hashed slots, so that the broadcast models have one size for any input.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tessera.sources.tables import read_table

from .scan import TextSlice, mix, text_slices, with_text_results

#: Longest context, in bytes of UTF-8.
ORDER = 5
SLOT_BITS = 20
#: A context seen this often counts as much as all shorter ones together.
BACKOFF = 2.0
#: Share of unseen accepted URLs that may lie above the threshold.
MAX_WRONGLY_BLOCKED = 0.01
#: One in this many decided URLs is kept for calibration.
CALIBRATION = 5

#: Longest rule that fits wins.
SITE_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}

_BEGIN, _END = 1, 2  # control characters around each URL


def host_of(url: Column) -> Column:
    """What follows the first ``://``, up to ``/``, ``?``, ``#`` or the end, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)\A.*?://[^/?#]*([^?#]*)", 1)


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule ``host/path`` that fits the host or a domain above it, and the start of the path; else null."""
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=len):
        domain, slash, below = rule.partition("/")
        fits = ((host == domain) | host.endswith("." + domain)) & path.startswith(slash + below)
        found = F.when(fits, rule).otherwise(found)
    return found


def _slots(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Slots of the strings of 0 to ``ORDER + 1`` characters that end at each character, longest context last.

    Returns the slots (length x position), whether each string lies within its
    URL, and the URL of each position.  Every URL is read between a begin and an
    end mark.
    """
    n = len(part)
    lengths = np.diff(part.offsets)
    data = np.empty(len(part.data) + 2 * n, dtype=np.uint64)
    url = np.repeat(np.arange(n), lengths + 2)
    begins = part.offsets[:-1] + 2 * np.arange(n)
    inside = np.ones(len(data), dtype=bool)
    inside[begins] = inside[begins + lengths + 1] = False
    data[inside], data[begins], data[begins + lengths + 1] = part.data, _BEGIN, _END
    place = np.arange(len(data)) - begins[url]
    slots = np.zeros((ORDER + 2, len(data)), dtype=np.int64)
    fits = np.zeros((ORDER + 2, len(data)), dtype=bool)
    fits[0] = True
    h, factor = np.zeros(len(data), dtype=np.uint64), 1
    for k in range(1, min(ORDER + 1, len(data)) + 1):
        factor = factor * 0x9E3779B97F4A7C15 % 2**64
        h[k - 1:] += (data[: len(data) - k + 1] + np.uint64(1)) * np.uint64(factor)
        slots[k] = mix(h + np.uint64(k)) >> np.uint64(64 - SLOT_BITS)
        fits[k] = place >= k - 1
    return slots, fits, url


def train(urls: DataFrame) -> dict[str, np.ndarray]:
    """Counts of all strings in the columns ``url`` and ``verdict``: one array of slots for each verdict."""

    def count(batches):
        totals = {}
        for batch in batches:
            verdicts = batch.column(1).to_numpy(zero_copy_only=False)
            for row, part in text_slices(batch.column(0)):
                slots, fits, url = _slots(part)
                for verdict in set(verdicts[row:row + len(part)]):
                    own = fits & (verdicts[row:row + len(part)] == verdict)[url]
                    totals[verdict] = totals.get(verdict, 0) + np.bincount(slots[own], minlength=1 << SLOT_BITS)
        for verdict, own in totals.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([verdict] * len(some)), pa.array(some), pa.array(own[some])],
                                             names=["verdict", "slot", "n"])

    rows = urls.select("url", "verdict").mapInArrow(count, "verdict string, slot long, n long").groupBy("verdict", "slot").agg(F.sum("n").alias("n")).toPandas()
    counts = {}
    for verdict, own in rows.groupby("verdict"):
        counts[verdict] = np.zeros(1 << SLOT_BITS)
        counts[verdict][own["slot"]] = own["n"]
    return counts


def log_likelihoods(part: TextSlice, counts: np.ndarray) -> np.ndarray:
    """Log-likelihood of each URL, its end included, under one model."""
    slots, fits, url = _slots(part)
    # Slot 0 also holds the count of the empty string, which precedes every character.
    p = np.full(slots.shape[1], 1 / 256)
    for k in range(1, ORDER + 2):
        context = np.concatenate([[0.0], counts[slots[k - 1][:-1]]]) if k > 1 else counts[slots[0]]
        mixed = (counts[slots[k]] + BACKOFF * p) / (context + BACKOFF)
        p = np.where(fits[k], mixed, p)
    first = np.concatenate([[True], url[1:] != url[:-1]])  # begin marks are given, not predicted
    return np.bincount(url[~first], np.log(p[~first]), minlength=len(part))


def score_urls(urls: DataFrame, counts: dict[str, np.ndarray], url: str = "url") -> DataFrame:
    """Adds ``score``: by how much each character, on average, fits rejected URLs better than accepted ones.

    It is 0 for null URLs, and everywhere if one of the models has seen nothing.
    """
    model = urls.sparkSession.sparkContext.broadcast(counts)

    def scan_all():
        known = model.value

        def scan(part: TextSlice):
            if len(known) < 2:
                return [[0.0] * len(part)]
            gap = log_likelihoods(part, known["block"]) - log_likelihoods(part, known["allow"])
            return [pa.array(gap / (np.diff(part.offsets) + 1))]

        return scan

    found = with_text_results(urls, url, StructType([StructField("score", DoubleType())]), scan_all)
    return found.withColumn("score", F.when(F.col(f"`{url}`").isNull(), 0.0).otherwise(F.col("score")))


def judge_urls(pages: DataFrame, rules: dict[str, str] = SITE_RULES, url: str = "url") -> DataFrame:
    """Adds host, path, rule, score and verdict to every row.

    ``rules`` maps ``host/path`` to allow or block.  It becomes part of one
    expression, so it should stay below some hundred entries.  ``verdict`` is
    that of the longest fitting rule, else the models'.  Null URLs, and all URLs
    without a rule if nothing could be learned, are allowed.  Carried columns
    named like a result are replaced.
    """
    results = {"host", "path", "rule", "verdict", "score"}
    kept = [F.col(f"`{c}`") for c in pages.columns if c.lower() not in results]
    link = F.col(f"`{url}`")
    named = pages.select(*kept, host_of(link).alias("host"), path_of(link).alias("path"))
    ruled = named.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    verdict = F.lit(None).cast("string")
    for rule, says in rules.items():
        verdict = F.when(F.col("rule") == rule, says).otherwise(verdict)

    decided = ruled.where("rule is not null").select(link.alias("url"), verdict.alias("verdict"))
    unseen = F.xxhash64("url") % CALIBRATION == 0
    counts = train(decided.where(~unseen))
    accepted = score_urls(decided.where(unseen & (F.col("verdict") == "allow")), counts)
    threshold = accepted.agg(F.percentile_approx("score", 1 - MAX_WRONGLY_BLOCKED, 10_000)).first()[0] or 0.0

    by_model = F.when(F.col("score") > max(threshold, 0.0), "block").otherwise("allow")
    return score_urls(ruled, counts, url).withColumn("verdict", F.coalesce(verdict, by_model))


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    judged = judge_urls(read_table(spark, data_dir, "pages").select("page_id", "url"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")
