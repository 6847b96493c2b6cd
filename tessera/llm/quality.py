"""Judge the quality of whole texts with a table of thresholds, in plain Spark expressions.

``THRESHOLDS`` names a measure and the range that it must stay in.  All rules
compile into one projection over the measures; no user function runs.  The
measures follow common practice for web text (Rae et al., "Scaling Language
Models", 2021, appendix A): length, symbols, stop words, repeats and lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

#: Measure, least and greatest allowed value (None: no limit).
THRESHOLDS = (
    ("mean_word_length", 3.0, 10.0),
    ("symbols_per_word", None, 0.1),
    ("stop_word_share", 0.06, None),
    ("upper_case_share", None, 0.3),
    ("stutter_share", None, 0.2),
    ("duplicate_line_share", None, 0.3),
    ("ellipsis_line_share", None, 0.3),
    ("bullet_line_share", None, 0.9),
)

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is it for on with that this are was as by at from be or an not have has he his they you we which "
    "der die das und ist zu den mit von für auf ein eine nicht im dem des sich auch es "
    "le la les de et en un une du que qui dans pour pas sur est au aux avec il elle ne se "
    "el los las del y por con para no lo su al más como"
).split()

MIN_WORDS = 20
#: Words in repeated windows of WINDOW words, in percent of all words.
MAX_REPEATED_PERCENT = 30
WINDOW = 8

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _bind(value: Column, use) -> Column:
    """``use(value)``, with ``value`` evaluated once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """Number of words covered by windows that occur twice or more; ``windows`` holds a hash per window."""
    places = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = _bind(places, lambda s: F.filter(s, lambda x, k: F.coalesce(
        (F.get(s, k - 1)["h"] == x["h"]) | (F.get(s, k + 1)["h"] == x["h"]),
        F.get(s, k - 1)["h"] == x["h"], F.get(s, k + 1)["h"] == x["h"], F.lit(False))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("end"))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["i"])), start,
        lambda acc, i: F.struct((acc["n"] + i + WINDOW - F.greatest(i, acc["end"])).alias("n"), (i + WINDOW).alias("end")),
        lambda acc: acc["n"])
    return F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered).otherwise(F.lit(0).cast("long"))


def judge_quality(docs: DataFrame, text: str = "text", thresholds=THRESHOLDS, keep: list[str] | None = None) -> DataFrame:
    """Adds the counts ``MEASURES``, ``base_failed``, ``failed_rules`` and ``kept`` to every row.

    ``base_failed``: fewer than ``MIN_WORDS`` words, or too many words in
    repeated windows.  ``failed_rules`` lists the thresholds that a text breaks;
    ``kept`` is true when nothing failed.  Null and blank texts have no words
    and fail.  Carried columns named like a result are replaced.
    """
    results = {*MEASURES, "base_failed", "failed_rules", "kept"}
    row = F.struct(F.lit(0).alias("_"), *(f"`{c}`" for c in (keep or docs.columns) if c.lower() not in results)).alias("row")
    t = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    split = docs.select(row, t.alias("t")).select(
        "row", "t", F.array_remove(F.split("t", r"[\x20\x09-\x0D]+"), "").alias("w"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    hashed = split.withColumn("h", F.transform("w", lambda w: F.xxhash64(w)))
    windows = F.when(F.size("w") >= WINDOW, F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("w") - WINDOW + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("h", i, WINDOW)))
    ).otherwise(F.array().cast("array<long>"))
    hashed = hashed.withColumn("windows", windows)

    def removed(pattern: str) -> Column:
        return F.length("t") - F.length(F.regexp_replace("t", pattern, ""))

    def lines_with(pattern: str) -> Column:
        return F.size(F.filter("lines", lambda line: line.rlike(pattern)))

    measured = hashed.select(
        "row", F.size("w").cast("long").alias("n_words"), F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
        removed("[#*$%&|<>]").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"),
        removed(r"\p{Lu}").alias("n_upper"), F.size("lines").alias("n_lines"),
        F.size(F.filter("w", lambda w: F.lower(w).isin(STOP_WORDS))).alias("n_stop"),
        F.size(F.filter("h", lambda h, i: F.coalesce(F.get("h", i - 1) == h, F.lit(False)))).alias("n_stutter"),
        lines_with(r"(?:\.\.\.|…)\s*$").alias("n_ellipsis"), lines_with(r"^\s*[-*•–]\s").alias("n_bullets"))

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(part, whole), F.lit(0.0))

    measures = {
        "mean_word_length": share("word_chars", "n_words"), "symbols_per_word": share("n_symbols", "n_words"),
        "stop_word_share": share("n_stop", "n_words"), "upper_case_share": share("n_upper", "word_chars"),
        "stutter_share": share("n_stutter", "n_words"), "duplicate_line_share": share("n_dup_lines", "n_lines"),
        "ellipsis_line_share": share("n_ellipsis", "n_lines"), "bullet_line_share": share("n_bullets", "n_lines"),
    }
    broken = [F.when((measures[name] < low if low is not None else F.lit(False))
                     | (measures[name] > high if high is not None else F.lit(False)), F.lit(name))
              for name, low, high in thresholds]
    base_failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = measured.select("row", *MEASURES, base_failed.alias("base_failed"),
                             F.array_compact(F.array(*broken)).alias("failed_rules"))
    return judged.select("row.*", *MEASURES, "base_failed", "failed_rules",
                         (~F.col("base_failed") & (F.size("failed_rules") == 0)).alias("kept")).drop("_")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is worth keeping."""
    judged = judge_quality(read_table(spark, data_dir, "documents"), keep=["doc_id"])
    return judged.select("doc_id", *MEASURES, "base_failed", "kept", "failed_rules")
