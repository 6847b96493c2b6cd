"""Identify the language of whole texts with multinomial naive Bayes over character n-grams.

Texts are read as lower-case letters with one space for anything between
words.  N-grams of one to ``MAX_NGRAM`` characters are hashed into a fixed
number of buckets.  Spark adds up the bucket counts of every language over all
training rows; the resulting matrix of log probabilities has one row per
language and is broadcast.  Each task scores a slice of texts at once by
looking up and summing the buckets that occur in it.
"""

from __future__ import annotations

import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from tessera.sources.tables import read_table

from .scan import TextSlice, mix, text_slices, with_text_results

MAX_NGRAM = 3
BUCKET_BITS = 16
SMOOTHING = 0.5
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    """For each code point its lower-case letter, or 0 where it is no letter."""
    table = np.zeros(0x110000, dtype=np.uint32)
    for c in range(0x110000):
        char = chr(c)
        if unicodedata.category(char)[0] == "L":
            lower = char.lower()
            table[c] = ord(lower) if len(lower) == 1 else c
    return table


def ngram_buckets(part: TextSlice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the text each belongs to, and which texts have a letter."""
    points = np.frombuffer(part.data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), dtype=np.uint32)
    first_bytes = np.concatenate([[0], np.cumsum((part.data & 0xC0) != 0x80)])
    text = np.repeat(np.arange(len(part)), np.diff(first_bytes[part.offsets]))
    letters = _letters()[points]
    after_letter = np.zeros(len(letters), dtype=bool)
    after_letter[1:] = (letters[:-1] > 0) & (text[1:] == text[:-1])
    kept = (letters > 0) | after_letter
    chars, text = letters[kept].astype(np.uint64), text[kept]
    buckets, owners, h = [], [], np.zeros(len(chars), dtype=np.uint64)
    for n in range(1, MAX_NGRAM + 1):
        h = h[: len(chars) - n + 1] * np.uint64(0x110001) + chars[n - 1:] + np.uint64(n)
        same = text[: len(h)] == text[n - 1:]
        buckets.append((mix(h[same]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64))
        owners.append(text[: len(h)][same])
    has_letter = np.bincount(text, minlength=len(part)) > 0
    return np.concatenate(buckets), np.concatenate(owners), has_letter


def train(docs: DataFrame, text: str, language: str) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities: one column per bucket and a last one for the language itself."""

    def count(batches):
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            languages = batch.column(1).to_pylist()
            for row, part in text_slices(batch.column(0)):
                buckets, owners, has_letter = ngram_buckets(part)
                names = sorted(set(languages[row:row + len(part)]))
                number = np.array([names.index(x) for x in languages[row:row + len(part)]])
                width = (1 << BUCKET_BITS) + 1
                found = np.bincount(number[owners] * width + buckets, minlength=len(names) * width).reshape(len(names), width)
                found[:, -1] = np.bincount(number[has_letter], minlength=len(names))
                for name, own in zip(names, found, strict=True):
                    totals[name] = totals.get(name, 0) + own
        for name, own in totals.items():
            some = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(some), pa.string()), pa.array(some), pa.array(own[some])],
                                             names=["language", "bucket", "n"])

    known = docs.where(F.col(f"`{text}`").isNotNull() & F.col(f"`{language}`").isNotNull())
    rows = (known.select(F.col(f"`{text}`").cast("string"), F.col(f"`{language}`").cast("string"))
            .mapInArrow(count, "language string, bucket long, n long")
            .groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows["language"].unique())
    counts = np.zeros((len(names), (1 << BUCKET_BITS) + 1))
    counts[np.searchsorted(names, rows["language"].to_numpy(dtype=object)) if names else [], rows["bucket"].to_numpy(dtype=np.int64)] = rows["n"]
    grams, texts = counts[:, :-1] + SMOOTHING, counts[:, -1:]
    return names, np.log(np.hstack([grams / grams.sum(axis=1, keepdims=True), texts / max(texts.sum(), 1)]))


def identify_language(docs: DataFrame, training: Column, text: str = "text", language: str = "lang",
                      keep: list[str] | None = None) -> DataFrame:
    """Adds ``lang_pred`` and its probability ``score`` to every row.

    The model learns from rows where ``training`` is true and text and language
    are not null; the number of distinct languages must be small enough for one
    row of 65,537 numbers each.  Texts that are null or have no letter, and all
    texts if nothing could be learned, are ``und`` with score 0.  Equal
    probabilities go to the first language in code point order.  Carried
    columns named like a result are replaced.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(docs.where(training), text, language))
    results = StructType([StructField("lang_pred", StringType()), StructField("score", DoubleType())])

    def scan_all():
        names, log_p = model.value

        def scan(part: TextSlice):
            if not names:
                return [[UNDETERMINED] * len(part), [0.0] * len(part)]
            buckets, owners, has_letter = ngram_buckets(part)
            total = np.array([np.bincount(owners, own[buckets], minlength=len(part)) + own[-1] for own in log_p])
            best = total.argmax(axis=0)
            score = 1 / np.exp(total - total.max(axis=0)).sum(axis=0)
            return [[names[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter, strict=True)],
                    pa.array(np.where(has_letter, score, 0.0))]

        return scan

    return with_text_results(docs, text, results, scan_all, keep)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document; one fifth of the documents is held out from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_language(docs.withColumn("held_out", held_out), ~held_out, keep=["doc_id", "held_out"])
    return found.select("doc_id", "held_out", "lang_pred", "score")
