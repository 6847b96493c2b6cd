"""Mine the phrases whose words keep company, per language, with exact counts.

Frequent phrases are found with Toivonen's sampling method.  A sample of the
texts proposes phrases, with a lower bar than the whole corpus has.  One pass
over all texts then counts what was proposed and its negative border: all
phrases that were not proposed although their first and their last words were.
If part of the border is frequent, phrases that contain it may be missing, so a
further pass counts those, until the border holds nothing new.

These passes count 64-bit keys of phrases, in sorted blocks that tasks merge,
so that no text is shuffled.  Two phrases with one key only raise each other's
count.  The last pass therefore takes the phrases with a frequent key from the
texts and counts them exactly, word by word.

Sets of keys reach the tasks as a table of bits.  A phrase that shares a bit
with another one is counted without need, which changes no result.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tessera.sources.tables import read_table

from .scan import FOLD_CASE, TextSlice, mix, ranges, run_hashes, spans_to_arrow, text_slices, translate
from .staging import staged

#: Phrases have up to this many words and occur at least MIN_COUNT times.
LONGEST = 4
MIN_COUNT = 30
#: A phrase goes if a longer one around it has at least this percentage of its occurrences.
COVERED = 80
PER_LANGUAGE = 2000

#: One text in this many is in the sample, where half the expected count is enough, but at least two.
SAMPLE = 8
#: Bits for each proposed phrase, and the largest table (2**30 bits are 128 MB).
_BITS_EACH, _MAX_BITS = 16, 30
_SLICE_BYTES = 2 << 20

_BREAK = np.zeros(256, dtype=np.uint8)
_BREAK[[*b".,;:!?\n\v\f\r"]] = 1
_WORD = _BREAK == 0
_WORD[[0x20, 0x09]] = False


class Pieces:
    """Words of a slice of texts, lower-cased, and where phrases may run."""

    def __init__(self, part: TextSlice, languages: pa.Array):
        self.words = words = part.runs_of(translate(part.data, _WORD), fold=True)
        self.text = np.repeat(np.arange(len(part)), words.counts())
        breaks = np.concatenate([[0], np.cumsum(translate(part.data, _BREAK), dtype=np.int64)])
        self.piece = breaks[words.starts] + self.text
        coded = languages.dictionary_encode()
        hashes = [int.from_bytes(blake2b((x or "").encode(), digest_size=8).digest(), "little") for x in coded.dictionary.to_pylist()]
        self.language = np.array([*hashes, 0], dtype=np.uint64)[coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)][self.text]
        self.data = part.data

    def fits(self, n: int) -> np.ndarray:
        """Whether the ``n`` words from each word on lie in one piece."""
        ok = np.zeros(len(self.piece), dtype=bool)
        starts = max(len(ok) - n + 1, 0)
        ok[:starts] = self.piece[:starts] == self.piece[n - 1:]
        return ok

    def keys(self, n: int) -> np.ndarray:
        """Key of the language and the ``n`` words from each word on; its last two bits tell ``n``."""
        return mix(run_hashes(self.words.hashes, n) ^ self.language) & np.uint64(2**64 - 4) | np.uint64(n - 1)

    def phrases(self, first: np.ndarray, n: int) -> pa.Array:
        """The ``n`` words from each word of ``first`` on, joined by one space."""
        word = (first[:, None] + np.arange(n)).ravel()
        at, offsets = ranges(self.words.starts[word], self.words.ends[word] + 1)
        spaced = FOLD_CASE[self.data[np.minimum(at, len(self.data) - 1)]]
        spaced[offsets[1:] - 1] = 0x20
        return spans_to_arrow(spaced, offsets[:-1:n], offsets[n::n] - 1).cast(pa.string())


def _has(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(65 - (len(table) * 8).bit_length())
    return (table[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _bit_table(keys: DataFrame, bits: int) -> np.ndarray:
    """Table of ``2**bits`` bits, set at the leading bits of the column ``key``; tasks build 128 KB of it at a time."""
    inside = min(bits, 20)

    def build(batches):
        chunks: dict[int, np.ndarray] = {}
        for batch in batches:
            slot = batch.column(0).to_numpy().view(np.uint64) >> np.uint64(64 - bits)
            for chunk in np.unique(slot >> np.uint64(inside)):
                own = slot[slot >> np.uint64(inside) == chunk] & np.uint64((1 << inside) - 1)
                chunks.setdefault(int(chunk), np.zeros(1 << inside, dtype=bool))[own] = True
        for chunk, bit in chunks.items():
            yield pa.RecordBatch.from_pylist([{"chunk": chunk, "bytes": np.packbits(bit, bitorder="little").tobytes()}])

    table = np.zeros((1 << (bits - inside), 1 << (inside - 3)), dtype=np.uint8)
    for row in keys.repartition(F.shiftrightunsigned("key", 64 - bits + inside)).mapInArrow(build, "chunk long, bytes binary").collect():
        table[row["chunk"]] |= np.frombuffer(row["bytes"], dtype=np.uint8)
    return table.ravel()


def _frequent_keys(texts: DataFrame, min_count: int, buckets: int, table: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Keys that occur ``min_count`` times, of the phrases whose first and last words are in ``table``, but not both in ``before``.

    Without ``table`` all phrases are counted but the longest.  ``buckets`` is a
    power of two; one task merges a bucket of keys at a time.
    """
    shared = texts.sparkSession.sparkContext.broadcast((table, before))

    def count(batches):
        new, old = shared.value
        for batch in batches:
            for row, part in text_slices(batch.column(1), _SLICE_BYTES):
                pieces, found = Pieces(part, batch.column(0).slice(row, len(part))), []
                for n in range(1, LONGEST + 1 if new is not None else LONGEST):
                    wanted = pieces.fits(n)
                    if new is not None and n > 1:
                        known = _has(new, keys)
                        wanted[:-1] &= known[:-1] & known[1:]
                        if old is not None:
                            known = _has(old, keys)
                            wanted[:-1] &= ~(known[:-1] & known[1:])
                    keys = pieces.keys(n)
                    if old is None or n > 1:
                        found.append(keys[wanted])
                keys, counts = np.unique(np.concatenate(found), return_counts=True)
                bucket = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
                first = np.flatnonzero(np.diff(bucket, prepend=np.uint64(buckets)))
                offsets = pa.array(np.append(first, len(keys)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    pa.array(bucket[first].astype(np.int64)), pa.ListArray.from_arrays(offsets, pa.array(keys.view(np.int64))),
                    pa.ListArray.from_arrays(offsets, pa.array(counts.astype(np.int32)))], names=["bucket", "keys", "counts"])

    def merge(batches):
        held, bucket = [], None
        for batch in batches:
            for i, own in enumerate(batch.column(0).to_pylist()):
                if own != bucket and held:
                    yield total(held)
                    held = []
                bucket = own
                held.append([batch.column(c)[i].values.to_numpy() for c in (1, 2)])
        if held:
            yield total(held)

    def total(held):
        keys, counts = (np.concatenate(x) for x in zip(*held, strict=True))
        order = np.argsort(keys)
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        enough = np.add.reduceat(counts, first, dtype=np.int64) >= min_count
        return pa.RecordBatch.from_arrays([pa.array(keys[first[enough]])], names=["key"])

    return (texts.mapInArrow(count, "bucket long, keys array<long>, counts array<int>")
            .repartition("bucket").sortWithinPartitions("bucket").mapInArrow(merge, "key long"))


def _counted(texts: DataFrame, table: np.ndarray) -> DataFrame:
    """Exact counts of the phrases with a key in ``table``; the number of all words of a language comes as a phrase of no words."""
    shared = texts.sparkSession.sparkContext.broadcast(table)

    def count(batches):
        for batch in batches:
            for row, part in text_slices(batch.column(1), _SLICE_BYTES):
                languages = batch.column(0).slice(row, len(part))
                pieces = Pieces(part, languages)
                yield found(languages, pa.array([""] * len(part)), 0, pieces.words.counts())
                for n in range(1, LONGEST + 1):
                    keys = pieces.keys(n)
                    at = np.flatnonzero(pieces.fits(n) & _has(shared.value, keys))
                    _, first, counts = np.unique(keys[at], return_index=True, return_counts=True)
                    yield found(languages.take(pa.array(pieces.text[at[first]])), pieces.phrases(at[first], n), n, counts)

    def found(languages, phrases, n, counts):
        return pa.RecordBatch.from_arrays([languages, pa.array(np.full(len(counts), n, dtype=np.int32)), phrases, pa.array(counts.astype(np.int64))],
                                          names=["lang", "words", "phrase", "n"])

    return texts.mapInArrow(count, "lang string, words int, phrase string, n long").groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _proposed(texts: DataFrame, min_count: int) -> DataFrame:
    """Keys of all phrases but the longest that are frequent in a sample of the texts."""
    return _frequent_keys(texts.where(F.xxhash64("text") % SAMPLE == 0), max(2, min_count // (2 * SAMPLE)), 256)


def frequent_phrases(texts: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """Every phrase of up to ``LONGEST`` words that occurs ``min_count`` times: lang, words, phrase and its exact count n.

    ``texts`` has the columns lang and text, without nulls.  One row of no words
    gives the number of all words of each language.
    """
    keys = staged(_proposed(texts, min_count))
    proposed = keys.count()
    bits = min(max(16, (_BITS_EACH * proposed).bit_length()), _MAX_BITS)
    buckets = max(256, 1 << (proposed >> 14).bit_length())
    table, before, frequent = _bit_table(keys, bits), None, 0
    while True:
        keys = staged(_frequent_keys(texts, min_count, buckets, table, before))
        frequent |= _bit_table(keys, bits)
        grown = table | _bit_table(keys.where(F.col("key").bitwiseAND(3) < LONGEST - 1), bits)
        if (grown == table).all():
            return staged(_counted(texts, frequent).where((F.col("n") >= min_count) | (F.col("words") == 0)))
        table, before = grown, table


def _exact(column: Column | str) -> Column:
    return (F.col(column) if isinstance(column, str) else column).cast("decimal(28,0)")


def collocations(docs: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT, top: int = PER_LANGUAGE) -> DataFrame:
    """The ``top`` phrases of each language by how surely their parts come together.

    Words are split at blanks and tabs and never joined across punctuation or
    line ends; only A-Z is lower-cased.  A phrase of ``a`` occurrences, cut in
    two parts of ``l`` and ``r`` occurrences, scores 2,000,000 a / (l + r),
    rounded down, at its weakest cut (the first of equal ones).  Phrases that
    mostly occur inside a longer one are left out.  ``n`` is the number of all
    words of the language.

    Texts without a language count as ``und``; null texts have no words.
    Repeated rows count each time.  Other columns are ignored.
    """
    texts = docs.select(F.coalesce(F.col(f"`{language}`").cast("string"), F.lit("und")).alias("lang"),
                        F.coalesce(F.col(f"`{text}`").cast("string"), F.lit("")).alias("text"))
    known = frequent_phrases(texts, min_count)
    counts = known.select("lang", "phrase", F.col("n").alias("f")).where("phrase <> ''")

    phrases = known.where("words > 1").select("lang", "words", "phrase", F.col("n").alias("a"))
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
            .withColumn("left", F.expr("substring_index(phrase, ' ', k)")).withColumn("right", F.expr("substring_index(phrase, ' ', k - words)"))
            .join(counts.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l")), ["lang", "left"])
            .join(counts.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r")), ["lang", "right"])
            .withColumn("score", F.expr("2000000 * cast(a as decimal(28,0)) div (cast(l as decimal(28,0)) + r)")))
    weakest = cuts.groupBy("lang", "phrase").agg(F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    parts = F.expr("""flatten(transform(sequence(2, words - 1), size -> transform(sequence(1, words - size + 1),
                      first -> array_join(slice(split(phrase, ' ', -1), first, size), ' '))))""")
    around = (phrases.where("words > 2").select("lang", F.explode(parts).alias("phrase"), "a")
              .groupBy("lang", "phrase").agg(F.max("a").alias("longer")))
    own = (weakest.join(around, ["lang", "phrase"], "left")
           .where(F.col("longer").isNull() | (100 * _exact("longer") < COVERED * _exact("a")))
           .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # Ranked within parts of each language first, so that no task sorts a whole one.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    best = (own.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
            .withColumn("rank", F.row_number().over(W.partitionBy("lang", "part").orderBy(*order))).where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(W.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top))
    totals = known.where("words = 0").select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language in the documents."""
    return collocations(read_table(spark, data_dir, "documents"))
