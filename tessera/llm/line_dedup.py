"""Remove passages that other documents already hold, however their lines are wrapped.

Documents are compared by runs of ``n`` words.  Hashing every run of every text
would be too much, so each window of ``n`` neighbouring runs sends only the run
with the smallest hash (winnowing; Schleimer, Wilkerson and Aiken, 2003).  The
choice depends on the window's words alone.  Two texts that share ``2 * n - 1``
words or more share a whole window, and so at least one chosen run.

1. Chosen runs are counted over all documents.
2. The hashes that occur again fill a bit table of fixed size, and a second
   scan emits only the runs that the table lets through, with a digest of
   their words.
3. Each run's first occurrence, by document id, stays, and later ones go.
4. A repeated passage rarely begins and ends with a chosen run, so matches grow
   word by word as long as the neighbouring words equal those around the first
   occurrence.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tessera.sources.tables import read_table

from .scan import SPACE_SEPARATED, TextSlice, free_name, mix, ranges, text_slices, translate, with_text_results
from .staging import staged

#: Shorter repeats are phrases that documents may share by chance.
MIN_WORDS = 25

_FILTER_BITS = 27
_ROW_BITS = 24
#: Low bits of a run's rank that tell equal runs of one text apart.
_PLACE_BITS = 20

#: Bytes of the digest that stands for the words of a run.
_DIGEST = 12
#: Bytes of a neighbouring word's hash; two words agree by chance once in 16 million cases.
_SHORT = 3

_BLANKS = np.where(SPACE_SEPARATED, np.arange(256), 0x20).astype(np.uint8)


def _sliding(values: np.ndarray, n: int, best: np.ufunc) -> np.ndarray:
    """The best of the ``n`` values from each position on; windows past the end are cut off there."""
    out, size = values.copy(), 1
    while size < n:
        step = min(size, n - size)
        out[:-step] = best(out[:-step], out[step:])
        size += step
    return out


class SpacedWords:
    """Words of a slice, in a copy of its text that has one blank between words."""

    def __init__(self, part: TextSlice):
        inside = translate(part.data, SPACE_SEPARATED)
        at = np.flatnonzero(inside | np.append(False, inside)[:-1])
        self.text = TextSlice(translate(part.data[at], _BLANKS), np.searchsorted(at, part.offsets))
        self.words = self.text.words(SPACE_SEPARATED, fold=False)
        self.offsets = self.words.offsets
        #: Where each word begins in the slice itself.
        self.starts = at[self.words.starts]

    def chosen_runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of the runs of ``n`` words that stand for their windows."""
        words = self.words
        if len(words.hashes) < n:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        fits = words.run_fits(n)
        runs = np.zeros(len(fits), dtype=np.uint64)
        runs[:len(fits) - n + 1] = self.text.span_hashes(words.starts[:len(fits) - n + 1], words.ends[n - 1:])
        place = np.arange(len(fits)) - np.repeat(words.offsets[:-1], words.counts())
        low = np.uint64(_PLACE_BITS)
        rank = np.where(fits, runs >> low << low | mix(place.astype(np.uint64)) >> np.uint64(64 - _PLACE_BITS), np.uint64(2**64 - 1))
        # Texts with less than one window of runs have a single, shorter one.
        smallest = np.where(fits & (words.run_fits(2 * n - 1) | (place == 0)), _sliding(rank, n, np.minimum), np.uint64(0))
        first = np.flatnonzero(fits & (rank == _sliding(smallest[::-1], n, np.maximum)[::-1]))
        return first, runs[first]


def _short_hashes(spaced: SpacedWords) -> np.ndarray:
    """``_SHORT`` bytes of each word's hash, to compare the words around a run."""
    return np.ascontiguousarray(spaced.words.hashes.view(np.uint8).reshape(-1, 8)[:, :_SHORT])


def _repeated_runs(texts: DataFrame, n: int) -> np.ndarray:
    """A bit table, indexed by the leading bits of a run's hash, of the chosen runs that occur more than once."""

    def count(batches):
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                yield pa.RecordBatch.from_arrays([pa.array(SpacedWords(part).chosen_runs(n)[1].view(np.int64))], names=["run"])

    slot = F.shiftrightunsigned("run", 64 - _FILTER_BITS)
    found = (texts.select("text").mapInArrow(count, "run long").groupBy("run").count().where("count > 1")
             .groupBy(F.shiftright(slot, 6).alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(run, {64 - _FILTER_BITS}) & 63 as int))")).alias("bits"))
             .toPandas())
    table = np.zeros(1 << (_FILTER_BITS - 6), dtype=np.int64)
    table[found["word"].to_numpy(dtype=np.int64)] = found["bits"].to_numpy(dtype=np.int64)
    return table.view(np.uint64)


def _occurrences(texts: DataFrame, repeated, n: int) -> DataFrame:
    """Where the runs that occur more than once stand, and the words around them."""

    def emit(batches):
        table = repeated.value
        for batch in batches:
            for row, part in text_slices(batch.column(2)):
                spaced = SpacedWords(part)
                start, run = spaced.chosen_runs(n)
                slot = run >> np.uint64(64 - _FILTER_BITS)
                start = start[(table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1]
                doc = np.searchsorted(spaced.offsets, start, side="right") - 1
                low, high = spaced.offsets[doc], spaced.offsets[doc + 1]
                short = _short_hashes(spaced)
                data = spaced.text.data.tobytes()
                digests = [blake2b(data[a:b], digest_size=_DIGEST).digest()
                           for a, b in zip(spaced.words.starts[start].tolist(), spaced.words.ends[start + n - 1].tolist(), strict=True)]

                def around(first, last):
                    at, offsets = ranges(first, last)
                    return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(offsets * np.int32(_SHORT)), pa.py_buffer(short[at].tobytes())])

                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(row + doc)), batch.column(1).take(pa.array(row + doc)),
                    pa.array((start - low).astype(np.int32)), pa.array(digests, pa.binary()),
                    around(np.maximum(start - n + 1, low), start), around(start + n, np.minimum(start + 2 * n - 1, high)),
                ], names=["doc", "row_key", "word", "run", "before", "after"])

    id_type = texts.schema["doc"].dataType.simpleString()
    return staged(texts.select("doc", "row_key", "text").mapInArrow(
        emit, f"doc {id_type}, row_key long, word int, run binary, before binary, after binary"))


def _later_occurrences(found: DataFrame, n: int) -> DataFrame:
    """Runs that occur before, per row key: their first word, and the words around their first occurrence.

    ``free`` is the first word that may go: a run may overlap its own first occurrence.
    """
    first = (found.groupBy("run").agg(F.min(F.struct("doc", "row_key", "word", "before", "after")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("run", F.struct("first.row_key", "first.word", "first.before", "first.after").alias("first")))
    same_row = F.col("row_key").eqNullSafe(F.col("first.row_key"))
    return (found.select("row_key", "word", "run").join(first, "run")
            .where(~(same_row & (F.col("word") == F.col("first.word"))))
            .select("row_key", "word", F.when(same_row, F.col("first.word") + n).otherwise(0).alias("free"), "first.before", "first.after"))


def _without_runs(docs: DataFrame, found: DataFrame, row_key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``docs`` in rows that may hold one of the runs ``found``, and rows that surely hold none.

    The rows with runs set a table of bits, small enough to broadcast.  With
    many more such rows than bits, more of the others count as possible.
    """
    word, bits = free_name(docs, "_word"), free_name(docs, "_bits")

    def slot(key: str):
        return F.shiftrightunsigned(F.col(key), 64 - _ROW_BITS)

    def bit(key: str):
        return F.call_function("shiftleft", F.lit(1).cast("long"), slot(key).bitwiseAND(63).cast("int"))

    table = staged(found.groupBy(F.shiftright(slot("row_key"), 6).alias(word)).agg(F.bit_or(bit("row_key")).alias(bits)))
    marked = docs.withColumn(word, F.shiftright(slot(row_key), 6)).join(F.broadcast(table), word, "left")
    possible = F.coalesce(F.col(bits).bitwiseAND(bit(row_key)) != 0, F.lit(False))
    return marked.where(possible).drop(word, bits), marked.where(~possible).drop(word, bits)


def _repeated_words(spaced: SpacedWords, found: pa.ListArray, n: int) -> np.ndarray:
    """Which words of a slice belong to matches, grown over equal neighbouring words."""
    matches = found.flatten()
    doc = np.repeat(np.arange(len(found)), np.nan_to_num(found.value_lengths().to_numpy(zero_copy_only=False)).astype(np.int64))
    low, high = spaced.offsets[doc], spaced.offsets[doc + 1]
    last = low + matches.field("word").to_numpy() + n
    low = low + matches.field("free").to_numpy()
    first = np.maximum(last - n, low)
    change = np.zeros(len(spaced.words.hashes) + 1, dtype=np.int64)
    np.add.at(change, first, 1)
    np.add.at(change, last, -1)
    gone = np.cumsum(change)[:-1] > 0
    short = _short_hashes(spaced).tobytes()
    # Only matches at the edge of a run can grow.
    for k in np.flatnonzero((first > low) & ~gone[first - 1]):
        at = first[k]
        near = matches.field("before")[int(k)].as_py()
        while near and at > low[k] and near.endswith(short[_SHORT * (at - 1):_SHORT * at]):
            near = near[:-_SHORT]
            at -= 1
            gone[at] = True
    for k in np.flatnonzero((last < high) & ~gone[np.minimum(last, len(gone) - 1)]):
        at = last[k]
        near = matches.field("after")[int(k)].as_py()
        while near and at < high[k] and near.startswith(short[_SHORT * at:_SHORT * (at + 1)]):
            near = near[_SHORT:]
            gone[at] = True
            at += 1
    return gone


def without_repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id",
                              min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``removed_words`` (long).

    Passages of ``2 * min_words - 1`` words or more are always found, those of
    fewer than ``min_words`` words stay, and those in between are found when the
    texts around them allow it.  Any white space between two words counts as the
    same.  A passage stays in the document with the smallest id (null first)
    and, in there, at its first place.  Texts without a repeated passage are
    returned unchanged; a text that consists of repeated passages becomes empty.
    Null texts stay null.  Rows with equal id and text are one document here, so
    they come back equal.  A carried column named ``removed_words`` is replaced.
    """
    row_key, found_in, no_text, source_text = (free_name(docs, n) for n in ("_row_key", "_matches", "_no_text", "_source_text"))
    key = F.xxhash64(F.col(f"`{doc_id}`"), F.col(f"`{text}`"))
    texts = docs.select(F.col(f"`{doc_id}`").alias("doc"), key.alias("row_key"), F.col(f"`{text}`").cast("string").alias("text"))
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_runs(texts, min_words))
    occurrences = _occurrences(texts, repeated, min_words)
    matches = (_later_occurrences(occurrences, min_words).groupBy("row_key")
               .agg(F.collect_set(F.struct("word", "free", "before", "after")).alias(found_in))
               .withColumnRenamed("row_key", row_key))
    text_name = next(f.name for f in docs.schema if f.name.lower() == text.lower())
    results = StructType([StructField(text_name, StringType()), StructField("removed_words", LongType())])
    # Only texts with a repeated run move to meet their matches.
    possible, unique = _without_runs(docs.withColumn(row_key, key), occurrences, row_key)
    joined = possible.join(matches, row_key, "left")
    joined = joined.unionByName(unique.withColumn(found_in, F.lit(None).cast(joined.schema[found_in].dataType))).drop(row_key)

    def scan_all():
        def scan(part: TextSlice, found: pa.Array, nulls: pa.Array):
            texts_out = [None if is_null else part.text(i) for i, is_null in enumerate(nulls.to_pylist())]
            removed = [0] * len(part)
            if found.null_count < len(found):
                spaced = SpacedWords(part)
                gone = _repeated_words(spaced, found, min_words)
                touched = np.add.reduceat(np.append(gone, False), spaced.offsets[:-1]) * (np.diff(spaced.offsets) > 0)
                for i in np.flatnonzero(touched):
                    a, b = spaced.offsets[i], spaced.offsets[i + 1]
                    edges = a + np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b], [0]])))
                    pieces, at = [], part.offsets[i]
                    for s, e in zip(edges[::2], edges[1::2], strict=True):
                        if e - s >= min_words:
                            pieces.append(part.data[at:spaced.starts[s]].tobytes())
                            at = spaced.starts[e] if e < b else part.offsets[i + 1]
                            removed[i] += int(e - s)
                    if removed[i]:
                        texts_out[i] = b"".join([*pieces, part.data[at:part.offsets[i + 1]].tobytes()])
            return [pa.array(texts_out, pa.binary()), removed]

        return scan

    out = with_text_results(joined.withColumn(no_text, F.col(f"`{text}`").isNull()).withColumn(source_text, F.col(f"`{text}`")),
                            source_text, results, scan_all, keep=[c for c in docs.columns if c != text_name],
                            inputs=(found_in, no_text))
    return out.select(*(f"`{c}`" for c in docs.columns if c.lower() != "removed_words"), "removed_words")


def documents_without_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the passages removed that an earlier document holds."""
    return without_repeated_passages(read_table(spark, data_dir, "documents").select("doc_id", "text"))
