"""Find benchmark passages inside documents.

A *window* is ``window`` consecutive words of a benchmark item (a shorter item
is one window).  A document word is hit when it lies inside any occurrence of
a window.  Finding windows is a set join with containment 1, so one shingle of
each window is a sufficient prefix:

1. every distinct window is described by its three-word shingles;
2. one pass over all documents counts how often those shingles occur;
3. each window is filed under its rarest shingle;
4. a document shingle found in that index proposes one alignment of the
   window; alignments that would leave the document are dropped (length and
   position bounds), and the rest are compared word by word.

The benchmark is the query set.  It is read in blocks of at most
``block_words`` words, each block is broadcast, and the blocks are applied one
after the other to the same rows, so a benchmark of any size is searched
without a shuffle of the documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tessera.sources.tables import read_table

from .scan import ALPHANUMERIC, TextSlice, run_hashes, text_slices, with_text_results

WINDOW = 13
SHINGLE = 3
BLOCK_WORDS = 2_000_000
#: A document is contaminated from this share of hit words on.
MIN_HIT_PERCENT = 5

_FILTER_BITS = 22

HITS = StructType([
    StructField("n_words", LongType()),
    StructField("hit_spans", ArrayType(StructType([StructField("start", IntegerType()), StructField("end", IntegerType())]))),
    StructField("hit_items", ArrayType(StringType())),
])


@dataclass
class WindowIndex:
    """Distinct windows of one benchmark block, and the shingles that lead to them."""

    item_ids: list[str]
    words: np.ndarray            # one row of word hashes per window, padded with zeros
    lengths: np.ndarray          # words in each window
    owner_of: np.ndarray         # items of window w: owners[owner_of[w]:owner_of[w + 1]]
    owners: np.ndarray
    shingle_sizes: list[int]
    shingles: np.ndarray         # sorted distinct shingle hashes of all windows
    window_shingles: np.ndarray  # per window and offset: index into shingles, -1 beyond its end
    anchors: np.ndarray | None = None   # shingles that windows are filed under, sorted
    filed_from: np.ndarray | None = None
    filed: np.ndarray | None = None     # window numbers in order of their anchor
    anchor_at: np.ndarray | None = None  # offset of the anchor inside the window

    def file_under_rarest(self, counts: np.ndarray) -> None:
        """File each window under the shingle with the lowest count in the corpus."""
        cost = np.where(self.window_shingles < 0, np.iinfo(np.int64).max, counts[self.window_shingles])
        at = cost.argmin(axis=1)
        rarest = self.window_shingles[np.arange(len(at)), at]
        order = np.argsort(rarest, kind="stable")
        used, first = np.unique(rarest[order], return_index=True)
        self.anchors, self.filed_from = self.shingles[used], np.append(first, len(order))
        self.filed, self.anchor_at = order, at[order]


def build_index(items: list[tuple[str, str]], window: int = WINDOW) -> WindowIndex | None:
    """Index the windows of ``(item_id, text)`` pairs; None when no item has a word."""
    found: dict[bytes, int] = {}
    rows, owners = [], []
    texts = pa.array([t or "" for _, t in items], type=pa.string())
    for row, part in text_slices(texts):
        words = part.words(ALPHANUMERIC)
        for i in range(len(part)):
            own = words.hashes[words.offsets[i]:words.offsets[i + 1]]
            size = min(window, len(own))
            for start in range(len(own) - size + 1 if size else 0):
                run = own[start:start + size]
                number = found.setdefault(run.tobytes(), len(rows))
                if number == len(rows):
                    rows.append(run)
                    owners.append({row + i})
                else:
                    owners[number].add(row + i)
    if not rows:
        return None
    lengths = np.array([len(r) for r in rows])
    table = np.zeros((len(rows), window), dtype=np.uint64)
    for n, r in enumerate(rows):
        table[n, :len(r)] = r
    sizes = sorted({min(SHINGLE, n) for n in lengths.tolist()})
    hashes = np.zeros((len(rows), window), dtype=np.uint64)
    valid = np.zeros((len(rows), window), dtype=bool)
    for n, r in enumerate(rows):
        size = min(SHINGLE, len(r))
        k = len(r) - size + 1
        hashes[n, :k], valid[n, :k] = run_hashes(r, size)[:k], True
    shingles = np.unique(hashes[valid])
    return WindowIndex(
        item_ids=[str(i) for i, _ in items], words=table, lengths=lengths,
        owner_of=np.cumsum([0, *map(len, owners)]), owners=np.array([x for o in owners for x in sorted(o)]),
        shingle_sizes=sizes, shingles=shingles,
        window_shingles=np.where(valid, np.searchsorted(shingles, hashes), -1))


class _Lookup:
    """Positions of sorted keys among many hashes; a small bit table turns most hashes away at once."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.maybe = np.zeros(1 << _FILTER_BITS, dtype=bool)
        self.maybe[keys >> np.uint64(64 - _FILTER_BITS)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions in ``hashes`` that hold a key, and the number of that key."""
        at = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - _FILTER_BITS)])
        key = np.minimum(np.searchsorted(self.keys, hashes[at]), len(self.keys) - 1)
        same = self.keys[key] == hashes[at]
        return at[same], key[same]


def _shingle_counts(docs: DataFrame, text: str, index) -> np.ndarray:
    """Occurrences in all documents of every shingle of the index."""

    def count(batches):
        own: WindowIndex = index.value
        lookup, total = _Lookup(own.shingles), np.zeros(len(own.shingles), dtype=np.int64)
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                words = part.words(ALPHANUMERIC)
                for size in own.shingle_sizes:
                    hashes, fits = words.runs(size)
                    at, key = lookup.find(hashes)
                    total += np.bincount(key[fits[at]], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["shingle", "n"])

    sums = (docs.select(F.col(f"`{text}`").cast("string")).mapInArrow(count, "shingle long, n long")
            .groupBy("shingle").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(len(index.value.shingles), dtype=np.int64)
    counts[sums["shingle"].to_numpy(dtype=np.int64)] = sums["n"].to_numpy(dtype=np.int64)
    return counts


def find_windows(part: TextSlice, index: WindowIndex, lookup: _Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray, object]:
    """All occurrences: text number, word position in the slice, window number; and the slice's words."""
    words = part.words(ALPHANUMERIC)
    texts, places, windows = [], [], []
    doc_of = np.repeat(np.arange(len(part)), words.counts())
    for size in index.shingle_sizes:
        hashes, fits = words.runs(size)
        at, key = lookup.find(hashes)
        at, key = at[fits[at]], key[fits[at]]
        many = index.filed_from[key + 1] - index.filed_from[key]
        slot = np.repeat(index.filed_from[key] - np.cumsum(many) + many, many) + np.arange(many.sum())
        window, at = index.filed[slot], np.repeat(at, many)
        start, doc, length = at - index.anchor_at[slot], doc_of[at], index.lengths[window]
        ok = ((np.minimum(length, SHINGLE) == size) & (start >= words.offsets[doc])
              & (start + length <= words.offsets[doc + 1]))
        start, doc, window, length = start[ok], doc[ok], window[ok], length[ok]
        for k in range(index.words.shape[1]):
            inside = k < length
            same = ~inside | (words.hashes[np.where(inside, start + k, 0)] == index.words[window, k])
            start, doc, window, length = start[same], doc[same], window[same], length[same]
        texts.append(doc)
        places.append(start)
        windows.append(window)
    return np.concatenate(texts), np.concatenate(places), np.concatenate(windows), words


def _merged(spans: list[tuple[int, int]]) -> list[dict]:
    out: list[list[int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1][1] = max(out[-1][1], end)
        else:
            out.append([start, end])
    return [{"start": a, "end": b} for a, b in out]


def _blocks(items: DataFrame, item_id: str, text: str, block_words: int) -> Iterator[list[tuple[str, str]]]:
    block, size = [], 0
    rows = items.select(F.col(f"`{item_id}`").cast("string"), F.col(f"`{text}`").cast("string"))
    for i, t in rows.where(f"`{text}` is not null and `{item_id}` is not null").toLocalIterator():
        block.append((i, t))
        size += len(t) // 2 + 1
        if size >= block_words:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_hits(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                   item_text: str = "text", window: int = WINDOW, block_words: int = BLOCK_WORDS,
                   keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (merged word ranges) and ``hit_items`` (sorted distinct ids).

    Null and empty texts have no words and no hits.  Items without an id or a
    word match nothing, repeated items count once, and an empty benchmark hits
    nothing.  Carried columns named like a result are replaced.
    """
    spark = docs.sparkSession
    indexes = []
    for block in _blocks(items, item_id, item_text, block_words):
        index = build_index(block, window)
        if index is not None:
            index.file_under_rarest(_shingle_counts(docs, text, spark.sparkContext.broadcast(index)))
            indexes.append(spark.sparkContext.broadcast(index))

    def scan_all():
        own = [(b.value, _Lookup(b.value.anchors)) for b in indexes]

        def scan(part: TextSlice):
            spans: dict[int, list] = {}
            ids: dict[int, set] = {}
            words = None
            for index, lookup in own:
                docs_hit, starts, windows, words = find_windows(part, index, lookup)
                for d, s, w in zip(docs_hit.tolist(), starts.tolist(), windows.tolist(), strict=True):
                    s -= int(words.offsets[d])
                    spans.setdefault(d, []).append((s, s + int(index.lengths[w])))
                    ids.setdefault(d, set()).update(index.item_ids[o] for o in index.owners[index.owner_of[w]:index.owner_of[w + 1]])
            words = words or part.words(ALPHANUMERIC)
            return [pa.array(words.counts()), [_merged(spans.get(i, [])) for i in range(len(part))],
                    [sorted(ids.get(i, ())) for i in range(len(part))]]

        return scan

    return with_text_results(docs, text, HITS, scan_all, keep)


def n_hit_words() -> F.Column:
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def is_contaminated(min_hit_percent: int = MIN_HIT_PERCENT) -> F.Column:
    """Whether hit words make up at least ``min_hit_percent`` of a document's words."""
    return (n_hit_words() > 0) & (n_hit_words() * 100 >= F.col("n_words") * min_hit_percent)


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document comes from benchmark items, and from which.

    One row per document: word count, hit words, number of items with an
    occurring window, SHA-256 of their sorted ids, and whether the document
    is contaminated.
    """
    hits = benchmark_hits(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), keep=["doc_id"])
    return hits.select(
        "doc_id", "n_words", n_hit_words().alias("n_hit"), F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"), is_contaminated().alias("contaminated"))
