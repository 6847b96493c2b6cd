"""Vectorised scanning of text columns inside Spark tasks.

Spark partitions the rows; each task receives Arrow batches, and the helpers
here turn a slice of a text column into numpy arrays of word positions and
64-bit word hashes, without a Python object per word.  A slice holds at most
``SLICE_BYTES`` of text (or one longer text), which bounds a task's memory
whatever the batch size.

Words are runs of bytes of a byte class.  All classes used here treat every
byte of a non-ASCII character alike, so byte runs and character runs agree.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

SLICE_BYTES = 1 << 20

#: Words end at ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_SEPARATED = np.ones(256, dtype=bool)
SPACE_SEPARATED[[0x20, *range(0x09, 0x0E)]] = False
#: Words of ASCII letters, digits and any non-ASCII character.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

FOLD_CASE = np.arange(256, dtype=np.uint8)
FOLD_CASE[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones((2, 1), dtype=np.uint64)


def _position_factors(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse modulo 2**64, for ``n`` positions."""
    global _powers
    if _powers.shape[1] < n:
        size = max(n, SLICE_BYTES + 1)
        steps = np.ones((2, size), dtype=np.uint64)
        steps[0, 1:] = _BASE
        steps[1, 1:] = pow(_BASE, -1, 2**64)
        _powers = np.multiply.accumulate(steps, axis=1)
    return _powers


def translate(data: np.ndarray, table: np.ndarray) -> np.ndarray:
    """``table[data]`` for byte data and a table of 256 one-byte values."""
    return np.frombuffer(data.tobytes().translate(table.tobytes()), dtype=table.dtype)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


@dataclass
class TextSlice:
    """Consecutive texts as one byte array; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls are empty."""

    data: np.ndarray
    offsets: np.ndarray
    _sums: dict[bool, np.ndarray] = field(default_factory=dict, repr=False)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def text(self, i: int) -> bytes:
        return self.data[self.offsets[i]:self.offsets[i + 1]].tobytes()

    def span_hashes(self, starts: np.ndarray, ends: np.ndarray, fold: bool = False) -> np.ndarray:
        """64-bit hashes of the byte spans ``[starts, ends)``: equal bytes give equal hashes anywhere."""
        sums, down = self._prefix_sums(fold), _position_factors(len(self.data) + 1)[1]
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))

    def _prefix_sums(self, fold: bool) -> np.ndarray:
        if fold not in self._sums:
            n = len(self.data)
            values = (translate(self.data, FOLD_CASE) if fold else self.data).astype(np.uint64)
            values *= _position_factors(n + 1)[0][:n]
            sums = np.zeros(n + 1, dtype=np.uint64)
            np.cumsum(values, out=sums[1:])
            self._sums[fold] = sums
        return self._sums[fold]

    def words(self, kind: np.ndarray, fold: bool = True) -> "Words":
        """Every word of every text: runs of bytes of ``kind``; ``fold`` ignores the case of A-Z."""
        return self.runs_of(translate(self.data, kind), fold)

    def runs_of(self, wanted: np.ndarray, fold: bool = True) -> "Words":
        """The runs of wanted bytes of every text."""
        inside = np.append(wanted, False)
        begins = inside.copy()
        begins[1:] &= ~inside[:-1]
        breaks = self.offsets[self.offsets < len(self.data)]
        begins[breaks] = inside[breaks]
        stops = np.zeros(len(self.data) + 1, dtype=bool)
        stops[1:] = inside[:-1] & (~inside[1:] | begins[1:])
        starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
        return Words(self.span_hashes(starts, ends, fold), np.searchsorted(starts, self.offsets), starts, ends)


@dataclass
class Words:
    """Word hashes in text order; text ``i`` owns words ``offsets[i]`` up to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words that start at each word, and whether the run stays in its text."""
        return run_hashes(self.hashes, n), self.run_fits(n)

    def run_fits(self, n: int) -> np.ndarray:
        last = np.repeat(self.offsets[1:], self.counts())
        return np.arange(len(self.hashes)) + n <= last


def run_hashes(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the ``n`` values from each position on; runs past the end are cut off there."""
    out = np.full(len(words), n, dtype=np.uint64)
    factor = 1
    for k in range(min(n, len(words))):
        factor = factor * 0xD6E8FEB86659FD93 % 2**64
        out[: len(words) - k] += words[k:] * np.uint64(factor)
    return mix(out)


def ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the ranges ``[starts, ends)`` in one array, and where each range begins in it."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)])
    return np.repeat(starts - offsets[:-1], ends - starts) + np.arange(offsets[-1]), offsets.astype(np.int32)


def spans_to_arrow(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte spans ``[starts, ends)`` as a binary column."""
    at, offsets = ranges(starts, ends)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data[at])])


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, TextSlice]]:
    """Cut a string column into slices of bounded size; yields each slice with its first row."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return
    off = np.frombuffer(offsets, dtype=np.int32)[column.offset: column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(off, off[row] + slice_bytes, side="right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, TextSlice(raw[off[row]:off[end]], off[row:end + 1] - off[row])
        row = end


def free_name(df: DataFrame, stem: str) -> str:
    """``stem``, lengthened until no column of ``df`` has that name."""
    taken = {c.lower() for c in df.columns}
    while stem.lower() in taken:
        stem += "_"
    return stem


def with_text_results(docs: DataFrame, text: str, results: StructType,
                      scan: Callable[[], Callable[..., list]],
                      keep: list[str] | None = None, inputs: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with result columns computed from whole texts.

    ``scan()`` runs once in every task and returns a function that maps a
    ``TextSlice``, and the rows' Arrow arrays of the columns ``inputs``, to one
    list or Arrow array for each field of ``results``.
    ``keep`` names the columns to carry along (default: all).  As with
    ``withColumn``, a carried column with the name of a result is replaced.
    """
    taken = {f.name.lower() for f in results}
    kept = [f for f in docs.schema if f.name.lower() not in taken
            and (keep is None or f.name.lower() in {k.lower() for k in keep})]
    text_name = next(f.name for f in docs.schema if f.name.lower() == text.lower())
    extra = "_scanned_text"
    while extra in {f.name for f in kept}:
        extra += "_"
    carried = {f.name: i for i, f in enumerate(kept)}
    columns = [docs[f"`{f.name}`"] for f in kept]
    at = carried.get(text_name, len(kept))
    if at == len(kept):
        columns.append(docs[f"`{text_name}`"].cast("string").alias(extra))
    first_input = len(columns)
    columns += [docs[f"`{name}`"].alias(f"{extra}_{name}") for name in inputs]
    schema = StructType([*(StructField(f.name, f.dataType, True) for f in kept), *results])
    n_kept, names = len(kept), schema.fieldNames()

    def run(batches):
        fn = scan()
        types = None
        for batch in batches:
            for row, part in text_slices(batch.column(at)):
                found = fn(part, *(batch.column(first_input + i).slice(row, len(part)) for i in range(len(inputs))))
                if types is None:
                    from pyspark.sql.pandas.types import to_arrow_schema
                    types = [f.type for f in to_arrow_schema(results)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(i).slice(row, len(part)) for i in range(n_kept)),
                     *(x.cast(t) if isinstance(x, pa.Array) else pa.array(x, type=t) for x, t in zip(found, types, strict=True))],
                    names=names)

    return docs.select(*columns).mapInArrow(run, schema)
