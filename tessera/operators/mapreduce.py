"""Map/reduce with user functions over DataFrames.

A user's mapper turns one document (a dict) into any number of output
documents; a reducer receives a key and an iterator over that key's values
and returns one or several documents.  Spark does the partitioning and the
shuffle: mappers run batch-wise in ``mapInArrow``, reducers run per key in a
grouped ``applyInPandas`` that streams each key's rows in batches, so a key
holding a huge share of the rows is never materialised at once.  An optional
combiner pre-reduces each key inside every map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType, _parse_datatype_string

Doc = dict[str, Any]


def _schema(schema: StructType | str) -> StructType:
    return schema if isinstance(schema, StructType) else _parse_datatype_string(schema)


def map_documents(df: DataFrame, fn: Callable[[Doc], Iterable[Doc]], schema: StructType | str) -> DataFrame:
    """Apply a generator ``fn(document) -> documents`` to every row; outputs follow ``schema``."""
    out_schema = _schema(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [d for doc in batch.to_pylist(maps_as_pydicts="strict") for d in fn(doc)]
            cols = {n: [r.get(n) for r in rows] for n in names}
            yield pa.RecordBatch.from_pydict(cols, schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def reduce_documents(df: DataFrame, key: str, fn: Callable[[Any, Iterator[Doc]], Iterable[Doc]],
                     schema: StructType | str) -> DataFrame:
    """Group rows by ``key`` and apply ``fn(key, documents)``, which returns one or several documents."""
    out_schema = _schema(schema)
    arrow_schema = to_arrow_schema(out_schema)
    names = out_schema.names

    def run(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs = (doc for batch in batches for doc in batch.to_pylist(maps_as_pydicts="strict"))
        rows = list(fn(keys[0].as_py(), docs))
        yield pa.RecordBatch.from_pydict({n: [r.get(n) for r in rows] for n in names}, schema=arrow_schema)

    return df.groupBy(key).applyInArrow(run, out_schema)


def wrap_scalar(value: Any) -> Doc:
    """Reducer results that are not documents are stored as ``{value: x}``."""
    return value if isinstance(value, dict) else {"value": value}


def map_reduce_pairs(df: DataFrame, map_fn: Callable[[Doc], Iterable[tuple[Any, Any]]],
                     reduce_fn: Callable[[Any, Iterator[Any]], Any], key_type: str, value_type: str,
                     result_schema: StructType | str) -> DataFrame:
    """Key/value map and reduce: ``map_fn`` yields ``(key, value)`` pairs, ``reduce_fn(key, values)``
    returns one result per key; a scalar result is wrapped as ``{value: x}`` and the key becomes ``_id``."""
    pairs = map_documents(df, lambda d: ({"key": k, "value": v} for k, v in map_fn(d)),
                          f"key {key_type}, value {value_type}")

    def reducer(k, docs: Iterator[Doc]) -> Iterable[Doc]:
        out = wrap_scalar(reduce_fn(k, (d["value"] for d in docs)))
        return [{"_id": k, **out}]

    return reduce_documents(pairs, "key", reducer, result_schema)


def map_combine_reduce(df: DataFrame, mapper: Callable[[Doc], Iterable[tuple[Any, Any]]],
                       reducer: Callable[[Any, Iterator[Any]], Any], key_type: str, value_type: str,
                       result_schema: StructType | str,
                       combiner: Callable[[Any, Iterator[Any]], Any] | None = None,
                       combine_keys: int = 100_000) -> DataFrame:
    """A mapper, optional combiner and reducer between any source DataFrame and the returned result.

    The combiner runs inside each map task on the pairs of that task and
    must return a value of the same type, so partial results can be reduced
    again; it shrinks the data shuffled for frequent keys.  A task keeps at
    most ``combine_keys`` partially combined keys before passing them on.
    """
    pair_schema = f"key {key_type}, value {value_type}"
    pairs_schema = _schema(pair_schema)
    arrow_schema = to_arrow_schema(pairs_schema)

    def emit(acc: dict[Any, list]) -> pa.RecordBatch:
        keys = list(acc)
        return pa.RecordBatch.from_pydict(
            {"key": [k for k in keys for _ in acc[k]], "value": [v for k in keys for v in acc[k]]},
            schema=arrow_schema)

    def map_and_combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict[Any, list] = {}
        for batch in batches:
            for doc in batch.to_pylist(maps_as_pydicts="strict"):
                for k, v in mapper(doc):
                    acc.setdefault(k, []).append(v)
            if combiner is None:
                yield emit(acc)
                acc = {}
                continue
            acc = {k: [combiner(k, iter(vs))] for k, vs in acc.items()}
            if len(acc) > combine_keys:
                yield emit(acc)
                acc = {}
        if acc:
            yield emit(acc)

    pairs = df.mapInArrow(map_and_combine, pairs_schema)

    def reduce_key(k, docs: Iterator[Doc]) -> Iterable[Doc]:
        out = wrap_scalar(reducer(k, (d["value"] for d in docs)))
        return [{"_id": k, **out}]

    return reduce_documents(pairs, "key", reduce_key, result_schema)
