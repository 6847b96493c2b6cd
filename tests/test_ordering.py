"""Key ranges, equal-count buckets, split points, paging and mixed-type order."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tessera.functions.order_keys import TYPE_ORDER, key_type, order_key, value_key, variant_order_key
from tessera.operators.ordering import (key_range, key_range_buckets, skip_rows, sort_mixed_types, split_points,
                                        variant_type_rank)


def _keys(spark, values):
    return spark.createDataFrame([(f"{v:06d}",) for v in values], "k string")


def test_buckets_of_equal_counts(spark):
    df = _keys(spark, range(40000))
    got = key_range_buckets(df, "k", 5000).orderBy("bucket").collect()
    assert len(got) == 8 and all(r.n == 5000 for r in got)
    assert got[0].lo is None and got[-1].hi is None
    assert [r.hi for r in got[:-1]] == [f"{i * 5000:06d}" for i in range(1, 8)]


def test_buckets_skip_a_gap(spark):
    df = _keys(spark, [v for v in range(40000) if not 25000 <= v <= 30999])
    got = key_range_buckets(df, "k", 5000).orderBy("bucket").collect()
    assert len(got) == 7
    assert [r.hi for r in got[:-1]] == [f"{v:06d}" for v in (5000, 10000, 15000, 20000, 31000, 36000)]
    assert sum(r.n for r in got) == 34000


def test_repeated_keys_straddle_buckets(spark):
    df = spark.createDataFrame([("a",)] * 7 + [("b",)] * 3, "k string")
    got = key_range_buckets(df, "k", 4).orderBy("bucket").collect()
    assert [(r.lo, r.hi, r.n) for r in got] == [(None, "a", 4), ("a", "b", 4), ("b", None, 2)]


def test_split_points_rank_error(spark):
    vals = [(i * 7919) % 10007 for i in range(10007)] + [5] * 300
    df = _keys(spark, vals)
    pts = split_points(df, "k", 100).orderBy("q").collect()
    assert [r.q for r in pts] == list(range(1, 100))
    ordered = sorted(f"{v:06d}" for v in vals)
    import bisect
    for r in pts:
        below = bisect.bisect_left(ordered, r.split) / len(ordered)
        assert abs(below - r.q / 100) <= 0.01 + 300 / len(ordered)
    assert [r.split for r in pts] == sorted(r.split for r in pts)


def test_half_open_key_range(spark):
    df = _keys(spark, range(20))
    assert key_range(df, "k", "000005", "000010").count() == 5
    assert key_range(df, "k", None, "000010").count() == 10
    assert key_range(df, "k", "000015", None).count() == 5


def test_page_positions(spark):
    df = spark.createDataFrame([(i % 7, i) for i in range(50)], "a int, b int")
    page = skip_rows(df, 10, 5, [F.col("a"), F.col("b")], position_col="p").collect()
    want = sorted((i % 7, i) for i in range(50))[10:15]
    assert [(r.a, r.b) for r in page] == want and [r.p for r in page] == [11, 12, 13, 14, 15]


def test_mixed_types_order_by_type_then_value(spark):
    vals = spark.sql("""
      SELECT * FROM VALUES
        (1, CAST(true AS VARIANT)), (2, CAST('b' AS VARIANT)), (3, CAST(10 AS VARIANT)),
        (4, CAST(2.5 AS VARIANT)), (5, CAST(NULL AS VARIANT)), (6, CAST(array(1, 2) AS VARIANT)),
        (7, to_variant_object(named_struct('oid', '00ff', 'bsontype', 8))),
        (8, CAST(TIMESTAMP '2020-01-01 00:00:00' AS VARIANT)), (9, CAST('a' AS VARIANT)),
        (10, to_variant_object(named_struct('$maxKey', 1))), (11, to_variant_object(named_struct('$minKey', 1))),
        (12, to_variant_object(named_struct('x', 1)))
      AS t(id, v)""")
    got = [r.id for r in sort_mixed_types(vals, "v", F.col("id")).collect()]
    assert got == [11, 5, 4, 3, 9, 2, 12, 6, 7, 1, 8, 10]
    ranks = {r.id: r.rank for r in vals.select("id", variant_type_rank(F.col("v")).alias("rank")).collect()}
    assert TYPE_ORDER[ranks[7]] == "objectid" and TYPE_ORDER[ranks[8]] == "date"


def test_arrays_documents_and_binaries_order_by_their_values(spark):
    vals = spark.sql("""
      SELECT * FROM VALUES
        (1, CAST(array(100.5) AS VARIANT)), (2, CAST(array(20.5) AS VARIANT)), (3, CAST(array(20.5, 1) AS VARIANT)),
        (4, CAST(X'02' AS VARIANT)), (5, CAST(X'01' AS VARIANT)),
        (6, to_variant_object(named_struct('a', 10))), (7, to_variant_object(named_struct('a', 9))),
        (8, to_variant_object(named_struct('code', 'f()'))), (9, to_variant_object(named_struct('$maxKey', 1)))
      AS t(id, v)""")
    assert [r.id for r in sort_mixed_types(vals, "v", F.col("id")).collect()] == [7, 6, 2, 3, 1, 5, 4, 8, 9]


def _compare(a, b):
    """Order of two plain values by type and then by value, element by element."""
    def rank(v):
        kinds = {type(None): 1, int: 2, float: 2, str: 3, dict: 4, list: 5, bytes: 6, bool: 8, dt.datetime: 9}
        return kinds[type(v)]

    if rank(a) != rank(b):
        return rank(a) - rank(b)
    if isinstance(a, dict):
        a, b = ([(rank(v), k, [v]) for k, v in x.items()] for x in (a, b))
        for x, y in zip(a, b):
            step = (x[:2] > y[:2]) - (x[:2] < y[:2]) or _compare(x[2][0], y[2][0])
            if step:
                return step
        return len(a) - len(b)
    if isinstance(a, list):
        return next((s for s in map(_compare, a, b) if s), len(a) - len(b))
    return 0 if a is None else (a > b) - (a < b)


def _some_value(rng, depth):
    kind = rng.randrange(9 if depth else 7)
    if kind == 7:
        return [_some_value(rng, depth - 1) for _ in range(rng.randrange(3))]
    if kind == 8:
        return {k: _some_value(rng, depth - 1) for k in sorted(rng.sample(["a", "ab", "b\x00", "é"], rng.randrange(4)))}
    return [None, rng.choice([0, -1, 9, 10, 2**53, 2**53 + 1, 2**63 - 1, -2**63]), rng.choice([0.5, -0.0, 1e300, -1e-300, 9.5, float(2**53)]),
            rng.choice(["", "a", "a\x00", "a\x01", "b", "\U0001F600", "￿"]), rng.random() < 0.5, rng.choice([b"", b"\x00", b"\xff"]),
            dt.datetime(rng.choice([1960, 2024]), 1, 1, 0, 0, 0, rng.randrange(3), dt.timezone.utc)][kind]


def test_binary_keys_sort_like_a_recursive_comparison():
    rng = random.Random(6)
    values = [_some_value(rng, 4) for _ in range(1500)] + [[[9]], [[10]], [[9], 1]]
    for a, b in zip(values, rng.sample(values, len(values))):
        ka, kb = value_key(a), value_key(b)
        want = _compare(a, b)
        assert (ka > kb) - (ka < kb) == (want > 0) - (want < 0), (a, b)


def test_keys_of_declared_types_equal_those_of_plain_values(spark):
    schema = ("n long, d double, s string, b binary, t timestamp, o boolean, l array<array<int>>, m map<string,double>, "
              "r struct<z:string,a:array<struct<q:long>>>")
    day = dt.datetime(1969, 12, 31, 23, 59, 59, 5, dt.timezone.utc)
    rows = [(2**63 - 1, -0.0, "é\x00\x01", b"\x00\xff", day, True, [[9], [], None, [None]], {"b": 1.0, "a": None}, ("x", [(2**60 + 1,), (None,)])),
            (-2**63, float("inf"), "", b"", day, False, [], {}, (None, None)), (-5, 1e-310, "z", None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, schema)
    found = df.select(*[order_key(F.col(f.name), f.dataType).alias(f.name) for f in df.schema]).collect()

    def plain(v):
        if isinstance(v, tuple):
            names = ("z", "a") if len(v) == 2 else ("q",)
            return {k: plain(x) for k, x in zip(names, v)}
        return [plain(x) for x in v] if isinstance(v, list) else dict(sorted(v.items())) if isinstance(v, dict) else v

    for row, keys in zip(rows, found, strict=True):
        assert [bytes(k) for k in keys] == [value_key(plain(v)) for v in row]


def test_nested_numbers_sort_as_numbers(spark):
    texts = ['[[10]]', '[[9]]', '[[9],1]', '{"a":{"b":10}}', '{"a":{"b":9}}', '[[[2]]]', '[["1"]]', '3', 'null']
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", F.parse_json("t").alias("v"))
    assert [r.t for r in sort_mixed_types(df, "v", F.col("t")).collect()] == [
        'null', '3', '{"a":{"b":9}}', '{"a":{"b":10}}', '[[9]]', '[[9],1]', '[[10]]', '[["1"]]', '[[[2]]]']
    assert df.select(key_type(variant_order_key(F.col("v"))).alias("k")).where("k = 'array'").count() == 5


def test_ranges_of_mixed_values_are_not_merged(spark):
    df = spark.range(1000).select("id", F.col("id").cast("variant").alias("v"))
    ranges = sort_mixed_types(df, "v", F.col("id")).select(F.spark_partition_id().alias("p")).distinct().count()
    assert ranges == int(spark.conf.get("spark.sql.shuffle.partitions"))
