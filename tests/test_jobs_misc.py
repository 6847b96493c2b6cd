"""Map/reduce with user functions, rate parsing rules, refresh upserts and the collection store."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators.aggregates import REFRESH_SCHEMA, refresh_yearly_stats, yearly_stats
from tessera.operators.mapreduce import map_combine_reduce, map_documents, reduce_documents
from tessera.sources.rates import one_entry_per_date, parse_rate_entries
from tessera.store import Store


def test_map_combine_reduce_with_a_hot_key(spark):
    df = spark.createDataFrame([("hot",)] * 5000 + [(f"k{i}",) for i in range(50)], "d string").repartition(4)
    out = map_combine_reduce(df, lambda d: [(d["d"], 1)], lambda k, vs: sum(vs), "string", "bigint",
                             "_id string, value bigint", combiner=lambda k, vs: sum(vs))
    got = {r["_id"]: r["value"] for r in out.collect()}
    assert got["hot"] == 5000 and len(got) == 51


def test_reducer_streams_values_and_may_emit_several(spark):
    df = spark.createDataFrame([(i % 3, i) for i in range(3000)], "k int, v int")

    def reducer(k, docs):
        total = 0
        for d in docs:
            total += d["v"]
        return [{"k": k, "kind": "sum", "x": total}, {"k": k, "kind": "even", "x": total % 2}]

    out = reduce_documents(df, "k", reducer, "k int, kind string, x bigint").collect()
    assert len(out) == 6
    assert {(r.k, r.x) for r in out if r.kind == "sum"} == {(k, sum(range(k, 3000, 3))) for k in range(3)}


def test_generator_emits_any_number(spark):
    df = spark.createDataFrame([(0,), (2,), (3,)], "n int")
    out = map_documents(df, lambda d: ({"n": d["n"], "i": i} for i in range(d["n"])), "n int, i int")
    assert out.count() == 5


def _xml(date, r10, closed="", extra=""):
    return (f"<G_NEW_DATE><NEW_DATE>{date}</NEW_DATE><DAY_OF_WEEK>MONDAY</DAY_OF_WEEK>"
            f"<BC_10YEAR>{r10}</BC_10YEAR>{extra}<BOND_MKT_UNAVAIL>{closed}</BOND_MKT_UNAVAIL></G_NEW_DATE>")


def test_rate_parsing_rules(spark):
    raw = spark.createDataFrame([
        (1, _xml("01-02-1990", " 7.5 ")),
        (2, _xml("01-02-1990", "7.7")),          # same date, later entry wins
        (3, _xml("1990/01/03", "7.9")),          # unreadable date kept without a key
        (4, _xml("01-04-1990", "N/A")),
        (5, _xml("01-05-1990", "8.0", closed="Y")),
        (6, _xml("01-08-1990", "")),
    ], "entry_id long, xml string")
    got = {r.entry_id: r for r in one_entry_per_date(parse_rate_entries(raw)).collect()}
    assert set(got) == {2, 3, 4, 6}
    assert got[2]._id == dt.datetime(1990, 1, 2) and got[2].bc10Year == 7.7
    assert got[3]._id is None and got[3].bc10Year == 7.9
    assert got[4].bc10Year is None and got[6].bc10Year is None and got[2].dayOfWeek == "MONDAY"


def test_doubled_input_doubles_counts_and_keeps_means(spark):
    rows = spark.createDataFrame([(dt.datetime(1990, 1, d), float(d)) for d in range(1, 20)],
                                 "_id timestamp, bc10Year double")
    one = yearly_stats(rows, "_id", "bc10Year").first()
    two = yearly_stats(rows.unionByName(rows), "_id", "bc10Year").first()
    assert two["count"] == 2 * one["count"] and two["sum"] == pytest.approx(2 * one["sum"])
    assert two["avg"] == pytest.approx(one["avg"])


def test_refresh_upserts_and_leaves_other_years(spark):
    target = spark.createDataFrame([(1980, 1, 2.0, 2.0, [dt.datetime(2000, 1, 1)], 1)], REFRESH_SCHEMA)
    stats = spark.createDataFrame([(1990, 2, 3.0, 6.0)], "_id int, count int, avg double, sum double")
    run = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    once = refresh_yearly_stats(target, stats, run)
    twice = {r["_id"]: r for r in refresh_yearly_stats(once, stats, run).collect()}
    assert twice[1980]["numCalculations"] == 1 and twice[1980]["calculatedAt"] == [dt.datetime(2000, 1, 1)]
    assert twice[1990]["numCalculations"] == 2 and len(twice[1990]["calculatedAt"]) == 2


def test_store_keeps_old_version_until_commit(spark):
    store = Store(spark, namespace="store-test")
    first = store.replace("t", spark.range(3))
    assert first.count() == 3
    bad = spark.range(5).select((F.lit(1) / (F.col("id") - 2)).cast("int").alias("id"))
    with pytest.raises(Exception):
        spark.conf.set("spark.sql.ansi.enabled", "true")
        store.replace("t", bad.select(F.assert_true(F.col("id") < 0).alias("x")))
    assert store.read("t").count() == 3
    assert store.append("t", spark.range(2)).count() == 5
