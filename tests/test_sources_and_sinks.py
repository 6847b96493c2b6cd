"""Delimited and JSON sources, keyed loads, mapping checks and small document helpers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.functions.ids import document_ref_from_map, max_key, min_key
from tessera.operators.documents import array_member_join, check_mapping, unwrap_single_field, wrap_as_tuples
from tessera.operators.keyed import latest_per_key
from tessera.operators.ordering import sort_mixed_types
from tessera.sinks.collections import load_keyed_table
from tessera.sources.delimited import ingest_json, scan_delimited
from tessera.sources.tables import scan_collection, scan_table


def _write(text: str, name: str) -> str:
    folder = tempfile.mkdtemp(prefix="src-")
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_delimited_text_kept_as_text(spark):
    folder = _write("1,tenantA, 7,9\n2,,x,\n", "tx.csv")
    got = scan_delimited(spark, folder, "id string, tenant string, user string, item string").collect()
    assert [tuple(r) for r in got] == [("1", "tenantA", " 7", "9"), ("2", None, "x", None)]


def test_typed_tab_separated(spark):
    folder = _write("1\tann\t30\n2\tbo\tnot-a-number\n", "people.tsv")
    got = scan_delimited(spark, folder, "id int, name string, age int", sep="\t").orderBy("id").collect()
    assert [tuple(r) for r in got] == [(1, "ann", 30), (2, "bo", None)]


def test_json_lines_with_a_bad_line(spark):
    # Made-up documents; the third line is deliberately broken JSON.
    folder = _write('{"a": 1, "b": {"c": "x"}}\n{"a": 2}\n{"a": \n', "docs.json")
    got = ingest_json(spark, folder, "a int, b struct<c:string>", corrupt_column="_bad").orderBy("a").collect()
    assert [(r.a, r.b) for r in got if r._bad is None] == [(1, ("x",)), (2, None)]
    assert sum(r._bad is not None for r in got) == 1


def test_keyed_load_is_idempotent(spark):
    rows = spark.createDataFrame([("1", "t", "5", "2024-01-01 00:00:00"), ("1", "t", "6", "2024-01-02 00:00:00"),
                                  ("2", "u", "x", "2024-01-01 00:00:00")],
                                 "transaction_id string, tenant string, item string, uploaded_at string")
    schema = "transaction_id long, tenant string, item long, uploaded_at timestamp"
    once = load_keyed_table(rows, schema, "transaction_id", ["uploaded_at", "item"])
    twice = load_keyed_table(rows.unionByName(rows), schema, "transaction_id", ["uploaded_at", "item"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))
    got = {r.transaction_id: r.item for r in once.collect()}
    assert got == {1: 6, 2: None}


def test_mapping_checks():
    check_mapping({"a": "x.y", "b": "x.z"})
    with pytest.raises(ValueError):
        check_mapping({"a": "x", "b": "x.y"})
    with pytest.raises(ValueError):
        check_mapping({"a": "x.y", "A": "x.z"})
    with pytest.raises(ValueError):
        check_mapping({"a": "x.y", "b": "x.y"})


def test_tuple_wrap_round_trip(spark):
    df = spark.createDataFrame([(["a", "b", "a"],), ([],), (None,)], "tags array<string>")
    got = df.select(unwrap_single_field(wrap_as_tuples(F.col("tags"), "tag"), "tag")).collect()
    assert [r[0] for r in got] == [["a", "b", "a"], [], None]


def test_array_member_join(spark):
    groups = spark.createDataFrame([("g1", ["d1", "d2", "d2"]), ("g2", ["d3"]), ("g3", [])],
                                   "g string, devices array<string>")
    counts = spark.createDataFrame([("d1", 5), ("d2", 7), ("d9", 1)], "d string, n long")
    got = array_member_join(groups, "devices", counts, "d").groupBy("g").agg(F.sum("n")).collect()
    assert {tuple(r) for r in got} == {("g1", 12)}


def test_references_from_maps(spark):
    df = spark.createDataFrame([({"$ref": "devices", "$id": "abc"},), (None,)], "m map<string,string>")
    got = [r[0] for r in df.select(document_ref_from_map("m")).collect()]
    assert tuple(got[0]) == ("devices", "abc") and got[1] is None
    bad = spark.createDataFrame([({"$ref": "devices"},)], "m map<string,string>")
    with pytest.raises(Exception):
        bad.select(document_ref_from_map("m")).collect()


def test_sentinels_bound_every_value(spark):
    df = spark.sql("SELECT 1 AS id, CAST(5 AS VARIANT) AS v UNION ALL SELECT 2, CAST('z' AS VARIANT)")
    df = df.unionByName(spark.range(1).select(F.lit(3).alias("id"), max_key().alias("v"))) \
           .unionByName(spark.range(1).select(F.lit(4).alias("id"), min_key().alias("v")))
    assert [r.id for r in sort_mixed_types(df, "v").collect()] == [4, 1, 2, 3]


def test_generic_scans(spark):
    folder = tempfile.mkdtemp(prefix="src-")
    spark.createDataFrame([(1, ("x", 2))], "a int, s struct<p:string,q:int>").write.parquet(folder + "/t")
    assert scan_table(spark, "parquet", columns=["a"], path=folder + "/t").columns == ["a"]
    got = scan_collection(spark, "parquet", "a int, s struct<p:string>", path=folder + "/t").first()
    assert tuple(got) == (1, ("x",))


def test_unique_write_compound_and_sparse(spark):
    from tessera.sinks.collections import write_unique
    from tessera.store import Store
    df = spark.createDataFrame([(1, "a", 1), (1, "a", 1), (1, "b", 2), (None, None, 3), (None, None, 4)],
                               "k1 int, k2 string, v int")
    store = Store(spark, namespace="unique-test")
    got = write_unique(store, "u", df, ["k1", "k2"], sparse=True).collect()
    assert sorted(r.v for r in got) == [1, 2, 3, 4]
    dense = write_unique(store, "d", df, ["k1", "k2"]).collect()
    assert sorted(r.v for r in dense if r.k1 is None) in ([3], [4])
    with pytest.raises(ValueError):
        write_unique(store, "f", df, ["k1", "k2"], on_duplicate="fail")


def test_compound_key_range(spark):
    from tessera.operators.ordering import key_range
    df = spark.createDataFrame([(a, b) for a in range(3) for b in range(3)], "a int, b int")
    got = sorted(tuple(r) for r in key_range(df, ["a", "b"], (0, 2), (2, 1)).collect())
    assert got == [(0, 2), (1, 0), (1, 1), (1, 2), (2, 0)]


def test_iso_text_and_schemaless_documents(spark):
    import datetime as dt
    from tessera.functions.json import epoch_millis_to_iso, normalize_schemaless
    df = spark.createDataFrame([(1438846350062,)], "ms long")
    assert df.select(epoch_millis_to_iso("ms")).first()[0] == "2015-08-06T07:32:30.062Z"
    docs = spark.createDataFrame(
        [(dt.datetime(2015, 8, 6, 7, 32, 30, 62000, tzinfo=dt.timezone.utc), bytes([1, 255]), ("devices", "x1"))],
        "t timestamp, b binary, r struct<ref:string,id:string>")
    import json
    got = json.loads(docs.select(F.to_json(normalize_schemaless(docs))).first()[0])
    assert got == {"t": 1438846350062, "b": "01ff", "r": {"ref": "devices", "id": "x1"}}


def test_latest_row_per_key_shuffles_each_column_once(spark):
    rows = spark.createDataFrame([(1, 5, "old"), (1, 6, "new"), (2, None, "b"), (2, None, None), (None, 1, "c")], "id int, at int, body string")
    got = latest_per_key(rows.select("body", "id", "at"), "id", ["at"])
    assert got.columns == ["body", "id", "at"]
    assert {tuple(r) for r in got.collect()} == {("new", 1, 6), ("b", 2, None), ("c", None, 1)}
    grouped, = [x for x in got._jdf.queryExecution().analyzed().toString().splitlines() if "Aggregate" in x]
    assert grouped.count("body#") == 1
