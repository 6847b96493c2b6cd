"""Projections, column mappings, paths, the two cast policies, JSON fields and keyed documents."""

import json

from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.ids import (document_ref, normalize_object_id, object_id_seconds, tagged_object_id,
                                   to_binary)
from tessera.functions.json import conform_sql_table as conform_field
from tessera.functions.json import normalize_schemaless, parse_integer_field
from tessera.operators.conform import conform_parsed, conform_sql_table
from tessera.operators.documents import (extract_path, hoist_map, keyed_documents, map_columns, project_fields,
                                         unmap_columns)
from tessera.sinks.collections import pairs_to_documents

DOCS = "i int, d struct<s:string,j:int,k:int>, colors array<struct<red:int,blue:int>>"


def _docs(spark):
    return spark.createDataFrame([
        (0, ("a", 1, 0), [(255, None), (None, 255)]),
        (1, None, None),
        (2, ("c", 3, 2), []),
    ], DOCS)


def test_project_keeps_parent_nulls(spark):
    got = project_fields(_docs(spark), include=["i", "d.s", "d.k"]).orderBy("i").collect()
    assert [tuple(r) for r in got] == [(0, ("a", 0)), (1, None), (2, ("c", 2))]
    dropped = project_fields(_docs(spark), exclude=["colors", "d.j"])
    assert dropped.columns == ["i", "d"] and dropped.schema["d"].dataType.names == ["s", "k"]


def test_paths_with_indexes_never_fail(spark):
    got = _docs(spark).select("i", extract_path("colors.1.blue").alias("b"), extract_path("d.s").alias("s"))
    assert sorted(map(tuple, got.collect())) == [(0, 255, "a"), (1, None, None), (2, None, "c")]


def test_mapping_round_trip(spark):
    mapping = {"id": "i", "city": "d.s", "n": "d.j"}
    flat = map_columns(_docs(spark), mapping)
    assert flat.columns == ["id", "city", "n"]
    back = unmap_columns(flat, mapping).orderBy("i").collect()
    assert [tuple(r) for r in back] == [(0, ("a", 1)), (1, None), (2, ("c", 3))]


def test_two_cast_policies(spark):
    src = spark.createDataFrame([("3.9", 3.9, "3"), ("x", 1e12, " 2")], "a string, b double, c string")
    target = T.StructType([T.StructField("a", T.IntegerType()), T.StructField("b", T.IntegerType()),
                           T.StructField("c", T.IntegerType())])
    assert [tuple(r) for r in conform_parsed(src, target).collect()] == [(None, None, 3), (None, None, None)]
    assert [tuple(r) for r in conform_sql_table(src, target).collect()] == [(None, 3, None), (None, None, None)]


def test_json_fields(spark):
    vals = ['{"k": 69}', '{"k": 3.9}', '{"k": "3"}', '{"k": true}', '{"k": 9223372036854775808}', 'nope', None,
            '[1]', '{"j": 1}', '{"k": -2.5}']
    df = spark.createDataFrame([(v,) for v in vals], "p string")
    k_int, k_text = conform_field("p", "k")
    got = [tuple(r) for r in df.select(parse_integer_field("p", "k"), k_int, k_text).collect()]
    assert [g[0] for g in got] == [69, None, None, None, None, None, None, None, None, None]
    assert [g[1] for g in got] == [69, 3, None, None, None, None, None, None, None, -2]
    assert got[0][2] == "69" and got[2][2] == "3"


def test_object_id_helpers(spark):
    df = spark.createDataFrame([("55C8D60A6E32ABA68881FAAE",), ("xyz",), (None,)], "id string")
    got = df.select(normalize_object_id("id"), object_id_seconds("id"), tagged_object_id("id")).collect()
    assert tuple(got[0]) == ("55c8d60a6e32aba68881faae", 1439225354, ("55c8d60a6e32aba68881faae", 8))
    assert tuple(got[1]) == (None, None, None) and tuple(got[2]) == (None, None, None)


def test_reference_without_id_fails(spark):
    import pytest
    df = spark.createDataFrame([("a",), (None,)], "d string")
    with pytest.raises(Exception):
        df.select(document_ref("devices", "d")).collect()


def test_binary_round_trip(spark):
    df = spark.createDataFrame([("héllo",), (None,)], "s string")
    got = df.select(to_binary("s").alias("b")).select(F.decode("b", "UTF-8")).collect()
    assert [r[0] for r in got] == ["héllo", None]


def test_hoist_and_keyed_documents(spark):
    df = spark.createDataFrame([(1, {"app": "x"}), (2, None)], "n int, m map<string,string>")
    assert [tuple(r) for r in hoist_map(df, "m", ["app", "env"]).orderBy("n").collect()] == [
        (1, "x", None), (2, None, None)]
    kd = keyed_documents(spark.createDataFrame([(1, (None,)), (2, None)], "n int, u struct<tz:string>"), "u.tz")
    assert [r.key for r in kd.collect()] == [None, None]


def test_pairs_to_documents_id_rules(spark):
    df = spark.createDataFrame([("k1", ("own", 5))], "key string, value struct<_id:string,n:int>")
    assert pairs_to_documents(df, "key", "value", id_wins="key").first()["_id"] == "k1"
    assert pairs_to_documents(df, "key", "value", id_wins="value").first()["_id"] == "own"
    scalar = spark.createDataFrame([("a", "b", 3)], "f string, t string, c long")
    assert tuple(pairs_to_documents(scalar, ["f", "t"], "c").first()) == (("a", "b"), 3)


def test_nested_casts_fail_as_a_whole(spark):
    src = spark.sql("""SELECT named_struct('n', '3', 'm', 1.9D) AS a, named_struct('m', 1.9D) AS b,
                              array('1', 'x') AS c, array(1.5D, NULL) AS d, array(1e12D, 1D) AS e""")
    target = T._parse_datatype_string("a struct<n: int, m: int>, b struct<m: int>, c array<int>, d array<int>, e array<int>")
    row = conform_sql_table(src, target).first()
    assert (row.a, tuple(row.b), row.c, row.d, row.e) == (None, (1,), None, [1, None], None)


def test_paths_lead_through_arrays(spark):
    docs = spark.sql("SELECT array(named_struct('a', 1, 'b', named_struct('c', 2, 'd', 3)), NULL) AS x, 5 AS y")
    kept = project_fields(docs, include=["x.b.c"]).first()
    assert kept.asDict(recursive=True) == {"x": [{"b": {"c": 2}}, None]}
    rest = project_fields(docs, exclude=["x.b.c", "x.none"]).first()
    assert rest.asDict(recursive=True) == {"x": [{"a": 1, "b": {"d": 3}}, None], "y": 5}


def test_casts_reach_maps_and_schemaless_values(spark):
    src = spark.sql("""SELECT map('a', '3') AS a, map('a', 1.9D, 'b', NULL) AS b, map('a', parse_json('1.9'), 'b', parse_json('null')) AS c,
                              map('a', parse_json('1'), 'b', parse_json('"1"')) AS d, parse_json('{"x": [1, 2.5]}') AS e, map('k', 1e12D) AS f""")
    target = T._parse_datatype_string("a map<string,int>, b map<string,int>, c map<string,int>, d map<string,int>, e map<string,array<int>>, f map<string,int>")
    row = conform_sql_table(src, target).first()
    assert tuple(row) == (None, {"a": 1, "b": None}, {"a": 1, "b": None}, None, {"x": [1, 2]}, None)


def test_parsed_policy_holds_at_every_depth(spark):
    src = spark.sql("SELECT array('2', ' 2', 'x') AS a, map('k', '1.5') AS m, array(named_struct('n', ' 2', 's', 'y')) AS s")
    target = T._parse_datatype_string("a array<int>, m map<string,double>, s array<struct<n:int,s:string,z:int>>, t int")
    assert conform_parsed(src, target).first().asDict(recursive=True) == {
        "a": [2, None, None], "m": {"k": 1.5}, "s": [{"n": None, "s": "y", "z": None}], "t": None}


def test_nested_dates_become_milliseconds(spark):
    src = spark.sql("""SELECT named_struct('t', timestamp'1970-01-01 00:00:01Z', 'r', named_struct('ref', 'a', 'id', 7)) AS a,
                              array(date'1970-01-02', NULL) AS b, map('k', X'0AFF') AS c, CAST(NULL AS struct<t:timestamp>) AS d""")
    assert json.loads(src.select(F.to_json(normalize_schemaless(src))).first()[0]) == {
        "a": {"t": 1000, "r": {"ref": "a", "id": "7"}}, "b": [86_400_000, None], "c": {"k": "0aff"}, "d": None}
