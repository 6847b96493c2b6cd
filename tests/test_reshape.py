"""Renaming inside documents, table differences, the text archive and generated ids."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tessera.operators.changes import changed_rows
from tessera.operators.reshape import renamed_extract, reversed_rules
from tessera.sinks.collections import with_generated_ids
from tessera.sinks.delimited import write_archive
from tessera.sources.delimited import read_archive

NESTED = "id long, a struct<b:string,c:array<struct<d:int,e:string>>>, m map<string,struct<x:int>>"
RENAMES = {"id": "key", "a.c.d": "top.list.number", "m.x": "m.y"}


def _nested(spark):
    rows = [(1, ("x", [(1, "p"), None, (2, None)]), {"k": (3,), "n": None}), (2, None, {}), (3, (None, []), None), (4, ("y", None), None)]
    return spark.createDataFrame(rows, NESTED)


def test_renaming_reaches_lists_and_maps_and_can_be_undone(spark):
    df = _nested(spark)
    renamed = renamed_extract(df, RENAMES)
    assert renamed.schema.simpleString() == ("struct<key:bigint,top:struct<b:string,list:array<struct<number:int,e:string>>>,"
                                             "m:map<string,struct<y:int>>>")
    assert [tuple(r) for r in renamed.orderBy("key").collect()] == [tuple(r) for r in df.orderBy("id").collect()]
    back = renamed_extract(renamed, reversed_rules(RENAMES))
    assert back.schema.simpleString() == df.schema.simpleString()


def test_kept_fields_only(spark):
    small = renamed_extract(_nested(spark), RENAMES, ["a.c.d", "a.c", "id"])
    assert small.schema.simpleString() == "struct<key:bigint,top:struct<list:array<struct<number:int,e:string>>>>"
    one = renamed_extract(_nested(spark), {}, ["a.c.e"]).collect()
    assert one[0].a.c[0].e == "p" and one[0].a.c[1] is None and one[1].a is None and one[2].a.c == [] and one[3].a.c is None


@pytest.mark.parametrize("renames", [
    {"a.b": "flat"}, {"id": "a.id"}, {"a.b": "t.b", "a.c": "u.c"}, {"a.b": "t.v", "a.c": "t.v"}, {"id": "a"}, {"a.b": "a.C"},
    {"a.missing": "a.z"}, {"id.x": "id.y"}])
def test_conflicting_rules_are_errors(spark, renames):
    with pytest.raises(ValueError):
        renamed_extract(_nested(spark), renames)


def test_changes_that_cancel_out_leave_no_row(spark):
    schema = "k long, n double, l array<string>"
    before = spark.createDataFrame([(1, 1.0, None), (2, None, ["a"]), (3, 5.0, ["a", "b"]), (4, None, None)], schema)
    after = spark.createDataFrame([(1, 1.0, []), (2, None, ["a"]), (3, None, ["b", "a"]), (4, 0.0, None), (5, None, []), (6, 2.0, None)], schema)
    found = {r.k: (r.kind, r.fields) for r in changed_rows(before, after, "k", ["l", "n"]).collect()}
    assert found == {3: ("updated", ["l", "n"]), 4: ("updated", ["n"]), 5: ("inserted", []), 6: ("inserted", ["n"])}


def test_text_archive_loses_nothing(spark):
    texts = [None, "", "null", r"\N", "\\", "\\t", "a\tb", "\r\n", " outer ", '"quoted"', "\\\\n\\", "é日本", "\x00\x0b "]
    rows = [(t, dt.datetime(1969, 12, 31, 23, 59, 59, i, dt.timezone.utc), 2**63 - 1 - i, 0.1 * i, i % 2 == 0, None) for i, t in enumerate(texts)]
    schema = "s string, t timestamp, n long, d double, b boolean, x date"
    df = spark.createDataFrame(rows, schema)
    folder = os.path.join(tempfile.mkdtemp(prefix="archive-"), "rows")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        write_archive(df, folder)
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        found = read_archive(spark, folder, schema)
        assert found.exceptAll(df).isEmpty() and df.exceptAll(found).isEmpty() and found.count() == len(rows)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    with pytest.raises(ValueError):
        write_archive(df.select(F.array("n").alias("a")), folder + "2")


def test_generated_ids_repeat_and_differ(spark):
    schema = "a string, m map<string,string>"
    rows = [("x", {"k": "v", "l": None})] * 3 + [("x", None), (None, None), ("", None), (None, {})] + [(str(i), {"i": str(i)}) for i in range(50)]
    first = with_generated_ids(spark.createDataFrame(rows, schema)).collect()
    again = with_generated_ids(spark.createDataFrame(rows[::-1], schema).repartition(7)).collect()
    ids = {r["_id"] for r in first}
    assert len(ids) == len(first) == len(rows) and all(len(i) == 24 for i in ids)
    assert sorted(map(repr, first)) == sorted(map(repr, again))
