"""Binary document dumps: codec units, parallel round trips, compressed folders and commit behaviour."""

import datetime as dt
import gzip
import os
import struct
import tempfile

import pyarrow as pa
import pytest
from pyspark.sql import types as T

from tessera.sinks.dumps import export_dump, plain_values, rechunk_dump, write_dump
from tessera.sources import bson
from tessera.sources.dumps import ingest_dump, ingest_dump_folder, read_dump

SCHEMA = T.StructType([
    T.StructField("person_id", T.LongType()),
    T.StructField("first", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("cars", T.ArrayType(T.StringType())),
    T.StructField("seen", T.TimestampType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("home", T.StructType([T.StructField("city", T.StringType())])),
])


def _rows(n=300):
    base = dt.datetime(2024, 1, 2, 3, 4, 5, 678000, tzinfo=dt.timezone.utc)
    out = []
    for i in range(n):
        out.append((
            (1 << 40) + i if i % 3 == 0 else i,
            None if i % 7 == 0 else f"名前-{i}-é",
            None if i % 5 == 0 else i / 3,
            None if i % 4 == 0 else ([] if i % 4 == 1 else [f"c{i}", f"c{i}"]),
            base + dt.timedelta(seconds=i),
            bytes([i % 256, 0, 255]),
            None if i % 6 == 0 else {"city": f"town{i}"},
        ))
    return out


def test_codec_round_trip_of_special_values():
    doc = {"_id": bson.ObjectId("55c8d60a6e32aba68881faae"), "n": 1 << 32, "small": -5, "f": 2.5,
           "s": "ünï", "b": b"\x00\x01", "t": dt.datetime(2015, 8, 6, 7, 32, 30, 62000, tzinfo=dt.timezone.utc),
           "none": None, "yes": True, "arr": [1, "x", None], "sub": {"a": {"b": []}}}
    back = bson.decode(bson.encode(doc))
    assert back["_id"] == "55c8d60a6e32aba68881faae"
    assert back["n"] == 1 << 32 and back["small"] == -5 and back["f"] == 2.5 and back["s"] == "ünï"
    assert back["b"] == b"\x00\x01" and back["t"] == doc["t"] and back["none"] is None and back["yes"] is True
    assert back["arr"] == [1, "x", None] and back["sub"] == {"a": {"b": []}}


def test_round_trip_split_at_document_boundaries(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    df = spark.createDataFrame(_rows(), SCHEMA).repartition(3)
    export_dump(df, folder, max_file_bytes=4096)
    files = [f for f in os.listdir(folder) if f.endswith(".bson")]
    assert len(files) > 3 and not [f for f in os.listdir(folder) if f.endswith(".inprogress")]
    back = ingest_dump(spark, folder, SCHEMA, split_bytes=1000)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_absent_and_mistyped_fields_read_as_null(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    with open(os.path.join(folder, "a.bson"), "wb") as fh:
        fh.write(bson.encode({"person_id": 1}))
        fh.write(bson.encode({"person_id": "two", "age": "old", "cars": "not a list", "home": 5}))
    got = sorted(ingest_dump(spark, folder, SCHEMA).collect(), key=lambda r: r.person_id is None)
    assert got[0].person_id == 1 and got[0].first is None
    assert got[1].person_id is None and got[1].age is None and got[1].cars is None and got[1].home is None


def test_folder_with_compressed_and_hidden_files(spark):
    folder = tempfile.mkdtemp(prefix="dump-")
    docs = [{"person_id": i, "first": f"p{i}"} for i in range(10)]
    with open(os.path.join(folder, "plain.BSON"), "wb") as fh:
        for d in docs[:4]:
            fh.write(bson.encode(d))
    with gzip.open(os.path.join(folder, "packed.bson.gz"), "wb") as fh:
        for d in docs[4:]:
            fh.write(bson.encode(d))
    with open(os.path.join(folder, ".hidden.bson"), "wb") as fh:
        fh.write(bson.encode({"person_id": 99}))
    with open(os.path.join(folder, "notes.txt"), "w") as fh:
        fh.write("not a dump")
    got = sorted(r.person_id for r in ingest_dump_folder(spark, folder, SCHEMA).collect())
    assert got == list(range(10))


def test_rechunk_keeps_every_document(spark):
    src, dst = tempfile.mkdtemp(prefix="dump-"), tempfile.mkdtemp(prefix="dump-")
    df = spark.createDataFrame(_rows(200), SCHEMA).coalesce(1)
    export_dump(df, src)
    rechunk_dump(spark, src, dst, target_bytes=2000, codec="gz")
    chunks = [f for f in os.listdir(dst) if f.endswith(".bson.gz")]
    assert len(chunks) > 5
    back = ingest_dump(spark, dst, SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_every_value_type_decodes():
    def text(value):
        return struct.pack("<i", len(value) + 1) + value + b"\0"

    def document(body):
        return struct.pack("<i", len(body) + 5) + body + b"\0"

    scoped = text(b"g()") + document(b"\x10x\0" + struct.pack("<i", 7))
    body = (b"\x0br\0^a\0i\0" + b"\x0dc\0" + text(b"f()") + b"\x0es\0" + text(b"sym")
            + b"\x0fw\0" + struct.pack("<i", len(scoped) + 4) + scoped
            + b"\x0cp\0" + text(b"db.t") + bytes(12) + b"\x06u\0" + b"\x13d\0" + bytes(16) + b"\x10n\0" + struct.pack("<i", 5))
    assert bson.decode(document(body)) == {
        "r": {"pattern": "^a", "flags": "i"}, "c": {"code": "f()"}, "s": "sym", "w": {"code": "g()", "scope": {"x": 7}},
        "p": {"ref": "db.t", "id": "0" * 24}, "u": None, "d": bytes(16), "n": 5}


SPECIAL = {"ref": "reference", "at": "timestamp", "raw": "binary", "rule": "regex", "script": "code", "kind": "symbol", "_id": "objectid"}
SPECIAL_SCHEMA = ("_id string, ref struct<ref:string,id:string>, at struct<t:bigint,i:bigint>, raw struct<subtype:int,data:binary>, "
                  "rule struct<pattern:string,flags:string>, script struct<code:string,scope:struct<x:int>>, kind string, n bigint")


@pytest.mark.parametrize("scheme", ["file", "viewfs"])
@pytest.mark.parametrize("codec", ["none", "gzip"])
def test_special_values_on_any_storage(spark, scheme, codec):
    root = tempfile.mkdtemp(prefix="dump-")
    if scheme == "viewfs":  # a mount that only Spark's file systems resolve
        name = os.path.basename(root).replace("_", "x").lower()
        spark.sparkContext._jsc.hadoopConfiguration().set(f"fs.viewfs.mounttable.{name}.link./in", f"file://{root}")
        folder = f"viewfs://{name}/in/special"
    else:
        folder = f"file://{root}/special"
    hex_id = "65a0000000000000000000ff"
    rows = [(hex_id, ("things", hex_id), (2**32 - 1, 7), (42, b"\x00\xff"), ("^a", "iu"), ("f()", (1,)), "é", 2**40 + i) for i in range(50)]
    rows += [("no id", ("things", "no id"), None, (5, b""), None, ("g()", None), None, None), (None,) * 8]
    df = spark.createDataFrame(rows, SPECIAL_SCHEMA)
    write_dump(df, folder, SPECIAL, codec=codec, max_documents=20)
    found = ingest_dump_folder(spark, folder, df.schema) if scheme == "viewfs" else read_dump(spark, folder, df.schema)
    assert sorted(map(repr, found.collect())) == sorted(map(repr, df.collect()))


def test_special_values_have_their_own_type_codes():
    values = {"reference": {"ref": "r", "id": "0" * 24}, "timestamp": {"t": 1, "i": 2}, "regex": {"pattern": "a", "flags": "i"},
              "code": {"code": "f", "scope": None}, "symbol": "s", "objectid": "0" * 24, "binary": {"subtype": 42, "data": b"x"}}
    codes = {kind: bson.encode({"v": bson.Typed(kind, v)})[4] for kind, v in values.items()}
    assert codes == {"reference": 0x0C, "timestamp": 0x11, "regex": 0x0B, "code": 0x0D, "symbol": 0x0E, "objectid": 0x07, "binary": 0x05}
    with pytest.raises(ValueError):
        bson.Typed("unknown", 1)


def test_many_small_dumps_share_tasks(spark, tmp_path):
    export_dump(spark.range(200).repartition(40), str(tmp_path / "d"), codec="gz")
    read = ingest_dump(spark, str(tmp_path / "d"), T.StructType([T.StructField("id", T.LongType())]))
    assert read.rdd.getNumPartitions() <= 4 * spark.sparkContext.defaultParallelism
    assert sorted(r.id for r in read.collect()) == list(range(200))


def test_columns_become_the_same_values_as_rows():
    kind = pa.struct([("s", pa.string()), ("n", pa.int64()), ("b", pa.struct([("data", pa.binary()), ("l", pa.list_(pa.int32()))]))])
    rows = [{"s": "é", "n": 1 << 40, "b": {"data": b"\0x", "l": [1, None]}}, None, {"s": None, "n": None, "b": None}]
    assert plain_values(pa.array(rows, kind)) == rows
    assert plain_values(pa.array(rows, kind).slice(1)) == rows[1:]
