"""Event sinks: drained streams equal their input, restarts add nothing twice."""

import datetime as dt
import os
import tempfile

from tessera.streaming.loads import QUARANTINED, load_known, read_loaded
from tessera.streaming.sinks import EVENT_COLUMNS, append_events, append_events_bucketed, file_stream
from tessera.streaming.tallies import add_batch, count_events, read_totals, tally_events

SCHEMA = ("timestamp timestamp, nanoseconds long, hostname string, priority string, message string, "
          "metadata map<string,string>")


def _batch(spark, start, n):
    t0 = dt.datetime(2024, 1, 1, 23, 59, 0, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(start, start + n):
        ts = None if i % 11 == 0 else t0 + dt.timedelta(minutes=i % 3, hours=-(i % 2) * 30)
        rows.append((ts, i, None if i % 13 == 0 else f"h{i % 2}", "INFO", f"m{i}", {"app": "x"}))
    return spark.createDataFrame(rows, SCHEMA)


def test_append_sink_resumes_without_duplicates(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ck = (os.path.join(root, d) for d in ("in", "out", "ck"))
    _batch(spark, 0, 40).write.parquet(os.path.join(src, "b1"))
    schema = _batch(spark, 0, 1).schema

    def stream():
        return file_stream(spark, src + "/*", schema)

    append_events(stream(), out, ck)
    assert spark.read.parquet(out).count() == 40
    _batch(spark, 40, 25).write.parquet(os.path.join(src, "b2"))
    append_events(stream(), out, ck)
    append_events(stream(), out, ck)
    got = sorted(r.nanoseconds for r in spark.read.parquet(out).collect())
    assert got == list(range(65))


def test_bucketed_sink_routes_by_host_and_day(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ck = (os.path.join(root, d) for d in ("in", "out", "ck"))
    data = _batch(spark, 0, 60)
    data.write.parquet(os.path.join(src, "b1"))
    append_events_bucketed(file_stream(spark, src + "/*", data.schema), out, ck)
    stored = spark.read.parquet(out)
    got = {r.nanoseconds: r.bucket for r in stored.collect()}
    assert len(got) == 60
    for r in data.collect():
        if r.timestamp is None or r.hostname is None:
            assert got[r.nanoseconds] == "default"
        else:
            day = r.timestamp.astimezone(dt.timezone.utc).strftime("%Y-%m-%d")
            assert got[r.nanoseconds] == f"{r.hostname}_{day}"
    assert set(stored.columns) == set(EVENT_COLUMNS + ["bucket"])


def test_hourly_counts_survive_restarts_and_repeated_batches(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ck = (os.path.join(root, d) for d in ("in", "out", "ck"))
    schema = _batch(spark, 0, 1).schema

    def drain():
        tally_events(file_stream(spark, src + "/*", schema, max_files_per_trigger=1), out, ck)
        return sorted(map(tuple, read_totals(spark, out).select("hostname", "hour", "events", "errors").collect()), key=repr)

    _batch(spark, 0, 40).coalesce(2).write.parquet(os.path.join(src, "b1"))
    drain()
    # The second part arrives late: its hours lie before and among those already counted.
    late = _batch(spark, 40, 30).selectExpr("timestamp - interval 26 hours timestamp", "nanoseconds", "hostname", "'FATAL' priority", "message", "metadata")
    late.union(_batch(spark, 0, 5)).write.parquet(os.path.join(src, "b2"))
    found = drain()
    assert drain() == found
    everything = spark.read.parquet(src + "/*")
    want = count_events(everything).select("hostname", "hour", "events", "errors")
    assert found == sorted(map(tuple, want.collect()), key=repr) and any(r[3] for r in found)
    assert read_totals(spark, out).agg({"events": "sum"}).first()[0] == everything.count()

    last = max(int(f.split("=")[1]) for f in os.listdir(out) if f.startswith("batch="))
    batch = spark.read.schema(schema).parquet(os.path.join(src, "b2"))
    add_batch(batch, last + 1, out)
    once = read_totals(spark, out).agg({"events": "sum"}).first()[0]
    add_batch(batch, last + 1, out)
    assert read_totals(spark, out).agg({"events": "sum"}).first()[0] == once


def test_each_reading_is_loaded_once_across_restarts(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    src, out, ck = (os.path.join(root, d) for d in ("in", "out", "ck"))
    schema = "_id string, d_id string, v int"
    devices = spark.createDataFrame([("a", "meter"), ("b", None), ("b", None), (None, "lost")], "d_id string, type string")
    batches = [[("1", "a", 5), ("2", "b", None), ("2", "b", None), ("3", "x", 7)], [("1", "a", 5), ("4", None, 1), ("3", "x", 7), ("5", "a", 2)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema).write.parquet(os.path.join(src, f"b{i}"))
        for _ in range(2):
            load_known(file_stream(spark, src + "/*", spark.createDataFrame([], schema).schema), "_id", devices, "d_id", out, ck)
    columns = spark.createDataFrame([], schema + ", type string").schema
    assert sorted(map(tuple, read_loaded(spark, out, columns).collect())) == [("1", "a", 5, "meter"), ("2", "b", None, None), ("5", "a", 2, "meter")]
    assert sorted(r[0] for r in read_loaded(spark, out, columns, QUARANTINED).collect()) == ["3", "4"]
