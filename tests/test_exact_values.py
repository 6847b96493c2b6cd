"""Values that must survive a job unchanged, and texts that must be refused."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.functions.ids import normalize_object_id
from tessera.functions.json import conform_sql_table, parse_integer_field
from tessera.functions.text import split_lines
from tessera.operators.aggregates import yearly_average, yearly_stats
from tessera.operators.conform import parse_integral
from tessera.operators.mapreduce import map_documents, reduce_documents
from tessera.plans.streams import log_event_bucketed_sink, log_event_sink
from tessera.sinks.dumps import export_dump, rechunk_dump
from tessera.sources.dumps import ingest_dump
from tessera.sources.rates import parse_feed_date


def column(spark, values, expression, kind="string"):
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r.x for r in rows.select("i", expression(F.col("v")).alias("x")).orderBy("i").collect()]


def test_a_final_newline_is_not_part_of_a_number_or_id(spark):
    assert column(spark, ["2", "2\n"], lambda c: parse_integral(c, "int")) == [2, None]
    assert column(spark, ["a" * 24, "a" * 24 + "\n"], normalize_object_id) == ["a" * 24, None]


def test_only_one_line_end_closes_a_text(spark):
    assert column(spark, ["a\n\n", "a\n", "a\r\n\r\n"], split_lines) == [["a", ""], ["a"], ["a", ""]]


def test_invalid_json_gives_null(spark):
    texts = ['{"k": 5}', "{'k': 5}", '{"k": 5} junk', '{"k": 5, "x": NaN}', '{"k": 5}, null', "", None, '{"k": 5.5}', '{"k": "5"}']
    assert column(spark, texts, lambda c: parse_integer_field(c, "k")) == [5, *[None] * 8]
    numbers = ['{"k": 3.9}', '{"k": 100}', '{"k": 3} junk']
    assert column(spark, numbers, lambda c: conform_sql_table(c, "k")[0]) == [3, 100, None]
    assert column(spark, numbers, lambda c: conform_sql_table(c, "k")[1]) == ["3.9", "100", None]


def test_yearly_sums_keep_all_digits(spark):
    rows = spark.createDataFrame([(dt.datetime(2001, 1, 1), 4.12345678), (dt.datetime(2001, 1, 1), 1e-7)], "t timestamp, v double")
    assert yearly_stats(rows, "t", "v").first()["sum"] == pytest.approx(4.12345688, abs=1e-12)
    assert yearly_average(rows, "t", "v").first()["value"] == pytest.approx(2.06172844, abs=1e-12)


def test_feed_dates_are_utc_in_any_session_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert column(spark, ["01-01-2001"], lambda c: F.unix_seconds(parse_feed_date(c))) == [978307200]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_user_functions_see_exact_values(spark):
    rows = spark.createDataFrame([(1, 9007199254740993, {"a": "x"}), (1, None, None)], "k int, n long, m map<string,string>")
    seen = reduce_documents(rows, "k", lambda k, docs: [{"t": repr(sorted(docs, key=repr))}], "t string").first()["t"]
    assert "9007199254740993" in seen and "'n': None" in seen and "{'a': 'x'}" in seen
    mapped = map_documents(rows, lambda d: [{"t": repr(d["m"])}], "t string")
    assert {r.t for r in mapped.collect()} == {"{'a': 'x'}", "None"}


def test_maps_and_compressed_dumps_survive(spark, tmp_path):
    rows = spark.createDataFrame([(i, {"app": "x"}) for i in range(30)], "i long, m map<string,string>")
    export_dump(rows.where("i < 10").coalesce(1), str(tmp_path / "in"))
    export_dump(rows.where("i >= 10").coalesce(1), str(tmp_path / "in"), codec="gz")
    rechunk_dump(spark, str(tmp_path / "in"), str(tmp_path / "out"), 100)
    back = ingest_dump(spark, str(tmp_path / "out"), rows.schema, stock_filter=False)
    assert sorted((r.i, r.m["app"]) for r in back.collect()) == [(i, "x") for i in range(30)]


def test_event_sinks_read_tables_of_many_files(spark, small_dir, tmp_path):
    events = spark.read.parquet(os.path.join(small_dir, "log_events.parquet"))
    events.repartition(3).write.parquet(str(tmp_path / "log_events.parquet"))
    assert log_event_sink(spark, str(tmp_path)).count() == events.count()
    assert log_event_bucketed_sink(spark, str(tmp_path)).count() == events.count()
