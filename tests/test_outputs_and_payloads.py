"""Written results, keyed tables and payload names.  All rows are made up for these tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions.payload import parse_payload
from tessera.operators import text
from tessera.plans.state_tables import DeviceStateTable
from tessera.sources.airports import parse_airport_lines
from tessera.sources.sinks import counted, read_csv, write_csv
from tessera.streaming import jobs as streams


def test_csv_keeps_line_breaks_and_counts_rows(spark, tmp_path):
    df = spark.createDataFrame([("a\nb", 1), ("c\r\nd", 2), (None, 3)], "x string, n int")
    assert counted(df, lambda d: write_csv(d, str(tmp_path / "rows"))) == 3
    assert sorted(read_csv(spark, str(tmp_path / "rows"), df.schema).collect(), key=lambda r: r.n) == df.collect()
    one_null = spark.createDataFrame([(None,)], "x string")
    assert counted(one_null, lambda d: write_csv(d, str(tmp_path / "null"))) == 1
    assert counted(one_null.where("x = 'a'"), lambda d: write_csv(d, str(tmp_path / "none"))) == 0
    assert counted(one_null.limit(0), lambda d: write_csv(d, str(tmp_path / "empty"))) == 0


def test_device_states_survive_empty_and_unfinished_upserts(spark, tmp_path):
    table = DeviceStateTable(spark, str(tmp_path / "state"))
    rows = spark.createDataFrame([("d", dt.datetime(2026, 2, 1), "2026020100", "ON")], DeviceStateTable.SCHEMA)
    assert table.read().count() == 0
    table.upsert(rows.where("device_id = 'none'"))
    assert table.read().count() == 0
    table.upsert(rows)
    rows.where("device_id = 'none'").write.parquet(str(tmp_path / "state" / "data-unfinished"))
    table.upsert(rows.withColumn("device_id", F.lit("e")))
    assert {r.device_id for r in table.read().collect()} == {"d", "e"}


def test_events_without_payload_pass_once(spark, tmp_path):
    row = spark.range(1).select(
        F.lit("s").alias("server_id"), F.lit("r").alias("request_type"), F.lit(1).alias("event_code"),
        F.lit("2026-02-01 00:00:00").cast("timestamp_ntz").alias("event_ts"), F.lit(None).cast("string").alias("payload"),
        F.lit("d").alias("device_id"), F.lit("2026020100").alias("secondary_ts"))
    for _ in range(2):
        row.write.mode("append").parquet(str(tmp_path / "in"))
    feed = spark.readStream.schema(row.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    streams.dedup_stream(feed, str(tmp_path / "out"), str(tmp_path / "ck"), ["secondary_ts"]).awaitTermination()
    assert streams.read_deduped_events(spark, str(tmp_path / "out")).count() == 1


def test_payload_names_are_exact_and_any_prolog_is_read(spark):
    good = ['<d><nv n="A" v="1"/></d>', '<d><NV n="A" v="1"/><nv n="B" v="x N=2"/></d>', '<d><nv N="A" v="1"/></d>',
            '<!DOCTYPE d><d><nv n="A" v="1"/></d>', '<?a b?><d><nv n="A" v="1"/></d><?c d?>']
    bad = ['<d><nv n="A" v="1"></NV></d>', '<d></d><d></d>', '<d></d>x']
    events = spark.createDataFrame([(i, p) for i, p in enumerate(good + bad)], "i int, payload string")
    got = {r.i: (r.readable, [tuple(a) for a in r.attrs]) for r in parse_payload(events, keep_unreadable=True).collect()}
    assert [got[i][0] for i in range(8)] == [True] * 5 + [False] * 3
    assert [got[i][1] for i in range(5)] == [[("A", "1")], [("B", "x N=2")], [(None, "1")], [("A", "1")], [("A", "1")]]


def test_words_are_normalized_after_counting(spark):
    lines = spark.createDataFrame([("Foo, foo (FOO) ﬁn",), ("a¨b fin",), (None,), ("",)], "value string")
    assert {r.word: r.n for r in text.word_count_normalized(lines).collect()} == {"foo": 3, "fin": 2, "a": 1, "̈b": 1}
    plan = text.word_count_normalized(lines)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("ArrowEvalPython") < plan.rindex("Aggregate")


def test_airport_text_as_written(spark):
    line = '1,"X","\\N",,\\N,"",1,2,3,4,5,6'
    lines = spark.createDataFrame([(line,)], "value string")
    assert tuple(parse_airport_lines(lines, as_written=True)[0].first())[1:6] == ("X", "\\N", "", "\\N", "")
    assert tuple(parse_airport_lines(lines)[0].first())[3:6] == (None, None, None)
