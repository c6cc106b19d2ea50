"""Fields at the edges of a line, and records with odd clocks.  All rows are made up for these tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.functions.fields import csv_tokens, int_or_null
from tessera.functions.words import is_blank_line, raw_words
from tessera.sources.enrolment import COLUMNS, parse_enrol_lines, read_enrol_csv_inferred
from tessera.streaming import jobs as streams


def one(spark, text, expression):
    return spark.createDataFrame([(text,)], "value string").select(expression(F.col("value"))).first()[0]


def test_empty_first_field_is_kept(spark):
    assert one(spark, ',a,"b,""c""",', csv_tokens) == ["", "a", '"b,""c"""', ""]
    line = "," + ",".join(["x"] * 7) + ",1,2,3,4,5"
    rows, bad = parse_enrol_lines(spark.createDataFrame([(line,)], "value string"))
    assert rows.count() == 1 and bad.count() == 0 and rows.first()[COLUMNS[0]] is None


def test_line_ends_are_not_numbers_or_blanks(spark):
    assert one(spark, "5\n", int_or_null) is None and one(spark, " 5 ", int_or_null) == 5
    assert one(spark, "  \r", is_blank_line) is False and one(spark, "   ", is_blank_line) is True
    assert one(spark, "foo  \r", raw_words) == ["foo", "", "\r"]


def test_inferred_width_ignores_the_first_line(spark, tmp_path):
    path = tmp_path / "lines.csv"
    path.write_text("a,b,c\n20260201,r,g,s,d,u,110001,M,31,4,0,1,2\n")
    found = read_enrol_csv_inferred(spark, str(path))
    assert found.columns == list(COLUMNS) and found.where("age = 31").count() == 1
    assert dict(found.dtypes)["age"] == "int" and dict(found.dtypes)["enrol_date"] == "string"


def test_a_future_clock_loses_no_records(spark, tmp_path):
    events = "server_id string, request_type string, event_code int, event_ts timestamp_ntz, payload string, device_id string, secondary_ts string"
    for i, (device, hour) in enumerate([("a", "2026-02-01 10"), ("odd", "2031-01-01 00"), ("a", "2026-02-01 10"), ("b", "2026-02-01 11")]):
        row = spark.createDataFrame([("s", "r", 100, device, hour.replace("-", "").replace(" ", ""))],
                                    "server_id string, request_type string, event_code int, device_id string, secondary_ts string")
        (row.withColumn("event_ts", F.lit(f"{hour}:0{i}:00").cast("timestamp_ntz")).withColumn("payload", F.lit("<d></d>"))
         .select("server_id", "request_type", "event_code", "event_ts", "payload", "device_id", "secondary_ts")
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "in")))
    feed = lambda: spark.readStream.schema(events).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "in"))
    for name, start in (("counts", streams.hourly_event_counts_stream), ("sessions", streams.sessions_stream)):
        for query in start(feed(), str(tmp_path / name), str(tmp_path / f"ck-{name}"), trigger={"availableNow": True}):
            query.awaitTermination()
    assert streams.read_hourly_event_counts(spark, str(tmp_path / "counts")).agg(F.sum("n_events")).first()[0] == 4
    sessions = streams.read_sessions(spark, str(tmp_path / "sessions"))
    assert {r["device_id"]: r["n_events"] for r in sessions.collect()} == {"a": 2, "b": 1, "odd": 1}
