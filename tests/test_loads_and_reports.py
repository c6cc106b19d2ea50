"""Daily loads, the strict report, typed attributes and the stream of late arrivals."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tessera.operators import stb as ops
from tessera.plans import daily_loads, stb_jobs
from tessera.plans.state_tables import TallyTable
from tessera.sources import enrolment
from tessera.sources.stb_log import SCHEMA
from tessera.sources.tables import read_table
from tessera.streaming import jobs as streams

from .conftest import assert_same_rows, duck_for, norm, rows_of


@pytest.mark.parametrize("job,query", [(daily_loads.stb_daily_load, daily_loads.STB_DAILY_LOAD_SQL),
                                       (daily_loads.enrol_daily_load, daily_loads.ENROL_DAILY_LOAD_SQL)], ids=["stb", "enrol"])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_balances_match_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    assert_same_rows(rows_of(job(spark, path)), [tuple(norm(v) for v in r) for r in duck_for(path).execute(query).fetchall()])


def line(day, value="5", code="100", received="2026020110"):
    return f'srv^1^{code}^2026-02-{day:02} 10:00:00.000^<d><nv n="Duration" v="{value}" /></d>^box^{received}'


def test_a_load_touches_only_its_days_and_can_be_repeated(spark, tmp_path):
    table = daily_loads.event_table(spark, str(tmp_path / "events"))
    load = lambda name, *lines: {str(r.event_date): tuple(r)[1:] for r in daily_loads.load_stb_log(
        spark.createDataFrame([(x,) for x in lines], "value string"), table, str(tmp_path / name)).collect()}
    # made-up lines: an event sent twice, an unreadable payload, a short line, a blank one
    first = [line(1), line(1, received="2026020109"), line(2), line(2).replace("</d>", ""), "srv^1^100", "  \r"]
    assert load("a", *first) == {"2026-02-01": (2, 0, 0, 1, 1), "2026-02-02": (2, 0, 1, 0, 1), "None": (1, 1, 0, 0, 0)}
    held = rows_of(table.read())
    assert [r[6] for r in held if r[3].day == 1] == ["2026020109"]
    assert load("b", *first) == {"2026-02-01": (2, 0, 0, 2, 0), "2026-02-02": (2, 0, 1, 1, 0), "None": (1, 1, 0, 0, 0)}
    assert_same_rows(rows_of(table.read()), held)
    files = set(table.read(["2026-02-01"]).inputFiles())
    assert load("c", line(2, "6"), line(3)) == {"2026-02-02": (1, 0, 0, 0, 1), "2026-02-03": (1, 0, 0, 0, 1)}
    assert set(table.read(["2026-02-01"]).inputFiles()) == files
    assert table.read().count() == 4
    assert [r.value for r in spark.read.parquet(str(tmp_path / "a" / "status=malformed")).collect()] == ["srv^1^100"]
    assert spark.read.parquet(str(tmp_path / "a" / "status=unusable")).count() == 1


def test_loads_without_lines(spark, tmp_path):
    none = spark.createDataFrame([], "value string")
    table = daily_loads.event_table(spark, str(tmp_path / "events"))
    assert daily_loads.load_stb_log(none, table, str(tmp_path / "a")).collect() == []
    assert daily_loads.load_enrolment_file(none, TallyTable(spark, str(tmp_path / "tallies")), str(tmp_path / "b")).collect() == []
    assert table.read().collect() == []


def test_repeated_enrolment_load_leaves_the_tallies(spark, data_dir, tmp_path):
    lines = read_table(spark, data_dir, "enrol_lines")
    table = TallyTable(spark, str(tmp_path / "tallies"))
    first = rows_of(daily_loads.load_enrolment_file(lines, table, str(tmp_path / "a")))
    held = rows_of(table.tally())
    assert_same_rows(rows_of(daily_loads.load_enrolment_file(lines.orderBy("value"), table, str(tmp_path / "b"))), first)
    assert_same_rows(rows_of(table.tally()), held)


@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_marked_lines_agree_with_the_parsers(spark, request, folder):
    from tessera.sources import stb_log
    for source, name in ((stb_log, "stb_lines"), (enrolment, "enrol_lines")):
        lines = read_table(spark, request.getfixturevalue(folder), name)
        parse = stb_log.parse_stb_lines if source is stb_log else enrolment.parse_enrol_lines
        rows, quarantine = parse(lines)
        marked = source.marked_lines(lines)
        assert_same_rows(rows_of(marked.where("well_formed").select(*source.COLUMNS)), rows_of(rows))
        assert_same_rows(rows_of(marked.where("not well_formed").select("value")), rows_of(quarantine))
        assert marked.where("not well_formed").where(F.coalesce(*source.COLUMNS[:1]).isNotNull()).isEmpty()


def event(code, payload, second=0, received="2026020110", box="box"):
    return ("srv", "1", code, dt.datetime(2026, 2, 1, 10, 0, second), payload, box, received)


def nv(**values):
    return "<d>" + "".join(f'<nv n="{k}" v="{v}" />' for k, v in values.items()) + "</d>"


def test_strict_results_stop_at_unreadable_payloads(spark, tmp_path):
    # made-up events: power states and disk reports are whole, others hold deliberately broken payloads
    log = spark.createDataFrame([event(100, nv(Duration=5)), event(100, "gateway error"), event(101, nv(PowerState="ON")), event(0, nv(BadBlocks=1)),
                                 event(118, nv(DurationSecs=9)), event(115, "null"), event(102, "<d><nv"), event(102, "<d><nv")], SCHEMA)
    told = {r.result: tuple(r)[1:] for r in stb_jobs.run_strict_kpi_report(log, str(tmp_path / "strict")).collect()}
    tuning = dict.fromkeys(["stb_top_devices", "stb_top_channels", "stb_live_channel_count"], (1, False, None))
    assert told == tuning | {
        "stb_power_state_counts": (0, True, 1), "stb_max_price_by_offer": (2, False, None), "stb_duration_range": (0, True, 1),
        "stb_bad_block_count": (0, True, 1), "stb_buttons_by_device": (0, True, 0), "stb_durations_by_program": (0, True, 1),
        "stb_frequency_count": (0, True, 0)}
    assert {f for f in os.listdir(tmp_path / "strict") if not f.startswith("_")} == {k for k, v in told.items() if v[1]}
    stb_jobs.run_kpi_report(log, str(tmp_path / "usual")).collect()
    for name, (_, completed, _) in told.items():
        if completed:
            assert rows_of(spark.read.text(str(tmp_path / "strict" / name))) == rows_of(spark.read.text(str(tmp_path / "usual" / name)))
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        stb_jobs.run_strict_kpi_report(log, str(tmp_path / "strict"))


def test_every_typed_attribute(spark):
    # made-up payload with one value for each column
    payload = nv(Duration=" 7", ChannelNumber="-3", ChannelType="A&amp;B", PowerState=" ON", OfferId="", Price="1.5", ButtonName="OK",
                 ProgramId="P", DurationSecs="60", Frequency="Once", BadBlocks="x")
    row = ops.extract_attributes(spark.createDataFrame([event(100, payload)], SCHEMA)).first()
    assert tuple(row)[7:] == (7, -3, "A&B", " ON", "", 1.5, "OK", "P", 60, "Once", None)
    later = nv(Price="2", DurationSecs="5", Duration="1").replace("</d>", '<nv n="Price" v="" /><nv n="DurationSecs" v="" /><nv n="Duration" /></d>')
    row = ops.extract_attributes(spark.createDataFrame([event(100, later)], SCHEMA)).first()
    assert (row.price, row.duration_secs, row.duration, row.offer_id) == (2.0, 5, None, None)


@pytest.mark.parametrize("batches", [1, 7])
def test_late_arrivals_do_not_depend_on_batches(spark, data_dir, tmp_path, batches):
    log = read_table(spark, data_dir, "stb_events")
    log.repartition(batches, "payload").write.parquet(str(tmp_path / "landing"))
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    for _ in range(2):  # the second run starts from the checkpoint and finds nothing new
        stream = spark.readStream.schema(log.schema).option("maxFilesPerTrigger", 1).parquet(str(tmp_path / "landing"))
        streams.late_arrivals_stream(stream, out, checkpoint).awaitTermination()
    hour, late = ops.receive_hour(F.col("secondary_ts")), streams.is_late(F.col("event_ts"), F.col("secondary_ts"), 2)
    expected = log.groupBy(hour, "event_code").agg(F.count("*"), F.count_if(late))
    assert_same_rows(rows_of(streams.read_late_arrivals(spark, out, input_ended=True)), rows_of(expected))


def test_hours_are_published_when_they_close_and_corrected_later(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def arrive(*hours):
        spark.createDataFrame([event(100, "", received=f"20260201{h}") for h in hours], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        streams.late_arrivals_stream(stream, out, str(tmp_path / "checkpoint")).awaitTermination()
        return sorted((r.receive_hour.hour, r.n_events, r.n_late) for r in streams.read_late_arrivals(spark, out).collect())

    assert arrive("10", "10", "12") == []
    assert arrive("13", "xx") == [(10, 2, 0)]
    assert arrive("10", "12") == [(10, 3, 0)]
    assert arrive("15") == [(10, 3, 0), (12, 2, 2)]


def test_hourly_counts_are_published_when_an_hour_closes_and_corrected_later(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def arrive(*records):
        rows = [("srv", "1", 100, dt.datetime(2026, 2, 1, hour, 30), "", "box", f"20260201{received}") for hour, received in records]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        for query in streams.hourly_event_counts_stream(stream, out, str(tmp_path / "checkpoint")):
            query.awaitTermination()
        found = [sorted((r.window_start.hour, r.n_events) for r in streams.read_hourly_event_counts(spark, out, closed_only).collect())
                 for closed_only in (True, False)]
        return found

    assert arrive((10, "10"), (10, "12"), (11, "12")) == [[], [(10, 2), (11, 1)]]
    assert arrive((10, "13")) == [[(10, 2)], [(10, 2), (11, 1)]]  # too late to count, but it closes the hour
    assert arrive((10, "11"), (11, "xx")) == [[(10, 3)], [(10, 3), (11, 2)]]
    assert arrive((11, "15")) == [[(10, 3), (11, 2)]] * 2
    assert spark.read.parquet(f"{out}/late").count() == 2
    assert streams.read_batches(spark, f"{out}/published", "window_start timestamp_ntz").count() == 3


def test_sessions_are_published_when_they_close_and_corrected_later(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")

    def arrive(*records):
        rows = [("srv", "1", 100, dt.datetime(2026, 2, 1, hour, minute), "", "box", f"20260201{received}") for hour, minute, received in records]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(SCHEMA).parquet(landing)
        for query in streams.sessions_stream(stream, out, str(tmp_path / "checkpoint")):
            query.awaitTermination()
        return [sorted((f"{r.session_start:%H:%M}", f"{r.session_end:%H:%M}", r.n_events) for r in streams.read_sessions(spark, out, closed_only).collect())
                for closed_only in (True, False)]

    early, later = ("10:00", "10:20", 2), ("11:10", "11:10", 1)
    assert arrive((10, 0, "10"), (10, 20, "10"), (11, 10, "11")) == [[], [early, later]]
    assert arrive((10, 5, "12")) == [[early], [early, later]]  # too late to count, but it closes the first session
    assert arrive((14, 0, "14")) == [[early, later], [early, later, ("14:00", "14:00", 1)]]
    # records without a readable receive hour are in time: these join the two closed sessions
    assert arrive((10, 45, "xx"), (10, 45, "xx")) == [[("10:00", "11:10", 5)], [("10:00", "11:10", 5), ("14:00", "14:00", 1)]]
    assert arrive((11, 10, "xx"))[0] == [("10:00", "11:10", 6)]
    assert spark.read.parquet(f"{out}/late").count() == 1
    assert streams.read_batches(spark, f"{out}/sessions", "closed boolean").where("closed").count() == 4


def test_running_counts_keep_no_state_store(spark, tmp_path):
    landing = str(tmp_path / "landing")
    spark.createDataFrame([event(100, "", received="2026020110")], SCHEMA).write.parquet(landing)
    for start in (streams.hourly_event_counts_stream, streams.late_arrivals_stream, streams.sessions_stream):
        queries = start(spark.readStream.schema(SCHEMA).parquet(landing), str(tmp_path / start.__name__), str(tmp_path / f"{start.__name__}-checkpoint"))
        for query in queries if isinstance(queries, list) else [queries]:
            query.awaitTermination()
            assert query.lastProgress.numInputRows and not query.lastProgress.stateOperators
