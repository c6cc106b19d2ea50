"""Set-top-box jobs: DuckDB cross-checks, payload edge cases, brute-force
checks of the ordered per-device figures and plan checks."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.functions.payload import attr, parse_payload
from tessera.operators import stb as ops
from tessera.operators import stb_sql as sql
from tessera.plans import stb_jobs as jobs
from tessera.sources.stb_log import SCHEMA, parse_stb_lines

from .conftest import assert_same_rows, duck_for, norm, rows_of

CASES = [
    (jobs.top_devices, sql.TOP_DEVICES_SQL), (jobs.top_channels, sql.TOP_CHANNELS_SQL),
    (jobs.live_channel_count, sql.LIVE_CHANNEL_COUNT_SQL),
    (jobs.power_state_counts, sql.POWER_STATE_COUNTS_SQL),
    (jobs.max_price_by_offer, sql.MAX_PRICE_BY_OFFER_SQL), (jobs.duration_range, sql.DURATION_RANGE_SQL),
    (jobs.bad_block_count, sql.BAD_BLOCK_COUNT_SQL), (jobs.buttons_by_device, sql.BUTTONS_BY_DEVICE_SQL),
    (jobs.durations_by_program, sql.DURATIONS_BY_PROGRAM_SQL),
    (jobs.frequency_count, sql.FREQUENCY_COUNT_SQL),
    (jobs.program_total_duration, sql.PROGRAM_TOTAL_DURATION_SQL),
    (jobs.button_frequency, sql.BUTTON_FREQUENCY_SQL), (jobs.top_programs, sql.TOP_PROGRAMS_SQL),
    (jobs.live_share_by_day, sql.LIVE_SHARE_BY_DAY_SQL),
    (jobs.device_daily_viewing, sql.DEVICE_DAILY_VIEWING_SQL),
    (jobs.channel_hourly_audience, sql.CHANNEL_HOURLY_AUDIENCE_SQL),
    (jobs.offer_price_stats, sql.OFFER_PRICE_STATS_SQL), (jobs.device_summary, sql.DEVICE_SUMMARY_SQL),
    (jobs.server_hourly_load, sql.SERVER_HOURLY_LOAD_SQL), (jobs.event_code_mix, sql.EVENT_CODE_MIX_SQL),
    (jobs.late_arrivals, sql.LATE_ARRIVALS_SQL), (jobs.channel_switches, sql.CHANNEL_SWITCHES_SQL),
    (jobs.device_sessions, sql.DEVICE_SESSIONS_SQL), (jobs.explode_attributes, sql.EXPLODE_ATTRIBUTES_SQL),
    (jobs.event_dedup, sql.EVENT_DEDUP_SQL), (jobs.payload_validation, sql.PAYLOAD_VALIDATION_SQL),
    (jobs.latest_power_state, sql.LATEST_POWER_STATE_SQL),
    (jobs.log_ingest, sql.LOG_INGEST_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    got = rows_of(job(spark, path))
    expected = [tuple(norm(v) for v in r) for r in duck_for(path).execute(query).fetchall()]
    tail = query.upper()[query.upper().rfind(")") + 1:]
    assert_same_rows(got, expected, ordered="ORDER BY" in tail)


TS = dt.datetime(2026, 2, 1, 10, 0, 0)


def events(spark, rows):
    full = [("11001", "1", code, ts or TS, payload, dev, sec or "2026020110")
            for code, payload, dev, ts, sec in rows]
    return spark.createDataFrame(full, SCHEMA)


def ev(code, payload, dev="d1", ts=None, sec=None):
    return (code, payload, dev, ts, sec)


# Made-up payloads: readable ones map to their attributes, the rest to None.
PAYLOAD_CASES = {
    '<d><nv n="A" v="1" /></d>': [("A", "1")],
    ' <d><nv n="A" v=" x &amp; y " /></d>': [("A", " x & y ")],
    "<d></d>": [],
    '<d><nv n="A" /><nv v="2" /></d>': [("A", None), (None, "2")],
    '<d><nv n="A" v="1" /><nv n="A" v="" /></d>': [("A", "1"), ("A", "")],
    '<d><nv n="A" v="1" />': None,
    '<d><nv n="A" v="St': None,
    "gateway error <html></html>": None,
    "<html><d></d></html>": None,
    '<d><nv n="A" v="1" /></d>junk': None,
    '<d><nv n="A" v="1" /></d><d></d>': None,
    "": None,
    "null": None,
}


def test_payload_readability_and_values(spark):
    df = events(spark, [ev(0, p, dev=str(i)) for i, p in enumerate(PAYLOAD_CASES)])
    parsed = parse_payload(df, keep_unreadable=True).collect()
    for r in parsed:
        expected = PAYLOAD_CASES[r.payload]
        if expected is None:
            assert not r.readable, r.payload
        else:
            assert r.readable, r.payload
            assert [(a.name, a.value) for a in r.attrs] == expected


def test_lookup_last_and_last_nonempty(spark):
    df = events(spark, [ev(113, '<d><nv n="OfferId" v="O" /><nv n="Price" v=" 9.5" />'
                             '<nv n="Price" v="" /></d>'),
                        ev(113, '<d><nv n="Price" v="N/A" /></d>', dev="d2"),
                        ev(102, '<d><nv n="OfferId" v="O" /><nv n="Price" v="NaN" /></d>', dev="d3")])
    got = [tuple(r) for r in ops.max_price_by_offer(df).collect()]
    assert got == [("O", 9.5), ("", 0.0)]
    parsed = ops.readable_events(df, ops.OFFERS).where("device_id = 'd1'")
    assert [r[0] for r in parsed.select(attr("Price")).collect()] == [""]


def test_strict_values_and_defaults(spark):
    df = events(spark, [
        ev(118, '<d><nv n="DurationSecs" v="5" /><nv n="DurationSecs" v="" /></d>'),
        ev(118, '<d><nv n="DurationSecs" v=" 7" /></d>'),
        ev(118, '<d><nv n="ProgramId" v="P" /></d>'),
        ev(118, '<d><nv n="DurationSecs" v="12' , dev="bad"),
    ])
    assert [tuple(r) for r in ops.duration_range(df).collect()] == [(0, 7)]
    got = {r.program_id: list(r.durations) for r in ops.durations_by_program(df).collect()}
    assert got == {"": [5, 7], "P": [0]}


def test_frequency_count_no_row_without_match(spark):
    df = events(spark, [ev(115, '<d><nv n="Frequency" v="once" /></d>')])
    assert ops.frequency_count(df).collect() == []
    df = events(spark, [ev(115, '<d><nv n="Frequency" v="Once" /><nv n="Frequency" v="Daily" /></d>')])
    assert [tuple(r) for r in ops.frequency_count(df).collect()] == [("Once", 1)]


def brute_sessions(rows, gap):
    out = []
    by = {}
    for dev, ts in rows:
        by.setdefault(dev, []).append(ts)
    for dev, tss in by.items():
        tss.sort()
        start = prev = tss[0]
        n = 1
        for t in tss[1:]:
            if t - prev > gap:
                out.append((dev, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.append((dev, start, prev, n))
    return out


def test_sessions_match_brute_force_across_buckets(spark):
    base = dt.datetime(2026, 2, 1, 0, 50)
    minutes = [0, 5, 35, 66, 96, 127, 200, 200, 230, 231, 600, 630, 661, 1439, 1469]
    rows = [("hot", base + dt.timedelta(minutes=m)) for m in minutes] + \
           [("cold", base + dt.timedelta(minutes=m)) for m in (0, 31, 61)]
    df = events(spark, [ev(100, "x", dev=d, ts=t) for d, t in rows])
    got = sorted(tuple(r) for r in ops.device_sessions(df).collect())
    assert got == sorted(brute_sessions(rows, dt.timedelta(minutes=30)))


def test_channel_switches_across_buckets(spark):
    base = dt.datetime(2026, 2, 1, 0, 58)
    seq = [(0, 1), (1, 1), (2, 2), (3, 2), (63, 3), (64, 1), (64, 2), (200, 2)]
    rows = [ev(100, f'<d><nv n="ChannelNumber" v="{c}" /></d>', dev="hot",
               ts=base + dt.timedelta(minutes=m)) for m, c in seq]
    got = sorted(tuple(r) for r in ops.channel_switches(spark.createDataFrame(
        [("s", "1", c, t or TS, p, d, "2026020110") for c, p, d, t, _ in rows], SCHEMA)).collect())
    # order by time then channel: 1,1,2,2,3,1,2,2
    assert got == [(1, 2, 2), (2, 3, 1), (3, 1, 1)]


def test_log_ingest_rules(spark):
    # Made-up log lines: valid, short, bad code, bad time and an extra caret.
    lines = [
        "11002^1^100^2026-02-01 07:40:06.390^<d></d>^dev^2026020107 \r",
        "11002^1^ 7^2026-02-01 07:40:06^<d></d>^dev^2026020107",
        "11002^1^100",
        "11002^1^1O0^2026-02-01 07:40:06.390^<d></d>^dev^2026020107",
        "11002^1^100^2026-02-30 07:40:06.390^<d></d>^dev^2026020107",
        "11002^1^100^06/02/2026 10:00^<d></d>^dev^2026020107",
        "11002^1^100^2026-02-01 07:40:06.390^<d>^</d>^dev^2026020107",
        "   ",
    ]
    rows, quarantine = parse_stb_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = rows.collect()
    assert [r.event_code for r in got] == [100, 7]
    assert got[0].secondary_ts == "2026020107" and got[0].event_ts == dt.datetime(2026, 2, 1, 7, 40, 6, 390000)
    assert quarantine.count() == 5


def test_dedup_is_idempotent_and_split_is_complete(spark, data_dir):
    log = jobs.load_events(spark, data_dir)
    once = ops.dedup_events(log)
    assert_same_rows(rows_of(ops.dedup_events(once)), rows_of(once))
    clean, bad = ops.split_by_payload(log)
    assert_same_rows(rows_of(clean.unionByName(bad)), rows_of(log))


def test_event_sample_is_reproducible(spark, data_dir):
    log = jobs.load_events(spark, data_dir)
    a = rows_of(ops.event_sample(log))
    b = rows_of(ops.event_sample(log.repartition(5)))
    assert_same_rows(a, b)
    assert 0 < len(a) < log.count() * 0.05


def test_quantiles_within_rank_tolerance(spark, data_dir):
    log = jobs.load_events(spark, data_dir)
    f = ops.features(log, [ops.TUNING]).where("channel_number IS NOT NULL AND duration IS NOT NULL")
    values = {}
    for r in f.select("channel_number", "duration").collect():
        values.setdefault(r.channel_number, []).append(r.duration)
    for r in ops.duration_quantiles_by_channel(log).collect():
        xs = sorted(values[r.channel_number])
        n = len(xs)
        assert r.n_events == n
        for q, v in ((0.5, r.p50), (0.9, r.p90)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            tol = max(1, int(0.01 * n))
            positions = [i + 1 for i, x in enumerate(xs) if x == v]
            assert any(abs(p - target) <= tol for p in positions)


def test_payload_parsed_once_and_no_python(spark, data_dir):
    plan = ops.top_devices(jobs.load_events(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    assert "Generate" in plan
    scan = [line for line in plan.splitlines() if "FileScan" in line][0]
    assert "event_code" in scan and "In(event_code" in scan or "EqualTo(event_code" in scan
