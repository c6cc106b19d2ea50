"""Stays, audiences, offers, retention and nearest airports: against SQL on the test tables
and against plain searches on rows built here."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest

from tessera.operators import enrolment as enrol_ops
from tessera.operators import nearest, offers, stb_sql, viewing
from tessera.plans import enrolment_jobs, stb_jobs, text_jobs
from tessera.sources.stb_log import SCHEMA

from .conftest import assert_same_rows, duck_for, norm, rows_of

CASES = [
    (stb_jobs.channel_dwell_time, viewing.CHANNEL_DWELL_TIME_SQL), (stb_jobs.channel_peak_audience, viewing.CHANNEL_PEAK_AUDIENCE_SQL),
    (stb_jobs.offer_conversion, offers.OFFER_CONVERSION_SQL), (stb_jobs.device_retention, stb_sql.DEVICE_RETENTION_SQL),
    (text_jobs.airport_nearest_alternate, nearest.AIRPORT_NEAREST_ALTERNATE_SQL),
    (enrolment_jobs.registrar_agency_matrix, enrol_ops.REGISTRAR_AGENCY_MATRIX_SQL),
    (enrolment_jobs.agency_rejection_ratio, enrol_ops.AGENCY_REJECTION_RATIO_SQL),
]
START = dt.datetime(2026, 2, 1)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    expected = [tuple(norm(v) for v in r) for r in duck_for(path).execute(query).fetchall()]
    assert_same_rows(rows_of(job(spark, path)), expected)


def tunings(spark, rows):
    return spark.createDataFrame([("s", "1", 100, START + dt.timedelta(seconds=at), f'<d><nv n="ChannelNumber" v="{channel}" /></d>', box, "2026020100")
                                  for box, at, channel in rows], SCHEMA)


def plain_stays(rows):
    by_box = {}
    for box, at, channel in sorted(rows):
        runs = by_box.setdefault(box, [])
        if not runs or runs[-1][0] != channel:
            runs.append((channel, at))
    return [(channel, at, after) for runs in by_box.values() for (channel, at), (_, after) in zip(runs, runs[1:])]


def test_stays_and_audiences_equal_a_plain_sweep(spark):
    draw = random.Random(2)
    # few channels and whole minutes make ties; one box has most events, and some hours have none
    rows = [(draw.choice("aaaab"), 60 * draw.randrange(600) + 36000 * draw.randrange(3), draw.randrange(3)) for _ in range(400)]
    stays = plain_stays(rows)
    dwell = {r.channel_number: tuple(r)[1:] for r in viewing.channel_dwell_time(tunings(spark, rows + rows[:50])).collect()}
    peak = {r.channel_number: (r.peak_devices, r.peak_ts) for r in viewing.channel_peak_audience(tunings(spark, rows)).collect()}
    for channel in range(3):
        lengths = [b - a for c, a, b in stays if c == channel]
        assert dwell[channel] == (len(lengths), sum(lengths), statistics.median(lengths))
        here = [(a, b) for c, a, b in stays if c == channel and b > a]
        most, first = min((-sum(a <= at < b for a, b in here), at) for at, _ in here)
        assert peak[channel] == (-most, START + dt.timedelta(seconds=first))


def test_medians_of_any_size_and_width(spark):
    draw = random.Random(3)
    groups = {"one": [7], "two": [0, 1], "same": [5] * 9, "wide": [draw.randrange(1 << 50) for _ in range(101)], "zero": [0, 0]}
    values = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in vs], "k string, v long")
    for bits in (3, 14):
        assert {r.k: r["median"] for r in viewing.medians(values, "k", "v", bits).collect()} == {
            k: statistics.median(v) for k, v in groups.items()}
    assert viewing.medians(values.where("false"), "k", "v").collect() == []


def test_offers_taken_up_within_a_day(spark):
    draw = random.Random(4)
    hour = lambda: draw.choice([0, 1, 23, 24, 25, 47, 48, 49, draw.randrange(120)])
    rows = [(draw.choice("abcdefgh"), draw.choice([102, 113]), hour() * 3600 + draw.choice([0, 0, 1]), draw.choice(["X", "x", " X", ""])) for _ in range(150)]
    log = spark.createDataFrame([("s", "1", code, START + dt.timedelta(seconds=at), f'<d><nv n="OfferId" v="{offer}" /></d>', box, "2026020100")
                                 for box, code, at, offer in rows], SCHEMA)
    got = {r.offer_id: (r.n_shown, r.n_converted) for r in offers.offer_conversion(log).collect()}
    shown = {(o, b) for b, code, _, o in rows if code == 102 and o}
    bought = {(o, b) for b, code, at, o in rows if code == 102 and any(
        (b, o) == (b2, o2) and code2 == 113 and 0 < at2 - at <= 86400 for b2, code2, at2, o2 in rows)}
    assert got == {o: (sum(x == o for x, _ in shown), sum(x == o for x, _ in bought)) for o in {o for o, _ in shown}}


def airports(spark, places):
    return spark.createDataFrame([(i, str(lat), str(lon)) for i, lat, lon in places], "airport_id long, latitude string, longitude string")


def test_nearest_across_the_date_line_and_the_poles(spark):
    places = [(1, 10, 179.9), (2, 10, -179.9), (3, 10, 178), (4, 90, 0), (5, 90, 120), (6, 89.5, -60), (7, -89.9, 0), (8, -89.9, 180), (9, 0, 0),
              (10, 0, 0), (11, 0, 0), (12, 0, "x"), (13, 91, 0), (None, 1, 1), (14, " +5. ", "-.5"), (3, 10, 179)]
    found = {r.airport_id: (r.nearest_id, r.distance_km) for r in nearest.nearest_alternates(airports(spark, places)).collect()}
    assert {k: v[0] for k, v in found.items()} == {1: 2, 2: 1, 3: 1, 4: 5, 5: 4, 6: 4, 7: 8, 8: 7, 9: 10, 10: 9, 11: 9, 14: 9}
    assert found[4][1] == found[9][1] == 0
    assert found[1][1] == pytest.approx(2 * 6371 * math.asin(math.cos(math.radians(10)) * math.sin(math.radians(0.1))))


@pytest.mark.parametrize("most_in_cube", [1, 64])
def test_nearest_equals_a_search_through_all(spark, most_in_cube):
    draw = random.Random(6)
    # a dense city, a region, the whole globe, and airports on one spot
    places = ([(draw.uniform(50, 50.001), draw.uniform(8, 8.001)) for _ in range(60)] + [(draw.uniform(-20, -10), draw.uniform(170, 180)) for _ in range(40)]
              + [(math.degrees(math.asin(draw.uniform(-1, 1))), draw.uniform(-180, 180)) for _ in range(60)] + [(1.5, 2.5)] * 5)
    km = lambda a, b: 2 * 6371 * math.asin(math.sqrt(min(1, math.sin(math.radians(b[0] - a[0]) / 2) ** 2 + math.cos(math.radians(a[0])) * math.cos(
        math.radians(b[0])) * math.sin(math.radians(b[1] - a[1]) / 2) ** 2)))
    found = nearest.nearest_alternates(airports(spark, [(i, *p) for i, p in enumerate(places)]), most_in_cube)
    for r in found.collect():
        best = min((round(km(places[r.airport_id], p), 6), i) for i, p in enumerate(places) if i != r.airport_id)
        assert (r.nearest_id, r.distance_km) == (best[1], pytest.approx(best[0], abs=2e-6))


def test_a_single_airport_has_no_alternate(spark):
    assert [tuple(r) for r in nearest.nearest_alternates(airports(spark, [(1, 5, 5)] * 2)).collect()] == [(1, None, None)]
    assert nearest.nearest_alternates(airports(spark, [(1, 5, 5)]).where("false")).collect() == []
