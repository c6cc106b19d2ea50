"""Releases, forecasts, postal codes, disk wear, earlier events and recommendations:
against SQL on the test tables and against plain searches on rows built here."""

from __future__ import annotations

import datetime as dt
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tessera.operators import enrolment as enrol_ops
from tessera.operators import forecast, preceding, recommendations, release, stb, stb_sql
from tessera.plans import enrolment_jobs, stb_jobs
from tessera.sources.enrolment import SCHEMA as ENROL_SCHEMA
from tessera.sources.stb_log import SCHEMA

from .conftest import assert_same_rows, duck_for, norm, rows_of

CASES = [
    (enrolment_jobs.pin_code_repair, enrol_ops.PIN_CODE_REPAIR_SQL), (enrolment_jobs.public_release, release.PUBLIC_RELEASE_SQL),
    (stb_jobs.disk_wear, stb_sql.DISK_WEAR_SQL), (stb_jobs.buttons_by_channel, preceding.BUTTONS_BY_CHANNEL_SQL),
    (stb_jobs.offer_price_check, preceding.OFFER_PRICE_CHECK_SQL),
    (stb_jobs.program_recommendations, recommendations.PROGRAM_RECOMMENDATIONS_SQL),
]
START = dt.datetime(2026, 2, 1)


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    expected = [tuple(norm(v) for v in r) for r in duck_for(path).execute(query).fetchall()]
    assert_same_rows(rows_of(job(spark, path)), expected)


def events(spark, rows):
    """Made-up log records from (box, code, seconds, attributes)."""
    payload = lambda attrs: "<d>" + "".join(f'<nv n="{n}" v="{v}" />' for n, v in attrs.items()) + "</d>"
    return spark.createDataFrame([("s", "1", code, START + dt.timedelta(seconds=at), payload(attrs), box, "2026020100")
                                  for box, code, at, attrs in rows], SCHEMA)


def enrolments(spark, rows):
    """Made-up tallies from dicts of columns."""
    return spark.createDataFrame([tuple(r.get(f.name) for f in ENROL_SCHEMA) for r in rows], ENROL_SCHEMA)


@pytest.mark.parametrize("many", [0, 3, 1000])
def test_recommendations_equal_a_count_of_all_pairs(spark, many):
    draw = random.Random(many)
    boxes = {f"b{i}": draw.sample(range(40), draw.choice([1, 2, 3, 4, 30, 39])) for i in range(25)}
    log = events(spark, [(box, draw.choice([115, 118]), 0, {"ProgramId": f"P{p}"}) for box, ps in boxes.items() for p in ps * 2])
    audience = defaultdict(set)
    for box, ps in boxes.items():
        for p in ps:
            audience[f"P{p}"].add(box)
    expected = []
    for a, xs in audience.items():
        ranked = sorted((-len(xs & ys) / len(xs | ys), b, len(xs & ys)) for b, ys in audience.items() if a != b and xs & ys)
        expected += [(a, i + 1, b, n, norm(-s)) for i, (s, b, n) in enumerate(ranked[:4])]
    assert_same_rows(rows_of(recommendations.program_recommendations(log, k=4, many=many)), expected)


def test_pairs_of_few_busy_boxes_are_dealt_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(recommendations, "PAIRS", 100)
    boxes = spark.range(3).crossJoin(spark.range(60).withColumnRenamed("id", "class")).select("class", F.col("id").alias("device_id"))
    shared = recommendations.boxes_in_common(boxes)
    assert shared.count() == 3600 and shared.where("n_active <> 3").isEmpty()
    most = shared.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
    assert most < 1200


def test_buttons_belong_to_the_channel_tuned_last(spark):
    draw = random.Random(5)
    rows = [(draw.choice("ab"), draw.choice([100, 107]), draw.choice([0, 1, 3599, 3600, 3601, draw.randrange(40_000)]), draw.randrange(3)) for _ in range(200)]
    log = events(spark, [(b, code, at, {"ChannelNumber" if code == 100 else "ButtonName": v}) for b, code, at, v in rows])
    presses = [(max(((at2, c) for b2, code2, at2, c in rows if code2 == 100 and b2 == b and at2 <= at), default=(0, None))[1], str(v), b)
               for b, code, at, v in rows if code == 107]
    counts, boxes = Counter(p[:2] for p in presses), Counter(p[:2] for p in set(presses))
    assert_same_rows(rows_of(preceding.buttons_by_channel(log)), [(*k, n, boxes[k]) for k, n in counts.items()])


def test_prices_are_compared_with_the_last_shown_price(spark):
    offer = lambda price: {"OfferId": "X", "Price": price}
    log = events(spark, [("a", 102, 0, offer("5")), ("a", 102, 0, offer("4")), ("a", 113, 0, offer("4.0")), ("a", 113, 90_000, offer("5")),
                         ("a", 102, 90_001, offer("9")), ("b", 113, 5, offer("1")), ("a", 113, 90_002, offer("8")), ("a", 113, 90_002, offer("8")),
                         ("a", 113, 90_003, offer("x")), ("a", 113, 90_003, {"OfferId": "", "Price": "1"})])
    got = sorted((r.device_id, r.charged_price, r.shown_price, r.outcome) for r in preceding.offer_price_check(log).collect())
    assert got == [("a", 4, 4, "equal"), ("a", 5, 4, "higher"), ("a", 8, 9, "lower"), ("b", 1, None, "not shown")]


def test_disk_wear_is_a_slope_in_days(spark):
    report = lambda box, at, n: (box, 0, at, {"BadBlocks": n})
    log = events(spark, [report("a", 0, 1), report("a", 43_200, 2), report("a", 86_400, 3), report("a", 86_400, 3), report("b", 5, 9), report("b", 5, 7),
                         report("c", 0, 4), report("c", 1, 4), report("c", 2, "x")])
    assert_same_rows(rows_of(stb.disk_wear(log)), [("a", 3, 3, 2.0), ("b", 2, 9, None), ("c", 2, 4, 0.0)])


def test_repairing_postal_codes_again_changes_nothing(spark, odd_dir):
    rows = enrolment_jobs.load_enrolments(spark, odd_dir)
    once = enrol_ops.pin_code_repair(rows)
    assert once.count() == rows.count()
    assert_same_rows(rows_of(enrol_ops.pin_code_repair(once).drop("pin_source")), rows_of(once.drop("pin_source")))


def test_small_groups_are_merged_or_withheld(spark):
    row = lambda state, district, sub, n, gender="F": {"state": state, "district": district, "sub_district": sub, "gender": gender, "age": 30, "n_generated": n}
    rows = [row("A", "d", "x", 10), row("A", "d", "y", 4), row("A", "d", "z", 6), row("A", "e", "x", 3), row("A", "f", "x", 8), row("B", "g", "x", 9),
            row("C", "g", "x", 1), row("C", "g", "x", 1), row("C", "h", "x", 9, None)]
    got = rows_of(release.public_release(enrolments(spark, rows)))
    band = ("F", "21 - 30")
    assert_same_rows(got, [(0, "A", "d", "x", *band, 10, 0), (1, "A", "d", None, *band, 10, 0), (2, "A", None, None, *band, 11, 0), (3, None, None, None, *band, 10, 0)])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_is_no_worse_than_repeating_the_week_before(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    result = enrolment_jobs.demand_forecast(spark, path).collect()
    off = sum(abs(r.forecast - r.total_generated) for r in result if r.total_generated is not None)
    repeated = duck_for(path).execute("""
        WITH days AS (SELECT state, strptime(enrol_date, '%Y%m%d')::DATE AS day, sum(n_generated) AS n FROM enrolments GROUP BY ALL),
        tested AS (SELECT s.state, (SELECT max(day) FROM days) - t.i::INTEGER AS day FROM (SELECT DISTINCT state FROM days) s, range(7) t(i))
        SELECT sum(abs(coalesce(a.n, 0) - coalesce(b.n, 0))) FROM tested t LEFT JOIN days a ON a.state = t.state AND a.day = t.day
        LEFT JOIN days b ON b.state = t.state AND b.day = t.day - 7""").fetchone()[0]
    assert off <= repeated
    assert len(result) == 14 * len({r.state for r in result}) and all(r.forecast >= 0 for r in result)


def test_forecast_follows_weekdays_and_knows_nothing_of_the_tested_week(spark):
    last = dt.date(2026, 3, 29)
    day = lambda back: (last - dt.timedelta(days=back)).strftime("%Y%m%d")
    rows = [{"state": s, "enrol_date": day(i), "n_generated": size * (1 + i % 7)} for s, size in (("A", 10), ("B", 100)) for i in range(50)]
    bad = [{"state": "A", "enrol_date": d, "n_generated": 10 ** 6} for d in ("20260230", "2026-03-01", "99999999", "2026031", "")]
    result = forecast.demand_forecast(enrolments(spark, rows + bad)).collect()
    for r in result:
        assert r.forecast == {"A": 10, "B": 100}[r.state] * (1 + (last - r.forecast_date).days % 7)
    changed = [{**r, "n_generated": 5} if r["enrol_date"] > day(7) else r for r in rows]
    tested = lambda found: sorted((r.state, r.forecast_date, r.forecast) for r in found if r.forecast_date <= last)
    assert tested(forecast.demand_forecast(enrolments(spark, changed)).collect()) == tested(result)


def test_forecast_of_short_and_empty_tables(spark):
    one = enrolments(spark, [{"state": "A", "enrol_date": "20260301", "n_generated": 4}])
    found = sorted(forecast.demand_forecast(one).collect(), key=lambda r: r.forecast_date)
    assert [(r.total_generated, r.forecast) for r in found] == [(0, 0)] * 6 + [(4, 0)] + [(None, 4)] * 7
    assert forecast.demand_forecast(one.where(F.lit(False))).collect() == []
