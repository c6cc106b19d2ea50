"""PageRank against a direct computation, learned models by held-out
accuracy, and the upsert laws of the keyed tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from tessera.operators import models
from tessera.operators.graph import pagerank
from tessera.plans.enrolment_jobs import load_enrolments
from tessera.plans.state_tables import DeviceStateTable, TallyTable
from tessera.plans.stb_jobs import load_events

from .conftest import assert_same_rows, rows_of


def test_pagerank_matches_linear_solution(spark):
    edges = [(1, 2, 3.0), (2, 1, 1.0), (2, 3, 1.0), (3, 1, 2.0), (1, 4, 1.0), (5, 1, 1.0)]
    got = {r.node: r.rank for r in pagerank(spark.createDataFrame(edges, "src bigint, dst bigint, w double")).collect()}
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    out = {}
    for a, _, w in edges:
        out[a] = out.get(a, 0) + w
    for a, b, w in edges:
        m[idx[b], idx[a]] += w / out[a]
    dangling = np.array([1.0 if v not in out else 0.0 for v in nodes])
    # r = 0.15/N + 0.85 (M r + (dangling . r)/N), solved directly
    a = np.eye(n) - 0.85 * (m + np.outer(np.ones(n), dangling) / n)
    r = np.linalg.solve(a, np.full(n, 0.15 / n))
    for v in nodes:
        assert abs(got[v] - r[idx[v]]) < 1e-8
    assert abs(sum(got.values()) - 1.0) < 1e-9


def held_out_errors(rows):
    rows = models.rejection_training_rows(rows).where("applications > 0")
    train, test = rows.randomSplit([0.8, 0.2], seed=3)
    scored = models.score_rejection(models.fit_rejection_model(train), test)
    w = F.col("applications")
    err = scored.agg((F.sum(w * (F.col("predicted_share") - F.col("rejection_share")) ** 2) / F.sum(w))
                     .alias("mse")).collect()[0].mse
    mean = train.agg((F.sum(F.col("rejection_share") * w) / F.sum(w)).alias("m")).collect()[0].m
    base = test.agg((F.sum(w * (F.lit(mean) - F.col("rejection_share")) ** 2) / F.sum(w)).alias("mse")
                    ).collect()[0].mse
    return err, base


def test_rejection_model_learns_a_planted_pattern(spark):
    # Made-up tallies whose rejection share depends on gender and state.
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        state, gender = rnd.choice(["S1", "S2", "S3"]), rnd.choice(["M", "F"])
        share = {"S1": 0.05, "S2": 0.2, "S3": 0.1}[state] + (0.1 if gender == "F" else 0.0)
        apps = rnd.randint(5, 40)
        rej = sum(rnd.random() < share for _ in range(apps))
        rows.append(("20260201", "R", f"A{i % 50}", state, "D", "SD", "1", gender, rnd.randint(1, 99),
                     apps - rej, rej, 1, 1))
    from tessera.sources.enrolment import SCHEMA
    err, base = held_out_errors(spark.createDataFrame(rows, SCHEMA))
    assert err < 0.5 * base


def test_rejection_model_no_worse_than_mean_on_real_rows(spark, data_root):
    err, base = held_out_errors(load_enrolments(spark, f"{data_root}/sf0.01"))
    assert err <= base * 1.01


def test_every_device_gets_a_segment(spark, data_dir):
    log = load_events(spark, data_dir)
    seg = models.viewing_clusters(log, k=3)
    assert seg.count() == log.select("device_id").distinct().count()
    assert {r.segment for r in seg.collect()} <= {0, 1, 2}


def test_tally_upsert_laws(spark, data_dir, tmp_path):
    enrol = load_enrolments(spark, data_dir)
    whole = TallyTable(spark, str(tmp_path / "whole"))
    whole.merge(enrol)
    first = rows_of(whole.tally())
    whole.merge(enrol)
    assert_same_rows(rows_of(whole.tally()), first)
    halves = TallyTable(spark, str(tmp_path / "halves"))
    a, b = enrol.randomSplit([0.5, 0.5], seed=1)
    halves.merge(a.unionByName(enrol.limit(50)))
    halves.merge(b)
    assert_same_rows(rows_of(halves.tally()), first)


def test_device_state_ignores_order_and_resends(spark, tmp_path):
    t0 = dt.datetime(2026, 2, 1, 10)
    rows = [("d", t0, "2026020110", "ON"), ("d", t0 + dt.timedelta(hours=1), "2026020111", "OFF"),
            ("d", t0 + dt.timedelta(hours=1), "2026020112", "OFF"), ("e", t0, "2026020110", "ON"),
            ("e", t0, "2026020110", "STANDBY")]
    schema = "device_id string, event_ts timestamp_ntz, secondary_ts string, power_state string"
    table = DeviceStateTable(spark, str(tmp_path / "state"))
    table.upsert(spark.createDataFrame(rows[2:], schema))
    table.upsert(spark.createDataFrame(rows[:2], schema))
    table.upsert(spark.createDataFrame(rows[:2], schema))
    got = sorted(tuple(r) for r in table.read().collect())
    assert got == [("d", "OFF", t0 + dt.timedelta(hours=1)), ("e", "STANDBY", t0)]
