"""Enrolment jobs: checked against SQL in DuckDB on the test tables, plus
small hand-built cases for the rules that SQL alone would not exercise."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tessera.operators import enrolment as ops
from tessera.plans import enrolment_jobs as jobs
from tessera.plans.sql_access import EXAMPLE_QUERY_SQL, sql_query
from tessera.sources.enrolment import SCHEMA, parse_enrol_lines

from .conftest import assert_same_rows, duck_for, rows_of

CASES = [
    (jobs.count_by_registrar, ops.COUNT_BY_REGISTRAR_SQL),
    (jobs.state_count, ops.STATE_COUNT_SQL),
    (jobs.districts_per_state, ops.DISTRICTS_PER_STATE_SQL),
    (jobs.subdistricts_per_district, ops.SUBDISTRICTS_PER_DISTRICT_SQL),
    (jobs.gender_counts, ops.GENDER_COUNTS_SQL),
    (jobs.state_agency_counts, ops.STATE_AGENCY_COUNTS_SQL),
    (jobs.state_agency_pairs, ops.STATE_AGENCY_PAIRS_SQL),
    (jobs.contact_count, ops.CONTACT_COUNT_SQL),
    (jobs.distinct_pincodes, ops.DISTINCT_PINCODES_SQL),
    (jobs.generated_by_state, ops.GENERATED_BY_STATE_SQL),
    (jobs.rejected_by_state, ops.REJECTED_BY_STATE_SQL),
    (jobs.rejected_in_states, ops.REJECTED_IN_STATES_SQL),
    (jobs.rejected_total_in_states, ops.REJECTED_TOTAL_IN_STATES_SQL),
    (jobs.acceptance_by_age_band, ops.ACCEPTANCE_BY_AGE_BAND_SQL),
    (jobs.acceptance_by_age_band_sql, ops.ACCEPTANCE_BY_AGE_BAND_SQL),
    (jobs.age_band, ops.AGE_BAND_SQL),
    (jobs.top_states, ops.TOP_STATES_SQL),
    (jobs.top_agencies, ops.TOP_AGENCIES_SQL),
    (jobs.top_districts, ops.TOP_DISTRICTS_SQL),
    (jobs.top_states_male_share, ops.TOP_STATES_MALE_SHARE_SQL),
    (jobs.top_states_female_share, ops.TOP_STATES_FEMALE_SHARE_SQL),
    (jobs.top_districts_female_rejection, ops.TOP_DISTRICTS_FEMALE_REJECTION_SQL),
    (jobs.top_districts_male_rejection, ops.TOP_DISTRICTS_MALE_REJECTION_SQL),
    (jobs.state_summary, ops.STATE_SUMMARY_SQL),
    (jobs.gender_age_rollup, ops.GENDER_AGE_ROLLUP_SQL),
    (jobs.daily_running_totals, ops.DAILY_RUNNING_TOTALS_SQL),
    (jobs.agency_rank_in_state, ops.AGENCY_RANK_IN_STATE_SQL),
    (jobs.duplicate_rows, ops.DUPLICATE_ROWS_SQL),
    (jobs.district_name_collisions, ops.DISTRICT_NAME_COLLISIONS_SQL),
    (jobs.top_rows_per_agency, ops.TOP_ROWS_PER_AGENCY_SQL),
    (jobs.tally_upsert, ops.TALLY_UPSERT_SQL),
    (jobs.csv_ingest, ops.CSV_INGEST_SQL),
    (sql_query, EXAMPLE_QUERY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, sql):
    path = request.getfixturevalue(folder)
    got = rows_of(job(spark, path))
    expected = [tuple(r) for r in rows_of_duck(duck_for(path), sql)]
    tail = sql.upper()[sql.upper().rfind(")") + 1:]
    assert_same_rows(got, expected, ordered="ORDER BY" in tail)


def rows_of_duck(con, sql):
    from .conftest import norm
    return [tuple(norm(v) for v in r) for r in con.execute(sql).fetchall()]


def enrol_df(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


# Made-up enrolment rows for the hand-built cases.
def row(state="S", district="D", agency="A", gender="M", age=30, gen=1, rej=0, date="20260201",
        registrar="R", sub="SD", pin="110001", mobile=1, email=1):
    return (date, registrar, agency, state, district, sub, pin, gender, age, gen, rej, mobile, email)


def test_age_band_edges(spark):
    ages = [-1, 0, 1, 10, 11, 20, 91, 100, 101, 124, None]
    df = enrol_df(spark, [row(age=a) for a in ages])
    got = dict((r.age, r.age_band) for r in ops.with_age_band(df).collect())
    assert got == {-1: "1 - 10", 0: "1 - 10", 1: "1 - 10", 10: "1 - 10", 11: "11 - 20",
                   20: "11 - 20", 91: "91 - 100", 100: "91 - 100", 101: "", 124: "", None: None}


def test_top_rows_per_agency_keeps_24(spark):
    rows = [row(agency="A23", gen=i) for i in range(23)] + \
           [row(agency="A24", gen=i) for i in range(24)] + \
           [row(agency="A25", gen=i % 5, date=f"2026020{i % 9 + 1}") for i in range(25)]
    out = ops.top_rows_per_agency(enrol_df(spark, rows)).collect()
    per = {}
    for r in out:
        per.setdefault(r.agency, []).append(r)
    assert {a: len(v) for a, v in per.items()} == {"A23": 23, "A24": 24, "A25": 24}
    a25 = sorted(per["A25"], key=lambda r: r.rn)
    assert [r.rn for r in a25] == list(range(1, 25))
    keys = [(-r.n_generated, r.enrol_date) for r in a25]
    assert keys == sorted(keys)


def test_top_k_ties_and_nulls(spark):
    rows = [row(state="B", gen=5), row(state="A", gen=5), row(state="C", gen=None),
            row(state=None, gen=5), row(state="D", gen=1)]
    got = [tuple(r) for r in ops.top_states(enrol_df(spark, rows), k=4).collect()]
    assert got == [("A", 5), ("B", 5), (None, 5), ("D", 1)]


def test_gender_share_zero_and_missing(spark):
    rows = [row(state="Z", gender="F", gen=0), row(state="N", gender="F", gen=None),
            row(state="M", gender="M", gen=4), row(state="M", gender="m", gen=4),
            row(state="F", gender="F ", gen=3)]
    got = {r.state: (r.total_generated, r.gender_generated, r.share_pct)
           for r in ops.top_states_male_share(enrol_df(spark, rows), k=10).collect()}
    assert got == {"M": (8, 4, 50.0), "F": (3, 0, 0.0), "Z": (0, 0, None), "N": (None, 0, None)}


def test_district_rejection_zero_denominator(spark):
    rows = [row(state="Goa", district="X", gender="M", gen=0, rej=0),
            row(state="Goa", district="Y", gender="M", gen=1, rej=3),
            row(state="Goa", district="Y", gender="F", gen=0, rej=9)]
    got = [tuple(r) for r in ops.top_districts_male_rejection(enrol_df(spark, rows)).collect()]
    assert got == [("Y", 75.0), ("X", None)]


def test_rejected_laws(spark, data_dir):
    enrol = jobs.load_enrolments(spark, data_dir)
    per_state = sum(r.total_rejected or 0 for r in ops.rejected_in_states(enrol).collect())
    total = ops.rejected_total_in_states(enrol).collect()[0].total_rejected
    assert per_state == (total or 0)
    head = [tuple(r) for r in ops.generated_by_state(enrol).limit(3).collect()]
    assert head == [tuple(r) for r in ops.top_states(enrol).collect()]


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    enrol = jobs.load_enrolments(spark, data_dir)
    for op in (ops.state_summary, ops.top_rows_per_agency, ops.gender_age_rollup):
        assert_same_rows(rows_of(op(enrol)), rows_of(op(enrol.repartition(7, "gender"))))


def test_data_quality_counts_every_check(spark):
    rows = [row(gender="m", age=-1, date="20260230"), row(gender="m", age=-1, date="20260230"),
            row(gender=None, age=101, gen=-2, date="2026021"), row()]
    got = {r.check: r.n_rows for r in ops.data_quality(enrol_df(spark, rows)).collect()}
    assert len(got) == len(ops.QUALITY_CHECKS)
    assert got["bad_gender"] == 2 and got["null_gender"] == 1
    assert got["bad_age"] == 3 and got["negative_measure"] == 1
    assert got["bad_date"] == 3 and got["extra_copy"] == 1 and got["null_state"] == 0


def test_csv_ingest_rules(spark):
    # Made-up enrolment CSV lines covering header, quoting and bad integers.
    lines = [
        "enrol_date,registrar,agency,state,district,sub_district,pin_code,gender,age,generated,rejected,mobile,email",
        '20260201,Govt,"Acme, Pvt ""Ltd""",S,D,SD,110001,F ,5.0,7,2147483648, 7,',
        "20260201,Govt,A,S,D,SD,110001,M,x,1,0,1,1\r",
        "",
        "20260201,Govt,A,S,D,SD,110001,M,1,1,0,1,1,extra",
        "20260201,Govt,A,S,D",
        "20260201,,A,S,D,SD,Others,,-3,+4,0,NA,-",
    ]
    rows, quarantine = parse_enrol_lines(spark.createDataFrame([(v,) for v in lines], "value string"))
    got = [tuple(r) for r in rows.collect()]
    assert ("20260201", "Govt", 'Acme, Pvt "Ltd"', "S", "D", "SD", "110001", "F ", None, 7, None, 7,
            None) in got
    assert ("20260201", "Govt", "A", "S", "D", "SD", "110001", "M", None, 1, 0, 1, 1) in got
    assert ("20260201", None, "A", "S", "D", "SD", "Others", None, -3, 4, 0, None, None) in got
    assert len(got) == 3
    assert sorted(r.value for r in quarantine.collect()) == sorted([lines[0], lines[4], lines[5]])


def test_csv_sink_round_trip(spark, tmp_path):
    from tessera.sources.sinks import read_csv, write_csv
    df = enrol_df(spark, [row(registrar=None, gender=" F ", agency="x, \"y\"", email=None),
                          row(registrar="", sub="")])
    path = str(tmp_path / "out")
    write_csv(df, path)
    assert_same_rows(rows_of(read_csv(spark, path, SCHEMA)), rows_of(df))
    with pytest.raises(Exception):
        write_csv(df, path)


def test_approx_distinct_pincodes_close_to_exact(spark, data_dir):
    enrol = jobs.load_enrolments(spark, data_dir)
    est = {r.state: r.n_pin_codes_est for r in ops.approx_distinct_pincodes_by_state(enrol).collect()}
    exact = {r.state: r.n for r in enrol.groupBy("state").agg(F.count_distinct("pin_code").alias("n")).collect()}
    for state, n in exact.items():
        if n <= 100:
            assert est[state] == n
        else:
            assert abs(est[state] - n) <= 0.05 * n


def test_kpi_report_writes_every_result(spark, data_dir, tmp_path):
    out = str(tmp_path / "report")
    counts = {r.result: r.n_rows for r in jobs.run_kpi_report(jobs.load_enrolments(spark, data_dir), out)
              .collect()}
    assert set(counts) == set(jobs.KPI_RESULTS)
    assert counts["enrol_top_states"] == 3 and counts["enrol_state_count"] == 1
    with pytest.raises(Exception):
        jobs.run_kpi_report(jobs.load_enrolments(spark, data_dir), out)


def test_top_rows_limit_runs_before_the_shuffle(spark, data_dir):
    plan = ops.top_rows_per_agency(jobs.load_enrolments(spark, data_dir))._jdf \
        .queryExecution().executedPlan().toString()
    lines = [line.strip() for line in plan.splitlines()]
    kinds = [("limit" if "WindowGroupLimit" in x else "exchange") for x in lines
             if "WindowGroupLimit" in x or "Exchange hashpartitioning(agency" in x]
    assert kinds == ["limit", "exchange", "limit"]


def test_top_k_avoids_a_full_sort(spark, data_dir):
    plan = ops.top_states(jobs.load_enrolments(spark, data_dir))._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
    scan = [x for x in plan.splitlines() if "FileScan" in x][0]
    read = scan[scan.index("[") + 1:scan.index("]")]
    assert sorted(c.split("#")[0] for c in read.split(",")) == ["n_generated", "state"]
