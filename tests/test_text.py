"""Words, numbers and airports."""

from __future__ import annotations

import unicodedata

import pytest

from tessera.operators import airports as air
from tessera.operators import text as ops
from tessera.plans import text_jobs as jobs
from tessera.sources.airports import parse_airport_lines

from .conftest import assert_same_rows, duck_for, norm, rows_of

CASES = [
    (jobs.sum_of_numbers, ops.SUM_OF_NUMBERS_SQL),
    (jobs.number_token_validation, ops.NUMBER_TOKEN_VALIDATION_SQL),
    (jobs.product_of_numbers, ops.PRODUCT_OF_NUMBERS_SQL),
    (jobs.airports_in_country, air.AIRPORTS_IN_COUNTRY_SQL),
    (jobs.airports_above_latitude, air.AIRPORTS_ABOVE_LATITUDE_SQL),
    (jobs.airport_country_counts, air.AIRPORT_COUNTRY_COUNTS_SQL),
    (jobs.word_count, ops.WORD_COUNT_SQL),
    (jobs.airport_csv_ingest, air.AIRPORT_CSV_INGEST_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["data_dir", "odd_dir"])
def test_matches_sql(spark, request, folder, job, query):
    path = request.getfixturevalue(folder)
    got = rows_of(job(spark, path))
    expected = [tuple(norm(v) for v in r) for r in duck_for(path).execute(query).fetchall()]
    assert_same_rows(got, expected)


def lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "value string")


def test_word_count_split_rules(spark):
    got = dict((r.word, r.n) for r in ops.word_count(lines(spark, [" a  b  ", "", "   ", "A a a."])).collect())
    assert got == {"": 3, "a": 2, "b": 1, "A": 1, "a.": 1}


def brute_normal(values):
    counts = {}
    for v in values:
        for tok in unicodedata.normalize("NFKC", v).lower().split():
            i, j = 0, len(tok)
            while i < j and unicodedata.category(tok[i]).startswith("P"):
                i += 1
            while j > i and unicodedata.category(tok[j - 1]).startswith("P"):
                j -= 1
            if i < j:
                counts[tok[i:j]] = counts.get(tok[i:j], 0) + 1
    return counts


def test_normalized_words_match_python(spark, data_dir):
    from tessera.sources.tables import read_table
    values = [r.value for r in read_table(spark, data_dir, "text_lines").collect()]
    values += ["The the. THE", "café café", "ﬁsh\tfish  \"fish\"", "İstanbul", "¿Qué?"]
    got = {r.word: r.n for r in ops.word_count_normalized(lines(spark, values)).collect()}
    assert got == brute_normal(values)
    assert got["the"] >= 3 and got["fish"] >= 3


def test_top_k_and_heavy_hitters(spark, data_dir):
    from tessera.sources.tables import read_table
    text = read_table(spark, data_dir, "text_lines")
    counts = {r.word: r.n for r in ops.word_count_normalized(text).collect()}
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    assert [tuple(r) for r in ops.word_top_k(text).collect()] == expected
    total = sum(counts.values())
    heavy = {r.word: r.n_est for r in ops.word_heavy_hitters(text).collect()}
    assert set(heavy) == {w for w, n in counts.items() if n >= 0.001 * total}


def test_sum_of_first_hundred_primes(spark):
    primes = [p for p in range(2, 600) if all(p % d for d in range(2, int(p ** 0.5) + 1))][:100]
    rows = ["  " + "\t".join(str(p) for p in primes[i:i + 10]) + " " for i in range(0, 100, 10)]
    assert ops.sum_of_numbers(lines(spark, rows)).collect()[0].total == 24133
    odd = ["x 1.5 12a +7 -3 0x1F ١٢ 9223372036854775808", "", "  \t "]
    assert ops.sum_of_numbers(lines(spark, odd)).collect()[0].total == 4
    bad = {r.token for r in ops.number_token_validation(lines(spark, odd)).collect()}
    assert bad == {"x", "1.5", "12a", "0x1F", "١٢", "9223372036854775808"}
    assert ops.sum_of_numbers(lines(spark, ["x"])).collect()[0].total is None


def test_product_of_numbers(spark):
    df = spark.createDataFrame([(1, 1), (1, 2), (1, 3), (1, 4), (1, 5), (2, None), (3, 0), (3, 7),
                                (4, -2), (4, -2)], "set_id bigint, n bigint")
    got = {r.set_id: r.product for r in ops.product_of_numbers(df).collect()}
    assert got == {1: 120.0, 2: None, 3: 0.0, 4: 4.0}


def test_airport_parsing_and_latitude(spark):
    # Made-up airport lines with quoting, missing values and boundary latitudes.
    rows = [
        '1,"Big, ""Intl"" Field","Town","United States","","\\N",40,1,1,1,"U","Z"',
        '2,"North","Town","United States ",\\N,"X",40.000001,1,1,1,"U","Z"',
        '3,"Far North","City","USA","A","B",40.0000001,1,1,1,"U","Z"',
        '4,"Arctic","City","united states","A","B",41.5,1,1,1,"U","Z"',
        '5,"Short","City"',
        'x,"NoId","City","United States","A","B",\\N,1,1,1,"U","Z"',
    ]
    parsed, quarantine = parse_airport_lines(lines(spark, rows))
    got = {r.airport_id: r for r in parsed.collect()}
    # a quoted \N is text; only an unquoted one means missing
    assert got[1].name == 'Big, "Intl" Field' and got[1].iata is None and got[1].icao == "\\N"
    assert got[2].iata is None and got[2].country == "United States "
    assert None in got and got[None].latitude is None
    assert quarantine.count() == 1
    assert [tuple(r) for r in air.airports_in_country(parsed).collect()] == [
        ('Big, "Intl" Field', "Town"), ("NoId", "City")]
    assert [tuple(r) for r in air.airports_above_latitude(parsed).collect()] == [("Arctic", "41.5")]
