"""Enrolment statistics: counts, totals, rankings and percentages.

Every function takes a DataFrame with the 13 enrolment columns (see
``tessera.sources.enrolment``) and returns a DataFrame.  Text compares
exactly (case, spaces and code points matter), NULL is a group of its own in
every grouping, and sums ignore NULL values (a group without any value sums
to NULL).  Districts are grouped by name alone, so same-named districts of
different states merge, as the original reports do.

Each ``*_SQL`` constant states the same result in plain SQL over a view
named ``enrolments``; the tests run them in DuckDB as an independent check.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.age_band import age_band
from tessera.operators.ranking import pct, sorted_desc, top_k
from tessera.sources.enrolment import COLUMNS

DEFAULT_REJECTED_STATES = ["Uttar Pradesh", "Maharashtra"]
DEFAULT_FEMALE_REJECTION_STATES = ["Manipur", "Arunachal Pradesh", "Nagaland"]
DEFAULT_MALE_REJECTION_STATES = ["Andaman and Nicobar Islands", "Chhattisgarh", "Goa"]


def _sum(c: str):
    return F.sum(F.col(c).cast("bigint"))


# --------------------------------------------------------------------------
# Counts
# --------------------------------------------------------------------------

def count_by_registrar(enrol: DataFrame) -> DataFrame:
    """Rows per registrar; ``n_named`` is 0 for the NULL registrar group."""
    return enrol.groupBy("registrar").agg(F.count(F.lit(1)).alias("n_rows"),
                                          F.count("registrar").alias("n_named"))


COUNT_BY_REGISTRAR_SQL = """
SELECT registrar, count(*) AS n_rows, count(registrar) AS n_named
FROM enrolments GROUP BY registrar
"""


def state_count(enrol: DataFrame) -> DataFrame:
    """Number of distinct states, NULL counting as one value."""
    return enrol.select("state").distinct().agg(F.count(F.lit(1)).alias("n_states"))


STATE_COUNT_SQL = "SELECT count(*) AS n_states FROM (SELECT DISTINCT state FROM enrolments)"


def districts_per_state(enrol: DataFrame) -> DataFrame:
    """Exact number of distinct non-NULL district names per state."""
    return enrol.groupBy("state").agg(F.count_distinct("district").alias("n_districts"))


DISTRICTS_PER_STATE_SQL = """
SELECT state, count(DISTINCT district) AS n_districts FROM enrolments GROUP BY state
"""


def subdistricts_per_district(enrol: DataFrame) -> DataFrame:
    """Exact number of distinct sub-district names per district name."""
    return enrol.groupBy("district").agg(F.count_distinct("sub_district").alias("n_sub_districts"))


SUBDISTRICTS_PER_DISTRICT_SQL = """
SELECT district, count(DISTINCT sub_district) AS n_sub_districts FROM enrolments GROUP BY district
"""


def gender_counts(enrol: DataFrame) -> DataFrame:
    """Rows whose gender is exactly ``M`` and exactly ``F``."""
    return enrol.agg(F.count_if(F.col("gender") == "M").alias("n_male"),
                     F.count_if(F.col("gender") == "F").alias("n_female"))


GENDER_COUNTS_SQL = """
SELECT count(*) FILTER (WHERE gender = 'M') AS n_male,
       count(*) FILTER (WHERE gender = 'F') AS n_female
FROM enrolments
"""


def state_agency_counts(enrol: DataFrame) -> DataFrame:
    """Rows per (state, agency) pair (a row count, not a count of agencies)."""
    return enrol.groupBy("state", "agency").agg(F.count(F.lit(1)).alias("n_rows"))


STATE_AGENCY_COUNTS_SQL = """
SELECT state, agency, count(*) AS n_rows FROM enrolments GROUP BY state, agency
"""


def state_agency_pairs(enrol: DataFrame) -> DataFrame:
    """Distinct (state, agency) pairs ordered by state, then agency."""
    return (enrol.select("state", "agency").distinct()
            .orderBy(F.col("state").asc_nulls_last(), F.col("agency").asc_nulls_last()))


STATE_AGENCY_PAIRS_SQL = """
SELECT DISTINCT state, agency FROM enrolments
ORDER BY state ASC NULLS LAST, agency ASC NULLS LAST
"""


def contact_count(enrol: DataFrame) -> DataFrame:
    """Rows that report both a mobile and an e-mail figure (0 counts as present)."""
    return enrol.agg(F.count_if(F.col("mobile").isNotNull() & F.col("email").isNotNull())
                     .alias("n_rows"))


CONTACT_COUNT_SQL = """
SELECT count(*) FILTER (WHERE mobile IS NOT NULL AND email IS NOT NULL) AS n_rows FROM enrolments
"""


def distinct_pincodes(enrol: DataFrame) -> DataFrame:
    """Distinct postal codes, with and without counting NULL as a value."""
    return (enrol.select("pin_code").distinct()
            .agg(F.count(F.lit(1)).alias("n_with_null"), F.count("pin_code").alias("n_pin_codes")))


DISTINCT_PINCODES_SQL = """
SELECT count(*) AS n_with_null, count(pin_code) AS n_pin_codes
FROM (SELECT DISTINCT pin_code FROM enrolments)
"""


# --------------------------------------------------------------------------
# Totals and rankings
# --------------------------------------------------------------------------

def generated_by_state(enrol: DataFrame) -> DataFrame:
    """Identities issued per state, largest first."""
    totals = enrol.groupBy("state").agg(_sum("n_generated").alias("total_generated"))
    return sorted_desc(totals, "total_generated", ["state"])


GENERATED_BY_STATE_SQL = """
SELECT state, CAST(sum(n_generated) AS BIGINT) AS total_generated FROM enrolments
GROUP BY state ORDER BY total_generated DESC NULLS LAST, state ASC NULLS LAST
"""


def rejected_by_state(enrol: DataFrame) -> DataFrame:
    """Rejected applications per state, largest first."""
    totals = enrol.groupBy("state").agg(_sum("n_rejected").alias("total_rejected"))
    return sorted_desc(totals, "total_rejected", ["state"])


REJECTED_BY_STATE_SQL = """
SELECT state, CAST(sum(n_rejected) AS BIGINT) AS total_rejected FROM enrolments
GROUP BY state ORDER BY total_rejected DESC NULLS LAST, state ASC NULLS LAST
"""


def rejected_in_states(enrol: DataFrame, states: list[str] | None = None) -> DataFrame:
    """Rejected applications for each listed state, largest first."""
    states = DEFAULT_REJECTED_STATES if states is None else list(states)
    totals = (enrol.where(F.col("state").isin(states)).groupBy("state")
              .agg(_sum("n_rejected").alias("total_rejected")))
    return sorted_desc(totals, "total_rejected", ["state"])


REJECTED_IN_STATES_SQL = """
SELECT state, CAST(sum(n_rejected) AS BIGINT) AS total_rejected FROM enrolments
WHERE state IN ('Uttar Pradesh', 'Maharashtra')
GROUP BY state ORDER BY total_rejected DESC NULLS LAST, state ASC NULLS LAST
"""


def rejected_total_in_states(enrol: DataFrame, states: list[str] | None = None) -> DataFrame:
    """One total of rejected applications over the listed states."""
    states = DEFAULT_REJECTED_STATES if states is None else list(states)
    return enrol.where(F.col("state").isin(states)).agg(_sum("n_rejected").alias("total_rejected"))


REJECTED_TOTAL_IN_STATES_SQL = """
SELECT CAST(sum(n_rejected) AS BIGINT) AS total_rejected FROM enrolments
WHERE state IN ('Uttar Pradesh', 'Maharashtra')
"""


def _top_total(enrol: DataFrame, key: str, measure: str, k: int) -> DataFrame:
    totals = enrol.groupBy(key).agg(_sum(measure).alias("total_generated"))
    return top_k(totals, "total_generated", [key], k)


def top_states(enrol: DataFrame, k: int = 3) -> DataFrame:
    """The k states with the most identities issued."""
    return _top_total(enrol, "state", "n_generated", k)


TOP_STATES_SQL = """
SELECT state, CAST(sum(n_generated) AS BIGINT) AS total_generated FROM enrolments
GROUP BY state ORDER BY total_generated DESC NULLS LAST, state ASC NULLS LAST LIMIT 3
"""


def top_agencies(enrol: DataFrame, k: int = 3) -> DataFrame:
    """The k agencies with the most identities issued."""
    return _top_total(enrol, "agency", "n_generated", k)


TOP_AGENCIES_SQL = """
SELECT agency, CAST(sum(n_generated) AS BIGINT) AS total_generated FROM enrolments
GROUP BY agency ORDER BY total_generated DESC NULLS LAST, agency ASC NULLS LAST LIMIT 3
"""


def top_districts(enrol: DataFrame, k: int = 3) -> DataFrame:
    """The k district names with the most applications (issued plus rejected);
    a row with either measure NULL adds nothing."""
    both = F.col("n_generated").cast("bigint") + F.col("n_rejected").cast("bigint")
    totals = enrol.groupBy("district").agg(F.sum(both).alias("total_enrolment"))
    return top_k(totals, "total_enrolment", ["district"], k)


TOP_DISTRICTS_SQL = """
SELECT district, CAST(sum(CAST(n_generated AS BIGINT) + n_rejected) AS BIGINT) AS total_enrolment
FROM enrolments GROUP BY district
ORDER BY total_enrolment DESC NULLS LAST, district ASC NULLS LAST LIMIT 3
"""


def _gender_share(enrol: DataFrame, gender: str, k: int) -> DataFrame:
    gen = F.col("n_generated").cast("bigint")
    shares = (enrol.groupBy("state")
              .agg(F.sum(gen).alias("total_generated"),
                   F.sum(F.when(F.col("gender") == gender, F.coalesce(gen, F.lit(0)))
                         .otherwise(F.lit(0))).alias("gender_generated"))
              .withColumn("share_pct", pct(F.col("gender_generated"), F.col("total_generated"))))
    return top_k(shares, "share_pct", ["state"], k)


def top_states_male_share(enrol: DataFrame, k: int = 3) -> DataFrame:
    """The k states where ``M`` rows received the largest share of identities issued."""
    return _gender_share(enrol, "M", k)


def top_states_female_share(enrol: DataFrame, k: int = 3) -> DataFrame:
    """The k states where ``F`` rows received the largest share of identities issued."""
    return _gender_share(enrol, "F", k)


_GENDER_SHARE_SQL = """
SELECT state, total_generated, gender_generated,
       100.0 * gender_generated / nullif(total_generated, 0) AS share_pct
FROM (SELECT state, CAST(sum(n_generated) AS BIGINT) AS total_generated,
             CAST(sum(CASE WHEN gender = '{g}' THEN coalesce(n_generated, 0) ELSE 0 END) AS BIGINT)
               AS gender_generated
      FROM enrolments GROUP BY state)
ORDER BY share_pct DESC NULLS LAST, state ASC NULLS LAST LIMIT 3
"""
TOP_STATES_MALE_SHARE_SQL = _GENDER_SHARE_SQL.format(g="M")
TOP_STATES_FEMALE_SHARE_SQL = _GENDER_SHARE_SQL.format(g="F")


def _district_rejection(enrol: DataFrame, gender: str, states: list[str], k: int) -> DataFrame:
    def gsum(c: str):
        return F.sum(F.when(F.col("gender") == gender, F.coalesce(F.col(c).cast("bigint"), F.lit(0)))
                     .otherwise(F.lit(0)))
    rates = (enrol.where(F.col("state").isin(states)).groupBy("district")
             .agg(gsum("n_rejected").alias("r"), gsum("n_generated").alias("g"))
             .select("district", pct(F.col("r"), F.col("g") + F.col("r")).alias("rejection_pct")))
    return top_k(rates, "rejection_pct", ["district"], k)


def top_districts_female_rejection(enrol: DataFrame, states: list[str] | None = None,
                                   k: int = 3) -> DataFrame:
    """Within the given states, the k district names with the highest
    rejection percentage over ``F`` rows."""
    states = DEFAULT_FEMALE_REJECTION_STATES if states is None else list(states)
    return _district_rejection(enrol, "F", states, k)


def top_districts_male_rejection(enrol: DataFrame, states: list[str] | None = None,
                                 k: int = 3) -> DataFrame:
    """Within the given states, the k district names with the highest
    rejection percentage over ``M`` rows."""
    states = DEFAULT_MALE_REJECTION_STATES if states is None else list(states)
    return _district_rejection(enrol, "M", states, k)


_DISTRICT_REJECTION_SQL = """
SELECT district, 100.0 * r / nullif(g + r, 0) AS rejection_pct
FROM (SELECT district,
             sum(CASE WHEN gender = '{g}' THEN coalesce(n_rejected, 0) ELSE 0 END) AS r,
             sum(CASE WHEN gender = '{g}' THEN coalesce(n_generated, 0) ELSE 0 END) AS g
      FROM enrolments WHERE state IN ({states}) GROUP BY district)
ORDER BY rejection_pct DESC NULLS LAST, district ASC NULLS LAST LIMIT 3
"""


def _sql_list(values: list[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


TOP_DISTRICTS_FEMALE_REJECTION_SQL = _DISTRICT_REJECTION_SQL.format(
    g="F", states=_sql_list(DEFAULT_FEMALE_REJECTION_STATES))
TOP_DISTRICTS_MALE_REJECTION_SQL = _DISTRICT_REJECTION_SQL.format(
    g="M", states=_sql_list(DEFAULT_MALE_REJECTION_STATES))


# --------------------------------------------------------------------------
# Age bands
# --------------------------------------------------------------------------

def with_age_band(enrol: DataFrame) -> DataFrame:
    """Every row with its ten-year ``age_band`` label."""
    return enrol.withColumn("age_band", age_band(F.col("age")))


_BAND_SQL = """CASE WHEN age IS NULL THEN NULL WHEN age <= 10 THEN '1 - 10' WHEN age > 100 THEN ''
  ELSE CAST((age - 1) // 10 * 10 + 1 AS VARCHAR) || ' - ' || CAST(((age - 1) // 10 + 1) * 10 AS VARCHAR) END"""

AGE_BAND_SQL = f"SELECT *, {_BAND_SQL} AS age_band FROM enrolments"


def acceptance_by_age_band(enrol: DataFrame) -> DataFrame:
    """Acceptance percentage 100 * G / (G + R) per age band, ordered by label."""
    return (with_age_band(enrol).groupBy("age_band")
            .agg(_sum("n_generated").alias("g"), _sum("n_rejected").alias("r"))
            .select("age_band", pct(F.col("g"), F.col("g") + F.col("r")).alias("acceptance_pct"))
            .orderBy(F.col("age_band").asc_nulls_last()))


def acceptance_by_age_band_sql(enrol: DataFrame, view: str = "enrolment_rows") -> DataFrame:
    """The same figure in Spark SQL, with the band rule registered as a SQL
    function and used in both SELECT and GROUP BY."""
    from tessera.functions.age_band import register_age_band
    spark = enrol.sparkSession
    fn = register_age_band(spark)
    enrol.createOrReplaceTempView(view)
    return spark.sql(f"""
        SELECT {fn}(age) AS age_band,
               try_divide(100.0D * CAST(sum(CAST(n_generated AS BIGINT)) AS DOUBLE),
                          CAST(sum(CAST(n_generated AS BIGINT)) + sum(CAST(n_rejected AS BIGINT))
                               AS DOUBLE)) AS acceptance_pct
        FROM {view}
        GROUP BY {fn}(age)
        ORDER BY age_band ASC NULLS LAST""")


ACCEPTANCE_BY_AGE_BAND_SQL = f"""
SELECT age_band, 100.0 * g / nullif(g + r, 0) AS acceptance_pct
FROM (SELECT {_BAND_SQL} AS age_band, sum(n_generated) AS g, sum(n_rejected) AS r
      FROM enrolments GROUP BY 1)
ORDER BY age_band ASC NULLS LAST
"""


# --------------------------------------------------------------------------
# Window: top rows per agency
# --------------------------------------------------------------------------

_TIE_BREAK = ["enrol_date", "registrar", "state", "district", "sub_district", "pin_code",
              "gender", "age", "n_rejected", "mobile", "email"]


def top_rows_per_agency(enrol: DataFrame, n: int = 24) -> DataFrame:
    """Each agency's n rows with the most identities issued, numbered ``rn``.

    Ranked by ``n_generated`` descending then every other column ascending
    (NULL last), so the order is total.  The literal bound on ``row_number``
    lets Spark insert a group limit before the shuffle: each task sends at
    most n rows per agency, so a hot agency does not flood one reducer.
    """
    order = [F.col("n_generated").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in _TIE_BREAK]
    w = Window.partitionBy("agency").orderBy(*order)
    return (enrol.withColumn("rn", F.row_number().over(w)).where(F.col("rn") <= n)
            .select(*COLUMNS, "rn"))


TOP_ROWS_PER_AGENCY_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY agency ORDER BY n_generated DESC NULLS LAST,
    {', '.join(c + ' ASC NULLS LAST' for c in _TIE_BREAK)}) AS INTEGER) AS rn
  FROM enrolments) WHERE rn <= 24
"""


# --------------------------------------------------------------------------
# Further reports
# --------------------------------------------------------------------------

def state_summary(enrol: DataFrame) -> DataFrame:
    """One row per state: rows, totals, acceptance percentage, distinct
    districts and agencies."""
    return (enrol.groupBy("state")
            .agg(F.count(F.lit(1)).alias("n_rows"), _sum("n_generated").alias("total_generated"),
                 _sum("n_rejected").alias("total_rejected"),
                 F.count_distinct("district").alias("n_districts"),
                 F.count_distinct("agency").alias("n_agencies"))
            .select("state", "n_rows", "total_generated", "total_rejected",
                    pct(F.col("total_generated"), F.col("total_generated") + F.col("total_rejected"))
                    .alias("acceptance_pct"), "n_districts", "n_agencies"))


STATE_SUMMARY_SQL = """
SELECT state, n_rows, total_generated, total_rejected,
       100.0 * total_generated / nullif(total_generated + total_rejected, 0) AS acceptance_pct,
       n_districts, n_agencies
FROM (SELECT state, count(*) AS n_rows, CAST(sum(n_generated) AS BIGINT) AS total_generated,
             CAST(sum(n_rejected) AS BIGINT) AS total_rejected,
             count(DISTINCT district) AS n_districts, count(DISTINCT agency) AS n_agencies
      FROM enrolments GROUP BY state)
"""


def gender_age_rollup(enrol: DataFrame) -> DataFrame:
    """Totals by (state, gender, age band) with subtotals per (state, gender),
    per state and overall; ``level`` 0 to 3 tells a subtotal NULL from a NULL
    value."""
    gid_to_level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).when(F.col("gid") == 3, 2) \
        .otherwise(3)
    return (with_age_band(enrol).rollup("state", "gender", "age_band")
            .agg(F.grouping_id().alias("gid"), F.count(F.lit(1)).alias("n_rows"),
                 _sum("n_generated").alias("total_generated"),
                 _sum("n_rejected").alias("total_rejected"))
            .select(gid_to_level.cast("int").alias("level"), "state", "gender", "age_band",
                    "n_rows", "total_generated", "total_rejected"))


GENDER_AGE_ROLLUP_SQL = f"""
SELECT CAST(CASE grouping_id(state, gender, age_band) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2
            ELSE 3 END AS INTEGER) AS level,
       state, gender, age_band, count(*) AS n_rows,
       CAST(sum(n_generated) AS BIGINT) AS total_generated,
       CAST(sum(n_rejected) AS BIGINT) AS total_rejected
FROM (SELECT *, {_BAND_SQL} AS age_band FROM enrolments)
GROUP BY ROLLUP (state, gender, age_band)
"""


def daily_running_totals(enrol: DataFrame) -> DataFrame:
    """Identities issued per enrolment date with a running total over dates.

    The running sum runs over the per-date table, whose size is the number of
    distinct dates, so the un-partitioned window stays small however large
    the input is.
    """
    daily = (enrol.where(F.col("enrol_date").isNotNull()).groupBy("enrol_date")
             .agg(F.count(F.lit(1)).alias("n_rows"), _sum("n_generated").alias("total_generated")))
    w = Window.orderBy("enrol_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (daily.withColumn("cumulative_generated",
                             F.sum(F.coalesce(F.col("total_generated"), F.lit(0))).over(w))
            .orderBy("enrol_date"))


DAILY_RUNNING_TOTALS_SQL = """
SELECT enrol_date, n_rows, total_generated,
       CAST(sum(coalesce(total_generated, 0)) OVER (ORDER BY enrol_date
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS cumulative_generated
FROM (SELECT enrol_date, count(*) AS n_rows, CAST(sum(n_generated) AS BIGINT) AS total_generated
      FROM enrolments WHERE enrol_date IS NOT NULL GROUP BY enrol_date)
ORDER BY enrol_date
"""


def agency_rank_in_state(enrol: DataFrame) -> DataFrame:
    """Agencies ranked within each state by identities issued (ties share a
    rank, the next rank is skipped, NULL totals rank last)."""
    totals = enrol.groupBy("state", "agency").agg(_sum("n_generated").alias("total_generated"))
    w = Window.partitionBy("state").orderBy(F.col("total_generated").desc_nulls_last())
    return totals.withColumn("agency_rank", F.rank().over(w))


AGENCY_RANK_IN_STATE_SQL = """
SELECT state, agency, total_generated,
       CAST(rank() OVER (PARTITION BY state ORDER BY total_generated DESC NULLS LAST) AS INTEGER)
         AS agency_rank
FROM (SELECT state, agency, CAST(sum(n_generated) AS BIGINT) AS total_generated
      FROM enrolments GROUP BY state, agency)
"""


def registrar_agency_matrix(enrol: DataFrame) -> DataFrame:
    """Identities issued per registrar and agency, and each agency's percentage of its registrar's total."""
    pairs = enrol.groupBy("registrar", "agency").agg(_sum("n_generated").alias("total_generated"))
    whole = F.sum("total_generated").over(Window.partitionBy("registrar"))  # one row per agency
    return pairs.withColumn("share_pct", pct(F.col("total_generated"), whole))


REGISTRAR_AGENCY_MATRIX_SQL = """
SELECT registrar, agency, CAST(sum(n_generated) AS BIGINT) AS total_generated,
       100.0 * sum(n_generated) / nullif(sum(sum(n_generated)) OVER (PARTITION BY registrar), 0) AS share_pct
FROM enrolments GROUP BY registrar, agency
"""


def agency_rejection_ratio(enrol: DataFrame) -> DataFrame:
    """Per agency: rejections, and how many to expect from the state, gender and age of its applicants.

    Each stratum (state, gender, age band) has the rejection rate of all agencies
    together.  Rows without either measure are left out.
    """
    stratum = ["state", "gender", "age_band"]
    cells = (with_age_band(enrol.where("n_generated is not null and n_rejected is not null"))
             .groupBy(*stratum, "agency").agg((_sum("n_generated") + _sum("n_rejected")).alias("applications"), _sum("n_rejected").alias("rejected")))
    whole = Window.partitionBy(*stratum)  # one row per agency
    rate = F.coalesce(F.try_divide(F.sum("rejected").over(whole), F.sum("applications").over(whole)), F.lit(0.0))
    return (cells.withColumn("expected", rate * F.col("applications")).groupBy("agency")
            .agg(F.sum("applications").alias("n_applications"), F.sum("rejected").alias("n_rejected"),
                 F.sum("expected").alias("expected_rejected"))
            .withColumn("rejection_ratio", F.try_divide(F.col("n_rejected"), F.col("expected_rejected"))))


AGENCY_REJECTION_RATIO_SQL = f"""
WITH read AS (
  SELECT agency, state, gender, {_BAND_SQL} AS age_band, CAST(n_generated AS BIGINT) + n_rejected AS applications, n_rejected
  FROM enrolments WHERE n_generated IS NOT NULL AND n_rejected IS NOT NULL),
rates AS (
  SELECT state, gender, age_band, coalesce(sum(n_rejected) / nullif(sum(applications), 0), 0) AS rate FROM read GROUP BY ALL)
SELECT agency, CAST(sum(applications) AS BIGINT) AS n_applications, CAST(sum(n_rejected) AS BIGINT) AS n_rejected,
       sum(rate * applications) AS expected_rejected, sum(n_rejected) / nullif(sum(rate * applications), 0) AS rejection_ratio
FROM read JOIN rates ON read.state IS NOT DISTINCT FROM rates.state AND read.gender IS NOT DISTINCT FROM rates.gender
  AND read.age_band IS NOT DISTINCT FROM rates.age_band
GROUP BY agency
"""


def duplicate_rows(enrol: DataFrame) -> DataFrame:
    """Rows occurring more than once (all 13 columns equal, NULL equal to
    NULL) with their number of copies."""
    return (enrol.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("n_copies"))
            .where(F.col("n_copies") > 1))


DUPLICATE_ROWS_SQL = f"""
SELECT {', '.join(COLUMNS)}, count(*) AS n_copies FROM enrolments
GROUP BY ALL HAVING count(*) > 1
"""

_MEASURES = ["n_generated", "n_rejected", "mobile", "email"]
QUALITY_CHECKS = [f"null_{c}" for c in COLUMNS] + [
    "bad_gender", "bad_age", "negative_measure", "bad_date", "extra_copy"]


def data_quality(enrol: DataFrame) -> DataFrame:
    """Rows failing each basic validity check, one row per check (zeros kept).

    Computed over the table grouped by all 13 columns, weighted by copy
    count, so the duplicate check shares the single shuffle with the rest.
    """
    grouped = enrol.groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")
    date_ok = F.col("enrol_date").rlike(r"^[0-9]{8}$") & \
        F.try_to_timestamp(F.col("enrol_date"), F.lit("yyyyMMdd")).isNotNull()
    conditions = {f"null_{c}": F.col(c).isNull() for c in COLUMNS}
    conditions["bad_gender"] = F.col("gender").isNotNull() & ~F.col("gender").isin("M", "F", "T")
    conditions["bad_age"] = (F.col("age") < 0) | (F.col("age") > 100)
    negative = F.lit(False)
    for c in _MEASURES:
        negative = negative | F.coalesce(F.col(c) < 0, F.lit(False))
    conditions["negative_measure"] = negative
    conditions["bad_date"] = F.col("enrol_date").isNotNull() & ~F.coalesce(date_ok, F.lit(False))
    aggs = [F.coalesce(F.sum(F.when(cond, copies)), F.lit(0)).alias(name)
            for name, cond in conditions.items()]
    aggs.append(F.coalesce(F.sum(copies - 1), F.lit(0)).alias("extra_copy"))
    wide = grouped.agg(*aggs)
    return wide.unpivot([], QUALITY_CHECKS, "check", "n_rows").select(
        "check", F.col("n_rows").cast("bigint"))


def pin_code_repair(enrol: DataFrame) -> DataFrame:
    """All rows, with missing and unusable postal codes filled in where their place has exactly one valid code.

    A place is a state, district and sub-district; a valid code is six ASCII digits.
    ``pin_source`` is ``given`` for a valid code, ``filled`` for one taken from the
    place, and ``unknown`` where the code stays as it was.
    """
    place = ["state", "district", "sub_district"]
    valid = F.coalesce(F.col("pin_code").rlike(r"^[0-9]{6}\z"), F.lit(False))
    code = F.when(valid, F.col("pin_code"))
    only = (enrol.groupBy(*place).agg(F.min(code).alias("only_code"), F.max(code).alias("other_code"))
            .where("only_code = other_code").select(*(F.col(c).alias(f"_{c}") for c in place), "only_code"))
    same_place = reduce(and_, (F.col(c).eqNullSafe(F.col(f"_{c}")) for c in place))
    source = F.when(valid, "given").when(F.col("only_code").isNotNull(), "filled").otherwise("unknown")
    repaired = F.when(valid, F.col("pin_code")).otherwise(F.coalesce("only_code", "pin_code"))
    return enrol.join(only, same_place, "left").select(
        *(repaired.alias(c) if c == "pin_code" else F.col(c) for c in COLUMNS), source.alias("pin_source"))


PIN_CODE_REPAIR_SQL = """
WITH places AS (
  SELECT state, district, sub_district, min(pin_code) AS only_code FROM enrolments
  WHERE regexp_full_match(pin_code, '[0-9]{6}') GROUP BY ALL HAVING count(DISTINCT pin_code) = 1)
SELECT e.* REPLACE (CASE WHEN regexp_full_match(pin_code, '[0-9]{6}') THEN pin_code ELSE coalesce(only_code, pin_code) END AS pin_code),
       CASE WHEN regexp_full_match(pin_code, '[0-9]{6}') THEN 'given' WHEN only_code IS NOT NULL THEN 'filled' ELSE 'unknown' END AS pin_source
FROM enrolments e LEFT JOIN places p ON e.state IS NOT DISTINCT FROM p.state
  AND e.district IS NOT DISTINCT FROM p.district AND e.sub_district IS NOT DISTINCT FROM p.sub_district
"""


def district_name_collisions(enrol: DataFrame) -> DataFrame:
    """District names found in two or more states, with those states sorted.

    The list per district holds distinct states only, so its size is bounded
    by the number of states.
    """
    pairs = enrol.where(F.col("district").isNotNull() & F.col("state").isNotNull()) \
        .select("district", "state").distinct()
    return (pairs.groupBy("district")
            .agg(F.count(F.lit(1)).alias("n_states"), F.sort_array(F.collect_list("state")).alias("states"))
            .where(F.col("n_states") >= 2))


DISTRICT_NAME_COLLISIONS_SQL = """
SELECT district, count(*) AS n_states, list_sort(list(state)) AS states
FROM (SELECT DISTINCT district, state FROM enrolments
      WHERE district IS NOT NULL AND state IS NOT NULL)
GROUP BY district HAVING count(*) >= 2
"""


def approx_distinct_pincodes_by_state(enrol: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct non-NULL postal codes per state.

    Uses mergeable HyperLogLog sketches: each task builds one sketch per
    state and only sketches cross the shuffle, whatever the number of
    codes.  The sketch keeps an exact coupon list for small cardinalities.
    """
    return enrol.groupBy("state").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("pin_code", lg_config_k)).alias("n_pin_codes_est"))


TALLY_UPSERT_SQL = """
SELECT enrol_date, registrar, agency, state, district, sub_district, pin_code, gender, age,
       CAST(sum(n_generated) AS BIGINT) AS n_generated, CAST(sum(n_rejected) AS BIGINT) AS n_rejected,
       CAST(sum(mobile) AS BIGINT) AS mobile, CAST(sum(email) AS BIGINT) AS email,
       count(*) AS n_source_rows
FROM (SELECT DISTINCT * FROM enrolments)
GROUP BY enrol_date, registrar, agency, state, district, sub_district, pin_code, gender, age
"""


def _csv_text_sql(i: int) -> str:
    t = f"tok[{i + 1}]"
    return (f"(CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
            f"THEN replace({t}[2:-2], '\"\"', '\"') ELSE {t} END)")


def _csv_int_sql(i: int) -> str:
    x = f"trim({_csv_text_sql(i)})"
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS INTEGER) END)"


CSV_INGEST_SQL = f"""
SELECT {', '.join(f"nullif({_csv_text_sql(i)}, '') AS {c}" for i, c in enumerate(COLUMNS[:8]))},
       {', '.join(f"{_csv_int_sql(i + 8)} AS {c}" for i, c in enumerate(COLUMNS[8:]))}
FROM (SELECT regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS tok
      FROM (SELECT regexp_replace(value, '\r$', '') AS line FROM enrol_lines) WHERE line <> '')
WHERE len(tok) = 13 AND {_csv_text_sql(0)} <> 'enrol_date'
"""
