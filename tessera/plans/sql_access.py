"""SQL access to the enrolment table.

``register_enrolments`` exposes the table as a temporary view (and the age
band rule as a SQL function) so users can run their own Spark SQL,
including derived tables; Catalyst plans those queries exactly like the
DataFrame jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.age_band import register_age_band
from tessera.plans.enrolment_jobs import load_enrolments

VIEW_NAME = "enrolment"

# Per-state counts of male and female rows and their identities issued,
# written with derived tables as a typical user query.
EXAMPLE_QUERY = f"""
SELECT s.state, s.n_rows, g.n_male, g.n_female, s.total_generated
FROM (SELECT state, count(*) AS n_rows, sum(CAST(n_generated AS BIGINT)) AS total_generated
      FROM {VIEW_NAME} GROUP BY state) s
JOIN (SELECT state, count_if(gender = 'M') AS n_male, count_if(gender = 'F') AS n_female
      FROM {VIEW_NAME} GROUP BY state) g
  ON s.state <=> g.state
"""

EXAMPLE_QUERY_SQL = """
SELECT state, count(*) AS n_rows, count(*) FILTER (WHERE gender = 'M') AS n_male,
       count(*) FILTER (WHERE gender = 'F') AS n_female,
       CAST(sum(n_generated) AS BIGINT) AS total_generated
FROM enrolments GROUP BY state
"""


def register_enrolments(enrol: DataFrame, view: str = VIEW_NAME) -> str:
    """Register ``enrol`` as a temporary view and the age band SQL function."""
    enrol.createOrReplaceTempView(view)
    register_age_band(enrol.sparkSession)
    return view


def run_sql(spark: SparkSession, query: str) -> DataFrame:
    """Run a Spark SQL query against the registered views."""
    return spark.sql(query)


def sql_query(spark: SparkSession, data_dir: str, query: str = EXAMPLE_QUERY) -> DataFrame:
    """Register the enrolment table of ``data_dir`` and run ``query`` on it."""
    register_enrolments(load_enrolments(spark, data_dir))
    return run_sql(spark, query)
