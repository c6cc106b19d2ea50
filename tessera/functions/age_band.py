"""Ten-year age bands used by the enrolment reports.

Labels run ``1 - 10``, ``11 - 20``, ... ``91 - 100`` with the upper bound
inclusive.  Ages of zero and below fall in ``1 - 10``, ages above 100 get the
empty label and a NULL age stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Name under which the rule is registered as a SQL function.
SQL_FUNCTION_NAME = "age_band"

# The rule as a SQL expression over an INT argument named ``age``.
SQL_BODY = (
    "CASE WHEN age IS NULL THEN NULL "
    "WHEN age <= 10 THEN '1 - 10' "
    "WHEN age > 100 THEN '' "
    "ELSE concat(CAST((age - 1) DIV 10 * 10 + 1 AS STRING), ' - ', "
    "CAST(((age - 1) DIV 10 + 1) * 10 AS STRING)) END"
)


def age_band(age: Column) -> Column:
    """The band label of an integer age column."""
    lower = F.floor((age - 1) / 10) * 10 + 1
    upper = lower + 9
    return (F.when(age.isNull(), F.lit(None).cast("string"))
            .when(age <= 10, F.lit("1 - 10"))
            .when(age > 100, F.lit(""))
            .otherwise(F.concat(lower.cast("string"), F.lit(" - "), upper.cast("string"))))


def register_age_band(spark: SparkSession, name: str = SQL_FUNCTION_NAME) -> str:
    """Register the rule as a temporary SQL function; returns its name.

    It is a SQL-bodied function, so the analyzer inlines it as a native
    expression: no Python runs per row.
    """
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(age INT) "
              f"RETURNS STRING RETURN {SQL_BODY}")
    return name
