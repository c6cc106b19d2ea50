"""Enrolment figures that may be published: no group small enough to point to single applicants."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.enrolment import AGE_BAND_SQL, with_age_band
from tessera.sources.enrolment import COLUMNS
from tessera.sources.sinks import stored

GROUPING = ["state", "district", "sub_district", "gender", "age_band"]
LEFT_OUT = [[], ["sub_district"], ["sub_district", "district"], ["sub_district", "district", "state"]]


def public_release(enrol: DataFrame, k: int = 10) -> DataFrame:
    """Identities issued and rejections of every group with at least ``k`` applications.

    Groups below ``k`` are merged with their neighbours: first without the
    sub-district, then without the district, then without the state.  ``level``
    tells how many of these were left out, and they are NULL in the row.  What is
    still below ``k`` after that is withheld.  Repeated rows count once.
    """
    total = lambda c: F.coalesce(F.sum(F.col(c).cast("bigint")), F.lit(0)).alias(c)
    totals = [total("n_generated"), total("n_rejected")]
    enough = F.col("n_generated") + F.col("n_rejected") >= k
    groups = stored(with_age_band(enrol.select(*COLUMNS).distinct()).groupBy(*GROUPING).agg(*totals), "release_groups")
    published = []
    for level, left_out in enumerate(LEFT_OUT):
        if left_out:  # a coarser group is made of whole finer ones
            kept = [c for c in GROUPING if c not in left_out]
            groups = groups.where(~enough).groupBy(*kept).agg(*totals)
        columns = [F.lit(None).cast("string").alias(c) if c in left_out else F.col(c) for c in GROUPING]
        published.append(groups.where(enough).select(F.lit(level).alias("level"), *columns, "n_generated", "n_rejected"))
    return reduce(DataFrame.unionByName, published)


def _round(level: int, keys: str) -> str:
    left = f"left{level - 1}" if level else "banded"
    columns = ", ".join(c if c in keys.split(", ") else f"NULL AS {c}" for c in GROUPING)
    return f"""
sums{level} AS (SELECT *, sum(applications) OVER (PARTITION BY {keys}) AS size FROM {left}),
out{level} AS (SELECT {level} AS level, {columns}, sum(g) AS n_generated, sum(r) AS n_rejected FROM sums{level} WHERE size >= 10 GROUP BY {keys}),
left{level} AS (SELECT * EXCLUDE (size) FROM sums{level} WHERE size < 10)"""


PUBLIC_RELEASE_SQL = f"""
WITH banded AS (
  SELECT state, district, sub_district, gender, age_band, coalesce(n_generated, 0) AS g, coalesce(n_rejected, 0) AS r, g + r AS applications
  FROM (SELECT DISTINCT * FROM ({AGE_BAND_SQL}))),
{_round(0, 'state, district, sub_district, gender, age_band')},
{_round(1, 'state, district, gender, age_band')},
{_round(2, 'state, gender, age_band')},
{_round(3, 'gender, age_band')}
SELECT level, state, district, sub_district, gender, age_band, CAST(n_generated AS BIGINT) AS n_generated, CAST(n_rejected AS BIGINT) AS n_rejected
FROM (FROM out0 UNION ALL FROM out1 UNION ALL FROM out2 UNION ALL FROM out3)
"""
