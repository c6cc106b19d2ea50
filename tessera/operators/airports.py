"""Airport filters and counts over parsed airport records
(``tessera.sources.airports``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.sources.airports import latitude_f32


def airports_in_country(airports: DataFrame, country: str = "United States") -> DataFrame:
    """Name and city of airports whose country text equals ``country`` exactly."""
    return airports.where(F.col("country") == country).select("name", "city")


def airports_above_latitude(airports: DataFrame, threshold: float = 40) -> DataFrame:
    """Name and latitude text of airports strictly north of ``threshold``,
    comparing as 32-bit floats (so ``40.000001`` is not above 40)."""
    lat = latitude_f32(F.col("latitude"))
    return airports.where(lat > F.lit(threshold).cast("float")).select("name", "latitude")


def airport_country_counts(airports: DataFrame, threshold: float = 40) -> DataFrame:
    """Per country text: lines, distinct airport ids, distinct ids north of
    ``threshold``."""
    north = latitude_f32(F.col("latitude")) > F.lit(threshold).cast("float")
    return (airports.groupBy("country")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_distinct("airport_id").alias("n_airports"),
                 F.count_distinct(F.when(north, F.col("airport_id"))).alias("n_north")))


# The parsed airport table in DuckDB: fields split on commas outside double
# quotes, quoted fields unquoted, unquoted \N or empty fields NULL.
_FIELDS = """(SELECT value, regexp_extract_all(value, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1) AS tok
              FROM airport_lines)"""


def _field(i: int, as_written: bool = False) -> str:
    t = f"tok[{i + 1}]"
    text = (f"(CASE WHEN length({t}) >= 2 AND starts_with({t}, '\"') AND ends_with({t}, '\"') "
            f"THEN replace({t}[2:-2], '\"\"', '\"') ELSE {t} END)")
    return text if as_written else (f"(CASE WHEN ({t} = '\\N') OR {text} = '' THEN NULL ELSE {text} END)")


AIRPORTS_VIEW = f"""(SELECT {_field(1)} AS name, {_field(2)} AS city, {_field(3)} AS country,
  {_field(6)} AS latitude, {_field(7)} AS longitude,
  CASE WHEN regexp_full_match(trim({_field(0)}), '[+-]?[0-9]+') THEN TRY_CAST(trim({_field(0)}) AS BIGINT) END
    AS airport_id
  FROM {_FIELDS} WHERE len(tok) = 12)"""

# The same with missing fields as they are written.
AIRPORTS_AS_WRITTEN = f"""(SELECT {_field(1, True)} AS name, {_field(2, True)} AS city, {_field(3, True)} AS country,
  {_field(6, True)} AS latitude FROM {_FIELDS} WHERE len(tok) = 12)"""

_LAT = ("(CASE WHEN regexp_full_match(latitude, '\\s*[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*') "
        "THEN TRY_CAST(trim(latitude) AS FLOAT) END)")

AIRPORTS_IN_COUNTRY_SQL = f"SELECT name, city FROM {AIRPORTS_AS_WRITTEN} WHERE country = 'United States'"

AIRPORTS_ABOVE_LATITUDE_SQL = (f"SELECT name, latitude FROM {AIRPORTS_AS_WRITTEN} "
                               f"WHERE {_LAT} > CAST(40 AS FLOAT)")

AIRPORT_COUNTRY_COUNTS_SQL = f"""
SELECT country, count(*) AS n_lines, count(DISTINCT airport_id) AS n_airports,
       count(DISTINCT CASE WHEN {_LAT} > CAST(40 AS FLOAT) THEN airport_id END) AS n_north
FROM {AIRPORTS_VIEW} GROUP BY country
"""

AIRPORT_CSV_INGEST_SQL = f"""
SELECT CASE WHEN regexp_full_match(trim({_field(0)}), '[+-]?[0-9]+') THEN TRY_CAST(trim({_field(0)}) AS BIGINT) END
         AS airport_id,
       {_field(1)} AS name, {_field(2)} AS city, {_field(3)} AS country, {_field(4)} AS iata,
       {_field(5)} AS icao, {_field(6)} AS latitude, {_field(7)} AS longitude, {_field(8)} AS altitude,
       {_field(9)} AS utc_offset, {_field(10)} AS dst, {_field(11)} AS tz_name
FROM {_FIELDS} WHERE len(tok) = 12
"""
