"""Airport records: 12 comma-separated fields, text fields double-quoted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.fields import csv_text, csv_tokens, int_or_null, is_quoted

COLUMNS = ["airport_id", "name", "city", "country", "iata", "icao", "latitude",
           "longitude", "altitude", "utc_offset", "dst", "tz_name"]

# Unquoted marker for a missing value in the airport files.
MISSING = "\\N"


def _field(i: int, as_written: bool = False):
    tok = F.col("tok")[i]
    if as_written:
        return csv_text(tok)
    missing = (~is_quoted(tok) & (tok == MISSING)) | (csv_text(tok) == "")
    return F.when(~missing, csv_text(tok))


def parse_airport_lines(lines: DataFrame, as_written: bool = False) -> tuple[DataFrame, DataFrame]:
    """Parse airport lines (column ``value``) into ``(airports, quarantine)``.

    Fields split on commas outside double quotes; quoted fields lose their
    quotes and ``""`` becomes ``"``.  Lines with other than 12 fields are
    quarantined.  ``airport_id`` is the integer in field 0 (NULL if not an
    integer); the other fields stay text, unchanged and untrimmed, with an
    unquoted ``\\N`` or an empty field read as NULL, or kept when ``as_written`` is set.
    """
    tok = lines.select(F.col("value"), csv_tokens(F.col("value")).alias("tok"))
    ok = F.size("tok") == len(COLUMNS)
    rows = tok.where(ok).select(
        [int_or_null(_field(0)).alias("airport_id")]
        + [_field(i, as_written).alias(name) for i, name in enumerate(COLUMNS) if i > 0])
    quarantine = tok.where(~ok).select("value")
    return rows, quarantine


def read_airports(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Airports and quarantined lines from headerless airport CSV files."""
    return parse_airport_lines(spark.read.text(path))


def latitude_f32(latitude):
    """Latitude text read as a 32-bit float; NULL when it is not a decimal number."""
    number = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
    return F.when(latitude.rlike(number), F.trim(latitude).try_cast("float"))
