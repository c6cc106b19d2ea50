"""Enrolment tallies: the 13-column record and its headerless CSV form.

Each record counts identities issued and applications rejected for one
date x registrar x agency x place x gender x age combination.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.fields import csv_text, csv_tokens, int_or_null

TEXT_COLUMNS = ["enrol_date", "registrar", "agency", "state", "district",
                "sub_district", "pin_code", "gender"]
INT_COLUMNS = ["age", "n_generated", "n_rejected", "mobile", "email"]
COLUMNS = TEXT_COLUMNS + INT_COLUMNS

SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in TEXT_COLUMNS]
    + [T.StructField(c, T.IntegerType()) for c in INT_COLUMNS])

# Text of the first field on a header line.
HEADER_FIRST_FIELD = "enrol_date"


def select_enrolment(df: DataFrame) -> DataFrame:
    """The 13 enrolment columns in their declared order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMA.fields])


def _classify_lines(lines: DataFrame) -> DataFrame:
    """Lines with their fields and a validity flag (blank lines removed)."""
    line = F.regexp_replace(F.col("value"), r"\r\z", "")
    with_fields = (lines
                   .select(F.col("value").alias("raw"), line.alias("line"))
                   .where(F.col("line") != "")
                   .withColumn("tok", csv_tokens(F.col("line"))))
    valid = (F.size("tok") == len(COLUMNS)) & (csv_text(F.col("tok")[0]) != HEADER_FIRST_FIELD)
    return with_fields.withColumn("ok", valid)


def marked_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not blank: its text ``value``, whether it is ``well_formed`` and its typed fields.

    The rules are those of ``parse_enrol_lines``; header and malformed lines have no
    fields.  Use it to write rows and quarantine in one pass.
    """
    fields = []
    for i, name in enumerate(COLUMNS):
        text = csv_text(F.get("tok", F.lit(i)))
        fields.append(F.when(F.col("ok"), int_or_null(text, bits=32) if name in INT_COLUMNS else F.nullif(text, F.lit(""))).alias(name))
    return _classify_lines(lines).select(F.col("raw").alias("value"), F.col("ok").alias("well_formed"), *fields)


def parse_enrol_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse headerless enrolment CSV lines (column ``value``).

    Returns ``(rows, quarantine)``.  A line with exactly 13 fields that is
    not a header gives one typed row; text fields keep their text (empty is
    NULL) and integer fields that are not a plain 32-bit integer become NULL
    while the row stays.  Every other non-blank line goes to the quarantine
    with its raw text.
    """
    classified = _classify_lines(lines)
    fields: list[Column] = []
    for i, name in enumerate(COLUMNS):
        text = csv_text(F.col("tok")[i])
        if name in INT_COLUMNS:
            fields.append(int_or_null(text, bits=32).alias(name))
        else:
            fields.append(F.nullif(text, F.lit("")).alias(name))
    rows = classified.where("ok").select(fields)
    quarantine = classified.where(~F.col("ok")).select(F.col("raw").alias("value"))
    return rows, quarantine


def read_enrol_csv(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed enrolment rows and quarantined lines from headerless CSV files."""
    return parse_enrol_lines(spark.read.text(path))


def read_enrol_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """The 13 columns of headerless enrolment CSV, with types inferred from all lines.

    A column gets the narrowest of int, bigint and double that holds all its
    values, or stays text.  Inference costs an extra pass over the input and a
    single stray value turns a whole column into text; ``read_enrol_csv`` is the
    declared-schema alternative for production.
    """
    text = T.StructType([T.StructField(c, T.StringType()) for c in COLUMNS])
    raw = spark.read.csv(path, schema=text, header=False, quote='"', escape='"')
    kinds = ("int", "bigint", "double")
    fits = raw.agg(*[F.coalesce(F.bool_and(F.col(c).try_cast(k).isNotNull() | F.col(c).isNull()) & (F.count(c) > 0), F.lit(False))
                     .alias(f"{c} {k}") for c in COLUMNS for k in kinds]).first()
    chosen = {c: next((k for k in kinds if fits[f"{c} {k}"]), "string") for c in COLUMNS}
    return raw.select([F.col(c).cast(chosen[c]).alias(c) for c in COLUMNS])
