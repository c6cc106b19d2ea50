"""Loading raw files into clean tables, with a balance of every line by day.

A load reads and parses its input once, into one staging table divided by what
became of each line; quarantine and clean rows are folders of it.  Clean rows are
then merged into the table's days.  Loading the same file again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.payload import parse_payload
from tessera.operators.enrolment import CSV_INGEST_SQL
from tessera.operators.stb import dedup_events
from tessera.operators.stb_sql import LOG_INGEST_SQL, READABLE
from tessera.plans.dated_table import DatedTable, day_text
from tessera.plans.state_tables import TallyTable
from tessera.session import new_output_dir
from tessera.sources import enrolment, stb_log
from tessera.sources.tables import read_table


def _staged(marked: DataFrame, path: str) -> DataFrame:
    """Write lines once, divided by their ``status``, and read them back."""
    marked.write.partitionBy("status").parquet(path)
    return marked.sparkSession.read.schema(T.StructType([f for f in marked.schema if f.name != "status"] + [T.StructField("status", T.StringType())])).parquet(path)


def event_table(spark: SparkSession, path: str) -> DatedTable:
    """Set-top-box events by the day they happened, each event once."""
    return DatedTable(spark, path, stb_log.SCHEMA, day_text(F.to_date("event_ts")), dedup_events)


def load_stb_log(lines: DataFrame, table: DatedTable, staging: str) -> DataFrame:
    """Load raw log lines into ``table`` and return the balance by event date.

    ``staging`` must not exist.  Its folder ``status=malformed`` keeps lines that
    cannot be parsed as text, ``status=unusable`` events whose payload cannot be
    read.  ``n_loaded`` counts events new to the table, ``n_resent`` copies of events
    it holds; lines without a date are all malformed and form the row without one.
    """
    parsed = parse_payload(stb_log.marked_lines(lines), keep_unreadable=True)
    status = F.when(~F.col("well_formed"), "malformed").when(~F.col("readable"), "unusable").otherwise("usable")
    staged = _staged(parsed.select(F.when(~F.col("well_formed"), F.col("value")).alias("value"), *stb_log.COLUMNS, status.alias("status")), staging)

    usable = staged.where("status = 'usable'")
    held = table.read([r["day"] for r in usable.select(table.day.alias("day")).distinct().collect()])
    days = table.load(usable)
    date = F.to_date("event_ts").alias("event_date")
    change = (table.read(days).select(date, F.lit(1).alias("n")).unionAll(held.select(date, F.lit(-1)))
              .groupBy("event_date").agg(F.sum("n").alias("n_loaded")))
    counts = staged.groupBy(date).agg(F.count("*").alias("n_lines"), *[F.count_if(F.col("status") == s).alias(f"n_{s}")
                                                                     for s in ("malformed", "unusable", "usable")])
    loaded = F.coalesce("n_loaded", F.lit(0))
    return counts.join(change, "event_date", "left").select(
        "event_date", "n_lines", "n_malformed", "n_unusable", (F.col("n_usable") - loaded).alias("n_resent"), loaded.alias("n_loaded"))


def load_enrolment_file(lines: DataFrame, table: TallyTable, staging: str) -> DataFrame:
    """Load raw enrolment lines into ``table`` and return the balance by enrolment date.

    ``staging`` must not exist; its folder ``status=quarantined`` keeps header and
    malformed lines as text.  ``n_tallies`` and ``total_generated`` describe the dates
    in the table afterwards.  The row without a date takes lines without one.
    """
    marked = enrolment.marked_lines(lines)
    status = F.when(F.col("well_formed"), "typed").otherwise("quarantined")
    staged = _staged(marked.select(F.when(~F.col("well_formed"), F.col("value")).alias("value"), *enrolment.COLUMNS, status.alias("status")), staging)

    typed = staged.where("status = 'typed'")
    days = table.merge(typed)
    counts = staged.groupBy("enrol_date").agg(F.count("*").alias("n_lines"), F.count_if(F.col("status") == "quarantined").alias("n_quarantined"))
    merged = typed.select(*enrolment.COLUMNS).distinct().groupBy("enrol_date").agg(F.count("*").alias("n_merged"))
    tallies = table.tally(days).groupBy("enrol_date").agg(F.count("*").alias("n_tallies"), F.sum("n_generated").alias("total_generated"))
    joined = counts
    for part in (merged, tallies):
        part = part.withColumnRenamed("enrol_date", "date")
        joined = joined.join(part, F.col("enrol_date").eqNullSafe(F.col("date")), "left").drop("date")
    n_merged = F.coalesce("n_merged", F.lit(0))
    return joined.select("enrol_date", "n_lines", "n_quarantined", (F.col("n_lines") - F.col("n_quarantined") - n_merged).alias("n_repeated"),
                         n_merged.alias("n_merged"), F.coalesce("n_tallies", F.lit(0)).alias("n_tallies"), "total_generated")


def stb_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder's raw log into a new event table; returns the balance by day."""
    out = new_output_dir(spark, "stb_daily_load")
    return load_stb_log(read_table(spark, data_dir, "stb_lines"), event_table(spark, f"{out}/events"), f"{out}/staging")


def enrol_daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a folder's raw enrolment file into a new tally table; returns the balance by enrolment date."""
    out = new_output_dir(spark, "enrol_daily_load")
    return load_enrolment_file(read_table(spark, data_dir, "enrol_lines"), TallyTable(spark, f"{out}/tallies"), f"{out}/staging")


STB_DAILY_LOAD_SQL = f"""
WITH parsed AS ({LOG_INGEST_SQL}),
all_lines AS (SELECT count(*) AS n FROM stb_lines WHERE regexp_replace(value, '[ \\r]+$', '') <> '')
SELECT CAST(event_ts AS DATE) AS event_date, count(*) AS n_lines, 0 AS n_malformed, count(*) FILTER (NOT {READABLE}) AS n_unusable,
       count(*) FILTER ({READABLE}) - count(DISTINCT (device_id, event_code, event_ts, payload)) FILTER ({READABLE}) AS n_resent,
       count(DISTINCT (device_id, event_code, event_ts, payload)) FILTER ({READABLE}) AS n_loaded
FROM parsed GROUP BY 1
UNION ALL
SELECT NULL, n - (SELECT count(*) FROM parsed), n - (SELECT count(*) FROM parsed), 0, 0, 0 FROM all_lines WHERE n > (SELECT count(*) FROM parsed)
"""

ENROL_DAILY_LOAD_SQL = f"""
WITH parsed AS ({CSV_INGEST_SQL}),
merged AS (SELECT DISTINCT * FROM parsed),
bad AS (SELECT count(*) - (SELECT count(*) FROM parsed) AS n FROM enrol_lines WHERE regexp_replace(value, '\\r$', '') <> ''),
dates AS (SELECT DISTINCT enrol_date FROM parsed UNION SELECT NULL FROM bad WHERE n > 0),
keys AS (SELECT enrol_date, sum(n_generated) AS generated FROM merged
         GROUP BY enrol_date, registrar, agency, state, district, sub_district, pin_code, gender, age),
totals AS (
  SELECT d.enrol_date, CASE WHEN d.enrol_date IS NULL THEN (SELECT n FROM bad) ELSE 0 END AS n_quarantined,
         (SELECT count(*) FROM parsed p WHERE p.enrol_date IS NOT DISTINCT FROM d.enrol_date) AS n_typed,
         (SELECT count(*) FROM merged m WHERE m.enrol_date IS NOT DISTINCT FROM d.enrol_date) AS n_merged,
         (SELECT count(*) FROM keys k WHERE k.enrol_date IS NOT DISTINCT FROM d.enrol_date) AS n_tallies,
         (SELECT sum(generated) FROM keys k WHERE k.enrol_date IS NOT DISTINCT FROM d.enrol_date) AS generated
  FROM dates d)
SELECT enrol_date, n_quarantined + n_typed AS n_lines, n_quarantined, n_typed - n_merged AS n_repeated, n_merged, n_tallies,
       CAST(generated AS BIGINT) AS total_generated
FROM totals
"""
