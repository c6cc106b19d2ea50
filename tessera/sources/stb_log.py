"""Set-top-box event log: seven caret-separated fields per line.

``server^request^code^yyyy-MM-dd HH:mm:ss.SSS^payload^device^yyyyMMddHH``
with no quoting; the payload carries ``<d><nv n=".." v=".."/>..</d>``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.functions.fields import int_or_null

COLUMNS = ["server_id", "request_type", "event_code", "event_ts", "payload",
           "device_id", "secondary_ts"]

SCHEMA = T.StructType([
    T.StructField("server_id", T.StringType()),
    T.StructField("request_type", T.StringType()),
    T.StructField("event_code", T.IntegerType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("payload", T.StringType()),
    T.StructField("device_id", T.StringType()),
    T.StructField("secondary_ts", T.StringType()),
])

# Event time as written in the log: calendar date and time of day, with an
# optional fraction of one to six digits.
_TS_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _classified(lines: DataFrame) -> DataFrame:
    line = F.regexp_replace(F.col("value"), r"[ \r]+\z", "")
    parts = (lines.select(F.col("value").alias("raw"), line.alias("line"))
             .where(F.col("line") != "")
             .withColumn("f", F.split(F.col("line"), r"\^", -1)))
    code = int_or_null(F.col("f")[2], bits=32)
    ts_text = F.col("f")[3]
    ts = F.when(ts_text.rlike(_TS_TEXT), ts_text.try_cast(T.TimestampNTZType()))
    return (parts
            .withColumn("code", F.when(F.size("f") == 7, code))
            .withColumn("ts", F.when(F.size("f") == 7, ts))
            .withColumn("ok", (F.size("f") == 7) & F.col("code").isNotNull()
                        & F.col("ts").isNotNull()))


def marked_lines(lines: DataFrame) -> DataFrame:
    """Every line that is not blank: its text ``value``, whether it is ``well_formed`` and its typed fields.

    The rules are those of ``parse_stb_lines``; other lines have no fields.  Use
    it to write events and quarantine in one pass.
    """
    fields = {name: F.get("f", F.lit(i)) for i, name in enumerate(COLUMNS)} | {"event_code": F.col("code"), "event_ts": F.col("ts")}
    return _classified(lines).select(F.col("raw").alias("value"), F.coalesce("ok", F.lit(False)).alias("well_formed"),
                                     *[F.when(F.col("ok"), column).alias(name) for name, column in fields.items()])


def parse_stb_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse raw log lines (column ``value``) into ``(events, quarantine)``.

    Trailing spaces and carriage returns are removed and blank lines skipped.
    A line is valid with exactly seven fields, an integer event code (32-bit,
    spaces trimmed) and a real calendar time in field 3.  Text fields are kept
    unchanged; payloads are not inspected here.  Invalid lines keep their
    raw text in the quarantine.
    """
    c = _classified(lines)
    events = c.where("ok").select(
        F.col("f")[0].alias("server_id"), F.col("f")[1].alias("request_type"),
        F.col("code").alias("event_code"), F.col("ts").alias("event_ts"),
        F.col("f")[4].alias("payload"), F.col("f")[5].alias("device_id"),
        F.col("f")[6].alias("secondary_ts"))
    quarantine = c.where(~F.col("ok")).select(F.col("raw").alias("value"))
    return events, quarantine


def read_stb_log(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed events and quarantined lines from raw log files."""
    return parse_stb_lines(spark.read.text(path))


def select_events(df: DataFrame) -> DataFrame:
    """The seven log columns in their declared order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMA.fields])
