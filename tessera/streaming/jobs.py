"""Streaming jobs over set-top-box logs, enrolment rows and text lines.

Triggers: pass ``trigger={"availableNow": True}`` to drain what has arrived
and stop (batch-style catch-up), or e.g. ``{"processingTime": "1 minute"}``
for a continuously running job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.words import is_blank_line, raw_words
from tessera.operators import stb as stb_ops
from tessera.operators.ranking import top_k
from tessera.operators.stb import epoch_micros, hour_start, receive_hour
from tessera.plans.state_tables import DeviceStateTable
from tessera.sources.stb_log import COLUMNS as STB_COLUMNS
from tessera.sources.stb_log import parse_stb_lines

DEDUP_KEY = ["device_id", "event_code", "event_ts", "payload"]


# --------------------------------------------------------------------------
# Plumbing
# --------------------------------------------------------------------------

def _start(writer, trigger: dict | None) -> StreamingQuery:
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def _batch_path(path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/batch_id={batch_id}"


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=N``.

    Overwriting that folder makes the write idempotent: when Spark replays a
    batch after a failure, the replay replaces the partial output.
    """
    df.write.mode("overwrite").parquet(_batch_path(path, batch_id))


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All rows written by ``write_batch`` under ``path``, with ``batch_id``."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return spark.createDataFrame([], schema + ", batch_id int")
        raise


def latest_by_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the values of its row from the latest batch."""
    best = F.max_by(F.struct(*values), F.col("batch_id")).alias("v")
    return batches.groupBy(*keys).agg(best).select(*keys, *[F.col(f"v.{c}").alias(c) for c in values])


def is_late(event_ts: Column, secondary_ts: Column, hours: int) -> Column:
    """Received at least ``hours`` after the event's clock hour (an unreadable
    receive hour counts as on time)."""
    r = receive_hour(secondary_ts)
    e = hour_start(event_ts)
    return F.coalesce(r >= F.timestamp_add("HOUR", F.lit(hours), e), F.lit(False))


# --------------------------------------------------------------------------
# Log ingestion
# --------------------------------------------------------------------------

def log_ingest_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Parse raw log lines as they arrive into ``out_dir/events`` and
    ``out_dir/quarantine`` (same rules as the batch parser)."""
    def each_batch(df: DataFrame, batch_id: int) -> None:
        events, quarantine = parse_stb_lines(df)
        write_batch(events, f"{out_dir}/events", batch_id)
        write_batch(quarantine, f"{out_dir}/quarantine", batch_id)
    writer = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return _start(writer, trigger)


def read_ingested_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/events", "server_id string").select(*STB_COLUMNS)


# --------------------------------------------------------------------------
# De-duplication
# --------------------------------------------------------------------------

def dedup_stream(events: DataFrame, out_dir: str, checkpoint: str, order_by: list[str],
                 trigger: dict | None = None) -> StreamingQuery:
    """Pass on the first copy of every event and drop later copies.

    ``order_by`` names the columns that give arrival order (for a message
    bus, partition and offset).  Within a micro-batch the earliest copy per
    key wins; across batches a key table (``out_dir/keys``) remembers what
    was passed on.  Both outputs are written per batch id, so a replayed
    batch rewrites exactly what it wrote before.
    """
    def each_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        first = F.min_by(F.struct(*STB_COLUMNS), F.struct(*order_by)).alias("e")
        batch_first = df.groupBy(*DEDUP_KEY).agg(first).select("e.*")
        seen = read_batches(spark, f"{out_dir}/keys", "device_id string, event_code int, "
                            "event_ts timestamp_ntz, payload string")
        seen = seen.where(F.col("batch_id") < batch_id).select(*DEDUP_KEY)
        same = [batch_first[c].eqNullSafe(seen[c]) for c in DEDUP_KEY]  # a missing value equals a missing value
        fresh = batch_first.join(seen, on=same, how="left_anti")
        fresh = fresh.persist()
        write_batch(fresh.select(*DEDUP_KEY), f"{out_dir}/keys", batch_id)
        write_batch(fresh.select(*STB_COLUMNS), f"{out_dir}/events", batch_id)
        fresh.unpersist()
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return _start(writer, trigger)


def read_deduped_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/events", "server_id string").select(*STB_COLUMNS)


# --------------------------------------------------------------------------
# Device power state
# --------------------------------------------------------------------------

def device_power_state_stream(events: DataFrame, table_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Upsert each micro-batch's power events into the device state table.

    The merge keeps the latest event time (then receive hour, then state
    text), so a late record with an older time never overwrites a newer
    state, and replaying a batch changes nothing.
    """
    def each_batch(df: DataFrame, batch_id: int) -> None:
        table = DeviceStateTable(df.sparkSession, table_dir)
        table.upsert(stb_ops.features(df, [stb_ops.POWER]))
    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return _start(writer, trigger)


# --------------------------------------------------------------------------
# Keyed running aggregates (update mode into a keyed table)
# --------------------------------------------------------------------------

def _keyed_update(agg: DataFrame, out_dir: str, checkpoint: str, trigger: dict | None) -> StreamingQuery:
    def each_batch(df: DataFrame, batch_id: int) -> None:
        write_batch(df, out_dir, batch_id)
    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(each_batch))
    return _start(writer, trigger)


def enrol_state_totals_stream(enrol: DataFrame, out_dir: str, checkpoint: str,
                              trigger: dict | None = None) -> StreamingQuery:
    """Running per-state rows, identities issued and rejections.

    Spark keeps one partial aggregate per state in its state store and
    emits the changed states each micro-batch."""
    agg = enrol.groupBy("state").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(F.col("n_generated").cast("bigint")).alias("total_generated"),
        F.sum(F.col("n_rejected").cast("bigint")).alias("total_rejected"))
    return _keyed_update(agg, out_dir, checkpoint, trigger)


def read_enrol_state_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    b = read_batches(spark, out_dir, "state string, n_rows bigint, total_generated bigint, "
                     "total_rejected bigint")
    return latest_by_key(b, ["state"], ["n_rows", "total_generated", "total_rejected"])


def word_count_stream(lines: DataFrame, out_dir: str, checkpoint: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Running counts of space-separated words (same tokens as the batch count)."""
    words = (lines.where(~is_blank_line(F.col("value")))
             .select(F.explode(raw_words(F.col("value"))).alias("word")))
    return _keyed_update(words.groupBy("word").agg(F.count(F.lit(1)).alias("n")),
                         out_dir, checkpoint, trigger)


def read_word_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_by_key(read_batches(spark, out_dir, "word string, n bigint"), ["word"], ["n"])


def top_devices_stream(events: DataFrame, out_dir: str, checkpoint: str, k: int = 5,
                       trigger: dict | None = None) -> StreamingQuery:
    """Longest single tuning duration per device, with the top k refreshed
    after every micro-batch.

    A device's maximum only grows, so the new top k is the top k of the
    previous top k together with the devices updated in this batch.
    """
    f = stb_ops.features(events, [stb_ops.TUNING]).where(F.col("duration").isNotNull())
    agg = f.groupBy("device_id").agg(F.max("duration").alias("max_duration"))

    def each_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        write_batch(df, f"{out_dir}/devices", batch_id)
        prev = read_batches(spark, f"{out_dir}/top", "device_id string, max_duration bigint")
        prev = prev.where(F.col("batch_id") < batch_id)
        last = prev.agg(F.max("batch_id")).scalar()
        candidates = prev.where(F.col("batch_id") == last).select("device_id", "max_duration") \
            .unionByName(df.select("device_id", "max_duration"))
        best = candidates.groupBy("device_id").agg(F.max("max_duration").alias("max_duration"))
        write_batch(top_k(best, "max_duration", ["device_id"], k), f"{out_dir}/top", batch_id)

    writer = (agg.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(each_batch))
    return _start(writer, trigger)


def read_top_devices(spark: SparkSession, out_dir: str) -> DataFrame:
    top = read_batches(spark, f"{out_dir}/top", "device_id string, max_duration bigint")
    last = top.agg(F.max("batch_id")).scalar()
    return (top.where(F.col("batch_id") == last).select("device_id", "max_duration")
            .orderBy(F.col("max_duration").desc(), "device_id"))


# --------------------------------------------------------------------------
# Event-time figures with lateness rules
# --------------------------------------------------------------------------

def _add_hours(counts: DataFrame, keys: list[str], out_dir: str, batch_id: int, lateness_hours: int) -> None:
    """Add a micro-batch's counts per hour to those of all earlier ones and publish the hours it closes.

    ``counts`` has ``keys``, the clock hour first, ``received`` (the latest receive hour)
    and the counts, ``n_events`` among them.  ``out_dir/totals`` gets one row per key and
    batch, so a batch reads what the one before wrote and nothing older.  An hour that
    is closed goes to ``out_dir/published`` when it closes and when its counts change later.
    """
    spark = counts.sparkSession
    numbers = [c for c in counts.columns if c not in (*keys, "received")]
    earlier = (spark.createDataFrame([], counts.schema) if batch_id == 0 else
               spark.read.schema(counts.schema).parquet(_batch_path(f"{out_dir}/totals", batch_id - 1)))
    both = counts.withColumn("changed", F.col("n_events") > 0).unionByName(earlier.withColumn("changed", F.lit(False)))
    totals = both.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in numbers], F.max("received").alias("received"),
                                     F.bool_or("changed").alias("changed"))
    write_batch(totals, f"{out_dir}/totals", batch_id)
    totals = spark.read.schema(totals.schema).parquet(_batch_path(f"{out_dir}/totals", batch_id))
    closes = F.timestamp_add("HOUR", F.lit(lateness_hours + 1), F.col(keys[0]))
    closed, closed_before = (F.coalesce(closes <= rows.agg(F.max("received")).scalar(), F.lit(False)) for rows in (totals, earlier))
    fresh = totals.where((F.col("n_events") > 0) & closed & (F.col("changed") | ~closed_before))
    write_batch(fresh.select(*keys, *numbers), f"{out_dir}/published", batch_id)


def _latest_hours(spark: SparkSession, out_dir: str, schema: str, keys: list[str], values: list[str], closed_only: bool) -> DataFrame:
    """The published hours with their latest counts or, unless ``closed_only``, all hours."""
    if closed_only:
        return latest_by_key(read_batches(spark, f"{out_dir}/published", schema), keys, values)
    totals = read_batches(spark, f"{out_dir}/totals", schema)
    last = totals.agg(F.max("batch_id")).scalar()
    return totals.where((F.col("batch_id") == last) & (F.col("n_events") > 0)).select(*keys, *values)


def hourly_event_counts_stream(events: DataFrame, out_dir: str, checkpoint: str,
                               lateness_hours: int = 2,
                               trigger: dict | None = None) -> list[StreamingQuery]:
    """Hourly event counts per code, with records received at least
    ``lateness_hours`` after their window's end set aside in ``out_dir/late``.

    Whether a record is late depends only on the record, so counts do not
    depend on batch boundaries.  There is no watermark: one box with its clock
    in the future would push it ahead and lose other boxes' records, and what is
    kept between batches is only one row per hour and code.

    An hour closes, and is written to ``out_dir/published``, once a record comes in
    that was received ``lateness_hours`` or more after its end.  If records of it that
    were received in time come later, its new counts are published again.  Returns the
    two queries (counts, late).
    """
    late = is_late(F.col("event_ts"), F.col("secondary_ts"), lateness_hours + 1)
    late_q = _start(events.where(late).writeStream.format("parquet")
                    .option("path", f"{out_dir}/late").option("checkpointLocation", f"{checkpoint}/late"),
                    trigger)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        counts = (df.where(F.col("event_ts").isNotNull()).groupBy(hour_start(F.col("event_ts")).alias("window_start"), "event_code")
                  .agg(F.count_if(~late).alias("n_events"), F.max(receive_hour(F.col("secondary_ts"))).alias("received")))
        _add_hours(counts, ["window_start", "event_code"], out_dir, batch_id, lateness_hours)

    writer = events.writeStream.option("checkpointLocation", f"{checkpoint}/counts").foreachBatch(each_batch)
    return [_start(writer, trigger), late_q]


def read_hourly_event_counts(spark: SparkSession, out_dir: str, closed_only: bool = False) -> DataFrame:
    """The latest counts of the closed hours and, unless ``closed_only``, of those still open."""
    return _latest_hours(spark, out_dir, "window_start timestamp_ntz, event_code int, n_events bigint",
                         ["window_start", "event_code"], ["n_events"], closed_only)


def late_arrivals_stream(events: DataFrame, out_dir: str, checkpoint: str, lateness_hours: int = 2,
                         trigger: dict | None = None) -> StreamingQuery:
    """Records and late records per receive hour and event code, published hour by hour.

    An hour closes, and is written to ``out_dir/published``, once a record comes in
    whose receive hour lies ``lateness_hours`` after its end.  If more of its records
    come later, its new totals are published again.
    """
    late = is_late(F.col("event_ts"), F.col("secondary_ts"), lateness_hours)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        counts = (df.groupBy(receive_hour(F.col("secondary_ts")).alias("receive_hour"), "event_code")
                  .agg(F.count("*").alias("n_events"), F.count_if(late).alias("n_late")))
        _add_hours(counts.withColumn("received", F.col("receive_hour")), ["receive_hour", "event_code"], out_dir, batch_id, lateness_hours)

    writer = events.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each_batch)
    return _start(writer, trigger)


def read_late_arrivals(spark: SparkSession, out_dir: str, input_ended: bool = False) -> DataFrame:
    """The published hours with their latest totals; at the end of the input the open hours too."""
    return _latest_hours(spark, out_dir, "receive_hour timestamp_ntz, event_code int, n_events bigint, n_late bigint",
                         ["receive_hour", "event_code"], ["n_events", "n_late"], closed_only=not input_ended)


_SESSIONS = "device_id string, start_us bigint, end_us bigint, n_events bigint, closed boolean"


def _merge_sessions(parts: DataFrame, gap_us: int) -> DataFrame:
    """Join parts of a device's sessions that lie at most ``gap_us`` apart.

    ``parts`` are sessions of earlier micro-batches (``batch_id``) and new stretches of
    activity (no ``batch_id``).  Sessions only grow, so an older version of one lies
    within the newest, which alone is counted.  ``closed`` stays true for a session
    whose parts all were.
    """
    order = Window.partitionBy("device_id").orderBy("start_us", F.desc("end_us"), F.desc("batch_id"))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    old_end = F.when(F.col("batch_id").isNotNull(), F.col("end_us"))
    replaced = F.coalesce(old_end.isNotNull() & (F.col("start_us") <= F.max(old_end).over(before)), F.lit(False))
    first = F.coalesce(F.col("start_us") - F.max("end_us").over(before) > gap_us, F.lit(True))
    return (parts.withColumn("replaced", replaced).withColumn("first", first.cast("int"))
            .withColumn("session", F.sum("first").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("device_id", "session")
            .agg(F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us"),
                 F.sum(F.when(~F.col("replaced"), F.col("n_events"))).alias("n_events"), F.bool_and("closed").alias("closed"))
            .drop("session"))


def _sessions_after(spark: SparkSession, out_dir: str, last: int | Column) -> DataFrame:
    """All versions of the sessions closed by batch ``last``, and the sessions it left open."""
    written = read_batches(spark, f"{out_dir}/sessions", _SESSIONS)
    return written.where((F.col("batch_id") == last) | (F.col("closed") & (F.col("batch_id") < last)))


def sessions_stream(events: DataFrame, out_dir: str, checkpoint: str, gap_minutes: int = 30,
                    lateness_hours: int = 2,
                    trigger: dict | None = None) -> list[StreamingQuery]:
    """Per-device sessions (events at most ``gap_minutes`` apart), with
    records received ``lateness_hours`` or more after their event hour set
    aside in ``out_dir/late``.

    A session closes once a record comes in that was received ``lateness_hours`` or more
    after the hour in which its next event could have been.  It is written to
    ``out_dir/sessions`` when it closes and again if later records change it; open
    sessions are written with every micro-batch.  No watermark drops closed ones, so a
    record that fills an old gap still joins its sessions and one clock in the future
    costs no other record.  Events are first counted per device and stretch of
    ``gap_minutes``, which no session is cut by, so a busy device is no heavier to merge
    than the hours it was on.  Returns the two queries (sessions, late).
    """
    gap_us, hour_us = gap_minutes * 60 * 1_000_000, 3600 * 1_000_000
    late = is_late(F.col("event_ts"), F.col("secondary_ts"), lateness_hours)
    late_q = _start(events.where(late).writeStream.format("parquet")
                    .option("path", f"{out_dir}/late").option("checkpointLocation", f"{checkpoint}/late"),
                    trigger)

    def each_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        received = df.select(epoch_micros(receive_hour(F.col("secondary_ts"))).alias("received"))
        if batch_id:
            received = received.unionByName(spark.read.schema("received bigint").parquet(_batch_path(f"{out_dir}/clock", batch_id - 1)))
        write_batch(received.agg(F.max("received").alias("received")), f"{out_dir}/clock", batch_id)
        newest = spark.read.schema("received bigint").parquet(_batch_path(f"{out_dir}/clock", batch_id)).agg(F.max("received")).scalar()

        us = F.col("us")
        new = (df.where(~late & F.col("event_ts").isNotNull()).select("device_id", epoch_micros(F.col("event_ts")).alias("us"))
               .groupBy("device_id", (us - F.pmod(us, F.lit(max(gap_us, 1)))).alias("stretch"))
               .agg(F.min("us").alias("start_us"), F.max("us").alias("end_us"), F.count("*").alias("n_events"))
               .drop("stretch").withColumns({"closed": F.lit(False), "batch_id": F.lit(None).cast("int")}))
        sessions = _merge_sessions(new.unionByName(_sessions_after(spark, out_dir, batch_id - 1)), gap_us)
        could_go_on = F.col("end_us") + gap_us
        closes = could_go_on - F.pmod(could_go_on, F.lit(hour_us)) + lateness_hours * hour_us
        write_batch(sessions.where(~F.col("closed")).withColumn("closed", F.coalesce(closes <= newest, F.lit(False))),
                    f"{out_dir}/sessions", batch_id)

    writer = events.writeStream.option("checkpointLocation", f"{checkpoint}/sessions").foreachBatch(each_batch)
    return [_start(writer, trigger), late_q]


def read_sessions(spark: SparkSession, out_dir: str, closed_only: bool = False) -> DataFrame:
    """The closed sessions as last written and, unless ``closed_only``, those still open."""
    written = read_batches(spark, f"{out_dir}/sessions", _SESSIONS)
    known = written.where("closed") if closed_only else _sessions_after(spark, out_dir, written.agg(F.max("batch_id")).scalar())
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return _merge_sessions(known, gap_us=0).select(
        "device_id", F.timestamp_add("MICROSECOND", F.col("start_us"), epoch).alias("session_start"),
        F.timestamp_add("MICROSECOND", F.col("end_us"), epoch).alias("session_end"), "n_events")
