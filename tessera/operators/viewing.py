"""How long viewers stay on channels, and how many watch at the same time.

A *stay* is a maximal run of a set-top box's tuning events on one channel.  It
lasts from its first event to the box's next event on another channel; a box's last
stay has no end and is left out.

Boxes and channels may be very uneven.  Stays are found inside (box, hour)
partitions and joined across hours by one summary row per box and hour; audiences
are summed up inside (channel, hour) partitions in the same way; and medians are
narrowed down by counting, without sorting a channel's stays in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.stb import TUNING, epoch_micros, features
from tessera.operators.stb_sql import READABLE, attr, integer
from tessera.sources.sinks import stored

HOUR = 3600 * 1_000_000


def stays(log: DataFrame) -> DataFrame:
    """``device_id, channel_number, start_us, end_us`` of every finished stay, times in microseconds."""
    tunings = stored(features(log, [TUNING]).where("channel_number is not null").select(
        "device_id", "channel_number", epoch_micros(F.col("event_ts")).alias("us")).withColumn("hour", F.floor(F.col("us") / HOUR)),
        "tunings")
    by_hour = Window.partitionBy("device_id").orderBy("hour")
    in_hour = Window.partitionBy("device_id", "hour").orderBy("us", "channel_number")

    last = tunings.groupBy("device_id", "hour").agg(F.max(F.struct("us", "channel_number"))["channel_number"].alias("last"))
    before = last.select("device_id", "hour", F.lag("last").over(by_hour).alias("channel_before"))
    previous = F.coalesce(F.lag("channel_number").over(in_hour), "channel_before")
    starts = stored(tunings.join(before, ["device_id", "hour"]).withColumn("previous", previous)
                    .where(~F.col("previous").eqNullSafe(F.col("channel_number"))).drop("previous", "channel_before"), "stay_starts")

    first = starts.groupBy("device_id", "hour").agg(F.min("us").alias("first"))
    after = first.select("device_id", "hour", F.lead("first").over(by_hour).alias("start_after"))
    return (starts.join(after, ["device_id", "hour"])
            .withColumn("end_us", F.coalesce(F.lead("us").over(in_hour), "start_after"))
            .where("end_us is not null").select("device_id", "channel_number", F.col("us").alias("start_us"), "end_us"))


def medians(values: DataFrame, key: str, value: str, bits: int = 14) -> DataFrame:
    """``key, median``: the exact median of non-negative whole numbers per key, the middle two averaged.

    Each round counts values by their next ``bits`` bits and keeps only the slice
    that holds a middle value, so no task sees more than ``2 ** bits`` rows of a key.
    ``values`` should be a stored table, as every round reads it.
    """
    greatest = values.agg(F.max(value)).first()[0] or 0
    shift = -(-max(greatest.bit_length(), 1) // bits) * bits
    middle = F.explode(F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2)))
    sought = (values.groupBy(key).agg(F.count("*").alias("n"))
              .select(key, middle.alias("rank"), F.lit(0).cast("long").alias("slice")))
    while shift:
        shift -= bits
        digits = values.select(key, F.shiftright(value, shift + bits).alias("slice"), F.shiftright(value, shift).alias("digit"))
        counted = (digits.join(sought.select(key, "slice").distinct(), [key, "slice"], "left_semi")
                   .groupBy(key, "slice", "digit").agg(F.count("*").alias("n")))
        order = Window.partitionBy(key, "slice").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
        reached = counted.withColumn("reached", F.sum("n").over(order))
        sought = stored(sought.join(reached, [key, "slice"]).where("rank < reached and rank >= reached - n")
                        .select(key, (F.col("rank") - F.col("reached") + F.col("n")).alias("rank"), F.col("digit").alias("slice")),
                        "median_slices")
    return sought.groupBy(key).agg(F.avg("slice").alias("median"))


def channel_dwell_time(log: DataFrame) -> DataFrame:
    """Per channel: finished stays, their total and their exact median length in seconds."""
    lengths = stored(stays(log).select("channel_number", (F.col("end_us") - F.col("start_us")).alias("us")), "stay_lengths")
    totals = lengths.groupBy("channel_number").agg(F.count("*").alias("n_stays"), (F.sum("us") / 1e6).alias("total_secs"))
    return totals.join(medians(lengths, "channel_number", "us"), "channel_number").select(
        "channel_number", "n_stays", "total_secs", (F.col("median") / 1e6).alias("median_secs"))


def channel_peak_audience(log: DataFrame) -> DataFrame:
    """Per channel: the most boxes on it at one moment, and the first such moment.

    A box that leaves at the moment another arrives is not counted with it.
    """
    stay = stays(log).where("end_us > start_us")
    moves = stay.select("channel_number", F.inline(F.array(
        F.struct(F.col("start_us").alias("us"), F.lit(1).alias("change")), F.struct(F.col("end_us").alias("us"), F.lit(-1).alias("change")))))
    changes = stored(moves.groupBy("channel_number", "us").agg(F.sum("change").alias("change"))
                     .withColumn("hour", F.floor(F.col("us") / HOUR)), "audience_changes")
    by_hour = Window.partitionBy("channel_number").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (changes.groupBy("channel_number", "hour").agg(F.sum("change").alias("change"))
               .select("channel_number", "hour", F.coalesce(F.sum("change").over(by_hour), F.lit(0)).alias("carried")))
    in_hour = Window.partitionBy("channel_number", "hour").orderBy("us").rowsBetween(Window.unboundedPreceding, 0)
    audience = changes.join(carried, ["channel_number", "hour"]).select(
        "channel_number", "us", (F.col("carried") + F.sum("change").over(in_hour)).alias("n"))
    peak = audience.groupBy("channel_number").agg(F.min(F.struct((-F.col("n")).alias("minus_n"), "us")).alias("peak"))
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return peak.select("channel_number", (-F.col("peak.minus_n")).alias("peak_devices"),
                       F.timestamp_add("MICROSECOND", F.col("peak.us"), epoch).alias("peak_ts"))


_STAYS = f"""
WITH tunings AS (
  SELECT device_id, event_ts, {integer(attr('ChannelNumber'))} AS ch
  FROM stb_events WHERE event_code = 100 AND {READABLE}),
starts AS (
  SELECT * FROM (SELECT *, lag(ch) OVER (PARTITION BY device_id ORDER BY event_ts, ch) AS previous FROM tunings WHERE ch IS NOT NULL)
  WHERE previous IS DISTINCT FROM ch),
stays AS (
  SELECT * FROM (SELECT device_id, ch, event_ts AS start_ts,
                        lead(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts, ch) AS end_ts FROM starts)
  WHERE end_ts IS NOT NULL)
"""

CHANNEL_DWELL_TIME_SQL = _STAYS + """
SELECT ch AS channel_number, count(*) AS n_stays, sum(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS total_secs,
       median(epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS median_secs
FROM stays GROUP BY ch
"""

CHANNEL_PEAK_AUDIENCE_SQL = _STAYS + """
, moves AS (
  SELECT ch, start_ts AS ts, 1 AS change FROM stays WHERE end_ts > start_ts
  UNION ALL SELECT ch, end_ts, -1 FROM stays WHERE end_ts > start_ts),
audience AS (
  SELECT ch, ts, sum(sum(change)) OVER (PARTITION BY ch ORDER BY ts) AS n FROM moves GROUP BY ch, ts)
SELECT ch AS channel_number, CAST(n AS BIGINT) AS peak_devices, ts AS peak_ts
FROM audience QUALIFY row_number() OVER (PARTITION BY ch ORDER BY n DESC, ts) = 1
"""
