"""Set-top-box log figures: viewing, power, offers, recordings and activity.

Functions take the seven-column event log (``tessera.sources.stb_log``).
Payload-based figures first keep the event codes they need (a filter that
reaches the Parquet scan), then parse each remaining payload once
(``tessera.functions.payload``) and only read *readable* events.  Re-sent
records are not merged unless a function says so: every row counts.

Each ``*_SQL`` constant states the same result for DuckDB over a view named
``stb_events``; payloads are read there with regular expressions, an
independent route from Spark's XML parser.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.fields import int_or_null
from tessera.functions.payload import (
    attr, attr_nonempty, decimal_or_null, has_attr, parse_payload)
from tessera.operators.ranking import pct, sorted_desc, top_k
from tessera.sources.sinks import stored
from tessera.sources.stb_log import COLUMNS

TUNING = 100
POWER = 101
OFFERS = [102, 113]
REMOTE_KEYS = 107
RECORDINGS = [115, 118]
RECORDING_DONE = 118
DISK = 0
LIVE_CHANNEL_TYPE = "LiveTVMediaChannel"
KPI_CODES = sorted({TUNING, POWER, REMOTE_KEYS, DISK, *OFFERS, *RECORDINGS})


def readable_events(log: DataFrame, codes: list[int] | None = None, keep_unreadable: bool = False) -> DataFrame:
    """Events of the given codes whose payload is readable, with ``attrs``; others too if asked for."""
    if codes is not None:
        log = log.where(F.col("event_code").isin(list(codes)))
    return parse_payload(log, keep_unreadable=keep_unreadable)


def features(log: DataFrame, codes: list[int] | None = None, keep_unreadable: bool = False) -> DataFrame:
    """Readable events with every payload value the figures use, typed.

    With ``keep_unreadable`` the other events stay too, without values and marked by
    ``readable``.  Unused columns cost nothing: Catalyst prunes their expressions.
    """
    ev = readable_events(log, codes, keep_unreadable)
    return ev.select(
        *COLUMNS, *(["readable"] if keep_unreadable else []),
        int_or_null(attr("Duration")).alias("duration"),
        int_or_null(attr("ChannelNumber")).alias("channel_number"),
        attr("ChannelType").alias("channel_type"),
        attr("PowerState").alias("power_state"),
        attr("OfferId").alias("offer_id"),
        decimal_or_null(attr_nonempty("Price")).alias("price"),
        attr("ButtonName").alias("button_name"),
        attr("ProgramId").alias("program_id"),
        int_or_null(attr_nonempty("DurationSecs")).alias("duration_secs"),
        int_or_null(attr("DurationSecs")).alias("duration_secs_last"),
        attr("Frequency").alias("frequency"),
        F.filter(F.col("attrs"), lambda a: a.getField("name") == F.lit("Frequency"))
        .alias("frequency_attrs"),
        int_or_null(attr("BadBlocks")).alias("bad_blocks"),
        has_attr("BadBlocks").alias("has_bad_blocks"),
    )


# --------------------------------------------------------------------------
# Figures computed from the feature table
# --------------------------------------------------------------------------

def top_devices_from(f: DataFrame, k: int = 5) -> DataFrame:
    per_device = (f.where((F.col("event_code") == TUNING) & F.col("duration").isNotNull())
                  .groupBy("device_id").agg(F.max("duration").alias("max_duration")))
    return top_k(per_device, "max_duration", ["device_id"], k)


def top_channels_from(f: DataFrame, k: int = 5) -> DataFrame:
    per_channel = (f.where((F.col("event_code") == TUNING) & F.col("duration").isNotNull()
                           & F.col("channel_number").isNotNull())
                   .groupBy("channel_number").agg(F.max("duration").alias("max_duration")))
    return top_k(per_channel, "max_duration", ["channel_number"], k)


def live_channel_count_from(f: DataFrame, channel_type: str = LIVE_CHANNEL_TYPE) -> DataFrame:
    return (f.where(F.col("event_code") == TUNING)
            .agg(F.count_if(F.col("channel_type") == channel_type).alias("n_events")))


def power_state_counts_from(f: DataFrame) -> DataFrame:
    return (f.where(F.col("event_code") == POWER)
            .agg(F.count_if(F.col("power_state") == "ON").alias("n_on"),
                 F.count_if(F.col("power_state") == "OFF").alias("n_off")))


def max_price_by_offer_from(f: DataFrame) -> DataFrame:
    per_offer = (f.where(F.col("event_code").isin(OFFERS))
                 .groupBy(F.coalesce(F.col("offer_id"), F.lit("")).alias("offer_id"))
                 .agg(F.max(F.coalesce(F.col("price"), F.lit(0.0))).alias("max_price")))
    return sorted_desc(per_offer, "max_price", ["offer_id"])


def duration_range_from(f: DataFrame) -> DataFrame:
    d = F.coalesce(F.col("duration_secs_last"), F.lit(0).cast("bigint"))
    return (f.where(F.col("event_code") == RECORDING_DONE)
            .agg(F.min(d).alias("min_secs"), F.max(d).alias("max_secs")))


def bad_block_count_from(f: DataFrame) -> DataFrame:
    return f.where(F.col("event_code") == DISK).agg(F.count_if("has_bad_blocks").alias("n_events"))


def _sorted_list_from_counts(value: Column, count: Column) -> Column:
    """Rebuild a sorted list with repeats from (value, count) pairs.

    Lists are assembled from per-value counts: the shuffle carries one row
    per distinct value of a group instead of one row per event, so a hot
    group does not move its whole event stream to one task.
    """
    pairs = F.sort_array(F.collect_list(F.struct(value.alias("v"), count.alias("n"))))
    return F.flatten(F.transform(pairs, lambda p: F.array_repeat(p.getField("v"),
                                                                   p.getField("n").cast("int"))))


def buttons_by_device_from(f: DataFrame) -> DataFrame:
    counts = (f.where(F.col("event_code") == REMOTE_KEYS)
              .groupBy("device_id", F.coalesce(F.col("button_name"), F.lit("")).alias("b"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("device_id").agg(_sorted_list_from_counts(F.col("b"), F.col("n"))
                                           .alias("buttons"))


def durations_by_program_from(f: DataFrame) -> DataFrame:
    counts = (f.where(F.col("event_code").isin(RECORDINGS))
              .groupBy(F.coalesce(F.col("program_id"), F.lit("")).alias("program_id"),
                       F.coalesce(F.col("duration_secs"), F.lit(0).cast("bigint")).alias("d"))
              .agg(F.count(F.lit(1)).alias("n")))
    return counts.groupBy("program_id").agg(_sorted_list_from_counts(F.col("d"), F.col("n"))
                                            .alias("durations"))


def frequency_count_from(f: DataFrame, frequency: str = "Once") -> DataFrame:
    match = F.exists(F.col("frequency_attrs"), lambda a: a.getField("value") == F.lit(frequency))
    return (f.where(F.col("event_code").isin(RECORDINGS) & match)
            .groupBy(F.lit(frequency).alias("frequency")).agg(F.count(F.lit(1)).alias("n_events")))


# --------------------------------------------------------------------------
# The same figures over a raw log
# --------------------------------------------------------------------------

def top_devices(log: DataFrame, k: int = 5) -> DataFrame:
    """The k devices with the longest single tuning duration (not a total)."""
    return top_devices_from(features(log, [TUNING]), k)


def top_channels(log: DataFrame, k: int = 5) -> DataFrame:
    """The k integer channel numbers with the longest single tuning duration."""
    return top_channels_from(features(log, [TUNING]), k)


def live_channel_count(log: DataFrame, channel_type: str = LIVE_CHANNEL_TYPE) -> DataFrame:
    """Tuning events whose channel type is exactly ``channel_type``."""
    return live_channel_count_from(features(log, [TUNING]), channel_type)


def power_state_counts(log: DataFrame) -> DataFrame:
    """Power events whose state is exactly ``ON`` and exactly ``OFF``."""
    return power_state_counts_from(features(log, [POWER]))


def max_price_by_offer(log: DataFrame) -> DataFrame:
    """Highest price per offer id (absent id is ``''``, absent price 0)."""
    return max_price_by_offer_from(features(log, OFFERS))


def duration_range(log: DataFrame) -> DataFrame:
    """Smallest and largest recording duration of code-118 events (absent is 0)."""
    return duration_range_from(features(log, [RECORDING_DONE]))


def bad_block_count(log: DataFrame) -> DataFrame:
    """Disk events that carry a ``BadBlocks`` attribute, whatever its value."""
    return bad_block_count_from(features(log, [DISK]))


def buttons_by_device(log: DataFrame) -> DataFrame:
    """Each device's remote-control buttons, one per event, sorted."""
    return buttons_by_device_from(features(log, [REMOTE_KEYS]))


def durations_by_program(log: DataFrame) -> DataFrame:
    """Each programme's recording durations, one per event, sorted."""
    return durations_by_program_from(features(log, RECORDINGS))


def frequency_count(log: DataFrame, frequency: str = "Once") -> DataFrame:
    """Recording events with some ``Frequency`` exactly ``frequency``; no row if none."""
    return frequency_count_from(features(log, RECORDINGS), frequency)


# --------------------------------------------------------------------------
# Further figures
# --------------------------------------------------------------------------

def program_total_duration(log: DataFrame) -> DataFrame:
    """Recordings and total recorded seconds per programme."""
    f = features(log, RECORDINGS)
    return (f.groupBy(F.coalesce(F.col("program_id"), F.lit("")).alias("program_id"))
            .agg(F.count(F.lit(1)).alias("n_recordings"), F.sum("duration_secs").alias("total_secs")))


def button_frequency(log: DataFrame) -> DataFrame:
    """Presses and distinct devices per button name."""
    f = features(log, [REMOTE_KEYS]).where(F.col("button_name").isNotNull())
    return (f.groupBy(F.col("button_name"))
            .agg(F.count(F.lit(1)).alias("n_presses"), F.count_distinct("device_id").alias("n_devices")))


def top_programs(log: DataFrame, k: int = 10) -> DataFrame:
    """The k programmes with the most recording events."""
    per_program = (features(log, RECORDINGS).where(F.col("program_id").isNotNull())
                   .groupBy("program_id").agg(F.count(F.lit(1)).alias("n_recordings")))
    return top_k(per_program, "n_recordings", ["program_id"], k)


def live_share_by_day(log: DataFrame, channel_type: str = LIVE_CHANNEL_TYPE) -> DataFrame:
    """Daily tuning events, live-channel events and their percentage."""
    f = features(log, [TUNING])
    return (f.groupBy(F.to_date("event_ts").alias("view_date"))
            .agg(F.count(F.lit(1)).alias("n_tunes"),
                 F.count_if(F.col("channel_type") == channel_type).alias("n_live"))
            .withColumn("live_pct", pct(F.col("n_live"), F.col("n_tunes"))))


def device_daily_viewing(log: DataFrame) -> DataFrame:
    """Per device and day: tuning events, total duration, distinct channels."""
    f = features(log, [TUNING])
    return (f.groupBy("device_id", F.to_date("event_ts").alias("view_date"))
            .agg(F.count(F.lit(1)).alias("n_tunes"), F.sum("duration").alias("total_duration"),
                 F.count_distinct("channel_number").alias("n_channels")))


def channel_hourly_audience(log: DataFrame) -> DataFrame:
    """Distinct devices and tuning events per channel and hour."""
    f = features(log, [TUNING]).where(F.col("channel_number").isNotNull())
    return (f.groupBy("channel_number", hour_start(F.col("event_ts")).alias("hour_start"))
            .agg(F.count_distinct("device_id").alias("n_devices"), F.count(F.lit(1)).alias("n_events")))


def offer_price_stats(log: DataFrame) -> DataFrame:
    """Per offer: events, priced events and min / max / mean price."""
    f = features(log, OFFERS)
    return (f.groupBy(F.coalesce(F.col("offer_id"), F.lit("")).alias("offer_id"))
            .agg(F.count(F.lit(1)).alias("n_events"), F.count("price").alias("n_priced"),
                 F.min("price").alias("min_price"), F.max("price").alias("max_price"),
                 F.avg("price").alias("avg_price")))


def approx_devices_per_channel(log: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct devices per channel from mergeable HLL sketches."""
    f = features(log, [TUNING]).where(F.col("channel_number").isNotNull())
    return f.groupBy("channel_number").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("device_id", lg_config_k)).alias("n_devices_est"))


def duration_quantiles_by_channel(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per channel: events and approximate median and 90th percentile duration.

    ``percentile_approx`` keeps a bounded summary per group and task; the
    returned values are actual durations within ``n / accuracy`` ranks.
    """
    f = features(log, [TUNING]).where(F.col("channel_number").isNotNull()
                                     & F.col("duration").isNotNull())
    q = F.percentile_approx("duration", [0.5, 0.9], accuracy)
    return (f.groupBy("channel_number").agg(F.count(F.lit(1)).alias("n_events"), q.alias("q"))
            .select("channel_number", "n_events", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def attribute_catalog(log: DataFrame) -> DataFrame:
    """Per event code and attribute name: events carrying it, values, empty values.

    An event is counted once per name through the first child of that name,
    so no event identity or per-event shuffle is needed.
    """
    ev = readable_events(log)
    exploded = ev.select("event_code", "attrs", F.posexplode("attrs").alias("pos", "a"))
    name = F.col("a").getField("name")
    value = F.col("a").getField("value")
    first_named = F.array_position(F.transform("attrs", lambda x: x.getField("name")), name) \
        == F.col("pos") + 1
    first_null = F.array_position(F.transform("attrs", lambda x: x.getField("name").isNull()),
                                  F.lit(True)) == F.col("pos") + 1
    is_first = F.when(name.isNull(), first_null).otherwise(first_named)
    return (exploded.groupBy("event_code", name.alias("name"))
            .agg(F.count_if(is_first).alias("n_events"), F.count(F.lit(1)).alias("n_values"),
                 F.count_if(value.isNull() | (value == "")).alias("n_empty")))


def explode_attributes(log: DataFrame) -> DataFrame:
    """One row per payload attribute of each readable event, with position."""
    ev = readable_events(log)
    return ev.select(*COLUMNS, F.posexplode("attrs").alias("pos", "a")).select(
        *COLUMNS, F.col("pos").cast("int"), F.col("a").getField("name").alias("name"),
        F.col("a").getField("value").alias("value"))


def extract_attributes(log: DataFrame) -> DataFrame:
    """One row per readable event with the attributes the figures read, typed."""
    return features(log).select(
        *COLUMNS, "duration", "channel_number", "channel_type", "power_state", "offer_id",
        "price", "button_name", "program_id", "duration_secs", "frequency", "bad_blocks")


# --------------------------------------------------------------------------
# Whole-log activity (no payload needed)
# --------------------------------------------------------------------------

def device_summary(log: DataFrame) -> DataFrame:
    """Per device: first and last event time, events, active days, event codes."""
    return (log.groupBy("device_id")
            .agg(F.min("event_ts").alias("first_ts"), F.max("event_ts").alias("last_ts"),
                 F.count(F.lit(1)).alias("n_events"),
                 F.count_distinct(F.to_date("event_ts")).alias("n_active_days"),
                 F.count_distinct("event_code").alias("n_codes")))


def device_retention(log: DataFrame) -> DataFrame:
    """Per day on which boxes were first seen, and per day since then: how many of them were active."""
    days = log.groupBy("device_id", F.to_date("event_ts").alias("active_date")).agg(F.lit(1).alias("one"))
    first = F.min("active_date").over(Window.partitionBy("device_id"))  # at most one row per box and day
    active = (days.withColumn("cohort_date", first)
              .groupBy("cohort_date", F.date_diff("active_date", "cohort_date").alias("day_number"))
              .agg(F.count("*").alias("n_devices")))
    whole = F.max(F.when(F.col("day_number") == 0, F.col("n_devices"))).over(Window.partitionBy("cohort_date"))
    return active.withColumn("retention_pct", pct(F.col("n_devices"), whole))


def disk_wear(log: DataFrame) -> DataFrame:
    """Per device: reports of bad disk blocks, the latest number, and how many are added a day.

    The rate is the slope of the least-squares line through the reports, NULL if all
    are of one moment.  Re-sent records count once.
    """
    reports = stored(features(log, [DISK]).where("bad_blocks is not null").select("device_id", "event_ts", "payload", "bad_blocks").distinct()
                     .select("device_id", "bad_blocks", epoch_micros(F.col("event_ts")).alias("us")), "disk_reports")
    first = reports.groupBy("device_id").agg(F.min("us").alias("first_us"))  # small times keep their fractions exact
    days = (F.col("us") - F.col("first_us")) / 86_400e6
    slope = F.regr_slope(F.col("bad_blocks").cast("double"), days)
    return (reports.join(first, "device_id").groupBy("device_id")
            .agg(F.count("*").alias("n_reports"), F.max(F.struct("us", "bad_blocks"))["bad_blocks"].alias("latest_bad_blocks"), slope.alias("slope"))
            .select("device_id", "n_reports", "latest_bad_blocks",
                    F.when(F.abs("slope") <= 1e-6, 0.0).otherwise(F.col("slope")).alias("blocks_per_day")))


def server_hourly_load(log: DataFrame) -> DataFrame:
    """Records and distinct devices per collecting server and receive hour."""
    return (log.groupBy("server_id", "secondary_ts")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("device_id").alias("n_devices")))


def event_code_mix(log: DataFrame) -> DataFrame:
    """Per day, server and event code: events and distinct devices."""
    return (log.groupBy(F.to_date("event_ts").alias("event_date"), "server_id", "event_code")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_distinct("device_id").alias("n_devices")))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a TIMESTAMP_NTZ, independent of time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_diff("MICROSECOND", epoch, ts)


def hour_start(ts: Column) -> Column:
    """A TIMESTAMP_NTZ truncated to its clock hour, staying TIMESTAMP_NTZ."""
    hour_us = 3600 * 1_000_000
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", F.floor(epoch_micros(ts) / hour_us) * hour_us, epoch)


def receive_hour(secondary_ts: Column) -> Column:
    """The ``yyyyMMddHH`` receive hour as a timestamp; NULL when not a real hour."""
    s = secondary_ts
    text = F.concat(F.substr(s, F.lit(1), F.lit(4)), F.lit("-"), F.substr(s, F.lit(5), F.lit(2)),
                    F.lit("-"), F.substr(s, F.lit(7), F.lit(2)), F.lit(" "),
                    F.substr(s, F.lit(9), F.lit(2)), F.lit(":00:00"))
    return F.when(s.rlike(r"^[0-9]{10}\z"), text.try_cast("timestamp_ntz"))


def late_arrivals(log: DataFrame, lateness_hours: int = 2) -> DataFrame:
    """Per event code: records, records received at least ``lateness_hours``
    after their event hour, and records with an unreadable receive hour."""
    r = receive_hour(F.col("secondary_ts"))
    e = hour_start(F.col("event_ts"))
    late = r >= F.timestamp_add("HOUR", F.lit(lateness_hours), e)
    return (log.groupBy("event_code")
            .agg(F.count(F.lit(1)).alias("n_events"), F.count_if(F.coalesce(late, F.lit(False))).alias("n_late"),
                 F.count_if(r.isNull()).alias("n_unparsed")))


def latest_power_state(log: DataFrame) -> DataFrame:
    """Each device's most recent power state (latest event time, then larger
    receive hour, then larger state text)."""
    f = features(log, [POWER]).where(F.col("power_state").isNotNull())
    return latest_power_state_of(f)


def latest_power_state_of(states: DataFrame) -> DataFrame:
    """Reduce (device_id, event_ts, secondary_ts, power_state) rows to the
    winning state per device.  ``max`` over a struct is an ordinary partial
    aggregate, so a very active device does not gather its rows in one task."""
    best = F.max(F.struct("event_ts", "secondary_ts", "power_state")).alias("best")
    return (states.groupBy("device_id").agg(best)
            .select("device_id", F.col("best.power_state").alias("power_state"),
                    F.col("best.event_ts").alias("state_ts")))


def dedup_events(log: DataFrame) -> DataFrame:
    """One row per event (device, code, time and payload equal): the copy with
    the smallest receive hour, then server id, then request type."""
    key = ["device_id", "event_code", "event_ts", "payload"]
    best = F.min(F.struct("secondary_ts", "server_id", "request_type")).alias("best")
    return (log.groupBy(*key).agg(best)
            .select(F.col("best.server_id").alias("server_id"),
                    F.col("best.request_type").alias("request_type"),
                    "event_code", "event_ts", "payload", "device_id",
                    F.col("best.secondary_ts").alias("secondary_ts")))


def split_by_payload(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, quarantine)``: events with a readable payload and the rest,
    each input row exactly once, seven columns unchanged."""
    marked = parse_payload(log, keep_unreadable=True).select(*COLUMNS, "readable")
    return (marked.where("readable").select(*COLUMNS),
            marked.where(~F.col("readable")).select(*COLUMNS))


def event_sample(log: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """A reproducible sample of about ``fraction`` of the records of every
    event code.

    Membership is decided by a seeded hash of the whole record, so each code
    is sampled at the same rate, the sample does not depend on partitioning
    or retries, and no per-code fractions have to be gathered first.
    """
    buckets = 1_000_000
    h = F.pmod(F.xxhash64(F.lit(seed), *COLUMNS), F.lit(buckets))
    return log.where(h < F.lit(int(round(fraction * buckets))))


# --------------------------------------------------------------------------
# Ordered per-device figures: channel switches and sessions
# --------------------------------------------------------------------------



def channel_switches(log: DataFrame, bucket_minutes: int = 60) -> DataFrame:
    """Counts of switches between consecutive tuning events of each device.

    Events are ordered per device by time, then channel.  To keep a very
    active device from landing in one task, the order is evaluated inside
    (device, time bucket) partitions; the first event of each bucket is
    paired with the last event of the device's previous non-empty bucket,
    taken from a small per-bucket summary (at most one row per device and
    bucket).
    """
    f = (features(log, [TUNING]).where(F.col("channel_number").isNotNull())
         .select("device_id", "event_ts", "channel_number",
                 F.floor(epoch_micros(F.col("event_ts"))
                         / F.lit(bucket_minutes * 60 * 1_000_000)).alias("bucket")))
    w = Window.partitionBy("device_id", "bucket").orderBy("event_ts", "channel_number")
    inner = (f.withColumn("prev", F.lag("channel_number").over(w))
             .where(F.col("prev").isNotNull() & (F.col("prev") != F.col("channel_number")))
             .select(F.col("prev").alias("from_channel"), F.col("channel_number").alias("to_channel")))
    ends = (f.groupBy("device_id", "bucket")
            .agg(F.min(F.struct("event_ts", "channel_number")).alias("first"),
                 F.max(F.struct("event_ts", "channel_number")).alias("last")))
    wb = Window.partitionBy("device_id").orderBy("bucket")
    across = (ends.withColumn("prev_last", F.lag("last").over(wb))
              .select(F.col("prev_last.channel_number").alias("from_channel"),
                      F.col("first.channel_number").alias("to_channel"))
              .where(F.col("from_channel").isNotNull() & (F.col("from_channel") != F.col("to_channel"))))
    return (inner.unionByName(across).groupBy("from_channel", "to_channel")
            .agg(F.count(F.lit(1)).alias("n_switches")))


def sessions(events: DataFrame, gap_minutes: int = 30, bucket_minutes: int = 60) -> DataFrame:
    """Activity sessions per device: maximal runs of events each at most
    ``gap_minutes`` after the previous one.

    Two phases keep a very active device from becoming one huge task:
    sessions are first cut inside (device, time bucket) partitions, then the
    per-bucket pieces are chained.  A bucket of ``bucket_minutes`` holds at
    most ``bucket_minutes / gap_minutes + 1`` pieces, so the second phase
    works on a table whose size does not depend on event volume.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    us = epoch_micros(F.col("event_ts"))
    e = events.select("device_id", "event_ts", us.alias("us"),
                      F.floor(us / F.lit(bucket_minutes * 60 * 1_000_000)).alias("bucket"))
    w = Window.partitionBy("device_id", "bucket").orderBy("us")
    starts = F.coalesce((F.col("us") - F.lag("us").over(w)) > gap_us, F.lit(True))
    pieces = (e.withColumn("start", starts.cast("int"))
              .withColumn("piece", F.sum("start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
              .groupBy("device_id", "bucket", "piece")
              .agg(F.min("us").alias("p_start"), F.max("us").alias("p_end"),
                   F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                   F.count(F.lit(1)).alias("n_events")))
    wd = Window.partitionBy("device_id").orderBy("p_start")
    new_session = F.coalesce((F.col("p_start") - F.lag("p_end").over(wd)) > gap_us, F.lit(True))
    chained = (pieces.withColumn("new", new_session.cast("int"))
               .withColumn("sid", F.sum("new").over(wd.rowsBetween(Window.unboundedPreceding, 0))))
    return (chained.groupBy("device_id", "sid")
            .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                 F.sum("n_events").alias("n_events"))
            .select("device_id", "session_start", "session_end", "n_events"))


def device_sessions(log: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions over all events of the log (every code and payload)."""
    return sessions(log, gap_minutes)
