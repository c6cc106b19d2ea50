"""Set-top-box jobs over a data folder holding ``stb_events`` and ``stb_lines``.

Every job has the signature ``job(spark, data_dir) -> DataFrame``.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import offers, preceding, recommendations, viewing
from tessera.operators import stb as ops
from tessera.session import new_output_dir
from tessera.sources.sinks import counted, write_lines
from tessera.sources.stb_log import parse_stb_lines, select_events
from tessera.sources.tables import read_table


def load_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed event log."""
    return select_events(read_table(spark, data_dir, "stb_events"))


def _simple(op):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return op(load_events(spark, data_dir))
    job.__name__ = op.__name__
    job.__doc__ = op.__doc__
    return job


top_devices = _simple(ops.top_devices)
disk_wear = _simple(ops.disk_wear)
buttons_by_channel = _simple(preceding.buttons_by_channel)
program_recommendations = _simple(recommendations.program_recommendations)
top_channels = _simple(ops.top_channels)
live_channel_count = _simple(ops.live_channel_count)
power_state_counts = _simple(ops.power_state_counts)
max_price_by_offer = _simple(ops.max_price_by_offer)
duration_range = _simple(ops.duration_range)
bad_block_count = _simple(ops.bad_block_count)
buttons_by_device = _simple(ops.buttons_by_device)
durations_by_program = _simple(ops.durations_by_program)
frequency_count = _simple(ops.frequency_count)
program_total_duration = _simple(ops.program_total_duration)
button_frequency = _simple(ops.button_frequency)
top_programs = _simple(ops.top_programs)
live_share_by_day = _simple(ops.live_share_by_day)
device_daily_viewing = _simple(ops.device_daily_viewing)
channel_hourly_audience = _simple(ops.channel_hourly_audience)
offer_price_stats = _simple(ops.offer_price_stats)
approx_devices_per_channel = _simple(ops.approx_devices_per_channel)
duration_quantiles_by_channel = _simple(ops.duration_quantiles_by_channel)
attribute_catalog = _simple(ops.attribute_catalog)
device_summary = _simple(ops.device_summary)
server_hourly_load = _simple(ops.server_hourly_load)
event_code_mix = _simple(ops.event_code_mix)
late_arrivals = _simple(ops.late_arrivals)
channel_switches = _simple(ops.channel_switches)
device_sessions = _simple(ops.device_sessions)
event_sample = _simple(ops.event_sample)
device_retention = _simple(ops.device_retention)
channel_dwell_time = _simple(viewing.channel_dwell_time)
channel_peak_audience = _simple(viewing.channel_peak_audience)


def offer_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per offer, boxes that were shown it and those that bought it within a day."""
    return offers.offer_conversion(select_events(read_table(spark, data_dir, "stb_offer_events")))


def offer_price_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each purchase of an offer, with the price that the box was last shown for it."""
    return preceding.offer_price_check(select_events(read_table(spark, data_dir, "stb_offer_events")))


def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    out = new_output_dir(spark, name)
    df.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def explode_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long attribute table (one row per payload attribute)."""
    return _write_and_read(spark, ops.explode_attributes(load_events(spark, data_dir)),
                           "stb_explode_attributes")


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide typed event table (one row per readable event)."""
    return _write_and_read(spark, ops.extract_attributes(load_events(spark, data_dir)),
                           "stb_extract_attributes")


def event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table with re-sent records removed."""
    return _write_and_read(spark, ops.dedup_events(load_events(spark, data_dir)), "stb_event_dedup")


def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events with a readable payload to the clean table; return the others."""
    clean, quarantine = ops.split_by_payload(load_events(spark, data_dir))
    out = new_output_dir(spark, "stb_payload_validation")
    clean.write.mode("errorifexists").parquet(f"{out}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw log lines, write the typed event table and the quarantine of
    malformed lines, and return the typed table."""
    events, quarantine = parse_stb_lines(read_table(spark, data_dir, "stb_lines"))
    out = new_output_dir(spark, "stb_log_ingest")
    events.write.mode("errorifexists").parquet(f"{out}/events")
    quarantine.write.mode("errorifexists").text(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/events")


def latest_power_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each device's latest power state into a keyed state table."""
    from tessera.plans.state_tables import DeviceStateTable
    table = DeviceStateTable(spark, new_output_dir(spark, "stb_device_state"))
    table.upsert(ops.features(load_events(spark, data_dir), [ops.POWER]))
    return table.read()


# Set-top-box results of the KPI report: folder name -> figure over features.
KPI_RESULTS = {
    "stb_top_devices": ops.top_devices_from,
    "stb_top_channels": ops.top_channels_from,
    "stb_live_channel_count": ops.live_channel_count_from,
    "stb_power_state_counts": ops.power_state_counts_from,
    "stb_max_price_by_offer": ops.max_price_by_offer_from,
    "stb_duration_range": ops.duration_range_from,
    "stb_bad_block_count": ops.bad_block_count_from,
    "stb_buttons_by_device": ops.buttons_by_device_from,
    "stb_durations_by_program": ops.durations_by_program_from,
    "stb_frequency_count": ops.frequency_count_from,
}


def run_kpi_report(log: DataFrame, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Write every set-top-box result as text lines into ``out_dir/<name>``.

    The log is read and its payloads parsed once: the typed feature table of
    the needed event codes is written to ``out_dir/_features`` (which also
    cuts the lineage), and every result reads that table.  An existing
    result folder is an error.  Returns one row per result with the number
    of rows written.
    """
    spark = log.sparkSession
    base = out_dir.rstrip("/")
    feats = ops.features(log, ops.KPI_CODES).drop("payload")
    feats.write.mode("errorifexists").parquet(f"{base}/_features")
    feats = spark.read.parquet(f"{base}/_features")

    def run(item):
        name, fig = item
        path = f"{base}/{name}"
        return name, counted(fig(feats), lambda df: write_lines(df, path, style="tuple"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        counts = list(pool.map(run, KPI_RESULTS.items()))
    return spark.createDataFrame(counts, "result string, n_rows bigint")


def kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All set-top-box results of the report, written to a new output folder."""
    return run_kpi_report(load_events(spark, data_dir), new_output_dir(spark, "stb_kpi_report"))


class UnreadablePayload(ValueError):
    """A payload that a strict result depends on cannot be read."""


# Event codes that each result reads.
RESULT_CODES = {
    "stb_top_devices": [ops.TUNING], "stb_top_channels": [ops.TUNING], "stb_live_channel_count": [ops.TUNING],
    "stb_power_state_counts": [ops.POWER], "stb_max_price_by_offer": ops.OFFERS, "stb_duration_range": [ops.RECORDING_DONE],
    "stb_bad_block_count": [ops.DISK], "stb_buttons_by_device": [ops.REMOTE_KEYS], "stb_durations_by_program": ops.RECORDINGS,
    "stb_frequency_count": ops.RECORDINGS,
}
# Results that pass over payloads without ``<d>`` even in strict mode.
SKIP_OTHER_TEXT = {"stb_durations_by_program", "stb_frequency_count"}


def checked_result(name: str, feats: DataFrame) -> DataFrame:
    """A result of the report in strict mode, over features that keep unreadable events.

    Raises ``UnreadablePayload``, with their number as argument, if any of the
    events it depends on has an unreadable payload.
    """
    depends = F.col("event_code").isin(RESULT_CODES[name])
    if name in SKIP_OTHER_TEXT:
        depends = depends & F.col("has_root")
    unreadable = feats.where(depends & ~F.col("readable")).count()
    if unreadable:
        raise UnreadablePayload(unreadable)
    return KPI_RESULTS[name](feats.where("readable"))


def run_strict_kpi_report(log: DataFrame, out_dir: str, parallelism: int = 4) -> DataFrame:
    """Like ``run_kpi_report``, but an unreadable payload stops each result that depends on it.

    Nothing is written for a stopped result; the others go on.  Returns one row per
    result: the events that stopped it, whether it completed, and its lines.
    """
    base = out_dir.rstrip("/")
    has_root = F.coalesce(F.contains("payload", F.lit("<d>")), F.lit(False))
    feats = ops.features(log, ops.KPI_CODES, keep_unreadable=True).withColumn("has_root", has_root).drop("payload")
    feats.write.mode("errorifexists").parquet(f"{base}/_features")
    feats = log.sparkSession.read.schema(feats.schema).parquet(f"{base}/_features")

    def run(name: str) -> tuple[str, int, bool, int | None]:
        try:
            result = checked_result(name, feats)
        except UnreadablePayload as stop:
            return name, stop.args[0], False, None
        return name, 0, True, counted(result, lambda df: write_lines(df, f"{base}/{name}", style="tuple"))

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        told = list(pool.map(run, KPI_RESULTS))
    return log.sparkSession.createDataFrame(told, "result string, n_unreadable bigint, completed boolean, n_rows bigint")


def strict_kpi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All set-top-box results in strict mode, written to a new output folder."""
    return run_strict_kpi_report(load_events(spark, data_dir), new_output_dir(spark, "stb_strict_kpi_report"))
