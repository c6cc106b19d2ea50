"""Which offers set-top boxes take up after seeing them.

Event code 102 shows an offer, 113 buys it.  No purchase is joined with all the
showings before it: times are reduced to the first and last of each day, which is
enough to tell whether any purchase follows any showing within a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.ranking import pct
from tessera.operators.stb import OFFERS, epoch_micros, features
from tessera.operators.stb_sql import READABLE
from tessera.operators.stb_sql import attr as attr_sql

SHOWN, BOUGHT = OFFERS


def offer_conversion(log: DataFrame, within_hours: int = 24) -> DataFrame:
    """Per offer: boxes that were shown it, and those that bought it later, at most ``within_hours`` after a showing.

    Time is cut into periods of ``within_hours``.  A purchase follows a showing of the
    same period if the last purchase is later than the first showing; it follows one
    of the period before if the first purchase is near enough to the last showing.
    """
    period = within_hours * 3600 * 1_000_000
    us = epoch_micros(F.col("event_ts"))
    of = lambda code: F.when(F.col("event_code") == code, F.col("us"))
    by_period = (features(log, OFFERS).where("offer_id <> ''").select("device_id", "offer_id", "event_code", us.alias("us"))
                 .groupBy("device_id", "offer_id", F.floor(F.col("us") / period).alias("period"))
                 .agg(F.min(of(SHOWN)).alias("first_shown"), F.max(of(SHOWN)).alias("last_shown"),
                      F.min(of(BOUGHT)).alias("first_bought"), F.max(of(BOUGHT)).alias("last_bought")))
    in_order = Window.partitionBy("device_id", "offer_id").orderBy("period")
    shown_before = F.when(F.lag("period").over(in_order) == F.col("period") - 1, F.lag("last_shown").over(in_order))
    followed = (F.coalesce(F.col("last_bought") > F.col("first_shown"), F.lit(False))
                | F.coalesce(F.col("first_bought") - shown_before <= period, F.lit(False)))
    by_device = (by_period.withColumn("followed", followed).groupBy("device_id", "offer_id")
                 .agg(F.bool_or("followed").alias("converted"), F.count("first_shown").alias("shown")).where("shown > 0"))
    return (by_device.groupBy("offer_id").agg(F.count("*").alias("n_shown"), F.count_if("converted").alias("n_converted"))
            .withColumn("conversion_pct", pct(F.col("n_converted"), F.col("n_shown"))))


OFFER_CONVERSION_SQL = f"""
WITH events AS (
  SELECT device_id, event_code, event_ts, {attr_sql('OfferId')} AS offer_id
  FROM stb_offer_events WHERE event_code IN (102, 113) AND {READABLE}),
shown AS (
  SELECT s.device_id, s.offer_id, EXISTS (
    SELECT 1 FROM events b WHERE b.event_code = 113 AND b.device_id = s.device_id AND b.offer_id = s.offer_id
      AND b.event_ts > s.event_ts AND b.event_ts <= s.event_ts + INTERVAL 24 HOURS) AS converted
  FROM events s WHERE s.event_code = 102 AND s.offer_id <> '')
SELECT offer_id, count(DISTINCT device_id) AS n_shown, count(DISTINCT device_id) FILTER (converted) AS n_converted,
       100.0 * count(DISTINCT device_id) FILTER (converted) / count(DISTINCT device_id) AS conversion_pct
FROM shown GROUP BY offer_id
"""
