"""What a set-top box was tuned to, or was shown, before another event of its own.

Each event is matched with the latest earlier one without joining pairs: events of
one box and hour are read in order, and what holds when an hour begins comes from
one summary row per hour.  So a very active box is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.stb import OFFERS, REMOTE_KEYS, TUNING, epoch_micros, features
from tessera.operators.stb_sql import READABLE, attr, attr_nonempty, decimal, integer
from tessera.sources.sinks import stored

HOUR = 3600 * 1_000_000


def with_latest(events: DataFrame, keys: list[str], mark: Column) -> DataFrame:
    """Events with ``latest``, the greatest ``mark`` among those of the same keys at or before each.

    ``events`` needs a column ``us``, its time in microseconds; ``mark`` is a struct
    that begins with ``us``, or NULL for events that are only looked up.
    """
    events = stored(events.withColumn("mark", mark).withColumn("hour", F.floor(F.col("us") / HOUR)), "marked_events")
    hours_before = Window.partitionBy(*keys).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    until_now = Window.partitionBy(*keys, "hour").orderBy("us").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    carried = (events.groupBy(*keys, "hour").agg(F.max("mark").alias("mark"))
               .select(*keys, "hour", F.max("mark").over(hours_before).alias("carried")))
    return (events.join(carried, [*keys, "hour"])
            .withColumn("latest", F.coalesce(F.max("mark").over(until_now), "carried")).drop("mark", "carried", "hour"))


def buttons_by_channel(log: DataFrame) -> DataFrame:
    """Per channel and remote-control button: presses while tuned to it, and the boxes that made them.

    Presses before a box's first tuning have no channel.
    """
    events = features(log, [TUNING, REMOTE_KEYS]).select(
        "device_id", epoch_micros(F.col("event_ts")).alias("us"),
        F.when(F.col("event_code") == TUNING, F.col("channel_number")).alias("channel_number"),
        F.when(F.col("event_code") == REMOTE_KEYS, F.col("button_name")).alias("button_name"),
    ).where("channel_number is not null or button_name is not null")
    tuned = F.when(F.col("channel_number").isNotNull(), F.struct("us", "channel_number"))
    presses = with_latest(events, ["device_id"], tuned).where("button_name is not null")
    by_device = (presses.groupBy(F.col("latest.channel_number").alias("channel_number"), "button_name", "device_id")
                 .agg(F.count("*").alias("n")))
    return by_device.groupBy("channel_number", "button_name").agg(F.sum("n").alias("n_presses"), F.count("*").alias("n_devices"))


def offer_price_check(log: DataFrame) -> DataFrame:
    """Each purchase of an offer with the price that the box was last shown for it.

    ``outcome`` tells whether the charged price is equal, higher or lower, or whether
    the box was never shown the offer before.  Re-sent records count once.
    """
    shown_code, bought_code = OFFERS
    events = (features(log, OFFERS).where("offer_id <> '' and abs(price) < double('infinity')")
              .select("device_id", "event_code", "event_ts", "payload", "offer_id", "price").distinct()
              .select("device_id", "event_code", "event_ts", "offer_id", "price", epoch_micros(F.col("event_ts")).alias("us")))
    shown = F.when(F.col("event_code") == shown_code, F.struct("us", (-F.col("price")).alias("minus_price"), "event_ts"))
    charged, price = F.col("price"), -F.col("latest.minus_price")
    outcome = (F.when(price.isNull(), "not shown").when(charged > price, "higher").when(charged < price, "lower").otherwise("equal"))
    return with_latest(events, ["device_id", "offer_id"], shown).where(F.col("event_code") == bought_code).select(
        "device_id", "offer_id", F.col("event_ts").alias("purchase_ts"), charged.alias("charged_price"),
        F.col("latest.event_ts").alias("shown_ts"), price.alias("shown_price"), outcome.alias("outcome"))


BUTTONS_BY_CHANNEL_SQL = f"""
WITH tunings AS (
  SELECT device_id, event_ts, max({integer(attr('ChannelNumber'))}) AS channel_number
  FROM stb_events WHERE event_code = 100 AND {READABLE} GROUP BY ALL HAVING channel_number IS NOT NULL),
presses AS (
  SELECT device_id, event_ts, {attr('ButtonName')} AS button_name FROM stb_events WHERE event_code = 107 AND {READABLE})
SELECT channel_number, button_name, count(*) AS n_presses, count(DISTINCT p.device_id) AS n_devices
FROM presses p ASOF LEFT JOIN tunings t ON p.device_id = t.device_id AND p.event_ts >= t.event_ts
WHERE button_name IS NOT NULL GROUP BY ALL
"""

OFFER_PRICE_CHECK_SQL = f"""
WITH events AS (
  SELECT DISTINCT device_id, event_code, event_ts, payload, {attr('OfferId')} AS offer_id, {decimal(attr_nonempty('Price'))} AS price
  FROM stb_offer_events WHERE event_code IN (102, 113) AND {READABLE}),
usable AS (SELECT * FROM events WHERE offer_id <> '' AND isfinite(price)),
shown AS (SELECT device_id, offer_id, event_ts, min(price) AS price FROM usable WHERE event_code = 102 GROUP BY ALL)
SELECT b.device_id, b.offer_id, b.event_ts AS purchase_ts, b.price AS charged_price, s.event_ts AS shown_ts, s.price AS shown_price,
       CASE WHEN s.price IS NULL THEN 'not shown' WHEN b.price > s.price THEN 'higher' WHEN b.price < s.price THEN 'lower' ELSE 'equal' END AS outcome
FROM usable b ASOF LEFT JOIN shown s ON b.device_id = s.device_id AND b.offer_id = s.offer_id AND b.event_ts >= s.event_ts
WHERE b.event_code = 113
"""
