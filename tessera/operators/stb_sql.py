"""Set-top-box figures stated in DuckDB SQL over a view ``stb_events``.

These are independent statements of what ``tessera.operators.stb``
computes, used by the tests as a cross-check.  Payloads are read with
regular expressions for the ``<d><nv n=".." v=".." />..</d>`` layout instead
of an XML parser, so the two routes share no code.
"""

from __future__ import annotations

# A payload is readable: it contains <d> and is a d element holding only
# nv elements (optional n and v attributes).
READABLE = (r"""(contains(payload, '<d>') AND regexp_full_match(payload, """
            r"""'\s*<d>(\s*<nv( n="[^"<]*")?( v="[^"<]*")?\s*/>)*\s*</d>\s*'))""")


def _decode(x: str) -> str:
    return (f"replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), "
            f"'&quot;', '\"'), '&apos;', ''''), '&amp;', '&')")


def attr(name: str) -> str:
    """Value of the last nv child named ``name`` (NULL if absent or without v)."""
    m = f"""list_extract(regexp_extract_all(payload, '<nv n="{name}"( v="[^"]*")?\\s*/>', 1), -1)"""
    inner = f"""regexp_extract({m}, 'v="([^"]*)"', 1)"""
    return f"(CASE WHEN {m} IS NULL OR {m} = '' THEN NULL ELSE {_decode(inner)} END)"


def attr_nonempty(name: str) -> str:
    """Value of the last nv child named ``name`` with a non-empty value."""
    vals = f"""list_filter(regexp_extract_all(payload, '<nv n="{name}" v="([^"]*)"\\s*/>', 1), lambda x: x <> '')"""
    return f"({_decode(f'list_extract({vals}, -1)')})"


def has_attr(name: str) -> str:
    return f"""regexp_matches(payload, '<nv n="{name}"[ /]')"""


def integer(x: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?[0-9]+') THEN TRY_CAST(trim({x}) AS BIGINT) END)"


def decimal(x: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({x}), '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"THEN TRY_CAST(trim({x}) AS DOUBLE) END)")


def _readable(codes: str) -> str:
    return f"SELECT * FROM stb_events WHERE event_code IN ({codes}) AND {READABLE}"


TOP_DEVICES_SQL = f"""
SELECT device_id, max(d) AS max_duration
FROM (SELECT device_id, {integer(attr('Duration'))} AS d FROM ({_readable('100')}))
WHERE d IS NOT NULL GROUP BY device_id
ORDER BY max_duration DESC, device_id ASC LIMIT 5
"""

TOP_CHANNELS_SQL = f"""
SELECT ch AS channel_number, max(d) AS max_duration
FROM (SELECT {integer(attr('ChannelNumber'))} AS ch, {integer(attr('Duration'))} AS d
      FROM ({_readable('100')}))
WHERE d IS NOT NULL AND ch IS NOT NULL GROUP BY ch
ORDER BY max_duration DESC, channel_number ASC LIMIT 5
"""

LIVE_CHANNEL_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {attr('ChannelType')} = 'LiveTVMediaChannel') AS n_events
FROM ({_readable('100')})
"""

POWER_STATE_COUNTS_SQL = f"""
SELECT count(*) FILTER (WHERE {attr('PowerState')} = 'ON') AS n_on,
       count(*) FILTER (WHERE {attr('PowerState')} = 'OFF') AS n_off
FROM ({_readable('101')})
"""

MAX_PRICE_BY_OFFER_SQL = f"""
SELECT coalesce({attr('OfferId')}, '') AS offer_id,
       max(coalesce({decimal(attr_nonempty('Price'))}, 0.0)) AS max_price
FROM ({_readable('102, 113')}) GROUP BY 1
ORDER BY max_price DESC, offer_id ASC
"""

DURATION_RANGE_SQL = f"""
SELECT min(d) AS min_secs, max(d) AS max_secs
FROM (SELECT coalesce({integer(attr('DurationSecs'))}, 0) AS d FROM ({_readable('118')}))
"""

BAD_BLOCK_COUNT_SQL = f"""
SELECT count(*) FILTER (WHERE {has_attr('BadBlocks')}) AS n_events FROM ({_readable('0')})
"""

BUTTONS_BY_DEVICE_SQL = f"""
SELECT device_id, list_sort(list(coalesce({attr('ButtonName')}, ''))) AS buttons
FROM ({_readable('107')}) GROUP BY device_id
"""

DURATIONS_BY_PROGRAM_SQL = f"""
SELECT coalesce({attr('ProgramId')}, '') AS program_id,
       list_sort(list(coalesce({integer(attr_nonempty('DurationSecs'))}, 0))) AS durations
FROM ({_readable('115, 118')}) GROUP BY 1
"""

FREQUENCY_COUNT_SQL = f"""
SELECT 'Once' AS frequency, count(*) AS n_events
FROM ({_readable('115, 118')})
WHERE list_contains(regexp_extract_all(payload, '<nv n="Frequency" v="([^"]*)"\\s*/>', 1), 'Once')
HAVING count(*) > 0
"""

PROGRAM_TOTAL_DURATION_SQL = f"""
SELECT coalesce({attr('ProgramId')}, '') AS program_id, count(*) AS n_recordings,
       CAST(sum({integer(attr_nonempty('DurationSecs'))}) AS BIGINT) AS total_secs
FROM ({_readable('115, 118')}) GROUP BY 1
"""

BUTTON_FREQUENCY_SQL = f"""
SELECT b AS button_name, count(*) AS n_presses, count(DISTINCT device_id) AS n_devices
FROM (SELECT {attr('ButtonName')} AS b, device_id FROM ({_readable('107')}))
WHERE b IS NOT NULL GROUP BY b
"""

TOP_PROGRAMS_SQL = f"""
SELECT p AS program_id, count(*) AS n_recordings
FROM (SELECT {attr('ProgramId')} AS p FROM ({_readable('115, 118')}))
WHERE p IS NOT NULL GROUP BY p ORDER BY n_recordings DESC, program_id ASC LIMIT 10
"""

LIVE_SHARE_BY_DAY_SQL = f"""
SELECT view_date, n_tunes, n_live, 100.0 * n_live / n_tunes AS live_pct
FROM (SELECT CAST(event_ts AS DATE) AS view_date, count(*) AS n_tunes,
             count(*) FILTER (WHERE {attr('ChannelType')} = 'LiveTVMediaChannel') AS n_live
      FROM ({_readable('100')}) GROUP BY 1)
"""

DEVICE_DAILY_VIEWING_SQL = f"""
SELECT device_id, CAST(event_ts AS DATE) AS view_date, count(*) AS n_tunes,
       CAST(sum({integer(attr('Duration'))}) AS BIGINT) AS total_duration,
       count(DISTINCT {integer(attr('ChannelNumber'))}) AS n_channels
FROM ({_readable('100')}) GROUP BY 1, 2
"""

CHANNEL_HOURLY_AUDIENCE_SQL = f"""
SELECT ch AS channel_number, hour_start, count(DISTINCT device_id) AS n_devices, count(*) AS n_events
FROM (SELECT {integer(attr('ChannelNumber'))} AS ch, date_trunc('hour', event_ts) AS hour_start, device_id
      FROM ({_readable('100')}))
WHERE ch IS NOT NULL GROUP BY 1, 2
"""

OFFER_PRICE_STATS_SQL = f"""
SELECT offer_id, count(*) AS n_events, count(price) AS n_priced, min(price) AS min_price,
       max(price) AS max_price, avg(price) AS avg_price
FROM (SELECT coalesce({attr('OfferId')}, '') AS offer_id, {decimal(attr_nonempty('Price'))} AS price
      FROM ({_readable('102, 113')}))
GROUP BY offer_id
"""

DEVICE_SUMMARY_SQL = """
SELECT device_id, min(event_ts) AS first_ts, max(event_ts) AS last_ts, count(*) AS n_events,
       count(DISTINCT CAST(event_ts AS DATE)) AS n_active_days, count(DISTINCT event_code) AS n_codes
FROM stb_events GROUP BY device_id
"""

SERVER_HOURLY_LOAD_SQL = """
SELECT server_id, secondary_ts, count(*) AS n_records, count(DISTINCT device_id) AS n_devices
FROM stb_events GROUP BY server_id, secondary_ts
"""

EVENT_CODE_MIX_SQL = """
SELECT CAST(event_ts AS DATE) AS event_date, server_id, event_code, count(*) AS n_events,
       count(DISTINCT device_id) AS n_devices
FROM stb_events GROUP BY 1, 2, 3
"""

_RECEIVE_HOUR = ("(CASE WHEN regexp_full_match(secondary_ts, '[0-9]{10}') "
                 "THEN TRY_STRPTIME(secondary_ts, '%Y%m%d%H') END)")

LATE_ARRIVALS_SQL = f"""
SELECT event_code, count(*) AS n_events,
       count(*) FILTER (WHERE {_RECEIVE_HOUR} >= date_trunc('hour', event_ts) + INTERVAL 2 HOUR) AS n_late,
       count(*) FILTER (WHERE {_RECEIVE_HOUR} IS NULL) AS n_unparsed
FROM stb_events GROUP BY event_code
"""

LATEST_POWER_STATE_SQL = f"""
SELECT device_id, power_state, event_ts AS state_ts FROM (
  SELECT device_id, ps AS power_state, event_ts,
         row_number() OVER (PARTITION BY device_id ORDER BY event_ts DESC, secondary_ts DESC, ps DESC) AS rn
  FROM (SELECT device_id, event_ts, secondary_ts, {attr('PowerState')} AS ps FROM ({_readable('101')}))
  WHERE ps IS NOT NULL)
WHERE rn = 1
"""

EVENT_DEDUP_SQL = """
SELECT server_id, request_type, event_code, event_ts, payload, device_id, secondary_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY device_id, event_code, event_ts, payload
                               ORDER BY secondary_ts, server_id, request_type) AS rn
  FROM stb_events)
WHERE rn = 1
"""

PAYLOAD_VALIDATION_SQL = f"""
SELECT server_id, request_type, event_code, event_ts, payload, device_id, secondary_ts
FROM stb_events WHERE NOT coalesce({READABLE}, false)
"""

EXPLODE_ATTRIBUTES_SQL = f"""
SELECT server_id, request_type, event_code, event_ts, payload, device_id, secondary_ts,
       CAST(pos - 1 AS INTEGER) AS pos,
       CASE WHEN regexp_matches(nv, ' n="') THEN {_decode("regexp_extract(nv, ' n=\"([^\"]*)\"', 1)")} END AS name,
       CASE WHEN regexp_matches(nv, ' v="') THEN {_decode("regexp_extract(nv, ' v=\"([^\"]*)\"', 1)")} END AS value
FROM (SELECT *, unnest(regexp_extract_all(payload, '<nv[^>]*/>')) AS nv,
             generate_subscripts(regexp_extract_all(payload, '<nv[^>]*/>'), 1) AS pos
      FROM ({_readable('SELECT DISTINCT event_code FROM stb_events')}))
"""

CHANNEL_SWITCHES_SQL = f"""
SELECT prev AS from_channel, ch AS to_channel, count(*) AS n_switches FROM (
  SELECT ch, lag(ch) OVER (PARTITION BY device_id ORDER BY event_ts, ch) AS prev
  FROM (SELECT device_id, event_ts, {integer(attr('ChannelNumber'))} AS ch FROM ({_readable('100')}))
  WHERE ch IS NOT NULL)
WHERE prev IS NOT NULL AND prev <> ch GROUP BY 1, 2
"""

DEVICE_SESSIONS_SQL = """
SELECT device_id, min(event_ts) AS session_start, max(event_ts) AS session_end, count(*) AS n_events
FROM (SELECT device_id, event_ts,
             sum(CASE WHEN prev IS NULL OR event_ts - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY device_id ORDER BY event_ts ROWS UNBOUNDED PRECEDING) AS sid
      FROM (SELECT device_id, event_ts,
                   lag(event_ts) OVER (PARTITION BY device_id ORDER BY event_ts) AS prev
            FROM stb_events))
GROUP BY device_id, sid
"""

LOG_INGEST_SQL = r"""
SELECT f[1] AS server_id, f[2] AS request_type, CAST(trim(f[3]) AS INTEGER) AS event_code,
       CAST(f[4] AS TIMESTAMP) AS event_ts, f[5] AS payload, f[6] AS device_id, f[7] AS secondary_ts
FROM (SELECT string_split(regexp_replace(value, '[ \r]+$', ''), '^') AS f FROM stb_lines)
WHERE len(f) = 7 AND f[1] || f[2] || f[3] || f[4] || f[5] || f[6] || f[7] IS NOT NULL
  AND regexp_full_match(trim(f[3]), '[+-]?[0-9]+') AND TRY_CAST(trim(f[3]) AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
  AND TRY_CAST(f[4] AS TIMESTAMP) IS NOT NULL
"""

DEVICE_RETENTION_SQL = """
WITH days AS (SELECT DISTINCT device_id, CAST(event_ts AS DATE) AS active_date FROM stb_events),
cohorts AS (SELECT device_id, min(active_date) AS cohort_date FROM days GROUP BY device_id)
SELECT cohort_date, CAST(active_date - cohort_date AS INTEGER) AS day_number, count(*) AS n_devices,
       100.0 * count(*) / (SELECT count(*) FROM cohorts c WHERE c.cohort_date = k.cohort_date) AS retention_pct
FROM days JOIN cohorts k USING (device_id) GROUP BY cohort_date, active_date
"""

DISK_WEAR_SQL = f"""
WITH reports AS (
  SELECT DISTINCT device_id, event_ts, payload, {integer(attr('BadBlocks'))} AS n FROM ({_readable('0')})),
days AS (
  SELECT device_id, n, epoch_us(event_ts) AS us, (us - min(us) OVER (PARTITION BY device_id)) / 86400e6 AS day FROM reports WHERE n IS NOT NULL)
SELECT device_id, count(*) AS n_reports, arg_max(n, (us, n)) AS latest_bad_blocks,
       CASE WHEN min(us) = max(us) THEN NULL WHEN abs(regr_slope(n, day)) <= 1e-6 THEN 0 ELSE regr_slope(n, day) END AS blocks_per_day
FROM days GROUP BY device_id
"""
