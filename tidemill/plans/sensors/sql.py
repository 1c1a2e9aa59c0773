"""DuckDB SQL equivalents of the sensor jobs."""

from tidemill.plans.sql import (
    SLIDE_OFFSETS,
    TEXT,
    floor_time,
    format_iso,
    number,
    parse_valid_timestamp,
    utc,
    window_start,
)

_MESSAGES = f"""(
    SELECT *,
           CASE WHEN payload IS NULL THEN 'missing' WHEN sections IS NULL THEN 'encoding'
                WHEN len(sections) < 3 THEN 'sections' WHEN reading_time IS NULL THEN 'time'
                WHEN "temp" IS NULL THEN 'temp' WHEN humidity IS NULL THEN 'humidity'
                WHEN cpu IS NULL THEN 'cpu' WHEN memory IS NULL THEN 'memory'
                WHEN disk IS NULL THEN 'disk' END AS reason
    FROM (
        SELECT *, {parse_valid_timestamp("sections[1]")} - INTERVAL 8 HOUR AS reading_time,
               {number("climate[2]")} AS "temp",
               {number("climate[3]")} AS humidity,
               {number("split_part(loads[2], ':', 2)")} AS cpu,
               {number("split_part(loads[3], ':', 2)")} AS memory,
               {number("split_part(loads[4], ':', 2)")} AS disk
        FROM (
            SELECT *, string_split({TEXT}, ',') AS sections,
                   string_split(sections[2], ' ') AS climate,
                   string_split(sections[3], ' ') AS loads
            FROM (SELECT DISTINCT * FROM sensor_messages)
        )
    )
)"""

DISTINCT_READINGS = f"(SELECT * FROM {_MESSAGES} WHERE reason IS NULL)"

READING_DOCUMENTS = f"""
SELECT topic, shard_no, msg_offset, "temp", humidity, cpu, memory, disk,
       {format_iso("reading_time")} AS "time"
FROM {DISTINCT_READINGS}
"""

REJECTED_SENSOR_MESSAGES = f"""
SELECT topic, shard_no, msg_offset, reason, payload FROM {_MESSAGES} WHERE reason IS NOT NULL
"""

OFFSET_RANGES = f"""
WITH ranges AS (
    SELECT topic, shard_no, {floor_time(1)} AS batch_start, min(msg_offset) AS first_offset,
           max(msg_offset) AS last_offset, count(DISTINCT msg_offset) AS messages,
           count(*) - count(DISTINCT msg_offset) AS repeats
    FROM sensor_messages GROUP BY ALL
), linked AS (
    SELECT *, lag(last_offset) OVER (PARTITION BY topic, shard_no ORDER BY batch_start)
                  AS previous_offset
    FROM ranges
)
SELECT *, last_offset - first_offset + 1 = messages
              AND coalesce(first_offset = previous_offset + 1, true) AS unbroken
FROM linked
"""

AVERAGES_PER_WINDOW = f"""
SELECT {window_start()} AS window_start, msg_key AS device, count(*) AS n,
       avg("temp") AS mean_temp, avg(humidity) AS mean_humidity, avg(cpu) AS mean_cpu,
       avg(memory) AS mean_memory, max(disk) AS max_disk
FROM {DISTINCT_READINGS}, {SLIDE_OFFSETS} WHERE msg_key IS NOT NULL GROUP BY ALL
"""

DEVICE_MINUTES = f"""
SELECT msg_key AS device, {floor_time(60, "reading_time")} AS minute_start, count(*) AS n,
       min("temp") AS min_temp, max("temp") AS max_temp, avg("temp") AS mean_temp,
       avg(cpu) AS mean_cpu, max(memory) AS max_memory, max({utc()}) AS updated_at
FROM {DISTINCT_READINGS} WHERE msg_key IS NOT NULL GROUP BY ALL
"""

NEWEST_READINGS = f"""
SELECT msg_key AS device, reading_time, {utc()} AS received_at, "temp", humidity, cpu, memory, disk
FROM {DISTINCT_READINGS} AS r WHERE msg_key IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY msg_key
    ORDER BY reading_time DESC, r.received_at DESC, topic DESC, shard_no DESC, msg_offset DESC
)
"""

LATENESS_PER_MINUTE = f"""
WITH marked AS (
    SELECT *, coalesce(reading_time < max(reading_time) OVER earlier - INTERVAL 60 SECOND, false)
                  AS is_late
    FROM {DISTINCT_READINGS}
    WINDOW earlier AS (
        ORDER BY {floor_time(1)} RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
)
SELECT topic, {floor_time(60, "reading_time")} AS minute_start,
       count(*) FILTER (NOT is_late) AS on_time, count(*) FILTER (is_late) AS late,
       avg("temp") FILTER (NOT is_late) AS mean_temp
FROM marked GROUP BY ALL
"""

DEVICE_SILENCES = f"""
WITH signs AS (SELECT DISTINCT msg_key AS device, {utc()} AS silent_from FROM sensor_messages),
gaps AS (
    SELECT *, lead(silent_from) OVER (PARTITION BY device ORDER BY silent_from) AS back_at,
           (epoch_us(coalesce(back_at, max(silent_from) OVER ())) - epoch_us(silent_from)) / 1e6
               AS silent_seconds
    FROM signs
)
SELECT * FROM gaps WHERE device IS NOT NULL AND silent_seconds > 120
"""
