"""DuckDB SQL equivalents of the elevator jobs."""

from tidemill.plans.sql import (
    SLIDE_OFFSETS,
    TEXT,
    floor_time,
    format_iso,
    parse_valid_timestamp,
    utc,
    window_start,
)

_BATCH_END = f"{floor_time(10)} + INTERVAL 10 SECOND"


def _is_json_object(text_expr: str) -> str:
    """Build a SQL predicate that checks for a strictly valid JSON object.

    DuckDB accepts trailing commas, NaN and infinities, so those are rejected explicitly.
    """
    without_strings = rf"""regexp_replace({text_expr}, '"([^"\\]|\\.)*"', '0', 'g')"""
    return rf"""(json_valid({text_expr}) AND regexp_matches({text_expr}, '^\s*[{{]')
        AND NOT regexp_matches({without_strings}, '(?i),\s*[\]}}]|nan|inf'))"""


_RECORDS = f"""(
    SELECT * FROM (SELECT *, {TEXT} AS body FROM elevator_events) WHERE {_is_json_object("body")}
)"""

_FIELDS = f"""(
    SELECT record_id, received_at, member.key AS field, member.type AS json_type, member.value
    FROM {_RECORDS}, json_each(body) AS member
    QUALIFY member.id = max(member.id) OVER (PARTITION BY record_id, member.key)
)"""


def _field(name: str, *json_types: str) -> str:
    return f"any_value(value ->> '$') FILTER (field = '{name}' AND json_type IN {list(json_types)})"


_STATUSES = f"""(
    SELECT * FROM {_RECORDS} LEFT JOIN (
        SELECT record_id,
               {_field("liftId", "VARCHAR")} AS lift_id,
               try_cast({_field("floor", "BIGINT", "UBIGINT")} AS BIGINT) AS floor,
               {_field("direction", "VARCHAR")} AS direction,
               {_field("door", "VARCHAR")} AS door,
               {_field("loadKg", "BIGINT", "UBIGINT", "DOUBLE")}::DOUBLE AS load_kg,
               {_field("fault", "VARCHAR")} AS fault,
               {_field("createTime", "VARCHAR")} AS created
        FROM {_FIELDS} GROUP BY record_id
    ) USING (record_id)
)"""

OVERWRITTEN_RECORDS = f"""
SELECT * EXCLUDE (kept) FROM (
    SELECT record_id, {format_iso(_BATCH_END)} AS create_time,
           regexp_extract({TEXT}, '(?s)^.*,') AS kept,
           kept || '"createTime":"' || create_time || '"}}' AS doc
    FROM elevator_events
) WHERE kept <> '' AND {_is_json_object("doc")}
"""

FIELDS_LOST_BY_OVERWRITING = f"""
SELECT field, count(*) AS records, min(record_id) AS first_record_id, max({utc()}) AS last_seen
FROM {_FIELDS} JOIN ({OVERWRITTEN_RECORDS}) USING (record_id)
WHERE NOT list_contains(try(json_keys(doc)), field) GROUP BY field
"""

EVENTS_PER_BATCH = f"""
WITH events AS (SELECT record_id, {floor_time(10)} AS batch_start FROM elevator_events),
batches AS (
    SELECT unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 10 SECOND))
               AS batch_start
    FROM events
)
SELECT batch_start, count(record_id) AS n, 'Received ' || count(record_id) || ' events.' AS report
FROM batches LEFT JOIN events USING (batch_start) GROUP BY batch_start
"""

LATEST_LIFT_STATES = f"""
SELECT lift_id, count(*) OVER (PARTITION BY lift_id) AS n, record_id, {utc()} AS received_at,
       floor, direction, door, load_kg, fault
FROM {_STATUSES} AS s WHERE lift_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY lift_id ORDER BY s.received_at DESC, record_id DESC)
"""

FAULTS_PER_WINDOW = f"""
SELECT {window_start()} AS window_start, lift_id, count(*) AS n, count(fault) AS faults,
       string_agg(DISTINCT fault, ',' ORDER BY fault) AS codes
FROM {_STATUSES}, {SLIDE_OFFSETS} WHERE lift_id IS NOT NULL GROUP BY 1, 2 HAVING faults > 0
"""

DELAYS_PER_AGENT = f"""
SELECT coalesce(agent, '') AS agent, count(*) AS n, count(delay) AS timed,
       count(*) FILTER (delay > 60) AS over_minute, min(delay) AS min_delay,
       max(delay) AS max_delay, avg(delay) AS mean_delay
FROM (
    SELECT agent,
           date_diff('second', {parse_valid_timestamp("created")} - INTERVAL 8 HOUR, {_BATCH_END}) AS delay
    FROM {_STATUSES}
) GROUP BY 1
"""

FIELD_KINDS = f"""
SELECT *, count(*) FILTER (kind <> 'null') OVER (PARTITION BY field) > 1 AS conflict
FROM (
    SELECT field,
           CASE WHEN json_type = 'VARCHAR' THEN 'string'
                WHEN json_type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(json_type) END AS kind,
           count(*) AS n, min({utc()}) AS first_seen
    FROM {_FIELDS} GROUP BY ALL
)
"""

TRAVEL_PER_WINDOW = f"""
SELECT window_start, lift_id, count(*) AS n,
       first(floor ORDER BY received_at, record_id) AS first_floor,
       last(floor ORDER BY received_at, record_id) AS last_floor,
       sum(greatest(rise, 0))::BIGINT AS floors_up, sum(greatest(-rise, 0))::BIGINT AS floors_down,
       count(*) FILTER (door_before = 'closed' AND door = 'open') AS door_openings
FROM (
    SELECT *, floor - lag(floor) OVER trip AS rise, lag(door) OVER trip AS door_before
    FROM (SELECT *, {window_start()} AS window_start FROM {_STATUSES}, {SLIDE_OFFSETS})
    WHERE lift_id IS NOT NULL AND try_cast(floor AS INTEGER) IS NOT NULL
    WINDOW trip AS (PARTITION BY window_start, lift_id ORDER BY received_at, record_id)
) GROUP BY window_start, lift_id
"""

FAULT_EPISODES = f"""
SELECT first(record_id ORDER BY place) AS record_id, lift_id, min({utc()}) AS started_at,
       first(fault ORDER BY place) AS fault, count(*) AS n,
       last(next_at ORDER BY place) AS cleared_at
FROM (
    SELECT *, place - row_number() OVER (PARTITION BY lift_id ORDER BY place) AS episode
    FROM (
        SELECT *, row_number() OVER history AS place, lead({utc()}) OVER history AS next_at
        FROM {_STATUSES} WHERE lift_id IS NOT NULL
        WINDOW history AS (PARTITION BY lift_id ORDER BY received_at, record_id)
    ) WHERE fault IS NOT NULL
) GROUP BY lift_id, episode
"""

DOCUMENTS_PER_TIME_AND_LIFT = f"""
WITH documents AS ({OVERWRITTEN_RECORDS})
SELECT created AS create_time, coalesce(lift_id, '') AS lift_id, count(*) AS logged,
       sum(strlen('Data : ' || body))::BIGINT AS logged_bytes, count(*) AS "indexed",
       count(fault) AS faults
FROM (
    WITH elevator_events AS (
        SELECT record_id, NULL AS received_at, encode(doc) AS payload FROM documents
    )
    FROM {_STATUSES}
) GROUP BY 1, 2
"""
