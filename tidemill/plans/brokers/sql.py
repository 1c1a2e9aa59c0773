"""DuckDB SQL equivalents of the broker jobs."""

from tidemill.plans.sql import TEXT, floor_time, utc

FIRST_TOPIC_MESSAGES = f"""
SELECT batch_start,
       row_number() OVER (
           PARTITION BY batch_start ORDER BY received_at, topic, shard_no, msg_offset
       )::INT AS place,
       topic, msg_key, {TEXT} AS value, count(*) OVER (PARTITION BY batch_start) > 10 AS more
FROM (SELECT DISTINCT *, {floor_time(2)} AS batch_start FROM topic_messages)
WHERE topic IN ('chat', 'notes') QUALIFY place <= 10
"""


def _first_deliveries_sql(transport: str, route: str) -> str:
    return f"""
SELECT batch_start,
       row_number() OVER (PARTITION BY batch_start ORDER BY received_at, delivery_id)::INT AS place,
       delivery_id, {TEXT} AS value, count(*) OVER (PARTITION BY batch_start) > 10 AS more
FROM (SELECT *, {floor_time(1)} AS batch_start FROM broker_deliveries)
WHERE transport = '{transport}' AND route = '{route}' QUALIFY place <= 10
"""


FIRST_STATUS_DELIVERIES = _first_deliveries_sql("mqtt", "plant/hall1/status")
FIRST_STAT_DELIVERIES = _first_deliveries_sql("amqp", "stat")

DEDUPLICATED_DELIVERIES = f"""
SELECT delivery_id, {utc()} AS received_at, transport, route, message_id, {TEXT} AS value
FROM broker_deliveries AS d
QUALIFY message_id IS NULL OR 1 = row_number() OVER (
    PARTITION BY transport, route, message_id ORDER BY d.received_at, delivery_id
)
"""

SUBSCRIPTION_TRAFFIC = """
WITH routes AS (
    SELECT route, string_split(route, '/') AS levels, count(*) AS n,
           coalesce(sum(octet_length(payload)), 0)::BIGINT AS n_bytes
    FROM broker_deliveries WHERE transport = 'mqtt' GROUP BY route
)
SELECT 'plant/+/status' AS subscription, route, n, n_bytes FROM routes
WHERE len(levels) = 3 AND levels[1] = 'plant' AND levels[3] = 'status'
UNION ALL
SELECT 'plant/hall1/#', route, n, n_bytes FROM routes WHERE levels[1:2] = ['plant', 'hall1']
UNION ALL
SELECT '#', route, n, n_bytes FROM routes WHERE NOT starts_with(route, '$')
"""

ENVELOPES = f"""
SELECT origin, channel, {utc()} AS received_at, octet_length(payload) AS n_bytes,
       CASE WHEN payload IS NULL THEN 'missing' WHEN {TEXT} IS NULL THEN 'invalid'
            ELSE 'ok' END AS status,
       {TEXT} AS value
FROM (
    SELECT 'topic_messages' AS origin, topic AS channel, received_at, payload FROM topic_messages
    UNION ALL SELECT 'sensor_messages', topic, received_at, payload FROM sensor_messages
    UNION ALL SELECT 'broker_deliveries', transport || ':' || route, received_at, payload
              FROM broker_deliveries
    UNION ALL SELECT 'elevator_events', agent, received_at, payload FROM elevator_events
)
"""

THROUGHPUT_PER_MINUTE = f"""
WITH sized AS (
    SELECT 'socket_lines' AS origin, received_at, strlen(line) AS size FROM socket_lines
    UNION ALL SELECT 'app_log_lines', received_at, strlen(line) FROM app_log_lines
    UNION ALL SELECT 'topic_messages', received_at, octet_length(payload) FROM topic_messages
    UNION ALL SELECT 'sensor_messages', received_at, octet_length(payload) FROM sensor_messages
    UNION ALL SELECT 'broker_deliveries', received_at, octet_length(payload) FROM broker_deliveries
    UNION ALL SELECT 'elevator_events', received_at, octet_length(payload) FROM elevator_events
), batched AS (
    SELECT *, count(*) OVER (PARTITION BY origin, {floor_time(1)}) AS batch_rows FROM sized
)
SELECT origin, {floor_time(60)} AS minute_start, count(*) AS n,
       coalesce(sum(size), 0)::BIGINT AS n_bytes, count(DISTINCT {floor_time(1)}) AS busy_batches,
       max(batch_rows) AS peak_rows
FROM batched GROUP BY ALL
"""
