"""DuckDB reference queries for the word jobs."""

from tidemill.plans.sql import SLIDE_OFFSETS, TEXT, floor_time, utc, window_start, words

_SOCKET_WORDS = (
    f"(SELECT received_at, unnest({words('line')}) AS word FROM socket_lines)"
)


def _payload_words(relation: str) -> str:
    decoded = f"(SELECT *, {TEXT} AS line FROM {relation})"
    return f"(SELECT * EXCLUDE (payload, line), unnest({words('line')}) AS word FROM {decoded})"


_MESSAGE_WORDS = _payload_words("(SELECT DISTINCT * FROM topic_messages)")

WORD_COUNTS_PER_BATCH = f"""
SELECT {floor_time(1)} AS batch_start, word, count(*) AS total FROM {_SOCKET_WORDS} GROUP BY ALL
"""

RUNNING_WORD_COUNTS = f"""
SELECT {floor_time(1)} AS batch_start, word,
       (word IN ('hello', 'world'))::BIGINT
           + row_number() OVER (PARTITION BY word ORDER BY received_at) AS total
FROM {_SOCKET_WORDS}
"""

WORD_ROWS = f"SELECT word AS name, '1' AS value FROM {_SOCKET_WORDS}"

WORD_COUNT_LINES = f"""
SELECT batch_start, word || chr(9) || total AS line
FROM ({WORD_COUNTS_PER_BATCH})
WHERE NOT contains(word, chr(10)) AND NOT contains(word, chr(13))
"""

LINE_COUNTS_PER_BATCH = f"""
SELECT {floor_time(1)} AS batch_start, line, count(*) AS total
FROM socket_lines WHERE line IS NOT NULL GROUP BY ALL
"""

TOPIC_WORD_COUNTS = f"""
SELECT {floor_time(2)} AS batch_start, word, count(*) AS total
FROM {_payload_words("topic_messages")} WHERE topic IN ('chat', 'notes') GROUP BY ALL
"""

UNIONED_LINES = f"""
SELECT * FROM (
    SELECT {floor_time(1)} AS batch_start, 'socket' AS origin, line FROM socket_lines
    UNION ALL
    SELECT {floor_time(1)}, 'topic', {TEXT} FROM topic_messages
) WHERE line IS NOT NULL
"""

CONCATENATED_LINES_PER_WINDOW = f"""
SELECT {window_start()} AS window_start, coalesce(sender, '') AS sender, count(*) AS n,
       string_agg(line, ',' ORDER BY received_at, line_id) AS joined
FROM socket_lines, {SLIDE_OFFSETS} WHERE line IS NOT NULL GROUP BY 1, 2
"""

WORD_TOTALS = f"""
SELECT word, coalesce(seen, 0) AS seen, coalesce(seen, 0) + coalesce(total, 0) AS total
FROM (SELECT word, count(*) AS seen FROM {_SOCKET_WORDS} GROUP BY word)
FULL JOIN initial_counts USING (word)
"""

UPSERTED_WORD_TOTALS = f"""
WITH streamed AS (
    SELECT word, count(*) AS seen, count(DISTINCT {floor_time(2)}) AS batches,
           max({floor_time(2)}) AS last_batch
    FROM {_MESSAGE_WORDS} GROUP BY word
)
SELECT word, coalesce(seen, 0) + coalesce(i.total, 0) AS total, coalesce(batches, 0) AS batches,
       last_batch,
       CASE WHEN i.total IS NULL THEN 'inserted' WHEN seen IS NULL THEN 'untouched'
            ELSE 'updated' END AS origin
FROM streamed FULL JOIN initial_counts AS i USING (word)
"""

WORD_SESSIONS = f"""
WITH instants AS (
    SELECT word, {utc()} AS seen, count(*) AS n FROM {_SOCKET_WORDS} GROUP BY ALL
), marked AS (
    SELECT *, coalesce(seen > lag(seen) OVER in_order + INTERVAL 60 SECOND, true) AS starts
    FROM instants WINDOW in_order AS (PARTITION BY word ORDER BY seen)
), numbered AS (
    SELECT *, count_if(starts) OVER (PARTITION BY word ORDER BY seen) AS spell FROM marked
)
SELECT word, min(seen) AS first_seen, max(seen) AS last_seen, sum(n)::BIGINT AS total,
       (SELECT max({utc()}) FROM socket_lines) > max(seen) + INTERVAL 60 SECOND AS expired
FROM numbered GROUP BY word, spell
"""

WORD_COUNTS_PER_WINDOW = f"""
SELECT {window_start()} AS window_start, word, count(*) AS total
FROM {_SOCKET_WORDS}, {SLIDE_OFFSETS} GROUP BY ALL
"""

TOP_WORDS_PER_WINDOW = f"""
WITH counted AS (
    SELECT {window_start()} AS window_start, topic, word, count(*) AS total
    FROM {_MESSAGE_WORDS}, {SLIDE_OFFSETS} WHERE word <> '' GROUP BY ALL
)
SELECT window_start, topic,
       row_number() OVER (PARTITION BY window_start, topic ORDER BY total DESC, word)::INT AS place,
       word, total
FROM counted QUALIFY place <= 10
"""

WORD_TOTALS_BY_SOURCE = f"""
SELECT word,
       count(*) FILTER (origin = 'socket') AS from_socket,
       count(*) FILTER (origin = 'topics') AS from_topics,
       count(*) FILTER (origin = 'deliveries') AS from_deliveries,
       count(*) AS total
FROM (
    SELECT word, 'socket' AS origin FROM {_SOCKET_WORDS}
    UNION ALL SELECT word, 'topics' FROM {_payload_words("topic_messages")}
    UNION ALL SELECT word, 'deliveries' FROM {_payload_words("broker_deliveries")}
) GROUP BY word
"""

DOCUMENT_WORD_TOTALS = rf"""
WITH lines AS (
    SELECT unnest(regexp_split_to_array(regexp_replace(text, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r'))
               AS line
    FROM documents WHERE text <> ''
)
SELECT word, count(*) AS total FROM (SELECT unnest({words("line")}) AS word FROM lines) GROUP BY ALL
"""

WORD_SHARES_AND_BATCH_TOTALS = f"""
WITH lines AS (SELECT {floor_time(1)} AS batch_start, line FROM socket_lines),
batches AS (
    SELECT unnest(generate_series(min(batch_start), max(batch_start), INTERVAL 1 SECOND))
               AS batch_start
    FROM lines
), counts AS (
    SELECT *, (SELECT count(*) FROM lines WHERE batch_start = c.batch_start AND line = word) alone
    FROM ({WORD_COUNTS_PER_BATCH}) AS c
)
SELECT batch_start, 'word' AS level, word, total,
       total / sum(total) OVER (PARTITION BY batch_start) AS share, alone
FROM counts
UNION ALL
SELECT batch_start, 'batch', '', coalesce(sum(total), 0)::BIGINT,
       CASE WHEN count(word) > 0 THEN 1::DOUBLE END, coalesce(sum(alone), 0)::BIGINT
FROM batches LEFT JOIN counts USING (batch_start) GROUP BY batch_start
"""

WORD_TOTALS_PER_MINUTE = f"""
SELECT {floor_time(60, "batch_start")} AS minute_start, word, sum(total)::BIGINT AS total,
       count(*) AS batches, max(total) AS peak
FROM ({WORD_COUNTS_PER_BATCH}) GROUP BY 1, 2
"""
