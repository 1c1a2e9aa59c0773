"""DuckDB SQL equivalents of the log jobs."""

from tidemill.plans.sql import (
    SLIDE_OFFSETS,
    floor_time,
    parse_valid_timestamp,
    utc,
    window_start,
)

# Captures the date, time, milliseconds, level, and remaining text up to any line terminator.
_PATTERN = r"((\d*-)*\d*) ((\d*:)*\d*)(,\d*) ([A-Z]*) ([^\r\n\x{85}\x{2028}\x{2029}]*)"

_LINES = f"""(
    SELECT *, regexp_matches(line, '{_PATTERN}') AS matches,
           regexp_extract(line, '{_PATTERN}', 0) AS message,
           regexp_extract(line, '{_PATTERN}', 1) AS "date",
           regexp_extract(line, '{_PATTERN}', 3) AS "time",
           regexp_extract(line, '{_PATTERN}', 6) AS logtype,
           regexp_extract(line, '{_PATTERN}', 7) AS rest,
           split_part(rest, ':', 1) AS source,
           contains(rest, ':') AS is_entry
    FROM app_log_lines
)"""

LOG_DOCUMENTS = f"""
SELECT file_id, line_no, {floor_time(3)} AS batch_start, message, "date", "time", logtype, source
FROM {_LINES} WHERE is_entry
"""

REJECTED_LOG_LINES = f"""
SELECT file_id, line_no, CASE WHEN matches THEN 'no_source' ELSE 'no_match' END AS reason, line
FROM {_LINES} WHERE NOT is_entry
"""

LINES_PER_FILE = f"""
SELECT file_id, min({utc()}) AS landed_at, count(*) AS n_lines,
       count(*) FILTER (is_entry) AS n_entries, count(*) FILTER (NOT matches) AS n_unmatched,
       count(*) FILTER (matches AND NOT is_entry) AS n_sourceless
FROM {_LINES} GROUP BY file_id
"""

LEVELS_PER_WINDOW = f"""
WITH timed AS (
    SELECT logtype, "date" || ' ' || "time" AS written, {parse_valid_timestamp("written")} AS logged_at
    FROM {_LINES} WHERE is_entry
), counted AS (
    SELECT {window_start("logged_at")} AS window_start, logtype, count(*) AS n
    FROM timed, {SLIDE_OFFSETS} WHERE logged_at IS NOT NULL GROUP BY ALL
)
SELECT *, n / sum(n) OVER (PARTITION BY window_start) AS share FROM counted
"""

RUNNING_ERRORS_PER_SOURCE = f"""
SELECT *, sum(errors) OVER (PARTITION BY source ORDER BY batch_start)::BIGINT AS running_errors
FROM (
    SELECT {floor_time(3)} AS batch_start, source, count(*) AS errors
    FROM {_LINES} WHERE is_entry AND logtype IN ('ERROR', 'FATAL') GROUP BY ALL
)
"""

ENTRIES_PER_DAY = f"""
SELECT "date", source, logtype, count(*) AS n, min("time") AS first_time, max("time") AS last_time
FROM {_LINES} WHERE is_entry GROUP BY ALL
"""

TERMS_PER_LEVEL = f"""
SELECT logtype, word, count(*) AS total, count(DISTINCT (file_id, line_no)) AS entries
FROM (
    SELECT file_id, line_no, logtype,
           unnest(string_split(substr(rest, strpos(rest, ':') + 1), ' ')) AS word
    FROM {_LINES} WHERE is_entry
) WHERE word <> '' GROUP BY ALL
"""

MULTILINE_BLOCKS = f"""
SELECT file_id, min(line_no) AS line_no, max(logtype) FILTER (matches) AS logtype,
       count(*) AS n_lines, string_agg(line, chr(10) ORDER BY line_no) AS block
FROM (
    SELECT *, count(*) FILTER (matches) OVER (PARTITION BY file_id ORDER BY line_no) AS block_no
    FROM {_LINES}
) GROUP BY file_id, block_no
"""
