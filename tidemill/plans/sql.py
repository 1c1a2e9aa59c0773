"""DuckDB SQL expressions shared by the queries in all plan packages.

They are implemented independently of the Spark expressions and return times as timezone-naive UTC
timestamps.
"""

TEXT = "try(decode(payload))"

# A timestamp falls in six 30-second windows, which start 0, 5, ... 25 seconds before the start of
# its 5-second slide interval.
SLIDE_OFFSETS = "range(0, 30, 5) AS slides(back)"


def utc(time_col: str = "received_at") -> str:
    return f"make_timestamp(epoch_us({time_col}))"


def floor_time(seconds: int, time_col: str = "received_at") -> str:
    return f"time_bucket(INTERVAL {seconds} SECOND, {utc(time_col)}, TIMESTAMP '1970-01-01')"


def window_start(time_col: str = "received_at") -> str:
    """Return the sliding window start expression. Requires `SLIDE_OFFSETS` in the FROM clause."""
    return f"{floor_time(5, time_col)} - to_seconds(back)"


def words(line: str) -> str:
    return f"""CASE WHEN {line} = '' THEN ['']
        WHEN rtrim({line}, ' ') <> '' THEN string_split(rtrim({line}, ' '), ' ')
        ELSE []::VARCHAR[] END"""


def number(text: str) -> str:
    decimal_pattern = (
        r"^[\x00-\x20]*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[\x00-\x20]*$"
    )
    value = f"try_cast(regexp_extract({text}, '{decimal_pattern}', 1) AS DOUBLE)"
    return f"CASE WHEN isfinite({value}) THEN {value} END"


def parse_valid_timestamp(text: str) -> str:
    parsed = f"try_strptime({text}, '%Y-%m-%d %H:%M:%S')"
    return f"""CASE WHEN strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {text} AND year({parsed}) > 0
        THEN {parsed} END"""


def format_iso(time_col: str) -> str:
    return f"strftime({time_col}, '%Y-%m-%dT%H:%M:%SZ')"
