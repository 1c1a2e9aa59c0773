"""DuckDB SQL equivalents of the non-iterative regression computations."""

from tidemill.plans.sensors.sql import DISTINCT_READINGS


def _standardised(column: str) -> str:
    return f"coalesce(({column} - avg({column}) OVER ()) / nullif(stddev_samp({column}) OVER (), 0), 0)"


STANDARDISED_POINTS = f"""
SELECT topic, shard_no, msg_offset, "temp" AS label,
       {_standardised("memory")} AS z_memory, {_standardised("cpu")} AS z_cpu
FROM {DISTINCT_READINGS}
"""
