"""MQTT topic filters."""

from __future__ import annotations

import re

from pyspark.sql import Column


def matches_filter(topic: Column, topic_filter: str) -> Column:
    """Return whether a topic matches an MQTT topic filter.

    ``+`` matches exactly one level and a trailing ``#`` matches zero or more. Topics starting with
    ``$`` are reserved for the broker and never match a filter that starts with a wildcard.
    """
    levels = topic_filter.split("/")
    has_multilevel_wildcard = levels[-1] == "#"
    prefix = levels[:-1] if has_multilevel_wildcard else levels
    if not topic_filter or any(
        level != "+" and {"+", "#"} & set(level) for level in prefix
    ):
        raise ValueError(f"not a topic filter: {topic_filter!r}")

    pattern = "/".join(
        "[^/]*+" if level == "+" else re.escape(level) for level in prefix
    )
    if not has_multilevel_wildcard:
        pattern += r"\z"
    elif prefix:
        pattern += r"(?:/|\z)"
    return topic.rlike((r"\A(?!\$)" if levels[0] in ("+", "#") else r"\A") + pattern)
