"""Broker messages and deliveries: subscriptions, decoding and repeats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, isnotnull, isnull, when

from tidemill.functions.routes import matches_filter
from tidemill.functions.text import payload_text
from tidemill.operators.ranking import top_n_per_group
from tidemill.sources.layouts import MESSAGE_KEY

DELIVERY_KEY = ("transport", "route", "message_id")


def subscribe(messages: DataFrame, topics: Sequence[str] | None) -> DataFrame:
    """Keep the messages of the named topics, or of all topics for ``None``."""
    return messages if topics is None else messages.filter(col("topic").isin(*topics))


def decode(rows: DataFrame, name: str = "line") -> DataFrame:
    """Replace ``payload`` by its text, which is null for missing or invalid bytes."""
    return rows.withColumn(name, payload_text(col("payload"))).drop("payload")


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row of each message that was fetched more than once.

    Such rows are equal in every column, arrival time included, so they share a batch and no
    state is needed. Comparing whole rows keeps the work in a hash aggregation that removes copies
    before the shuffle.
    """
    missing = set(MESSAGE_KEY) - set(messages.columns)
    if missing:
        raise ValueError(f"messages cannot be told apart without {sorted(missing)}")
    return messages.distinct()


def deduplicate_deliveries(deliveries: DataFrame, known: DataFrame) -> DataFrame:
    """Keep the first delivery of each message whose `DELIVERY_KEY` is not ``known`` yet.

    A delivery without ``message_id`` is a message of its own, and needs no shuffle.
    """
    anonymous = isnull("message_id")
    # A known message joins in as a delivery without a time, which comes before all others.
    rivals = deliveries.filter(~anonymous).unionByName(known, allowMissingColumns=True)
    firsts = top_n_per_group(
        rivals, DELIVERY_KEY, ["received_at", "delivery_id"], 1
    ).drop("place")
    return firsts.filter(isnotnull("received_at")).unionByName(
        deliveries.filter(anonymous)
    )


def route_to_subscriptions(deliveries: DataFrame, filters: Sequence[str]) -> DataFrame:
    """Repeat each delivery for every MQTT filter that it matches, named in ``subscription``."""
    route = col("route")
    matched = [
        when(matches_filter(route, name), name) for name in dict.fromkeys(filters)
    ]
    routed = deliveries.withColumn("subscription", explode(array(*matched)))
    return routed.filter(col("subscription").isNotNull())
