"""Audits of recorded ride messages."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.text import parse_value

OFFSETS_PER_RANGE_BITS = 20


def _offset_steps(messages: DataFrame) -> DataFrame:
    """Count, per topic, how often (``times``) each delta (``step``) occurs between a partition's consecutive offsets.

    Offsets are bucketed into ranges and deltas are computed within and between ranges, so no task sorts a whole topic.
    """
    keys = ["topic", "msg_partition"]
    offsets = messages.select(
        *keys,
        "msg_offset",
        F.shiftright("msg_offset", OFFSETS_PER_RANGE_BITS).alias("range"),
    )
    inner_step = F.col("msg_offset") - F.lag("msg_offset").over(
        Window.partitionBy(*keys, "range").orderBy("msg_offset")
    )
    ranges = offsets.groupBy(*keys, "range").agg(
        F.min("msg_offset").alias("first"), F.max("msg_offset").alias("last")
    )
    boundary_step = F.col("first") - F.lag("last").over(
        Window.partitionBy(*keys).orderBy("range")
    )
    steps = offsets.select("topic", inner_step.alias("step")).union(
        ranges.select("topic", boundary_step)
    )
    return (
        steps.filter("step > 0")
        .groupBy("topic", "step")
        .agg(F.count("*").alias("times"))
    )


def _offset_gaps(messages: DataFrame) -> DataFrame:
    """Return each topic's most common offset step and the number of missing offsets implied by that step."""
    most_common_step = F.first("step").over(
        Window.partitionBy("topic").orderBy(F.desc("times"), "step")
    )
    steps = (
        _offset_steps(messages)
        .withColumn("usual_step", most_common_step)
        .groupBy("topic", "usual_step")
    )
    return steps.agg(
        F.expr("sum(times * greatest(step div usual_step - 1, 0)) AS missing_offsets")
    )


def audit_message_delivery(
    messages: DataFrame, decode: Callable[[DataFrame], DataFrame], location_column: str
) -> DataFrame:
    """Count empty values, duplicate values, missing or mismatched keys, and missing offsets per topic.

    A key that is null or does not match the ride's pickup location routes the ride to a different
    partition from the other rides for that location.
    """
    key = F.col("msg_key")
    location = F.col(location_column)
    key_mismatch = ~parse_value(key.cast("string"), "bigint").eqNullSafe(location)
    value = F.nullif("msg_value", F.lit(b""))
    topic_stats = (
        decode(messages)
        .groupBy("topic")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(value.isNull()).alias("empty_values"),
            (F.count(value) - F.count_distinct(value)).alias("repeated_values"),
            F.count_if(location.isNotNull() & key.isNull()).alias("missing_keys"),
            F.count_if(location.isNotNull() & key.isNotNull() & key_mismatch).alias(
                "wrong_keys"
            ),
        )
    )
    return topic_stats.join(_offset_gaps(messages), "topic", "left").fillna(
        0, "missing_offsets"
    )
