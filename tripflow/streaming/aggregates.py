"""Aggregations over decoded rides, as streaming or batch DataFrames.

Partial aggregation runs before the shuffle, so a skewed key, such as a busy location or a heavily
duplicated ride, is shuffled as only one row per task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import epoch_seconds, hour_start
from tripflow.models.zones import join_zone, filter_known_zones
from tripflow.operators.ranking import top_per_group, with_row_number
from tripflow.schemas import AMOUNT_SUM_TYPE, DELIMITED_RIDE_SCHEMA
from tripflow.sources.topics import FHV_TOPIC, GREEN_TOPIC

PICKUP_TIME_COLUMN = "tpep_pickup_datetime"
ALLOWED_DELAY = timedelta(hours=2)


def _ride_count() -> Column:
    return F.count("*").alias("rides")


def _arrival_delay() -> Column:
    return F.col("msg_time") - F.col(PICKUP_TIME_COLUMN)


def _seconds(duration: timedelta) -> str:
    return f"{duration.total_seconds():f} seconds"


def _interval(duration: timedelta) -> Column:
    return F.expr(f"INTERVAL '{_seconds(duration)}'")


def is_on_time(delay: timedelta) -> Column:
    """Return a predicate for messages that arrived within ``delay`` after their pickup time."""
    return _arrival_delay().between(_interval(timedelta(0)), _interval(delay))


def add_up(parts: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Sum ``measures`` grouped by all other columns, preserving their data types."""
    dtypes = dict(parts.dtypes)
    sum_exprs = [F.sum(name).cast(dtypes[name]).alias(name) for name in measures]
    return parts.groupBy(*(name for name in dtypes if name not in measures)).agg(
        *sum_exprs
    )


def ride_count_order() -> list[Column]:
    """Return sort keys for ride count descending, then location ID ascending with nulls last."""
    return [F.desc("rides"), F.asc_nulls_last("pulocationid")]


def pickup_counts(rides: DataFrame) -> DataFrame:
    """Count rides per pickup location. Null locations form a single group."""
    return rides.groupBy("pulocationid").agg(_ride_count())


def count_pickups_by_topic(json_rides: DataFrame) -> DataFrame:
    """Count green, for-hire and total rides per pickup location."""
    return json_rides.groupBy(F.col("pu_location_id").alias("pulocationid")).agg(
        F.count_if(F.col("topic") == GREEN_TOPIC).alias("green_rides"),
        F.count_if(F.col("topic") == FHV_TOPIC).alias("fhv_rides"),
        _ride_count(),
    )


def most_popular_first(counts: DataFrame) -> DataFrame:
    """Sort locations by ride count, descending."""
    return counts.orderBy(*ride_count_order())


def ranked(counts: DataFrame) -> DataFrame:
    """Rank materialized location counts in a ``place`` column, highest count first."""
    return with_row_number(counts, ride_count_order())


def pane_index(*durations: timedelta) -> Column:
    """Return the index of the pickup's pane, a time bucket whose size is the GCD of the durations in whole seconds."""
    pane_seconds = math.gcd(*(int(duration.total_seconds()) for duration in durations))
    return F.floor(epoch_seconds(F.col(PICKUP_TIME_COLUMN)) / pane_seconds).alias(
        "pane"
    )


def explode_panes_to_windows(
    panes: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Emit each pane's ``rides`` once per containing window. All pickups in a pane map to the same windows."""
    windows = panes.select(
        F.window(PICKUP_TIME_COLUMN, _seconds(length), _seconds(slide)),
        "pulocationid",
        "rides",
    )
    return windows.selectExpr(
        "window.start AS window_start",
        "window.end AS window_end",
        "pulocationid",
        "rides",
    )


def window_count_parts(
    rides: DataFrame, length: timedelta, slide: timedelta
) -> DataFrame:
    """Compute partial ride counts per location and sliding window, pre-aggregating each ride into a single pane."""
    panes = rides.groupBy(pane_index(length, slide), "pulocationid").agg(
        F.max(PICKUP_TIME_COLUMN).alias(PICKUP_TIME_COLUMN), _ride_count()
    )
    return explode_panes_to_windows(panes, length, slide)


def hourly_counts(rides: DataFrame) -> DataFrame:
    """Count rides per clock hour and location, excluding those with a null pickup time or location."""
    valid_rides = rides.dropna(subset=[PICKUP_TIME_COLUMN, "pulocationid"])
    return valid_rides.groupBy(
        hour_start(F.col(PICKUP_TIME_COLUMN)).alias("hour_start"), "pulocationid"
    ).agg(_ride_count())


def hourly_leaders(counts: DataFrame, zones: DataFrame, places: int) -> DataFrame:
    """Return the top ``places`` locations per hour from materialized hourly counts, with their zone names."""
    top_locations = top_per_group(counts, ["hour_start"], ride_count_order(), places)
    with_zones = join_zone(top_locations, zones, "pulocationid", "left", zone="zone")
    return with_zones.select("hour_start", "place", "pulocationid", "zone", "rides")


def deduplicate_ride_stream(rides: DataFrame) -> DataFrame:
    """Deduplicate rides that have a pickup time, emitting each in its first micro-batch. Requires update mode.

    ``dropDuplicates`` would shuffle all duplicates of a ride to one task. This tracks the min and max
    batch time per ride instead; the two are equal only until a later batch contains a duplicate.
    """
    with_batch_time = rides.filter(F.col(PICKUP_TIME_COLUMN).isNotNull()).withColumn(
        "batch_time", F.current_timestamp()
    )
    flagged_rides = with_batch_time.groupBy("topic", *DELIMITED_RIDE_SCHEMA).agg(
        (F.min("batch_time") == F.max("batch_time")).alias("is_new")
    )
    return flagged_rides.filter("is_new").drop("is_new")


def spell_parts(rides: DataFrame, gap: timedelta) -> DataFrame:
    """Build partial sessions per location and day. Each spans at most ``gap``, so none crosses a session boundary."""
    valid_rides = rides.dropna(subset=[PICKUP_TIME_COLUMN, "pulocationid"])
    by_pane = valid_rides.groupBy(
        "pulocationid",
        F.col(PICKUP_TIME_COLUMN).cast("date").alias("day"),
        pane_index(gap),
    )
    first_pickup = F.min(PICKUP_TIME_COLUMN).alias("first_pickup")
    last_pickup = F.max(PICKUP_TIME_COLUMN).alias("last_pickup")
    return by_pane.agg(first_pickup, last_pickup, _ride_count()).drop("day", "pane")


def join_spells(
    parts: DataFrame, gap: timedelta, within: Sequence[str] = ()
) -> DataFrame:
    """Merge partial sessions per location, starting a new session after more than ``gap`` of inactivity."""
    keys = ["pulocationid", *within]
    window_spec = Window.partitionBy(*keys).orderBy("first_pickup")
    previous_end = F.max("last_pickup").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_parts = parts.withColumn(
        "starts_anew", F.col("first_pickup") - previous_end > _interval(gap)
    )
    by_session = flagged_parts.withColumn(
        "spell", F.count_if("starts_anew").over(window_spec)
    ).groupBy(*keys, "spell")
    first_pickup = F.min("first_pickup").alias("first_pickup")
    last_pickup = F.max("last_pickup").alias("last_pickup")
    return by_session.agg(
        first_pickup, last_pickup, F.sum("rides").alias("rides")
    ).drop("spell")


def topic_health(rides: DataFrame, delay: timedelta) -> DataFrame:
    """Count messages per topic and arrival hour: total, missing pickup time, future-dated, late and on time."""
    zero_delay = _interval(timedelta(0))
    max_delay = _interval(delay)
    return rides.groupBy(
        "topic", hour_start(F.col("msg_time")).alias("arrival_hour")
    ).agg(
        F.count("*").alias("messages"),
        F.count_if(F.col(PICKUP_TIME_COLUMN).isNull()).alias("no_pickup_time"),
        F.count_if(_arrival_delay() < zero_delay).alias("future_dated"),
        F.count_if(_arrival_delay() > max_delay).alias("late"),
        F.count_if(is_on_time(delay)).alias("on_time"),
    )


def daily_zone_revenue(json_rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Aggregate ride count and revenue per pickup date and known zone."""
    pickups = json_rides.filter(F.col(PICKUP_TIME_COLUMN).isNotNull()).select(
        F.col(PICKUP_TIME_COLUMN).cast("date").alias("pickup_date"),
        F.col("pu_location_id").alias("locationid"),
        "total_amount",
    )
    with_zones = join_zone(
        pickups, filter_known_zones(zones), "locationid", borough="borough", zone="zone"
    )
    return with_zones.groupBy("pickup_date", "locationid", "borough", "zone").agg(
        _ride_count(), F.sum("total_amount").cast(AMOUNT_SUM_TYPE).alias("total_amount")
    )
