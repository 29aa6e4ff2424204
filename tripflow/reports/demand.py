"""Reports on trip demand by location and time.

``trips`` holds raw trips in the common schema (:meth:`tripflow.sources.dataset.Dataset.all_trips`). Every
report aggregates before applying window functions, so window sizes depend on the number of zones and
time periods rather than on trip volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trips import safe_divide, trip_seconds
from tripflow.models.zones import join_zone, filter_known_zones
from tripflow.operators.frames import create_small_df
from tripflow.operators.graphs import page_rank
from tripflow.operators.ranking import first_per_group
from tripflow.schemas import TIMESTAMP_TYPE
from tripflow.workspace import materialize

ROUTE_KEY = ["pulocationid", "dolocationid"]


def count_trips_per_route(trips: DataFrame) -> DataFrame:
    """Count trips per route, excluding those with a null pickup or drop-off location."""
    return (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(F.count("*").alias("trips"))
    )


def flow_matrix(trips: DataFrame, services: Sequence[str]) -> DataFrame:
    """Count trips per route, pivoted by service, with totals for the route and its reverse direction."""
    service_counts = [
        F.count_if(F.col("service") == name).alias(f"{name}_trips") for name in services
    ]
    routes = (
        trips.dropna(subset=ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(*service_counts, F.count("*").alias("trips"))
    )
    bidirectional_trips = F.sum("trips").over(
        Window.partitionBy(F.least(*ROUTE_KEY), F.greatest(*ROUTE_KEY))
    )
    outbound_trips = F.when(
        F.col("pulocationid") != F.col("dolocationid"), F.col("trips")
    ).otherwise(0)
    return routes.withColumn("return_trips", bidirectional_trips - outbound_trips)


def frequent_routes(trips: DataFrame, min_share: float) -> DataFrame:
    """Return routes with at least ``min_share`` of all trips, with their ``trips`` and the ``total_trips``.

    Route cardinality is low enough that exact counts in each task are cheaper than maintaining a sketch.
    """
    routes = count_trips_per_route(trips)
    routes = routes.withColumn("total_trips", routes.agg(F.sum("trips")).scalar())
    return routes.filter(F.col("trips") >= min_share * F.col("total_trips"))


def zone_page_rank(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Return every zone with its ``outgoing_trips`` and its PageRank ``score`` in the trip graph."""
    routes = count_trips_per_route(trips)
    for location_col in ROUTE_KEY:
        routes = join_zone(routes, zones, location_col, "left_semi")
    edges = materialize(routes.toDF("src", "dst", "weight"), "zone-flows")
    outgoing = edges.groupBy(F.col("src").alias("node")).agg(
        F.sum("weight").alias("outgoing_trips")
    )
    ranks = page_rank(zones.select(F.col("locationid").alias("node")), edges)
    ranks = ranks.join(outgoing, "node", "left").fillna(0, "outgoing_trips")
    return ranks.select(F.col("node").alias("locationid"), "outgoing_trips", "score")


def hourly_profile(trips: DataFrame, services: Sequence[str]) -> DataFrame:
    """Count trips per service and hour of the week, including hours with no trips. Monday is weekday 1."""
    group_keys = ["service", "weekday", "pickup_hour"]
    pickups = trips.filter(F.col("pickup_datetime").isNotNull()).select(
        "service",
        (F.weekday("pickup_datetime") + 1).alias("weekday"),
        F.hour("pickup_datetime").alias("pickup_hour"),
        F.lit(1).alias("trips"),
    )
    hour_spine = create_small_df(
        trips.sparkSession,
        product(services, range(1, 8), range(24), [0]),
        dict(pickups.dtypes),
    )
    counts = (
        pickups.unionByName(hour_spine)
        .groupBy(*group_keys)
        .agg(F.sum("trips").alias("trips"))
    )
    return counts.withColumn(
        "share",
        safe_divide(F.col("trips"), F.sum("trips").over(Window.partitionBy("service"))),
    )


def hourly_imbalance(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute pickups, drop-offs and ``surplus`` (drop-offs minus pickups) per known zone and hour of day."""
    events = F.array(
        *(
            F.struct(
                F.col(location_col).alias("locationid"),
                F.hour(time_col).alias("hour"),
                F.lit(is_dropoff).alias("arrives"),
            )
            for location_col, time_col, is_dropoff in zip(
                ROUTE_KEY, ("pickup_datetime", "dropoff_datetime"), (False, True)
            )
        )
    )
    counts = (
        trips.select(F.inline(events))
        .dropna()
        .groupBy("locationid", "hour")
        .agg(
            F.count_if(~F.col("arrives")).alias("pickups"),
            F.count_if("arrives").alias("dropoffs"),
        )
    )
    zone_counts = join_zone(
        counts, filter_known_zones(zones), "locationid", zone="zone"
    )
    surplus = F.col("dropoffs") - F.col("pickups")
    return zone_counts.select(
        "locationid", "zone", "hour", "pickups", "dropoffs", surplus.alias("surplus")
    )


def daily_trend(trips: DataFrame) -> DataFrame:
    """Count pickups per location and day, with the seven-day moving average and the count a week earlier.

    The windows use range frames over days, so a day without trips counts as 0 without needing a row.
    """
    daily_counts = (
        trips.dropna(subset=["pulocationid", "pickup_datetime"])
        .groupBy(
            "pulocationid", F.col("pickup_datetime").cast("date").alias("pickup_date")
        )
        .agg(F.count("*").alias("trips"))
    )
    location_window = Window.partitionBy("pulocationid").orderBy(
        F.unix_date("pickup_date")
    )
    return daily_counts.withColumns(
        {
            "mean_7_days": F.sum("trips").over(location_window.rangeBetween(-6, 0)) / 7,
            "trips_week_before": F.coalesce(
                F.sum("trips").over(location_window.rangeBetween(-7, -7)), F.lit(0)
            ),
        }
    )


def peak_concurrency(trips: DataFrame, operator_col: str) -> DataFrame:
    """Return the peak number of concurrent trips per operator and day, and when it was first reached.

    Trips with a non-positive duration or lasting more than a day are ignored. The rest emit a +1 event at
    pickup and a -1 event at drop-off; a trip that spans midnight emits another +1 at the start of its second
    day. Summing events per timestamp leaves at most 86,400 rows per operator and day regardless of trip
    volume, and each day can be processed independently.
    """
    pickup = F.col("pickup_datetime")
    dropoff = F.col("dropoff_datetime")
    dropoff_day_start = dropoff.cast("date").cast(TIMESTAMP_TYPE)

    def make_event(timestamp: Column, delta: int) -> Column:
        return F.struct(timestamp.alias("instant"), F.lit(delta).alias("change"))

    events = F.array(
        make_event(pickup, 1),
        make_event(
            F.when(
                (pickup < dropoff_day_start) & (dropoff_day_start < dropoff),
                dropoff_day_start,
            ),
            1,
        ),
        make_event(F.when(dropoff_day_start < dropoff, dropoff), -1),
    )
    net_changes = (
        trips.filter((dropoff > pickup) & (trip_seconds() <= 24 * 3600))
        .select(operator_col, F.inline(events))
        .filter(F.col("instant").isNotNull())
        .groupBy(operator_col, "instant")
        .agg(F.sum("change").alias("change"))
        .withColumn("trip_date", F.col("instant").cast("date"))
    )
    group_keys = [operator_col, "trip_date"]
    concurrency = net_changes.withColumn(
        "peak_trips",
        F.sum("change").over(Window.partitionBy(*group_keys).orderBy("instant")),
    )
    peaks = first_per_group(
        concurrency, group_keys, [F.desc("peak_trips"), F.asc("instant")]
    )
    return peaks.select(*group_keys, "peak_trips", F.col("instant").alias("peak_time"))
