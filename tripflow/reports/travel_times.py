"""Reports on trip durations and travel times between zones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trips import trip_seconds
from tripflow.models.zones import join_zone, filter_known_zones
from tripflow.operators.graphs import shortest_paths
from tripflow.operators.quantiles import discrete_percentiles

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000


def _with_positive_duration(trips: DataFrame) -> DataFrame:
    """Filter to trips with a positive duration and add it as ``seconds``."""
    return trips.filter(
        F.col("dropoff_datetime") > F.col("pickup_datetime")
    ).withColumn("seconds", trip_seconds())


def route_times(facts: DataFrame) -> DataFrame:
    """Compute each route's trip count and exact median and 90th percentile duration in seconds."""
    route_keys = ["pickup_locationid", "dropoff_locationid"]
    route_stats = discrete_percentiles(
        _with_positive_duration(facts),
        route_keys,
        "seconds",
        {"median_seconds": 50, "p90_seconds": 90},
    )
    return route_stats.withColumnRenamed("size", "trips")


def estimated_hourly_quantiles(trips: DataFrame) -> DataFrame:
    """Estimate median and tail durations per service and pickup hour, using bounded-size quantile sketches."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        "seconds", [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    by_hour = _with_positive_duration(trips).groupBy(
        "service", F.hour("pickup_datetime").alias("pickup_hour")
    )
    by_hour = by_hour.agg(F.count("*").alias("trips"), estimates.alias("estimates"))
    percentile_cols = {
        f"p{percentile}_seconds": F.col("estimates")[index]
        for index, percentile in enumerate(percentiles)
    }
    return by_hour.withColumns(percentile_cols).drop("estimates")


def fastest_times(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Compute shortest-path travel times between known zones, weighting each route by its median duration.

    Also returns the number of ``legs`` in each path, and ``direct_seconds`` for pairs with direct trips.
    """
    route_keys = ["pulocationid", "dolocationid"]
    interzone_trips = _with_positive_duration(trips).filter(
        F.col("pulocationid") != F.col("dolocationid")
    )
    for location_col in route_keys:
        interzone_trips = join_zone(
            interzone_trips, filter_known_zones(zones), location_col, "left_semi"
        )
    edges = discrete_percentiles(
        interzone_trips, route_keys, "seconds", {"median": 50}
    ).drop("size")
    paths = shortest_paths(edges.toDF("src", "dst", "length"))
    return paths.toDF(
        "from_locationid", "to_locationid", "seconds", "legs", "direct_seconds"
    )
