"""The zone dimension and helpers for joining it to pickup and drop-off locations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import broadcast_if_small


def zone_dimension(lookup: DataFrame) -> DataFrame:
    """Build the zone dimension, relabeling "Boro" service zones as "Green" because green taxis serve them."""
    service_zone = F.replace("service_zone", F.lit("Boro"), F.lit("Green"))
    return lookup.select(
        "locationid", "borough", "zone", service_zone.alias("service_zone")
    )


def is_known_borough(borough: Column) -> Column:
    """Return a predicate that is false for placeholder lookup entries, whose borough is "Unknown" or null."""
    return borough.isNotNull() & (borough != "Unknown")


def filter_known_zones(zones: DataFrame) -> DataFrame:
    """Filter out placeholder zones with an unknown or null borough."""
    return zones.filter(is_known_borough(F.col("borough")))


def join_zone(
    df: DataFrame,
    zones: DataFrame,
    location_column: str,
    how: str = "inner",
    **aliases: str,
) -> DataFrame:
    """Join ``zones`` on ``location_column``. ``aliases`` maps the zone columns to add to their output names.

    ``join_zone(trips, zones, "pulocationid", zone="puzone")`` adds the pickup zone's name as ``puzone``.
    """
    lookup = zones.select(
        F.col("locationid").alias("_zone_id"),
        *(F.col(name).alias(alias) for name, alias in aliases.items()),
    )
    return df.join(
        broadcast_if_small(lookup), F.col(location_column) == F.col("_zone_id"), how
    ).drop("_zone_id")


def with_zone_names(
    trips: DataFrame, zones: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``puborough``, ``puzone``, ``doborough`` and ``dozone`` to raw trips."""
    trips = join_zone(
        trips, zones, "pulocationid", how, borough="puborough", zone="puzone"
    )
    return join_zone(
        trips, zones, "dolocationid", how, borough="doborough", zone="dozone"
    )
