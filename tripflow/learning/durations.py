"""Trip duration prediction from features available at pickup.

Log duration is modelled as an hour effect plus hierarchical route effects, from coarse to fine:
the borough pair, each zone paired with the borough at the other end, and the route itself.
Each effect is the mean residual after the previous effects, shrunk towards zero when few trips
support it. High-volume routes get their own estimate, while unseen routes fall back to zone effects.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.trips import trip_seconds
from tripflow.models.zones import with_zone_names
from tripflow.operators.frames import broadcast_if_small
from tripflow.workspace import materialize, materialize_with_metrics

MIN_SECONDS, MAX_SECONDS = 60, 10_800

ROUTE = ["pulocationid", "dolocationid"]
BOROUGHS = ["within_zone", "puborough", "doborough"]

# Grouping columns and prior strength for each effect (the trip count at which it is shrunk by 50%).
ROUTE_EFFECTS = (
    (BOROUGHS, 1),
    ([*BOROUGHS, "pulocationid"], 4),
    ([*BOROUGHS, "dolocationid"], 4),
    ([*BOROUGHS, *ROUTE], 0.5),
)
HOUR_PRIOR_TRIPS = 10


def filter_plausible_trips(trips: DataFrame) -> DataFrame:
    """Keep trips with both locations and a plausible duration, and add that duration as ``actual_seconds``."""
    with_duration = trips.dropna(subset=ROUTE).withColumn(
        "actual_seconds", trip_seconds()
    )
    return with_duration.filter(
        F.col("actual_seconds").between(MIN_SECONDS, MAX_SECONDS)
    )


def _pickup_hour_bucket() -> Column:
    """Return the pickup hour bucket: 0-23 on weekdays and 24-47 at weekends."""
    return F.hour("pickup_datetime") + F.when(
        F.weekday("pickup_datetime") >= 5, 24
    ).otherwise(0)


def _sum_over_partition(value: Column | str, columns: Sequence[str]) -> Column:
    return F.sum(value).over(Window.partitionBy(*columns))


@dataclass(frozen=True)
class DurationModel:
    """Hierarchical model of log trip duration.

    ``cells`` holds ``trips``, ``hour_effect`` and total ``log_seconds`` net of that effect per route and hour bucket.
    """

    cells: DataFrame
    mean_log_seconds: float | None
    zones: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, zones: DataFrame) -> DurationModel:
        """Fit the model in a single scan of the output of ``filter_plausible_trips``."""
        trip_count = F.col("trips")
        log_seconds = F.col("log_seconds")
        cells = trips.groupBy(*ROUTE, _pickup_hour_bucket().alias("slot")).agg(
            F.count("*").alias("trips"),
            F.sum(F.log("actual_seconds")).alias("log_seconds"),
        )
        # Estimate hour effects within routes. A route observed in only one hour bucket contributes nothing.
        share_of_route = trip_count / _sum_over_partition(trip_count, ROUTE)
        residual = log_seconds - share_of_route * _sum_over_partition(
            log_seconds, ROUTE
        )
        cells = cells.withColumns(
            {"excess": residual, "evidence": trip_count * (1 - share_of_route)}
        )
        cells = cells.withColumn(
            "hour_effect",
            _sum_over_partition("excess", ["slot"])
            / (_sum_over_partition("evidence", ["slot"]) + HOUR_PRIOR_TRIPS),
        )
        cells = cells.withColumn(
            "log_seconds", log_seconds - trip_count * F.col("hour_effect")
        ).drop("excess", "evidence")
        cells, metrics = materialize_with_metrics(
            cells, "duration-cells", mean="sum(log_seconds) / sum(trips)"
        )
        return cls(cells, metrics["mean"], zones)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_seconds`` using only the pickup time and the pickup and dropoff locations."""
        hour_effects = self.cells.groupBy("slot").agg(
            F.first("hour_effect").alias("hour_effect")
        )
        joined = trips.join(
            broadcast_if_small(self._route_levels(trips)), ROUTE, "left"
        )
        joined = joined.join(
            broadcast_if_small(materialize(hour_effects, "hour-effects")),
            _pickup_hour_bucket() == F.col("slot"),
            "left",
        )
        prediction = F.exp(
            F.coalesce("level", F.lit(self.mean_log_seconds))
            + F.coalesce("hour_effect", F.lit(0.0))
        )
        return joined.select(*trips.columns, prediction.alias("predicted_seconds"))

    def _route_levels(self, trips: DataFrame) -> DataFrame:
        """Estimate the baseline log duration (``level``) of each route in the training data or in ``trips``.

        Rows from ``trips`` have zero weight, so they do not affect the estimates.
        """
        scoring_routes = trips.select(
            *ROUTE, F.lit(0).alias("trips"), F.lit(0.0).alias("log_seconds")
        )
        routes = scoring_routes.unionByName(
            self.cells.select(*scoring_routes.columns)
        ).groupBy(*ROUTE)
        routes = routes.agg(
            F.sum("trips").alias("trips"), F.sum("log_seconds").alias("log_seconds")
        )
        routes = with_zone_names(routes, self.zones, "left").withColumns(
            {
                "within_zone": F.col("pulocationid") == F.col("dolocationid"),
                "level": F.lit(self.mean_log_seconds).cast("double"),
            }
        )
        residual = F.col("log_seconds") - F.col("trips") * F.col("level")
        for columns, prior_trips in ROUTE_EFFECTS:
            effect = _sum_over_partition(residual, columns) / (
                _sum_over_partition("trips", columns) + prior_trips
            )
            routes = routes.withColumn("level", F.col("level") + effect)
        return materialize(routes.select(*ROUTE, "level"), "route-levels")
