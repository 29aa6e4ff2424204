"""Zone demand models: clustering by hourly pickup profile and forecasting hourly pickups."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import hour_start, timestamp_ntz_lit
from tripflow.functions.trips import safe_divide
from tripflow.models.zones import join_zone
from tripflow.workspace import materialize

HOURS = range(24)
SEEDS = range(20)
MAX_ITERATIONS = 1000

# Weekly pickups at which a zone's hourly profile and the citywide profile are weighted equally.
PRIOR_PICKUPS = 40
HALF_LIFE_DAYS = 56
# Standard deviations from the baseline forecast at which an hourly slot's own median gets 50% weight.
PEAK_DEVIATIONS = 5


def build_hourly_profiles(trips: DataFrame) -> DataFrame:
    """Return the ``trips`` count, ``peak_hour`` and ``profile`` (24 hourly shares) for each pickup location."""
    counts = trips.dropna(subset=["pulocationid", "pickup_datetime"])
    counts = counts.groupBy(
        "pulocationid", F.hour("pickup_datetime").alias("hour")
    ).count()
    by_hour = F.expr(
        f"array({', '.join(f'sum(IF(hour = {hour}, count, 0))' for hour in HOURS)})"
    )
    locations = counts.groupBy("pulocationid").agg(
        F.sum("count").alias("trips"), by_hour.alias("by_hour")
    )
    return locations.selectExpr(
        "pulocationid",
        "trips",
        "CAST(array_position(by_hour, array_max(by_hour)) - 1 AS INT) AS peak_hour",
        "transform(by_hour, pickups -> pickups / trips) AS profile",
    )


def _fit_k_means(profiles: DataFrame, num_clusters: int) -> KMeansModel:
    """Fit k-means to convergence, retrying with another seed if any cluster is empty."""
    for seed in SEEDS:
        model = KMeans(
            k=num_clusters, tol=1e-12, maxIter=MAX_ITERATIONS, seed=seed
        ).fit(profiles)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model
    raise RuntimeError(f"No start led to {num_clusters} non-empty clusters.")


def cluster_locations(trips: DataFrame, num_clusters: int) -> DataFrame:
    """Group pickup locations by profile into ``num_clusters`` clusters, or one per distinct profile if fewer.

    ``cluster`` is the smallest location ID in the cluster; ``distance`` is the Euclidean distance to the centroid.
    """
    profiles = materialize(
        build_hourly_profiles(trips).sortWithinPartitions("pulocationid"), "profiles"
    )
    if profiles.select("profile").distinct().count() <= num_clusters:
        clustered = profiles.withColumns(
            {"prediction": F.col("profile"), "distance": F.lit(0.0)}
        )
    else:
        profiles = profiles.withColumn("features", array_to_vector(F.col("profile")))
        model = _fit_k_means(profiles, num_clusters)
        centroids = F.array(*map(F.lit, model.clusterCenters()))
        squared_diffs = F.zip_with(
            "profile", centroids[F.col("prediction")], lambda x, mean: (x - mean) ** 2
        )
        distance = F.sqrt(
            F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        )
        clustered = model.transform(profiles).withColumn("distance", distance)
    cluster_id = F.min("pulocationid").over(Window.partitionBy("prediction"))
    return clustered.select(
        "pulocationid", "trips", "peak_hour", cluster_id.alias("cluster"), "distance"
    )


def _with_week_weights(history: DataFrame, first_day: date) -> DataFrame:
    """Add ``week`` (counted back from ``first_day``) and that week's normalised ``weight`` to the hourly counts.

    The weight increases with recency and with the number of days that have trips. Daily volume is log-scaled so
    that neither a few bad timestamps nor a demand spike gives a week too much weight.
    """
    age_days = F.date_diff(F.lit(first_day), F.col("hour_start").cast("date"))
    with_age = history.withColumns({"age": age_days, "week": F.ceil(age_days / 7)})
    decay = F.pow(F.lit(0.5), F.least(F.col("age") / HALF_LIFE_DAYS, F.lit(100)))
    daily = with_age.groupBy("week", "age").agg(
        (F.log1p(F.sum("trips")) * decay).alias("weight")
    )
    week_weights = daily.groupBy("week").agg(
        (F.sum("weight") / daily.agg(F.sum("weight")).scalar()).alias("weight")
    )
    return with_age.join(week_weights, "week")


def _weighted_median_pickups(
    weighted_history: DataFrame, output_col: str, *keys: str
) -> DataFrame:
    """Return the weighted median of weekly pickups grouped by ``keys``, omitting groups whose median is 0."""
    weekly = weighted_history.groupBy(*keys, "week", "weight").agg(
        F.sum("trips").alias("trips")
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy(*keys).orderBy(F.desc("trips"))
    )
    lower_half = weekly.withColumn("reach", cumulative_weight).filter("reach >= 0.5")
    return lower_half.groupBy(*keys).agg(F.max("trips").alias(output_col))


def _with_forecast(grid: DataFrame, weighted_history: DataFrame) -> DataFrame:
    """Add ``forecast_trips`` to a grid of all zones and hours of one week."""
    grouping_keys = {
        "in_zone": ["locationid"],
        "in_zone_hour": ["locationid", "hour"],
        "in_slot": ["locationid", "weekday", "hour"],
        "in_hour": ["hour"],
        "on_weekday": ["weekday"],
    }
    for output_col, keys in grouping_keys.items():
        grid = grid.join(
            _weighted_median_pickups(weighted_history, output_col, *keys), keys, "left"
        )

    def normalise(pickups: Column, repeats: int) -> Column:
        return F.zeroifnull(
            safe_divide(
                pickups * repeats, F.sum(pickups).over(Window.partitionBy("locationid"))
            )
        )

    hour_share = normalise(
        F.col("in_zone_hour") + PRIOR_PICKUPS * normalise(F.col("in_hour"), 7), 7
    )
    weekday_share = normalise(F.col("on_weekday"), 24)
    grid = grid.fillna(0, list(grouping_keys)).withColumn(
        "shaped", F.col("in_zone") * weekday_share * hour_share
    )
    residual = F.col("in_slot") - F.col("shaped")
    residual_weight = residual**2 / (
        residual**2 + PEAK_DEVIATIONS**2 * (F.col("shaped") + 1)
    )
    return grid.withColumn(
        "forecast_trips", F.col("shaped") + residual_weight * residual
    )


def forecast_week(trips: DataFrame, zones: DataFrame, first_day: date) -> DataFrame:
    """Forecast each zone's pickups for the 168 hours starting at ``first_day``, using only earlier pickups.

    The baseline distributes a zone's weekly volume using the citywide weekday profile and a blend of the zone and
    citywide hourly profiles. Slots that consistently deviate from it are adjusted towards their own median. All
    inputs are medians across weeks, so one-off events and spikes do not carry into the forecast. The result also
    includes ``actual_trips`` and ``trips_week_before`` for comparison.
    """
    start = timestamp_ntz_lit(first_day)
    one_week = F.expr("INTERVAL 7 DAYS")
    join_keys = ["locationid", "hour_start"]
    counts = (
        trips.filter(
            F.col("pickup_datetime") < timestamp_ntz_lit(first_day + timedelta(days=7))
        )
        .groupBy(
            F.col("pulocationid").alias("locationid"),
            hour_start(F.col("pickup_datetime")).alias("hour_start"),
        )
        .agg(F.count("*").alias("trips"))
    )
    counts = materialize(
        join_zone(counts, zones, "locationid", "left_semi"), "hourly-pickups"
    )

    calendar_cols = {"weekday": F.weekday("hour_start"), "hour": F.hour("hour_start")}
    history = counts.filter(F.col("hour_start") < start).withColumns(calendar_cols)
    weighted_history = materialize(_with_week_weights(history, first_day), "history")

    hours = F.sequence(
        start, start + F.expr("INTERVAL 167 HOURS"), F.expr("INTERVAL 1 HOUR")
    )
    grid = zones.select("locationid", F.explode(hours).alias("hour_start"))
    grid = _with_forecast(grid.withColumns(calendar_cols), weighted_history)
    previous_week = counts.withColumn("hour_start", F.col("hour_start") + one_week)
    return (
        grid.join(counts.withColumnRenamed("trips", "actual_trips"), join_keys, "left")
        .join(
            previous_week.withColumnRenamed("trips", "trips_week_before"),
            join_keys,
            "left",
        )
        .select(*join_keys, "actual_trips", "trips_week_before", "forecast_trips")
        .fillna(0)
    )
