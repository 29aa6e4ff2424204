"""Reports on the fact tables: market shares, revenue, payment and fares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import trunc_to_month
from tripflow.functions.trips import safe_divide
from tripflow.operators.frames import broadcast_if_small, create_small_df, union_all
from tripflow.operators.quantiles import interpolated_percentiles
from tripflow.operators.ranking import top_per_group
from tripflow.schemas import FHV
from tripflow.workspace import materialize


def _with_non_null_pickup_month(facts: DataFrame) -> DataFrame:
    pickup = F.col("pickup_datetime")
    return facts.filter(pickup.isNotNull()).withColumn(
        "pickup_month", trunc_to_month(pickup)
    )


def service_shares(taxi_facts: DataFrame, fhv_facts: DataFrame) -> DataFrame:
    """Compute each service's trip count and share of trips per pickup month."""
    trips = union_all(
        [taxi_facts, fhv_facts.withColumn("service_type", F.lit(FHV.label))]
    )
    monthly_counts = (
        _with_non_null_pickup_month(trips)
        .groupBy("pickup_month", "service_type")
        .agg(F.count("*").alias("trips"))
    )
    return monthly_counts.withColumn(
        "share",
        F.col("trips") / F.sum("trips").over(Window.partitionBy("pickup_month")),
    )


def year_over_year(facts: DataFrame) -> DataFrame:
    """Compute quarterly revenue per service and its growth over the same quarter of the previous year."""
    quarterly_revenue = (
        _with_non_null_pickup_month(facts)
        .withColumns(
            {
                "pickup_year": F.year("pickup_month"),
                "pickup_quarter": F.quarter("pickup_month"),
            }
        )
        .groupBy("service_type", "pickup_year", "pickup_quarter")
        .agg(F.sum("total_amount").alias("revenue"))
    )
    prior_year_window = (
        Window.partitionBy("service_type", "pickup_quarter")
        .orderBy("pickup_year")
        .rangeBetween(-1, -1)
    )
    with_prior_year = quarterly_revenue.withColumn(
        "prior_revenue", F.max("revenue").over(prior_year_window)
    )
    return with_prior_year.withColumn(
        "growth",
        safe_divide(F.col("revenue") - F.col("prior_revenue"), F.col("prior_revenue")),
    )


def borough_subtotals(facts: DataFrame) -> DataFrame:
    """Aggregate trips and revenue per pickup zone, with borough and service subtotals and a grand total."""
    group_keys = ["service_type", "pickup_borough", "pickup_zone"]
    zone_totals = facts.groupBy(*group_keys).agg(
        F.count("*").alias("trips"), F.sum("total_amount").alias("revenue")
    )
    # A rollup over empty input returns no rows. Add a zero-trip placeholder row to preserve the
    # grand total; it is filtered out at every other level.
    zone_totals = union_all(
        [zone_totals, create_small_df(facts.sparkSession, [(0,)], {"trips": "bigint"})]
    )
    level = (
        F.when(F.grouping("service_type") == 1, "total")
        .when(F.grouping("pickup_borough") == 1, "service")
        .when(F.grouping("pickup_zone") == 1, "borough")
        .otherwise("zone")
    )
    rollup = zone_totals.rollup(*group_keys).agg(
        level.alias("level"),
        F.sum("trips").alias("trips"),
        F.sum("revenue").alias("revenue"),
    )
    return rollup.filter((F.col("trips") > 0) | (F.col("level") == "total")).select(
        "level", *group_keys, "trips", "revenue"
    )


def payment_mix(facts: DataFrame) -> DataFrame:
    """Compute each payment type's trip share and tip-to-fare ratio per service and pickup borough."""
    group_keys = ["service_type", "pickup_borough"]
    has_tip_rate = (F.col("fare_amount") > 0) & F.col("tip_amount").isNotNull()
    total_tips, total_fares = (
        F.sum(F.when(has_tip_rate, F.col(name)))
        for name in ("tip_amount", "fare_amount")
    )
    payment_stats = facts.groupBy(*group_keys, "payment_type_description").agg(
        F.count("*").alias("trips"),
        safe_divide(total_tips, total_fares).alias("tip_rate"),
    )
    share = F.col("trips") / F.sum("trips").over(Window.partitionBy(*group_keys))
    return payment_stats.select(
        *group_keys,
        "payment_type_description",
        "trips",
        share.alias("share"),
        "tip_rate",
    )


def fare_percentiles(facts: DataFrame) -> DataFrame:
    """Compute the exact median, 90th and 99th percentile of positive fares per service and pickup month."""
    fares = _with_non_null_pickup_month(facts).filter(F.col("fare_amount") > 0)
    percentiles = {"fare_p50": 50, "fare_p90": 90, "fare_p99": 99}
    monthly_stats = interpolated_percentiles(
        fares, ["service_type", "pickup_month"], "fare_amount", percentiles
    )
    return monthly_stats.withColumnRenamed("size", "trips")


def top_routes(facts: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` routes by revenue per service and pickup borough, with their rank in ``place``."""
    group_keys = ["service_type", "pickup_borough"]
    route_keys = [
        "pickup_locationid",
        "dropoff_locationid",
        "pickup_zone",
        "dropoff_zone",
    ]
    routes = (
        facts.filter(F.col("total_amount").isNotNull())
        .groupBy(*group_keys, *route_keys)
        .agg(F.count("*").alias("trips"), F.sum("total_amount").alias("revenue"))
    )
    order_by = [
        F.desc("revenue"),
        F.asc("pickup_locationid"),
        F.asc("dropoff_locationid"),
    ]
    return top_per_group(routes, group_keys, order_by, top_n).select(
        *group_keys, "place", *route_keys, "trips", "revenue"
    )


def find_fare_outliers(trips: DataFrame, factor: int = 2) -> DataFrame:
    """Return raw trips whose fare exceeds ``factor`` times their route's median fare.

    The medians are computed first and joined back to avoid shuffling the trips by route.
    """
    route_keys = ["pulocationid", "dolocationid"]
    fares = trips.dropna(subset=route_keys).filter(F.col("fare_amount") > 0)
    medians = interpolated_percentiles(
        fares, route_keys, "fare_amount", {"median_fare": 50}
    )
    medians = materialize(
        medians.withColumnRenamed("size", "route_trips"), "route-medians"
    )
    # The median of two-decimal amounts has at most three decimal places, so this cast recovers it exactly.
    threshold = F.col("median_fare").cast("decimal(13,3)") * factor
    joined = fares.join(
        broadcast_if_small(medians.withColumn("_limit", threshold)), route_keys
    )
    return joined.filter(F.col("fare_amount") > F.col("_limit")).select(
        *trips.columns, "median_fare", "route_trips"
    )
