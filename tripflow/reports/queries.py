"""Entry points that run the reports on a dataset directory."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trips import register_payment_label
from tripflow.models.queries import get_fhv_facts, get_taxi_facts
from tripflow.operators.frames import union_all
from tripflow.plans.layouts import build_day_table
from tripflow.reports import bases, demand, revenue, travel_times
from tripflow.schemas import FHV, FHVHV, GREEN, SERVICES, YELLOW
from tripflow.sources.dataset import Dataset
from tripflow.sources.warehouse import Warehouse, register_temp_view


def fhv_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the for-hire table."""
    return Dataset(spark, data_dir).trips(FHV).agg(F.count("*").alias("records"))


def bases_between(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2019, 3, 1),
    end: datetime = datetime(2019, 3, 31),
) -> DataFrame:
    """Return the bases active in a time range, from both the raw table and a copy partitioned by day."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    raw_trips = warehouse.attach_parquet(FHV.table, dataset.path(FHV.table))
    layouts = {
        "plain": raw_trips,
        "by_day": build_day_table(warehouse, "fhv_by_day", raw_trips),
    }
    return union_all(
        bases.find_active_bases(df, start, end).select(F.lit(name).alias("layout"), "*")
        for name, df in layouts.items()
    )


def service_month_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly trip counts and shares for the green, yellow and for-hire services."""
    dataset = Dataset(spark, data_dir)
    return revenue.service_shares(get_taxi_facts(dataset), get_fhv_facts(dataset))


def revenue_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly taxi revenue and year-over-year growth per service."""
    return revenue.year_over_year(get_taxi_facts(Dataset(spark, data_dir)))


def borough_revenue_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up taxi revenue by pickup zone, borough and service, with a grand total."""
    return revenue.borough_subtotals(get_taxi_facts(Dataset(spark, data_dir)))


def payment_mix_and_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the taxi payment mix and tip rates per borough. Also registers the payment label SQL function."""
    register_payment_label(spark)
    return revenue.payment_mix(get_taxi_facts(Dataset(spark, data_dir)))


def fare_percentiles_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median and upper percentiles of taxi fares per service and month."""
    return revenue.fare_percentiles(get_taxi_facts(Dataset(spark, data_dir)))


def top_routes_per_borough(
    spark: SparkSession, data_dir: str, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` routes by revenue per taxi service and pickup borough."""
    return revenue.top_routes(get_taxi_facts(Dataset(spark, data_dir)), top_n)


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yellow taxi trips whose fare is more than twice their route's median."""
    yellow_trips = Dataset(spark, data_dir).trips(YELLOW)
    return revenue.find_fare_outliers(
        yellow_trips.select("vendorid", YELLOW.pickup, *demand.ROUTE_KEY, "fare_amount")
    )


def zone_flow_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the origin-destination matrix for all four services."""
    return demand.flow_matrix(Dataset(spark, data_dir).all_trips(), list(SERVICES))


def hourly_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips per service, weekday and hour."""
    return demand.hourly_profile(Dataset(spark, data_dir).all_trips(), list(SERVICES))


def zone_hourly_imbalance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the imbalance between drop-offs and pickups per zone and hour, across all services."""
    dataset = Dataset(spark, data_dir)
    return demand.hourly_imbalance(dataset.all_trips(), dataset.zones())


def zone_daily_demand_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily yellow taxi pickups per location with the seven-day moving average and the count a week earlier."""
    return demand.daily_trend(Dataset(spark, data_dir).all_trips([YELLOW]))


def peak_trips_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of concurrent trips per high-volume operator and day."""
    return demand.peak_concurrency(
        Dataset(spark, data_dir).trips(FHVHV), "hvfhs_license_num"
    )


def approx_frequent_routes(
    spark: SparkSession, data_dir: str, min_share: float = 0.0015
) -> DataFrame:
    """Return routes with at least ``min_share`` of the trips across all services."""
    routes = demand.frequent_routes(Dataset(spark, data_dir).all_trips(), min_share)
    return routes.withColumnRenamed("trips", "approx_trips")


def zone_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score zones by PageRank, weighting each route by its trip count."""
    dataset = Dataset(spark, data_dir)
    return demand.zone_page_rank(dataset.all_trips(), dataset.zones())


def fhv_route_travel_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile travel time per for-hire route."""
    return travel_times.route_times(get_fhv_facts(Dataset(spark, data_dir)))


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail trip durations per service and hour of day."""
    return travel_times.estimated_hourly_quantiles(Dataset(spark, data_dir).all_trips())


def zone_fastest_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest zone-to-zone travel times from high-volume trips, including pairs with no direct trips."""
    dataset = Dataset(spark, data_dir)
    return travel_times.fastest_times(dataset.trips(FHVHV), dataset.zones())


def fhv_base_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each dispatching base's activity per month."""
    return bases.summarise_monthly_activity(Dataset(spark, data_dir).trips(FHV))


def base_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group for-hire bases into networks that dispatch each other's vehicles."""
    return bases.find_base_networks(Dataset(spark, data_dir).trips(FHV))


def approx_bases_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct affiliated bases per pickup location and overall, from stored monthly HLL sketches."""
    sketches = bases.store_base_sketches(
        Warehouse.scratch(spark), "base_sketches", Dataset(spark, data_dir).trips(FHV)
    )
    return bases.estimate_distinct_bases(sketches)
