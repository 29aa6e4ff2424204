"""Trip fact tables and the monthly revenue aggregate."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import trunc_to_month
from tripflow.functions.trips import safe_divide
from tripflow.models.staging import (
    STAGED_TAXI_SCHEMA,
    stage_taxi_trips,
    union_services,
    with_trip_id_and_payment_label,
    with_wide_amounts,
)
from tripflow.models.zones import join_zone, filter_known_zones
from tripflow.schemas import MODEL_AMOUNT_TYPE, TIMESTAMP_TYPE, Service

# Partition columns of the taxi tables. A trip's records all share one partition, so each can be rebuilt independently.
FACT_PARTITION_COLUMNS = ("service_type", "pickup_month")

REVENUE_KEY = ("revenue_zone", "revenue_month", "service_type")

# Maps each revenue column to the fact column it sums.
REVENUE_SUMS = {
    "revenue_monthly_fare": "fare_amount",
    "revenue_monthly_extra": "extra",
    "revenue_monthly_mta_tax": "mta_tax",
    "revenue_monthly_tip_amount": "tip_amount",
    "revenue_monthly_tolls_amount": "tolls_amount",
    "revenue_monthly_ehail_fee": "ehail_fee",
    "revenue_monthly_improvement_surcharge": "improvement_surcharge",
    "revenue_monthly_total_amount": "total_amount",
    "revenue_monthly_congestion_surcharge": "congestion_surcharge",
}


def with_pickup_month(df: DataFrame, time_column: str = "pickup_datetime") -> DataFrame:
    return df.withColumn("pickup_month", trunc_to_month(F.col(time_column)))


def pickups_by_file(raw: Mapping[Service, DataFrame]) -> DataFrame:
    """Return distinct (pickup month, file month) pairs per service, excluding null vendors as staging does."""
    months_by_service = {
        service: with_pickup_month(df.dropna(subset="vendorid"), service.pickup).select(
            "pickup_month", "file_month"
        )
        for service, df in raw.items()
    }
    return union_services(months_by_service).distinct()


def _join_known_zones(staged: DataFrame, zones: DataFrame) -> DataFrame:
    known_zones = filter_known_zones(zones)
    for prefix in ("pickup", "dropoff"):
        staged = join_zone(
            staged,
            known_zones,
            f"{prefix}_locationid",
            borough=f"{prefix}_borough",
            zone=f"{prefix}_zone",
        )
    return staged


def build_taxi_facts(
    staged: Mapping[Service, DataFrame], zones: DataFrame
) -> DataFrame:
    """Enrich staged taxi trips with pickup and drop-off boroughs and zones, dropping trips with an unknown zone."""
    leading_columns = ["tripid", "vendorid", "service_type", "ratecodeid"]
    leading_columns += [
        f"{prefix}_{suffix}"
        for prefix in ("pickup", "dropoff")
        for suffix in ("locationid", "borough", "zone")
    ]
    trips = _join_known_zones(union_services(staged), zones)
    return trips.select(
        *leading_columns,
        *(name for name in STAGED_TAXI_SCHEMA if name not in leading_columns),
    )


def build_facts_from_raw(
    raw: Mapping[Service, DataFrame], zones: DataFrame, *, narrow: bool = False
) -> DataFrame:
    """Build taxi facts from raw trips. If ``narrow`` is set, the caller must apply :func:`finish_facts`."""
    return build_taxi_facts(
        {
            service: stage_taxi_trips(df, service, narrow=narrow)
            for service, df in raw.items()
        },
        zones,
    )


def finish_facts(facts: DataFrame) -> DataFrame:
    """Convert narrow taxi facts to the final table schema. Apply after the last shuffle and sort.

    Trip IDs and payment labels are derived here, so Spark prunes the staged ones instead of computing and shuffling them.
    """
    return with_wide_amounts(with_trip_id_and_payment_label(facts))


def fhv_facts(staged: DataFrame, zones: DataFrame) -> DataFrame:
    """Return staged for-hire trips between known zones, enriched with the drop-off borough and zone."""
    return _join_known_zones(staged, zones).select(
        "pickup_locationid",
        "dropoff_locationid",
        "dropoff_borough",
        "dropoff_zone",
        "pickup_datetime",
        "dropoff_datetime",
        "sr_flag",
    )


def zone_revenue(facts: DataFrame) -> DataFrame:
    """Aggregate revenue, trip counts and averages by pickup zone name, pickup month and service.

    Locations with the same zone name are grouped together. Dashboards depend on the misspelling ``avg_montly``.
    """
    return facts.groupBy(
        F.col("pickup_zone").alias("revenue_zone"),
        trunc_to_month(F.col("pickup_datetime"))
        .cast(TIMESTAMP_TYPE)
        .alias("revenue_month"),
        "service_type",
    ).agg(
        *(
            F.sum(column).cast(MODEL_AMOUNT_TYPE).alias(name)
            for name, column in REVENUE_SUMS.items()
        ),
        F.count("*").alias("total_monthly_trips"),
        F.avg("passenger_count").alias("avg_montly_passenger_count"),
        safe_divide(F.sum("trip_distance"), F.count("trip_distance")).alias(
            "avg_montly_trip_distance"
        ),
    )
