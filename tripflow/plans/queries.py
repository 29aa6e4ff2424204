"""Write and refresh jobs that run on a dataset directory. Output goes to the shared working directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.models.build import store_model
from tripflow.models.facts import build_facts_from_raw, zone_revenue
from tripflow.models.stored import diff_revenue_versions
from tripflow.plans.incremental import (
    RawTrips,
    StagedTrips,
    build_revenue,
    in_pickup_months,
    refresh_revenue,
)
from tripflow.plans.layouts import build_day_table, store_with_zone_names
from tripflow.schemas import FHV, FHVHV, TAXIS
from tripflow.sources.dataset import Dataset
from tripflow.sources.warehouse import Warehouse
from tripflow.workspace import new_folder_path


def _split_by_file_month(data: Dataset, new_from: date) -> tuple[RawTrips, RawTrips]:
    """Split raw taxi trips into file months before ``new_from`` and file months on or after it."""
    old_trips = {
        service: data.trips(service).filter(F.col("file_month") < new_from)
        for service in TAXIS
    }
    new_trips = {
        service: data.trips(service).filter(F.col("file_month") >= new_from)
        for service in TAXIS
    }
    return old_trips, new_trips


def fhvhv_with_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write high-volume trips with pickup and dropoff borough and zone names, exposed as view ``fhvhv_with_zones``."""
    data = Dataset(spark, data_dir)
    return store_with_zone_names(
        data.trips(FHVHV),
        data.zones(),
        new_folder_path(spark, "named-trips"),
        "fhvhv_with_zones",
    )


def build_fhv_day_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write for-hire trips to a table partitioned by pickup date and sorted by base."""
    return build_day_table(
        Warehouse.scratch(spark), "fhv_by_day", Dataset(spark, data_dir).trips(FHV)
    )


def merge_new_trips(
    spark: SparkSession, data_dir: str, new_from: date = date(2020, 1, 1)
) -> DataFrame:
    """Stage trips from file months before ``new_from``, upsert the remaining months, and return the table."""
    old_trips, new_trips = _split_by_file_month(Dataset(spark, data_dir), new_from)
    table = StagedTrips(spark, new_folder_path(spark, "staged-trips"))
    table.create(old_trips)
    table.merge(new_trips)
    return table.read()


def refresh_zone_revenue(
    spark: SparkSession, data_dir: str, new_from: date = date(2020, 1, 1)
) -> DataFrame:
    """Build facts and revenue from file months before ``new_from``, then refresh incrementally with the rest.

    Returns the revenue table, with a ``refreshed`` flag marking rows in the rebuilt partitions.
    """
    data = Dataset(spark, data_dir)
    old_trips, new_trips = _split_by_file_month(data, new_from)
    warehouse = Warehouse.scratch(spark)
    build_revenue(warehouse, old_trips, data.zones())
    months = refresh_revenue(
        warehouse,
        {service: data.trips(service) for service in TAXIS},
        new_trips,
        data.zones(),
    )

    return (
        warehouse.read("monthly_zone_revenue")
        .withColumn("refreshed", in_pickup_months(months))
        .drop("pickup_month")
    )


def compare_revenue_versions(
    spark: SparkSession, data_dir: str, new_from: date = date(2020, 1, 1)
) -> DataFrame:
    """Write revenue from file months before ``new_from``, then from all months, and diff the two versions."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    for raw in (
        _split_by_file_month(data, new_from)[0],
        {service: data.trips(service) for service in TAXIS},
    ):
        store_model(
            warehouse,
            "monthly_zone_revenue",
            zone_revenue(build_facts_from_raw(raw, data.zones())),
        )
    return diff_revenue_versions(warehouse, *warehouse.versions("monthly_zone_revenue"))
