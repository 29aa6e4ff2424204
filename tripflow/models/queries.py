"""Model queries over a dataset directory. Tables are written to a scratch warehouse in the shared working directory."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tripflow.models.build import build_models
from tripflow.models.facts import fhv_facts, build_taxi_facts, zone_revenue
from tripflow.models.staging import stage_fhv_trips, stage_taxi_trips, union_services
from tripflow.schemas import FHV, GREEN, TAXIS, YELLOW, Service
from tripflow.sources.dataset import Dataset
from tripflow.sources.warehouse import Warehouse, register_temp_view

STAGING_VIEWS = {GREEN: "stg_green_trips", YELLOW: "stg_yellow_trips"}


def get_staged_taxi_trips(
    dataset: Dataset, carry: Sequence[str] = ()
) -> dict[Service, DataFrame]:
    """Return the dataset's staged trips for each taxi service, without materializing them."""
    return {
        service: stage_taxi_trips(dataset.trips(service), service, carry)
        for service in TAXIS
    }


def get_taxi_facts(dataset: Dataset) -> DataFrame:
    """Read the dataset's taxi fact table if it exists, otherwise derive it lazily from the raw trips."""
    stored_df = dataset.stored("fact_trips")
    return (
        build_taxi_facts(get_staged_taxi_trips(dataset), dataset.zones())
        if stored_df is None
        else stored_df.drop("pickup_month")
    )


def get_fhv_facts(dataset: Dataset) -> DataFrame:
    """Read the dataset's for-hire fact table if it exists, otherwise derive it lazily from the raw trips."""
    stored_df = dataset.stored("fact_fhv_trips")
    return (
        fhv_facts(stage_fhv_trips(dataset.trips(FHV)), dataset.zones())
        if stored_df is None
        else stored_df
    )


def _create_warehouse(dataset: Dataset, services: Iterable[Service]) -> Warehouse:
    warehouse = Warehouse.scratch(dataset.spark)
    for service in services:
        warehouse.attach_parquet(service.table, dataset.path(service.table))
    return warehouse


def stg_green_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the green taxi staging view, deduplicated by vendor and pickup time."""
    return register_temp_view(
        STAGING_VIEWS[GREEN],
        stage_taxi_trips(Dataset(spark, data_dir).trips(GREEN), GREEN),
    )


def stg_yellow_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the yellow taxi staging view, which has the same schema as the green one."""
    return register_temp_view(
        STAGING_VIEWS[YELLOW],
        stage_taxi_trips(Dataset(spark, data_dir).trips(YELLOW), YELLOW),
    )


def stg_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register and return the staging view of all for-hire trips, with standardized column names."""
    return register_temp_view(
        "stg_fhv_trips", stage_fhv_trips(Dataset(spark, data_dir).trips(FHV))
    )


def fact_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of green and yellow trips, with pickup and drop-off boroughs and zones."""
    return Warehouse.scratch(spark).replace(
        "fact_trips", get_taxi_facts(Dataset(spark, data_dir))
    )


def fact_fhv_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the fact table of for-hire trips between known zones."""
    return Warehouse.scratch(spark).replace(
        "fact_fhv_trips", get_fhv_facts(Dataset(spark, data_dir))
    )


def monthly_zone_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return revenue totals, trip counts and averages by pickup zone, month and taxi service."""
    revenue = zone_revenue(get_taxi_facts(Dataset(spark, data_dir)))
    return Warehouse.scratch(spark).replace("monthly_zone_revenue", revenue)


def staging_trial_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a trial build and union both taxi staging views, each limited to its 100 lowest trip IDs."""
    warehouse = _create_warehouse(Dataset(spark, data_dir), TAXIS)
    result = build_models(
        warehouse, names=STAGING_VIEWS.values(), trial=True, run_checks=False
    )
    return union_services(
        {service: result.models[view] for service, view in STAGING_VIEWS.items()}
    )


def build_trip_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and check all models, and return the row, warning and error counts for each."""
    dataset = Dataset(spark, data_dir)
    return build_models(
        _create_warehouse(dataset, (*TAXIS, FHV)), dataset.zones()
    ).summary()
