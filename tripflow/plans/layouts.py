"""Write trips in read-optimized layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.models.zones import with_zone_names
from tripflow.sources.warehouse import Warehouse, register_temp_view


def build_day_table(
    warehouse: Warehouse, table: str, fhv_trips: DataFrame
) -> DataFrame:
    """Write for-hire trips partitioned by ``pickup_date``, with each file sorted by affiliated base.

    This enables partition pruning for date ranges and data skipping for filters on a single base.
    """
    dated_trips = fhv_trips.withColumn(
        "pickup_date", F.col("pickup_datetime").cast("date")
    )
    return warehouse.replace(
        table,
        dated_trips,
        partition_by=["pickup_date"],
        order_by=["affiliated_base_number"],
    )


def store_with_zone_names(
    trips: DataFrame, zones: DataFrame, output_dir: str, view_name: str
) -> DataFrame:
    """Write trips with zone names instead of location IDs, and register the output as a temp view.

    Trips whose pickup or dropoff location is missing from the lookup are dropped. Fails if ``output_dir`` exists.
    """
    enriched_trips = with_zone_names(trips, zones).drop("pulocationid", "dolocationid")
    enriched_trips.write.parquet(output_dir, mode="errorifexists")
    return register_temp_view(
        view_name,
        trips.sparkSession.read.schema(enriched_trips.schema).parquet(output_dir),
    )
