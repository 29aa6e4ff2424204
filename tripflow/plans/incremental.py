"""Incrementally update stored models with new trips.

All records of a trip have the same pickup time, so partitions by service and pickup month are
independent of each other. New rows affect only the partitions of their own pickup months.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions.times import is_in_dates, is_in_months
from tripflow.models.build import FILE_INDEX, MODELS, store_model
from tripflow.models.facts import (
    FACT_PARTITION_COLUMNS,
    build_facts_from_raw,
    pickups_by_file,
    with_pickup_month,
    zone_revenue,
)
from tripflow.models.staging import (
    STAGED_TAXI_SCHEMA,
    TRIP_KEY,
    dedup_order_columns,
    deduplicate_trips,
    with_trip_id_and_payment_label,
)
from tripflow.operators.frames import create_small_df, union_all
from tripflow.operators.ranking import ascending_nulls_last
from tripflow.schemas import AMOUNT_TYPE, MODEL_AMOUNT_TYPE, Service
from tripflow.sources.partitions import rebalance_and_sort
from tripflow.sources.versions import PartitionedTable
from tripflow.sources.warehouse import Warehouse

RawTrips = Mapping[Service, DataFrame]
PickupMonths = Mapping[Service, Collection[date | None]]

# Amounts are stored at their source precision, which Parquet encodes as plain integers, and widened on read.
MERGED_TRIPS_SCHEMA = {
    "service_type": "string",
    **{
        name: AMOUNT_TYPE if sql_type == MODEL_AMOUNT_TYPE else sql_type
        for name, sql_type in STAGED_TAXI_SCHEMA.items()
    },
    "file_month": "date",
    "outcome": "string",
    "pickup_month": "date",
}


def _partition_values(months_by_service: PickupMonths) -> list[tuple[str, date | None]]:
    return [
        (service.label, month)
        for service, months in months_by_service.items()
        for month in months
    ]


class StagedTrips:
    """A persisted table of staged taxi trips that supports upserts.

    ``outcome`` is ``kept`` for rows unchanged since the initial load, ``inserted`` for rows added by a
    merge, and ``updated`` for rows replaced by a record that ranks higher in the deduplication order.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = PartitionedTable(
            spark, folder, MERGED_TRIPS_SCHEMA, FACT_PARTITION_COLUMNS
        )

    def read(self) -> DataFrame:
        widened_columns = {
            name: F.col(name).cast(sql_type)
            for name, sql_type in STAGED_TAXI_SCHEMA.items()
        }
        return self._table.read().withColumns(widened_columns).drop("pickup_month")

    def create(self, raw: RawTrips) -> None:
        """Run the initial load from the given raw trips."""
        self._merge(raw, "kept")

    def merge(self, raw: RawTrips) -> None:
        """Upsert new raw rows. The merge is idempotent and safe to retry after an interruption."""
        self._merge(raw, "inserted")

    def _merge(self, raw: RawTrips, outcome_if_new: str) -> None:
        def merge_service(target_df: DataFrame, service: Service) -> DataFrame:
            new_df = deduplicate_trips(
                raw[service], service, ["file_month"]
            ).withColumns(
                {
                    "service_type": F.lit(service.label),
                    "outcome": F.lit(outcome_if_new),
                    "_new": F.lit(True),
                }
            )
            existing_df = target_df.filter(
                F.col("service_type") == service.label
            ).withColumn("_new", F.lit(False))
            return (
                new_df
                if existing_df.isEmpty()
                else _resolve_merge_conflicts(union_all([existing_df, new_df]), service)
            )

        def upsert(df: DataFrame) -> DataFrame:
            return with_pickup_month(
                with_trip_id_and_payment_label(
                    union_all(merge_service(df, service) for service in raw)
                )
            )

        self._table.rewrite(
            _partition_values(_pickup_months(raw, pickups_by_file(raw).collect())),
            upsert,
        )


def _resolve_merge_conflicts(candidates: DataFrame, service: Service) -> DataFrame:
    """Keep the first row per trip in staging's deduplication order, preferring the existing row on a tie."""
    window = Window.partitionBy(*TRIP_KEY).orderBy(
        *ascending_nulls_last([*dedup_order_columns(service), "_new"])
    )
    ranked = candidates.withColumns(
        {"_place": F.row_number().over(window), "_rival": F.lead("_new").over(window)}
    )
    outcome = F.when(F.col("_new") & F.col("_rival").isNotNull(), "updated").otherwise(
        F.col("outcome")
    )
    return ranked.filter(F.col("_place") == 1).withColumn("outcome", outcome)


def _pickup_months(
    services: Collection[Service], index: Collection[Row]
) -> dict[Service, set[date | None]]:
    """Return the pickup months per service from :func:`pickups_by_file` rows. None means a null pickup time."""
    return {
        service: {
            row.pickup_month for row in index if row.service_type == service.label
        }
        for service in services
    }


def _read_raw_months(
    raw: DataFrame,
    service: Service,
    months: Collection[date | None],
    index: Collection[Row],
) -> DataFrame:
    """Filter raw rows to the given pickup months, pruning file months that the index shows have no matches."""
    entries = [row for row in index if row.service_type == service.label]
    pruned_months = {row.file_month for row in entries} - {
        row.file_month for row in entries if row.pickup_month in months
    }
    return raw.filter(
        ~is_in_dates(F.col("file_month"), pruned_months)
        & is_in_months(F.col(service.pickup), months)
    )


def in_pickup_months(months_by_service: PickupMonths) -> Column:
    """Build a predicate that matches the given service and pickup month partitions."""
    month = F.col("pickup_month")
    predicate = F.lit(False)
    for service, months in months_by_service.items():
        matches_month = F.when(month.isNull(), None in months).otherwise(
            is_in_dates(month, filter(None, months))
        )
        predicate |= (F.col("service_type") == service.label) & matches_month
    return predicate


def build_revenue(warehouse: Warehouse, raw: RawTrips, zones: DataFrame) -> None:
    """Store ``fact_trips`` and ``monthly_zone_revenue`` as a model build does, from any raw rows and unchecked."""
    facts = store_model(
        warehouse, "fact_trips", build_facts_from_raw(raw, zones, narrow=True)
    )
    store_model(warehouse, "monthly_zone_revenue", zone_revenue(facts))
    warehouse.replace(FILE_INDEX, pickups_by_file(raw))


def refresh_revenue(
    warehouse: Warehouse, raw: RawTrips, new_trips: RawTrips, zones: DataFrame
) -> PickupMonths:
    """Rebuild the fact and revenue partitions for the pickup months in ``new_trips``.

    ``raw`` must contain all raw rows, including ``new_trips``. Other partitions are left untouched.
    All output can be recomputed, so an interrupted refresh is safe to rerun. Returns the months that
    were rebuilt.
    """
    new_index_df = pickups_by_file(new_trips)
    index = set(new_index_df.collect())
    affected_months = _pickup_months(new_trips, index)
    if warehouse.versions(FILE_INDEX):
        index.update(warehouse.read(FILE_INDEX).collect())
        warehouse.replace(
            FILE_INDEX,
            create_small_df(warehouse.spark, index, dict(new_index_df.dtypes)).coalesce(
                1
            ),
        )
    trips = {
        service: _read_raw_months(raw[service], service, months, index)
        for service, months in affected_months.items()
    }

    def overwrite_partitions(table: str, df: DataFrame) -> None:
        df = MODELS[table].finish(rebalance_and_sort(df, FACT_PARTITION_COLUMNS))
        warehouse.replace_partitions(
            table, df, FACT_PARTITION_COLUMNS, _partition_values(affected_months)
        )

    overwrite_partitions(
        "fact_trips", with_pickup_month(build_facts_from_raw(trips, zones, narrow=True))
    )
    new_facts = warehouse.read("fact_trips").filter(in_pickup_months(affected_months))
    overwrite_partitions(
        "monthly_zone_revenue",
        with_pickup_month(zone_revenue(new_facts), "revenue_month"),
    )
    return affected_months
