"""Staging models that standardize raw column names and types and deduplicate taxi trips."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trips import payment_label, trip_id
from tripflow.operators.frames import union_all
from tripflow.operators.ranking import ascending_nulls_last, first_per_group
from tripflow.schemas import AMOUNT_TYPE, MODEL_AMOUNT_TYPE, TIMESTAMP_TYPE, Service

STAGED_TAXI_SCHEMA = {
    "tripid": "string",
    "vendorid": "bigint",
    "ratecodeid": "int",
    "pickup_locationid": "bigint",
    "dropoff_locationid": "bigint",
    "pickup_datetime": TIMESTAMP_TYPE,
    "dropoff_datetime": TIMESTAMP_TYPE,
    "store_and_fwd_flag": "string",
    "passenger_count": "int",
    "trip_distance": MODEL_AMOUNT_TYPE,
    "trip_type": "int",
    "fare_amount": MODEL_AMOUNT_TYPE,
    "extra": MODEL_AMOUNT_TYPE,
    "mta_tax": MODEL_AMOUNT_TYPE,
    "tip_amount": MODEL_AMOUNT_TYPE,
    "tolls_amount": MODEL_AMOUNT_TYPE,
    "ehail_fee": MODEL_AMOUNT_TYPE,
    "improvement_surcharge": MODEL_AMOUNT_TYPE,
    "total_amount": MODEL_AMOUNT_TYPE,
    "payment_type": "int",
    "payment_type_description": "string",
    "congestion_surcharge": MODEL_AMOUNT_TYPE,
}

STAGED_AMOUNTS = tuple(
    name
    for name, sql_type in STAGED_TAXI_SCHEMA.items()
    if sql_type == MODEL_AMOUNT_TYPE
)

# Pickup time comes first: Spark resolves most sort comparisons using only the first column, which
# would not work with the low-cardinality vendor ID.
TRIP_KEY = ("pickup_datetime", "vendorid")

LOCATION_NAMES = {
    "pulocationid": "pickup_locationid",
    "dolocationid": "dropoff_locationid",
}

# Yellow taxi trips are always street hails, so their source files omit both columns.
STREET_HAIL_VALUES = {"trip_type": "1", "ehail_fee": f"CAST(0 AS {AMOUNT_TYPE})"}

TRIAL_ROWS = 100


def dedup_order_columns(service: Service) -> list[str]:
    """Return the staged columns used as ascending sort keys to rank duplicates of a trip, in priority order."""
    column_mapping = {**service.plain_time_names, **LOCATION_NAMES}
    staged_columns = [column_mapping.get(name, name) for name in service.columns]
    return [name for name in staged_columns if name not in TRIP_KEY]


def _trim_dedup_order(
    order_by: Sequence[str], columns: Collection[str]
) -> Sequence[str]:
    """Return the prefix of ``order_by`` that determines ``columns``. Remaining ties are identical in those columns."""
    source_columns = {
        "payment_type" if name == "payment_type_description" else name
        for name in columns
    }
    return order_by[
        : max(
            (
                position
                for position, name in enumerate(order_by, 1)
                if name in source_columns
            ),
            default=1,
        )
    ]


def deduplicate_trips(
    raw: DataFrame,
    service: Service,
    carry: Sequence[str] = (),
    columns: Collection[str] = tuple(STAGED_TAXI_SCHEMA),
) -> DataFrame:
    """Deduplicate raw trips by vendor and pickup time, and standardize the column names.

    Rows with a null vendor are dropped. The record with the earliest drop-off is kept, with ties broken
    by the remaining columns in ascending order, so the result does not depend on input order.
    The raw passthrough columns in ``carry`` are the final tiebreakers.

    Pass ``columns`` if only a subset of the staged columns is needed. Tiebreakers that cannot affect that
    subset are skipped, which keeps them out of the shuffle.
    """
    column_mapping = {**service.plain_time_names, **LOCATION_NAMES}
    trips = raw.filter(F.col("vendorid").isNotNull()).withColumnsRenamed(column_mapping)
    defaults = {
        name: F.expr(value)
        for name, value in STREET_HAIL_VALUES.items()
        if name not in service.columns
    }
    order_by = _trim_dedup_order(
        [*dedup_order_columns(service), *carry], [*columns, *carry]
    )
    return first_per_group(trips, TRIP_KEY, ascending_nulls_last(order_by)).withColumns(
        defaults
    )


def with_trip_id_and_payment_label(trips: DataFrame) -> DataFrame:
    """Add ``tripid`` and ``payment_type_description``. Apply after any shuffle to reduce shuffle size."""
    return trips.withColumns(
        {"tripid": trip_id(), "payment_type_description": payment_label()}
    )


def with_wide_amounts(trips: DataFrame) -> DataFrame:
    """Cast amount columns to the models' decimal precision, which takes 24 bytes per value instead of 8."""
    return trips.withColumns(
        {
            name: F.col(name).cast(MODEL_AMOUNT_TYPE)
            for name in trips.columns
            if name in STAGED_AMOUNTS
        }
    )


def stage_taxi_trips(
    raw: DataFrame,
    service: Service,
    carry: Sequence[str] = (),
    *,
    narrow: bool = False,
    columns: Collection[str] = tuple(STAGED_TAXI_SCHEMA),
) -> DataFrame:
    """Deduplicate taxi trips and cast them to the staging schema, appending the passthrough columns in ``carry``.

    If ``narrow`` is set, amounts keep their raw precision so :func:`with_wide_amounts` can run after a later shuffle.
    Passing ``columns`` is equivalent to selecting them and ``tripid`` afterwards, but shuffles less data.
    """
    select_exprs = [
        (
            name
            if narrow and name in STAGED_AMOUNTS
            else f"CAST({name} AS {sql_type}) AS {name}"
        )
        for name, sql_type in STAGED_TAXI_SCHEMA.items()
        if name in ("tripid", *columns)
    ]
    return with_trip_id_and_payment_label(
        deduplicate_trips(raw, service, carry, columns)
    ).selectExpr(*select_exprs, *carry)


def trial_sample(staged: DataFrame) -> DataFrame:
    """Return a small, deterministic sample consisting of the staged trips with the lowest IDs."""
    return staged.orderBy("tripid").limit(TRIAL_ROWS)


def union_services(staged: Mapping[Service, DataFrame]) -> DataFrame:
    """Union the per-service DataFrames, tagging each row with its ``service_type``."""
    return union_all(
        df.select(F.lit(service.label).alias("service_type"), "*")
        for service, df in staged.items()
    )


def stage_fhv_trips(raw: DataFrame) -> DataFrame:
    """Standardize the column names and types of for-hire trips. They have no key, so they are not deduplicated."""
    return raw.select(
        "dispatching_base_num",
        *(
            F.col(raw_name).cast("bigint").alias(staged_name)
            for raw_name, staged_name in LOCATION_NAMES.items()
        ),
        F.col("pickup_datetime").cast(TIMESTAMP_TYPE),
        F.col("dropoff_datetime").cast(TIMESTAMP_TYPE),
        F.col("sr_flag").cast("bigint"),
    )
