"""Schemas for every table, file and message that the library reads."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

Columns = Mapping[str, str]
"""Mapping of column names to SQL types, in table order."""

TIMESTAMP_TYPE = "timestamp_ntz"
AMOUNT_TYPE = "decimal(12,2)"
AMOUNT_SUM_TYPE = "decimal(38,2)"
MODEL_AMOUNT_TYPE = "decimal(38,9)"


def to_ddl(columns: Columns) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(
        f"`{name.replace('`', '``')}` {sql_type}" for name, sql_type in columns.items()
    )


@dataclass(frozen=True)
class Service:
    """A trip record type and the schema of its monthly files."""

    name: str
    time_prefix: str
    columns: Columns = field(compare=False, repr=False)

    @property
    def label(self) -> str:
        """The service's display name in the warehouse models."""
        return self.name.capitalize()

    @property
    def table(self) -> str:
        """The raw table name, which is also the prefix of each monthly file name."""
        return f"{self.name}_tripdata"

    @property
    def pickup(self) -> str:
        return f"{self.time_prefix}pickup_datetime"

    @property
    def dropoff(self) -> str:
        return f"{self.time_prefix}dropoff_datetime"

    @property
    def plain_time_names(self) -> dict[str, str]:
        """Mapping of the pickup and drop-off timestamp columns to their unprefixed names."""
        return {self.pickup: "pickup_datetime", self.dropoff: "dropoff_datetime"}


GREEN = Service(
    "green",
    "lpep_",
    {
        "vendorid": "bigint",
        "lpep_pickup_datetime": TIMESTAMP_TYPE,
        "lpep_dropoff_datetime": TIMESTAMP_TYPE,
        "store_and_fwd_flag": "string",
        "ratecodeid": "int",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "passenger_count": "int",
        "trip_distance": AMOUNT_TYPE,
        "fare_amount": AMOUNT_TYPE,
        "extra": AMOUNT_TYPE,
        "mta_tax": AMOUNT_TYPE,
        "tip_amount": AMOUNT_TYPE,
        "tolls_amount": AMOUNT_TYPE,
        "ehail_fee": AMOUNT_TYPE,
        "improvement_surcharge": AMOUNT_TYPE,
        "total_amount": AMOUNT_TYPE,
        "payment_type": "int",
        "trip_type": "int",
        "congestion_surcharge": AMOUNT_TYPE,
    },
)

YELLOW = Service(
    "yellow",
    "tpep_",
    {
        "vendorid": "bigint",
        "tpep_pickup_datetime": TIMESTAMP_TYPE,
        "tpep_dropoff_datetime": TIMESTAMP_TYPE,
        "passenger_count": "int",
        "trip_distance": AMOUNT_TYPE,
        "ratecodeid": "int",
        "store_and_fwd_flag": "string",
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "payment_type": "int",
        "fare_amount": AMOUNT_TYPE,
        "extra": AMOUNT_TYPE,
        "mta_tax": AMOUNT_TYPE,
        "tip_amount": AMOUNT_TYPE,
        "tolls_amount": AMOUNT_TYPE,
        "improvement_surcharge": AMOUNT_TYPE,
        "total_amount": AMOUNT_TYPE,
        "congestion_surcharge": AMOUNT_TYPE,
    },
)

FHV = Service(
    "fhv",
    "",
    {
        "dispatching_base_num": "string",
        "pickup_datetime": TIMESTAMP_TYPE,
        "dropoff_datetime": TIMESTAMP_TYPE,
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "bigint",
        "affiliated_base_number": "string",
    },
)

FHVHV = Service(
    "fhvhv",
    "",
    {
        "hvfhs_license_num": "string",
        "pickup_datetime": TIMESTAMP_TYPE,
        "dropoff_datetime": TIMESTAMP_TYPE,
        "pulocationid": "bigint",
        "dolocationid": "bigint",
        "sr_flag": "string",
    },
)

TAXIS = (GREEN, YELLOW)
SERVICES = {service.name: service for service in (YELLOW, GREEN, FHV, FHVHV)}

# The charges that should add up to a taxi trip's total_amount.
CHARGE_COLUMNS = (
    "fare_amount",
    "extra",
    "mta_tax",
    "tip_amount",
    "tolls_amount",
    "ehail_fee",
    "improvement_surcharge",
    "congestion_surcharge",
)

ZONE_LOOKUP_SCHEMA = {
    "locationid": "bigint",
    "borough": "string",
    "zone": "string",
    "service_zone": "string",
}

TRIP_FILES_SCHEMA = {
    "file_id": "bigint",
    "file_name": "string",
    "service": "string",
    "file_month": "date",
    "header_line": "string",
}

TRIP_FILE_LINES_SCHEMA = {
    "line_id": "bigint",
    "file_id": "bigint",
    "line_text": "string",
}

# Offsets are per partition. msg_partition is null for unpartitioned topics.
MESSAGE_SCHEMA = {
    "topic": "string",
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_key": "binary",
    "msg_value": "binary",
    "msg_time": TIMESTAMP_TYPE,
}

DELIMITED_RIDE_SCHEMA = {
    "vendor_id": "bigint",
    "tpep_pickup_datetime": TIMESTAMP_TYPE,
    "tpep_dropoff_datetime": TIMESTAMP_TYPE,
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "payment_type": "int",
    "pulocationid": "bigint",
    "total_amount": AMOUNT_TYPE,
}

# JSON ride fields map to the yellow taxi file columns by position.
JSON_RIDE_SCHEMA = {
    "vendor_id": "string",
    "tpep_pickup_datetime": TIMESTAMP_TYPE,
    "tpep_dropoff_datetime": TIMESTAMP_TYPE,
    "passenger_count": "int",
    "trip_distance": AMOUNT_TYPE,
    "rate_code_id": "int",
    "store_and_fwd_flag": "string",
    "pu_location_id": "bigint",
    "do_location_id": "bigint",
    "payment_type": "string",
    "fare_amount": AMOUNT_TYPE,
    "extra": AMOUNT_TYPE,
    "mta_tax": AMOUNT_TYPE,
    "tip_amount": AMOUNT_TYPE,
    "tolls_amount": AMOUNT_TYPE,
    "improvement_surcharge": AMOUNT_TYPE,
    "total_amount": AMOUNT_TYPE,
    "congestion_surcharge": AMOUNT_TYPE,
}
