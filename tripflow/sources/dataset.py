"""Read datasets: folders that store each raw table as a ``<table name>.parquet`` file or folder.

A warehouse location is also a valid dataset, so every report can run on the tables written by the load jobs.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow import schemas
from tripflow.operators.frames import union_all
from tripflow.schemas import FHVHV, SERVICES, Columns, Service, to_ddl
from tripflow.sources.topics import MessageLog
from tripflow.sources.warehouse import StoredTables


def to_common_schema(trips_df: DataFrame, service: Service) -> DataFrame:
    """Add a ``service`` column and strip timestamp column prefixes so trips can be unioned across services."""
    return trips_df.withColumnsRenamed(service.plain_time_names).select(
        F.lit(service.name).alias("service"), "*"
    )


@dataclass(frozen=True)
class Dataset:
    """Reader for the raw tables. Schemas are explicit, so opening a table does not trigger a Spark job."""

    spark: SparkSession
    folder: str

    @cached_property
    def _warehouse(self) -> StoredTables:
        return StoredTables(self.spark, self.folder)

    def stored(self, table: str) -> DataFrame | None:
        """Read a warehouse table, or return None if the folder is not a warehouse containing that table."""
        return (
            self._warehouse.read_version(table)
            if self._warehouse.versions(table)
            else None
        )

    def path(self, table: str) -> str:
        return (
            self._warehouse.folder(table)
            if self._warehouse.versions(table)
            else f"{self.folder}/{table}.parquet"
        )

    def _read(self, table: str, columns: Columns) -> DataFrame:
        if (warehouse_df := self.stored(table)) is not None:
            return warehouse_df.select(*columns)
        return self.spark.read.schema(to_ddl(columns)).parquet(
            f"{self.folder}/{table}.parquet"
        )

    def trips(self, service: Service) -> DataFrame:
        """Read one service's raw trips. All tables except the high-volume one include ``file_month``."""
        month_column = {} if service == FHVHV else {"file_month": "date"}
        return self._read(service.table, {**service.columns, **month_column})

    def all_trips(
        self, services: Iterable[Service] = tuple(SERVICES.values())
    ) -> DataFrame:
        """Union the services' trips in the common schema, filling missing columns with nulls."""
        return union_all(
            to_common_schema(self.trips(service), service) for service in services
        )

    def zones(self) -> DataFrame:
        return self._read("zone_lookup", schemas.ZONE_LOOKUP_SCHEMA)

    def files(self) -> DataFrame:
        """Read the archive of delivered CSV files: one row per file, including its header."""
        return self._read("trip_files", schemas.TRIP_FILES_SCHEMA)

    def lines(self) -> DataFrame:
        """Read the lines of the archived files, excluding headers."""
        return self._read("trip_file_lines", schemas.TRIP_FILE_LINES_SCHEMA)

    def delimited_messages(self) -> MessageLog:
        return MessageLog(self.spark, self.path("ride_messages"))

    def json_messages(self) -> MessageLog:
        return MessageLog(self.spark, self.path("ride_json_messages"))
