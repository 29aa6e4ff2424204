"""Repair schema drift in a lake whose monthly partitions have inconsistent column types.

Tools that infer types per file can write a nullable integer column as integers in one month and as
doubles in the next. Spark cannot read such partitions together with a single schema.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import union_all
from tripflow.schemas import Columns, Service
from tripflow.session import map_concurrently
from tripflow.sources.lake import Lake
from tripflow.sources.storage import Storage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TypeChange:
    """A column type mismatch repaired in one month. ``found`` is None if the column was missing."""

    month: date
    column: str
    found: str | None
    repaired: str


def _cast_lossless(name: str, source_type: str | None, target_type: str) -> Column:
    """Cast a column to the target type, failing the job if a value would be lost."""
    value = F.lit(None) if source_type is None else F.col(name)
    if source_type in ("double", "float"):
        value = F.when(~F.isnan(value), value)
        if target_type in ("int", "bigint"):
            error_message = F.concat(
                F.lit(f"{name} holds a fraction: "), value.cast("string")
            )
            value = F.when(
                value != F.rint(value), F.raise_error(error_message)
            ).otherwise(value)
    return value.cast(target_type).alias(name)


def _read_stored_types(lake: Lake, service: Service) -> dict[date, Columns]:
    """Read the service's column types from the Parquet footers of each month that has files."""
    storage = Storage(lake.spark)
    months = [
        month
        for month in lake.months(service)
        if storage.list(lake.month_folder(service, month))
    ]

    def read_schema(month: date) -> Columns:
        dtypes = lake.spark.read.parquet(lake.month_folder(service, month)).dtypes
        return {
            name.lower(): sql_type
            for name, sql_type in dtypes
            if name.lower() in service.columns
        }

    return dict(zip(months, map_concurrently(lake.spark, read_schema, months)))


def repair_types(source: Lake, target: Lake, service: Service) -> list[TypeChange]:
    """Copy all months of a service to another lake using the declared schema, and return the type changes.

    Months with the same schema are read together. The source is never modified, so an interrupted
    repair cannot lose data.
    """
    storage = Storage(source.spark)
    if storage.absolute(source.root) == storage.absolute(target.root):
        raise ValueError(
            "Repair into another folder: the source may be the only copy of its trips."
        )
    schemas_by_month = _read_stored_types(source, service)
    if not schemas_by_month:
        return []

    months_by_schema = defaultdict(list)
    for month, schema in schemas_by_month.items():
        months_by_schema[frozenset(schema.items())].append(month)

    def read_and_cast(months: list[date]) -> DataFrame:
        schema = schemas_by_month[months[0]]
        columns = [
            _cast_lossless(name, schema.get(name), target_type)
            for name, target_type in service.columns.items()
        ]
        return source.read(service, months, stored_as=schema).select(
            *columns, "file_month"
        )

    target.write(
        service,
        union_all(map(read_and_cast, months_by_schema.values())),
        list(schemas_by_month),
    )
    changes = [
        TypeChange(month, name, schema.get(name), target_type)
        for month, schema in schemas_by_month.items()
        for name, target_type in service.columns.items()
        if schema.get(name) != target_type
    ]
    log.info(
        "Repaired %d columns in %d months.",
        len(changes),
        len({change.month for change in changes}),
    )
    return changes
