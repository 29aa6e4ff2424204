"""Load the raw warehouse tables, which are named after their service and partitioned by ``file_month``."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame

from tripflow.models.build import Build, build_models
from tripflow.plans.lake_loads import load_months
from tripflow.schemas import FHV, TAXIS, Service
from tripflow.session import map_concurrently
from tripflow.sources.lake import Lake
from tripflow.sources.partitions import count_rows_per_month
from tripflow.sources.trip_files import Landing, month_start_dates, read_trips
from tripflow.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def _report_row_counts(service: Service, counts: dict[date, int]) -> dict[date, int]:
    for month, count in counts.items():
        log.info("Warehouse, %s: loaded %d rows for %s.", service.table, count, month)
    return counts


def replace_months(
    lake: Lake, warehouse: Warehouse, service: Service, months: Sequence[date]
) -> dict[date, int]:
    """Overwrite the given monthly partitions of the service's table from the lake. Returns row counts per month.

    Source and target are both partitioned by file month, so no shuffle is needed.
    """
    trips = lake.read(service, months)
    warehouse.replace_partitions(
        service.table, trips, ["file_month"], [(month,) for month in months]
    )
    return _report_row_counts(
        service, count_rows_per_month(warehouse.read(service.table), months)
    )


def load_warehouse(
    lake: Lake, warehouse: Warehouse, service: Service, year: int, months: Iterable[int]
) -> dict[date, int]:
    """Load the given months of a year, each of which must be complete in the lake. Returns row counts per month."""
    requested_months = month_start_dates(year, months)
    if missing := sorted(set(requested_months) - set(lake.finished_months(service))):
        raise FileNotFoundError(
            f"The lake has no finished {service.name} load for {', '.join(map(str, missing))}."
        )
    return replace_months(lake, warehouse, service, requested_months)


def append_months(
    landing: Landing, warehouse: Warehouse, service: Service, months: Sequence[date]
) -> dict[date, int]:
    """Append valid rows from the given months' files to the service's table. Returns appended row counts per month.

    Not idempotent: existing rows are kept, so appending a month twice creates duplicates.
    """
    trips = read_trips(landing.spark, landing.files(service, months), service)
    counts_before = (
        count_rows_per_month(warehouse.read(service.table), months)
        if warehouse.has_files(service.table)
        else {}
    )
    warehouse.append(service.table, trips, ["file_month"])
    counts_after = count_rows_per_month(warehouse.read(service.table), months)
    return _report_row_counts(
        service,
        {
            month: count - counts_before.get(month, 0)
            for month, count in counts_after.items()
        },
    )


def append_fhv(
    landing: Landing, warehouse: Warehouse, year: int, months: Iterable[int]
) -> dict[date, int]:
    """Append the for-hire files for the given months of a year."""
    return append_months(landing, warehouse, FHV, month_start_dates(year, months))


def run_batch_pipeline(
    landing: Landing, lake: Lake, warehouse: Warehouse, zone_lookup: DataFrame
) -> Build:
    """Load all taxi files from the landing zone into the lake and warehouse, then build facts and revenue.

    The result contains the stored ``monthly_zone_revenue`` and the staging check report.
    """

    def load_service(service: Service) -> None:
        months = landing.months(service)
        load_months(landing, lake, service, months)
        replace_months(lake, warehouse, service, months)

    map_concurrently(landing.spark, load_service, TAXIS)
    return build_models(warehouse, zone_lookup, ["monthly_zone_revenue"])
