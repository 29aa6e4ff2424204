"""Reconciliation and small-file compaction for the lake and the raw warehouse tables."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.frames import create_small_df
from tripflow.plans.warehouse_loads import replace_months
from tripflow.schemas import Service
from tripflow.sources.compaction import (
    ROWS_PER_FILE,
    FileCounts,
    compact_folders,
    complete_pending_swaps,
)
from tripflow.sources.lake import COMPLETION_RECORD, Lake
from tripflow.sources.storage import Storage
from tripflow.sources.warehouse import Warehouse
from tripflow.workspace import materialize

log = logging.getLogger(__name__)


def _checksums(trips: DataFrame, service: Service, prefix: str) -> DataFrame:
    """Compute the row count and an order-independent checksum (sum of row hashes) per file month."""
    # Spark's hash skips nulls, so include a null indicator for each column.
    row_hash = F.xxhash64(
        *service.columns, *(F.col(name).isNull() for name in service.columns)
    )
    return trips.groupBy("file_month").agg(
        F.count("*").alias(f"{prefix}_rows"),
        F.sum(row_hash.cast("decimal(28,0)")).alias(f"{prefix}_checksum"),
    )


def compare_with_lake(lake: Lake, warehouse: Warehouse, service: Service) -> DataFrame:
    """Return lake and warehouse row counts per file month, with a ``status`` of equal, differs, not_loaded or not_in_lake.

    A month with an incomplete lake load is ``unfinished``; its files are not read and its lake row count is zero.
    Each side is scanned once and pre-aggregated by month before any shuffle.
    """
    finished_months = lake.finished_months(service)
    lake_df = lake.read(service, finished_months)
    warehouse_df = (
        warehouse.read(service.table)
        if warehouse.has_files(service.table)
        else lake_df.limit(0)
    )
    load_states = [(month, month in finished_months) for month in lake.months(service)]
    comparison_df = (
        create_small_df(
            lake.spark, load_states, {"file_month": "date", "finished": "boolean"}
        )
        .join(_checksums(lake_df, service, "lake"), "file_month", "left")
        .join(_checksums(warehouse_df, service, "warehouse"), "file_month", "full")
    )
    status = (
        F.when(F.col("finished").isNull(), "not_in_lake")
        .when(~F.col("finished"), "unfinished")
        .when(F.col("lake_checksum").eqNullSafe(F.col("warehouse_checksum")), "equal")
        .when(F.col("warehouse_rows").isNull(), "not_loaded")
        .otherwise("differs")
    )
    return comparison_df.select(
        "file_month", "lake_rows", "warehouse_rows", status.alias("status")
    ).fillna(0)


def sync_with_lake(lake: Lake, warehouse: Warehouse, service: Service) -> DataFrame:
    """Load finished lake months that are missing or differ in the warehouse, and return the pre-sync comparison.

    Months missing or unfinished in the lake are reported but not modified: the warehouse may hold the only valid copy.
    """
    comparison_df = materialize(
        compare_with_lake(lake, warehouse, service), "comparison"
    )
    stale_df = comparison_df.filter(F.col("status").isin("differs", "not_loaded"))
    if months := sorted(row.file_month for row in stale_df.collect()):
        replace_months(lake, warehouse, service, months)
    return comparison_df


def compact_lake(
    lake: Lake, service: Service, rows_per_file: int = ROWS_PER_FILE
) -> dict[date, FileCounts]:
    """Compact the service's fragmented lake partitions and return every month's file counts before and after.

    An interrupted compaction is completed by the next run.
    """
    root = lake.folder(service)
    complete_pending_swaps(Storage(lake.spark), root)
    months = lake.months(service)
    folders = [lake.month_folder(service, month) for month in months]
    return dict(
        zip(
            months,
            compact_folders(
                lake.spark, root, folders, rows_per_file, [COMPLETION_RECORD]
            ),
        )
    )


def compact(
    warehouse: Warehouse, service: Service, rows_per_file: int = ROWS_PER_FILE
) -> list[date]:
    """Compact raw table partitions fragmented by appends, and return the compacted months.

    An interrupted compaction is completed by the next run. Until then, loads into the table are rejected.
    """
    storage = Storage(warehouse.spark)
    root = warehouse.folder(service.table)
    complete_pending_swaps(storage, root)
    months = [
        name.removeprefix("file_month=")
        for name in storage.names(root)
        if name.startswith("file_month=")
    ]
    file_counts = compact_folders(
        warehouse.spark,
        root,
        [f"{root}/file_month={month}" for month in months],
        rows_per_file,
    )
    warehouse.refresh(service.table)
    compacted = [
        date.fromisoformat(month)
        for month, counts in zip(months, file_counts)
        if counts.after < counts.before
    ]
    log.info("Warehouse, %s: compacted %d months.", service.table, len(compacted))
    return compacted
