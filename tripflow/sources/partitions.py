"""Helpers for Hive-style partitioned folders, including per-partition overwrites."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import is_in_dates
from tripflow.operators.frames import create_small_df
from tripflow.sources.storage import Storage

# Spark's placeholder for a null partition value in folder names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def partition_folder(root: str, partition_by: Sequence[str], values: Sequence) -> str:
    """Build a partition's path. Values are not escaped, so they must be dates, numbers, simple strings or None."""
    segments = (
        f"{name}={NULL_PARTITION if value is None else value}"
        for name, value in zip(partition_by, values)
    )
    return "/".join([root, *segments])


def rebalance_by_partition(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns so each partition is written as a few evenly sized files.

    Unlike ``repartition``, rebalancing splits skewed partitions.
    """
    return df.hint("rebalance", *partition_by)


def rebalance_and_sort(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Rebalance and sort within partitions for writing. Columns derived afterwards skip the shuffle and sort."""
    if partition_by:
        df = rebalance_by_partition(df, partition_by)
    return (
        df.sortWithinPartitions(*partition_by, *order_by)
        if partition_by or order_by
        else df
    )


def replace_partitions(
    df: DataFrame,
    root: str,
    partition_by: Sequence[str],
    expected_partitions: Iterable[Sequence] = (),
    **write_options: str | bool,
) -> None:
    """Overwrite the partitions present in ``df``, leaving the files of other partitions untouched.

    Dynamic partition overwrite only replaces partitions that receive rows. Existing partitions in
    ``expected_partitions`` that receive none are overwritten with an empty file to clear their stale rows.
    """
    spark = df.sparkSession
    storage = Storage(spark)
    options = {"format": "parquet", "mode": "overwrite", **write_options}
    folders = [
        partition_folder(root, partition_by, values) for values in expected_partitions
    ]
    files_before = {folder: storage.list(folder) for folder in folders}

    df.write.save(
        root,
        partitionBy=list(partition_by),
        partitionOverwriteMode="dynamic",
        **options,
    )

    data_columns = {
        name: sql_type for name, sql_type in df.dtypes if name not in partition_by
    }
    for folder, files in files_before.items():
        if files and storage.list(folder) == files:
            create_small_df(spark, [], data_columns).write.save(folder, **options)


def count_rows_per_month(df: DataFrame, months: Collection[date]) -> dict[date, int]:
    """Count rows for each given month of Parquet data partitioned by ``file_month``. Only footers are read."""
    counts_df = (
        df.filter(is_in_dates(F.col("file_month"), months))
        .groupBy("file_month")
        .count()
    )
    return dict.fromkeys(months, 0) | dict(counts_df.collect())


def discover_partition_columns(storage: Storage, root: str) -> list[str]:
    """Infer the partition columns of existing data from its folder names."""
    subdir = next(
        (
            entry
            for entry in storage.list(root)
            if entry.is_folder and "=" in entry.name
        ),
        None,
    )
    return (
        [
            subdir.name.partition("=")[0],
            *discover_partition_columns(storage, subdir.path),
        ]
        if subdir
        else []
    )
