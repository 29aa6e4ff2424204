"""Utilities for creating, combining and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripflow.schemas import Columns, to_ddl

BROADCAST_LIMIT_BYTES = 10 * 1024 * 1024
MIN_REPARTITION_BYTES = 512 * 1024
ROW_GROUP_BYTES = 128 * 1024 * 1024


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Columns
) -> DataFrame:
    """Create a small DataFrame, e.g. of settings or file metadata. Uses Arrow so that Spark knows its size."""
    schema = StructType.fromDDL(to_ddl(columns))
    table = pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it no longer collides with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is very large when no statistics are available."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def repartition_to_cores(
    df: DataFrame, sized_like: DataFrame | None = None
) -> DataFrame:
    """Repartition a mid-sized input across all cores. Use before work that costs far more than a shuffle.

    Parquet is split by row group, so a mid-sized input may be read by a single task. Large inputs already have
    enough row groups, and tiny ones do not justify a shuffle. Streams have no size estimate, so pass ``sized_like``.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = _estimated_bytes(df if sized_like is None else sized_like)
    return (
        df.repartition(num_cores)
        if MIN_REPARTITION_BYTES < size_bytes < num_cores * ROW_GROUP_BYTES
        else df
    )


def repartition_if_few_files(df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_to_cores` only if there are fewer input files than cores. Intended for wide rows."""
    repartitioned_df = repartition_to_cores(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartitioned_df
        if repartitioned_df is not df and len(df.inputFiles()) < num_cores
        else df
    )


def is_broadcastable(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast limit."""
    return _estimated_bytes(df) <= limit_bytes


def broadcast_if_small(
    df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Add a broadcast hint if the estimated size of ``df`` is within the limit.

    If the size is larger or unknown, fall back to a shuffle join, where adaptive query execution (AQE)
    splits skewed partitions.
    """
    return F.broadcast(df) if is_broadcastable(df, limit_bytes) else df


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate grouped by the join key, keeping AQE skew join optimization applicable.

    AQE splits skewed partitions only if both join sides come directly from a shuffle. An aggregate that is
    already partitioned by the key does not, so a cheap rebalance is added first.
    """
    return df.join(agg_df.hint("rebalance"), join_key, how)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that later filters do not recompute it.

    Spark pushes a filter below a projection by inlining the projected expressions, which for a parsed line
    means one parse per field. Filters on a generator's output cannot be pushed below the generator.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
