"""Top-N selection, row numbering and ranking."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.frames import broadcast_if_small
from tripflow.workspace import materialize


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    """Return an ascending, nulls-last sort expression for each column."""
    return [F.asc_nulls_last(name) for name in columns]


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``place``.

    Filtering directly on the row number lets Spark apply the group limit in each task before the
    shuffle, so even a heavily skewed group shuffles at most ``n`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= n)


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row of each group in sort order. Null keys are grouped like any other value."""
    return top_per_group(df, keys, order_by, 1).drop("place")


def top_rows(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the global top ``n`` rows, numbered in ``place``. Each task emits only its local top ``n``."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order_by)))
    )


def _with_cumulative_position(
    df: DataFrame, order_by: Sequence[Column], weight: Column, output_column: str
) -> DataFrame:
    """Add a column equal to 1 plus the sum of ``weight`` over all preceding rows in sort order.

    An unpartitioned window would run in a single task. Instead, range-partition the rows, compute a running
    sum within each partition, and offset it by the totals of the preceding partitions.
    """
    window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    partitioned_df = df.repartitionByRange(*order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned_df = materialize(
        partitioned_df.withColumn(output_column, F.sum(weight).over(window) - weight),
        "ranges",
    )
    totals = dict(partitioned_df.groupBy("_range").agg(F.sum(weight)).collect())
    offsets = accumulate(
        (totals.get(partition_id, 0) for partition_id in range(max(totals, default=0))),
        initial=1,
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return partitioned_df.withColumn(
        output_column, partition_offset + F.col(output_column)
    ).drop("_range")


def with_row_number(df: DataFrame, order_by: Sequence[Column]) -> DataFrame:
    """Add a global 1-based row number as ``place``."""
    return _with_cumulative_position(df, order_by, F.lit(1), "place").withColumn(
        "place", F.col("place").cast("int")
    )


def with_descending_rank(df: DataFrame, column: str, output_column: str) -> DataFrame:
    """Add each row's rank by ``column`` in descending order. Ties share a rank and nulls come last.

    Only the distinct values are sorted; their ranks are then joined back to the input.
    """
    value_counts = df.groupBy(F.col(column).alias("_value")).count()
    ranks = _with_cumulative_position(
        value_counts, [F.desc_nulls_last("_value")], F.col("count"), output_column
    ).drop("count")
    return df.join(
        broadcast_if_small(ranks), F.col(column).eqNullSafe(F.col("_value"))
    ).drop("_value")
