"""Exact quantiles per group, computed from value counts.

Spark's ``percentile`` holds all values of a group in one task's memory. Fares and durations have low
cardinality, so pre-aggregating reduces each group to its distinct values before the shuffle.
The counts are then processed by a window function, which can spill to disk.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _value_positions(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return each group's distinct values with their ascending cumulative count (``_last``) and the group ``size``."""
    window = Window.partitionBy(*keys)
    value_counts = df.groupBy(*keys, F.col(column).alias("_value")).count()
    return value_counts.withColumns(
        {
            "_last": F.sum("count").over(window.orderBy("_value")),
            "size": F.sum("count").over(window),
        }
    )


def _value_at(position_sql: str) -> Column:
    """Return an aggregate expression for the value at a 1-based position."""
    return F.min(F.when(F.col("_last") >= F.expr(position_sql), F.col("_value")))


def discrete_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``size`` and nearest-rank percentiles.

    ``percentiles`` maps output column names to integer percentages. The column must not contain nulls.
    """
    agg_exprs = [
        _value_at(f"(size * {percent} + 99) div 100").alias(name)
        for name, percent in percentiles.items()
    ]
    return _value_positions(df, keys, column).groupBy(*keys, "size").agg(*agg_exprs)


def interpolated_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Mapping[str, int]
) -> DataFrame:
    """Compute each group's ``size`` and its linearly interpolated percentiles as doubles.

    ``percentiles`` maps output column names to integer percentages. The column must not contain nulls.
    """

    def interpolate(percent: int) -> Column:
        scaled_index = f"(size - 1) * {percent}"
        lower = _value_at(f"{scaled_index} div 100 + 1")
        upper = _value_at(f"({scaled_index} + 99) div 100 + 1")
        fraction = F.expr(f"CAST({scaled_index} % 100 AS DECIMAL(2,0)) * 0.01")
        return (lower + (upper - lower) * fraction).cast("double")

    agg_exprs = [
        interpolate(percent).alias(name) for name, percent in percentiles.items()
    ]
    return _value_positions(df, keys, column).groupBy(*keys, "size").agg(*agg_exprs)
