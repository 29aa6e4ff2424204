"""Reports on the bases that dispatch for-hire vehicles."""

from __future__ import annotations

from datetime import date, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.times import trunc_to_month, timestamp_ntz_lit
from tripflow.functions.trips import normalise_base_number
from tripflow.operators.frames import join_aggregate, union_all
from tripflow.operators.graphs import connected_components
from tripflow.sources.partitions import rebalance_by_partition
from tripflow.sources.warehouse import Warehouse

AFFILIATED_BASE_COLUMN = "affiliated_base_number"

# HyperLogLog (HLL) sketches with 2 ** 14 registers take at most 16 KB and have a standard error of 0.8%.
SKETCH_BITS = 14


def count_distinct_bases(trips: DataFrame) -> DataFrame:
    """Return the exact count of distinct, non-empty affiliated bases."""
    return trips.filter(F.col(AFFILIATED_BASE_COLUMN) != "").agg(
        F.count_distinct(AFFILIATED_BASE_COLUMN).alias("distinct_bases")
    )


def find_active_bases(
    trips: DataFrame, start: date | datetime, end: date | datetime
) -> DataFrame:
    """Return the distinct affiliated bases with a pickup between ``start`` and ``end``, inclusive.

    A bound given as a date includes the whole day. Tables partitioned by ``pickup_date`` get an explicit
    filter for partition pruning, because Spark cannot infer one from the timestamp predicate.
    """
    if not isinstance(end, datetime):
        end = datetime.combine(end, time.max)
    start_ts = timestamp_ntz_lit(start)
    end_ts = timestamp_ntz_lit(end)
    if "pickup_date" in trips.columns:
        trips = trips.filter(
            F.col("pickup_date").between(start_ts.cast("date"), end_ts.cast("date"))
        )
    return (
        trips.filter(F.col("pickup_datetime").between(start_ts, end_ts))
        .select(AFFILIATED_BASE_COLUMN)
        .distinct()
    )


def summarise_monthly_activity(trips: DataFrame) -> DataFrame:
    """Summarise activity per normalised dispatching base and month.

    Counts trips, active days, shared trips and trips by vehicles affiliated with another base.
    """
    normalised = trips.withColumns(
        {
            "base": normalise_base_number("dispatching_base_num"),
            "own_base": normalise_base_number(AFFILIATED_BASE_COLUMN),
        }
    )
    # Use a bitmask with one bit per day of the month to count distinct days without a second aggregation.
    day_bit = F.expr("shiftleft(1L, dayofmonth(pickup_datetime))")
    return (
        normalised.dropna(subset=["base", "pickup_datetime"])
        .groupBy("base", trunc_to_month(F.col("pickup_datetime")).alias("pickup_month"))
        .agg(
            F.count("*").alias("trips"),
            F.bit_count(F.bit_or(day_bit)).cast("bigint").alias("active_days"),
            F.count("sr_flag").alias("shared_trips"),
            F.count_if(F.col("own_base") != F.col("base")).alias("other_base_trips"),
        )
    )


def find_base_networks(trips: DataFrame) -> DataFrame:
    """Return each normalised base with its connected component (``network``) and ``network_size``.

    Two bases are connected when one has dispatched a vehicle affiliated with the other. Each network
    is identified by its smallest base number.
    """
    raw_pairs = trips.select("dispatching_base_num", AFFILIATED_BASE_COLUMN).distinct()
    edges = raw_pairs.select(
        normalise_base_number("dispatching_base_num").alias("src"),
        normalise_base_number(AFFILIATED_BASE_COLUMN).alias("dst"),
    )
    components = connected_components(edges).toDF("base", "network")
    sizes = components.groupBy("network").agg(F.count("*").alias("network_size"))
    return join_aggregate(components, sizes, "network").select(
        "base", "network", "network_size"
    )


def store_base_sketches(
    warehouse: Warehouse, table_name: str, trips: DataFrame
) -> DataFrame:
    """Write an HLL sketch of the affiliated bases per file month and pickup location, and return the table.

    Only partitions for months present in ``trips`` are overwritten, so adding a month does not read the others.
    """
    sketches = (
        trips.filter(F.col(AFFILIATED_BASE_COLUMN) != "")
        .groupBy("file_month", "pulocationid")
        .agg(
            F.count("*").alias("trips"),
            F.hll_sketch_agg(AFFILIATED_BASE_COLUMN, SKETCH_BITS).alias("bases"),
        )
    )
    warehouse.replace_partitions(
        table_name, rebalance_by_partition(sketches, ["file_month"]), ["file_month"], []
    )
    return warehouse.read(table_name)


def estimate_distinct_bases(sketches: DataFrame) -> DataFrame:
    """Merge stored sketches into trip counts and approximate distinct base counts, per pickup location and overall."""
    agg_exprs = [
        F.coalesce(F.sum("trips"), F.lit(0)).alias("trips"),
        F.hll_union_agg("bases").alias("bases"),
    ]
    by_location = sketches.groupBy("pulocationid").agg(*agg_exprs)
    rollup = union_all(
        [
            by_location.withColumn("level", F.lit("location")),
            by_location.agg(*agg_exprs, F.lit("total").alias("level")),
        ]
    )
    return rollup.select(
        "level",
        "pulocationid",
        "trips",
        F.hll_sketch_estimate("bases").alias("approx_bases"),
    )
