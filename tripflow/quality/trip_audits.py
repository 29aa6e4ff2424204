"""Data quality audits for raw trips.

``trips`` holds raw trips in the common schema (:meth:`tripflow.sources.dataset.Dataset.all_trips`).
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import trunc_to_month, calendar_months_between
from tripflow.functions.trips import trip_id, unreconciled_amount
from tripflow.models.staging import TRIP_KEY, stage_taxi_trips, union_services
from tripflow.models.zones import is_known_borough, join_zone
from tripflow.quality.checks import find_duplicate_keys
from tripflow.schemas import AMOUNT_SUM_TYPE, Service

REQUIRED_COLUMNS = (
    "vendorid",
    "pickup_datetime",
    "dropoff_datetime",
    "pulocationid",
    "dolocationid",
)


def summarise_months(trips: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute control totals per service and monthly file, for comparison before and after a load."""
    pickup = F.col("pickup_datetime")
    return trips.groupBy("service", "file_month", *extra_keys).agg(
        F.count("*").alias("row_count"),
        F.count_if(trunc_to_month(pickup) != F.col("file_month")).alias(
            "rows_outside_month"
        ),
        F.min(pickup).alias("first_pickup"),
        F.max(pickup).alias("last_pickup"),
        F.sum("total_amount").cast(AMOUNT_SUM_TYPE).alias("total_amount"),
    )


def find_duplicate_trip_ids(trips: DataFrame) -> DataFrame:
    """Find duplicate trip IDs among rows with a non-null vendor. Only the duplicate keys are hashed."""
    duplicates = find_duplicate_keys(
        trips.filter(F.col("vendorid").isNotNull()), TRIP_KEY
    )
    return duplicates.select(trip_id().alias("tripid"), "occurrences")


def find_missing_required(trips: DataFrame) -> DataFrame:
    """Return trips with a null vendor, timestamp or location, along with the names of the null columns."""
    incomplete = trips.filter(
        " OR ".join(f"{name} IS NULL" for name in REQUIRED_COLUMNS)
    )
    missing_columns = F.concat_ws(
        ",", *(F.when(F.col(name).isNull(), name) for name in REQUIRED_COLUMNS)
    )
    return incomplete.select(
        "service",
        "file_month",
        *REQUIRED_COLUMNS,
        missing_columns.alias("missing_columns"),
    )


def summarise_total_mismatches(trips: DataFrame) -> DataFrame:
    """Summarise mismatches between totals and summed charges per service, monthly file and vendor."""
    billed = trips.filter(F.col("total_amount").isNotNull()).withColumn(
        "difference", unreconciled_amount()
    )
    return billed.groupBy("service", "file_month", "vendorid").agg(
        F.count("*").alias("trips"),
        F.count_if(F.col("difference") != 0).alias("mismatched_trips"),
        F.sum("difference").cast(AMOUNT_SUM_TYPE).alias("net_difference"),
        F.max(F.abs("difference")).cast(AMOUNT_SUM_TYPE).alias("largest_difference"),
    )


def summarise_refunds(trips: DataFrame) -> DataFrame:
    """Summarise total and unmatched refunds for each service and pickup month that has refunds.

    A refund is a copy of a trip with the total negated, and each charge can be reversed once. Counting
    negative and positive totals per trip matches refunds to charges without a self-join.
    """
    total = F.col("total_amount")
    refund_counts = (
        trips.filter(total != 0)
        .groupBy("service", *REQUIRED_COLUMNS, F.abs(total).alias("amount"))
        .agg(
            F.count_if(total < 0).alias("refunds"),
            F.count_if(total > 0).alias("charges"),
        )
        .filter(F.col("refunds") > 0)
    )
    unmatched = F.greatest(F.col("refunds") - F.col("charges"), F.lit(0))
    return refund_counts.groupBy(
        "service", trunc_to_month(F.col("pickup_datetime")).alias("pickup_month")
    ).agg(
        F.sum("refunds").alias("refunds"),
        F.sum(unmatched).alias("unmatched_refunds"),
        F.sum(F.col("refunds") * F.col("amount"))
        .cast(AMOUNT_SUM_TYPE)
        .alias("refunded_amount"),
        F.sum(unmatched * F.col("amount"))
        .cast(AMOUNT_SUM_TYPE)
        .alias("unmatched_amount"),
    )


def profile_filing_delays(trips: DataFrame) -> DataFrame:
    """Count each service's trips by months from pickup to file month, with the cumulative share delivered.

    This shows how long late-arriving data affects a month's figures. A negative delay indicates a clock running ahead.
    """
    months_late = calendar_months_between(F.col("pickup_datetime"), F.col("file_month"))
    by_delay = trips.filter(F.col("pickup_datetime").isNotNull()).groupBy(
        "service", months_late.alias("months_late")
    )
    service_window = Window.partitionBy("service")
    cumulative_share = F.sum("trips").over(
        service_window.orderBy("months_late")
    ) / F.sum("trips").over(service_window)
    return by_delay.agg(F.count("*").alias("trips")).withColumn(
        "delivered_share", cumulative_share
    )


def detect_volume_anomalies(
    trips: DataFrame, factor: float = 2.0, z_threshold: float = 3.0
) -> DataFrame:
    """Flag days with zero or anomalous trip counts, from a service's first ``file_month`` through its last.

    A day without trips is always reported. The baseline is the median non-zero count for the same weekday over the
    previous four weeks, within that period. A count is anomalous when it is over ``factor`` times higher or lower
    than the baseline and also differs from it by more than ``z_threshold`` Poisson standard deviations.
    """
    daily_counts = trips.groupBy(
        "service", F.col("pickup_datetime").cast("date").alias("pickup_date")
    ).agg(
        F.count("*").alias("trips"),
        F.min("file_month").alias("first"),
        F.max("file_month").alias("last"),
    )
    date_ranges = daily_counts.groupBy("service").agg(
        F.sequence(F.min("first"), F.last_day(F.max("last"))).alias("days")
    )
    date_spine = date_ranges.select("service", F.explode("days").alias("pickup_date"))
    date_spine = (
        date_spine.join(daily_counts, date_spine.columns, "left")
        .drop("first", "last")
        .fillna(0)
    )

    lookback_window = (
        Window.partitionBy("service", F.weekday("pickup_date"))
        .orderBy("pickup_date")
        .rowsBetween(-4, -1)
    )
    sorted_counts = F.sort_array(
        F.collect_list(F.nullifzero("trips")).over(lookback_window)
    )
    median_expr = "(get(before, int((size(before) - 1) div 2)) + get(before, int(size(before) div 2))) / 2 AS usual_trips"
    with_baseline = date_spine.withColumn("before", sorted_counts).selectExpr(
        *date_spine.columns, median_expr
    )

    count = F.col("trips")
    baseline = F.col("usual_trips")
    is_significant = (count - baseline) ** 2 > z_threshold**2 * (count + baseline) / 2
    anomalies = with_baseline.filter(
        (count == 0)
        | (is_significant & ~count.between(baseline / factor, baseline * factor))
    )
    return anomalies.withColumn(
        "alert",
        F.when(count == 0, "missing").when(count < baseline, "low").otherwise("high"),
    )


def profile_nulls(raw_trips: DataFrame, service: Service) -> DataFrame:
    """Compute one service's null rate per monthly file and column, and its change from the previous file.

    A sharp change indicates that a column was dropped, renamed or added upstream.
    """
    counts = raw_trips.groupBy("file_month").agg(
        F.count("*").alias("row_count"),
        *(F.expr(f"count_if({name} IS NULL) AS {name}") for name in service.columns),
    )
    null_counts = counts.unpivot(
        ["file_month", "row_count"], list(service.columns), "column_name", "null_count"
    )
    null_share = F.col("null_count") / F.col("row_count")
    share_change = null_share - F.lag(null_share).over(
        Window.partitionBy("column_name").orderBy("file_month")
    )
    return null_counts.select(
        F.lit(service.name).alias("service"),
        "file_month",
        "column_name",
        "null_count",
        null_share.alias("null_share"),
        share_change.alias("share_change"),
    )


def reconcile_row_counts(
    raw_trips: Mapping[Service, DataFrame], zones: DataFrame
) -> DataFrame:
    """Count the rows dropped at each step between the raw and fact tables, per service and monthly file."""
    group_keys = ["service_type", "file_month"]
    raw = union_services(
        {
            service: df.select("file_month", "vendorid")
            for service, df in raw_trips.items()
        }
    )
    raw = raw.groupBy(*group_keys).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(F.col("vendorid").isNull()).alias("no_vendor"),
    )

    staged = union_services(
        {
            service: stage_taxi_trips(df, service, ["file_month"])
            for service, df in raw_trips.items()
        }
    )
    zones = zones.withColumn("known", is_known_borough(F.col("borough")))
    for prefix in ("pickup", "dropoff"):
        staged = join_zone(
            staged, zones, f"{prefix}_locationid", "left", known=f"{prefix}_known"
        )
    outcome = (
        F.when(
            F.col("pickup_locationid").isNull() | F.col("dropoff_locationid").isNull(),
            "null_location",
        )
        .when(
            F.col("pickup_known").isNull() | F.col("dropoff_known").isNull(),
            "unlisted_location",
        )
        .when(F.col("pickup_known") & F.col("dropoff_known"), "fact_rows")
        .otherwise("unknown_zone")
    )
    outcomes = ["null_location", "unlisted_location", "unknown_zone", "fact_rows"]
    staged_counts = (
        staged.withColumn("fate", outcome)
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("staged"),
            *(F.count_if(F.col("fate") == name).alias(name) for name in outcomes),
        )
    )

    duplicate_count = F.col("raw_rows") - F.col("no_vendor") - F.col("staged")
    joined = raw.join(staged_counts, group_keys, "left").fillna(
        0, ["staged", *outcomes]
    )
    return joined.select(
        *group_keys,
        "raw_rows",
        "no_vendor",
        duplicate_count.alias("duplicates"),
        *outcomes,
    )
