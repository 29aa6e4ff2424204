"""Frequency-based anomaly scoring for taxi trips.

Each trip feature is conditioned on a context that should explain it: distance on route, duration and
fare on distance, and so on. Training counts how often each value occurs in each context. A feature's
surprisal is ``log2(mode_count / value_count)`` within its context, and a trip's score is the sum of
each feature's surprisal in excess of a baseline.
Unlike means and variances, counts are robust to the outliers the model is meant to detect, and a
context with few trips can contribute only a small surprisal.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.times import calendar_months_between
from tripflow.functions.trips import (
    safe_divide,
    signed_log_bucket,
    trip_seconds,
    unreconciled_amount,
)
from tripflow.models.zones import with_zone_names
from tripflow.operators.frames import broadcast_if_small, repartition_to_cores
from tripflow.workspace import materialize

# Maps each feature to the context columns it is conditioned on.
FEATURE_CONTEXTS = {
    "route": ("service", "puborough"),
    "hour": ("service", "puborough"),
    "filing_delay": ("service",),
    "distance": ("route",),
    "detour": ("pulocationid", "dolocationid"),
    "duration": ("distance",),
    "fare": ("ratecodeid", "distance"),
    "tip": ("payment_type",),
    "total": ("vendorid",),
}

# Normal trips deviate from the mode by about this many bits per feature, so only the excess is scored.
BASELINE_SURPRISAL_BITS = 4.0


def _hash_columns(*columns: Column | str) -> Column:
    """Hash the columns into a 64-bit key. Each is hashed separately first so null positions affect the key."""
    return F.xxhash64(*map(F.xxhash64, columns))


def _with_feature_keys(trips: DataFrame, zones: DataFrame) -> DataFrame:
    """Add ``contexts`` and ``values`` arrays, each with one hash key per feature in ``FEATURE_CONTEXTS`` order."""
    features_df = with_zone_names(
        repartition_to_cores(trips), zones, "left"
    ).withColumns(
        {
            "route": _hash_columns(
                "puborough", "doborough", F.col("pulocationid") == F.col("dolocationid")
            ),
            "hour": F.hour("pickup_datetime"),
            "filing_delay": signed_log_bucket(
                calendar_months_between(F.col("pickup_datetime"), F.col("file_month")),
                1,
            ),
            "distance": signed_log_bucket(F.col("trip_distance"), 2),
            "detour": signed_log_bucket(F.col("trip_distance"), 1),
            "duration": signed_log_bucket(trip_seconds() / 60, 2),
            "fare": signed_log_bucket(F.col("fare_amount"), 2),
            "tip": signed_log_bucket(
                10 * safe_divide(F.col("tip_amount"), F.col("fare_amount")), 2
            ),
            "total": signed_log_bucket(unreconciled_amount(), 1),
        }
    )
    context_keys = F.array(
        *(_hash_columns(*columns) for columns in FEATURE_CONTEXTS.values())
    )
    value_keys = F.transform(
        F.array(*FEATURE_CONTEXTS), lambda value: F.xxhash64(value)
    )
    return features_df.select(
        *trips.columns, context_keys.alias("contexts"), value_keys.alias("values")
    )


@dataclass(frozen=True)
class AnomalyModel:
    """Anomaly model that stores surprisals per feature (``aspect``) and ``context``.

    ``bits`` maps each observed value to its surprisal, and ``unseen_bits`` is the fallback for unseen values.
    """

    contexts: DataFrame
    zones: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, zones: DataFrame) -> AnomalyModel:
        """Fit the model by counting all feature values in a single pass over taxi trips in the common schema."""
        exploded_df = _with_feature_keys(trips, zones).select(
            F.posexplode("contexts").alias("aspect", "context"), "values"
        )
        counts_df = exploded_df.groupBy(
            "aspect", "context", F.get("values", "aspect").alias("value")
        ).count()
        mode_count = F.max("count").over(Window.partitionBy("aspect", "context"))
        # Values are hours, log buckets or borough pairs, so each context collects at most a few dozen entries.
        surprisals_df = (
            counts_df.withColumn("bits", F.log2(mode_count / F.col("count")))
            .groupBy("aspect", "context")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("value", "bits"))).alias(
                    "bits"
                ),
                F.log2(2 * F.max("count")).alias("unseen_bits"),
            )
        )
        return cls(materialize(surprisals_df, "surprises"), zones)

    def score(self, trips: DataFrame) -> DataFrame:
        """Add ``anomaly_score`` (0 for a normal trip) and ``main_reason``, the feature with the highest surprisal."""
        df = _with_feature_keys(trips, self.zones)
        for index, feature in enumerate(FEATURE_CONTEXTS):
            lookup_df = broadcast_if_small(
                self.contexts.filter(F.col("aspect") == index)
            )
            df = df.join(
                lookup_df, F.get("contexts", index) == F.col("context"), "left"
            )
            surprisal = F.coalesce(
                F.try_element_at("bits", F.get("values", index)), "unseen_bits"
            )
            excess_bits = F.greatest(surprisal - BASELINE_SURPRISAL_BITS, F.lit(0.0))
            df = df.withColumn(f"{feature}_bits", excess_bits).drop(
                *self.contexts.columns
            )

        scores = [F.col(f"{feature}_bits") for feature in FEATURE_CONTEXTS]
        top_feature = F.element_at(
            F.lit(list(FEATURE_CONTEXTS)),
            F.array_position(F.array(*scores), F.greatest(*scores)).cast("int"),
        )
        scored_df = df.withColumn("anomaly_score", sum(scores))
        main_reason = F.when(F.col("anomaly_score") > 0, top_feature)
        return scored_df.select(
            *trips.columns, "anomaly_score", main_reason.alias("main_reason")
        )
