"""The chance that a rider who pays by card tips at least a fifth of the fare."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.trips import signed_log_bucket
from tripflow.models.zones import with_zone_names
from tripflow.workspace import materialize_with_metrics

CARD_PAYMENT_TYPE = 1
HASH_BUCKETS = 1 << 12

# The weight of the penalty on coefficients, in trips: it steadies rare zones and fades as data grows.
PRIOR_TRIPS = 3.0


def label_card_trips(trips: DataFrame) -> DataFrame:
    """The trips whose tip is on record, labelled ``generous``. Meters do not see cash tips."""
    paid = trips.filter(
        (F.col("payment_type") == CARD_PAYMENT_TYPE) & (F.col("fare_amount") > 0)
    )
    paid = paid.dropna(subset=["pickup_datetime", "tip_amount"])
    return paid.withColumn("generous", F.col("tip_amount") * 5 >= F.col("fare_amount"))


def _hash_features() -> list[Column]:
    """One number for each category that a trip is in. Neither the tip nor the total plays a part.

    Hashing needs no pass to collect the categories, and takes null and unseen ones in its stride.
    """
    categories = [
        F.col("vendorid"),
        F.col("pulocationid"),
        F.col("puborough"),
        F.col("doborough"),
        F.hour("pickup_datetime"),
        signed_log_bucket(F.col("fare_amount"), 2),
        signed_log_bucket(F.col("trip_distance"), 2),
    ]
    return [
        F.xxhash64(F.lit(index), category) for index, category in enumerate(categories)
    ]


@dataclass(frozen=True)
class TipModel:
    """A logistic regression on hashed categories. ``intercept`` is None if there was nothing to learn from."""

    intercept: float | None
    coefficients: np.ndarray
    zones: DataFrame

    @classmethod
    def fit(cls, trips: DataFrame, zones: DataFrame) -> TipModel:
        """Learn from labelled card trips.

        Equal trips are counted first, so the solver's many passes go over weighted combinations of
        categories and not over the trips.
        """
        terms = {f"term_{index}": term for index, term in enumerate(_hash_features())}
        cells = (
            with_zone_names(trips, zones, "left")
            .withColumns(terms)
            .groupBy(*terms, "generous")
            .count()
        )
        cells, measured = materialize_with_metrics(
            cells, "tip-cells", trips="sum(count)"
        )
        if not measured["trips"]:
            return cls(None, np.zeros(HASH_BUCKETS), zones)

        examples = cells.withColumns(
            {"terms": F.array(*terms), "label": F.col("generous").cast("double")}
        )
        examples = HashingTF(
            numFeatures=HASH_BUCKETS, inputCol="terms", outputCol="features"
        ).transform(examples)
        regression = LogisticRegression(
            family="binomial",
            weightCol="count",
            regParam=PRIOR_TRIPS / measured["trips"],
            standardization=False,
            maxIter=50,
            tol=1e-4,
        ).fit(examples)
        return cls(regression.intercept, regression.coefficients.toArray(), zones)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add the ``probability`` of a generous tip.

        SQL's ``hash`` is the one that ``HashingTF`` uses, so scoring needs no vectors, only a lookup per term.
        """
        coefficients = F.from_json(
            F.lit(str(self.coefficients.tolist())), "array<double>"
        )
        margin = F.lit(self.intercept) + sum(
            coefficients[F.pmod(F.hash(term), HASH_BUCKETS)]
            for term in _hash_features()
        )
        probability = 1 / (1 + F.exp(-margin))
        return with_zone_names(trips, self.zones, "left").select(
            *trips.columns, probability.alias("probability")
        )
