"""Linear regression for tariffs: fare = intercept + per_mile * miles + per_minute * minutes.

Least squares needs only the sums of pairwise products of its variables. A single aggregation computes them
for the training and test sets, using integer units to avoid rounding error. The three normal equations per
service are then solved in rational arithmetic, which also gives an exact check for a unique solution.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripflow.functions.trips import trip_seconds
from tripflow.operators.frames import create_small_df

STANDARD_RATE_CODE = 1
MAX_MILES, MAX_MINUTES, MAX_FARE = 100, 180, 500

REGRESSION_VARIABLES = ("one", "centimiles", "seconds", "cents")
Moments = list[list[int]]

TARIFF_COLUMNS = {
    "service": "string",
    "train_trips": "bigint",
    "test_trips": "bigint",
    "intercept": "double",
    "per_mile": "double",
    "per_minute": "double",
    "test_rmse": "double",
}


def _prepare_standard_rate_trips(trips: DataFrame) -> DataFrame:
    """Keep plausible standard-rate trips and add the regression variables as integer columns."""
    with_variables = trips.withColumns(
        {
            "one": F.lit(1).cast("bigint"),
            "centimiles": (F.col("trip_distance") * 100).cast("bigint"),
            "seconds": trip_seconds(),
            "cents": (F.col("fare_amount") * 100).cast("bigint"),
        }
    )
    return with_variables.filter(
        (F.col("ratecodeid") == STANDARD_RATE_CODE)
        & (F.col("trip_distance") > 0)
        & (F.col("trip_distance") <= MAX_MILES)
        & (F.col("fare_amount") > 0)
        & (F.col("fare_amount") <= MAX_FARE)
        & F.col("seconds").between(1, MAX_MINUTES * 60)
    )


def _build_moment_matrix(sums: Row | None) -> Moments:
    """Build the symmetric matrix of sums of products, or a zero matrix if there are no trips."""
    indices = range(len(REGRESSION_VARIABLES))
    return [
        [int(sums[f"sum_{min(i, j)}_{max(i, j)}"]) if sums else 0 for j in indices]
        for i in indices
    ]


def _solve_normal_equations(moments: Moments) -> list[Fraction] | None:
    """Solve for the coefficients by Gauss-Jordan elimination, or return None if they are not unique.

    The matrix is positive semi-definite, so a zero pivot occurs exactly when it is singular.
    """
    rows = [[Fraction(value) for value in row] for row in moments[:-1]]
    for index in range(len(rows)):
        if rows[index][index] == 0:
            return None
        pivot_row = [value / rows[index][index] for value in rows[index]]
        rows = [
            [
                value - row[index] * pivot_value
                for value, pivot_value in zip(row, pivot_row)
            ]
            for row in rows
        ]
        rows[index] = pivot_row
    return [row[-1] for row in rows]


def _rmse_cents(coefficients: Sequence[Fraction], moments: Moments) -> float:
    weights = [*coefficients, -1]
    sse = sum(
        left * right * moments[i][j]
        for i, left in enumerate(weights)
        for j, right in enumerate(weights)
    )
    return math.sqrt(sse / moments[0][0])


def fit_tariffs(
    trips: DataFrame, services: Sequence[str], test_from: date
) -> DataFrame:
    """Return one row per service with the tariff fitted on files before ``test_from`` and its RMSE on the rest."""
    products = {
        f"sum_{i}_{j}": F.col(left) * F.col(right)
        for (i, left), (j, right) in combinations_with_replacement(
            enumerate(REGRESSION_VARIABLES), 2
        )
    }
    # Per-partition sums fit in bigint, which is faster to add. Only the global totals need decimals.
    prepared = _prepare_standard_rate_trips(trips).withColumns(
        {"trains": F.col("file_month") < test_from, "task": F.spark_partition_id()}
    )
    partial_sums = prepared.groupBy("service", "trains", "task").agg(
        *(F.sum(product).alias(name) for name, product in products.items())
    )
    totals = partial_sums.groupBy("service", "trains").agg(
        *(F.sum(F.col(name).cast("decimal(38,0)")).alias(name) for name in products)
    )
    sums = {(row.service, row.trains): row for row in totals.collect()}

    def fit_service_tariff(service: str) -> tuple:
        train = _build_moment_matrix(sums.get((service, True)))
        test = _build_moment_matrix(sums.get((service, False)))
        service_counts = (service, train[0][0], test[0][0])
        coefficients = _solve_normal_equations(train)
        if coefficients is None:
            return (*service_counts, None, None, None, None)
        intercept_cents, per_centimile, per_second = coefficients
        rmse = _rmse_cents(coefficients, test) / 100 if test[0][0] else None
        return (
            *service_counts,
            float(intercept_cents / 100),
            float(per_centimile),
            float(per_second * 60 / 100),
            rmse,
        )

    return create_small_df(
        trips.sparkSession, map(fit_service_tariff, services), TARIFF_COLUMNS
    )
