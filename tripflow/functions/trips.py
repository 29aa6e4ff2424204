"""Column expressions for trip records."""

from __future__ import annotations

import string

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import seconds_between
from tripflow.schemas import AMOUNT_TYPE, CHARGE_COLUMNS

# Labels for the payment codes reported by taxi meters.
PAYMENT_TYPES = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}


def _payment_label_sql(column: str) -> str:
    when_clauses = " ".join(
        f"WHEN {code} THEN '{label}'" for code, label in PAYMENT_TYPES.items()
    )
    return f"CASE `{column}` {when_clauses} END"


def payment_label(column: str = "payment_type") -> Column:
    """Map the payment code in ``column`` to its label, or null if the code is not in ``PAYMENT_TYPES``."""
    return F.expr(_payment_label_sql(column))


def register_payment_label(spark: SparkSession) -> None:
    """Register :func:`payment_label` as the temporary SQL function ``payment_type_description(code)``."""
    spark.sql(
        "CREATE OR REPLACE TEMPORARY FUNCTION payment_type_description(code BIGINT) RETURNS STRING "
        f"RETURN {_payment_label_sql('code')}"
    )


def trip_id() -> Column:
    """Build an MD5 surrogate key from ``vendorid`` and ``pickup_datetime``. Keys are not unique across services."""
    key_parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(""))
        for name in ("vendorid", "pickup_datetime")
    ]
    return F.md5(F.concat_ws("-", *key_parts))


def trip_seconds() -> Column:
    """Return the trip duration in seconds, from ``pickup_datetime`` to ``dropoff_datetime``."""
    return seconds_between(F.col("pickup_datetime"), F.col("dropoff_datetime"))


def unreconciled_amount() -> Column:
    """Return ``total_amount`` minus the sum of the trip's charges, treating null charges as 0."""
    charges_sql = " + ".join(
        f"coalesce({name}, CAST(0 AS {AMOUNT_TYPE}))" for name in CHARGE_COLUMNS
    )
    return F.expr(f"total_amount - ({charges_sql})")


def normalise_base_number(column: str) -> Column:
    """Trim a base number and uppercase its ASCII letters, returning null if the result is empty."""
    cleaned = F.translate(
        F.trim(column), string.ascii_lowercase, string.ascii_uppercase
    )
    return F.nullif(cleaned, F.lit(""))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null on division by zero. Decimal division would lose precision."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def signed_log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Map a value to a log-scale integer bucket, preserving its sign. Only 0 maps to bucket 0."""
    double_value = value.cast("double")
    return (
        F.signum(double_value)
        * F.ceil(F.log2(1 + F.abs(double_value)) * buckets_per_doubling)
    ).cast("int")
