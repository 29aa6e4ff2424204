"""Entry points that run data quality checks and audits on a dataset directory."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.trips import PAYMENT_TYPES
from tripflow.models.build import CHECKS
from tripflow.models.queries import STAGING_VIEWS, get_staged_taxi_trips, get_taxi_facts
from tripflow.models.staging import union_services
from tripflow.operators.frames import union_all
from tripflow.quality import file_audits, message_audits, trip_audits
from tripflow.quality.checks import (
    AcceptedValues,
    Relationship,
    check_report,
    raise_on_error,
)
from tripflow.schemas import FHV, TAXIS
from tripflow.sources.dataset import Dataset
from tripflow.sources.warehouse import Warehouse
from tripflow.streaming.codecs import decode_delimited, decode_json
from tripflow.workspace import materialize


def staging_check_report(
    spark: SparkSession, data_dir: str, fail_on_error: bool = False
) -> DataFrame:
    """Run the taxi staging checks and report each check's failure count and status (pass, warn or error)."""
    dataset = Dataset(spark, data_dir)
    models = {
        STAGING_VIEWS[service]: df
        for service, df in get_staged_taxi_trips(dataset).items()
    }
    report = check_report({**models, "zone_lookup": dataset.zones()}, CHECKS).drop(
        "rows_checked"
    )
    if fail_on_error:
        report = materialize(report, "check-report")
        raise_on_error(report)
    return report


def repeated_trip_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate trip IDs in each raw taxi table and the fact table; ``checked`` holds the table name."""
    dataset = Dataset(spark, data_dir)
    tables = {service.table: dataset.all_trips([service]) for service in TAXIS} | {
        "fact_trips": get_taxi_facts(dataset)
    }
    return union_all(
        trip_audits.find_duplicate_trip_ids(df).select(
            F.lit(name).alias("checked"), "*"
        )
        for name, df in tables.items()
    )


def trips_missing_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw taxi trips with a null vendor, timestamp or location."""
    return trip_audits.find_missing_required(Dataset(spark, data_dir).all_trips(TAXIS))


def orphan_trip_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged taxi pickup or drop-off whose location is missing from the zone lookup."""
    dataset = Dataset(spark, data_dir)
    trip_locations = union_services(get_staged_taxi_trips(dataset)).unpivot(
        ["service_type", "tripid"],
        ["pickup_locationid", "dropoff_locationid"],
        "column_name",
        "locationid",
    )
    check = Relationship("ends", "locationid", "zone_lookup", "locationid")
    return check.violations(
        {"ends": trip_locations, "zone_lookup": dataset.zones()}
    ).select(*trip_locations.columns)


def invalid_payment_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invalid payment codes in the staged taxi trips, with their trip counts."""
    check = AcceptedValues("staged", "payment_type", tuple(PAYMENT_TYPES))
    staged = get_staged_taxi_trips(Dataset(spark, data_dir))
    invalid = union_services(
        {service: check.violations({"staged": df}) for service, df in staged.items()}
    )
    return invalid.withColumnRenamed("occurrences", "trips")


def monthly_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the valid, invalid, blank, duplicate and out-of-month lines in each archived CSV file."""
    dataset = Dataset(spark, data_dir)
    return file_audits.audit_file_loads(dataset.files(), dataset.lines())


def csv_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column types for each archived file and report the columns whose type varies by month."""
    dataset = Dataset(spark, data_dir)
    return file_audits.detect_schema_drift(dataset.files(), dataset.lines())


def rejected_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived lines that cannot be loaded to the quarantine table and return it."""
    dataset = Dataset(spark, data_dir)
    return Warehouse.scratch(spark).replace(
        "quarantine", file_audits.find_rejected_lines(dataset.files(), dataset.lines())
    )


def fact_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile raw taxi and fact row counts per monthly file, with dropped rows broken down by reason."""
    dataset = Dataset(spark, data_dir)
    return trip_audits.reconcile_row_counts(
        {service: dataset.trips(service) for service in TAXIS}, dataset.zones()
    )


def fare_total_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise billed totals that differ from the sum of their charges, per vendor and monthly file."""
    return trip_audits.summarise_total_mismatches(
        Dataset(spark, data_dir).all_trips(TAXIS)
    )


def refund_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise taxi refunds per month, including how many have no matching charge."""
    return trip_audits.summarise_refunds(Dataset(spark, data_dir).all_trips(TAXIS))


def filing_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the delay in months from pickup to file delivery for each service with monthly files."""
    return trip_audits.profile_filing_delays(
        Dataset(spark, data_dir).all_trips((*TAXIS, FHV))
    )


def monthly_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly null rate of every raw column."""
    dataset = Dataset(spark, data_dir)
    return union_all(
        trip_audits.profile_nulls(dataset.trips(service), service)
        for service in (*TAXIS, FHV)
    )


def daily_volume_alerts(
    spark: SparkSession, data_dir: str, fhvhv_month: date = date(2021, 6, 1)
) -> DataFrame:
    """Flag days in each service's delivered period with no trips or an anomalous count for that weekday.

    The high-volume table has no file month, so ``fhvhv_month`` supplies it.
    """
    trips = Dataset(spark, data_dir).all_trips()
    return trip_audits.detect_volume_anomalies(
        trips.withColumn("file_month", F.coalesce("file_month", F.lit(fhvhv_month)))
    )


def topic_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each recorded delimited and JSON ride topic for missing offsets, duplicate deliveries and invalid keys."""
    dataset = Dataset(spark, data_dir)
    audits = {
        "delimited": message_audits.audit_message_delivery(
            dataset.delimited_messages().read(), decode_delimited, "pulocationid"
        ),
        "json": message_audits.audit_message_delivery(
            dataset.json_messages().read(), decode_json, "pu_location_id"
        ),
    }
    return union_all(
        audit.select(F.lit(message_format).alias("form"), "*")
        for message_format, audit in audits.items()
    )
