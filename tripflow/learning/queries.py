"""Queries that train and evaluate models on a dataset directory. Train/test splits are chronological."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.times import timestamp_ntz_lit
from tripflow.learning.anomalies import AnomalyModel
from tripflow.learning.demand import cluster_locations, forecast_week
from tripflow.learning.durations import DurationModel, filter_plausible_trips
from tripflow.learning.fares import fit_tariffs
from tripflow.learning.tips import TipModel, label_card_trips
from tripflow.schemas import FHVHV, TAXIS, YELLOW
from tripflow.sources.dataset import Dataset

TEST_START_DATE = date(2020, 1, 1)


def _train_test_split(trips: DataFrame, test_from: date) -> tuple[DataFrame, DataFrame]:
    is_train = F.col("pickup_datetime") < timestamp_ntz_lit(test_from)
    return trips.filter(is_train), trips.filter(~is_train)


def fare_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Fit each taxi service's tariff on distance and duration, and report its test RMSE."""
    return fit_tariffs(
        Dataset(spark, data_dir).all_trips(TAXIS),
        [service.name for service in TAXIS],
        test_from,
    )


def trip_duration_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Return the actual and predicted duration of each yellow taxi trip in the test set."""
    dataset = Dataset(spark, data_dir)
    train, test = _train_test_split(
        filter_plausible_trips(dataset.all_trips([YELLOW])), test_from
    )
    predictions = (
        DurationModel.fit(train, dataset.zones())
        .predict(test)
        .withColumnRenamed("pickup_datetime", YELLOW.pickup)
    )
    return predictions.select(
        YELLOW.pickup,
        "pulocationid",
        "dolocationid",
        "actual_seconds",
        "predicted_seconds",
    )


def generous_tip_model(
    spark: SparkSession, data_dir: str, test_from: date = TEST_START_DATE
) -> DataFrame:
    """Return the generous-tip label and predicted probability for each card-paid yellow trip in the test set."""
    dataset = Dataset(spark, data_dir)
    train, test = _train_test_split(
        label_card_trips(dataset.all_trips([YELLOW])), test_from
    )
    predictions = (
        TipModel.fit(train, dataset.zones())
        .predict(test)
        .withColumnRenamed("pickup_datetime", YELLOW.pickup)
    )
    return predictions.select(
        "vendorid",
        YELLOW.pickup,
        "pulocationid",
        "fare_amount",
        "generous",
        "probability",
    )


def zone_demand_clusters(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster pickup locations by their hourly demand profile across all services."""
    return cluster_locations(Dataset(spark, data_dir).all_trips(), num_clusters)


def zone_demand_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2021, 6, 24)
) -> DataFrame:
    """Return one week of forecast and actual hourly high-volume for-hire pickups for each zone."""
    dataset = Dataset(spark, data_dir)
    return forecast_week(dataset.trips(FHVHV), dataset.zones(), first_day)


def trip_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every green and yellow trip with its anomaly score and the main reason for that score."""
    dataset = Dataset(spark, data_dir)
    trips = dataset.all_trips(TAXIS)
    return (
        AnomalyModel.fit(trips, dataset.zones())
        .score(trips)
        .select(
            "service",
            "file_month",
            "vendorid",
            "pickup_datetime",
            "dropoff_datetime",
            "pulocationid",
            "dolocationid",
            "trip_distance",
            "fare_amount",
            "tip_amount",
            "total_amount",
            "anomaly_score",
            "main_reason",
        )
    )
