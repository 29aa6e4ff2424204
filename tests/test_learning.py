"""Tests for the ML models: exact results where a unique solution exists, held-out accuracy otherwise."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect
from tests.samples import (
    UNKNOWN_LOCATION_ID,
    ZONES,
    at,
    make_table_df,
    make_trip,
    write_dataset,
)
from tripflow.definitions import load_sql_definition
from tripflow.learning import queries
from tripflow.learning.anomalies import AnomalyModel
from tripflow.learning.demand import forecast_week
from tripflow.schemas import FHV, FHVHV, GREEN, TAXIS, YELLOW
from tripflow.sources.dataset import Dataset, to_common_schema


def test_fare_model_matches_least_squares_fit(spark, generated_dir):
    expected = []
    for service in ("green", "yellow"):
        rows = connect(generated_dir).execute(
            "SELECT file_month < DATE '2020-01-01', 1, trip_distance::DOUBLE AS miles, "
            "date_diff('second', pickup_datetime, dropoff_datetime) / 60 AS minutes, fare_amount::DOUBLE AS fare "
            f"FROM ({load_sql_definition('taxi_trips')}) WHERE service = '{service}' AND ratecodeid = 1 "
            "AND least(miles, minutes, fare) > 0 AND miles <= 100 AND minutes <= 180 AND fare <= 500"
        )
        rows = np.array(rows.fetchall(), dtype=float)
        train = rows[rows[:, 0] == 1, 1:]
        test = rows[rows[:, 0] == 0, 1:]
        coefficients = np.linalg.lstsq(train[:, :3], train[:, 3])[0]
        rmse = np.sqrt(np.mean((test[:, :3] @ coefficients - test[:, 3]) ** 2))
        expected.append(
            (service, len(train), len(test), *coefficients.tolist(), float(rmse))
        )
    assert_same_rows(queries.fare_model(spark, generated_dir), expected)


def test_fare_coefficients_are_exact_or_null_when_features_are_collinear(
    spark, tmp_path
):
    def make_metered_trip(service, miles, minutes):
        return make_trip(
            service,
            minutes=minutes,
            trip_distance=str(miles),
            fare_amount=str(2.5 + 2 * miles + minutes / 4),
        )

    full_rank_rows = [
        make_metered_trip(GREEN, *args)
        for args in [(1, 4), (2, 20), (100, 180), (101, 5), (0, 5), (3, -1)]
    ]
    collinear_rows = [
        make_metered_trip(YELLOW, miles, 3 * miles) for miles in (1, 2, 3, 7)
    ]
    data_dir = write_dataset(
        tmp_path, green_tripdata=full_rank_rows, yellow_tripdata=collinear_rows
    )
    assert_same_rows(
        queries.fare_model(spark, data_dir),
        [
            ("green", 3, 0, 2.5, 2.0, 0.25, None),
            ("yellow", 4, 0, None, None, None, None),
        ],
    )


def test_duration_model_beats_median_baseline(spark, generated_dir):
    ((median,),) = (
        connect(generated_dir)
        .execute(
            f"SELECT median(seconds) FROM ({load_sql_definition('all_trips')}) WHERE service = 'yellow' "
            "AND seconds BETWEEN 60 AND 10800 AND pickup_datetime < '2020-01-01' "
            "AND pulocationid NOTNULL AND dolocationid NOTNULL"
        )
        .fetchall()
    )
    predictions_pdf = queries.trip_duration_model(spark, generated_dir).toPandas()
    mae = (
        (predictions_pdf.predicted_seconds - predictions_pdf.actual_seconds)
        .abs()
        .mean(skipna=False)
    )
    assert mae <= 0.7 * (median - predictions_pdf.actual_seconds).abs().mean()


def test_generous_tip_model_meets_auc_threshold(spark, generated_dir):
    predictions_pdf = queries.generous_tip_model(spark, generated_dir).toPandas()
    positive_count = predictions_pdf.generous.sum()
    u_statistic = (
        predictions_pdf.probability.rank()[predictions_pdf.generous].sum()
        - positive_count * (positive_count + 1) / 2
    )
    assert predictions_pdf.probability.between(0, 1).all()
    assert (
        u_statistic / (positive_count * (len(predictions_pdf) - positive_count)) >= 0.72
    )


@pytest.mark.parametrize(
    "tips", [["0"], ["9"], ["0", "9"]], ids=["none generous", "all generous", "both"]
)
def test_models_handle_unseen_and_missing_feature_values(spark, tmp_path, tips):
    unseen_row = make_trip(
        YELLOW,
        "2020-06-06 03:00",
        vendorid=None,
        pulocationid=UNKNOWN_LOCATION_ID,
        dolocationid=6,
        trip_distance=None,
    )
    rows = [make_trip(YELLOW, tip_amount=tip) for tip in tips] + [unseen_row]
    data_dir = write_dataset(tmp_path, yellow_tripdata=rows, zone_lookup=ZONES)
    assert queries.trip_duration_model(
        spark, data_dir
    ).first().predicted_seconds == pytest.approx(600)
    positive_rate = tips.count("9") / len(tips)
    assert queries.generous_tip_model(
        spark, data_dir
    ).first().probability == pytest.approx(positive_rate, abs=0.01)


def test_predictions_are_null_without_training_data(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path, yellow_tripdata=[make_trip(YELLOW, "2020-01-01")], zone_lookup=ZONES
    )
    assert_same_rows(
        queries.trip_duration_model(spark, data_dir).select("predicted_seconds"),
        [(None,)],
    )
    assert_same_rows(
        queries.generous_tip_model(spark, data_dir).select("probability"), [(None,)]
    )


@pytest.mark.parametrize("dataset", ["generated_dir", "awkward_dir"])
def test_clusters_are_a_fixed_point_of_k_means(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    result_pdf = (
        queries.zone_demand_clusters(spark, data_dir)
        .toPandas()
        .set_index("pulocationid")
        .sort_index()
    )
    pickups = connect(data_dir).execute(
        f"SELECT pulocationid, hour(pickup_datetime), count(*) FROM ({load_sql_definition('all_trips')}) "
        "WHERE pulocationid NOTNULL AND pickup_datetime NOTNULL GROUP BY ALL"
    )
    counts = np.zeros((len(result_pdf), 24))
    for location_id, hour, count in pickups.fetchall():
        counts[result_pdf.index.get_loc(location_id), hour] = count
    profiles = counts / counts.sum(axis=1, keepdims=True)

    labels = sorted(set(result_pdf.cluster))
    assert len(labels) == 4 and all(
        result_pdf.index[result_pdf.cluster == label].min() == label for label in labels
    )
    assert result_pdf.trips.tolist() == counts.sum(axis=1).tolist()
    assert result_pdf.peak_hour.tolist() == counts.argmax(axis=1).tolist()
    centroids = [profiles[result_pdf.cluster == label].mean(axis=0) for label in labels]
    distances = np.array(
        [np.linalg.norm(profiles - centroid, axis=1) for centroid in centroids]
    )
    assigned_distances = distances[
        [labels.index(label) for label in result_pdf.cluster], range(len(result_pdf))
    ]
    assert np.allclose(
        result_pdf.distance, assigned_distances, atol=1e-9
    ) and np.allclose(assigned_distances, distances.min(axis=0), atol=1e-7)


def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, tmp_path, empty_dir):
    pickups = [(3, "08"), (1, "08"), (1, "08"), (2, "23")]
    rows = [
        make_trip(FHV, f"2019-01-15 {hour}:00", pulocationid=location_id)
        for location_id, hour in pickups
    ]
    assert_same_rows(
        queries.zone_demand_clusters(spark, write_dataset(tmp_path, fhv_tripdata=rows)),
        [(1, 2, 8, 1, 0.0), (3, 1, 8, 1, 0.0), (2, 1, 23, 2, 0.0)],
    )
    assert queries.zone_demand_clusters(spark, empty_dir).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, datasets, scale):
    forecast_df = queries.zone_demand_forecast(spark, str(datasets / scale))
    expected_counts = connect(datasets / scale).execute(
        "WITH hours AS (SELECT pulocationid AS id, date_trunc('hour', pickup_datetime) AS hour, count(*) AS trips "
        "FROM fhvhv_tripdata GROUP BY ALL), "
        "grid AS (SELECT locationid, unnest(range(TIMESTAMP '2021-06-24', TIMESTAMP '2021-07-01', INTERVAL 1 HOUR)) "
        "AS start FROM zone_lookup) "
        "SELECT locationid, start, coalesce(later.trips, 0), coalesce(earlier.trips, 0) FROM grid "
        "LEFT JOIN hours AS later ON later.id = locationid AND later.hour = start "
        "LEFT JOIN hours AS earlier ON earlier.id = locationid AND earlier.hour = start - INTERVAL 7 DAYS"
    )
    rows = forecast_df.collect()
    assert_same_rows([row[:4] for row in rows], expected_counts.fetchall())
    actual, previous_week, forecast = np.array([row[2:] for row in rows]).T
    assert (forecast >= 0).all()
    assert np.linalg.norm(forecast - actual) <= 0.85 * np.linalg.norm(
        previous_week - actual
    )


def test_forecast_ignores_future_data_one_off_spikes_and_outlier_timestamps(
    spark, zones
):
    start_date = date(2021, 6, 24)
    baseline_rows = [
        make_trip(FHVHV, f"{start_date - timedelta(days=days_ago)} 08:30")
        for days_ago in range(1, 22)
    ] * 50
    spike_and_future_rows = [make_trip(FHVHV, "2021-06-19 08:30")] * 150 + [
        make_trip(FHVHV, "2021-06-24 08:30")
    ] * 999
    misdated_rows = [make_trip(FHVHV, f"2009-01-{day} 08:30") for day in range(10, 32)]
    forecast_df = forecast_week(
        make_table_df(
            spark, FHVHV, baseline_rows + spike_and_future_rows + misdated_rows
        ),
        zones,
        start_date,
    )
    assert forecast_df.count() == len(ZONES) * 168
    assert_same_rows(
        forecast_df.where("forecast_trips > 0").select(
            "locationid", "hour_start", "forecast_trips"
        ),
        [(1, at("2021-06-24 08:00") + timedelta(days=day), 50.0) for day in range(7)],
    )


def test_forecast_is_robust_to_a_burst_of_duplicates(spark, zones):
    baseline_rows = [
        make_trip(FHVHV, f"2021-06-{day:02} {hour:02}:30")
        for day in range(1, 24)
        for hour in range(24)
    ] * 5
    duplicate_rows = [make_trip(FHVHV, "2021-06-03 14:10", pulocationid=2)] * 2000
    forecast_pdf = forecast_week(
        make_table_df(spark, FHVHV, baseline_rows + duplicate_rows),
        zones,
        date(2021, 6, 24),
    ).toPandas()
    assert np.allclose(
        forecast_pdf.forecast_trips,
        np.where(forecast_pdf.locationid == 1, 5, 0),
        atol=0.1,
    )


def test_forecast_captures_recurring_weekly_peak(spark, zones):
    baseline_rows = [
        make_trip(FHVHV, f"2021-06-{day} {hour:02}:30")
        for day in range(10, 24)
        for hour in range(24)
    ]
    peak_rows = [
        make_trip(FHVHV, f"2021-06-{day} 22:15", pulocationid=2) for day in (12, 19)
    ] * 1000
    forecast_df = forecast_week(
        make_table_df(spark, FHVHV, baseline_rows + peak_rows), zones, date(2021, 6, 24)
    )
    (peak,) = forecast_df.where("forecast_trips > 30").collect()
    assert (peak.locationid, peak.hour_start) == (
        2,
        at("2021-06-26 22:00"),
    ) and peak.forecast_trips > 850


def test_forecast_is_zero_without_history(spark, empty_dir):
    forecast_df = queries.zone_demand_forecast(spark, empty_dir)
    assert_same_rows(
        forecast_df.groupBy("forecast_trips").count(), [(0.0, len(ZONES) * 168)]
    )


def test_injected_anomalies_get_high_scores_and_expected_reason(spark, generated_dir):
    dataset = Dataset(spark, generated_dir)
    trips_df = dataset.all_trips(TAXIS)
    model = AnomalyModel.fit(trips_df, dataset.zones())
    scores_df = model.score(trips_df)
    assert scores_df.where("anomaly_score >= 0").count() == trips_df.count()
    (p90_score,) = scores_df.approxQuantile("anomaly_score", [0.9], 0.001)

    normal_df = scores_df.where(
        "anomaly_score = 0 AND trip_distance BETWEEN 1 AND 5"
    ).select(*trips_df.columns)
    anomalies = {
        "duration": {"dropoff_datetime": F.expr("pickup_datetime + INTERVAL 5 HOURS")},
        "fare": {
            "fare_amount": F.expr("fare_amount + 300"),
            "total_amount": F.expr("total_amount + 300"),
        },
        "total": {"total_amount": F.expr("total_amount + 40")},
        "filing_delay": {"file_month": F.add_months("file_month", 100)},
    }
    for reason, overrides in anomalies.items():
        injected_scores_df = model.score(normal_df.withColumns(overrides))
        is_detected = (F.col("anomaly_score") > p90_score) & (
            F.col("main_reason") == reason
        )
        assert (
            injected_scores_df.agg(F.avg(is_detected.cast("int"))).first()[0] > 0.9
        ), reason


def test_anomaly_model_scores_all_null_trip(spark, zones, awkward_dir, empty_dir):
    trips_df = to_common_schema(
        make_table_df(spark, GREEN, [make_trip(GREEN)] * 100 + [{}]), GREEN
    )
    scores_df = AnomalyModel.fit(trips_df, zones).score(trips_df)
    assert_same_rows(
        scores_df.groupBy(F.col("anomaly_score") > 0, "vendorid").count(),
        [(False, 1, 100), (True, None, 1)],
    )
    assert (
        queries.trip_anomaly_scores(spark, awkward_dir)
        .where("anomaly_score IS NULL")
        .count()
        == 0
    )
    assert queries.trip_anomaly_scores(spark, empty_dir).count() == 0
