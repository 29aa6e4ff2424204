"""Report tests using small inputs with hand-calculated expected results."""

from datetime import date

from tests.compare import assert_same_rows
from tests.samples import at, make_table_df, make_trip
from tripflow.models.facts import build_facts_from_raw
from tripflow.reports import demand, revenue
from tripflow.schemas import FHVHV, GREEN


def test_peak_concurrency_spans_midnight_and_excludes_dropoff_instant(spark):
    rows = [
        make_trip(FHVHV, "2021-06-01 08:00", 10),
        make_trip(FHVHV, "2021-06-01 08:05", 10),
        make_trip(FHVHV, "2021-06-01 08:10", 10),
        *[
            make_trip(FHVHV, "2021-06-01 08:06", minutes)
            for minutes in (0, -5, 1441, None)
        ],
        make_trip(FHVHV, "2021-06-01 23:50", 20),
        make_trip(FHVHV, "2021-06-03 23:50", 10),
    ]
    assert_same_rows(
        demand.peak_concurrency(make_table_df(spark, FHVHV, rows), "hvfhs_license_num"),
        [
            ("B1", date(2021, 6, 1), 2, at("2021-06-01 08:05")),
            ("B1", date(2021, 6, 2), 1, at("2021-06-02 00:00")),
            ("B1", date(2021, 6, 3), 1, at("2021-06-03 23:50")),
        ],
    )


def test_year_over_year_growth_requires_revenue_in_same_quarter_of_prior_year(
    spark, zones
):
    totals = {
        "2019-01-05": "10",
        "2019-03-31": "30",
        "2020-02-01": "50",
        "2022-02-01": "5",
    }
    totals |= {"2019-04-01": "0", "2020-06-30": "7"}
    rows = [
        make_trip(GREEN, day, total_amount=total) for day, total in totals.items()
    ] + [make_trip(GREEN, None)]
    assert_same_rows(
        revenue.year_over_year(
            build_facts_from_raw({GREEN: make_table_df(spark, GREEN, rows)}, zones)
        ),
        [
            ("Green", 2019, 1, 40, None, None),
            ("Green", 2020, 1, 50, 40, 0.25),
            ("Green", 2022, 1, 5, None, None),
            ("Green", 2019, 2, 0, None, None),
            ("Green", 2020, 2, 7, 0, None),
        ],
    )


def test_daily_trend_treats_missing_days_as_zero(spark):
    rows = [
        make_trip(FHVHV, f"2021-06-{day:02}")
        for day, count in {1: 7, 7: 14, 8: 7, 20: 7}.items()
        for _ in range(count)
    ]
    trend_df = demand.daily_trend(make_table_df(spark, FHVHV, rows))
    assert_same_rows(
        trend_df.selectExpr("day(pickup_date)", "mean_7_days", "trips_week_before"),
        [(1, 1.0, 0), (7, 3.0, 0), (8, 3.0, 7), (20, 1.0, 0)],
    )


def test_hourly_imbalance_counts_pickups_and_dropoffs_in_their_own_zone_and_hour(
    spark, zones
):
    rows = [
        *[make_trip(FHVHV, "2021-06-01 08:55", pulocationid=1, dolocationid=7)] * 2,
        make_trip(FHVHV, "2021-06-02 08:00", pulocationid=5, dolocationid=1),
        make_trip(FHVHV, "2021-06-02 09:00", None, pulocationid=7, dolocationid=1),
    ]
    assert_same_rows(
        demand.hourly_imbalance(make_table_df(spark, FHVHV, rows), zones),
        [(1, "Ossery Fields", 8, 2, 1, -1), (7, "ossery fields", 9, 1, 2, 1)],
    )
