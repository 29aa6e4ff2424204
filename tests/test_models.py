import re
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.plans import recorded_plans
from tests.samples import UNKNOWN_LOCATION_ID, make_table_df, make_trip
from tripflow.models.build import CHECKS, MODELS, build_models
from tripflow.models.facts import build_taxi_facts, zone_revenue
from tripflow.models.staging import stage_taxi_trips
from tripflow.models.zones import zone_dimension
from tripflow.operators.frames import create_small_df
from tripflow.quality.checks import (
    AcceptedValues,
    ChecksFailed,
    NotNull,
    Relationship,
    Unique,
    check_report,
)
from tripflow.schemas import FHV, GREEN, YELLOW


def staged(spark, service, *rows):
    return stage_taxi_trips(make_table_df(spark, service, rows), service)


def test_staging_deduplicates_by_earliest_dropoff_and_drops_null_vendors(spark):
    rows = [
        make_trip(GREEN, minutes=minutes, extra=str(index))
        for index, minutes in enumerate([None, 20, 5, 5])
    ]
    staged_df = staged(
        spark,
        GREEN,
        *rows,
        make_trip(GREEN, vendorid=None),
        make_trip(GREEN, None),
        make_trip(GREEN, None)
    )
    assert_same_rows(
        staged_df.select("tripid", "extra"),
        [
            ("ad231a52e940213a1df92a69c52c1582", 2),
            (spark.sql("SELECT md5('1-')").first()[0], Decimal("1.5")),
        ],
    )


@pytest.mark.parametrize(("service", "passengers"), [(GREEN, 2), (YELLOW, 1)])
def test_deduplication_breaks_ties_by_service_column_order(spark, service, passengers):
    rows = [
        make_trip(service, passenger_count=1, ratecodeid=2),
        make_trip(service, passenger_count=2, ratecodeid=1),
    ]
    assert_same_rows(
        staged(spark, service, *rows).select("passenger_count"), [(passengers,)]
    )


@pytest.mark.parametrize("service", [GREEN, YELLOW])
@pytest.mark.parametrize(
    "column",
    ["vendorid", "dropoff_locationid", "payment_type_description", "total_amount"],
)
def test_staging_column_subset_matches_full_model(spark, service, column):
    column_values = {
        "dolocationid": (None, 3, 2),
        "payment_type": (None, 2, 1),
        "total_amount": (None, "5", "-5"),
    }
    variants = [
        dict(zip(column_values, combination))
        for combination in product(*column_values.values())
    ][:-1]
    keys = product(("2019-01-15", None), (1, None))
    rows = [
        make_trip(service, pickup, vendorid=vendor, **overrides)
        for pickup, vendor in keys
        for overrides in variants
    ]
    raw_df = make_table_df(spark, service, rows * 2)
    expected_df = stage_taxi_trips(raw_df, service).select("tripid", column)
    assert_same_rows(stage_taxi_trips(raw_df, service, columns=[column]), expected_df)


def test_facts_drop_unknown_zones_after_deduplication(spark, zones):
    dropoff_variants = [
        make_trip(GREEN, vendorid=location_id or 8, dolocationid=location_id)
        for location_id in (4, 5, 6, UNKNOWN_LOCATION_ID, None)
    ]
    duplicates_with_unknown_zone = [
        make_trip(GREEN, minutes=1, pulocationid=UNKNOWN_LOCATION_ID),
        make_trip(GREEN, minutes=2),
    ]
    facts_df = build_taxi_facts(
        {
            GREEN: staged(
                spark, GREEN, *dropoff_variants, *duplicates_with_unknown_zone
            ),
            YELLOW: staged(spark, YELLOW, make_trip(YELLOW)),
        },
        zones,
    )
    assert_same_rows(
        facts_df.select("service_type", "dropoff_borough", "dropoff_zone", "ehail_fee"),
        [
            ("Green", "Île", None, Decimal("1.5")),
            ("Yellow", "South", "Ossery Fields", 0),
        ],
    )


def test_revenue_groups_by_zone_name_and_preserves_null_sums(spark, zones):
    rows = [
        make_trip(GREEN, vendorid=location_id, pulocationid=location_id, ehail_fee=None)
        for location_id in (1, 2, 7)
    ]
    revenue_df = zone_revenue(
        build_taxi_facts({GREEN: staged(spark, GREEN, *rows)}, zones)
    )
    assert_same_rows(
        revenue_df.select(
            "revenue_zone",
            "total_monthly_trips",
            "revenue_monthly_fare",
            "revenue_monthly_ehail_fee",
        ),
        [("Ossery Fields", 2, 3, None), ("ossery fields", 1, Decimal("1.5"), None)],
    )


def test_zone_dimension_replaces_every_boro_with_green(zones):
    expected = [
        "Green Zone",
        "Outer Green/Green Ferry",
        "Yellow Zone",
        "boro zone",
        "N/A",
        None,
        "Airports",
    ]
    assert [
        row.service_zone
        for row in zone_dimension(zones).orderBy("locationid").collect()
    ] == expected


@pytest.fixture
def loaded(spark, warehouse):
    green_rows = [make_trip(GREEN, vendorid=vendor) for vendor in range(150)] + [
        make_trip(GREEN, vendorid=-1, dolocationid=UNKNOWN_LOCATION_ID)
    ]
    for service, rows in {
        GREEN: green_rows,
        YELLOW: [make_trip(YELLOW, payment_type=0)],
        FHV: [make_trip(FHV)] * 2,
    }.items():
        warehouse.replace(service.table, make_table_df(spark, service, rows))
    return warehouse


def test_full_build_replaces_trial_build(spark, loaded, zones):
    build_models(loaded, zones, trial=True)
    trial_rows = spark.table("stg_green_trips").collect()
    assert len(trial_rows) == 100

    assert_same_rows(
        build_models(loaded, zones).summary(),
        [
            ("stg_green_trips", "view", 151, 0, 1),
            ("stg_yellow_trips", "view", 1, 1, 0),
            ("stg_fhv_trips", "view", 2, 0, 0),
            ("dim_zones", "table", 7, 0, 0),
            ("fact_trips", "table", 151, 0, 0),
            ("fact_fhv_trips", "table", 2, 0, 0),
            ("monthly_zone_revenue", "table", 2, 0, 0),
        ],
    )
    assert_same_rows(trial_rows, sorted(spark.table("stg_green_trips").collect())[:100])


def test_build_does_not_rescan_tables_for_metrics_collected_on_write(
    spark, loaded, zones
):
    with recorded_plans(spark) as plans:
        build = build_models(loaded, zones)
    [report_plan] = [
        plan for plan in plans if "WriteFiles" in plan and "check_name" in plan
    ]
    assert set(re.findall(r"ReadSchema: (.*)", report_plan)) == {
        "struct<tripid:string>"
    }
    assert {
        path.split("/_versions")[0].split("/")[-1]
        for path in build.summary().inputFiles()
    } == {
        FHV.table,
        "check_report",
    }


@pytest.mark.parametrize(("copies", "zone_count"), [(2, 7), (0, 7), (2, 0)])
def test_metrics_collected_on_write_match_built_models(
    spark, warehouse, zones, copies, zone_count
):
    edge_cases = [dict(payment_type=code) for code in (None, 0, 0, 9)] + [
        dict(vendorid=None),
        dict(pickup=None),
    ]
    edge_cases += [
        {column: location_id}
        for column in ("pulocationid", "dolocationid")
        for location_id in (None, UNKNOWN_LOCATION_ID, 5)
    ]
    for service in (GREEN, YELLOW, FHV):
        rows = [
            make_trip(service, **{"vendorid": vendor, **overrides})
            for vendor, overrides in enumerate(edge_cases)
        ]
        warehouse.replace(service.table, make_table_df(spark, service, rows * copies))

    build = build_models(warehouse, zones.limit(zone_count))
    expected_counts = [(name, df.count()) for name, df in build.models.items()]
    assert_same_rows(build.summary().select("model", "row_count"), expected_counts)
    expected_report_df = check_report(
        {**build.models, "zone_lookup": warehouse.read("zone_lookup")}, CHECKS
    )
    assert build.check_report.dtypes == expected_report_df.dtypes
    assert_same_rows(build.check_report, expected_report_df)


def test_builds_only_selected_model_and_its_dependencies(loaded, zones):
    build = build_models(loaded, zones, ["fact_fhv_trips"])
    assert list(build.models) == ["stg_fhv_trips", "dim_zones", "fact_fhv_trips"]
    assert [name for name in MODELS if loaded.has(name)] == [
        "dim_zones",
        "fact_fhv_trips",
    ]
    with pytest.raises(ValueError, match="fact_bikes"):
        build_models(loaded, zones, ["fact_bikes"])


def test_fail_on_error_raises_after_build_for_error_severity_only(loaded, zones):
    with pytest.raises(ChecksFailed, match="stg_green_trips.dropoff_locationid"):
        build_models(loaded, zones, ["fact_trips"], fail_on_error=True)
    assert loaded.read("fact_trips").count() == 151
    build_models(loaded, names=["stg_yellow_trips"], fail_on_error=True)


def test_checks_run_on_table_and_derived_view(spark, warehouse):
    table_df = warehouse.replace(
        "first", create_small_df(spark, [(1,), (None,)], {"id": "int"})
    )
    models = {"first": table_df, "second": table_df.filter(F.col("id") == 1)}
    report_df = check_report(
        models,
        [check_cls(model, "id") for model in models for check_cls in (Unique, NotNull)],
    )
    assert report_df.count() == 4
    assert_same_rows(
        report_df.filter("status <> 'pass'"),
        [("first", "not_null", "id", "error", 2, 1, "error")],
    )


def test_report_failure_counts_match_check_violations(spark):
    models = {
        "child": create_small_df(
            spark,
            [(code,) for code in (1, 1, 1, 2, 7, 7, 0, None, None)],
            {"code": "int"},
        ),
        "parent": create_small_df(
            spark, [("01",), ("1",), ("2",), ("x",), (None,)], {"id": "string"}
        ),
    }
    expected = {
        Unique("child", "code"): 2,
        NotNull("child", "code"): 2,
        AcceptedValues("child", "code", (1, 2)): 2,
        Relationship("child", "code", "parent", "id"): 3,
    }
    assert {check: check.violations(models).count() for check in expected} == expected
    report_df = check_report(models, list(expected))
    expected_rows = [(check.name, 9, count) for check, count in expected.items()]
    assert_same_rows(
        report_df.select("check_name", "rows_checked", "failures"), expected_rows
    )
