"""Tests for table versioning and read-only warehouse operations."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tests.compare import assert_same_rows
from tests.plans import get_input_columns, recorded_plans
from tests.samples import (
    UNKNOWN_LOCATION_ID,
    at,
    get_data_file_mtimes,
    write_monthly_file,
    make_table_df,
    make_trip,
)
from tripflow.models import stored
from tripflow.models.build import build_models
from tripflow.models.staging import STAGED_TAXI_SCHEMA
from tripflow.plans.incremental import build_revenue
from tripflow.quality.checks import ChecksFailed
from tripflow.schemas import FHV, GREEN, YELLOW
from tripflow.sources import versions
from tripflow.sources.versions import PartitionedTable
from tripflow.sources.warehouse import Warehouse


def reopen_warehouse(warehouse):
    return Warehouse.scratch(warehouse.spark.newSession(), warehouse.location)


def test_failed_rebuild_preserves_current_version(spark, warehouse):
    warehouse.replace("numbers", spark.range(3))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.replace("numbers", spark.range(8).selectExpr("1 / (id - 7) AS id"))
    assert warehouse.versions("numbers") == [1]
    assert (
        warehouse.read("numbers").count()
        == reopen_warehouse(warehouse).read("numbers").count()
        == 3
    )


def test_table_rebuilt_from_itself_is_visible_to_other_sessions(spark, warehouse):
    other_warehouse = reopen_warehouse(warehouse)
    warehouse.replace("numbers", spark.range(3))
    assert other_warehouse.read("numbers").count() == 3
    warehouse.replace(
        "numbers",
        warehouse.read("numbers").filter("id > 0").selectExpr("id % 2 AS odd", "id"),
        ["odd"],
    )
    assert_same_rows(other_warehouse.read("numbers"), [(1, 1), (0, 2)])
    assert other_warehouse.read_version("numbers", 1).count() == 3


def test_new_session_discovers_tables_views_and_external_tables(
    spark, warehouse, landing, zones
):
    warehouse.append(
        GREEN.table, make_table_df(spark, GREEN, [make_trip(GREEN)] * 2), ["file_month"]
    )
    warehouse.attach_csv(
        "delivered",
        str(write_monthly_file(landing.folder, FHV, "2019-01", [make_trip(FHV)] * 3)),
        FHV.columns,
    )
    warehouse.replace("nothing", make_table_df(spark, FHV, []), ["file_month"])
    build_models(warehouse, zones, ["stg_green_trips"])

    table_names = GREEN.table, "stg_green_trips", "delivered", "nothing"
    count_subqueries = ", ".join(
        f"(SELECT count(*) FROM {name})" for name in table_names
    )
    assert_same_rows(
        stored.run_sql_query(
            reopen_warehouse(warehouse), f"SELECT {count_subqueries};"
        ),
        [(2, 1, 3, 0)],
    )
    with pytest.raises(ParseException):
        stored.run_sql_query(warehouse, f"TRUNCATE TABLE {warehouse.name(GREEN.table)}")


def test_checks_include_later_loads_and_are_read_only(spark, warehouse, zones):
    warehouse.append(
        GREEN.table, make_table_df(spark, GREEN, [make_trip(GREEN)]), ["file_month"]
    )
    build_models(warehouse, zones, ["stg_green_trips"], fail_on_error=True)
    invalid_trip = make_trip(
        GREEN, vendorid=2, dolocationid=UNKNOWN_LOCATION_ID, file_month=date(2020, 1, 1)
    )
    warehouse.append(
        GREEN.table, make_table_df(spark, GREEN, [invalid_trip]), ["file_month"]
    )
    paths_before = set(Path(warehouse.location.removeprefix("file:")).rglob("*"))

    failed_checks_df = stored.check_stored_models(reopen_warehouse(warehouse)).filter(
        "status <> 'pass'"
    )
    assert_same_rows(
        failed_checks_df,
        [
            (
                "stg_green_trips",
                "relationships",
                "dropoff_locationid",
                "error",
                2,
                1,
                "error",
            )
        ],
    )
    with pytest.raises(ChecksFailed):
        stored.check_stored_models(warehouse, fail_on_error=True)
    assert (
        set(Path(warehouse.location.removeprefix("file:")).rglob("*")) == paths_before
    )


@pytest.mark.parametrize(("trial", "trips"), [(False, 121), (True, 100)])
def test_checks_prune_unneeded_columns_before_shuffle(
    spark, warehouse, zones, trial, trips
):
    duplicate_variants = [
        dict(payment_type=9, fare_amount="7"),
        dict(payment_type=None, fare_amount="1"),
        dict(dolocationid=None),
    ]
    rows = [
        make_trip(YELLOW, vendorid=vendor, **overrides)
        for vendor in range(120)
        for overrides in duplicate_variants
    ]
    rows += [
        make_trip(YELLOW, None, pulocationid=UNKNOWN_LOCATION_ID),
        make_trip(YELLOW, vendorid=None),
    ] * 2
    warehouse.append(YELLOW.table, make_table_df(spark, YELLOW, rows), ["file_month"])
    full_view_report = build_models(
        warehouse, zones, ["stg_yellow_trips"], trial=trial
    ).check_report

    with recorded_plans(spark) as plans:
        report = stored.check_stored_models(warehouse).collect()
    assert_same_rows(report, full_view_report)
    assert {row.rows_checked for row in report} == {trips}
    assert spark.table("stg_yellow_trips").dtypes == list(STAGED_TAXI_SCHEMA.items())

    shuffled_columns = set().union(
        *(columns for plan in plans for columns in get_input_columns("Exchange", plan))
    )
    assert "payment_type" in shuffled_columns and not shuffled_columns & {
        "fare_amount",
        "total_amount",
    }


def test_revenue_version_diff_reports_added_removed_and_changed_groups(
    spark, warehouse, zones
):
    unchanged_trip = make_trip(GREEN, None, pulocationid=4, extra=None)
    old_rows = [
        unchanged_trip,
        make_trip(GREEN, "2019-01-01"),
        make_trip(GREEN, "2019-02-01", extra=None),
    ]
    new_rows = [
        unchanged_trip,
        make_trip(GREEN, "2019-02-01", extra="0"),
        make_trip(GREEN, "2019-03-01", total_amount=None),
    ]
    for rows in (old_rows, new_rows):
        build_revenue(warehouse, {GREEN: make_table_df(spark, GREEN, rows)}, zones)
    assert_same_rows(
        stored.diff_revenue_versions(warehouse, 1, 2).drop(
            "revenue_zone", "service_type"
        ),
        [
            (at("2019-01-01"), "removed", 1, None, 1.5, None),
            (at("2019-02-01"), "changed", 1, 1, 1.5, 1.5),
            (at("2019-03-01"), "added", None, 1, None, None),
        ],
    )
    assert stored.diff_revenue_versions(warehouse, 2, 2).isEmpty()


def test_writer_cleans_up_only_its_own_superseded_files(spark, tmp_path, monkeypatch):
    def overwrite_partition(table, partition, value):
        table.rewrite(
            [(partition,)],
            lambda _existing_df: spark.sql(
                f"SELECT {value} AS value, {partition} AS part"
            ),
        )

    monkeypatch.setattr(versions, "GRACE_REWRITES", 1)
    schema = {"value": "int", "part": "int"}
    previous_writer, current_writer = (
        PartitionedTable(spark, str(tmp_path), schema, ["part"]) for _ in range(2)
    )
    overwrite_partition(previous_writer, 1, 0)
    mtimes_before = get_data_file_mtimes(str(tmp_path))
    overwrite_partition(current_writer, 2, 0)
    for value in range(1, 6):
        overwrite_partition(current_writer, 1, value)
    assert_same_rows(current_writer.read(), [(5, 1), (0, 2)])
    assert (
        mtimes_before.items() <= get_data_file_mtimes(str(tmp_path)).items()
        and len(get_data_file_mtimes(str(tmp_path))) == 4
    )
