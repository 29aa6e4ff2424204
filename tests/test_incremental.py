import re
from datetime import date
from unittest.mock import Mock

import pytest

from tests.compare import assert_same_rows
from tests.plans import get_input_columns, recorded_plans
from tests.samples import (
    JANUARY,
    UNKNOWN_LOCATION_ID,
    at,
    get_data_file_mtimes,
    make_table_df,
    make_trip,
)
from tripflow.models.build import build_models
from tripflow.models.facts import build_facts_from_raw
from tripflow.plans.incremental import StagedTrips, build_revenue, refresh_revenue
from tripflow.schemas import GREEN, YELLOW
from tripflow.sources.storage import Storage

LATER = date(2020, 1, 1)

OLD = [make_trip(GREEN, vendorid=vendor) for vendor in (1, 2, 3, 4)] + [
    make_trip(GREEN, "2019-02-01"),
    make_trip(GREEN, None),
]
NEW = [
    make_trip(GREEN, vendorid=1, minutes=5, file_month=LATER),
    make_trip(GREEN, vendorid=2, minutes=20, file_month=LATER),
    make_trip(GREEN, vendorid=3, file_month=date(2018, 1, 1)),
    make_trip(GREEN, vendorid=5, file_month=LATER),
    make_trip(GREEN, None, extra="0", file_month=LATER),
]
EXPECTED_MERGED_ROWS = [
    (at("2019-01-15 08:00"), 1, LATER, "updated"),
    (at("2019-01-15 08:00"), 2, JANUARY, "kept"),
    (at("2019-01-15 08:00"), 3, JANUARY, "kept"),
    (at("2019-01-15 08:00"), 4, JANUARY, "kept"),
    (at("2019-01-15 08:00"), 5, LATER, "inserted"),
    (at("2019-02-01"), 1, JANUARY, "kept"),
    (None, 1, LATER, "updated"),
]


@pytest.fixture
def table(spark, tmp_path):
    table = StagedTrips(spark, str(tmp_path))
    table.create(
        {
            GREEN: make_table_df(spark, GREEN, OLD),
            YELLOW: make_table_df(spark, YELLOW, [make_trip(YELLOW)]),
        }
    )
    return table


def read_green_trips(table):
    return (
        table.read()
        .filter("service_type = 'Green'")
        .select("pickup_datetime", "vendorid", "file_month", "outcome")
    )


def test_merge_upserts_rows_and_writes_each_affected_partition_once(
    spark, table, tmp_path
):
    files_before = set(table.read().inputFiles())
    for merge_count in (1, 2):
        table.merge({GREEN: make_table_df(spark, GREEN, NEW)})
        assert_same_rows(read_green_trips(table), EXPECTED_MERGED_ROWS)
        assert (
            len(get_data_file_mtimes(str(tmp_path)))
            == len(files_before) + 2 * merge_count
        )
    unchanged_partitions = {
        "/".join(path.split("/")[-3:-1])
        for path in files_before.intersection(table.read().inputFiles())
    }
    assert unchanged_partitions == {
        "service_type=Yellow/pickup_month=2019-01-01",
        "service_type=Green/pickup_month=2019-02-01",
    }


def test_interrupted_merge_leaves_table_unchanged_and_can_be_retried(
    spark, table, monkeypatch
):
    rows_before = table.read().collect()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(Storage, "rename", Mock(side_effect=InterruptedError))
        table.merge({GREEN: make_table_df(spark, GREEN, NEW)})
    assert_same_rows(table.read(), rows_before)

    table.merge({GREEN: make_table_df(spark, GREEN, NEW)})
    assert_same_rows(read_green_trips(table), EXPECTED_MERGED_ROWS)


def test_refresh_after_build_prunes_unneeded_raw_partitions(spark, warehouse, zones):
    february = date(2019, 2, 1)
    march = date(2019, 3, 1)
    pickup_by_file_month = {
        JANUARY: "2019-01-05",
        february: "2019-02-05",
        march: "2019-01-06",
    }
    rows = [
        make_trip(GREEN, pickup, file_month=month)
        for month, pickup in pickup_by_file_month.items()
    ]
    warehouse.append(GREEN.table, make_table_df(spark, GREEN, rows), ["file_month"])
    warehouse.append(YELLOW.table, make_table_df(spark, YELLOW, []), ["file_month"])
    build_models(warehouse, zones, ["monthly_zone_revenue"], run_checks=False)
    for path in get_data_file_mtimes(
        f"{warehouse.folder(GREEN.table)}/file_month={february}"
    ):
        path.write_bytes(b"must not be opened")

    batch_df = make_table_df(
        spark, GREEN, [make_trip(GREEN, "2019-01-07", file_month=LATER)]
    )
    warehouse.append(GREEN.table, batch_df, ["file_month"])
    refresh_revenue(
        warehouse, {GREEN: warehouse.read(GREEN.table)}, {GREEN: batch_df}, zones
    )
    revenue_df = warehouse.read("monthly_zone_revenue").select(
        "pickup_month", "total_monthly_trips"
    )
    assert_same_rows(revenue_df, [(JANUARY, 3), (february, 1)])


def test_refresh_rebuilds_only_affected_partitions_and_drops_empty_ones(
    spark, warehouse, zones
):
    existing_rows = [
        make_trip(GREEN, "2019-01-05"),
        make_trip(GREEN, "2019-02-05"),
        make_trip(GREEN, "2019-03-05"),
        make_trip(GREEN, None),
    ]
    new_rows = [
        make_trip(GREEN, "2019-01-06"),
        make_trip(GREEN, "2019-02-06", vendorid=None),
        make_trip(GREEN, "2019-03-05", minutes=1, pulocationid=UNKNOWN_LOCATION_ID),
        make_trip(GREEN, None, pulocationid=0),
    ]
    build_revenue(warehouse, {GREEN: make_table_df(spark, GREEN, existing_rows)}, zones)

    def get_february_mtimes():
        return {
            path: mtime
            for path, mtime in get_data_file_mtimes(warehouse.location).items()
            if "2019-02" in path.parent.name
        }

    mtimes_before = get_february_mtimes()
    for _ in range(2):
        raw = {GREEN: make_table_df(spark, GREEN, existing_rows + new_rows)}
        batch = {GREEN: make_table_df(spark, GREEN, new_rows)}
        assert refresh_revenue(warehouse, raw, batch, zones) == {
            GREEN: {JANUARY, date(2019, 3, 1), None}
        }
        assert_same_rows(
            warehouse.read("monthly_zone_revenue").select(
                "revenue_month", "total_monthly_trips"
            ),
            [(at("2019-01-01"), 2), (at("2019-02-01"), 1)],
        )
    assert warehouse.read("fact_trips").count() == 3
    assert len(mtimes_before) == 2 and get_february_mtimes() == mtimes_before


@pytest.mark.parametrize("pickup", [None, "0001-03-05"])
def test_refresh_handles_batch_with_only_null_or_very_old_pickup_times(
    spark, warehouse, zones, pickup
):
    raw = {GREEN: make_table_df(spark, GREEN, [make_trip(GREEN, pickup)])}
    refresh_revenue(warehouse, raw, raw, zones)
    assert_same_rows(
        warehouse.read("monthly_zone_revenue").select("total_monthly_trips"), [(1,)]
    )


def test_refresh_rejects_unpartitioned_table(spark, warehouse, zones):
    raw = {GREEN: make_table_df(spark, GREEN, [make_trip(GREEN)])}
    warehouse.replace("fact_trips", spark.range(3))
    with pytest.raises(ValueError, match="not split by service_type"):
        refresh_revenue(warehouse, raw, raw, zones)
    assert warehouse.read("fact_trips").count() == 3


def build_and_check(warehouse, raw, zones):
    for service, df in raw.items():
        warehouse.replace(service.table, df)
    build_models(warehouse, zones, ["fact_trips"])


def refresh_everything(warehouse, raw, zones):
    refresh_revenue(warehouse, raw, raw, zones)


@pytest.mark.parametrize("store", [build_revenue, refresh_everything, build_and_check])
def test_fact_write_defers_derived_columns_and_casts_until_after_shuffle_and_sort(
    spark, warehouse, zones, store
):
    def make_edge_case_df(service):
        null_rows = [
            make_trip(service, None, extra=None, payment_type=None),
            make_trip(service, vendorid=None),
        ]
        extreme_row = make_trip(
            service,
            vendorid=2,
            dolocationid=4,
            total_amount="-9999999999.99",
            payment_type=9,
        )
        return make_table_df(
            spark,
            service,
            [
                make_trip(service),
                make_trip(service, minutes=5, payment_type=2),
                extreme_row,
                *null_rows,
            ]
            * 2,
        )

    raw = {service: make_edge_case_df(service) for service in (GREEN, YELLOW)}
    with recorded_plans(spark) as plans:
        store(warehouse, raw, zones)

    facts_df = warehouse.read("fact_trips").drop("pickup_month")
    expected_df = build_facts_from_raw(raw, zones)
    assert facts_df.dtypes == expected_df.dtypes and facts_df.count() == 6
    assert_same_rows(facts_df, expected_df)

    [write_plan] = [
        plan
        for plan in plans
        if any(
            "dropoff_zone" in columns for columns in get_input_columns("Exchange", plan)
        )
    ]
    shuffle_and_sort_columns = set().union(
        *get_input_columns("Exchange", write_plan),
        *get_input_columns("Sort", write_plan),
    )
    assert not shuffle_and_sort_columns & {"tripid", "payment_type_description"}
    widened_columns = re.findall(r"decimal\(38,9\)\) AS (\w+#\d+)", write_plan)
    assert widened_columns and not re.search(
        rf"\) (Exchange|Sort)\b.*\nInput .*({'|'.join(widened_columns)})\b", write_plan
    )
