"""Tests for catalog tables and warehouse loads. Malformed input lines are synthetic."""

from contextlib import contextmanager
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.compare import assert_same_rows
from tests.samples import (
    JANUARY,
    ZONES,
    at,
    get_data_file_mtimes,
    write_monthly_file,
    make_table_df,
    make_trip,
)
from tripflow.plans import layouts, upkeep, warehouse_loads
from tripflow.reports import bases
from tripflow.schemas import FHV, FHVHV, GREEN
from tripflow.session import default_settings
from tripflow.sources.csv import WRITE_OPTIONS, explore_csv, read_zone_lookup
from tripflow.sources.storage import Storage

FEBRUARY = date(2019, 2, 1)


def held(warehouse):
    return warehouse.read(GREEN.table).select("file_month", "vendorid")


def test_append_leaves_existing_files_unchanged(landing, warehouse):
    write_monthly_file(
        landing.folder, FHV, "2019-01", [make_trip(FHV, sr_flag="1.0"), "bad"]
    )
    write_monthly_file(landing.folder, FHV, "2019-02", [make_trip(FHV, sr_flag=None)])
    assert warehouse_loads.append_fhv(landing, warehouse, 2019, [1, 2]) == {
        JANUARY: 1,
        FEBRUARY: 1,
    }
    assert warehouse.read(FHV.table).count() == 2
    mtimes_before = get_data_file_mtimes(warehouse.location)
    assert warehouse_loads.append_fhv(landing, warehouse, 2019, [1]) == {JANUARY: 1}
    assert_same_rows(warehouse.read(FHV.table).select("sr_flag"), [(1,), (1,), (None,)])
    assert mtimes_before.items() <= get_data_file_mtimes(warehouse.location).items()


def test_compaction_rewrites_only_fragmented_partitions_and_preserves_rows(
    landing, warehouse
):
    for month in ("2019-01", "2019-02"):
        write_monthly_file(
            landing.folder, FHV, month, [make_trip(FHV), make_trip(FHV, None)]
        )
    for months in ([1, 2], [1], [1]):
        warehouse_loads.append_fhv(landing, warehouse, 2019, months)
    expected_rows = warehouse.read(FHV.table).collect()
    for expected_months in ([JANUARY], []):
        assert upkeep.compact(warehouse, FHV) == expected_months
        assert len(warehouse.read(FHV.table).inputFiles()) == 2
        assert_same_rows(warehouse.read(FHV.table), expected_rows)


@contextmanager
def stopped_between_the_renames(monkeypatch):
    original_rename = Storage.rename

    def fail_on_new_files_rename(storage, path, new_path):
        if path.endswith("/new"):
            raise InterruptedError
        original_rename(storage, path, new_path)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Storage, "rename", fail_on_new_files_rename)
        yield


def test_interrupted_compaction_blocks_loads_until_completed(
    landing, warehouse, monkeypatch
):
    write_monthly_file(landing.folder, FHV, "2019-01", [make_trip(FHV)])
    for _ in range(2):
        warehouse_loads.append_fhv(landing, warehouse, 2019, [1])
    with stopped_between_the_renames(monkeypatch):
        upkeep.compact(warehouse, FHV)

    with pytest.raises(RuntimeError, match="stopped midway"):
        warehouse_loads.append_fhv(landing, warehouse, 2019, [1])
    upkeep.compact(warehouse, FHV)
    warehouse_loads.append_fhv(landing, warehouse, 2019, [1])
    assert warehouse.read(FHV.table).count() == 3


@pytest.mark.parametrize("table", ["", "..", "a/b"])
def test_table_name_validation_prevents_path_traversal(warehouse, table):
    with pytest.raises(ValueError, match="must be a letter"):
        warehouse.folder(table)


def test_day_table_is_partitioned_by_day_sorted_by_base_and_fully_overwritten(
    spark, warehouse
):
    layouts.build_day_table(
        warehouse, "by_day", make_table_df(spark, FHV, [make_trip(FHV, "2001-01-01")])
    )
    base_numbers = ["b2", None, "B9", "", " B1", "É", "B10"]
    rows = [
        make_trip(FHV, pickup, affiliated_base_number=base)
        for base in base_numbers
        for pickup in ("2019-03-01", None)
    ]
    partitioned_df = layouts.build_day_table(
        warehouse, "by_day", make_table_df(spark, FHV, rows)
    )

    assert_same_rows(
        partitioned_df.drop("pickup_date"), make_table_df(spark, FHV, rows)
    )
    files = get_data_file_mtimes(warehouse.folder("by_day"))
    assert sorted(path.parent.name[12:] for path in files) == [
        "2019-03-01",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    for path in files:
        stored_bases = pq.ParquetFile(path).read()["affiliated_base_number"].to_pylist()
        assert stored_bases == [None, "", " B1", "B10", "B9", "b2", "É"]


def test_range_end_is_inclusive_for_timestamps_and_dates(spark, warehouse):
    pickups = [
        "2019-02-28 23:59:59",
        "2019-03-01 00:00:00",
        "2019-03-31 00:00:00",
        "2019-03-31 00:00:01",
        "2019-04-01",
    ]
    rows = [
        make_trip(FHV, pickup, affiliated_base_number=str(index))
        for index, pickup in enumerate(pickups)
    ]
    trips_df = make_table_df(spark, FHV, rows)
    for df in (trips_df, layouts.build_day_table(warehouse, "by_day", trips_df)):
        assert_same_rows(
            bases.find_active_bases(df, at("2019-03-01"), at("2019-03-31")), ["1", "2"]
        )
        assert_same_rows(
            bases.find_active_bases(df, date(2019, 3, 1), date(2019, 3, 31)),
            ["1", "2", "3"],
        )


def test_range_query_prunes_partitions(spark, warehouse):
    rows = [make_trip(FHV, "2019-03-05"), make_trip(FHV, "2019-04-05")]
    partitioned_df = layouts.build_day_table(
        warehouse, "by_day", make_table_df(spark, FHV, rows)
    )
    for path in get_data_file_mtimes(
        f"{warehouse.folder('by_day')}/pickup_date=2019-04-05"
    ):
        path.write_bytes(b"must not be opened")
    assert_same_rows(
        bases.find_active_bases(partitioned_df, at("2019-03-01"), at("2019-03-31")),
        [("B1",)],
    )


def test_trips_with_zone_names_are_queryable_and_not_overwritten(
    spark, zones, tmp_path
):
    trips_df = make_table_df(
        spark,
        FHVHV,
        [make_trip(FHVHV, dolocationid=dropoff_id) for dropoff_id in (5, 99, None)],
    )
    layouts.store_with_zone_names(
        trips_df, zones, str(tmp_path / "named"), "named_trips"
    )
    assert_same_rows(
        spark.sql("SELECT puzone, doborough FROM named_trips"),
        [("Ossery Fields", "Unknown")],
    )
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        layouts.store_with_zone_names(
            trips_df, zones, str(tmp_path / "named"), "named_trips"
        )


def test_external_table_reads_in_place_and_preserves_files_on_drop(landing, warehouse):
    base_numbers = ["B1", "b1", " B1 ", "NA", 'a,"b"\\', "#", "", None]
    files = [
        write_monthly_file(
            landing.folder,
            FHV,
            month,
            [make_trip(FHV, affiliated_base_number=base) for base in base_numbers],
        )
        for month in ("2019-01", "2019-02")
    ]
    external_df = warehouse.attach_csv(
        "external", f"{landing.folder}/fhv_tripdata_2019-*.csv.gz", FHV.columns
    )
    assert external_df.count() == 16
    for df in (external_df, warehouse.replace("stored", external_df)):
        assert_same_rows(bases.count_distinct_bases(df), [(6,)])
    warehouse.drop("external")
    assert not warehouse.has("external") and all(path.exists() for path in files)


def test_rejects_attaching_over_managed_table_and_appending_outside_warehouse(
    spark, warehouse, tmp_path
):
    spark.range(3).write.saveAsTable(warehouse.name("managed"))
    spark.range(5).write.parquet(str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="would delete its files"):
        warehouse.attach_parquet("managed", str(tmp_path / "elsewhere"))
    assert warehouse.read("managed").count() == 3

    warehouse.attach_parquet("attached", str(tmp_path / "elsewhere"))
    with pytest.raises(ValueError, match="lies outside"):
        warehouse.append(
            "attached", make_table_df(spark, FHV, [make_trip(FHV)]), ["file_month"]
        )


def test_uncompressed_csv_is_splittable_unless_multiline(spark, landing, warehouse):
    path = str(
        write_monthly_file(
            landing.folder, FHV, "2019-01", [make_trip(FHV)] * 200, ending=".csv"
        )
    )
    with default_settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        for options, num_partitions in (({}, 3), ({"multiLine": "true"}, 1)):
            df = warehouse.attach_csv("external", path, FHV.columns, **options)
            assert (
                df.count(),
                df.selectExpr("spark_partition_id()").distinct().count(),
            ) == (200, num_partitions)


def test_external_table_rejects_reordered_columns(landing, warehouse):
    path = write_monthly_file(
        landing.folder, FHV, "2019-01", [make_trip(FHV)], list(FHV.columns)[::-1]
    )
    with pytest.raises(Exception, match="header"):
        warehouse.attach_csv("external", str(path), FHV.columns).collect()


def test_zone_lookup_round_trips_through_csv_with_crlf(spark, tmp_path):
    lookup_df = make_table_df(
        spark,
        "zone_lookup",
        [*ZONES, {"locationid": 8, "zone": "two\nlines", "service_zone": ""}],
    )
    lookup_df.write.options(**WRITE_OPTIONS).csv(
        str(tmp_path / "zones"), lineSep="\r\n"
    )
    assert_same_rows(read_zone_lookup(spark, str(tmp_path / "zones")), lookup_df)


def test_explore_csv_infers_types_unless_disabled_or_overridden(spark, landing):
    path = str(
        write_monthly_file(
            landing.folder,
            FHV,
            "2019-01",
            [make_trip(FHV, "2019-03-10 02:30:00", sr_flag="1.0")],
        )
    )
    assert {
        sql_type for _, sql_type in explore_csv(spark, path, infer_types=False).dtypes
    } == {"string"}
    assert dict(explore_csv(spark, path).dtypes)["sr_flag"] == "double"
    for infer_types in (True, False):
        typed_df = explore_csv(
            spark,
            path,
            infer_types,
            {"sr_flag": "bigint", "pickup_datetime": "timestamp_ntz"},
        )
        assert_same_rows(
            typed_df.select("sr_flag", "pickup_datetime"),
            [(1, at("2019-03-10 02:30:00"))],
        )
