"""Tests for query plan properties that affect scalability on large or skewed data."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_matches_sql, assert_same_rows
from tests.samples import (
    get_data_file_mtimes,
    write_monthly_file,
    make_table_df,
    make_trip,
)
from tripflow import workspace
from tripflow.catalog import dataset_queries
from tripflow.definitions import load_sql_definition
from tripflow.models.queries import get_taxi_facts
from tripflow.models.zones import join_zone
from tripflow.operators.frames import join_aggregate, repartition_to_cores
from tripflow.plans.layouts import build_day_table
from tripflow.quality.file_audits import audit_file_loads, find_rejected_lines
from tripflow.schemas import FHV, GREEN
from tripflow.session import default_settings
from tripflow.sources.dataset import Dataset
from tripflow.sources.trip_files import read_trips
from tripflow.streaming.codecs import decode_json

QUERIES = dataset_queries()


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def get_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_facts_shuffle_each_service_once_after_partial_deduplication(
    spark, generated_dir, plan_of
):
    plan = plan_of(get_taxi_facts(Dataset(spark, generated_dir)))
    assert get_plan_operators(plan).count("Exchange") == 2
    assert plan.count("row_number(), 1, Partial") == 2
    assert get_plan_operators(plan).count("BroadcastHashJoin") == 2


def test_staging_checks_scan_each_raw_table_once(spark, generated_dir, plan_of):
    # Disable AQE because adaptive plans only show exchange reuse after execution.
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        plan = plan_of(QUERIES["staging_check_report"](spark, generated_dir))
    assert (
        plan.count("green_tripdata.parquet")
        == plan.count("yellow_tripdata.parquet")
        == 1
    )


def test_status_filter_does_not_reparse_lines(spark, generated_dir, plan_of):
    dataset = Dataset(spark, generated_dir)
    plan = plan_of(find_rejected_lines(dataset.files(), dataset.lines()))
    assert plan.count("trip_file_lines.parquet") == 1
    assert not re.search(r"Condition : .*split\(", plan)


@pytest.mark.parametrize("name", ["route_fare_outliers", "trip_anomaly_scores"])
def test_anomaly_queries_avoid_expensive_operators(spark, generated_dir, plan_of, name):
    plan = plan_of(QUERIES[name](spark, generated_dir))
    assert not re.search(
        r"Window|SinglePartition|SortMergeJoin|Python|NestedLoop|Cartesian", plan
    )


def test_codegen_for_wide_rows_stays_within_jit_method_size_limit(
    spark, generated_dir, landing, capsys
):
    dataset = Dataset(spark, generated_dir)
    write_monthly_file(landing.folder, GREEN, "2019-01", [make_trip(GREEN)])
    with default_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            read_trips(spark, landing.files(GREEN, landing.months(GREEN)), GREEN),
            audit_file_loads(dataset.files(), dataset.lines()),
            decode_json(spark.read.parquet(dataset.path("ride_json_messages"))),
            QUERIES["trip_anomaly_scores"](spark, generated_dir),
        ):
            df.explain("codegen")
            assert (
                max(
                    map(
                        int,
                        re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out),
                    )
                )
                <= 8000
            )


@pytest.mark.parametrize(
    ("count", "shuffled"), [(10, False), (10**6, True), (10**12, False)]
)
def test_repartition_to_cores_shuffles_only_mid_sized_inputs(
    spark, plan_of, count, shuffled
):
    assert (
        "Exchange"
        in get_plan_operators(
            plan_of(repartition_to_cores(spark.range(0, count, 1, 1)))
        )
    ) == shuffled


def test_repartitioning_message_log_preserves_window_counts(spark, datasets):
    name = "stream_window_counts_to_topic"
    data_dir = str(datasets / "sf0.1")
    assert_matches_sql(
        QUERIES[name](spark, data_dir), load_sql_definition(name), data_dir
    )


def test_large_lookup_is_not_broadcast(spark, plan_of):
    trips_df = spark.range(3_000_000).select(F.col("id").alias("pulocationid"))
    zones_df = spark.range(3_000_000).select(
        F.col("id").alias("locationid"), F.lit("somewhere").alias("zone")
    )
    assert "BroadcastHashJoin" not in get_plan_operators(
        plan_of(join_zone(trips_df, zones_df, "pulocationid", zone="zone"))
    )
    assert "BroadcastHashJoin" in get_plan_operators(
        plan_of(join_zone(trips_df, zones_df.limit(9), "pulocationid", zone="zone"))
    )


def test_join_aggregate_splits_skewed_partitions(spark, plan_of):
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1m",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with default_settings(spark, skew_join_settings):
        joined_df = join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), "key"
        ).agg(F.max("payload"), F.max("count"))
        assert joined_df.collect()[0][1] == 100_000
    assert "skew=true" in plan_of(joined_df)


def test_skewed_date_partition_is_written_by_multiple_tasks(spark, warehouse):
    trip = make_table_df(spark, FHV, [make_trip(FHV)]).first()
    skewed_df = spark.range(0, 200_000, 1, 8).select(
        F.lit(str(trip.pickup_datetime)).cast("timestamp_ntz").alias("pickup_datetime"),
        F.md5(F.col("id").cast("string")).alias("affiliated_base_number"),
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m"}
    ):
        table_df = build_day_table(warehouse, "by_day", skewed_df)
    assert_same_rows(
        table_df.groupBy("pickup_date").count(),
        [(trip.pickup_datetime.date(), 200_000)],
    )
    assert len(get_data_file_mtimes(warehouse.folder("by_day"))) > 3


def test_cluster_workspace_uses_configured_checkpoint_dir():
    def make_stub_session(master, settings):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=settings, sparkContext=context)

    configured_session = make_stub_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert workspace.new_folder_path(configured_session, "step").startswith(
        "hdfs:///shared/tripflow/step-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.new_folder_path(make_stub_session("yarn", {}), "step")
