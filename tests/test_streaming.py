"""Tests for streaming jobs, covering incremental input, restarts and micro-batch replay."""

import os
import time
from datetime import date
from pathlib import Path
from unittest.mock import MagicMock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, connect
from tests.samples import (
    at,
    get_data_file_mtimes,
    write_monthly_file,
    make_table_df,
    make_message,
    make_trip,
    write_table,
)
from tripflow.definitions import load_sql_definition
from tripflow.schemas import FHV, GREEN
from tripflow.sources.dataset import Dataset
from tripflow.sources.topics import (
    RIDE_TOPICS,
    WINDOW_COUNTS_TOPIC,
    FolderTopics,
    KafkaTopics,
    MessageLog,
)
from tripflow.sources.versions import PartitionedTable
from tripflow.streaming import files, jobs
from tripflow.streaming.codecs import decode_delimited, with_float_amounts
from tripflow.streaming.finished_windows import WINDOW_COUNT_SCHEMA, WatermarkState
from tripflow.streaming.live_table import LiveTable
from tripflow.streaming.sinks import ConsolePrinter, Streams, start_outputs

JOBS = {
    "stream_parse_rides": lambda log, topics, zones, streams: jobs.parse_rides(
        log, streams, topics=()
    ),
    "stream_merge_topics": lambda log, topics, zones, streams: jobs.merge_topics(
        log, topics, streams
    ).transform(lambda merged_df: with_float_amounts(decode_delimited(merged_df))),
    "stream_ride_job": lambda log, topics, zones, streams: jobs.ride_job(
        log, topics, streams
    ),
    "stream_pickup_counts": lambda log, topics, zones, streams: jobs.count_pickups(
        log, streams
    ),
    "stream_top_pickup": lambda log, topics, zones, streams: jobs.top_pickup(
        log, streams
    ),
    "stream_window_counts_to_topic": lambda log, topics, _, streams: jobs.publish_window_counts(
        log, topics, streams
    ),
    "stream_hourly_top_pickups": lambda log, topics, zones, streams: jobs.hourly_top_pickups(
        log, zones, streams
    ),
    "stream_distinct_rides": lambda log, topics, zones, streams: jobs.distinct_rides(
        log, streams
    ),
    "stream_demand_spells": lambda log, topics, zones, streams: jobs.demand_spells(
        log, streams
    ),
    "stream_topic_health": lambda log, topics, zones, streams: jobs.monitor_topics(
        log, streams, topics=()
    ),
    "stream_zone_revenue_upsert": lambda log, topics, zones, streams: jobs.upsert_zone_revenue(
        log, zones, streams, topics=()
    ),
}


@pytest.fixture
def log(spark, tmp_path):
    (tmp_path / "log").mkdir()
    return MessageLog(spark, str(tmp_path / "log"))


@pytest.fixture
def topics(spark, tmp_path):
    return FolderTopics(spark, str(tmp_path / "topics"))


@pytest.fixture
def streams(tmp_path):
    return Streams(str(tmp_path / "streams"), interval=None, display=None)


def append_messages(log, messages):
    """Atomically add a file to the log so a running stream never reads a partial write."""
    log_dir = Path(log.path)
    write_table(log_dir / "_next", "ride_messages", messages)
    (log_dir / "_next").rename(log_dir / f"{len(list(log_dir.iterdir()))}.parquet")


def make_ride_message(pickup, arrival=None, location=7):
    return make_message(0, f"1, {at(pickup)}, , , , , {location}", arrival or pickup)


def delete_last_commit(streams):
    """Simulate each stream crashing after writing its last batch but before committing it."""
    for commits_dir in Path(streams.folder).glob("checkpoints/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for path in [
            commits_dir / str(last_batch_id),
            *commits_dir.glob(f".{last_batch_id}.crc"),
        ]:
            path.unlink()


@pytest.mark.parametrize("name", JOBS)
def test_jobs_are_idempotent_across_restarts_and_batch_replay(
    name, awkward_dir, log, topics, zones, streams
):
    table = (
        "ride_json_messages"
        if name == "stream_zone_revenue_upsert"
        else "ride_messages"
    )
    messages = pq.read_table(f"{awkward_dir}/{table}.parquet").to_pylist()
    batches = [messages[::2], messages[1::2]]
    if name == "stream_window_counts_to_topic":
        messages.sort(key=lambda message: message["msg_time"])
        batches = [messages[:70], messages[70:]]

    for batch in batches:
        append_messages(log, batch)
        JOBS[name](log, topics, zones, streams).wait()
    delete_last_commit(streams)
    result_df = JOBS[name](log, topics, zones, streams).wait()

    expected = connect(awkward_dir).execute(load_sql_definition(name))
    column_names = [column[0] for column in expected.description]
    projection = [
        F.col(column).cast("string") if column in ("msg_key", "msg_value") else column
        for column in column_names
    ]
    assert_same_rows(result_df.select(*projection), expected.fetchall())


def test_ride_counts_in_six_sliding_windows_and_each_sink_has_own_checkpoint(
    log, topics, streams
):
    append_messages(log, [make_ride_message("2019-01-15 08:00")])
    counts_df = jobs.ride_job(log, topics, streams).wait()
    window_starts = [
        at(f"2019-01-15 {start_time}")
        for start_time in ("07:10", "07:20", "07:30", "07:40", "07:50", "08:00")
    ]
    assert_same_rows(
        counts_df.select("window_start", "rides"),
        [(start, 1) for start in window_starts],
    )
    assert topics.read("rides_all").count() == 1
    assert {path.name for path in Path(streams.folder, "checkpoints").iterdir()} == {
        "rides_all",
        "window_counts",
    }


def open_windows(spark, streams):
    return PartitionedTable(
        spark, streams.output_folder("open_windows"), WINDOW_COUNT_SCHEMA
    )


def test_closed_windows_are_evicted_and_watermark_ignores_future_timestamps(
    spark, log, topics, streams
):
    append_messages(
        log,
        [
            make_ride_message("2019-01-15 08:00"),
            make_ride_message("2088-01-01 00:00", arrival="2019-01-15 08:01"),
        ],
    )
    assert jobs.publish_window_counts(log, topics, streams).wait().count() == 0

    late_message = make_ride_message("2019-01-15 08:00", arrival="2019-01-15 10:00:01")
    append_messages(
        log,
        [
            make_ride_message("2019-01-15 08:00", arrival="2019-01-15 10:00"),
            late_message,
            make_ride_message("2019-01-15 10:05"),
        ],
    )
    published_df = (
        jobs.publish_window_counts(log, topics, streams)
        .wait()
        .select("msg_key", "msg_value")
    )
    assert_same_rows(
        published_df, [(b"7", b"2019-01-15 07:55:00, 2019-01-15 08:05:00, 7, 2")]
    )

    append_messages(log, [make_ride_message("2019-01-15 10:05")])
    assert jobs.publish_window_counts(log, topics, streams).wait().count() == 1
    assert open_windows(spark, streams).read().count() == 3


def test_out_of_order_arrival_is_reported(spark, log, topics, streams, caplog):
    for pickup_times in (["08:00", "10:05"], ["08:04", "08:05"]):
        append_messages(
            log,
            [
                make_ride_message(f"2019-01-15 {pickup_time}")
                for pickup_time in pickup_times
            ],
        )
        assert jobs.publish_window_counts(log, topics, streams).wait().count() == 1
    assert (
        open_windows(spark, streams).note()["missed_rides"] == 1
        and "out of order" in caplog.text
    )


def test_idle_topic_holds_back_watermark_indefinitely():
    state = WatermarkState(lanes={"slow/0": (100, -1)})
    for batch_id in range(50):
        state.advance(
            batch_id,
            [Row(topic="fast", msg_partition=0, arrival=900, pickup=900, missed=0)],
            delay=10,
        )
        assert state.closed_until == 90


def test_lagging_topic_is_counted_in_all_windows(spark, topics, streams):
    def publish_rides(topic, *pickup_times):
        topics.publish(
            make_table_df(
                spark,
                "ride_messages",
                [
                    make_ride_message(f"2019-01-15 {pickup_time}")
                    for pickup_time in pickup_times
                ],
            ),
            topic,
        )

    publish_rides("rides_green", "08:00", "11:00")
    assert jobs.publish_window_counts(topics, topics, streams).wait().count() == 0

    publish_rides("rides_fhv", "08:01", "10:05")
    expected = [(at("2019-01-15 07:55"), 2), (at("2019-01-15 08:00"), 2)]
    closed_windows_df = jobs.publish_window_counts(topics, topics, streams).wait()
    assert_same_rows(closed_windows_df.select("window_start", "rides"), expected[:1])
    for _ in range(2):
        final_df = jobs.publish_final_window_counts(topics, topics, streams).wait()
        assert_same_rows(final_df.select("window_start", "rides"), expected)
    assert open_windows(spark, streams).note()["missed_rides"] == 0


def test_window_counts_match_sql_with_uneven_topic_rates_and_one_file_per_batch(
    spark, generated_dir, tmp_path, streams
):
    messages = (
        pq.read_table(f"{generated_dir}/ride_messages.parquet")
        .sort_by("msg_time")
        .to_pylist()
    )
    for topic in RIDE_TOPICS:
        topic_messages = [message for message in messages if message["topic"] == topic]
        for file_index, start in enumerate(range(0, len(topic_messages), 400)):
            write_table(
                tmp_path / topic / f"{file_index}.parquet",
                "ride_messages",
                topic_messages[start : start + 400],
            )
            os.utime(
                tmp_path / topic / f"{file_index}.parquet",
                (time.time() + file_index,) * 2,
            )
    topics = FolderTopics(spark, str(tmp_path), files_per_batch=1)

    jobs.publish_window_counts(topics, topics, streams).wait()
    delete_last_commit(streams)
    published_df = jobs.publish_window_counts(topics, topics, streams).wait()

    expected = (
        connect(generated_dir)
        .execute(load_sql_definition("stream_window_counts_to_topic"))
        .fetchall()
    )
    columns = "window_start", "window_end", "pulocationid", "string(msg_key)", "rides"
    assert_same_rows(published_df.selectExpr(*columns), expected)
    assert len(list(tmp_path.glob(f"{WINDOW_COUNTS_TOPIC}/_batches/*"))) > 4


def test_publish_once_is_idempotent(spark, topics):
    for batch_id in ("one", "one", "two"):
        topics.publish_once(
            make_table_df(spark, "ride_messages", [make_message(0, batch_id)]),
            "out",
            batch_id,
        )
    assert_same_rows(topics.read("out").select("msg_value"), [(b"one",), (b"two",)])


def test_log_can_be_replayed_one_file_per_batch(spark, log, streams):
    for _ in range(3):
        append_messages(log, [make_ride_message("2019-01-15 08:00")])
    job = jobs.count_pickups(MessageLog(spark, log.path, files_per_batch=1), streams)
    assert_same_rows(job.wait(), [(7, 3)])
    assert job.queries[0].lastProgress.batchId == 2


def test_late_ride_merges_two_session_windows(log, streams):
    append_messages(
        log,
        [
            make_ride_message("2019-01-15 08:00"),
            make_ride_message("2019-01-15 08:10"),
            make_ride_message("2019-01-15 08:15:01"),
        ],
    )
    assert jobs.demand_spells(log, streams).wait().count() == 3
    append_messages(log, [make_ride_message("2019-01-15 08:05")])
    assert_same_rows(
        jobs.demand_spells(log, streams).wait().select("rides"), [(3,), (1,)]
    )


def test_session_window_spans_midnight_without_rewriting_older_partitions(log, streams):
    append_messages(log, [make_ride_message("2019-01-15 23:58")])
    jobs.demand_spells(log, streams).wait()
    mtimes_before = get_data_file_mtimes(streams.output_folder("demand_spells"))
    append_messages(log, [make_ride_message("2019-01-16 00:03")])
    assert_same_rows(
        jobs.demand_spells(log, streams).wait(),
        [(7, at("2019-01-15 23:58"), at("2019-01-16 00:03"), 2)],
    )
    changed_files = (
        get_data_file_mtimes(streams.output_folder("demand_spells")).items()
        ^ mtimes_before.items()
    )
    assert [path.parent.name for path, _ in changed_files] == ["day=2019-01-16"]


def test_hourly_top_pickups_are_persisted_and_full_results_are_displayed(
    spark, log, topics, zones, tmp_path
):
    displayed_counts = []
    streams = Streams(
        str(tmp_path / "shown"), None, lambda df: displayed_counts.append(df.count())
    )
    for day in (15, 16):
        append_messages(
            log,
            [
                make_ride_message(f"2019-01-{day} {hour:02}:55", location=location_id)
                for hour in range(10)
                for location_id in range(5)
            ],
        )
        top_pickups_df = jobs.hourly_top_pickups(log, zones, streams).wait()
        jobs.ride_job(log, topics, streams).wait()
    assert displayed_counts == [30, 300, 60, 600]
    assert all("/hourly_leaders/" in path for path in top_pickups_df.inputFiles())


@pytest.mark.parametrize("rows, printed", [(2, 2), (None, 30)])
def test_console_printer_respects_row_limit(spark, capsys, rows, printed):
    ConsolePrinter(rows)(spark.range(30).selectExpr("repeat('x', 50) AS value"))
    assert capsys.readouterr().out.count("x" * 50) == printed


def test_archive_stores_each_message_exactly_once_by_local_date(log, streams):
    for partition, value in enumerate([None, b""]):
        append_messages(
            log,
            [
                make_message(5, value, "2019-01-15 04:59:59.5")
                | {"msg_partition": partition}
            ],
        )
        jobs.archive_topics(log, streams, zone="America/New_York").wait()
    delete_last_commit(streams)
    local_time_and_date = at("2019-01-14 23:59:59.5"), date(2019, 1, 14)
    assert_same_rows(
        jobs.archive_topics(log, streams, zone="America/New_York").wait(),
        [
            ("rides_green", 0, 5, b"0", None, *local_time_and_date),
            ("rides_green", 1, 5, b"0", b"", *local_time_and_date),
        ],
    )


def test_top_pickup_is_displayed_after_each_batch(log, tmp_path):
    displayed_rows = []
    streams = Streams(
        str(tmp_path / "live"),
        "100 milliseconds",
        lambda df: displayed_rows.append(tuple(df.first())),
    )
    job = jobs.top_pickup(log, streams)
    try:
        for batch in (
            [make_ride_message("2019-01-15", location=7)],
            [make_ride_message("2019-01-15", location="")] * 2,
        ):
            append_messages(log, batch)
            job.catch_up()
    finally:
        job.stop()
    assert displayed_rows == [(7, 1), (None, 2)]


def test_upsert_rewrites_only_affected_date_partitions(log, streams):
    append_messages(
        log,
        [make_ride_message("2019-01-15 08:00"), make_ride_message("2019-01-16 08:00")],
    )
    files_before = set(jobs.monitor_topics(log, streams, topics=()).wait().inputFiles())
    append_messages(log, [make_ride_message("2019-01-16 08:30")])
    health_df = jobs.monitor_topics(log, streams, topics=()).wait()
    assert_same_rows(health_df.select("messages"), [(1,), (2,)])
    assert [
        Path(path).parent.name
        for path in files_before.intersection(health_df.inputFiles())
    ] == ["day=2019-01-15"]


def test_malformed_messages_are_flagged_and_keep_raw_value(log, streams):
    append_messages(log, [make_message(1, "{}"), make_message(2, "not json")])
    result_df = jobs.decode_json_rides(log, streams, topics=()).wait()
    assert_same_rows(
        result_df.select("msg_offset", "is_ride", "raw_value"),
        [(1, True, None), (2, False, b"not json")],
    )


def test_live_table_reflects_new_messages(spark, log, tmp_path):
    table = LiveTable(
        decode_delimited(log.subscribe()),
        "live",
        Streams(str(tmp_path / "live"), "100 milliseconds"),
    )
    try:
        for ride_count in range(3):
            assert_same_rows(
                table.sql("SELECT count(*), '{kept}' FROM {table_name}"),
                [(ride_count, "{kept}")],
            )
            assert spark.table("live").count() == ride_count
            append_messages(log, [make_ride_message("2019-01-15")])
    finally:
        table.running.stop()


def test_start_outputs_stops_started_queries_on_failure(spark, log, tmp_path):
    def fail_to_start():
        raise ValueError("cannot start")

    with pytest.raises(ValueError, match="cannot start"):
        start_outputs(
            lambda: jobs.count_pickups(log, Streams(str(tmp_path / "live"))),
            fail_to_start,
        )
    assert spark.streams.active == []


def test_rides_from_files_are_counted_once_per_publish(landing, topics, streams):
    write_monthly_file(
        landing.folder,
        GREEN,
        "2019-01",
        [make_trip(GREEN, pulocationid=location_id) for location_id in (3, 3, 1)]
        + ["bad"],
    )
    write_monthly_file(
        landing.folder,
        FHV,
        "2019-01",
        [make_trip(FHV, pulocationid=location_id) for location_id in (3, None)],
    )
    for publish_count in (1, 2):
        assert files.publish_deliveries(landing, topics) == {
            "rides_green": 3,
            "rides_fhv": 2,
        }
        assert_same_rows(
            jobs.rank_json_pickups(topics, streams).wait(),
            [
                (3, 2 * publish_count, publish_count, 3 * publish_count, 1),
                (1, publish_count, 0, publish_count, 2),
                (None, 0, publish_count, publish_count, 3),
            ],
        )


def test_json_to_delimited_feeds_published_files_to_delimited_jobs(
    spark, landing, topics, streams, tmp_path
):
    write_monthly_file(landing.folder, GREEN, "2019-01", [make_trip(GREEN)] * 2)
    write_monthly_file(landing.folder, FHV, "2019-01", [make_trip(FHV)])
    files.publish_deliveries(landing, topics)
    delimited_topics = FolderTopics(
        spark, str(tmp_path / "delimited"), files_per_batch=1
    )
    with pytest.raises(ValueError, match="other topics"):
        jobs.json_to_delimited(topics, topics, streams)
    jobs.json_to_delimited(topics, delimited_topics, streams).wait()
    assert_same_rows(jobs.count_pickups(delimited_topics, streams).wait(), [(1, 3)])


def test_json_to_delimited_preserves_arrival_time_so_windows_close(
    spark, generated_dir, topics, streams
):
    converted_df = jobs.json_to_delimited(
        Dataset(spark, generated_dir).json_messages(), topics, streams
    ).wait()
    assert converted_df.filter("year(msg_time) <> 2019").isEmpty()
    assert (
        jobs.publish_window_counts(topics, topics, streams).wait().count()
        > converted_df.count()
    )


def test_folder_topic_rejects_mixed_batch_and_streaming_writes(
    spark, log, topics, streams
):
    batch_df = make_table_df(spark, "ride_messages", [make_message(0, "1")])
    append_messages(log, [make_message(0, "1")])
    topics.publish(batch_df, "batches")
    streams.publish(log.subscribe(), topics, "streamed").wait()
    with pytest.raises(ValueError, match="A stream publishes"):
        topics.publish(batch_df, "streamed")
    with pytest.raises(ValueError, match="Batches were published"):
        topics.publisher(log.subscribe(), "batches")


def test_kafka_timestamps_are_converted_to_local_time_and_preserved_on_republish(spark):
    records_df = spark.sql(
        "SELECT binary('7') AS key, binary('ride') AS value, 'rides_green' AS topic, 2 AS partition, 5L AS offset, "
        "TIMESTAMP '2019-01-15 13:00:00.25Z' AS timestamp, NULL::array<struct<key: string, value: binary>> AS headers"
    )
    kafka = KafkaTopics(spark, "broker.invalid:9092", zone="Europe/Berlin")
    messages_df = kafka.as_messages(records_df)
    assert_same_rows(
        messages_df,
        [(RIDE_TOPICS[0], 2, 5, b"7", b"ride", at("2019-01-15 14:00:00.25"))],
    )
    assert kafka.as_records(messages_df.drop("msg_time")).dtypes == [
        ("key", "binary"),
        ("value", "binary"),
    ]

    metadata_exprs = (
        "'rides_green' AS topic",
        "2 AS partition",
        "5L AS offset",
        "now() AS timestamp",
    )
    assert_same_rows(
        kafka.as_messages(
            kafka.as_records(messages_df).selectExpr("*", *metadata_exprs)
        ),
        messages_df,
    )


def test_kafka_reads_from_earliest_offset_and_writes_to_target_topic(spark):
    mock_session = MagicMock()
    mock_messages = MagicMock()
    connection_options = {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "kafka.security.protocol": "SSL",
    }
    kafka = KafkaTopics(
        mock_session,
        "broker.invalid:9092",
        "UTC",
        {"kafka.security.protocol": "SSL"},
        messages_per_batch=9,
    )
    subscription_options = {
        "subscribe": "rides_green,rides_fhv",
        "startingOffsets": "earliest",
        "includeHeaders": "true",
    }

    kafka.subscribe(*RIDE_TOPICS)
    kafka.publisher(mock_messages, "rides_all")

    for reader_or_writer, options in [
        (
            mock_session.readStream,
            {**subscription_options, "maxOffsetsPerTrigger": "9"},
        ),
        (mock_messages.selectExpr.return_value.writeStream, {"topic": "rides_all"}),
    ]:
        reader_or_writer.format.assert_called_once_with("kafka")
        reader_or_writer.format.return_value.options.assert_called_once_with(
            **connection_options, **options
        )
