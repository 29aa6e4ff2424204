"""Run the streaming ride jobs to completion by replaying a dataset's recorded messages.

Checkpoints, outputs and output topics are written to the shared working folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.schemas import DELIMITED_RIDE_SCHEMA
from tripflow.sources.dataset import Dataset
from tripflow.sources.topics import FolderTopics, MessageLog
from tripflow.streaming import jobs
from tripflow.streaming.codecs import decode_delimited, with_float_amounts
from tripflow.streaming.sinks import Streams
from tripflow.workspace import new_folder_path

# An empty topic list subscribes to all topics in a message log.
WHOLE_LOG = ()

RIDES_BY_PAYMENT_TYPE = """
SELECT topic, payment_type, count(*) AS rides, sum(passenger_count) AS passengers,
       max(tpep_pickup_datetime) AS last_pickup
FROM {table_name}
GROUP BY topic, payment_type
"""


def _create_replay_context(spark: SparkSession) -> Streams:
    return Streams(new_folder_path(spark, "stream"), interval=None)


def _create_topics(spark: SparkSession) -> FolderTopics:
    return FolderTopics(spark, new_folder_path(spark, "topics"))


def _load_message_log(spark: SparkSession, data_dir: str) -> MessageLog:
    return Dataset(spark, data_dir).delimited_messages()


def stream_parse_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each delimited message into typed ride columns."""
    return jobs.parse_rides(
        _load_message_log(spark, data_dir), _create_replay_context(spark), WHOLE_LOG
    ).wait()


def stream_decode_json_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each JSON message into typed ride columns, with ``is_ride`` false for non-ride messages."""
    message_log = Dataset(spark, data_dir).json_messages()
    return (
        jobs.decode_json_rides(message_log, _create_replay_context(spark), WHOLE_LOG)
        .wait()
        .drop("raw_value")
    )


def stream_json_to_delimited(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish JSON rides from both topics in delimited format and return them as strings with arrival times."""
    message_log = Dataset(spark, data_dir).json_messages()
    republished_df = jobs.json_to_delimited(
        message_log, _create_topics(spark), _create_replay_context(spark)
    ).wait()
    return republished_df.select(
        "topic",
        *(F.col(name).cast("string") for name in ("msg_key", "msg_value")),
        "msg_time",
    )


def stream_merge_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ride topics and return each message's key and value as strings, plus its decoded ride columns."""
    merged_df = jobs.merge_topics(
        _load_message_log(spark, data_dir),
        _create_topics(spark),
        _create_replay_context(spark),
    ).wait()
    string_cols = [F.col(name).cast("string") for name in ("msg_key", "msg_value")]
    return with_float_amounts(decode_delimited(merged_df)).select(
        *string_cols, *DELIMITED_RIDE_SCHEMA
    )


def stream_ride_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the ride topics and count pickups per location in one-hour windows sliding every ten minutes."""
    return jobs.ride_job(
        _load_message_log(spark, data_dir),
        _create_topics(spark),
        _create_replay_context(spark),
    ).wait()


def stream_pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rides per pickup location across both ride topics."""
    return jobs.count_pickups(
        _load_message_log(spark, data_dir), _create_replay_context(spark)
    ).wait()


def stream_top_pickup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most popular pickup location across both ride topics."""
    return jobs.top_pickup(
        _load_message_log(spark, data_dir), _create_replay_context(spark)
    ).wait()


def stream_window_counts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the pickup counts for all finalized ten-minute windows."""
    published_df = jobs.publish_window_counts(
        _load_message_log(spark, data_dir),
        _create_topics(spark),
        _create_replay_context(spark),
    ).wait()
    return published_df.select(
        "window_start",
        "window_end",
        "pulocationid",
        F.col("msg_key").cast("string"),
        "rides",
    )


def stream_live_sql(
    spark: SparkSession,
    data_dir: str,
    table_name: str = "live_rides",
    template: str = RIDES_BY_PAYMENT_TYPE,
) -> DataFrame:
    """Register the parsed rides as the view ``table_name`` and run a SQL template against it."""
    table = jobs.live_rides(
        _load_message_log(spark, data_dir), _create_replay_context(spark), table_name
    )
    table.running.wait()
    return table.sql(template)


def stream_hourly_top_pickups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three pickup locations for each clock hour."""
    dataset = Dataset(spark, data_dir)
    return jobs.hourly_top_pickups(
        dataset.delimited_messages(), dataset.zones(), _create_replay_context(spark)
    ).wait()


def stream_distinct_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rides from both topics, deduplicating redelivered messages."""
    return jobs.distinct_rides(
        _load_message_log(spark, data_dir), _create_replay_context(spark)
    ).wait()


def stream_zone_revenue_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily ride counts and revenue per pickup zone from the JSON rides, and return the table."""
    dataset = Dataset(spark, data_dir)
    return jobs.upsert_zone_revenue(
        dataset.json_messages(),
        dataset.zones(),
        _create_replay_context(spark),
        WHOLE_LOG,
    ).wait()


def stream_demand_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each location's pickups into session windows with a five-minute gap."""
    return jobs.demand_spells(
        _load_message_log(spark, data_dir), _create_replay_context(spark)
    ).wait()


def stream_topic_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed, future-dated, late and on-time messages per topic and arrival hour."""
    return jobs.monitor_topics(
        _load_message_log(spark, data_dir), _create_replay_context(spark), WHOLE_LOG
    ).wait()
