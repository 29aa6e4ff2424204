"""Streaming jobs for ride topics. Each starts its queries and returns immediately; see :class:`StreamingJob`."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.text import parse_value
from tripflow.schemas import DELIMITED_RIDE_SCHEMA, JSON_RIDE_SCHEMA
from tripflow.session import default_settings
from tripflow.sources.topics import (
    ALL_RIDES_TOPIC,
    RIDE_TOPICS,
    WINDOW_COUNTS_TOPIC,
    MessageLog,
    MessageSource,
    Topics,
)
from tripflow.streaming import aggregates
from tripflow.streaming.aggregates import (
    ALLOWED_DELAY,
    PICKUP_TIME_COLUMN,
    add_up,
    ride_count_order,
    most_popular_first,
)
from tripflow.streaming.codecs import (
    decode_delimited,
    decode_json,
    encode_delimited,
    with_float_amounts,
)
from tripflow.streaming.finished_windows import WINDOW_COUNT_SCHEMA, FinalizedWindows
from tripflow.streaming.live_table import LiveTable
from tripflow.streaming.sinks import StreamingJob, Streams, start_outputs

STRING_CODE_COLUMNS = ("vendor_id", "payment_type")

ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _read_rides(source: MessageSource) -> DataFrame:
    """Read delimited rides from the green and for-hire topics as one stream."""
    return decode_delimited(source.subscribe(*RIDE_TOPICS))


def _read_pickups(source: MessageSource) -> DataFrame:
    """Select pickup time and location from :func:`_read_rides`, as Spark cannot prune columns across ``foreachBatch``."""
    return _read_rides(source).select(PICKUP_TIME_COLUMN, "pulocationid")


def archive_topics(
    source: MessageSource,
    streams: Streams,
    topics: Sequence[str] = RIDE_TOPICS,
    zone: str = "UTC",
) -> StreamingJob:
    """Append each raw message exactly once to an archive partitioned by topic and arrival date.

    Source timestamps are in UTC and are converted to the time zone ``zone`` for the archive.
    """
    arrival_time = F.convert_timezone(F.lit("UTC"), F.lit(zone), "msg_time")
    messages = source.subscribe(*topics).withColumns(
        {"arrival_time": arrival_time, "arrival_date": arrival_time.cast("date")}
    )
    archive_df = messages.drop("msg_time").withColumnRenamed(
        "msg_offset", "partition_offset"
    )
    return streams.append("archive", archive_df, partition_by=["topic", "arrival_date"])


def live_rides(
    source: MessageSource, streams: Streams, name: str = "live_rides"
) -> LiveTable:
    """Expose the parsed rides from both topics as a live SQL table called ``name``."""
    return LiveTable(
        _read_rides(source).select("topic", *DELIMITED_RIDE_SCHEMA), name, streams
    )


def parse_rides(
    source: MessageSource, streams: Streams, topics: Sequence[str] = RIDE_TOPICS
) -> StreamingJob:
    """Parse each delimited ride message into typed columns and append it with its topic and offset."""
    rides = with_float_amounts(decode_delimited(source.subscribe(*topics)))
    return streams.append(
        "parsed_rides", rides.select("topic", "msg_offset", *DELIMITED_RIDE_SCHEMA)
    )


def decode_json_rides(
    source: MessageSource, streams: Streams, topics: Sequence[str] = RIDE_TOPICS
) -> StreamingJob:
    """Parse each JSON ride message into typed columns and append it to the output.

    Invalid messages are quarantined in the ``is_ride=false`` partition, with their ``raw_value``.
    """
    raw_value = F.when(~F.col("is_ride"), F.col("msg_value")).alias("raw_value")
    rides = decode_json(source.subscribe(*topics)).select(
        "topic", "msg_offset", "is_ride", *JSON_RIDE_SCHEMA, raw_value
    )
    return streams.append("decoded_rides", rides, partition_by=["is_ride"])


def json_to_delimited(
    source: MessageSource, target: Topics, streams: Streams
) -> StreamingJob:
    """Republish the JSON rides from both topics as delimited rides, under the same topic names in the target.

    This converts the file publisher's output to the format that the other jobs consume. The original
    arrival time is preserved because those jobs use it to detect late rides.
    """
    if source == target:
        raise ValueError(
            "The delimited rides need other topics than the JSON rides that they are made from."
        )

    def republish(topic: str) -> StreamingJob:
        rides = decode_json(source.subscribe(topic)).filter("is_ride")
        rides = rides.withColumnRenamed("pu_location_id", "pulocationid")
        # These columns are free text in a JSON ride and could contain the delimiter, so parse them first.
        rides = rides.withColumns(
            {
                name: parse_value(F.col(name), DELIMITED_RIDE_SCHEMA[name])
                for name in STRING_CODE_COLUMNS
            }
        )
        return streams.publish(
            encode_delimited(
                rides, DELIMITED_RIDE_SCHEMA, "pulocationid", ["msg_time"]
            ),
            target,
            topic,
        )

    combined_job = start_outputs(*(partial(republish, topic) for topic in RIDE_TOPICS))
    return StreamingJob(combined_job.queries, lambda: target.read(*RIDE_TOPICS))


def merge_topics(
    source: MessageSource, target: Topics, streams: Streams
) -> StreamingJob:
    """Merge both ride topics into one, keyed by pickup location. The job's result is the merged topic's messages."""
    messages = encode_delimited(
        _read_rides(source), DELIMITED_RIDE_SCHEMA, key="pulocationid"
    )
    return streams.publish(messages, target, ALL_RIDES_TOPIC)


def ride_job(
    source: MessageSource,
    target: Topics,
    streams: Streams,
    length: timedelta = timedelta(hours=1),
    slide: timedelta = timedelta(minutes=10),
) -> StreamingJob:
    """Merge the ride topics and concurrently count pickups in sliding windows. The job's result is the counts."""
    return start_outputs(
        lambda: merge_topics(source, target, streams),
        lambda: streams.accumulate(
            "window_counts",
            _read_pickups(source),
            partial(aggregates.window_count_parts, length=length, slide=slide),
            partial(add_up, measures=["rides"]),
            day_of="window_start",
            shown=lambda counts: counts.orderBy(
                *ride_count_order(), F.desc("window_start")
            ),
        ),
    )


def count_pickups(source: MessageSource, streams: Streams) -> StreamingJob:
    """Maintain a running count of rides per pickup location."""
    counts = aggregates.pickup_counts(_read_rides(source))
    return streams.snapshot("pickup_counts", counts, shown=most_popular_first)


def top_pickup(source: MessageSource, streams: Streams) -> StreamingJob:
    """Track the pickup location with the most rides so far."""
    top_location = most_popular_first(
        aggregates.pickup_counts(_read_rides(source))
    ).limit(1)
    return streams.snapshot("top_pickup", top_location, shown=lambda df: df)


def rank_json_pickups(source: MessageSource, streams: Streams) -> StreamingJob:
    """Maintain a ranking of pickup locations over the JSON rides from both topics."""
    counts = aggregates.count_pickups_by_topic(
        decode_json(source.subscribe(*RIDE_TOPICS)).filter("is_ride")
    )
    return streams.snapshot(
        "json_pickup_counts", counts, shown=most_popular_first
    ).transform(aggregates.ranked)


def publish_window_counts(
    source: MessageSource,
    target: Topics,
    streams: Streams,
    length: timedelta = timedelta(minutes=10),
    slide: timedelta = timedelta(minutes=5),
    delay: timedelta = ALLOWED_DELAY,
    final: bool = False,
) -> StreamingJob:
    """Publish each window's pickup counts once, when both topics have passed it. Only open windows are kept in state.

    Messages are keyed by location and contain the fields of ``WINDOW_COUNT_SCHEMA``. The job's result is the
    output topic with those fields decoded.

    An idle topic holds back the watermark, even across restarts. Set ``final`` when no more messages will arrive:
    the call then blocks until it has processed the backlog and published all finalized windows.
    """
    rides = _read_rides(source)
    topic = WINDOW_COUNTS_TOPIC
    state_folder = streams.output_folder("open_windows")
    spark = rides.sparkSession
    windows = FinalizedWindows(
        spark,
        state_folder,
        RIDE_TOPICS,
        length,
        slide,
        delay,
        one_log=isinstance(source, MessageLog),
    )

    def publish(finalized_windows: DataFrame, idempotency_key: str) -> None:
        target.publish_once(
            encode_delimited(
                finalized_windows, WINDOW_COUNT_SCHEMA, key="pulocationid"
            ),
            topic,
            idempotency_key,
        )

    writer = windows.arrivals(rides).writeStream.outputMode("update")
    writer = writer.foreachBatch(partial(windows.take, deliver=publish))
    streams = replace(streams, interval=None) if final else streams
    job = streams.start(
        spark,
        topic,
        writer,
        lambda: decode_delimited(target.read(topic), WINDOW_COUNT_SCHEMA),
    )
    if final:
        job.wait()
        windows.finish(publish)
    return job


def publish_final_window_counts(
    source: MessageSource, target: Topics, streams: Streams
) -> StreamingJob:
    """Drain topics that have ended, publish all finalized window counts without waiting for idle topics, and stop."""
    return publish_window_counts(source, target, streams, final=True)


def hourly_top_pickups(
    source: MessageSource, zones: DataFrame, streams: Streams, places: int = 3
) -> StreamingJob:
    """Maintain a table of the top ``places`` pickup locations per clock hour, with their zone names."""
    return streams.accumulate(
        "hourly_counts",
        _read_pickups(source),
        aggregates.hourly_counts,
        partial(add_up, measures=["rides"]),
        day_of="hour_start",
        derived=(
            "hourly_leaders",
            partial(aggregates.hourly_leaders, zones=zones, places=places),
        ),
        shown=lambda top_locations: top_locations.orderBy(
            F.desc("hour_start"), "place"
        ),
    )


def distinct_rides(source: MessageSource, streams: Streams) -> StreamingJob:
    """Deduplicate the ride stream, no matter how late a duplicate arrives.

    State holds every distinct ride and is unbounded, so it is kept on disk in RocksDB rather than on the
    heap, unless the session configures another state store.
    """
    rides = aggregates.deduplicate_ride_stream(_read_rides(source))
    with default_settings(rides.sparkSession, ROCKSDB_STATE_STORE_CONF):
        return streams.append_updates("distinct_rides", rides)


def demand_spells(
    source: MessageSource, streams: Streams, gap: timedelta = timedelta(minutes=5)
) -> StreamingJob:
    """Sessionize pickups per location with an inactivity gap of ``gap``. A late ride may merge two sessions.

    Stored sessions are split at midnight, so a batch touches only its own days, and are merged across days on read.
    """
    return streams.accumulate(
        "demand_spells",
        _read_pickups(source),
        partial(aggregates.spell_parts, gap=gap),
        partial(aggregates.join_spells, gap=gap, within=["day"]),
        day_of="first_pickup",
    ).transform(partial(aggregates.join_spells, gap=gap))


def monitor_topics(
    source: MessageSource,
    streams: Streams,
    topics: Sequence[str] = RIDE_TOPICS,
    delay: timedelta = ALLOWED_DELAY,
) -> StreamingJob:
    """Maintain hourly metrics on how many delimited rides would be dropped with an allowed lateness of ``delay``."""
    return streams.accumulate(
        "topic_health",
        decode_delimited(source.subscribe(*topics)).select(
            "topic", "msg_time", PICKUP_TIME_COLUMN
        ),
        partial(aggregates.topic_health, delay=delay),
        partial(
            add_up,
            measures=["messages", "no_pickup_time", "future_dated", "late", "on_time"],
        ),
        day_of="arrival_hour",
    )


def upsert_zone_revenue(
    source: MessageSource,
    zones: DataFrame,
    streams: Streams,
    topics: Sequence[str] = RIDE_TOPICS,
) -> StreamingJob:
    """Upsert daily ride counts and revenue per pickup zone from a stream of JSON rides."""
    return streams.accumulate(
        "daily_zone_revenue",
        decode_json(source.subscribe(*topics)).select(
            PICKUP_TIME_COLUMN, "pu_location_id", "total_amount"
        ),
        partial(aggregates.daily_zone_revenue, zones=zones),
        partial(add_up, measures=["rides", "total_amount"]),
        day_of="pickup_date",
    )
