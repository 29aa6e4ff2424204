"""Publish landing zone files to ride topics, and ingest new files into the lake as they arrive."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.plans.lake_loads import load_months
from tripflow.schemas import FHV, GREEN, Service
from tripflow.session import map_concurrently
from tripflow.sources.lake import Lake
from tripflow.sources.storage import Storage
from tripflow.sources.topics import FHV_TOPIC, GREEN_TOPIC, Topics
from tripflow.sources.trip_files import Landing, TripFile, read_trips
from tripflow.streaming.codecs import encode_json, trips_as_rides
from tripflow.streaming.sinks import StreamingJob, Streams

log = logging.getLogger(__name__)

SERVICE_TOPICS = {GREEN: GREEN_TOPIC, FHV: FHV_TOPIC}
FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def publish_rides(
    spark: SparkSession,
    files: Sequence[TripFile],
    service: Service,
    topics: Topics,
    topic: str,
) -> int:
    """Publish each valid record in the files as a JSON ride keyed by pickup location. Return the message count."""
    messages = encode_json(trips_as_rides(read_trips(spark, files, service), service))
    message_count = topics.publish(messages, topic)
    log.info("Topic %s: published %d messages.", topic, message_count)
    return message_count


def publish_deliveries(landing: Landing, topics: Topics) -> dict[str, int]:
    """Publish all green and for-hire landing zone files to their topics. Return the message count per topic."""

    def publish_service(service: Service) -> int:
        files = landing.files(service, landing.months(service))
        return publish_rides(
            landing.spark, files, service, topics, SERVICE_TOPICS[service]
        )

    return dict(
        zip(
            SERVICE_TOPICS.values(),
            map_concurrently(landing.spark, publish_service, SERVICE_TOPICS),
        )
    )


def watch_landing(
    landing: Landing, lake: Lake, service: Service, streams: Streams
) -> StreamingJob:
    """Load a service's files into the lake as they arrive. The job's result is the service's trips in the lake.

    The stream reads only the paths of new files, and its checkpoint tracks which have been processed.
    The affected months go through the regular batch load, so replaying a micro-batch is idempotent. Files must
    appear atomically, for example through a rename.
    """
    Storage(landing.spark).make_folder(landing.folder)
    # Use a large maxFileAge, or Spark would skip files copied in with an old modification time.
    reader = landing.spark.readStream.options(
        recursiveFileLookup="true", maxFileAge="36500d"
    )
    listing = (
        reader.format("binaryFile").schema(FILE_LISTING_SCHEMA).load(landing.folder)
    )
    file_month = F.regexp_extract("path", rf".*{service.table}_(\d{{4}}-\d\d)", 1)

    def load_batch(batch_df: DataFrame, _batch_id: int) -> None:
        batch_months = {row.month for row in batch_df.distinct().collect()}
        load_months(
            landing,
            lake,
            service,
            [
                month
                for month in landing.months(service)
                if month.isoformat()[:7] in batch_months
            ],
        )

    writer = listing.select(file_month.alias("month")).writeStream.foreachBatch(
        load_batch
    )
    return streams.start(
        landing.spark, f"{service.name}_files", writer, lambda: lake.read(service)
    )
