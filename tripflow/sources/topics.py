"""Topics of keyed messages, backed by Kafka or by folders.

With either backend, messages are read as :data:`tripflow.schemas.MESSAGE_SCHEMA` and published from the
``msg_key`` and ``msg_value`` columns. If a published message has a ``msg_time``, it is preserved as the
arrival time.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tripflow.functions.times import to_timestamp_ntz_utc
from tripflow.operators.frames import repartition_to_cores, union_all
from tripflow.schemas import MESSAGE_SCHEMA, TIMESTAMP_TYPE, to_ddl
from tripflow.sources.storage import Storage, escape_glob
from tripflow.workspace import materialize

GREEN_TOPIC = "rides_green"
FHV_TOPIC = "rides_fhv"
ALL_RIDES_TOPIC = "rides_all"
WINDOW_COUNTS_TOPIC = "pickup_location_windowed"
RIDE_TOPICS = (GREEN_TOPIC, FHV_TOPIC)

# The Kafka connector cannot set record timestamps, so this header stores a republished message's original arrival time.
ARRIVAL_HEADER = "first_arrival"


class MessageSource(Protocol):
    def subscribe(self, *topics: str) -> DataFrame:
        """Return a streaming DataFrame of the topics' messages, starting from the earliest."""


class Topics(MessageSource, Protocol):
    def read(self, *topics: str) -> DataFrame:
        """Read the messages currently in the topics as a batch."""

    def publish(self, messages_df: DataFrame, topic: str) -> int:
        """Append a batch of messages to a topic and return the message count."""

    def publish_once(self, messages_df: DataFrame, topic: str, batch_id: str) -> None:
        """Like :meth:`publish`, but idempotent per ``batch_id`` where the backend supports it."""

    def publisher(self, messages_df: DataFrame, topic: str) -> DataStreamWriter:
        """Return an unstarted stream writer that appends messages to a topic."""


@dataclass(frozen=True)
class KafkaTopics:
    """Kafka-backed topics. Requires Spark's Kafka connector, which provides at-least-once delivery.

    Arrival times are converted to ``zone``, the time zone of the ride timestamps. ``options`` are passed to the
    connector, and ``messages_per_batch`` limits a subscriber's micro-batch size.
    """

    spark: SparkSession
    servers: str
    zone: str = "UTC"
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    messages_per_batch: int | None = None

    def subscribe(self, *topics: str) -> DataFrame:
        rate_limit = (
            {"maxOffsetsPerTrigger": str(self.messages_per_batch)}
            if self.messages_per_batch
            else {}
        )
        return self._load(self.spark.readStream, topics, **rate_limit)

    def read(self, *topics: str) -> DataFrame:
        return self._load(self.spark.read, topics)

    def publish(self, messages_df: DataFrame, topic: str) -> int:
        # Only file writers report observed metrics reliably, so materialize the messages in order to count them.
        records_df = materialize(self.as_records(messages_df), "messages")
        self._connect(records_df.write, topic=topic).save()
        return records_df.count()

    def publish_once(self, messages_df: DataFrame, topic: str, batch_id: str) -> None:
        self._connect(self.as_records(messages_df).write, topic=topic).save()

    def publisher(self, messages_df: DataFrame, topic: str) -> DataStreamWriter:
        return self._connect(self.as_records(messages_df).writeStream, topic=topic)

    def as_messages(self, records_df: DataFrame) -> DataFrame:
        """Convert Kafka records to the library's message schema."""
        record_time = F.convert_timezone(
            F.lit("UTC"), F.lit(self.zone), to_timestamp_ntz_utc(F.col("timestamp"))
        )
        header_time = F.get(
            F.filter("headers", lambda header: header["key"] == ARRIVAL_HEADER), 0
        )["value"]
        return records_df.select(
            "topic",
            F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"),
            F.col("key").alias("msg_key"),
            F.col("value").alias("msg_value"),
            F.coalesce(
                header_time.cast("string").try_cast(TIMESTAMP_TYPE), record_time
            ).alias("msg_time"),
        )

    @staticmethod
    def as_records(messages_df: DataFrame) -> DataFrame:
        """Convert messages to the schema expected by the Kafka sink."""
        headers_expr = f"array(struct('{ARRIVAL_HEADER}' AS key, binary(string(msg_time)) AS value)) AS headers"
        headers = [headers_expr] if "msg_time" in messages_df.columns else []
        return messages_df.selectExpr("msg_key AS key", "msg_value AS value", *headers)

    def _connect(self, reader_or_writer, **options: str):
        kafka_options = {
            "kafka.bootstrap.servers": self.servers,
            **options,
            **self.options,
        }
        return reader_or_writer.format("kafka").options(**kafka_options)

    def _load(self, reader, topics: tuple[str, ...], **options: str) -> DataFrame:
        subscription = {
            "subscribe": ",".join(topics),
            "startingOffsets": "earliest",
            "includeHeaders": "true",
        }
        return self.as_messages(self._connect(reader, **subscription, **options).load())


def _file_stream(
    spark: SparkSession, path: str, files_per_batch: int | None
) -> DataFrame:
    rate_limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(to_ddl(MESSAGE_SCHEMA))
        .options(**rate_limit)
        .parquet(path)
    )


@dataclass(frozen=True)
class FolderTopics:
    """Topics backed by Parquet folders under one root, for replays and for running without a broker.

    Messages have no offsets. A topic accepts either any number of batch writes or a single streaming writer,
    which has exactly-once semantics. ``files_per_batch`` limits a subscriber's micro-batch size.
    """

    spark: SparkSession
    root: str
    files_per_batch: int | None = None

    def subscribe(self, *topics: str) -> DataFrame:
        return union_all(
            _file_stream(self.spark, self.folder(topic), self.files_per_batch)
            for topic in topics
        )

    def read(self, *topics: str) -> DataFrame:
        return union_all(
            self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.folder(topic))
            for topic in topics
        )

    def publish(self, messages_df: DataFrame, topic: str) -> int:
        observation = Observation()
        observed_df = self._stamped(messages_df, topic).observe(
            observation, F.count("*").alias("messages")
        )
        observed_df.write.parquet(self._batch_folder(topic), mode="append")
        return observation.get["messages"]

    def publish_once(self, messages_df: DataFrame, topic: str, batch_id: str) -> None:
        """Stage the batch, then move its files into the topic folder. A retry moves only the remaining files."""
        storage = Storage(self.spark)
        folder = self._batch_folder(topic)
        staging_path = f"{folder}/_batches/{batch_id}"
        if not storage.exists(f"{staging_path}/_WRITTEN"):
            self._stamped(messages_df, topic).write.parquet(
                staging_path, mode="overwrite"
            )
            storage.write_text(f"{staging_path}/_WRITTEN", "")
        for name in storage.names(staging_path):
            storage.rename(f"{staging_path}/{name}", f"{folder}/{name}")

    def publisher(self, messages_df: DataFrame, topic: str) -> DataStreamWriter:
        if not self._is_streamed(topic) and Storage(self.spark).list(
            self.folder(topic)
        ):
            raise ValueError(
                f"Batches were published to {topic}; a stream would hide them from its readers."
            )
        return (
            self._stamped(messages_df, topic)
            .writeStream.format("parquet")
            .option("path", self.folder(topic))
        )

    def folder(self, topic: str) -> str:
        """Return the topic's folder, creating it on first use like a broker's topic auto-creation."""
        folder = f"{self.root}/{topic}"
        Storage(self.spark).make_folder(folder)
        return folder

    def _batch_folder(self, topic: str) -> str:
        if self._is_streamed(topic):
            raise ValueError(
                f"A stream publishes to {topic}; its readers would not see a batch."
            )
        return self.folder(topic)

    def _is_streamed(self, topic: str) -> bool:
        return Storage(self.spark).exists(f"{self.folder(topic)}/_spark_metadata")

    @staticmethod
    def _stamped(df: DataFrame, topic: str) -> DataFrame:
        arrival_time = (
            F.col("msg_time")
            if "msg_time" in df.columns
            else to_timestamp_ntz_utc(F.current_timestamp())
        )
        return df.select(
            F.lit(topic).alias("topic"),
            "msg_key",
            "msg_value",
            arrival_time.alias("msg_time"),
        )


@dataclass(frozen=True)
class MessageLog:
    """Messages recorded from multiple topics in one Parquet file or folder, replayable as a stream.

    ``files_per_batch`` splits a long replay into micro-batches, so a restart reprocesses only one of them.
    """

    spark: SparkSession
    path: str
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read all messages as a batch."""
        return self.spark.read.schema(to_ddl(MESSAGE_SCHEMA)).parquet(self.path)

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream messages from the given topics, or from all topics if none are given."""
        # The file stream source rejects a path to a single file, but accepts a glob pattern that matches it.
        folder, _, name = Storage(self.spark).entry(self.path).path.rpartition("/")
        pattern = f"{escape_glob(folder)}/{{{escape_glob(name)}}}"
        df = repartition_to_cores(
            _file_stream(self.spark, pattern, self.files_per_batch),
            sized_like=self.read(),
        )
        return df.filter(F.col("topic").isin(*topics)) if topics else df
