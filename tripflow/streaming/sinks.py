"""Streaming sinks and query lifecycle management.

All stored outputs are written idempotently by the executors, so a stream restarted from its
checkpoint counts each message exactly once. Spark's memory and console sinks are avoided
because they collect the entire result on the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tripflow.operators.frames import create_small_df
from tripflow.session import default_settings, is_local
from tripflow.sources.storage import Storage, resolve_named_folder
from tripflow.sources.topics import Topics
from tripflow.sources.versions import PartitionedTable

DisplayFn = Callable[[DataFrame], None]
ResultReader = Callable[[], DataFrame]
Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class ConsolePrinter:
    """Prints the first ``rows`` rows of a DataFrame (all rows if None) without truncating values."""

    rows: int | None = 20

    def __call__(self, df: DataFrame) -> None:
        df.show(df.count() if self.rows is None else self.rows, truncate=False)


@dataclass(frozen=True)
class StreamingJob:
    """Holds a started job's streaming queries and a function that reads its current result."""

    queries: tuple[StreamingQuery, ...]
    result: ResultReader

    def transform(self, transform_fn: Transform) -> StreamingJob:
        """Return a job with the same queries that applies ``transform_fn`` when reading the result."""
        return StreamingJob(self.queries, lambda: transform_fn(self.result()))

    def wait(self) -> DataFrame:
        """Wait for all queries to terminate and return the result. If one fails, the others are stopped."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.result()

    def catch_up(self) -> DataFrame:
        """Block until all available messages have been processed, and return the result."""
        for query in self.queries:
            query.processAllAvailable()
        return self.result()

    def stop(self) -> None:
        for query in self.queries:
            query.stop()


def start_outputs(*start_fns: Callable[[], StreamingJob]) -> StreamingJob:
    """Start multiple outputs as one job with the last output's result. If any fails to start, stop the others."""
    with ExitStack() as cleanup_stack:
        started_jobs = []
        for start_fn in start_fns:
            started_jobs.append(start_fn())
            cleanup_stack.callback(started_jobs[-1].stop)
        cleanup_stack.pop_all()
    return StreamingJob(
        tuple(query for job in started_jobs for query in job.queries),
        started_jobs[-1].result,
    )


@dataclass(frozen=True)
class Streams:
    """Configures the checkpoint location, output location and trigger interval for a job's streams.

    Each named output has its own checkpoint and resumes from it when restarted with the same folder.
    With ``interval=None``, a stream processes all available messages and terminates. For jobs that
    display a result, ``display`` is called with the full current result after each batch.
    """

    folder: str
    interval: str | None = "5 seconds"
    display: DisplayFn | None = ConsolePrinter()

    def output_folder(self, name: str) -> str:
        return resolve_named_folder(f"{self.folder}/outputs", name)

    def start(
        self,
        spark: SparkSession,
        name: str,
        writer: DataStreamWriter,
        read_result: ResultReader,
    ) -> StreamingJob:
        """Start a streaming query using the named output's checkpoint.

        Each batch opens one state store per shuffle partition, and small partitions are not coalesced.
        In local mode, the partition count therefore defaults to the number of cores instead of Spark's 200.
        """
        trigger = (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )
        writer = writer.option(
            "checkpointLocation", f"{self.folder}/checkpoints/{name}"
        ).trigger(**trigger)
        local_conf = {
            "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
        }
        with default_settings(spark, local_conf if is_local(spark) else {}):
            return StreamingJob((writer.start(),), read_result)

    def publish(
        self, messages_df: DataFrame, topics: Topics, topic: str
    ) -> StreamingJob:
        """Publish a stream of messages to a topic."""
        return self.start(
            messages_df.sparkSession,
            topic,
            topics.publisher(messages_df, topic),
            lambda: topics.read(topic),
        )

    def append(
        self, name: str, stream_df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingJob:
        """Append a stream's rows to the output folder as Parquet."""
        writer = stream_df.writeStream.format("parquet").option(
            "path", self.output_folder(name)
        )
        return self.start(
            stream_df.sparkSession,
            name,
            writer.partitionBy(*partition_by),
            self._reader(name, stream_df),
        )

    def append_updates(self, name: str, stream_df: DataFrame) -> StreamingJob:
        """Append each batch's new and updated rows. Spark's file sink does not support update mode."""

        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.write.parquet(
                f"{self.output_folder(name)}/batch={batch_id}", mode="overwrite"
            )

        writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
        return self.start(
            stream_df.sparkSession, name, writer, self._reader(name, stream_df)
        )

    def snapshot(
        self, name: str, stream_df: DataFrame, shown: Transform | None = None
    ) -> StreamingJob:
        """Overwrite the output with the complete aggregation after each batch. Not suitable for large results."""
        table = PartitionedTable(
            stream_df.sparkSession, self.output_folder(name), dict(stream_df.dtypes)
        )

        def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
            table.replace(batch_df)
            self._show(table.read, shown)

        writer = stream_df.writeStream.outputMode("complete").foreachBatch(write_batch)
        return self.start(stream_df.sparkSession, name, writer, table.read)

    def accumulate(
        self,
        name: str,
        stream_df: DataFrame,
        aggregate_fn: Transform,
        merge_fn: Transform,
        day_of: str,
        derived: tuple[str, Transform] | None = None,
        shown: Transform | None = None,
    ) -> StreamingJob:
        """Aggregate each batch and upsert it into a table partitioned by the date of the ``day_of`` column.

        The table is the only state and only affected partitions are rewritten, so memory use and batch cost do not
        grow over time. Each rewrite records its batch ID, which makes replays idempotent.

        ``merge_fn`` receives the union of existing and new rows, including ``day``. ``derived`` is an optional
        ``(name, transform)`` pair for a second table, computed per day from the first and used as the job's result.
        """
        spark = stream_df.sparkSession
        empty_agg_df = aggregate_fn(create_small_df(spark, [], dict(stream_df.dtypes)))
        totals_table = self._day_table(name, empty_agg_df)
        result_table = (
            self._day_table(derived[0], derived[1](empty_agg_df))
            if derived
            else totals_table
        )

        def add_day_column(agg_df: DataFrame) -> DataFrame:
            return agg_df.withColumn("day", F.col(day_of).cast("date"))

        def read_result() -> DataFrame:
            return result_table.read().drop("day")

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            updates_df = add_day_column(aggregate_fn(batch_df)).persist()
            try:
                affected_days = (
                    updates_df.select(F.col("day").cast("string")).distinct().collect()
                )
                if totals_table.note().get("batch") != batch_id:
                    totals_table.rewrite(
                        affected_days,
                        lambda existing_df: merge_fn(
                            existing_df.unionByName(updates_df)
                        ),
                        batch=batch_id,
                    )
            finally:
                updates_df.unpersist()
            if derived:
                result_table.rewrite(
                    affected_days,
                    lambda _existing_df: add_day_column(
                        derived[1](totals_table.read(affected_days))
                    ),
                )
            self._show(read_result, shown)

        return self.start(
            spark, name, stream_df.writeStream.foreachBatch(upsert_batch), read_result
        )

    def _day_table(self, name: str, template_df: DataFrame) -> PartitionedTable:
        return PartitionedTable(
            template_df.sparkSession,
            self.output_folder(name),
            dict(template_df.dtypes, day="date"),
            ["day"],
        )

    def _reader(self, name: str, stream_df: DataFrame) -> ResultReader:
        spark = stream_df.sparkSession
        folder = self.output_folder(name)
        Storage(spark).make_folder(folder)
        return (
            lambda: spark.read.schema(stream_df.schema)
            .parquet(folder)
            .select(*stream_df.columns)
        )

    def _show(self, read_result: ResultReader, shown: Transform | None) -> None:
        if self.display and shown:
            self.display(shown(read_result()))
