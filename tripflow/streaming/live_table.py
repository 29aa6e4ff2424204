"""Expose a running stream as a table that can be queried with SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tripflow.operators.frames import create_small_df
from tripflow.sources.storage import Storage
from tripflow.sources.warehouse import identifier
from tripflow.streaming.sinks import Streams


class LiveTable:
    """Writes a stream to Parquet and registers a temporary view over the output folder.

    Each query reads the committed files from the file sink's metadata log, so the view stays up to date
    without listing the data files.
    """

    def __init__(self, stream_df: DataFrame, name: str, context: Streams):
        self._spark = stream_df.sparkSession
        self._name = identifier(name)
        storage = Storage(self._spark)
        folder = context.output_folder(name)
        seed_folder = context.output_folder(f"{name}_seed")
        # An empty seed file triggers the first batch even without messages, so the view can infer its schema.
        create_small_df(self._spark, [], dict(stream_df.dtypes)).write.parquet(
            seed_folder, mode="ignore"
        )
        self.running = context.append(
            name,
            self._spark.readStream.schema(stream_df.schema)
            .parquet(seed_folder)
            .union(stream_df),
        )
        while not storage.names(
            f"{folder}/_spark_metadata"
        ) and not self.running.queries[0].awaitTermination(0.05):
            continue
        self._spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {self._name} AS SELECT {', '.join(map(identifier, stream_df.columns))} "
            f"FROM parquet.{identifier(storage.absolute(folder))}"
        )

    def sql(self, template: str) -> DataFrame:
        """Process all available messages, then run the SQL template with ``{table_name}`` substituted."""
        self.running.catch_up()
        return self._spark.sql(template.replace("{table_name}", self._name))
