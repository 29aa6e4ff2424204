"""Working folders on shared storage that are accessible to all executors and survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tripflow.session import is_local
from tripflow.sources.storage import Storage


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that the cluster names in ``spark.checkpoint.dir``.

    Only a session on a single machine falls back to a temporary folder when none is named.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return _get_local_temp_folder()


@cache
def _get_local_temp_folder() -> str:
    return f"file:{tempfile.mkdtemp(prefix='tripflow-')}"


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared folder without creating it."""
    return f"{get_shared_folder(spark)}/tripflow/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a path from :func:`new_folder_path` and delete it recursively on exit."""
    folder = new_folder_path(spark, purpose)
    try:
        yield folder
    finally:
        Storage(spark).remove(folder)


def write_and_read_parquet(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write the DataFrame to the shared folder and read it back, so it is computed only once.

    This truncates the lineage and, unlike caching, gives downstream joins accurate size statistics.
    """
    return write_and_read_parquet(df, new_folder_path(df.sparkSession, purpose))


def materialize_with_metrics(
    df: DataFrame, purpose: str, **measures: str
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return named SQL aggregates computed during the write."""
    observation = Observation()
    observed_df = df.observe(
        observation, *(F.expr(sql).alias(name) for name, sql in measures.items())
    )
    return materialize(observed_df, purpose), observation.get
