"""Corpus table readers and shared helpers for documents and labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.batches import limit_arrow_batch_size
from tripflow.llm.sparse_join import bloom_filter_join
from tripflow.operators.frames import repartition_if_few_files

ROW_KEY = ["doc_id", "row_hash"]


@dataclass(frozen=True)
class Corpus:
    """A directory that stores each table as ``<table name>.parquet``. Opening a table does not trigger a Spark job."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        limit_arrow_batch_size(self.spark)

    def _read(self, table: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{table}.parquet")

    def documents(self) -> DataFrame:
        schema = (
            "doc_id bigint, text string, lang string, source string, n_chars bigint"
        )
        return repartition_if_few_files(self._read("documents", schema))

    def labels(self) -> DataFrame:
        """Read the quality and toxicity labels, which cover a subset of the documents."""
        return self._read("labels", "doc_id bigint, quality int, toxic int")

    def benchmark(self) -> DataFrame:
        """Read the benchmark items that must be excluded from training data."""
        return self._read("benchmark", "item_id bigint, text string")

    def pages(self) -> DataFrame:
        """Read the raw crawled web pages."""
        return repartition_if_few_files(
            self._read("pages", "page_id bigint, url string, html string")
        )


def row_hash() -> Column:
    """Return a hash that, together with ``doc_id``, identifies a row even when IDs are null or duplicated."""
    return F.xxhash64("doc_id", "text").alias("row_hash")


def join_on_row_key(docs: DataFrame, lookup: DataFrame, how: str) -> DataFrame:
    """Join documents to a sparse, materialized lookup table on ``ROW_KEY`` without adding the join key columns."""
    return bloom_filter_join(
        docs, lookup, {"doc_id": F.col("doc_id"), "row_hash": row_hash()}, how
    )


def is_held_out() -> Column:
    """Return a predicate selecting the deterministic third of IDs whose labels are held out for evaluation."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def get_consistent_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring nulls and dropping IDs with conflicting labels."""
    non_null = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).dropna()
    label_ranges = non_null.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    return label_ranges.filter("label = highest").drop("highest")


def sample_labelled_docs(
    docs: DataFrame, features: Column, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` labelled documents and return their ``doc_id``, ``label`` and ``features``.

    ``labels`` must have one label per ID. The sample is uniform, deterministic and deduplicated by ``doc_id``.
    """
    matched_labels = labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_rows
    )
    sample = docs.drop("label").join(F.broadcast(sampled_labels), "doc_id")
    sample = sample.select("doc_id", "label", features.alias("features"))
    return sample.groupBy("doc_id", "label").agg(F.min("features").alias("features"))
