"""From raw documents to a training mix: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the previous stage's output and the corpus directory, which provides the labels and benchmark. All
stages except the last preserve the input schema. See each stage's docstring for how it handles null, empty and
duplicate rows. Every stage accepts an empty DataFrame.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.corpus import Corpus, is_held_out
from tripflow.llm.decontamination import drop_contaminated, find_overlaps
from tripflow.llm.jaccard_join import JaccardJoin
from tripflow.llm.mixing import plan_mix, write_shards
from tripflow.llm.personal_data import redact_personal_data
from tripflow.llm.quality_classifier import drop_low_quality, fit_quality_model
from tripflow.llm.queries import MIX_PARAMS
from tripflow.llm.stages import run_stage
from tripflow.workspace import new_folder_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality. Null text is scored as empty; without labels, all rows are kept."""
    train_labels = Corpus(spark, sf_dir).labels().filter(~is_held_out())
    return drop_low_quality(docs, fit_quality_model(docs, train_labels))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and exact or near-duplicate texts, keeping the lowest ID. Texts with no words are all kept."""
    return JaccardJoin.of(docs).deduplicate()


def drop_benchmark_overlaps(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark passage. Null and empty texts never match."""
    return drop_contaminated(
        docs, find_overlaps(docs, Corpus(spark, sf_dir).benchmark())
    )


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders. No rows are dropped, and null text stays null."""
    return redact_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return training blocks by shard and slot. Null counts as a separate source; texts with no words are excluded."""
    return plan_mix(docs, **MIX_PARAMS).blocks(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_overlaps),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on the corpus, checkpointing each output as Parquet (in the shared directory by default).

    Pass the ``work_folder`` of an earlier run to resume after its completed stages. Use a new directory if the
    labels or benchmark have changed, or if document files were overwritten under the same names.
    """
    work_folder = work_folder or new_folder_path(spark, "corpus-stages")
    docs = Corpus(spark, sf_dir).documents()
    for name, stage in STAGES:
        docs = run_stage(name, partial(stage, spark, sf_dir=sf_dir), docs, work_folder)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--source", required=True, help="corpus folder")
    parser.add_argument("--target", required=True, help="new folder for the shards")
    parser.add_argument(
        "--work",
        help="folder for the stages' results; name it again to resume a stopped run",
    )
    args = parser.parse_args()
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    write_shards(run(spark, args.source, args.work), args.target)


if __name__ == "__main__":
    main()
