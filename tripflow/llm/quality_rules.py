"""Filter documents by text statistics without hand-tuning a threshold for each statistic.

Two fixed rules reject documents that are too short or too repetitive. An isolation forest trained on high-quality
documents then detects multivariate outliers, with an anomaly threshold calibrated on labelled documents.
The texts are scanned once; all later steps use the small statistics table.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import list_array_to_matrix, map_texts
from tripflow.llm.corpus import get_consistent_labels, sample_labelled_docs
from tripflow.llm.isolation_forest import IsolationForest
from tripflow.llm.text_statistics import COUNTS, RATIOS, compute_text_counts
from tripflow.operators.frames import join_aggregate
from tripflow.workspace import materialize

SCORE_STEPS = 1000


@dataclass(frozen=True)
class AnomalyRule:
    """A rule that rejects documents whose isolation forest score exceeds the threshold."""

    forest: IsolationForest
    threshold: float


def rule_statistics(
    docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Return each row's ``doc_id``, :func:`compute_text_counts` counts, and ``base_failed`` (violates a fixed rule)."""

    def compute_counts(texts: pa.Array) -> pa.Array:
        counts = compute_text_counts(texts)
        return pa.StructArray.from_arrays(
            [pa.array(counts[name]) for name in COUNTS], COUNTS
        )

    fields = ", ".join(f"{name}: bigint" for name in COUNTS)
    counts_df = docs.select(
        "doc_id", map_texts(compute_counts, f"struct<{fields}>").alias("counts")
    )
    is_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return counts_df.select("doc_id", "counts.*").withColumn(
        "base_failed", (F.col("n_words") < min_words) | is_repetitive
    )


def _ratio_features() -> Column:
    return F.array(
        *(
            F.col(numerator) / F.greatest(denominator, F.lit(1))
            for numerator, denominator in RATIOS.values()
        )
    )


def _anomaly_score(forest: IsolationForest) -> Column:
    def score_batch(ratios: pa.Array) -> pa.Array:
        return pa.array(
            forest.anomaly_scores(list_array_to_matrix(ratios, len(RATIOS)))
        )

    return F.arrow_udf(score_batch, "double")(_ratio_features())


def find_min_error_threshold(scored_df: DataFrame) -> float:
    """Return the inclusive upper ``score`` threshold that minimises misclassifications against the ``good`` column.

    Ties resolve to the middle optimal threshold. Returns infinity if rejecting no rows is optimal.
    """
    bins_df = scored_df.groupBy(F.ceil(F.col("score") * SCORE_STEPS)).agg(
        F.sum(F.when(F.col("good"), 1).otherwise(-1))
    )
    cumulative_gain = np.zeros(SCORE_STEPS + 1, np.int64)
    for bin_index, gain in bins_df.collect():
        cumulative_gain[bin_index:] += gain
    best_bins = np.flatnonzero(cumulative_gain == cumulative_gain.max())
    return (
        math.inf
        if best_bins[-1] == SCORE_STEPS
        else float(best_bins[len(best_bins) // 2] / SCORE_STEPS)
    )


def fit_anomaly_rule(
    statistics: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    trees: int = 200,
    rows_per_tree: int = 256,
) -> AnomalyRule:
    """Fit an anomaly rule on the rows from :func:`rule_statistics` that pass the fixed rules.

    The forest is trained on a uniform sample of at most ``trees * rows_per_tree`` rows with label 1. The threshold is
    calibrated on all passing rows that have a label.
    """
    passing_df = statistics.filter(~F.col("base_failed"))
    labels_df = get_consistent_labels(labels, label)
    sample = sample_labelled_docs(
        passing_df,
        _ratio_features(),
        labels_df.filter("label = 1"),
        trees * rows_per_tree,
    ).toArrow()
    features = list_array_to_matrix(sample.sort_by("doc_id")["features"], len(RATIOS))
    forest = IsolationForest.fit(features, trees, rows_per_tree)
    labelled_df = join_aggregate(passing_df, labels_df, "doc_id")
    scored_df = labelled_df.select(
        _anomaly_score(forest).alias("score"), (F.col("label") == 1).alias("good")
    )
    return AnomalyRule(forest, find_min_error_threshold(scored_df))


def apply_rules(statistics: DataFrame, rule: AnomalyRule) -> DataFrame:
    """Add ``anomaly_score`` and a ``kept`` flag that is true for rows passing all rules."""
    scored_df = statistics.withColumn("anomaly_score", _anomaly_score(rule.forest))
    return scored_df.withColumn(
        "kept", ~F.col("base_failed") & (F.col("anomaly_score") <= rule.threshold)
    )


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, label: str = "quality"
) -> DataFrame:
    """Compute statistics, fit the anomaly rule on labelled documents, and apply all rules to every document.

    Returns one row per input row, including duplicates; ``doc_id`` is the only input column retained. Null or empty
    text has zero counts and fails the fixed rules. Long texts are not truncated. Null and conflicting labels are
    ignored, and without negative examples only the fixed rules reject rows. Empty input produces an empty result.
    """
    statistics = materialize(rule_statistics(docs), "rule-statistics")
    return apply_rules(statistics, fit_anomaly_rule(statistics, labels, label))
