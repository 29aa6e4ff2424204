"""Score document toxicity with a model trained on labelled examples in any language and on any ordinal scale.

Features are hashes of words and word prefixes, so inflected forms share features.
They are binary (presence only), so an insult has the same weight in a long text as in a short one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.batches import to_list_array, map_texts
from tripflow.llm.corpus import get_consistent_labels, sample_labelled_docs
from tripflow.llm.ordinal_regression import (
    SparseBinaryMatrix,
    exceedance_probabilities,
    fit_cumulative_link,
)
from tripflow.llm.words import (
    HashIndex,
    TokenizedBatch,
    sliding_uint64_view,
    keep_first_bytes,
    mix64,
    sorted_distinct,
)
from tripflow.operators.frames import unique_column_name
from tripflow.workspace import materialize

STEM_BYTES = (5, 6, 7, 8)

# Chi-square critical value for p = 0.001 with one degree of freedom.
CHI_SQUARE_THRESHOLD = 10.83


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ``weights`` for the sorted ``features`` and ``thresholds`` between ascending ``grades``."""

    features: np.ndarray
    weights: np.ndarray
    grades: np.ndarray
    thresholds: np.ndarray


def _hash_word_features(words: TokenizedBatch) -> np.ndarray:
    """Return one row per word: the full-word hash, then a prefix hash for each length in ``STEM_BYTES``."""
    leading_bytes = sliding_uint64_view(words.data)[words.starts]
    lengths = words.ends - words.starts
    prefix_hashes = (
        mix64(keep_first_bytes(leading_bytes, np.minimum(lengths, n_bytes)))
        for n_bytes in STEM_BYTES
    )
    return np.column_stack([words.hashes(), *prefix_hashes]).view(np.int64)


def _extract_feature_sets(texts: pa.Array) -> pa.Array:
    words = TokenizedBatch.normalised(texts)
    feature_sets = [
        sorted_distinct(hashes.ravel())
        for hashes in np.split(_hash_word_features(words), words.bounds[1:-1])
    ]
    return to_list_array(
        np.concatenate(feature_sets), [len(feature_set) for feature_set in feature_sets]
    )


def _select_features(
    sample: DataFrame, sample_labels: np.ndarray, max_features: int
) -> pa.Table:
    """Select the top features, ranked by their maximum chi-square statistic across grade thresholds.

    ``shift`` is how much a feature's presence changes the fraction of documents above its best-scoring threshold.
    """
    threshold_stats = []
    for grade in np.unique(sample_labels)[:-1].tolist():
        base_rate = float((sample_labels > grade).mean())
        doc_count = F.count("*")
        shift = F.count_if(F.col("label") > grade) / doc_count - base_rate
        chi_square = F.try_divide(
            doc_count * shift**2,
            (1 - doc_count / len(sample_labels)) * base_rate * (1 - base_rate),
        )
        threshold_stats.append(
            F.struct(chi_square.alias("chi_square"), shift.alias("shift"))
        )
    return (
        sample.select("label", F.explode("features").alias("feature"))
        .groupBy("feature")
        .agg(
            F.count("*").alias("documents"),
            F.array_max(F.array(*threshold_stats)).alias("best"),
        )
        .filter(
            (F.col("documents") > 1)
            & (F.col("best.chi_square") >= CHI_SQUARE_THRESHOLD)
        )
        .select("feature", "best.*")
        .orderBy(F.desc("chi_square"), "feature")
        .limit(max_features)
        .toArrow()
        .sort_by("feature")
    )


def _build_presence_matrix(
    sample: DataFrame, features: np.ndarray
) -> SparseBinaryMatrix:
    """Build the binary document-feature matrix for the sample, with rows ordered by ``doc_id``."""
    index = HashIndex(features)

    def lookup_feature_indices(feature_sets: pa.Array) -> pa.Array:
        match_indices, columns = index.find(pc.list_flatten(feature_sets).to_numpy())
        rows = pc.list_parent_indices(feature_sets).to_numpy()[match_indices]
        return to_list_array(
            columns.astype(np.int32), np.bincount(rows, minlength=len(feature_sets))
        )

    indexed = sample.select(
        "doc_id",
        F.arrow_udf(lookup_feature_indices, "array<int>")("features").alias("columns"),
    )
    column_lists = indexed.toArrow().sort_by("doc_id")["columns"].combine_chunks()
    return SparseBinaryMatrix(
        column_lists.value_parent_indices().to_numpy(),
        column_lists.flatten().to_numpy(),
        (len(column_lists), len(features)),
    )


def fit_severity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_rows: int = 20_000,
    max_features: int = 2048,
    penalty: float = 0.1,
) -> SeverityModel:
    """Fit on a uniform sample of at most ``max_rows`` documents with an integer grade in ``labels``.

    Spark selects at most ``max_features`` features from the sample; only their presence is collected. Less
    informative features get a higher L1 penalty, so that common words do not become a proxy for text length.

    Null and conflicting labels are ignored, and duplicate documents count once. With a single grade the model
    always predicts that grade, and with no labelled documents it predicts 0.
    """
    feature_sets = map_texts(_extract_feature_sets, "array<bigint>")
    sample = materialize(
        sample_labelled_docs(
            docs, feature_sets, get_consistent_labels(labels, label), max_rows
        ),
        "graded-sample",
    )
    sample_labels = (
        sample.select("doc_id", "label").toArrow().sort_by("doc_id")["label"].to_numpy()
    )
    grades, ranks = np.unique(sample_labels, return_inverse=True)
    if len(grades) < 2:
        return SeverityModel(
            np.empty(0, np.int64),
            np.empty(0),
            grades if len(grades) else np.zeros(1),
            np.empty(0),
        )

    selected = _select_features(sample, sample_labels, max_features)
    features = selected["feature"].to_numpy()
    shifts = selected["shift"].to_numpy()
    weights, thresholds = fit_cumulative_link(
        _build_presence_matrix(sample, features), ranks, penalty / shifts**2
    )
    return SeverityModel(
        features[weights != 0], weights[weights != 0], grades, thresholds
    )


def score_severity(docs: DataFrame, model: SeverityModel) -> DataFrame:
    """Add ``expected_severity``, the median ``grade``, and a ``toxic`` flag for grades above 0.

    All rows, including duplicates, are kept and scored on their full text. Null or empty text has no features and is
    scored from the thresholds alone. Ties resolve to the higher grade. Existing columns with these names are
    overwritten, and empty input returns no rows.
    """
    index = HashIndex(model.features)
    n_columns = max(len(model.features), 1)

    def score_batch(texts: pa.Array) -> pa.Array:
        words = TokenizedBatch.normalised(texts)
        features = _hash_word_features(words)
        match_indices, columns = index.find(features.ravel())
        rows, columns = np.divmod(
            sorted_distinct(
                words.owners()[match_indices // features.shape[1]] * n_columns + columns
            ),
            n_columns,
        )
        exceedance = exceedance_probabilities(
            SparseBinaryMatrix(rows, columns, (len(texts), n_columns)).times(
                model.weights
            ),
            model.thresholds,
        )
        expected = model.grades[0] + exceedance @ np.diff(model.grades)
        median = model.grades[(exceedance >= 0.5).sum(axis=1)].astype(np.int32)
        return pa.StructArray.from_arrays(
            [pa.array(expected), pa.array(median)], ["expected", "median"]
        )

    temp_column = unique_column_name(docs, "severity")
    expected = F.col(temp_column)["expected"]
    median = F.col(temp_column)["median"]
    scored = docs.withColumn(
        temp_column, map_texts(score_batch, "struct<expected: double, median: int>")
    )
    return scored.withColumns(
        {"expected_severity": expected, "grade": median, "toxic": median > 0}
    ).drop(temp_column)
