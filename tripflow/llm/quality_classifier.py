"""Train a text quality classifier on labelled documents and use it to score a corpus.

The model is additive over text statistics, so its lookup tables explain why a document was rejected. Scoring is a
scan with no shuffle, and scores depend only on the text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from tripflow.llm.batches import list_array_to_matrix, map_texts, matrix_to_list_array
from tripflow.llm.corpus import get_consistent_labels, sample_labelled_docs
from tripflow.llm.text_statistics import RATIOS, compute_ratio, compute_text_counts

FEATURES = ("n_words", *RATIOS)


def _extract_features(texts: pa.Array) -> np.ndarray:
    counts = compute_text_counts(texts)
    return np.column_stack(
        [counts["n_words"], *(compute_ratio(counts, name) for name in RATIOS)]
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit on a uniform sample of at most ``max_rows`` labelled documents. Model terms index into ``FEATURES``.

    Label 1 is the positive (high-quality) class; all others are negative. Null and conflicting labels are ignored,
    and documents are deduplicated. With no labelled documents, the model scores every text as 0.5.
    """
    features = map_texts(
        lambda texts: matrix_to_list_array(_extract_features(texts)), "array<double>"
    )
    sample = (
        sample_labelled_docs(
            docs, features, get_consistent_labels(labels, label), max_rows
        )
        .toArrow()
        .sort_by("doc_id")
    )
    targets = (sample["label"].to_numpy() == 1).astype(float)
    return fit_additive_model(
        list_array_to_matrix(sample["features"], len(FEATURES)), targets, boosting
    )


def _quality_score(model: AdditiveModel) -> Column:
    return map_texts(
        lambda texts: pa.array(model.probability(_extract_features(texts))), "double"
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the probability of high quality, and ``predicted``, which is 1 if ``score >= threshold``.

    All rows, including duplicates, are preserved and scored on their full text. Null text is scored as empty text,
    with all features 0. Existing columns with either name are overwritten. Empty input produces an empty result.
    """
    return docs.withColumn("score", _quality_score(model)).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Filter to the rows that :func:`score_quality` classifies as high quality, leaving the columns unchanged."""
    return docs.filter(_quality_score(model) >= threshold)
