"""Tests for toxicity scoring. The insults used here are invented words."""

import numpy as np
import pytest

from tests.compare import assert_same_rows
from tests.llm import samples
from tests.llm.samples import generate_text
from tripflow.llm import queries
from tripflow.llm.corpus import Corpus, is_held_out
from tripflow.llm.ordinal_regression import SparseBinaryMatrix, fit_cumulative_link
from tripflow.llm.toxicity import fit_severity_model, score_severity


def test_cumulative_link_recovers_shared_weights_and_ordered_thresholds():
    rng = np.random.default_rng(0)
    weights = np.array([2.0, -1.0, 0.0, 0.5])
    thresholds = np.array([-0.5, 1.0, 2.5])
    features = rng.random((20_000, 4)) < 0.3
    ranks = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted_params = fit_cumulative_link(
        SparseBinaryMatrix(*np.nonzero(features), features.shape), ranks, np.zeros(4)
    )
    assert np.concatenate(fitted_params) == pytest.approx(
        np.concatenate([weights, thresholds]), abs=0.1
    )


def test_model_distinguishes_four_grades_on_unseen_texts(spark):
    insults = {0: "", 1: "zibbet", 2: "grawlix", 5: "quonkle"}
    grades = [list(insults)[n % 4] for n in range(200)]
    train_df = samples.documents(
        spark,
        [f"{generate_text(n, 20)} {insults[grade]}" for n, grade in enumerate(grades)],
    )
    model = fit_severity_model(
        train_df, samples.labels(spark, enumerate(grades), "severity"), "severity"
    )
    assert (
        model.grades.tolist() == [0, 1, 2, 5] and (np.diff(model.thresholds) > 0).all()
    )

    test_df = samples.documents(
        spark,
        [
            f"{generate_text(900 + grade, 30)} {word.upper()}!"
            for grade, word in insults.items()
        ],
    )
    rows = score_severity(test_df, model).orderBy("doc_id").collect()
    assert [(row.grade, row.toxic) for row in rows] == [
        (0, False),
        (1, True),
        (2, True),
        (5, True),
    ]
    assert [row.expected_severity for row in rows] == pytest.approx(
        [0, 1, 2, 5], abs=0.5
    )


def test_model_is_accurate_on_held_out_documents(spark, datasets):
    """Use the larger dataset: in the smaller ones, most non-English insults never appear in a labelled document."""
    corpus = Corpus(spark, str(datasets / "sf0.1"))
    model = fit_severity_model(
        corpus.documents(), corpus.labels().filter(~is_held_out())
    )
    ground_truth_df = (
        corpus.labels().filter(is_held_out()).selectExpr("doc_id", "toxic AS label")
    )
    rows = (
        score_severity(corpus.documents(), model)
        .join(ground_truth_df, "doc_id")
        .collect()
    )
    assert np.mean([row.toxic for row in rows if row.label]) > 0.8
    assert np.mean([row.toxic for row in rows if not row.label]) < 0.01

    toxic_text = next(row.text for row in rows if row.expected_severity > 0.99)
    long_docs_df = samples.documents(
        spark, [samples.LONG_TEXT, f"{samples.LONG_TEXT} {toxic_text}"]
    )
    assert_same_rows(
        score_severity(long_docs_df, model).select("doc_id", "toxic"),
        [(0, False), (1, True)],
    )


def test_query_grades_every_document(spark, corpus):
    rows = queries.toxicity_grades(spark, corpus.folder).collect()
    assert len(rows) == corpus.documents().count()
    assert all(
        row.toxic == (row.expected_severity >= 0.5) == (row.grade == 1) for row in rows
    )


def test_model_handles_edge_case_rows(spark, odd_docs):
    labels_df = samples.labels(
        spark,
        [(1, 0), (None, 1), (2, 0), (3, None), (4, 0), (4, 1), (-6, 0), (7, 1)],
        "toxic",
    )
    scored_df = score_severity(odd_docs, fit_severity_model(odd_docs, labels_df))
    expected = [(row[0], 0.25, False, "mine") for row in samples.EDGE_CASE_ROWS]
    assert_same_rows(
        scored_df.selectExpr(
            "doc_id", "round(expected_severity, 4)", "toxic", "severity"
        ),
        expected,
    )


@pytest.mark.parametrize("rows, grade", [([], 0), ([(1, 2)], 2)])
def test_model_is_constant_with_fewer_than_two_grades(
    spark, odd_docs, no_docs, rows, grade
):
    model = fit_severity_model(odd_docs, samples.labels(spark, rows, "toxic"))
    assert_same_rows(
        score_severity(odd_docs, model).select("expected_severity", "grade").distinct(),
        [(grade, grade)],
    )
    assert score_severity(no_docs, model).collect() == []
